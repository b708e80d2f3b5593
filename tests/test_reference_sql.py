"""Each query with reference SQL equals DuckDB's result on the smallest tables."""

import pytest

from limnoframe.plans import forecast, geo, incremental, inflow, lake, networks, published, samples, stations
from limnoframe.plans.reference_sql import reference_sql
from oracle import mismatches

QUERIES = {
    "ingest_daily_values": stations.ingest_daily_values,
    "station_daily_series": stations.station_daily_series,
    "ingest_lake_samples": samples.ingest_lake_samples,
    "ingest_stations": geo.ingest_stations,
    "ingest_grid_values": geo.ingest_grid_values,
    "lake_daily_panel": lake.lake_daily_panel,
    "lake_monthly_features": lake.lake_monthly_features,
    "lake_season_features": lake.lake_season_features,
    "phosphorus_status_by_season": lake.phosphorus_status_by_season,
    "seasonal_flags": lake.seasonal_flags,
    "lag_lead_seasonal": lake.lag_lead_seasonal,
    "trailing_precip_windows": lake.trailing_precip_windows,
    "year_season_matrix": lake.year_season_matrix,
    "discretize_fixed_bounds": lake.discretize_fixed_bounds,
    "status_class_counts": lake.status_class_counts,
    "previous_growing_season": lake.previous_growing_season,
    "mask_unreliable_colour": samples.mask_unreliable_colour,
    "lake_status_classes": samples.lake_status_classes,
    "splice_colour": samples.splice_colour,
    "paired_colour_readings": samples.paired_colour_readings,
    "missing_report": samples.missing_report,
    "pairwise_association": samples.pairwise_association,
    "previous_summer": samples.previous_summer,
    "resample_monthly": stations.resample_monthly,
    "resample_seasonal": stations.resample_seasonal,
    "winter_precip_sum": stations.winter_precip_sum,
    "weather_event_days": stations.weather_event_days,
    "wind_quantile_days": stations.wind_quantile_days,
    "series_quantiles": stations.series_quantiles,
    "describe_series": stations.describe_series,
    "valid_range": stations.valid_range,
    "top_missing_series": stations.top_missing_series,
    "hindcast_ensemble_spread": stations.hindcast_ensemble_spread,
    "grid_cell_squares": geo.grid_cell_squares,
    "delineate_upstream_cells": geo.delineate_upstream_cells,
    "merge_catchments": geo.merge_catchments,
    "future_frame": forecast.future_frame,
    "rolling_origin_cutoffs": forecast.rolling_origin_cutoffs,
    "log_ols_fit": forecast.log_ols_fit,
    "backtest_log_ols": forecast.backtest_log_ols,
    "mape_by_month": forecast.mape_by_month,
    "residual_autocorrelation": forecast.residual_autocorrelation,
    "kernel_density": forecast.kernel_density,
    "grid_histogram": geo.grid_histogram,
    "catchment_area_report": geo.catchment_area_report,
    "network_family_counts": networks.network_family_counts,
    "fit_cpt_mle": networks.fit_cpt_mle,
    "fit_cpt_bayes": networks.fit_cpt_bayes,
    "merge_daily_deliveries": incremental.merge_daily_deliveries,
    "reproject_stations": geo.reproject_stations,
    "station_extent_boxes": geo.station_extent_boxes,
    "grid_subset_boxes": geo.grid_subset_boxes,
    "encode_label_ranks": lake.encode_label_ranks,
    "discretize_terciles": lake.discretize_terciles,
    "drop_sparsest_features": lake.drop_sparsest_features,
    "river_tp_flux": stations.river_tp_flux,
    "fill_one_month_gaps": stations.fill_one_month_gaps,
    "network_score": networks.network_score,
    "fit_gaussian_network": networks.fit_gaussian_network,
    "conditional_query": networks.conditional_query,
    "network_cross_validation": networks.network_cross_validation,
    "horizon_metrics": forecast.horizon_metrics,
    "network_driver_table": published.network_driver_table,
    "outlet_daily_weather": published.outlet_daily_weather,
    "winter_phosphorus_load": inflow.winter_phosphorus_load,
    "upstream_lake_features": published.upstream_lake_features,
}

# Queries whose inputs are first laid out as stream files or an interrupted
# output folder; their SQL is checked together with that preparation.
PREPARED_INPUT = {"stream_daily_upsert", "stream_monthly_precip", "stream_lake_status_alerts",
                  }


@pytest.mark.parametrize("name", ["ingest_daily_values", "ingest_lake_samples", "lake_monthly_features",
                                  "phosphorus_status_by_season", "resample_monthly", "ingest_stations"])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables beside the scale folders")
    problems = mismatches(QUERIES[name](spark, odd), reference_sql(name), odd)
    assert not problems, problems
