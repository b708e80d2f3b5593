"""Jobs whose result others build on: each writes its tables to the shared work
folder and returns the main one as read back."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import cut_lineage, new_work_dir, read_table
from ..sources import daily, samples as sample_source, stations as station_source
from ..sources.csv import read_site_csv, write_site_csv
from ..sources.sinks import write_table
from . import common, features, forecast, geo, inflow, lake, models, outlook


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return it as read from there."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def ingest_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily table, stored by variable, with a report of NaN, sentinel and
    superseded rows beside it."""
    out = new_work_dir(spark, "daily")
    clean, report = daily.ingest_daily_values(
        read_table(spark, data_dir, "daily_values"), read_table(spark, data_dir, "series_info"), out)
    write_table(report, os.path.join(out, "report"))
    return clean


def ingest_lake_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sample table, with the rows of unreadable dates set aside."""
    paths = sample_source.ingest_lake_samples(read_table(spark, data_dir, "lake_samples"),
                                              new_work_dir(spark, "samples"))
    return spark.read.parquet(paths["clean"])


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean station table, with the rows in another projection set aside."""
    paths = station_source.write_stations(read_table(spark, data_dir, "monitoring_stations"),
                                          new_work_dir(spark, "stations"))
    return spark.read.parquet(paths["clean"])


def lake_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily panel, stored by lake."""
    return publish(lake.lake_daily_panel(spark, data_dir), new_work_dir(spark, "panel"), ["lake_id"])


def year_season_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(lake.year_season_matrix(spark, data_dir), new_work_dir(spark, "year-season"))


def discretize_fixed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class labels, with a table of each variable's levels in order beside them."""
    out = new_work_dir(spark, "labels")
    labels = publish(lake.discretize_fixed_bounds(spark, data_dir), os.path.join(out, "labels"))
    write_table(lake.label_levels(spark), os.path.join(out, "levels"))
    return labels


def catchment_cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(geo.catchment_cell_weights(spark, data_dir), new_work_dir(spark, "weights"))


def catchment_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily catchment series, stored by variable."""
    return publish(geo.catchment_daily_weather(spark, data_dir), new_work_dir(spark, "weather"), ["variable"])


def delineate_upstream_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(geo.delineate_upstream_cells(spark, data_dir), new_work_dir(spark, "upstream"))


def outlet_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather over the catchment of each station's outlet, with the weights of
    the weather cells beside it."""
    out = new_work_dir(spark, "outlets")
    weights = publish(geo.outlet_cell_weights(spark, data_dir), os.path.join(out, "weights"))
    return publish(geo.outlet_weather(spark, data_dir, weights), os.path.join(out, "weather"))


def network_driver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake network's input, stored as a table of values and a table of labels."""
    out = new_work_dir(spark, "drivers")
    values = publish(outlook.driver_values(spark, data_dir), os.path.join(out, "values"))
    labels = publish(outlook.driver_labels(values), os.path.join(out, "labels"))
    return outlook.driver_table(values, labels)


def lake_matrix_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly matrix of every lake, with the weather over its catchment."""
    return publish(inflow.lake_matrix_from_grid(spark, data_dir), new_work_dir(spark, "lake-matrix"))


def upstream_lake_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chemistry of the lakes above each lake, with the table of lake pairs stored beside."""
    pairs = publish(inflow.lake_pairs(spark, data_dir), new_work_dir(spark, "lake-pairs"))
    return inflow.upstream_features(spark, data_dir, pairs)


def chlorophyll_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of each lake's best model, with the backtest errors of all models stored."""
    m = cut_lineage(common.lake_monthly(spark, data_dir))
    errors = publish(forecast.fold_forecasts(spark, data_dir, m, forecast.SERIES_MODELS), new_work_dir(spark, "model-errors"))
    return forecast.best_model_outlook(m, errors)


def catalog_data_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data links, stored by variable."""
    return publish(geo.catalog_data_links(spark, data_dir), new_work_dir(spark, "links"), ["variable"])


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """All backtest folds as one table."""
    return publish(forecast.backtest_forecast(spark, data_dir), new_work_dir(spark, "folds"))


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances per lake, with the strongest features of each lake beside them."""
    out = new_work_dir(spark, "importance")
    found = publish(models.forest_importance(spark, data_dir), os.path.join(out, "all"))
    write_table(models.top_features(found), os.path.join(out, "top"))
    return found


def monthly_target_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored modelling matrix per target with all features that may explain it;
    returned are the measures and trailing weather of all targets, stored beside."""
    out = new_work_dir(spark, "targets")
    matrix = cut_lineage(features.monthly_feature_matrix(spark, data_dir))
    for target in features.TARGETS:
        write_table(features.target_matrix(matrix, target), os.path.join(out, target))
    return publish(features.monthly_target_matrices(spark, data_dir), os.path.join(out, "measures"), ["target"])


def catchments_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON Features of the register catchments, with the FeatureCollection of all
    of them stored in numbered parts."""
    found = cut_lineage(geo.catchments_geojson(spark, data_dir))
    geo.write_feature_collection(found, os.path.join(new_work_dir(spark, "geojson"), "catchments"))
    return found


def grid_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing days of weather with the file to fetch, one list per variable."""
    return publish(geo.grid_fetch_plan(spark, data_dir), new_work_dir(spark, "fetch-plan"), ["variable"])


def lake_csv_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake's daily panel as CSV files for other tools, as read back from them."""
    panel = lake.lake_daily_panel(spark, data_dir)
    path = write_site_csv(panel, os.path.join(new_work_dir(spark, "exchange"), "panel"), "lake_id")
    return read_site_csv(spark, path, panel.schema)
