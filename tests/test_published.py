"""Published tables are stored completely, with what belongs beside them."""

import os

import pytest

from limnoframe.plans import forecast, geo, lake, published
from limnoframe.plans.common import lake_monthly
from limnoframe.session import read_table


@pytest.fixture
def folders(monkeypatch):
    """Folders that the jobs write to, by label."""
    seen, make = {}, published.new_work_dir
    monkeypatch.setattr(published, "new_work_dir", lambda spark, label: seen.setdefault(label, make(spark, label)))
    return seen


def test_stored_tables_equal_their_plans(spark, small_dir, folders):
    for name, plan, label in (("year_season_matrix", lake.year_season_matrix, "year-season"),
                              ("catchment_cell_weights", geo.catchment_cell_weights, "weights"),
                              ("catalog_data_links", geo.catalog_data_links, "links")):
        got, want = getattr(published, name)(spark, small_dir), plan(spark, small_dir)
        assert got.schema.simpleString() == want.schema.simpleString()
        assert got.count() == want.count()
        assert os.path.exists(os.path.join(folders[label], "_SUCCESS"))


def test_rejected_rows_and_reports_are_stored(spark, small_dir, folders):
    n = published.ingest_daily_values(spark, small_dir).count()
    report = spark.read.parquet(os.path.join(folders["daily"], "report")).first()
    assert report["kept_rows"] == n and report["superseded_rows"] == report["rows"] - n
    published.ingest_lake_samples(spark, small_dir)
    bad = spark.read.parquet(os.path.join(folders["samples"], "lake_samples_quarantine"))
    assert {"sample_date", "reason"} <= set(bad.columns)
    stations = published.ingest_stations(spark, small_dir).count()
    aside = spark.read.parquet(os.path.join(folders["stations"], "stations_quarantine")).count()
    assert stations + aside == read_table(spark, small_dir, "monitoring_stations").count()
    published.discretize_fixed_bounds(spark, small_dir)
    levels = spark.read.parquet(os.path.join(folders["labels"], "levels")).where("ordinal = 0").collect()
    assert levels and {r["level"] for r in levels} <= {"L", "VL"}


def test_every_history_month_is_forecast(spark, small_dir):
    months = {r["lake_id"]: r["n"] for r in lake_monthly(spark, small_dir).groupBy("lake_id").agg({"*": "count"}).toDF("lake_id", "n").collect()}
    rows = forecast.forecast_additive(spark, small_dir).collect()
    for lake_id in {r["lake_id"] for r in rows}:
        own = [r for r in rows if r["lake_id"] == lake_id]
        assert len(own) == months[lake_id] + 12 and all(r["yhat"] == r["yhat"] for r in own)
        assert any(r["y"] is None for r in own[:-12]) or months[lake_id] == sum(r["y"] is not None for r in own)
