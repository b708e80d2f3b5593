"""Target matrices and weather coverage keep their laws on the smallest tables."""

from pyspark.sql import functions as F

from limnoframe.plans import features, geo, lake
from limnoframe.plans.common import lake_monthly
from limnoframe.session import read_table


def test_no_forbidden_feature_is_left(spark, small_dir):
    rows = features.monthly_target_matrices(spark, small_dir).collect()
    months = {(r["lake_id"], r["month_end"]): r for r in lake_monthly(spark, small_dir).collect()}
    trailing = {(r["lake_id"], r["month_end"]): r for r in lake.trailing_precip_windows(spark, small_dir).collect()}
    assert len(rows) == sum(m[c] is not None for m in months.values() for c in ("tp", "chla", "colour", "cyano_mm3_l"))
    for r in rows:
        own, target = months[r["lake_id"], r["month_end"]], r["target"]
        assert r["y"] == own["cyano_mm3_l" if target == "cyano" else target] and r[target] is None
        assert r["temp"] == own["temp"] and r["pptn_prev_4"] == trailing[r["lake_id"], r["month_end"]]["pptn_prev_4"]
        if target == "tp":
            assert all(r[c] is None for c in ("chla", "colour", "cyano", "chla_lag1", "colour_summer", "cyano_lag1"))
        if target == "cyano":
            assert r["tp"] == own["tp"] and r["chla"] == own["chla"]


def test_every_catchment_has_every_day(spark, small_dir):
    got = geo.catchment_weather_coverage(spark, small_dir)
    days = read_table(spark, small_dir, "grid_values").agg(F.datediff(F.max("day"), F.min("day")) + 1).first()[0]
    per = got.groupBy("catchment_id").agg(F.count("*").alias("n"), F.min("coverage").alias("low"), F.max("coverage").alias("high")).collect()
    assert per and all(r["n"] == 2 * days and 0 <= r["low"] <= r["high"] <= 1 for r in per)
    assert got.where("poor <> (coverage < 0.9)").count() == 0
