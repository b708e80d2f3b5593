"""Shared derived tables: clean daily values, station series, clean samples,
the daily lake panel and the gap-free monthly and seasonal lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import clamp_floor
from ..operators.periods import period_calendar, period_end, season_name
from ..session import read_table
from ..sources.daily import clean_daily_values, station_daily_series
from ..sources.samples import clean_lake_samples

WEATHER = ["pptn", "temp", "wind", "pet"]
RIVER = ["q", "tp"]
# Daily precipitation in mm above which rain counts as intense.
INTENSE_RAIN = 8.2


SERIES_COLUMNS = ["series_id", "station_id", "variable", "day", "value", "loaded_at"]


def clean_daily(spark: SparkSession, data_dir: str, variables=None, stations=None,
                columns=None) -> DataFrame:
    return clean_daily_values(read_table(spark, data_dir, "daily_values"),
                              read_table(spark, data_dir, "series_info"), variables, stations, columns)


def station_series(spark: SparkSession, data_dir: str, variables=None, stations=None) -> DataFrame:
    """Station daily series, optionally only for some variables and stations
    (restricted before the latest-delivery aggregation)."""
    return station_daily_series(clean_daily(spark, data_dir, variables, stations, SERIES_COLUMNS))


def stations_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitoring_stations")


def station_series_of_kind(spark: SparkSession, data_dir: str, kind: str,
                           variables: list[str]) -> DataFrame:
    """Station daily series of stations of one kind, for some variables."""
    st = stations_raw(spark, data_dir).filter(F.col("kind") == kind).select("station_id")
    return station_series(spark, data_dir, variables, st)


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lake_samples(read_table(spark, data_dir, "lake_samples"))


def chem(spark: SparkSession, data_dir: str) -> DataFrame:
    return samples(spark, data_dir).filter(F.col("source") == "chem")


def lake_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather and river values per lake on the calendar of its weather stations.

    Weather is the mean over the lake's met stations (rain clamped at 0 per
    station first), river q and tp the mean over its river stations; the
    calendar is the days with pooled precipitation.
    """
    st = (stations_raw(spark, data_dir)
          .filter(F.col("kind").isin("met", "river") & F.col("lake_id").isNotNull())
          .select("station_id", "kind", "lake_id"))
    ser = station_series(spark, data_dir, WEATHER + RIVER, st).join(st, "station_id")
    def pooled(kind, var):
        v = F.col("value")
        if var == "pptn":
            v = clamp_floor(v, 0.0)
        return F.avg(F.when((F.col("kind") == kind) & (F.col("variable") == var), v))
    return (ser.groupBy("lake_id", "day")
            .agg(*[pooled("met", v).alias(v) for v in WEATHER],
                 pooled("river", "q").alias("q"), pooled("river", "tp").alias("river_tp"))
            .filter(F.col("pptn").isNotNull()))


def weather_months(daily: DataFrame) -> DataFrame:
    """Sums, counts and event days of the daily lake weather per month, from which
    every longer period follows."""
    return (daily.groupBy("lake_id", F.last_day("day").alias("month_end"))
            .agg(F.min("day").alias("first_day"),
                 *[F.sum(c).alias(f"{c}_sum") for c in WEATHER + ["q", "river_tp"]],
                 *[F.count(c).alias(f"{c}_n") for c in WEATHER + ["q", "river_tp"]],
                 F.count_if(F.col("pptn") > 0).alias("rain_days"),
                 F.count_if(F.col("pptn") > INTENSE_RAIN).alias("intense_days"),
                 F.count_if(F.col("temp") < 0).alias("subzero_days")))


def lake_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean daily row per lake: its weather with the lake samples of the day.
    Samples off the weather calendar are dropped."""
    s = samples(spark, data_dir).filter(F.col("source").isin("chem", "cyano"))
    day_samples = (s.groupBy(F.col("station_id").alias("lake_id"), F.col("sample_date").alias("day"))
                   .agg(*[F.max(F.when(F.col("source") == "chem", F.col(m))).alias(m)
                          for m in ["tp", "chla", "colour"]],
                        F.max(F.when(F.col("source") == "cyano", F.col("cyano_mm3_l")))
                        .alias("cyano_mm3_l")))
    return (lake_weather(spark, data_dir).join(day_samples, ["lake_id", "day"], "left")
            .select("lake_id", "day", *WEATHER, "q", "river_tp", "tp", "chla", "colour",
                    "cyano_mm3_l"))


def lake_chemistry(spark: SparkSession, data_dir: str, freq: str) -> DataFrame:
    """Sample means and counts of every month or season from that of the lake's first
    to that of its last clean chem sample."""
    out = "month_end" if freq == "month" else "season_end"
    s = (samples(spark, data_dir).filter(F.col("source").isin("chem", "cyano"))
         .select(F.col("station_id").alias("lake_id"), "source", "sample_date",
                 "chla", "tp", "colour", "cyano_mm3_l"))
    is_chem = F.col("source") == "chem"
    per = (s.withColumn(out, period_end(F.col("sample_date"), freq))
           .groupBy("lake_id", out)
           .agg(*[F.avg(F.when(is_chem, F.col(m))).alias(m) for m in ["chla", "tp", "colour"]],
                F.avg(F.when(~is_chem, F.col("cyano_mm3_l"))).alias("cyano_mm3_l"),
                F.count(F.when(is_chem, 1)).alias("n_samples")))
    bounds = (s.filter(is_chem).groupBy("lake_id")
              .agg(F.min("sample_date").alias("_first"), F.max("sample_date").alias("_last")))
    return period_calendar(bounds, ["lake_id"], "_first", "_last", freq, out).join(per, ["lake_id", out], "left")


def lake_period_features(spark: SparkSession, data_dir: str, freq: str,
                         months: DataFrame | None = None) -> DataFrame:
    """Gap-free monthly or seasonal lake table, from the lake's first to its
    last clean chem sample: sample means, pooled weather and sample counts.
    ``months`` takes a stored result of ``weather_months``."""
    out = "month_end" if freq == "month" else "season_end"
    if months is None:
        months = weather_months(lake_weather(spark, data_dir))
    mean = lambda c: F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(c)
    weather = (months.groupBy("lake_id", period_end(F.col("month_end"), freq).alias(out))
               .agg(mean("temp"), mean("wind"), F.sum("pptn_sum").alias("pptn"), mean("q")))
    res = (lake_chemistry(spark, data_dir, freq).join(weather, ["lake_id", out], "left")
           .withColumn("n_samples", F.coalesce("n_samples", F.lit(0)).cast("bigint")))
    cols = ["chla", "tp", "colour", "cyano_mm3_l", "temp", "wind", "pptn", "q", "n_samples"]
    if freq == "season":
        return res.select("lake_id", out, season_name(F.col(out)).alias("season"), *cols)
    return res.select("lake_id", out, *cols)


def lake_monthly(spark: SparkSession, data_dir: str, months: DataFrame | None = None) -> DataFrame:
    return lake_period_features(spark, data_dir, "month", months)


def lake_seasons(spark: SparkSession, data_dir: str, months: DataFrame | None = None) -> DataFrame:
    return lake_period_features(spark, data_dir, "season", months)
