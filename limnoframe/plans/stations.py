"""Jobs over the clean daily station series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import FLUX_FACTOR, clamp_floor, safe_inverse, threshold_flag
from ..operators.periods import period_calendar, period_end, resample, winter_total
from ..operators.profile import describe, quantiles_long
from ..operators.windows import fill_one_period, interpolate_limited
from ..session import read_table
from . import common

SUM_VARIABLES = ("pptn", "pet")
WIND_PROBS = (0.2, 0.4, 0.6, 0.8)


def ingest_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivery per (series, day), normalised."""
    return common.clean_daily(spark, data_dir)


def station_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily value per station and variable, averaged over its series."""
    return common.station_series(spark, data_dir)


def _rollup(spark: SparkSession, data_dir: str, freq: str, out: str) -> DataFrame:
    s = common.station_series(spark, data_dir)
    value = F.when(F.col("variable") == "pptn", clamp_floor("value", 0.0)).otherwise(F.col("value"))
    method = F.when(F.col("variable").isin(*SUM_VARIABLES), "sum").otherwise("mean")
    return resample(s.withColumn("value", value), ["station_id", "variable"], "day", "value",
                    freq, method, out)


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month rollup of every station series, empty months included."""
    return _rollup(spark, data_dir, "month", "month_end")


def resample_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal rollup (Nov-Jan, Feb-Apr, May-Jul, Aug-Oct), edge seasons kept."""
    from ..operators.periods import season_name
    r = _rollup(spark, data_dir, "season", "season_end")
    return r.select("station_id", "variable", "season_end",
                    season_name(F.col("season_end")).alias("season"), "value", "n_days")


def winter_precip_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """November-April precipitation total of each met station by winter-end year."""
    p = common.station_series_of_kind(spark, data_dir, "met", ["pptn"])
    p = p.withColumn("value", clamp_floor("value", 0.0))
    return (winter_total(p, ["station_id"], "day", "value", 11, 4)
            .select("station_id", "winter_year", F.col("value").alias("pptn_winter"), "n_days"))


def weather_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain, intense-rain and frost days per met station and month."""
    s = common.station_series_of_kind(spark, data_dir, "met", ["pptn", "temp"])
    is_p, is_t = F.col("variable") == "pptn", F.col("variable") == "temp"
    per = (s.withColumn("month_end", F.last_day("day"))
           .groupBy("station_id", "month_end")
           .agg(F.sum(F.when(is_p, threshold_flag("value", ">", 0.0)).otherwise(0)).alias("rain_days"),
                F.sum(F.when(is_p, threshold_flag("value", ">", 8.2)).otherwise(0)).alias("intense_days"),
                F.sum(F.when(is_t, threshold_flag("value", "<", 0.0)).otherwise(0)).alias("subzero_days"),
                F.min("day").alias("_first"), F.max("day").alias("_last")))
    bounds = per.groupBy("station_id").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    cal = period_calendar(bounds, ["station_id"], "_first", "_last", "month", "month_end")
    cols = ["rain_days", "intense_days", "subzero_days"]
    return (cal.join(per, ["station_id", "month_end"], "left")
            .select("station_id", "month_end",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols]))


def wind_quantile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calm and windy days per met station and season against the station's
    whole-record wind quantiles (exact, linear interpolation)."""
    wind = common.station_series_of_kind(spark, data_dir, "met", ["wind"])
    qs = (wind.filter(F.col("value").isNotNull()).groupBy("station_id")
          .agg(F.percentile("value", F.array(*[F.lit(p) for p in WIND_PROBS])).alias("_q")))
    v = F.col("value")
    flags = {
        "under_q20": v < F.col("_q")[0], "under_q40": v < F.col("_q")[1],
        "over_q60": v > F.col("_q")[2], "over_q80": v > F.col("_q")[3],
    }
    per = (wind.join(qs, "station_id", "left")
           .withColumn("season_end", period_end(F.col("day"), "season"))
           .groupBy("station_id", "season_end")
           .agg(*[F.count(F.when(c, 1)).alias(n) for n, c in flags.items()],
                F.min("day").alias("_first"), F.max("day").alias("_last")))
    bounds = per.groupBy("station_id").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    cal = period_calendar(bounds, ["station_id"], "_first", "_last", "season", "season_end")
    return (cal.join(per, ["station_id", "season_end"], "left")
            .select("station_id", "season_end",
                    *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in flags]))


def river_tp_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily phosphorus interpolated with a 31-day limit, flux and 1/Q for
    every river station on the calendar of its discharge rows."""
    return river_flux(common.station_series_of_kind(spark, data_dir, "river", ["q", "tp"]))


def river_flux(s: DataFrame) -> DataFrame:
    """:func:`river_tp_flux` of daily station series of discharge and phosphorus."""
    q = s.filter(F.col("variable") == "q").select("station_id", "day", F.col("value").alias("q"))
    tp = s.filter(F.col("variable") == "tp").select("station_id", "day", F.col("value").alias("tp"))
    daily = q.join(tp, ["station_id", "day"], "left")
    tp_i = interpolate_limited(["station_id"], "day", "tp", 31)
    return (daily.select("station_id", "day", "q", tp_i.alias("tp_interp"))
            .select("station_id", "day", "q", "tp_interp",
                    (F.col("q") * F.col("tp_interp") * FLUX_FACTOR).alias("flux_kg_day"),
                    safe_inverse("q").alias("inv_q")))


def fill_one_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly river phosphorus flux with single gaps in October-March filled
    from the month before, else the month after, within one winter."""
    flux = river_tp_flux(spark, data_dir)
    per = (flux.withColumn("month_end", F.last_day("day")).groupBy("station_id", "month_end")
           .agg(F.avg("flux_kg_day").alias("flux"), F.min("day").alias("_first"),
                F.max("day").alias("_last")))
    bounds = per.groupBy("station_id").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    cal = period_calendar(bounds, ["station_id"], "_first", "_last", "month", "month_end")
    m = F.month("month_end")
    winter = F.when(m >= 10, F.year("month_end") + 1).when(m <= 3, F.year("month_end"))
    monthly = cal.join(per.select("station_id", "month_end", "flux"), ["station_id", "month_end"], "left")
    filled = fill_one_period(["station_id"], "month_end", "flux", winter)
    return monthly.select("station_id", "month_end", "flux",
                          F.when(winter.isNotNull(), filled).otherwise(F.col("flux")).alias("flux_filled"))


def series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of each station series per variable.

    A station series holds at most one value per day, so every group is bounded
    by the length of the record whatever the number of members or stations."""
    return quantiles_long(common.station_series(spark, data_dir), ["station_id", "variable"], "value")


def approx_series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles per station and variable from a mergeable sketch."""
    return quantiles_long(common.station_series(spark, data_dir), ["station_id", "variable"],
                          "value", approx_accuracy=10000)


def describe_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics per station and variable."""
    return describe(common.station_series(spark, data_dir), ["station_id", "variable"], "value")


def valid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day with a clean non-null value per series."""
    c = common.clean_daily(spark, data_dir).filter(F.col("value").isNotNull())
    return (c.groupBy("series_id")
            .agg(F.first("station_id").alias("station_id"), F.first("variable").alias("variable"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                 F.count(F.lit(1)).alias("n_days")))


def top_missing_series(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k gauge series with the largest share of missing days in their span."""
    gauges = read_table(spark, data_dir, "series_info").filter(F.col("source") == "gauge").select("series_id")
    c = common.clean_daily(spark, data_dir).join(gauges, "series_id", "left_semi")
    per = c.groupBy("series_id").agg(
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("span"),
        F.count("value").alias("n_present"))
    share = (1.0 - F.col("n_present") / F.col("span")).alias("share_missing")
    top = per.select("series_id", share).orderBy(F.desc("share_missing"), F.asc("series_id")).limit(k)
    w = Window.orderBy(F.desc("share_missing"), F.asc("series_id"))
    # The window runs over at most k rows left by the top-k above.
    return top.select(F.row_number().over(w).alias("rank"), "series_id", "share_missing")


def hindcast_ensemble_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily member count, mean, deviation and extremes of hindcast ensembles."""
    hind = read_table(spark, data_dir, "series_info").filter(F.col("source") == "hindcast").select("series_id")
    c = common.clean_daily(spark, data_dir).join(hind, "series_id", "left_semi")
    v = F.col("value")
    return (c.groupBy("station_id", "variable", "day")
            .agg(F.count(v).alias("n_members"), F.avg(v).alias("mean"),
                 F.stddev_samp(v).alias("_sd"), F.min(v).alias("min"), F.max(v).alias("max"))
            .select("station_id", "variable", "day", "n_members", "mean",
                    F.when(F.col("n_members") >= 2, F.col("_sd")).alias("sd"), "min", "max"))


def approx_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct days with data per station and variable (HyperLogLog++)."""
    c = common.clean_daily(spark, data_dir).filter(F.col("value").isNotNull())
    return (c.groupBy("station_id", "variable")
            .agg(F.approx_count_distinct("day", rsd=0.01).cast("bigint").alias("n_days_approx")))
