"""Lake jobs over the gap-free monthly and seasonal lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import (BOUND_DECIMALS, STATUS_BOUNDS, classify_status, discretize,
                                     growing_season, labels_for, ordinal_rank, two_class)
from ..operators.periods import period_end, winter_total
from ..operators.profile import pooled_quantiles
from ..operators.windows import lag_lead, ordered, trailing
from ..session import cut_lineage
from . import common

# Fixed class bounds of the year-by-season lake variables.
FIXED_BOUNDS = {
    "tp_es": (29.5, 39.0),
    "tp_ls": (20.0, 29.5, 39.0),
    "chla_es": (10.5, 20.0),
    "chla_ls": (10.5, 20.0),
    "colour_es": (27.9, 49.6),
    "colour_ls": (27.9, 49.6),
    "cyano_es": (1.0, 2.0),
    "cyano_ls": (1.0, 2.0),
    "pptn_es": (220.0,),
    "temp_ls": (10.9,),
}
WIND_QUANTILES = (0.2, 0.4, 0.6, 0.8)
YEAR_SEASON_MEASURES = ["tp", "chla", "colour", "cyano", "temp", "pptn"]


def lake_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean daily row per lake on its weather-station calendar."""
    return common.lake_daily_panel(spark, data_dir)


def lake_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly lake table, the shared input of monthly models."""
    return common.lake_monthly(spark, data_dir)


def lake_season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free seasonal lake table (seasons ending Jan, Apr, Jul and Oct)."""
    return common.lake_seasons(spark, data_dir)


def stored_weather_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lake weather, stored once for jobs that use it several times."""
    return cut_lineage(common.weather_months(common.lake_weather(spark, data_dir)))


def lake_winter(months: DataFrame, value: str, name: str) -> DataFrame:
    """November-April total of a monthly weather sum per lake and winter-end year."""
    return (winter_total(months, ["lake_id"], "month_end", value, 11, 4, "first_day", with_begun=True)
            .select("lake_id", F.col("winter_year").alias("year"), F.col("value").alias(name)))


def lake_wind_days(daily: DataFrame) -> DataFrame:
    """Calm and windy days per lake and season: days below the 0.2 and 0.4 and above the
    0.6 and 0.8 quantile of all the lake's wind values. Seasons without wind have no row."""
    wind = daily.where("wind is not null")
    bounds = wind.groupBy("lake_id").agg(F.percentile("wind", F.array(*map(F.lit, WIND_QUANTILES))).alias("_q"))
    # A value on a quantile, up to the noise of its interpolation, is on neither side.
    under = lambda i: F.count_if(F.col("wind") < F.col("_q")[i] - 1e-9)
    over = lambda i: F.count_if(F.col("wind") > F.col("_q")[i] + 1e-9)
    return (wind.join(bounds, "lake_id").groupBy("lake_id", period_end(F.col("day"), "season").alias("season_end"))
            .agg(under(0).alias("under_q20"), under(1).alias("under_q40"), over(2).alias("over_q60"),
                 over(3).alias("over_q80")))


def phosphorus_status_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phosphorus status of each lake season with the wetness of the previous
    season and of the current winter."""
    months = stored_weather_months(spark, data_dir)
    seasons = common.lake_seasons(spark, data_dir, months)
    w = ordered(["lake_id"], "season_end")
    with_prev = seasons.select("lake_id", "season_end", "season", "tp",
                               F.lag("pptn", 1).over(w).alias("prev_pptn"))
    winter = lake_winter(months, "pptn_sum", "winter_pptn")
    return (with_prev.filter(F.col("tp").isNotNull())
            .withColumn("year", F.year("season_end"))
            .join(winter, ["lake_id", "year"], "left")
            .select("lake_id", "season_end", "season", "tp",
                    classify_status("tp", STATUS_BOUNDS["tp"]).alias("status"),
                    "prev_pptn", "winter_pptn"))


def seasonal_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm or cold, and inside or outside the May-October growing season."""
    seasons = common.lake_seasons(spark, data_dir)
    return seasons.select("lake_id", "season_end",
                          two_class("temp", 11.0).alias("temp_class"),
                          growing_season("season_end").alias("growing"))


def lag_lead_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next season values within each lake's season sequence."""
    seasons = common.lake_seasons(spark, data_dir)
    cols = lag_lead(seasons, ["lake_id"], "season_end", ["tp", "chla", "temp", "pptn"])
    return seasons.select("lake_id", "season_end", *cols)


def trailing_precip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation sums over the previous 2-6 months and temperature means
    over the previous 2-3 months, the current month excluded."""
    months = common.lake_monthly(spark, data_dir)
    k = ["lake_id"]
    cols = ([trailing(k, "month_end", "pptn", n, "sum").alias(f"pptn_prev_{n}") for n in range(2, 7)]
            + [trailing(k, "month_end", "temp", n, "mean").alias(f"temp_prev_{n}") for n in (2, 3)])
    return months.select("lake_id", "month_end", *cols)


def year_season_matrix(spark: SparkSession, data_dir: str, months: DataFrame | None = None) -> DataFrame:
    """One row per lake and year with early-summer (_es, May-July) and
    late-summer (_ls, August-October) values and the winter precipitation."""
    if months is None:
        months = stored_weather_months(spark, data_dir)
    seasons = (common.lake_seasons(spark, data_dir, months)
               .filter(F.col("season").isin("summ", "aut"))
               .withColumnRenamed("cyano_mm3_l", "cyano")
               .withColumn("year", F.year("season_end")))
    aggs = []
    for m in YEAR_SEASON_MEASURES:
        for season, suffix in (("summ", "es"), ("aut", "ls")):
            aggs.append(F.max(F.when(F.col("season") == season, F.col(m))).alias(f"{m}_{suffix}"))
    wide = seasons.groupBy("lake_id", "year").agg(*aggs)
    winter = lake_winter(months, "pptn_sum", "winter_pptn")
    ordered_cols = [f"{m}_{s}" for m in YEAR_SEASON_MEASURES for s in ("es", "ls")]
    return (wide.join(winter, ["lake_id", "year"], "left")
            .select("lake_id", F.col("year").cast("int").alias("year"), *ordered_cols,
                    "winter_pptn"))


def discretize_fixed_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered class labels of the year-by-season values at fixed bounds; a
    value on a bound goes to the upper class."""
    ys = year_season_matrix(spark, data_dir)
    return ys.select("lake_id", "year",
                     *[discretize(c, b).alias(c) for c, b in FIXED_BOUNDS.items()])


def label_levels(spark: SparkSession, bounds: dict = FIXED_BOUNDS) -> DataFrame:
    """The (variable, level, ordinal) table of a set of class bounds."""
    rows = [(var, lab, i) for var, b in bounds.items() for i, lab in enumerate(labels_for(b))]
    return spark.createDataFrame(rows, "variable string, level string, ordinal int")


def encode_label_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the fixed-bound labels with their 0-based ordinal ranks."""
    labels = discretize_fixed_bounds(spark, data_dir)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("label"),
                 ordinal_rank(v, labels_for(b)).alias("rank"))
        for v, b in FIXED_BOUNDS.items()]))
    return (labels.select("lake_id", "year", stacked.alias("_s"))
            .select("lake_id", "year", "_s.variable", "_s.label", "_s.rank"))


def discretize_terciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """L/M/H at the 0.333 and 0.667 quantiles pooled over both summer seasons
    and all lakes, so early and late summer share class bounds."""
    ys = year_season_matrix(spark, data_dir)
    measures = ["tp", "chla", "colour", "cyano"]
    pooled = ys.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("m"), F.col(f"{m}_{s}").alias("v"))
        for m in measures for s in ("es", "ls")])).alias("_p")).select(
        "_p.m", F.round("_p.v", BOUND_DECIMALS).alias("v"))
    qs = pooled_quantiles(pooled.filter(F.col("v").isNotNull()), "m", "v", (0.333, 0.667), "b")
    # One row per measure pivoted to a single row of bounds: a size-bounded
    # broadcast joined on a constant key.
    bounds = qs.groupBy().pivot("m", measures).agg(F.first("b")).withColumn("_k", F.lit(0))
    joined = ys.withColumn("_k", F.lit(0)).join(F.broadcast(bounds), "_k")
    out = []
    for m in measures:
        b1, b2 = F.round(F.col(m)[0], BOUND_DECIMALS), F.round(F.col(m)[1], BOUND_DECIMALS)
        for s in ("es", "ls"):
            v = F.round(F.col(f"{m}_{s}"), BOUND_DECIMALS)
            lab = (F.when(v.isNull(), F.lit(None).cast("string")).when(v < b1, "L")
                   .when(v < b2, "M").otherwise("H"))
            out.append(lab.alias(f"{m}_{s}"))
    return joined.select("lake_id", "year", *out)


def status_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake seasons per status class of phosphorus, chlorophyll and cyanobacteria."""
    seasons = common.lake_seasons(spark, data_dir)
    spec = [("tp", "tp"), ("chla", "chla"), ("cyano", "cyano_mm3_l")]
    st = seasons.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("variable"),
                 classify_status(col, STATUS_BOUNDS[name]).alias("status"))
        for name, col in spec])).alias("_s")).select("_s.variable", "_s.status")
    return (st.filter(F.col("status").isNotNull()).groupBy("variable", "status")
            .agg(F.count(F.lit(1)).alias("n")))


def drop_sparsest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake, drop the two monthly features with most gaps (ties by name)
    and count the months complete for chlorophyll and the remaining five."""
    feats = ["tp", "colour", "cyano_mm3_l", "temp", "wind", "pptn", "q"]
    months = common.lake_monthly(spark, data_dir)
    nulls = (months.groupBy("lake_id")
             .agg(*[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in feats]))
    long = nulls.select("lake_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("n_null")) for f in feats]))
        .alias("_f")).select("lake_id", "_f.feature", "_f.n_null")
    w = Window.partitionBy("lake_id").orderBy(F.desc("n_null"), F.asc("feature"))
    top = (long.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
           .groupBy("lake_id")
           .agg(F.sort_array(F.collect_list(F.struct("_r", "feature"))).alias("_d"))
           .select("lake_id", F.col("_d.feature").alias("dropped")))
    present = F.col("chla").isNotNull()
    for f in feats:
        present = present & (F.col(f).isNotNull() | F.array_contains("dropped", f))
    return (months.join(top, "lake_id")
            .groupBy("lake_id", "dropped")
            .agg(F.count(F.when(present, 1)).alias("n_complete"))
            .select("lake_id", "dropped", "n_complete"))


def previous_growing_season(spark: SparkSession, data_dir: str, months: DataFrame | None = None) -> DataFrame:
    """Mean of last year's early- and late-summer season means per lake-year."""
    seasons = common.lake_seasons(spark, data_dir, months).withColumn("year", F.year("season_end"))
    meas = [("tp", "tp_prev"), ("chla", "chla_prev"), ("colour", "colour_prev"),
            ("cyano_mm3_l", "cyano_prev")]
    grow = F.col("season").isin("summ", "aut")
    per_year = (seasons.groupBy("lake_id", "year")
                .agg(*[F.avg(F.when(grow, F.col(m))).alias(o) for m, o in meas]))
    years = (seasons.groupBy("lake_id").agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
             .select("lake_id", F.explode(F.sequence("y0", "y1")).alias("year")))
    prev = per_year.withColumn("year", F.col("year") + 1)
    return (years.join(prev, ["lake_id", "year"], "left")
            .select("lake_id", F.col("year").cast("int").alias("year"), *[o for _, o in meas]))
