"""Full modelling matrices per lake: the monthly and the seasonal feature
tables that feed the forests, trees and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import STATUS_BOUNDS, classify_status, growing_season
from ..operators.periods import period_end
from ..operators.windows import lag_lead, trailing
from ..session import cut_lineage
from . import common
from .lake import lake_wind_days, lake_winter, stored_weather_months
from .samples import previous_summer

EVENT_DAYS = ["rain_days", "intense_days", "subzero_days"]
WIND_DAYS = ["under_q20", "under_q40", "over_q60", "over_q80"]
SUMS = ["pptn", "pet", *EVENT_DAYS]
MEANS = ["chla", "tp", "colour", "cyano_mm3_l", "temp", "wind", "q", "river_tp"]
#: Measures that must not explain a target, as they follow from it.
EXCLUDED = {"tp": ("chla", "colour", "cyano"), "chla": ("cyano",), "colour": ("chla", "cyano"), "cyano": ()}
TARGETS = {"chla": "chla", "tp": "tp", "cyano": "cyano_mm3_l", "colour": "colour"}


def _weather_extras(months: DataFrame, freq: str, out: str) -> DataFrame:
    """Event days, evaporation and river phosphorus per lake and period."""
    return (months.groupBy("lake_id", period_end(F.col("month_end"), freq).alias(out))
            .agg(*[F.sum(c).alias(c) for c in EVENT_DAYS], F.sum("pet_sum").alias("pet"),
                 F.try_divide(F.sum("river_tp_sum"), F.sum("river_tp_n")).alias("river_tp")))


def _winter_sums(df: DataFrame, order: str, cols: list[str], start_month: int, min_periods: int) -> DataFrame:
    """Sum of each column over the winter (start month to March/April, labelled
    by its end year) attached to every row of the winter's end year. A winter with
    fewer than ``min_periods`` known months has none."""
    m = F.month(order)
    wy = F.when(m >= start_month, F.year(order) + 1).when(m <= (start_month + 5) % 12, F.year(order))
    sums = (df.withColumn("_wy", wy).filter(F.col("_wy").isNotNull()).groupBy("lake_id", "_wy")
            .agg(*[F.when(F.count(c) >= min_periods, F.sum(c)).alias(f"{c}_winter_sum") for c in cols]))
    return df.withColumn("_wy", F.year(order)).join(sums, ["lake_id", "_wy"], "left").drop("_wy")


def monthly_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly matrix per lake: sums, means, event days, previous-month values,
    trailing windows, October-March winter sums, last summer's mean, status
    classes and the growing-season flag; the target lists mark the rows each
    response model can use."""
    months = stored_weather_months(spark, data_dir)
    m = common.lake_monthly(spark, data_dir, months).join(_weather_extras(months, "month", "month_end"),
                                                          ["lake_id", "month_end"], "left")
    k = ["lake_id"]
    cols = SUMS + MEANS
    lags = lag_lead(m, k, "month_end", cols, leads=False)
    trail = ([trailing(k, "month_end", "pptn", n, "sum").alias(f"pptn_prev_{n}") for n in range(2, 7)]
             + [trailing(k, "month_end", "temp", n, "mean").alias(f"temp_prev_{n}") for n in (2, 3)])
    wide = m.select("*", *lags, *trail)
    wide = _winter_sums(wide, "month_end", ["pptn", "rain_days", "q"], 10, 6)
    summer = (m.filter(F.month("month_end").between(6, 8)).groupBy("lake_id", F.year("month_end").alias("_y"))
              .agg(*[F.avg(c).alias(f"{c}_prev_summer") for c in ("tp", "chla", "colour")]))
    wide = (wide.withColumn("_y", F.year("month_end") - 1).join(summer, ["lake_id", "_y"], "left").drop("_y"))
    status = [classify_status(c, STATUS_BOUNDS[n]).alias(f"{n}_status")
              for n, c in (("tp", "tp"), ("chla", "chla"), ("cyano", "cyano_mm3_l"))]
    targets = F.filter(F.array(*[F.when(F.col(c).isNotNull(), F.lit(t)) for t, c in TARGETS.items()]),
                       lambda x: x.isNotNull())
    return wide.select("*", *status, growing_season("month_end", (4, 5, 6, 7, 8, 9)).alias("growing"),
                       F.month("month_end").alias("month"), targets.alias("targets"))


def seasonal_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal matrix per lake: season sums and means, event days, calm and windy
    days, previous season values, November-April winter sums and last year's
    growing-season means (mean of the May-July and August-October seasons)."""
    daily = cut_lineage(common.lake_weather(spark, data_dir))
    months = cut_lineage(common.weather_months(daily))
    s = (common.lake_seasons(spark, data_dir, months)
         .join(_weather_extras(months, "season", "season_end"), ["lake_id", "season_end"], "left")
         .join(lake_wind_days(daily), ["lake_id", "season_end"], "left"))
    wide = s.select("*", *lag_lead(s, ["lake_id"], "season_end", SUMS + MEANS + WIND_DAYS, leads=False),
                    F.year("season_end").alias("year"))
    for value, name in (("pptn_sum", "winter_pptn"), ("pet_sum", "winter_pet"), *((c, f"winter_{c}") for c in EVENT_DAYS)):
        wide = wide.join(lake_winter(months, value, name), ["lake_id", "year"], "left")
    grow = F.col("season").isin("summ", "aut")
    prev = (s.groupBy("lake_id", (F.year("season_end") + 1).alias("year"))
            .agg(*[F.avg(F.when(grow, F.col(c))).alias(f"{c}_prev_growing")
                   for c in ("tp", "chla", "colour", "cyano_mm3_l")]))
    return wide.join(prev, ["lake_id", "year"], "left").drop("year")


def target_matrix(matrix: DataFrame, target: str) -> DataFrame:
    """The rows of :func:`monthly_feature_matrix` that have the target, as ``y``, with
    all features but those that must not explain it: its own current value and
    class, and the excluded measures in any form."""
    column = TARGETS[target]
    hidden = {column, f"{target}_status", "targets"}
    families = tuple(f"{out}_" for out in EXCLUDED[target])
    features = [c for c in matrix.columns if c not in hidden and not f"{c}_".startswith(families or ("\0",))]
    keys = ["lake_id", "month_end"]
    return (matrix.where(F.col(column).isNotNull())
            .select(*keys, F.col(column).alias("y"), *(c for c in features if c not in keys)))


def monthly_target_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly modelling matrix per target: measures, their month before, last
    summer's means and trailing weather. What must not explain the target, and its
    own current value, is NULL. Rows without the target are left out."""
    m = common.lake_monthly(spark, data_dir).withColumnRenamed("cyano_mm3_l", "cyano")
    measures = ["tp", "chla", "colour", "cyano", "temp", "wind", "pptn", "q"]
    k, before = ["lake_id"], Window.partitionBy("lake_id").orderBy("month_end")
    wide = m.select(
        "lake_id", "month_end", *measures, *(F.lag(c).over(before).alias(f"{c}_lag1") for c in measures),
        *(trailing(k, "month_end", "pptn", n, "sum").alias(f"pptn_prev_{n}") for n in range(2, 7)),
        *(trailing(k, "month_end", "temp", n, "mean").alias(f"temp_prev_{n}") for n in (2, 3)))
    summer = previous_summer(spark, data_dir).select(
        "lake_id", F.col("year").alias("_year"), *(F.col(f"{c}_prev").alias(f"{c}_summer") for c in ("tp", "chla", "colour")))
    wide = wide.withColumn("_year", F.year("month_end")).join(summer, ["lake_id", "_year"], "left")
    rows = wide.withColumn("_t", F.explode(F.array(*(
        F.struct(F.lit(t).alias("target"), F.col(t).alias("y")) for t in EXCLUDED)))).where("_t.y is not null")

    def feature(name: str) -> F.Column:
        family = name.removesuffix("_lag1").removesuffix("_summer")
        hidden = [t for t, out in EXCLUDED.items() if family in out or t == name]
        return F.when(~F.col("_t.target").isin(hidden), F.col(name)).alias(name) if hidden else F.col(name)

    names = [*measures, *(f"{c}_lag1" for c in measures), *(f"{c}_summer" for c in ("tp", "chla", "colour")),
             *(f"pptn_prev_{n}" for n in range(2, 7)), "temp_prev_2", "temp_prev_3"]
    return rows.select("_t.target", "lake_id", "month_end", "_t.y", *map(feature, names))
