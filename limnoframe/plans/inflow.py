"""What reaches a lake from around it: weather over its own catchment, water from
the lakes above it and phosphorus carried by its rivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.geo import nearest_outlet, next_outlets
from ..operators.periods import period_calendar
from ..operators.windows import fill_one_period
from ..session import cut_lineage, read_table
from . import common
from .geo import catchment_cell_weights, catchment_weather
from .stations import river_flux

#: Daily weather this close to a limit counts as on it.
ON_LIMIT = 1e-9
#: Months with a load that a winter needs for a total.
LEAST_WINTER_MONTHS = 4
WINTER_START, WINTER_END = 10, 3
MEASURES = ["tp", "chla", "colour"]


def _lakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.stations_raw(spark, data_dir).where("kind = 'lake'")


def lake_matrix_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weather over each lake's catchment, from the grid, beside the lake's
    chemistry. Months without samples or without weather keep their row."""
    lakes = _lakes(spark, data_dir).select("station_id").distinct()
    catchments = (read_table(spark, data_dir, "catchment_shapes").select("catchment_id", "station_id").distinct()
                  .join(lakes, "station_id", "left_semi").withColumnRenamed("station_id", "lake_id"))
    weights = catchment_cell_weights(spark, data_dir).join(catchments, "catchment_id", "left_semi")
    daily = catchment_weather(spark, data_dir, weights)
    rain, temp = (F.when(F.col("variable") == v, F.col("value")) for v in ("RR", "TG"))
    days = lambda event, known, name: F.when(F.count(known) > 0, F.count_if(event)).alias(name)
    weather = daily.groupBy("catchment_id", F.last_day("day").alias("month_end")).agg(
        F.sum(rain).alias("pptn"), F.avg(temp).alias("temp"),
        days(rain > ON_LIMIT, rain, "rain_days"), days(rain > common.INTENSE_RAIN + ON_LIMIT, rain, "intense_days"),
        days(temp < -ON_LIMIT, temp, "frost_days"))
    chemistry = common.lake_chemistry(spark, data_dir, "month")
    return (catchments.join(chemistry, "lake_id").join(weather, ["catchment_id", "month_end"], "left")
            .select("catchment_id", "lake_id", "month_end", "pptn", "temp", "rain_days", "intense_days", "frost_days",
                    "chla", "tp", "colour", "cyano_mm3_l"))


def lake_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lake_id, upstream_id) of every lake and the lakes that drain into it with no
    other lake in between. Lakes that share an outlet cell don't drain into each other."""
    flow = read_table(spark, data_dir, "flow_links").select("cell_id", "downstream_id")
    outlets = cut_lineage(_lakes(spark, data_dir).select("station_id", F.col("outlet_cell_id").alias("cell_id")).distinct()
                          .join(flow, "cell_id", "left_semi"))
    below = next_outlets(flow, nearest_outlet(flow, outlets.select("cell_id")))
    return (below.join(outlets.select(F.col("cell_id").alias("o"), F.col("station_id").alias("upstream_id")), "o")
            .join(outlets.select(F.col("cell_id").alias("o2"), F.col("station_id").alias("lake_id")), "o2")
            .select("lake_id", "upstream_id"))


def upstream_features(spark: SparkSession, data_dir: str, pairs: DataFrame) -> DataFrame:
    """Monthly chemistry of the lakes directly above each lake: of the month, the month
    before and the summer of the year before."""
    chem = cut_lineage(common.chem(spark, data_dir).select(F.col("station_id").alias("upstream_id"), "sample_date", *MEASURES))
    means = lambda suffix: [F.avg(m).alias(f"{m}{suffix}") for m in MEASURES]
    key = ["upstream_id", "month_end"]
    months = chem.groupBy("upstream_id", F.last_day("sample_date").alias("month_end")).agg(*means(""))
    before = months.select("upstream_id", F.last_day(F.add_months("month_end", 1)).alias("month_end"),
                           *(F.col(m).alias(f"{m}_lag1") for m in MEASURES))
    summer = (chem.where(F.month("sample_date").between(6, 8))
              .groupBy("upstream_id", (F.year("sample_date") + 1).alias("year")).agg(*means("_summer")))
    spans = (chem.groupBy(F.col("upstream_id").alias("lake_id"))
             .agg(F.min("sample_date").alias("first"), F.max("sample_date").alias("last")))
    calendar = period_calendar(spans, ["lake_id"], "first", "last", "month", "month_end")
    return (pairs.join(calendar, "lake_id").withColumn("year", F.year("month_end"))
            .join(months, key, "left").join(before, key, "left").join(summer, ["upstream_id", "year"], "left")
            .select("lake_id", "upstream_id", "month_end", *MEASURES, *(f"{m}_lag1" for m in MEASURES),
                    "tp_summer", "chla_summer"))


def winter_year(day) -> F.Column:
    """Year in which the October-March winter of ``day`` ends, NULL in summer."""
    return F.when(F.month(day) >= WINTER_START, F.year(day) + 1).when(F.month(day) <= WINTER_END, F.year(day))


def winter_phosphorus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phosphorus that rivers carry into each lake from October to March, in kg, beside
    the lake's phosphorus of the summer after.

    A month counts only if phosphorus was measured in it. Single missing months take
    the load of a neighbour, and a river needs four months of a winter."""
    rivers = common.stations_raw(spark, data_dir).where("kind = 'river' and lake_id is not null").select("station_id", "lake_id")
    series = cut_lineage(common.station_series(spark, data_dir, ["q", "tp"], rivers))
    key = ["station_id", "month_end"]
    measured = (series.where("variable = 'tp' and value is not null")
                .select("station_id", F.last_day("day").alias("month_end")).distinct().withColumn("measured", F.lit(True)))
    months = (river_flux(series).groupBy("station_id", F.last_day("day").alias("month_end"))
              .agg(F.sum("flux_kg_day").alias("flux"), F.min("day").alias("first"), F.max("day").alias("last"))
              .join(measured, key, "left").withColumn("load", F.when(F.col("measured"), F.col("flux"))))
    spans = months.groupBy("station_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    calendar = period_calendar(spans, ["station_id"], "first", "last", "month", "month_end")
    filled = (calendar.join(months.select(*key, "load", F.lit(True).alias("seen")), key, "left")
              .withColumn("winter_year", winter_year("month_end"))
              .withColumn("load", fill_one_period(["station_id"], "month_end", "load", F.col("winter_year"))))
    winters = (filled.where("winter_year is not null").groupBy("station_id", "winter_year")
               .agg(F.when(F.count("load") >= LEAST_WINTER_MONTHS, F.sum("load")).alias("load"), F.count("seen").alias("seen"))
               .where("seen > 0"))
    lakes = (winters.join(rivers, "station_id").groupBy("lake_id", "winter_year")
             .agg(F.sum("load").alias("load_kg"), F.count("load").alias("n_rivers")))
    summer = (common.chem(spark, data_dir).where(F.month("sample_date").between(6, 8))
              .groupBy(F.col("station_id").alias("lake_id"), F.year("sample_date").alias("winter_year"))
              .agg(F.avg("tp").alias("tp_summer")))
    return (lakes.join(summer, ["lake_id", "winter_year"], "left")
            .select("lake_id", "winter_year", "load_kg", "n_rivers", "tp_summer"))
