"""Jobs over the clean lake lab samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import STATUS_BOUNDS, classify_status
from ..sources.samples import MEASURES
from . import common

COLOUR_UNRELIABLE_UNTIL = dt.date(1982, 8, 1)
ALT_COLOUR_YEARS = (1999, 2012)
PAIR_MEASURES = ["colour", "chla", "tp", "toc", "tdp"]


def ingest_lake_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lab results: readable dates, latest re-analysis, masked outliers."""
    return common.samples(spark, data_dir)


def mask_unreliable_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chem samples with colour blanked up to and including 1982-08-01."""
    c = common.chem(spark, data_dir)
    colour = F.when(F.col("sample_date") > F.lit(COLOUR_UNRELIABLE_UNTIL), F.col("colour"))
    return c.select("station_id", "sample_date", colour.alias("colour"), "tp", "chla")


def lake_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status class of each chem and cyanobacteria sample."""
    s = common.samples(spark, data_dir).filter(F.col("source").isin("chem", "cyano"))
    return s.select("station_id", "source", "sample_date",
                    classify_status("tp", STATUS_BOUNDS["tp"], derived=False).alias("tp_status"),
                    classify_status("chla", STATUS_BOUNDS["chla"], derived=False).alias("chla_status"),
                    classify_status("cyano_mm3_l", STATUS_BOUNDS["cyano"], derived=False).alias("cyano_status"))


def splice_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """One colour series: the second instrument in 1999-2012, the main record
    otherwise, with no cross-filling between them."""
    s = common.samples(spark, data_dir).filter(F.col("colour").isNotNull())
    y = F.year("sample_date")
    inside = y.between(*ALT_COLOUR_YEARS)
    keep = ((F.col("source") == "colour_alt") & inside) | ((F.col("source") == "chem") & ~inside)
    return s.filter(keep).select(F.col("station_id").alias("lake_id"), "sample_date",
                                 "colour", "source")


def paired_colour_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates from 1999 on which both colour instruments read the same lake."""
    s = (common.samples(spark, data_dir)
         .filter((F.col("sample_date") >= F.lit(dt.date(1999, 1, 1))) & F.col("colour").isNotNull()))
    main = s.filter(F.col("source") == "chem").select(
        F.col("station_id").alias("lake_id"), "sample_date", F.col("colour").alias("colour_main"))
    alt = s.filter(F.col("source") == "colour_alt").select(
        F.col("station_id").alias("lake_id"), "sample_date", F.col("colour").alias("colour_alt"))
    return main.join(alt, ["lake_id", "sample_date"])


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present counts per lake and measure over clean chem samples."""
    c = common.chem(spark, data_dir)
    per = c.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(m).alias(m) for m in MEASURES])
    long = per.select("station_id", "_rows", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("n_present")) for m in MEASURES]))
        .alias("_m"))
    return long.select("station_id", F.col("_m.measure").alias("measure"),
                       (F.col("_rows") - F.col("_m.n_present")).alias("n_missing"),
                       F.col("_m.n_present").alias("n_present"),
                       ((F.col("_rows") - F.col("_m.n_present")) / F.col("_rows")).alias("share_missing"))


def pairwise_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, Pearson r and slope of every ordered pair of lake measures."""
    c = common.chem(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(PAIR_MEASURES) for b in PAIR_MEASURES[i + 1:]]
    long = c.select("station_id", F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in pairs])).alias("_p")).select("station_id", "_p.*")
    both = long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    agg = both.groupBy("station_id", "a", "b").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    r = F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    grid = c.select("station_id").distinct().select(
        "station_id", F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                                          for a, b in pairs])).alias("_p")).select("station_id", "_p.*")
    return (grid.join(agg, ["station_id", "a", "b"], "left")
            .select("station_id", "a", "b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    r.alias("r"), slope.alias("slope")))


def previous_summer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last year's June-August sample means per lake-year, with status classes."""
    c = common.chem(spark, data_dir).withColumn("year", F.year("sample_date"))
    summer = F.month("sample_date").between(6, 8)
    per_year = (c.groupBy(F.col("station_id").alias("lake_id"), "year")
                .agg(*[F.avg(F.when(summer, F.col(m))).alias(f"{m}_prev")
                       for m in ("tp", "chla", "colour")]))
    years = (c.groupBy(F.col("station_id").alias("lake_id"))
             .agg(F.min("year").alias("y0"), F.max("year").alias("y1"))
             .select("lake_id", F.explode(F.sequence("y0", "y1")).alias("year")))
    prev = per_year.withColumn("year", F.col("year") + 1)
    return (years.join(prev, ["lake_id", "year"], "left")
            .select("lake_id", F.col("year").cast("int").alias("year"),
                    "tp_prev", "chla_prev", "colour_prev",
                    classify_status("tp_prev", STATUS_BOUNDS["tp"]).alias("tp_status_prev"),
                    classify_status("chla_prev", STATUS_BOUNDS["chla"]).alias("chla_status_prev")))
