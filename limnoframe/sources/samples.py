"""Lake lab result ingest: mixed date formats, re-analyses and copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import clean_double, mask_above
from .daily import latest_per_key
from .sinks import write_table

MEASURES = ["colour", "chla", "tp", "ss_min", "ss", "toc", "tdp"]
SS_LIMIT = 25.0
CLEAN_COLUMNS = ["station_id", "source", "sample_date", *MEASURES, "cyano_mm3_l", "loaded_at"]
CLEAN_SCHEMA = ("station_id long, source string, sample_date date, "
                + "".join(f"{m} double, " for m in MEASURES) + "cyano_mm3_l double, loaded_at timestamp")


def parse_sample_date(c) -> F.Column:
    """ISO ``yyyy-MM-dd`` or ``dd/MM/yyyy``, trimmed and without a trailing
    midnight time; impossible or junk text gives NULL."""
    t = F.regexp_replace(F.trim(c), r"\s+00:00:00$", "")
    iso = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    eu = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, eu)


def parsed_samples(lake_samples: DataFrame) -> DataFrame:
    return lake_samples.withColumn("_date", parse_sample_date(F.col("sample_date")))


def quarantined_samples(lake_samples: DataFrame) -> DataFrame:
    """Rows whose date cannot be read, with the original text."""
    return (parsed_samples(lake_samples).filter(F.col("_date").isNull())
            .drop("_date").withColumn("reason", F.lit("unreadable sample_date")))


def readable_samples(lake_samples: DataFrame) -> DataFrame:
    """Every row with a readable date: NaN as NULL, suspended solids above 25 mg/l
    masked, cyanobacteria in mm3/l."""
    p = parsed_samples(lake_samples).filter(F.col("_date").isNotNull())
    return p.select(
        "station_id", "source", F.col("_date").alias("sample_date"),
        *[clean_double(m).alias(m) for m in MEASURES if m != "ss"],
        mask_above(clean_double("ss"), SS_LIMIT).alias("ss"),
        (clean_double("cyano_biovol") / 1000.0).alias("cyano_mm3_l"),
        "loaded_at")


def clean_lake_samples(lake_samples: DataFrame) -> DataFrame:
    """:func:`readable_samples` with only the latest re-analysis of a station, source
    and date."""
    return latest_per_key(readable_samples(lake_samples), ["station_id", "source", "sample_date"], "loaded_at",
                          CLEAN_COLUMNS)


def chem_samples(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("source") == "chem")


def ingest_lake_samples(lake_samples: DataFrame, out_dir: str) -> dict[str, str]:
    return {
        "clean": write_table(clean_lake_samples(lake_samples), f"{out_dir}/lake_samples_clean"),
        "quarantine": write_table(quarantined_samples(lake_samples),
                                  f"{out_dir}/lake_samples_quarantine"),
    }
