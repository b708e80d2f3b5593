"""Dated CSV series with mixed date formats, one site per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from .sinks import write_table

DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The date by the first format that fits; a midnight time is ignored."""
    bare = F.regexp_replace(F.trim(text), r"\s+00:00:00$", "")
    return F.coalesce(*[F.try_to_date(bare, f) for f in formats])


def write_site_csv(df: DataFrame, path: str, site: str) -> str:
    """Write a folder of CSV files per value of ``site``, in place of an earlier
    export. NULLs are empty fields, and numbers read back as the same value."""
    return write_table(df, path, [site], fmt="csv", mode="overwrite")


def read_site_csv(spark: SparkSession, path: str, like: StructType) -> DataFrame:
    """Read such an export back with the columns and types of ``like``; dates may
    have any of :data:`DATE_FORMATS`."""
    text = StructType([StructField(f.name, StringType()) for f in like])
    rows = spark.read.option("header", True).option("enforceSchema", False).schema(text).csv(path)
    return rows.select(*((parse_date(F.col(f.name)) if isinstance(f.dataType, DateType) else F.col(f.name).cast(f.dataType))
                         .alias(f.name) for f in like))


def read_series_csv(spark: SparkSession, path: str, date_col: str = "Date",
                    date_formats: Sequence[str] = DATE_FORMATS, schema: str | None = None) -> DataFrame:
    """Read a folder of dated CSV files: the first date format that parses
    wins, empty fields are missing, and the site is the file name without
    its extension."""
    r = spark.read.option("header", True).option("emptyValue", None)
    r = r.schema(schema) if schema else r.option("inferSchema", False)
    df = r.csv(path)
    parsed = parse_date(F.col(f"`{date_col}`"), date_formats)
    site = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    others = [c for c in df.columns if c != date_col]
    return df.select(site.alias("site"), parsed.alias("date"),
                     *[F.col(f"`{c}`").try_cast("double").alias(c) for c in others])
