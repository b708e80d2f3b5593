"""Station register ingest: names, buffers and search boxes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..session import ship_package
from .sinks import write_table

NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NUM = r"\s*([+-]?[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?)\s*"
BOX_RE = rf"^\s*BOX\({NUM}\s{NUM},{NUM}\s{NUM}\)\s*$"


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form (Spark has no built-in normaliser)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def parse_number(c) -> F.Column:
    """A trimmed decimal number in plain, decimal-point or exponent form, else NULL."""
    t = F.trim(c)
    return F.when(t.rlike(NUMBER_RE), t.try_cast("double"))


def parse_box(c) -> list[F.Column]:
    """The four numbers of ``BOX(west south,east north)``; NULLs unless well formed."""
    parts = [F.regexp_extract(c, BOX_RE, i) for i in range(1, 5)]
    nums = [F.when(c.rlike(BOX_RE), p.try_cast("double")) for p in parts]
    w, s, e, n = nums
    ok = (w < e) & (s < n)
    return [F.when(ok, x) for x in nums]


def normalize_stations(stations: DataFrame) -> DataFrame:
    """Clean every station row: NFC names with single spaces, numeric buffer,
    and the limits box used only when the buffer is not a number."""
    ship_package(stations.sparkSession)
    name = F.regexp_replace(F.trim(nfc(F.col("station_name"))), r"\s+", " ")
    buffer_m = parse_number(F.col("buffer"))
    box = parse_box(F.col("limits"))
    box = [F.when(buffer_m.isNull(), b) for b in box]
    return stations.select(
        "station_id",
        name.alias("station_name"),
        "kind", "lake_id", "longitude", "latitude", "epsg",
        buffer_m.alias("buffer_m"),
        box[0].alias("box_west"), box[1].alias("box_south"),
        box[2].alias("box_east"), box[3].alias("box_north"),
        "outlet_cell_id", "merge_into",
    )


CLEAN_COLUMNS = ["station_id", "station_name", "kind", "lake_id", "longitude", "latitude",
                 "buffer_m", "box_west", "box_south", "box_east", "box_north",
                 "outlet_cell_id", "merge_into"]


def ingest_stations(stations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the register into clean rows (EPSG:4326) and quarantined rows."""
    norm = normalize_stations(stations)
    clean = norm.filter(F.col("epsg") == 4326).select(*CLEAN_COLUMNS)
    quarantine = stations.filter(F.col("epsg") != 4326).withColumn(
        "reason", F.format_string("epsg %d is not 4326", F.col("epsg")))
    return clean, quarantine


def write_stations(stations: DataFrame, out_dir: str) -> dict[str, str]:
    clean, quarantine = ingest_stations(stations)
    return {
        "clean": write_table(clean, f"{out_dir}/stations"),
        "quarantine": write_table(quarantine, f"{out_dir}/stations_quarantine"),
    }
