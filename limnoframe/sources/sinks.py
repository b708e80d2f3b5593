"""Table sinks: partitioned Parquet and CSV writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                fmt: str = "parquet", mode: str = "error") -> str:
    """Write ``df`` to ``path``, optionally partitioned by columns.

    Rows are gathered by the partition columns first, so that there are few files
    per value; a value with very many rows is still spread over several tasks.
    An existing path is left alone and raises an error, unless ``mode`` says else.
    """
    writer_df = df.hint("rebalance", *(F.col(c) for c in partition_by)) if partition_by else df
    w = writer_df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.parquet(path)
    return path
