"""Steps that several text operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limnoframe.session import new_work_dir


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from stored rows: lost executors do not repeat the
    work before them, and joins see plain scans, whose skewed partitions Spark
    can split. Columns that a later step does not use are not read again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: list[str], order: list[str], name: str,
                buckets: int) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each group, in no global order.

    A group may hold most of the rows, so it is split into ``buckets`` parts by
    a hash of ``order``; each part is numbered on its own and shifted by the
    sizes of the parts before it. The table of sizes has at most groups x
    buckets rows and is broadcast: callers pass groups of a fixed number. Rows
    equal in ``order`` share a part and take its numbers in any order.
    """
    part, shift = f"{name}__part", f"{name}__shift"
    split = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    sizes = (split.groupBy(*group, part).agg(F.count(F.lit(1)).alias("size"))
             .select(*group, part, F.coalesce(F.sum("size").over(before), F.lit(0)).alias(shift)))
    within = F.row_number().over(Window.partitionBy(*group, part).orderBy(*order)) - 1
    return (split.withColumn(name, within)
            .join(F.broadcast(sizes), [*group, part])
            .withColumn(name, (F.col(name) + F.col(shift)).cast("long"))
            .drop(part, shift))
