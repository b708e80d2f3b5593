"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when
    it is unset (a local session, as in tests) is a fresh local folder taken
    and registered, so later calls in the session reuse it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="limnoframe-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique sub-folder of the shared checkpoint folder for one run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    Used by iterative jobs so that plans do not grow with the number of rounds
    and lost executors do not force recomputation from the start.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    # Persisted first, so the checkpoint write reads the computed rows instead
    # of evaluating the plan a second time.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    Jobs with pandas UDFs call this once; it zips the installed package and
    hands it to ``addPyFile`` (the programmatic form of ``--py-files``), unless
    the workers can already import it.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="limnoframe-py-"), "limnoframe.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.join("limnoframe", os.path.relpath(full, pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)


def materialize(df: DataFrame, round_no: int, previous: DataFrame | None = None,
                checkpoint_every: int = 4) -> DataFrame:
    """Materialise one round of an iterative job.

    Every ``checkpoint_every`` rounds the result is checkpointed to the shared
    folder (lineage cut, survives executor loss); in between it is persisted
    and counted, so each round costs one job. The previous round is released.
    """
    from pyspark import StorageLevel

    if round_no % checkpoint_every == 0:
        out = cut_lineage(df)
    else:
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
    if previous is not None:
        previous.unpersist()
    return out


# Rows of a stored table that one task takes, where its memory grows with them.
ROWS_PER_TASK = 200_000


def tasks_for(table: DataFrame) -> int:
    """Number of tasks among which to share the rows of a stored table. Sizes of Parquet
    files say little about it, as repeated values take next to no space there; the count
    comes from the files' footers."""
    return max(2 * table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def spread_groups(df: DataFrame, *keys: str, per_core: int = 2) -> DataFrame:
    """Hash-partition ``df`` by group keys over all cores.

    Grouped pandas jobs whose input is small but whose work per group is heavy
    (model fits) would otherwise be coalesced by adaptive execution into one
    task. An explicit partition count is kept, and the following grouping on
    the same keys reuses this partitioning without another shuffle.
    """
    n = max(1, df.sparkSession.sparkContext.defaultParallelism * per_core)
    return df.repartition(n, *keys)
