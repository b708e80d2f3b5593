"""A keyed Parquet table that takes upserts as new folders of rows.

A commit names the folders that make up the table and appears at once, by a rename.
Stopping a job at any point therefore leaves the table as the last commit had it.
Readers keep the latest row of each key; a compaction does so once for all, so a table
that is one merged folder is read as it lies."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` per key, as one aggregation with
    map-side partial aggregation (no window over all rows). Rows tied on
    ``order`` are resolved deterministically by the remaining columns."""
    rest = [c for c in cols if c not in keys and c != order]
    packed = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("_m")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in [order] + rest]).select(*cols)


class KeyedTable:
    """Table in the folder ``path`` with one row per ``keys``: that with the greatest
    ``order``. One writer at a time."""

    #: Upserts after which the folders are merged into one.
    COMPACT_AFTER = 32
    #: Folders named so hold one row per key.
    MERGED = "merged"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: str, schema: str):
        self.spark, self.path = spark, path
        self.keys, self.order, self.schema = list(keys), order, schema
        self._made: list[str] = []
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> list[str]:
        folder = self._path(os.path.join(self.path, "commits"))
        found = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        return sorted(n for n in found if n.endswith(".json"))

    def state(self) -> dict:
        """The last commit: its ``folders`` and the ``marker`` stored with it."""
        commits = self._commits()
        if not commits:
            return {"folders": [], "marker": None}
        stream = self._fs.open(self._path(os.path.join(self.path, "commits", commits[-1])))
        text = bytes(stream.readAllBytes()).decode()
        stream.close()
        return json.loads(text)

    def commit(self, folders: Sequence[str], marker: str | None = None) -> None:
        """Make ``folders``, given relative to the table, its whole content."""
        commits = self._commits()
        number = int(commits[-1].removesuffix(".json")) + 1 if commits else 0
        target = os.path.join(self.path, "commits", f"{number:09d}.json")
        draft = self._path(f"{target}.{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps({"folders": list(folders), "marker": marker}).encode()))
        stream.close()
        if not self._fs.rename(draft, self._path(target)):
            raise RuntimeError(f"another writer has taken commit {number} of {self.path}")
        # Only commits of this run are cleared away, once a newer one is in place.
        for old in self._made:
            self._fs.delete(self._path(old), False)
        self._made = [target]

    def _write(self, rows: DataFrame, kind: str, partition_by: Sequence[str] = ()) -> str:
        folder = f"{kind}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(os.path.join(self.path, folder))
        return folder

    def write(self, rows: DataFrame, partition_by: str | None = None) -> str:
        """Store ``rows`` in a new folder, which counts only once it is committed."""
        by = [partition_by] if partition_by else []
        return self._write(rows.hint("rebalance", *(F.col(c) for c in by)), "rows", by)

    def upsert(self, batch: DataFrame) -> None:
        state = self.state()
        self.commit([*state["folders"], self.write(batch.select(*self._columns()))], state["marker"])
        if len(state["folders"]) >= self.COMPACT_AFTER:
            self.compact()

    def compact(self) -> None:
        """Store the latest row of each key in one folder and read only that from now on."""
        state = self.state()
        if len(state["folders"]) > 1:
            # Gathered by key already, so the rows need no further shuffle.
            self.commit([self._write(self.read(), self.MERGED)], state["marker"])

    def _columns(self) -> list[str]:
        return [c.split()[0] for c in self.schema.split(", ")]

    def read(self) -> DataFrame:
        folders = self.state()["folders"]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*(os.path.join(self.path, f) for f in folders))
        if len(folders) == 1 and folders[0].startswith(f"{self.MERGED}-"):
            return rows
        return latest_per_key(rows, self.keys, self.order, self._columns())
