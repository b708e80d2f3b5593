"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoframe.llm.common import settle


def skew_join(rows: DataFrame, per_key: DataFrame, on: str) -> DataFrame:
    """Join rows with one row per key, where one key may have most of the rows.

    Adaptive execution splits a large partition only if both sides arrive by a
    shuffle of their own. An aggregate by the key would be joined where it
    stands, hence the rebalance."""
    return rows.join(per_key.hint("rebalance"), on)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node of its component, for all
    nodes of ``edges`` (long columns ``a`` and ``b``) that are not a root.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node next to it. The rounds grow with the logarithm of the
    graph's size, and every round starts from a stored table.
    """
    def tidy(df: DataFrame) -> tuple[DataFrame, tuple]:
        out = settle(df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .where("a <> b").distinct(), "links")
        return out, tuple(out.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())

    now, state = tidy(edges)
    while state[0]:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = (skew_join(both.where("b > a"), lowest, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now, after = tidy(smaller.unionAll(lowest.select("a", F.col("m").alias("b"))))
        if after == state:
            break
        state = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
