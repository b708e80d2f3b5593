"""Places rows in shards by weighted hash draws down a tree of regions, racks
and shards.

At each level every child draws -ln(u) / weight, with u hashed from the row's key
and the child's name, and the lowest draw wins. A child's draw does not depend on
its siblings, so a change of weights moves rows only into or out of the subtrees
whose weights changed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.common import number_rows
from limnoframe.session import read_table

#: Parts in which the rows of one shard are numbered.
NUMBER_PARTS = 1024


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def _draw(key: Column, name: str, weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + 1) * F.lit(2.0 ** -53)) / F.lit(float(weight))


def _choose(key: Column, shards: list[Shard], levels: tuple[str, ...], path: str = "") -> Column:
    if not levels:
        return F.lit(shards[0].number)
    children: dict[str, list[Shard]] = {}
    for s in shards:
        children.setdefault(f"{path}/{getattr(s, levels[0])}", []).append(s)
    below = {name: _choose(key, own, levels[1:], name) for name, own in children.items()}
    if len(children) == 1:
        return next(iter(below.values()))
    names = sorted(children)
    draws = F.array(*(_draw(key, n, sum(s.weight for s in children[n])) for n in names))
    winner = F.array_position(draws, F.array_min(draws))
    out = F
    for i, n in enumerate(names):
        out = out.when(winner == i + 1, below[n])
    return out


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to. Shards of weight 0 get
    nothing. A shard added in a region of its own takes rows only into itself;
    one added to an existing rack also draws rows into that rack's region, which
    its siblings share. Rows with a null key share one shard."""
    return _choose(key, [s for s in shards if s.weight > 0], ("region", "rack", "number")).cast("int")


def place_in_shards(df: DataFrame, key: str, shards: list[Shard]) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless number within its shard.
    Rows with equal keys go to the same shard, in neighbouring order."""
    others = [c for c in df.columns if c != key]
    return number_rows(df.withColumn("shard", shard_of(F.col(key), shards)), ["shard"],
                       [key, *others], "slot", NUMBER_PARTS)


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """``regions`` x ``racks`` x ``shards`` shards of equal weight, numbered from 0."""
    return [Shard(f"region{i // (racks * shards)}", f"rack{i // shards}", i)
            for i in range(regions * racks * shards)]


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 shards: 2 regions of 3 racks of 4 shards.
    ``grown_shard`` is the place if one more shard joins as a region of its own."""
    tree = even_tree(2, 3, 4)
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    grown = shard_of(F.col("doc_id"), [*tree, Shard("region2", "rack6", len(tree))])
    return place_in_shards(docs, "doc_id", tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"))
