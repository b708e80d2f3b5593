"""Joins texts whose word n-grams have a high Jaccard similarity.

Candidates come from MinHash signatures: each of several trees orders the texts by
a sequence of minima, and texts with a common prefix there meet. Prefixes are as
long as the wanted recall allows. Only texts that met are compared, exactly, and
each pair once, in the first tree that joins it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.blocks import BLOCK_CHARS, Block, mix, signed, slices
from limnoframe.llm.common import settle
from limnoframe.llm.graph import connected_components, skew_join
from limnoframe.session import read_table, ship_package

NGRAM, THRESHOLD = 5, 0.8
TREES, LONGEST_PREFIX, RECALL = 12, 8, 0.995
#: Groups of more texts are compared part by part, in separate tasks.
PART_TEXTS = 512
_COLUMNS = 4096


def prefix_length(threshold: float, trees: int = TREES, recall: float = RECALL,
                  longest: int = LONGEST_PREFIX) -> int:
    """Start from whole signatures and shorten the prefix until a pair just at
    the threshold meets in some tree with the wanted probability."""
    length = longest
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def _signatures(batches: Iterator[pa.RecordBatch], ngram: int, length: int) -> Iterator[pa.RecordBatch]:
    seeds = np.random.default_rng(0).integers(0, 1 << 63, (TREES, length, 2), np.uint64) | np.uint64(1)
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for low, high in slices(texts):
            text, grams = Block(texts[low:high]).shingles(ngram)
            has, first = np.unique(text, return_index=True)
            content = np.zeros(high - low, np.uint64)
            prefixes = np.zeros((high - low, TREES), np.uint64)
            if len(has):
                content[has] = mix(np.add.reduceat(mix(grams), first))
                for t in range(TREES):
                    prefix = np.full(len(has), t + 1, np.uint64)
                    for xor, times in seeds[t]:
                        prefix = mix(prefix * np.uint64(31) + np.minimum.reduceat((grams ^ xor) * times, first))
                    prefixes[has, t] = prefix
            none = np.ones(high - low, bool)
            none[has] = False
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), pa.array(signed(content), mask=none),
                 pa.FixedSizeListArray.from_arrays(pa.array(signed(prefixes.ravel())), TREES).cast(pa.list_(pa.int64()))],
                ["doc_id", "content", "prefixes"])


def _met_before(earlier: np.ndarray) -> np.ndarray:
    """Which texts share a prefix of an earlier tree; 0 stands for none."""
    met = np.zeros((len(earlier),) * 2, bool)
    for prefix in earlier.T:
        if prefix.any():
            met |= (prefix[:, None] == prefix) & (prefix != 0)
    return met


def _compare(text: np.ndarray, grams: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """Which of ``n`` texts are similar, as a symmetric matrix."""
    sizes = np.bincount(text, minlength=n).astype(np.float32)
    _, gram, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[gram]
    keep = shared[gram]
    text, column = text[keep], column[keep]
    order = np.argsort(column, kind="stable")
    text, column = text[order], column[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        has = np.zeros((n, _COLUMNS), np.float32)
        has[text[a:b], column[a:b] - low] = 1
        common += has @ has.T
    similar = common >= threshold * (sizes[:, None] + sizes - common) - 1e-4
    similar &= common > 0
    np.fill_diagonal(similar, False)
    return similar


def _link_groups(batches: Iterator[pa.RecordBatch], ngram: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by (prefix, low, high, doc_id); each such group is compared."""
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        out: list[list[np.ndarray]] = [[], [], []]
        block_text, block_grams = [], []
        for low, high in slices([r[5] for r in rows]):
            text, grams = Block([r[5] for r in rows[low:high]]).shingles(ngram)
            block_text.append(text + low)
            block_grams.append(grams)
        text, grams = np.concatenate(block_text), np.concatenate(block_grams)
        edges = [0, *(i for i in range(1, len(rows)) if rows[i][:3] != rows[i - 1][:3]), len(rows)]
        for a, b in zip(edges, edges[1:]):
            i, j = np.searchsorted(text, [a, b])
            similar = _compare(text[i:j] - a, grams[i:j], b - a, threshold)
            if rows[a][1] != rows[a][2]:
                part = np.array([r[4] for r in rows[a:b]])
                similar &= part[:, None] != part
            if similar.any():
                similar &= ~_met_before(np.array([r[6] for r in rows[a:b]], np.int64))
            hub = np.arange(b - a)
            while True:
                lower = np.minimum(hub, np.where(similar, hub, b - a).min(axis=1))
                if (lower == hub).all():
                    break
                hub = lower[lower]
            ids = np.array([r[3] for r in rows[a:b]], np.int64)
            for x, y in zip(out, (ids, ids[hub], similar.sum(axis=1))):
                x.append(y)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in out],
                                          ["a", "b", "n_links"])

    rows: list[tuple] = []
    chars = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if rows and row[:4] == rows[-1][:4]:
                continue
            if chars > BLOCK_CHARS and row[:3] != rows[-1][:3]:
                yield compare(rows)
                rows, chars = [], 0
            rows.append(row)
            chars += len(row[5])
    if rows:
        yield compare(rows)


def _members(prefixes: DataFrame) -> DataFrame:
    """``node``, ``prefix`` and ``earlier`` of all texts that share a prefix.

    ``prefixes`` has (node, tree, prefix). ``earlier`` lists the shared prefixes of
    the trees before, 0 where there is none. A prefix whose texts all share an
    earlier one as well joins no new pair and is left out."""
    meet = (prefixes.groupBy("prefix").agg(F.min("node").alias("hub"), F.max("node").alias("top"))
            .where("hub < top").select("prefix"))
    shared = settle(skew_join(prefixes, meet, "prefix").select("node", "tree", "prefix"), "shared-prefixes")
    own = shared.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("tree", "prefix"))).alias("own"))
    before = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.when(
        t < F.col("tree"), F.coalesce(F.try_element_at("own", t), F.lit(0))).otherwise(0).cast("long"))
    members = settle(own.select("node", "own", F.explode("own").alias("tree", "prefix"))
                     .select("node", "prefix", before.alias("earlier")), "members")
    size = members.groupBy("prefix").agg(F.count(F.lit(1)).alias("size"))
    covered = (members.select("prefix", F.explode("earlier").alias("by")).where("by <> 0")
               .groupBy("prefix", "by").agg(F.count(F.lit(1)).alias("size"))
               .join(size, ["prefix", "size"]).select("prefix").distinct())
    new = size.join(covered, "prefix", "left_anti").select("prefix")
    return skew_join(members, new, "prefix")


def similar_documents(docs: DataFrame, ngram: int = NGRAM, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` per row of
    ``docs`` (``doc_id`` a long, ``text``).

    Texts count as equal if they have the same distinct word n-grams; case and
    punctuation do not matter. ``n_copies`` has the rows equal to this one,
    itself included; ``n_links`` the different texts with a similarity of at
    least ``threshold``. Texts joined by a chain of links form a class, named
    after its smallest ``doc_id``. A text of fewer than ``ngram`` words is one
    n-gram; a text without words is alone in its class.

    Equal texts are compared once. Different texts that share a prefix are compared
    completely, in parts of :data:`PART_TEXTS`, but only counts and one link per text
    leave a task.
    """
    ship_package(docs.sparkSession)
    length = prefix_length(threshold)
    signatures = settle(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: _signatures(b, ngram, length), "doc_id long, content long, prefixes array<long>"), "signatures")
    texts = settle(signatures.where("content is not null").groupBy("content")
                   .agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n_copies")), "texts")

    members = _members(signatures.join(texts.select("content", F.col("node").alias("doc_id")), ["content", "doc_id"])
                       .select(F.col("doc_id").alias("node"), F.posexplode("prefixes").alias("tree", "prefix")))
    parts = members.groupBy("prefix").agg(F.ceil(F.count("node") / PART_TEXTS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    groups = (skew_join(members, parts, "prefix").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("prefix", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                      F.col("node").alias("doc_id"), "part", "earlier"))
    # The texts are always shuffled to their groups: the list of groups grows with
    # the data, so sending it to all tasks would only suit small tables.
    key = ["prefix", "low", "high"]
    links = settle(groups.hint("merge").join(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                               .where("text is not null"), "doc_id")
                   .select(*key, "doc_id", "part", "text", "earlier")
                   .repartition(*key).sortWithinPartitions(*key, "doc_id")
                   .mapInArrow(lambda b: _link_groups(b, ngram, threshold), "a long, b long, n_links long"),
                   "similar")

    classes = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    found = settle(texts.join(counts, "node", "left").join(classes, "node", "left")
                   .select("content", F.coalesce("root", "node").alias("class_id"),
                           F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"), "classes")
    return (signatures.select("doc_id", "content").join(found, "content", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies")))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least 80 % of their five-word runs."""
    return similar_documents(read_table(spark, data_dir, "documents"))
