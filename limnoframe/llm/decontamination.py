"""Finds benchmark passages in documents, also where some characters differ.

A passage of n characters with at most k edits shares at least n + 1 - q(k + 1)
runs of q characters with its source, all within k + 1 neighbouring diagonals.
Shared runs are counted in overlapping diagonal bands, and only bands that reach
this bound are aligned."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from limnoframe.llm.blocks import SEPARATOR, TEXT_END, Block, Rolling, ranges, slices
from limnoframe.session import read_table, ship_package

RUN = 10
#: Edits allowed per character of a benchmark item.
EDIT_SHARE = 0.08
#: Benchmark items are indexed in parts of about this many characters, so that
#: what is broadcast stays bounded however many items there are.
INDEX_CHARS = 8_000_000
_FILTER_BITS = 22


def _normalized(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words with one space between, and each character's place in
    the block."""
    after_word = np.zeros(len(block.codes), bool)
    after_word[1:] = block.is_word[:-1]
    place = np.flatnonzero(block.is_word | after_word | (block.codes == TEXT_END))
    return block.codes[place], place


@dataclass
class BenchmarkIndex:
    """Items with their edit budgets, and where each run of characters occurs."""

    ids: list
    codes: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    runs: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    filter: np.ndarray


def build_index(rows: list[tuple[object, str | None]]) -> BenchmarkIndex:
    """Index (id, text) rows. Items of under two runs carry no evidence and are
    left out."""
    ids, codes = [], []
    for key, text in rows:
        own = _normalized(Block([text]))[0]
        own = own[own != TEXT_END]
        own = own[:-1] if len(own) and own[-1] == SEPARATOR else own
        if len(own) >= 2 * RUN:
            ids.append(key)
            codes.append(own)
    n = np.array([len(c) for c in codes], np.int64)
    # The budget leaves a bound of an eighth of the item, so that chance alone
    # rarely reaches it.
    edits = np.maximum(np.minimum((EDIT_SHARE * n).astype(np.int64), (n + 1 - n // 8) // RUN - 1), 0)
    hashes = [Rolling(c).windows(RUN) for c in codes]
    runs = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    item = np.repeat(np.arange(len(codes)), [len(h) for h in hashes])
    place = np.concatenate([*(np.arange(len(h)) for h in hashes), np.zeros(0, np.int64)]).astype(np.int64)
    order = np.argsort(runs, kind="stable")
    distinct, first = np.unique(runs[order], return_index=True)
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[distinct >> np.uint64(64 - _FILTER_BITS)] = True
    return BenchmarkIndex(ids, codes, edits, n + 1 - RUN * (edits + 1), distinct,
                          np.r_[first, len(runs)], item[order], place[order], maybe)


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """Fewest edits between ``item`` and a stretch of ``text`` that begins on one
    of the diagonals ``low`` to ``high - 1``: (edits, start, end), or None if
    there are more than ``edits``. Only cells near these diagonals are filled.
    """
    one = 1 << 32
    low, width = low - edits, high - low + 2 * edits
    padded = np.zeros(len(item) + width, np.int64)
    a, b = max(low, 0), min(low + len(padded), len(text))
    if b > a:
        padded[a - low:b - low] = text[a:b]
    steps = np.arange(width) * one
    # A cell holds its edits and, in the low bits, where its stretch starts.
    cells = np.arange(width, dtype=np.int64)
    for i, c in enumerate(item):
        best = cells + np.where(padded[i:i + width] == c, 0, one)
        best[:-1] = np.minimum(best[:-1], cells[1:] + one)
        cells = np.minimum.accumulate(best - steps) + steps
    k = int(cells.argmin())
    found, start = divmod(int(cells[k]), one)
    return (found, low + start, low + k + len(item)) if found <= edits else None


def _passages(texts: list[str | None], index: BenchmarkIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of the best occurrence of each item."""
    block = Block(texts)
    codes, place = _normalized(block)
    runs = Rolling(codes).windows(RUN)
    at = np.flatnonzero(index.filter[runs >> np.uint64(64 - _FILTER_BITS)])
    row = np.minimum(np.searchsorted(index.runs, runs[at]), len(index.runs) - 1)
    there = index.runs[row] == runs[at]
    at, row = at[there], row[there]
    hit, owner = ranges(index.first[row], index.first[row + 1] - index.first[row])
    if not len(hit):
        return
    item, diagonal = index.item[hit], at[owner] - index.place[hit]
    bounds = np.searchsorted(place, block.text_start)
    text = np.searchsorted(bounds, at[owner], side="right") - 1
    candidates = []
    span = index.edits[item] + 1
    for shift in (0, 1):
        band = (diagonal + shift * span) // (2 * span)
        order = np.lexsort((band, item, text))
        change = np.ones(len(order) + 1, bool)
        change[1:-1] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in (band, item, text)])
        edge = np.flatnonzero(change)
        count, example = np.diff(edge), order[edge[:-1]]
        for n, e in zip(count, example):
            if n >= index.needed[item[e]]:
                candidates.append((-int(n), int(text[e]), int(item[e]), int(diagonal[e]),
                                   int(band[e] * 2 * span[e] - shift * span[e])))
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for _, t, i, example, low in sorted(candidates):
        if found.get((t, i), (1,))[0] == 0:
            continue
        own, begin, end = index.codes[i], bounds[t], bounds[t + 1] - 1
        if example >= begin and np.array_equal(codes[example:min(example + len(own), end)], own):
            match = (0, example, example + len(own))
        else:
            edits = int(index.edits[i])
            match = align(own, codes[begin:end], low - begin, low - begin + 2 * (edits + 1), edits)
            match = match and (match[0], match[1] + begin, match[2] + begin)
        if match and match[0] < found.get((t, i), (1 << 30,))[0]:
            found[t, i] = match
    for (t, i), (edits, start, end) in found.items():
        start, end = max(start, bounds[t]), min(end, bounds[t + 1] - 1)
        yield t, i, int(place[start] - block.text_start[t]), int(place[end - 1] + 1 - block.text_start[t]), edits


def find_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id") -> DataFrame:
    """Return a row per document and benchmark item that it contains: ``key``,
    ``item``, ``start`` and ``end`` (code points of the whole text) and
    ``edits``, for the occurrence with the fewest edits.

    Case, punctuation and white space do not matter. Documents without a
    passage, and null or empty texts, have no row; neither have items of under
    20 letters and digits. Repeated rows of either table give repeated rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kinds = [docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()]
    schema = f"`{key}` {kinds[0]}, `{item}` {kinds[1]}, start long, end long, edits int"
    item_type = to_arrow_type(benchmark.schema[item].dataType)
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_parts = max(1, math.ceil(chars / INDEX_CHARS))
    part = F.pmod(F.xxhash64(item, "text"), F.lit(n_parts))

    def search(k: int) -> DataFrame:
        shared = spark.sparkContext.broadcast(build_index(
            [(r[0], r[1]) for r in benchmark.where(part == k).select(item, "text").collect()]))

        def batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches if index.ids else ():
                texts = batch.column(1).to_pylist()
                rows = [(low + t, *rest) for low, high in slices(texts)
                        for t, *rest in _passages(texts[low:high], index)]
                if rows:
                    text, own, start, end, edits = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(text)),
                         pa.array([index.ids[i] for i in own], item_type), pa.array(start, pa.int64()),
                         pa.array(end, pa.int64()), pa.array(edits, pa.int32())],
                        [key, item, "start", "end", "edits"])

        return docs.select(key, "text").mapInArrow(batches, schema)

    return reduce(DataFrame.unionAll, [search(k) for k in range(n_parts)])


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every benchmark passage that occurs in a document."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
