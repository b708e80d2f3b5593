"""Quality rules on how much a text repeats itself, from a suffix array over its
words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from limnoframe.llm.blocks import Rolling, slices
from limnoframe.session import read_table, ship_package

#: Repeats of fewer words are ordinary phrases and do not count.
MIN_REPEAT = 8
#: Limits for keeping a text: share of the words' characters inside repeats, and
#: words of the longest repeat as a share of the text.
MAX_COVERED, MAX_LONGEST = 0.3, 0.25
MIN_WORDS, MAX_REPEAT_WORDS = 20, 0.3

_SPACES = " \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"


def _repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest run from there that
    also starts elsewhere in the same text.

    The suffix array is sorted by prefix doubling. The ranks of every level are
    kept: they give the longest common prefix of neighbouring suffixes by
    halving steps. Only suffixes that still tie are sorted again, so a level
    costs as much as there are repeats of that length.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    stop = np.searchsorted(text, text, side="right")
    _, rank = np.unique(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True)
    order = np.argsort(rank, kind="stable")
    rank = _first_of_ties(rank[order], order)
    levels, size = [rank], 1
    while True:
        sorted_rank = rank[order]
        tie = np.zeros(n, bool)
        same = sorted_rank[1:] == sorted_rank[:-1]
        tie[1:] |= same
        tie[:-1] |= same
        at = np.flatnonzero(tie)
        if not len(at):
            break
        own = order[at]
        ahead = own + size
        following = np.where(ahead < stop[own], rank[np.minimum(ahead, n - 1)] + 1, 0)
        moved = np.lexsort((following, rank[own]))
        order[at] = own = own[moved]
        following, before = following[moved], rank[own]
        new = np.ones(len(at), bool)
        new[1:] = (before[1:] != before[:-1]) | (following[1:] != following[:-1])
        rank = rank.copy()
        rank[own] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        levels.append(rank)
        size *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    live = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[live], b[live]
    for k in range(len(levels) - 1, -1, -1):
        # Equal ranks of a level mean equal runs of its whole length, unless the
        # text ends before.
        same = (a + (1 << k) <= stop[order[live]]) & (b + (1 << k) <= stop[order[live + 1]])
        same &= levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)]
        a, b = a + (same << k), b + (same << k)
        common[live] += same << k
    out = np.zeros(n, np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def _first_of_ties(sorted_rank: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Ranks that name the first place of each group of ties in the order."""
    new = np.ones(len(order), bool)
    new[1:] = sorted_rank[1:] != sorted_rank[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return out


def _covered(length: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeat of ``least`` words or more."""
    start = np.flatnonzero(length >= least)
    change = np.zeros(len(length) + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + length[start], -1)
    return np.cumsum(change[:-1]) > 0


def _measure(texts: list[str]) -> dict[str, np.ndarray]:
    codes = np.frombuffer(("\n" + "\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), "<u4")
    word = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.flatnonzero(word[1:] != word[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    first = np.searchsorted(start, np.cumsum([1] + [len(t) + 1 for t in texts]))
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(texts)), n_words)
    length = _repeat_lengths(Rolling(codes).spans(start, end), text)
    chars = end - start
    count = lambda weights: np.bincount(text, weights, len(texts)).astype(np.int64)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text, length)
    # A window of eight words is repeated where a repeat of eight or more starts.
    windows = np.where(length >= 8, 8, 0)
    lines = [[x for x in t.split("\n") if x.strip(_SPACES)] if "\n" in t else [] for t in texts]
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    found = {
            "n_words": n_words, "word_chars": count(chars),
            "n_symbols": np.array([len(b) - len(b.translate(None, _SYMBOLS)) for b in raw], np.int64),
            "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
            "n_repeat_words": count(_covered(windows, 8)),
            "repeat_chars": count(_covered(length, MIN_REPEAT) * chars),
            "longest_repeat": longest}
    found["base_failed"] = ((n_words < MIN_WORDS)
                            | (100 * found["n_repeat_words"] > round(100 * MAX_REPEAT_WORDS) * n_words))
    found["kept"] = (~found["base_failed"] & (found["repeat_chars"] <= MAX_COVERED * found["word_chars"])
                     & (longest <= MAX_LONGEST * n_words))
    return found


_COLUMNS = {**dict.fromkeys(["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             "repeat_chars", "longest_repeat"], "long"),
            "base_failed": "boolean", "kept": "boolean"}


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for low, high in slices(texts):
            found = _measure(texts[low:high])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), *(pa.array(found[c]) for c in _COLUMNS)],
                [batch.schema.names[0], *_COLUMNS])


def repetition_rules(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Measure every whole text and judge it.

    Words are runs without ASCII white space. Besides ``key`` and the measures
    the result has ``base_failed``, for texts of fewer than 20 words or with
    over 30 % of the words in eight-word windows that occur twice, and ``kept``,
    which also needs the characters in repeats and the longest repeat to stay
    within :data:`MAX_COVERED` and :data:`MAX_LONGEST`. Null and empty texts
    have no words and fail.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        _measure_batches, f"`{key}` {kind}, " + ", ".join(f"{c} {t}" for c, t in _COLUMNS.items()))


def drop_repetitive(docs: DataFrame) -> DataFrame:
    """Keep the rows, as they are, whose ``text`` passes :func:`repetition_rules`."""
    ship_package(docs.sparkSession)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for low, high in slices(texts):
                yield batch.slice(low, high - low).filter(pa.array(_measure(texts[low:high])["kept"]))

    return docs.mapInArrow(passing, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the repetition rules to every document."""
    return repetition_rules(read_table(spark, data_dir, "documents"))
