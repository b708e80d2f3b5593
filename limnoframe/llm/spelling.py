"""Groups spelling variants: words that differ by one inserted, deleted or
replaced character are joined to their most frequent form.

A pair of near words has one first place where it differs. Words meet in blocks
that fix a range of such places: all words of a block share what comes before
and after the range. A block of too many words is halved into two narrower
ranges, so no block grows with the vocabulary. In a block the words are sorted and
read with the rows of an edit matrix, see :func:`near_pairs`."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limnoframe.llm.blocks import ranges
from limnoframe.llm.common import settle
from limnoframe.llm.graph import skew_join
from limnoframe.session import ship_package

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_CHARS, MIN_COUNT = 5, 3
#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 2
#: Blocks of more words are halved, as long as their range has two places.
BLOCK_WORDS = 2048
_BATCH_WORDS = 1 << 14
_FAR = 2


def _common_prefix(codes: np.ndarray, start: np.ndarray, size: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Length of the prefix that words ``i`` and ``j`` share, pair by pair."""
    out, left, depth = np.zeros(len(i), np.int64), np.arange(len(i)), 0
    while len(left):
        left = left[np.minimum(size[i[left]], size[j[left]]) > depth]
        left = left[codes[start[i[left]] + depth] == codes[start[j[left]] + depth]]
        depth += 1
        out[left] = depth
    return out


def near_pairs(words: list[str], block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs (i < j) of words of one block that are one edit apart, with the
    length of their common prefix. ``block`` ascends; the words of a block are
    distinct and sorted.

    For every word an edit matrix against the sorted list is filled row by row;
    a row holds the three cells next to the diagonal. Neighbours in the list share
    the rows of their common prefix, so a row is computed once for the whole range
    of words with that prefix, and the range is skipped when all its cells are
    beyond one edit. The rows of all words advance together.
    """
    size = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(size) - size
    codes = np.append(np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4"), 0)
    everyone = np.arange(len(words))
    lcp = np.where(np.diff(block, prepend=-1) != 0, -1,
                   _common_prefix(codes, start, size, everyone - 1, everyone))
    query, low, high = everyone, np.searchsorted(block, block), np.searchsorted(block, block, side="right")
    row = np.tile(np.array([_FAR, 0, 1], np.int8), (len(words), 1))
    alive, depth, found = everyone, 0, []
    while len(query):
        # A word that ends here is the first of its range.
        over = size[query] - depth
        ends = np.flatnonzero((size[low] == depth) & (np.abs(over) <= 1) & (low > query))
        ends = ends[row[ends, over[ends] + 1] == 1]
        found.append((query[ends], low[ends]))
        # The next character splits each range.
        alive = alive[size[alive] >= depth]
        edge = alive[lcp[alive] <= depth]
        child = edge[size[edge] > depth]
        first = np.searchsorted(child, low)
        at, owner = ranges(first, np.searchsorted(child, high) - first)
        low, query, before = child[at], query[owner], row[owner]
        high = np.minimum(high[owner], np.append(edge, len(words))[np.searchsorted(edge, low) + 1])
        letter, row = codes[start[low] + depth], np.full((len(low), 3), _FAR, np.int8)
        for k in range(3):
            place = depth + k - 1
            inside = (place >= 0) & (place < size[query])
            other = codes[np.where(inside, start[query] + place, 0)]
            row[inside, k] = (before[:, k] + (other != letter))[inside]
            if k < 2:
                np.minimum(row[:, k], before[:, k + 1] + 1, out=row[:, k], where=place < size[query])
            if k:
                np.minimum(row[:, k], row[:, k - 1] + 1, out=row[:, k], where=inside)
        np.minimum(row, _FAR, out=row)
        depth += 1
        go_on = (row.min(axis=1) < _FAR) & (high > query + 1)
        query, low, high, row = query[go_on], low[go_on], high[go_on], row[go_on]
    i, j = (np.concatenate(x) for x in zip(*found)) if found else (everyone, everyone)
    return i, j, _common_prefix(codes, start, size, i, j)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by (block, word). Per word with near words in its block:
    their number and the most frequent of them."""
    def compare(rows: list[tuple]) -> pa.RecordBatch:
        key, shorter, low, high, words, count = zip(*rows)
        block = np.cumsum([0, *(a != b for a, b in zip(key, key[1:]))])
        i, j, place = near_pairs(words, block)
        size = np.array([len(w) for w in words])
        shorter, low, high = (np.array(x)[i] for x in (shorter, low, high))
        own = (np.minimum(size[i], size[j]) == shorter) & (low <= place) & (place < high)
        i, j = np.concatenate([i[own], j[own]]), np.concatenate([j[own], i[own]])
        # Words ascend in a block, so the lower index wins a tie.
        order = np.lexsort((j, -np.array(count)[j], i))
        i, j = i[order], j[order]
        word, first, near = np.unique(i, return_index=True, return_counts=True)
        text = pa.array(words, pa.string())
        return pa.RecordBatch.from_arrays(
            [text.take(pa.array(word)), pa.array(near, pa.int64()), pa.array(np.array(count)[j[first]], pa.int64()),
             text.take(pa.array(j[first]))], ["word", "n_near", "form_n", "form"])

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if len(rows) >= _BATCH_WORDS and row[0] != rows[-1][0]:
                yield compare(rows)
                rows = []
            rows.append(row)
    if rows:
        yield compare(rows)


def _keyed(entries: DataFrame) -> DataFrame:
    """Add ``block``: what the words share before place ``low`` and after place
    ``high``, and the length of the shorter word of a pair."""
    after = F.greatest(F.col("shorter") - F.col("high"), F.lit(0))
    return entries.withColumn("block", F.concat_ws(
        ":", "shorter", "low", "high", F.substring("word", F.lit(1), F.col("low")),
        F.substring("word", F.col("size") - after + 1, after)))


def _halved(entries: DataFrame) -> DataFrame:
    """Each entry once for either half of its range of places."""
    middle = F.expr("(low + high) div 2").cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    return _keyed(entries.withColumn("half", F.explode(halves))
                  .select("shorter", "size", "word", "n", "half.low", "half.high"))


def _blocks(words: DataFrame) -> DataFrame:
    """Entries of all words in blocks of at most :data:`BLOCK_WORDS` words, or with
    a single place to differ in, which the alphabet bounds."""
    size = F.char_length("word")
    entries = _halved(words.withColumn("size", size)
                      .withColumn("shorter", F.explode(F.array(F.col("size") - 1, F.col("size"))))
                      .withColumn("low", F.lit(0)).withColumn("high", F.col("shorter") + 1))
    done = None
    while True:
        entries = settle(entries, "word-blocks")
        sizes = entries.groupBy("block").agg(F.count(F.lit(1)).alias("words")).where("words > 1")
        entries = skew_join(entries, sizes, "block")
        large = (F.col("words") > BLOCK_WORDS) & (F.col("high") - F.col("low") > 1)
        ready = entries.where(~large).drop("words")
        done = ready if done is None else done.unionByName(ready)
        entries = entries.where(large)
        if entries.isEmpty():
            return done
        entries = _halved(entries)


def near_words(words: DataFrame) -> DataFrame:
    """Return ``word``, ``n_near``, ``form_n`` and ``form`` for every word of
    ``words`` (distinct ``word``, ``n``) with a word one edit away: the number of
    such words, and the one with the largest ``n`` (ties: the first in code-point
    order)."""
    ship_package(words.sparkSession)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (_blocks(words.select("word", "n")).select("block", "shorter", "low", "high", "word", "n")
            .repartition("block").sortWithinPartitions("block", "word")
            .mapInArrow(_near_words, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form"))


def _ascii_lower(word: Column) -> Column:
    return (F.when(F.octet_length(word) == F.char_length(word), F.lower(word))
            .otherwise(F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))


def count_words(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs in the whole
    ``text`` column, A-Z in lower case. Null texts have no words."""
    return (docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
            .where(F.char_length("word") >= min_chars)
            .groupBy(_ascii_lower(F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last of its forms. Each round doubles the steps that every
    word has gone; counts double with each form, so there are few rounds."""
    now = settle(forms.select("word", F.col("form").alias("root"), F.lit(False).alias("done")), "forms")
    while not now.where("not done").isEmpty():
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("further"), F.col("done").alias("there"))
        now = settle(now.join(onward, "root", "left")
                     .select("word", F.coalesce("further", "root").alias("root"),
                             F.coalesce("there", F.lit(True)).alias("done")), "forms")
    return now.select("word", "root")


def spelling_variants(words: DataFrame, ratio: float = FORM_RATIO) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for all of
    ``words`` (distinct ``word``, ``n``).

    A word's form is the most frequent word one edit away, if it is at least
    ``ratio`` times as frequent; else it is null. ``root`` is where the forms of
    forms end, the word itself if it has none."""
    words = settle(words.select("word", F.col("n").cast("long").alias("n")), "words")
    found = settle(words.join(near_words(words), "word", "left"), "near-words")
    has_form = F.col("form_n") >= ratio * F.col("n")
    roots = _roots(found.where(has_form).select("word", "form"))
    return (found.join(roots, "word", "left")
            .select("word", F.when(has_form, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                    F.when(has_form, F.col("form_n")).alias("form_n")))


def text_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all texts."""
    return spelling_variants(count_words(docs))
