"""Language identification that scores known words by their frequency in each
language and falls back to ever shorter character runs for unseen words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.blocks import Block, mix, ranges, signed, slices
from limnoframe.llm.common import settle
from limnoframe.session import read_table, ship_package

LONGEST_RUN, SHORTEST_RUN = 4, 2
#: A word or run counts as known in a language if it has this share of that
#: language's words or runs: so each table has at most 1 / MIN_SHARE entries
#: per language, however large the corpus.
MIN_SHARE = 2e-5
UNKNOWN = "und"
_HELD_ROWS = 2_000_000


@dataclass
class LanguageModel:
    """``tables[0]`` has words, ``tables[n]`` runs of n characters: sorted
    hashes and their log frequency per language."""

    languages: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]


def _runs(block: Block, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character runs of the given words with one space on each
    side, and the word's index for each."""
    at, owner = ranges(block.start[word] - 1,
                       np.maximum(block.end[word] - block.start[word] + 3 - size, 0))
    return block.rolling.spans(at, at + size), owner


def _tally(term: np.ndarray, size: np.ndarray | int, lang: np.ndarray, n: np.ndarray | None = None):
    """Sum ``n`` (one each if not given) over equal (term, size, lang). Also
    returns where an example of each stands."""
    key = mix(term + (lang.astype(np.uint64) << np.uint64(3)) + np.asarray(size, np.uint64))
    order = np.argsort(key)
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    at = np.flatnonzero(new)
    n = np.diff(np.r_[at, len(key)]) if n is None else np.add.reduceat(n[order], at) if len(at) else n
    at = order[at]
    return (term[at], np.broadcast_to(size, len(key))[at].astype(np.int32), lang[at], n), at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names: dict[str, int] = {}
    held: list[tuple[np.ndarray, ...]] = []

    def merge() -> int:
        held[:] = [_tally(*(np.concatenate(x) for x in zip(*held)))[0]]
        return len(held[0][0])

    def out() -> pa.RecordBatch:
        term, size, lang, n = held.pop()
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(list(names), dtype=object)[lang], pa.string()), pa.array(size),
             pa.array(signed(term)), pa.array(n, pa.int64())], ["lang", "size", "term", "n"])

    for batch in batches:
        texts, langs = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        code = np.array([names.setdefault(x, len(names)) for x in langs], np.int32)
        for low, high in slices(texts):
            block = Block(texts[low:high], letters_only=True)
            words, example = _tally(block.words(), 0, code[low:high][block.text_of_word()])
            held.append(words)
            # One example of each distinct word brings its runs, with the word's count.
            for size in range(SHORTEST_RUN, LONGEST_RUN + 1):
                run, owner = _runs(block, example, size)
                held.append(_tally(run, size, words[2][owner], words[3][owner])[0])
        if sum(len(h[0]) for h in held) > _HELD_ROWS and merge() > _HELD_ROWS // 2:
            yield out()
    if held and merge():
        yield out()


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count the words and character runs of all rows with a ``text`` and a
    ``lang``. Only entries above :data:`MIN_SHARE` reach the driver."""
    spark = docs.sparkSession
    ship_package(spark)
    counts = settle(docs.select("text", "lang").where("text is not null and lang is not null")
                    .mapInArrow(_count, "lang string, size int, term long, n long")
                    .groupBy("lang", "size", "term").agg(F.sum("n").alias("n")), "language-counts")
    totals = counts.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    known = (counts.join(F.broadcast(totals), ["lang", "size"]).where(share >= MIN_SHARE)
             .select("lang", "size", "term", F.log(share).cast("float").alias("score")).toArrow())
    languages = sorted(set(known.column("lang").to_pylist()))
    lang = np.searchsorted(languages, known.column("lang").to_pylist()) if languages else np.zeros(0, int)
    size, term = known.column("size").to_numpy(), known.column("term").to_numpy().view(np.uint64)
    score, tables = known.column("score").to_numpy(), []
    for k in range(LONGEST_RUN + 1):
        here = size == k
        keys, row = np.unique(term[here], return_inverse=True)
        table = np.full((len(keys), len(languages)), np.log(MIN_SHARE / 2), np.float32)
        table[row, lang[here]] = score[here]
        tables.append((keys, table))
    return LanguageModel(languages, tables)


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys the table has, and the rows of those."""
    if not len(table[0]):
        return np.zeros(len(keys), bool), np.zeros(0, int)
    row = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    there = table[0][row] == keys
    return there, row[there]


def _score_words(block: Block, example: np.ndarray, words: np.ndarray, model: LanguageModel) -> np.ndarray:
    scores = np.zeros((len(words), len(model.languages)))
    there, row = _look_up(model.tables[0], words)
    scores[there] = model.tables[0][1][row]
    left = np.flatnonzero(~there)
    for size in range(LONGEST_RUN, SHORTEST_RUN - 1, -1):
        if not len(left):
            break
        run, owner = _runs(block, example[left], size)
        there, row = _look_up(model.tables[size], run)
        owner = owner[there]
        n = np.bincount(owner, minlength=len(left))
        for k in range(len(model.languages)):
            total = np.bincount(owner, model.tables[size][1][row, k], len(left))
            scores[left, k] = total / np.maximum(n, 1)
        left = left[n == 0]
    return scores


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """Return ``key``, ``lang_pred`` and ``score`` for every row of ``docs``.

    The whole text counts. ``lang_pred`` is a learned language, and ``und`` with
    score 0 where the text is null or has no letter, or nothing was learned.
    ``score`` is the language's share of the likelihood; ties go to the first
    language by name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for low, high in slices(texts):
                block = Block(texts[low:high], letters_only=True)
                if not len(block.start) or not model.languages:
                    continue
                words, example, back = np.unique(block.words(), return_index=True, return_inverse=True)
                each = _score_words(block, example, words, model)[back]
                sums = np.vstack([np.zeros(each.shape[1]), np.cumsum(each, axis=0)])
                total = sums[block.first[1:]] - sums[block.first[:-1]]
                share = np.exp(total - total.max(axis=1, keepdims=True))
                share /= share.sum(axis=1, keepdims=True)
                some = np.diff(block.first) > 0
                best[low:high][some] = total.argmax(axis=1)[some]
                score[low:high][some] = share.max(axis=1)[some]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                [key, "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. The model learns from two thirds
    of the labelled documents; ``held_out`` marks the rest, for accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.where(~held_out))
    return (identify_language(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score"))
