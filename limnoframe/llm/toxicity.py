"""Toxicity scores from a factorization machine over hashed terms: besides a
weight per term it learns how pairs of terms act together."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.blocks import Block, ranges, slices
from limnoframe.llm.common import settle
from limnoframe.session import read_table, ship_package

BUCKET_BITS = 20
#: The model is fitted on at most this many labelled texts.
FIT_ROWS = 20_000
#: A term of fewer of these texts says nothing about others.
MIN_TEXTS = 3
FACTORS, EPOCHS, BATCH, RATE = 4, 12, 1000, 0.05
#: What a term must add to stay in the model. Weights that gain less fall to 0.
PENALTY = 0.006
#: Toxic texts are rare, so each counts up to so many times in the fit.
MOST_WEIGHT = 10.0
#: One in so many texts is kept from the fit to turn its scores into probabilities.
CALIBRATE_ONE_IN = 5
TOXIC_FROM = 0.3


@dataclass
class FactorizationMachine:
    """``terms`` are the buckets in use, sorted; row i of ``weights`` belongs to
    ``terms[i]``: first the term's own weight, then its factors. ``slope`` and
    ``shift`` make the sums into log-odds."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, text: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores of ``n`` texts and the sums of their weights; ``text`` and ``term``
        list which of the terms each has."""
        own = self.weights[term]
        sums = np.stack([np.bincount(text, w, n) for w in own.T], axis=1)
        squares = np.bincount(text, (own[:, 1:] ** 2).sum(axis=1), n)
        return sums[:, 0] + self.bias + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2, sums

    def score(self, text: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        return _share(self.raw(text, term, n)[0] * self.slope + self.shift)


def _share(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, bucket) pairs of the words and their first 4 and 5
    letters, which catch inflected and compound forms."""
    block = Block(texts)
    text, start, length = block.text_of_word(), block.start, block.end - block.start
    hashes = [block.words()] + [
        block.rolling.spans(start, start + np.minimum(length, k)) * np.uint64(2 * k + 1) for k in (4, 5)]
    bucket = np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)
    pair = np.unique((np.tile(text, 3).astype(np.int64) << BUCKET_BITS) | bucket.astype(np.int64))
    return pair >> BUCKET_BITS, pair & ((1 << BUCKET_BITS) - 1)


def _used(terms: np.ndarray, text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(terms, bucket), max(len(terms) - 1, 0))
    there = terms[at] == bucket if len(terms) else np.zeros(len(bucket), bool)
    return text[there], at[there]


def _fit(chosen: np.ndarray, first: np.ndarray, term: np.ndarray, label: np.ndarray,
         terms: np.ndarray) -> FactorizationMachine:
    """Learn the weights of all ``terms`` from the ``chosen`` texts: text i has the
    terms ``term[first[i]:first[i + 1]]``.

    Each step follows the gradient of the logistic loss over one batch, then
    pulls every weight towards 0 by the penalty. Small gradients, as chance terms
    have, make small steps, so those terms do not outrun it."""
    rng = np.random.default_rng(0)
    model = FactorizationMachine(terms, rng.normal(0, 0.02, (len(terms), 1 + FACTORS)))
    w = model.weights
    mean, square, step = np.zeros_like(w), np.zeros_like(w), 0
    toxic = int(label[chosen].sum())
    importance = np.where(label == 1, min(MOST_WEIGHT, (len(chosen) - toxic) / max(toxic, 1)), 1.0)
    for _ in range(EPOCHS):
        order = rng.permutation(chosen)
        for low in range(0, len(order), BATCH):
            own = order[low:low + BATCH]
            at, text = ranges(first[own], first[own + 1] - first[own])
            has = term[at]
            raw, sums = model.raw(text, has, len(own))
            error = (_share(raw) - label[own]) * importance[own] / len(own)
            # A weight's gradient is the error; a factor's, times what it meets.
            each = [error[text]] + [error[text] * (sums[text, k] - w[has, k]) for k in range(1, 1 + FACTORS)]
            grad = np.stack([np.bincount(has, e, len(terms)) for e in each], axis=1)
            step += 1
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad ** 2 - square)
            rate = RATE / (np.sqrt(square / (1 - 0.99 ** step)) + 0.01)
            w -= rate * mean / (1 - 0.9 ** step)
            np.copyto(w, np.sign(w) * np.maximum(np.abs(w) - PENALTY * rate, 0))
            model.bias -= 10 * RATE * float(error.sum())
    used = w.any(axis=1)
    return FactorizationMachine(terms[used], w[used], model.bias)


def _calibrate(model: FactorizationMachine, raw: np.ndarray, label: np.ndarray) -> None:
    """Fit ``slope`` and ``shift`` to texts that the weights were not learned from,
    by Newton steps on the logistic loss. One text of either label at the mean
    score keeps both finite."""
    x = np.stack([np.append(raw, [raw.mean()] * 2), np.ones(len(raw) + 2)], axis=1)
    y, line = np.append(label, [0, 1]), np.array([0.0, 0.0])
    for _ in range(30):
        p = _share(x @ line)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        line = line + np.clip(np.linalg.solve(curve, x.T @ (y - p) - 1e-3 * line), -2, 2)
    model.slope, model.shift = float(max(line[0], 1e-3)), float(line[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> FactorizationMachine:
    """Fit on texts of ``docs`` with a 0/1 ``label`` in ``labels``: on the
    :data:`FIT_ROWS` with the lowest hash of ``key``, a random but repeatable
    sample. Without labels every score is near 0."""
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.select(key, F.col("label").cast("int").alias("label")).where("label in (0, 1)")
              .orderBy(F.xxhash64(key), key).limit(FIT_ROWS))
    sample = (docs.select(key, "text").join(F.broadcast(chosen), key).select("text", "label")
              .repartition(spark.sparkContext.defaultParallelism))
    sample = settle(sample, "toxicity-sample")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for low, high in slices(texts):
                text, bucket = _terms(texts[low:high])
                parts = np.split(bucket.astype(np.int32), np.searchsorted(text, np.arange(1, high - low)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(low, high - low), pa.array([p.tobytes() for p in parts])],
                    ["label", "terms"])

    found = sample.mapInArrow(rows, "label int, terms binary").toArrow()
    own = found.column("terms").to_pylist()
    size, bucket = np.array([len(x) // 4 for x in own], np.int64), np.frombuffer(b"".join(own), np.int32)
    return train(bucket, size, found.column("label").to_numpy())


def train(bucket: np.ndarray, size: np.ndarray, label: np.ndarray) -> FactorizationMachine:
    """Fit and calibrate on texts with 0/1 labels. ``bucket`` has the buckets of all
    texts one after the other, ``size`` their number per text."""
    if len(np.unique(label)) < 2:
        share = (label.sum() + 0.01) / (len(label) + 1)
        return FactorizationMachine(np.zeros(0, np.int64), np.zeros((0, 1 + FACTORS)), float(np.log(share / (1 - share))))
    terms = np.flatnonzero(np.bincount(bucket, minlength=1 << BUCKET_BITS) >= MIN_TEXTS)
    index = np.full(1 << BUCKET_BITS, -1, np.int32)
    index[terms] = np.arange(len(terms))
    term = index[bucket]
    known = term >= 0
    first = np.r_[0, np.cumsum(known, dtype=np.int32)][np.r_[0, np.cumsum(size)]]
    term = term[known]
    # Both parts have their share of toxic texts.
    aside = np.concatenate([np.flatnonzero(label == k)[::CALIBRATE_ONE_IN] for k in (0, 1)])
    model = _fit(np.setdiff1d(np.arange(len(label)), aside), first, term, label, terms)
    at, text = ranges(first[aside], first[aside + 1] - first[aside])
    raw, _ = model.raw(*_used(model.terms, text, terms[term[at]]), len(aside))
    _calibrate(model, raw, label[aside])
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, key: str = "doc_id") -> DataFrame:
    """Return ``key`` and ``score`` (0 to 1) for every row of ``docs``, from its
    whole text. Null and empty texts get the score of a text without any term."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column(1).to_pylist()
            out = np.zeros(len(texts))
            for low, high in slices(texts):
                out[low:high] = model.score(*_used(model.terms, *_terms(texts[low:high])), high - low)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], [key, "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(scores, f"`{key}` {kind}, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document. The model learns from three quarters of the
    labelled documents; ``held_out`` marks the rest, for accuracy."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")))
