"""Packs tokenized texts into fixed windows with little padding.

Texts are cut into full windows and one remainder each. For the remainders, a
subset-sum table over their lengths picks the set that fills a window closest to
its capacity. Only the counts per length matter for that, so the plan costs the
same for any number of texts."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.common import number_rows, settle
from limnoframe.llm.tokens import byte_bpe
from limnoframe.session import read_table, ship_package

WINDOW = 1024
END_OF_TEXT = 0
#: Parts in which the pieces of one length are numbered.
NUMBER_PARTS = 256
_BATCH_TOKENS = 1 << 21


def tokenize(docs: DataFrame, folder: str, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Cut every whole text into pieces of at most ``window`` tokens.

    Returns ``key``, ``start`` (tokens of the text before the piece), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian 32-bit integers). Each text ends
    with one :data:`END_OF_TEXT`; null and empty texts are that token alone.
    ``folder`` has the vocabulary and must be readable on every executor.
    """
    ship_package(docs.sparkSession)
    names = [key, "start", "length", "doc_tokens", "ids"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(folder).encode
        for batch in batches:
            rows, held = [], 0

            def out():
                text, start, total, ids = zip(*rows)
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()),
                     pa.array(ids, pa.binary())], names)

            for i, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), END_OF_TEXT], "<u4")
                rows += [(i, at, len(ids), ids[at:at + window].tobytes()) for at in range(0, len(ids), window)]
                held += len(ids)
                if held > _BATCH_TOKENS:
                    yield out()
                    rows, held = [], 0
            if rows:
                yield out()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        pieces, f"`{key}` {kind}, start long, length long, doc_tokens long, ids binary")


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length together fill ``capacity`` best.

    The longest length is always used, so that every call makes progress. Bit i
    of ``reach`` tells whether some set of the lengths so far sums to i; the
    values of ``reach`` before each length lead back to the counts.
    """
    longest = max(counts)
    free = capacity - longest
    reach, steps, mask = 1, [], (1 << (free + 1)) - 1
    for length in sorted(counts, reverse=True):
        most = min(counts[length] - (length == longest), free // length)
        if most <= 0:
            continue
        steps.append((length, most, reach))
        taken = 1
        while most:
            taken = min(taken, most)
            reach |= (reach << (taken * length)) & mask
            most -= taken
            taken *= 2
        if reach >> free:
            break
    total, chosen = reach.bit_length() - 1, {longest: 1}
    for length, most, before in reversed(steps):
        n = next(n for n in range(most + 1) if total >= n * length and before >> (total - n * length) & 1)
        if n:
            chosen[length] = chosen.get(length, 0) + n
            total -= n * length
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Spread pieces, given as counts per length, over windows.

    Returns (length, first piece, pieces, first window, pieces per window, offset):
    the pieces of a length, numbered from 0, go to consecutive windows, so many
    to each, side by side from the offset. Each choice is repeated as long as
    pieces last, so the plan has a few entries per length.
    """
    left = {length: n for length, n in counts.items() if n}
    used, window, plan = dict.fromkeys(left, 0), 0, []
    while left:
        chosen = fill_window(left, capacity)
        times = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            plan.append((length, used[length], n * times, window, n, offset))
            used[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        window += times
    return plan


def pack(pieces: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``key``, ``start`` and
    ``length``. Each piece lies whole in one sequence of at most ``window``
    tokens; offsets in a sequence have no gaps. ``pieces`` is read more than once
    and must not change between reads."""
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_windows(counts, window) or [(0, 0, 0, 0, 1, 0)],
        "length long, first long, n long, window long, per_window long, base long")
    order = [c for c in pieces.columns if c != "length"]
    numbered = number_rows(pieces, ["length"], [key, "start", *(c for c in order if c not in (key, "start"))],
                           "piece", NUMBER_PARTS)
    at = F.col("piece") - F.col("first")
    return (numbered.join(F.broadcast(plan), "length").where((at >= 0) & (at < F.col("n")))
            .withColumn("sequence_id", F.col("window") + F.floor(at / F.col("per_window")))
            .withColumn("offset", F.col("base") + at % F.col("per_window") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents; pieces carry a checksum of their ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = settle(tokenize(docs, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))
