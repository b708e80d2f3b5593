"""Which tokens of two vocabularies end together, and how often in all texts.

A link is an occurrence of a token of either vocabulary ending at the same byte.
An inverted index has, for every pair of ids, bitmaps of the documents that link
it: one of the documents as such, and planes for the further links a document has,
plane k for bit k of their number. Bitmaps of a few thousand documents are built
at a time. Their bits, counted and summed over the whole index, give documents and
links per pair; then the bitmaps take each pair's score back to its documents."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from limnoframe.llm.blocks import ranges, slices
from limnoframe.llm.common import settle
from limnoframe.llm.tokens import byte_bpe, piece_bpe
from limnoframe.session import read_table, ship_package

#: Documents, and about how many characters, that share their bitmaps.
GROUP_DOCS, GROUP_CHARS = 4096, 1 << 22
_FULL_BYTES = GROUP_DOCS // 8
_B_BITS = 16
_DOC_COLUMNS = {"doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
                "groups_sha256": pa.string()}
_INDEX_COLUMNS = {"pair": pa.int64(), "plane": pa.int32(), "docs": pa.binary(), "n": pa.int64()}
_STORED = ("part long, slot int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
           "pair long, plane int, docs binary, n long")


def pack_bitmaps(row: np.ndarray, slot: np.ndarray, n_rows: int) -> pa.Array:
    """One bitmap per row from sorted (row, slot) pairs. A bitmap of few slots is
    stored as their 16-bit numbers, any other bit by bit."""
    count = np.bincount(row, minlength=n_rows)
    full = 2 * count >= _FULL_BYTES
    offset = np.r_[0, np.cumsum(np.where(full, _FULL_BYTES, 2 * count))]
    data = np.zeros(offset[-1] // 2, np.uint16)
    base, in_full = offset[row] // 2, full[row]
    within = np.arange(len(row)) - (np.cumsum(count) - count)[row]
    data[(base + within)[~in_full]] = slot[~in_full]
    np.bitwise_or.at(data, base[in_full] + (slot[in_full] >> 4), (1 << (slot[in_full] & 15)).astype(np.uint16))
    return pa.Array.from_buffers(pa.binary(), n_rows, [None, pa.py_buffer(offset.astype(np.int32).tobytes()),
                                                       pa.py_buffer(data.tobytes())])


def unpack_bitmaps(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The (row, slot) pairs of :func:`pack_bitmaps`."""
    values = bitmaps.to_pylist()
    size = np.array([len(v) for v in values], np.int64)
    data = np.frombuffer(b"".join(values), np.uint16)
    full = size == _FULL_BYTES
    start = (np.cumsum(size) - size) // 2
    few, many = np.flatnonzero(~full), np.flatnonzero(full)
    at, owner = ranges(start[few], size[few] // 2)
    words, _ = ranges(start[many], size[many] // 2)
    bits = np.unpackbits(data[words].view(np.uint8).reshape(len(many), _FULL_BYTES), axis=1, bitorder="little")
    row, slot = np.nonzero(bits)
    return np.r_[few[owner], many[row]], np.r_[data[at], slot].astype(np.int64)


class Aligner:
    """Aligns the byte-level tokens of a text (A) with its pieces (B)."""

    def __init__(self, folder: str):
        a, b = byte_bpe(folder, special=False), piece_bpe(folder)
        self._encode = a.encode, b.encode
        self._size = tuple(np.array([len(t) for t in x.tokens]) for x in (a, b))
        self._piece = b.tokens
        # Each token as it stands in the list of groups, within and at the end.
        self._shown = [f"{i}{end}".encode() for i in range(len(a.tokens)) for end in ",|"]
        self._b_from = len(self._shown)
        self._shown += [f"{i}{end}".encode() for i in range(len(b.tokens)) for end in ",;"]

    def groups(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of A and B and, for every place where both end a token, the tokens
        of either up to it. None if the text is null or empty, or if the pieces
        do not spell it."""
        if not text:
            return None
        data = (" " + text).encode("utf-8", "surrogatepass")
        a, b = self._encode[0](" " + text), self._encode[1](text)
        if b"".join(map(self._piece.__getitem__, b)) != data:
            return None
        a, b = np.array(a), np.array(b)
        a_end, b_end = np.cumsum(self._size[0][a]), np.cumsum(self._size[1][b])
        at = np.searchsorted(b_end, a_end)
        both = np.flatnonzero(b_end[at] == a_end)
        return a, b, both + 1, at[both] + 1

    def digest(self, a: np.ndarray, b: np.ndarray, a_upto: np.ndarray, b_upto: np.ndarray) -> str:
        """SHA-256 of the groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_size, b_size = np.diff(a_upto, prepend=0), np.diff(b_upto, prepend=0)
        code = np.empty(len(a) + len(b), np.int64)
        a_code, b_code = 2 * a, self._b_from + 2 * b
        a_code[a_upto - 1] += 1
        b_code[b_upto - 1] += 1
        code[np.arange(len(a)) + np.repeat(b_upto - b_size, a_size)] = a_code
        code[np.arange(len(b)) + np.repeat(a_upto, b_size)] = b_code
        return hashlib.sha256(b"".join(map(self._shown.__getitem__, code.tolist()))[:-1]).hexdigest()


def _index(slot: np.ndarray, pair: np.ndarray) -> dict[str, pa.Array]:
    """Bitmaps of the links of some documents, given as one (slot, pair) a link."""
    key, count = np.unique((pair << 12) | slot, return_counts=True)
    planes, more = [(0, key)], count - 1
    while more.any():
        planes.append((len(planes), key[more & 1 == 1]))
        more >>= 1
    out: list[list] = [[], [], [], []]
    for plane, has in planes:
        pairs, row, n = np.unique(has >> 12, return_inverse=True, return_counts=True)
        for column, x in zip(out, (pairs, np.full(len(pairs), plane), pack_bitmaps(row, has & 4095, len(pairs)), n)):
            column.append(pa.array(x))
    return {name: pa.concat_arrays([x.cast(kind) for x in column])
            for (name, kind), column in zip(_INDEX_COLUMNS.items(), out)}


def _aligned(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    aligner = Aligner(folder)
    part = TaskContext.get().partitionId() << 32

    def rows(n: int, slot: pa.Array, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        known = {"part": pa.array(np.full(n, part)), "slot": slot} | columns
        kinds = {"part": pa.int64(), "slot": pa.int32()} | _DOC_COLUMNS | _INDEX_COLUMNS
        return pa.RecordBatch.from_arrays([known.get(c, pa.nulls(n, kind)) for c, kind in kinds.items()], list(kinds))

    for batch in batches:
        texts = batch.column(1).to_pylist()
        for first, last in slices(texts, GROUP_CHARS):
            for low in range(first, last, GROUP_DOCS):
                high = min(last, low + GROUP_DOCS)
                slot, pair, docs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
                for i, text in enumerate(texts[low:high]):
                    found = aligner.groups(text)
                    if found is None:
                        docs.append((0, 0, 0, ""))
                        continue
                    a, b, a_upto, b_upto = found
                    docs.append((len(a), len(b), len(a_upto), aligner.digest(*found)))
                    pair.append((a[a_upto - 1] << _B_BITS) | b[b_upto - 1])
                    slot.append(np.full(len(a_upto), i))
                yield rows(high - low, pa.array(range(high - low), pa.int32()), {"doc_id": batch.column(0).slice(low, high - low)} | {
                    c: pa.array(x, _DOC_COLUMNS[c]) for c, x in zip(list(_DOC_COLUMNS)[1:], zip(*docs))})
                index = _index(np.concatenate(slot), np.concatenate(pair))
                n = len(index["pair"])
                if n:
                    yield rows(n, pa.nulls(n, pa.int32()), index)
                part += 1


def align_documents(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every whole text of ``docs`` (``doc_id`` a long, ``text``).

    The first table has one row per document: ``part`` and ``slot`` (its place in
    the index), ``doc_id``, tokens of either vocabulary, groups (the texts between
    two common token ends; each ends with one link) and their digest. A text that
    is null or empty, or that the pieces do not spell, has no tokens and an empty
    digest. The second table is the index: ``pair``, ``plane``, ``part``, ``docs`` and
    ``n``, the number of documents in that bitmap.
    """
    ship_package(docs.sparkSession)
    stored = settle(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _aligned(batches, folder), _STORED), "aligned")
    return (stored.where("pair is null").select("part", "slot", *_DOC_COLUMNS),
            stored.where("pair is not null").select("part", *_INDEX_COLUMNS))


def pair_counts(index: DataFrame) -> DataFrame:
    """``pair``, ``a_id``, ``b_id``, ``n_docs`` and ``n_links`` over all documents."""
    links = F.when(F.col("plane") > 0, F.expr("shiftleft(1L, plane - 1)")).otherwise(1)
    return (index.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("n_docs"),
                                      F.sum(F.col("n") * links).alias("n_links"))
            .select("pair", F.shiftright("pair", _B_BITS).cast("int").alias("a_id"),
                    F.expr(f"pair % {1 << _B_BITS}").cast("int").alias("b_id"), "n_docs", "n_links"))


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by part; sums per document leave when a part is over."""
    def out(part: int, total: np.ndarray) -> pa.RecordBatch:
        slot = np.flatnonzero(total[:, 1])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(slot), part)), pa.array(slot, pa.int32()), *(pa.array(x) for x in total[slot].T)],
            ["part", "slot", "n_best", "count_sum"])

    now, total = None, None
    for batch in batches:
        part = batch.column("part").to_numpy()
        row, slot = unpack_bitmaps(batch.column("docs"))
        times = 1 << np.maximum(batch.column("plane").to_numpy().astype(np.int64) - 1, 0)
        gain = np.stack([times * batch.column("best").to_numpy(), times * batch.column("n_links").to_numpy()], axis=1)
        order = np.argsort(row, kind="stable")
        row, slot = row[order], slot[order]
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            if part[low] != now:
                if now is not None:
                    yield out(now, total)
                now, total = int(part[low]), np.zeros((GROUP_DOCS, 2), np.int64)
            i, j = np.searchsorted(row, [low, high])
            for k in (0, 1):
                np.add.at(total[:, k], slot[i:j], gain[row[i:j], k])
    if now is not None:
        yield out(now, total)


def document_scores(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """``part``, ``slot``, ``n_best`` (links whose pair is the most frequent of its B
    token, ties included) and ``count_sum`` (sum of the links' counts) for every
    document with a link."""
    # One row per piece of the vocabulary.
    highest = F.broadcast(pairs.groupBy("b_id").agg(F.max("n_links").alias("highest")))
    scored = pairs.join(highest, "b_id").select("pair", "n_links", (F.col("n_links") == F.col("highest")).cast("long").alias("best"))
    return (index.join(scored.hint("merge"), "pair").select("part", "plane", "docs", "n_links", "best")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(_scores, "part long, slot int, n_best long, count_sum long"))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how usual
    its pairs are in all documents."""
    docs, index = align_documents(read_table(spark, data_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
    scores = document_scores(index, settle(pair_counts(index), "pairs"))
    return (docs.join(scores, ["part", "slot"], "left")
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                    *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256"))
