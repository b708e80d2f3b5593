"""Removes lines that many documents share, such as menus, notices and footers.

Lines are known by hashes. The hashes are range-partitioned together with the
document, so a line that a third of all documents hold spreads over many ranges,
and each range is read in order: hash, then document, then position. What leaves
the ranges is a bitmap of kept lines per document, never text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from limnoframe.llm.common import settle
from limnoframe.session import read_table

MIN_CHARS, MIN_DOCS = 40, 5
WORD_BITS = 64
_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_HASH = ["h1", "h2"]


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: their characters without
    ASCII white space at the ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACE))
    # ``lower`` is much faster than ``translate`` and equal to it on ASCII text.
    return (F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare))
            .otherwise(F.translate(bare, _UPPER, _LOWER)))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    key = F.col("key")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(text_lines(F.col("text"))))
            .select("doc_id", "text_hash", F.col("pos").alias("position"), line_key(F.col("col")).alias("key"))
            .where(F.char_length(key) >= min_chars)
            .select("doc_id", "text_hash", "position", F.xxhash64(key).alias("h1"),
                    F.xxhash64(F.lit(1), key).alias("h2")))


def _hashes_over_ranges(lines: DataFrame) -> DataFrame:
    """Last document and number of documents of every hash that goes on from one
    range into the next: at most one hash per range."""
    ends = lines.groupBy("range").agg(F.min(F.struct(*_HASH)).alias("low"), F.max(F.struct(*_HASH)).alias("high"))
    after = F.lead("low").over(Window.orderBy("range"))
    shared = (ends.select("high", after.alias("next")).where("high = next").select("high.*").distinct())
    return (lines.join(F.broadcast(shared), _HASH).groupBy(*_HASH, "doc_id").agg(F.lit(1).alias("one"))
            .groupBy(*_HASH).agg(F.max("doc_id").alias("all_last"), F.sum("one").alias("all_docs")))


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep`` for every
    document of ``docs`` (``doc_id``, ``text``) that loses a line.

    A line goes if its key has ``min_chars`` characters or more, is found in
    ``min_docs`` documents or more, and a larger ``doc_id`` has it too. ``keep``
    lists words of 64 lines as (``word``, ``bits``), bit i of word w standing for
    line 64 w + i, set if the line stays. Words without a dropped line are left
    out. Rows with the same ``doc_id`` count as one document; ``text_hash`` tells
    their texts apart. Rows without a ``doc_id`` neither count nor lose lines.
    """
    order = [*_HASH, F.desc("doc_id")]
    lines = settle(_long_lines(docs.where("doc_id is not null"), min_chars)
                   .repartitionByRange(*order).sortWithinPartitions(*order, "position")
                   .withColumn("range", F.spark_partition_id()), "line-hashes")
    same = Window.partitionBy("range", *_HASH)
    seen = (lines.withColumn("rank", F.dense_rank().over(same.orderBy(F.desc("doc_id"))))
            .withColumn("docs", F.max("rank").over(same)).withColumn("last", F.max("doc_id").over(same)))
    dropped = (seen.join(F.broadcast(_hashes_over_ranges(lines)), _HASH, "left")
               .where((F.coalesce("all_docs", "docs") >= min_docs)
                      & (F.col("doc_id") < F.coalesce("all_last", "last"))))
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    words = (dropped.groupBy("doc_id", "text_hash", F.expr(f"position div {WORD_BITS}").cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("bits")))
    return (words.groupBy("doc_id", "text_hash")
            .agg(F.sum(F.bit_count("bits")).alias("n_dropped"),
                 F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("keep")))


def _all_words(keep: Column) -> Column:
    """``keep`` as an array with one entry per word up to the last listed one, so
    that a line's word is found by its index."""
    def filled(entry: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(keep, i - 1)["word"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), entry["word"] - before - 1), F.array(entry["bits"]))

    return F.flatten(F.transform(keep, filled))


def drop_shared_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Replace ``text`` by its kept lines and add ``n_lines`` (before that) and
    ``n_dropped``, in place of columns of these names. Texts that lose no line
    stay as they are, null included."""
    found = bitmaps.select("doc_id", F.col("text_hash").alias("text__hash"), F.col("n_dropped").alias("dropped__n"),
                           _all_words(F.col("keep")).alias("keep__words"))
    lines = text_lines(F.col("text"))
    kept = F.filter(lines, lambda line, i: F.getbit(
        F.coalesce(F.get("keep__words", F.floor(i / WORD_BITS).cast("int")), F.lit(-1).cast("long")),
        i % WORD_BITS) == 1)
    return (docs.withColumn("text__hash", F.xxhash64("text")).join(found.hint("merge"), ["doc_id", "text__hash"], "left")
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce("dropped__n", F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col("dropped__n").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .select(*(c for c in docs.columns if c not in ("n_lines", "n_dropped")), "n_lines", "n_dropped"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the long lines that five or more
    documents share, as a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (drop_shared_lines(docs, keep_bitmaps(docs))
            .select("doc_id", "n_lines", "n_dropped",
                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")))
