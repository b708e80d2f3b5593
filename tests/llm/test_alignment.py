"""Alignment of two vocabularies against a plain loop over all tokens."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from limnoframe.llm import alignment


@given(st.lists(st.sets(st.integers(0, alignment.GROUP_DOCS - 1), min_size=1, max_size=600), max_size=6))
@settings(deadline=None, max_examples=60)
def test_bitmaps_round_trip(rows):
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    slot = np.array([s for r in rows for s in sorted(r)], np.int64)
    got = alignment.unpack_bitmaps(alignment.pack_bitmaps(row, slot, len(rows)))
    assert sorted(zip(*(x.tolist() for x in got))) == list(zip(row.tolist(), slot.tolist()))


@pytest.fixture(scope="module")
def plain():
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def piece(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    # The printable stand-ins of bytes in a byte-level vocabulary.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in shown}
    byte |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in shown)}

    def align(text):
        if not text:
            return None
        data = (" " + text).encode()
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        tokens = [bytes(byte[c] for c in a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]
        if any(b"".join(t) != data for t in tokens):
            return None
        ends = [np.cumsum([len(x) for x in t]).tolist() for t in tokens]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((ids[0][i:p], ids[1][j:q]))
            links.append((ids[0][p - 1], ids[1][q - 1]))
            i, j = p, q
        return len(ids[0]), len(ids[1]), groups, links

    return align


def test_documents_equal_a_plain_loop(spark, plain):
    rng = random.Random(13)
    pool = ["the", "water", "Überlauf", "näher", "12.5", "</s>", "<|endoftext|>", "\n", "  ", "漢字", "\U0001F600", "unbelievable,", "▁"]
    texts = [" ".join(rng.choices(pool, k=rng.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "the", "the", "the water " * 700, " " * 20_000, "x\x00y", texts[0], "ﬁne ½"]
    aligned = [plain(t) for t in texts]
    count = Counter(link for x in aligned if x for link in x[3])
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    want = []
    for i, x in enumerate(aligned):
        if x is None:
            want.append((i, 0, 0, 0, 0, 0, 0, ""))
            continue
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in x[2])
        want.append((i, x[0], x[1], len(x[2]), len(x[3]), sum(count[k] == highest[k[1]] for k in x[3]),
                     sum(count[k] for k in x[3]), hashlib.sha256(shown.encode()).hexdigest()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    folder = os.environ["TOKENIZER_DIR"]
    found, index = alignment.align_documents(docs.withColumn("pair", F.lit(1)).withColumn("slot", F.lit(1)), folder)
    pairs = alignment.pair_counts(index)
    got = (found.join(alignment.document_scores(index, pairs), ["part", "slot"], "left")
           .selectExpr("doc_id", "n_a", "n_b", "n_groups", "n_groups", "coalesce(n_best, 0)", "coalesce(count_sum, 0)", "groups_sha256"))
    assert sorted(map(tuple, got.collect())) == want
    holders = Counter(link for x in aligned if x for link in set(x[3]))
    assert {(r["a_id"], r["b_id"]): (r["n_docs"], r["n_links"]) for r in pairs.collect()} == {
        k: (holders[k], n) for k, n in count.items()}


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    found, index = alignment.align_documents(none, os.environ["TOKENIZER_DIR"])
    assert found.count() == 0 and alignment.document_scores(index, alignment.pair_counts(index)).count() == 0
