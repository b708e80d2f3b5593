"""Spelling variants against a comparison of all pairs."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from limnoframe.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sets(st.text("abä", min_size=1, max_size=7), min_size=1, max_size=25), min_size=1, max_size=4))
def test_near_pairs_equal_all_pairs(blocks):
    blocks = [sorted(b) for b in blocks]
    words = [w for b in blocks for w in b]
    block = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    i, j, _ = spelling.near_pairs(words, block)
    want = {(a, b) for a in range(len(words)) for b in range(a + 1, len(words))
            if block[a] == block[b] and one_edit(words[a], words[b])}
    assert len(i) == len(want) and set(zip(i.tolist(), j.tolist())) == want


def expected(count):
    out, forms = {}, {}
    for w, n in count.items():
        near = [x for x in count if one_edit(w, x)]
        best = min(near, key=lambda x: (-count[x], x), default=None)
        if best and count[best] >= 2 * n:
            forms[w] = best
        out[w] = [forms.get(w), None, n, len(near), count[forms[w]] if w in forms else None]
    for w in out:
        root = w
        while root in forms:
            root = forms[root]
        out[w][1] = root
    return {w: tuple(x) for w, x in out.items()}


def test_variants_equal_all_pairs_also_in_halved_blocks(spark, monkeypatch):
    rng = random.Random(11)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(1, 9))) for _ in range(700)}
    # Most words share a long beginning.
    words |= {"verylongsharedbeginning" + "".join(rng.choice("ab") for _ in range(rng.randrange(1, 8))) for _ in range(300)}
    count = {w: rng.choice([3, 4, 7, 9, 20, 60, 200]) for w in words}
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 8)
    got = spelling.spelling_variants(spark.createDataFrame(list(count.items()), "word string, n int")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(count) and len(got) == len(count)


def test_words_of_odd_texts(spark):
    long = "x" * 50_000
    rows = [("Ärger ärger ÄRGER ärger", "a"), (None, "b"), ("", "c"), ("Strasse strasse, STRASSE-Strase 12", "d"),
            ("strase strasse strase 漢字漢字漢字", "e"), (f"{long} {long} {long} {long}y {long}y {long}y", "f")]
    docs = spark.createDataFrame(rows, "text string, word string")
    got = {r["word"]: r for r in spelling.text_variants(docs).collect()}
    # Only A-Z are put in lower case; a form must be twice as frequent.
    assert set(got) == {"strasse", "strase", long, long + "y"}
    assert got["strase"]["n_near"] == 1 and got["strase"]["form"] is None and got["strasse"]["n"] == 4
    assert got[long]["n_near"] == 1
    assert spelling.text_variants(docs.limit(0)).count() == 0
