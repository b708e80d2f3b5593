"""Removal of shared lines against a plain loop over all lines."""

import random
from collections import defaultdict

from limnoframe.llm import lines

SPACE = " \t\n\x0b\x0c\r"
UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def expected(rows, min_chars=40, min_docs=5):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(SPACE).translate(UPPER)
            if doc is not None and len(key) >= min_chars:
                holders[key].add(doc)
    out = []
    for doc, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if doc is None or len(holders[k := x.strip(SPACE).translate(UPPER)]) < min_docs
                or doc == max(holders[k])]
        out.append((doc, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(out, key=repr)


def test_lines_equal_a_plain_loop(spark):
    rng = random.Random(7)
    pool = ["Alle Rechte VORBEHALTEN, Nachdruck nur mit Erlaubnis " + str(i) for i in range(12)]
    pool += ["ÄÖ" * 20, "Ä" * 39, "x" * 40, " " + "y" * 39, "İ" * 40, "short"]
    rows = [(i, "\n".join(rng.choice(["", " ", "\t", "\r"]) + (line if rng.random() < .7 else line.upper())
                          + rng.choice(["", "  ", "\x0b"]) for line in rng.choices(pool, k=rng.randrange(6))))
            for i in range(60)]
    # A footer that most documents hold, a text of many lines, and odd rows.
    footer = "this footer is on nearly all pages of the whole site"
    rows += [(i, f"own text {i}\n{footer}") for i in range(100, 700)]
    rows += [(700, "\n".join([footer, "a line", ""] * 500)), (701, None), (702, ""), (None, footer), (703, footer),
             (703, f"{footer}\nother text, same id"), (3, rows[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = lines.drop_shared_lines(docs, lines.keep_bitmaps(docs)).collect()
    assert sorted(((r[0], r[1] or "", r[2], r[3]) for r in got), key=repr) == expected(rows)


def test_a_bitmap_lists_only_words_that_lose_lines(spark):
    text = "\n".join(["x"] * 200 + ["a line long enough to be looked for anywhere"] + ["x"] * 200)
    docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
    got = lines.keep_bitmaps(docs).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in got] == [0, 1, 2, 3]
    assert all(r["n_dropped"] == 1 and [(w["word"], ~w["bits"]) for w in r["keep"]] == [(3, 1 << 8)] for r in got)


def test_clashing_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6, 7)], "doc_id long, text string, keep int, n_dropped int, position int")
    for rows in (docs, docs.limit(0)):
        out = lines.drop_shared_lines(rows, lines.keep_bitmaps(rows))
        assert out.columns == ["doc_id", "text", "keep", "position", "n_lines", "n_dropped"]
        assert out.count() == rows.count()
