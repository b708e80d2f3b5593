"""Recall of the similarity join, and its work on chains of half-similar texts."""

import random

from pyspark.sql import functions as F

from limnoframe.llm import similarity


def shingles(words):
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_pairs_just_over_the_threshold_are_found(spark):
    rng = random.Random(17)
    rows, pairs = [], []
    while len(pairs) < 400:
        words = [f"w{rng.randrange(10 ** 9)}" for _ in range(rng.randrange(60, 200))]
        other = list(words)
        for _ in range(rng.randrange(1, 4)):
            other[rng.randrange(len(other))] = f"x{rng.randrange(10 ** 9)}"
        a, b = shingles(words), shingles(other)
        if 0.8 <= len(a & b) / len(a | b) < 0.87:
            pairs.append(len(rows))
            rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(other))]
    got = {r["doc_id"]: r for r in similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = sum(got[i]["class_id"] == got[i + 1]["class_id"] == i and got[i]["n_links"] == 1 for i in pairs)
    # By calculation 99.5 % or more of such pairs meet.
    assert found >= 0.97 * len(pairs)


def test_a_chain_of_half_similar_texts_makes_no_large_group(spark, monkeypatch):
    """Each text shares two thirds of its words with the next, so many neighbours
    meet by chance, but texts further apart must not be compared."""
    words = [f"w{i}" for i in range(50 * 400 + 150)]
    docs = spark.createDataFrame([(i, " ".join(words[50 * i:50 * i + 150])) for i in range(400)], "doc_id long, text string")
    seen, members = [], similarity._members

    def spy(prefixes):
        seen.append(members(prefixes))
        return seen[-1]

    monkeypatch.setattr(similarity, "_members", spy)
    assert similarity.similar_documents(docs).where("class_id <> doc_id or n_links > 0").count() == 0
    sizes = [r["count"] for r in seen[0].groupBy("prefix").count().collect()]
    assert sizes and max(sizes) <= 3 and sum(n * n for n in sizes) < 10 * 400


def test_links_of_a_large_group_are_counted_once(spark):
    """All texts are similar to each other, but not all share the same prefixes."""
    rng = random.Random(19)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(90):
        own = list(base)
        own[rng.randrange(200)] = f"x{i}"
        rows.append((i, " ".join(own)))
    sets = [shingles(t.split()) for _, t in rows]
    want = {i: sum(len(a & b) / len(a | b) >= 0.8 for b in sets) - 1 for i, a in enumerate(sets)}
    got = similarity.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").withColumn("tree", F.lit(1))).collect()
    assert {r["doc_id"]: r["n_links"] for r in got} == want and {r["class_id"] for r in got} == {0}
