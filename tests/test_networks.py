"""Network operators: counts, tables, scores and tests on built rows."""

import math
import random

from pyspark.sql import functions as F

from limnoframe.operators.networks import (bayes_prob, chi2_sf, counts_on_grid, family_score,
                                           is_acyclic, orient_edges, parents_of)


def _rows(spark):
    data = []
    for i in range(60):
        a = "H" if i % 3 == 0 else "L"
        b = a if i % 5 else ("L" if a == "H" else "H")
        data.append((a, b, None if i == 7 else ("H" if i % 2 else "L")))
    return spark.createDataFrame(data, "a string, b string, c string")


def test_counts_and_bayes_tables_sum_to_one(spark):
    levels = {"a": ["L", "H"], "b": ["L", "H"], "c": ["L", "H"]}
    par = parents_of(["a", "b", "c"], [("a", "b"), ("b", "c")])
    c = counts_on_grid(_rows(spark), par, levels)
    assert c.count() == 2 + 4 + 4
    assert c.filter("node = 'c'").agg(F.sum("n")).collect()[0][0] == 59
    sums = c.withColumn("p", bayes_prob(1.0)).groupBy("node", "parent_states").agg(F.sum("p").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-12 for r in sums)


def test_scores_and_acyclicity():
    counts = {("", "L"): 30, ("", "H"): 10}
    ll = family_score(counts, 2, 1, 40, "loglik")
    assert abs(ll - (30 * math.log(0.75) + 10 * math.log(0.25))) < 1e-12
    assert abs(family_score(counts, 2, 1, 40, "bic") - (ll - math.log(40) / 2)) < 1e-12
    assert is_acyclic(["a", "b"], [("a", "b")]) and not is_acyclic(["a", "b"], [("a", "b"), ("b", "a")])


def test_chi2_survival_known_values():
    assert abs(chi2_sf(3.841458820694124, 1) - 0.05) < 1e-9
    assert abs(chi2_sf(5.991464547107979, 2) - 0.05) < 1e-9
    assert abs(chi2_sf(18.307038053275146, 10) - 0.05) < 1e-9


def test_hill_climb_recovers_planted_dependency(spark):
    from limnoframe.plans.networks import hill_climb
    data = []
    for i in range(200):
        a = ["L", "M", "H"][i % 3]
        b = a if i % 10 else "L"          # b copies a, with a little noise
        c = "H" if (i * 7) % 11 < 5 else "L"  # unrelated to a and b
        data.append((a, b, c))
    rows = spark.createDataFrame(data, "a string, b string, c string")
    levels = {"a": ["L", "M", "H"], "b": ["L", "M", "H"], "c": ["L", "H"]}
    steps = []
    arcs = hill_climb(rows, ["a", "b", "c"], levels, log=steps)
    assert arcs == {("a", "b")}
    assert steps == sorted(steps)


def test_edges_are_directed_only_where_data_can_tell():
    # a and b are independent and both act on c, so c must act on d.
    assert orient_edges([("a", "c"), ("b", "c"), ("c", "d")], {("a", "b"): ()}) == {("a", "c"), ("b", "c"), ("c", "d")}
    # A chain a - c - b looks the same from both ends.
    assert orient_edges([("a", "c"), ("b", "c")], {("a", "b"): ("c",)}) == set()
    # a -> b -> d closes the third side, whichever way the names sort.
    edges = [("a", "b"), ("b", "d"), ("a", "d"), ("b", "x"), ("x", "y")]
    arcs = orient_edges(edges, {("a", "x"): (), ("d", "x"): ("b",)})
    assert {("a", "b"), ("x", "b"), ("b", "d"), ("a", "d")} <= arcs and ("y", "x") not in arcs
    # e points at neither of the two that point at c, but an arc from c would close a loop or add a collider.
    edges = [("a", "c"), ("b", "c"), ("a", "e"), ("b", "e"), ("c", "e")]
    assert orient_edges(edges, {("a", "b"): ("e",)}) == {("a", "c"), ("b", "c"), ("e", "c")}
    # Both ends of c - d are claimed.
    assert orient_edges([("a", "c"), ("c", "d"), ("b", "d")], {("a", "d"): (), ("b", "c"): ()}) == {("a", "c"), ("b", "d")}
    assert orient_edges([], {("a", "b"): ()}) == set()


def test_blankets_find_a_planted_collider_and_a_chain(spark, monkeypatch):
    from limnoframe.plans import networks
    rng = random.Random(11)
    noisy = lambda v, p=0.9: v if rng.random() < p else "LH"[v == "L"]
    data = []
    for _ in range(4000):
        a, b, x = (rng.choice("LH") for _ in range(3))
        y = noisy(x)
        data.append((a, b, noisy("H" if "H" in (a, b) else "L"), x, y, noisy(y)))
    nodes = ["a", "b", "c", "x", "y", "z"]
    rows = spark.createDataFrame(data, ", ".join(f"{n} string" for n in nodes))
    for name, value in (("LAKE_NODES", nodes), ("LEVELS", {n: ["L", "H"] for n in nodes}), ("_labels", lambda *_: rows)):
        monkeypatch.setattr(networks, name, value)
    got = {tuple(r) for r in networks.learn_iamb(spark, "").collect()}
    assert got == {("a", "c", True), ("b", "c", True), ("x", "y", False), ("y", "z", False)}
