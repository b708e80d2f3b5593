"""Seasonal outlook, proposed class bounds and rank positions against brute force."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from limnoframe.operators.networks import state_grid
from limnoframe.operators.profile import pooled_quantiles
from limnoframe.operators.windows import ranked, running_sums, with_range
from limnoframe.plans import outlook


def test_outlook_equals_the_sum_over_the_whole_joint(spark, small_dir, monkeypatch):
    # Lake-years made up for the test, for a network small enough to enumerate.
    parents = {"tp_es": ["tp_prev"], "chla_es": ["tp_es", "chla_prev"]}
    nodes = {v: outlook.LEVELS[v] for v in ("tp_prev", "chla_prev", "tp_es", "chla_es")}
    for name, value in (("OUTLOOK_PARENTS", parents), ("EVIDENCE", ["tp_prev", "chla_prev"]), ("LEVELS", nodes),
                        ("DRIVER_BOUNDS", {v: outlook.DRIVER_BOUNDS[v] for v in nodes}),
                        ("FAMILIES", {v: sorted(parents.get(v, [])) for v in nodes})):
        monkeypatch.setattr(outlook, name, value)
    data = [(lake, year, *(levels[(lake * 3 + year * 5 + lake * year * i) % len(levels)] if (lake + year + i) % 7 else None
                           for i, levels in enumerate(nodes.values()))) for lake in range(6) for year in range(2000, 2004)]
    labels = spark.createDataFrame(data, "lake_id long, year int, " + ", ".join(f"{v} string" for v in nodes))
    tables = outlook.tables_before(labels).toPandas()
    rows = [dict(zip(("lake_id", "year", *nodes), r)) for r in data]

    def chance(row, node, year):
        family = outlook.FAMILIES[node]
        seen = [r for r in rows if r["year"] < year and r[node] and all(r[p] for p in family)]
        same = [r for r in seen if all(r[p] == row[p] for p in family)]
        q = math.prod(len(nodes[p]) for p in family)
        return (sum(r[node] == row[node] for r in same) + 1 / q / len(nodes[node])) / (len(same) + 1 / q)

    for year in (2000, 2003):
        cases = labels.where(F.col("year") == year).toPandas()
        cases["evidence"], cases["known_in"] = cases.lake_id.astype(str), year
        got = outlook._posteriors(tables[tables.year == year], cases)
        for r in cases.to_dict("records"):
            joint = {}
            for states in itertools.product(*nodes.values()):
                world = dict(zip(nodes, states))
                if all(r[v] in (None, world[v]) for v in outlook.EVIDENCE):
                    joint[states] = math.prod(chance(world, v, year) for v in nodes)
            for g in got[got.evidence == r["evidence"]].to_dict("records"):
                at = list(nodes).index(g["target"])
                want = sum(p for s, p in joint.items() if s[at] == g["state"]) / sum(joint.values())
                assert g["probability"] == pytest.approx(want, abs=1e-12)


def test_outlook_rows_of_the_tables(spark, small_dir):
    got = outlook.summer_outlook_hindcast(spark, small_dir).toPandas()
    assert not got.duplicated(["lake_id", "year", "target", "state"]).any()
    assert got.groupby(["lake_id", "year", "target"]).probability.sum().sub(1).abs().max() < 1e-9
    assert len(got) == len(got[["lake_id", "year"]].drop_duplicates()) * sum(
        len(state_grid(t, [], outlook.LEVELS)) for t in outlook.OUTLOOK_PARENTS)


def test_bounds_keep_a_tenth_of_the_values_in_each_class():
    values = list(range(100))
    below = lambda t: sum(v < t for v in values)
    splits = [(0.5, 95.0), (0.4, 50.0), (0.4 + 1e-12, 60.0), (0.3, 55.0), (0.2, 20.0), (0.1, 80.0)]
    # 95 leaves five values above it, 60 ties with 50, 55 lies too close to 60 and 50.
    assert outlook.choose_bounds(splits, below, 100) == [20.0, 50.0, 60.0]
    assert outlook.choose_bounds([(0.5, 5.0)], below, 100) == []


def test_positions_run_through_groups_larger_than_a_task(spark):
    data = [(i % 3 if i % 10 else None, (i * 37) % 101 / 4, i) for i in range(900)]
    df = spark.createDataFrame(data, "g int, v double, id int")
    got = ranked(df, ["g"], ["v", "id"], "at", "n").collect()
    for group in {r[0] for r in data}:
        rows = sorted((v, i) for g, v, i in data if g == group)
        assert [(r["v"], r["id"]) for r in sorted((r for r in got if r["g"] == group), key=lambda r: r["at"])] == rows
        assert {r["n"] for r in got if r["g"] == group} == {len(rows)}
    probs = (0.0, 0.333, 0.5, 1.0)
    exact = {r["g"]: r["q"] for r in df.where("g is not null").groupBy("g").agg(
        F.percentile("v", F.array(*map(F.lit, probs))).alias("q")).collect()}
    for r in pooled_quantiles(df.where("g is not null"), "g", "v", probs, "q").collect():
        assert r["q"] == pytest.approx(exact[r["g"]])


def test_running_sums_pass_from_range_to_range(spark):
    data = [(i % 3, float((i * 37) % 907), i) for i in range(900)] + [(7, 1.0, 5)]
    df = with_range(spark.createDataFrame(data, "g int, x double, n long"), ["g"], "x", "range", 16)
    assert 10 < df.where("g = 0").select("range").distinct().count() <= 16
    got = running_sums(df, ["g"], "x", "range", ["n"]).collect()
    assert len(got) == len(data)
    for g in (0, 1, 2, 7):
        rows, total = sorted((x, n) for k, x, n in data if k == g), 0
        for r, (x, n), after in zip(sorted((r for r in got if r["g"] == g), key=lambda r: r["x"]), rows, [*rows[1:], (None,)]):
            total += n
            assert (r["x"], r["n_upto"], r["n_all"], r["x_next"]) == (x, total, sum(n for _, n in rows), after[0])
