"""Backtests of several models, daily forecasts and learned networks."""

import math

import numpy as np
import pytest

from limnoframe.operators.networks import parents_of
from limnoframe.plans import forecast, networks


def test_all_models_predict_the_same_months(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = forecast.compare_chlorophyll_forecasts(spark, folder).toPandas()
    assert set(got.model) == {"additive", "multiplicative", "logistic", "temp_yearly", "temp_only", "exp_temp", "log_linear"}
    assert (got.groupby(["lake_id", "month"]).n.nunique() == 1).all() and (got.median_ape >= 0).all()
    want = {(r["lake_id"], r["month"]): r for r in forecast.mape_by_month(spark, folder).collect()}
    line = got[got.model == "log_linear"]
    assert len(line) == len(want)
    for r in line.itertuples():
        assert (r.n, r.median_ape) == (want[r.lake_id, r.month]["n"], pytest.approx(want[r.lake_id, r.month]["median_ape"]))


def test_daily_forecast_parts(spark, small_dir):
    got = forecast.forecast_daily_chlorophyll(spark, small_dir).toPandas()
    assert len(got) and np.isfinite(got.yhat).all()
    assert np.allclose(got.yhat, got.trend + got.weekly + got.yearly)
    for _, lake in got.sort_values("ds").groupby("lake_id"):
        future = lake.tail(365)
        assert future.y.isna().all() and lake.head(len(lake) - 365).y.notna().all()
        assert abs(future.weekly.head(7).sum()) < 1e-9 and np.allclose(future.weekly[:-7], future.weekly[7:])
        assert np.allclose(np.diff(future.trend, 2), 0, atol=1e-9)


def test_each_fold_is_judged_by_a_network_learned_without_it(spark, monkeypatch):
    # Labels made up for the test: c copies a, b is unrelated.
    nodes = ["a", "b", "c"]
    levels = {"a": ["L", "H"], "b": ["L", "M", "H"], "c": ["L", "H"]}
    data = [(i // 8, i % 8, "LH"[i * 7 % 5 > 1], "LMH"[i * 11 % 3], "LH"[(i * 7 % 5 > 1) ^ (i % 9 == 0)]) for i in range(95)]
    rows = spark.createDataFrame(data, "lake_id int, year int, a string, b string, c string")
    monkeypatch.setattr(networks, "LAKE_NODES", nodes)
    monkeypatch.setattr(networks, "LEVELS", levels)
    monkeypatch.setattr(networks, "_labels", lambda spark, data_dir: rows)
    got = {r["fold"]: r for r in networks.learned_network_cross_validation(spark, "").collect()}
    assert sorted(got) == list(range(10))
    for fold, r in got.items():
        test, train = data[fold::10], [d for i, d in enumerate(data) if i % 10 != fold]
        part = spark.createDataFrame(train, rows.schema)
        arcs = networks.hill_climb(part, nodes, levels, "bde")
        loss = 0.0
        for node, parents in parents_of(nodes, arcs).items():
            at = {n: rows.columns.index(n) for n in nodes}
            q = math.prod(len(levels[p]) for p in parents)
            for t in test:
                same = [d for d in train if all(d[at[p]] == t[at[p]] for p in parents)]
                hits = sum(d[at[node]] == t[at[node]] for d in same)
                loss -= math.log((hits + 1 / q / len(levels[node])) / (len(same) + 1 / q))
        assert (r["n_test"], r["n_arcs"]) == (len(test), len(arcs)) and r["loss"] == pytest.approx(loss / len(test))


def test_a_single_row_is_judged_by_uniform_tables(spark, monkeypatch):
    labels = {n: levels[0] for n, levels in networks.LEVELS.items()}
    row = spark.createDataFrame([(1, 2000, *labels.values())], "lake_id int, year int, " + ", ".join(f"{n} string" for n in labels))
    monkeypatch.setattr(networks, "_labels", lambda spark, data_dir: row)
    only = networks.learned_network_cross_validation(spark, "").collect()
    assert [(r["fold"], r["n_test"], r["n_arcs"]) for r in only] == [(0, 1, 0)]
    assert only[0]["loss"] == pytest.approx(sum(math.log(len(levels)) for levels in networks.LEVELS.values()))
