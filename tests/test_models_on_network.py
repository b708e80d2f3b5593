"""Model jobs on the stored network: their results must fit together."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from limnoframe.plans import geo, lake, networks, stations


@pytest.fixture(scope="module")
def network(data_root):
    return os.path.join(data_root, "sf0.01")


def test_active_days_are_near_the_exact_number(spark, network):
    exact = (stations.station_daily_series(spark, network).where("value is not null")
             .groupBy("station_id", "variable").agg(F.count_distinct("day").alias("exact")).collect())
    got = {(r["station_id"], r["variable"]): r["n_days_approx"] for r in stations.approx_active_days(spark, network).collect()}
    assert len(got) == len(exact) > 0
    assert all(abs(got[r["station_id"], r["variable"]] - r["exact"]) <= max(1, 0.05 * r["exact"]) for r in exact)


def test_residuals_are_what_the_fit_leaves(spark, network, monkeypatch):
    res = networks.network_residuals(spark, network).toPandas()
    values = lake.year_season_matrix(spark, network).toPandas().set_index(["lake_id", "year"])
    assert len(res)
    for node, own in res.groupby("node"):
        actual = values.loc[list(zip(own["lake_id"], own["year"])), node].to_numpy(float)
        assert np.allclose(own["fitted"] + own["residual"], actual)
        assert abs(own["residual"].mean()) < 1e-6 * max(1, np.abs(actual).max())
        ranked = own.sort_values(["residual", "lake_id", "year"])["theoretical"].to_numpy()
        assert (np.diff(ranked) > 0).all() and np.allclose(ranked, -ranked[::-1], atol=1e-6)
    unfitted = networks.fit_gaussian_network(spark, network).withColumn("coef", F.lit(None).cast("double"))
    monkeypatch.setattr(networks, "fit_gaussian_network", lambda *_: unfitted)
    assert networks.network_residuals(spark, network).count() == 0


def test_boxes_take_the_grid_cells_inside(spark, network):
    boxes = {r["station_id"]: r for r in geo.station_extent_boxes(spark, network).collect()}
    cells = geo.ingest_grid_values(spark, network).groupBy("ix", "iy", "x", "y").count().collect()
    want = {(s, c["ix"], c["iy"]): c["count"] for s, b in boxes.items() for c in cells
            if b["xmin"] <= c["x"] <= b["xmax"] and b["ymin"] <= c["y"] <= b["ymax"]}
    got = geo.grid_subset_boxes(spark, network).groupBy("station_id", "ix", "iy").count().collect()
    assert {tuple(r)[:3]: r["count"] for r in got} == want
