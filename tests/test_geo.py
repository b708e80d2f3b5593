"""Catchment operators: upstream tracing, dissolving, clipping and areas."""

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from limnoframe.operators import geo
from limnoframe.operators.geo import (_tile_sums, area_sums, assemble_polygons, cell_edges, polygon_cell_overlap,
                                      upstream_membership)


def _brute_upstream(links, outlets):
    out = set()
    for sid, oc in outlets:
        for c in links:
            seen, x = set(), c
            while x is not None and x in links and x not in seen:
                if x == oc:
                    out.add((sid, c))
                    break
                seen.add(x)
                x = links[x]
    return out


def test_upstream_membership_with_nesting_loops_and_dangling(spark):
    links = {1: None, 2: 1, 3: 2, 4: 3, 5: 2, 6: 99, 7: 8, 8: 7, 9: 8, 10: 11, 11: 12, 12: 10, 13: 12}
    outlets = [(100, 1), (200, 3), (300, 12), (400, 5)]
    flow = spark.createDataFrame(list(links.items()), "cell_id long, downstream_id long")
    out = spark.createDataFrame(outlets, "station_id long, cell_id long")
    got = {(r[0], r[1]) for r in upstream_membership(flow, out).collect()}
    assert got == _brute_upstream(links, outlets)


def test_a_long_chain_of_outlets_takes_few_rounds(spark, monkeypatch):
    n, rounds = 20, []
    materialize = geo.materialize
    monkeypatch.setattr(geo, "materialize", lambda df, r, *a: rounds.append(r) or materialize(df, r, *a))
    links = {c: c - 1 or None for c in range(1, n + 1)}
    outlets = [(100 + c, c) for c in links]
    flow = spark.createDataFrame(list(links.items()), "cell_id long, downstream_id long")
    out = spark.createDataFrame(outlets, "station_id long, cell_id long")
    got = {(r[0], r[1]) for r in upstream_membership(flow, out).collect()}
    assert got == _brute_upstream(links, outlets) and max(rounds) <= 8


def _clipped_area(ring, xmin, ymin, xmax, ymax):
    """Area of a ring within a rectangle, cut off side by side."""
    for axis, bound, side in ((0, xmin, 1), (0, xmax, -1), (1, ymin, 1), (1, ymax, -1)):
        out = []
        for p, q in zip(ring, ring[1:] + ring[:1]):
            inside = [side * (r[axis] - bound) >= 0 for r in (p, q)]
            if inside[0]:
                out.append(p)
            if inside[0] != inside[1]:
                t = (bound - p[axis]) / (q[axis] - p[axis])
                out.append(tuple(bound if k == axis else p[k] + t * (q[k] - p[k]) for k in (0, 1)))
        ring = out
    return shell_area(ring) if ring else 0.0


def test_overlap_equals_clipping_square_by_square(spark, monkeypatch):
    from limnoframe.operators import geo
    monkeypatch.setattr(geo, "RING_BLOCK", 7)
    rng = np.random.default_rng(4)
    shapes, want = [], {}
    for k in range(40):
        # Stars around a point, half of them with corners on the borders of the squares.
        turn = np.sort(rng.random(rng.integers(3, 40))) * 2 * np.pi
        far = rng.uniform(0.05, 4.0, len(turn))
        points = np.stack([far * np.cos(turn), far * np.sin(turn)], 1) + rng.uniform(-1, 1, 2)
        ring = [tuple(map(float, p)) for p in (np.round(points) if k % 2 else points)][::rng.choice([-1, 1])]
        hole = [(0.25, 0.25), (1.5, 0.25), (1.5, 2.0), (0.25, 2.0)] if k % 5 == 0 else []
        shapes.append((k, [[[*ring, ring[0], None], hole]]))
        for i in range(-6, 6):
            for j in range(-6, 6):
                area = _clipped_area(ring, i, j, i + 1, j + 1) - (_clipped_area(hole, i, j, i + 1, j + 1) if hole else 0)
                if area > 1e-9:
                    want[k, i, j] = area
    shapes += [(90, None), (91, []), (92, [[[(0.0, 0.0), (1.0, 1.0)]], None])]
    df = spark.createDataFrame(shapes, "catchment_id long, polygons array<array<array<struct<x:double,y:double>>>>")
    got = {tuple(r)[:3]: r["area_m2"] for r in polygon_cell_overlap(df, 0.0, 0.0, 1.0).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[c] - want[c]) < 1e-9 for c in want)


def test_a_long_ring_keeps_its_area(spark):
    n = 200_000
    t = np.arange(n) * 2 * np.pi / n
    far = 30_000 + 200 * np.sin(500 * t)
    ring = list(zip((300_000 + far * np.cos(t)).tolist(), (6_600_000 + far * np.sin(t)).tolist()))
    df = spark.createDataFrame([(1, [[ring]])], "catchment_id long, polygons array<array<array<struct<x:double,y:double>>>>")
    got = polygon_cell_overlap(df, 250000.0, 6550000.0, 1000.0).agg(F.sum("area_m2"), F.max("area_m2"), F.count("*")).first()
    assert abs(got[0] / shell_area(ring) - 1) < 1e-9 and abs(got[1] - 1e6) < 1e-3 and 2800 < got[2] < 3100


def shell_area(pts):
    a = np.array(pts + pts[:1])
    return 0.5 * abs(np.sum(a[:-1, 0] * a[1:, 1] - a[1:, 0] * a[:-1, 1]))


def test_dissolve_counts_parts_and_holes(spark):
    # A 3x3 block with its centre missing (one hole) and a separate cell
    # touching it only at a corner (a second part).
    cells = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)] + [(3, 3)]
    df = spark.createDataFrame([(1, x * 100.0 + 50, y * 100.0 + 50) for x, y in cells], "k long, x double, y double")
    edges = cell_edges(df, ["k"], 100.0).toPandas()
    assert len(edges) == 12 + 4 + 4
    parts, n_shells, n_holes = assemble_polygons(edges)
    assert (n_shells, n_holes) == (2, 1)
    assert sorted(len(p) for p in parts) == [1, 2]


def _groups(cells):
    """Edge-connected groups of grid cells."""
    left, groups = set(cells), []
    while left:
        todo, own = [left.pop()], []
        while todo:
            x, y = todo.pop()
            own.append((x, y))
            for c in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if c in left:
                    left.remove(c)
                    todo.append(c)
        groups.append(own)
    return groups


def test_holes_that_touch_count_as_flood_fill_does(spark):
    rng = np.random.default_rng(2)
    rows, want = [], {}
    for k in range(60):
        cells = {(x, y) for x in range(6) for y in range(6) if rng.random() < 0.65}
        rows += [(k, x * 100.0 + 50, y * 100.0 + 50) for x, y in cells]
        around = {(x, y) for x in range(-1, 7) for y in range(-1, 7)} - cells
        want[k] = (len(_groups(cells)), len(_groups(around)) - 1, len(cells) * 1e4)
    edges = cell_edges(spark.createDataFrame(rows, "k long, x double, y double"), ["k"], 100.0).toPandas()
    for k, own in edges.groupby("k"):
        parts, n_shells, n_holes = assemble_polygons(own)
        area = sum(shell_area(ring[:-1]) * (1 if i == 0 else -1) for p in parts for i, ring in enumerate(p))
        assert (n_shells, n_holes, area) == want[k]


def test_geojson_features_in_degrees_with_clockwise_shells(spark, data_root):
    import json
    import os
    import tempfile

    from limnoframe.plans.geo import catchments_geojson, write_feature_collection
    feats = catchments_geojson(spark, os.path.join(data_root, "sf0.01"))
    path = write_feature_collection(feats, os.path.join(tempfile.mkdtemp(prefix="geojson-"), "features"))
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    whole = json.loads("".join(open(os.path.join(path, f)).read() for f in parts))
    assert whole["type"] == "FeatureCollection"
    docs = whole["features"]
    assert len(docs) == spark.read.parquet(os.path.join(data_root, "sf0.01", "catchment_shapes.parquet")).count()
    for f in docs:
        if f["geometry"] is None:
            continue
        for part in f["geometry"]["coordinates"]:
            for k, ring in enumerate(part):
                a = np.array(ring)
                assert ring[0] == ring[-1]
                assert (np.abs(a[:, 0]) <= 180).all() and (np.abs(a[:, 1]) <= 90).all()
                signed = 0.5 * np.sum(a[:-1, 0] * a[1:, 1] - a[1:, 0] * a[:-1, 1])
                assert (signed < 0) if k == 0 else (signed > 0)
        assert "catchment_name" in f["properties"]


def test_area_sums_match_a_join_of_cells_and_areas(spark):
    rng = np.random.default_rng(3)
    cells = [(v, dt.date(1969, 12, 20) + dt.timedelta(d), ix, iy, None if rng.random() < 0.3 else float(rng.random()))
             for v in ("RR", "TG") for d in range(20) for ix in range(-2, 11) for iy in (0, 9)]
    # An infinite value counts only for the areas that overlap its cell.
    cells[0] = (*cells[0][:4], math.inf)
    weights = [(k, ix, iy, float(rng.random() + 0.1)) for k in (1, 2, 3) for ix in range(k - 3, k + 6) for iy in (0, 9)]
    weights.append((4, 50, 50, 1.0))  # no cell there
    grid = spark.createDataFrame(cells, "variable string, day date, ix int, iy int, value double")
    areas = spark.createDataFrame(weights, "area long, ix int, iy int, area_m2 double")
    want = {}
    for v, day, ix, iy, value in cells:
        for k, x, y, m2 in weights:
            if (ix, iy) == (x, y) and value is not None:
                total, covered = want.get((k, v, day), (0.0, 0.0))
                want[k, v, day] = total + value * m2, covered + m2
    got = {tuple(r)[:3]: tuple(r)[3:] for r in area_sums(grid, areas, "area", 3).collect()}
    assert got.keys() == want.keys() and sum(math.isinf(t) for t, _ in got.values()) == 1
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_area_sums_are_added_up_in_the_given_number_of_tasks(spark):
    grid = spark.createDataFrame([("RR", dt.date(2000, 1, 1), 0, 0, 2.0)], "variable string, day date, ix int, iy int, value double")
    areas = spark.createDataFrame([(1, 0, 0, 3.0)], "area long, ix int, iy int, area_m2 double")
    sums = area_sums(grid, areas, "area", 13)
    assert sums.rdd.getNumPartitions() == 13 and tuple(sums.first())[3:] == (6.0, 3.0)


def test_a_tile_gives_one_row_per_area_and_day():
    side = range(8)
    at = [(d, ix, iy) for d in range(5) for ix in side for iy in side]
    cells = pa.table({"variable": ["RR"] * len(at), "day": pa.array([d for d, _, _ in at], pa.int32()).cast(pa.date32()),
                      "ix": [ix for _, ix, _ in at], "iy": [iy for _, _, iy in at], "value": [2.0] * len(at)})
    pairs = [(k, ix, iy) for k in (7, 9) for ix in side for iy in side]
    weights = pa.table({"area": [k for k, _, _ in pairs], "ix": [ix for _, ix, _ in pairs], "iy": [iy for _, _, iy in pairs],
                        "area_m2": [0.5] * len(pairs)})
    got = _tile_sums("area", cells, weights).to_pylist()
    assert len(got) == 2 * 5 and {(r["total"], r["covered"]) for r in got} == {(64.0, 32.0)}
