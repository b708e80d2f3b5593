"""Search boxes, equal-area catchments, missing grid days, CSV exchange, forecast
ranges and matrices per target, on small tables with known answers."""

import datetime as dt
import math
import os
import random
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from limnoframe.plans import features, forecast, geo
from limnoframe.sources.csv import read_site_csv, write_site_csv

SHAPE = "catchment_id long, polygons array<array<array<struct<x: double, y: double>>>>"


def stored(spark, **tables):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_moved_catchments_keep_their_form_and_nulls(spark):
    ring = [(300000.0, 6600000.0), (310000.0, 6600000.0), (310000.0, 6610000.0), (300000.0, 6610000.0)]
    rows = [(1, [[ring]]), (2, None), (3, [[[(None, 1.0), ring[0], None]], None])]
    folder = stored(spark, catchment_shapes=spark.createDataFrame(rows, SHAPE))
    got = {r["catchment_id"]: r for r in geo.catchments_equal_area(spark, folder).collect()}
    # The grid of UTM 33N is up to 0.1 % off true area here.
    assert len(got[1]["polygons"][0][0]) == 4 and abs(got[1]["area_km2"] - 100) < 0.15
    assert got[2]["polygons"] is None and got[2]["area_km2"] is None
    assert got[3]["polygons"][0][0][2] is None and got[3]["polygons"][1] is None


def test_fetch_plan_lists_all_days_the_grid_lacks(spark, data_root):
    grid = spark.createDataFrame([("RR", dt.date(2000, 1, 1), None)] * 2 + [("TG", dt.date(2000, 1, 2), 1.0)],
                                 "variable string, day date, value double")
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "catalog_pages.parquet"))
    for catalog in (pages, pages.limit(0)):
        folder = stored(spark, grid_values=grid, catalog_pages=catalog.unionAll(catalog))
        plan = geo.grid_fetch_plan(spark, folder, "2000-01-01", "2000-01-03").orderBy("variable", "day").collect()
        assert [(r["variable"], r["day"].day) for r in plan] == [("RR", 2), ("RR", 3), ("TG", 1), ("TG", 3)]
    assert all(r["url"] is None and r["n_files"] == 0 for r in plan)
    found = geo.grid_fetch_plan(spark, stored(spark, grid_values=grid.limit(0), catalog_pages=pages)).where("n_files > 0").collect()
    assert found and all(f"{r['day']:%Y%m%d}.nc" in r["url"] and f"/{r['variable']}/" in r["url"] for r in found)


def test_csv_exchange_is_lossless_and_repeatable(spark):
    rows = [(1, dt.date(2000, 2, 29), 0.1 + 0.2, None), (1, dt.date(1969, 1, 1), 0.0, 1e-300), (2, dt.date(2001, 1, 1), None, None)]
    df = spark.createDataFrame(rows, "lake_id long, day date, a double, b double")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "panel")
    for _ in range(2):
        write_site_csv(df, path, "lake_id")
        assert sorted(map(tuple, read_site_csv(spark, path, df.schema).collect()), key=repr) == sorted(rows, key=repr)
    with open(os.path.join(path, "lake_id=2", "delivered.csv"), "w") as f:
        f.write("day,a,b\n31/12/2003,5,\n")
    assert (2, dt.date(2003, 12, 31), 5.0, None) in map(tuple, read_site_csv(spark, path, df.schema).collect())


def test_ranges_use_only_errors_known_at_the_cutoff(spark):
    rng = np.random.default_rng(5)
    start, rows = dt.date(1980, 1, 31), []
    for k in range(200):
        cutoff = start + dt.timedelta(days=90 * k)
        for h in (30, 60, 90):
            rows.append((1, cutoff, cutoff + dt.timedelta(days=h), float(np.exp(rng.normal(0, 0.4))), 1.0, h))
    df = spark.createDataFrame(rows, "lake_id long, cutoff date, ds date, y double, yhat double, horizon_days int")
    got = {r["horizon_days"]: r for r in forecast.interval_coverage(df).collect()}
    want = {}
    for _, cutoff, _, y, _, h in rows:
        known = [math.log(r[3]) for r in rows if r[2] <= cutoff]
        if len(known) >= 10:
            low, high = np.exp(np.quantile(known, [0.1, 0.9]))
            want.setdefault(h, []).append((low <= y <= high, high - low))
    # Each horizon alone has more than a tenth of the rows.
    for h, own in want.items():
        assert got[h]["n"] == len(own)
        assert got[h]["coverage"] == pytest.approx(np.mean([x[0] for x in own])) == pytest.approx(0.8, abs=0.1)
        assert got[h]["width"] == pytest.approx(np.mean([x[1] for x in own]))


def test_station_and_grid_at_one_place(spark):
    day = [dt.date(2000, 1, d) for d in range(1, 6)]
    station = (7, 250999.0, 6550000.0, 32633)
    stations = spark.createDataFrame([station, (8, 0.0, 0.0, 32633)], "station_id long, longitude double, latitude double, epsg int")
    info = spark.createDataFrame([(1, 7, "temp", "degC", "gauge", None), (2, 8, "temp", "degC", "gauge", None)],
                                 "series_id long, station_id long, variable string, unit string, source string, member int")
    at = dt.datetime(2001, 1, 1)
    daily = spark.createDataFrame([(s, 6 + s, "temp", d, float(i), "ok", at) for s in (1, 2) for i, d in enumerate(day)],
                                  "series_id long, station_id long, variable string, day date, value double, flag string, loaded_at timestamp")
    grid = spark.createDataFrame([("TG", d, 0, 0, 250500.0, 6550500.0, 272.15 + i) for i, d in enumerate(day[:4])] * 2,
                                 "variable string, day date, ix int, iy int, x double, y double, value double")
    folder = stored(spark, monitoring_stations=stations, series_info=info, daily_values=daily, grid_values=grid)
    (r,) = geo.station_grid_comparison(spark, folder).collect()
    assert (r["station_id"], r["variable"], r["n_days"]) == (7, "temp", 4)
    assert r["bias"] == pytest.approx(1) and r["mae"] == pytest.approx(1) and r["r"] == pytest.approx(1)


def test_cut_grid_is_shared_among_tasks(spark, monkeypatch):
    days = [dt.date(2000, 1, 1) + dt.timedelta(d) for d in range(500)]
    cells = [(0, 250500.0), (1, 251500.0), (2, 252500.0)]
    rows = [("TG", d, ix, 0, x, 6550500.0, math.nan if d == days[0] else 270.0 + ix) for d in days for ix, x in cells]
    folder = stored(spark, grid_values=spark.createDataFrame(
        rows + rows[:30], "variable string, day date, ix int, iy int, x double, y double, value double"))
    # Edges on cell centres, beyond the grid, between two centres, outside.
    boxes = [(1, 250500.0, 6550500.0, 251500.0, 6551000.0), (2, 0.0, 0.0, 9e6, 9e6),
             (3, 250501.0, 6550000.0, 251499.0, 6551000.0), (4, 260000.0, 6550000.0, 270000.0, 6560000.0)]
    monkeypatch.setattr(geo, "station_extent_boxes", lambda *_: spark.createDataFrame(
        boxes, "station_id long, xmin double, ymin double, xmax double, ymax double"))
    got = geo.grid_subset_boxes(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    want = {(s, "TG", d, ix, 0, None if d == days[0] else 270.0 + ix)
            for s, held in ((1, (0, 1)), (2, (0, 1, 2))) for d in days for ix in held}
    assert len(got) == len(want) and {tuple(r)[:6] for r in got} == want
    # The result can be hundreds of times the grid's size: no task may make most of it.
    assert max(Counter(r["task"] for r in got).values()) < 0.7 * len(got)


def test_a_target_matrix_hides_what_follows_from_the_target(spark, small_dir):
    matrix = features.monthly_feature_matrix(spark, small_dir)
    tp = features.target_matrix(matrix, "tp").columns
    assert not [c for c in tp if c.startswith(("chla", "colour", "cyano")) or c in ("tp", "tp_status")]
    assert {"y", "tp_lag1", "river_tp", "pet", "rain_days", "pptn_winter_sum", "tp_prev_summer"} <= set(tp)
    assert "chla_lag1" in features.target_matrix(matrix, "cyano").columns
