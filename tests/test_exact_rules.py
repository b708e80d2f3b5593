"""Rules for ties, damaged input and rare shapes, on small rows built here."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from limnoframe.operators.geo import polygon_cell_overlap
from limnoframe.operators.periods import winter_total
from limnoframe.operators.trees import TreeLimits, grow_trees
from limnoframe.plans.networks import hill_climb
from limnoframe.sources.catalog import resolve


def test_links_resolve_through_any_number_of_parents(spark):
    rows = [("http://h/a/b/c/d/e/f/g/x.html", "../../../../../../y/z.html", "http://h/a/y/z.html"),
            ("http://h/a/x.html", "../../../top.html", "http://h/top.html"),
            ("http://h/a/x.html", "./b/./c.html?u=../v", "http://h/a/b/c.html?u=../v"),
            ("http://h/a/x.html", "/r/../s.html", "http://h/s.html"),
            ("http://h/a/x.html", "https://o/p/", "https://o/p/")]
    df = spark.createDataFrame(rows, "base string, href string, want string")
    for r in df.select("want", resolve(F.col("base"), F.col("href")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_equal_arcs_are_added_in_name_order(spark):
    levels = {"a": ["L", "H"], "b": ["L", "H"]}
    for n in range(5, 9):
        rows = spark.createDataFrame([("L", "L")] * n + [("H", "H")] * (n + 3) + [("L", "H")] * 2, "a string, b string")
        assert hill_climb(rows, ["a", "b"], levels) == {("a", "b")}


def test_equal_splits_take_the_earlier_feature(spark):
    data = [("t", i, y, float(i), float(i) * 3 + 1, float(-i)) for i, y in
            enumerate([0.1, 0.7, 0.3, 10.1, 10.3, 9.7, 0.2, 0.9, 20.3, 20.1])]
    rows = spark.createDataFrame(data, "k string, row_id long, y double, f1 double, f2 double, f3 double")
    tree = grow_trees(rows, "k", "y", ["f1", "f2", "f3"], TreeLimits(max_depth=2, min_leaf=1, min_split=2)).collect()
    assert {r["feature"] for r in tree if not r["is_leaf"]} == {"f1"}


def test_small_overlaps_stay_and_filled_holes_go(spark):
    ring = lambda x0, y0, x1, y1: [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    shapes = spark.createDataFrame(
        [(1, [[ring(0.0, 0.0, 1000.00001, 0.001)]]), (2, [[ring(0.0, 0.0, 2000.0, 1000.0), ring(0.0, 0.0, 1000.0, 1000.0)]])],
        "catchment_id long, polygons array<array<array<struct<x: double, y: double>>>>")
    got = {(r["catchment_id"], r["ix"]): r["area_m2"] for r in polygon_cell_overlap(shapes, 0.0, 0.0, 1000.0).collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 1)}
    assert 0 < got[1, 1] < 1e-6


def test_winter_begun_in_the_last_year_counts_on_request(spark):
    days = [(1, dt.date(2000, 10, 1) + dt.timedelta(i), 1.0) for i in range(430)]
    df = spark.createDataFrame(days, "k long, day date, v double")
    assert [r["winter_year"] for r in winter_total(df, ["k"], "day", "v").collect()] == [2001]
    got = {r["winter_year"]: r["value"] for r in winter_total(df, ["k"], "day", "v", with_begun=True).collect()}
    assert got == {2001: 181.0, 2002: 34.0}
