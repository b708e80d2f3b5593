"""What reaches a lake, on small tables with known answers."""

import datetime as dt
import math
import os
import tempfile

import pytest

from limnoframe.plans import forecast, inflow, outlook, published
from limnoframe.plans.reference_sql import reference_sql
from oracle import mismatches

SAMPLES = ("station_id long, sample_date string, colour double, chla double, tp double, ss_min double, ss double, "
           "toc double, tdp double, cyano_biovol double, source string, file_name string, loaded_at timestamp")
STATIONS = "station_id long, kind string, lake_id long, outlet_cell_id long"
LOADED = dt.datetime(2020, 1, 1)


def stored(spark, **tables):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def samples(spark, rows):
    """Chem samples of (station_id, date, chla, tp)."""
    return spark.createDataFrame([(s, d, 5.0, c, p, None, None, None, None, None, "chem", "f", LOADED) for s, d, c, p in rows], SAMPLES)


def test_lakes_above_a_lake(spark):
    # 1 -> 2 -> 3 (lakes A and D) -> 4 -> 5 (B) -> 6 -> end; 7 (C) -> 8 -> 7 is a loop; 9 (E) -> 3; F has no cell.
    flow = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, None), (7, 8), (8, 7), (9, 3), (10, 99)],
                                 "cell_id long, downstream_id long")
    lakes = {"A": 3, "B": 5, "C": 7, "D": 3, "E": 9, "F": 77, "G": 10}
    stations = spark.createDataFrame([(ord(n), "lake", None, c) for n, c in lakes.items()] + [(1, "river", 65, 4)], STATIONS)
    chem = samples(spark, [(ord("B"), "2001-12-05", 1.0, 1.0), (ord("B"), "2002-02-01", 1.0, 1.0),
                           (ord("A"), "2001-07-01", 2.0, 10.0), (ord("A"), "2001-08-01", 4.0, None), (ord("A"), "2001-08-09", 6.0, 30.0),
                           (ord("A"), "2002-01-31", None, 7.0)])
    folder = stored(spark, flow_links=flow, monitoring_stations=stations, lake_samples=chem)
    pairs = {(chr(r[0]), chr(r[1])) for r in inflow.lake_pairs(spark, folder).collect()}
    assert pairs == {("B", "A"), ("B", "D"), ("A", "E"), ("D", "E")}
    got = published.upstream_lake_features(spark, folder)
    assert not mismatches(got, reference_sql("upstream_lake_features"), folder)
    rows = {r["month_end"]: r for r in got.where(f"lake_id = {ord('B')} and upstream_id = {ord('A')}").collect()}
    assert sorted(rows) == [dt.date(2001, 12, 31), dt.date(2002, 1, 31), dt.date(2002, 2, 28)]
    last = rows[dt.date(2002, 2, 28)]
    assert (last["tp"], last["tp_lag1"], last["chla_summer"], last["tp_summer"]) == (None, 7.0, 4.0, 20.0)
    assert rows[dt.date(2001, 12, 31)]["tp_summer"] is None


def test_winter_loads_need_measured_months(spark):
    days = [dt.date(2000, 9, 1) + dt.timedelta(days=i) for i in range(600)]
    # Discharge never stops; phosphorus is measured once a month, but not in December and from February to May.
    measured = [d for d in days if d.day == 1 and d.month not in (12, 2, 3, 4, 5)]
    rows = [(s, s, v, d, x, "ok", LOADED) for s, v, x, dates in ((1, "q", 2.0, days), (1, "tp", 10.0, measured), (2, "q", None, days[:100]))
            for d in dates]
    daily = spark.createDataFrame([(10 * r[0] + (r[2] == "tp"), *r[1:]) for r in rows],
                                  "series_id long, station_id long, variable string, day date, value double, flag string, loaded_at timestamp")
    info = spark.createDataFrame([(10, 1, "q", "m3/s", "gauge"), (11, 1, "tp", "ug/l", "gauge"), (20, 2, "q", "m3/s", "gauge")],
                                 "series_id long, station_id long, variable string, unit string, source string")
    stations = spark.createDataFrame([(1, "river", 5, None), (2, "river", 5, None), (3, "river", None, None), (5, "lake", None, None)], STATIONS)
    chem = samples(spark, [(5, "2001-06-01", 1.0, 8.0), (5, "2001-08-31", 1.0, 12.0), (5, "2001-09-01", 1.0, 99.0)])
    folder = stored(spark, daily_values=daily, series_info=info, monitoring_stations=stations, lake_samples=chem)
    got = {r["winter_year"]: r for r in inflow.winter_phosphorus_load(spark, folder).collect()}
    # October, November and January are measured; December takes November's load, February January's.
    per_day = 2.0 * 10.0 * 0.0864
    assert got[2001]["load_kg"] == pytest.approx(per_day * (31 + 30 + 30 + 31 + 31))
    assert (got[2001]["n_rivers"], got[2001]["tp_summer"]) == (1, 10.0)
    assert not mismatches(inflow.winter_phosphorus_load(spark, folder), reference_sql("winter_phosphorus_load"), folder)


def test_weather_of_a_catchment_beside_the_lake(spark):
    square = [(250000.0, 6550000.0), (252000.0, 6550000.0), (252000.0, 6551000.0), (250000.0, 6551000.0)]
    shapes = spark.createDataFrame([(1, 5, [[square]]), (2, 6, [[square]]), (3, 7, None)],
                                   "catchment_id long, station_id long, polygons array<array<array<struct<x: double, y: double>>>>")
    day = lambda d: dt.date(2000, 6, d)
    cell = lambda v, d, ix, x: (v, d, ix, 0, 250500.0 + 1000 * ix, 6550500.0, x)
    grid = spark.createDataFrame([cell("RR", day(1), 0, 8.2), cell("RR", day(1), 1, 8.2), cell("RR", day(2), 0, 10.0), cell("RR", day(2), 1, 8.0),
                                  cell("RR", day(3), 0, 0.0), cell("RR", day(4), 0, None), cell("TG", day(1), 0, 273.15),
                                  cell("TG", day(2), 1, 272.15)] * 2,
                                 "variable string, day date, ix int, iy int, x double, y double, value double")
    stations = spark.createDataFrame([(5, "lake", None, None), (6, "met", 5, None), (7, "lake", None, None)], STATIONS)
    chem = samples(spark, [(5, "2000-06-10", 3.0, 9.0), (5, "2000-08-10", 4.0, None), (7, "2000-06-10", 1.0, 1.0)])
    folder = stored(spark, catchment_shapes=shapes, grid_values=grid, monitoring_stations=stations, lake_samples=chem)
    got = {(r["catchment_id"], r["month_end"].month): r for r in published.lake_matrix_from_grid(spark, folder).collect()}
    assert sorted(got) == [(1, 6), (1, 7), (1, 8), (3, 6)]
    june = got[1, 6]
    assert june["pptn"] == pytest.approx(17.2) and june["temp"] == pytest.approx(-0.5) and june["chla"] == 3.0
    assert (june["rain_days"], june["intense_days"], june["frost_days"]) == (2, 1, 1)
    assert got[1, 8]["pptn"] is None and got[1, 8]["rain_days"] is None and got[1, 8]["tp"] is None
    assert got[3, 6]["temp"] is None and got[3, 6]["tp"] == 1.0


def test_outlook_skill_equals_a_plain_count(spark):
    states = outlook.LEVELS["tp_es"]
    seen = [(lake, year, states[(lake + year * year) % len(states)]) for lake in range(4) for year in (2000, 2001, 2003)] + [(9, 2001, None)]
    chance = lambda lake, year, s: 0.2 + 0.1 * ((lake + year + states.index(s)) % 5)
    rows = [(lake, year, "tp_es", s, chance(lake, year, s), o) for lake, year, o in seen for s in states]
    rows += [(1, 2000, "chla_es", s, 1 / len(outlook.LEVELS["chla_es"]), outlook.LEVELS["chla_es"][0]) for s in outlook.LEVELS["chla_es"]]
    df = spark.createDataFrame(rows, "lake_id long, year int, target string, state string, probability double, observed string")
    got = {r["target"]: r for r in outlook.outlook_skill(df).collect()}
    loss, usual = [], []
    for lake, year, o in seen:
        if o:
            before = [x for _, y, x in seen if y < year and x]
            loss.append(-math.log(chance(lake, year, o)))
            usual.append(-math.log((before.count(o) + 1 / len(states)) / (len(before) + 1)))
    assert got["tp_es"]["n_forecasts"] == len(loss) == 12
    assert got["tp_es"]["loss"] == pytest.approx(sum(loss) / 12) and got["tp_es"]["loss_climatology"] == pytest.approx(sum(usual) / 12)
    assert got["tp_es"]["skill"] == pytest.approx(1 - sum(loss) / sum(usual))
    assert got["chla_es"]["skill"] == pytest.approx(0) and got["chla_es"]["loss"] == pytest.approx(math.log(len(outlook.LEVELS["chla_es"])))


def test_the_outlook_uses_the_model_that_erred_least(spark):
    day = dt.date(2010, 1, 31)
    errors = [(1, "additive", day, 10.0, 10.0 + e) for e in (5, -5)] + [(1, "logistic", day, 10.0, 10.0 - e) for e in (1, 2, 3)]
    errors += [(1, "multiplicative", day, 10.0, 12.0), (1, "multiplicative", day, 0.0, 90.0)]
    errors = spark.createDataFrame(errors, "lake_id long, model string, ds date, y double, yhat double")
    months = [dt.date(2000 + i // 12, i % 12 + 1, 28) for i in range(48)]
    monthly = [(lake, d, 5 + math.sin(d.month / 2)) for lake in (1, 2) for d in months] + [(3, months[0], 1.0), (3, months[1], None)]
    monthly = spark.createDataFrame(monthly, "lake_id long, month_end date, chla double")
    best = forecast.best_models(errors).first()
    # Logistic and multiplicative tie at a median of 0.2.
    assert best["model"] == "multiplicative" and best["n_errors"] == 1 and best["off"] == [-2.0, -2.0]
    got = forecast.best_model_outlook(monthly, errors.where("model <> 'multiplicative'")).toPandas()
    assert got.groupby("lake_id").size().to_dict() == {1: 12, 2: 12}
    one, two = got[got.lake_id == 1], got[got.lake_id == 2]
    assert set(one.model) == {"logistic"} and set(one.n_errors) == {3} and (one.upper - one.lower).max() == pytest.approx(1.6)
    assert set(two.model) == {"additive"} and two.lower.isna().all() and set(two.n_errors) == {0}
    assert one.ds.min() > months[-1] and (got.yhat >= 0).all()
