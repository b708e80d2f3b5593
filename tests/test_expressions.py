"""Column expressions and period operators against hand-computed values."""

import datetime as dt

from pyspark.sql import functions as F

from limnoframe.functions.expressions import classify_status, discretize, ordinal_rank, season_end
from limnoframe.operators.periods import resample, winter_total
from limnoframe.operators.windows import interpolate_limited, trailing


def test_status_classes(spark):
    df = spark.createDataFrame([(19.9,), (20.0,), (39.0,), (None,)], "tp double")
    got = [r[0] for r in df.select(classify_status("tp", (20.0, 39.0))).collect()]
    assert got == ["HG", "M", "PB", None]


def test_discretize_bound_goes_up(spark):
    df = spark.createDataFrame([(19.0,), (20.0,), (29.5,), (39.0,), (None,)], "v double")
    got = [r[0] for r in df.select(discretize("v", (20.0, 29.5, 39.0))).collect()]
    assert got == ["VL", "L", "M", "H", None]
    ranks = [r[0] for r in df.select(ordinal_rank(discretize("v", (20.0, 29.5, 39.0)), ["VL", "L", "M", "H"])).collect()]
    assert ranks == [0, 1, 2, 3, None]


def test_season_end(spark):
    days = [dt.date(2001, m, 15) for m in range(1, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(season_end("d")).collect()]
    want = [dt.date(2001, 1, 31), dt.date(2001, 4, 30), dt.date(2001, 4, 30), dt.date(2001, 4, 30),
            dt.date(2001, 7, 31), dt.date(2001, 7, 31), dt.date(2001, 7, 31), dt.date(2001, 10, 31),
            dt.date(2001, 10, 31), dt.date(2001, 10, 31), dt.date(2002, 1, 31), dt.date(2002, 1, 31)]
    assert got == want


def test_seasonal_mean_golden(spark):
    df = spark.createDataFrame([(1, dt.date(1996, 6, 13), 27.6), (1, dt.date(1996, 7, 1), 30.3),
                                (1, dt.date(1996, 7, 22), 34.5), (1, dt.date(1996, 9, 2), 35.0)],
                               "k int, d date, v double")
    out = {r["season_end"]: (r["value"], r["n_days"])
           for r in resample(df, ["k"], "d", "v", "season", "mean", "season_end").collect()}
    assert abs(out[dt.date(1996, 7, 31)][0] - 30.8) < 1e-9
    assert out[dt.date(1996, 10, 31)] == (35.0, 1)


def test_empty_period_is_null_with_zero_days(spark):
    df = spark.createDataFrame([(1, dt.date(2000, 1, 5), 1.0), (1, dt.date(2000, 3, 5), 2.0)],
                               "k int, d date, v double")
    out = {r["month_end"]: (r["value"], r["n_days"])
           for r in resample(df, ["k"], "d", "v", "month", "sum", "month_end").collect()}
    assert out[dt.date(2000, 2, 29)] == (None, 0)


def test_winter_sum_golden_and_partial_first_winter(spark):
    rows = [(1, dt.date(2017, 10, 31), 5.0), (1, dt.date(2017, 12, 1), 304.558871),
            (1, dt.date(2018, 3, 1), 105.962053), (1, dt.date(2018, 6, 1), 1.0)]
    df = spark.createDataFrame(rows, "k int, d date, v double")
    out = {r["winter_year"]: r["value"] for r in winter_total(df, ["k"], "d", "v", 11, 4).collect()}
    assert abs(out[2018] - 410.520924) < 1e-9
    late = spark.createDataFrame([(1, dt.date(2017, 11, 2), 1.0), (1, dt.date(2018, 5, 1), 1.0)],
                                 "k int, d date, v double")
    out = {r["winter_year"]: r["value"] for r in winter_total(late, ["k"], "d", "v", 11, 4).collect()}
    assert out[2018] is None


def test_interpolation_limit_and_edges(spark):
    start = dt.date(2000, 1, 1)
    known = {0: 0.0, 40: 40.0, 41: 41.0}
    days = [(1, start + dt.timedelta(days=i), known.get(i)) for i in range(-2, 80)]
    df = spark.createDataFrame(days, "k int, d date, v double")
    out = {r["d"]: r["i"] for r in df.select("d", interpolate_limited(["k"], "d", "v", 31).alias("i")).collect()}
    assert out[start - dt.timedelta(days=1)] is None           # leading gap stays
    assert abs(out[start + dt.timedelta(days=31)] - 31.0) < 1e-9  # on the line, within the limit
    assert out[start + dt.timedelta(days=32)] is None           # beyond the limit
    assert out[start + dt.timedelta(days=41 + 31)] == 41.0      # trailing carry up to the limit
    assert out[start + dt.timedelta(days=41 + 32)] is None


def test_trailing_sum_needs_all_periods(spark):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate([1.0, 2.0, None, 4.0, 5.0, 6.0])],
                               "k int, t int, v double")
    got = [r[0] for r in df.orderBy("t").select(trailing(["k"], "t", "v", 2, "sum")).collect()]
    assert got == [None, None, 3.0, None, None, 9.0]
