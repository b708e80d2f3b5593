"""Incremental merge and resumable grid ingest: restarts reach the full result."""

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from limnoframe.sources.daily import CLEAN_SCHEMA, clean_daily_values, merge_daily_deliveries
from limnoframe.sources.keyed import KeyedTable
from limnoframe.streaming.jobs import stream_daily_upsert
from oracle import rows_of


def _deliveries(spark):
    ts = lambda y, m, d: dt.datetime(y, m, d, 12, 0)
    rows = [
        (1, 10, " Pptn", dt.date(2000, 1, 1), 1.0, "ok", ts(2000, 1, 2)),
        (1, 10, "pptn", dt.date(2000, 1, 1), 2.0, "est", ts(2000, 3, 2)),     # revised later
        (1, 10, "pptn", dt.date(2000, 1, 2), float("nan"), None, ts(2000, 1, 3)),
        (1, 10, "pptn", dt.date(2000, 1, 2), float("nan"), None, ts(2000, 1, 3)),  # exact copy
        (2, 10, "temp", dt.date(2000, 1, 1), 275.15, "ok", ts(2000, 2, 1)),
        (2, 10, "temp", dt.date(1999, 6, 1), -9999.0, "ok", ts(2001, 5, 1)),  # very late
    ]
    dv = spark.createDataFrame(rows, "series_id long, station_id long, variable string, day date, value double, "
                                     "flag string, loaded_at timestamp")
    si = spark.createDataFrame([(1, 10, "pptn", "mm", "gauge", None), (2, 10, "temp", " K", "gauge", None)],
                               "series_id long, station_id long, variable string, unit string, source string, member int")
    return dv, si


def test_merge_with_restart_equals_rebuild(spark):
    dv, si = _deliveries(spark)
    target = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    first = merge_daily_deliveries(dv, si, target, stop_after=2)
    assert {r["value"] for r in first.where("series_id = 1 and day = '2000-01-01'").collect()} == {1.0}
    # A stop after rows were written, but before their commit, leaves the table as it was.
    table = KeyedTable(spark, target, ["series_id", "day"], "loaded_at", CLEAN_SCHEMA)
    table.write(first)
    assert table.state()["marker"] == "2000-02" and table.read().count() == first.count() == 3
    got = merge_daily_deliveries(dv, si, target)
    assert table.state()["marker"] == "2001-05" and merge_daily_deliveries(dv, si, target).count() == got.count()
    want = clean_daily_values(dv, si)
    assert rows_of(got.toPandas()) == rows_of(want.toPandas())
    vals = {(r["series_id"], r["day"]): r["value"] for r in got.collect()}
    assert vals[(1, dt.date(2000, 1, 1))] == 2.0 and vals[(2, dt.date(1999, 6, 1))] is None
    assert abs(vals[(2, dt.date(2000, 1, 1))] - 2.0) < 1e-9


def test_a_stream_continues_after_a_restart(spark):
    dv, si = _deliveries(spark)
    work = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(work, "landing")
    late = F.col("loaded_at") >= "2000-03-01"
    dv.where(~late).write.parquet(landing)
    before = stream_daily_upsert(spark, landing, si, work).count()
    dv.where(late).write.mode("append").parquet(landing)
    got = stream_daily_upsert(spark, landing, si, work)
    assert before == 3 and rows_of(got.toPandas()) == rows_of(clean_daily_values(dv, si).toPandas())


def test_many_upserts_are_merged_into_one_folder(spark, monkeypatch):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-"), ["k"], "at", "k long, at long, v string")
    assert table.read().count() == 0
    for i in range(5):
        table.upsert(spark.createDataFrame([(i % 2, i, str(i)), (9, -i, str(i))], table.schema))
    assert {tuple(r) for r in table.read().collect()} == {(0, 4, "4"), (1, 3, "3"), (9, 0, "0")}
    assert len(table.state()["folders"]) <= 3


def test_a_merged_table_is_read_without_a_shuffle(spark):
    dv, si = _deliveries(spark)
    got = merge_daily_deliveries(dv, si, os.path.join(tempfile.mkdtemp(prefix="merge-"), "t"))
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert rows_of(got.toPandas()) == rows_of(clean_daily_values(dv, si).toPandas())
