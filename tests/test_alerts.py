"""Status alerts follow late and revised samples, also over a restart of the stream."""

import datetime as dt
import os
import tempfile

from limnoframe.streaming.jobs import stream_lake_status_alerts

SCHEMA = ("station_id long, sample_date string, colour double, chla double, tp double, ss_min double, ss double, "
          "toc double, tdp double, cyano_biovol double, source string, file_name string, loaded_at timestamp")


def test_late_samples_revise_earlier_alerts(spark):
    def line(day, tp, loaded, lake=1, source="chem"):
        return (lake, day, None, None, tp, None, None, None, None, None, source, "f", dt.datetime(2020, 1, loaded))

    work = tempfile.mkdtemp(prefix="alerts-")
    landing = os.path.join(work, "landing")

    def deliver(*lines):
        spark.createDataFrame(lines, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        got = stream_lake_status_alerts(spark, landing, work).orderBy("lake_id", "sample_date").collect()
        return [(r["lake_id"], r["sample_date"].day, r["prev_status"], r["status"], r["tp"]) for r in got]

    # Below 20 is HG, below 39 M, else PB.
    first = deliver(line("2000-01-01", 10.0, 1), line("03/01/2000", 50.0, 1), line("2000-01-05", None, 1),
                    line("n.d.", 10.0, 1), line("2000-01-06", 10.0, 1, source="cyano"), line("2000-01-01", 30.0, 1, lake=2))
    assert first == [(1, 3, "HG", "PB", 50.0)]
    # A sample between the two changes the alert's previous status and raises its own.
    assert deliver(line("2000-01-02", 25.0, 2)) == [(1, 2, "HG", "M", 25.0), (1, 3, "M", "PB", 50.0)]
    # An older delivery of a known day changes nothing, a later one takes alerts back.
    assert deliver(line("2000-01-02", 99.0, 1), line("2000-01-02 00:00:00", float("nan"), 3), line("2000-01-03", 12.0, 3)) == []
    assert deliver(line("2000-01-04", 20.0, 4), line("2000-01-04", 20.0, 4)) == [(1, 4, "HG", "M", 20.0)]
