"""Streaming jobs over landed delivery files.

Sources are folders of Parquet files (one or more per load period) read with
``readStream``; each micro-batch is upserted into a keyed Parquet table, so a
restart from the checkpoint neither loses nor double counts rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.expressions import STATUS_BOUNDS, classify_status
from ..session import ship_package
from ..sources.daily import CLEAN_SCHEMA, normalize_values
from ..sources.keyed import KeyedTable
from ..sources.samples import readable_samples

LATE_DAYS = 90


def _run(stream_df: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    q = (stream_df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_daily_upsert(spark: SparkSession, landing: str, series_info: DataFrame, work_dir: str,
                        max_files_per_trigger: int = 50) -> DataFrame:
    """Keep a clean table of the latest value per (series, day) from a stream
    of delivery files; returns the table after the stream is consumed."""
    schema = spark.read.parquet(landing).schema
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    units = series_info.select("series_id", "unit")
    table = KeyedTable(spark, os.path.join(work_dir, "daily_clean"), ["series_id", "day"], "loaded_at",
                       CLEAN_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(normalize_values(batch, units))
    _run(src, handle, os.path.join(work_dir, "checkpoint_daily"))
    return table.read()


def stream_monthly_precip(spark: SparkSession, landing: str, series_info: DataFrame, work_dir: str,
                          max_files_per_trigger: int = 50) -> DataFrame:
    """Monthly precipitation per station from a delivery stream; a row counts
    only if delivered before 90 days after its month's end (UTC), later rows
    are logged as late and dropped."""
    schema = spark.read.parquet(landing).schema
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    gauges = series_info.filter(F.col("source") == "gauge").select("series_id")
    table = KeyedTable(spark, os.path.join(work_dir, "pptn_counted"), ["series_id", "day"], "loaded_at",
                       "series_id long, station_id long, day date, value double, loaded_at timestamp")
    # A repeated batch logs its late rows under the same keys.
    late = KeyedTable(spark, os.path.join(work_dir, "late_rows"), ["series_id", "day", "loaded_at"], "batch_id",
                      "series_id long, station_id long, day date, value double, loaded_at timestamp, batch_id long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.filter(F.lower(F.trim("variable")) == "pptn").join(gauges, "series_id", "left_semi"))
        close_day = F.date_add(F.last_day("day"), LATE_DAYS)
        # Midnight UTC of the closing day, whatever the session time zone.
        closes = F.make_timestamp(F.year(close_day), F.month(close_day), F.dayofmonth(close_day),
                                  F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
        on_time = F.col("loaded_at") < closes
        late.upsert(rows.filter(~on_time).withColumn("batch_id", F.lit(batch_id).cast("long")))
        v = F.col("value")
        val = F.when(F.isnan(v) | (v == -9999.0), F.lit(None).cast("double")).when(v < 0, F.lit(0.0)).otherwise(v)
        table.upsert(rows.filter(on_time).select("series_id", "station_id", "day", val.alias("value"), "loaded_at"))
    _run(src, handle, os.path.join(work_dir, "checkpoint_pptn"))
    return (table.read().groupBy("station_id", F.trunc("day", "month").alias("month"))
            .agg(F.sum("value").alias("pptn_mm"),
                 F.count_distinct(F.when(F.col("value").isNotNull(), F.col("day"))).alias("n_days"))
            .select("station_id", "month", "pptn_mm", F.col("n_days").cast("bigint").alias("n_days")))


ALERT_SCHEMA = "lake_id long, sample_date date, prev_status string, status string, tp double"
# A lake's samples so far, one entry per sampled day since 1970.
RECORD_SCHEMA = "day array<int>, loaded array<bigint>, tp array<double>, status array<string>"


def status_changes(record: dict[int, tuple]) -> dict[int, tuple]:
    """{day: (previous status, status, tp)} of every sample whose status differs from
    that of the lake's sample before. ``record`` has {day: (loaded, tp, status)};
    samples without phosphorus are passed over."""
    out, before = {}, None
    for day in sorted(record):
        _, tp, status = record[day]
        if status is not None:
            if before not in (None, status):
                out[day] = before, status, tp
            before = status
    return out


def _follow_lake(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new samples to the lake's record and emit the alerts that this raises,
    changes or, with an empty status, takes back."""
    record = {day: rest for day, *rest in zip(*state.get)} if state.exists else {}
    before = status_changes(record)
    for rows in batches:
        for day, loaded, tp, status in zip(*(rows[c].tolist() for c in ("day", "loaded", "tp", "status"))):
            if day not in record or loaded > record[day][0]:
                known = isinstance(status, str)
                record[day] = loaded, tp if known else None, status if known else None
    state.update(tuple(map(list, zip(*((day, *rest) for day, rest in record.items())))))
    after = status_changes(record)
    changed = [(key[0], day, *after.get(day, (None, None, None)))
               for day in before.keys() | after.keys() if before.get(day) != after.get(day)]
    found = pd.DataFrame(changed, columns=["lake_id", "sample_date", "prev_status", "status", "tp"])
    yield found.assign(sample_date=pd.to_datetime(found["sample_date"], unit="D").dt.date)


def stream_lake_status_alerts(spark: SparkSession, landing: str, work_dir: str,
                              max_files_per_trigger: int = 100) -> DataFrame:
    """Alerts when a lake's phosphorus status class changes between
    consecutive samples, from a stream of lab result files.

    The stream's state holds each lake's samples, so a late or revised sample also
    changes or takes back the alerts that earlier samples had raised. Changes go to a
    keyed table; a batch that is repeated after a stop writes the same rows again."""
    ship_package(spark)
    schema = spark.read.parquet(landing).schema
    src = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    chem = readable_samples(src).filter(F.col("source") == "chem").select(
        F.col("station_id").alias("lake_id"), F.unix_date("sample_date").alias("day"), F.unix_micros("loaded_at").alias("loaded"),
        "tp", classify_status("tp", STATUS_BOUNDS["tp"], derived=False).alias("status"))
    changes = chem.groupBy("lake_id").applyInPandasWithState(
        _follow_lake, ALERT_SCHEMA, RECORD_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    alerts = KeyedTable(spark, os.path.join(work_dir, "alerts"), ["lake_id", "sample_date"], "batch_id",
                        f"{ALERT_SCHEMA}, batch_id long")

    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts.upsert(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))
    _run(changes, handle, os.path.join(work_dir, "checkpoint_alerts"), "update")
    return alerts.read().where("status is not null").drop("batch_id")
