"""Incremental jobs: month-by-month delivery merge into a persistent table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir, read_table
from ..sources.daily import merge_daily_deliveries as merge_job


def merge_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries in load-month order into a fresh keyed table in
    the shared work folder; the final table equals the full clean rebuild."""
    target = os.path.join(new_work_dir(spark, "daily-merge"), "daily_clean")
    return merge_job(read_table(spark, data_dir, "daily_values"), read_table(spark, data_dir, "series_info"),
                     target)
