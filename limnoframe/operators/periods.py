"""Period rollups: gap-free month and season calendars, sums and means,
winter totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import SEASON_OF_END_MONTH, season_end


def season_name(end_col) -> F.Column:
    """Label of a season from its end date."""
    m = F.month(end_col)
    expr = F.lit(None).cast("string")
    for month, name in SEASON_OF_END_MONTH.items():
        expr = F.when(m == month, F.lit(name)).otherwise(expr)
    return expr


def period_end(day_col, freq: str) -> F.Column:
    if freq == "month":
        return F.last_day(day_col)
    if freq == "season":
        return season_end(day_col)
    raise ValueError(f"unknown period {freq!r}")


def period_calendar(bounds: DataFrame, keys: Sequence[str], first: str, last: str,
                    freq: str, out: str) -> DataFrame:
    """Every period end from that of ``first`` to that of ``last`` per key.

    ``bounds`` holds one row per key; the calendar is generated per row with
    ``sequence`` so it never passes through the driver.
    """
    step = {"month": 1, "season": 3}[freq]
    start = F.trunc(period_end(F.col(first), freq), "month")
    stop = F.trunc(period_end(F.col(last), freq), "month")
    months = F.sequence(start, stop, F.expr(f"INTERVAL {step} MONTH"))
    return (bounds.select(*keys, F.explode(months).alias("_m"))
            .select(*keys, F.last_day("_m").alias(out)))


def resample(df: DataFrame, keys: Sequence[str], day: str, value: str, freq: str,
             method, out: str) -> DataFrame:
    """Roll a daily series up to periods with a sum or mean per row.

    ``method`` is ``"sum"``, ``"mean"`` or a Column giving either name per row.
    Every period between the key's first and last day is emitted; a period with
    no non-null value gives NULL and ``n_days`` 0.
    """
    keys = list(keys)
    method_col = F.lit(method) if isinstance(method, str) else method
    per = (df.withColumn(out, period_end(F.col(day), freq))
           .withColumn("_method", method_col)
           .groupBy(*keys, out)
           .agg(F.sum(value).alias("_sum"), F.avg(value).alias("_avg"),
                F.count(value).alias("n_days"), F.first("_method").alias("_method"),
                F.min(day).alias("_first"), F.max(day).alias("_last")))
    bounds = per.groupBy(*keys).agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    cal = period_calendar(bounds, keys, "_first", "_last", freq, out)
    joined = cal.join(per.drop("_first", "_last"), [*keys, out], "left")
    val = F.when(F.col("n_days") > 0,
                 F.when(F.col("_method") == "sum", F.col("_sum")).otherwise(F.col("_avg")))
    return joined.select(*keys, out, val.alias("value"),
                         F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"))


def winter_total(df: DataFrame, keys: Sequence[str], day: str, value: str,
                 start_month: int = 11, end_month: int = 4,
                 first_day_col: str | None = None, with_begun: bool = False) -> DataFrame:
    """Sum over the winter from ``start_month`` of the previous year to
    ``end_month``, labelled by the year in which it ends.

    One row per key and winter year from the year after the key's first day to
    the year of its last day. The total is NULL for a partial first winter (the
    key's first day after the winter's start) or when no value is present.
    ``with_begun`` adds the winter that had begun by the last day.
    """
    keys = list(keys)
    m = F.month(day)
    in_winter = (m >= start_month) | (m <= end_month)
    wy = F.when(m >= start_month, F.year(day) + 1).otherwise(F.year(day))
    bounds = df.groupBy(*keys).agg(
        F.min(first_day_col or day).alias("_first"), F.max(day).alias("_last"))
    sums = (df.filter(in_winter).withColumn("winter_year", wy)
            .groupBy(*keys, "winter_year")
            .agg(F.sum(value).alias("_sum"), F.count(value).alias("n_days")))
    y0, y1 = F.year("_first") + 1, F.year("_last")
    if with_begun:
        y1 = y1 + F.when(F.month("_last") >= start_month, 1).otherwise(0)
    span = F.when(y0 <= y1, F.sequence(y0, y1)).otherwise(F.array().cast("array<int>"))
    years = bounds.select(*keys, "_first", F.explode(span).alias("winter_year"))
    winter_start = F.make_date(F.col("winter_year") - 1, F.lit(start_month), F.lit(1))
    out = years.join(sums, [*keys, "winter_year"], "left")
    total = F.when((F.col("_first") <= winter_start) & (F.col("n_days") > 0), F.col("_sum"))
    return out.select(*keys, F.col("winter_year").cast("int").alias("winter_year"),
                      total.alias("value"),
                      F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"))
