"""Per-key window operators over gap-free period sequences.

Every window is partitioned by the site keys, so no window ever spans the
whole table; row offsets assume the gap-free calendars of ``periods``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def ordered(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def lag_lead(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str],
             lags: bool = True, leads: bool = True, n: int = 1) -> list[Column]:
    """``{c}_lag{n}`` and ``{c}_lead{n}`` columns (previous and next period)."""
    w = ordered(keys, order)
    out = []
    for c in cols:
        if lags:
            out.append(F.lag(c, n).over(w).alias(f"{c}_lag{n}"))
        if leads:
            out.append(F.lead(c, n).over(w).alias(f"{c}_lead{n}"))
    return out


def trailing(keys: Sequence[str], order: str, col: str, k: int, how: str) -> Column:
    """Sum or mean of the ``k`` periods before the current one (excluded);
    NULL unless all ``k`` exist and are non-null."""
    w = ordered(keys, order).rowsBetween(-k, -1)
    agg = F.sum(col) if how == "sum" else F.avg(col)
    return F.when(F.count(col).over(w) == k, agg.over(w))


def interpolate_limited(keys: Sequence[str], order: str, col: str, limit: int) -> Column:
    """Linear interpolation in time with a limit in days.

    Inside a gap the value lies on the straight line between the known values
    around the gap, but only for the first ``limit`` days of the gap; after the
    last known value it is carried for up to ``limit`` days; before the first
    it stays NULL.
    """
    before = ordered(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    # Looking ahead uses the reversed order with a growing frame: a frame of
    # (current row, unbounded following) is recomputed per row.
    after = (Window.partitionBy(*keys).orderBy(F.col(order).desc())
             .rowsBetween(Window.unboundedPreceding, 0))
    known = F.col(col).isNotNull()
    prev_d = F.last(F.when(known, F.col(order)), ignorenulls=True).over(before)
    prev_v = F.last(F.when(known, F.col(col)), ignorenulls=True).over(before)
    next_d = F.last(F.when(known, F.col(order)), ignorenulls=True).over(after)
    next_v = F.last(F.when(known, F.col(col)), ignorenulls=True).over(after)
    since = F.datediff(F.col(order), prev_d)
    span = F.datediff(next_d, prev_d)
    line = prev_v + (next_v - prev_v) * since / span
    return (F.when(known, F.col(col))
            .when(prev_d.isNull() | (since > limit), F.lit(None).cast("double"))
            .when(next_d.isNull(), prev_v)
            .otherwise(line))


def fill_one_period(keys: Sequence[str], order: str, col: str, block: Column | None = None) -> Column:
    """A NULL takes the previous period's original value, else the next one's,
    both only within the same ``block`` (e.g. a winter)."""
    w = ordered(keys, order)
    same_prev = F.lit(True) if block is None else (F.lag(block, 1).over(w) == block)
    same_next = F.lit(True) if block is None else (F.lead(block, 1).over(w) == block)
    prev_v = F.when(same_prev, F.lag(col, 1).over(w))
    next_v = F.when(same_next, F.lead(col, 1).over(w))
    return F.coalesce(F.col(col), prev_v, next_v)


def with_range(df: DataFrame, groups: Sequence[str], order: str, out: str, ranges: int = 128) -> DataFrame:
    """``df`` with ``out``, the number of the range that ``order`` falls in. The ranges hold
    about equally many rows of a group, from the lowest values to the highest."""
    cuts = F.percentile_approx(order, F.array(*(F.lit(i / ranges) for i in range(1, ranges))), 10 * ranges)
    # Stored, since another run of the approximation could cut elsewhere.
    bounds = cut_lineage(df.groupBy(*groups).agg(cuts.alias("_cuts")))
    return df.join(bounds, list(groups)).withColumn(out, F.size(F.filter("_cuts", lambda c: c < F.col(order)))).drop("_cuts")


def running_sums(df: DataFrame, groups: Sequence[str], order: str, part: str, cols: Sequence[str]) -> DataFrame:
    """``df`` with ``{c}_upto``, the sum of each column over the group's rows up to this
    one by ``order``, ``{c}_all``, its sum over the group, and ``{order}_next``.

    ``order`` is unique in a group, groups are not NULL, and ``part`` numbers ranges of
    ``order``, as :func:`with_range` does. Groups may be of any size: each range is summed
    by itself and adds what the ranges before it hold."""
    group, own = Window.partitionBy(*groups), Window.partitionBy(*groups, part).orderBy(order)
    ranges = df.groupBy(*groups, part).agg(F.min(order).alias("_first"), *(F.sum(c).alias(f"_{c}") for c in cols))
    # One row per group and range.
    ends = ranges.select(
        *groups, part, F.lead("_first").over(group.orderBy(part)).alias("_after"),
        *(F.sum(f"_{c}").over(group).alias(f"{c}_all") for c in cols),
        *(F.coalesce(F.sum(f"_{c}").over(group.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
          .alias(f"_{c}_before") for c in cols))
    upto = own.rowsBetween(Window.unboundedPreceding, 0)
    within = df.select("*", F.lead(order).over(own).alias("_next"), *(F.sum(c).over(upto).alias(f"_{c}_upto") for c in cols))
    return within.join(ends, [*groups, part]).select(
        *df.columns, F.coalesce("_next", "_after").alias(f"{order}_next"), *(f"{c}_all" for c in cols),
        *((F.col(f"_{c}_before") + F.col(f"_{c}_upto")).alias(f"{c}_upto") for c in cols))


def ranked(df: DataFrame, groups: Sequence[str], order: Sequence[str], position: str,
           size: str | None = None) -> DataFrame:
    """``df`` with the 1-based ``position`` of each row in its group by ``order``, and
    the group's ``size``. Rows that tie take different positions.

    Groups may be of any size: rows are split by range over many tasks, and each task
    adds the number of its groups' rows in the tasks before it."""
    placed = cut_lineage(df.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id()))
    counts = placed.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per group and task.
    tasks = Window.partitionBy(*groups)
    before = F.sum("_n").over(tasks.orderBy("_part")) - F.col("_n")
    offsets = counts.select(*[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_part").alias("_p"),
                            before.alias("_before"), F.sum("_n").over(tasks).alias("_size"))
    same = F.col("_part") == F.col("_p")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    within = F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order))
    extra = [F.col("_size").alias(size)] if size else []
    return (placed.withColumn("_within", within).join(offsets, same)
            .select(*df.columns, (F.col("_before") + F.col("_within")).alias(position), *extra))
