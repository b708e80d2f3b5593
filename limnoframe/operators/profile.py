"""Profiling aggregates: quantiles, summaries, histograms and box statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .windows import ranked

SERIES_PROBS = (0.1, 0.2, 0.25, 0.333, 0.4, 0.5, 0.6, 0.667, 0.75, 0.8, 0.9)


def quantiles_long(df: DataFrame, keys: Sequence[str], value: str,
                   probs: Sequence[float] = SERIES_PROBS, approx_accuracy: int | None = None
                   ) -> DataFrame:
    """One row per key and probability.

    Exact quantiles (linear interpolation) hold a group's values in memory, so
    they suit bounded groups such as one station's daily series; for unbounded
    groups pass ``approx_accuracy`` to use the mergeable approximate sketch
    (rank error about 1 / accuracy of the group size).
    """
    parr = F.array(*[F.lit(float(p)) for p in probs])
    v = F.col(value)
    agg = (F.percentile_approx(v, parr, approx_accuracy) if approx_accuracy
           else F.percentile(v, parr))
    q = df.filter(v.isNotNull()).groupBy(*keys).agg(agg.alias("_q"))
    return (q.select(*keys, F.posexplode("_q").alias("_i", "q"))
            .select(*keys, parr[F.col("_i")].alias("p"), "q"))


def describe(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """n, NULL count, mean, sample deviation, min, exact quartiles and max."""
    v = F.col(value)
    qs = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (df.groupBy(*keys)
            .agg(F.count(v).alias("n"), F.count(F.when(v.isNull(), 1)).alias("n_null"),
                 F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
                 F.min(v).alias("min"), qs.alias("_q"), F.max(v).alias("max"))
            .select(*keys, "n", "n_null", "mean",
                    F.when(F.col("n") >= 2, F.col("sd")).alias("sd"), "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"), "max"))


def histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram per key with all bins emitted; the last bin is
    closed so the maximum falls in it; a zero-width range puts all in bin 1."""
    v = F.col(value)
    nn = df.filter(v.isNotNull())
    rng = nn.groupBy(*keys).agg(F.min(v).alias("lo"), F.max(v).alias("hi"),
                                F.count(F.lit(1)).alias("_total"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(width > 0, F.least(F.floor((v - F.col("lo")) / width) + 1, F.lit(bins))
               ).otherwise(F.lit(1)).cast("int")
    counts = (nn.join(rng.select(*keys, "lo", "hi"), list(keys)).withColumn("bin", b)
              .groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select(*keys, "lo", "hi", "_total", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [*keys, "bin"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("bigint"))
    density = F.when(width > 0, F.col("count") / (F.col("_total") * width))
    return out.select(*keys, "bin", "lo", "hi", "count", density.alias("density"))


def box_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per key."""
    v = F.col(value)
    nn = df.filter(v.isNotNull())
    q = nn.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    # Values outside the fences are exactly those outside the whiskers.
    return (nn.join(q, list(keys))
            .groupBy(*keys, "n", "q1", "median", "q3")
            .agg(F.min(F.when(v >= lo_f, v)).alias("whisker_lo"),
                 F.max(F.when(v <= hi_f, v)).alias("whisker_hi"),
                 F.count(F.when((v < lo_f) | (v > hi_f), 1)).alias("n_outliers"))
            .select(*keys, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"))


def pooled_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float], out: str) -> DataFrame:
    """Exact quantiles with linear interpolation as an array per group, for groups too
    large for one task. ``value`` has no nulls."""
    rows = ranked(df.select(group, value), [group], [value], "_at", "_n")

    def quantile(p: float) -> F.Column:
        place = F.lit(p) * (F.col("_n") - 1) + 1
        # The rows on both sides of the place share the weight.
        weight = F.greatest(F.lit(0.0), 1 - F.abs(F.col("_at") - place))
        return F.sum(F.when(weight > 0, weight * F.col(value)))
    return rows.groupBy(group).agg(F.array(*map(quantile, probs)).alias(out))
