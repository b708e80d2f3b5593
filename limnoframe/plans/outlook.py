"""Seasonal outlook: the lake network's full input, the summer forecast of past
years and class bounds proposed by trees."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import BOUND_DECIMALS, discretize, labels_for
from ..operators.networks import bayes_prob, family_counts, grid_frame
from ..operators.trees import TreeLimits, grow_trees
from ..session import cut_lineage, ship_package
from . import common
from .lake import (FIXED_BOUNDS, lake_wind_days, lake_winter, previous_growing_season,
                   year_season_matrix)

# Class bounds of what is known before the summer, and of the summer's wind.
DRIVER_BOUNDS = FIXED_BOUNDS | {
    "tp_prev": (26.4, 31.5),
    "chla_prev": (16.8,),
    "colour_prev": (26.9, 36.5, 60.4),
    "cyano_prev": (0.531,),
    "rain_days_winter": (144.0,),
    "calm_ls": (43.5,),
    "windy_ls": (33.5,),
}
# What each summer variable depends on.
OUTLOOK_PARENTS = {
    "tp_es": ["tp_prev"],
    "tp_ls": ["tp_prev"],
    "chla_es": ["tp_es", "chla_prev", "rain_days_winter"],
    "colour_es": ["colour_prev", "pptn_es"],
    "cyano_es": ["cyano_prev", "chla_es", "colour_es"],
    "colour_ls": ["pptn_es", "colour_es"],
    "chla_ls": ["chla_es", "tp_ls", "windy_ls"],
    "cyano_ls": ["cyano_es", "chla_ls", "calm_ls", "temp_ls", "colour_ls"],
}
EVIDENCE = ["tp_prev", "chla_prev", "colour_prev", "cyano_prev", "rain_days_winter"]
LEVELS = {v: list(labels_for(b)) for v, b in DRIVER_BOUNDS.items()}
FAMILIES = {v: sorted(OUTLOOK_PARENTS.get(v, [])) for v in DRIVER_BOUNDS}
IMAGINARY_SAMPLE_SIZE = 1.0
MAX_BOUNDS = 3
# The smallest share of the values that a proposed class may hold, as one in so many.
SMALLEST_CLASS = 10
GAIN_TIE = 1e-9


def driver_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All network variables per lake and year, one column each."""
    daily = cut_lineage(common.lake_weather(spark, data_dir))
    months = cut_lineage(common.weather_months(daily))
    key = ["lake_id", "year"]
    wind = (lake_wind_days(daily).where(F.month("season_end") == 10)
            .select("lake_id", F.year("season_end").alias("year"), F.col("under_q40").alias("calm_ls"),
                    F.col("over_q60").alias("windy_ls")))
    wide = (year_season_matrix(spark, data_dir, months)
            .join(previous_growing_season(spark, data_dir, months), key, "left")
            .join(lake_winter(months, "rain_days", "rain_days_winter"), key, "left")
            .join(wind, key, "left")
            .withColumn("rain_days_winter", F.when(F.col("winter_pptn").isNotNull(), F.col("rain_days_winter"))))
    return wide.select(*key, *(F.col(v).cast("double").alias(v) for v in DRIVER_BOUNDS))


def driver_labels(values: DataFrame) -> DataFrame:
    """Class labels of ``driver_values``."""
    return values.select("lake_id", "year", *(discretize(v, b).alias(v) for v, b in DRIVER_BOUNDS.items()))


def driver_table(values: DataFrame, labels: DataFrame) -> DataFrame:
    """Values and labels, one row per lake, year and variable."""
    def long(df: DataFrame, name: str) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(v).alias("variable"), F.col(v).alias(name)) for v in DRIVER_BOUNDS))
        return df.select("lake_id", "year", F.inline(cells))
    return long(values, "value").join(long(labels, "label"), ["lake_id", "year", "variable"])


def network_driver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lake network's input as values and class labels."""
    values = cut_lineage(driver_values(spark, data_dir))
    return driver_table(values, driver_labels(values))


def tables_before(labels: DataFrame) -> DataFrame:
    """Probability tables of every year, learned from the years before it alone.

    A table's size is fixed by the label sets, so running sums over the years stay small."""
    counts = family_counts(labels, {v: (v, p) for v, p in FAMILIES.items()}, ["year"]).withColumnRenamed("family", "node")
    grid = grid_frame(labels.sparkSession, FAMILIES, LEVELS)
    cell = ["node", "parent_states", "state"]
    earlier = Window.partitionBy(*cell).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    seen = (labels.select("year").distinct().join(F.broadcast(grid), F.lit(True))
            .join(counts, ["year", *cell], "left")
            .select("year", *cell, "r", "q", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n")))
    n_ij = F.sum("n").over(Window.partitionBy("year", "node", "parent_states"))
    return seen.withColumn("n_ij", n_ij).select("year", *cell, bayes_prob(IMAGINARY_SAMPLE_SIZE).alias("prob"))


def _ancestors(node: str) -> list[str]:
    found = {node}
    while more := {p for v in found for p in FAMILIES[v]} - found:
        found |= more
    return sorted(found)


def _posteriors(tables: pd.DataFrame, cases: pd.DataFrame) -> pd.DataFrame:
    """Exact probabilities of all summer variables for each set of evidence of a year.

    The evidence has no parents in the network: a known label fixes its variable, an
    unknown one leaves the variable's own distribution."""
    names = list(DRIVER_BOUNDS)
    prob = tables.set_index(["node", "parent_states", "state"])["prob"]
    cpt = {}
    for node, parents in FAMILIES.items():
        shape = [len(LEVELS[p]) for p in parents]
        rows = [";".join(f"{p}={LEVELS[p][i]}" for p, i in zip(parents, at)) for at in np.ndindex(*shape)]
        cpt[node] = np.array([[prob[node, row, s] for s in LEVELS[node]] for row in rows]).reshape(*shape, -1)
    known = {}
    for v in EVIDENCE:
        own = {label: np.eye(len(LEVELS[v]))[i] for i, label in enumerate(LEVELS[v])}
        known[v] = np.array([own.get(label, cpt[v]) for label in cases[v]])
    out = []
    for target in OUTLOOK_PARENTS:
        used = _ancestors(target)
        given = [v for v in used if v in EVIDENCE]
        terms = [x for v in used if v not in given for x in (cpt[v], [names.index(n) for n in (*FAMILIES[v], v)])]
        table = np.einsum(*terms, [names.index(v) for v in (*given, target)], optimize="greedy")
        case = len(names)
        terms = [x for v in given for x in (known[v], [case, names.index(v)])]
        p = np.einsum(table, [names.index(v) for v in (*given, target)], *terms, [case, names.index(target)],
                      optimize="greedy")
        for i, state in enumerate(LEVELS[target]):
            out.append(pd.DataFrame({"year": cases["known_in"], "evidence": cases["evidence"], "target": target,
                                     "state": state, "probability": p[:, i]}))
    return pd.concat(out)


def summer_outlook_hindcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every lake and past year, the chances of each summer class given what was
    known before the summer, learned from all lakes' earlier years."""
    ship_package(spark)
    labels = cut_lineage(driver_labels(driver_values(spark, data_dir))).withColumn(
        "evidence", F.concat_ws(",", *(F.coalesce(v, F.lit("")) for v in EVIDENCE)))
    # A year has few different sets of evidence, however many lakes there are.
    cases = labels.select(F.col("year").alias("known_in"), "evidence", *EVIDENCE).distinct()
    chances = (tables_before(labels).groupBy("year").cogroup(cases.groupBy("known_in"))
               .applyInPandas(_posteriors, "year int, evidence string, target string, state string, probability double"))
    observed = F.coalesce(*(F.when(F.col("target") == t, F.col(t)) for t in OUTLOOK_PARENTS))
    return (labels.join(chances, ["year", "evidence"])
            .select("lake_id", "year", "target", "state", "probability", observed.alias("observed")))


def outlook_skill(hindcast: DataFrame) -> DataFrame:
    """Mean loss of the outlook's chances per target, against that of quoting how often
    each class was seen in the years before. ``skill`` above 0 favours the outlook.

    Losses are summed by year and class first, so the running counts stay small."""
    states = F.coalesce(*(F.when(F.col("target") == t, len(LEVELS[t])) for t in OUTLOOK_PARENTS))
    seen = (hindcast.where("state = observed").groupBy("target", "year", "state")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(-F.ln("probability")).alias("loss")))
    target = Window.partitionBy("target").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("target", "state").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    before = lambda w: F.coalesce(F.sum("n").over(w), F.lit(0))
    known = seen.withColumn("usual", (before(own) + 1 / states) / (before(target) + 1))
    total = F.sum("n")
    return (known.groupBy("target")
            .agg(total.alias("n_forecasts"), (F.sum("loss") / total).alias("loss"),
                 (F.sum(-F.ln("usual") * F.col("n")) / total).alias("loss_climatology"))
            .withColumn("skill", 1 - F.col("loss") / F.col("loss_climatology")))


def summer_outlook_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the outlook of past summers beats the frequencies of the years before them."""
    return outlook_skill(summer_outlook_hindcast(spark, data_dir))


def _pool(variable: str) -> str:
    """Early and late summer of a lake measure share their class bounds."""
    measure, _, season = variable.rpartition("_")
    return measure if season in ("es", "ls") and measure in ("tp", "chla", "colour", "cyano") else variable


def choose_bounds(splits: list[tuple[float, float]], below: Callable[[float], int], total: int) -> list[float]:
    """Thresholds from (gain, threshold) pairs, best gain first, that leave every class
    at least a tenth of ``total`` values; ``below`` counts the values under a threshold."""
    def by_gain() -> Iterator[float]:
        left = sorted(splits, reverse=True)
        while left:
            tied = [s for s in left if s[0] >= left[0][0] - GAIN_TIE]
            first = min(tied, key=lambda s: s[1])
            left.remove(first)
            yield first[1]

    bounds: list[float] = []
    for threshold in by_gain():
        edges = [0, *(below(b) for b in sorted([*bounds, threshold])), total]
        if all((b - a) * SMALLEST_CLASS >= total for a, b in zip(edges, edges[1:])):
            bounds = sorted([*bounds, threshold])
        if len(bounds) == MAX_BOUNDS:
            break
    return bounds


def tree_breakpoints_pooled_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class bounds of the network variables, proposed by the splits of one-feature trees
    of each summer variable on each of its parents."""
    values = cut_lineage(driver_values(spark, data_dir))
    pairs = F.array(*(F.struct(F.lit(f"{child}~{parent}").alias("pair"), F.col(child).alias("y"), F.col(parent).alias("x"))
                      for child, parents in OUTLOOK_PARENTS.items() for parent in parents))
    rows = (values.select(F.concat_ws(":", "lake_id", "year").alias("row_id"), F.inline(pairs))
            .where("x is not null and y is not null"))
    nodes = grow_trees(rows, "pair", "y", ["x"], TreeLimits()).collect()
    error = {(n["pair"], n["node_id"]): n["mse"] * n["samples"] for n in nodes}
    drop = dict(error)
    for n in nodes:
        if n["parent_id"] is not None:
            drop[n["pair"], n["parent_id"]] -= error[n["pair"], n["node_id"]]
    pools: dict[str, list[tuple[float, float]]] = {}
    for n in nodes:
        if not n["is_leaf"]:
            gain = drop[n["pair"], n["node_id"]] / error[n["pair"], 0]
            pools.setdefault(_pool(n["pair"].split("~")[1]), []).append((gain, round(n["threshold"], BOUND_DECIMALS)))
    schema = "variable string, bounds array<double>, labels array<string>"
    if not pools:
        return spark.createDataFrame([], schema)
    # At most seven splits a tree: one pass counts the values below every threshold.
    members = {pool: [v for v in DRIVER_BOUNDS if _pool(v) == pool] for pool in pools}
    thresholds = {pool: sorted({t for _, t in splits}) for pool, splits in pools.items()}
    n_below = lambda pool, t: sum((F.count_if(F.round(v, BOUND_DECIMALS) < t) for v in members[pool]), F.lit(0))
    counts = values.agg(*(F.array(*(n_below(p, t) for t in ts), sum((F.count(v) for v in members[p]), F.lit(0))).alias(p)
                          for p, ts in thresholds.items())).first()
    out = []
    for pool, splits in pools.items():
        *below, total = counts[pool]
        bounds = choose_bounds(splits, dict(zip(thresholds[pool], below)).__getitem__, total)
        if bounds:
            out += [(v, bounds, list(labels_for(bounds))) for v in members[pool]]
    return spark.createDataFrame(out, schema)
