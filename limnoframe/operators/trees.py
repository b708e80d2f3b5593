"""Exact regression trees grown with Spark aggregations.

Split search pre-aggregates rows by (tree, node, feature, value) and takes
running sums over the sorted distinct values, split into ranges of values, so every candidate threshold
(midpoints of consecutive distinct values) is scored in one pass per level.
All nodes up to the depth limit are grown level by level; best-first growth
with a leaf limit then only selects among them, which the small node table
allows on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage, materialize
from .windows import running_sums, with_range


@dataclass(frozen=True)
class TreeLimits:
    max_depth: int = 4
    min_split: int = 6
    min_leaf: int = 3
    max_leaves: int = 8


NODE_SCHEMA = ("node_id int, parent_id int, depth int, is_leaf boolean, threshold double, "
               "samples long, value double, mse double, feature string")


def grow_levels(rows: DataFrame, tree_key: str, target: str, features: Sequence[str],
                limits: TreeLimits = TreeLimits()):
    """Grow every node up to ``max_depth`` for each tree in ``rows``.

    ``rows`` has (tree_key, row_id, target, *features), complete rows only.
    Returns (nodes, splits) as lists of dicts keyed by heap node ids
    (children of h are 2h+1 and 2h+2).
    """
    feat_idx = {f: i for i, f in enumerate(features)}
    # The inputs are small derived tables with deep plans: cut lineage once so
    # every level plans against a materialised table.
    rows = cut_lineage(rows.select(tree_key, "row_id", target, *features))
    long = rows.select(tree_key, "row_id", F.col(target).alias("y"), F.explode(F.array(*[
        F.struct(F.lit(i).alias("f"), F.col(f).cast("double").alias("x")) for f, i in feat_idx.items()]))
        .alias("_v")).select(tree_key, "row_id", "y", "_v.f", "_v.x")
    long = with_range(long, [tree_key, "f"], "x", "range").cache()
    assign = rows.select(tree_key, "row_id", F.col(target).alias("y"), F.lit(0).alias("node"))
    nodes, splits = [], []
    for depth in range(limits.max_depth + 1):
        st = (assign.groupBy(tree_key, "node")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss"))
              .collect())
        if not st:
            break
        for r in st:
            n, s, ss = r["n"], r["s"], r["ss"]
            nodes.append({"tree": r[tree_key], "node": r["node"], "depth": depth, "n": n,
                          "mean": s / n, "sse": max(ss - s * s / n, 0.0)})
        if depth == limits.max_depth:
            break
        agg = (long.join(assign.select(tree_key, "row_id", "node"), [tree_key, "row_id"])
               .groupBy(tree_key, "node", "f", "range", "x")
               .agg(F.count(F.lit(1)).alias("c"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy")))
        cand = running_sums(agg, [tree_key, "node", "f"], "x", "range", ["c", "sy", "syy"]).select(
            tree_key, "node", "f", "x", F.col("x_next").alias("nx"),
            F.col("c_upto").alias("cl"), F.col("sy_upto").alias("sl"), F.col("syy_upto").alias("ssl"),
            F.col("c_all").alias("n"), F.col("sy_all").alias("st"), F.col("syy_all").alias("sst"))
        cr, sr, ssr = F.col("n") - F.col("cl"), F.col("st") - F.col("sl"), F.col("sst") - F.col("ssl")
        sse = (F.col("ssl") - F.col("sl") * F.col("sl") / F.col("cl")) + (ssr - sr * sr / cr)
        ok = (F.col("nx").isNotNull() & (F.col("cl") >= limits.min_leaf) & (cr >= limits.min_leaf)
              & (F.col("n") >= limits.min_split))
        mid = (F.col("x") + F.col("nx")) / 2
        # Adjacent floats can round the midpoint up to the upper value.
        thr = F.when(mid < F.col("nx"), mid).otherwise(F.col("x"))
        scored = cand.filter(ok).select(tree_key, "node", "f", thr.alias("thr"), sse.alias("child_sse"),
                                        (F.col("sst") * 1e-12).alias("_noise")).cache()
        # Equal splits differ in their last digits: within that noise the earlier
        # feature wins, then the smaller threshold.
        lowest = scored.groupBy(tree_key, "node").agg(F.min("child_sse").alias("_low"))
        best = (scored.join(lowest, [tree_key, "node"]).filter(F.col("child_sse") <= F.col("_low") + F.col("_noise"))
                .groupBy(tree_key, "node").agg(F.min(F.struct("f", "thr", "child_sse")).alias("_b"))
                .select(tree_key, "node", "_b.*"))
        level = best.collect()
        scored.unpersist()
        if not level:
            break
        splits.extend({"tree": r[tree_key], "node": r["node"], "f": r["f"], "thr": r["thr"],
                       "child_sse": r["child_sse"]} for r in level)
        # One row per node: the splits just found, not the search again.
        bdf = rows.sparkSession.createDataFrame(level, best.schema).drop("child_sse")
        x_of = long.select(tree_key, "row_id", "f", "x")
        assign = materialize(
            assign.join(bdf, [tree_key, "node"])
            .join(x_of, [tree_key, "row_id", "f"])
            .select(tree_key, "row_id", "y",
                    F.when(F.col("x") <= F.col("thr"), 2 * F.col("node") + 1)
                    .otherwise(2 * F.col("node") + 2).alias("node")), depth + 1, assign)
    long.unpersist()
    return nodes, splits


def best_first(nodes: list[dict], splits: list[dict], features: Sequence[str],
               limits: TreeLimits = TreeLimits()) -> dict:
    """Select nodes best-first (largest squared-error reduction, ties by lower
    node id) until ``max_leaves`` leaves or no reducing split; renumber in
    creation order. Returns {tree: [node rows]}."""
    by_tree: dict = {}
    for n in nodes:
        by_tree.setdefault(n["tree"], {})[n["node"]] = n
    split_of = {(s["tree"], s["node"]): s for s in splits}
    out = {}
    for tree, tnodes in by_tree.items():
        ids = {0: 0}
        parent = {0: None}
        leaves = [0]
        split_done = {}
        next_id = 1
        while len(leaves) < limits.max_leaves:
            cands = []
            for h in leaves:
                s = split_of.get((tree, h))
                if s is None or (2 * h + 1) not in tnodes:
                    continue
                gain = tnodes[h]["sse"] - s["child_sse"]
                if gain > 1e-12 * max(1.0, tnodes[h]["sse"]):
                    cands.append((gain, ids[h], h))
            if not cands:
                break
            # Equal gains differ in their last digits.
            enough = max(cands)[0] - 1e-9 * max(cands)[0] - 1e-12 * tnodes[0]["sse"]
            h = min((i, h) for gain, i, h in cands if gain >= enough)[1]
            split_done[h] = split_of[(tree, h)]
            leaves.remove(h)
            for child in (2 * h + 1, 2 * h + 2):
                ids[child] = next_id
                parent[child] = ids[h]
                next_id += 1
                leaves.append(child)
        rows = []
        for h, nid in sorted(ids.items(), key=lambda kv: kv[1]):
            nd = tnodes[h]
            s = split_done.get(h)
            rows.append({
                "node_id": nid, "parent_id": parent[h], "depth": nd["depth"], "is_leaf": s is None,
                "threshold": None if s is None else float(s["thr"]), "samples": int(nd["n"]),
                "value": float(nd["mean"]), "mse": float(nd["sse"] / nd["n"]),
                "feature": None if s is None else features[s["f"]],
            })
        out[tree] = rows
    return out


def grow_trees(rows: DataFrame, tree_key: str, target: str, features: Sequence[str],
               limits: TreeLimits = TreeLimits()) -> DataFrame:
    """Best-first regression trees per ``tree_key`` as a node table."""
    spark = rows.sparkSession
    nodes, splits = grow_levels(rows, tree_key, target, features, limits)
    trees = best_first(nodes, splits, features, limits)
    data = [(k, r["node_id"], r["parent_id"], r["depth"], r["is_leaf"], r["threshold"], r["samples"],
             r["value"], r["mse"], r["feature"]) for k, rs in trees.items() for r in rs]
    return spark.createDataFrame(data, f"{tree_key} string, " + NODE_SCHEMA)


def tree_predict(nodes: list[dict]) -> tuple[F.Column, F.Column]:
    """(leaf_id, prediction) expressions of one tree given as node rows."""
    kids: dict = {}
    for n in nodes:
        if n["parent_id"] is not None:
            kids.setdefault(n["parent_id"], []).append(n["node_id"])
    by_id = {n["node_id"]: n for n in nodes}

    def build(nid, what):
        n = by_id[nid]
        if n["is_leaf"]:
            return F.lit(nid if what == "id" else n["value"])
        left, right = sorted(kids[nid])
        return F.when(F.col(n["feature"]) <= F.lit(n["threshold"]), build(left, what)).otherwise(build(right, what))
    return build(0, "id").cast("int"), build(0, "value").cast("double")
