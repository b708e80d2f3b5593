"""Best-first regression trees against a brute-force implementation."""

import random

from limnoframe.operators.trees import TreeLimits, grow_trees


def _sse(ys):
    if not ys:
        return 0.0
    m = sum(ys) / len(ys)
    return sum((y - m) ** 2 for y in ys)


def _best_split(rows, features, lim):
    if len(rows) < lim.min_split:
        return None
    best = None
    for fi, f in enumerate(features):
        xs = sorted({r[f] for r in rows})
        for a, b in zip(xs, xs[1:]):
            t = (a + b) / 2
            left = [r["y"] for r in rows if r[f] <= t]
            right = [r["y"] for r in rows if r[f] > t]
            if len(left) < lim.min_leaf or len(right) < lim.min_leaf:
                continue
            key = (_sse(left) + _sse(right), fi, t)
            if best is None or key < best:
                best = key
    return best


def brute_tree(rows, features, lim=TreeLimits()):
    nodes = [{"rows": rows, "depth": 0, "parent": None, "split": None}]
    leaves = [0]
    while len(leaves) < lim.max_leaves:
        cands = []
        for nid in leaves:
            n = nodes[nid]
            if n["depth"] >= lim.max_depth:
                continue
            s = _best_split(n["rows"], features, lim)
            if s is None:
                continue
            gain = _sse([r["y"] for r in n["rows"]]) - s[0]
            if gain > 1e-9:
                cands.append((-gain, nid, s))
        if not cands:
            break
        _, nid, s = min(cands)
        f, t = features[s[1]], s[2]
        nodes[nid]["split"] = (f, t)
        leaves.remove(nid)
        for side in (True, False):
            sub = [r for r in nodes[nid]["rows"] if (r[f] <= t) == side]
            nodes.append({"rows": sub, "depth": nodes[nid]["depth"] + 1, "parent": nid, "split": None})
            leaves.append(len(nodes) - 1)
    return [(i, n["parent"], n["depth"], n["split"] is None, None if n["split"] is None else round(n["split"][1], 9),
             len(n["rows"]), round(sum(r["y"] for r in n["rows"]) / len(n["rows"]), 9))
            for i, n in enumerate(nodes)]


def test_tree_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(80):
        a, b = rnd.randint(0, 30), rnd.uniform(0, 10)
        rows.append({"row_id": str(i), "a": float(a), "b": b,
                     "y": (5.0 if a > 12 else 1.0) + (2.0 if b > 6 else 0.0) + rnd.gauss(0, 0.3)})
    rows.append({"row_id": "dup", "a": 12.0, "b": 6.0, "y": 3.0})  # a repeated feature value
    df = spark.createDataFrame([("t", r["row_id"], r["y"], r["a"], r["b"]) for r in rows],
                               "tree string, row_id string, y double, a double, b double")
    got = grow_trees(df, "tree", "y", ["a", "b"]).orderBy("node_id").collect()
    want = brute_tree(rows, ["a", "b"])
    got_t = [(r["node_id"], r["parent_id"], r["depth"], r["is_leaf"],
              None if r["threshold"] is None else round(r["threshold"], 9), r["samples"], round(r["value"], 9))
             for r in got]
    assert got_t == want
    assert sum(1 for r in got if r["is_leaf"]) <= 8
