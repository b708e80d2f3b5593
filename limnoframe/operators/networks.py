"""Discrete and Gaussian Bayesian networks over a table of labelled rows.

Every pass over data is a Spark aggregation: family counts come from one
``explode`` of (node, parent states, state) structs and a ``groupBy``. Only
the graph and per-family count tables (bounded by the state grids, not by
the data) are handled on the driver, for scoring and structure search.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Arc = tuple[str, str]


def parents_of(nodes: Sequence[str], arcs: Iterable[Arc]) -> dict[str, list[str]]:
    par = {n: [] for n in nodes}
    for a, b in arcs:
        par[b].append(a)
    return {n: sorted(p) for n, p in par.items()}


def is_acyclic(nodes: Sequence[str], arcs: Iterable[Arc]) -> bool:
    par = parents_of(nodes, arcs)
    seen, stack = {}, set()

    def visit(n):
        if n in stack:
            return False
        if seen.get(n):
            return True
        stack.add(n)
        ok = all(visit(p) for p in par[n])
        stack.discard(n)
        seen[n] = True
        return ok
    return all(visit(n) for n in nodes)


def parent_states_expr(parents: Sequence[str]) -> Column:
    """'p1=s1;p2=s2' with parents sorted by name; '' for a root."""
    if not parents:
        return F.lit("")
    return F.concat_ws(";", *[F.concat(F.lit(f"{p}="), F.col(p)) for p in sorted(parents)])


def family_key(node: str, parents: Sequence[str]) -> str:
    return node + "|" + ",".join(sorted(parents))


def family_counts(df: DataFrame, families: dict[str, tuple[str, Sequence[str]]],
                  extra_keys: Sequence[str] = ()) -> DataFrame:
    """Counts of (family, parent_states, state) for many families in one pass.

    ``families`` maps a family key to (node, parents); a row counts for a
    family when the node and all its parents are non-null."""
    structs = []
    for key, (node, parents) in families.items():
        cond = F.col(node).isNotNull()
        for p in parents:
            cond = cond & F.col(p).isNotNull()
        structs.append(F.when(cond, F.struct(F.lit(key).alias("family"),
                                             parent_states_expr(parents).alias("parent_states"),
                                             F.col(node).alias("state"))))
    ex = df.select(*extra_keys, F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("_f"))
    return (ex.groupBy(*extra_keys, "_f.family", "_f.parent_states", "_f.state")
            .agg(F.count(F.lit(1)).alias("n")))


def state_grid(node: str, parents: Sequence[str], levels: dict[str, Sequence[str]]) -> list[tuple[str, str]]:
    """All (parent_states, state) combinations of a family."""
    ps = sorted(parents)
    combos = itertools.product(*[levels[p] for p in ps]) if ps else [()]
    out = []
    for c in combos:
        key = ";".join(f"{p}={s}" for p, s in zip(ps, c))
        for s in levels[node]:
            out.append((key, s))
    return out


def grid_frame(spark, nodes_parents: dict[str, Sequence[str]], levels) -> DataFrame:
    """The full state grid of every node's family as a small DataFrame
    (its size is fixed by the label sets, not by the data)."""
    rows = [(n, ps, s, len(levels[n]), int(math.prod(len(levels[p]) for p in par)) if par else 1)
            for n, par in nodes_parents.items() for ps, s in state_grid(n, par, levels)]
    return spark.createDataFrame(rows, "node string, parent_states string, state string, r int, q int")


def counts_on_grid(df: DataFrame, nodes_parents: dict[str, Sequence[str]], levels) -> DataFrame:
    """(node, parent_states, state, n, n_ij, r, q) with zero counts included;
    n_ij is the count of the parent combination over all states."""
    fams = {n: (n, p) for n, p in nodes_parents.items()}
    c = family_counts(df, fams).withColumnRenamed("family", "node")
    g = grid_frame(df.sparkSession, nodes_parents, levels)
    j = g.join(c, ["node", "parent_states", "state"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    from pyspark.sql import Window
    w = Window.partitionBy("node", "parent_states")
    return j.withColumn("n_ij", F.sum("n").over(w))


def bayes_prob(iss: float = 1.0) -> Column:
    """(n + iss/(r q)) / (n_ij + iss/q): uniform Dirichlet prior (BDeu)."""
    return (F.col("n") + F.lit(iss) / (F.col("r") * F.col("q"))) / (F.col("n_ij") + F.lit(iss) / F.col("q"))


def family_score(counts: dict[tuple[str, str], int], r: int, q: int, n_rows: int, kind: str,
                 iss: float = 1.0) -> float:
    """Decomposable score of one family from its (parent_states, state) counts."""
    by_ps: dict[str, list[int]] = {}
    for (ps, _), n in counts.items():
        by_ps.setdefault(ps, []).append(n)
    ll = 0.0
    for ns in by_ps.values():
        nij = sum(ns)
        ll += sum(n * math.log(n / nij) for n in ns if n > 0)
    d = (r - 1) * q
    if kind == "loglik":
        return ll
    if kind == "aic":
        return ll - d
    if kind == "bic":
        return ll - d * math.log(n_rows) / 2 if n_rows > 0 else ll
    if kind == "bde":
        a_j, a_jk = iss / q, iss / (r * q)
        s = 0.0
        seen = 0
        for ns in by_ps.values():
            nij = sum(ns)
            s += math.lgamma(a_j) - math.lgamma(a_j + nij)
            s += sum(math.lgamma(a_jk + n) - math.lgamma(a_jk) for n in ns)
            seen += 1
        return s
    raise ValueError(kind)


def collect_family_tables(df: DataFrame, families: dict[str, tuple[str, Sequence[str]]]
                          ) -> dict[str, dict[tuple[str, str], int]]:
    """Run one counting job for many families; the result per family is
    bounded by its state grid."""
    out: dict[str, dict] = {k: {} for k in families}
    if not families:
        return out
    for r in family_counts(df, families).collect():
        out[r["family"]][(r["parent_states"], r["state"])] = r["n"]
    return out


def chi2_sf(x: float, k: float) -> float:
    """Upper tail of the chi-squared distribution (regularised gamma Q)."""
    if x <= 0:
        return 1.0
    a, z = k / 2.0, x / 2.0
    if z < a + 1:
        term = s = 1.0 / a
        n = a
        for _ in range(1000):
            n += 1
            term *= z / n
            s += term
            if abs(term) < abs(s) * 1e-15:
                break
        return max(0.0, 1.0 - s * math.exp(-z + a * math.log(z) - math.lgamma(a)))
    b = z + 1 - a
    c, d = 1 / 1e-300, 1 / b
    h = d
    for i in range(1, 1000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-z + a * math.log(z) - math.lgamma(a)) * h


def inverse_normal(p: Column) -> Column:
    """Standard normal quantile (Acklam's rational approximation, |error| < 1.2e-9)."""
    a = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
         1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00]
    b = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
         6.680131188771972e+01, -1.328068155288572e+01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
         -2.549732539343734e+00, 4.374664141464968e+00, 2.938163982698783e+00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
         3.754408661907416e+00]
    lo = 0.02425

    def poly(coefs, x):
        out = F.lit(coefs[0])
        for k in coefs[1:]:
            out = out * x + F.lit(k)
        return out
    q_low = F.sqrt(-2 * F.log(p))
    low = poly(c, q_low) / (poly(d, q_low) * q_low + 1)
    q_high = F.sqrt(-2 * F.log(1 - p))
    high = -poly(c, q_high) / (poly(d, q_high) * q_high + 1)
    q = p - 0.5
    r = q * q
    mid = poly(a, r) * q / (poly(b, r) * r + 1)
    return F.when(p < lo, low).when(p > 1 - lo, high).otherwise(mid)


def orient_edges(edges: Sequence[tuple[str, str]], separators: Mapping[tuple[str, str], Sequence[str]]
                 ) -> set[tuple[str, str]]:
    """The (from, to) arcs that ``edges`` must have, whatever network the data came from.

    Two nodes that are not linked, and that some ``separators`` entry without their
    common neighbour makes independent, both point to that neighbour. Other edges are
    directed if the opposite direction would add such a neighbour or close a loop.
    An edge that is claimed both ways stays open."""
    near: dict[str, set[str]] = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    claimed = {(a, c) for pair, given in separators.items() for c in near.get(pair[0], set()) & near.get(pair[1], set())
               if c not in given and pair[1] not in near[pair[0]] for a in pair}
    arcs = {(a, b) for a, b in claimed if (b, a) not in claimed}
    contested = {(a, b) for a, b in claimed if (b, a) in claimed}

    def forced(a: str, b: str) -> bool:
        into_b = {x for x in near[b] if (x, b) in arcs}
        return (any((x, a) in arcs and x not in near[b] for x in near[a] - {b})
                or any((a, x) in arcs for x in into_b)
                or any(y not in near[x] for x in into_b & near[a] for y in into_b & near[a] - {x}
                       if not {(x, a), (a, x), (y, a), (a, y)} & arcs))

    while found := next(((a, b) for e in sorted(edges) for a, b in (e, e[::-1])
                         if not {(a, b), (b, a)} & (arcs | contested) and forced(a, b)), None):
        arcs.add(found)
    return arcs
