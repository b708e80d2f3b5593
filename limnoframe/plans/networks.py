"""Bayesian-network jobs over the discretised (and continuous) lake-year table."""

from __future__ import annotations

import logging
import math
from itertools import combinations, permutations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import labels_for
from ..operators.networks import (bayes_prob, chi2_sf, collect_family_tables, counts_on_grid,
                                  family_counts, family_key, family_score, inverse_normal, is_acyclic,
                                  orient_edges, parent_states_expr, parents_of)
from ..operators.windows import ranked
from ..session import cut_lineage
from .lake import FIXED_BOUNDS, discretize_fixed_bounds, year_season_matrix

# The lake network: nine season variables and ten arcs.
LAKE_NODES = ["pptn_es", "tp_es", "colour_es", "chla_es", "tp_ls", "chla_ls", "temp_ls", "cyano_es",
              "cyano_ls"]
LAKE_ARCS = [("pptn_es", "tp_es"), ("pptn_es", "colour_es"), ("colour_es", "chla_es"),
             ("tp_es", "chla_es"), ("tp_es", "tp_ls"), ("tp_ls", "chla_ls"), ("temp_ls", "chla_ls"),
             ("chla_es", "cyano_es"), ("chla_ls", "cyano_ls"), ("cyano_es", "cyano_ls")]
LEVELS = {n: list(labels_for(FIXED_BOUNDS[n])) for n in LAKE_NODES}
SCORE_GRAPHS = {
    "G": LAKE_ARCS,
    "drop_tp_chla": [a for a in LAKE_ARCS if a != ("tp_es", "chla_es")],
    "rev_chla_cyano": [a if a != ("chla_es", "cyano_es") else ("cyano_es", "chla_es") for a in LAKE_ARCS],
    "add_temp_cyano": LAKE_ARCS + [("temp_ls", "cyano_ls")],
}
IMAGINARY_SAMPLE_SIZE = 1.0
CV_FOLDS = 10
IAMB_ALPHA = 0.05
# Score changes this close are equal: their last digits depend on the order of summation.
SCORE_TIE = 1e-9
LOG = logging.getLogger(__name__)


def _labels(spark, data_dir) -> DataFrame:
    return cut_lineage(discretize_fixed_bounds(spark, data_dir))


def _complete(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for n in LAKE_NODES:
        cond = cond & F.col(n).isNotNull()
    return df.filter(cond)


def network_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each node's states by its parents' states, full state grid."""
    c = counts_on_grid(_labels(spark, data_dir), parents_of(LAKE_NODES, LAKE_ARCS), LEVELS)
    return c.select("node", "parent_states", "state", F.col("n").cast("bigint").alias("n"))


def fit_cpt_mle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood conditional probability tables; NULL where a parent
    combination was never seen."""
    c = counts_on_grid(_labels(spark, data_dir), parents_of(LAKE_NODES, LAKE_ARCS), LEVELS)
    return c.select("node", "parent_states", "state", F.try_divide(F.col("n"), F.col("n_ij")).alias("prob"))


def fit_cpt_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian (BDeu, imaginary sample size 1) conditional probability tables."""
    c = counts_on_grid(_labels(spark, data_dir), parents_of(LAKE_NODES, LAKE_ARCS), LEVELS)
    return c.select("node", "parent_states", "state", bayes_prob(IMAGINARY_SAMPLE_SIZE).alias("prob"))


def network_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-likelihood, AIC, BIC and BDe of the lake network and three one-arc
    edits on rows complete for all nine nodes."""
    rows = _complete(_labels(spark, data_dir))
    n_rows = rows.count()
    fams = {}
    for arcs in SCORE_GRAPHS.values():
        for node, par in parents_of(LAKE_NODES, arcs).items():
            fams[family_key(node, par)] = (node, par)
    tables = collect_family_tables(rows, fams)
    out = []
    for name, arcs in SCORE_GRAPHS.items():
        scores = {k: 0.0 for k in ("loglik", "aic", "bic", "bde")}
        for node, par in parents_of(LAKE_NODES, arcs).items():
            r, q = len(LEVELS[node]), math.prod(len(LEVELS[p]) for p in par)
            t = tables[family_key(node, par)]
            for k in scores:
                scores[k] += family_score(t, r, q, n_rows, k, IMAGINARY_SAMPLE_SIZE)
        out.append((name, scores["loglik"], scores["aic"], scores["bic"], scores["bde"]))
    return spark.createDataFrame(out, "graph string, loglik double, aic double, bic double, bde double")


def _moves(nodes, arcs: frozenset) -> list[tuple]:
    """Every arc added, deleted or reversed without a cycle, as (rank, from, to, new arcs)
    where the rank puts additions first and reversals last."""
    found = []
    for a, b in permutations(nodes, 2):
        if (a, b) in arcs:
            found.append((1, a, b, arcs - {(a, b)}))
            found.append((2, a, b, arcs - {(a, b)} | {(b, a)}))
        elif (b, a) not in arcs:
            found.append((0, a, b, arcs | {(a, b)}))
    return [m for m in found if is_acyclic(nodes, m[3])]


def climb(nodes, count, score, parts=(None,), log=None) -> dict:
    """Greedy search from the empty graph for each of ``parts`` of the data, side by side.

    Each step takes the change with the largest gain; gains within 1e-9 are equal and go
    by kind of change, then node names. ``count(families)`` is called once a step for all
    families not seen before; ``score(part, family key)`` rates one of them. ``log``
    receives the score after each step."""
    graphs = {part: frozenset() for part in parts}
    active, known = set(parts), set()
    while active:
        moves = {part: _moves(nodes, graphs[part]) for part in active}
        need = {family_key(n, p): (n, p) for part in active for arcs in (graphs[part], *(m[3] for m in moves[part]))
                for n, p in parents_of(nodes, arcs).items()}
        count({k: f for k, f in need.items() if k not in known})
        known |= set(need)
        for part in list(active):
            total = lambda arcs: sum(score(part, family_key(n, p)) for n, p in parents_of(nodes, arcs).items())
            now = total(graphs[part])
            gains = [(total(m[3]) - now, m) for m in moves[part]]
            top = max((g for g, _ in gains), default=0.0)
            if top <= SCORE_TIE:
                active.remove(part)
                continue
            gain, best = min(((g, m) for g, m in gains if g >= top - SCORE_TIE), key=lambda gm: gm[1][:3])
            graphs[part] = best[3]
            if log is not None:
                log.append(now + gain)
    return graphs


def hill_climb(rows: DataFrame, nodes, levels, score_kind="bic", log=None):
    """Arcs of the best graph that ``climb`` finds on all of ``rows``."""
    n_rows = rows.count()
    scores: dict[str, float] = {}

    def count(families):
        for k, t in collect_family_tables(rows, families).items():
            node, parents = families[k]
            scores[k] = family_score(t, len(levels[node]), math.prod(len(levels[x]) for x in parents), n_rows, score_kind)
    return set(climb(nodes, count, lambda _, key: scores[key], log=log)[None])


def learn_hill_climb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy hill climbing on BIC from the empty graph over the nine nodes."""
    rows = _complete(_labels(spark, data_dir))
    steps: list[float] = []
    arcs = hill_climb(rows, LAKE_NODES, LEVELS, log=steps)
    for i, score in enumerate(steps, start=1):
        LOG.info("hill climbing step %d: BIC %.6f", i, score)
    return spark.createDataFrame(sorted(arcs), "from_node string, to_node string")


def _g2_tests(rows, tests):
    """(p-value, negative G2) of many (x, y, Z) tests, counts from one job. The
    statistic ranks strong links whose p-values all round to 0."""
    fams = {}
    for x, y, z in tests:
        zs = sorted(z)
        fams[f"{x}|{y}|{','.join(zs)}"] = (x, [y] + zs)
    tables = collect_family_tables(rows, fams)
    out = {}
    for (x, y, z), (key, (node, par)) in zip(tests, fams.items()):
        t = tables[key]
        # Marginals over x and over y within each z stratum.
        nxyz, nxz, nyz, nz = {}, {}, {}, {}
        for (ps, xs), n in t.items():
            kv = dict(kv.split("=", 1) for kv in ps.split(";")) if ps else {}
            zk = tuple(kv[v] for v in sorted(z))
            ys = kv[y]
            nxyz[(xs, ys, zk)] = n
            nxz[(xs, zk)] = nxz.get((xs, zk), 0) + n
            nyz[(ys, zk)] = nyz.get((ys, zk), 0) + n
            nz[zk] = nz.get(zk, 0) + n
        g2 = 2 * sum(n * math.log(n * nz[zk] / (nxz[(xs, zk)] * nyz[(ys, zk)]))
                     for (xs, ys, zk), n in nxyz.items() if n > 0)
        dfree = (len(LEVELS[x]) - 1) * (len(LEVELS[y]) - 1) * math.prod(len(LEVELS[v]) for v in z)
        out[(x, y, tuple(sorted(z)))] = (chi2_sf(g2, max(dfree, 1)), -g2)
    return out


def learn_iamb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markov blankets by incremental association (grow, then shrink) with G2
    conditional-independence tests at the 0.05 level; nodes in each other's
    blanket are linked unless a subset of it separates them. Arcs that only one
    direction can explain are ``directed``."""
    rows = cut_lineage(_complete(_labels(spark, data_dir)))
    mb = {}
    for x in LAKE_NODES:
        blanket: list[str] = []
        while True:
            cands = [y for y in LAKE_NODES if y != x and y not in blanket]
            if not cands:
                break
            pv = _g2_tests(rows, [(x, y, blanket) for y in cands])
            y, p = min(((y, pv[(x, y, tuple(sorted(blanket)))]) for y in cands), key=lambda t: (t[1], t[0]))
            if p[0] >= IAMB_ALPHA:
                break
            blanket.append(y)
        changed = True
        while changed and blanket:
            changed = False
            pv = _g2_tests(rows, [(x, y, [v for v in blanket if v != y]) for y in blanket])
            for y in sorted(blanket):
                rest = tuple(sorted(v for v in blanket if v != y))
                if pv[(x, y, rest)][0] >= IAMB_ALPHA:
                    blanket.remove(y)
                    changed = True
                    break
        mb[x] = set(blanket)
    pairs = sorted({tuple(sorted((a, b))) for a in LAKE_NODES for b in mb[a] if a in mb[b]})
    # Parents of a common child are in each other's blanket as well. Some subset
    # of the smaller blanket makes them independent; no subset does for neighbours.
    tests = [(a, b, list(z)) for a, b in pairs for rest in [min(mb[a] - {b}, mb[b] - {a}, key=len)]
             for n in range(len(rest) + 1) for z in combinations(sorted(rest), n)]
    apart: dict[tuple, tuple] = {}
    for (x, y, z), (p, _) in (_g2_tests(rows, tests) if tests else {}).items():
        if p >= IAMB_ALPHA:
            apart[x, y] = max(apart.get((x, y), (p, z)), (p, z))
    edges = [pair for pair in pairs if pair not in apart]
    directed = orient_edges(edges, {pair: z for pair, (_, z) in apart.items()})
    loose = [(a, b) for a, b in edges if not {(a, b), (b, a)} & directed]
    return spark.createDataFrame([(a, b, True) for a, b in sorted(directed)] + [(a, b, False) for a, b in loose],
                                 "from_node string, to_node string, directed boolean")


def conditional_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact P(cyano_ls = H | tp_es = s) and P(tp_es = H | cyano_ls = s) from
    the Bayesian tables: the joint is built by joining the node tables and
    summed with group-bys (no sampling)."""
    cpt = fit_cpt_bayes(spark, data_dir)
    par = parents_of(LAKE_NODES, LAKE_ARCS)
    joint = None
    order = []
    placed: set = set()
    while len(order) < len(LAKE_NODES):
        for n in LAKE_NODES:
            if n not in placed and all(p in placed for p in par[n]):
                order.append(n)
                placed.add(n)
    for n in order:
        t = (cpt.filter(F.col("node") == n)
             .select(F.col("parent_states").alias(f"_ps_{n}"), F.col("state").alias(n), F.col("prob").alias(f"_p_{n}")))
        if joint is None:
            joint = t.drop(f"_ps_{n}")
            joint = joint.withColumn("p", F.col(f"_p_{n}")).drop(f"_p_{n}")
            continue
        j = joint.withColumn(f"_ps_{n}", parent_states_expr(par[n]))
        joint = (j.join(t, f"_ps_{n}").withColumn("p", F.col("p") * F.col(f"_p_{n}"))
                 .drop(f"_ps_{n}", f"_p_{n}"))
    joint = cut_lineage(joint)
    fwd = (joint.groupBy(F.col("tp_es").alias("evidence_state"))
           .agg((F.sum(F.when(F.col("cyano_ls") == "H", F.col("p")).otherwise(0.0)) / F.sum("p")).alias("probability"))
           .select(F.lit("forward").alias("query"), "evidence_state", "probability"))
    bwd = (joint.groupBy(F.col("cyano_ls").alias("evidence_state"))
           .agg((F.sum(F.when(F.col("tp_es") == "H", F.col("p")).otherwise(0.0)) / F.sum("p")).alias("probability"))
           .select(F.lit("backward").alias("query"), "evidence_state", "probability"))
    return fwd.unionByName(bwd)


def _folded(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to the folds in turn, in order of lake and year."""
    placed = ranked(rows, [], ["lake_id", "year"], "_at")
    return cut_lineage(placed.withColumn("fold", ((F.col("_at") - 1) % CV_FOLDS).cast("int")).drop("_at"))


def network_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold held-out log-likelihood loss of the fixed network; training
    counts are the total counts minus the held-out fold's."""
    folded = _folded(_complete(_labels(spark, data_dir)))
    par = parents_of(LAKE_NODES, LAKE_ARCS)
    total = counts_on_grid(folded, par, LEVELS).select("node", "parent_states", "state", "n", "r", "q")
    fam = F.explode(F.array(*[F.struct(F.lit(n).alias("node"), parent_states_expr(p).alias("parent_states"),
                                       F.col(n).alias("state")) for n, p in par.items()]))
    per_fold = (folded.select("fold", fam.alias("_f")).groupBy("fold", "_f.node", "_f.parent_states", "_f.state")
                .agg(F.count(F.lit(1)).alias("nf")))
    folds = folded.select("fold").distinct()
    train = (total.join(F.broadcast(folds), F.lit(True))
             .join(per_fold, ["fold", "node", "parent_states", "state"], "left")
             .withColumn("n", F.col("n") - F.coalesce("nf", F.lit(0))))
    tw = Window.partitionBy("fold", "node", "parent_states")
    probs = train.withColumn("n_ij", F.sum("n").over(tw)).select(
        "fold", "node", "parent_states", "state", bayes_prob(IMAGINARY_SAMPLE_SIZE).alias("prob"))
    test = folded.select("fold", "lake_id", "year", fam.alias("_f")).select(
        "fold", "lake_id", "year", "_f.node", "_f.parent_states", "_f.state")
    ll = (test.join(probs, ["fold", "node", "parent_states", "state"])
          .groupBy("fold", "lake_id", "year").agg(F.sum(F.ln("prob")).alias("ll")))
    return ll.groupBy("fold").agg(F.count(F.lit(1)).alias("n_test"), (-F.avg("ll")).alias("loss"))


def learned_network_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold held-out loss of networks whose structure is learned anew, by the Bayesian
    score, on each training part.

    Families are counted by fold, so one pass a step serves all ten searches."""
    folded = _folded(_complete(_labels(spark, data_dir)))
    sizes = {r["fold"]: r["count"] for r in folded.groupBy("fold").count().collect()}
    shape, own, rest = {}, {}, {}

    def count(families):
        for key, (node, parents) in families.items():
            shape[key] = len(LEVELS[node]), math.prod(len(LEVELS[p]) for p in parents)
        if families:
            for r in family_counts(folded, families, ["fold"]).collect():
                cell = r["parent_states"], r["state"]
                own.setdefault((r["fold"], r["family"]), {})[cell] = r["n"]
                for fold in sizes.keys() - {r["fold"]}:
                    table = rest.setdefault((fold, r["family"]), {})
                    table[cell] = table.get(cell, 0) + r["n"]

    def score(fold, key):
        return family_score(rest.get((fold, key), {}), *shape[key], 0, "bde", IMAGINARY_SAMPLE_SIZE)

    def loss(fold, key):
        r, q = shape[key]
        table, seen = rest.get((fold, key), {}), {}
        for (parents, _), n in table.items():
            seen[parents] = seen.get(parents, 0) + n
        prior = IMAGINARY_SAMPLE_SIZE / q
        return -sum(n * math.log((table.get(cell, 0) + prior / r) / (seen.get(cell[0], 0) + prior))
                    for cell, n in own[fold, key].items())

    out = []
    for fold, arcs in climb(LAKE_NODES, count, score, tuple(sizes)).items():
        total = sum(loss(fold, family_key(n, p)) for n, p in parents_of(LAKE_NODES, arcs).items())
        out.append((fold, sizes[fold], len(arcs), total / sizes[fold]))
    return spark.createDataFrame(out, "fold int, n_test bigint, n_arcs bigint, loss double")


def fit_gaussian_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each node regressed on its parents by least squares on continuous
    values; sufficient statistics come from one aggregation per node."""
    ys = cut_lineage(year_season_matrix(spark, data_dir))
    par = parents_of(LAKE_NODES, LAKE_ARCS)
    out = []
    import numpy as np
    for node, ps in par.items():
        cols = [node] + ps
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        terms = [F.lit(1.0)] + [F.col(p) for p in ps]
        aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(node) * F.col(node)).alias("yy")]
        for i, a in enumerate(terms):
            aggs.append(F.sum(a * F.col(node)).alias(f"xy{i}"))
            for j, b in enumerate(terms):
                if j >= i:
                    aggs.append(F.sum(a * b).alias(f"xx{i}{j}"))
        r = ys.filter(cond).agg(*aggs).collect()[0]
        n = r["n"] or 0
        k = len(terms)
        names = ["intercept"] + ps
        if n == 0:
            out += [(node, t, None, None, 0) for t in names]
            continue
        XX = np.array([[r[f"xx{min(i, j)}{max(i, j)}"] for j in range(k)] for i in range(k)], float)
        Xy = np.array([r[f"xy{i}"] for i in range(k)], float)
        dof = n - k
        coef, sd = None, None
        if np.linalg.matrix_rank(XX) == k:
            coef = np.linalg.solve(XX, Xy)
            sse = float(r["yy"] - coef @ Xy)
            sd = math.sqrt(max(sse, 0.0) / dof) if dof > 0 else None
        out += [(node, t, None if coef is None else float(coef[i]), sd, int(n)) for i, t in enumerate(names)]
    return spark.createDataFrame(out, "node string, term string, coef double, sd double, n bigint")


def network_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted values, residuals and normal quantile positions per node."""
    fit = {(r["node"], r["term"]): r["coef"] for r in fit_gaussian_network(spark, data_dir).collect()}
    ys = year_season_matrix(spark, data_dir)
    par = parents_of(LAKE_NODES, LAKE_ARCS)
    parts = []
    for node, ps in par.items():
        if fit.get((node, "intercept")) is None:
            continue
        cond = F.col(node).isNotNull()
        fitted = F.lit(fit[(node, "intercept")])
        for p in ps:
            cond = cond & F.col(p).isNotNull()
            fitted = fitted + F.lit(fit[(node, p)]) * F.col(p)
        parts.append(ys.filter(cond).select(F.lit(node).alias("node"), "lake_id", "year",
                                            fitted.alias("fitted"), (F.col(node) - fitted).alias("residual")))
    # No node could be fitted: no rows, but the same columns.
    res = ys.select(F.lit("").alias("node"), "lake_id", "year", F.lit(0.0).alias("fitted"), F.lit(0.0).alias("residual")).limit(0)
    for p in parts:
        res = res.unionByName(p)
    placed = ranked(res, ["node"], ["residual", "lake_id", "year"], "_at", "_n")
    a = F.when(F.col("_n") <= 10, F.lit(3.0 / 8)).otherwise(F.lit(0.5))
    pos = (F.col("_at") - a) / (F.col("_n") + 1 - 2 * a)
    return placed.select("node", "lake_id", "year", "fitted", "residual", inverse_normal(pos).alias("theoretical"))
