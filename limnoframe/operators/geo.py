"""Catchments and grids as table operators: upstream tracing on a flow
table, cell dissolving, polygon-cell overlay and area weights."""

from __future__ import annotations

import logging
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage, materialize, ship_package

LOG = logging.getLogger(__name__)


def nearest_outlet(flow: DataFrame, outlet_cells: DataFrame, max_rounds: int | None = None
                   ) -> DataFrame:
    """For every flow cell, the nearest outlet cell on its downstream path
    (itself when it is an outlet), by pointer doubling.

    ``flow``: (cell_id, downstream_id); ``outlet_cells``: (cell_id). Each round
    either resolves a cell or doubles the distance its pointer skips, so about
    log2(longest path) rounds suffice. A chain ending at a NULL or unknown id
    resolves to NULL; a cell whose pointer still moves after the round limit is
    on or drains into a loop without an outlet. Lineage is cut every round.
    Returns (cell_id, outlet, in_loop).
    """
    spark = flow.sparkSession
    cells = flow.select("cell_id", "downstream_id")
    outs = outlet_cells.select("cell_id").distinct().withColumn("_is_out", F.lit(True))
    known = cells.select("cell_id").withColumn("_exists", F.lit(True))
    state = (cells.join(outs, "cell_id", "left")
             .join(known.withColumnRenamed("cell_id", "downstream_id")
                   .withColumnRenamed("_exists", "_down_exists"), "downstream_id", "left")
             .select("cell_id",
                     F.when(F.col("_is_out"), F.col("cell_id")).alias("outlet"),
                     F.when(F.col("_is_out").isNull() & F.col("_down_exists"),
                            F.col("downstream_id")).alias("ptr")))
    state = cut_lineage(state)
    if max_rounds is None:
        n = flow.count()
        max_rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 2
    for r in range(1, max_rounds + 1):
        active = state.filter(F.col("outlet").isNull() & F.col("ptr").isNotNull())
        nxt = state.select(F.col("cell_id").alias("ptr"), F.col("outlet").alias("_o2"),
                           F.col("ptr").alias("_p2"))
        upd = (active.select("cell_id", "ptr").join(nxt, "ptr", "left")
               .select("cell_id", F.col("_o2").alias("_o"), F.col("_p2").alias("_p"),
                       F.lit(True).alias("_hit")))
        # Cells strictly between a cell and its pointer are known not to be
        # outlets, so the pointer's outlet (if found) is the cell's nearest one;
        # otherwise the pointer jumps to the pointer's pointer.
        new = (state.join(upd, "cell_id", "left")
               .select("cell_id", F.coalesce("outlet", "_o").alias("outlet"),
                       F.when(F.col("_hit").isNull(), F.col("ptr"))
                       .when(F.col("_o").isNotNull(), F.lit(None).cast("bigint"))
                       .otherwise(F.col("_p")).alias("ptr")))
        state = materialize(new, r, state)
        if state.filter(F.col("outlet").isNull() & F.col("ptr").isNotNull()).isEmpty():
            break
    return state.select("cell_id", "outlet",
                        (F.col("outlet").isNull() & F.col("ptr").isNotNull()).alias("in_loop"))


def next_outlets(flow: DataFrame, nearest: DataFrame) -> DataFrame:
    """Pairs (o, o2) of every outlet cell and the first other outlet cell down its path."""
    outs = nearest.filter(F.col("outlet") == F.col("cell_id")).select(F.col("cell_id").alias("o"))
    return (outs.join(flow.select(F.col("cell_id").alias("o"), "downstream_id"), "o")
            .join(nearest.select(F.col("cell_id").alias("downstream_id"), F.col("outlet").alias("o2")),
                  "downstream_id")
            .filter(F.col("o2").isNotNull() & (F.col("o2") != F.col("o")))
            .select("o", "o2"))


def outlet_closure(flow: DataFrame, nearest: DataFrame) -> DataFrame:
    """Pairs (outlet, downstream_outlet) of every outlet cell and each outlet
    cell further down its path, itself included. An outlet has one next outlet, so
    jumps that double their length each round reach the end of a chain in few rounds."""
    outs = nearest.filter(F.col("outlet") == F.col("cell_id")).select(F.col("cell_id").alias("o"))
    jump = cut_lineage(next_outlets(flow, nearest))
    pairs = materialize(outs.select("o", F.col("o").alias("o2")).distinct(), 1)
    r = 1
    while True:
        r += 1
        ahead = jump.select(F.col("o").alias("o2"), F.col("o2").alias("o3"))
        ext = pairs.join(ahead, "o2").select("o", F.col("o3").alias("o2"))
        new = materialize(ext.join(pairs, ["o", "o2"], "left_anti").distinct(), r)
        if new.isEmpty():
            break
        pairs = materialize(pairs.unionByName(new), r, pairs)
        jump = materialize(jump.join(ahead, "o2").select("o", F.col("o3").alias("o2")), r, jump)
    return pairs


def upstream_membership(flow: DataFrame, outlets: DataFrame) -> DataFrame:
    """(station_id, cell_id) for every cell draining through each station's
    outlet cell, nested catchments included. ``outlets``: (station_id, cell_id)."""
    oc = outlets.select(F.col("cell_id"))
    near = nearest_outlet(flow, oc)
    n_loop = near.filter("in_loop").count()
    if n_loop:
        LOG.warning("%d flow cells drain into a loop without an outlet; they belong to no catchment", n_loop)
    closure = outlet_closure(flow, near)
    cell_outlets = (near.filter(F.col("outlet").isNotNull())
                    .select("cell_id", F.col("outlet").alias("o"))
                    .join(closure, "o").select("cell_id", F.col("o2").alias("outlet_cell")))
    return (cell_outlets.join(outlets.select("station_id", F.col("cell_id").alias("outlet_cell")),
                              "outlet_cell")
            .select("station_id", "cell_id").distinct())


def flow_loops(flow: DataFrame) -> DataFrame:
    """Cells whose downstream chain never ends (a loop or a path into one)."""
    near = nearest_outlet(flow, flow.limit(0).select("cell_id"))
    return near.filter("in_loop").select("cell_id")


def loop_report(flow: DataFrame) -> DataFrame:
    """For every cell whose water never reaches an end: ``loop_id``, the smallest
    cell of the loop it runs into, ``loop_cells`` and ``steps_to_loop``.

    Pointers double their reach each round. Once they reach as far as there are
    such cells, all of them point into loops and have passed every cell of theirs.
    """
    stuck = cut_lineage(flow.select("cell_id", "downstream_id").join(flow_loops(flow), "cell_id", "left_semi"))
    rounds = math.ceil(math.log2(max(stuck.count(), 2))) + 1

    def follow(state: DataFrame, merge: F.Column) -> DataFrame:
        for r in range(1, rounds + 1):
            ahead = state.select(F.col("cell_id").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("v").alias("_v"))
            state = materialize(state.join(ahead, "ptr").select("cell_id", F.col("_ptr").alias("ptr"), merge.alias("v")),
                                r, state)
        return state

    passed = follow(stuck.select("cell_id", F.col("downstream_id").alias("ptr"), F.col("cell_id").alias("v")),
                    F.least("v", "_v"))
    loops = cut_lineage(passed.join(passed.select(F.col("ptr").alias("cell_id")).distinct(), "cell_id", "left_semi")
                        .select("cell_id", F.col("v").alias("loop_id")))
    inside = loops.select("cell_id", F.lit(True).alias("_in"))
    steps = follow(stuck.join(inside, "cell_id", "left").select(
        "cell_id", F.when(F.col("_in"), F.col("cell_id")).otherwise(F.col("downstream_id")).alias("ptr"),
        F.when(F.col("_in"), 0).otherwise(1).cast("long").alias("v")), F.col("v") + F.col("_v"))
    sizes = loops.groupBy("loop_id").agg(F.count(F.lit(1)).alias("loop_cells"))
    return (steps.join(loops.select(F.col("cell_id").alias("ptr"), "loop_id"), "ptr").join(sizes, "loop_id")
            .select("cell_id", "loop_id", "loop_cells", F.col("v").alias("steps_to_loop")))


def cell_edges(cells: DataFrame, keys: list[str], size: float) -> DataFrame:
    """Boundary edges of the union of square cells per key.

    Each cell contributes its four sides oriented counter-clockwise; a side
    shared by two cells of the same key appears in both directions and is
    dropped. Vertices are integer multiples of half a cell size relative to the
    centre grid, so edges match exactly.
    """
    h = size / 2.0
    corners = [(-h, -h, h, -h), (h, -h, h, h), (h, h, -h, h), (-h, h, -h, -h)]
    e = F.explode(F.array(*[F.struct(
        (F.col("x") + dx0).alias("x0"), (F.col("y") + dy0).alias("y0"),
        (F.col("x") + dx1).alias("x1"), (F.col("y") + dy1).alias("y1"))
        for dx0, dy0, dx1, dy1 in corners]))
    edges = cells.select(*keys, e.alias("_e")).select(*keys, "_e.*")
    und = F.struct(F.least("x0", "x1"), F.least("y0", "y1"), F.greatest("x0", "x1"),
                   F.greatest("y0", "y1"))
    counts = edges.withColumn("_u", und).groupBy(*keys, "_u").agg(
        F.count(F.lit(1)).alias("_n"), F.first(F.struct("x0", "y0", "x1", "y1")).alias("_d"))
    return counts.filter(F.col("_n") == 1).select(*keys, "_d.*")


def chain_rings(edges: pd.DataFrame) -> list[list[tuple[float, float]]]:
    """Chain directed boundary edges into closed rings, turning left first at
    vertices where several edges leave (so parts touching at a corner stay
    separate); a ring that touches itself is split there."""
    out_edges: dict[tuple, list[int]] = {}
    x0, y0, x1, y1 = (edges[c].to_numpy() for c in ("x0", "y0", "x1", "y1"))
    for i in range(len(edges)):
        out_edges.setdefault((x0[i], y0[i]), []).append(i)
    used = np.zeros(len(edges), dtype=bool)
    rings = []
    for start in range(len(edges)):
        if used[start]:
            continue
        ring = [(x0[start], y0[start])]
        i = start
        while True:
            used[i] = True
            vx, vy = x1[i], y1[i]
            if (vx, vy) == (x0[start], y0[start]) and all(used[j] for j in out_edges[(vx, vy)]):
                break
            dx, dy = x1[i] - x0[i], y1[i] - y0[i]
            cands = [j for j in out_edges.get((vx, vy), []) if not used[j]]
            if not cands:
                break
            def turn(j):
                ex, ey = x1[j] - x0[j], y1[j] - y0[j]
                cross = dx * ey - dy * ex
                dot = dx * ex + dy * ey
                return -math.atan2(cross, dot)
            i = min(cands, key=turn)
            ring.append((vx, vy))
        rings += split_ring(ring)
    return rings


def split_ring(ring: list[tuple[float, float]]) -> list[list[tuple[float, float]]]:
    """Closed rings without repeated corners from an open one that may touch
    itself: holes that meet each other or the outside at a corner are holes of
    their own."""
    rings, path, at = [], [], {}
    for corner in [*ring, ring[0]]:
        if corner in at:
            loop = path[at[corner]:]
            rings.append([*loop, corner])
            for c in loop[1:]:
                del at[c]
            path = path[:at[corner] + 1]
        else:
            at[corner] = len(path)
            path.append(corner)
    return rings


def ring_signed_area(ring) -> float:
    a = np.asarray(ring)
    return 0.5 * float(np.sum(a[:-1, 0] * a[1:, 1] - a[1:, 0] * a[:-1, 1]))


def point_in_ring(px: float, py: float, ring) -> bool:
    a = np.asarray(ring)
    xs, ys = a[:-1, 0], a[:-1, 1]
    xe, ye = a[1:, 0], a[1:, 1]
    cond = (ys > py) != (ye > py)
    with np.errstate(divide="ignore", invalid="ignore"):
        xint = xs + (py - ys) * (xe - xs) / (ye - ys)
    return bool(np.sum(cond & (px < xint)) % 2)


def assemble_polygons(pdf: pd.DataFrame) -> list:
    """Rings of one key to polygons (shell, then holes inside it), with the number of
    parts and of bounded regions outside them."""
    rings = chain_rings(pdf)
    shells = [r for r in rings if ring_signed_area(r) > 0]
    holes = [r for r in rings if ring_signed_area(r) < 0]
    parts = [[s] for s in shells]
    shell_area = [ring_signed_area(s) for s in shells]
    for h in holes:
        # A probe point just inside the hole: midpoint of its first edge moved
        # to the hole's side (holes run clockwise, so their inside is on the right).
        (ax, ay), (bx, by) = h[0], h[1]
        mx, my = (ax + bx) / 2, (ay + by) / 2
        nx, ny = (by - ay), -(bx - ax)
        norm = math.hypot(nx, ny) or 1.0
        px, py = mx + 1e-6 * nx / norm, my + 1e-6 * ny / norm
        best = None
        for k, s in enumerate(shells):
            if point_in_ring(px, py, s) and (best is None or shell_area[k] < shell_area[best]):
                best = k
        if best is not None:
            parts[best].append(h)
    return parts, len(shells), count_gaps(rings, len(shells))


def count_gaps(rings: list, n_shells: int) -> int:
    """Bounded regions outside the cells. Several parts that touch at corners can
    enclose one together, which is a hole of none of them, so they are counted by
    Euler's formula: the boundary's faces are the parts, these regions and the
    outside."""
    group = list(range(len(rings)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    owner: dict[tuple[float, float], int] = {}
    for i, ring in enumerate(rings):
        for corner in ring:
            group[root(i)] = root(owner.setdefault(corner, i))
    n_groups = sum(root(i) == i for i in range(len(rings)))
    return sum(len(r) - 1 for r in rings) - len(owner) + n_groups - n_shells


# Widths are counted in whole steps of a cell's side, so that they add up exactly.
STEPS = 1 << 40
# Vertices of a ring that one task takes at a time.
RING_BLOCK = 10_000
# Overlaps below this share of the areas they were computed from are rounding.
ROUNDING = 1e-12


def ring_edges(shapes: DataFrame, x0: float, y0: float, size: float) -> DataFrame:
    """Edges of all rings in cells from (x0, y0): (catchment_id, part, ring, u0, v0, u1, v1).

    Rings are cut into blocks of vertices that spread over the tasks, so a single long
    ring is no task of its own."""
    ok = lambda p: p.isNotNull() & p["x"].isNotNull() & p["y"].isNotNull()
    steps = lambda x: F.rint((x - x0) / size * STEPS) / STEPS
    rings = (shapes.select("catchment_id", F.posexplode("polygons").alias("part", "rings"))
             .select("catchment_id", "part", F.posexplode("rings").alias("ring", "points"))
             .withColumn("points", F.filter("points", ok)).where(F.size("points") >= 3))
    closed = F.concat("points", F.slice("points", 1, 1))
    blocks = F.transform(F.sequence(F.lit(1), F.size("points"), F.lit(RING_BLOCK)), lambda i: F.slice(closed, i, RING_BLOCK + 1))
    spread = (rings.select("catchment_id", "part", "ring", F.posexplode(blocks).alias("block", "points"))
              .repartition("catchment_id", "part", "ring", "block"))
    n = F.size("points") - 1
    edges = F.zip_with(F.slice("points", F.lit(1), n), F.slice("points", F.lit(2), n), lambda a, b: F.struct(
        steps(a["x"]).alias("u0"), ((a["y"] - y0) / size).alias("v0"), steps(b["x"]).alias("u1"), ((b["y"] - y0) / size).alias("v1")))
    return spread.select("catchment_id", "part", "ring", F.inline(edges))


def polygon_cell_overlap(shapes: DataFrame, x0: float, y0: float, size: float) -> DataFrame:
    """Overlap area of each catchment's polygons with each grid square; holes subtract.

    A ring's area is the sum of the signed areas below its edges. Every edge is cut at
    the borders of the squares; a piece adds what lies below it in its own square, and
    its width to all squares further down. So edges need not know of each other, and
    squares inside the ring follow from running sums down each column."""
    col = F.col
    ring = ["catchment_id", "part", "ring"]
    # By column: from (s, vs) to (e, ve), s < e.
    low, high = F.least("u0", "u1"), F.greatest("u0", "u1")
    v_at = lambda u: F.when(u == col("u0"), col("v0")).when(u == col("u1"), col("v1")).otherwise(
        col("v0") + (u - col("u0")) * (col("v1") - col("v0")) / (col("u1") - col("u0")))
    columns = (ring_edges(shapes, x0, y0, size).where("u0 <> u1")
               .withColumn("ix", F.explode(F.sequence(F.floor(low), F.ceil(high) - 1)))
               .withColumns({"s": F.greatest(low, col("ix")), "e": F.least(high, col("ix") + 1)})
               .select(*ring, "ix", "s", "e", v_at(col("s")).alias("vs"), v_at(col("e")).alias("ve"),
                       F.signum(col("u1") - col("u0")).alias("way")))
    # By row: heights a to b. Pieces that meet at a border get the same width up to it.
    bottom, top = F.least("vs", "ve"), F.greatest("vs", "ve")
    u_at = lambda v: F.when(v == col("vs"), col("s")).when(v == col("ve"), col("e")).otherwise(F.least(col("e"), F.greatest(
        col("s"), F.rint((col("s") + (v - col("vs")) * (col("e") - col("s")) / (col("ve") - col("vs"))) * STEPS) / STEPS)))
    width = F.when(col("vs") == col("ve"), col("e") - col("s")).otherwise(F.abs(u_at(col("b")) - u_at(col("a"))))
    pieces = (columns.withColumn("iy", F.explode(F.sequence(F.floor(bottom), F.greatest(F.floor(bottom), F.ceil(top) - 1))))
              .withColumns({"a": F.greatest(bottom, col("iy")), "b": F.least(top, col("iy") + 1)})
              .select(*ring, "ix", "iy", "way", width.alias("width"), ((col("a") + col("b")) / 2 - col("iy")).alias("height")))
    below = col("way") * col("width") * col("height")
    squares = pieces.groupBy(*ring, "ix", "iy").agg(
        F.sum(below).alias("own"), F.sum(F.abs(below)).alias("gross"),
        F.sum((col("way") * col("width") * STEPS).cast("long")).alias("width"))
    down = Window.partitionBy(*ring, "ix").orderBy(F.desc("iy"))
    above = F.coalesce(F.sum("width").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = squares.select("*", above.alias("above"), F.lead("iy").over(down).alias("next"))
    # Squares between two crossed ones of a column are inside or outside as a whole.
    through = (col("above") + col("width")) / STEPS
    between = F.when((through != 0) & (col("next") + 1 < col("iy")), F.sequence(col("next") + 1, col("iy") - 1))
    cell = lambda iy, area, gross: F.struct(iy.alias("iy"), F.abs(area).alias("area"), gross.alias("gross"))
    cells = F.concat(F.array(cell(col("iy"), col("own") + col("above") / STEPS, col("gross") + F.abs(col("above") / STEPS))),
                     F.coalesce(F.transform(between, lambda iy: cell(iy, through, F.abs(through))), F.array()))
    signed = F.when(col("ring") == 0, col("area")).otherwise(-col("area"))
    return (placed.select("catchment_id", "ring", "ix", F.inline(cells))
            .groupBy("catchment_id", col("ix").cast("int").alias("ix"), col("iy").cast("int").alias("iy"))
            .agg((F.sum(signed) * size * size).alias("area_m2"), (F.sum("gross") * size * size).alias("gross"))
            .where(col("area_m2") > ROUNDING * col("gross")).drop("gross"))


# Cells along a side of a tile, and shares that its days are dealt into.
TILE = 8
DAY_SHARES = 16


def _tile_sums(key: str, cells: pa.Table, weights: pa.Table) -> pa.Table:
    """Sums of one tile and share of days, for each area that has cells there: the days'
    values as a matrix times the overlap areas as another."""
    names = cells["variable"].combine_chunks().dictionary_encode()
    (name, day), time = np.unique(np.stack([names.indices, cells["day"].cast(pa.int32())]), axis=1, return_inverse=True)
    time = time.ravel()
    ids, area = np.unique(weights[key].to_numpy(), return_inverse=True)
    place = lambda t: t["ix"].to_numpy() % TILE * TILE + t["iy"].to_numpy() % TILE
    at, found = place(cells), cells["value"].to_numpy()
    value, known = np.zeros((2, len(day), TILE * TILE))
    known[time, at] = 1
    # A cell without overlap adds 0 times its value, which only finite values stand.
    finite = np.isfinite(found)
    value[time[finite], at[finite]] = found[finite]
    overlap = np.zeros((TILE * TILE, len(ids)))
    np.add.at(overlap, (place(weights), area), weights["area_m2"].to_numpy())
    total, covered = value @ overlap, known @ overlap
    for t, c, v in zip(time[~finite], at[~finite], found[~finite]):
        total[t, overlap[c] > 0] += v
    t, a = np.nonzero(covered > 0)
    return pa.table({
        key: ids[a], "variable": names.dictionary.take(pa.array(name[t])), "day": pa.array(day[t]).cast(pa.date32()),
        "total": total[t, a], "covered": covered[t, a]})


def area_sums(cells: DataFrame, weights: DataFrame, key: str, tasks: int) -> DataFrame:
    """(key, variable, day, total, covered): sum of value x overlap area, and of overlap
    area, over the ``cells`` with a value that day. ``weights``: (key, ix, iy, area_m2).

    Many areas can overlap a cell, so values are not joined to them row by row. Tiles of
    neighbouring cells meet their areas in ``tasks`` tasks, a share of the days at a time,
    and only one row per area, tile and day is shuffled on."""
    ship_package(cells.sparkSession)
    group = [F.floor(F.col("ix") / TILE).alias("_tx"), F.floor(F.col("iy") / TILE).alias("_ty")]
    by = ["_tx", "_ty", "_share"]
    values = cells.where("value is not null").select(
        *group, F.pmod(F.unix_date("day"), F.lit(DAY_SHARES)).alias("_share"), "variable", "day", "ix", "iy", "value")
    shares = F.explode(F.sequence(F.lit(0), F.lit(DAY_SHARES - 1))).alias("_share")
    overlaps = weights.select(*group, shares, key, "ix", "iy", "area_m2")
    sums = (values.repartition(tasks, *by).groupBy(*by).cogroup(overlaps.repartition(tasks, *by).groupBy(*by))
            .applyInArrow(lambda c, w: _tile_sums(key, c, w), f"{key} long, variable string, day date, total double, covered double"))
    # Dealt into as many tasks again, so that their memory does not grow with the rows.
    return sums.repartition(tasks, key, "variable", "day").groupBy(key, "variable", "day").agg(
        F.sum("total").alias("total"), F.sum("covered").alias("covered"))
