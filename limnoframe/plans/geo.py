"""Catchment, grid and station-geometry jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, LongType, StructField, StructType)

from ..functions.expressions import KELVIN_OFFSET
from ..functions.geometry import (UTM33_LON0, UTM_FALSE_EASTING, bound, close_ring_sql, lonlat_to_laea,
                                  lonlat_to_utm33, polygons_area, signed_ring_area_sql, utm33_to_lonlat)
from ..operators.geo import (area_sums, assemble_polygons, cell_edges, loop_report, polygon_cell_overlap,
                             upstream_membership)
from ..session import cut_lineage, read_table, ship_package, tasks_for
from ..sources.catalog import catalog_data_links as catalog_links
from ..sources.grid import GRID_KEY, clean_grid_values
from ..sources.stations import ingest_stations as split_stations
from .common import station_series

# The weather grid: 1 km squares whose lower-left corner is
# (GRID_X0 + GRID_SIZE * ix, GRID_Y0 + GRID_SIZE * iy) in EPSG:32633.
GRID_X0 = 250000.0
GRID_Y0 = 6550000.0
GRID_SIZE = 1000.0
FLOW_CELL_SIZE = 100.0
BOX_MARGIN_M = 2000.0


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean station register (EPSG:4326 rows)."""
    clean, _ = split_stations(read_table(spark, data_dir, "monitoring_stations"))
    return clean


def ingest_grid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean weather grid: one row per variable, day and cell."""
    grid = read_table(spark, data_dir, "grid_values")
    # Few rows repeat, so looking for repeats before the shuffle would only take memory.
    return clean_grid_values(grid.repartition(tasks_for(grid), *GRID_KEY))


def reproject_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station outlet positions in UTM 33N metres."""
    st = read_table(spark, data_dir, "monitoring_stations")
    x, y = lonlat_to_utm33(F.col("longitude"), F.col("latitude"))
    return st.select(
        "station_id",
        F.when(F.col("epsg") == 4326, x).when(F.col("epsg") == 32633, F.col("longitude")).alias("x"),
        F.when(F.col("epsg") == 4326, y).when(F.col("epsg") == 32633, F.col("latitude")).alias("y"))


def station_extent_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search box per station: the buffer square round its position, else its
    limits box projected and grown by 2 km."""
    st = ingest_stations(spark, data_dir).join(reproject_stations(spark, data_dir), "station_id")
    b = F.col("buffer_m")
    corners = [lonlat_to_utm33(F.col(lo), F.col(la))
               for lo, la in (("box_west", "box_south"), ("box_west", "box_north"),
                              ("box_east", "box_south"), ("box_east", "box_north"))]
    cx, cy = [c[0] for c in corners], [c[1] for c in corners]
    has_box = F.col("box_west").isNotNull()
    xmin = F.when(b.isNotNull(), F.col("x") - b).when(has_box, F.least(*cx) - BOX_MARGIN_M)
    xmax = F.when(b.isNotNull(), F.col("x") + b).when(has_box, F.greatest(*cx) + BOX_MARGIN_M)
    ymin = F.when(b.isNotNull(), F.col("y") - b).when(has_box, F.least(*cy) - BOX_MARGIN_M)
    ymax = F.when(b.isNotNull(), F.col("y") + b).when(has_box, F.greatest(*cy) + BOX_MARGIN_M)
    out = st.select("station_id", xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"),
                    ymax.alias("ymax"))
    return out.filter((F.col("xmin") < F.col("xmax")) & (F.col("ymin") < F.col("ymax")))


def grid_cell_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid cell's square footprint and its number of days with data."""
    g = read_table(spark, data_dir, "grid_values")
    valid = F.when(~F.isnan("value") & F.col("value").isNotNull(), F.col("day"))
    per = g.groupBy("ix", "iy").agg(F.count_distinct(valid).alias("n_days"))
    xmin = F.lit(GRID_X0) + F.lit(GRID_SIZE) * F.col("ix")
    ymin = F.lit(GRID_Y0) + F.lit(GRID_SIZE) * F.col("iy")
    return per.select("ix", "iy", xmin.alias("xmin"), ymin.alias("ymin"),
                      (xmin + GRID_SIZE).alias("xmax"), (ymin + GRID_SIZE).alias("ymax"), "n_days")


def grid_subset_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows whose cell centre lies in each station's search box.

    Boxes are expanded to the cell indices they can contain (clamped to the
    grid's index range) and compared once with each cell, not with its every day.
    A grid row then meets the list of stations round its cell and is repeated for
    each, so no range or nested-loop join runs against the large grid table.
    """
    # Stored first: the projection formulas would otherwise be repeated in each bound.
    boxes = cut_lineage(station_extent_boxes(spark, data_dir))
    grid = read_table(spark, data_dir, "grid_values")
    rng = grid.agg(F.min("ix").alias("ix0"), F.max("ix").alias("ix1"),
                   F.min("iy").alias("iy0"), F.max("iy").alias("iy1")).withColumn("_k", F.lit(0))
    half = GRID_SIZE / 2
    i_lo = F.greatest(F.ceil((F.col("xmin") - GRID_X0 - half) / GRID_SIZE), F.col("ix0"))
    i_hi = F.least(F.floor((F.col("xmax") - GRID_X0 - half) / GRID_SIZE), F.col("ix1"))
    j_lo = F.greatest(F.ceil((F.col("ymin") - GRID_Y0 - half) / GRID_SIZE), F.col("iy0"))
    j_hi = F.least(F.floor((F.col("ymax") - GRID_Y0 - half) / GRID_SIZE), F.col("iy1"))
    # The index range is a one-row aggregate: a size-bounded broadcast.
    cand = (boxes.withColumn("_k", F.lit(0)).join(F.broadcast(rng), "_k")
            .filter((i_lo - 1 <= i_hi + 1) & (j_lo - 1 <= j_hi + 1))
            .select("station_id", "xmin", "ymin", "xmax", "ymax",
                    F.explode(F.sequence((i_lo - 1).cast("int"), (i_hi + 1).cast("int"))).alias("ix"),
                    j_lo.alias("_j0"), j_hi.alias("_j1"))
            .filter(F.col("_j0") - 1 <= F.col("_j1") + 1)
            .select("*", F.explode(F.sequence((F.col("_j0") - 1).cast("int"),
                                              (F.col("_j1") + 1).cast("int"))).alias("iy")))
    inside = (F.col("x").between(F.col("xmin"), F.col("xmax"))
              & F.col("y").between(F.col("ymin"), F.col("ymax")))
    cell = ["ix", "iy", "x", "y"]
    held = cut_lineage(grid.select(*cell).distinct().join(cand, ["ix", "iy"]).filter(inside)
                       .groupBy(*cell).agg(F.collect_list("station_id").alias("stations")))
    # Only cells that some box holds are freed of repeated rows. Sharing the rows out by day
    # and cell also shares out the result, which is far larger than the grid.
    near = grid.join(held.select("ix", "iy"), ["ix", "iy"], "left_semi")
    clean = clean_grid_values(near.repartition(tasks_for(grid), *GRID_KEY))
    return clean.join(held, cell).select(F.explode("stations").alias("station_id"),
                                         "variable", "day", "ix", "iy", "value")


def _outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    flow = read_table(spark, data_dir, "flow_links").select("cell_id")
    st = read_table(spark, data_dir, "monitoring_stations").filter(F.col("outlet_cell_id").isNotNull())
    return (st.select("station_id", F.col("outlet_cell_id").alias("cell_id"))
            .join(flow, "cell_id", "left_semi"))


def delineate_upstream_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow cell draining through each outlet station's outlet cell."""
    flow = read_table(spark, data_dir, "flow_links")
    return upstream_membership(flow, _outlets(spark, data_dir))


def merge_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell catchments with merged stations folded into their targets (one level)."""
    cells = delineate_upstream_cells(spark, data_dir)
    outlets = _outlets(spark, data_dir).select("station_id").distinct()
    st = read_table(spark, data_dir, "monitoring_stations")
    merges = (st.filter(F.col("merge_into").isNotNull() & (F.col("merge_into") != F.col("station_id")))
              .select("station_id", F.col("merge_into").alias("target"))
              .join(outlets, "station_id", "left_semi")
              .join(outlets.withColumnRenamed("station_id", "target"), "target", "left_semi"))
    moved = cells.join(merges, "station_id").select(F.col("target").alias("station_id"), "cell_id")
    kept = cells.join(merges, "station_id", "left_anti")
    return kept.unionByName(moved).distinct()


POLY_SCHEMA = StructType([
    StructField("station_id", LongType()),
    StructField("polygons", ArrayType(ArrayType(ArrayType(StructType([
        StructField("x", DoubleType()), StructField("y", DoubleType())]))))),
    StructField("n_parts", LongType()),
    StructField("n_holes", LongType()),
])


def _rings_of(pdf):
    import pandas as pd
    parts, n_shells, n_holes = assemble_polygons(pdf)
    polys = [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts]
    return pd.DataFrame({"station_id": [int(pdf["station_id"].iloc[0])], "polygons": [polys],
                         "n_parts": [n_shells], "n_holes": [n_holes]})


def catchment_cell_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of each outlet's upstream 100 m cells as a multipolygon, with
    area, perimeter, parts and holes.

    Interior edges cancel in a Spark aggregation; only boundary edges reach the
    per-station ring assembly, whose size follows the perimeter."""
    ship_package(spark)
    members = delineate_upstream_cells(spark, data_dir)
    flow = read_table(spark, data_dir, "flow_links").select("cell_id", "x", "y")
    cells = members.join(flow, "cell_id")
    stats = cells.groupBy("station_id").agg((F.count(F.lit(1)) * FLOW_CELL_SIZE ** 2).cast("double")
                                            .alias("area_m2"))
    edges = cell_edges(cells, ["station_id"], FLOW_CELL_SIZE)
    perim = edges.groupBy("station_id").agg((F.count(F.lit(1)) * FLOW_CELL_SIZE).cast("double")
                                            .alias("perimeter_m"))
    rings = edges.groupBy("station_id").applyInPandas(_rings_of, POLY_SCHEMA)
    return (rings.join(stats, "station_id").join(perim, "station_id")
            .select("station_id", "polygons", "area_m2", "perimeter_m", "n_parts", "n_holes"))


def catchment_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlet station, its coordinates and the planar polygon area in km2."""
    shapes = read_table(spark, data_dir, "catchment_shapes")
    st = read_table(spark, data_dir, "monitoring_stations").select(
        "station_id", "station_name", "longitude", "latitude")
    return (shapes.join(st, "station_id")
            .select("catchment_id", "station_id", "station_name", "longitude", "latitude",
                    (polygons_area("polygons") / 1e6).alias("area_km2")))


def catchment_cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap area of each register catchment with each grid square present
    in the grid, and its share of the catchment's total overlap."""
    shapes = read_table(spark, data_dir, "catchment_shapes")
    overlap = polygon_cell_overlap(shapes, GRID_X0, GRID_Y0, GRID_SIZE)
    cells = read_table(spark, data_dir, "grid_values").select("ix", "iy").distinct()
    ov = overlap.join(cells, ["ix", "iy"], "left_semi")
    w = Window.partitionBy("catchment_id")
    return ov.select("catchment_id", "ix", "iy", "area_m2",
                     (F.col("area_m2") / F.sum("area_m2").over(w)).alias("weight"))


def _grid_sums(spark: SparkSession, data_dir: str, weights: DataFrame, key: str) -> DataFrame:
    """Sums over the clean grid per ``key``, variable and day, as :func:`area_sums` gives them."""
    return area_sums(ingest_grid_values(spark, data_dir), weights, key, tasks_for(read_table(spark, data_dir, "grid_values")))


def _weighted_weather(sums: DataFrame, key: str, areas: DataFrame) -> DataFrame:
    """Area-weighted daily means of the grid per ``key`` over the cells with a value that
    day, with their share of the whole ``area``."""
    mean = F.col("total") / F.col("covered")
    value = F.when(F.col("variable") == "TG", mean - KELVIN_OFFSET).otherwise(mean)
    return (sums.join(areas, key)
            .select(key, "variable", "day", value.alias("value"), (F.col("covered") / F.col("area")).alias("coverage")))


def catchment_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted daily grid means per catchment, renormalised over the
    cells with a value that day, with the covered share of the area."""
    return catchment_weather(spark, data_dir, catchment_cell_weights(spark, data_dir))


def catchment_weather(spark: SparkSession, data_dir: str, weights: DataFrame) -> DataFrame:
    """:func:`catchment_daily_weather` of the catchments that ``weights`` holds."""
    areas = weights.groupBy("catchment_id").agg(F.sum("area_m2").alias("area"))
    return _weighted_weather(_grid_sums(spark, data_dir, weights, "catchment_id"), "catchment_id", areas)


def outlet_cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap area of each station's catchment with each weather cell. Both are made
    of axis-parallel squares, so the area is a sum of products of two lengths.
    ``catchment_m2`` is the area of the whole catchment."""
    flow = read_table(spark, data_dir, "flow_links").select("cell_id", "x", "y").distinct()
    cells = merge_catchments(spark, data_dir).join(flow, "cell_id")

    def overlaps(centre: str, origin: float, index: str) -> F.Column:
        low, high = F.col(centre) - FLOW_CELL_SIZE / 2, F.col(centre) + FLOW_CELL_SIZE / 2
        at = lambda v: F.floor((v - origin) / GRID_SIZE).cast("int")
        length = lambda i: F.least(high, (i + 1) * GRID_SIZE + origin) - F.greatest(low, i * GRID_SIZE + origin)
        return F.transform(F.sequence(at(low), at(high)), lambda i: F.struct(i.alias(index), length(i).alias(f"{index}_m")))

    parts = (cells.select("station_id", "y", F.inline(overlaps("x", GRID_X0, "ix")))
             .select("station_id", "ix", "ix_m", F.inline(overlaps("y", GRID_Y0, "iy"))))
    areas = parts.groupBy("station_id", "ix", "iy").agg(F.sum(F.col("ix_m") * F.col("iy_m")).alias("area_m2"))
    whole = F.sum("area_m2").over(Window.partitionBy("station_id"))
    return areas.where("area_m2 > 0").withColumn("catchment_m2", whole)


def outlet_weather(spark: SparkSession, data_dir: str, weights: DataFrame) -> DataFrame:
    """Daily weather over each station's catchment. Parts outside the grid, or without
    a value that day, count as uncovered."""
    areas = weights.groupBy("station_id").agg(F.max("catchment_m2").alias("area"))
    return _weighted_weather(_grid_sums(spark, data_dir, weights, "station_id"), "station_id", areas)


def flow_loop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow cells that drain into a loop instead of an end, to repair the flow table."""
    return loop_report(read_table(spark, data_dir, "flow_links"))


def catchment_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each catchment's area with grid data, for every variable and day of
    the grid's time span; ``poor`` marks shares under 90 %."""
    grid = read_table(spark, data_dir, "grid_values")
    span = grid.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    areas = (read_table(spark, data_dir, "catchment_shapes")
             .select("catchment_id", polygons_area("polygons").alias("area")).where("area > 0"))
    days = (areas.join(F.broadcast(span), F.lit(True))
            .select("catchment_id", "area", F.explode(F.sequence("first", "last")).alias("day"))
            .withColumn("variable", F.explode(F.array(F.lit("RR"), F.lit("TG")))))
    covered = _grid_sums(spark, data_dir, catchment_cell_weights(spark, data_dir), "catchment_id").drop("total")
    share = F.least(F.coalesce(F.col("covered") / F.col("area"), F.lit(0.0)), F.lit(1.0))
    return (days.join(covered, ["catchment_id", "variable", "day"], "left")
            .select("catchment_id", "variable", "day", share.alias("coverage"), (share < 0.9 - 1e-9).alias("poor")))


def catchments_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON Feature per register catchment in degrees (EPSG:4326), shells
    clockwise and holes counter-clockwise, other columns as properties.

    Rings are closed. A catchment without polygons has a null geometry."""
    shapes = read_table(spark, data_dir, "catchment_shapes")
    st = read_table(spark, data_dir, "monitoring_stations").select("station_id", "station_name")
    area = signed_ring_area_sql("r")
    # Orient rings: shells clockwise, so with a negative area.
    oriented = F.expr(
        f"transform(polygons, p -> transform(p, (r, k) -> IF((k = 0 AND {area} > 0) OR (k > 0 AND {area} < 0), "
        f"reverse({close_ring_sql('r')}), {close_ring_sql('r')})))")
    degrees = lambda v: F.array(*utm33_to_lonlat(v["x"], v["y"]))
    coords = F.transform(oriented, lambda p: F.transform(p, lambda r: F.transform(r, degrees)))
    props = shapes.join(st, "station_id", "left").select(
        "catchment_id", "station_id", "catchment_name", "station_name",
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ssXXX").alias("updated_at"), coords.alias("coordinates"))
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.when(F.col("coordinates").isNotNull(),
               F.struct(F.lit("MultiPolygon").alias("type"), F.col("coordinates"))).alias("geometry"),
        F.struct("catchment_id", "station_id", "catchment_name", "station_name", "updated_at")
        .alias("properties")), {"ignoreNullFields": "false"})
    return props.select("catchment_id", feature.alias("feature"))


def write_feature_collection(features: DataFrame, path: str) -> str:
    """Write Feature rows as one GeoJSON FeatureCollection.

    The tasks write numbered parts; joined in the order of their names, they are
    the document. No task and no single file holds all features."""
    rows = cut_lineage(features.select("feature").withColumn("id", F.monotonically_increasing_id()))
    first = F.broadcast(rows.agg(F.min("id").alias("first")))
    ends = features.sparkSession.createDataFrame(
        [(-1, '{"type":"FeatureCollection","features":['), (None, "]}")], "id long, line string")
    lines = rows.join(first).select("id", F.when(F.col("id") == F.col("first"), F.col("feature"))
                                    .otherwise(F.concat(F.lit(","), F.col("feature"))).alias("line"))
    order = F.asc_nulls_last("id")
    lines.unionByName(ends).repartitionByRange(order).sortWithinPartitions(order).select("line").write.text(path)
    return path


def catchment_search_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box in degrees around everything within 2 km of each register catchment's
    extent in metres, for archives that cut out data by longitude and latitude."""
    extent = (read_table(spark, data_dir, "catchment_shapes")
              .select("catchment_id", F.explode("polygons").alias("rings"))
              .select("catchment_id", F.explode("rings").alias("ring"))
              .select("catchment_id", F.inline("ring")).where("x is not null and y is not null")
              .groupBy("catchment_id").agg(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                           F.min("y").alias("y0"), F.max("y").alias("y1")))
    return degree_boxes(extent, "catchment_id", BOX_MARGIN_M)


def degree_boxes(extent: DataFrame, key: str, margin: float) -> DataFrame:
    """``west``, ``south``, ``east`` and ``north`` of all points at most ``margin``
    metres from each upright rectangle ``x0``, ``y0``, ``x1``, ``y1`` in UTM 33N.

    Meridians and parallels are curved in metres, so an extreme lies on a rounded
    corner, where the outline runs along the meridian or parallel, or for the
    northern one also above the central meridian."""
    middle = F.least(F.greatest(F.lit(UTM_FALSE_EASTING), F.col("x0")), F.col("x1"))
    # A point of the rectangle and the way to go from there: east and north.
    starts = F.array(*(F.struct(x.alias("x"), y.alias("y"), F.lit(e).alias("e"), F.lit(n).alias("n"))
                       for xs, ys, e, n in (((F.col("x0"),), (F.col("y0"), F.col("y1")), -1, 0),
                                            ((F.col("x1"),), (F.col("y0"), F.col("y1")), 1, 0),
                                            ((F.col("x0"), F.col("x1")), (F.col("y0"),), 0, -1),
                                            ((F.col("x0"), middle, F.col("x1")), (F.col("y1"),), 0, 1))
                       for x in xs for y in ys))

    def placed(points: DataFrame, x: F.Column, y: F.Column) -> DataFrame:
        return points.withColumn("at", F.struct(*(c.alias(n) for n, c in zip(("lon", "lat"), utm33_to_lonlat(x, y)))))

    points = placed(extent.select(key, F.inline(starts)), F.col("x"), F.col("y"))
    # The direction of true north is taken at the start first, then where that leads.
    for _ in range(2):
        turn = F.atan(F.tan(F.radians(F.col("at.lon") - UTM33_LON0)) * F.sin(F.radians("at.lat")))
        points = points.withColumn("turn", turn)
        points = placed(points, F.col("x") + margin * (F.col("e") * F.cos("turn") - F.col("n") * F.sin("turn")),
                        F.col("y") + margin * (F.col("e") * F.sin("turn") + F.col("n") * F.cos("turn")))
    return points.groupBy(key).agg(F.min("at.lon").alias("west"), F.min("at.lat").alias("south"),
                                   F.max("at.lon").alias("east"), F.max("at.lat").alias("north"))


def catchments_equal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register catchments in the European equal-area system EPSG:3035, with the
    area they have there. Vertices keep their order; NULLs stay."""
    def moved(v: F.Column) -> F.Column:
        lonlat = F.struct(*(c.alias(n) for n, c in zip(("lon", "lat"), utm33_to_lonlat(v["x"], v["y"]))))
        there = bound(lonlat, lambda p: F.struct(*(
            c.alias(n) for n, c in zip(("x", "y"), lonlat_to_laea(p["lon"], p["lat"])))))
        return F.when(v.isNotNull(), there)

    polygons = F.transform("polygons", lambda p: F.transform(p, lambda r: F.transform(r, moved)))
    return (read_table(spark, data_dir, "catchment_shapes").select("catchment_id", polygons.alias("polygons"))
            .withColumn("area_km2", polygons_area("polygons") / 1e6))


def grid_fetch_plan(spark: SparkSession, data_dir: str, first: str = "1970-01-01", last: str = "2019-12-31") -> DataFrame:
    """Days of weather that the stored grid lacks, each with the archive file to
    fetch for it (NULL if the catalogue has none) and how many there are."""
    grid, pages = (read_table(spark, data_dir, n) for n in ("grid_values", "catalog_pages"))
    wanted = spark.range(1).select(F.explode(F.array(F.lit("RR"), F.lit("TG"))).alias("variable"),
                                   F.lit(first).cast("date").alias("first")).select(
        "variable", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day"))
    named = F.try_to_date(F.regexp_extract("url", r"([0-9]{8})\.nc$", 1), "yyyyMMdd")
    files = (catalog_links(pages).select("url", "variable", named.alias("day")).where("day is not null").distinct()
             .groupBy("variable", "day").agg(F.min("url").alias("url"), F.count(F.lit(1)).alias("n_files")))
    return (wanted.join(grid.select("variable", "day").distinct(), ["variable", "day"], "left_anti")
            .join(files, ["variable", "day"], "left")
            .select("variable", "day", "url", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files")))


def station_grid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station's daily precipitation and temperature are from the
    weather grid at its place."""
    at = lambda c, origin: F.floor((F.col(c) - origin) / GRID_SIZE).cast("int")
    places = (reproject_stations(spark, data_dir).where("x is not null and y is not null")
              .select("station_id", at("x", GRID_X0).alias("ix"), at("y", GRID_Y0).alias("iy")))
    measured = (station_series(spark, data_dir).where("variable in ('pptn', 'temp') and value is not null")
                .select("station_id", "variable", "day", F.when(F.col("variable") == "pptn", F.greatest("value", F.lit(0.0)))
                        .otherwise(F.col("value")).alias("station")))
    name = F.when(F.col("variable") == "RR", "pptn").when(F.col("variable") == "TG", "temp")
    # Only cells with a station are de-duplicated and joined by day.
    cells = clean_grid_values(read_table(spark, data_dir, "grid_values")
                              .join(places.select("ix", "iy").distinct(), ["ix", "iy"], "left_semi"))
    grid = (cells.where("value is not null").join(places, ["ix", "iy"])
            .select("station_id", name.alias("variable"), "day", F.when(F.col("variable") == "TG", F.col("value") - KELVIN_OFFSET)
                    .otherwise(F.col("value")).alias("grid")))
    gap = F.col("station") - F.col("grid")
    varies = (F.min("station") < F.max("station")) & (F.min("grid") < F.max("grid"))
    return (measured.join(grid, ["station_id", "variable", "day"]).groupBy("station_id", "variable")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg(gap).alias("bias"), F.avg(F.abs(gap)).alias("mae"),
                 F.when(varies, F.corr("station", "grid")).alias("r")))


def catalog_data_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-access links of daily precipitation and temperature files for
    1970-2019 from the crawled catalogue pages."""
    return catalog_links(read_table(spark, data_dir, "catalog_pages"))


def grid_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin equal-width histograms of grid values per variable and calendar month."""
    from ..operators.profile import histogram
    g = ingest_grid_values(spark, data_dir).withColumn("month", F.month("day").cast("int"))
    return histogram(g, ["variable", "month"], "value", 20)


def grid_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of grid values per variable and calendar month
    (mergeable sketch, rank error well under 0.5%)."""
    from ..operators.profile import quantiles_long
    g = ingest_grid_values(spark, data_dir).withColumn("month", F.month("day").cast("int"))
    return quantiles_long(g, ["variable", "month"], "value", [k / 10 for k in range(1, 10)],
                          approx_accuracy=10000)
