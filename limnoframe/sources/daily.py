"""Daily value ingest: latest delivery per key, missing values and units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import KELVIN_OFFSET
from .keyed import KeyedTable, latest_per_key
from .sinks import write_table

SENTINEL = -9999.0
CLEAN_COLUMNS = ["series_id", "station_id", "variable", "day", "value", "flag", "loaded_at"]
CLEAN_SCHEMA = ("series_id long, station_id long, variable string, day date, value double, flag string, "
                "loaded_at timestamp")


def normalize_values(deliveries: DataFrame, series_info: DataFrame) -> DataFrame:
    """Per-row normalisation of deliveries: variable name, NaN and sentinel as
    NULL, kelvin series to Celsius. ``series_info`` is one row per series and
    is joined on its key; AQE broadcasts it when its runtime size is small and
    falls back to a shuffle join otherwise."""
    units = series_info.select(
        "series_id", (F.lower(F.trim("unit")) == "k").alias("_kelvin"))
    v = F.col("value")
    value = (F.when(F.isnan(v) | (v == SENTINEL), F.lit(None).cast("double"))
             .when(F.col("_kelvin"), v - KELVIN_OFFSET)
             .otherwise(v))
    return (deliveries.join(units, "series_id", "left")
            .select("series_id", "station_id",
                    F.lower(F.trim("variable")).alias("variable"),
                    "day", value.alias("value"),
                    "flag", "loaded_at"))


def clean_daily_values(daily_values: DataFrame, series_info: DataFrame,
                       variables: list[str] | None = None, stations: DataFrame | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """One row per (series_id, day): the latest delivery, normalised.

    ``variables`` (clean names) and ``stations`` (a station_id table) restrict
    the series before the per-key aggregation; a series has one station and
    one variable, so this is the same as filtering afterwards but shuffles
    less. ``columns`` drops columns the caller does not need from the shuffle.
    """
    norm = normalize_values(daily_values, series_info)
    if variables is not None:
        norm = norm.filter(F.col("variable").isin(list(variables)))
    if stations is not None:
        norm = norm.join(stations.select("station_id").distinct(), "station_id", "left_semi")
    cols = list(columns) if columns is not None else CLEAN_COLUMNS
    return latest_per_key(norm.select(*cols), ["series_id", "day"], "loaded_at", cols)


def delivery_report(daily_values: DataFrame, clean: DataFrame) -> DataFrame:
    """Counts of NaN values, sentinel values and superseded delivery rows."""
    raw = daily_values.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.isnan("value"), 1)).alias("nan_values"),
        F.count(F.when(F.col("value") == SENTINEL, 1)).alias("sentinel_values"))
    kept = clean.agg(F.count(F.lit(1)).alias("kept_rows"))
    return raw.crossJoin(kept).withColumn("superseded_rows", F.col("rows") - F.col("kept_rows"))


def ingest_daily_values(daily_values: DataFrame, series_info: DataFrame, out_dir: str):
    """Write the clean daily table by variable; return it as stored, and the report."""
    clean = clean_daily_values(daily_values, series_info)
    path = write_table(clean, f"{out_dir}/daily_clean", partition_by=["variable"])
    spark = daily_values.sparkSession
    written = spark.read.schema(clean.schema).parquet(path).select(*clean.columns)
    return written, delivery_report(daily_values, written)


def station_daily_series(clean: DataFrame) -> DataFrame:
    """One value per (station, variable, day): mean over the station's series of
    that variable (ensemble members or duplicate sensors)."""
    return (clean.groupBy("station_id", "variable", "day")
            .agg(F.avg("value").alias("value"), F.count("value").alias("n_series")))


def load_month(loaded_at, session_tz: str):
    """First day of the UTC calendar month of a delivery instant."""
    from ..functions.expressions import utc_wallclock
    return F.trunc(F.to_date(utc_wallclock(loaded_at, session_tz)), "month")


def merge_daily_deliveries(daily_values: DataFrame, series_info: DataFrame, target_path: str,
                           stop_after: int | None = None) -> DataFrame:
    """Apply deliveries to a persistent clean table, one load month after the other.

    The latest ``loaded_at`` per key wins. Each commit adds one month and records it, so
    a restart continues with the first month not merged, and the final table equals a
    full rebuild. The rows of all months still to merge are written in one pass, each
    month to its own folder. ``stop_after`` ends the run after that many months.
    """
    spark = daily_values.sparkSession
    table = KeyedTable(spark, target_path, ["series_id", "day"], "loaded_at", CLEAN_SCHEMA)
    month = F.date_format(load_month(F.col("loaded_at"), spark.conf.get("spark.sql.session.timeZone")), "yyyy-MM")
    state = table.state()
    if state["marker"]:
        year, number = map(int, state["marker"].split("-"))
        # Whole files of merged months are skipped by their delivery times.
        next_month = F.make_timestamp(F.lit(year + number // 12), F.lit(number % 12 + 1), F.lit(1), F.lit(0), F.lit(0),
                                      F.lit(0), F.lit("UTC"))
        daily_values = daily_values.where(F.col("loaded_at") >= next_month)
    todo = sorted(r[0] for r in daily_values.select(month.alias("m")).distinct().collect())[:stop_after]
    if todo:
        rows = normalize_values(daily_values, series_info).withColumn("load_month", month)
        folder = table.write(rows.where(F.col("load_month") <= todo[-1]), "load_month")
        merged = state["folders"]
        for m in todo:
            merged = [*merged, f"{folder}/load_month={m}"]
            table.commit(merged, m)
        table.compact()
    return table.read()
