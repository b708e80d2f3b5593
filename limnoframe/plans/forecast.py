"""Forecast and backtest jobs over each lake's monthly chlorophyll series."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import clamp_floor
from ..operators.forecast import (History, TrendSpec, active_changepoints, fit_trend_model, fit_trend_models, lowess,
                                  month_ends_after, predict_components)
from ..session import cut_lineage, ship_package, spread_groups
from . import common

INITIAL_DAYS = 3650
HORIZON_DAYS = 180
PERIOD_DAYS = 90
FUTURE_MONTHS = 12
KDE_POINTS = 101
ACF_MAX_LAG = 12


def _monthly(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    return monthly if monthly is not None else common.lake_monthly(spark, data_dir)


def chla_series(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """(lake_id, ds, y, temp): monthly chlorophyll rows with a value."""
    m = _monthly(spark, data_dir, monthly)
    return m.filter(F.col("chla").isNotNull()).select(
        "lake_id", F.col("month_end").alias("ds"), F.col("chla").alias("y"), "temp")


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """History dates of each lake followed by 365 daily future dates."""
    s = chla_series(spark, data_dir)
    hist = s.select("lake_id", "ds", F.lit(False).alias("is_future"))
    last = s.groupBy("lake_id").agg(F.max("ds").alias("_last"))
    fut = last.select("lake_id", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", 365)))
                      .alias("ds"), F.lit(True).alias("is_future"))
    return hist.unionByName(fut)


def cutoffs(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """All cutoffs per lake before dropping empty test windows:
    (lake_id, k, cutoff, start, c1)."""
    s = chla_series(spark, data_dir, monthly)
    b = s.groupBy("lake_id").agg(F.min("ds").alias("start"), F.max("ds").alias("end"))
    c1 = F.date_sub("end", HORIZON_DAYS)
    limit = F.date_add("start", INITIAL_DAYS)
    diff = F.datediff(c1, limit)
    kmax = F.ceil(diff / PERIOD_DAYS) - 1
    return (b.filter(diff > 0)
            .select("lake_id", "start", c1.alias("c1"), F.explode(F.sequence(F.lit(0), kmax.cast("int"))).alias("k"))
            .select("lake_id", "k", F.date_sub("c1", F.col("k") * PERIOD_DAYS).alias("cutoff"), "start", "c1"))


def _sweep(rows: DataFrame, cuts: DataFrame, sums: dict) -> DataFrame:
    """Running sums of row measures up to each cutoff and to cutoff + horizon,
    by one ordered pass per lake over rows and cutoff marks together."""
    zero = {n: F.lit(0.0) for n in sums}
    r = rows.select("lake_id", F.col("ds").alias("_d"), F.lit(1).alias("_row"),
                    F.lit(None).cast("int").alias("k"), F.lit(None).cast("string").alias("_tag"),
                    *[e.cast("double").alias(n) for n, e in sums.items()])
    def marks(date_col, tag):
        return cuts.select("lake_id", date_col.alias("_d"), F.lit(0).alias("_row"), "k",
                           F.lit(tag).alias("_tag"), *[v.alias(n) for n, v in zero.items()])
    ev = r.unionByName(marks(F.col("cutoff"), "c")).unionByName(
        marks(F.date_add("cutoff", HORIZON_DAYS), "h"))
    w = (Window.partitionBy("lake_id").orderBy(F.col("_d"), F.col("_row").desc())
         .rowsBetween(Window.unboundedPreceding, 0))
    run = ev.select("lake_id", "k", "_tag", *[F.sum(n).over(w).alias(n) for n in sums]).filter(
        F.col("_tag").isNotNull())
    at_c = run.filter(F.col("_tag") == "c").drop("_tag")
    at_h = run.filter(F.col("_tag") == "h").select("lake_id", "k", *[F.col(n).alias(f"{n}_h") for n in sums])
    return at_c.join(at_h, ["lake_id", "k"])


def rolling_origin_cutoffs(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """Backtest cutoffs per lake (10-year initial window, 180-day horizon,
    90-day step) with training and test row counts."""
    s = chla_series(spark, data_dir, monthly)
    cuts = cutoffs(spark, data_dir, monthly)
    sw = _sweep(s, cuts, {"n": F.lit(1)})
    out = (cuts.join(sw, ["lake_id", "k"])
           .select("lake_id", "cutoff", F.col("n").cast("bigint").alias("n_train"),
                   (F.col("n_h") - F.col("n")).cast("bigint").alias("n_test")))
    return out.filter(F.col("n_test") > 0)


def _ols_from_sums(n, sx, sy, sxx, sxy, syy):
    cxx = sxx - sx * sx / n
    cxy = sxy - sx * sy / n
    cyy = syy - sy * sy / n
    slope = cxy / cxx
    intercept = sy / n - slope * sx / n
    return cxx, cxy, cyy, slope, intercept


def log_ols_fit(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """ln(chla) ~ temp by least squares per lake, with standard errors, R2,
    fitted values and residuals."""
    m = _monthly(spark, data_dir, monthly)
    rows = m.filter((F.col("chla") > 0) & F.col("temp").isNotNull()).select(
        "lake_id", "month_end", "chla", "temp", F.ln("chla").alias("_ly"))
    x, y = F.col("temp"), F.col("_ly")
    st = rows.groupBy("lake_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(x).alias("_sx"), F.sum(y).alias("_sy"),
        F.sum(x * x).alias("_sxx"), F.sum(x * y).alias("_sxy"), F.sum(y * y).alias("_syy"))
    n, sx, sy = F.col("_n"), F.col("_sx"), F.col("_sy")
    cxx, cxy, cyy, slope, intercept = _ols_from_sums(n, sx, sy, F.col("_sxx"), F.col("_sxy"), F.col("_syy"))
    sse = F.greatest(cyy - cxy * cxy / cxx, F.lit(0.0))
    s2 = sse / (n - 2)
    coef = st.filter((n >= 3) & (cxx > 1e-12 * F.greatest(F.lit(1.0), F.col("_sxx")))).select(
        "lake_id", slope.alias("slope"), intercept.alias("intercept"),
        F.sqrt(s2 / cxx).alias("se_slope"),
        F.sqrt(s2 * (F.lit(1.0) / n + (sx / n) * (sx / n) / cxx)).alias("se_intercept"),
        F.when(cyy > 0, cxy * cxy / (cxx * cyy)).otherwise(F.lit(1.0)).alias("r2"))
    fl = F.col("intercept") + F.col("slope") * F.col("temp")
    return (rows.join(coef, "lake_id")
            .select("lake_id", "month_end", "chla", "temp", F.exp(fl).alias("fitted"),
                    (F.col("_ly") - fl).alias("residual"), "slope", "intercept", "se_slope",
                    "se_intercept", "r2"))


def backtest_log_ols(spark: SparkSession, data_dir: str, monthly: DataFrame | None = None) -> DataFrame:
    """The log-linear fit refitted at every cutoff from running sums and scored
    on the following 180 days. The monthly lake table is materialised once and
    shared by the cutoff, training and test branches."""
    m = cut_lineage(_monthly(spark, data_dir, monthly))
    cuts = cutoffs(spark, data_dir, m)
    valid = rolling_origin_cutoffs(spark, data_dir, m).select("lake_id", "cutoff")
    cuts = cuts.join(valid, ["lake_id", "cutoff"], "left_semi")
    train = (m.filter((F.col("chla") > 0) & F.col("temp").isNotNull())
             .select("lake_id", F.col("month_end").alias("ds"), F.col("temp").alias("x"),
                     F.ln("chla").alias("y")))
    sums = {"n": F.lit(1), "sx": F.col("x"), "sy": F.col("y"), "sxx": F.col("x") * F.col("x"),
            "sxy": F.col("x") * F.col("y"), "syy": F.col("y") * F.col("y")}
    sw = _sweep(train, cuts, sums)
    cxx, cxy, cyy, slope, intercept = _ols_from_sums(*[F.col(c) for c in ("n", "sx", "sy", "sxx", "sxy", "syy")])
    fits = (sw.filter((F.col("n") >= 2) & (cxx > 1e-12 * F.greatest(F.lit(1.0), F.col("sxx"))))
            .select("lake_id", "k", slope.alias("slope"), intercept.alias("intercept")))
    test = (m.filter(F.col("chla").isNotNull() & F.col("temp").isNotNull())
            .select("lake_id", F.col("month_end").alias("ds"), F.col("chla").alias("y"), "temp"))
    c1 = cuts.select("lake_id", "c1").distinct()
    # Each test row belongs to the cutoffs c with c < ds <= c + 180; with
    # cutoffs c1 - 90 k these are at most three values of k, joined by key.
    a = F.datediff(F.col("c1"), F.col("ds")) / PERIOD_DAYS
    lo = F.floor(a) + 1
    hi = F.floor((F.datediff(F.col("c1"), F.col("ds")) + HORIZON_DAYS) / PERIOD_DAYS)
    cand = (test.join(c1, "lake_id")
            .select("lake_id", "ds", "y", "temp",
                    F.explode(F.sequence(lo.cast("int"), F.greatest(lo, hi).cast("int"))).alias("k"))
            .join(cuts.select("lake_id", "k", "cutoff"), ["lake_id", "k"])
            .filter((F.col("ds") > F.col("cutoff")) & (F.col("ds") <= F.date_add("cutoff", HORIZON_DAYS))))
    return (cand.join(fits, ["lake_id", "k"])
            .select("lake_id", "cutoff", "ds", "y",
                    F.exp(F.col("intercept") + F.col("slope") * F.col("temp")).alias("yhat"),
                    F.datediff("ds", "cutoff").cast("int").alias("horizon_days")))


HORIZON_SCHEMA = "lake_id long, horizon_days int, n long, mse double, rmse double, mae double, mape double"


def _horizon_windows(pdf: pd.DataFrame) -> pd.DataFrame:
    g = pdf.sort_values("horizon_days").reset_index(drop=True)
    total = int(g["cnt"].sum())
    w = max(1, int(math.floor(0.1 * total)))
    cum = g["cnt"].cumsum().to_numpy()
    out = []
    for i in range(len(g)):
        j = i
        while j >= 0 and (cum[i] - (cum[j - 1] if j > 0 else 0)) < w:
            j -= 1
        if j < 0:
            continue
        sl = g.iloc[j:i + 1]
        n = int(sl["cnt"].sum())
        mse = float(sl["sse"].sum() / n)
        n_ape = float(sl["n_ape"].sum())
        out.append((int(g["lake_id"].iloc[0]), int(g["horizon_days"].iloc[i]), n, mse, math.sqrt(mse),
                    float(sl["sae"].sum() / n), float(sl["sape"].sum() / n_ape) if n_ape else None))
    return pd.DataFrame(out, columns=["lake_id", "horizon_days", "n", "mse", "rmse", "mae", "mape"])


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest errors by horizon, each over the smallest run of whole horizon
    groups (the horizon and the next smaller ones) holding 10% of the rows."""
    ship_package(spark)
    bt = backtest_log_ols(spark, data_dir)
    err = F.col("yhat") - F.col("y")
    g = bt.groupBy("lake_id", "horizon_days").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae"),
        F.sum(F.when(F.col("y") != 0, F.abs(err) / F.abs("y"))).alias("sape"),
        F.count(F.when(F.col("y") != 0, 1)).alias("n_ape"))
    return g.groupBy("lake_id").applyInPandas(_horizon_windows, HORIZON_SCHEMA)


def interval_coverage(backtest: DataFrame, min_errors: int = 10, outside: float = 0.1) -> DataFrame:
    """How often the range from a forecast's ``outside`` to its ``1 - outside`` error
    quantile held the observed value, by horizon.

    ``backtest`` has (lake_id, cutoff, ds, y, yhat, horizon_days). The range of a
    forecast is built from the lake's errors up to its cutoff; without
    ``min_errors`` of them it is left out. Each horizon counts with the next smaller
    ones, as in :func:`horizon_metrics`."""
    rows = backtest.filter(F.col("y") > 0).withColumn("error", F.ln(F.col("y") / F.col("yhat")))
    cuts = rows.select("lake_id", "cutoff").distinct()
    known = (rows.select("lake_id", F.col("ds").alias("seen"), "error").join(cuts, "lake_id")
             .filter(F.col("seen") <= F.col("cutoff")).groupBy("lake_id", "cutoff")
             .agg(F.count(F.lit(1)).alias("errors"), F.percentile("error", F.array(F.lit(outside), F.lit(1 - outside))).alias("q"))
             .filter(F.col("errors") >= min_errors))
    low, high = (F.col("yhat") * F.exp(F.col("q")[i]) for i in (0, 1))
    by_horizon = (rows.join(known, ["lake_id", "cutoff"])
                  .withColumn("held", F.col("y").between(low * (1 - 1e-9), high * (1 + 1e-9)).cast("int"))
                  .groupBy("lake_id", "horizon_days").agg(F.count(F.lit(1)).alias("n"), F.sum("held").alias("held"),
                                                          F.sum(high - low).alias("width")))
    lake, upto = Window.partitionBy("lake_id"), Window.partitionBy("lake_id").orderBy("horizon_days")
    sums = [(F.sum(c).over(upto)).alias(f"{c}_upto") for c in ("n", "held", "width")]
    g = by_horizon.select("*", *sums, F.greatest(F.lit(1), F.floor(0.1 * F.sum("n").over(lake))).alias("least"))
    before = g.select("lake_id", F.col("horizon_days").alias("first"), *(
        (F.col(f"{c}_upto") - F.col(c)).alias(f"{c}_before") for c in ("n", "held", "width")))
    window = F.max_by(F.struct("n_before", "held_before", "width_before"), "first")
    n = F.col("n_upto") - F.col("w.n_before")
    # A lake has at most one group per day of the horizon.
    return (g.join(before, "lake_id").filter((F.col("first") <= F.col("horizon_days"))
                                             & (F.col("n_upto") - F.col("n_before") >= F.col("least")))
            .groupBy("lake_id", "horizon_days", "n_upto", "held_upto", "width_upto").agg(window.alias("w"))
            .select("lake_id", "horizon_days", n.alias("n"), ((F.col("held_upto") - F.col("w.held_before")) / n).alias("coverage"),
                    ((F.col("width_upto") - F.col("w.width_before")) / n).alias("width")))


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of 80 % ranges around the backtested log-linear forecasts."""
    return interval_coverage(cut_lineage(backtest_log_ols(spark, data_dir)))


def mape_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean absolute percentage error per lake and calendar month."""
    bt = backtest_log_ols(spark, data_dir).filter(F.col("y") > 0)
    ape = 100.0 * F.abs(F.col("yhat") - F.col("y")) / F.col("y")
    return (bt.withColumn("ape", ape).groupBy("lake_id", F.month("ds").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.median("ape").alias("median_ape"),
                 F.avg("ape").alias("mean_ape")))


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of the log-linear residuals per lake on 101
    points spanning the residuals +- 3 bandwidths (Silverman-type n^-1/5)."""
    res = log_ols_fit(spark, data_dir).select("lake_id", F.col("residual").alias("e"))
    st = res.groupBy("lake_id").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("e").alias("s"),
                                    F.min("e").alias("lo"), F.max("e").alias("hi"))
    h = F.col("s") * F.pow(F.col("n"), -0.2)
    pts = (st.filter((F.col("n") >= 2) & (F.col("s") > 0)).withColumn("h", h)
           .select("lake_id", "n", "h", F.explode(F.sequence(F.lit(0), F.lit(KDE_POINTS - 1))).alias("point"),
                   (F.col("lo") - 3 * F.col("h")).alias("x0"),
                   ((F.col("hi") - F.col("lo") + 6 * F.col("h")) / (KDE_POINTS - 1)).alias("dx"))
           .withColumn("x", F.col("x0") + F.col("point") * F.col("dx")))
    u = (F.col("x") - F.col("e")) / F.col("h")
    phi = F.exp(-0.5 * u * u) / math.sqrt(2 * math.pi)
    return (pts.join(res, "lake_id").groupBy("lake_id", "point", "x", "n", "h")
            .agg(F.sum(phi).alias("_s"))
            .select("lake_id", F.col("point").cast("int").alias("point"), "x",
                    (F.col("_s") / (F.col("n") * F.col("h"))).alias("density")))


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of the log-linear residuals per lake, lags 1 to 12."""
    res = log_ols_fit(spark, data_dir).select("lake_id", "month_end", F.col("residual").alias("e"))
    w = Window.partitionBy("lake_id").orderBy("month_end")
    m = Window.partitionBy("lake_id")
    d = res.select("lake_id", "month_end", (F.col("e") - F.avg("e").over(m)).alias("d"),
                   F.count(F.lit(1)).over(m).alias("n"))
    lagged = d.select("lake_id", "n", "d", *[(F.col("d") * F.lag("d", k).over(w)).alias(f"p{k}")
                                             for k in range(1, ACF_MAX_LAG + 1)])
    agg = lagged.groupBy("lake_id", "n").agg(F.sum(F.col("d") * F.col("d")).alias("den"),
                                             *[F.sum(f"p{k}").alias(f"p{k}") for k in range(1, ACF_MAX_LAG + 1)])
    long = agg.select("lake_id", "n", "den", F.explode(F.array(*[
        F.struct(F.lit(k).alias("lag"), F.col(f"p{k}").alias("num")) for k in range(1, ACF_MAX_LAG + 1)]))
        .alias("_a"))
    return (long.filter(F.col("_a.lag") < F.col("n"))
            .select("lake_id", F.col("_a.lag").cast("int").alias("lag"),
                    F.when(F.col("den") != 0, F.coalesce(F.col("_a.num"), F.lit(0.0)) / F.col("den")).alias("acf")))


# --- trend + season models ------------------------------------------------------

FORECAST_SCHEMA = "lake_id long, ds date, y double, yhat double"


def _forecast_group(spec: TrendSpec, future: int = FUTURE_MONTHS, with_cap: bool = False):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        ds = pdf["ds"].to_numpy().astype("datetime64[D]")
        y = pdf["y"].to_numpy(float)
        cols = ["lake_id", "ds", "y", "yhat"] + (["cap"] if with_cap else [])
        known = ~np.isnan(y)
        if known.sum() < 2:
            return pd.DataFrame(columns=cols)
        cap = float(y[known].max())
        fit = fit_trend_model(ds[known], y[known], spec, cap=cap)
        fut = month_ends_after(ds.max().astype("datetime64[M]").astype("datetime64[D]"), future) if future else []
        all_ds = np.concatenate([ds, np.asarray(fut, dtype="datetime64[D]")])
        yhat = predict_components(fit, all_ds)["yhat"]
        out = pd.DataFrame({"lake_id": int(pdf["lake_id"].iloc[0]), "ds": all_ds.astype("datetime64[D]"),
                            "y": np.concatenate([y, np.full(len(all_ds) - len(y), np.nan)]), "yhat": yhat})
        out["ds"] = pd.to_datetime(out["ds"]).dt.date
        if with_cap:
            out["cap"] = cap
        return out[cols]
    return run


def _fit_series(spark, data_dir, spec, with_cap=False):
    ship_package(spark)
    # Months without chlorophyll are not fitted but predicted like the others.
    s = _monthly(spark, data_dir).select("lake_id", F.col("month_end").alias("ds"), F.col("chla").alias("y"))
    schema = FORECAST_SCHEMA + (", cap double" if with_cap else "")
    return s.groupBy("lake_id").applyInPandas(_forecast_group(spec, with_cap=with_cap), schema)


def forecast_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive piecewise-linear trend + yearly season per lake, 12 months ahead."""
    return _fit_series(spark, data_dir, TrendSpec())


def forecast_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend x (1 + yearly season) per lake, 12 months ahead."""
    return _fit_series(spark, data_dir, TrendSpec(mode="multiplicative"))


LOGISTIC_SPEC = TrendSpec(growth="logistic", changepoint_prior=0.5)


def forecast_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saturating logistic trend capped at the lake's maximum + yearly season."""
    return _fit_series(spark, data_dir, LOGISTIC_SPEC, with_cap=True)


REG_VARIANTS = {
    "temp_yearly": (TrendSpec(), "temp"),
    "temp_only": (TrendSpec(yearly=False), "temp"),
    "exp_temp": (TrendSpec(yearly=False), "exp_temp"),
}


def _regressor(temp: np.ndarray, name: str) -> np.ndarray:
    return np.exp(temp) if name == "exp_temp" else temp


def _regressor_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    variant = pdf["variant"].iloc[0]
    spec, reg = REG_VARIANTS[variant]
    ds = pdf["ds"].to_numpy().astype("datetime64[D]")
    y = pdf["y"].to_numpy(float)
    x = _regressor(pdf["temp"].to_numpy(float), reg)
    if len(y) < 2:
        return pd.DataFrame(columns=["variant", "lake_id", "ds", "y", "yhat"])
    fit = fit_trend_model(ds, y, spec, regressors=x[:, None])
    yhat = predict_components(fit, ds, x[:, None])["yhat"]
    return pd.DataFrame({"variant": variant, "lake_id": pdf["lake_id"].to_numpy(),
                         "ds": pd.to_datetime(ds).date, "y": y, "yhat": yhat})


def forecast_with_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chlorophyll with lake temperature as a standardised regressor, with and
    without the yearly term, and with exp(temperature), on the history."""
    ship_package(spark)
    s = chla_series(spark, data_dir).filter(F.col("temp").isNotNull())
    v = s.select(F.explode(F.array(*[F.lit(k) for k in REG_VARIANTS])).alias("variant"), "*")
    return v.groupBy("variant", "lake_id").applyInPandas(
        _regressor_group, "variant string, lake_id long, ds date, y double, yhat double")


COMPONENT_SCHEMA = ("lake_id long, ds date, y double, trend double, yearly double, temp_effect double, "
                    "yhat double, active_changepoints array<date>")


def _components_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    ds = pdf["ds"].to_numpy().astype("datetime64[D]")
    y = pdf["y"].to_numpy(float)
    x = pdf["temp"].to_numpy(float)
    if len(y) < 2:
        return pd.DataFrame(columns=COMPONENT_SCHEMA_COLS)
    fit = fit_trend_model(ds, y, TrendSpec(), regressors=x[:, None])
    p = predict_components(fit, ds, x[:, None])
    cps = [pd.Timestamp(c).date() for c in active_changepoints(fit)]
    return pd.DataFrame({"lake_id": pdf["lake_id"].to_numpy(), "ds": pd.to_datetime(ds).date, "y": y,
                         "trend": p["trend"], "yearly": p["yearly"], "temp_effect": p["regressor"],
                         "yhat": p["yhat"], "active_changepoints": [cps] * len(y)})


COMPONENT_SCHEMA_COLS = ["lake_id", "ds", "y", "trend", "yearly", "temp_effect", "yhat", "active_changepoints"]


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, yearly and temperature parts of each lake's additive fit per
    date, with the changepoints whose rate change is not negligible."""
    ship_package(spark)
    s = chla_series(spark, data_dir).filter(F.col("temp").isNotNull())
    return s.groupBy("lake_id").applyInPandas(_components_group, COMPONENT_SCHEMA)


# Years of cutoffs whose models are fitted together.
FOLD_YEARS = 8


def _by_folds(rows: DataFrame):
    """``rows`` grouped by lake and span of years of the cutoff. Folds are fitted together,
    since a model takes far less time than a group of its own."""
    spans = rows.withColumn("span", F.floor(F.year("cutoff") / FOLD_YEARS))
    return spread_groups(spans, "lake_id", "span").groupBy("lake_id", "span")


def _folds(pdf: pd.DataFrame) -> list[pd.DataFrame]:
    """The rows of each cutoff by date."""
    pdf = pdf.assign(ds=pdf["ds"].to_numpy().astype("datetime64[D]").astype("datetime64[s]"),
                     cutoff=pdf["cutoff"].to_numpy().astype("datetime64[D]").astype("datetime64[s]"))
    return [fold for _, fold in pdf.sort_values(["cutoff", "ds"]).groupby("cutoff")]


def _history(rows: pd.DataFrame, regressor: str | None = None) -> History:
    y = rows["y"].to_numpy(float)
    x = None if regressor is None else _regressor(rows["temp"].to_numpy(float), regressor)[:, None]
    return History(rows["ds"].to_numpy(), y, x, float(y.max()))


def _fold_predictions(folds: list[tuple[pd.DataFrame, pd.DataFrame]], spec: TrendSpec,
                      regressor: str | None = None) -> np.ndarray:
    """Predictions for the second rows of each fold by a model of the first ones."""
    fits = fit_trend_models([_history(train, regressor) for train, _ in folds], spec)
    tests = [_history(test, regressor) for _, test in folds]
    return np.concatenate([predict_components(fit, t.ds, t.regressors)["yhat"] for fit, t in zip(fits, tests)])


def _backtest_group(models: dict[str, TrendSpec]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cols = ["lake_id", "model", "cutoff", "ds", "y", "yhat"]
        folds = [(fold[fold["ds"] <= fold["cutoff"]], fold[fold["ds"] > fold["cutoff"]]) for fold in _folds(pdf)]
        folds = [(train, test) for train, test in folds if len(train) >= 2 and len(test)]
        if not folds:
            return pd.DataFrame(columns=cols)
        tests = pd.concat(test for _, test in folds)
        tests = tests.assign(ds=tests["ds"].dt.date, cutoff=tests["cutoff"].dt.date)
        return pd.concat(tests.assign(model=model, yhat=_fold_predictions(folds, spec)) for model, spec in models.items())[cols]
    return run


def fold_forecasts(spark: SparkSession, data_dir: str, monthly: DataFrame, models: dict[str, TrendSpec]) -> DataFrame:
    """``models`` refitted at every cutoff on its training rows and scored on the
    following 180 days."""
    ship_package(spark)
    s = chla_series(spark, data_dir, monthly).select("lake_id", "ds", "y")
    cuts = rolling_origin_cutoffs(spark, data_dir, monthly).select("lake_id", "cutoff")
    rows = s.join(cuts, "lake_id").filter(F.col("ds") <= F.date_add("cutoff", HORIZON_DAYS))
    return _by_folds(rows).applyInPandas(
        _backtest_group(models), "lake_id long, model string, cutoff date, ds date, y double, yhat double")


def backtest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive model's forecasts of every cutoff."""
    m = cut_lineage(common.lake_monthly(spark, data_dir))
    return fold_forecasts(spark, data_dir, m, {"additive": TrendSpec()}).drop("model")


DAILY_SPEC = TrendSpec(yearly_order=10, weekly_order=3)
DAILY_FUTURE = 365


def _daily_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    ds, y = pdf["ds"].to_numpy().astype("datetime64[D]"), pdf["y"].to_numpy(float)
    names = ["trend", "weekly", "yearly", "yhat"]
    if len(y) < 2:
        return pd.DataFrame(columns=["lake_id", "ds", "y", *names])
    days = np.concatenate([ds, ds[-1] + np.arange(1, DAILY_FUTURE + 1)])
    parts = predict_components(fit_trend_model(ds, y, DAILY_SPEC), days)
    return pd.DataFrame({"lake_id": pdf["lake_id"].iloc[0], "ds": pd.to_datetime(days).date,
                         "y": np.concatenate([y, np.full(DAILY_FUTURE, np.nan)]), **{n: parts[n] for n in names}})


def forecast_daily_chlorophyll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, weekday and yearly season of each lake's chlorophyll samples, on their
    dates and the year after the last."""
    ship_package(spark)
    s = (common.chem(spark, data_dir).where("chla is not null")
         .select(F.col("station_id").alias("lake_id"), F.col("sample_date").alias("ds"), F.col("chla").alias("y")))
    return spread_groups(s, "lake_id").groupBy("lake_id").applyInPandas(
        _daily_group, "lake_id long, ds date, y double, trend double, weekly double, yearly double, yhat double")


SERIES_MODELS = {"additive": TrendSpec(), "multiplicative": TrendSpec(mode="multiplicative"),
                 "logistic": LOGISTIC_SPEC}


def _chosen_forecast(pdf: pd.DataFrame) -> pd.DataFrame:
    """The months after the history, by the model named in the rows."""
    model = pdf["model"].iloc[0]
    return _forecast_group(SERIES_MODELS[model])(pdf).tail(FUTURE_MONTHS).assign(model=model)[
        ["lake_id", "ds", "model", "yhat"]]


def best_models(errors: DataFrame) -> DataFrame:
    """Each lake's model with the smallest median relative error (ties: the first of
    ``SERIES_MODELS``), with the 0.1 and 0.9 quantiles of its errors and their number."""
    place = F.coalesce(*(F.when(F.col("model") == m, i) for i, m in enumerate(SERIES_MODELS)))
    off = F.col("y") - F.col("yhat")
    scores = (errors.where("y > 0").groupBy("lake_id", "model")
              .agg(F.count(F.lit(1)).alias("n_errors"), F.median(F.abs(off) / F.col("y")).alias("ape"),
                   F.percentile(off, F.array(F.lit(0.1), F.lit(0.9))).alias("off")))
    return (scores.groupBy("lake_id").agg(F.min_by(F.struct("model", "off", "n_errors"), F.struct("ape", place)).alias("best"))
            .select("lake_id", "best.*"))


def best_model_outlook(monthly: DataFrame, errors: DataFrame) -> DataFrame:
    """Chlorophyll of the twelve months after each lake's history, by the model that
    erred least in ``errors``, within a range that held 80 % of its errors.

    Lakes without errors get the additive model and no range."""
    best = cut_lineage(best_models(errors))
    rows = (monthly.select("lake_id", F.col("month_end").alias("ds"), F.col("chla").alias("y"))
            .join(best.select("lake_id", "model"), "lake_id", "left").fillna({"model": "additive"}))
    ahead = spread_groups(rows, "lake_id").groupBy("lake_id").applyInPandas(
        _chosen_forecast, "lake_id long, ds date, model string, yhat double")
    low, high = (clamp_floor(F.col("yhat") + F.col("off")[i]) for i in (0, 1))
    return (ahead.join(best.drop("model"), "lake_id", "left")
            .select("lake_id", "ds", "model", clamp_floor("yhat").alias("yhat"), low.alias("lower"), high.alias("upper"),
                    F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors")))


def _fold_models(pdf: pd.DataFrame) -> pd.DataFrame:
    """Every trend model fitted to the training rows of each cutoff, on its test rows."""
    folds = [(fold[~fold["is_test"]], fold[fold["is_test"]]) for fold in _folds(pdf)]
    folds = [(train, test) for train, test in folds if len(test)]
    if not folds:
        return pd.DataFrame(columns=["lake_id", "model", "ds", "y", "yhat"])
    found = {model: _fold_predictions(folds, spec) for model, spec in SERIES_MODELS.items()}
    known = [(train[train["temp"].notna()], test) for train, test in folds]
    found |= {model: _fold_predictions(known, spec, regressor) for model, (spec, regressor) in REG_VARIANTS.items()}
    tests = pd.concat(test for _, test in folds)
    tests = tests.assign(ds=tests["ds"].dt.date)
    return pd.concat(tests.assign(model=model, yhat=yhat) for model, yhat in found.items())[
        ["lake_id", "model", "ds", "y", "yhat"]]


def compare_chlorophyll_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median percentage error of all seven forecast models per lake and calendar month,
    backtested on the same cutoffs and the same predicted months."""
    ship_package(spark)
    m = cut_lineage(common.lake_monthly(spark, data_dir))
    log_linear = cut_lineage(backtest_log_ols(spark, data_dir, m).where("y > 0"))
    series = chla_series(spark, data_dir, m)
    tests = (log_linear.select("lake_id", "cutoff", "ds", "y").join(series.select("lake_id", "ds", "temp"), ["lake_id", "ds"])
             .withColumn("is_test", F.lit(True)))
    cuts = log_linear.select("lake_id", "cutoff").distinct()
    trains = series.join(cuts, "lake_id").where("ds <= cutoff").withColumn("is_test", F.lit(False))
    others = _by_folds(trains.unionByName(tests)).applyInPandas(
        _fold_models, "lake_id long, model string, ds date, y double, yhat double")
    rows = others.unionByName(log_linear.select("lake_id", F.lit("log_linear").alias("model"), "ds", "y", "yhat"))
    ape = 100.0 * F.abs(F.col("yhat") - F.col("y")) / F.col("y")
    return (rows.groupBy("lake_id", "model", F.month("ds").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.median(ape).alias("median_ape")))


def _lowess_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("year")
    x = pdf["year"].to_numpy(float)
    y = pdf["q_mean"].to_numpy(float)
    return pdf.assign(fitted=lowess(x, y, 2 / 3, 3))[["station_id", "year", "q_mean", "fitted"]]


def lowess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust LOWESS trend of each river station's annual mean discharge."""
    ship_package(spark)
    q = common.station_series_of_kind(spark, data_dir, "river", ["q"])
    annual = (q.filter(F.col("value").isNotNull())
              .groupBy("station_id", F.year("day").cast("int").alias("year"))
              .agg(F.avg("value").alias("q_mean")))
    return annual.groupBy("station_id").applyInPandas(
        _lowess_group, "station_id long, year int, q_mean double, fitted double")
