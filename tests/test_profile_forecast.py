"""Approximate quantiles, horizon windows and forecast kernels."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from limnoframe.operators.forecast import (History, TrendSpec, fit_trend_model, fit_trend_models, lowess,
                                            predict_components)
from limnoframe.operators.profile import quantiles_long
from limnoframe.plans import forecast
from limnoframe.plans.forecast import _horizon_windows


def test_approximate_quantiles_rank_error(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.exponential(3, 5000), np.full(300, 2.0)])  # skewed, with a tied block
    df = spark.createDataFrame([(1, float(v)) for v in vals], "k int, v double")
    approx = quantiles_long(df, ["k"], "v", [0.1, 0.5, 0.9], approx_accuracy=10000).collect()
    s = np.sort(vals)
    n = len(s)
    for r in approx:
        lo, hi = np.searchsorted(s, r["q"], "left"), np.searchsorted(s, r["q"], "right") - 1
        target = r["p"] * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_horizon_windows_take_whole_smaller_groups():
    # 10 rows in total -> window of 1 row; every horizon reaches it alone.
    g = pd.DataFrame({"lake_id": 1, "horizon_days": [10, 20, 30], "cnt": [2, 3, 5],
                      "sse": [2.0, 3.0, 5.0], "sae": [2.0, 3.0, 5.0], "sape": [0.2, 0.3, 0.5], "n_ape": [2, 3, 5]})
    out = _horizon_windows(g)
    assert list(out["n"]) == [2, 3, 5]
    # 30 rows in total -> windows of at least 3 rows: horizon 10 (2 rows) is dropped,
    # horizon 20 takes 20 and 10, horizon 30 stands alone.
    g2 = g.assign(cnt=[2, 3, 25], n_ape=[2, 3, 25])
    out2 = _horizon_windows(g2)
    assert list(out2["horizon_days"]) == [20, 30] and list(out2["n"]) == [3, 25]
    assert abs(out2["mse"].iloc[0] - (2.0 + 3.0) / 5) < 1e-12


def test_trend_season_fit_recovers_planted_cycle():
    ds = np.arange("1990-01", "2008-01", dtype="datetime64[M]").astype("datetime64[D]")
    days = ds.astype(float)
    rng = np.random.default_rng(2)
    y = 20 + 0.002 * days / 30 + 4 * np.sin(2 * np.pi * days / 365.25) + rng.normal(0, 0.2, len(ds))
    for spec in (TrendSpec(), TrendSpec(mode="multiplicative"), TrendSpec(growth="logistic", changepoint_prior=0.5)):
        fit = fit_trend_model(ds, y, spec, cap=float(y.max()))
        p = predict_components(fit, ds)
        assert np.sqrt(np.mean((p["yhat"] - y) ** 2)) < 0.5
        assert np.isfinite(p["yhat"]).all()
    fit = fit_trend_model(ds, y, TrendSpec(growth="logistic", changepoint_prior=0.5), cap=float(y.max()))
    trend = predict_components(fit, ds)["trend"]
    assert (trend > 0).all() and (trend <= y.max() + 1e-9).all()


def test_lowess_is_exact_on_a_line():
    x = np.arange(12.0)
    assert np.allclose(lowess(x, 3 * x + 1), 3 * x + 1)


@pytest.mark.parametrize("spec", [TrendSpec(), TrendSpec(mode="multiplicative"), TrendSpec(yearly=False),
                                  TrendSpec(growth="logistic", changepoint_prior=0.5)])
def test_histories_fitted_together_are_fitted_as_alone(spec):
    rng = np.random.default_rng(3)
    ds = np.datetime64("2000-01-31") + 30 * np.arange(120)
    y = 5 + np.sin(np.arange(120) * np.pi / 6) + rng.random(120)
    x = rng.random((120, 1))
    histories = [History(ds[:n], y[:n], x[:n], y[:n].max()) for n in (120, 2, 60, 9)]
    for history, fit in zip(histories, fit_trend_models(histories, spec)):
        alone = fit_trend_model(history.ds, history.y, spec, history.regressors, history.cap)
        assert len(fit.beta) == len(alone.beta)
        got, want = (predict_components(f, ds[:130], x)["yhat"] for f in (fit, alone))
        assert np.allclose(got, want, rtol=1e-6, atol=1e-6)


def test_a_group_of_cutoffs_gives_the_forecasts_of_each():
    days = pd.date_range("1990-01-31", periods=150, freq="ME")
    y = 4 + np.cos(np.arange(150) * np.pi / 6)
    fold = lambda cutoff: pd.DataFrame({"lake_id": 1, "ds": days.date, "y": y, "cutoff": pd.Timestamp(cutoff).date()}).query(
        "ds <= @end", local_dict={"end": (pd.Timestamp(cutoff) + pd.Timedelta(days=180)).date()})
    run = forecast._backtest_group(forecast.SERIES_MODELS)
    first, second = fold("2000-02-10"), fold("2000-05-10")
    together = run(pd.concat([second, first])).sort_values(["model", "cutoff", "ds"])
    apart = pd.concat([run(first), run(second)]).sort_values(["model", "cutoff", "ds"])
    assert len(together) == 2 * 3 * 6 and together["cutoff"].nunique() == 2
    assert (together[["model", "cutoff", "ds"]].to_numpy() == apart[["model", "cutoff", "ds"]].to_numpy()).all()
    assert np.allclose(together["yhat"], apart["yhat"], rtol=1e-6)
