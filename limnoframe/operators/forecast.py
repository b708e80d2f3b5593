"""Forecasting kernels: a piecewise-linear or logistic trend with Fourier
seasonality fitted by maximum a posteriori (Laplace prior on trend changes),
in the manner of Taylor and Letham (2018), plus LOWESS.

The kernels are small numpy functions applied per series (or per series and
backtest cutoff) with ``applyInPandas``; Spark partitions and shuffles the
series, one series never exceeds a few hundred monthly rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

YEAR_DAYS = 365.25
WEEK_DAYS = 7


@dataclass
class TrendSpec:
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior: float = 0.05
    yearly_order: int = 5
    seasonality_prior: float = 10.0
    growth: str = "linear"          # "linear" or "logistic"
    mode: str = "additive"          # "additive" or "multiplicative"
    yearly: bool = True
    weekly_order: int = 0


def fourier(days: np.ndarray, order: int, period: float = YEAR_DAYS) -> np.ndarray:
    if order <= 0:
        return np.zeros((len(days), 0))
    t = 2 * np.pi * days[:, None] / period
    k = np.arange(1, order + 1)[None, :]
    return np.hstack([np.sin(k * t), np.cos(k * t)])


def changepoints(t: np.ndarray, n: int, rng: float) -> np.ndarray:
    """Potential changepoints at evenly spaced history points in the first
    ``rng`` share of the history (scaled time)."""
    hist = np.sort(np.unique(t))
    if len(hist) < 3 or n <= 0:
        return np.zeros(0)
    last = int(np.floor(len(hist) * rng))
    n = min(n, max(last - 1, 0))
    if n == 0:
        return np.zeros(0)
    idx = np.linspace(0, last - 1, n + 1).round().astype(int)[1:]
    return hist[idx]


@dataclass
class TrendFit:
    spec: TrendSpec
    t0: float
    t_scale: float
    y_scale: float
    cps: np.ndarray
    beta: np.ndarray
    reg_mean: np.ndarray
    reg_std: np.ndarray
    cap: float | None = None


def _seasons(days: np.ndarray, spec: TrendSpec) -> np.ndarray:
    """Yearly, then weekly Fourier terms."""
    return np.hstack([fourier(days, spec.yearly_order if spec.yearly else 0),
                      fourier(days, spec.weekly_order, WEEK_DAYS)])


def _design(t, days, cps, spec):
    A = (t[:, None] > cps[None, :]) * (t[:, None] - cps[None, :]) if len(cps) else np.zeros((len(t), 0))
    trend = np.column_stack([np.ones_like(t), t, A])
    return trend, _seasons(days, spec)


class History(NamedTuple):
    """Rows that a model is fitted to: dates, values, columns of regressors and the cap."""

    ds: np.ndarray
    y: np.ndarray
    regressors: np.ndarray | None = None
    cap: float | None = None


def fit_trend_model(ds: np.ndarray, y: np.ndarray, spec: TrendSpec,
                    regressors: np.ndarray | None = None, cap: float | None = None) -> TrendFit:
    """MAP fit of trend + yearly Fourier terms (+ standardised regressors)."""
    return fit_trend_models([History(ds, y, regressors, cap)], spec)[0]


def fit_trend_models(histories: Sequence[History], spec: TrendSpec) -> list[TrendFit]:
    """:func:`fit_trend_model` of several histories, each by itself.

    Their matrices are small, so they are stacked and every step of the solvers is taken
    for all at once. Shorter histories and those with fewer changepoints are filled up with
    zeros, which add nothing to the sums and get coefficients of 0."""
    fits, parts = [], []
    for ds, y, regressors, cap in histories:
        days = ds.astype("datetime64[D]").astype(float)
        t0, t_scale = days.min(), max(days.max() - days.min(), 1.0)
        t = (days - t0) / t_scale
        y_scale = float(np.max(np.abs(y))) or 1.0
        regs = np.zeros((len(y), 0)) if regressors is None else np.asarray(regressors, float).reshape(len(y), -1)
        mu = regs.mean(axis=0) if regs.shape[1] else np.zeros(0)
        sd = regs.std(axis=0) if regs.shape[1] else np.zeros(0)
        sd = np.where(sd > 0, sd, 1.0)
        zr = (regs - mu) / sd if regs.shape[1] else regs
        if regs.shape[1]:
            # A constant column can have a deviation just above 0.
            zr[:, regs.max(axis=0) == regs.min(axis=0)] = 0.0
        cps = changepoints(t, spec.n_changepoints, spec.changepoint_range)
        trend, seas = _design(t, days, cps, spec)
        parts.append((trend, np.hstack([seas, zr]), y / y_scale))
        fits.append(TrendFit(spec, t0, t_scale, y_scale, cps, np.zeros(0), mu, sd, cap))
    n, n_tr = (max(part[0].shape[i] for part in parts) for i in (0, 1))
    trend, S, y = np.zeros((len(fits), n, n_tr)), np.zeros((len(fits), n, parts[0][1].shape[1])), np.zeros((len(fits), n))
    for i, (one_trend, one_s, one_y) in enumerate(parts):
        trend[i, :len(one_y), :one_trend.shape[1]], S[i, :len(one_y)], y[i, :len(one_y)] = one_trend, one_s, one_y
    sigma = np.array([[max(np.std(part[2]), 1e-3)] for part in parts])
    if spec.growth == "logistic":
        caps = np.array([[(fit.cap or fit.y_scale) / fit.y_scale] for fit in fits])
        beta = _fit_logistic(y, caps, trend, S, spec, sigma, [len(part[2]) for part in parts])
    elif spec.mode == "multiplicative":
        beta = _fit_multiplicative(y, trend, S, spec, sigma)
    else:
        X = np.concatenate([trend, S], axis=2)
        pen = np.concatenate([[1 / 25, 1 / 25], np.zeros(n_tr - 2),
                              np.full(S.shape[2], 1 / spec.seasonality_prior ** 2)]) * sigma ** 2
        l1 = np.zeros(X.shape[2], bool)
        l1[2:n_tr] = True
        beta = _irls(X, y, pen, l1, sigma ** 2 / spec.changepoint_prior)
    for fit, b in zip(fits, beta):
        fit.beta = np.concatenate([b[:2 + len(fit.cps)], b[n_tr:]])
    return fits


# Below, the first axis of every array is the history.

def _times(X: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (X @ b[:, :, None])[:, :, 0]


def _solve(XtX: np.ndarray, weight: np.ndarray, Xty: np.ndarray) -> np.ndarray:
    """Coefficients of least squares with a ``weight`` on the square of each."""
    A, i = XtX.copy(), np.arange(XtX.shape[1])
    A[:, i, i] += weight
    return np.linalg.solve(A, Xty[:, :, None])[:, :, 0]


def _irls(X, y, ridge, l1_mask, l1_strength, start=None, iters=100):
    """Least squares with squared and absolute penalties, from ``start`` if given."""
    Xt = X.transpose(0, 2, 1)
    XtX, Xty = Xt @ X, _times(Xt, y)
    found = _solve(XtX, ridge + 1e-8, Xty) if start is None else start.copy()
    left, b = np.arange(len(y)), found
    for _ in range(iters):
        w = ridge + np.where(l1_mask, l1_strength / (np.abs(b) + 1e-4), 0.0)
        nb = _solve(XtX, w + 1e-8, Xty)
        moves = np.max(np.abs(nb - b), axis=1) >= 1e-10
        found[left], b = nb, nb
        if not moves.all():
            left, b, XtX, Xty, ridge, l1_strength = (a[moves] for a in (left, b, XtX, Xty, ridge, l1_strength))
            if not len(left):
                break
    return found


def _fit_multiplicative(y, trend, S, spec, sigma):
    n_tr = trend.shape[2]
    l1 = np.zeros(n_tr, bool)
    l1[2:] = True
    pen_t = np.concatenate([[1 / 25, 1 / 25], np.zeros(n_tr - 2)]) * sigma ** 2
    bt = _irls(trend, y, pen_t, l1, sigma ** 2 / spec.changepoint_prior)
    found = np.hstack([bt, np.zeros((len(y), S.shape[2]))])
    left = np.arange(len(y))
    for _ in range(50):
        tr = _times(trend, bt)
        Xs = S * np.where(np.abs(tr) > 1e-6, tr, 1e-6)[:, :, None]
        Xst = Xs.transpose(0, 2, 1)
        bs = _solve(Xst @ Xs, sigma ** 2 / spec.seasonality_prior ** 2, _times(Xst, y - tr))
        # The trend changes little from one pass to the next, so its fit goes on from the last.
        nbt = _irls(trend * (1 + _times(S, bs))[:, :, None], y, pen_t, l1, sigma ** 2 / spec.changepoint_prior, bt)
        moves = np.max(np.abs(nbt - bt), axis=1) >= 1e-9
        found[left], bt = np.hstack([nbt, bs]), nbt
        if not moves.all():
            left, bt, y, trend, S, sigma, pen_t = (a[moves] for a in (left, bt, y, trend, S, sigma, pen_t))
            if not len(left):
                break
    return found


def _logistic_trend(t, cps, p, cap):
    k, m, delta = p[0], p[1], p[2:]
    A = (t[:, None] > cps[None, :]) * (t[:, None] - cps[None, :]) if len(cps) else np.zeros((len(t), 0))
    g = k * t + m + (A @ delta if len(cps) else 0.0)
    return cap / (1 + np.exp(-np.clip(g, -50, 50)))


def _fit_logistic(y, cap, trend, S, spec, sigma, sizes):
    # Growth rate, offset, then changes of the rate.
    P = trend[:, :, [1, 0, *range(2, trend.shape[2])]]
    frac = np.clip(y / cap, 0.05, 0.95)
    z = np.log(frac / (1 - frac))
    p = np.zeros((len(y), P.shape[2]))
    for i, n in enumerate(sizes):
        p[i, :2] = np.linalg.lstsq(P[i, :n, :2], z[i, :n], rcond=None)[0]
    curve = lambda: cap / (1 + np.exp(-np.clip(_times(P, p), -50, 50)))
    St = S.transpose(0, 2, 1)
    StS, lam = St @ S, sigma ** 2 / spec.changepoint_prior
    found, left, bs, tr = np.hstack([p, np.zeros((len(y), S.shape[2]))]), np.arange(len(y)), np.zeros((len(y), S.shape[2])), curve()
    for _ in range(60):
        s = tr / cap
        J = P * (cap * s * (1 - s))[:, :, None]
        Jt = J.transpose(0, 2, 1)
        w = np.hstack([np.full((len(y), 2), 1 / 25), lam / (np.abs(p[:, 2:]) + 1e-4)])
        step = _solve(Jt @ J, w + 1e-6, _times(Jt, y - tr - _times(S, bs)) - w * p)
        p = p + step
        tr = curve()
        bs = _solve(StS, sigma ** 2 / spec.seasonality_prior ** 2, _times(St, y - tr))
        found[left] = np.hstack([p, bs])
        moves = np.max(np.abs(step), axis=1) >= 1e-8
        if not moves.all():
            left, p, bs, tr, y, cap, P, S, St, StS, sigma, lam = (
                a[moves] for a in (left, p, bs, tr, y, cap, P, S, St, StS, sigma, lam))
            if not len(left):
                break
    return found


def predict_components(fit: TrendFit, ds: np.ndarray, regressors: np.ndarray | None = None
                       ) -> dict[str, np.ndarray]:
    """Trend, yearly, weekly and regressor parts and the prediction, in data units."""
    spec = fit.spec
    days = ds.astype("datetime64[D]").astype(float)
    t = (days - fit.t0) / fit.t_scale
    cps = fit.cps
    A = (t[:, None] > cps[None, :]) * (t[:, None] - cps[None, :]) if len(cps) else np.zeros((len(t), 0))
    n_tr = 2 + len(cps)
    seas = _seasons(days, spec)
    n_se = seas.shape[1]
    n_year = n_se - 2 * spec.weekly_order
    regs = np.zeros((len(t), 0)) if regressors is None else np.asarray(regressors, float).reshape(len(t), -1)
    zr = (regs - fit.reg_mean) / fit.reg_std if regs.shape[1] else regs
    b = fit.beta
    if spec.growth == "logistic":
        trend = _logistic_trend(t, cps, b[:n_tr], (fit.cap or fit.y_scale) / fit.y_scale)
    else:
        trend = np.column_stack([np.ones_like(t), t, A]) @ b[:n_tr]
    yearly = seas[:, :n_year] @ b[n_tr:n_tr + n_year]
    weekly = seas[:, n_year:] @ b[n_tr + n_year:n_tr + n_se]
    reg = zr @ b[n_tr + n_se:] if zr.shape[1] else np.zeros(len(t))
    if spec.mode == "multiplicative":
        yearly, weekly, reg = trend * yearly, trend * weekly, trend * reg
    parts = {"trend": trend, "yearly": yearly, "weekly": weekly, "regressor": reg}
    return {name: part * fit.y_scale for name, part in (parts | {"yhat": trend + yearly + weekly + reg}).items()}


def active_changepoints(fit: TrendFit, threshold: float = 0.01) -> list:
    """Changepoint dates whose rate change is not negligible."""
    deltas = fit.beta[2:2 + len(fit.cps)]
    days = fit.t0 + fit.cps * fit.t_scale
    return [np.datetime64(int(round(d)), "D") for d, dl in zip(days, deltas) if abs(dl) > threshold]


def month_ends_after(last: np.datetime64, n: int) -> np.ndarray:
    """The ``n`` month-ends following month-end ``last``."""
    m = last.astype("datetime64[M]")
    starts = m + np.arange(2, n + 2)
    return (starts.astype("datetime64[D]") - 1).astype("datetime64[D]")


def lowess(x: np.ndarray, y: np.ndarray, frac: float = 2 / 3, iterations: int = 3) -> np.ndarray:
    """Robust locally weighted linear regression (Cleveland 1979)."""
    n = len(x)
    if n < 3:
        return np.full(n, float(np.mean(y)) if n else np.nan)
    r = int(np.ceil(frac * n))
    order = np.argsort(x, kind="stable")
    xs, ys = x[order].astype(float), y[order].astype(float)
    fitted = np.zeros(n)
    robust = np.ones(n)
    for it in range(iterations + 1):
        for i in range(n):
            d = np.abs(xs - xs[i])
            idx = np.argsort(d, kind="stable")[:r]
            h = d[idx].max()
            w = np.zeros(n)
            if h > 0:
                u = np.clip(d[idx] / h, 0, 1)
                w[idx] = (1 - u ** 3) ** 3
            else:
                w[idx] = 1.0
            w = w * robust
            sw = w.sum()
            if sw <= 0:
                fitted[i] = ys[i]
                continue
            mx, my = (w * xs).sum() / sw, (w * ys).sum() / sw
            vx = (w * (xs - mx) ** 2).sum()
            if vx > 0:
                b = (w * (xs - mx) * (ys - my)).sum() / vx
                fitted[i] = my + b * (xs[i] - mx)
            else:
                fitted[i] = my
        if it == iterations:
            break
        res = ys - fitted
        s = np.median(np.abs(res))
        if s == 0:
            break
        u = np.clip(res / (6 * s), -1, 1)
        robust = (1 - u ** 2) ** 2
    out = np.empty(n)
    out[order] = fitted
    return out
