"""Forecasting models fitted to one series (and horizon) inside a grouped pandas stage.

Every model takes training rows ``(x_train, y_train)`` and test regressors ``x_test`` and
returns ``(yhat, lower, upper)`` for the test rows; intervals are 95% where the model
has one and ``None`` otherwise. The methods follow their published definitions but are
written on NumPy, so values will not match other libraries digit for digit.
"""

from __future__ import annotations

import math

import numpy as np

from cosecha.operators import kernels

Z95 = 1.959963984540054


# --- least squares without intercept -------------------------------------------------------

def linear_regression(x_train, y_train, x_test, **_):
    """No-intercept least squares (minimum norm) with a 95% interval for a new point:
    ``yhat -/+ q * s * sqrt(1 + x' pinv(X'X) x)``, ``q`` the t quantile on
    ``n_train - rank`` degrees of freedom."""
    coef, rss, rank = kernels.lstsq_min_norm(x_train, y_train)
    yhat = x_test @ coef
    df = len(y_train) - rank
    if df <= 0:
        return yhat, None, None
    s = math.sqrt(rss / df)
    q = kernels.t_quantile(0.975, df)
    p = np.linalg.pinv(x_train.T @ x_train)
    half = q * s * np.sqrt(1.0 + np.einsum("ij,jk,ik->i", x_test, p, x_test))
    return yhat, yhat - half, yhat + half


# --- additive model: linear trend term plus cyclic penalised splines -----------------------

def _cubic_bspline(u: np.ndarray) -> np.ndarray:
    """Cardinal cubic B-spline supported on [0, 4)."""
    out = np.zeros_like(u)
    a = (u >= 0) & (u < 1)
    b = (u >= 1) & (u < 2)
    c = (u >= 2) & (u < 3)
    d = (u >= 3) & (u < 4)
    out[a] = u[a] ** 3 / 6
    out[b] = (-3 * u[b] ** 3 + 12 * u[b] ** 2 - 12 * u[b] + 4) / 6
    out[c] = (3 * u[c] ** 3 - 24 * u[c] ** 2 + 60 * u[c] - 44) / 6
    out[d] = (4 - u[d]) ** 3 / 6
    return out


def cyclic_basis(v: np.ndarray, lo: float, hi: float, n_splines: int = 20) -> np.ndarray:
    """Periodic cubic B-spline basis of ``n_splines`` functions over ``[lo, hi]``."""
    span = hi - lo if hi > lo else 1.0
    t = (v - lo) / span * n_splines
    cols = [_cubic_bspline(np.mod(t - j, n_splines)) for j in range(n_splines)]
    return np.column_stack(cols)


def _cyclic_penalty(k: int) -> np.ndarray:
    d = np.zeros((k, k))
    for i in range(k):
        d[i, i] = 1
        d[i, (i + 1) % k] = -2
        d[i, (i + 2) % k] = 1
    return d.T @ d


def gam(x_train, y_train, x_test, n_splines: int = 20,
        lambdas=tuple(np.logspace(-3, 3, 11)), **_):
    """Intercept, a linear term in the first feature (the trend) and a cyclic penalised
    spline per further feature; the penalty is chosen from ``lambdas`` by generalised
    cross-validation. Interval: 95% for a new observation from the penalised fit."""
    def design(x):
        parts = [np.ones((len(x), 1)), x[:, :1]]
        for j in range(1, x.shape[1]):
            parts.append(cyclic_basis(x[:, j], lo[j], hi[j], n_splines))
        return np.hstack(parts)

    lo = x_train.min(axis=0)
    hi = x_train.max(axis=0)
    a = design(x_train)
    b = design(x_test)
    n_pen = x_train.shape[1] - 1
    pen = np.zeros((a.shape[1], a.shape[1]))
    block = _cyclic_penalty(n_splines)
    for j in range(n_pen):
        s = 2 + j * n_splines
        pen[s:s + n_splines, s:s + n_splines] = block
    ata, aty = a.T @ a, a.T @ y_train
    n = len(y_train)
    best = None
    for lam in lambdas:
        inv = np.linalg.pinv(ata + lam * pen)
        coef = inv @ aty
        resid = y_train - a @ coef
        edf = float(np.trace(inv @ ata))
        gcv = n * float(resid @ resid) / max(n - edf, 1e-9) ** 2
        if best is None or gcv < best[0]:
            best = (gcv, coef, inv, float(resid @ resid), edf)
    _, coef, inv, rss, edf = best
    yhat = b @ coef
    sigma = math.sqrt(rss / max(n - edf, 1.0))
    half = Z95 * sigma * np.sqrt(1.0 + np.einsum("ij,jk,ik->i", b, inv @ ata @ inv, b))
    return yhat, yhat - half, yhat + half


# --- regression with ARMA(1,1) errors ------------------------------------------------------

def _arma_css(u: np.ndarray, phis: np.ndarray, thetas: np.ndarray):
    """Conditional sum of squares of ARMA(1,1) for every (phi, theta) pair at once."""
    e = np.zeros_like(phis)
    ss = np.zeros_like(phis)
    for t in range(1, len(u)):
        e = u[t] - phis * u[t - 1] - thetas * e
        ss += e * e
    return ss, e


def fit_arma11(u: np.ndarray):
    """ARMA(1,1) by conditional least squares: a coarse grid, then a finer one."""
    grid = np.linspace(-0.95, 0.95, 39)
    phis, thetas = np.meshgrid(grid, grid, indexing="ij")
    phis, thetas = phis.ravel(), thetas.ravel()
    ss, _ = _arma_css(u, phis, thetas)
    i = int(np.argmin(ss))
    fine = np.linspace(-0.05, 0.05, 21)
    p2, t2 = np.meshgrid(np.clip(phis[i] + fine, -0.99, 0.99),
                         np.clip(thetas[i] + fine, -0.99, 0.99), indexing="ij")
    p2, t2 = p2.ravel(), t2.ravel()
    ss2, e2 = _arma_css(u, p2, t2)
    j = int(np.argmin(ss2))
    sigma2 = float(ss2[j]) / max(len(u) - 1, 1)
    return float(p2[j]), float(t2[j]), sigma2, float(e2[j])


def arima(x_train, y_train, x_test, **_):
    """Regression on the features with a constant and ARMA(1,1) errors; the whole test span
    is forecast from the end of training. Interval from the ARMA psi-weights."""
    a = np.hstack([np.ones((len(x_train), 1)), x_train])
    coef, _, _ = kernels.lstsq_min_norm(a, y_train)
    u = y_train - a @ coef
    if len(u) < 3:
        yhat = np.hstack([np.ones((len(x_test), 1)), x_test]) @ coef
        return yhat, None, None
    phi, theta, sigma2, e_last = fit_arma11(u)
    h = np.arange(1, len(x_test) + 1)
    u_fc = phi ** h * u[-1] + phi ** (h - 1) * theta * e_last
    yhat = np.hstack([np.ones((len(x_test), 1)), x_test]) @ coef + u_fc
    psi = np.concatenate([[1.0], (phi + theta) * phi ** np.arange(len(h) - 1)])
    var = sigma2 * np.cumsum(psi ** 2)[: len(h)]
    half = Z95 * np.sqrt(var)
    return yhat, yhat - half, yhat + half


# --- gradient-boosted regression trees ------------------------------------------------------

def _bin_edges(x: np.ndarray, max_bins: int) -> list[np.ndarray]:
    edges = []
    for j in range(x.shape[1]):
        qs = np.unique(np.quantile(x[:, j], np.linspace(0, 1, max_bins + 1)[1:-1]))
        edges.append(qs)
    return edges


def _binned(x: np.ndarray, edges) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, x[:, j], side="right")
                            for j, e in enumerate(edges)]) if x.shape[1] else np.zeros((len(x), 0), int)


def gradient_boosting(x_train, y_train, x_test, n_trees: int = 2000, depth: int = 4,
                      min_split: int = 10, rate: float = 0.01, max_bins: int = 32, **_):
    """Squared-loss gradient boosting from the mean with depth-limited trees on binned
    features (histogram splits); no interval."""
    n, f = x_train.shape
    base = float(np.mean(y_train)) if n else 0.0
    if n == 0 or f == 0:
        return np.full(len(x_test), base), None, None
    edges = _bin_edges(x_train, max_bins)
    nb = max_bins + 1
    # Rows with equal bins go down every tree together, those to forecast too, so each is kept once.
    binned, of = np.unique(np.vstack([_binned(x_train, edges), _binned(x_test, edges)]), axis=0, return_inverse=True)
    of, ahead = of.ravel()[:n], of.ravel()[n:]
    times = np.bincount(of, minlength=len(binned)).astype(float)  # training rows with these bins
    # Histogram cells (bin, node, feature) by level, of each kind of row and of each training row.
    kinds = [np.ascontiguousarray(binned.T * (2 ** level * f) + np.arange(f)[:, None]) for level in range(depth)]
    cells = [kind[:, of] for kind in kinds]
    rows = np.arange(len(binned))
    pred = np.full(len(binned), base)
    each = np.tile(times, f)
    for _ in range(n_trees):
        g = y_train - pred[of]
        weights = np.tile(g, f)
        node = np.zeros(len(binned), dtype=np.int64)
        for level in range(depth):
            n_nodes = 2 ** level
            shift = node * f
            size = nb * n_nodes * f
            c = np.bincount((kinds[level] + shift).ravel(), weights=each, minlength=size).reshape(nb, -1)
            sgrad = np.bincount((cells[level] + shift[of]).ravel(), weights=weights, minlength=size).reshape(nb, -1)
            cnt = c[:, ::f].sum(axis=0)
            tot = np.ascontiguousarray(sgrad[:, ::f].T).sum(axis=1)
            cl = np.cumsum(c, axis=0)[:-1]
            sl = np.cumsum(sgrad, axis=0)[:-1]
            cr = np.repeat(cnt, f) - cl
            sr = np.repeat(tot, f) - sl
            gain = (sl * sl / np.maximum(cl, 1) + sr * sr / np.maximum(cr, 1)
                    - np.repeat(tot ** 2 / np.maximum(cnt, 1), f))
            np.copyto(gain, -1.0, where=cl * cr == 0)
            flat = gain.T.reshape(n_nodes, -1)
            best = np.argmax(flat, axis=1)
            ok = (flat[np.arange(n_nodes), best] > 1e-12) & (cnt >= min_split)
            # A node that isn't split sends all its rows to the left.
            feat, cut = best // (nb - 1), np.where(ok, best % (nb - 1), nb)
            node = node * 2 + (binned[rows, feat[node]] > cut[node])
        sums = np.bincount(node[of], weights=g, minlength=2 ** depth)
        cnts = np.bincount(node, weights=times, minlength=2 ** depth)
        pred += rate * (sums / np.maximum(cnts, 1))[node]
    return pred[ahead], None, None


# --- changepoint trend with optional yearly seasonality and regressors ---------------------

def changepoint_trend(t_train, y_train, t_test, x_train=None, x_test=None, yearly: bool = True,
                      n_changepoints: int = 25, changepoint_range: float = 0.8,
                      changepoint_scale: float = 0.05, fourier_order: int = 10,
                      seasonality_scale: float = 10.0, iterations: int = 30, **_):
    """Piecewise-linear trend with changepoints, yearly Fourier seasonality and extra
    regressors, fitted by maximum a posteriori: a Laplace prior of scale
    ``changepoint_scale`` on slope changes (by iteratively reweighted least squares) and
    Gaussian priors on seasonal and regressor coefficients. ``t`` are day numbers.
    Interval: 95% from the residual scale."""
    scale = float(np.max(np.abs(y_train))) or 1.0
    yy = y_train / scale
    t0 = float(t_train.min())
    span = float(t_train.max() - t0) or 1.0
    s_train = (t_train - t0) / span
    s_test = (t_test - t0) / span
    n = len(yy)
    m = int(np.floor(n * changepoint_range))
    if m > 1 and n_changepoints > 0:
        cp_idx = np.linspace(0, m - 1, n_changepoints + 1).round().astype(int)[1:]
        cps = np.unique(s_train[cp_idx])
    else:
        cps = np.zeros(0)

    def design(s, t, x):
        cols = [np.ones_like(s), s] + [np.maximum(s - c, 0.0) for c in cps]
        if yearly:
            for k in range(1, fourier_order + 1):
                ang = 2 * np.pi * k * t / 365.25
                cols += [np.sin(ang), np.cos(ang)]
        if x is not None and x.shape[1]:
            cols += [x[:, j] for j in range(x.shape[1])]
        return np.column_stack(cols)

    a = design(s_train, t_train, x_train)
    b = design(s_test, t_test, x_test)
    k_cp = len(cps)
    n_rest = a.shape[1] - 2 - k_cp
    sigma2 = float(np.var(yy)) or 1.0
    delta_w = np.full(k_cp, 1.0)
    coef = np.zeros(a.shape[1])
    for _ in range(iterations):
        prior = np.concatenate([np.full(2, 1 / 25.0), delta_w,
                                np.full(n_rest, 1 / seasonality_scale ** 2)])
        coef = np.linalg.solve(a.T @ a / sigma2 + np.diag(prior), a.T @ yy / sigma2)
        resid = yy - a @ coef
        sigma2 = max(float(resid @ resid) / n, 1e-12)
        deltas = np.abs(coef[2:2 + k_cp])
        delta_w = 1.0 / (changepoint_scale * np.maximum(deltas, 1e-6))
    yhat = b @ coef * scale
    half = Z95 * math.sqrt(sigma2) * scale
    return yhat, yhat - half, yhat + half


SHIFTED_MODELS = {
    "linear_regression": linear_regression,
    "gam": gam,
    "arima": arima,
    "gradient_boosting": gradient_boosting,
}
