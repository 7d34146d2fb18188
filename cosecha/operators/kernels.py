"""NumPy kernels run inside grouped pandas stages, one series (or one series and calendar
cycle) per call. Spark partitions and shuffles the groups; these only do the arithmetic
of one group, whose size is bounded by the days of one series.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np

N_BINS = 10


def stable_seed(*parts) -> int:
    """A 64-bit seed from the text of ``parts``; equal on every machine and run."""
    digest = hashlib.blake2b("\x1f".join(map(str, parts)).encode("utf-8"), digest_size=8)
    return int.from_bytes(digest.digest(), "little")


def bin_ids(y: np.ndarray, lo: float, hi: float, n_bins: int = N_BINS) -> np.ndarray:
    """Equal-width bins 0..n_bins-1 over ``[lo, hi]``; the top edge joins the last bin and
    a zero range puts everything in bin 0. Edges are ``lo + k * (hi - lo) / n_bins`` and
    values are placed against them exactly, as NumPy's histogram does."""
    if not hi > lo:
        return np.zeros(len(y), dtype=np.int64)
    width = (hi - lo) / n_bins
    idx = np.floor((y - lo) / width).astype(np.int64)
    idx = np.clip(idx, 0, n_bins - 1)
    edges = lo + np.arange(n_bins + 1) * width
    idx = np.where(y < edges[idx], idx - 1, idx)
    up = (y >= edges[np.minimum(idx + 1, n_bins)]) & (idx != n_bins - 1)
    idx = np.where(up, idx + 1, idx)
    return np.clip(idx, 0, n_bins - 1)


def max_js_distance(prob: np.ndarray) -> np.ndarray:
    """Largest base-2 Jensen-Shannon distance between rows of ``prob``.

    ``prob`` has shape ``(..., labels, bins)``; the result drops the last two axes.
    ``0 log 0`` counts as 0.
    """
    p = prob[..., :, None, :]
    q = prob[..., None, :, :]
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        kp = np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(m > 0, m, 1)), 0.0)
        kq = np.where(q > 0, q * np.log2(np.where(q > 0, q, 1) / np.where(m > 0, m, 1)), 0.0)
    js = (kp.sum(-1) + kq.sum(-1)) / 2
    dist = np.sqrt(np.clip(js, 0.0, None))
    return dist.max(axis=(-1, -2))


def _xlog2x(a: np.ndarray) -> np.ndarray:
    return a * np.log2(np.where(a > 0, a, 1.0))


def reach_js_distance(prob: np.ndarray, pooled: np.ndarray, distance: float) -> np.ndarray:
    """Which resamples of ``prob`` (resamples, labels, bins) have two labels at least
    ``distance`` apart, by the base-2 Jensen-Shannon distance.

    The distance is a metric, so two labels are no further apart than the sum of their distances
    from ``pooled``, the distribution of all days. Only pairs whose sum reaches ``distance`` are
    compared, through entropies: ``JS(p, q) = H((p + q) / 2) - (H(p) + H(q)) / 2``.
    """
    def apart(p, hp, q, hq):
        return np.sqrt(np.clip(-_xlog2x((p + q) / 2).sum(-1) - (hp + hq) / 2, 0.0, None))

    h = -_xlog2x(prob).sum(-1)
    off = apart(prob, h, pooled, -_xlog2x(pooled).sum(-1))
    i, j = np.triu_indices(prob.shape[1], 1)
    sample, pair = np.nonzero(off[:, i] + off[:, j] >= distance - 1e-6)  # rounding near zero is below this
    one, other = (sample, i[pair]), (sample, j[pair])
    reached = np.zeros(len(prob), dtype=bool)
    reached[sample[apart(prob[one], h[one], prob[other], h[other]) >= distance]] = True
    return reached


def label_probabilities(labels: np.ndarray, bins: np.ndarray, n_labels: int,
                        n_bins: int = N_BINS) -> np.ndarray:
    """Share of each label's days in each bin: shape ``(n_labels, n_bins)``."""
    counts = np.bincount(labels * n_bins + bins, minlength=n_labels * n_bins)
    counts = counts.reshape(n_labels, n_bins).astype(float)
    return counts / counts.sum(axis=1, keepdims=True)


def permutation_test(labels: np.ndarray, y: np.ndarray, resamples: int, seed: int,
                     chunk: int = 50) -> tuple[float, float]:
    """One-sided permutation test of the largest Jensen-Shannon distance between labels.

    ``labels`` are dense indices 0..L-1 of kept labels (each with at least two days).
    Values are binned once on their pooled range; each resample shuffles the bin ids over
    the days, keeping each label's number of days. Returns ``(statistic, p_value)`` with
    ``p = (1 + #(resampled >= observed)) / (resamples + 1)``.
    """
    n_labels = int(labels.max()) + 1 if len(labels) else 0
    if n_labels < 2:
        return 0.0, 1.0
    lo, hi = float(np.min(y)), float(np.max(y))
    if not hi > lo:
        return 0.0, 1.0
    bins = bin_ids(y, lo, hi)
    observed = float(max_js_distance(label_probabilities(labels, bins, n_labels)))
    rng = np.random.default_rng(seed)
    days = np.bincount(labels, minlength=n_labels).astype(float)
    pooled = np.bincount(bins, minlength=N_BINS) / len(bins)
    cells = (np.arange(min(chunk, resamples))[:, None] * n_labels + labels) * N_BINS
    hits = 0
    done = 0
    while done < resamples:
        r = min(chunk, resamples - done)
        shuffled = rng.permuted(np.tile(bins, (r, 1)), axis=1)
        shuffled += cells[:r]
        counts = np.bincount(shuffled.ravel(), minlength=r * n_labels * N_BINS).reshape(
            r, n_labels, N_BINS)
        hits += int(np.sum(reach_js_distance(counts / days[None, :, None], pooled, observed - 1e-7)))
        done += r
    return observed, (1 + hits) / (resamples + 1)


def lstsq_min_norm(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float, int]:
    """Least squares without intercept, minimum-norm when columns are collinear.

    Returns ``(coefficients, residual sum of squares, rank)``.
    """
    if x.shape[1] == 0:
        return np.zeros(0), float(np.sum(y * y)), 0
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    return coef, float(resid @ resid), int(rank)


# --- Student t distribution ---------------------------------------------------------------

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(60)


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of a Student t statistic with ``df`` degrees of freedom.

    With ``t = sqrt(df) * tan(a)`` the density becomes ``cos(a) ** (df - 1)``, whose tail is
    integrated by Gauss-Legendre quadrature in pieces over which it falls by a fixed factor.
    """
    if math.isnan(t) or df <= 0:
        return float("nan")
    start, power = math.atan2(abs(t), math.sqrt(df)), df - 1.0
    whole = math.sqrt(math.pi) * math.exp(math.lgamma(df / 2) - math.lgamma((df + 1) / 2)) / 2
    area, end = 0.0, math.pi / 2
    while start < end - 1e-15:
        stop = min(end, math.acos(math.cos(start) * math.exp(-4 / power)) if power > 0 else end)
        if end - stop < 1e-3 * (end - start):
            stop = end
        angles = start + (stop - start) * (_NODES + 1) / 2
        piece = float(_WEIGHTS @ np.maximum(np.cos(angles), 0.0) ** power) * (stop - start) / 2
        area += piece
        if piece <= 1e-17 * area:
            break
        start = stop
    return min(area / whole, 1.0)


def t_quantile(prob: float, df: float) -> float:
    """Quantile of the Student t distribution (``prob`` above 0.5), by bisection."""
    if df <= 0:
        return float("nan")
    target = 2.0 * (1.0 - prob)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def pearson_p_value(r: float, n: int) -> float:
    """Two-sided p-value of a Pearson correlation ``r`` over ``n`` points."""
    if r is None or math.isnan(r) or n < 2:
        return float("nan")
    if abs(r) >= 1.0 or n == 2:  # two points always lie on a line
        return 0.0
    t = r * math.sqrt((n - 2) / (1.0 - r * r))
    return t_two_sided_p(t, n - 2)


# --- LOWESS (Cleveland 1979): local lines with tricube weights and bisquare robustness ---

def evenly_spaced(x: np.ndarray) -> bool:
    """Whether sorted ``x`` rises by the same step everywhere, as the days of a dense series do."""
    steps = np.diff(x)
    return len(steps) > 0 and steps[0] > 0 and bool(np.all(steps == steps[0]))


def _even_windows(x: np.ndarray, k: int, moments: np.ndarray):
    """Window widths of evenly spaced ``x`` and the function that sums weighted ``moments``.

    All inner points have the same weights, and those of the last points mirror those of the
    first, so only the first points need a matrix.
    """
    n, half = len(x), k // 2
    place = np.arange(n)
    wide = np.maximum(half, k - 1 - np.minimum(place, n - 1 - place))
    inner = (1.0 - (np.abs(np.arange(1 - half, half)) / half) ** 3) ** 3
    edge = k - 1 - half
    if edge:
        cubes = np.abs(np.arange(1 - edge, k - 1)).astype(float) ** 3
        w = np.lib.stride_tricks.sliding_window_view(cubes, k - 1)[::-1] * (-1.0 / wide[:edge, None].astype(float) ** 3)
        w += 1.0
        square = w * w
        w *= square

    def weighted_sums(robust):
        rm = robust[:, None] * moments
        out = np.empty((n, moments.shape[1]))
        for column, values in enumerate(np.ascontiguousarray(rm[edge - half + 1:n - edge + half - 1].T)):
            out[edge:n - edge, column] = np.correlate(values, inner, "valid")
        if edge:
            ends = w @ np.hstack([rm[:k - 1], rm[::-1][:k - 1]])
            out[:edge], out[n - edge:] = ends[:, :rm.shape[1]], ends[::-1, rm.shape[1]:]
        return out

    return wide * (x[1] - x[0]), weighted_sums


def _uneven_windows(x: np.ndarray, k: int, moments: np.ndarray, block: int, dist3: np.ndarray | None):
    """The same for any sorted ``x``, with the weights of all points in blocks of rows."""
    n = len(x)
    left = np.empty(n, dtype=np.int64)
    lo = 0
    for i in range(n):
        while lo + k < n and x[i] - x[lo] > x[lo + k] - x[i]:
            lo += 1
        left[i] = lo
    h = np.maximum(x - x[left], x[left + k - 1] - x)
    inv_h3 = 1.0 / np.where(h > 0, h, 1.0) ** 3
    # Rows are processed in blocks; a block only needs the columns its windows cover.
    blocks = []
    for a in range(0, n, block):
        b = min(a + block, n)
        c0, c1 = int(left[a]), int(left[b - 1]) + k
        if dist3 is not None:
            d3 = dist3[a:b, c0:c1]
        else:
            d3 = np.abs(x[None, c0:c1] - x[a:b, None]) ** 3
        w = np.clip(1.0 - d3 * inv_h3[a:b, None], 0.0, None)
        blocks.append((a, b, c0, c1, w * w * w))

    def weighted_sums(robust):
        rm = robust[:, None] * moments
        out = np.empty((n, moments.shape[1]))
        for a, b, c0, c1, w in blocks:
            out[a:b] = w @ rm[c0:c1]
        return out

    return h, weighted_sums


def lowess(x: np.ndarray, y: np.ndarray, frac: float, iterations: int = 3,
           block: int = 256, dist3: np.ndarray | None = None) -> np.ndarray:
    """Robust locally weighted linear fit of ``y`` on sorted ``x``.

    Each fit uses the ``k = floor(frac * n)`` points nearest ``x_i`` (ties keep the left
    window), tricube weights on distance over the window's largest distance ``h_i``, and
    after each of ``iterations`` passes bisquare robustness weights from residuals scaled
    by six times their median absolute value.

    Points outside a window lie at least ``h_i`` away, so their tricube weight is zero and
    the weights form a banded matrix ``W``, built once per fit in row blocks that cover
    only their windows' columns; every pass is then one product of ``W`` with the
    robustness-weighted moments ``[1, x, y, x^2, xy]``. ``dist3`` may pass the cubed
    pairwise distances of ``x`` when many fractions are fitted to one series; evenly spaced
    ``x`` needs neither them nor most of ``W``.
    """
    n = len(x)
    if n == 0:
        return np.zeros(0)
    if n < 2:
        return y.astype(float).copy()
    k = min(max(int(math.floor(frac * n + 1e-10)), 2), n)
    xc = x - x.mean()
    moments = np.column_stack([np.ones(n), xc, y, xc * xc, xc * y])
    if evenly_spaced(x):
        h, weighted_sums = _even_windows(x, k, moments)
    else:
        h, weighted_sums = _uneven_windows(x, k, moments, block, dist3)

    robust = np.ones(n)
    fit = y.astype(float).copy()
    for it in range(iterations + 1):
        sums = weighted_sums(robust)
        sw = sums[:, 0]
        with np.errstate(divide="ignore", invalid="ignore"):
            mx = sums[:, 1] / sw
            my = sums[:, 2] / sw
            varx = sums[:, 3] / sw - mx * mx
            cov = sums[:, 4] / sw - mx * my
            slope = np.where(varx > 1e-12 * np.maximum(h, 1.0) ** 2, cov / varx, 0.0)
        fit = np.where(sw > 0, my + slope * (xc - mx), y)
        if it == iterations:
            break
        resid = y - fit
        s = np.median(np.abs(resid))
        if s <= 0:
            break
        r = resid / (6.0 * s)
        robust = np.where(np.abs(r) < 1, (1 - r * r) ** 2, 0.0)
    return fit


def cubed_distances(x: np.ndarray) -> np.ndarray:
    """Cubed pairwise distances of ``x``, shared by the LOWESS fits of one series."""
    return np.abs(x[None, :] - x[:, None]) ** 3


# --- Yeo-Johnson power transform -----------------------------------------------------------

def yeo_johnson(x: np.ndarray, lam: float) -> np.ndarray:
    """The Yeo-Johnson transform of ``x`` with parameter ``lam``."""
    out = np.empty_like(x, dtype=float)
    pos = x >= 0
    if abs(lam) < 1e-12:
        out[pos] = np.log1p(x[pos])
    else:
        out[pos] = (np.power(x[pos] + 1, lam) - 1) / lam
    if abs(lam - 2) < 1e-12:
        out[~pos] = -np.log1p(-x[~pos])
    else:
        out[~pos] = -(np.power(1 - x[~pos], 2 - lam) - 1) / (2 - lam)
    return out


def yeo_johnson_llf(x: np.ndarray, lam: float) -> float:
    """Profile log-likelihood of ``lam`` for normally distributed transformed values."""
    n = len(x)
    psi = yeo_johnson(x, lam)
    var = np.var(psi)
    if not var > 0:
        return -np.inf
    return -n / 2 * math.log(var) + (lam - 1) * float(np.sum(np.sign(x) * np.log1p(np.abs(x))))


def yeo_johnson_fit(x: np.ndarray, lo: float = -8.0, hi: float = 10.0) -> float:
    """Maximum-likelihood lambda: a coarse grid over ``[lo, hi]``, widened while the best
    point lies on its edge, then golden-section refinement around that point."""
    if len(x) < 2 or not np.var(x) > 0:
        return 1.0
    grid = np.arange(lo, hi + 1e-9, 0.25)
    vals = [yeo_johnson_llf(x, g) for g in grid]
    best = int(np.argmax(vals))
    if best in (0, len(grid) - 1) and hi - lo < 500:
        width = hi - lo
        return yeo_johnson_fit(x, lo - width * (best == 0), hi + width * (best > 0))
    a = grid[max(best - 1, 0)]
    b = grid[min(best + 1, len(grid) - 1)]
    g = (math.sqrt(5) - 1) / 2
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = yeo_johnson_llf(x, c), yeo_johnson_llf(x, d)
    for _ in range(80):
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = yeo_johnson_llf(x, c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = yeo_johnson_llf(x, d)
    return (a + b) / 2
