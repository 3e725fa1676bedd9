"""Numeric routines run inside Spark tasks on one small group at a time.

Distribution functions and tests work on sums that Spark has aggregated. STL
decomposition and a weekly seasonal ARIMA fit work on the days of one series.
Nothing here touches a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np

# --- distributions -----------------------------------------------------------

# Coefficients of Acklam's rational approximation of the normal quantile.
_PPF_A = [-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02, 1.383577518672690e+02,
          -3.066479806614716e+01, 2.506628277459239e+00]
_PPF_B = [-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02, 6.680131188771972e+01,
          -1.328068155288572e+01]
_PPF_C = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00, -2.549732539343734e+00,
          4.374664141464968e+00, 2.938163982698783e+00]
_PPF_D = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00, 3.754408661907416e+00]


def norm_sf(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2.0))


def norm_cdf(z: float) -> float:
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    """Standard normal quantile: Acklam's approximation refined by one Halley step."""
    if p <= 0.0:
        return -math.inf
    if p >= 1.0:
        return math.inf
    lo = 0.02425
    if p < lo:
        q = math.sqrt(-2 * math.log(p))
        x = ((((((_PPF_C[0] * q + _PPF_C[1]) * q + _PPF_C[2]) * q + _PPF_C[3]) * q + _PPF_C[4]) * q + _PPF_C[5])
             / ((((_PPF_D[0] * q + _PPF_D[1]) * q + _PPF_D[2]) * q + _PPF_D[3]) * q + 1))
    elif p <= 1 - lo:
        q = p - 0.5
        r = q * q
        x = ((((((_PPF_A[0] * r + _PPF_A[1]) * r + _PPF_A[2]) * r + _PPF_A[3]) * r + _PPF_A[4]) * r + _PPF_A[5]) * q
             / (((((_PPF_B[0] * r + _PPF_B[1]) * r + _PPF_B[2]) * r + _PPF_B[3]) * r + _PPF_B[4]) * r + 1))
    else:
        q = math.sqrt(-2 * math.log(1 - p))
        x = -((((((_PPF_C[0] * q + _PPF_C[1]) * q + _PPF_C[2]) * q + _PPF_C[3]) * q + _PPF_C[4]) * q + _PPF_C[5])
              / ((((_PPF_D[0] * q + _PPF_D[1]) * q + _PPF_D[2]) * q + _PPF_D[3]) * q + 1))
    e = norm_cdf(x) - p
    u = e * math.sqrt(2 * math.pi) * math.exp(x * x / 2)
    return x - u / (1 + x * u / 2)


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-15
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_sf(t: float, df: float) -> float:
    """P(T >= t) for Student's t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0 if t > 0 else 1.0
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return tail if t > 0 else 1.0 - tail


def f_sf(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


# --- tests on one sample of paired differences -------------------------------

# Polynomial coefficients of Royston's Shapiro–Wilk approximation (AS R94):
# c1, c2 for the two largest weights; c3, c4 (n <= 11) and c5, c6 (n > 11)
# for the mean and log standard deviation of the normalised statistic; g for
# the n <= 11 bound.
SW_C1 = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_C2 = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_C3 = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_C4 = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_C5 = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_C6 = [-0.4803, -0.082676, 0.0030302]
SW_G = [-2.273, 0.459]


def _poly(coef, x):
    return sum(c * x ** k for k, c in enumerate(coef))


def shapiro_wilk(n: int, spread: float, outer: float, inner: float, quantiles: float, fit: float) -> tuple[float | None, float | None]:
    """(W, p) of the Shapiro–Wilk test for 3 <= n <= 5000 values; (None, None) otherwise or for constant data.

    ``spread`` is the sum of squared deviations from the mean, ``outer`` the
    largest less the smallest value and ``inner`` the same of the second ones.
    With the normal quantile m of each value's place, ``quantiles`` is the sum
    of m * m and ``fit`` that of m * value.
    """
    if n < 3 or n > 5000 or not spread or outer <= 0:
        return None, None
    if n == 3:
        numerator = math.sqrt(0.5) * outer
    else:
        size, rsn = math.sqrt(quantiles), 1.0 / math.sqrt(n)
        # The values at both ends have weights of their own; the rest share what is left by their quantiles.
        ends = [(norm_ppf((n - k - 0.375) / (n + 0.25)), coef, gap)
                for k, coef, gap in ((0, SW_C1, outer), (1, SW_C2, inner))][:2 if n > 5 else 1]
        weights = [_poly(coef, rsn) + m / size for m, coef, _ in ends]
        scale = math.sqrt((quantiles - 2 * sum(m * m for m, _, _ in ends)) / (1 - 2 * sum(a * a for a in weights)))
        numerator = (sum(a * gap for a, (_, _, gap) in zip(weights, ends))
                     + (fit - sum(m * gap for m, _, gap in ends)) / scale)
    w = numerator ** 2 / spread
    w = min(w, 1.0)
    if n == 3:
        p = (6.0 / math.pi) * (math.asin(math.sqrt(w)) - math.pi / 3.0)
        return w, max(p, 0.0)
    y = math.log(1.0 - w) if w < 1.0 else -math.inf
    if n <= 11:
        gamma = _poly(SW_G, n)
        if y >= gamma:
            return w, 1e-99
        y = -math.log(gamma - y)
        mean, sd = _poly(SW_C3, n), math.exp(_poly(SW_C4, n))
    else:
        ln = math.log(n)
        mean, sd = _poly(SW_C5, ln), math.exp(_poly(SW_C6, ln))
    if math.isinf(y):
        return w, 1.0
    return w, norm_sf((y - mean) / sd)


def paired_t(n: int, mean: float, deviation: float | None) -> tuple[float | None, float | None]:
    """(t, P(T >= t)) of the one-sided paired t-test on n differences with this mean and sample deviation."""
    if n < 2 or not deviation:
        return None, None
    t = mean / (deviation / math.sqrt(n))
    return t, t_sf(t, n - 1)


def signed_rank_counts(n: int) -> np.ndarray:
    """Number of subsets of {1..n} with each rank sum 0..n(n+1)/2."""
    counts = np.zeros(n * (n + 1) // 2 + 1, dtype=float)
    counts[0] = 1.0
    for k in range(1, n + 1):
        counts[k:] = counts[k:] + counts[:-k].copy()
    return counts


def signed_rank_p(n: int, w: float, ties: int, exact_max: int = 50) -> float | None:
    """P(W >= w) of the one-sided signed-rank test on n differences other than 0.

    ``w`` is the sum of the ranks of positive ones, and ``ties`` the sum of t**3 - t over each t differences of one size.
    """
    if n == 0:
        return None
    if n <= exact_max and not ties:
        return float(signed_rank_counts(n)[int(math.ceil(w - 1e-9)):].sum() / 2.0 ** n)
    variance = n * (n + 1) * (2 * n + 1) / 24.0 - ties / 48.0
    return norm_sf((w - n * (n + 1) / 4.0) / math.sqrt(variance)) if variance > 0 else None


# --- STL decomposition ---------------------------------------------------------

@lru_cache(maxsize=64)
def _windows(n: int, span: int, period: int, beyond: int) -> tuple[np.ndarray, ...]:
    """What local fits of the cycle-subseries of ``n`` values need and their values don't change.

    Every point of a subseries is fitted, and ``beyond`` points before and after it. Returned for each point: its
    position x in its subseries (from 1), the positions j in its window, where these values are, their weights by
    distance, whether a line can be fitted, the least spread for it, and where the point's own or nearest value is.
    """
    points = np.arange(n + 2 * beyond * period)
    phase, x = points % period, points // period + 1 - beyond
    k = (n - phase + period - 1) // period
    width = np.minimum(span, k)
    left = np.clip(x - (span + 1) // 2 + 1, 1, np.maximum(k - span + 1, 1))
    h = np.maximum(x - left, left + width - 1 - x) + np.where(span > k, (span - k) // 2, 0)
    j = left[:, None] + np.arange(min(span, width.max()))
    r, hh = np.abs(j - x[:, None]).astype(float), h[:, None].astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        w = np.where(r <= 0.999 * hh, np.where(r <= 0.001 * hh, 1.0, (1.0 - (r / hh) ** 3) ** 3), 0.0)
    w = np.where(j < (left + width)[:, None], w, 0.0)
    at = np.minimum((j - 1) * period + phase[:, None], n - 1)
    return x, j, at, w, h > 0, 0.001 * np.maximum(k - 1, 0), np.minimum((np.clip(x, 1, np.maximum(k, 1)) - 1) * period + phase, n - 1)


def _loess(n: int, span: int, degree: int, rw: np.ndarray | None, period: int = 1, beyond: int = 0) -> Callable[[np.ndarray], np.ndarray]:
    """The loess smooth of each cycle-subseries of ``n`` values at every point and ``beyond`` points before and after it.

    It is a weighted sum of values, whose weights hold as long as the robustness weights ``rw`` do.
    """
    x, j, at, w, line, least, nearest = _windows(n, span, period, beyond)
    if rw is not None:
        w = w * rw[at]
    total = w.sum(axis=1)
    ok = total > 0
    w = np.where(ok[:, None], w / np.where(ok, total, 1.0)[:, None], 0.0)
    if degree > 0:
        a = (w * j).sum(axis=1)
        away = j - a[:, None]
        c = (w * away ** 2).sum(axis=1)
        use = line & (np.sqrt(c) > least)
        b = np.where(use, (x - a) / np.where(use, c, 1.0), 0.0)
        w = w * (b[:, None] * away + 1.0)

    def smooth(y: np.ndarray) -> np.ndarray:
        fit = np.where(ok, (w * y[at]).sum(axis=1), y[nearest])
        if beyond:  # where no value counts before or after the series, its first or last fit is repeated
            fit[:period] = np.where(ok[:period], fit[:period], fit[period:2 * period])
            fit[-period:] = np.where(ok[-period:], fit[-period:], fit[-2 * period:-period])
        return fit

    return smooth


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[length:] - c[:-length]) / length


def stl(y, period: int = 7, seasonal: int = 7, trend: int = 15, low_pass: int = 9, degree: int = 1,
        inner: int = 2, outer: int = 15) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Robust STL of a gap-free series: (trend, seasonal, residual).

    Each pass smooths the cycle-subseries, removes their low-pass part and
    smooths the deseasonalised series for the trend; after every pass but the
    last, bisquare robustness weights from the residuals reweight the fits.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    trend_part = np.zeros(n)
    season = np.zeros(n)
    rw = None
    smooth_low = _loess(n, low_pass, degree, None)
    for k in range(outer + 1):
        smooth_cycle, smooth_trend = _loess(n, seasonal, degree, rw, period, beyond=1), _loess(n, trend, degree, rw)
        for _ in range(inner):
            cycle = smooth_cycle(y - trend_part)
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            low = smooth_low(low)
            season = cycle[period:period + n] - low
            trend_part = smooth_trend(y - season)
        if k == outer:
            break
        resid = np.abs(y - trend_part - season)
        cmad = 6.0 * float(np.median(resid))
        with np.errstate(divide="ignore", invalid="ignore"):
            rw = np.where(resid <= 0.001 * cmad, 1.0,
                          np.where(resid <= 0.999 * cmad, (1.0 - (resid / cmad) ** 2) ** 2, 0.0))
    return trend_part, season, y - trend_part - season


# --- weekly seasonal ARIMA(1,1,1)(1,0,1,7) ------------------------------------

def _without_echo(u: np.ndarray, factor: float, lag: int) -> np.ndarray:
    """The series e with e[t] + factor * e[t - lag] = u[t], zero before its start.

    1 / (1 - x) is (1 + x)(1 + x**2)(1 + x**4)..., so a few sums of whole arrays do for any length.
    """
    e, power = u.copy(), -factor
    while lag < len(e) and abs(power) > 1e-20:
        e[lag:] += power * e[:-lag]
        lag, power = 2 * lag, power * power
    return e


def _sarima_residuals(z: np.ndarray, phi: float, sphi: float, theta: float, stheta: float, s: int) -> np.ndarray:
    """Conditional residuals of (1 - phi B)(1 - sphi B^s) z = (1 + theta B)(1 + stheta B^s) e, zero start.

    The AR side is a vector expression. The MA side is inverted exactly, one factor after the other.
    """
    n = len(z)
    zp = np.concatenate([np.zeros(s + 1), z])
    u = z - (phi * zp[s:s + n] + sphi * zp[1:1 + n] - phi * sphi * zp[0:n])
    return _without_echo(_without_echo(u, theta, 1), stheta, s)


def _nelder_mead(f, x0: np.ndarray, steps: int = 400, tol: float = 1e-10) -> np.ndarray:
    dim = len(x0)
    simplex = [x0] + [x0 + np.eye(dim)[i] * 0.1 for i in range(dim)]
    values = [f(x) for x in simplex]
    for _ in range(steps):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        if abs(values[-1] - values[0]) <= tol * (abs(values[0]) + tol):
            break
        centroid = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < values[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid)
            fc = f(xc)
            if fc < values[-1]:
                simplex[-1], values[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (x - best) for x in simplex[1:]]
                values = [values[0]] + [f(x) for x in simplex[1:]]
    return simplex[int(np.argmin(values))]


def sarima_forecast(y, horizon: int, s: int = 7) -> np.ndarray:
    """Forecast ``horizon`` steps of ARIMA(1,1,1)(1,0,1,s) fitted by conditional sum of squares.

    Coefficients are kept inside (-1, 1) through a tanh map, so the fitted
    model is stationary and invertible; future shocks are set to zero.
    """
    y = np.asarray(y, dtype=float)
    if len(y) < 2:
        return np.full(horizon, y[-1] if len(y) else np.nan)
    z = np.diff(y)
    burn = min(len(z), s + 1)

    def objective(raw):
        e = _sarima_residuals(z, *np.tanh(raw), s)
        return float(np.dot(e[burn:], e[burn:])) if len(e) > burn else float(np.dot(e, e))

    params = np.tanh(_nelder_mead(objective, np.zeros(4)))
    phi, sphi, theta, stheta = params
    e = _sarima_residuals(z, phi, sphi, theta, stheta, s)
    zz, ee = z.tolist(), e.tolist()
    for _ in range(horizon):
        t = len(zz)
        ar = phi * (zz[t - 1] if t >= 1 else 0.0) + sphi * (zz[t - s] if t >= s else 0.0) \
            - phi * sphi * (zz[t - s - 1] if t >= s + 1 else 0.0)
        ma = theta * (ee[t - 1] if t >= 1 else 0.0) + stheta * (ee[t - s] if t >= s else 0.0) \
            + theta * stheta * (ee[t - s - 1] if t >= s + 1 else 0.0)
        zz.append(ar + ma)
        ee.append(0.0)
    return y[-1] + np.cumsum(zz[len(z):])
