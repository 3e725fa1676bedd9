import numpy as np
import pytest

from powerpanel.functions import stats


def test_distribution_tails():
    assert stats.norm_ppf(0.975) == pytest.approx(1.959963984540054, abs=1e-12)
    assert stats.norm_ppf(0.5) == pytest.approx(0.0, abs=1e-15)
    for p in (1e-6, 0.01, 0.3, 0.9, 0.999):
        assert stats.norm_cdf(stats.norm_ppf(p)) == pytest.approx(p, rel=1e-10)
    assert stats.t_sf(2.0, 10) == pytest.approx(0.036694017385370, rel=1e-9)
    assert stats.t_sf(-2.0, 10) == pytest.approx(1 - 0.036694017385370, rel=1e-9)
    assert stats.f_sf(4.0, 1, 10) == pytest.approx(2 * stats.t_sf(2.0, 10), rel=1e-9)


def test_signed_rank_counts():
    counts = stats.signed_rank_counts(31)
    assert counts[305:].sum() / 2 ** 31 == pytest.approx(0.1362, abs=5e-5)
    assert stats.signed_rank_p(2, 3, 0) == 0.25 and stats.signed_rank_p(0, 0, 0) is None


def _recursive_residuals(z, phi, sphi, theta, stheta, s):
    e = [0.0] * len(z)
    for t in range(len(z)):
        ar = phi * (z[t - 1] if t >= 1 else 0) + sphi * (z[t - s] if t >= s else 0) \
            - phi * sphi * (z[t - s - 1] if t > s else 0)
        ma = theta * (e[t - 1] if t >= 1 else 0) + stheta * (e[t - s] if t >= s else 0) \
            + theta * stheta * (e[t - s - 1] if t > s else 0)
        e[t] = z[t] - ar - ma
    return np.array(e)


def test_sarima_residual_filter_equals_recursion():
    z = np.random.default_rng(3).normal(size=300)
    fast = stats._sarima_residuals(z, 0.4, -0.3, 0.5, 0.6, 7)
    assert np.allclose(fast, _recursive_residuals(z, 0.4, -0.3, 0.5, 0.6, 7), atol=1e-10)


def test_sarima_forecast_follows_weekly_pattern():
    days = np.arange(400)
    y = 100 + 0.05 * days + 10 * np.sin(2 * np.pi * days / 7)
    f = stats.sarima_forecast(y[:370], 30)
    assert len(f) == 30
    assert np.mean(np.abs(f - y[370:])) < 3.0


def test_stl_parts_add_up_and_find_the_trend():
    days = np.arange(364)
    noise = np.random.default_rng(11).normal(0, 1, len(days))
    y = 50 + 0.2 * days + 8 * np.sin(2 * np.pi * days / 7) + noise
    y[100] += 200
    trend, seasonal, resid = stats.stl(y)
    assert np.allclose(trend + seasonal + resid, y)
    assert np.polyfit(days, trend, 1)[0] == pytest.approx(0.2, rel=0.02)
    assert abs(resid[100]) > 150


def test_long_series_are_fitted_with_few_array_steps(monkeypatch):
    days = np.arange(400)
    y = 200 + days / 10 + 10 * np.sin(days * 2 * np.pi / 7)
    built = []
    own = stats._loess
    monkeypatch.setattr(stats, "_loess", lambda *a, **b: built.append(a) or own(*a, **b))
    trend, season, rest = stats.stl(y)
    assert len(built) == 1 + 2 * 16  # smoothing weights once for each set of robustness weights
    assert np.allclose(trend + season + rest, y)


def test_echoes_are_taken_out_exactly():
    e = stats._without_echo(np.array([1.0, 0, 0, 0, 0, 2]), 0.5, 2)
    assert np.allclose(e, [1, 0, -0.5, 0, 0.25, 2])
