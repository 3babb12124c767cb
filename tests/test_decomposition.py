"""Seasonal-trend decomposition and the seasonal forecast, on made-up series."""

import datetime as dt

import numpy as np
import pytest

from shelfline.operators.decomposition import decompose, local_fit
from shelfline.plans import forecasting, series

SEASON = np.array([30, 10, -5, -20, -15, 0, 25, 40, 5, -10, -25, -35.0])


def line_at(x, xs, ys, weights, span):
    """One local fit by weighted least squares."""
    n = len(xs)
    order = sorted(range(n), key=lambda i: (abs(xs[i] - x), xs[i] if x > xs[n // 2] else -xs[i]))[:span]
    near = range(min(order), max(order) + 1)
    reach = max(abs(xs[i] - x) for i in near) + max(0, span - n) // 2
    w = np.array([(1 - min(1, abs(xs[i] - x) / reach) ** 3) ** 3 * weights[i] if abs(xs[i] - x) <= 0.999 * reach else 0 for i in near])
    design = np.array([[1, xs[i] - x] for i in near])
    root = np.sqrt(w)[:, None]
    return np.linalg.lstsq(design * root, ys[list(near)] * root[:, 0], rcond=None)[0][0]


@pytest.mark.parametrize("n, span, beyond", [(42, 23, 0), (4, 7, 1), (3, 7, 1), (30, 13, 0), (12, 7, 1)])
def test_local_fits_are_weighted_least_squares(n, span, beyond):
    rng = np.random.default_rng(n)
    y, weights = rng.normal(size=n), rng.uniform(0.2, 1, n)
    inner = local_fit(y, span, weights, beyond)
    middle = range(span // 2, n - span // 2) if span < n else range(n)  # elsewhere the window is cut at the ends
    for i in middle:
        assert inner[i + beyond] == pytest.approx(line_at(i, np.arange(n), y, weights, span))
    straight = local_fit(3.0 + 2 * np.arange(n), span, weights, beyond)
    assert straight == pytest.approx(3.0 + 2 * np.arange(-beyond, n + beyond))


def test_outliers_end_up_in_the_remainder():
    t = np.arange(60)
    trend, season = 200 + 3.0 * t, np.tile(SEASON - SEASON.mean(), 5)
    y = trend + season
    y[[17, 40]] += [500, -300]
    got_trend, got_season = decompose(y)
    assert np.abs(got_trend - trend).max() < 0.5 and np.abs(got_season - season).max() < 0.5


def panel(spark, values, start=dt.date(2021, 1, 1)):
    rows = [(sku, dt.date(start.year + k // 12, k % 12 + 1, 1), float(v)) for sku, own in values.items() for k, v in enumerate(own)]
    return spark.createDataFrame(rows, "sku string, month date, qty double")


def test_decomposed_months_add_up_and_strength_tells_seasons_from_noise(spark):
    rng = np.random.default_rng(1)
    values = {"season": 100 + np.tile(SEASON, 4), "noise": rng.normal(100, 10, 48), "flat": [7.0] * 30, "short": [1.0] * 23}
    rows = series.seasonal_decomposition(panel(spark, values)).collect()
    strength = {r.sku: r.strength for r in rows}
    assert strength.keys() == {"season", "noise", "flat"} and len(rows) == 126
    assert all(r.trend + r.seasonal + r.remainder == pytest.approx(r.qty) for r in rows)
    assert strength["season"] > 0.99 and strength["noise"] < 0.9 and strength["flat"] == 0


def test_seasonal_forecast_continues_line_and_season(spark):
    t = np.arange(42)
    y = 300 + 2.0 * t + np.tile(SEASON, 4)[:42]
    y[20] += 900
    history = panel(spark, {"a": y, "short": 10.0 + np.arange(5), "one": [4.0], "other": y})
    skus = spark.createDataFrame([("a",), ("short",), ("one",)], "sku string")
    got = {}
    for r in forecasting.forecast_seasonal(history, skus, dt.date(2024, 7, 1)).collect():
        got.setdefault(r.sku, {})[r.gap] = r.forecast
    assert got.keys() == {"a", "short", "one"}
    want = 300 + 2.0 * np.arange(42, 54) + np.tile(SEASON, 5)[42:54]
    assert [got["a"][k] for k in range(1, 13)] == pytest.approx(want, abs=3)
    assert [got["short"][k] for k in (1, 12)] == pytest.approx([52, 63])
    assert set(got["one"].values()) == {4.0}
