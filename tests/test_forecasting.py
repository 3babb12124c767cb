"""The pooled forecast model and what is built on it, on made-up series."""

import datetime as dt

import numpy as np
import pytest

from shelfline.plans import forecasting

START = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def panel(spark):
    """Three years of products that each sell the same every month, or by season."""
    season = np.array([0, 0, 0, 10, 20, 40, 60, 40, 20, 10, 0, 0.0])
    levels = {f"flat {level}": np.full(36, float(level)) for level in range(20, 140, 20)}
    levels |= {f"season {level}": level + np.tile(season, 3) for level in range(30, 150, 20)}
    levels["new"] = np.array([8.0, 10, 12])
    rows = [(sku, dt.date(2021 + (36 - len(y) + k) // 12, (36 - len(y) + k) % 12 + 1, 1), float(v))
            for sku, y in levels.items() for k, v in enumerate(y)]
    return spark.createDataFrame(rows, "sku string, month date, qty double")


@pytest.fixture(scope="module")
def trained(panel):
    rows = forecasting.model_training_rows(panel)
    return rows, forecasting.fit_forecast_model(rows, max_trees=12, patience=3)


def test_learning_curve_ends_at_the_fitted_model(trained):
    rows, model = trained
    curve = forecasting.learning_curve(rows, max_trees=12, patience=3).collect()
    last = max(r.round for r in curve)
    assert sorted((r.round, r.horizon) for r in curve) == [(k, h) for k in range(1, last + 1) for h in range(1, 7)]
    assert all(r.rmse >= r.mae >= 0 for r in curve) and last <= 12
    fitted = {r.horizon: (r.mae, r.rmse) for r in forecasting.holdout_errors(model, rows).collect()}
    kept = {r.horizon: (r.mae, r.rmse) for r in curve if r.kept}
    assert kept.keys() == fitted.keys()
    for horizon, errors in kept.items():
        assert errors == pytest.approx(fitted[horizon])
    assert forecasting.learning_curve(rows.where("not holdout")).count() == 0


def test_recursive_forecast_keeps_levels(panel, trained):
    skus = panel.where("sku != 'new'").select("sku").distinct()
    got = {}
    for r in forecasting.forecast_recursive(panel, trained[1], skus, START).collect():
        got.setdefault(r.sku, {})[r.month] = r.forecast
    assert all(len(months) == 12 and min(months) == START and max(months) == dt.date(2024, 12, 1) for months in got.values())
    for level in range(20, 140, 20):
        assert list(got[f"flat {level}"].values()) == pytest.approx([level] * 12)  # clamped to the only value ever seen
    for level in range(30, 150, 20):
        assert all(level - 1e-6 <= v <= level + 60 + 1e-6 for v in got[f"season {level}"].values())


def test_each_product_is_forecast_by_its_route(spark, panel, trained):
    products = spark.createDataFrame([("season 30", True), ("flat 20", None), ("new", False)], "sku string, is_seasonal boolean")
    rows = forecasting.forecast_route(panel, products, trained[1], START).collect()
    method = {r.sku: r.method for r in rows}
    assert method["season 30"] == "seasonal" and method["flat 20"] == "model" and method["new"] == "mean"
    assert len(rows) == 12 * len(method) == 12 * 13
    assert {r.forecast for r in rows if r.sku == "new"} == {10.0}
    july = {r.month.month: r.forecast for r in rows if r.sku == "season 30"}
    assert july[7] == pytest.approx(90, abs=2) and july[1] == pytest.approx(30, abs=2)


def test_sequence_forecast_stays_at_a_constant_level(panel):
    flat = panel.where("sku like 'flat%'")
    rows = forecasting.forecast_sequence(flat, steps=3, start=START, trees=2).collect()
    assert len(rows) == 18
    assert all(r.forecast == pytest.approx(float(r.sku.split()[1])) for r in rows)
