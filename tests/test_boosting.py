"""Boosted trees on made-up rows with known answers."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfline.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    x = F.col("id") % 10
    return spark.range(2000).select(
        x.cast("double").alias("x"), F.when(F.col("id") % 3 > 0, F.col("id") % 7).cast("double").alias("gaps"),
        F.when(x < 4, 1.0).otherwise(5.0).alias("label"), (F.col("id") % 2).cast("int").alias("fold"))


def test_models_of_a_search_equal_those_fitted_alone(spark, rows, tmp_path):
    search = [boosting.Growth(rate, fold) for rate in (0.1, 0.5) for fold in (0, None)]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("search", "")
    together = boosting.fit(rows, ["x", "gaps"], search, 3, 2, fold="fold")
    spark.sparkContext.setJobGroup("", "")
    assert len(jobs.getJobIdsForGroup("search")) < 3 * 2 + 6  # a pass for each level, not for each model
    for growth, model in zip(search, together):
        alone, = boosting.fit(rows, ["x", "gaps"], [growth], 3, 2, fold="fold")
        assert np.allclose(alone.value, model.value) and (alone.feature == model.feature).all()
    model = together[-1]
    model.save(spark, str(tmp_path / "model"))
    for m in (model, boosting.load(spark, str(tmp_path / "model"))):
        assert rows.select(F.max(F.abs(m.predict() - F.col("label")))).first()[0] == pytest.approx(0, abs=1e-6)
    assert model.importances().argmax() == 0


def test_growth_ends_without_improvement(rows):
    noisy = rows.withColumn("label", F.when(F.col("fold") == 0, F.col("label")).otherwise(F.lit(3.0)))
    model, = boosting.fit(noisy, ["x", "gaps"], [boosting.Growth(0.1, 1)], 50, 2, fold="fold", patience=4)
    assert len(model.value) == len(model.errors) == int(np.argmin(model.errors)) + 1 + 4


def test_sums_equal_those_of_single_rows(spark):
    """Three features and weights: the first tree splits where a search over all rows does."""
    data = [(float(k % 5), float(k % 7), float(k % 11), float(k * k % 13), float(k % 3 + 1)) for k in range(700)]
    names = ["a", "b", "c"]
    rows = spark.createDataFrame(data, "a double, b double, c double, label double, w double").repartition(3)
    x = np.array(data)
    for weight in (None, "w"):
        w = x[:, 4] if weight else np.ones(len(x))

        def left_over(f, cut):
            sides = [(x[:, 3][s], w[s]) for s in (x[:, f] <= cut, x[:, f] > cut)]
            return sum((v * (y - np.average(y, weights=v)) ** 2).sum() for y, v in sides)
        best = min((left_over(f, cut), f, cut) for f in range(3) for cut in np.unique(x[:, f])[:-1])
        model, = boosting.fit(rows, names, [boosting.Growth(0.1)], 1, 1, weight=weight)
        assert (model.feature[0, 0], model.cut[0, 0]) == best[1:]
        right = x[:, best[1]] > best[2]
        assert np.allclose(model.value[0], [np.average(x[:, 3][s], weights=w[s]) for s in (~right, right)])


def test_rows_are_worked_on_in_large_blocks(spark):
    rows = spark.range(0, 60_000, 1, 1).select(
        F.col("id").cast("double").alias("x"), F.lit(1.0).alias("_label"), F.lit(0).alias("_fold"))
    sizes = boosting._blocks(rows, ["x"], [np.arange(5.0)], 1, 1).map(lambda b: len(b.label)).collect()
    assert sum(sizes) == 60_000 and max(sizes) >= boosting.BLOCK_ROWS


def test_rows_are_sent_down_a_tree_in_small_numbers():
    rng = np.random.default_rng(5)
    pairs = rng.integers(0, boosting.BINS ** 2, (3, 200_000)).astype(np.uint16)
    feature, cut = rng.integers(0, 6, 31), rng.integers(0, boosting.BINS + 1, 31)
    bins = boosting._bins(pairs)
    assert (bins[::2] * np.uint16(boosting.BINS) + bins[1::2] == pairs).all()
    node = np.zeros(pairs.shape[1], int)
    for _ in range(5):
        node = 2 * node + 1 + (bins[feature[node], np.arange(len(node))] > cut[node])
    assert (boosting._walk(bins, feature, cut, 5) == node - 31).all()
    tracemalloc.start()
    boosting._bins(pairs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * bins.nbytes
