"""Repurchase models, blended scores and the daily snapshot."""

import datetime as dt
import os
import threading
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline.plans import customers, repurchase


def root_of(sf):
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{sf}"


def test_classifier_recovers_planted_signal(spark):
    # Made-up training rows: buyers with short repurchase periods come back.
    rows = [(f"p{i:04d}", float(i % 7 + 1), float((i * 37) % 90), float(i % 11),
             float(i % 5 + 1), 1 if (i * 37) % 90 < 30 else 0) for i in range(400)]
    train = spark.createDataFrame(rows, "phone string, frequency double, repurchase_period_mean double, "
                                        "noise double, price_mean double, label int")
    cv = repurchase.fit_classifier(train, ["frequency", "repurchase_period_mean", "noise", "price_mean"],
                                   ["phone"], trees=10, depth=3)
    report = repurchase.grid_results(spark, cv).collect()
    assert sum(r.chosen for r in report) == 1
    assert max(r.auc_mean for r in report) > 0.9


def test_folds_leave_rows_spread_over_all_tasks(spark):
    rows = spark.range(0, 6000, 1, 6).select("id", (F.col("id") % 10 == 0).cast("int").alias("label"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for rows too many to be sent to every task
    try:
        folds = repurchase.with_folds(rows, ["id"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len({r.task for r in folds}) == 6 and len(folds) == 6000
    for label, n in ((0, 5400), (1, 600)):
        assert sum(r.fold for r in folds if r.label == label) == pytest.approx(n / 2, abs=1)


@pytest.fixture(scope="module")
def run(spark):
    return repurchase._run(spark, root_of("sf0.01"))


def test_fit_report_and_scores(spark, run):
    report = repurchase.grid_results(spark, run.model).collect()
    assert sorted(r.learning_rate for r in report) == [0.01, 0.1]
    assert sum(r.chosen for r in report) == 1
    scores = run.scores
    repeaters = run.rfm.where(F.col("frequency") >= 2).select("phone")
    assert scores.count() == scores.select("phone").distinct().count() == repeaters.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_model_is_fitted_once_per_day(spark, run):
    again = repurchase._run(spark, root_of("sf0.01"))
    assert list(again.model.avgMetrics) == list(run.model.avgMetrics)


def test_saved_model_scores_match(spark, run):
    saved = repurchase.run_saved_model_scoring(spark, root_of("sf0.01"))
    assert sorted(saved.collect()) == sorted(run.scores.collect())


def test_blend_laws(run):
    blend = run.blend
    assert blend.where(F.col("score") < F.col("overall_score")).count() == 0
    assert blend.where((F.col("score") >= 0.5) != (F.col("flag") == 1)).count() == 0
    assert blend.where(F.col("seasonal_score").isNull()
                       & (F.col("score") != F.col("overall_score"))).count() == 0


def test_snapshot_partition_is_replaced(spark, run):
    snap = run.snapshot
    phones = run.rfm.select("phone")
    assert snap.count() == snap.select("phone").distinct().count() == phones.count()
    assert snap.where(F.col("score").isNull() & (F.col("flag") != 0)).count() == 0
    path = f"{run.out_root}/customer_snapshot"
    n = snap.count()
    rows = snap.drop("assess_date").checkpoint()
    other = dt.date(2024, 6, 30)
    repurchase.write_snapshot(rows.withColumn("assess_date", F.lit(other)), path, other)
    again = repurchase.write_snapshot(rows.withColumn("assess_date", F.lit(run.as_of)), path, run.as_of)
    assert again.count() == n
    table = spark.read.parquet(path)
    assert {r.assess_date for r in table.select("assess_date").distinct().collect()} == {other, run.as_of}


def test_bgnbd_scores_are_capped(spark):
    scores = repurchase.bgnbd_scores(customers.rfm(customers.order_rows(spark, root_of("sf0.01"))))
    assert scores.where((F.col("score") > 1) | (F.col("score") < 0)
                        | (F.col("score") > F.col("expected"))).count() == 0


def test_models_of_one_day_are_fitted_side_by_side(spark, monkeypatch, tmp_path):
    lines = spark.createDataFrame(  # made-up purchases
        [("store", f"r{k}", 1, "A", f"09{k % 5:08d}", dt.date(2023, 1 + k % 12, 5), Decimal(1), Decimal(10)) for k in range(60)],
        "channel string, source_ref string, line_no int, sku string, phone string, order_date date, "
        "quantity decimal(18,3), amount decimal(18,3)")
    both = threading.Barrier(2, timeout=60)  # only opens when two fits have begun

    def fit(name, rows, make):
        both.wait()
        raise LookupError(name)
    monkeypatch.setattr(repurchase, "fit_once", fit)
    with pytest.raises(LookupError):
        repurchase.ScoringRun(spark, None, str(tmp_path), order_table=lines).blend


def test_expected_purchases_are_read_from_kept_features(spark):
    # Made-up customers; a missing phone and a repeated one keep their rows.
    rows = [(None, 3, 200, 900), ("0912345678", 3, 200, 900), ("0912345678", 3, 200, 900), ("0987654321", 1, 0, 10)]
    features = spark.createDataFrame(rows, "phone string, frequency long, span int, T int").groupBy("phone", "frequency", "span", "T").count()
    features = features.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))))
    scores = repurchase.bgnbd_scores(features)
    assert "Aggregate" not in scores._jdf.queryExecution().optimizedPlan().toString()
    got = scores.collect()
    assert sorted(r.phone or "" for r in got) == ["", "0912345678", "0912345678", "0987654321"]
    assert len({r.expected for r in got if r.phone != "0987654321"}) == 1


def test_training_set_reads_the_source_tables_once(spark):
    rows = customers.run_repurchase_training_set(spark, root_of("sf0.01"))
    assert "parquet" not in rows._jdf.queryExecution().optimizedPlan().toString()
    lines = customers.order_rows(spark, root_of("sf0.01"))
    want = customers.repurchase_training_set(customers.repeat_buyer_lines(lines))
    assert rows.count() and sorted(map(str, rows.collect())) == sorted(map(str, want.collect()))
