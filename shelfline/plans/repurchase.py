"""Repurchase scoring: boosted-tree classifiers over RFM features, the BG/NBD
purchase model, blended scores, the daily customer snapshot and exports.

Training rows are one per customer (or customer and quarter), so the model
inputs are bounded by the customer count, never by order lines. Cross
validation cuts each label's rows at the quantiles of a hash of their key:
folds are reproducible when a task is retried after an executor is lost, unlike
``rand()``. Scoring is
one pass over all customers.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.operators import bgnbd, boosting
from shelfline.operators.models import fit_once
from shelfline.plans import customers, orders
from shelfline.session import cut_lineage, fresh_location, side_by_side
from shelfline.sources import sinks
from shelfline.sources.tables import Sources

AS_OF = customers.AS_OF
N_DAYS = 120
SEED = 22
RATES = (0.01, 0.1)
FEATURES = ["frequency", "recency", "T", "span", "price_sum", "price_mean",
            "repurchase_period_mean", "store_lines", "web_lines"]
SEASONAL_FEATURES = FEATURES + ["quarter"]

# BG/NBD parameters used for the daily expected-purchase score.
BGNBD_PARAMS = {"r": 0.243, "alpha": 4.414, "a": 0.793, "b": 2.426}


def season_of(as_of: dt.date) -> int:
    """Calendar quarter of the day after ``as_of``: the season being scored."""
    return ((as_of + dt.timedelta(days=1)).month - 1) // 3 + 1


def with_folds(rows: DataFrame, keys: list[str], folds: int = 2, seed: int = SEED) -> DataFrame:
    """``rows`` with a column fold that splits each label's rows evenly.

    Rows are ordered by a hash of their key, and each label is cut at its own
    quantiles, so a rare label is in every fold. The few cuts are sent to every task:
    a shuffle by label would leave all rows to one task for each label.
    """
    # 52 bits, which the quantile's doubles hold exactly
    h = F.shiftright(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), 12)
    cuts = [k / folds for k in range(1, folds)]
    ends = rows.groupBy("label").agg(F.percentile_approx(h, cuts, 1_000_000).alias("_ends"))
    fold = F.size(F.filter("_ends", lambda e: e < h)).cast("int")
    return rows.join(F.broadcast(ends), "label").withColumn("fold", fold).drop("_ends")


def feature_rows(df: DataFrame, features: list[str], keys: list[str]) -> DataFrame:
    """Keys plus features as doubles; a key that is also a feature appears once."""
    return df.select(*[k for k in keys if k not in features],
                     *[F.col(c).cast("double").alias(c) for c in features])


@dataclass(frozen=True)
class GridSearch:
    """Mean and deviation of each rate's fold AUC, and the model of the best rate on all rows."""
    avgMetrics: list[float]
    stdMetrics: list[float]
    bestModel: boosting.Trees


def fit_classifier(train: DataFrame, features: list[str], keys: list[str],
                   rates: tuple[float, ...] = RATES, folds: int = 2, seed: int = SEED,
                   trees: int = 50, depth: int = 5) -> GridSearch:
    """Grid search over learning rates by cross-validated ROC AUC.

    The models of all folds grow together with those on all rows, as that takes
    fewer passes than fitting the best rate afterwards.
    """
    rows = cut_lineage(with_folds(
        feature_rows(train.withColumn("label", F.col("label").cast("double")),
                     features, keys + ["label"]), keys, folds, seed))
    parts = [*range(folds), None]
    models = boosting.fit(rows, features, [boosting.Growth(r, k) for r in rates for k in parts], trees, depth,
                          logistic=True, fold="fold")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", metricName="areaUnderROC")
    areas = np.array([[auc.evaluate(rows.where(F.col("fold") == k).select("label", models[len(parts) * i + k].predict().alias("score")))
                       for k in range(folds)] for i in range(len(rates))])
    means = areas.mean(axis=1)
    return GridSearch(means.tolist(), areas.std(axis=1).tolist(), models[len(parts) * int(means.argmax()) + folds])


def grid_results(spark: SparkSession, cv: GridSearch,
                 rates: tuple[float, ...] = RATES) -> DataFrame:
    """One row per candidate rate: fold AUC mean and std, and the chosen one."""
    best = max(range(len(rates)), key=lambda i: (cv.avgMetrics[i], -i))
    schema = "learning_rate double, auc_mean double, auc_std double, chosen boolean"
    return spark.createDataFrame(
        [(float(r), m, s, i == best) for i, (r, m, s) in enumerate(zip(rates, cv.avgMetrics, cv.stdMetrics))],
        schema)


def feature_importance(spark: SparkSession, model: boosting.Trees) -> DataFrame:
    imp = model.importances()
    total = float(imp.sum()) or 1.0
    return spark.createDataFrame([(f, float(v) / total) for f, v in zip(model.features, imp)],
                                 "feature string, importance double")


def score(model: boosting.Trees, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Class-1 probability per key, rounded to 4 places."""
    return rows.select(*keys, F.round(model.predict(), 4).alias("score"))


def model_path(root: str, version: dt.date) -> str:
    return f"{root}/version={version.isoformat()}"


def score_saved_model(features: DataFrame, model_root: str, version: dt.date,
                      keys: tuple[str, ...] = ("phone",)) -> DataFrame:
    """Score ``features`` with the classifier stored for ``version``.

    Lets a scoring job run on another day or cluster without refitting; the
    stored model names its features, so only those columns are needed.
    """
    return score(boosting.load(features.sparkSession, model_path(model_root, version)), features, list(keys))


def last_season_start(as_of: dt.date, quarter: int) -> dt.date:
    """First day of the latest such quarter that was over by ``as_of``."""
    start = dt.date(as_of.year, 3 * quarter - 2, 1)
    over = dt.date(as_of.year + quarter // 4, 3 * quarter % 12 + 1, 1)
    return start if over <= as_of else start.replace(year=start.year - 1)


def seasonal_training_set(lines: DataFrame, start: dt.date = customers.WINDOW_START,
                          as_of: dt.date = AS_OF, anchor: str = "as_of") -> DataFrame:
    """Labelled RFM rows per (phone, quarter).

    label is 1 when the phone bought in the quarter's latest complete season;
    features use the same quarter's lines of earlier years. The season being
    scored is thus learned from its own season a year before. ``anchor`` is as
    in the overall training set, with the season's start as cutoff.
    """
    seasons = F.array(*(F.lit(last_season_start(as_of, q)) for q in (1, 2, 3, 4)))
    win = (lines.where(customers.in_window(start, as_of)).withColumn("quarter", F.quarter("order_date"))
           .withColumn("cutoff", F.get(seasons, F.col("quarter") - 1)))
    before = F.col("order_date") < F.col("cutoff")
    season = ~before & (F.col("order_date") < F.add_months("cutoff", 3))
    grouped = win.groupBy("phone", "quarter").agg(
        *customers.rfm_aggregates(when=before, with_quantity=False),
        F.max(season.cast("int")).alias("label"), F.first("cutoff").alias("cutoff"))
    measured_from = F.lit(as_of) if anchor == "as_of" else F.col("cutoff")
    return (grouped.where(F.col("_n") > 0)
            .select("phone", "quarter", *customers.rfm_columns(as_of, with_quantity=False, anchor=measured_from),
                    F.col("label").cast("int")).drop("last_date"))


def bgnbd_inputs(rfm: DataFrame) -> DataFrame:
    """Per phone: repeat days x, age at last purchase t_x and age T, in days."""
    return rfm.select("phone", (F.col("frequency") - 1).cast("int").alias("x"),
                      F.col("span").cast("double").alias("t_x"), F.col("T").cast("double").alias("T"))


def bgnbd_scores(rfm: DataFrame, params: dict[str, float] = BGNBD_PARAMS,
                 days: int = N_DAYS) -> DataFrame:
    """Purchases expected per phone within ``days``, and the same capped at 1 as score.

    The model reads its input twice, so the one short row per customer is kept: the
    features would be worked out again from all order lines.
    """
    scored = bgnbd.expected_purchases(cut_lineage(bgnbd_inputs(rfm)), params["r"], params["alpha"],
                                      params["a"], params["b"], float(days))
    return scored.select("phone", "expected", F.least(F.col("expected"), F.lit(1.0)).alias("score"))


#: Starts of the quarters whose scores can be held against what customers did next.
BACKTEST_DATES = tuple(dt.date(2022 + q // 4, q % 4 * 3 + 1, 1) for q in range(9))


def repurchase_backtest(lines: DataFrame, dates: tuple[dt.date, ...] = BACKTEST_DATES,
                        start: dt.date = customers.WINDOW_START, days: int = N_DAYS,
                        params: dict[str, float] = BGNBD_PARAMS) -> DataFrame:
    """Expected and actual share of buyers within ``days`` of each date, by score band.

    A date's scores rest on earlier orders only. All dates are read from one aggregate
    over each customer's purchase days.
    """
    day = F.col("order_date")

    def state(date: dt.date) -> Column:
        before, after = day < F.lit(date), day.between(F.lit(date), F.lit(date + dt.timedelta(days=days - 1)))
        return F.struct(F.lit(date).alias("assess_date"), (F.count(F.when(before, 1)) - 1).cast("int").alias("x"),
                        F.max(F.when(before, day)).alias("last"), F.max(after.cast("int")).alias("bought"))

    visits = lines.where(day >= F.lit(start)).select("phone", "order_date").distinct()
    past = (visits.groupBy("phone").agg(F.min("order_date").alias("first"), F.array(*map(state, dates)).alias("states"))
            .select("first", F.explode("states").alias("s")).select("first", "s.*").where("x >= 0")
            .select("assess_date", "bought", "x", F.datediff("last", "first").cast("double").alias("t_x"),
                    F.datediff("assess_date", "first").cast("double").alias("T")))
    # customers with equal histories share a score
    alike = cut_lineage(past.groupBy("assess_date", "x", "t_x", "T")
                        .agg(F.count("*").alias("n"), F.sum("bought").alias("buyers")))
    scored = bgnbd.expected_purchases(alike, params["r"], params["alpha"], params["a"], params["b"], float(days))
    score = F.least("expected", F.lit(1.0))
    return (scored.withColumn("score", score).withColumn("band", F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int"))
            .groupBy("assess_date", "band")
            .agg(F.sum("n").alias("customers"), F.sum("buyers").alias("buyers"), F.sum(F.col("score") * F.col("n")).alias("total"))
            .select("assess_date", "band", "customers", "buyers", (F.col("total") / F.col("customers")).alias("expected"),
                    (F.col("buyers") / F.col("customers")).alias("actual")))


def score_blend(overall: DataFrame, seasonal: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Overall score raised to the season's score where that is higher."""
    s = F.greatest(F.col("overall_score"), F.coalesce(F.col("seasonal_score"), F.col("overall_score")))
    return (overall.select("phone", F.col("score").alias("overall_score"))
            .join(seasonal.select("phone", F.col("score").alias("seasonal_score")), "phone", "left")
            .select("phone", "overall_score", "seasonal_score", s.alias("score"),
                    (s >= threshold).cast("int").alias("flag")))


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("phone", T.StringType(), False),
    T.StructField("score", T.DoubleType()),
    T.StructField("flag", T.IntegerType()),
    T.StructField("points", T.DecimalType(38, 3)),
    T.StructField("units", T.DecimalType(38, 3)),
    T.StructField("frequency", T.LongType()),
    T.StructField("recency", T.IntegerType()),
    T.StructField("price_sum", T.DecimalType(28, 3)),
    T.StructField("last_date", T.DateType()),
    T.StructField("assess_date", T.DateType(), False),
])
SNAPSHOT_COLUMNS = ["assess_date", "phone", "score", "flag", "points", "units", "frequency",
                    "recency", "price_sum", "last_date"]


def snapshot_rows(rfm: DataFrame, blend: DataFrame, points: DataFrame, units: DataFrame,
                  assess: dt.date) -> DataFrame:
    """Every buyer of the RFM table with score, flag, points, units and RFM."""
    zero = F.lit(0).cast("decimal(38,3)")
    return (rfm.select("phone", "frequency", "recency", "price_sum", "last_date")
            .join(blend.select("phone", "score", "flag"), "phone", "left")
            .join(points, "phone", "left").join(units, "phone", "left")
            .select(F.lit(assess).alias("assess_date"), "phone", "score",
                    F.coalesce(F.col("flag"), F.lit(0)).cast("int").alias("flag"),
                    F.coalesce(F.col("points"), zero).alias("points"),
                    F.coalesce(F.col("units"), zero).alias("units"),
                    "frequency", "recency", "price_sum", "last_date"))


def write_snapshot(rows: DataFrame, path: str, assess: dt.date) -> DataFrame:
    """Replace the assess_date partition of the snapshot table; other dates stay."""
    sinks.replace_partitions(rows, path, SNAPSHOT_SCHEMA, ["assess_date"], [(assess,)],
                             not_null=["assess_date", "phone"])
    table = sinks.read_partitioned(rows.sparkSession, path, SNAPSHOT_SCHEMA, ["assess_date"])
    return table.where(F.col("assess_date") == F.lit(assess)).select(*SNAPSHOT_COLUMNS)


def home_stores(members: DataFrame) -> DataFrame:
    """Smallest home store among members sharing each phone."""
    return (members.where(F.col("phone").isNotNull())
            .groupBy("phone").agg(F.min("home_store").alias("home_store")))


def audience_rows(snapshot: DataFrame, members: DataFrame, assess: dt.date) -> DataFrame:
    day = snapshot.where((F.col("assess_date") == F.lit(assess)) & F.col("score").isNotNull())
    return (day.join(home_stores(members), "phone", "left")
            .select("phone", "assess_date", "points", "last_date", "flag", "score", "home_store",
                    F.lit(season_of(assess)).alias("period")))


def campaign_rows(src: Sources, snapshot: DataFrame, campaign_year: int,
                  today: dt.date) -> DataFrame:
    """Masked phone with this and last campaign year's settled points and units.

    One row per scored phone that has a masked phone on the member list; the
    smallest masked value wins when a phone is shared.
    """
    masks = (src.members.where(F.col("phone").isNotNull() & F.col("masked_phone").isNotNull())
             .groupBy("phone").agg(F.min("masked_phone").alias("masked_phone")))
    this_year = customers.loyalty_points(src, today, campaign_year).withColumnRenamed("points", "ty_points")
    last_year = (customers.loyalty_points(src, today, campaign_year - 1)
                 .withColumnRenamed("points", "ly_points"))
    zero = F.lit(0).cast("decimal(38,3)")
    return (snapshot.where(F.col("assess_date") == F.lit(today))
            .select("phone", "units", "score", "flag")
            .join(masks, "phone").join(this_year, "phone", "left").join(last_year, "phone", "left")
            .select("masked_phone", "phone",
                    F.lit(str(campaign_year)).alias("ty_campaign_year"),
                    F.coalesce("ty_points", zero).alias("ty_points"),
                    F.col("units").alias("ty_units"),
                    F.lit(str(campaign_year - 1)).alias("ly_campaign_year"),
                    F.coalesce("ly_points", zero).alias("ly_points"),
                    "score", "flag"))


def audience_delivery(snapshot: DataFrame, members: DataFrame, lists: DataFrame, assess: dt.date) -> DataFrame:
    """The audience as sent out: scored customers and the seed list of colleagues.

    Seeds stay beside customers with the same phone. A home store is replaced by
    the code listed for it, if that isn't empty; without an entry it is unknown.
    """
    columns = ["phone", "points", "last_date", "flag", "score"]
    day = snapshot.where(F.col("assess_date") == F.lit(assess)).select(*columns, F.lit(False).alias("is_seed"))
    seeds = (lists.where((F.col("kind") == "seed") & (F.col("scope") == assess.isoformat()))
             .withColumnRenamed("code", "phone").select(*columns, F.lit(True).alias("is_seed")))
    stores = (lists.where((F.col("kind") == "store") & (F.col("scope") == ""))
              .select(F.col("code").alias("home_store"), F.col("value").alias("_new")).distinct())
    store = F.when(F.col("_new") == "", F.col("home_store")).otherwise(F.col("_new"))
    return (day.unionByName(seeds).where("score is not null").distinct()
            .join(home_stores(members), "phone", "left").join(stores, "home_store", "left")
            .select("phone", "is_seed", F.lit(assess).alias("assess_date"), F.col("points").cast("decimal(38,3)").alias("points"),
                    "last_date", "flag", "score", store.alias("store")))


class ScoringRun:
    """Shared, lineage-cut inputs of one assessment day, built on demand."""

    def __init__(self, spark: SparkSession, src: Sources, out_root: str,
                 as_of: dt.date = AS_OF, order_table: DataFrame | None = None,
                 anchor: str = "as_of"):
        self.spark, self.src, self.out_root, self.as_of = spark, src, out_root, as_of
        self.anchor = anchor
        self._orders = order_table
        self._cache: dict[str, object] = {}

    def _get(self, name: str, make):
        if name not in self._cache:
            self._cache[name] = make()
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self._get("orders", lambda: self._orders if self._orders is not None
                         else cut_lineage(orders.order_lines(self.src, self.as_of)))

    @property
    def rfm(self) -> DataFrame:
        return self._get("rfm", lambda: cut_lineage(customers.rfm(self.orders, assess=self.as_of)))

    @property
    def repeat_lines(self) -> DataFrame:
        return self._get("repeat", lambda: customers.repeat_buyer_lines(self.orders, self.as_of))

    def _fitted(self, name: str, make_train, features: list[str], keys: list[str]) -> GridSearch:
        """A cross-validated model of this run's data.

        The best model is stored under a version named by the
        assessment date, for scoring elsewhere.
        """
        cv = fit_once(name, cut_lineage(make_train()), lambda rows: fit_classifier(rows, features, keys))
        cv.bestModel.save(self.spark, model_path(f"{self.out_root}/{name}", self.as_of))
        return cv

    @property
    def model(self) -> GridSearch:
        return self._get("model", lambda: self._fitted(
            "repurchase_model",
            lambda: customers.repurchase_training_set(self.repeat_lines, as_of=self.as_of, anchor=self.anchor),
            FEATURES, ["phone"]))

    @property
    def seasonal_model(self) -> GridSearch:
        return self._get("seasonal_model", lambda: self._fitted(
            "repurchase_seasonal_model",
            lambda: seasonal_training_set(self.repeat_lines, as_of=self.as_of, anchor=self.anchor),
            SEASONAL_FEATURES, ["phone", "quarter"]))

    @property
    def scores(self) -> DataFrame:
        return self._get("scores", lambda: cut_lineage(score(
            self.model.bestModel, self.rfm.where(F.col("frequency") >= 2), ["phone"])))

    @property
    def seasonal_scores(self) -> DataFrame:
        def make():
            rows = customers.rfm_seasonal(self.orders, assess=self.as_of).where(
                F.col("quarter") == season_of(self.as_of))
            return score(self.seasonal_model.bestModel, rows, ["phone"])
        return self._get("seasonal_scores", make)

    @property
    def blend(self) -> DataFrame:
        def make():
            self.repeat_lines  # both models learn from these
            side_by_side(self.spark, lambda: self.model, lambda: self.seasonal_model)
            return cut_lineage(score_blend(self.scores, self.seasonal_scores))
        return self._get("blend", make)

    @property
    def snapshot(self) -> DataFrame:
        def make():
            points = customers.loyalty_points(self.src, self.as_of, self.as_of.year)
            units = customers.pack_units_ytd(self.orders, self.as_of)
            rows = snapshot_rows(self.rfm, self.blend, points, units, self.as_of)
            return write_snapshot(rows, f"{self.out_root}/customer_snapshot", self.as_of)
        return self._get("snapshot", make)

    def audience(self) -> DataFrame:
        path = f"{self.out_root}/audience"
        sinks.overwrite(audience_rows(self.snapshot, self.src.members, self.as_of), path)
        return self.spark.read.parquet(path)

    def delivery(self) -> DataFrame:
        path = f"{self.out_root}/audience"
        sinks.overwrite(audience_delivery(self.snapshot, self.src.members, self.src.code_lists, self.as_of), path)
        return self.spark.read.parquet(path)

    def campaign(self) -> DataFrame:
        path = f"{self.out_root}/campaign"
        sinks.overwrite(campaign_rows(self.src, self.snapshot, self.as_of.year, self.as_of), path)
        return self.spark.read.parquet(path)


def repurchase_scoring_run(spark: SparkSession, src: Sources, out_root: str,
                           as_of: dt.date = AS_OF) -> DataFrame:
    """Daily job: order table, features, two models, blend, snapshot, exports.

    Writes the order table, the two model versions, the snapshot partition of
    ``as_of``, and replaces the audience and campaign tables under
    ``out_root``. Returns the snapshot partition.
    """
    table = orders.refresh_order_table(src, f"{out_root}/order_table", as_of)
    # recency counts from the cutoff in training as it does from today in scoring
    run = ScoringRun(spark, src, out_root, as_of, order_table=table, anchor="cutoff")
    run.audience()
    run.campaign()
    return run.snapshot


# Entry points over a folder of source tables.

def _run(spark: SparkSession, root: str) -> ScoringRun:
    """A scoring run over ``root`` with a new folder for its models and tables."""
    return ScoringRun(spark, Sources(spark, root), fresh_location(spark, "repurchase"))


def run_repurchase_model_fit(spark: SparkSession, root: str) -> DataFrame:
    return grid_results(spark, _run(spark, root).model)


def run_repurchase_scores(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).scores


def run_saved_model_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score today's repeat buyers with the stored model of the assessment day."""
    run = _run(spark, root)
    run.model
    return score_saved_model(run.rfm.where(F.col("frequency") >= 2),
                             f"{run.out_root}/repurchase_model", run.as_of)


def run_repurchase_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return feature_importance(spark, _run(spark, root).model.bestModel)


def run_bgnbd_fit(spark: SparkSession, root: str) -> DataFrame:
    params = bgnbd.fit(bgnbd_inputs(customers.run_rfm_features(spark, root)))
    return spark.createDataFrame([tuple(params[k] for k in (*bgnbd.PARAMS, "objective"))],
                                 "r double, alpha double, a double, b double, objective double")


def run_bgnbd_scores(spark: SparkSession, root: str) -> DataFrame:
    return bgnbd_scores(customers.run_rfm_features(spark, root))


def run_repurchase_backtest(spark: SparkSession, root: str) -> DataFrame:
    return repurchase_backtest(customers.order_rows(spark, root))


def run_score_blend(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).blend


def run_customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).snapshot


def run_audience_export(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).audience()


def run_audience_delivery(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).delivery()


def run_campaign_export(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).campaign()


def run_repurchase_scoring_run(spark: SparkSession, root: str) -> DataFrame:
    return repurchase_scoring_run(spark, Sources(spark, root), fresh_location(spark, "repurchase_run"))
