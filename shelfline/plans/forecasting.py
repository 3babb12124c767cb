"""Demand forecasting: a pooled boosted-tree model over all series, recursive
block forecasts, a robust seasonal-trend method for seasonal products,
post-processing (clamp, smoothing, bands), backtests against planners and the
versioned forecast table.

One model serves every series: the six horizons are stacked into rows with
the horizon as a feature, so a single fit replaces six. Forecasting a
block is one pass over all series at once. Per-series state is a
bounded array (the latest 12 values), never a loop on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.operators import boosting
from shelfline.operators.models import fit_once
from shelfline.functions.columns import month_gap
from shelfline.plans import series
from shelfline.plans.inventory import add_months
from shelfline.session import cut_lineage, fresh_location, side_by_side
from shelfline.sources import sinks
from shelfline.sources.tables import Sources

FORECAST_START = dt.date(2024, 7, 1)
BLOCKS = 2
H = series.HORIZONS
L = series.LAGS
# Fixed multiples of the forecast reported as bounds (not quantiles).
BAND_MULTIPLIERS = {"less_likely_lb": 0.15, "likely_lb": 0.25, "likely_ub": 1.25, "less_likely_ub": 2.0}


def floor0(c: Column) -> Column:
    """max(c, 0) keeping NULL (``greatest`` alone would turn NULL into 0)."""
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(c, F.lit(0.0)))


def target_range(panel: DataFrame, lags: int = L) -> DataFrame:
    """Per sku, min and max of the values that can be targets (after the first ``lags`` months)."""
    pos = F.row_number().over(series.by_month())
    later = panel.withColumn("_pos", pos).where(F.col("_pos") > lags)
    v = F.col("qty").cast("double")
    return later.groupBy("sku").agg(F.min(v).alias("lo"), F.max(v).alias("hi"))


def clamp_values(raw: Column, lo: Column, hi: Column) -> Column:
    """Clamp to [lo, hi] skipping NULL bounds; NULL raw stays NULL."""
    x = F.when(lo.isNull(), raw).otherwise(F.greatest(raw, lo))
    x = F.when(hi.isNull(), x).otherwise(F.least(x, hi))
    return F.when(raw.isNull(), F.lit(None).cast("double")).otherwise(x)


def forecast_clamp(forecast: DataFrame, panel: DataFrame, lags: int = L) -> DataFrame:
    """Clamp ``raw`` to each sku's historical target range, then floor at 0."""
    rng = target_range(panel, lags)
    j = forecast.join(rng, "sku", "left")
    return j.select("sku", "month", "gap", "raw", "lo", "hi",
                    floor0(clamp_values(F.col("raw"), F.col("lo"), F.col("hi"))).alias("forecast"))


def forecast_smooth(forecast: DataFrame, block_start: dt.date, weight: float = 0.8,
                    value: str = "forecast") -> DataFrame:
    """Exponential smoothing of months from ``block_start``, seeded by the month before.

    s[i] = (1 - weight) * s[i-1] + weight * y[i]. Each sku's horizon (a dozen
    rows) is folded in order with ``aggregate`` over its sorted values.
    """
    seed_month = add_months(block_start, -1)
    g = forecast.groupBy("sku").agg(
        F.array_sort(F.collect_list(F.when(F.col("month") >= F.lit(block_start),
                                           F.struct("month", F.col(value).alias("v"))))).alias("blk"),
        F.first(F.when(F.col("month") == F.lit(seed_month), F.col(value)), ignorenulls=True).alias("seed"))
    out_t = "array<struct<month:date,s:double>>"
    folded = F.aggregate(
        "blk",
        F.struct(F.col("seed").cast("double").alias("prev"), F.array().cast(out_t).alias("out")),
        lambda acc, x: F.struct(
            (F.lit(1 - weight) * acc["prev"] + F.lit(weight) * x["v"]).alias("prev"),
            F.concat(acc["out"], F.array(F.struct(
                x["month"].alias("month"),
                (F.lit(1 - weight) * acc["prev"] + F.lit(weight) * x["v"]).alias("s"))))
            .alias("out")),
        lambda acc: acc["out"])
    smoothed = (g.select("sku", F.explode(folded).alias("x"))
                .select("sku", F.col("x.month").alias("month"), F.col("x.s").alias("_s")))
    j = forecast.join(smoothed, ["sku", "month"], "left")
    return j.withColumn(value, F.when(F.col("month") >= F.lit(block_start), F.col("_s"))
                        .otherwise(F.col(value))).drop("_s")


def forecast_bands(forecast: DataFrame, multipliers: dict[str, float] = BAND_MULTIPLIERS) -> DataFrame:
    """Bounds as fixed multiples of the forecast floored at 0."""
    v = floor0(F.col("forecast").cast("double"))
    return forecast.select("sku", "month", "forecast",
                           *[(v * F.lit(m)).alias(n) for n, m in multipliers.items()])


def backtest(panel: DataFrame, model_values: DataFrame, planner: DataFrame, origin: dt.date,
             months: int = H) -> DataFrame:
    """Actuals beside model and gap-1 planner values for ``months`` months from ``origin``."""
    end = add_months(origin, months)
    actual = panel.where((F.col("month") >= F.lit(origin)) & (F.col("month") < F.lit(end)))
    plan = (planner.where(F.col("gap") == 1)
            .select(F.col("product_combo").alias("sku"), F.col("target_month").alias("month"),
                    F.col("qty").alias("planner")))
    mv = model_values.select("sku", "month", F.col("model").cast("double").alias("model"))
    return (actual.join(mv, ["sku", "month"], "left").join(plan, ["sku", "month"], "left")
            .select("sku", "month", month_gap("month", F.lit(origin)).alias("gap"),
                    F.col("qty").cast("double").alias("actual"), "model",
                    F.col("planner").cast("double").alias("planner")))


def forecast_reliability(bt: DataFrame, low: float = 1.1, high: float = 0.9) -> DataFrame:
    """Grade each sku's model against the planners by mean absolute error."""
    rows = bt.where(F.col("actual").isNotNull() & F.col("model").isNotNull() & F.col("planner").isNotNull())
    g = rows.groupBy("sku").agg(
        F.avg(F.abs(F.col("actual") - F.col("model"))).alias("model_mae"),
        F.avg(F.abs(F.col("actual") - F.col("planner"))).alias("planner_mae"))
    grade = (F.when(F.col("model_mae") > F.lit(low) * F.col("planner_mae"), F.lit("low"))
             .when(F.col("model_mae") < F.lit(high) * F.col("planner_mae"), F.lit("high"))
             .otherwise(F.lit("usable")))
    return g.withColumn("grade", grade)


def forecast_residuals(bt: DataFrame) -> DataFrame:
    """Model error by horizon: count, MAE, RMSE and bias of actual - model."""
    r = F.col("actual") - F.col("model")
    return (bt.where(F.col("actual").isNotNull() & F.col("model").isNotNull())
            .groupBy("gap").agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(r)).alias("mae"),
                                F.sqrt(F.avg(r * r)).alias("rmse"), F.avg(r).alias("bias")))


PUBLISH_SCHEMA = T.StructType([
    T.StructField("dept_code", T.StringType()),
    T.StructField("sku", T.StringType(), False),
    T.StructField("brand", T.StringType()),
    T.StructField("category_1", T.StringType()),
    T.StructField("category_2", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("month", T.DateType(), False),
    T.StructField("gap", T.IntegerType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("less_likely_lb", T.DoubleType()),
    T.StructField("likely_lb", T.DoubleType()),
    T.StructField("likely_ub", T.DoubleType()),
    T.StructField("less_likely_ub", T.DoubleType()),
    T.StructField("version_month", T.DateType(), False),
])
PUBLISH_COLUMNS = ["version_month", "dept_code", "sku", "brand", "category_1", "category_2",
                   "product_name", "month", "gap", "forecast", "less_likely_lb", "likely_lb",
                   "likely_ub", "less_likely_ub"]


def forecast_publish_rows(bands: DataFrame, products: DataFrame, version: dt.date,
                          dept: str) -> DataFrame:
    """Forecast rows with product attributes, version month and gap."""
    attrs = products.select("sku", "brand", "category_1", "category_2", "product_name")
    return (bands.join(attrs, "sku", "left")
            .select(F.lit(version).alias("version_month"), F.lit(dept).alias("dept_code"),
                    "sku", "brand", "category_1", "category_2", "product_name", "month",
                    month_gap("month", F.lit(version)).alias("gap"), "forecast",
                    *BAND_MULTIPLIERS.keys()))


def publish_forecast(rows: DataFrame, path: str, version: dt.date) -> DataFrame:
    """Write one version of the forecast table, replacing only that version."""
    sinks.replace_partitions(rows, path, PUBLISH_SCHEMA, ["version_month"], [(version,)],
                             not_null=["sku", "month"])
    return (sinks.read_partitioned(rows.sparkSession, path, PUBLISH_SCHEMA, ["version_month"])
            .where(F.col("version_month") == F.lit(version)).select(*PUBLISH_COLUMNS))


# Pooled boosted-tree model ------------------------------------------------

FEATURES = series.LAG_COLS + ["horizon"]


def stack_horizons(rows: DataFrame, horizons: int = H) -> DataFrame:
    """One row per (supervised row, horizon) with the horizon's target as label."""
    targets = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"future_{h}").alias("label"))
                        for h in range(1, horizons + 1)])
    keep = [c for c in rows.columns if not c.startswith("future_")]
    return (rows.select(*keep, F.explode(targets).alias("_t"))
            .select(*keep, F.col("_t.horizon").cast("double").alias("horizon"),
                    F.col("_t.label").alias("label")))


def fit_past_best(train: DataFrame, max_trees: int = 400, depth: int = 5, step: float = 0.1,
                  patience: int = 20) -> tuple[boosting.Trees, int]:
    """A model trained until the error on the holdout rows hasn't improved for
    ``patience`` rounds or ``max_trees`` is reached, and its best round.

    Without holdout rows all trees are kept.
    """
    rows = train.withColumn("_held", F.col("holdout").cast("int"))
    model, = boosting.fit(rows, FEATURES, [boosting.Growth(step, 1)], max_trees, depth, fold="_held", patience=patience)
    return model, stopping_round(model.errors, patience) if model.errors else max_trees


def fit_forecast_model(train: DataFrame, max_trees: int = 400, depth: int = 5, step: float = 0.1,
                       patience: int = 20) -> boosting.Trees:
    """Fit the pooled regressor, with as many trees as suit the holdout rows: those
    up to the round with the least error there."""
    model, best = fit_past_best(train, max_trees, depth, step, patience)
    return model.first(best)


def learning_curve(train: DataFrame, max_trees: int = 400, patience: int = 20) -> DataFrame:
    """Holdout error per horizon after each tree, also of those past the best round.

    ``kept`` marks the round at which the fitted model ends. Errors that still fall
    at the end ask for more trees; a wide gap between best and last round shows how
    fast the model overfits. Without holdout rows there is no curve.
    """
    held = train.where("holdout")
    if held.isEmpty():
        return train.sparkSession.createDataFrame([], "round int, horizon int, mae double, rmse double, kept boolean")
    model, best = fit_past_best(train, max_trees, patience=patience)
    return model.errors_by_round(held, "horizon").select(
        F.col("round").cast("int").alias("round"), F.col("horizon").cast("int").alias("horizon"), "mae", "rmse",
        (F.col("round") == best).alias("kept"))


def fit_pooled(train: DataFrame, max_trees: int = 400) -> boosting.Trees:
    """The regressor for these rows, fitted once in a session."""
    return fit_once(f"forecast {max_trees}", train, lambda rows: fit_forecast_model(rows, max_trees=max_trees))


def stopping_round(errors: list[float], patience: int) -> int:
    """The best round (from 1) before ``patience`` rounds without improvement."""
    best = 0
    for k, error in enumerate(errors):
        if error < errors[best]:
            best = k
        elif k - best >= patience:
            break
    return best + 1


def model_training_rows(panel: DataFrame) -> DataFrame:
    sup = series.supervised_panel(panel)
    split = series.holdout_split(sup)
    return stack_horizons(sup.join(split, ["sku", "origin"]))


def holdout_errors(model: boosting.Trees, stacked: DataFrame) -> DataFrame:
    """Holdout MAE and RMSE per horizon of a fitted model."""
    pred = stacked.where(F.col("holdout")).withColumn("prediction", model.predict())
    r = F.col("label") - F.col("prediction")
    return (pred.groupBy(F.col("horizon").cast("int").alias("horizon"))
            .agg(F.avg(F.abs(r)).alias("mae"), F.sqrt(F.avg(r * r)).alias("rmse"),
                 F.count(F.lit(1)).alias("n_rows")))


def model_path(root: str, version: dt.date) -> str:
    return f"{root}/version={version.isoformat()}"


def latest_lags(panel: DataFrame, lags: int = L) -> DataFrame:
    """Per sku, its latest ``lags`` values newest first, and its last month."""
    tail = series.series_tail(panel, lags)
    g = tail.groupBy("sku").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("qty").cast("double").alias("v")))).alias("_t"),
        F.max("month").alias("last_month"))
    return g.select("sku", F.transform("_t", lambda x: x["v"]).alias("lags"), "last_month")


def predict_block(model: boosting.Trees, state: DataFrame, horizons: int = H) -> DataFrame:
    """Predict ``horizons`` values per sku from its ``lags`` array (newest first)."""
    rows = state.select("sku", "lags", *[F.col("lags")[i - 1].alias(f"lag_{i}") for i in range(1, L + 1)],
                        F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("h"))
    rows = rows.withColumn("horizon", F.col("h").cast("double"))
    return rows.select("sku", "h", model.predict().alias("value"))


def forecast_recursive(panel: DataFrame, model: boosting.Trees, skus: DataFrame,
                       start: dt.date = FORECAST_START, blocks: int = BLOCKS,
                       horizons: int = H, smooth_weight: float = 0.8) -> DataFrame:
    """Block-recursive forecast: each block's clamped predictions become lags.

    After all blocks the last block is smoothed, seeded by the block before,
    and every value is floored at 0.
    """
    p = panel.join(skus.select("sku").distinct(), "sku", "left_semi")
    rng = target_range(p)
    state = latest_lags(p).select("sku", "lags")
    out = None
    for b in range(blocks):
        pred = predict_block(model, state, horizons).join(rng, "sku", "left")
        pred = pred.withColumn("value", clamp_values(F.col("value"), F.col("lo"), F.col("hi")))
        pred = cut_lineage(pred.select("sku", "h", "value"))
        step = pred.select("sku", (F.col("h") + b * horizons).alias("gap"), "value")
        out = step if out is None else out.unionByName(step)
        newest = (pred.groupBy("sku").agg(F.sort_array(F.collect_list(F.struct(
            (-F.col("h")).alias("k"), "value"))).alias("_p"))
            .select("sku", F.transform("_p", lambda x: x["value"]).alias("_new")))
        state = (state.join(newest, "sku")
                 .select("sku", F.slice(F.concat("_new", "lags"), 1, L).alias("lags")))
    fc = out.select("sku", F.expr(f"add_months(DATE'{start.isoformat()}', gap - 1)").alias("month"),
                    F.col("gap").cast("int").alias("gap"), F.col("value").alias("forecast"))
    if blocks > 1:
        fc = forecast_smooth(fc, add_months(start, (blocks - 1) * horizons), smooth_weight)
    return fc.select("sku", "month", "gap", floor0(F.col("forecast")).alias("forecast"))


# Robust seasonal-trend forecast --------------------------------------------

def forecast_seasonal(panel: DataFrame, skus: DataFrame, start: dt.date = FORECAST_START,
                      steps: int = 12, min_seasonal: int = 24) -> DataFrame:
    """Seasonal products: a straight line through the trend plus the latest season.

    Trend and season come from a robust decomposition, so single outliers change
    neither. Series shorter than ``min_seasonal`` months get the line only. Negative
    quantities are imputed with the series' 25th percentile before, and negative
    forecasts with that of the forecasts after.
    """
    chosen = panel.join(skus.select("sku").distinct(), "sku", "left_semi")
    split = series.seasonal_decomposition(chosen, min_seasonal).select("sku", "month", "trend", "seasonal")
    whole = series.impute_negatives(chosen).join(split, ["sku", "month"], "left").select(
        "sku", "month", F.coalesce("trend", "qty").alias("trend"), F.coalesce("seasonal", F.lit(0.0)).alias("seasonal"),
        F.months_between("month", F.lit(start)).alias("t"))
    line = whole.groupBy("sku").agg(F.regr_slope("trend", "t").alias("slope"), F.regr_intercept("trend", "t").alias("level"),
                                    F.avg("trend").alias("mean"))
    season = whole.groupBy("sku", F.month("month").alias("moy")).agg(F.max_by("seasonal", "month").alias("seasonal"))
    ahead = (line.withColumn("gap", F.explode(F.sequence(F.lit(1), F.lit(steps))))
             .withColumn("month", F.expr(f"add_months(DATE'{start.isoformat()}', gap - 1)")).withColumn("moy", F.month("month")))
    value = F.coalesce(F.col("level") + F.col("slope") * (F.col("gap") - 1), "mean") + F.coalesce("seasonal", F.lit(0.0))
    fc = ahead.join(season, ["sku", "moy"], "left").select("sku", "month", "gap", value.alias("forecast"))
    q = F.percentile("forecast", 0.25).over(Window.partitionBy("sku"))
    return fc.select("sku", "month", "gap",
                     F.when(F.col("forecast") < 0, q).otherwise(F.col("forecast")).alias("forecast"))


# Routing ------------------------------------------------------------------

def routing(panel: DataFrame, products: DataFrame, min_months: int = L + H) -> DataFrame:
    """Method per sku: seasonal products, long series by model, the rest by mean."""
    months = panel.groupBy("sku").agg(F.count(F.lit(1)).alias("months"),
                                      F.avg(F.col("qty").cast("double")).alias("mean_qty"))
    seasonal = products.select("sku", F.coalesce(F.col("is_seasonal"), F.lit(False)).alias("_seasonal"))
    j = months.join(seasonal, "sku", "left")
    method = (F.when(F.col("_seasonal"), F.lit("seasonal"))
              .when(F.col("months") >= min_months, F.lit("model")).otherwise(F.lit("mean")))
    return j.select("sku", method.alias("method"), "mean_qty")


def forecast_route(panel: DataFrame, products: DataFrame, model: boosting.Trees,
                   start: dt.date = FORECAST_START, steps: int = BLOCKS * H) -> DataFrame:
    """One 12-month table: each sku forecast by the method its route selects."""
    route = cut_lineage(routing(panel, products))
    model_fc = forecast_recursive(panel, model, route.where(F.col("method") == "model"), start)
    seasonal_fc = forecast_seasonal(panel, route.where(F.col("method") == "seasonal"), start, steps)
    mean_fc = (route.where(F.col("method") == "mean")
               .select("sku", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("gap"),
                       floor0(F.col("mean_qty")).alias("forecast"))
               .withColumn("month", F.expr(f"add_months(DATE'{start.isoformat()}', gap - 1)")))
    parts = [model_fc.withColumn("method", F.lit("model")),
             seasonal_fc.withColumn("method", F.lit("seasonal")),
             mean_fc.withColumn("method", F.lit("mean"))]
    out = parts[0].select("sku", "month", "method", "forecast")
    for p in parts[1:]:
        out = out.unionByName(p.select("sku", "month", "method", "forecast"))
    return out


# Sequence regressor -------------------------------------------------------

def forecast_sequence(panel: DataFrame, window: int = L, steps: int = 12,
                      start: dt.date = FORECAST_START, trees: int = 30) -> DataFrame:
    """Weighted one-step regressor on scaled windows, applied recursively.

    Each series is min-max scaled; every month with ``window`` earlier months
    is a training row weighted by its own (target) year. The fitted model
    predicts one month ahead for all series at once; each prediction is fed
    back as the newest input ``steps`` times, then unscaled.
    """
    scaled = series.series_scale(panel).withColumn("qty", F.col("scaled"))
    seq = series.sliding_sequences(scaled, window, 1, value="qty")
    weights = series.year_weights(panel).select("sku", "month", "year_weight")
    train = (seq.join(weights, ["sku", "month"])
             .select("sku", *[F.col("inputs")[window - i].alias(f"lag_{i}") for i in range(1, window + 1)],
                     F.col("targets")[0].alias("label"), "year_weight"))
    cols = [f"lag_{i}" for i in range(1, window + 1)]
    model, = boosting.fit(cut_lineage(train), cols, [boosting.Growth(0.1)], trees, depth=4, weight="year_weight")
    bounds = scaled.groupBy("sku").agg(F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    tail = series.series_tail(scaled.select("sku", "month", "qty"), window)
    state = (tail.groupBy("sku").agg(F.sort_array(F.collect_list(F.struct("rank", "qty"))).alias("_t"))
             .select("sku", F.transform("_t", lambda x: x["qty"]).alias("lags")))
    out = None
    for k in range(1, steps + 1):
        rows = state.select("sku", "lags", *[F.col("lags")[i - 1].alias(f"lag_{i}") for i in range(1, window + 1)])
        pred = cut_lineage(rows.select("sku", "lags", model.predict().alias("p")))
        step = pred.select("sku", F.lit(k).alias("gap"), "p")
        out = step if out is None else out.unionByName(step)
        state = pred.select("sku", F.slice(F.concat(F.array("p"), "lags"), 1, window).alias("lags"))
    return (out.join(bounds, "sku")
            .select("sku", F.expr(f"add_months(DATE'{start.isoformat()}', gap - 1)").alias("month"),
                    F.col("gap").cast("int").alias("gap"),
                    F.round(series.unscale(F.col("p"), F.col("lo"), F.col("hi")), 3).alias("forecast")))


# Monthly run --------------------------------------------------------------

def backtest_model_values(panel: DataFrame, model: boosting.Trees, origin: dt.date) -> DataFrame:
    """Model forecasts of the months from ``origin`` made from the 12 months before it."""
    hist = panel.where(F.col("month") < F.lit(origin))
    state = latest_lags(hist).where(F.size("lags") == L).select("sku", "lags")
    pred = predict_block(model, state)
    return pred.select("sku", F.expr(f"add_months(DATE'{origin.isoformat()}', h - 1)").alias("month"),
                       F.col("value").alias("model"))


def demand_forecast_run(src: Sources, out_root: str, version: dt.date = FORECAST_START,
                        dept: str = "3", max_trees: int = 400) -> dict[str, DataFrame]:
    """Monthly job: panel, checks, fit, drift, routed forecast, backtest, grades, writes.

    Writes three version-partitioned tables (forecast, backtest, grades) under
    ``out_root``, replacing only ``version``, and stores the model as an
    artefact of the version.
    """
    panel = cut_lineage(series.monthly_sales_panel(src, version, dept))
    checks = series.history_check(panel)
    if checks.where(F.col("enough")).isEmpty():
        raise ValueError("no series is long enough for the forecast model")
    stacked = cut_lineage(model_training_rows(panel))
    # graded months must be new to the model that is graded
    origin = add_months(version, -H)
    earlier = cut_lineage(model_training_rows(panel.where(F.col("month") < F.lit(origin))))
    model, past_model = side_by_side(src.spark, lambda: fit_pooled(stacked, max_trees), lambda: fit_pooled(earlier, max_trees))
    model.save(src.spark, model_path(f"{out_root}/models", version))
    drift = series.feature_drift(series.supervised_panel(panel))
    routed = forecast_route(panel, src.products, model, version)
    bands = forecast_bands(routed)
    published = publish_forecast(forecast_publish_rows(bands, src.products, version, dept),
                                 f"{out_root}/forecast", version)
    bt = backtest(panel, backtest_model_values(panel, past_model, origin),
                  series.planner_forecast(src.planner_loads, add_months(origin, 1), version), origin)
    grades = forecast_reliability(bt)
    for name, df in (("backtest", bt), ("grades", grades), ("drift", drift)):
        rows = df.withColumn("version_month", F.lit(version))
        sinks.replace_partitions(rows, f"{out_root}/{name}", rows.schema, ["version_month"], [(version,)])
    return {"forecast": published, "backtest": bt, "grades": grades, "drift": drift}


# Entry points over a folder of source tables.

def fitted(spark: SparkSession, root: str, max_trees: int = 400):
    panel = cut_lineage(series.panel_of(spark, root))
    stacked = cut_lineage(model_training_rows(panel))
    return panel, stacked, fit_pooled(stacked, max_trees)


def run_forecast_model_fit(spark: SparkSession, root: str) -> DataFrame:
    _, stacked, model = fitted(spark, root)
    model.save(spark, model_path(fresh_location(spark, "forecast_models"), FORECAST_START))
    return holdout_errors(model, stacked)


def run_forecast_recursive(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    panel, _, model = fitted(spark, root)
    route = routing(panel, s.products)
    return forecast_recursive(panel, model, route.where(F.col("method") == "model"))


def run_forecast_learning_curve(spark: SparkSession, root: str) -> DataFrame:
    return learning_curve(cut_lineage(model_training_rows(series.panel_of(spark, root))))


def run_forecast_seasonal(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    panel = series.panel_of(spark, root)
    seasonal = s.products.where(F.col("is_seasonal")).select("sku")
    return forecast_seasonal(panel, seasonal)


def run_forecast_route(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    panel, _, model = fitted(spark, root)
    return forecast_route(panel, s.products, model)


def run_forecast_sequence(spark: SparkSession, root: str) -> DataFrame:
    return forecast_sequence(series.panel_of(spark, root))


def run_demand_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    return demand_forecast_run(Sources(spark, root), fresh_location(spark, "demand_forecast"))["forecast"]
