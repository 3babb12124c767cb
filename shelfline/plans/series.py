"""Monthly demand panel and its supervised-learning views.

The panel has one row per (sku, month): its size is bounded by the catalogue
times the calendar, however many till lines feed it, so per-sku windows here
hold at most a few dozen rows each. The panel itself is a single aggregation
of the store and web feeds, partially aggregated on the map side, which
absorbs the hot gas-cylinder sku before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import month_gap
from shelfline.operators.decomposition import PERIOD, decomposed
from shelfline.plans.orders import POS_TXN_KEY, WEB_ORDER_KEY, pos_voids, web_quantity, web_voids
from shelfline.sources.tables import Sources, unique_rows

AS_OF = dt.date(2024, 7, 1)
LAGS = 12
HORIZONS = 6
LAG_COLS = [f"lag_{i}" for i in range(1, LAGS + 1)]
FUTURE_COLS = [f"future_{j}" for j in range(1, HORIZONS + 1)]
QTY = "decimal(28,3)"


def last_complete_month(as_of: dt.date) -> dt.date:
    first = dt.date(as_of.year, as_of.month, 1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def store_quantities(src: Sources) -> DataFrame:
    """sku, month and quantity of every unvoided store line, returns being negative."""
    return (unique_rows(src.pos_lines, "pos_lines", ["sku", "qty"])
            .join(pos_voids(src.void_records), POS_TXN_KEY, "left_anti")
            .select("sku", F.trunc("sale_date", "month").alias("month"), "qty"))


def web_quantities(src: Sources) -> DataFrame:
    """sku, month and quantity of every unvoided line of a confirmed web order."""
    headers = (unique_rows(src.web_orders, "web_orders", ["order_date", "confirmed"]).where(F.trim("confirmed") == "Y")
               .select(*WEB_ORDER_KEY, "order_date"))
    return (unique_rows(src.web_order_lines, "web_order_lines",
                        ["sku", "qty", "qty_extra", "external_order_no"]).join(headers, WEB_ORDER_KEY, "inner")
            .join(web_voids(src.void_records), ["external_order_no", "sku"], "left_anti")
            .select("sku", F.trunc("order_date", "month").alias("month"),
                    web_quantity().alias("qty")))


def monthly_sales_panel(src: Sources, as_of: dt.date = AS_OF, dept: str = "3") -> DataFrame:
    """Net monthly quantity per department sku, gap-free to the last complete month."""
    last = last_complete_month(as_of)
    skus = src.products.where(F.col("dept_code") == dept).select("sku")
    monthly = (store_quantities(src).unionByName(web_quantities(src)).where(F.col("month") <= F.lit(last))
               .join(skus, "sku", "left_semi")
               .groupBy("sku", "month").agg(F.sum("qty").alias("qty")))
    spine = (monthly.groupBy("sku").agg(F.min("month").alias("_first"))
             .select("sku", F.explode(F.sequence("_first", F.lit(last), F.expr("INTERVAL 1 MONTH")))
                     .alias("month")))
    return (spine.join(monthly, ["sku", "month"], "left")
            .select("sku", "month", F.coalesce(F.col("qty"), F.lit(0)).cast(QTY).alias("qty")))


def by_month(*partition: str) -> Window:
    return Window.partitionBy(*(partition or ("sku",))).orderBy("month")


def history_check(panel: DataFrame, lags: int = LAGS, horizons: int = HORIZONS) -> DataFrame:
    """Months per series and whether they cover lags + horizons + 1."""
    if lags < horizons:
        raise ValueError("lags must be at least the number of horizons")
    return (panel.groupBy("sku").agg(F.countDistinct("month").alias("months"))
            .withColumn("enough", F.col("months") >= lags + horizons + 1))


def supervised_panel(panel: DataFrame, lags: int = LAGS, horizons: int = HORIZONS,
                     value: str = "qty") -> DataFrame:
    """Rows of ``lags`` past and ``horizons`` future values per origin month.

    future_1 is the origin month itself. Only origins with every value
    present are kept, so a series of n months yields n - lags - horizons + 1.
    """
    w = by_month()
    y = F.col(value).cast("double")
    cols = [F.lag(y, i).over(w).alias(f"lag_{i}") for i in range(1, lags + 1)]
    cols += [F.lead(y, j - 1).over(w).alias(f"future_{j}") for j in range(1, horizons + 1)]
    pos = F.row_number().over(w)
    n = F.count(F.lit(1)).over(Window.partitionBy("sku"))
    out = panel.select("sku", F.col("month").alias("origin"), *cols,
                       pos.alias("_pos"), n.alias("_n"))
    return (out.where((F.col("_pos") > lags) & (F.col("_pos") <= F.col("_n") - horizons + 1))
            .drop("_pos", "_n"))


def year_weights(panel: DataFrame) -> DataFrame:
    """Weight 100 * k / n for the k-th of n distinct calendar years of the table."""
    years = panel.select(F.year("month").alias("_y")).distinct()
    ranked = years.select(
        "_y", (F.lit(100.0) * F.dense_rank().over(Window.orderBy("_y"))
               / F.count(F.lit(1)).over(Window.partitionBy())).alias("year_weight"))
    return (panel.withColumn("_y", F.year("month")).join(ranked, "_y")
            .select("sku", "month", "qty", "year_weight"))


def holdout_split(rows: DataFrame, fraction: float = 0.1, seed: int = 12,
                  key: str = "origin") -> DataFrame:
    """Mark round(fraction * r) rows of each sku as holdout, chosen by a seeded hash.

    The choice depends only on (sku, key, seed), never on row order or
    partitioning, so reruns mark the same rows.
    """
    h = F.xxhash64(F.col("sku"), F.col(key).cast("string"), F.lit(seed))
    rank = F.row_number().over(Window.partitionBy("sku").orderBy(h, F.col(key)))
    n = F.count(F.lit(1)).over(Window.partitionBy("sku"))
    return rows.select("sku", key, (rank <= F.round(F.lit(fraction) * n)).alias("holdout"))


def impute_negatives(panel: DataFrame, p: float = 0.25) -> DataFrame:
    """Negative quantities replaced by the series' interpolated p-quantile."""
    q = F.percentile(F.col("qty").cast("double"), p).over(Window.partitionBy("sku"))
    v = F.col("qty").cast("double")
    return panel.select("sku", "month", F.when(v < 0, q).otherwise(v).alias("qty"))


def seasonal_decomposition(panel: DataFrame, min_months: int = 2 * PERIOD) -> DataFrame:
    """Trend, season and remainder of each month, and how strong the season is.

    Negative quantities are imputed first. Series shorter than ``min_months`` are
    left out. ``strength`` is the share of the variation around the trend that the
    season explains, from 0 to 1.
    """
    rows = (impute_negatives(panel).groupBy("sku").agg(F.sort_array(F.collect_list(F.struct("month", "qty"))).alias("_s"))
            .where(F.size("_s") >= min_months).withColumn("_d", decomposed(F.col("_s.qty")))
            .select("sku", F.explode(F.arrays_zip(F.col("_s.month").alias("month"), F.col("_s.qty").alias("qty"),
                                                  F.col("_d.trend").alias("trend"), F.col("_d.seasonal").alias("seasonal"))).alias("_r"))
            .select("sku", "_r.*").withColumn("remainder", F.col("qty") - F.col("trend") - F.col("seasonal")))
    w = Window.partitionBy("sku")
    around = F.var_pop(F.col("seasonal") + F.col("remainder")).over(w)
    nothing = F.pow(1e-9 * F.max(F.abs("qty")).over(w), F.lit(2))  # what rounding leaves of no variation
    strength = F.when(around <= nothing, 0.0).otherwise(F.greatest(F.lit(0.0), 1 - F.var_pop("remainder").over(w) / around))
    return rows.withColumn("strength", strength)


def series_scale(panel: DataFrame) -> DataFrame:
    """Min-max scale each series to [-1, 1]; a constant series maps to -1."""
    w = Window.partitionBy("sku")
    v = F.col("qty").cast("double")
    out = panel.select("sku", "month", v.alias("qty"), F.min(v).over(w).alias("lo"),
                       F.max(v).over(w).alias("hi"))
    span = F.col("hi") - F.col("lo")
    scaled = F.when(span == 0, F.lit(-1.0)).otherwise(
        F.lit(-1.0) + F.lit(2.0) * (F.col("qty") - F.col("lo")) / span)
    return out.select("sku", "month", "qty", scaled.alias("scaled"), "lo", "hi")


def unscale(scaled: Column, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, lo).otherwise((scaled + F.lit(1.0)) / F.lit(2.0) * (hi - lo) + lo)


def sliding_sequences(panel: DataFrame, window: int = LAGS, k: int = 1,
                      value: str = "qty") -> DataFrame:
    """The ``window`` previous values and the next ``k`` values for each month."""
    w = by_month()
    v = F.col(value).cast("double")
    inputs = F.collect_list(v).over(w.rowsBetween(-window, -1))
    targets = F.collect_list(v).over(w.rowsBetween(0, k - 1))
    pos = F.row_number().over(w)
    return (panel.select("sku", "month", inputs.alias("inputs"), targets.alias("targets"),
                         pos.alias("_pos"))
            .where(F.col("_pos") > window).drop("_pos"))


def series_tail(panel: DataFrame, w: int = LAGS) -> DataFrame:
    """The latest ``w`` months of each series, rank 1 being the latest."""
    rank = F.row_number().over(Window.partitionBy("sku").orderBy(F.col("month").desc()))
    return (panel.select("sku", "month", "qty", rank.cast("int").alias("rank"))
            .where(F.col("rank") <= w))


def planner_forecast(loads: DataFrame, start: dt.date = dt.date(2023, 1, 1),
                     end: dt.date = dt.date(2024, 6, 1), max_gap: int = 3,
                     dedup_key: tuple[str, ...] = ("target_month", "version_month", "qty",
                                                   "product_combo")) -> DataFrame:
    """Planners' quantities per version, target month and combo, gaps 1..max_gap.

    Among loads equal in ``dedup_key`` only the latest is kept; with quantity
    in the key, revised quantities add up while repeated ones collapse. The
    newest-wins pick is a grouped max, which reduces map-side.
    """
    lo = F.add_months(F.lit(start), -1)
    hi = F.add_months(F.lit(end), -1)
    rows = loads.where((F.col("version_month") >= lo) & (F.col("version_month") <= hi))
    latest = rows.groupBy(*dedup_key).agg(F.max("loaded_at").alias("loaded_at"))
    gap = month_gap("target_month", "version_month")
    return (latest.groupBy("version_month", "target_month", "product_combo")
            .agg(F.sum("qty").alias("qty"))
            .withColumn("gap", gap)
            .where(F.col("gap").between(1, max_gap)))


def feature_drift(rows: DataFrame, split: dt.date = dt.date(2023, 7, 1),
                  features: list[str] = LAG_COLS + FUTURE_COLS, threshold: float = 0.1,
                  date_col: str = "origin") -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic per feature, older vs recent rows.

    One pass over the unpivoted rows counts each (feature, value) per side,
    NULL values included, so the same aggregate gives both the row counts
    and the value counts. Per feature the counts of non-NULL values are
    accumulated along the sorted distinct values with a window; the largest
    gap between the two empirical CDFs is the statistic. The windows are
    keyed by feature and hold its distinct values, which the panel bounds.
    """
    side = F.when(F.col(date_col) < F.lit(split), F.lit("b")).otherwise(F.lit("c"))
    long = rows.withColumn("_side", side).unpivot(["_side"], features, "feature", "value")
    counts = long.groupBy("feature", "value").agg(
        F.count(F.when(F.col("_side") == "b", 1)).alias("nb"),
        F.count(F.when(F.col("_side") == "c", 1)).alias("nc"))
    sizes = counts.groupBy("feature").agg(F.sum("nb").alias("n_baseline"),
                                          F.sum("nc").alias("n_current"))
    values = counts.where(F.col("value").isNotNull())
    w = Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy("feature")
    cdf = values.select(
        "feature",
        F.sum("nb").over(w).alias("cb"), F.sum("nc").over(w).alias("cc"),
        F.sum("nb").over(wall).alias("vb"), F.sum("nc").over(wall).alias("vc"))
    gap = F.abs(F.col("cb") / F.col("vb") - F.col("cc") / F.col("vc"))
    stats = cdf.groupBy("feature").agg(
        F.max(F.when((F.col("vb") > 0) & (F.col("vc") > 0), gap)).alias("ks"))
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    zero = F.lit(0).cast("bigint")
    out = (names.join(sizes, "feature", "left").join(stats, "feature", "left")
           .select("feature", F.coalesce("n_baseline", zero).alias("n_baseline"),
                   F.coalesce("n_current", zero).alias("n_current"), "ks"))
    has_both = (F.col("n_baseline") > 0) & (F.col("n_current") > 0)
    return (out.withColumn("ks", F.when(has_both, F.col("ks")))
            .withColumn("drifted", F.col("ks") > threshold))


# Entry points over a folder of source tables.

def panel_of(spark: SparkSession, root: str) -> DataFrame:
    return monthly_sales_panel(Sources(spark, root))


def run_monthly_sales_panel(spark: SparkSession, root: str) -> DataFrame:
    return panel_of(spark, root)


def run_history_check(spark: SparkSession, root: str) -> DataFrame:
    return history_check(panel_of(spark, root))


def run_supervised_panel(spark: SparkSession, root: str) -> DataFrame:
    return supervised_panel(panel_of(spark, root))


def run_year_weights(spark: SparkSession, root: str) -> DataFrame:
    return year_weights(panel_of(spark, root))


def run_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return holdout_split(supervised_panel(panel_of(spark, root)))


def run_impute_negatives(spark: SparkSession, root: str) -> DataFrame:
    return impute_negatives(panel_of(spark, root))


def run_seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_decomposition(panel_of(spark, root))


def run_series_scale(spark: SparkSession, root: str) -> DataFrame:
    return series_scale(panel_of(spark, root))


def run_sliding_sequences(spark: SparkSession, root: str) -> DataFrame:
    return sliding_sequences(panel_of(spark, root))


def run_series_tail(spark: SparkSession, root: str) -> DataFrame:
    return series_tail(panel_of(spark, root))


def run_planner_forecast(spark: SparkSession, root: str) -> DataFrame:
    return planner_forecast(Sources(spark, root).planner_loads)


def run_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return feature_drift(supervised_panel(panel_of(spark, root)))
