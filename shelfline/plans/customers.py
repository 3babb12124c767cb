"""Customer features over the member order table: RFM, repeat buyers, labels,
seasonal loyalty, pack units and loyalty points.

Every feature family is a single grouped aggregate per customer, so Spark's
partial (map-side) aggregation collapses even a customer holding a large share
of all lines before the shuffle. Distinct-day counts are planned by Spark as a
two-level aggregate over (customer, day), which is bounded by the calendar.
Scalars such as a table-wide cutoff stay inside the plan as scalar subqueries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import pack_factor
from shelfline.plans import orders
from shelfline.session import cut_lineage
from shelfline.sources.tables import Sources

AS_OF = dt.date(2024, 7, 1)
WINDOW_START = dt.date(2021, 1, 1)
GAS_CYLINDER = "Gas Cylinder"


def rfm_aggregates(when: Column | None = None, with_quantity: bool = True,
                   date_col: str = "order_date") -> list[Column]:
    """Aggregate expressions of the RFM family, optionally over a row subset."""
    def keep(c: Column) -> Column:
        return c if when is None else F.when(when, c)

    d = F.col(date_col)
    aggs = [
        F.countDistinct(keep(d)).alias("frequency"),
        F.min(keep(d)).alias("_first"),
        F.max(keep(d)).alias("_last"),
        F.count(keep(F.lit(1))).alias("_n"),
        F.sum(keep(F.col("amount"))).alias("price_sum"),
        F.count(keep(F.when(F.col("channel") == "store", 1))).alias("store_lines"),
        F.count(keep(F.when(F.col("channel") == "web", 1))).alias("web_lines"),
    ]
    if with_quantity:
        aggs.append(F.sum(keep(F.col("quantity"))).alias("quantity_sum"))
    return aggs


def rfm_columns(assess: dt.date, with_quantity: bool = True,
                anchor: Column | None = None) -> list[Column]:
    """Derived RFM columns from the aggregates; ``anchor`` measures recency and T."""
    a = F.lit(assess) if anchor is None else anchor
    span = F.datediff("_last", "_first")
    cols = [
        F.col("frequency"),
        F.datediff(a, F.col("_last")).cast("int").alias("recency"),
        F.datediff(a, F.col("_first")).cast("int").alias("T"),
        span.cast("int").alias("span"),
        F.col("price_sum").cast("decimal(28,3)").alias("price_sum"),
        (F.col("price_sum").cast("double") / F.col("_n")).alias("price_mean"),
    ]
    if with_quantity:
        cols += [
            F.col("quantity_sum").cast("decimal(28,3)").alias("quantity_sum"),
            (F.col("quantity_sum").cast("double") / F.col("_n")).alias("quantity_mean"),
        ]
    cols += [
        F.when(F.col("frequency") > 1, span.cast("double") / (F.col("frequency") - 1))
        .otherwise(F.lit(0.0)).alias("repurchase_period_mean"),
        F.col("store_lines"), F.col("web_lines"),
        F.col("_last").alias("last_date"),
    ]
    return cols


def in_window(start: dt.date, assess: dt.date, date_col: str = "order_date") -> Column:
    return (F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(assess))


def rfm(lines: DataFrame, start: dt.date = WINDOW_START, assess: dt.date = AS_OF,
        keys: tuple[str, ...] = ("phone",)) -> DataFrame:
    """RFM features per key over lines dated in ``[start, assess)``."""
    return (lines.where(in_window(start, assess))
            .groupBy(*keys).agg(*rfm_aggregates())
            .select(*keys, *rfm_columns(assess), F.lit(assess).alias("assess_date")))


def rfm_seasonal(lines: DataFrame, start: dt.date = WINDOW_START,
                 assess: dt.date = AS_OF) -> DataFrame:
    """RFM per (phone, calendar quarter) pooled across years, densified.

    Every phone gets all four quarters; empty quarters are zero with NULL
    last_date. Densifying is a per-phone explode of four quarters joined to the
    observed aggregates on the phone key, not a cross product of tables.
    """
    win = lines.where(in_window(start, assess)).withColumn("quarter", F.quarter("order_date"))
    observed = (win.groupBy("phone", "quarter").agg(*rfm_aggregates())
                .select("phone", "quarter", *rfm_columns(assess)))
    grid = (win.select("phone").distinct()
            .select("phone", F.explode(F.array(*[F.lit(q) for q in (1, 2, 3, 4)])).alias("quarter")))
    zero = {
        "frequency": F.lit(0).cast("bigint"), "recency": F.lit(0), "T": F.lit(0),
        "span": F.lit(0), "price_sum": F.lit(0).cast("decimal(28,3)"), "price_mean": F.lit(0.0),
        "quantity_sum": F.lit(0).cast("decimal(28,3)"), "quantity_mean": F.lit(0.0),
        "repurchase_period_mean": F.lit(0.0), "store_lines": F.lit(0).cast("bigint"),
        "web_lines": F.lit(0).cast("bigint"),
    }
    joined = grid.join(observed, ["phone", "quarter"], "left")
    return joined.select(
        "phone", "quarter",
        *[F.coalesce(F.col(c), z).alias(c) for c, z in zero.items()],
        "last_date", F.lit(assess).alias("assess_date"))


def repeat_buyer_lines(lines: DataFrame, as_of: dt.date = AS_OF, min_days: int = 2) -> DataFrame:
    """Lines of customers with at least ``min_days`` distinct purchase days.

    A semi join against the qualifying customers keeps every line unchanged;
    AQE splits a skewed customer partition of the large side if needed. Columns that
    ``lines`` lacks are left out.
    """
    columns = ["channel", "source_ref", "line_no", "sku", "phone", "order_date", "quantity", "amount"]
    before = lines.where(F.col("order_date") < F.lit(as_of))
    keep = (before.groupBy("phone").agg(F.countDistinct("order_date").alias("_days"))
            .where(F.col("_days") >= min_days).select("phone"))
    return (before.join(keep, "phone", "left_semi")
            .select(*[c for c in columns if c in lines.columns]))


def repurchase_training_set(lines: DataFrame, start: dt.date = WINDOW_START,
                            as_of: dt.date = AS_OF, n_days: int = 120,
                            anchor: str = "as_of") -> DataFrame:
    """Labelled RFM rows at a cutoff ``n_days`` before the latest purchase.

    cutoff = latest order date of all lines minus ``n_days``. Features use
    lines on or before it; label is 1 when the customer buys after it. With
    ``anchor='as_of'`` recency and T are measured from ``as_of``; with
    ``anchor='cutoff'`` from the cutoff itself.
    """
    win = lines.where(in_window(start, as_of))
    cutoff = win.agg(F.date_sub(F.max("order_date"), n_days)).scalar()
    win = win.withColumn("cutoff", cutoff)
    before = F.col("order_date") <= F.col("cutoff")
    grouped = win.groupBy("phone").agg(
        *rfm_aggregates(when=before, with_quantity=False),
        F.max((F.col("order_date") > F.col("cutoff")).cast("int")).alias("label"),
        F.first("cutoff").alias("cutoff"))
    anchor_col = F.lit(as_of) if anchor == "as_of" else F.col("cutoff")
    return (grouped.where(F.col("_n") > 0)
            .select("phone", *rfm_columns(as_of, with_quantity=False, anchor=anchor_col),
                    "cutoff", F.col("label").cast("int"))
            .drop("last_date"))


# Seasonal loyalty weight by number of years bought in the season; more than
# the last listed count gives NULL.
LOYALTY_WEIGHTS = {1: 0.0, 2: 0.1, 3: 0.2, 4: 0.3, 5: 0.4}


def seasonal_loyalty_weights(lines: DataFrame, assess_year: int = 2024,
                             months: tuple[int, int] = (5, 10), past_years: int = 2) -> DataFrame:
    """Years of the past ``past_years`` with a purchase in the season, and weight."""
    y = F.year("order_date")
    m = F.month("order_date")
    rows = lines.where((y >= assess_year - past_years) & (y < assess_year)
                       & m.between(months[0], months[1]))
    counted = rows.groupBy("phone").agg(F.countDistinct(y).alias("years"))
    weight = None
    for n, w in LOYALTY_WEIGHTS.items():
        weight = (F.when(F.col("years") == n, F.lit(w)) if weight is None
                  else weight.when(F.col("years") == n, F.lit(w)))
    return counted.select("phone", "years", weight.alias("weight"))


def year_purchase_counts(lines: DataFrame) -> DataFrame:
    """Order lines per customer and calendar year, long form."""
    return (lines.groupBy("phone", F.year("order_date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("lines")))


def pack_units_ytd(lines: DataFrame, as_of: dt.date = AS_OF,
                   category: str = GAS_CYLINDER) -> DataFrame:
    """Units of the category bought since 1 January, pack sizes multiplied in."""
    year_start = dt.date(as_of.year, 1, 1)
    counts = ((F.col("category_2") == category) & (F.col("amount") > 0)
              & (F.col("quantity") > 0) & (F.col("order_date") >= F.lit(year_start)))
    units = F.when(counts, F.col("quantity") * pack_factor("product_name")).otherwise(F.lit(0))
    return (lines.groupBy("phone")
            .agg(F.sum(units).cast("decimal(38,3)").alias("units")))


def cylinder_multipliers(products: DataFrame, bom: DataFrame,
                         category: str = GAS_CYLINDER) -> DataFrame:
    """Per parent sku: summed quantity of its components in the category."""
    cat = products.where(F.col("category_2") == category).select(
        F.col("sku").alias("component_sku"))
    edges = bom.select("parent_sku", "component_sku", "component_qty").distinct()
    return (edges.join(cat, "component_sku", "left_semi")
            .groupBy(F.col("parent_sku").alias("sku"))
            .agg(F.sum("component_qty").alias("multiplier")))


def loyalty_points(src: Sources, today: dt.date = AS_OF, campaign_year: int = 2024,
                   store_settle_days: int = 2, web_settle_days: int = 10,
                   category: str = GAS_CYLINDER) -> DataFrame:
    """Settled, unvoided points per trimmed phone for the campaign year."""
    start = dt.date(campaign_year, 1, 1)
    store = (orders.store_member_lines(src.pos_lines, src.members, src.void_records)
             .where((F.col("sale_date") < F.lit(today - dt.timedelta(days=store_settle_days)))
                    & (F.col("sale_date") >= F.lit(start))
                    & (F.year("sale_date") == campaign_year))
             .select("phone", "sku", F.col("qty").alias("quantity"), "amount"))
    web = (orders.web_member_lines(src.web_orders, src.web_order_lines, src.void_records)
           .where((F.col("order_date") < F.lit(today - dt.timedelta(days=web_settle_days)))
                  & (F.col("order_date") >= F.lit(start))
                  & (F.year("order_date") == campaign_year))
           .select("phone", "sku", "quantity", "amount"))
    mult = cylinder_multipliers(src.products, src.bom_edges, category)
    cat = (src.products.where(F.col("category_2") == category)
                .select("sku", F.lit(True).alias("_in_cat")))
    lines = (store.unionByName(web)
             .withColumn("phone", F.trim("phone"))
             .join(mult, "sku", "left").join(cat, "sku", "left"))
    qualifies = ((F.col("_in_cat") | F.col("multiplier").isNotNull())
                 & (F.col("amount") > 0) & (F.length("phone") == 10))
    return (lines.where(qualifies)
            .groupBy("phone")
            .agg(F.sum(F.col("quantity") * F.coalesce(F.col("multiplier"), F.lit(1)))
                 .cast("decimal(38,3)").alias("points")))


def purchase_month_profile(lines: DataFrame, start: dt.date = WINDOW_START, assess: dt.date = AS_OF) -> DataFrame:
    """RFM per (phone, calendar month), the month's share of the customer's
    purchase days, and the customer's strongest month.

    The strongest month has the most purchase days, then the highest amount,
    then comes first in the year.
    """
    months = (lines.where(in_window(start, assess)).withColumn("month", F.month("order_date"))
              .groupBy("phone", "month").agg(*rfm_aggregates()).select("phone", "month", *rfm_columns(assess)))
    own = Window.partitionBy("phone")
    best = own.orderBy(F.desc("frequency"), F.desc("price_sum"), "month")
    return (months.withColumn("share", F.col("frequency") / F.sum("frequency").over(own))
            .withColumn("peak", F.row_number().over(best) == 1).drop("store_lines", "web_lines"))


RETURNED_EMPTIES = ["P0000002", "P0000006"]


def cohort_retention(lines: DataFrame, end: dt.date = AS_OF, category: str = GAS_CYLINDER) -> DataFrame:
    """Customers of each starting month who buy in each month after it.

    Returned empties, sold as exchanges under their own skus, don't count.
    Months without a purchase are listed with zero.
    """
    empty = F.coalesce(F.contains("product_name", F.lit("Exchange")) & F.col("sku").isin(RETURNED_EMPTIES), F.lit(False))
    rows = (lines.where((F.col("category_2") == category) & (F.col("order_date") < F.lit(end)) & ~empty)
            .groupBy("phone", F.trunc("order_date", "month").alias("month")).agg(F.sum("amount").alias("amount"))
            .withColumn("cohort", F.min("month").over(Window.partitionBy("phone"))))
    since = F.months_between("month", "cohort").cast("int")
    bought = rows.groupBy("cohort", since.alias("months_since")).agg(F.count("*").alias("active"), F.sum("amount").alias("amount"))
    last = F.months_between(F.add_months(F.lit(end), -1), "cohort").cast("int")
    grid = (bought.where("months_since = 0").select("cohort", F.col("active").alias("customers"))
            .withColumn("months_since", F.explode(F.sequence(F.lit(0), last))))
    zero = F.lit(0)
    return grid.join(bought, ["cohort", "months_since"], "left").select(
        "cohort", "months_since", "customers", F.coalesce("active", zero).alias("active"),
        F.coalesce("amount", zero).cast("decimal(38,3)").alias("amount"),
        (F.coalesce("active", zero) / F.col("customers")).alias("retention"))


# Entry points over a folder of source tables.

def overdue_repeat_buyers(features: DataFrame) -> DataFrame:
    """Repeat buyers whose days since the last purchase exceed their mean gap.

    The call list behind the repurchase scores. The test compares integers
    (recency x (frequency - 1) > span), so no rounding of the mean gap can
    move a customer across the line; ``overdue_days`` is how far past the
    mean gap the customer is.
    """
    late = (F.col("frequency") >= 2) & (F.col("recency") * (F.col("frequency") - 1) > F.col("span"))
    return features.where(late).select(
        "phone", "frequency", "recency", "span", "repurchase_period_mean", "last_date",
        (F.col("recency") - F.col("repurchase_period_mean")).alias("overdue_days"))


def order_rows(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_lines(Sources(spark, root), AS_OF)


def run_rfm_features(spark: SparkSession, root: str) -> DataFrame:
    return rfm(order_rows(spark, root))


def run_overdue_repeat_buyers(spark: SparkSession, root: str) -> DataFrame:
    return overdue_repeat_buyers(rfm(order_rows(spark, root)))


def run_rfm_seasonal(spark: SparkSession, root: str) -> DataFrame:
    return rfm_seasonal(order_rows(spark, root))


def run_repeat_buyer_lines(spark: SparkSession, root: str) -> DataFrame:
    return repeat_buyer_lines(order_rows(spark, root))


def run_repurchase_training_set(spark: SparkSession, root: str) -> DataFrame:
    # finding repeat buyers, the cutoff and the features each read the order lines: they are consolidated once
    lines = order_rows(spark, root).where(F.col("order_date") < F.lit(AS_OF)).select("channel", "phone", "order_date", "amount")
    return repurchase_training_set(repeat_buyer_lines(cut_lineage(lines)))


def run_seasonal_loyalty_weights(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_loyalty_weights(order_rows(spark, root))


def run_year_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    return year_purchase_counts(order_rows(spark, root))


def run_pack_units_ytd(spark: SparkSession, root: str) -> DataFrame:
    return pack_units_ytd(order_rows(spark, root))


def run_loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    return loyalty_points(Sources(spark, root))


def run_purchase_month_profile(spark: SparkSession, root: str) -> DataFrame:
    return purchase_month_profile(order_rows(spark, root))


def run_cylinder_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort_retention(order_rows(spark, root))
