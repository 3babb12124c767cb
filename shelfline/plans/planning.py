"""Planning: combos of skus, base-unit stock through bills of materials, and
the monthly planning grid.

Stock quantities come from the catalogue (fixed size) and the closure is
computed for all skus, or all combos, at once by the frontier joins in
``shelfline.operators.bom``; nothing is looped per sku on the driver.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators import bom as bomops
from shelfline.plans import inventory, series
from shelfline.sources.grids import import_sheets
from shelfline.sources.tables import Sources

QTY = "decimal(38,9)"


def first_combo_sku(loads: DataFrame) -> DataFrame:
    """Lead sku (before the first slash, trimmed) and member count per combo."""
    combos = loads.select("product_combo").distinct()
    parts = F.split("product_combo", "/", -1)
    return combos.select(
        "product_combo",
        F.trim(F.split_part("product_combo", F.lit("/"), F.lit(1))).alias("first_sku"),
        F.size(F.filter(parts, lambda p: F.trim(p) != "")).cast("int").alias("n_skus"))


def combo_members(loads: DataFrame) -> DataFrame:
    """(combo, sku) for each distinct trimmed member of each planning combo."""
    combos = loads.select(F.col("product_combo").alias("combo")).distinct()
    return (combos.select("combo", F.explode(F.split("combo", "/", -1)).alias("sku"))
            .select("combo", F.trim("sku").alias("sku")).where(F.col("sku") != "").distinct())


def bom_where_used(bom: DataFrame) -> DataFrame:
    return bomops.where_used(bom)


def bom_conversion_rates(bom: DataFrame, products: DataFrame) -> DataFrame:
    return bomops.conversion_rates(bom, products.select("sku"))


def _stock(products: DataFrame) -> DataFrame:
    return products.select(F.col("sku").alias("ancestor"), F.col("stock_qty").alias("_stock"))


def _base_units() -> Column:
    """Stock times rate, summed; the digits of the factors keep it exact."""
    return F.sum(F.col("_stock").cast("decimal(15,3)") * F.col("rate").cast("decimal(22,9)"))


def bom_total_quantity(bom: DataFrame, products: DataFrame) -> DataFrame:
    """Stock of every sku in base units, including units inside its ancestors."""
    rates = bomops.conversion_rates(bom, products.select("sku"))
    contrib = (rates.join(_stock(products), "ancestor", "inner")
               .groupBy("sku").agg(_base_units().alias("_t")))
    return (products.select("sku").distinct().join(contrib, "sku", "left")
            .select("sku", F.coalesce(F.col("_t"), F.lit(0)).cast(QTY).alias("total")))


def bom_combo_quantity(bom: DataFrame, products: DataFrame, loads: DataFrame) -> DataFrame:
    """Base-unit stock of each combo, ignoring edges whose parent is a member."""
    members = combo_members(loads)
    known = members.join(products.select("sku"), "sku", "left_semi")
    excluded = members.select("combo", F.col("sku").alias("parent_sku"))
    rates = bomops.conversion_rates(bom, known, excluded_parents=excluded, group_col="combo")
    contrib = (rates.join(_stock(products), "ancestor", "inner")
               .groupBy("combo").agg(_base_units().alias("_t")))
    combos = loads.select(F.col("product_combo").alias("combo")).distinct()
    return combos.join(contrib, "combo", "left").select(
        "combo", F.coalesce(F.col("_t"), F.lit(0)).cast(QTY).alias("total"))


def bom_component_equivalent(bom: DataFrame, products: DataFrame, loads: DataFrame) -> DataFrame:
    """Sum over a combo's outside direct components of stock / required qty."""
    members = combo_members(loads)
    edges = bomops.distinct_edges(bom).where(F.col("component_qty") != 0)
    inside = members.select("combo", F.col("sku").alias("parent_sku"))
    comp_inside = members.select("combo", F.col("sku").alias("component_sku"))
    stock = products.select(F.col("sku").alias("component_sku"), F.col("stock_qty"))
    e = (edges.join(inside, "parent_sku").join(comp_inside, ["combo", "component_sku"], "left_anti")
         .join(stock, "component_sku"))
    per = e.groupBy("combo").agg(
        F.sum(F.col("stock_qty").cast("double") / F.col("component_qty").cast("double")).alias("_eq"))
    combos = loads.select(F.col("product_combo").alias("combo")).distinct()
    return combos.join(per, "combo", "left").select(
        "combo", F.coalesce(F.col("_eq"), F.lit(0.0)).alias("equivalent"))


# Rows that a planner sees for each product and month, all of which this library
# computes, and the report that fills them.
GRID_MEASURES: list[tuple[str, str]] = [
    ("opening_stock", "inventory_rollforward"),
    ("net_store_sales", "net_store_sales"),
    ("net_transfers", "net_transfers"),
    ("planner_forecast", "planner_forecast"),
    ("model_forecast", "forecast_publish"),
    ("stock_in_base_units", "bom_total_quantity"),
    ("shortfall", "supply_shortfall"),
]


def planning_grid(products: DataFrame, dept: str = "3", year: int = 2024,
                  measures: list[tuple[str, str]] = GRID_MEASURES) -> DataFrame:
    """Blank grid: each department product x measure row x month, Jan to next June.

    Stored long (one value per cell); a wide sheet is a ``pivot`` on month.
    """
    rows = F.array(*[F.struct(F.lit(i + 1).alias("row_no"), F.lit(m).alias("measure"),
                              F.lit(k).alias("block")) for i, (m, k) in enumerate(measures)])
    months = F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year + 1, 6, 1)),
                        F.expr("INTERVAL 1 MONTH"))
    return (products.where(F.col("dept_code") == dept)
            .select("sku", F.explode(rows).alias("m"))
            .select("sku", "m.row_no", "m.measure", "m.block", F.explode(months).alias("month"))
            .withColumn("value", F.lit(None).cast("double")))


def planning_grid_update(grid: DataFrame, updates: DataFrame | None, month: dt.date,
                         measure: str | None = None) -> DataFrame:
    """Replace one month's values from ``updates``, or blank one measure in it.

    ``updates`` holds (sku, measure, month, value). With ``measure`` given and
    no updates, that measure's cells of the month are blanked. Other months
    are untouched.
    """
    in_month = F.col("month") == F.lit(month)
    if updates is None:
        target = in_month & (F.col("measure") == measure)
        return grid.withColumn("value", F.when(target, F.lit(None).cast("double")).otherwise(F.col("value")))
    u = (updates.where(in_month)
         .select("sku", "measure", "month", F.col("value").cast("double").alias("_new")))
    if measure is not None:
        u = u.where(F.col("measure") == measure)
    replaced = u.select("measure").distinct()
    j = (grid.join(u, ["sku", "measure", "month"], "left")
         .join(replaced.withColumn("_touched", F.lit(True)), "measure", "left"))
    touched = in_month & F.col("_touched").isNotNull()
    return j.select("sku", "row_no", "measure", "block", "month",
                    F.when(touched, F.col("_new")).otherwise(F.col("value")).alias("value"))


def realized_sales_updates(pos: DataFrame, products: DataFrame, month: dt.date, dept: str,
                           measure: str = "net_store_sales") -> DataFrame:
    """The month's realized net store sales as grid updates for one measure."""
    sales = inventory.monthly_net_sales(pos, products, month, inventory.add_months(month, 1), dept)
    return (sales.groupBy("sku", "month").agg(F.sum("net_qty").alias("value"))
            .withColumn("measure", F.lit(measure)))


def supply_shortfall(bom: DataFrame, products: DataFrame, loads: DataFrame) -> DataFrame:
    """Units left and missing per combo and month of the planners' newest version.

    A load repeated with the same quantity counts once; revised quantities add
    up. Stock is used up month by month, so a later month sees what is left.
    """
    newest = loads.join(loads.agg(F.max("version_month").alias("version_month")), "version_month", "left_semi")
    demand = (newest.select("version_month", "product_combo", "target_month", F.coalesce("qty", F.lit(0.0)).alias("qty")).distinct()
              .groupBy("version_month", "product_combo", "target_month").agg(F.sum("qty").alias("demand")))
    stock = bom_combo_quantity(bom, products, newest).select(F.col("combo").alias("product_combo"), F.col("total").alias("stock"))
    so_far = Window.partitionBy("product_combo").orderBy("target_month")
    left = F.col("stock").cast("double") - F.sum("demand").over(so_far)
    return demand.join(stock, "product_combo").select(
        "version_month", "product_combo", "target_month", F.round("demand", 3).alias("demand"), "stock",
        F.round(left, 3).alias("remaining"), F.round(F.greatest(-left, F.lit(0.0)), 3).alias("shortfall"))


#: Rows of planners' sheets that can be held against what happened.
COMPARED = ("Factory order", "Store sales", "Web sales", "Sent to others")


def sent_to_others(transfers: DataFrame, products: DataFrame, depts: tuple[str, ...] = ("1", "2", "3")) -> DataFrame:
    """sku, month and quantity sent from each product's own department to the others,
    net of what came back. The shared hub sends for every department; a month with
    nothing but goods sent back is left out."""
    own = F.col("dept_code")

    def sender(c: str) -> Column:
        return (F.col(c) == inventory.HUB_WAREHOUSE) | (inventory.warehouse_dept(c) == own)

    def receiver(c: str) -> Column:
        return ~sender(c) & inventory.warehouse_dept(c).isin(*depts)

    sent = F.sum(F.when((F.col("doc_type") == "TF") & sender("from_wh") & receiver("to_wh"), F.col("qty")))
    back = F.sum(F.when((F.col("doc_type") == "TB") & receiver("from_wh") & sender("to_wh"), F.col("qty")))
    return (transfers.where(inventory.confirmed()).join(products.select("sku", "dept_code"), "sku")
            .groupBy("sku", F.trunc("doc_date", "month").alias("month"))
            .agg((sent - F.coalesce(back, F.lit(0))).alias("qty")).where("qty is not null"))


def monthly_actuals(src: Sources) -> DataFrame:
    """(measure, sku, month, qty) under the names that planners give these rows."""
    ordered = src.stock_moves.where(F.col("doc_type").isin("PO", "PR")).select(
        "sku", F.trunc("move_date", "month").alias("month"), (F.col("qty") * F.col("direction")).alias("qty"))
    found = {"Factory order": ordered, "Store sales": series.store_quantities(src), "Web sales": series.web_quantities(src),
             "Sent to others": sent_to_others(src.transfer_lines, src.products)}
    parts = [rows.groupBy("sku", "month").agg(F.sum("qty").cast("decimal(38,3)").alias("qty")).withColumn("measure", F.lit(measure))
             for measure, rows in found.items()]
    return reduce(DataFrame.unionByName, parts)


def plan_vs_actual(planned: DataFrame, actuals: DataFrame, end: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Planned cells of months before ``end`` beside what happened.

    A cell can plan several skus joined by slashes, whose figures add up. Nothing found
    is 0; a cell without a product has no actual figure. Only measures that ``actuals``
    can hold belong in ``planned``.
    """
    key = ["sheet_id", "row_no", "product", "measure", "month", "value"]
    skus = F.array_distinct(F.transform(F.split("product", "/"), lambda s: F.trim(s)))
    total = F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(38,3)")
    return (planned.where(F.col("month") < F.lit(end)).select(*key, F.explode_outer(skus).alias("sku"))
            .join(actuals, ["sku", "measure", "month"], "left").groupBy(*key).agg(total.alias("total"))
            .withColumn("actual", F.when(F.col("product").isNotNull(), F.col("total")))
            .select("sheet_id", "row_no", "product", "measure", "month", F.col("value").alias("planned"), "actual",
                    F.round(F.col("value") - F.col("actual").cast("double"), 3).alias("difference")))


# Entry points over a folder of source tables.

def run_plan_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    values, _ = import_sheets(src.planning_sheets)
    return plan_vs_actual(values.where(F.col("measure").isin(*COMPARED)), monthly_actuals(src))


def run_first_combo_sku(spark: SparkSession, root: str) -> DataFrame:
    return first_combo_sku(Sources(spark, root).planner_loads)


def run_bom_where_used(spark: SparkSession, root: str) -> DataFrame:
    return bom_where_used(Sources(spark, root).bom_edges)


def run_bom_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bom_conversion_rates(s.bom_edges, s.products)


def run_bom_total_quantity(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bom_total_quantity(s.bom_edges, s.products)


def run_bom_combo_quantity(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bom_combo_quantity(s.bom_edges, s.products, s.planner_loads)


def run_bom_component_equivalent(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bom_component_equivalent(s.bom_edges, s.products, s.planner_loads)


def run_supply_shortfall(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return supply_shortfall(s.bom_edges, s.products, s.planner_loads)


def run_planning_grid(spark: SparkSession, root: str) -> DataFrame:
    return planning_grid(Sources(spark, root).products)


def run_planning_grid_update(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    month = dt.date(2024, 6, 1)
    grid = planning_grid(s.products, "3", 2024)
    filled = planning_grid_update(grid, realized_sales_updates(s.pos_lines, s.products, month, "3"), month)
    return planning_grid_update(filled, None, month, "model_forecast")
