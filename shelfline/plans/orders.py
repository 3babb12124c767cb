"""Order consolidation: store and web sales of members, net of voids and bundles.

The order table is the base of every customer feature. It is built as one lazy
plan: the catalogue and bill of materials are small fixed dimensions and are
broadcast after a size check, so the hot gas-cylinder sku never concentrates
in one shuffle partition; voids are removed with anti joins; member lookups
are hash joins on trimmed codes (AQE splits a skewed member if one appears).
"""

from __future__ import annotations

from dataclasses import dataclass, field
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import starts_with_any, valid_phone
from shelfline.session import fresh_location
from shelfline.sources import sinks
from shelfline.sources.tables import Sources, unique_rows

POS_TXN_KEY = ["sale_date", "store_code", "till_no", "txn_no"]
POS_LINE_KEY = POS_TXN_KEY + ["line_no"]
WEB_ORDER_KEY = ["order_no", "order_type"]


@dataclass(frozen=True)
class ChannelRules:
    """Which lines count as member sales in each channel."""

    store_sale_types: tuple[str, ...] = ("01",)
    web_customer_prefixes: tuple[str, ...] = ("EC", "APP")
    web_confirmed: str = "Y"
    bundle_type: str = "V"
    extra: dict = field(default_factory=dict)


DEFAULT_RULES = ChannelRules()


def pos_voids(voids: DataFrame) -> DataFrame:
    """Voided till transactions, one row per transaction key."""
    return (voids.where(F.col("channel") == "pos")
            .select(*POS_TXN_KEY).where(F.col("txn_no").isNotNull()).distinct())


def web_voids(voids: DataFrame) -> DataFrame:
    """Voided (external order, sku) pairs of web orders."""
    return (voids.where(F.col("channel") == "web")
            .select("external_order_no", "sku")
            .where(F.col("external_order_no").isNotNull()).distinct())


def web_quantity() -> F.Column:
    """Web quantity: ordered plus bonus units, a missing bonus being zero."""
    return (F.col("qty") + F.coalesce(F.col("qty_extra"), F.lit(0))).cast("decimal(18,3)")


def web_order_documents(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct web order lines left-joined to their distinct headers."""
    h = unique_rows(headers, "web_orders", [
        *WEB_ORDER_KEY, "order_date", "customer_code", "member_phone",
        "channel", "confirmed", "placed_at"])
    ln = unique_rows(lines, "web_order_lines", [
        "sku", "qty", "qty_extra", "amount", "external_order_no"])
    return (ln.join(h, WEB_ORDER_KEY, "left")
            .select(*WEB_ORDER_KEY, "line_no", "sku",
                    web_quantity().alias("quantity"), "amount", "external_order_no",
                    "order_date", "customer_code", "member_phone", "channel",
                    "confirmed", "placed_at"))


def first_external_order(lines: DataFrame) -> DataFrame:
    """Lowest external order number per web order, NULL winning when present.

    A grouped aggregate (not a window) so that a very large order is reduced
    map-side before the shuffle.
    """
    ln = lines.select(*WEB_ORDER_KEY, "line_no", "external_order_no").distinct()
    return (ln.groupBy(*WEB_ORDER_KEY).agg(
        F.max(F.col("external_order_no").isNull().cast("int")).alias("_has_null"),
        F.min("external_order_no").alias("_lowest"),
        F.count(F.lit(1)).alias("n_lines"))
        .select(*WEB_ORDER_KEY,
                F.when(F.col("_has_null") == 1, F.lit(None).cast("string"))
                .otherwise(F.col("_lowest")).alias("external_order_no"),
                "n_lines"))


def store_member_lines(pos: DataFrame, members: DataFrame, voids: DataFrame,
                       rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """Member store sales: sale lines of unvoided transactions with phone."""
    lines = (unique_rows(pos, "pos_lines", ["member_code", "sale_type", "sku", "qty", "amount"])
             .where(F.col("sale_type").isin(*rules.store_sale_types) & (F.col("amount") >= 0))
             .join(pos_voids(voids), POS_TXN_KEY, "left_anti")
             .withColumn("_code", F.rtrim("member_code"))
             .where(F.col("_code").isNotNull()))
    m = members.select(F.rtrim("member_code").alias("_code"), "member_id", "phone")
    return (lines.join(m, "_code", "inner")
            .select(*POS_LINE_KEY, "member_id", "phone", "sku", "qty", "amount"))


def web_member_lines(headers: DataFrame, lines: DataFrame, voids: DataFrame,
                     rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """Confirmed consumer web lines with phone, net of voided (order, sku) pairs."""
    docs = web_order_documents(headers, lines)
    kept = docs.where(
        (F.trim("confirmed") == rules.web_confirmed)
        & starts_with_any("customer_code", list(rules.web_customer_prefixes))
        & (F.col("amount") >= 0))
    kept = kept.join(web_voids(voids), ["external_order_no", "sku"], "left_anti")
    return kept.select(*WEB_ORDER_KEY, "line_no", "order_date",
                       F.trim("member_phone").alias("phone"), "sku",
                       "external_order_no", "quantity", "amount")


def bundle_components(products: DataFrame, bom: DataFrame,
                      rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """One-level components of virtual bundles: (bundle_sku, sku, component_qty)."""
    bundles = products.where(F.col("product_type") == rules.bundle_type).select(
        F.col("sku").alias("bundle_sku"))
    edges = bom.select(F.col("parent_sku").alias("bundle_sku"),
                       F.col("component_sku"), "component_qty").distinct()
    return edges.join(bundles, "bundle_sku", "left_semi")


def explode_bundles(lines: DataFrame, products: DataFrame, bom: DataFrame,
                    qty_col: str, rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """Replace virtual-bundle lines by their components, one level deep.

    Component quantity scales the line quantity; the amount is kept whole on
    every component. Lines of other skus, and bundles without edges, pass
    through with ``bundle_sku`` NULL. The component table is a small fixed
    dimension, broadcast after a size check.
    """
    comps = bundle_components(products, bom, rules).withColumnRenamed(
        "bundle_sku", "_parent")
    joined = lines.join(comps, lines["sku"] == comps["_parent"], "left")
    is_bundle = F.col("_parent").isNotNull()
    return (joined
            .withColumn("bundle_sku", F.when(is_bundle, F.col("sku")))
            .withColumn(qty_col, F.when(is_bundle, F.col(qty_col) * F.col("component_qty"))
                        .otherwise(F.col(qty_col)).cast("decimal(18,3)"))
            .withColumn("sku", F.when(is_bundle, F.col("component_sku")).otherwise(F.col("sku")))
            .drop("_parent", "component_sku", "component_qty"))


def bundle_explode(pos: DataFrame, products: DataFrame, bom: DataFrame,
                   rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """Distinct till lines with virtual bundles split into their components."""
    out = explode_bundles(unique_rows(pos, "pos_lines", ["sku", "qty", "amount"]),
                          products, bom, "qty", rules)
    return out.select(*POS_LINE_KEY, "sku", "bundle_sku", "qty", "amount")


def order_lines(src: Sources, as_of: dt.date, rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """The member order-line table of both channels (not yet written)."""
    store = store_member_lines(src.pos_lines, src.members, src.void_records, rules).select(
        F.lit("store").alias("channel"),
        F.concat_ws("|", "store_code", "till_no", "txn_no",
                    F.date_format("sale_date", "yyyy-MM-dd")).alias("source_ref"),
        "line_no", "sku", "phone", F.col("sale_date").alias("order_date"),
        F.col("qty").alias("quantity"), "amount")
    web = web_member_lines(src.web_orders, src.web_order_lines, src.void_records, rules).select(
        F.lit("web").alias("channel"), F.col("order_no").alias("source_ref"),
        "line_no", "sku", "phone", "order_date", "quantity", "amount")
    both = store.unionByName(web)
    products = src.products
    exploded = explode_bundles(both, products, src.bom_edges, "quantity", rules)
    attrs = products.select("sku", "product_name", "category_1", "category_2")
    return (exploded.where(valid_phone("phone"))
            .join(attrs, "sku", "left")
            .select(F.lit(as_of).alias("run_date"), "channel", "source_ref", "line_no",
                    "sku", "bundle_sku", "product_name", "category_1", "category_2",
                    "phone", "order_date", "quantity", "amount"))


def voided_sales_audit(pos: DataFrame, headers: DataFrame, lines: DataFrame,
                       voids: DataFrame) -> DataFrame:
    """Lines removed by voids, per channel and month, with their amounts."""
    store = (unique_rows(pos, "pos_lines", ["amount"]).join(pos_voids(voids), POS_TXN_KEY, "left_semi")
             .select(F.lit("store").alias("channel"),
                     F.trunc("sale_date", "month").alias("month"), "amount"))
    h = unique_rows(headers, "web_orders", ["order_date"])
    web = (unique_rows(lines, "web_order_lines", ["external_order_no", "sku", "amount"]).join(web_voids(voids), ["external_order_no", "sku"], "left_semi")
           .join(h, WEB_ORDER_KEY, "left")
           .select(F.lit("web").alias("channel"),
                   F.trunc("order_date", "month").alias("month"), "amount"))
    return (store.unionByName(web).groupBy("channel", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("amount").cast("decimal(38,3)").alias("amount")))


def sales_restatement(pos: DataFrame, headers: DataFrame, lines: DataFrame, voids: DataFrame,
                      months: int = 3) -> DataFrame:
    """How each month's sales looked at the end of that month and of the next ``months``
    ones, beside the final figure.

    A line counts from the time it was loaded, for web lines together with their order,
    until its first void. ``change`` is what was still to come.
    """
    def first_void(channel: str, key: list[str]) -> DataFrame:
        return voids.where(F.col("channel") == channel).groupBy(*key).agg(F.min("voided_at").alias("removed_at"))

    store = (unique_rows(pos, "pos_lines", ["amount", "loaded_at"])
             .join(first_void("pos", POS_TXN_KEY), POS_TXN_KEY, "left")
             .select(F.lit("store").alias("channel"), F.trunc("sale_date", "month").alias("month"),
                     F.col("loaded_at").alias("known_at"), "removed_at", "amount"))
    confirmed = (unique_rows(headers, "web_orders", ["order_date", "confirmed", "loaded_at"])
                 .where(F.trim("confirmed") == "Y").select(*WEB_ORDER_KEY, "order_date", F.col("loaded_at").alias("order_loaded_at")))
    web = (unique_rows(lines, "web_order_lines", ["external_order_no", "sku", "amount", "loaded_at"])
           .join(confirmed, WEB_ORDER_KEY)
           .join(first_void("web", ["external_order_no", "sku"]), ["external_order_no", "sku"], "left")
           .select(F.lit("web").alias("channel"), F.trunc("order_date", "month").alias("month"),
                   F.greatest("loaded_at", "order_loaded_at").alias("known_at"), "removed_at", "amount"))

    def total(counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col("amount"))), F.lit(0)).cast("decimal(38,3)")

    def as_of_closing(later: int) -> Column:
        closing = F.add_months("month", later + 1).cast("timestamp_ntz")
        return total((F.col("known_at") < closing) & (F.col("removed_at").isNull() | (F.col("removed_at") >= closing)))

    sums = (store.unionByName(web).groupBy("channel", "month")
            .agg(total(F.col("removed_at").isNull()).alias("final_amount"),
                 F.array(*[as_of_closing(k) for k in range(months + 1)]).alias("amounts")))
    return (sums.select("channel", "month", "final_amount", F.posexplode("amounts").alias("months_after", "amount"))
            .select("channel", "month", "months_after", "amount", "final_amount",
                    (F.col("final_amount") - F.col("amount")).cast("decimal(38,3)").alias("change")))


AS_OF = dt.date(2024, 7, 1)


def order_table_location(spark: SparkSession) -> str:
    return fresh_location(spark, "order_table")


def refresh_order_table(src: Sources, path: str, as_of: dt.date = AS_OF,
                        rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """Rebuild the order table at ``path``, replacing its previous content."""
    sinks.overwrite(order_lines(src, as_of, rules), path)
    return src.spark.read.parquet(path)


# Entry points over a folder of source tables.

def run_order_table_refresh(spark: SparkSession, root: str) -> DataFrame:
    return refresh_order_table(Sources(spark, root), order_table_location(spark))


def run_web_order_documents(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return web_order_documents(s.web_orders, s.web_order_lines)


def run_first_external_order(spark: SparkSession, root: str) -> DataFrame:
    return first_external_order(Sources(spark, root).web_order_lines)


def run_store_member_lines(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return store_member_lines(s.pos_lines, s.members, s.void_records)


def run_web_member_lines(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return web_member_lines(s.web_orders, s.web_order_lines, s.void_records)


def run_bundle_explode(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return bundle_explode(s.pos_lines, s.products, s.bom_edges)


def run_voided_sales_audit(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return voided_sales_audit(s.pos_lines, s.web_orders, s.web_order_lines, s.void_records)


def run_sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return sales_restatement(s.pos_lines, s.web_orders, s.web_order_lines, s.void_records)
