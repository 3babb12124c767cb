"""Market baskets: which products customers buy together.

A basket is a till transaction or a web order, net of voids. Baskets are built
once and stored, since pair counts, product counts and the number of baskets
all read them. Pairs are counted with partial aggregates, so a popular pair
never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.orders import DEFAULT_RULES, POS_TXN_KEY, WEB_ORDER_KEY, ChannelRules, pos_voids, web_voids
from shelfline.session import cut_lineage
from shelfline.sources.tables import Sources


def baskets(pos: DataFrame, headers: DataFrame, lines: DataFrame, voids: DataFrame,
            rules: ChannelRules = DEFAULT_RULES) -> DataFrame:
    """One row per basket with ``skus``, its distinct products in binary order."""
    store = (pos.where(F.col("sale_type").isin(*rules.store_sale_types))
             .join(pos_voids(voids), POS_TXN_KEY, "left_anti")
             .groupBy(*POS_TXN_KEY).agg(F.collect_set("sku").alias("skus")))
    confirmed = headers.where(F.trim("confirmed") == rules.web_confirmed).select(*WEB_ORDER_KEY)
    web = (lines.join(confirmed, WEB_ORDER_KEY, "left_semi")
           .join(web_voids(voids), ["external_order_no", "sku"], "left_anti")
           .groupBy(*WEB_ORDER_KEY).agg(F.collect_set("sku").alias("skus")))
    return store.select("skus").unionByName(web.select("skus")).select(F.array_sort("skus").alias("skus"))


def product_affinity(found: DataFrame) -> DataFrame:
    """Support, confidence both ways and lift of every pair that shares a basket."""
    found = cut_lineage(found)
    total = F.lit(found.count())
    sold = found.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count("*").alias("n"))
    first = found.select("skus", F.posexplode("skus").alias("at", "sku_a"))
    pairs = (first.select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets")))
    rows = (pairs.join(sold.select(F.col("sku").alias("sku_a"), F.col("n").alias("n_a")), "sku_a")
            .join(sold.select(F.col("sku").alias("sku_b"), F.col("n").alias("n_b")), "sku_b"))
    forth = F.col("baskets") / F.col("n_a")
    return rows.select("sku_a", "sku_b", "baskets", (F.col("baskets") / total).alias("support"),
                       forth.alias("confidence_ab"), (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
                       (forth / (F.col("n_b") / total)).alias("lift"))


def run_product_affinity(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return product_affinity(baskets(s.pos_lines, s.web_orders, s.web_order_lines, s.void_records))
