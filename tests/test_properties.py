"""Results do not depend on how the input rows are ordered or partitioned,
and the roll-forward report adds up."""

import os

import pytest
from pyspark.sql import functions as F

from shelfline.plans import customers, inventory, orders, series
from shelfline.sources.tables import SCHEMAS, Sources


def root_of(sf):
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{sf}"


class Shuffled(Sources):
    """Sources whose tables arrive in a different order and partitioning."""

    def __getattr__(self, name):
        df = super().__getattr__(name)
        return df.repartition(7, F.xxhash64(*df.columns)).sortWithinPartitions(F.rand(3))


def same(a, b):
    assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_lines_and_rfm_ignore_partitioning(spark, sf):
    plain = orders.order_lines(Sources(spark, root_of(sf)), customers.AS_OF)
    moved = orders.order_lines(Shuffled(spark, root_of(sf)), customers.AS_OF)
    same(plain, moved)
    same(customers.rfm(plain), customers.rfm(moved.repartition(3)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_panel_and_net_sales_ignore_partitioning(spark, sf):
    same(series.monthly_sales_panel(Sources(spark, root_of(sf))),
         series.monthly_sales_panel(Shuffled(spark, root_of(sf))))
    s, t = Sources(spark, root_of(sf)), Shuffled(spark, root_of(sf))
    same(inventory.net_store_sales(s.pos_lines), inventory.net_store_sales(t.pos_lines))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rollforward_adds_up(spark, sf):
    s = Sources(spark, root_of(sf))
    report = inventory.inventory_rollforward(s.stock_snapshots, s.stock_moves)
    signed = F.col("opening")
    for name, _, negative in inventory.MOVEMENT_CLASSES:
        signed = signed + (-F.col(name) if negative else F.col(name))
    assert report.where(signed != F.col("closing")).count() == 0
    # The report's opening is the opening job's figure; skus that only move
    # within the month open at zero.
    opening = inventory.inventory_opening(s.stock_snapshots, s.stock_moves)
    same(report.join(opening.select("sku"), "sku", "left_semi").select("sku", "opening"),
         opening.select("sku", "opening"))
    assert (report.join(opening, "sku", "left_anti").where(F.col("opening") != 0).count() == 0)


def test_web_orders_and_their_lines_are_shuffled_once_each(spark):
    headers, lines = (spark.createDataFrame([], SCHEMAS[t]) for t in ("web_orders", "web_order_lines"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent to every task
    try:
        documents = orders.web_order_documents(headers, lines)
        plan = documents._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2
