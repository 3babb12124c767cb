"""Planning grids survive the round trip through a wide CSV sheet."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfline.plans import planning
from shelfline.sources import grids
from shelfline.sources.tables import Sources


def test_grid_round_trip(spark):
    src = Sources(spark, f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01")
    grid = planning.planning_grid(src.products)
    # Fill some cells, including negatives and fractions; the rest stay blank.
    filled = grid.withColumn(
        "value", F.when(F.col("row_no") % 3 == 0, (F.col("row_no") - 7) * 1.25 + F.month("month")))
    months = sorted({r.month for r in grid.select("month").distinct().collect()})
    assert months[0] == dt.date(2024, 1, 1) and months[-1] == dt.date(2025, 6, 1)
    path = tempfile.mkdtemp(prefix="shelfline-grid-") + "/sheet"
    grids.write_grid(filled, path, months)
    back = grids.read_grid(spark, path, months)
    assert sorted(back.collect()) == sorted(filled.select(*grids.KEYS, "month", "value").collect())


def test_planner_sheet_round_trip(spark):
    src = Sources(spark, f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01")
    grid = planning.planning_grid(src.products)
    filled = grid.withColumn("value", F.when(F.col("row_no") % 4 == 1, F.col("row_no") * 2.5))
    months = sorted({r.month for r in grid.select("month").distinct().collect()})
    path = tempfile.mkdtemp(prefix="shelfline-sheet-") + "/sheet"
    # Made-up planner notes below the divider; they are not data.
    grids.write_sheet(filled, path, months, notes=["checked by planning", "P0000001 see note"])
    raw = spark.read.option("header", True).csv(path)
    assert raw.where(F.col("sku").isNull()).count() > raw.where(F.col("sku").isNotNull()).count()
    back = grids.read_sheet(spark, path, months)
    assert sorted(back.collect()) == sorted(filled.select(*grids.KEYS, "month", "value").collect())
