"""Wide planning sheets as CSV: one row per (sku, row_no, measure, block),
one column per month named ``YYYY-MM``.

Planners edit the wide form; the jobs keep the long form (one value per cell)
because it joins, filters and updates by key. ``write_grid`` pivots on an
explicit month list, so no extra pass is needed to find the columns;
``read_grid`` reads the cells as text and unpivots them, keeping blank cells
as NULL and turning text that is not a number into NULL as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.session import fresh_location
from shelfline.sources.tables import Sources

KEYS = ["sku", "row_no", "measure", "block"]


def month_label(d: dt.date) -> str:
    return d.strftime("%Y-%m")


def write_grid(grid: DataFrame, path: str, months: list[dt.date]) -> None:
    """Write the long grid as a wide CSV sheet (header row, one file per task)."""
    labels = [month_label(m) for m in months]
    wide = (grid.withColumn("_m", F.date_format("month", "yyyy-MM"))
            .groupBy(*KEYS).pivot("_m", labels).agg(F.first("value")))
    # An empty text is written quoted ("") and a missing cell as nothing, so
    # the two stay apart when the sheet is read back.
    (wide.write.mode("overwrite").option("header", True).option("emptyValue", '""')
     .csv(path))


def read_grid(spark: SparkSession, path: str, months: list[dt.date]) -> DataFrame:
    """Read a wide CSV sheet back into (sku, row_no, measure, block, month, value)."""
    labels = [month_label(m) for m in months]
    schema = T.StructType([T.StructField("sku", T.StringType()),
                           T.StructField("row_no", T.IntegerType()),
                           T.StructField("measure", T.StringType()),
                           T.StructField("block", T.StringType())]
                          + [T.StructField(m, T.StringType()) for m in labels])
    # With no text standing for NULL, a quoted "" reads as an empty text and
    # only a cell with nothing in it reads as NULL.
    wide = (spark.read.option("header", True).option("nullValue", "\u0000")
            .schema(schema).csv(path))
    long = wide.unpivot(KEYS, labels, "_m", "_text")
    return long.select(*KEYS, F.to_date(F.concat("_m", F.lit("-01"))).alias("month"),
                       F.expr("try_cast(trim(_text) AS DOUBLE)").alias("value"))


# Planner-edited sheets. Each export is one CSV file per sheet with a
# ``sheet_row`` column numbering its rows. The sku is written on the first row
# of each product block only; the rows below leave it blank. Detail rows end
# at the first row whose measure label is blank (a divider); anything after
# it, such as notes, is not data.

def write_sheet(grid: DataFrame, path: str, months: list[dt.date], notes: list[str] = ()) -> None:
    """Write the long grid as one planner sheet: blocks per sku, a divider, notes.

    Rows are numbered sku block by sku block (blocks in sku order, measure
    rows by ``row_no``); the numbering ranks the grid's distinct skus, which
    the catalogue bounds.
    """
    spark = grid.sparkSession
    labels = [month_label(m) for m in months]
    wide = (grid.withColumn("_m", F.date_format("month", "yyyy-MM"))
            .groupBy(*KEYS).pivot("_m", labels).agg(F.first("value")))
    rank = (grid.select("sku").distinct()
            .withColumn("_block", F.row_number().over(Window.orderBy("sku"))))
    n_rows = grid.agg(F.max("row_no")).first()[0] or 0
    numbered = (wide.join(rank, "sku")
                .withColumn("sheet_row", (F.col("_block") - 1) * n_rows + F.col("row_no"))
                .withColumn("sku", F.when(F.col("row_no") == F.min("row_no").over(
                    Window.partitionBy("sku")), F.col("sku")))
                .drop("_block"))
    last = numbered.agg(F.max("sheet_row")).first()[0] or 0
    value_cols = {m: F.lit(None).cast("double") for m in labels}
    extra = [(last + 1, None)] + [(last + 2 + i, text) for i, text in enumerate(notes)]
    tail = (spark.createDataFrame(extra, "sheet_row int, measure string")
            .select("sheet_row", F.lit(None).cast("string").alias("sku"),
                    F.lit(None).cast("int").alias("row_no"), "measure",
                    F.lit(None).cast("string").alias("block"),
                    *[c.alias(m) for m, c in value_cols.items()]))
    cols = ["sheet_row", *KEYS, *labels]
    sheet = numbered.select(*cols).unionByName(tail.select(*cols)).coalesce(1)
    (sheet.write.mode("overwrite").option("header", True).option("emptyValue", '""')
     .csv(path))


def read_sheet(spark: SparkSession, path: str, months: list[dt.date]) -> DataFrame:
    """Read planner sheets into (sku, row_no, measure, block, month, value).

    Per sheet (file): rows from the first blank measure label on are dropped,
    and blank sku cells take the sku of the nearest row above.
    """
    labels = [month_label(m) for m in months]
    schema = T.StructType([T.StructField("sheet_row", T.IntegerType()),
                           T.StructField("sku", T.StringType()),
                           T.StructField("row_no", T.IntegerType()),
                           T.StructField("measure", T.StringType()),
                           T.StructField("block", T.StringType())]
                          + [T.StructField(m, T.StringType()) for m in labels])
    raw = (spark.read.option("header", True).option("nullValue", "\u0000").schema(schema).csv(path)
           .withColumn("_sheet", F.input_file_name()))
    sheet = Window.partitionBy("_sheet")
    blank_label = F.col("measure").isNull() | (F.trim("measure") == "")
    divider = F.min(F.when(blank_label, F.col("sheet_row"))).over(sheet)
    above = sheet.orderBy("sheet_row").rowsBetween(Window.unboundedPreceding, 0)
    sku = F.last(F.when(F.trim("sku") != "", F.col("sku")), ignorenulls=True).over(above)
    detail = (raw.withColumn("_divider", divider).withColumn("sku", sku)
              .where(F.col("_divider").isNull() | (F.col("sheet_row") < F.col("_divider"))))
    long = detail.unpivot(KEYS, labels, "_m", "_text")
    return long.select(*KEYS, F.to_date(F.concat("_m", F.lit("-01"))).alias("month"),
                       F.expr("try_cast(trim(_text) AS DOUBLE)").alias("value"))


SHEET_KEYS = 4
NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def import_sheets(sheets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(values, rejects) of exported sheets given row by row.

    ``sheets`` has sheet_id, row_no and cells. Row 1 labels the months from the
    fifth cell on, row 2 is a sub-header, and totals follow the first row without
    a measure. A blank product takes the one above. Cells that hold anything but
    a plain number are rejected with their text; blank ones are left out.
    """
    rows = sheets.distinct()
    text = F.regexp_replace("cell", r"^\s+|\s+$", "")
    months = (rows.where("row_no = 1").select("sheet_id", F.posexplode("cells").alias("at", "cell"))
              .where((F.col("at") >= SHEET_KEYS) & text.rlike(r"^[0-9]{4}(0[1-9]|1[0-2])$"))
              .select("sheet_id", "at", F.to_date(text, "yyyyMM").alias("month")))

    def cell(k: int) -> Column:
        trimmed = F.regexp_replace(F.get("cells", F.lit(k)), r"^\s+|\s+$", "")
        return F.when(trimmed != "", trimmed)

    own = Window.partitionBy("sheet_id")
    above = own.orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    body = (rows.where("row_no > 2").withColumn("measure", cell(3)).withColumn("product", F.last(cell(0), ignorenulls=True).over(above))
            .withColumn("end", F.min(F.when(F.col("measure").isNull(), F.col("row_no"))).over(own))
            .where("end is null or row_no < end"))
    cells = (body.select("sheet_id", "row_no", "product", "measure", F.posexplode("cells").alias("at", "cell"))
             .join(months, ["sheet_id", "at"]).withColumn("text", text).where("text != ''")
             .withColumn("plain", F.regexp_replace("text", ",", "")))
    keys = ["sheet_id", "row_no", "product", "measure", "month"]
    return (cells.where(F.col("plain").rlike(NUMBER)).select(*keys, F.col("plain").cast("double").alias("value")),
            cells.where(~F.col("plain").rlike(NUMBER)).select("sheet_id", "row_no", "month", F.col("cell").alias("text")))


def run_planning_sheet_import(spark: SparkSession, root: str) -> DataFrame:
    """The planners' sheets as one long grid; rejected cells go to a table."""
    values, rejects = import_sheets(Sources(spark, root).planning_sheets)
    rejects.write.parquet(fresh_location(spark, "planning_sheet_rejects"))
    return values
