"""Declared schemas and readers for the retailer's raw feeds.

Every source is read with an explicit schema so that a drifting upstream file
fails loudly instead of silently changing types, and so Spark never has to
sample files to infer one. Readers stay lazy: filters and projections applied
later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 3)
TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category_1", T.StringType()),
        T.StructField("category_2", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("dept_code", T.StringType()),
        T.StructField("is_seasonal", T.BooleanType()),
        T.StructField("list_price", MONEY),
        T.StructField("stock_qty", MONEY),
        T.StructField("stock_value", MONEY),
        T.StructField("std_price", MONEY),
        T.StructField("last_price", MONEY),
        T.StructField("purchase_price", MONEY),
        T.StructField("purchase_currency", T.StringType()),
        T.StructField("launched_on", T.DateType()),
    ]),
    "bom_edges": T.StructType([
        T.StructField("parent_sku", T.StringType()),
        T.StructField("component_sku", T.StringType()),
        T.StructField("component_qty", MONEY),
        T.StructField("item_class", T.StringType()),
        T.StructField("valid_from", T.DateType()),
    ]),
    "stock_snapshots": T.StructType([
        T.StructField("sku", T.StringType()),
        T.StructField("snap_month", T.StringType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("qty", MONEY),
        T.StructField("unit_cost", MONEY),
    ]),
    "planner_loads": T.StructType([
        T.StructField("load_id", T.LongType()),
        T.StructField("version_month", T.DateType()),
        T.StructField("target_month", T.DateType()),
        T.StructField("product_combo", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("loaded_at", TS),
    ]),
    "members": T.StructType([
        T.StructField("member_id", T.LongType()),
        T.StructField("member_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("masked_phone", T.StringType()),
        T.StructField("home_store", T.StringType()),
        T.StructField("birth_date_text", T.StringType()),
        T.StructField("joined_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "pos_lines": T.StructType([
        T.StructField("sale_date", T.DateType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("till_no", T.StringType()),
        T.StructField("txn_no", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("member_code", T.StringType()),
        T.StructField("sale_type", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", MONEY),
        T.StructField("amount", MONEY),
        T.StructField("sold_at", TS),
        T.StructField("loaded_at", TS),
    ]),
    "web_orders": T.StructType([
        T.StructField("order_no", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("member_phone", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("confirmed", T.StringType()),
        T.StructField("placed_at", TS),
        T.StructField("loaded_at", TS),
    ]),
    "web_order_lines": T.StructType([
        T.StructField("order_no", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", MONEY),
        T.StructField("qty_extra", MONEY),
        T.StructField("amount", MONEY),
        T.StructField("external_order_no", T.StringType()),
        T.StructField("loaded_at", TS),
    ]),
    "void_records": T.StructType([
        T.StructField("void_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("external_order_no", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("store_code", T.StringType()),
        T.StructField("till_no", T.StringType()),
        T.StructField("txn_no", T.StringType()),
        T.StructField("voided_at", TS),
    ]),
    "stock_moves": T.StructType([
        T.StructField("move_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("move_date", T.DateType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("doc_no", T.StringType()),
        T.StructField("doc_line", T.IntegerType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("qty", MONEY),
        T.StructField("posted_at", TS),
    ]),
    "transfer_lines": T.StructType([
        T.StructField("doc_type", T.StringType()),
        T.StructField("doc_no", T.StringType()),
        T.StructField("doc_line", T.IntegerType()),
        T.StructField("doc_date", T.DateType()),
        T.StructField("confirmed", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("from_wh", T.StringType()),
        T.StructField("to_wh", T.StringType()),
        T.StructField("qty", MONEY),
    ]),
    "sales_lines": T.StructType([
        T.StructField("doc_no", T.StringType()),
        T.StructField("doc_line", T.IntegerType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("doc_date", T.DateType()),
        T.StructField("office_code", T.StringType()),
        T.StructField("rep_code", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("sold_qty", MONEY),
        T.StructField("returned_qty", MONEY),
        T.StructField("gift_qty", MONEY),
        T.StructField("sold_amount", MONEY),
        T.StructField("returned_amount", MONEY),
    ]),
    "sales_targets": T.StructType([
        T.StructField("target_id", T.LongType()),
        T.StructField("target_month", T.DateType()),
        T.StructField("office_code", T.StringType()),
        T.StructField("rep_code", T.StringType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("revenue_target", MONEY),
        T.StructField("margin_target", MONEY),
    ]),
    "planning_sheets": T.StructType([
        T.StructField("sheet_id", T.LongType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
    "code_lists": T.StructType([
        T.StructField("kind", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("tab", T.StringType()),
        T.StructField("points", MONEY),
        T.StructField("last_date", T.DateType()),
        T.StructField("flag", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]),
    "survey_answers": T.StructType([
        T.StructField("answer_id", T.LongType()),
        T.StructField("question_id", T.StringType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("answer_text", T.StringType()),
        T.StructField("answered_at", TS),
        T.StructField("loaded_at", TS),
    ]),
}


class SchemaMismatchError(ValueError):
    """Raised when a table's files don't have the declared columns."""


def table_path(root: str, name: str) -> str:
    """Location of one source table under a data root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    Fails if the files lack a declared column or hold it with another type;
    Spark alone would read a missing column as NULL.
    """
    path = table_path(root, name)
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema}
    wrong = [f"{f.name} is {found[f.name].simpleString()}, not {f.dataType.simpleString()}" if f.name in found
             else f"{f.name} is missing" for f in SCHEMAS[name] if found.get(f.name) != f.dataType]
    if wrong:
        raise SchemaMismatchError(f"{path}: {'; '.join(wrong)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Sources:
    """Lazy access to every source table under one root folder.

    Each attribute is a fresh DataFrame over the Parquet files, so callers may
    prune and filter freely without materialising anything.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one table's Parquet files as they land in ``folder``.

    Files named ``<name>.parquet`` or ``<name>-<anything>.parquet`` belong
    to the table; each file is read once, tracked by the query's checkpoint.
    """
    reader = (spark.readStream.schema(SCHEMAS[name])
              .option("pathGlobFilter", f"{{{name}.parquet,{name}-*.parquet}}"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder.rstrip("/"))


# Columns that name one row of a fact table. Rows equal in them are copies of
# one another (the same row loaded twice), so removing repeats over the
# columns a job needs, key included, removes exactly the whole-row repeats,
# and the scan reads only those columns instead of every column.
ROW_KEYS: dict[str, list[str]] = {
    "pos_lines": ["sale_date", "store_code", "till_no", "txn_no", "line_no"],
    "web_orders": ["order_no", "order_type"],
    "web_order_lines": ["order_no", "order_type", "line_no"],
}


def unique_rows(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Distinct rows of ``table`` projected to its row key plus ``columns``.

    A document's lines are brought together first. Few rows repeat, so a task that looked
    for repeats while reading would hold nearly all its rows in memory, and joins on
    the document's key need no further shuffle this way.
    """
    document = [c for c in ROW_KEYS[table] if c != "line_no"]
    return df.select(*dict.fromkeys(ROW_KEYS[table] + list(columns))).repartition(*document).distinct()
