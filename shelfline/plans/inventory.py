"""Purchase, sales and inventory: ledger roll-forward, net store sales,
warehouse transfers and shipments, unit costs.

The roll-forward reads the ledger once: every movement class is a
conditional ``sum`` in a single grouped aggregate per sku, which replaces a
chain of self-joins and lets Spark combine map-side before the shuffle. Month
and scope filters are plain predicates, pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.session import fresh_location
from shelfline.sources import sinks
from shelfline.sources.tables import Sources, unique_rows

#: The day up to which the stock in the catalogue is known.
STOCK_DAY = dt.date(2024, 7, 1)

MONTH = dt.date(2024, 6, 1)
DEPT = "1"
DEC = "decimal(38,3)"

# Movement classes of the roll-forward and the ledger document types in each.
# Classes marked True are shown negated (outflows reported as positive).
MOVEMENT_CLASSES: list[tuple[str, tuple[str, ...], bool]] = [
    ("purchase", ("PO", "PR"), False),
    ("processing", ("MO", "MI"), False),
    ("transfer", ("TI", "TO"), False),
    ("disassembly", ("DA",), True),
    ("sale", ("SO",), True),
    ("return", ("SR",), False),
    ("loss", ("LS",), True),
    ("count_variance", ("CV",), False),
    ("scrap", ("SC",), True),
    ("requisition", ("RQ",), True),
    ("sample", ("SM",), True),
    ("adjustment", ("AD",), False),
]

# The shared hub warehouse, which always counts on the sending side.
HUB_WAREHOUSE = "HQ90"


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def warehouse_dept(c: str | Column) -> Column:
    """A warehouse belongs to the department in its 4th character."""
    return F.substring(F.col(c) if isinstance(c, str) else c, 4, 1)


def in_scope(c: str, dept: str) -> Column:
    return warehouse_dept(c) == dept


def signed_qty() -> Column:
    return F.col("qty") * F.col("direction")


def _opening_parts(snapshots: DataFrame, moves: DataFrame, month: dt.date, dept: str,
                   through: dt.date) -> DataFrame:
    """Snapshot of month-2 and in-scope moves in [month-2, through), one frame."""
    base = add_months(month, -2)
    snap = (snapshots.where((F.trim("snap_month") == base.strftime("%Y%m")) & in_scope("warehouse", dept))
            .select("sku", F.lit(None).cast("date").alias("move_date"),
                    F.lit(None).cast("string").alias("doc_type"), F.col("qty").alias("amount")))
    mv = (moves.where((F.col("move_date") >= F.lit(base)) & (F.col("move_date") < F.lit(through))
                      & in_scope("warehouse", dept))
          .select("sku", "move_date", "doc_type", signed_qty().alias("amount")))
    return snap.unionByName(mv)


def inventory_opening(snapshots: DataFrame, moves: DataFrame, month: dt.date = MONTH,
                      dept: str = DEPT) -> DataFrame:
    """Opening stock: snapshot two months back plus signed moves since."""
    parts = _opening_parts(snapshots, moves, month, dept, month)
    return parts.groupBy("sku").agg(F.sum("amount").cast(DEC).alias("opening"))


def inventory_rollforward(snapshots: DataFrame, moves: DataFrame, month: dt.date = MONTH,
                          dept: str = DEPT, classes=MOVEMENT_CLASSES) -> DataFrame:
    """Opening, the movement classes, unclassified moves and closing per sku."""
    nxt = add_months(month, 1)
    parts = _opening_parts(snapshots, moves, month, dept, nxt)
    this_month = F.col("move_date") >= F.lit(month)
    opening = F.sum(F.when(this_month, F.lit(0)).otherwise(F.col("amount")))
    known = [t for _, types, _ in classes for t in types]
    aggs = [F.coalesce(opening, F.lit(0)).cast(DEC).alias("opening")]
    for name, types, _ in classes:
        aggs.append(F.coalesce(F.sum(F.when(this_month & F.col("doc_type").isin(*types), F.col("amount"))),
                               F.lit(0)).cast(DEC).alias(name))
    aggs.append(F.coalesce(F.sum(F.when(this_month & ~F.col("doc_type").isin(*known), F.col("amount"))),
                           F.lit(0)).cast(DEC).alias("unclassified"))
    g = parts.groupBy("sku").agg(*aggs)
    closing = F.col("opening")
    for name, _, _ in classes:
        closing = closing + F.col(name)
    shown = [(-F.col(n) if neg else F.col(n)).cast(DEC).alias(n) for n, _, neg in classes]
    return g.select("sku", "opening", *shown, "unclassified", closing.cast(DEC).alias("closing"))


ROLLFORWARD_SCHEMA = T.StructType(
    [T.StructField("sku", T.StringType())]
    + [T.StructField(n, T.DecimalType(38, 3)) for n in
       ["opening"] + [c for c, _, _ in MOVEMENT_CLASSES] + ["unclassified", "closing"]]
    + [T.StructField("dept_code", T.StringType(), False), T.StructField("month", T.DateType(), False)])


def write_rollforward(report: DataFrame, path: str, month: dt.date, dept: str) -> None:
    """Store the month's report for one department, replacing only that month."""
    rows = report.withColumn("dept_code", F.lit(dept)).withColumn("month", F.lit(month))
    sinks.replace_partitions(rows, path, ROLLFORWARD_SCHEMA, ["dept_code", "month"],
                             [(dept, month)], not_null=["sku"])


def purchase_sales_inventory(snapshots: DataFrame, moves: DataFrame, start: dt.date, end: dt.date, dept: str,
                             receiving: tuple[str, ...]) -> DataFrame:
    """Purchases, net sales, opening and closing stock per sku and month in ``[start, end)``.

    Stock opens with the snapshot two months back and the moves since. Purchases
    count only in ``receiving`` warehouses, given by their first four characters.
    The ledger is summed up by month once; each sum then counts for its own
    month and for the opening of the next two.
    """
    months = month_starts(start, end)
    opens = F.create_map(*(F.lit(x) for m in months for x in (add_months(m, -2).strftime("%Y%m"), m)))
    counted = in_scope("warehouse", dept) | (F.col("warehouse") == HUB_WAREHOUSE)
    names = ["opening", "purchase", "net_sale", "classified"]
    none = F.lit(None).cast(DEC)
    stock = (snapshots.where(counted)
             .select(opens[F.trim("snap_month")].alias("month"), "sku", F.col("qty").alias("opening"),
                     *(none.alias(n) for n in names[1:])).where(F.col("month").isNotNull()))

    def moved(*types: str) -> Column:
        return F.when(F.col("doc_type").isin(*types), signed_qty())

    known = [t for _, types, _ in MOVEMENT_CLASSES for t in types]
    monthly = (moves.where(counted & (F.col("move_date") >= F.lit(add_months(start, -2))) & (F.col("move_date") < F.lit(end)))
               .groupBy(F.trunc("move_date", "month").alias("moved"), "sku")
               .agg(F.sum(signed_qty()).alias("total"), F.sum(moved(*known)).alias("classified"),
                    F.sum(F.when(F.substring("warehouse", 1, 4).isin(*receiving), moved("PO", "PR"))).alias("purchase"),
                    (-F.sum(moved("SO", "SR"))).alias("net_sale")))
    now = F.col("later") == 0
    flows = (monthly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(2))))
             .select(F.add_months("moved", F.col("later")).alias("month"), "sku", F.when(~now, F.col("total")).alias("opening"),
                     *(F.when(now, F.col(n)).alias(n) for n in names[1:]))
             .where((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end))))
    sums = stock.unionByName(flows).groupBy("month", "sku").agg(
        *(F.coalesce(F.sum(n), F.lit(0)).cast(DEC).alias(n) for n in names))
    return sums.select("month", "sku", *names[:3], (F.col("opening") + F.col("classified")).cast(DEC).alias("closing"))


def net_sales(pos: DataFrame, keys: list[str]) -> DataFrame:
    """Sold, returned (absolute) and gift quantities with net figures per key."""
    t = F.col("sale_type")
    sold_q = F.sum(F.when(t == "01", F.col("qty")))
    ret_q = F.sum(F.when(t == "02", F.abs("qty")))
    gift_q = F.sum(F.when(t == "05", F.col("qty")))
    sold_a = F.sum(F.when(t == "01", F.col("amount")))
    ret_a = F.sum(F.when(t == "02", F.abs("amount")))
    z = F.lit(0)
    g = (pos.where(t.isin("01", "02", "05")).groupBy(*keys).agg(
        F.coalesce(sold_q, z).cast(DEC).alias("sold_qty"),
        F.coalesce(ret_q, z).cast(DEC).alias("returned_qty"),
        F.coalesce(gift_q, z).cast(DEC).alias("gift_qty"),
        F.coalesce(sold_a, z).alias("_sold_a"), F.coalesce(ret_a, z).alias("_ret_a")))
    return g.select(*keys, "sold_qty", "returned_qty", "gift_qty",
                    (F.col("sold_qty") - F.col("returned_qty") + F.col("gift_qty")).cast(DEC).alias("net_qty"),
                    (F.col("_sold_a") - F.col("_ret_a")).cast(DEC).alias("net_amount"))


def net_store_sales(pos: DataFrame, start: dt.date = MONTH, end: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Net quantity and amount per store and sku over ``[start, end)``."""
    rows = unique_rows(pos.where((F.col("sale_date") >= F.lit(start)) & (F.col("sale_date") < F.lit(end))),
                       "pos_lines", ["sale_type", "sku", "qty", "amount"])
    return net_sales(rows, ["store_code", "sku"])


REALIZED_SCHEMA = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("net_qty", T.DecimalType(38, 3)),
    T.StructField("net_amount", T.DecimalType(38, 3)),
    T.StructField("dept_code", T.StringType()),
    T.StructField("month", T.DateType()),
])


def monthly_net_sales(pos: DataFrame, products: DataFrame, start: dt.date | None = None,
                      end: dt.date | None = None, dept: str | None = None) -> DataFrame:
    """Net store sales per (dept_code, month, store, sku), optionally a slice."""
    rows = pos
    if start is not None:
        rows = rows.where(F.col("sale_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("sale_date") < F.lit(end))
    rows = (unique_rows(rows, "pos_lines", ["sale_type", "sku", "qty", "amount"])
            .withColumn("month", F.trunc("sale_date", "month")))
    depts = products.select("sku", "dept_code")
    out = net_sales(rows, ["month", "store_code", "sku"]).join(depts, "sku", "left")
    if dept is not None:
        out = out.where(F.col("dept_code") == dept)
    return out.select("dept_code", "month", "store_code", "sku", "net_qty", "net_amount")


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    out, m = [], dt.date(start.year, start.month, 1)
    if m < start:
        m = add_months(m, 1)
    while m < end:
        out.append(m)
        m = add_months(m, 1)
    return out


def upsert_realized_sales(pos: DataFrame, products: DataFrame, path: str, dept: str,
                          start: dt.date, end: dt.date) -> None:
    """Replace one department's months in ``[start, end)`` with recomputed rows.

    The table holds whole months, so the range is widened to whole months.
    Only the (department, month) partitions of the range are rewritten; a
    month without new rows is emptied. Rows are staged before the table is
    touched.
    """
    start = start.replace(day=1)
    if end.day > 1:
        end = add_months(end.replace(day=1), 1)
    fresh = monthly_net_sales(pos, products, start, end, dept)
    parts = [(dept, m) for m in month_starts(start, end)]
    sinks.replace_partitions(fresh, path, REALIZED_SCHEMA, ["dept_code", "month"], parts)


def load_realized_sales(pos: DataFrame, products: DataFrame, path: str) -> None:
    """Full load of the monthly net-sales table."""
    rows = monthly_net_sales(pos, products).select(*[f.name for f in REALIZED_SCHEMA.fields])
    sinks.overwrite(rows, path, partition_by=["dept_code", "month"])


def confirmed(c: str = "confirmed") -> Column:
    return F.upper(F.trim(F.col(c))) == "Y"


def net_transfers(transfers: DataFrame, month: dt.date = MONTH, from_dept: str = DEPT,
                  to_depts: tuple[str, ...] = ("2", "3")) -> DataFrame:
    """Confirmed stock sent from one department to others, net of returns."""
    nxt = add_months(month, 1)
    rows = transfers.where((F.col("doc_date") >= F.lit(month)) & (F.col("doc_date") < F.lit(nxt))
                           & confirmed())

    def sender(c: str) -> Column:
        return (F.col(c) == HUB_WAREHOUSE) | (warehouse_dept(c) == from_dept)

    def receiver(c: str) -> Column:
        return (F.col(c) != HUB_WAREHOUSE) & warehouse_dept(c).isin(*to_depts)

    sent = (F.col("doc_type") == "TF") & sender("from_wh") & receiver("to_wh")
    back = (F.col("doc_type") == "TB") & receiver("from_wh") & sender("to_wh")
    g = rows.groupBy("sku").agg(
        F.sum(F.when(sent, F.col("qty"))).alias("_sent"),
        F.coalesce(F.sum(F.when(back, F.col("qty"))), F.lit(0)).alias("_back"))
    return (g.where(F.col("_sent").isNotNull())
            .select("sku", F.col("_sent").cast(DEC).alias("sent"),
                    F.col("_back").cast(DEC).alias("returned"),
                    (F.col("_sent") - F.col("_back")).cast(DEC).alias("net")))


def net_shipments(transfers: DataFrame, month: dt.date = MONTH, dept: str = "3") -> DataFrame:
    """Confirmed shipments into each listed warehouse net of its own returns."""
    nxt = add_months(month, 1)
    rows = transfers.where((F.col("doc_date") >= F.lit(month)) & (F.col("doc_date") < F.lit(nxt))
                           & confirmed())
    ship = (rows.where((F.col("doc_type") == "SH") & in_scope("to_wh", dept))
            .select("sku", F.col("to_wh").alias("warehouse"), F.col("qty").alias("_s"),
                    F.lit(None).cast("decimal(18,3)").alias("_r")))
    back = (rows.where((F.col("doc_type") == "SB") & in_scope("from_wh", dept))
            .select("sku", F.col("from_wh").alias("warehouse"),
                    F.lit(None).cast("decimal(18,3)").alias("_s"), F.col("qty").alias("_r")))
    g = ship.unionByName(back).groupBy("sku", "warehouse").agg(
        F.coalesce(F.sum("_s"), F.lit(0)).alias("_s"), F.coalesce(F.sum("_r"), F.lit(0)).alias("_r"))
    return g.select("sku", "warehouse", F.col("_s").cast(DEC).alias("sent"),
                    F.col("_r").cast(DEC).alias("returned"),
                    (F.col("_s") - F.col("_r")).cast(DEC).alias("net"))


def unit_cost_history(snapshots: DataFrame, month: str = "202405") -> DataFrame:
    """Costs recorded for one exact month; no carrying forward."""
    return (snapshots.where((F.trim("snap_month") == month) & F.col("unit_cost").isNotNull())
            .select("sku", "unit_cost").distinct())


def unit_cost_current(products: DataFrame) -> DataFrame:
    """Stock value over quantity, else the first usable fallback price."""
    def usable(c: str) -> Column:
        return F.when(F.col(c) != 0, F.col(c))

    from_stock = F.col("stock_value").cast("double") / F.col("stock_qty").cast("double")
    fallback = F.coalesce(usable("std_price"), usable("last_price")).cast("double")
    return products.select(
        "sku", F.when(F.col("stock_qty") != 0, from_stock).otherwise(fallback).alias("unit_cost"))


def stock_aging(products: DataFrame, moves: DataFrame, today: dt.date = STOCK_DAY) -> DataFrame:
    """How long each product's stock has been lying there, and its value.

    The units that came in last are taken to be those still there. Purchase receipts
    are added up from the newest day back until they account for the stock; the last
    day needed counts in part. Stock beyond all receipts has no date and no age.
    """
    stock = products.where("stock_qty > 0").select("sku", F.col("stock_qty").cast("decimal(38,3)").alias("stock")).join(
        unit_cost_current(products), "sku")
    days = (moves.where((F.col("doc_type") == "PO") & (F.col("direction") == 1) & (F.col("qty") > 0) & (F.col("move_date") < F.lit(today)))
            .groupBy("sku", F.col("move_date").alias("received_on")).agg(F.sum("qty").cast("decimal(38,3)").alias("came")))
    newer = Window.partitionBy("sku").orderBy(F.desc("received_on")).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("decimal(38,3)")
    known = stock.join(days.withColumn("newer", F.coalesce(F.sum("came").over(newer), none)), "sku").select(
        "sku", "received_on", F.least("came", F.col("stock") - F.col("newer")).alias("units"), "unit_cost")
    rest = stock.join(days.groupBy("sku").agg(F.sum("came").alias("came")), "sku", "left").select(
        "sku", F.lit(None).cast("date").alias("received_on"), (F.col("stock") - F.coalesce("came", none)).alias("units"), "unit_cost")
    return known.unionByName(rest).where("units > 0").select(
        "sku", "received_on", F.datediff(F.lit(today), "received_on").alias("age_days"), F.col("units").cast("decimal(38,3)").alias("units"),
        (F.col("units").cast("double") * F.col("unit_cost")).alias("value"))


def purchase_price(products: DataFrame, currency: str = "USD") -> DataFrame:
    """Last purchase price of items bought in one currency."""
    return (products.where(F.trim("purchase_currency") == currency)
            .select("sku", "purchase_price"))


# Entry points over a folder of source tables.

def run_inventory_opening(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return inventory_opening(s.stock_snapshots, s.stock_moves)


def run_inventory_rollforward(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    report = inventory_rollforward(s.stock_snapshots, s.stock_moves)
    path = fresh_location(spark, "inventory_report")
    write_rollforward(report, path, MONTH, DEPT)
    cols = ["sku", "opening"] + [c for c, _, _ in MOVEMENT_CLASSES] + ["unclassified", "closing"]
    return (sinks.read_partitioned(spark, path, ROLLFORWARD_SCHEMA, ["dept_code", "month"])
            .where((F.col("dept_code") == DEPT) & (F.col("month") == F.lit(MONTH))).select(*cols))


def run_purchase_sales_inventory(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return purchase_sales_inventory(s.stock_snapshots, s.stock_moves, dt.date(2021, 3, 1), dt.date(2024, 7, 1), "3",
                                    ("TPE3", "NTC3", "KHH3"))


def run_net_store_sales(spark: SparkSession, root: str) -> DataFrame:
    return net_store_sales(Sources(spark, root).pos_lines)


def run_realized_sales_upsert(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    path = fresh_location(spark, "realized_sales")
    load_realized_sales(s.pos_lines, s.products, path)
    upsert_realized_sales(s.pos_lines, s.products, path, "3", dt.date(2024, 5, 1), dt.date(2024, 7, 1))
    return (sinks.read_partitioned(spark, path, REALIZED_SCHEMA, ["dept_code", "month"])
            .select("dept_code", "month", "store_code", "sku", "net_qty", "net_amount"))


def run_net_transfers(spark: SparkSession, root: str) -> DataFrame:
    return net_transfers(Sources(spark, root).transfer_lines)


def run_net_shipments(spark: SparkSession, root: str) -> DataFrame:
    return net_shipments(Sources(spark, root).transfer_lines)


def run_unit_cost_history(spark: SparkSession, root: str) -> DataFrame:
    return unit_cost_history(Sources(spark, root).stock_snapshots)


def run_unit_cost_current(spark: SparkSession, root: str) -> DataFrame:
    return unit_cost_current(Sources(spark, root).products)


def run_stock_aging(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return stock_aging(src.products, src.stock_moves)


def run_purchase_price_usd(spark: SparkSession, root: str) -> DataFrame:
    return purchase_price(Sources(spark, root).products)
