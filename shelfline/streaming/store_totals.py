"""Running net quantity, amount and transaction count per store and day.

Till lines are read as a stream. Each micro-batch

1. drops lines already seen (the line key names a till line; a line loaded
   twice counts once), comparing only against stored lines of the sale
   dates the batch touches, read from their month folders only;
2. stores the new lines under its own ``batch_id`` folder, partitioned by
   sale month (a replayed batch overwrites that folder);
3. recomputes the totals of every sale date it touched from the stored
   lines and merges them into the totals table keyed by store and day (the
   newest batch's figures win; only touched key buckets are rewritten).

Counting distinct transactions is not additive across batches, which is why
a touched day is recomputed from its lines instead of adding deltas. Late
rows, however late, land in their own day's partition.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.session import fresh_location
from shelfline.sources import sinks
from shelfline.sources.tables import MONEY, read_stream
from shelfline.streaming.runner import drain, stream_checkpoint

LINE_KEY = ["sale_date", "store_code", "till_no", "txn_no", "line_no"]
DEC = T.DecimalType(38, 3)

LINE_SCHEMA = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("till_no", T.StringType()),
    T.StructField("txn_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("qty", MONEY),
    T.StructField("amount", MONEY),
    T.StructField("sale_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("sale_month", T.DateType()),
])
TOTALS_SCHEMA = T.StructType([
    T.StructField("store_code", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("net_qty", DEC),
    T.StructField("net_amount", DEC),
    T.StructField("n_txn", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def day_totals(lines: DataFrame) -> DataFrame:
    """Net quantity, amount and distinct transactions per store and day."""
    return lines.groupBy("store_code", "sale_date").agg(
        F.sum("qty").cast(DEC).alias("net_qty"),
        F.sum("amount").cast(DEC).alias("net_amount"),
        F.countDistinct("till_no", "txn_no").alias("n_txn"))


class StoreDayTotals:
    """``foreachBatch`` writer keeping the line store and the totals table current."""

    def __init__(self, lines_path: str, totals_path: str):
        self.lines_path = lines_path.rstrip("/")
        self.totals_path = totals_path

    def stored_lines(self, spark: SparkSession) -> DataFrame:
        if not sinks.path_exists(spark, self.lines_path):
            return spark.createDataFrame([], LINE_SCHEMA)
        return spark.read.schema(LINE_SCHEMA).parquet(self.lines_path)

    def touching(self, lines: DataFrame, days: DataFrame) -> DataFrame:
        """Stored lines of the given sale dates, reading only their month folders.

        A join on the partition column alone does not prune the scan (the
        days carry no filter for dynamic pruning to use), so the batch's
        dates are gathered and become filters: their months select the
        folders to read, the dates the rows within. There is at most one
        value per calendar day, so the list is bounded by the span of sale
        dates, not by the data.
        """
        dates = sorted(r[0] for r in days.where(F.col("sale_date").isNotNull())
                       .select("sale_date").distinct().collect())
        months = sorted({d.replace(day=1) for d in dates})
        return lines.where(F.col("sale_month").isin(months) & F.col("sale_date").isin(dates))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*LINE_KEY, "qty", "amount").dropDuplicates(LINE_KEY)
        # The batch's dates, taken before de-duplication (which keeps every
        # date): a one-column distinct instead of a second full dedup shuffle.
        days = batch.select("sale_date").distinct()
        earlier = self.touching(self.stored_lines(spark).where(F.col("batch_id") < batch_id), days)
        # Kept for the emptiness check and the write, so the anti join over
        # the stored lines runs once per batch.
        new = (rows.join(earlier.select(*LINE_KEY), LINE_KEY, "left_anti")
               .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            if new.isEmpty():
                return
            # Rebalance lets AQE size the files: small months share a task,
            # a large month is split over several.
            (new.withColumn("sale_month", F.trunc("sale_date", "month"))
             .hint("rebalance", "sale_month").write.mode("overwrite").partitionBy("sale_month")
             .parquet(f"{self.lines_path}/batch_id={batch_id}"))
        finally:
            new.unpersist()
        touched = (spark.read.parquet(f"{self.lines_path}/batch_id={batch_id}")
                   .select("sale_date").distinct())
        current = self.touching(self.stored_lines(spark).where(F.col("batch_id") <= batch_id),
                                touched)
        totals = day_totals(current).withColumn("batch_id", F.lit(batch_id).cast("long"))
        sinks.merge_latest(totals, self.totals_path, TOTALS_SCHEMA, ["store_code", "sale_date"],
                           ["batch_id"])


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    cols = ["store_code", "sale_date", "net_qty", "net_amount", "n_txn"]
    if not sinks.path_exists(spark, totals_path):
        return spark.createDataFrame([], TOTALS_SCHEMA).select(*cols)
    return sinks.read_merged(spark, totals_path, TOTALS_SCHEMA).select(*cols)


def stream_store_totals(stream: DataFrame, lines_path: str, totals_path: str,
                        checkpoint: str) -> DataFrame:
    """Drain a till-line stream into the totals table; returns the table."""
    drain(stream, StoreDayTotals(lines_path, totals_path), checkpoint)
    return read_totals(stream.sparkSession, totals_path)


def run_store_daily_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    stream = read_stream(spark, root, "pos_lines")
    base = fresh_location(spark, "store_totals")
    return stream_store_totals(stream, f"{base}/lines", f"{base}/totals",
                               stream_checkpoint(stream, "store_totals"))
