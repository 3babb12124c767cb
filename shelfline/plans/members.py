"""Member and till-line hygiene: birth dates, phones, the member dimension,
store calendar gaps and the clean till-line table.

These are row-wise cleansing jobs (native regex and date expressions) with
accepted and rejected outputs. Windows used here are keyed by a single line
or a single store, whose size the calendar bounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.calendar import calendar_date, era_to_gregorian, zodiac_sign
from shelfline.functions.columns import phone_reason
from shelfline.plans.orders import POS_LINE_KEY
from shelfline.session import fresh_location
from shelfline.sources import sinks
from shelfline.sources.tables import SCHEMAS, Sources


def era_date_normalize(members: DataFrame) -> DataFrame:
    """Birth dates in the local era converted to Gregorian text, with ``ok``."""
    conv = era_to_gregorian("birth_date_text")
    return (members.where(F.col("birth_date_text").isNotNull())
            .select("member_id", "birth_date_text", conv.alias("converted"))
            .withColumn("ok", F.col("converted").isNotNull()))


def birth_date_audit(converted: DataFrame) -> DataFrame:
    """Calendar check of converted dates; invalid ones keep a NULL birth_date."""
    d = calendar_date("converted")
    return (converted.where(F.col("ok"))
            .select("member_id", "converted", d.alias("birth_date"))
            .withColumn("valid", F.col("birth_date").isNotNull()))


def audit_counts(audited: DataFrame) -> DataFrame:
    """Number of valid and invalid converted dates."""
    return audited.groupBy("valid").agg(F.count(F.lit(1)).alias("n"))


def birthdate_signs(audited: DataFrame) -> DataFrame:
    return audited.select("member_id", zodiac_sign("birth_date").alias("sign"))


def member_phone_audit(members: DataFrame) -> DataFrame:
    return members.select("member_id", "phone", phone_reason("phone").alias("reason"))


MEMBER_DIM_COLUMNS = ["member_id", "member_code", "phone", "masked_phone", "home_store",
                      "birth_date_text", "updated_at"]


def member_dimension_rows(members: DataFrame) -> DataFrame:
    return members.select(
        "member_id", F.rtrim("member_code").alias("member_code"), "phone", "masked_phone",
        "home_store", "birth_date_text", "updated_at")


def merge_member_dimension(members: DataFrame, path: str) -> None:
    """Merge member records into the dimension at ``path``; newest update wins."""
    rows = member_dimension_rows(members)
    sinks.merge_latest(rows, path, rows.schema, key=["member_id"], order_by=["updated_at"])


def store_sale_date_gaps(pos: DataFrame) -> DataFrame:
    """Days strictly between a store's first and last sale day with no till line."""
    days = pos.select("store_code", "sale_date").distinct()
    w = Window.partitionBy("store_code").orderBy("sale_date")
    nxt = days.withColumn("_next", F.lead("sale_date").over(w))
    gaps = nxt.where(F.datediff("_next", "sale_date") > 1)
    return gaps.select(
        "store_code",
        F.explode(F.sequence(F.date_add("sale_date", 1), F.date_sub("_next", 1))).alias("missing_date"))


SALE_TYPES = ("01", "02", "05", "07")
RETURN_TYPE = "02"


def classify_pos_lines(pos: DataFrame, products: DataFrame,
                       sale_types: tuple[str, ...] = SALE_TYPES) -> DataFrame:
    """Distinct till lines with a rejection ``reason`` (NULL when accepted).

    One range shuffle on the line key serves the de-duplication, the
    per-key version count and the day-partitioned write that follows: each
    task holds whole keys and a contiguous span of days. The partition count
    is the session's shuffle parallelism, stated explicitly so that adaptive
    execution keeps it: a day-partitioned write costs per file, and merging
    small partitions would leave one task writing every day folder.
    """
    parts = int(pos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pos.repartitionByRange(parts, *POS_LINE_KEY).distinct()
    versions = F.count(F.lit(1)).over(Window.partitionBy(*POS_LINE_KEY))
    known = products.select("sku", F.lit(True).alias("_known"))
    rows = rows.withColumn("_versions", versions).join(known, "sku", "left")
    reason = (F.when(F.col("_versions") > 1, F.lit("conflicting_versions"))
              .when(F.col("_known").isNull(), F.lit("unknown_sku"))
              .when(~F.col("sale_type").isin(*sale_types) | F.col("sale_type").isNull(),
                    F.lit("bad_sale_type"))
              .when(F.col("qty") == 0, F.lit("zero_qty"))
              .when((F.col("sale_type") == RETURN_TYPE) & (F.col("qty") > 0),
                    F.lit("positive_return")))
    code = F.rtrim("member_code")
    return (rows.withColumn("reason", reason)
            .withColumn("member_code", F.when(code != "", code))
            .select(*[f.name for f in SCHEMAS["pos_lines"].fields], "reason"))


def ingest_pos_lines(pos: DataFrame, products: DataFrame, clean_path: str,
                     quarantine_path: str) -> DataFrame:
    """Write the clean till-line table (partitioned by day) and its quarantine.

    Both outputs are replaced on every run, so a rerun never doubles rows.
    The classified rows are kept for the two writes, range-partitioned by
    line key (day first), so each day's files come from few tasks while a
    heavy day is still split across several.
    """
    spark = pos.sparkSession
    classified = classify_pos_lines(pos, products).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        clean = classified.where(F.col("reason").isNull()).drop("reason")
        quarantine = classified.where(F.col("reason").isNotNull())
        sinks.overwrite(clean, clean_path, partition_by=["sale_date"])
        sinks.overwrite(quarantine, quarantine_path)
    finally:
        classified.unpersist()
    cols = [f.name for f in SCHEMAS["pos_lines"].fields]
    return spark.read.parquet(clean_path).select(*cols)


# Entry points over a folder of source tables.

def run_era_date_normalize(spark: SparkSession, root: str) -> DataFrame:
    out = era_date_normalize(Sources(spark, root).members)
    sinks.overwrite(out.where(~F.col("ok")), fresh_location(spark, "birth_date_rejects"))
    return out


def run_birth_date_audit(spark: SparkSession, root: str) -> DataFrame:
    audited = birth_date_audit(era_date_normalize(Sources(spark, root).members))
    sinks.overwrite(audit_counts(audited), fresh_location(spark, "birth_date_counts"))
    return audited


def run_birthdate_signs(spark: SparkSession, root: str) -> DataFrame:
    return birthdate_signs(birth_date_audit(era_date_normalize(Sources(spark, root).members)))


def run_member_phone_audit(spark: SparkSession, root: str) -> DataFrame:
    return member_phone_audit(Sources(spark, root).members)


def run_member_dimension_merge(spark: SparkSession, root: str) -> DataFrame:
    members = Sources(spark, root).members
    path = fresh_location(spark, "member_dimension")
    merge_member_dimension(members, path)
    merge_member_dimension(members, path)
    rows = member_dimension_rows(members)
    return sinks.read_merged(spark, path, rows.schema)


def run_store_sale_date_gaps(spark: SparkSession, root: str) -> DataFrame:
    return store_sale_date_gaps(Sources(spark, root).pos_lines)


def run_pos_lines_ingest(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return ingest_pos_lines(s.pos_lines, s.products, fresh_location(spark, "store_lines"),
                            fresh_location(spark, "store_lines_quarantine"))
