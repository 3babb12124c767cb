"""Table sinks over plain Parquet folders.

* ``overwrite`` is Spark's own save mode.
* ``replace_partitions`` replaces named partitions with static
  ``INSERT OVERWRITE ... PARTITION (...)`` statements, so a partition whose
  new content is empty really is emptied (a dynamic overwrite of an empty
  frame would leave it in place). Other partitions are never touched.
* ``merge_latest`` keeps one row per key, the newest version winning. The
  table is hash-bucketed on its key and only the buckets a batch touches are
  rewritten, after the merged rows have been staged, because Spark cannot
  overwrite a path it is reading.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.session import warehouse_root


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the write when a key column holds NULL; returns ``df`` unchanged.

    The check is fused into the write's own scan: ``assert_true`` raises in
    the task that meets the bad row, so no extra pass over the data is made.
    """
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    guard = F.assert_true(cond, F.lit(f"NULL in key columns {columns}"))
    return df.withColumn("_nn", guard).drop("_nn") if columns else df


def _sql_literal(v) -> str:
    if v is None:
        raise ValueError("partition value must not be NULL")
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return f"DATE'{v.isoformat()}'"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("'", "''") + "'"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _remove_stage(spark: SparkSession, stage: str) -> None:
    """Remove the staged copy that this write made, once it has succeeded."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stage)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _table_name(path: str) -> str:
    return "t_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str]) -> str:
    """Register a partitioned Parquet table over ``path`` in the session catalog."""
    name = _table_name(path)
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" + ("" if f.nullable else " NOT NULL")
        for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"PARTITIONED BY ({parts}) LOCATION '{path}'")
        # Folders written by path (a full load) are not yet known to the
        # catalog; register them so reads and partition overwrites see them.
        if path_exists(spark, path):
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def replace_partitions(df: DataFrame, path: str, schema: T.StructType,
                       partition_by: list[str], partitions: list[tuple],
                       not_null: list[str] | None = None) -> None:
    """Replace each listed partition of the table at ``path`` with ``df``'s rows.

    ``partitions`` lists value tuples for ``partition_by``; rows of ``df``
    outside them are ignored. The new rows are staged first, so the table
    is only touched once they are fully computed.
    """
    spark = df.sparkSession
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if not_null:
        df = check_not_null(df, not_null)
    stage = f"{warehouse_root(spark)}/_staging/{uuid.uuid4().hex}"
    # in folders by partition, so that each replacement reads its own rows only
    df.write.partitionBy(*partition_by).parquet(stage)
    staged = spark.read.schema(schema).parquet(stage)
    name = ensure_table(spark, path, schema, partition_by)
    data_cols = [f.name for f in schema.fields if f.name not in partition_by]
    view = "v_" + uuid.uuid4().hex
    staged.createOrReplaceTempView(view)
    for values in partitions:
        spec = ", ".join(f"`{c}` = {_sql_literal(v)}" for c, v in zip(partition_by, values))
        cond = " AND ".join(f"`{c}` = {_sql_literal(v)}" for c, v in zip(partition_by, values))
        select = ", ".join(f"`{c}`" for c in data_cols)
        spark.sql(f"INSERT OVERWRITE {name} PARTITION ({spec}) "
                  f"SELECT {select} FROM {view} WHERE {cond}")
    spark.catalog.dropTempView(view)
    _remove_stage(spark, stage)
    spark.catalog.refreshByPath(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     partition_by: list[str]) -> DataFrame:
    name = ensure_table(spark, path, schema, partition_by)
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*[f.name for f in schema.fields])


BUCKET_COL = "_bucket"


def merge_latest(batch: DataFrame, path: str, schema: T.StructType, key: list[str],
                 order_by: list[str], buckets: int = 64) -> None:
    """Upsert ``batch`` into the keyed table at ``path``; newest version wins.

    Ties in ``order_by`` keep one of the tied rows, chosen by a hash of the
    whole row so that reruns pick the same one. Merging a batch twice changes
    nothing.
    """
    spark = batch.sparkSession
    full = T.StructType(schema.fields + [T.StructField(BUCKET_COL, T.IntegerType(), False)])
    name = ensure_table(spark, path, full, [BUCKET_COL])
    spark.catalog.refreshTable(name)
    cols = [f.name for f in schema.fields]
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    incoming = (batch.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
                .distinct().withColumn(BUCKET_COL, bucket))
    # At most ``buckets`` values: a partition filter, so only the touched
    # bucket folders are read (a semi join would scan every bucket).
    touched = [r[0] for r in incoming.select(BUCKET_COL).distinct().collect()]
    existing = spark.table(name).where(F.col(BUCKET_COL).isin(touched))
    both = existing.unionByName(incoming)
    rank = Window.partitionBy(*key).orderBy(
        *[F.col(c).desc_nulls_last() for c in order_by],
        F.xxhash64(*cols).desc())
    merged = (both.withColumn("_rn", F.row_number().over(rank))
              .where(F.col("_rn") == 1).drop("_rn"))
    _overwrite_present_partitions(merged, name, cols, [BUCKET_COL])


def _overwrite_present_partitions(df: DataFrame, name: str, data_cols: list[str],
                                  partition_by: list[str]) -> None:
    """Stage ``df``, then replace exactly the partitions of table ``name`` it has rows for."""
    spark = df.sparkSession
    stage = f"{warehouse_root(spark)}/_staging/{uuid.uuid4().hex}"
    df.select(*data_cols, *partition_by).write.parquet(stage)
    staged = spark.read.parquet(stage)
    view = "v_" + uuid.uuid4().hex
    staged.createOrReplaceTempView(view)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        select = ", ".join(f"`{c}`" for c in data_cols + partition_by)
        parts = ", ".join(f"`{c}`" for c in partition_by)
        spark.sql(f"INSERT OVERWRITE {name} PARTITION ({parts}) SELECT {select} FROM {view}")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    spark.catalog.dropTempView(view)
    _remove_stage(spark, stage)
    spark.catalog.refreshTable(name)


def overwrite_partitions(df: DataFrame, path: str, schema: T.StructType,
                         partition_by: list[str]) -> None:
    """Replace the partitions of the table at ``path`` that ``df`` has rows for.

    Partitions absent from ``df`` are untouched. Use ``replace_partitions``
    when a partition may have to become empty.
    """
    spark = df.sparkSession
    name = ensure_table(spark, path, schema, partition_by)
    data_cols = [f.name for f in schema.fields if f.name not in partition_by]
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    _overwrite_present_partitions(rows, name, data_cols, partition_by)


def read_merged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(BUCKET_COL, T.IntegerType(), False)])
    name = ensure_table(spark, path, full, [BUCKET_COL])
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*[f.name for f in schema.fields])
