"""Current web order headers, merged from header loads as they arrive.

Each micro-batch of header rows is merged into a table keyed by
(order_no, order_type): the version with the latest ``loaded_at`` wins and
identical rows collapse. Only the hash buckets the batch touches are
rewritten, so merging the same batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import fresh_location
from shelfline.sources import sinks
from shelfline.sources.tables import SCHEMAS, read_stream
from shelfline.streaming.runner import drain, stream_checkpoint

KEY = ["order_no", "order_type"]
SCHEMA = SCHEMAS["web_orders"]


def merge_headers(batch: DataFrame, path: str) -> None:
    """Upsert one load of header rows into the table at ``path``."""
    sinks.merge_latest(batch, path, SCHEMA, KEY, ["loaded_at"])


def current_headers(spark: SparkSession, path: str) -> DataFrame:
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    return sinks.read_merged(spark, path, SCHEMA)


def stream_headers(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Drain a header stream into the current-header table; returns the table."""
    drain(stream, lambda batch, _batch_id: merge_headers(batch, path), checkpoint)
    return current_headers(stream.sparkSession, path)


def run_web_order_header_upsert(spark: SparkSession, root: str) -> DataFrame:
    stream = read_stream(spark, root, "web_orders")
    return stream_headers(stream, fresh_location(spark, "web_order_headers"),
                          stream_checkpoint(stream, "web_order_headers"))
