"""Cleaned survey answers delivered exactly once to an append-only sink.

The sink is a Parquet folder with one ``batch_id=N`` partition per
micro-batch. A batch keeps the cleaned answers whose ids are not in any
earlier batch's partition and overwrites its own partition, so a batch that
is replayed after a failure rewrites the same rows instead of adding them.
An answer id seen before is skipped, even when it arrives again much later.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.plans.survey import clean_answers
from shelfline.session import fresh_location
from shelfline.sources.sinks import path_exists
from shelfline.sources.tables import read_stream
from shelfline.streaming.runner import drain, stream_checkpoint

SINK_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("question_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    if not path_exists(spark, sink):
        return spark.createDataFrame([], SINK_SCHEMA)
    return spark.read.schema(SINK_SCHEMA).parquet(sink)


class CleanAnswersOnce:
    """``foreachBatch`` writer of cleaned answers into ``sink``."""

    def __init__(self, sink: str):
        self.sink = sink.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = clean_answers(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # The sink grows with every batch while a batch stays small, so the
            # sink's ids are first narrowed to this batch's ids: with those
            # broadcast (after a size check) the filter runs inside the sink
            # scan, and only ids seen again reach the anti join's shuffle.
            ids = rows.select("answer_id").distinct()
            seen = (read_sink(spark, self.sink).where(F.col("batch_id") < batch_id)
                    .select("answer_id").join(ids, "answer_id", "left_semi"))
            fresh = (rows.join(seen, "answer_id", "left_anti")
                     .persist(StorageLevel.MEMORY_AND_DISK))
            try:
                if fresh.isEmpty():
                    return
                fresh.write.mode("overwrite").parquet(f"{self.sink}/batch_id={batch_id}")
            finally:
                fresh.unpersist()
        finally:
            rows.unpersist()


def deliver_clean_answers(stream: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Drain ``stream`` into ``sink``; returns the sink's rows."""
    drain(stream, CleanAnswersOnce(sink), checkpoint)
    return read_sink(stream.sparkSession, sink).select("answer_id", "question_id", "text")


def run_survey_answers_incremental(spark: SparkSession, root: str) -> DataFrame:
    stream = read_stream(spark, root, "survey_answers")
    return deliver_clean_answers(stream, fresh_location(spark, "clean_answers"),
                                 stream_checkpoint(stream, "clean_answers"))
