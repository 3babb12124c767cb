"""Running a micro-batch stream to completion under a checkpoint."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfline.session import checkpoint_root


def stream_checkpoint(df: DataFrame, name: str) -> str:
    """A new checkpoint folder for one stream under the cluster's checkpoint root."""
    return f"{checkpoint_root(df.sparkSession)}/streams/{name}/{uuid.uuid4().hex}"


def drain(stream: DataFrame, write_batch: Callable[[DataFrame, int], None],
          checkpoint: str, timeout_sec: float | None = None) -> None:
    """Process everything available now, batch by batch, then stop.

    Progress lives in ``checkpoint``; running again with the same folder
    resumes after the last committed batch.
    """
    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_sec)
    if query.isActive:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
