"""Session-level locations.

Jobs never pick machine-local folders: outputs live under the session's
warehouse (``spark.sql.warehouse.dir``) and lineage cuts under the cluster's
checkpoint folder (``spark.checkpoint.dir``). Both are read from the session.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job under the warehouse."""
    return f"{warehouse_root(spark)}/shelfline/{name}/{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder for lineage cuts and stream progress.

    Read from the session (``spark.checkpoint.dir``). Where the session has
    none, a folder under the warehouse is used: the warehouse holds the
    jobs' tables, so every executor can reach it.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_root(spark)}/_checkpoints"
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: survives executor loss, truncates the plan."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def side_by_side(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """The results of ``jobs``, run at the same time.

    For work made of many short Spark jobs, such as model fits: one's tasks use the
    cores that another leaves idle between its jobs.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
