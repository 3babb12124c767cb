"""Tables between the steps of an operator: on shared storage, or in a worker's memory."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfline.session import checkpoint_root

_held: dict = {}


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder and read again. Unlike a checkpoint it has a
    known size, by which Spark chooses whether a join moves the other side."""
    path = f"{checkpoint_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def held(build: Callable, *key):
    """``build(*key)``, kept by this Python worker for its next tasks until it is
    asked for something else. So a worker that serves one operator after another
    never holds more than one such table."""
    at = (build.__qualname__, key)
    if at not in _held:
        _held.clear()
        _held[at] = build(*key)
    return _held[at]


def release() -> None:
    """Forget what this worker holds, for operators that need no such table."""
    _held.clear()


def tidy(run: Callable[[Iterable], Iterator]) -> Callable[[Iterable], Iterator]:
    """``run``, a function over a task's batches, that returns freed memory to the
    system at the end. Workers live on between tasks, and several belong to a core when a
    stage has several Python steps, so what each keeps without need adds up."""
    @wraps(run)
    def tidied(batches: Iterable) -> Iterator:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
            if trim is not None:
                trim(0)
    return tidied
