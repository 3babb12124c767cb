"""Reuse of fitted models within a session."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = TypeVar("Model")

_fitted: dict[tuple, object] = {}


def fit_once(name: str, rows: DataFrame, fit: Callable[[DataFrame], Model]) -> Model:
    """``fit(rows)``, or what it gave for equal rows earlier in this session.

    Rows are compared by count and checksum, so changed data is fitted anew, and
    nothing is shared between sessions.
    """
    digest = rows.agg(F.count("*"), F.bit_xor(F.xxhash64(*rows.columns)), F.bit_xor(F.xxhash64(F.lit(1), *rows.columns))).first()
    key = (rows.sparkSession.sparkContext.applicationId, name, tuple(rows.columns), *digest)
    if key not in _fitted:
        _fitted[key] = fit(rows)
    return _fitted[key]
