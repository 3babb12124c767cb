"""Robust seasonal-trend decomposition by local regression (STL).

Cleveland, Cleveland, McRae and Terpenning (1990): the season is smoothed over
the same month of all years, the trend over neighbouring months of what is left,
in turns. Points that fit badly lose weight from round to round, so that single
outliers end up in the remainder and not in the season or the trend.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PERIOD = 12
SEASON_SPAN, TREND_SPAN, LOW_PASS_SPAN = 7, 23, 13
INNER_PASSES, WEIGHT_UPDATES = 2, 15


@lru_cache(maxsize=1024)
def _kernel(n: int, span: int, beyond: int) -> np.ndarray:
    """Distance weights of n evenly spaced points (columns) for fits at each of them
    and at ``beyond`` further places on both sides (rows)."""
    at = np.arange(-beyond, n + beyond)
    first = np.clip(at - (span + 1) // 2 + 1, 0, max(n - span, 0))
    last = np.minimum(first + span, n) - 1
    reach = np.maximum(at - first, last - at) + max(0, span - n) // 2
    apart = np.abs(at[:, None] - np.arange(n))
    weight = (1 - np.minimum(apart / np.maximum(reach, 1)[:, None], 1.0) ** 3) ** 3
    weight[apart <= 0.001 * reach[:, None]] = 1.0
    inside = (np.arange(n) >= first[:, None]) & (np.arange(n) <= last[:, None])
    return weight * (inside & (apart <= 0.999 * reach[:, None]))


def local_fit(y: np.ndarray, span: int, weight: np.ndarray | None = None, beyond: int = 0) -> np.ndarray:
    """Straight lines fitted around each point, and ``beyond`` places past the ends.

    Where no point has any weight left, the value itself stands, past the ends
    that of the nearest fit.
    """
    n = len(y)
    w = _kernel(n, span, beyond) * (1.0 if weight is None else weight)
    total = w.sum(axis=1)
    found = total > 0
    w = w / np.where(found, total, 1.0)[:, None]
    x, at = np.arange(n), np.arange(-beyond, n + beyond)
    mean = w @ x
    spread = (w * (x - mean[:, None]) ** 2).sum(axis=1)
    slope = np.where(np.sqrt(spread) > 0.001 * (n - 1), (at - mean) / np.where(spread > 0, spread, 1.0), 0.0)
    fit = (w * (1 + slope[:, None] * (x - mean[:, None]))) @ y
    inner = np.where(found[beyond:beyond + n], fit[beyond:beyond + n], y)
    before, after = fit[:beyond], fit[beyond + n:]
    return np.r_[np.where(found[:beyond], before, inner[0]), inner, np.where(found[beyond + n:], after, inner[-1])]


def _moving_average(y: np.ndarray, n: int) -> np.ndarray:
    sums = np.cumsum(np.r_[0.0, y])
    return (sums[n:] - sums[:-n]) / n


def decompose(y: np.ndarray, period: int = PERIOD) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of a gap-free series of at least two periods."""
    n, trend, weight = len(y), np.zeros(len(y)), None
    for update in range(WEIGHT_UPDATES + 1):
        for _ in range(INNER_PASSES):
            cycle = np.zeros(n + 2 * period)
            for k in range(period):
                own = None if weight is None else weight[k::period]
                cycle[k::period] = local_fit((y - trend)[k::period], SEASON_SPAN, own, beyond=1)
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            season = cycle[period:-period] - local_fit(low, LOW_PASS_SPAN)
            trend = local_fit(y - season, TREND_SPAN, weight)
        if update < WEIGHT_UPDATES:
            off = np.abs(y - trend - season)
            far = 6 * np.median(off)
            weight = np.where(off <= 0.001 * far, 1.0, np.where(off <= 0.999 * far, (1 - (off / (far or 1.0)) ** 2) ** 2, 0.0))
    return trend, season


SPLIT = T.StructType([T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("trend", "seasonal")])


@F.pandas_udf(SPLIT)
def _decomposed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in batches:
        yield pd.DataFrame([decompose(np.asarray(y, float)) for y in series], columns=["trend", "seasonal"])


def decomposed(series: Column) -> Column:
    """Struct (trend, seasonal) of a series held as an array, oldest month first."""
    return _decomposed(series)
