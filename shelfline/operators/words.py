"""Splits text without spaces into words, with a word model learned from the texts.

Every string that occurs often enough is a candidate, however long. Expectation
maximisation then weighs them: each round counts the words in all ways to split every
text, by how likely each way is, and gives the words those counts as probabilities.
Strings that are better explained by their parts fade and are dropped. A text is split
along its most probable path.

Spark finds, counts and joins the candidates; the Python helpers only walk the
candidates within one text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import exp, inf, log1p

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.session import cut_lineage

ROUNDS = 3


def _log_add(a: float, b: float) -> float:
    low, high = min(a, b), max(a, b)
    return high if low == -inf else high + log1p(exp(low - high))


def expected_counts(edges: list[tuple[int, int, float]]) -> list[float]:
    """How often each edge (start, letters, log probability) is used on average over
    all ways to split the text. Edges are in order of their starts."""
    end = max(start + n for start, n, _ in edges)
    before, after = [0.0] + [-inf] * end, [-inf] * end + [0.0]
    for start, n, p in edges:
        before[start + n] = _log_add(before[start + n], before[start] + p)
    for start, n, p in reversed(edges):
        after[start] = _log_add(after[start], after[start + n] + p)
    return [exp(before[start] + p + after[start + n] - before[end]) for start, n, p in edges]


def best_edges(edges: list[tuple[int, int, float]]) -> list[int]:
    """Numbers of the edges on the most probable path; of equal paths, that whose
    last word is longest."""
    end = max(start + n for start, n, _ in edges)
    best: list[tuple[float, int]] = [(0.0, -1)] + [(-inf, -1)] * end
    for k, (start, n, p) in enumerate(edges):
        if best[start][0] + p > best[start + n][0]:
            best[start + n] = best[start][0] + p, k
    path, at = [], end
    while at:
        path.append(best[at][1])
        at = edges[path[-1]][0]
    return path[::-1]


def _walk(step: Callable, result: T.DataType) -> Callable:
    @F.pandas_udf(T.ArrayType(result))
    def run(edges: pd.Series) -> pd.Series:
        return edges.map(lambda own: step([(e["start"], e["n"], e["log_p"]) for e in own]))
    return run


def _edges() -> Column:
    return F.sort_array(F.collect_list(F.struct("start", "n", "log_p", "word"))).alias("edges")


def _candidates(runs: DataFrame, min_count: int) -> DataFrame:
    """(id, start, n, word): single characters, and all longer strings that occur at
    least ``min_count`` times. A string is only tried where both its ends without
    one character are frequent, so the search stops by itself."""
    def word(n: int) -> Column:
        return F.substring("chunk", F.col("start") + 1, F.lit(n)).alias("word")

    starts = runs.select("id", "chunk", F.explode(F.sequence(F.lit(0), F.length("chunk") - 1)).alias("start"))
    levels, n = [starts.select("id", "start", F.lit(1).alias("n"), word(1))], 1
    live = starts.select("id", "start")
    while True:
        n += 1
        both = live.join(live.select("id", (F.col("start") - 1).alias("start")), ["id", "start"])
        grams = both.join(runs, "id").select("id", "start", F.lit(n).alias("n"), word(n))
        often = grams.groupBy("word").agg(F.count("*").alias("times")).where(F.col("times") >= min_count)
        found = cut_lineage(grams.join(often.select("word"), "word").select("id", "start", "n", "word"))
        if found.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(found)
        live = found.select("id", "start")


def learn_words(runs: DataFrame, min_count: int = 5, rounds: int = ROUNDS) -> DataFrame:
    """(word, log_p) from texts without spaces in the column ``chunk``.

    Equal texts count once, so that an answer pasted many times is no word. Words of
    several characters stay while they are expected ``min_count`` / 2 times; every
    character stays a word.
    """
    runs = cut_lineage(runs.select("chunk").where("chunk != ''").distinct().withColumn("id", F.xxhash64("chunk")))
    lattice = cut_lineage(_candidates(runs, min_count))
    weights = lattice.groupBy("word", "n").agg(F.count("*").cast("double").alias("weight"))
    expected = _walk(expected_counts, T.DoubleType())
    for _ in range(rounds):
        words = cut_lineage(_probabilities(weights, min_count))
        split = lattice.join(words.select("word", "log_p"), "word").groupBy("id").agg(_edges())
        used = split.select(F.explode(F.arrays_zip(F.col("edges.word").alias("word"), F.col("edges.n").alias("n"),
                                                   expected("edges").alias("weight"))).alias("_u")).select("_u.*")
        weights = used.groupBy("word", "n").agg(F.sum("weight").alias("weight"))
    return cut_lineage(_probabilities(weights, min_count).select("word", "log_p"))


def _probabilities(weights: DataFrame, min_count: int) -> DataFrame:
    kept = weights.where((F.col("n") == 1) | (F.col("weight") >= min_count / 2))
    total = F.broadcast(kept.agg(F.sum(F.col("weight") + 0.01).alias("total")))  # one row
    return kept.join(total).select("word", "n", F.log((F.col("weight") + 0.01) / F.col("total")).alias("log_p"))


def split_words(runs: DataFrame, key: list[str], words: DataFrame) -> DataFrame:
    """key, offset, word: each ``chunk`` along its most probable path.

    A character that the model lacks is a word, less probable than all others. Each
    offset counts words from 0.
    """
    longest, least = words.agg(F.coalesce(F.max(F.length("word")), F.lit(1)), F.coalesce(F.min("log_p"), F.lit(0.0))).first()
    grams = (runs.select(*key, "chunk", F.explode(F.sequence(F.lit(0), F.length("chunk") - 1)).alias("start"))
             .withColumn("n", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("chunk") - F.col("start")))))
             .select(*key, "start", "n", F.substring("chunk", F.col("start") + 1, F.col("n")).alias("word")))
    edges = (grams.join(words.select("word", "log_p"), "word", "left").where("n = 1 or log_p is not null")
             .withColumn("log_p", F.coalesce("log_p", F.lit(least - 1.0))).groupBy(*key).agg(_edges()))
    path = _walk(best_edges, T.IntegerType())("edges")
    return (edges.select(*key, "edges", F.posexplode(path).alias("offset", "_k"))
            .select(*key, "offset", F.get("edges.word", F.col("_k")).alias("word")))
