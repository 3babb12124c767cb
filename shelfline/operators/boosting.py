"""Boosted regression trees, grown on all partitions at once.

Features are cut at their quantiles and stay on the executors as small numbers.
Each level of a tree is one pass over them: tasks sum up residuals by node,
feature and bin, and only these sums, whose size doesn't depend on the number of
rows, come back. Tasks count two features at a time, by the pairs of their bins,
and add the pairs up at the end. Several models, such as those of a grid search, grow in the
same passes.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from operator import add
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root

BINS = 32
#: Rows that a task works on at once.
BLOCK_ROWS = 50_000
#: Trees between reliable checkpoints of the rows' predictions.
CHECKPOINT_EVERY = 10
ROWS_PER_PARTITION = 2_000_000


class Growth(NamedTuple):
    """How one of the models learns: its rate, and the fold it must not see."""
    rate: float
    left_out: int | None = None


@dataclass(frozen=True)
class Trees:
    """A fitted model. Trees are complete, so a node's children are at 2i+1 and 2i+2;
    a node that needs no split sends every row on with the same value."""
    features: list[str]
    logistic: bool
    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # values up to the cut go left
    gain: np.ndarray
    value: np.ndarray  # trees x leaves, with the learning rate
    errors: list[float] = field(default_factory=list)  # mean squares on the left-out fold after each tree

    def first(self, trees: int) -> Trees:
        return replace(self, feature=self.feature[:trees], cut=self.cut[:trees], gain=self.gain[:trees],
                       value=self.value[:trees], errors=self.errors[:trees])

    def steps(self, x: np.ndarray):
        """What each tree adds for the columns of ``x`` (features x rows)."""
        at = np.arange(x.shape[1])
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(at), np.int64)
            while len(at) and node[0] < len(feature):
                node = 2 * node + 1 + ~(x[feature[node], at] <= cut[node])
            yield value[node - len(feature)]

    def predict(self) -> Column:
        """The prediction for a row with the feature columns: for classes, the probability of class 1."""
        def run(*columns: pd.Series) -> pd.Series:
            x = np.stack([c.to_numpy(float) for c in columns])
            total = sum(self.steps(x), np.zeros(x.shape[1]))
            return pd.Series(1 / (1 + np.exp(-2 * total)) if self.logistic else total)
        return F.pandas_udf(run, "double")(*(F.col(c).cast("double") for c in self.features))

    def importances(self) -> np.ndarray:
        return np.bincount(self.feature.ravel(), self.gain.ravel(), len(self.features))

    def errors_by_round(self, rows: DataFrame, by: str) -> DataFrame:
        """(``by``, round, mae, rmse) of the first trees, up to each round."""
        def run(batches):
            for b in batches:
                x = np.stack([b.column(c).to_numpy(zero_copy_only=False) for c in self.features])
                error = b.column("label").to_numpy(zero_copy_only=False).astype(float)
                groups, group = np.unique(b.column(by).to_numpy(zero_copy_only=False), return_inverse=True)
                for k, step in enumerate(self.steps(x), 1):
                    error = error - step
                    yield pa.RecordBatch.from_pydict({
                        by: groups, "round": np.full(len(groups), k), "n": np.bincount(group),
                        "a": np.bincount(group, np.abs(error)), "s": np.bincount(group, error ** 2)})
        needed = [F.col(c).cast("double").alias(c) for c in dict.fromkeys([*self.features, "label", by])]
        return (rows.select(*needed).mapInArrow(run, f"{by} double, round long, n long, a double, s double")
                .groupBy(by, "round").agg((F.sum("a") / F.sum("n")).alias("mae"), F.sqrt(F.sum("s") / F.sum("n")).alias("rmse")))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row per tree, in place of the one at ``path``."""
        rows = [(k, self.features, self.logistic, *(a[k].tolist() for a in (self.feature, self.cut, self.gain, self.value)))
                for k in range(len(self.value))]
        spark.createDataFrame(rows, "tree int, features array<string>, logistic boolean, feature array<int>, "
                              "cut array<double>, gain array<double>, value array<double>").coalesce(1).write.mode("overwrite").parquet(path)


def load(spark: SparkSession, path: str) -> Trees:
    rows = spark.read.parquet(path).orderBy("tree").collect()
    return Trees(list(rows[0].features), rows[0].logistic, *(np.array([r[c] for r in rows]) for c in ("feature", "cut", "gain", "value")))


class _Block(NamedTuple):
    """Rows of one fold: bins of two features each (pairs x rows), and each model's sums so far (models x rows)."""
    fold: int
    pairs: np.ndarray
    label: np.ndarray
    weight: np.ndarray | None  # None: every row counts once
    total: np.ndarray


def _large_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of about ``BLOCK_ROWS``."""
    held, n = [], 0
    for b in batches:
        held.append(b)
        n += b.num_rows
        if n >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def _blocks(rows: DataFrame, features: list[str], cuts: list[np.ndarray], models: int, partitions: int) -> RDD:
    weighted = "_weight" in rows.columns

    def run(batches):
        for b in _large_batches(batches):
            x = np.zeros((len(features) + len(features) % 2, b.num_rows), np.uint16)
            for k, (c, f) in enumerate(zip(cuts, features)):
                x[k] = np.searchsorted(c, b.column(f).to_numpy())
            pairs = x[::2] * np.uint16(BINS) + x[1::2]
            label, fold = b.column("_label").to_numpy(), b.column("_fold").to_numpy()
            weight = b.column("_weight").to_numpy() if weighted else None
            for k in np.unique(fold):
                own = fold == k
                block = _Block(int(k), pairs[:, own], label[own], weight[own] if weighted else None,
                               np.zeros((models, own.sum()), np.float32))
                yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})
    return rows.repartition(partitions).mapInArrow(run, "block binary").rdd.map(lambda r: pickle.loads(r.block))


def _bins(pairs: np.ndarray) -> np.ndarray:
    """Bins (features x rows) from those of pairs."""
    out = np.empty((len(pairs), 2, pairs.shape[1]), np.uint8)
    np.floor_divide(pairs, BINS, out=out[:, 0], casting="unsafe")
    np.bitwise_and(pairs, BINS - 1, out=out[:, 1], casting="unsafe")  # BINS is a power of two
    return out.reshape(-1, pairs.shape[1])


def _walk(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Each row's place among the nodes of a level."""
    cut = cut.astype(np.uint8)  # wider numbers would widen all bins in every comparison
    place, turns = np.zeros(bins.shape[1], np.uint8 if levels <= 8 else np.int64), []
    for level in range(levels):
        right = [bins[feature[k]] > cut[k] for k in range(2 ** level - 1, 2 ** (level + 1) - 1)]
        for turn in reversed(turns):  # of each two nodes, the one below the way taken
            right = [a ^ (turn & (a ^ b)) for a, b in zip(right[::2], right[1::2])]
        turns.append(right[0])
        place = 2 * place + right[0]
    return place.astype(np.int64)


def _split(sums: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """(feature, bin, gain, values of the children) of each node's best split."""
    n, s = sums.cumsum(axis=-1)
    all_n, all_s = n[..., -1:], s[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        left, right = s / n, (all_s - s) / (all_n - n)
        gain = np.where((n > 0) & (all_n - n > 1e-9 * all_n), s * left + (all_s - s) * right - all_s ** 2 / all_n, 0.0)
    nodes, best = np.arange(len(value)), gain.reshape(len(value), -1).argmax(axis=1)
    feature, cut = np.divmod(best, BINS)
    gain, children = gain[nodes, feature, cut], np.stack([left[nodes, feature, cut], right[nodes, feature, cut]], axis=1)
    none = gain <= 0
    feature[none], cut[none], gain[none], children[none] = 0, BINS, 0.0, value[none, None]
    return feature, cut, gain, children.ravel()


def fit(rows: DataFrame, features: list[str], models: list[Growth], trees: int, depth: int = 5, logistic: bool = False,
        weight: str | None = None, fold: str | None = None, patience: int | None = None) -> list[Trees]:
    """One model for each entry of ``models``, learned from the column label.

    Every tree is fitted to the gradient of the squared error or, for classes 0 and
    1, of the logistic loss. With ``patience``, growth ends when no model's error on
    its left-out fold has improved for so many trees.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select(*(F.col(c).cast("double").alias(c) for c in features), F.col("label").cast("double").alias("_label"),
                       *([F.col(weight).cast("double").alias("_weight")] if weight else []),
                       (F.col(fold) if fold else F.lit(0)).cast("int").alias("_fold"))
    fine = F.expr(f"array({', '.join(f'{k / 1024}D' for k in range(1, 1024))})")  # one expression for all features
    found = rows.agg(F.count("*").alias("_n"), *(F.percentile_approx(c, fine, 10_000).alias(c) for c in features)).first()
    cuts = []
    for c in features:
        every = np.array(found[c] or [], float)
        distinct = np.unique(every[~np.isnan(every)])
        cuts.append(distinct if len(distinct) < BINS else np.unique(every[1024 // BINS - 1::1024 // BINS]))
    state = _blocks(rows, features, cuts, len(models), max(
        rows.sparkSession.sparkContext.defaultParallelism, found["_n"] // ROWS_PER_PARTITION)).persist(StorageLevel.MEMORY_AND_DISK)
    ends = [np.r_[c, np.full(BINS + 1 - len(c), np.inf)] for c in cuts]
    before, grown, errors = None, [], []
    for k in range(trees + 1 if patience else trees):
        tree = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(1)) for _ in models]
        for level in range(depth):
            sums, squares = _level_sums(state, len(features), models, tree, level, k == 0, logistic)
            if level == 0 and k:
                before.unpersist()
                if squares[:, 1].all():
                    errors.append(squares[:, 0] / squares[:, 1])
                if k == trees or patience and errors and (k - 1 - np.argmin(errors, axis=0) >= patience).all():
                    break
            for m, (feature, cut, gain, value) in enumerate(tree):
                *new, value = _split(sums[m], value)
                tree[m] = (*(np.r_[old, x] for old, x in zip((feature, cut, gain), new)), value)
        else:
            rates = [1.0 if k == 0 else m.rate for m in models]
            tree = [(f, c, g, v * rate) for (f, c, g, v), rate in zip(tree, rates)]
            grown.append(tree)
            before, state = state, _add_tree(state, tree, depth, (k + 1) % CHECKPOINT_EVERY == 0)
            continue
        break
    state.unpersist()
    return [Trees(features, logistic, np.stack([t[m][0] for t in grown]),
                  np.stack([[ends[f][c] for f, c in zip(*t[m][:2])] for t in grown]),
                  np.stack([t[m][2] for t in grown]), np.stack([t[m][3] for t in grown]),
                  [float(e[m]) for e in errors]) for m in range(len(models))]


def _level_sums(state: RDD, features: int, models: list[Growth], tree: list[tuple], level: int, first: bool, logistic: bool):
    """Weights and weighted residuals (models x 2 x nodes x features x bins) of the rows
    that each model learns from, and (squared error, weight) of its left-out rows."""
    nodes = 2 ** level

    def run(blocks):
        out, squares = None, np.zeros((len(models), 2))
        for b in blocks:
            if out is None:
                out = np.zeros((len(models), 2, len(b.pairs), nodes * BINS ** 2))
            y, bins = 2 * b.label - 1 if logistic else b.label, _bins(b.pairs) if level else None
            for m, growth in enumerate(models):
                total = b.total[m].astype(float)
                if b.fold == growth.left_out:
                    error = (y - total) ** 2
                    squares[m] += (error.sum(), len(y)) if b.weight is None else ((b.weight * error).sum(), b.weight.sum())
                    continue
                residual = y if first else 4 * y / (1 + np.exp(2 * y * total)) if logistic else 2 * (y - total)
                weighted = residual if b.weight is None else b.weight * residual
                node = _walk(bins, *tree[m][:2], level) * BINS ** 2 if level else 0
                for p, pair in enumerate(b.pairs):
                    cell = node + pair.astype(np.int64)
                    out[m, 0, p] += np.bincount(cell, b.weight, out.shape[-1])
                    out[m, 1, p] += np.bincount(cell, weighted, out.shape[-1])
        if out is not None:
            both = out.reshape(len(models), 2, -1, nodes, BINS, BINS)
            yield np.r_[squares.ravel(), np.stack([both.sum(axis=5), both.sum(axis=4)], axis=3).ravel()]
    # few enough sums are added up at once
    sums = state.mapPartitions(run).treeReduce(add, depth=1 if state.getNumPartitions() <= 64 else 2)
    squares, sums = np.split(sums, [2 * len(models)])
    return sums.reshape(len(models), 2, -1, nodes, BINS)[:, :, :features].swapaxes(2, 3), squares.reshape(-1, 2)


def _add_tree(state: RDD, tree: list[tuple], depth: int, checkpoint: bool) -> RDD:
    """``state`` with the tree's values added to each model's sums."""
    def run(b: _Block) -> _Block:
        bins = _bins(b.pairs)
        steps = [value[_walk(bins, feature, cut, depth)] for feature, cut, _, value in tree]
        return b._replace(total=(b.total + np.stack(steps)).astype(np.float32))
    new = state.map(run).persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint:
        new.checkpoint()
    return new
