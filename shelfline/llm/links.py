"""Links between codes that agree under a bit mask, and their connected groups.

Near-duplicate searches turn each row into a 64-bit code and name a few bit
masks ("tables"). Two rows are compared when their codes agree under at least
one mask. Buckets of any size are handled: a large bucket is cut into blocks
and each pair of blocks becomes a unit of work of its own, so no task holds a
whole bucket and no pair is skipped. A unit reports a spanning set of its
links, not all of them, so a group of n copies yields about n rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import cut_lineage

#: Rows of one bucket that a unit of work compares with each other or with as
#: many others. It bounds the memory of a task, not the rows compared.
BLOCK_ROWS = 1024

LINK_SCHEMA = "a long, b long, n long"

#: (frame, i, j) -> whether rows i and j of the frame are linked.
Test = Callable[[pd.DataFrame, np.ndarray, np.ndarray], np.ndarray]


def signed(mask: int) -> int:
    """A 64-bit mask as Spark's signed long."""
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def bucket_links(rows: DataFrame, masks: Sequence[int], prepare: Callable[[pd.DataFrame], Test],
                 scope: str | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compare rows whose codes agree under a mask.

    ``rows`` has ``id`` (unique), ``code``, ``weight`` (rows it stands for) and
    what the test needs; with ``scope``, only rows equal in that column meet.
    Returns rows (a, b, null), links that join everything linked, and
    (a, null, n), whose sum by ``a`` is the weight linked with ``a`` directly.
    """
    keys = ["table", "key"] + ([scope] if scope else [])
    tables = F.array(*(F.struct(F.lit(k).alias("table"),
                                F.col("code").bitwiseAND(F.lit(signed(m))).alias("key"))
                       for k, m in enumerate(masks)))
    dealt = rows.withColumn("_t", F.explode(tables)).select("*", "_t.table", "_t.key").drop("_t")
    codes = rows.select("code", *([scope] if scope else []))
    sizes = (codes.withColumn("_t", F.explode(tables)).select("_t.table", "_t.key", *keys[2:])
             .groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
             .withColumn("_blocks", F.ceil(F.col("_n") / block_rows).cast("int")).drop("_n"))
    units = (dealt.join(sizes, keys)
             .withColumn("_own", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .withColumn("_lo", F.least("_own", "_other"))
             .withColumn("_hi", F.greatest("_own", "_other"))
             .drop("_other", "_blocks"))
    unit = [*keys, "_lo", "_hi"]
    return (units.repartition(*unit).sortWithinPartitions(*unit)
            .mapInPandas(lambda frames: _compare(frames, unit, masks, prepare), LINK_SCHEMA))


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Frames cut at group ends, from frames that are sorted by the keys."""
    held = None
    for frame in frames:
        if not len(frame):
            continue
        if held is not None:
            frame = pd.concat([held, frame], ignore_index=True)
        cut = len(frame) - int((frame[keys] == frame[keys].iloc[-1]).all(axis=1).sum())
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
        held = frame.iloc[cut:]
    if held is not None:
        yield held.reset_index(drop=True)


def _compare(frames, unit, masks, prepare) -> Iterator[pd.DataFrame]:
    """Compare each row with the next, the second next, ... of its unit."""
    masks = np.array(masks, np.uint64)
    for frame in whole_groups(frames, unit):
        group = np.cumsum(np.r_[True, (frame[unit].values[1:] != frame[unit].values[:-1]).any(axis=1)])
        ids, weight = frame["id"].to_numpy(), frame["weight"].to_numpy()
        code, table = frame["code"].to_numpy().view(np.uint64), frame["table"].to_numpy()
        own, across = frame["_own"].to_numpy(), (frame["_lo"] != frame["_hi"]).to_numpy()
        linked, test = np.zeros(len(frame), np.int64), prepare(frame)
        root, found = np.arange(len(frame)), []
        i, step = np.arange(len(frame)), 0
        while True:
            step += 1
            i = i[i + step < len(frame)]
            i = i[group[i] == group[i + step]]
            if not len(i):
                break
            a = i[~across[i] | (own[i] != own[i + step])]  # rows of one block meet in a unit of their own
            apart = code[a] ^ code[a + step]
            first = np.ones(len(a), bool)  # a pair counts in the first table where it meets
            for k in range(int(table[a].max(initial=0))):
                first &= ((apart & masks[k]) != 0) | (table[a] <= k)
            a = a[first]
            a = a[test(frame, a, a + step)]
            if not len(a):
                continue
            b = a + step
            np.add.at(linked, a, weight[b])
            np.add.at(linked, b, weight[a])
            new = root[a] != root[b]
            if new.any():
                a, b = a[new], b[new]
                found.append((ids[a], ids[b]))
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                np.minimum.at(root, high, low)
                while (root[root] != root).any():
                    root = root[root]
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({"a": a, "b": b, "n": pd.array([None] * len(a), "Int64")})
            some = np.flatnonzero(linked)
            yield pd.DataFrame({"a": ids[some], "b": pd.array([None] * len(some), "Int64"), "n": linked[some]})


def connected(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable from each linked id.

    ``links`` has long columns a and b. Alternates two steps until nothing
    changes: every id's larger neighbours, then its smaller ones, are linked to
    its smallest neighbour. Both group by id with partial aggregates and join
    back, and each round is checkpointed. Ids without links don't appear.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u != v").distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        larger = (both.join(low, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(smaller.union(low.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum("v")).first())
