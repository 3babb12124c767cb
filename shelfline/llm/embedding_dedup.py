"""Near-duplicate embeddings by iterative quantisation and Hamming tables.

A rotation learned on a bounded sample turns each vector into 64 balanced bits.
Every pair of 8-bit pieces of the code is a table, so vectors whose codes agree
in any two of the eight pieces meet (always when up to six bits differ), and
are then compared by the cosine of the original vectors.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.links import bucket_links, connected
from shelfline.session import cut_lineage

MIN_COSINE = 0.93
#: Vectors that the rotation is learned on. All vectors are coded and searched.
ROTATION_SAMPLE = 5000
ROTATION_STEPS = 30
CODE_BITS = 64
MASKS = [0xFF << 8 * i | 0xFF << 8 * j for i, j in combinations(range(8), 2)]


def learn_rotation(sample: np.ndarray, bits: int = CODE_BITS, steps: int = ROTATION_STEPS) -> np.ndarray:
    """Projection (dimensions x bits) whose signs are balanced binary codes.

    Takes the leading principal directions, fills up with zeros for vectors of
    fewer dimensions, then alternates between the nearest binary codes and the
    rotation that fits them best.
    """
    _, _, axes = np.linalg.svd(sample.T @ sample)
    axes = axes[:bits].T
    axes = np.hstack([axes, np.zeros((len(axes), bits - axes.shape[1]))])
    data = sample @ axes
    turn, _ = np.linalg.qr(np.random.default_rng(7).normal(size=(bits, bits)))
    for _ in range(steps):
        u, _, v = np.linalg.svd(np.sign(data @ turn).T @ data)
        turn = (u @ v).T
    return axes @ turn


def unit_vectors(frame: pd.DataFrame) -> np.ndarray:
    """The frame's vectors, packed as doubles, scaled to length one."""
    x = np.frombuffer(b"".join(frame["packed"]), np.float64).reshape(len(frame), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    ``vectors`` has vec_id, embedding and label. Vectors link when their labels
    are equal and their cosine is at least ``min_cosine``. Null, empty or zero
    vectors, vectors with null or non-finite components, those without a label
    and those without an id link with nothing. Vectors of different lengths
    never link.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    same = ["label", "embedding"]
    nodes = cut_lineage(rows.where("embedding is not null").groupBy(*same)
                        .agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
                        .withColumn("size", F.size("embedding")))
    sample = nodes.orderBy(F.xxhash64("id")).limit(ROTATION_SAMPLE).select("size", "embedding").toPandas()
    turns = {}
    for size, part in sample.groupby("size"):
        x = np.stack(part["embedding"].to_numpy())
        x = x / np.abs(x).max(axis=1, keepdims=True)
        turns[size] = learn_rotation(x / np.linalg.norm(x, axis=1, keepdims=True))

    def encode(frames):
        for f in frames:
            for size, part in f.groupby("size"):
                part = part.assign(packed=[np.asarray(v, np.float64).tobytes() for v in part["embedding"]])
                turn = turns.get(size)
                if turn is None:  # a length that the sample missed
                    turn = turns[size] = np.random.default_rng(7).normal(size=(size, CODE_BITS))
                bits = np.packbits(unit_vectors(part) @ turn > 0, axis=1, bitorder="little")
                yield part.assign(code=np.ascontiguousarray(bits).view("<i8").ravel())[
                    ["id", "label", "size", "weight", "code", "packed"]]

    label = dict(nodes.dtypes)["label"]
    coded = cut_lineage(nodes.mapInPandas(encode, f"id long, label {label}, size int, weight long, code long, packed binary")
                        .withColumn("scope", F.xxhash64("label", "size")))

    def prepare(frame):
        size, label_of = frame["size"].to_numpy(), frame["label"].to_numpy()
        width = size.max()
        x = np.zeros((len(frame), width))
        for s in np.unique(size):
            x[size == s, :s] = unit_vectors(frame[size == s])
        return lambda _, i, j: ((np.einsum("ij,ij->i", x[i], x[j]) >= min_cosine)
                                & (size[i] == size[j]) & (label_of[i] == label_of[j]))

    links = cut_lineage(bucket_links(coded, MASKS, prepare, scope="scope"))
    groups = connected(links.where("b is not null"))
    counts = links.where("n is not null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    named = cut_lineage(nodes.join(counts, "id", "left").join(groups, "id", "left").select(
        *same, (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")))
    out = rows.join(named, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings in a folder of tables."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
