"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The search follows the generalised pigeonhole principle. The 64 bits are split
into parts of correlated bits, and each part i gets a threshold t_i so that the
sum of (t_i + 1) is the maximum distance + 1. Two fingerprints within that
distance then differ in at most t_i bits in some part. Dynamic programming
picks the thresholds with the fewest expected comparisons, which spends them on
the selective parts and may leave a part out. A part with threshold t becomes
one table per choice of t of its bits to ignore.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.links import bucket_links, connected
from shelfline.llm.tables import release, tidy
from shelfline.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Numbers of parts to choose from: short parts need few tables, long ones
#: keep the buckets of very many fingerprints small.
PARTS = (4, 2)
#: Comparisons that take as long as dealing one row to a table, about.
ROW_COST = 50
#: Fingerprints sampled to estimate bit correlations and comparison counts.
#: They choose the tables only; every fingerprint is searched.
PLAN_SAMPLE = 4096


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles; 0 for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    n, h = max(1, len(found) - words + 1), xxhash.xxh64_intdigest
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter((h(s, 42) for s in shingles), "<u8", n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, code): the fingerprint of every document as a signed long."""
    @tidy
    def run(frames):
        release()
        for f in frames:
            codes = np.array([fingerprint(t, words) for t in f["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": f["doc_id"], "code": codes.view(np.int64)})
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, code long")


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the columns of a 0/1 matrix into equal parts of correlated bits."""
    with np.errstate(invalid="ignore", divide="ignore"):
        near = np.abs(np.nan_to_num(np.corrcoef(bits, rowvar=False)))
    left, out = list(range(bits.shape[1])), []
    for k in range(parts):
        part = [left.pop(0)]
        while len(part) < bits.shape[1] // parts and left:
            part.append(left.pop(int(np.argmax(near[np.ix_(part, left)].mean(axis=0)))))
        out.append(part)
    return out


def thresholds(cost: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Least total cost and its thresholds; cost[i][t + 1] is that of t in part i."""
    best = {0: (0.0, [])}
    for part in cost:
        step: dict = {}
        for used, (total, chosen) in best.items():
            for share, c in enumerate(part[: distance + 2 - used]):
                option = (total + c, [*chosen, share - 1])
                if used + share not in step or option < step[used + share]:
                    step[used + share] = option
        best = step
    return best[distance + 1]


def plan_tables(sample: np.ndarray, rows: int, distance: int = MAX_DISTANCE) -> list[int]:
    """Masks of the tables that find all of ``rows`` codes within the distance."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    a, b = sample[: len(sample) // 2], sample[len(sample) // 2:]
    options = []
    for count in PARTS:
        parts = correlated_parts(bits, count) if len(sample) > 1 else [list(range(k, 64, count)) for k in range(count)]
        masks = [reduce(int.__or__, (1 << b for b in part)) for part in parts]
        total, chosen = thresholds([part_cost(a, b, mask, rows, distance) for mask in masks], distance)
        options.append((total, [mask & ~reduce(int.__or__, (1 << b for b in skip), 0)
                                for part, mask, t in zip(parts, masks, chosen) if t >= 0 for skip in combinations(part, t)]))
    return min(options)[1]


def part_cost(a: np.ndarray, b: np.ndarray, mask: int, rows: int, distance: int) -> list[float]:
    """Cost of leaving a part out and of each threshold up to the distance.

    Each table deals every row, and compares the pairs that agree in it. A pair
    j bits apart in the part agrees in comb(width - j, t - j) of its tables. The
    pairs of a and b tell how often that happens.
    """
    apart = np.zeros(65)
    for k in range(0, len(b), 64):
        apart += np.bincount(np.bitwise_count((a[:, None] ^ b[None, k:k + 64]) & np.uint64(mask)).ravel(), minlength=65)
    pairs, width = apart / max(1, apart.sum()) * rows * rows / 2, mask.bit_count()
    return [0.0] + [comb(width, t) * rows * ROW_COST + sum(pairs[j] * comb(width - j, t - j) for j in range(t + 1))
                    for t in range(min(distance, width) + 1)]


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in ``distance`` bits or
    fewer; component_id is the smallest doc_id reachable over links. Null and
    empty texts have fingerprint 0 and link like others. Rows with a null
    doc_id get their fingerprint and a component of the others that they match.
    """
    codes = cut_lineage(fingerprints(docs, words))
    nodes = cut_lineage(codes.groupBy("code").agg(F.min("doc_id").alias("id")).where("id is not null"))
    sample = nodes.orderBy(F.xxhash64("code")).limit(PLAN_SAMPLE).select("code").toPandas()["code"]
    masks = plan_tables(sample.to_numpy(np.int64).view(np.uint64), nodes.count(), distance)

    def prepare(frame):
        code = frame["code"].to_numpy().view(np.uint64)
        return lambda _, i, j: np.bitwise_count(code[i] ^ code[j]) <= distance

    links = bucket_links(nodes.withColumn("weight", F.lit(1)), masks, prepare)
    groups = connected(links.where("b is not null"))
    named = cut_lineage(nodes.join(groups, "id", "left").select("code", F.coalesce("component", "id").alias("component_id")))
    return codes.join(named, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents in a folder of tables."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
