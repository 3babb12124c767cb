"""Removes every byte that lies in a long string occurring more than once.

Positions stand for the suffixes that start there. Sorting all of them is the
costly part, so the order is induced: few anchor suffixes are grouped first,
and others only where the anchors leave a doubt.

1. In every string of WIDTH bytes, the substring of least hash is its anchor.
   Equal strings have equal anchors. Neighbouring starts with one anchor form an
   interval, one for some 170 bytes.
2. Intervals are grouped by what all their strings share (core) and by the whole
   stretch that they cover (union). An equal union elsewhere decides the whole
   interval: all its strings repeat. If no other interval has the core, none does.
3. What is left, mostly the edges of copies, is split into shorter intervals and
   grouped again, down to single starts.

All grouping is by Spark joins and aggregates over 64-bit hashes. Only texts with
undecided intervals are read again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.tables import release, stored, tidy
from shelfline.session import cut_lineage

WIDTH = 400
#: Lengths of the intervals that undecided ones are split into.
SPLITS = (16, 1)
#: Bytes that are hashed at once. Longer texts go through in overlapping parts.
PART_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next call."""
    if len(_powers.get(base, ())) < n:
        out = np.full(max(n, 1 << 16), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n]


class Hashes:
    """Hash of any stretch of the data, the same for equal stretches."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=self.sums[1:])
        self.back = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mix((self.sums[end] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        """Hashes of all stretches of a length."""
        return self._mix((self.sums[length:] - self.sums[:-length]) * self.back[:len(self.sums) - length])

    @staticmethod
    def _mix(h: np.ndarray) -> np.ndarray:
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


def pack_interval(first, last, anchor):
    return first << 20 | (anchor - first) << 10 | last - first


def unpack_interval(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and anchor."""
    first = at >> 20
    return first, first + (at & 1023), first + (at >> 10 & 1023)


def anchored_intervals(data: np.ndarray, ends: np.ndarray, width: int):
    """(first start, last start, anchor, core, union) of each interval.

    ``ends`` has, for each byte, where its document ends.
    """
    gram = width // 8
    span, hashes = width - gram + 1, Hashes(data)
    starts = np.flatnonzero(np.arange(len(data)) + width <= ends)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    place = np.uint64((1 << 24) - 1)
    least = hashes.all(gram)
    least = least & ~place | np.arange(len(least), dtype=np.uint64)  # of equal ones, the first
    grid = np.full((-(-len(least) // span) + 1) * span, ~np.uint64(0))
    grid[:len(least)] = least
    grid = grid.reshape(-1, span)
    before = np.minimum.accumulate(grid, axis=1).ravel()
    after = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[starts], before[starts + span - 1]) & place).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first, last, anchor = starts[new], starts[np.r_[new[1:], len(starts)] - 1], anchor[new]
    return first, last, anchor, hashes(anchor, anchor + gram), hashes(first, last + width)


def _first_level(docs: DataFrame, width: int) -> DataFrame:
    """(mark, at, core, whole) of the anchored intervals of all texts."""
    def hashed(parts):
        sizes = np.array([len(p) for _, _, p in parts])
        data, ends = np.frombuffer(b"".join(p for *_, p in parts), np.uint8), sizes.cumsum()
        first, last, anchor, core, union = anchored_intervals(data, np.repeat(ends, sizes), width)
        own = np.searchsorted(ends, first, side="right")
        shift = (np.array([offset for _, offset, _ in parts]) - ends + sizes)[own]
        return pd.DataFrame({"mark": np.array([m for m, *_ in parts])[own], "at": pack_interval(first + shift, last + shift, anchor + shift),
                             "core": core.view(np.int64), "whole": union.view(np.int64)})

    @tidy
    def run(frames):
        release()
        parts, size = [], 0
        for f in frames:
            for mark, text in zip(f["mark"], f["text"]):
                data = text.encode()
                for offset in range(0, max(0, len(data) - width + 1), PART_BYTES):
                    parts.append((mark, offset, data[offset:offset + PART_BYTES + width - 1]))
                    size += len(parts[-1][2])
                    if size >= PART_BYTES:
                        yield hashed(parts)
                        parts, size = [], 0
        if parts:
            yield hashed(parts)
    return docs.select("mark", "text").mapInPandas(run, "mark long, at long, core long, whole long")


def _sift(intervals: DataFrame, keep_one: bool) -> DataFrame:
    """(mark, at, repeats, look): which intervals repeat as a whole, and which
    need a closer look.

    Where only some of the intervals with one core repeat, the others may share
    strings with them, so one of each repeated kind is looked at too. With
    ``keep_one``, that one counts as the original, which repeats nothing. It is the
    first by text and place, so that a passage's originals all lie in one text.
    """
    row = F.struct("mark", "at") if keep_one else F.xxhash64("mark", "at")
    original = (F.col("one") == row) if keep_one else F.lit(False)
    kinds = intervals.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(row).alias("one"))
    cores = kinds.groupBy("core").agg(F.count("*").alias("kinds"), F.sum("copies").alias("all")).where("all > 1")
    known = kinds.join(cores, "core").drop("all")
    return intervals.join(known, ["core", "whole"]).select(
        "mark", "at", ((F.col("copies") > 1) & ~original).alias("repeats"),
        ((F.col("kinds") > 1) & ((F.col("copies") == 1) | (F.col("one") == row))).alias("look"))


def _by_text(sifted: DataFrame) -> DataFrame:
    """(mark, repeats, look): lists of intervals, no longer than the text."""
    return sifted.groupBy("mark").agg(*(F.collect_list(F.when(F.col(c), F.col("at"))).alias(c) for c in ("repeats", "look")))


def _split(texts: DataFrame, size: int, width: int) -> DataFrame:
    """The intervals to look at, cut on a grid of ``size`` seen from the anchor."""
    @tidy
    def run(frames):
        for f in frames:
            out = []
            for mark, text, look in zip(f["mark"], f["text"], f["look"]):
                if not len(look):
                    continue
                hashes = Hashes(np.frombuffer(text.encode(), np.uint8))
                first, last, anchor = unpack_interval(np.asarray(look, np.int64))
                low, high = (anchor - last) // size, (anchor - first) // size
                own = np.repeat(np.arange(len(look)), high - low + 1)
                cell = np.arange(len(own)) - np.repeat((high - low + 1).cumsum() - (high - low + 1), high - low + 1) + low[own]
                top = anchor[own] - cell * size
                start, end = np.maximum(first[own], top - size + 1), np.minimum(last[own], top)
                out.append(pd.DataFrame({
                    "mark": mark, "at": pack_interval(start, end, anchor[own]),
                    # of the whole cell, so that cells cut short by an interval's end compare with others
                    "core": hashes(top, top - size + 1 + width).view(np.int64),
                    "whole": hashes(start, end + width).view(np.int64)}))
            if out:
                yield pd.concat(out)
    return texts.select("mark", "text", "look").mapInPandas(run, "mark long, at long, core long, whole long")


def removed_runs(intervals: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes covered by strings that start in the intervals."""
    first, last, _ = unpack_interval(np.sort(np.asarray(intervals, np.int64)))
    ends = np.maximum.accumulate(last + width) if len(first) else last
    new = np.flatnonzero(np.r_[True, first[1:] > ends[:-1]]) if len(first) else first
    return list(zip(first[new].tolist(), ends[np.r_[new[1:], len(first)] - 1].tolist())) if len(first) else []


SETTLED = ("doc_id long, mark long, n_bytes long, runs array<struct<start: long, end: long>>, kept_sha256 string, "
           "text string, repeats array<long>, look array<long>")


def _settle(texts: DataFrame, width: int) -> DataFrame:
    """Each text's removed runs. Those with intervals still to look at keep
    their text instead."""
    @tidy
    def run(frames):
        for f in frames:
            out = []
            for doc, mark, text, repeats, look in zip(f["doc_id"], f["mark"], f["text"], f["repeats"], f["look"]):
                repeats, look = (() if x is None else x for x in (repeats, look))
                if len(look):
                    out.append((doc, mark, None, None, None, text, repeats, look))
                    continue
                data, digest, at = memoryview(text.encode()), hashlib.sha256(), 0
                runs = removed_runs(repeats, width)
                for start, end in runs:
                    digest.update(data[at:start])
                    at = end
                digest.update(data[at:])
                out.append((doc, mark, len(data), runs, digest.hexdigest(), None, None, None))
            columns = pd.DataFrame(out, columns=["doc_id", "mark", "n_bytes", "runs", "kept_sha256", "text", "repeats", "look"])
            yield columns.astype({"doc_id": "Int64", "n_bytes": "Int64"})
    return texts.select("doc_id", "mark", "text", "repeats", "look").mapInPandas(run, SETTLED)


def _mark():
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")))


def repeated_runs(docs: DataFrame, width: int = WIDTH, keep_one: bool = False) -> DataFrame:
    """(doc_id, mark, n_bytes, runs, kept_sha256) for every row of ``docs``.

    Runs are the maximal half-open byte ranges covered by strings of ``width``
    bytes (at most 1000) that also start at another place, in the same text or
    another. Null texts count as empty. Rows that repeat a doc_id and its text
    are copies like any others. ``kept_sha256`` is of the bytes outside the runs.
    With ``keep_one``, one occurrence of each string doesn't count as repeated; rows
    that repeat a doc_id and its text then count as one document.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _mark().alias("mark"), F.coalesce("text", F.lit("")).alias("text"))
    found = _by_text(_sift(cut_lineage(_first_level(rows, width)), keep_one))
    settled = cut_lineage(_settle(rows.join(found, "mark", "left"), width))
    waiting = settled.where("text is not null").select("doc_id", "mark", "text", "repeats", "look")
    texts, levels = waiting, [waiting.select("mark", F.explode("repeats").alias("at"))]
    for size in SPLITS:
        sifted = cut_lineage(_sift(cut_lineage(_split(texts, size, width)), keep_one))
        levels.append(sifted.where("repeats").select("mark", "at"))
        look = _by_text(sifted.where("look")).select("mark", "look")
        texts = waiting.select("mark", "text").join(look, "mark")
    repeats = levels[0].union(levels[1]).union(levels[2]).groupBy("mark").agg(F.collect_set("at").alias("repeats"))
    rest = waiting.select("doc_id", "mark", "text").join(repeats, "mark", "left").withColumn("look", F.lit(None).cast("array<long>"))
    names = ["doc_id", "mark", "n_bytes", "runs", "kept_sha256"]
    return settled.where("text is null").select(*names).union(_settle(rest, width).select(*names))


def without_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """``docs`` with the runs cut out of their texts. A character that a run
    splits is dropped."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, cuts):
            data, kept, at = text.encode(), [], 0
            for run in own:
                kept.append(data[at:run["start"]])
                at = run["end"]
            out.append(b"".join([*kept, data[at:]]).decode(errors="ignore"))
        return pd.Series(out)

    some = stored(runs.where(F.size("runs") > 0).select("mark", "runs").dropDuplicates(["mark"]))
    rows = docs.select(F.struct("*").alias("doc"), _mark().alias("mark")).join(some, "mark", "left")
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(
        cut(F.coalesce("doc.text", F.lit("")), F.coalesce("runs", F.array().cast("array<struct<start: long, end: long>>"))))
    return rows.select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats elsewhere in every document in a folder of tables."""
    runs = repeated_runs(spark.read.parquet(f"{folder}/documents.parquet"))
    removed = F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return runs.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("runs").cast("long").alias("n_spans"), "kept_sha256")
