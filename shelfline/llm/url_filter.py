"""Allow and block lists for URLs, looked up in a sorted array of digests.

A rule names a host with all its subdomains, and a beginning of the path. The rules'
64-bit digests are sorted into one file, followed by the rules themselves. Every
worker maps that file into memory, so its processes share one copy, and finds all
rules that could fit a batch of URLs by binary search. Where a digest is found, the
rule's text decides, so that no collision judges a URL.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root

ALLOW, BLOCK = "allow", "block"
#: Largest list that is sent to the executors, each of which stores it once.
MAX_LIST_BYTES = 1 << 30

#: What a crawl keeps of some top-level domains and languages.
RULES = ((ALLOW, "org/"), (BLOCK, "example.org/es/"), (BLOCK, "example.org/en/1"), (ALLOW, "com/fr/"), (BLOCK, "com/de/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


class DigestArray:
    """Rules in digest order: count, digests, ends of the texts, then the texts. A
    text is the verdict's first letter and the rule."""

    def __init__(self, data: np.ndarray, digest=xxhash.xxh64_intdigest):
        n = int(data[:8].view("<u8")[0])
        self.keys, self.ends = data[8:8 + 8 * n].view("<u8"), data[8 + 8 * n:8 + 16 * n].view("<u8")
        self.texts, self.digest = data[8 + 16 * n:], digest

    @staticmethod
    def pack(rules: Iterable[tuple[str, str]], digest=xxhash.xxh64_intdigest) -> bytes:
        first: dict[bytes, bytes] = {}
        for verdict, rule in rules:
            if verdict not in (ALLOW, BLOCK) or "/" not in rule:
                raise ValueError(f"not a rule: {verdict} {rule}")
            host, slash, path = rule.partition("/")
            first.setdefault(host.encode().lower() + (slash + path).encode(), verdict[0].encode())
        order = sorted((digest(rule), verdict + rule) for rule, verdict in first.items())
        ends = np.cumsum([len(text) for _, text in order], dtype="<u8")
        return b"".join([np.array([len(order), *(key for key, _ in order)], "<u8").tobytes(), ends.tobytes(), *(t for _, t in order)])

    def text(self, k: int) -> bytes:
        return self.texts[int(self.ends[k - 1]) if k else 0:int(self.ends[k])].tobytes()

    def find(self, candidates: list[str]) -> dict[int, str]:
        """Verdict of each candidate, by its number, that is a rule."""
        keys = np.fromiter((self.digest(c.encode()) for c in candidates), np.uint64, len(candidates))
        low, high = (np.searchsorted(self.keys, keys, side) for side in ("left", "right"))
        found = {}
        for i in np.flatnonzero(high > low).tolist():
            for k in range(low[i], high[i]):
                text = self.text(k)
                if text[1:] == candidates[i].encode():
                    found[i] = ALLOW if text[:1] == b"a" else BLOCK
        return found


@lru_cache(maxsize=4)
def _mapped(name: str) -> DigestArray:
    return DigestArray(np.memmap(SparkFiles.get(name), np.uint8, "r"))


def fits(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """All rules that would fit, for paths of the given lengths."""
    while host:
        yield from (host + path[:n] for n in lengths if n <= len(path))
        host = host.partition(".")[2]


def choose(rules: DigestArray, hosts: list[str], paths: list[str], lengths: list[int]) -> list[tuple[str | None, str | None]]:
    """(rule, verdict) of the longest rule that fits each URL, or nulls. Of equally
    long ones, that with the longer host."""
    candidates = [list(fits(host, path, lengths)) for host, path in zip(hosts, paths)]
    owner = np.repeat(np.arange(len(hosts)), [len(c) for c in candidates])
    flat, best = [rule for c in candidates for rule in c], [(None, None)] * len(hosts)
    for i, verdict in rules.find(flat).items():
        held = best[owner[i]][0]
        if held is None or len(flat[i]) > len(held):
            best[owner[i]] = (flat[i], verdict)
    return best


def publish(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Store the array in the cluster's checkpoint folder and have every executor
    fetch it, also those that join later. Returns its name."""
    data = DigestArray.pack(rules)
    if len(data) > MAX_LIST_BYTES:
        raise ValueError(f"a list of {len(data)} bytes is too large to be sent to every executor")
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        for k in range(0, len(data), 1 << 24):
            out.write(data[k:k + (1 << 24)])
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge(pages: DataFrame, rules: Iterable[tuple[str, str]] = RULES, otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with host, path, rule and verdict for its column url.

    ``rules`` are pairs of a verdict and ``host/path``. A rule fits its host and all
    subdomains if the URL's path begins with the rule's; the longest one that fits
    decides. Of equal rules the first stands. A URL that none fits, a null one
    included, has no rule and gets the verdict ``otherwise``. A URL without a path has
    not even the ``/`` that every rule asks for. Columns of ``pages`` with the names
    of new ones are replaced.
    """
    rules = list(rules)
    name = publish(pages.sparkSession, rules)
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules})

    @F.pandas_udf("rule string, verdict string")
    def found(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        array = _mapped(name)
        for hosts, paths in batches:
            yield pd.DataFrame(choose(array, list(hosts), list(paths), lengths), columns=["rule", "verdict"], dtype=object)

    host, path = split_url(F.col("url"))
    rows = pages.select(F.struct("*").alias("_page"), host.alias("host"), path.alias("path")).withColumn("_found", found("host", "path"))
    new = {"host", "path", "rule", "verdict"}
    return rows.select(*(F.col("_page").getField(c).alias(c) for c in pages.columns if c not in new), "host", "path",
                       F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for the URLs of all pages in a folder of tables."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).drop("url")
