"""Exact duplicates by sorting whole texts.

Splitters sampled from the beginnings of the normalised texts deal them into
ranges, each range is sorted by whole texts (on disk where needed), and equal
texts end up next to each other, where whole texts are compared. The document id
is part of the splitters, so the copies of one text can spread over many ranges;
their runs are joined again by digest.
"""

from __future__ import annotations

import hashlib
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import cut_lineage

#: Letters of a text that choose its range; only whole texts decide what is equal.
SPLITTER_LETTERS = 64


def _runs(batches):
    """Number the runs of equal neighbours; a run's first row has its digest."""
    part, run, row, last = TaskContext.get().partitionId(), -1, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text")
        new = np.ones(len(text), bool)
        new[0] = last is None or text[0].as_py() != last
        new[1:] = pc.not_equal(text.slice(1), text.slice(0, len(text) - 1)).to_numpy(zero_copy_only=False)
        digest = [None] * len(text)
        for k in np.flatnonzero(new):
            digest[k] = hashlib.sha256(text[int(k)].as_buffer()).digest()
        numbers = run + np.cumsum(new)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.full(len(text), part, np.int32)), pa.array(numbers),
             pa.array(row + np.arange(len(text))), pa.array(digest, pa.binary())],
            ["doc_id", "part", "run", "row", "digest"])
        run, row, last = int(numbers[-1]), row + len(text), text[-1].as_py()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty. Of equal texts the row with the largest doc_id is kept; of rows that
    repeat that id, one. A null doc_id is smaller than all others.
    """
    plain = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    rows = cut_lineage(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain.alias("text"))
        .repartitionByRange(F.substring("text", 1, SPLITTER_LETTERS), "doc_id").sortWithinPartitions("text", "doc_id")
        .mapInArrow(_runs, "doc_id long, part int, run long, row long, digest binary"))
    runs = rows.groupBy("part", "run").agg(F.max(F.struct("doc_id", "part", "row")).alias("keep"),
                                           F.count("*").alias("n"), F.max("digest").alias("digest"))
    runs = cut_lineage(runs)
    groups = runs.groupBy("digest").agg(F.max("keep").alias("keep"), F.sum("n").alias("group_size"))
    named = cut_lineage(runs.select("part", "run", "digest").join(groups, "digest"))
    kept = (F.col("keep.part") == F.col("part")) & (F.col("keep.row") == F.col("row"))
    return rows.drop("digest").join(named, ["part", "run"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents in a folder of tables."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
