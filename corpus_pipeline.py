"""Prepares a corpus for training, stage by stage.

Documents without a recognisable language go. Of passages of lines that documents
share, of near copies and of long repeated strings one occurrence stays; documents of
which nothing is left go too. The rest is packed into sequences. Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import language_id, line_dedup, packing, simhash_dedup, suffix_dedup
from shelfline.session import checkpoint_root

#: Winner's least share of the weight over all languages.
MIN_LANGUAGE_SCORE = 0.5


def _with_text(docs: DataFrame) -> DataFrame:
    return docs.where(F.trim(F.translate("text", "\t\n\r", "   ")) != "")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised, learned from the labelled ones."""
    found = language_id.language(F.col("text"), language_id.learn(docs))
    rows = docs.select(F.struct("*").alias("doc"), found.alias("found"))
    return rows.where((F.col("found.lang_pred") != language_id.UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE)).select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines that occurred before."""
    return _with_text(line_dedup.drop_repeated_passages(docs).select("doc.*"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    groups = simhash_dedup.near_duplicates(docs)
    gone = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long strings that occur elsewhere too, but for one occurrence."""
    return _with_text(suffix_dedup.without_runs(docs, suffix_dedup.repeated_runs(docs, keep_one=True)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of training sequences, with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("repeated strings", drop_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder of tables.

    Stage results are Parquet tables in a new folder under the cluster's
    checkpoint folder, where they stay for inspection.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
