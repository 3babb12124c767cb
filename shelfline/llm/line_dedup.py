"""Removes passages of several lines that documents share.

Lines are grouped into chunks whose ends depend on the content: a rolling hash
over the hashes of the last two lines decides where a chunk ends. A long passage
therefore falls into much the same chunks wherever it stands, and a first pass
finds those that occur again. A second pass compares every pair of neighbouring
lines outside them, which finds the passages' ends and the short passages that no
chunk matches. Hashes only choose what is compared; the lines themselves decide.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.session import cut_lineage

#: A line ends a chunk with a chance of one in this many.
MEAN_LINES = 3
#: Tasks that the occurrences of one chunk or pair are dealt to, at least.
SALTS = 8
#: Characters of a passage, at least. Closing brackets and the like stay.
MIN_CHARS = 40


def _mark() -> Column:
    """Identity of a document."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("mark")


def _texts(docs: DataFrame) -> DataFrame:
    """(mark, text): each document once. All joins with texts take them in just this
    form within one plan, so that Spark shuffles them once and reads that shuffle again."""
    return docs.select(_mark(), "text").repartition("mark").dropDuplicates(["mark"])


def _chunks(mean_lines: int) -> Column:
    """Array of (start, end) for the chunks of a row's line hashes."""
    def ends_here(i: Column) -> Column:
        before = F.when(i > 1, F.shiftleft(F.get("hashes", i - 2), 1)).otherwise(F.lit(0).cast("long"))
        return (i == F.size("hashes")) | (F.pmod(F.get("hashes", i - 1).bitwiseXOR(before), F.lit(mean_lines)) == 0)

    ends = F.filter(F.sequence(F.lit(1), F.size("hashes")), ends_here)
    return F.transform(F.arrays_zip(F.concat(F.array(F.lit(0)), ends).alias("start"), ends.alias("end")),
                       lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


def _pairs() -> Column:
    """Array of (start, end) for all pairs of neighbouring lines."""
    starts = F.when(F.size("hashes") > 1, F.sequence(F.lit(0), F.size("hashes") - 2))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), (i + 2).alias("end")))


def _spans(hashed: DataFrame, spans: Column) -> DataFrame:
    """(mark, start, end, hash) of the spans of two or more lines."""
    return (hashed.withColumn("span", F.explode(spans)).where(F.col("span.end") - F.col("span.start") > 1)
            .select("mark", "span.*", F.xxhash64(
                F.slice("hashes", F.col("span.start") + 1, F.col("span.end") - F.col("span.start"))).alias("hash")))


def _repeated(spans: DataFrame) -> DataFrame:
    """The spans whose hash occurs more than once."""
    again = (spans.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1")
             .select("hash", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = spans.withColumn("salt", F.pmod(F.xxhash64("mark"), F.lit(SALTS)).cast("int"))
    return salted.join(again, ["hash", "salt"], "left_semi").drop("salt")


def _later(spans: DataFrame, same: str) -> DataFrame:
    """The spans without the first of those that are equal in column ``same``."""
    first = spans.groupBy(same).agg(F.min(F.struct("mark", "start", "end")).alias("at"))
    return spans.join(first.select("at.mark", "at.start", "at.end"), ["mark", "start", "end"], "left_anti")


def drop_repeated_passages(docs: DataFrame, mean_lines: int = MEAN_LINES, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, n_lines, n_removed): each row of ``docs`` as a struct with the
    remaining text, its lines before, and how many of them were removed.

    A line goes if it and a neighbour occurred before as neighbours, by doc_id and
    position, unless the lines that go together have less than ``min_chars``
    characters. Lines that only occur again alone stay, and so does the first
    occurrence of every line. A null text stays null with zero lines; a text whose
    lines all go becomes empty. Rows that repeat a doc_id and its text count as
    one document. Null ids come first.
    """
    hashed = cut_lineage(docs.select(_mark(), F.transform(F.split("text", "\n"), lambda x: F.xxhash64(x)).alias("hashes")))
    chunks = cut_lineage(_repeated(_spans(hashed, _chunks(mean_lines))))
    inside = _later(chunks, "hash").select("mark", F.explode(F.sequence("start", F.col("end") - 2)).alias("start"))
    pairs = _repeated(_spans(hashed, _pairs()).join(inside, ["mark", "start"], "left_anti"))
    found = chunks.unionByName(pairs).groupBy("mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    found = cut_lineage(found)

    start, end = F.col("span.start"), F.col("span.end")
    # among three equal lines, the second pair shares a line with the first
    shared = F.coalesce((F.get("lines", start - 1) == F.get("lines", start))
                        & (F.get("lines", start) == F.get("lines", start + 1)), F.lit(False))
    texts = _texts(docs).withColumn("lines", F.split("text", "\n"))
    compared = (texts.join(found, "mark").withColumn("span", F.explode("spans"))
                .select("mark", "span.*", (start + shared.cast("int")).alias("from"),
                        F.array_join(F.slice("lines", start + 1, end - start), "\n").alias("text")))
    gone = _later(compared, "text").groupBy("mark").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.sequence("from", F.col("end") - 1))))).alias("gone"))
    first = F.array_except("gone", F.transform("gone", lambda i: i + 1))
    last = F.array_except("gone", F.transform("gone", lambda i: i - 1))
    gone = gone.select("mark", F.arrays_zip(first.alias("first"), last.alias("last")).alias("passages"))

    passages = F.filter("passages", lambda p: F.length(F.array_join(
        F.slice("lines", p["first"] + 1, p["last"] - p["first"] + 1), "")) >= min_chars)
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1),
                          F.flatten(F.transform(passages, lambda p: F.sequence(p["first"], p["last"]))))
    text = F.when(F.col("passages").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n"))
    kept = (texts.join(gone, "mark", "left").withColumn("left", F.when(F.col("passages").isNotNull(), left))
            .withColumn("n_lines", F.greatest(F.coalesce(F.size("lines"), F.lit(0)), F.lit(0)).cast("long"))
            .select("mark", text.alias("text"), "n_lines", F.when(F.col("passages").isNull(), 0)
                    .otherwise(F.col("n_lines") - F.size("left")).cast("long").alias("n_removed")))
    # the other columns, and rows that repeat a document, come back without moving the texts again
    rows = docs.select(_mark(), F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    doc = F.struct(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
    return rows.join(kept, "mark").select(doc.alias("doc"), "n_lines", "n_removed")


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in a folder of tables without repeated passages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc.doc_id", "n_lines", "n_removed", "doc.text")
