"""How quality filters overlap: what each removes in every order of application.

Documents arrive as a stream of files. Which filters a text fails depends on the
text alone, except for one: whether it repeats the text of a smaller doc_id. For
that, a table keyed by text holds the document with the smallest id so far. All
others count as repeats. When a smaller id arrives later, the document that was held
before is taken back from its counter and counted again as a repeat. What remains are
counts by part and by the set of failed filters, from which every order of the filters
follows without another look at the documents.
"""

from __future__ import annotations

import uuid
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.session import checkpoint_root

FILTERS = "ABCDE"
REPEATED, GOOD, TOXIC = 16, 32, 64
#: Micro-batches that a table's files are spread over, about.
BATCHES = 4

COUNTS = "part string, code int, n long"
HELD = "text binary, doc_id long, part string, code int"


def failures(text: Column) -> Column:
    """The filters that a text fails by itself, as a sum of bits: A 1, B 2, C 4, D 8.

    A: under 50 words. B: under 65 % of its words are distinct. C: over 5 % of its
    characters are A-Z. D: holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
             100 * capitals > 5 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << k).otherwise(0) for k, f in enumerate(fails)), F.lit(0))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, doc_id, part, code): each document's digest, source and failures.

    The code has a bit for each filter failed by the text itself, GOOD for quality 1
    and TOXIC for toxic 1.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0)).alias("_good"),
        F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("_toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("text"), F.coalesce("source", F.lit("")).alias("part"),
                       failures(text).alias("code"))
    return rows.join(marks, "doc_id", "left").select(
        "text", F.col("doc_id").cast("long").alias("doc_id"), "part",
        (F.col("code") + F.coalesce("_good", F.lit(0)) + F.coalesce("_toxic", F.lit(0))).cast("int").alias("code"))


def _smallest(rows: DataFrame) -> DataFrame:
    """The rows with the smallest doc_id of each text. Spark drops the others before
    it shuffles, so a text that is everywhere sends one row from each task."""
    order = Window.partitionBy("text").orderBy(F.col("doc_id").asc_nulls_last())
    return rows.withColumn("_rank", F.rank().over(order)).where("_rank = 1").drop("_rank")


class Counters:
    """``foreachBatch`` writer of the counters' changes, in a folder of its own.

    Each batch adds to three tables there: its judged documents, those that are now
    held for their texts, and the changes of the counters. A batch that is run again
    replaces its own part and reads only those of earlier ones.
    """

    def __init__(self, folder: str, labels: DataFrame):
        self.folder, self.labels = folder, labels

    def __call__(self, docs: DataFrame, batch: int) -> None:
        spark = docs.sparkSession
        judged(docs, self.labels).write.mode("overwrite").parquet(f"{self.folder}/judged/batch={batch}")
        rows = spark.read.schema(HELD).parquet(f"{self.folder}/judged/batch={batch}")
        before = spark.read.schema(f"{HELD}, batch int").parquet(f"{self.folder}/held").where(F.col("batch") < batch)

        # the smallest id held before, and the smallest now; null ids are the largest
        place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id")
        by_text, new = Window.partitionBy("text"), F.col("batch") == batch
        both = (before.unionByName(_smallest(rows).withColumn("batch", F.lit(batch))).withColumn("place", place)
                .withColumn("now", F.min("place").over(by_text)).withColumn("then", F.min(F.when(~new, F.col("place"))).over(by_text)))
        moved = both.where((new & (F.col("place") == F.col("now")))
                           | (~new & (F.col("place") == F.col("then")) & (F.col("now") != F.col("then"))))
        moved.select("text", "doc_id", "part", "code", new.alias("held")).write.mode("overwrite").parquet(f"{self.folder}/moved/batch={batch}")
        moved = spark.read.schema(f"{HELD}, held boolean").parquet(f"{self.folder}/moved/batch={batch}")
        moved.where("held").drop("held").write.mode("overwrite").parquet(f"{self.folder}/held/batch={batch}")

        sign, repeat = F.when(F.col("held"), 1).otherwise(-1), F.col("code").bitwiseOR(F.lit(REPEATED)).alias("code")
        changes = rows.select("part", repeat, F.lit(1).alias("n")).union(moved.select("part", "code", sign)).union(
            moved.select("part", repeat, -sign))
        (changes.groupBy("part", "code").agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(f"{self.folder}/counts/batch={batch}"))


def interactions(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from (part, code, n).

    kept, removed: documents after this step and removed by it. redundant: they
    fail its filter but were removed earlier. unique_fails: they fail no other.
    good_lost, toxic_lost: removed here with that label. shapley: what the filter
    removes, summed over all orders.
    """
    def passing(bit: int) -> Column:
        """By set of filters, the documents with the label bit that fail none of them."""
        return F.transform(F.sequence(F.lit(0), F.lit(31)), lambda s: F.aggregate(
            "codes", F.lit(0).cast("long"), lambda total, x: total + F.when(
                (x["code"].bitwiseAND(s) == 0) & (x["code"].bitwiseAND(F.lit(bit)) == bit), x["n"]).otherwise(0)))

    def bit(letter: Column) -> Column:
        return F.pow(F.lit(2), F.ascii(letter) - 65).cast("int")

    totals = counts.groupBy("part", "code").agg(F.sum("n").alias("n")).where("n != 0")
    parts = totals.groupBy("part").agg(F.collect_list(F.struct("code", "n")).alias("codes")).select(
        "part", passing(0).alias("all"), passing(GOOD).alias("good"), passing(TOXIC).alias("toxic"))
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = (parts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
             .withColumn("own", bit(F.substring("filter_order", F.col("step"), F.lit(1))))
             .withColumn("before", F.aggregate(F.sequence(F.lit(1), "step"), F.lit(0), lambda total, k: total + bit(
                 F.substring("filter_order", k, F.lit(1)))) - F.col("own")))

    def lost(column: str, before: Column, own: Column) -> Column:
        return F.get(column, before) - F.get(column, before + own)

    own, before = F.col("own"), F.col("before")
    others = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda s: s.bitwiseAND(own) == 0)
    shapley = F.aggregate(others, F.lit(0).cast("long"), lambda total, s: total + lost("all", s, own) * (
        F.factorial(F.bit_count(s)) * F.factorial(4 - F.bit_count(s))))
    removed = lost("all", before, own)
    return steps.select(
        "part", "filter_order", "step", F.get("all", before + own).alias("kept"), removed.alias("removed"),
        (lost("all", F.lit(0), own) - removed).alias("redundant"), lost("all", 31 - own, own).alias("unique_fails"),
        lost("good", before, own).alias("good_lost"), lost("toxic", before, own).alias("toxic_lost"), shapley.alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of all filters over a stream of documents, read to its end.

    Texts are equal when their SHA-256 is; a null text counts as empty, a null source
    as the part ''. A null doc_id is larger than all others. Rows that repeat a
    doc_id and its text count each, and don't make each other repeats. Labels of a
    doc_id that repeats are joined by or. No documents give no rows.

    Progress, state and counters are kept in a new folder under the cluster's
    checkpoint folder, so that any executor can be lost.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/filter-audit-{uuid.uuid4().hex}"
    spark.createDataFrame([], HELD).write.parquet(f"{folder}/held/batch=-1")
    spark.createDataFrame([], COUNTS).write.parquet(f"{folder}/counts/batch=-1")
    query = (docs.writeStream.foreachBatch(Counters(folder, labels))
             .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    return interactions(spark.read.schema(COUNTS).parquet(f"{folder}/counts"))


def document_stream(spark: SparkSession, folder: str, batches: int = BATCHES) -> DataFrame:
    """The documents in a folder of tables, file by file in about as many batches."""
    path = f"{folder}/documents.parquet"
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    size = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(at).getLength()
    # as a pattern, the path may be one file as well as a folder of them
    return (spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", max(1, size // batches))
            .parquet(f"{folder}/{{documents.parquet}}"))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The interactions of the filters over all documents in a folder of tables."""
    return audit(document_stream(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
