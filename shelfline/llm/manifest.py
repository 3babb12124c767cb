"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each.

Rows are leaves, hashed field by field. Every eight neighbours form a run, whose hash
is a node one level up: first among the rows of each language, then among the
languages. The runs are stored as rows that name the run above them. A recursive query
climbs them from every leaf at once: each step adds the siblings found there and
hashes them together with what came from below. A row that has changed since then
ends at another root.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.tables import stored
from shelfline.session import cut_lineage

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Number of the tree over the languages' trees.
TOP = -1
#: Leaves that climb over one copy of a run, about. The upper runs, which all leaves
#: pass, are stored in as many copies as that takes.
LEAVES_PER_COPY = 1 << 15

CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT tree, place, 0 AS depth, doc_id, leaf, CAST(NULL AS BINARY) AS siblings, seen AS folded, up FROM {{leaves}}
  UNION ALL
  SELECT c.tree, c.place, c.depth + 1, CAST(NULL AS BIGINT), CAST(NULL AS BINARY),
         CASE WHEN c.depth = 0 OR c.place % {FANOUT} = 0  -- the leaves of a run share the siblings further up
              THEN concat(substring(r.digests, 1, 32 * c.up.slot), substring(r.digests, 32 * c.up.slot + 33)) END,
         unhex(sha2(lower(hex(concat(substring(r.digests, 1, 32 * c.up.slot), c.folded,
                                     substring(r.digests, 32 * c.up.slot + 33)))), 256)),
         r.up
  FROM climb c JOIN {{runs}} r
    ON c.up.tree = r.tree AND c.up.level = r.level AND c.up.run = r.run AND pmod(c.place, c.up.copies) = r.copy
)
SELECT tree, place, depth, doc_id, leaf, siblings, folded FROM climb
WHERE depth = 0 OR siblings IS NOT NULL OR up IS NULL LIMIT ALL
"""


def leaf_hash(text: Column) -> Column:
    """Lower-case hex SHA-256 of a row's fields, with ``text`` for its text. Each is
    written as its length in bytes, a colon and its value, and null as a dash."""
    values = [text if name == "text" else F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _numbered(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """(tree, place, size, doc_id, leaf, seen): each row's language by number, its
    place there by doc_id, and the language's rows; also the number of languages,
    and the rows of the largest."""
    order = ["lang", "doc_id", "leaf"]
    rows = cut_lineage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    # a row for each language in each range: as many as both together at most
    pieces = rows.groupBy("lang", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = cut_lineage(pieces.select(
        F.col("lang").alias("_lang"), F.col("part").alias("_part"), "first", F.sum("n").over(Window.partitionBy("lang")).alias("size"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), (F.dense_rank().over(Window.orderBy("lang")) - 1).alias("tree")))
    trees, largest = pieces.agg(F.coalesce(F.max("tree") + 1, F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    placed = rows.join(pieces, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("part") == F.col("_part")))
    return placed.select("tree", (F.col("row") - F.col("first") + F.col("before")).alias("place"), "size",
                         "doc_id", "leaf", "seen"), trees, largest


class Builder:
    """Builds the runs over some trees, level by level."""

    def __init__(self, trees: int, leaves: int):
        self.trees, self.leaves = trees, leaves

    def up(self, level: Column, place: Column, nodes: Column) -> Column:
        """Where a node is found in the run above it; null at the root."""
        tree = F.col("tree")

        def link(tree: Column, level: Column, place: Column, below: Column) -> Column:
            return F.struct(tree.cast("int").alias("tree"), level.cast("int").alias("level"), F.floor(place / FANOUT).alias("run"),
                            F.pmod(place, F.lit(FANOUT)).cast("int").alias("slot"), F.ceil(below / LEAVES_PER_COPY).alias("copies"))

        below = F.least(F.pow(F.lit(float(FANOUT)), level + 1), F.col("size"))
        # the upper tree is climbed by all leaves
        top = link(F.lit(TOP), F.lit(1), tree, F.lit(self.leaves))
        return F.when(nodes > 1, F.when(tree == TOP, link(tree, level + 1, place, F.lit(self.leaves)))
                      .otherwise(link(tree, level + 1, place, below))).when((tree != TOP) & F.lit(self.trees > 1), top)

    def build(self, nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
        """The runs of each level and the roots (tree, digest), from nodes (tree,
        place, size, digest) with at most ``most`` in a tree."""
        level, runs, nodes = 0, [], nodes.withColumn("nodes", F.col("size"))
        roots = [nodes.where("nodes = 1")]
        while most > 1:
            level, most = level + 1, -(-most // FANOUT)
            run = nodes.where("nodes > 1").groupBy("tree", "size", "nodes", F.floor(F.col("place") / FANOUT).alias("place")).agg(
                F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(F.col("place").alias("at"), F.hex("digest").alias("hex")))),
                                         lambda x: x["hex"]), "").alias("hex"))
            nodes = cut_lineage(run.select(
                "tree", "place", "size", F.ceil(F.col("nodes") / FANOUT).alias("nodes"),
                F.unhex(F.sha2(F.lower("hex"), 256)).alias("digest"), F.unhex("hex").alias("digests")))
            runs.append(nodes.withColumn("level", F.lit(level)))
            roots.append(nodes.where("nodes = 1").drop("digests"))
        return runs, reduce(DataFrame.unionByName, roots).select("tree", "digest")

    def linked(self, runs: list[DataFrame]) -> DataFrame:
        """The runs as rows (tree, level, run, copy, digests, up)."""
        level = F.col("level")
        below = F.when(F.col("tree") == TOP, F.lit(self.leaves)).otherwise(F.least(F.pow(F.lit(float(FANOUT)), level), F.col("size")))
        copies = F.sequence(F.lit(0).cast("long"), F.ceil(below / LEAVES_PER_COPY) - 1)
        return reduce(DataFrame.unionByName, runs).select(
            "tree", "level", F.col("place").alias("run"), F.explode(copies).alias("copy"), "digests",
            self.up(level, F.col("place"), F.col("nodes")).alias("up"))


def manifest(docs: DataFrame, seen: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every
    row of ``docs``.

    ``docs`` has the columns FIELDS; others are ignored. ``seen`` is the text that each
    row is found with when it is verified, by default its own. subroot is the root
    of the row's language, root that of the languages in order, null first. The
    proof is the row's siblings from the bottom up; folded_root is where they lead
    from the row as found. Rows that repeat a doc_id are ordered by their hashes.
    Without rows the result is empty.
    """
    spark = docs.sparkSession
    original = leaf_hash(F.col("text"))
    leaf = F.unhex(original)
    rows = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", leaf.alias("leaf"),
                                   (leaf if seen is None else F.unhex(leaf_hash(seen))).alias("seen")))
    leaves, trees, largest = _numbered(rows)
    leaves = cut_lineage(leaves)
    builder = Builder(trees, rows.count())
    runs, subroots = builder.build(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")), largest)
    subroots = cut_lineage(subroots)
    above, roots = builder.build(subroots.select(
        F.lit(TOP).alias("tree"), F.col("tree").cast("long").alias("place"), F.lit(trees).cast("long").alias("size"), "digest"), trees)
    root = roots.select(F.lower(F.hex("digest"))).first()

    nowhere = leaves.limit(0).select("tree", "place", "size", F.col("size").alias("nodes"), F.col("leaf").alias("digest"),
                                     F.col("leaf").alias("digests"), F.lit(0).alias("level"))
    start = leaves.withColumn("up", builder.up(F.lit(0), F.col("place"), F.col("size")))
    steps = spark.sql(CLIMB, leaves=start, runs=stored(builder.linked([nowhere, *runs, *above])))

    def hexes(steps: Column) -> Column:
        return F.array_join(F.transform(steps, lambda x: F.lower(F.hex(x["siblings"]))), "")

    own = F.filter("steps", lambda x: x["place"] == F.col("at.place"))
    proof = F.concat(hexes(F.filter(own, lambda x: x["depth"] == 1)), hexes(F.filter("steps", lambda x: (x["depth"] > 1) & x["siblings"].isNotNull())))
    climbed = (steps.groupBy("tree", F.floor(F.col("place") / FANOUT)).agg(
        F.sort_array(F.collect_list(F.struct("place", "depth", "doc_id", "leaf", "siblings", "folded"))).alias("steps"))
        .withColumn("at", F.explode(F.filter("steps", lambda x: x["depth"] == 0)))
        .select("tree", "at.doc_id", F.lower(F.hex("at.leaf")).alias("leaf"), F.sha2(proof, 256).alias("proof_sha256"),
                F.lower(F.hex(F.element_at(own, -1)["folded"])).alias("folded_root")))
    return climbed.join(subroots, "tree").select(
        "doc_id", "leaf", F.lower(F.hex("digest")).alias("subroot"), F.lit(root and root[0]).alias("root"), "proof_sha256",
        "folded_root", (F.col("folded_root") == F.lit(root and root[0])).alias("verified"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents in a folder of tables, verified against a copy in
    which the capitals A-Z of about every third text are lost."""
    lost = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return manifest(spark.read.parquet(f"{folder}/documents.parquet"), F.when(lost, lower).otherwise(F.col("text")))
