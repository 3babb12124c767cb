"""Finds names from a list in texts, names of several words included.

Texts and names are split into runs of letters and digits and single other
characters. A name can only begin where such a piece begins, so each piece is joined
to the names that begin with it, and the few characters behind it are compared.
Where names overlap, reading from left to right and taking the longest decides.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = r"(?s)[A-Za-z0-9]+|[^A-Za-z0-9]"
WORD = "^[A-Za-z0-9]"


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))


def _plain(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _joined(pieces: Column | str, start: Column, n: Column) -> Column:
    return F.array_join(F.slice(pieces, start + 1, n), "")


def name_list(table: DataFrame, columns: list[str]) -> DataFrame:
    """(name, kind): the values of some columns, with the first column that has each."""
    kinds = F.explode(F.array(*(F.struct(F.trim(c).alias("name"), F.lit(k).alias("rank"), F.lit(c).alias("kind"))
                                for k, c in enumerate(columns))))
    return (table.select(kinds.alias("_n")).select("_n.*").where("name != ''")
            .groupBy("name").agg(F.min_by("kind", "rank").alias("kind"), F.min("rank").alias("rank")))


def with_mentions(docs: DataFrame, key: list[str], names: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array of (start, mention, kind) for the names in each text.

    ``names`` has name, kind and rank, which decides between kinds of names that
    differ in case only. The case of A-Z is ignored. A name counts only without a letter
    A-Z or a digit directly before or behind it. ``start`` counts characters from 1.
    ``key`` names a row. Null texts have no mentions.
    """
    listed = (names.withColumn("name", _plain(F.col("name"))).groupBy("name").agg(F.min_by("kind", "rank").alias("kind"))
              .withColumn("first", F.get(_pieces(F.col("name")), F.lit(0))).withColumn("n", F.size(_pieces(F.col("name")))))
    # no more initials than there are characters, however long the list; few pieces of a text begin with one
    longest, initials = listed.agg(F.coalesce(F.max("n"), F.lit(0)), F.collect_set(F.substring("name", 1, 1))).first()
    # a plain explode would split each text again to leave out empty ones first
    starts = (docs.select(*key, _pieces(_plain(F.col(text))).alias("_p")).select(*key, "_p", F.posexplode_outer("_p").alias("at", "first"))
              .where(F.substring("first", 1, 1).isin(initials) & ~F.coalesce(F.get("_p", F.col("at") - 1).rlike(WORD), F.lit(False)))
              .select(*key, "at", "first", F.coalesce(_joined("_p", F.col("at"), F.lit(longest + 1)), F.lit("")).alias("ahead")))
    found = (starts.join(listed, "first")
             .where(F.col("ahead").startswith(F.col("name")) & ~F.substring("ahead", F.length("name") + 1, F.lit(1)).rlike(WORD)))
    spans = (found.groupBy(*key, "at").agg(F.max(F.struct("n", "kind")).alias("_m"))
             .groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("at", "_m.n", "_m.kind"))).alias("_spans")))

    nothing = F.slice("_spans", F.lit(1), F.lit(0))
    apart = F.aggregate("_spans", F.struct(F.lit(0).alias("next"), nothing.alias("kept")), lambda read, x: F.when(
        x["at"] >= read["next"], F.struct((x["at"] + x["n"]).alias("next"), F.concat(read["kept"], F.array(x)).alias("kept"))).otherwise(read))
    mentions = F.transform(apart["kept"], lambda x: F.struct(
        (F.length(_joined("_p", F.lit(0), x["at"])) + 1).alias("start"), _joined("_p", x["at"], x["n"]).alias("mention"),
        x["kind"].alias("kind")))
    return (docs.join(spans, key, "left").withColumn("_p", F.when(F.col("_spans").isNotNull(), _pieces(F.col(text))))
            .withColumn("mentions", F.when(F.col("_spans").isNotNull(), mentions)).drop("_p", "_spans"))
