"""Part-of-speech tags learned from a short list of words and a large body of text.

Words of one kind keep similar company: adjectives follow "very", nouns follow
adjectives. From the places where listed words stand, each tag learns how often every
word comes right before and right after it. A word that isn't listed gets the tag that
explains its own neighbours best, over all places where it occurs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import cut_lineage

#: Added to each count of a neighbour, so that one never met rules out no tag.
SMOOTHING = 0.5


def listed_tags(lists: DataFrame) -> DataFrame:
    """(word, tag) of the hand-kept words, in lower case. A word listed with several
    tags has the first of them by name."""
    return (lists.where("kind = 'word' and code != '' and value is not null")
            .groupBy(F.lower("code").alias("word")).agg(F.min("value").alias("tag")))


def _neighbours(tokens: DataFrame, key: list[str]) -> DataFrame:
    """(word, side, near, times): what stands next to each word, and how often. The
    ends of a text count as an empty neighbour."""
    order, word = Window.partitionBy(*key).orderBy("position"), F.lower("word")
    sides = F.array(*(F.struct(F.lit(name).alias("side"), F.coalesce(near.over(order), F.lit("")).alias("near"))
                      for name, near in (("before", F.lag(word)), ("after", F.lead(word)))))
    return (tokens.select(word.alias("word"), sides.alias("sides")).select("word", F.explode("sides").alias("_s"))
            .groupBy("word", "_s.side", "_s.near").agg(F.count("*").alias("times")))


def learn_tags(tokens: DataFrame, key: list[str], listed: DataFrame) -> DataFrame:
    """(word, tag) for every distinct word of ``tokens`` (key, position, word).

    Words in ``listed`` (word, tag) keep their tag. Where a word's neighbours tell
    nothing, the most common tag of the list is taken. Without a list there are no tags.
    """
    near = cut_lineage(_neighbours(tokens, key))
    known = near.join(listed, "word")
    prior = listed.groupBy("tag").agg(F.count("*").alias("words"))
    kinds = known.select("side", "near").distinct()
    room = kinds.groupBy("side").agg(F.count("*").alias("kinds"))
    sizes = known.groupBy("side", "tag").agg(F.sum("times").alias("total"))
    # every neighbour with every tag: the tags are a handful
    met = known.groupBy("side", "near", "tag").agg(F.sum("times").alias("met"))
    weight = F.log((F.coalesce("met", F.lit(0)) + SMOOTHING) / (F.col("total") + SMOOTHING * F.col("kinds")))
    evidence = (kinds.join(sizes, "side").join(room, "side").join(met, ["side", "near", "tag"], "left")
                .select("side", "near", "tag", weight.alias("weight")))
    explained = (near.join(evidence, ["side", "near"]).groupBy("word", "tag")
                 .agg(F.sum(F.col("times") * F.col("weight")).alias("weight"))
                 .join(prior, "tag").withColumn("weight", F.round(F.col("weight") + F.log("words"), 6)))
    best = explained.groupBy("word").agg(F.max_by("tag", F.struct("weight", "tag")).alias("guess"))
    common = prior.agg(F.max_by("tag", F.struct("words", "tag")).alias("common"))
    return (near.select("word").distinct().join(listed, "word", "left").join(best, "word", "left")
            .join(F.broadcast(common))  # one row
            .select("word", F.coalesce("tag", "guess", "common").alias("tag")).where("tag is not null"))
