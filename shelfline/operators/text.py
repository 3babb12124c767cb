"""Text operators for free-text survey answers: cleaning, tokenising, tagging and
entity spotting.

Tokens come from ``regexp_extract_all`` + ``posexplode``. Runs of Han characters are
split into words by a model learned from the corpus (``shelfline.operators.words``),
and names are found by joins (``shelfline.operators.names``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import is_blank, remove_symbols, strip_unicode
from shelfline.operators.names import name_list, with_mentions
from shelfline.operators.words import split_words

# White space skipped between tokens: Unicode white space and separators,
# plus the ASCII information separators.
SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"

# Token alternatives, tried in this order at each position: a masked phone
# such as 0912***345, a catalogue code P + 7 digits, a Latin word, a number,
# a run of Han characters, any other single visible character.
MASKED_PHONE = r"\d{4}\*{3}\d{3}"
SKU_CODE = r"P\d{7}"
LATIN = r"[A-Za-z]+"
NUMBER = r"\d+(?:\.\d+)?"
HAN = r"\p{IsHan}+"
OTHER = r"[^\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}\p{IsHan}A-Za-z\d]"
TOKEN = "|".join([MASKED_PHONE, SKU_CODE, LATIN, NUMBER, HAN, OTHER])

# Words get the tags of the hand-kept word list (``shelfline.operators.tags``). Numbers
# and punctuation get the names that Chinese taggers commonly use.
PUNCTUATION_TAGS = {
    "，": "COMMACATEGORY", ",": "COMMACATEGORY",
    "。": "PERIODCATEGORY", ".": "PERIODCATEGORY",
    "？": "QUESTIONCATEGORY", "?": "QUESTIONCATEGORY",
    "！": "EXCLAMATIONCATEGORY", "!": "EXCLAMATIONCATEGORY",
    "、": "PAUSECATEGORY",
    "：": "COLONCATEGORY", ":": "COLONCATEGORY",
    "；": "SEMICOLONCATEGORY", ";": "SEMICOLONCATEGORY",
    "…": "ETCCATEGORY",
    "-": "DASHCATEGORY", "—": "DASHCATEGORY",
    "(": "PARENTHESISCATEGORY", ")": "PARENTHESISCATEGORY",
    "（": "PARENTHESISCATEGORY", "）": "PARENTHESISCATEGORY",
}

#: Tag of words that the tag table lacks.
DEFAULT_TAG = "NOUN"


def clean_text(c: str | Column) -> Column:
    """Remove So symbols, then trim white space of any script at both ends."""
    return strip_unicode(remove_symbols(c))


def blank(c: str | Column) -> Column:
    """True for NULL or text made only of white space."""
    return is_blank(c)


def token_kind(c: Column) -> Column:
    return (F.when(c.rlike(rf"^{MASKED_PHONE}$"), F.lit("phone"))
            .when(c.rlike(rf"^{SKU_CODE}$"), F.lit("sku"))
            .when(c.rlike(rf"^{LATIN}$"), F.lit("latin"))
            .when(c.rlike(rf"^{NUMBER}$"), F.lit("number"))
            .when(c.rlike(rf"^{HAN}$"), F.lit("han"))
            .otherwise(F.lit("other")))


def chunks(docs: DataFrame, key: list[str], text: str = "text") -> DataFrame:
    """One row per regex token of each text: key, chunk_no, chunk, kind."""
    return (docs.select(*key, F.posexplode(F.regexp_extract_all(F.col(text), F.lit(TOKEN), 0))
                        .alias("chunk_no", "chunk"))
            .withColumn("kind", token_kind(F.col("chunk"))))


def words(docs: DataFrame, key: list[str], lexicon: DataFrame, text: str = "text") -> DataFrame:
    """One row per word: key, position, word, kind.

    Non-Han chunks are words as they are; Han runs are segmented. Positions
    number the words of each text from 0 in reading order.
    """
    parts = chunks(docs, key, text)
    han = parts.where(F.col("kind") == "han")
    split = split_words(han, [*key, "chunk_no"], lexicon).withColumn("kind", F.lit("han"))
    rest = parts.where(F.col("kind") != "han").select(*key, "chunk_no", F.lit(0).alias("offset"),
                                                      F.col("chunk").alias("word"), "kind")
    allw = split.select(*key, "chunk_no", "offset", "word", "kind").unionByName(rest)
    order = Window.partitionBy(*key).orderBy("chunk_no", "offset")
    return allw.select(*key, (F.row_number().over(order) - 1).alias("position"), "word", "kind")


def tagged(found: DataFrame, key: list[str], tags: DataFrame) -> DataFrame:
    """key, position, word, pos: Han and Latin words with their tag in ``tags`` (word,
    tag), all other tokens with the tag of their kind."""
    punct = F.create_map(*[F.lit(x) for kv in PUNCTUATION_TAGS.items() for x in kv])
    kind = F.col("kind")
    pos = (F.when(kind.isin("han", "latin"), F.coalesce("tag", F.lit(DEFAULT_TAG)))
           .when(kind.isin("number", "phone"), F.lit("Neu"))
           .when(kind == "sku", F.lit("FW"))
           .otherwise(F.coalesce(punct[F.col("word")], F.lit("WHITESPACE"))))
    by_word = tags.select(F.col("word").alias("_word"), "tag")
    return found.join(by_word, F.lower("word") == F.col("_word"), "left").select(*key, "position", "word", pos.alias("pos"))


#: Stands for a name that was cut out of a text; a private-use character.
CUT = "\ue000"


def entities(docs: DataFrame, key: list[str], products: DataFrame, text: str = "text") -> DataFrame:
    """Named entities: key, position, text, type.

    PRODUCT for codes and names in the catalogue, ORG for its brands (any case),
    PHONE for masked phone numbers, CARDINAL for numbers. Names can have several
    words; of names that overlap, the longest counts from left to right, and what
    stands inside it is no entity of its own. ``position`` numbers the pieces of a text
    with each name as one piece.
    """
    columns = [c for c in ("sku", "product_name", "brand") if c in products.columns]
    found = with_mentions(docs.select(*key, F.translate(text, CUT, " ").alias("text")), key, name_list(products, columns))
    empty = F.struct(F.lit(1).alias("next"), F.lit("").alias("rest"))
    before = F.aggregate(F.coalesce("mentions", F.slice("mentions", F.lit(1), F.lit(0))), empty, lambda read, m: F.struct(
        (m["start"] + F.length(m["mention"])).alias("next"),
        F.concat(read["rest"], F.substring("text", read["next"], m["start"] - read["next"]), F.lit(CUT)).alias("rest")))
    rest = F.when(F.col("mentions").isNull(), F.col("text")).otherwise(
        F.concat(before["rest"], F.substring("text", before["next"], F.length("text"))))
    parts = found.select(*key, "mentions", F.regexp_extract_all(rest, F.lit(TOKEN), F.lit(0)).alias("_chunks"))

    cuts = F.filter(F.transform("_chunks", lambda c, k: F.when(c == CUT, k)), lambda k: k.isNotNull())
    named = (parts.where("mentions is not null")
             .select(*key, F.explode(F.arrays_zip(cuts.alias("at"), F.col("mentions").alias("m"))).alias("_e"))
             .select(*key, F.col("_e.at").alias("position"), F.col("_e.m.mention").alias("text"),
                     F.when(F.col("_e.m.kind") == "brand", "ORG").otherwise("PRODUCT").alias("type")))
    kind = token_kind(F.col("text"))
    other = (parts.select(*key, F.posexplode("_chunks").alias("position", "text"))
             .withColumn("type", F.when(kind == "phone", "PHONE").when(kind == "number", "CARDINAL")).where("type is not null"))
    return named.unionByName(other)
