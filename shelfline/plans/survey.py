"""Survey text jobs: cleaned answers, word tokens with tags, named entities,
and the daily job that annotates unseen answers into two dated tables.

Words and their tags are learned from the cleaned answers of the chosen questions and
a short list of tagged words, so they need no external model. The daily job keeps what
it learned and learns again once the answers have grown by a quarter. Annotation is a
set of Spark joins and aggregations; see ``shelfline.operators.text``.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.operators import text
from shelfline.operators.names import name_list, with_mentions
from shelfline.operators.tags import learn_tags, listed_tags
from shelfline.operators.words import learn_words
from shelfline.plans import customers
from shelfline.session import cut_lineage, fresh_location
from shelfline.sources import sinks
from shelfline.sources.tables import Sources

# Questions whose answers are free-text feedback.
QUESTIONS = ("Q03", "Q07", "Q11")
KEY = ["answer_id"]

TOKEN_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("word", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("run_date", T.DateType(), False),
])
ENTITY_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("text", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("run_date", T.DateType(), False),
])


def clean_answers(answers: DataFrame, questions: tuple[str, ...] | None = QUESTIONS) -> DataFrame:
    """answer_id, question_id, text for answers to ``questions``, or to all.

    Blank answers are dropped; So symbols are removed and white space of any
    script trimmed; answers that become empty are dropped. Identical rows
    count once.
    """
    rows = answers.where(~text.blank("answer_text"))
    if questions is not None:
        rows = rows.where(F.col("question_id").isin(*questions))
    cleaned = rows.select("answer_id", "question_id", text.clean_text("answer_text").alias("text"))
    return cleaned.where(F.col("text") != "").distinct()


def listed_words(lists: DataFrame) -> tuple[DataFrame, Column]:
    """The listed words (word, pos, found), and those that a lower-case ``text`` uses.

    A text is read from left to right, ignoring case: the longest listed word
    that begins at a place counts, and reading goes on behind it. One pattern
    with the longer words first does that. The word list is kept by hand, so it
    fits into a pattern.
    """
    listed = (lists.where("kind = 'word' and scope = '' and code != ''").groupBy(F.col("code").alias("word"))
              .agg(F.min("value").alias("pos")).withColumn("found", F.lower("word")))
    words = sorted({r["found"] for r in listed.select("found").collect()}, key=lambda w: (-len(w), w))
    pattern = "|".join(map(re.escape, words)) or "(?!)"
    return listed, F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))


def term_trends(answers: DataFrame, lists: DataFrame) -> DataFrame:
    """Use of listed words per question and quarter, with the change in share."""
    listed, used = listed_words(lists)
    texts = (answers.where(~text.blank("answer_text"))
             .select("answer_id", "question_id", F.trunc(F.col("answered_at").cast("date"), "quarter").alias("quarter"),
                     F.lower(text.clean_text("answer_text")).alias("text"))
             .where("text != ''").distinct())
    per_quarter = texts.groupBy("question_id", "quarter").agg(F.count("*").alias("total"))
    counts = (texts.select("question_id", "quarter", F.explode(used).alias("found"))
              .groupBy("question_id", "quarter", "found").agg(F.count("*").alias("answers")))
    rows = (counts.join(listed, "found").join(per_quarter, ["question_id", "quarter"])
            .withColumn("share", F.col("answers") / F.col("total")))
    order = Window.partitionBy("question_id", "word").orderBy("quarter")
    before = F.when(F.lag("quarter").over(order) == F.add_months("quarter", -3), F.lag("share").over(order))
    return rows.select("question_id", "quarter", "word", "pos", "answers", "share",
                       (F.col("share") - F.coalesce(before, F.lit(0.0))).alias("change"))


def word_repurchase(answers: DataFrame, lists: DataFrame, members: DataFrame, lines: DataFrame,
                    until: dt.date = dt.date(2024, 3, 3), days: int = 120) -> DataFrame:
    """Listed words in customers' answers with the share of answers after which the
    customer bought again within ``days``.

    Only answers before ``until`` by members who had bought by then count. ``lift``
    compares a word's share with that of all such answers to the question.
    """
    listed, used = listed_words(lists)
    day = F.col("answered_at").cast("date")
    texts = (answers.where(~text.blank("answer_text") & (F.col("answered_at") < F.lit(until).cast("timestamp_ntz")))
             .select("answer_id", "question_id", "member_id", day.alias("day"), F.lower(text.clean_text("answer_text")).alias("text"))
             .where("text != ''").distinct())
    # a customer's purchase days are bounded by the calendar
    visits = lines.groupBy("phone").agg(F.collect_set("order_date").alias("visits"))
    bought = members.select("member_id", "phone").distinct().join(visits, "phone").select("member_id", "visits")
    since = F.exists("visits", lambda v: (v > F.col("day")) & (v <= F.date_add("day", days)))
    counted = (texts.join(bought, "member_id").where(F.array_min("visits") <= F.col("day"))
               .select("question_id", used.alias("used"), since.cast("int").alias("again")))
    base = counted.groupBy("question_id").agg(F.avg("again").alias("base"))
    found = (counted.select("question_id", "again", F.explode("used").alias("found")).groupBy("question_id", "found")
             .agg(F.count("*").alias("answers"), F.sum("again").alias("rebought"), F.avg("again").alias("share")))
    return found.join(listed, "found").join(base, "question_id").select(
        "question_id", "word", "answers", "rebought", "share", "base",
        F.when(F.col("base") > 0, F.col("share") / F.col("base")).alias("lift"))


def answer_tokens(clean: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """answer_id, position, word, pos for each cleaned answer, with words and tags
    learned from these answers and the tags of the ``listed`` words."""
    found = cut_lineage(text.words(clean.select("answer_id", "text"), KEY, corpus_lexicon(clean)))
    return text.tagged(found, KEY, word_tags(found, listed))


def word_tags(found: DataFrame, listed: DataFrame | None) -> DataFrame:
    """(word, tag) for the words of split answers; none without listed words."""
    if listed is None:
        return found.sparkSession.createDataFrame([], "word string, tag string")
    return learn_tags(found.where(F.col("kind").isin("han", "latin")), KEY, listed)


def corpus_lexicon(clean: DataFrame) -> DataFrame:
    """Word model learned from the Han runs of all cleaned answers."""
    runs = text.chunks(clean.select("answer_id", "text"), KEY).where(F.col("kind") == "han")
    return learn_words(runs)


def answer_entities(clean: DataFrame, products: DataFrame) -> DataFrame:
    """answer_id, position, text, type for each entity in a cleaned answer."""
    return text.entities(clean.select("answer_id", "text"), KEY, products)


def product_mentions(answers: DataFrame, products: DataFrame) -> DataFrame:
    """answer_id, question_id, start, mention, kind for each product code or name,
    brand or category that an answer to any question names."""
    names = name_list(products, ["sku", "product_name", "brand", "category_2", "category_1"])
    found = with_mentions(clean_answers(answers, None), KEY, names)
    # a plain inline would work out every list of mentions twice more, to leave out empty ones first
    return found.select("answer_id", "question_id", F.inline_outer("mentions")).where("start is not null")


DONE_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType(), False),
    T.StructField("run_date", T.DateType(), False),
])


def _done_path(rows_path: str) -> str:
    return rows_path.rstrip("/") + "_answers"


def seen_ids(spark: SparkSession, rows_path: str, schema: T.StructType,
             run_date: dt.date) -> DataFrame | None:
    """Answer ids a sink holds from runs before ``run_date``.

    A sink is its rows table plus a table of the answer ids each run
    annotated, which covers answers that produced no rows. The run's own date
    is not counted, so rerunning a day redoes the same answers and replaces
    that day's partitions instead of skipping them.
    """
    parts = []
    if sinks.path_exists(spark, rows_path):
        parts.append(sinks.read_partitioned(spark, rows_path, schema, ["run_date"]))
    if sinks.path_exists(spark, _done_path(rows_path)):
        parts.append(sinks.read_partitioned(spark, _done_path(rows_path), DONE_SCHEMA, ["run_date"]))
    if not parts:
        return None
    ids = [p.where(F.col("run_date") < F.lit(run_date)).select("answer_id") for p in parts]
    out = ids[0]
    for more in ids[1:]:
        out = out.unionByName(more)
    return out


def annotate_into(clean: DataFrame, rows_path: str, schema: T.StructType, annotate,
                  run_date: dt.date) -> None:
    """Annotate the answers this sink has not seen and write the run's partitions.

    The rows are written before the ids, so a failure in between leaves the
    rows to mark the answers as seen; a rerun of the same day replaces both.
    """
    spark = clean.sparkSession
    seen = seen_ids(spark, rows_path, schema, run_date)
    todo = clean if seen is None else clean.join(seen, "answer_id", "left_anti")
    todo = cut_lineage(todo)
    if todo.isEmpty():
        return
    stamp = F.lit(run_date).alias("run_date")
    sinks.replace_partitions(annotate(todo).select("*", stamp), rows_path, schema, ["run_date"],
                             [(run_date,)], not_null=["answer_id", "position"])
    sinks.replace_partitions(todo.select("answer_id", stamp), _done_path(rows_path), DONE_SCHEMA,
                             ["run_date"], [(run_date,)], not_null=["answer_id"])


#: The word model is learned again when there are this many times its answers.
GROWTH = 1.25

MODEL_SCHEMA = T.StructType([
    T.StructField("word", T.StringType(), False),
    T.StructField("log_p", T.DoubleType()),
    T.StructField("tag", T.StringType()),
    T.StructField("answers", T.LongType(), False),
    T.StructField("run_date", T.DateType(), False),
])


def learn_model(clean: DataFrame, listed: DataFrame) -> DataFrame:
    """(word, log_p, tag): all words to split Han text by, and all words with a tag."""
    lexicon = corpus_lexicon(clean)
    found = cut_lineage(text.words(clean.select("answer_id", "text"), KEY, lexicon))
    return lexicon.join(word_tags(found, listed), "word", "full")


def current_model(src: Sources, path: str, run_date: dt.date) -> DataFrame:
    """The newest word model kept at ``path`` up to ``run_date``.

    A new one is learned first where there is none, or where the answers have
    outgrown it. As that takes ever longer steps, an answer is read for learning a
    bounded number of times on average, however many days the job runs.
    """
    def newest() -> tuple[DataFrame, dt.date | None, int]:
        kept = sinks.read_partitioned(src.spark, path, MODEL_SCHEMA, ["run_date"]).where(F.col("run_date") <= F.lit(run_date))
        last = kept.agg(F.max(F.struct("run_date", "answers")).alias("at")).first()["at"]
        return (kept, last["run_date"], last["answers"]) if last else (kept, None, 0)

    answers = src.survey_answers.count()
    day = None
    if sinks.path_exists(src.spark, path):
        kept, day, learned_from = newest()
    if day is None or answers >= GROWTH * learned_from:
        model = learn_model(clean_answers(src.survey_answers), listed_tags(src.code_lists))
        stamped = model.select("*", F.lit(answers).cast("long").alias("answers"), F.lit(run_date).alias("run_date"))
        sinks.replace_partitions(stamped, path, MODEL_SCHEMA, ["run_date"], [(run_date,)], not_null=["word"])
        kept, day, _ = newest()
    return kept.where(F.col("run_date") == F.lit(day)).select("word", "log_p", "tag")


def survey_text_daily(src: Sources, token_path: str, entity_path: str,
                      run_date: dt.date) -> DataFrame:
    """Annotate unseen answers into the run date's partition of both tables.

    Each table tracks its own annotated answers, so a failure between the
    two writes loses nothing: the next run fills the table that missed out.
    No-op when nothing is new. The words come from the model kept beside the tokens.
    Returns the run date's token rows.
    """
    spark = src.spark
    clean = clean_answers(src.survey_answers)

    def tokens(todo: DataFrame) -> DataFrame:
        model = current_model(src, token_path.rstrip("/") + "_model", run_date)
        found = text.words(todo.select("answer_id", "text"), KEY, model.where("log_p is not null"))
        return text.tagged(found, KEY, model.where("tag is not null"))

    annotate_into(clean, token_path, TOKEN_SCHEMA, tokens, run_date)
    annotate_into(clean, entity_path, ENTITY_SCHEMA,
                  lambda todo: answer_entities(todo, src.products), run_date)
    if not sinks.path_exists(spark, token_path):
        return spark.createDataFrame([], TOKEN_SCHEMA)
    table = sinks.read_partitioned(spark, token_path, TOKEN_SCHEMA, ["run_date"])
    return table.where(F.col("run_date") == F.lit(run_date))


# Entry points over a folder of source tables.

RUN_DATE = dt.date(2024, 7, 1)


def run_survey_text_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_answers(Sources(spark, root).survey_answers)


def run_survey_term_trends(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return term_trends(src.survey_answers, src.code_lists)


def run_survey_word_repurchase(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return word_repurchase(src.survey_answers, src.code_lists, src.members, customers.order_rows(spark, root))


def run_survey_product_mentions(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return product_mentions(src.survey_answers, src.products)


def run_survey_tokens(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return answer_tokens(clean_answers(src.survey_answers), listed_tags(src.code_lists))


def run_survey_entities(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return answer_entities(clean_answers(src.survey_answers), src.products)


def run_survey_text_daily(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_location(spark, "survey_text")
    return survey_text_daily(Sources(spark, root), f"{base}/tokens", f"{base}/entities", RUN_DATE)
