"""Part-of-speech tags learned from neighbouring words."""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from shelfline.operators import tags, text
from shelfline.plans import survey
from shelfline.sources.tables import Sources


def sentences(spark, seed=3):
    """Made-up language: word order tells the kinds of words apart, their letters don't."""
    rng = random.Random(seed)
    kinds = {"ADV": 8, "ADJ": 20, "NOUN": 40, "VERB": 20}
    vocabulary = {tag: [f"w{n}x{k}" for k in rng.sample(range(1000), size)] for n, (tag, size) in enumerate(kinds.items())}
    names = [w for own in vocabulary.values() for w in own]
    rename = dict(zip(names, rng.sample(range(10**6), len(names))))
    patterns = [["ADV", "ADJ", "NOUN"], ["NOUN", "VERB", "NOUN"], ["ADJ", "NOUN", "VERB", "ADV", "ADJ", "NOUN"], ["VERB", "NOUN"]]
    rows = []
    for i in range(2000):
        rows += [(i, k, f"w{rename[rng.choice(vocabulary[tag])]}") for k, tag in enumerate(rng.choice(patterns))]
    truth = {f"w{rename[w]}": tag for tag, own in vocabulary.items() for w in own}
    return spark.createDataFrame(rows, "id long, position int, word string"), truth


def test_held_out_words_get_their_tag(spark):
    tokens, truth = sentences(spark)
    listed = {w: t for k, (w, t) in enumerate(sorted(truth.items())) if k % 2}
    got = {r.word: r.tag for r in tags.learn_tags(tokens, ["id"], spark.createDataFrame(list(listed.items()), "word string, tag string")).collect()}
    assert got.keys() == truth.keys() and all(got[w] == t for w, t in listed.items())
    held = [w for w in truth if w not in listed]
    default = Counter(listed.values()).most_common(1)[0][0]
    right = sum(got[w] == truth[w] for w in held) / len(held)
    assert right > 0.9 > sum(default == truth[w] for w in held) / len(held)


def test_words_without_known_neighbours_get_the_common_tag(spark):
    tokens = spark.createDataFrame([(1, 0, "Good"), (1, 1, "thing"), (2, 0, "alone")], "id long, position int, word string")
    listed = spark.createDataFrame([("good", "ADJ"), ("tea", "NOUN"), ("cup", "NOUN")], "word string, tag string")
    got = {r.word: r.tag for r in tags.learn_tags(tokens.where("id = 1"), ["id"], listed).collect()}
    assert got == {"good": "ADJ", "thing": "NOUN"}
    assert tags.learn_tags(tokens, ["id"], listed.limit(0)).count() == 0
    assert tags.learn_tags(tokens.limit(0), ["id"], listed).count() == 0


def test_list_entries_in_any_case_and_repeated(spark):
    rows = [("word", "Great", "ADJ"), ("word", "great", "ADJ"), ("word", "", "ADV"), ("word", "odd", None), ("store", "S1", "S2")]
    lists = spark.createDataFrame(rows, "kind string, code string, value string")
    assert [tuple(r) for r in tags.listed_tags(lists).collect()] == [("great", "ADJ")]


def test_tokens_carry_tags_by_kind(spark):
    found = spark.createDataFrame([(1, 0, "GREAT", "latin"), (1, 1, "new", "latin"), (1, 2, "12", "number"), (1, 3, "!", "other")],
                                  "id long, position int, word string, kind string")
    known = spark.createDataFrame([("great", "ADJ")], "word string, tag string")
    got = {r.word: r.pos for r in text.tagged(found, ["id"], known).collect()}
    assert got == {"GREAT": "ADJ", "new": text.DEFAULT_TAG, "12": "Neu", "!": "EXCLAMATIONCATEGORY"}


class Answers:
    """The survey tables with some of the answers, as on an earlier day."""

    def __init__(self, src, share):
        self.spark, self.code_lists, self.products = src.spark, src.code_lists, src.products
        self.survey_answers = src.survey_answers.where(F.pmod(F.xxhash64("answer_id"), F.lit(100)) < share)


def test_the_word_model_is_kept_until_the_answers_outgrow_it(spark):
    src = Sources(spark, f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.001")
    path = tempfile.mkdtemp(prefix="shelfline-model-") + "/model"
    days = [dt.date(2024, 7, d) for d in (1, 2, 3)]
    first = sorted(survey.current_model(Answers(src, 50), path, days[0]).collect(), key=str)
    assert {r.tag for r in first if r.word == "great"} <= {"ADJ"} and any(r.log_p is not None for r in first)
    assert sorted(survey.current_model(Answers(src, 52), path, days[1]).collect(), key=str) == first
    assert sorted(survey.current_model(Answers(src, 100), path, days[2]).collect(), key=str) != first
    kept = {r.run_date for r in spark.read.parquet(path).select("run_date").distinct().collect()}
    assert kept == {days[0], days[2]}
    # an earlier day that runs again still finds its own words
    assert sorted(survey.current_model(Answers(src, 50), path, days[1]).collect(), key=str) == first
