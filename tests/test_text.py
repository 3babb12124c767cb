"""Tokens, segmentation, word discovery, entities and the daily text job."""

import datetime as dt
import math
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfline.operators import text, words
from shelfline.plans import survey
from shelfline.sources.tables import Sources


def root_of(sf):
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{sf}"


def most_probable_split(s, log_p, unknown):
    """The best of all ways to cut a text, tried one by one."""
    def cuts(rest):
        if not rest:
            yield 0.0, []
        for n in range(1, len(rest) + 1):
            p = log_p.get(rest[:n], unknown if n == 1 else None)
            if p is not None:
                yield from ((p + q, [rest[:n], *more]) for q, more in cuts(rest[n:]))
    return max(cuts(s))[1]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_tokens_rebuild_the_text(spark, sf):
    """Words in position order spell the cleaned answer without white space."""
    clean = survey.clean_answers(Sources(spark, root_of(sf)).survey_answers)
    toks = survey.answer_tokens(clean)
    joined = (toks.groupBy("answer_id")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "word"))),
                                            lambda s: s["word"]), "").alias("joined")))
    want = clean.select("answer_id", F.regexp_replace("text", text.SPACE, "").alias("joined"))
    assert sorted(joined.collect()) == sorted(want.collect())
    # Positions run 0..n-1 in every answer.
    gaps = toks.groupBy("answer_id").agg((F.max("position") + 1 - F.count("*")).alias("g"))
    assert gaps.where("g != 0").count() == 0


def test_segmentation_matches_brute_force(spark):
    listed = {"方便": -3.0, "便宜": -2.5, "希望": -3.1, "服務態度": -6.2, "態度": -3.3, "服務": -3.4, "品質好": -7.9, "品質": -3.6,
              "好": -4.1, "方": -5.2, "便": -5.3, "宜": -5.4, "望": -5.5, "一二三四五六七": -9.0, "三四": -3.7}
    # Made-up answers for the test.
    docs = [(1, "希望服務態度方便宜"), (2, "品質好品質"), (3, "便宜方便希望希"), (4, "水"), (5, "服務態度態度好"), (6, "方便宜宜"), (7, "一二三四五六七八")]
    runs = spark.createDataFrame(docs, "answer_id long, chunk string")
    got = {}
    for r in sorted(words.split_words(runs, ["answer_id"], spark.createDataFrame(list(listed.items()), "word string, log_p double")).collect()):
        assert r.offset == len(got.setdefault(r.answer_id, []))
        got[r.answer_id].append(r.word)
    assert got == {i: most_probable_split(s, listed, min(listed.values()) - 1) for i, s in docs}


def test_expected_counts_average_over_all_splits():
    edges = [(0, 1, -1.0), (0, 2, -2.5), (1, 1, -1.2), (1, 2, -2.0), (2, 1, -0.7)]
    paths = [[0, 2, 4], [1, 4], [0, 3]]
    chance = [math.exp(sum(edges[k][2] for k in path)) for path in paths]
    want = [sum(c for c, path in zip(chance, paths) if k in path) / sum(chance) for k in range(5)]
    assert words.expected_counts(edges) == pytest.approx(want)


def test_words_of_any_length_are_learned(spark):
    # Made-up corpus: a word of six characters and its first two alone, among random filler.
    rng = random.Random(2)
    filler = [chr(0x4E00 + k) for k in range(60)]
    planted = "".join(chr(0x5E00 + k) for k in range(6))
    rows = ["".join(rng.choices(filler, k=4)) + rng.choice([planted, planted[:2]]) + "".join(rng.choices(filler, k=4)) for _ in range(300)]
    model = words.learn_words(spark.createDataFrame([(r,) for r in rows], "chunk string"))
    found = {r.word for r in model.collect() if len(r.word) > 1}
    assert {planted, planted[:2]} <= found and not {planted[:k] for k in (3, 4, 5)} & found
    runs = spark.createDataFrame([(1, filler[0] + planted + filler[1])], "id long, chunk string")
    assert [r.word for r in words.split_words(runs, ["id"], model).orderBy("offset").collect()] == [filler[0], planted, filler[1]]
    assert words.learn_words(runs.limit(0)).count() == 0


def test_word_discovery_finds_repeated_words(spark):
    # Made-up corpus: two fixed words among shuffled filler characters.
    filler = "甲乙丙丁戊己庚辛壬癸子丑寅卯辰巳午未申酉戌亥"
    rows = []
    for i in range(200):
        a, b = filler[i % len(filler)], filler[(i * 7 + 3) % len(filler)]
        rows.append((i, f"{a}方便{b}品質{filler[(i * 5) % len(filler)]}"))
    runs = spark.createDataFrame(rows, "answer_id long, chunk string")
    found = {r.word for r in words.learn_words(runs, min_count=20).collect()}
    assert {"方便", "品質"} <= found
    assert not any(len(w) == 2 and w[0] in filler and w[1] in filler for w in found)


def test_entities_from_codes_brands_and_phones(spark):
    products = spark.createDataFrame([("P0000001", "Vanto"), ("P0000002", "Norvi")],
                                     "sku string, brand string")
    # Made-up answers for the test; the phone is a masked placeholder.
    docs = spark.createDataFrame(
        [(1, "買了P0000001和vanto，打0912***345"), (2, "P0000009 不存在 NORVI 2 瓶")],
        "answer_id long, text string")
    got = {(r.answer_id, r.text, r.type) for r in text.entities(docs, ["answer_id"], products).collect()}
    assert got == {(1, "P0000001", "PRODUCT"), (1, "vanto", "ORG"), (1, "0912***345", "PHONE"),
                   (2, "NORVI", "ORG"), (2, "2", "CARDINAL")}


def test_daily_job_is_incremental_and_rerunnable(spark):
    src = Sources(spark, root_of("sf0.01"))
    base = tempfile.mkdtemp(prefix="shelfline-daily-")
    tok, ent = f"{base}/tokens", f"{base}/entities"
    day1, day2 = dt.date(2024, 7, 1), dt.date(2024, 7, 2)
    first = survey.survey_text_daily(src, tok, ent, day1)
    n_answers = survey.clean_answers(src.survey_answers).select("answer_id").distinct().count()
    assert first.select("answer_id").distinct().count() == n_answers
    again = survey.survey_text_daily(src, tok, ent, day1)
    assert sorted(again.collect()) == sorted(first.collect())
    # Nothing new the next day: no rows, no partition.
    assert survey.survey_text_daily(src, tok, ent, day2).count() == 0
    assert not any("2024-07-02" in p for p in os.listdir(tok))


def test_daily_job_fills_a_table_that_missed_a_run(spark):
    """Entities lost after the tokens were written are made up on the next day."""
    src = Sources(spark, root_of("sf0.01"))
    base = tempfile.mkdtemp(prefix="shelfline-daily-")
    tok, ent = f"{base}/tokens", f"{base}/entities"
    clean = survey.clean_answers(src.survey_answers)
    survey.annotate_into(clean, tok, survey.TOKEN_SCHEMA, survey.answer_tokens, dt.date(2024, 7, 1))
    survey.survey_text_daily(src, tok, ent, dt.date(2024, 7, 2))
    days = {r.run_date for r in spark.read.parquet(tok).select("run_date").distinct().collect()}
    assert days == {dt.date(2024, 7, 1)}
    ents = spark.read.parquet(ent)
    assert {r.run_date for r in ents.select("run_date").distinct().collect()} == {dt.date(2024, 7, 2)}
    want = survey.answer_entities(clean, src.products)
    assert sorted(ents.drop("run_date").collect()) == sorted(want.collect())
