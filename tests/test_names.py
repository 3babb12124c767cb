"""Names in survey answers."""

import os
import random
from string import ascii_letters, digits

import pytest

from shelfline.operators import text
from shelfline.operators.names import name_list, with_mentions
from shelfline.plans import survey
from shelfline.sources.tables import Sources

COLUMNS = ["sku", "product_name", "brand", "category_2", "category_1"]


def plain(s):
    return "".join(c.lower() if c in ascii_letters else c for c in s)


def read_one_by_one(answer, names):
    """(start, mention, kind) by trying every name at every character."""
    out, i, low = [], 0, plain(answer)
    while i < len(answer):
        fitting = [n for n in names if low.startswith(n, i) and not (i and answer[i - 1] in ascii_letters + digits)
                   and answer[i + len(n):i + len(n) + 1] not in set(ascii_letters + digits)]
        best = max(fitting, key=len, default="")
        if best:
            out.append((i + 1, answer[i:i + len(best)], names[best]))
        i += len(best) or 1
    return out


def kinds(rows):
    names = {}
    for row in rows:
        for k, name in enumerate(row):
            if name and name.strip(" "):
                at = plain(name.strip(" "))
                names[at] = min(names.get(at, (9, "")), (k, COLUMNS[k]))
    return {name: kind for name, (_, kind) in names.items()}


def test_longest_names_count_from_left_to_right(spark):
    # Made-up catalogue and answers for the test.
    catalogue = [("P1", "Acme Home 2", " Acme ", "Home", "Tools"), ("P2", "氣泡水 (2 入)", "氣泡水", "home", None),
                 ("P3", "", "ACME HOME", "A-B", "B-C"), ("P4", None, "水", "🙂", "acme")]
    rng = random.Random(3)
    parts = ["Acme", "acme ", "HOME", " ", "2", "氣泡水", "水", " (2 入)", "A-B", "-C", "P1", "x", "🙂", "É", "\n", "tools", "Home 2"]
    answers = ["ACME home", "Acme Home 2", "Acme Home 23", "xAcme", "Acme-Home", "", None, "氣泡水 (2 入)a"]
    answers += ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(answers)), "id long, text string")
    products = spark.createDataFrame(catalogue, ", ".join(f"{c} string" for c in COLUMNS))
    rows = with_mentions(docs, ["id"], name_list(products, COLUMNS)).collect()
    names = kinds(catalogue)
    assert {r.id: [tuple(m) for m in r.mentions or []] for r in rows} == {i: read_one_by_one(a or "", names) for i, a in enumerate(answers)}
    assert with_mentions(docs, ["id"], name_list(products.limit(0), COLUMNS)).where("mentions is not null").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_mentions_equal_a_character_by_character_search(spark, folder):
    src = Sources(spark, f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{folder}")
    names = kinds(src.products.select(COLUMNS).collect())
    want = [(r.answer_id, r.question_id, *m) for r in survey.clean_answers(src.survey_answers, None).collect()
            for m in read_one_by_one(r.text, names)]
    assert want and sorted(tuple(r) for r in survey.product_mentions(src.survey_answers, src.products).collect()) == sorted(want)


def test_names_of_several_words_are_one_entity(spark):
    products = spark.createDataFrame([("P0000001", "Acme Soda 60L 2入", "Acme Home"), ("P0000002", None, "Acme")],
                                     "sku string, product_name string, brand string")
    docs = spark.createDataFrame([(1, "the acme soda 60L 2入 from ACME home, not Acme: 3 of them"), (2, "60 "), (3, "Acme")], "id long, text string")
    got = sorted((r.id, r.position, r.text, r.type) for r in text.entities(docs, ["id"], products).collect())
    assert got == [(1, 1, "acme soda 60L 2入", "PRODUCT"), (1, 3, "ACME home", "ORG"), (1, 6, "Acme", "ORG"), (1, 8, "3", "CARDINAL"),
                   (2, 0, "60", "CARDINAL"), (3, 0, "Acme", "ORG")]


def test_rows_without_an_id_or_text_have_no_mentions_and_repeated_rows_have_the_same(spark):
    # Made-up rows for the test.
    docs = spark.createDataFrame([(None, "Acme"), (1, None), (2, ""), (3, "an Acme"), (3, "an Acme"), (4, "Acme Home a")], "id long, text string")
    names = name_list(spark.createDataFrame([("Acme",), ("Acme Home a b",), (None,), (" ",)], "brand string"), ["brand"])
    got = sorted((r.id or 0, [tuple(m) for m in r.mentions or []]) for r in with_mentions(docs, ["id"], names).collect())
    assert got == [(0, []), (1, []), (2, []), (3, [(4, "Acme", "brand")]), (3, [(4, "Acme", "brand")]), (4, [(1, "Acme", "brand")])]


def test_no_filter_works_out_the_mentions_of_an_answer(spark):
    src = Sources(spark, f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/sf0.01")
    plan = survey.product_mentions(src.survey_answers, src.products)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "aggregate(" in line]
