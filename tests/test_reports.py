"""Reports and models against worked answers on small tables made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shelfline.operators import bom
from shelfline.plans import customers, forecasting, inventory, planning, repurchase, survey
from shelfline.sources import grids, tables

EDGES = "parent_sku string, component_sku string, component_qty decimal(18,3)"


def rates(spark, edges, sku):
    skus = spark.createDataFrame([(sku,)], "sku string")
    rows = bom.conversion_rates(spark.createDataFrame(edges, EDGES), skus).collect()
    return {r.ancestor: r.rate for r in rows}


def test_rates_reach_the_top_of_a_long_chain(spark):
    chain = [(f"s{k + 1}", f"s{k}", D(1 + (k == 5))) for k in range(12)]
    assert rates(spark, chain, "s0") == {f"s{k}": D(1 + (k > 5)) for k in range(13)}


def test_rates_are_exact_and_add_up_over_paths(spark):
    eighth = D("0.125")
    assert rates(spark, [("b", "a", eighth), ("c", "b", eighth), ("d", "c", eighth)], "a")["d"] == D("0.001953125")
    diamond = [("box", "unit", D(4)), ("pack", "unit", D(2)), ("crate", "box", D(3)), ("crate", "pack", D(5))]
    assert rates(spark, diamond, "unit")["crate"] == 22
    with pytest.raises(bom.BomCycleError, match="from: a"):
        rates(spark, [("a", "b", D(1)), ("b", "a", D(1))], "a")


def test_stock_is_used_up_month_by_month(spark):
    day = [dt.date(2024, m, 1) for m in range(1, 8)]
    loads = [(day[0], day[1], "p/q", 60.0), (day[0], day[1], "p/q", 60.0), (day[0], day[2], "p/q", 70.0),
             (day[0], day[3], "p/q", 10.0), (day[0], day[3], "p/q", None), (dt.date(2023, 12, 1), day[1], "old", 5.0)]
    got = planning.supply_shortfall(
        spark.createDataFrame([("case", "other", D(2))], EDGES),
        spark.createDataFrame([("p", D(70)), ("q", D(30))], "sku string, stock_qty decimal(18,3)"),
        spark.createDataFrame(loads, "version_month date, target_month date, product_combo string, qty double"))
    assert [(r.demand, r.stock, r.remaining, r.shortfall) for r in got.orderBy("target_month").collect()] == [
        (60, 100, 40, 0), (70, 100, -30, 30), (10, 100, -40, 40)]


def test_folds_hold_every_label(spark):
    rows = spark.createDataFrame([(str(k), float(k < 6)) for k in range(400)], "phone string, label double")
    n = {(r.label, r.fold): r["count"] for r in repurchase.with_folds(rows, ["phone"]).groupBy("label", "fold").count().collect()}
    assert n == {(1.0, 0): 3, (1.0, 1): 3, (0.0, 0): 197, (0.0, 1): 197}


def test_the_scored_season_is_learned_from_its_own_season(spark):
    assert [repurchase.last_season_start(dt.date(2024, 7, 1), q) for q in (1, 2, 3, 4)] == [
        dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2023, 7, 1), dt.date(2023, 10, 1)]
    lines = [("a", dt.date(2022, 8, 1)), ("a", dt.date(2023, 8, 1)), ("b", dt.date(2022, 8, 5)), ("b", dt.date(2024, 5, 5)),
             ("c", dt.date(2023, 9, 1))]
    frame = spark.createDataFrame([(p, d, D(1), "web") for p, d in lines], "phone string, order_date date, amount decimal(18,3), channel string")
    got = repurchase.seasonal_training_set(frame, anchor="cutoff").where("quarter = 3").collect()
    assert {r.phone: (r.label, r.recency) for r in got} == {"a": (1, 334), "b": (0, 330)}


def test_trees_stop_after_rounds_without_improvement():
    assert forecasting.stopping_round([5, 4, 3, 3.5, 3.4, 3.3, 1], 3) == 3
    assert forecasting.stopping_round([5, 4, 3], 3) == 3


def test_a_missing_or_changed_column_is_an_error(spark, tmp_path):
    rows = spark.createDataFrame([("a", "b", 1)], "parent_sku string, component_sku string, component_qty int")
    rows.write.parquet(f"{tmp_path}/bom_edges.parquet")
    with pytest.raises(tables.SchemaMismatchError, match="component_qty is int.*item_class is missing"):
        tables.Sources(spark, str(tmp_path)).bom_edges


def test_replacing_part_of_a_month_keeps_its_other_sales(spark, tmp_path):
    rows = [(dt.date(2024, 5, d), "S1", "T1", f"{d}", 1, "01", "p", D(d), D(d)) for d in (3, 20)]
    pos = spark.createDataFrame(rows, "sale_date date, store_code string, till_no string, txn_no string, line_no int, "
                                      "sale_type string, sku string, qty decimal(18,3), amount decimal(18,3)")
    products = spark.createDataFrame([("p", "3")], "sku string, dept_code string")
    path = f"{tmp_path}/sales"
    inventory.upsert_realized_sales(pos, products, path, "3", dt.date(2024, 5, 10), dt.date(2024, 5, 25))
    assert [r.net_qty for r in spark.read.parquet(path).collect()] == [23]


def test_planning_grid_update_replaces_and_blanks(spark):
    products = spark.createDataFrame([("p", "3"), ("q", "3")], "sku string, dept_code string")
    june = dt.date(2024, 6, 1)
    grid = planning.planning_grid(products, measures=[("x", ""), ("y", "")])
    new = spark.createDataFrame([("p", "x", june, 5.0), ("p", "y", june, 6.0)], "sku string, measure string, month date, value double")
    filled = planning.planning_grid_update(grid, new, june)
    cells = {(r.sku, r.measure): r.value for r in filled.where("value is not null").collect()}
    assert cells == {("p", "x"): 5, ("p", "y"): 6} and filled.count() == 2 * 2 * 18
    left = planning.planning_grid_update(filled, None, june, "x").where("value is not null").collect()
    assert [(r.sku, r.measure) for r in left] == [("p", "y")]


def test_cohorts_and_month_profiles(spark):
    def line(phone, day, sku="P1", name="Refill", amount=10):
        return (phone, day, sku, name, customers.GAS_CYLINDER, D(amount), D(1), "store")
    rows = [line("a", dt.date(2024, 4, 2)), line("a", dt.date(2024, 6, 2)), line("b", dt.date(2024, 4, 9)),
            line("b", dt.date(2024, 3, 9), "P0000002", "Exchange can"), line("c", dt.date(2024, 6, 9), "P0000002", None)]
    frame = spark.createDataFrame(rows, "phone string, order_date date, sku string, product_name string, category_2 string, "
                                        "amount decimal(18,3), quantity decimal(18,3), channel string")
    got = [tuple(r)[1:5] for r in customers.cohort_retention(frame).orderBy("cohort", "months_since").collect()]
    assert got == [(0, 2, 2, 20), (1, 2, 0, 0), (2, 2, 1, 10), (0, 1, 1, 10)]
    months = {(r.phone, r.month): (r.share, r.peak) for r in customers.purchase_month_profile(frame).collect()}
    assert months == {("a", 4): (0.5, True), ("a", 6): (0.5, False), ("b", 3): (0.5, True), ("b", 4): (0.5, False), ("c", 6): (1, True)}


LISTS = ("kind string, code string, scope string, value string, tab string, points decimal(18,3), last_date date, flag int, score double")


def listed(spark, *rows):
    return spark.createDataFrame([(*r, *[None] * (9 - len(r))) for r in rows], LISTS)


def test_audience_has_seeds_beside_customers(spark):
    day = dt.date(2024, 7, 1)
    snapshot = spark.createDataFrame([("1", day, D(5), day, 1, 0.7), ("2", day, D(0), day, 0, None)],
                                     "phone string, assess_date date, points decimal(38,3), last_date date, flag int, score double")
    members = spark.createDataFrame([("1", "S1"), ("3", "S2"), ("4", "S3")], "phone string, home_store string")
    lists = listed(spark, *[("seed", p, "2024-07-01", None, None, D(1), day, 1, 0.5) for p in "1334"], ("store", "S1", "", "N1"), ("store", "S2", "", ""))
    got = repurchase.audience_delivery(snapshot, members, lists, day).collect()
    assert sorted((r.phone, r.is_seed, r.store) for r in got) == [("1", False, "N1"), ("1", True, "N1"), ("3", True, "S2"), ("4", True, None)]


def test_sheets_come_back_as_one_long_grid(spark):
    head = ["code", "name", "unit", "measure", "202401", "note", "202402"]
    rows = [(1, 1, head), (1, 2, ["sub"]), (1, 3, [" p ", "n", "u", "sold ", "1,200", "x", " -3.5 "]), (1, 3, [" p ", "n", "u", "sold ", "1,200", "x", " -3.5 "]),
            (1, 4, [None, None, None, "left", "=A1", "y", " "]), (1, 5, ["t", "", "", " "]), (1, 6, ["t", "", "", "total", "9", "", "9"])]
    values, rejects = grids.import_sheets(spark.createDataFrame(rows, tables.SCHEMAS["planning_sheets"]))
    assert sorted((r.row_no, r["product"], r.measure, r.month.month, r.value) for r in values.collect()) == [(3, "p", "sold", 1, 1200), (3, "p", "sold", 2, -3.5)]
    assert [(r.row_no, r.text) for r in rejects.collect()] == [(4, "=A1")]


def test_longest_listed_word_counts_once_per_answer(spark):
    lists = listed(spark, ("word", "A", "", "x"), ("word", "A", "", "x"), ("word", "aB", "", "y"), ("word", "c+", "", "z"),
                   ("word", "d", "other", "z"), ("sku", "d", "", "z"))
    spring, summer, winter = dt.datetime(2024, 5, 1), dt.datetime(2024, 7, 1), dt.datetime(2024, 12, 31)
    answers = [(1, "q", None, "ab d", spring, spring), (1, "q", None, "ab d", spring, spring), (2, "q", None, "a, A C+", spring, spring),
               (3, "q", None, "xaby a", summer, summer), (4, "q", None, " ", summer, summer), (5, "q", None, None, summer, summer),
               (6, "q", None, "a", winter, winter), (7, "p", None, "d", spring, spring)]
    got = survey.term_trends(spark.createDataFrame(answers, tables.SCHEMAS["survey_answers"]), lists).collect()
    assert {(r.question_id, r.quarter.month, r.word): (r.pos, r.answers, r.share, r.change) for r in got} == {
        ("q", 4, "A"): ("x", 1, 0.5, 0.5), ("q", 4, "aB"): ("y", 1, 0.5, 0.5), ("q", 4, "c+"): ("z", 1, 0.5, 0.5),
        ("q", 7, "A"): ("x", 1, 1, 0.5), ("q", 7, "aB"): ("y", 1, 1, 0.5), ("q", 10, "A"): ("x", 1, 1, 0)}


def test_backtest_agrees_with_scores_of_each_date(spark):
    first = dt.date(2022, 1, 1)
    rows = [(f"c{k % 40}", first + dt.timedelta(days=(k * k * 7 + k) % 500), D(1), D(1), "web") for k in range(160)]
    lines = spark.createDataFrame(rows, "phone string, order_date date, amount decimal(18,3), quantity decimal(18,3), channel string")
    dates = (dt.date(2022, 4, 1), dt.date(2023, 1, 1))
    want = {}
    for date in dates:
        buyers = {p for p, day, *_ in rows if date <= day < date + dt.timedelta(days=120)}
        for r in repurchase.bgnbd_scores(customers.rfm(lines, assess=date)).collect():
            want.setdefault((date, min(int(r.score * 10), 9)), []).append((r.score, r.phone in buyers))
    got = repurchase.repurchase_backtest(lines, dates).collect()
    assert {(r.assess_date, r.band): (r.customers, r.buyers) for r in got} == {k: (len(v), sum(b for _, b in v)) for k, v in want.items()}
    for r in got:
        scores = [s for s, _ in want[r.assess_date, r.band]]
        assert r.expected == pytest.approx(sum(scores) / len(scores)) and r.actual == r.buyers / r.customers


def test_words_of_customers_who_buy_again(spark):
    lists = listed(spark, ("word", "Good", "", "x"), ("word", "bad", "", "y"))
    day = dt.datetime(2024, 1, 10, 23)
    said = [(1, 1, "good, good", day), (1, 1, "good, good", day), (2, 2, "bad", day), (3, 2, "GOOD", day), (4, 3, "good", day),
            (5, None, "good", day), (6, 1, "bad", dt.datetime(2024, 3, 3)), (7, 1, "neither", day), (8, 4, "bad", day)]
    answers = spark.createDataFrame([(k, "q", m, t, at, at) for k, m, t, at in said], tables.SCHEMAS["survey_answers"])
    members = spark.createDataFrame([(1, "p1"), (2, "p2"), (3, "p3"), (4, None)], "member_id long, phone string")
    lines = spark.createDataFrame([("p1", dt.date(2024, 1, 10)), ("p1", dt.date(2024, 5, 9)), ("p2", dt.date(2023, 1, 1)),
                                   ("p2", dt.date(2024, 5, 10)), ("p3", dt.date(2024, 1, 11))], "phone string, order_date date")
    got = survey.word_repurchase(answers, lists, members, lines).collect()
    assert {r.word: tuple(r)[2:] for r in got} == {"Good": (2, 1, 0.5, 0.5, 1.0), "bad": (1, 0, 0.0, 0.5, 0.0)}


def test_plans_beside_what_happened(spark, tmp_path):
    may, web = dt.date(2024, 5, 7), dt.datetime(2024, 5, 7)
    rows = {
        "products": [{"sku": "p", "dept_code": "1"}, {"sku": "q", "dept_code": "2"}],
        "stock_moves": [{"sku": "p", "move_date": may, "doc_type": t, "direction": s, "qty": D(q)} for t, s, q in (("PO", 1, 9), ("PR", -1, 2), ("SO", -1, 5))],
        "pos_lines": [{"sale_date": may, "store_code": "s", "till_no": "t", "txn_no": n, "line_no": 1, "sku": k, "qty": D(q)}
                      for n, k, q in (("1", "p", 3), ("1", "p", 3), ("2", "q", -1), ("3", "q", 50))],
        "void_records": [{"channel": "pos", "sale_date": may, "store_code": "s", "till_no": "t", "txn_no": "3", "voided_at": web}],
        "web_orders": [{"order_no": "o", "order_type": "SO", "order_date": may, "confirmed": "Y "}],
        "web_order_lines": [{"order_no": "o", "order_type": "SO", "line_no": 1, "sku": "q", "qty": D(4), "qty_extra": D(1)}],
        "transfer_lines": [{"doc_type": t, "doc_date": may, "confirmed": "y", "sku": k, "from_wh": a, "to_wh": b, "qty": D(q)} for t, k, a, b, q in (
            ("TF", "p", "AAA1", "AAA2", 8), ("TB", "p", "AAA2", "HQ90", 3), ("TF", "p", "AAA2", "AAA1", 70), ("TF", "q", "HQ90", "AAA1", 6), ("TB", "q", "AAA2", "AAA1", 9))],
    }
    for name, found in rows.items():
        schema = tables.SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in found], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    start = may.replace(day=1)
    cells = [("p", "Factory order", 10.0), ("p / q/p", "Store sales", 2.5), ("q", "Web sales", 5.0), ("p", "Web sales", 1.0), ("p/q", "Sent to others", 0.0), (None, "Web sales", 1.0)]
    planned = spark.createDataFrame([(1, k, p, m, start, v) for k, (p, m, v) in enumerate(cells)] + [(1, 9, "p", "Web sales", dt.date(2024, 7, 1), 1.0)],
                                    "sheet_id long, row_no int, product string, measure string, month date, value double")
    got = planning.plan_vs_actual(planned, planning.monthly_actuals(tables.Sources(spark, str(tmp_path)))).orderBy("row_no").collect()
    assert [(r.actual, r.difference) for r in got] == [(7, 3), (2, 0.5), (5, 0), (0, 1), (11, -11), (None, None)]
