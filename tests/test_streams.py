"""Streams delivered in several batches, stopped and restarted, must end with
exactly the rows of a one-shot computation."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfline.plans.sql import reference_sql
from shelfline.sources.tables import read_stream
from shelfline.streaming import answers, order_headers, store_totals
from tests import oracle


def root_of(sf):
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{sf}"


def land_in_batches(table, name, folder, parts):
    """Write ``table`` sorted by load time into ``parts`` files; returns their paths."""
    rows = table.sort_by([("loaded_at", "ascending")])
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/{name}-{i:03d}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture
def landing():
    return tempfile.mkdtemp(prefix="shelfline-landing-")


def scratch(spark, name):
    return tempfile.mkdtemp(prefix=f"shelfline-{name}-")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_clean_answers_exactly_once_across_restarts(spark, landing, sf):
    src = pq.read_table(f"{root_of(sf)}/survey_answers.parquet")
    land_in_batches(src, "survey_answers", landing, 3)
    out = scratch(spark, "answers")
    sink, ckpt = f"{out}/sink", f"{out}/ckpt"
    first = read_stream(spark, landing, "survey_answers", max_files_per_trigger=1)
    answers.deliver_clean_answers(first, sink, ckpt)
    # A later load repeats answers already delivered; they must be skipped.
    pq.write_table(src.slice(0, max(1, src.num_rows // 4)), f"{landing}/survey_answers-900.parquet")
    again = read_stream(spark, landing, "survey_answers", max_files_per_trigger=1)
    got = answers.deliver_clean_answers(again, sink, ckpt)
    # An empty load writes nothing.
    pq.write_table(src.slice(0, 0), f"{landing}/survey_answers-901.parquet")
    before = set(os.listdir(sink))
    answers.deliver_clean_answers(read_stream(spark, landing, "survey_answers"), sink, ckpt)
    assert set(os.listdir(sink)) == before
    oracle.assert_same(got, oracle.duck(root_of(sf)), reference_sql("survey_text_clean"))


def test_store_totals_late_and_repeated_lines(spark, landing):
    src = pq.read_table(f"{root_of('sf0.01')}/pos_lines.parquet")
    land_in_batches(src, "pos_lines", landing, 3)
    out = scratch(spark, "totals")
    lines, totals, ckpt = f"{out}/lines", f"{out}/totals", f"{out}/ckpt"
    store_totals.stream_store_totals(read_stream(spark, landing, "pos_lines", 1), lines, totals, ckpt)
    # Old lines arrive again in a later load: they must count once.
    old = src.filter(pc.less(src["sale_date"], pc.min(src["sale_date"]).as_py().replace(month=3)))
    pq.write_table(old, f"{landing}/pos_lines-900.parquet")
    got = store_totals.stream_store_totals(read_stream(spark, landing, "pos_lines", 1),
                                           lines, totals, ckpt)
    oracle.assert_same(got, oracle.duck(root_of("sf0.01")), reference_sql("store_daily_totals"))


LATEST_HEADERS = """
SELECT order_no, order_type, max(loaded_at) AS loaded_at
FROM web_orders GROUP BY order_no, order_type
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_header_upsert_keeps_latest_version(spark, landing, sf):
    src = pq.read_table(f"{root_of(sf)}/web_orders.parquet")
    paths = land_in_batches(src, "web_orders", landing, 4)
    out = scratch(spark, "headers")
    path, ckpt = f"{out}/table", f"{out}/ckpt"
    got = order_headers.stream_headers(read_stream(spark, landing, "web_orders", 1), path, ckpt)
    con = oracle.duck(root_of(sf))
    oracle.assert_same(got.select("order_no", "order_type", "loaded_at"), con, LATEST_HEADERS)
    # Every kept row is a real version of its key.
    full = oracle.rows_of_spark(got)[1]
    source = oracle.rows_of_sql(con, "SELECT * FROM web_orders", got.columns)
    assert not (full - source)
    # Merging a batch again changes nothing.
    order_headers.merge_headers(spark.read.parquet(paths[1]), path)
    assert oracle.rows_of_spark(order_headers.current_headers(spark, path))[1] == full


def test_store_history_lookup_reads_only_touched_months(spark, capsys):
    """The lines of a batch's dates come back exactly, from their month folders only."""
    import datetime as dt
    from decimal import Decimal

    from pyspark.sql import functions as F

    lines = f"{scratch(spark, 'history')}/lines"
    dates = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    one = Decimal("1.000")
    rows = [(d, "S1", "T1", f"X{i}", 1, one, one) for i, d in enumerate(dates)]
    stored = spark.createDataFrame(
        rows + [(None, "S1", "T1", "X9", 1, one, one)],
        "sale_date date, store_code string, till_no string, txn_no string, line_no int, "
        "qty decimal(18,3), amount decimal(18,3)")
    (stored.withColumn("sale_month", F.trunc("sale_date", "month"))
     .write.partitionBy("sale_month").parquet(f"{lines}/batch_id=0"))
    writer = store_totals.StoreDayTotals(lines, f"{lines}-totals")
    days = spark.createDataFrame([(dt.date(2024, 2, 29),), (None,)], "sale_date date")
    got = writer.touching(writer.stored_lines(spark), days)
    assert [r.txn_no for r in got.collect()] == ["X2"]
    got.explain("formatted")
    plan = capsys.readouterr().out
    filters = [ln for ln in plan.splitlines() if ln.startswith("PartitionFilters")]
    assert filters and "2024-02-01" in filters[0]
