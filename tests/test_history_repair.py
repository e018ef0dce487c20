"""Repairs of stored history write only what differs, and leave everything else as it is."""

import pytest
from pyspark.sql import functions as F

from arlake.operators import quality
from arlake.plans import jobs, loads, warehouse
from arlake.plans.store import Store, month_of
from tests.builders import D, line, lines_df


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def smallest(data_dir):
    return f"{data_dir}/sf0.001"


def test_differences_are_counted_in_each_month(spark):
    may, june = D(2026, 5, 3), D(2026, 6, 3)
    stored = lines_df(spark, [line("same", clearing_date=may), line("moved", clearing_date=may), line("gone", clearing_date=june), line("value", clearing_date=june, text="x"), line("undated")])
    # The text of one line has moved to another column.
    current = lines_df(spark, [line("same", clearing_date=may), line("moved", clearing_date=june), line("value", clearing_date=june, ref_doc="x"), line("undated")])
    key = ["company", "customer_id", "fiscal_year", "doc_id", "line_no"]
    found = {r.month: tuple(r)[1:] for r in quality.differences_by_month(stored, current, key, "clearing_date").collect()}
    assert found == {D(2026, 5, 1): (2, 1, 0, 1, 0, True), D(2026, 6, 1): (2, 2, 1, 1, 1, True), None: (1, 1, 0, 0, 0, False)}


def test_a_repair_rewrites_only_months_that_differ(spark, smallest):
    store = Store.fresh(spark, "repair-test")
    truth = jobs.clean_cleared_items(spark, smallest)
    store.write_parts("cleared_history", truth.where("clearing_date is null or clearing_date not between '2026-05-01' and '2026-05-20'"), month_of("clearing_date"))
    before = store.parts("cleared_history")
    found = warehouse.missed_history_repair(spark, smallest, store)
    assert [r.month for r in found.where("rewritten").collect()] == [D(2026, 5, 1)]
    assert found.where("stored_lines + added - removed <> current_lines").count() == 0
    after = store.parts("cleared_history")
    assert {part for part in after if after[part] != before.get(part)} == {"2026-05"}
    assert _rows(store.read("cleared_history").select(*truth.columns)) == _rows(truth)
    assert warehouse.missed_history_repair(spark, smallest, store).where("rewritten").count() == 0
    assert store.parts("cleared_history") == after


def test_a_payment_cleared_anew_keeps_only_its_new_links(spark, smallest):
    links = loads.payment_application_load(spark, smallest)
    store = Store.fresh(spark, "links-test")
    # An old link, made up for the test, of a payment that the window cleared anew.
    stale = links.where("clearing_date between '2026-07-01' and '2026-07-31'").orderBy("pay_doc", "inv_doc").limit(1).withColumn(
        "clearing_date", F.lit(D(2025, 3, 3))).withColumn("inv_doc", F.lit("old"))
    assert stale.count() == 1
    store.write_parts("links", links.unionByName(stale), month_of("clearing_date"))
    assert _rows(warehouse.link_window_restate(spark, smallest, store=store)) == _rows(links)
    parts = store.parts("links")
    assert _rows(warehouse.link_window_restate(spark, smallest, store=store)) == _rows(links) and store.parts("links") == parts


def test_a_backfill_leaves_the_days_of_the_daily_window(spark, smallest):
    store = Store.fresh(spark, "backfill-test")
    stop = D(2026, 6, 15)
    # Stored rows made up for the test: one to be replaced, one that belongs to the daily window.
    own = lines_df(spark, [line("old", clearing_date=D(2026, 6, 14)), line("window", clearing_date=stop)])
    store.write_parts("cleared_items", own, month_of("clearing_date"))
    for _ in range(2):
        out = warehouse.cleared_history_backfill(spark, smallest, D(2026, 1, 1), stop, store)
        items = store.read("cleared_items")
        assert [r.doc_id for r in items.where(F.col("clearing_date") >= F.lit(stop)).collect()] == ["window"]
        assert out.where("doc_id = 'old'").isEmpty() and out.count() == items.count() - 1 > 0
    assert {"raw_cleared_lines", "raw_doc_headers", "raw_bank_lines", "doc_headers", "bank_lines"} <= {table for table, _ in store._current()}
    assert store.read("raw_bank_lines").count() == store.read("bank_lines").count() > 0
