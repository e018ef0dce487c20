"""Loads: what they write reads back exactly, reruns are idempotent, the run log is complete."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arlake.functions.columns import latest_per_key
from arlake.plans import jobs, loads
from arlake.plans.context import Ledger
from arlake.plans.store import Store, merge_window, month_of
from arlake.operators import maintain
from arlake.sources.schemas import RAW_KEYS
from tests.builders import D


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_raw_load_round_trip_and_rerun(spark, sf001):
    store = Store.fresh(spark, "raw-test")
    L = Ledger.of(spark, sf001)
    summary = loads.raw_daily_load(spark, sf001, store).collect()
    assert all(r.failures == 0 for r in summary) and len(summary) >= 12
    assert _rows(store.read("open_lines")) == _rows(L.raw.open_lines)
    assert _rows(store.read("cleared_lines")) == _rows(maintain.replay_cleared_pulls(
        L.raw.cleared_lines))
    first = {t: _rows(store.read(t)) for t in ("bank_open", "bank_cleared", "doc_headers", "cleared_lines")}
    newest = latest_per_key(L.raw.bank_lines.where(F.trim("MANDT") == L.rules.client), RAW_KEYS["bank_lines"])
    assert len(first["bank_cleared"]) > 0 and sorted(first["bank_open"] + first["bank_cleared"], key=repr) == _rows(newest)
    old = store.parts("cleared_lines")
    loads.raw_daily_load(spark, sf001, store)
    assert {t: _rows(store.read(t)) for t in first} == first and store.parts("cleared_lines") == old
    assert _rows(store.read("open_lines")) == _rows(L.raw.open_lines)


def test_cleansed_load_matches_jobs_and_is_idempotent(spark, sf001):
    store = Store.fresh(spark, "silver-test")
    loads.cleansed_daily_load(spark, sf001, store)
    evicted = _rows(jobs.evict_reopened(spark, sf001))
    assert _rows(store.read("cleared_items")) == evicted
    assert _rows(store.read("customers")) == _rows(jobs.clean_customers(spark, sf001))
    tables = {t: _rows(store.read(t)) for t in ("headers", "bank")}
    assert tables == {"headers": _rows(jobs.clean_doc_headers(spark, sf001)), "bank": _rows(jobs.clean_bank_lines(spark, sf001))}
    old = store.parts("headers")
    loads.cleansed_daily_load(spark, sf001, store)
    assert _rows(store.read("cleared_items")) == evicted and {t: _rows(store.read(t)) for t in tables} == tables
    window = f"{Ledger.of(spark, sf001).window_start:%Y-%m}"
    assert {part for part in old if store.parts("headers")[part] != old[part]} <= {part for part in old if part >= window}


def test_a_merge_changes_some_columns_and_writes_only_touched_months(spark):
    store = Store.fresh(spark, "window-test")
    schema, month = "id string, day date, kept int, changed int", month_of("day")

    def merge(rows):
        merge_window(store, "t", spark.createDataFrame(rows, schema), ["id"], ["day", "changed"], month)

    merge([("a", D(2026, 1, 5), 1, 1), ("b", D(2026, 2, 5), 1, 1), ("c", None, 1, 1)])
    old = store.parts("t")
    merge([("a", D(2026, 3, 1), 2, 2), ("d", D(2026, 3, 2), 2, None)])
    assert _rows(store.read("t")) == [("a", D(2026, 3, 1), 1, 2), ("b", D(2026, 2, 5), 1, 1), ("c", None, 1, 1), ("d", D(2026, 3, 2), 2, None)]
    now = store.parts("t")
    assert set(now) == {"", "2026-02", "2026-03", "none"} and now["2026-02"] == old["2026-02"] and now["none"] == old["none"]
    merge([])
    assert store.parts("t") == now


def test_dimension_load_rerun_adds_nothing(spark, sf001):
    store = Store.fresh(spark, "gold-test")
    loads.dimensions_daily_load(spark, sf001, store)
    first = {t: _rows(store.read(t)) for t in ("commercial_history", "credit_history",
                                                 "customers", "collectors")}
    loads.dimensions_daily_load(spark, sf001, store)
    for table, rows in first.items():
        assert _rows(store.read(table)) == rows, table
    hist = store.read("commercial_history").select("version_key", "customer_id", "hash")
    assert _rows(hist) == _rows(jobs.profile_history_scd2(spark, sf001).select(
        "version_key", "customer_id", "hash"))


def test_views_refresh_writes_the_marts(spark, sf001):
    store = Store.fresh(spark, "bi-test")
    out = {r.view: r for r in loads.reporting_views_refresh(spark, sf001, store).collect()}
    assert set(out) == {"calendar", "customers", "payments", "invoices", "open_credits", "links",
                        "collectors", "buckets", "segments", "daily_budget"}
    assert all(r.status == "OK" for r in out.values())
    assert _rows(store.read("payments")) == _rows(jobs.payments_mart(spark, sf001))
    assert out["links"].rows == jobs.application_mart(spark, sf001).count()
    budget_months = store.read("calendar").where(F.col("has_budget")).select("month_start")
    assert budget_months.distinct().count() == 1


def test_load_history_counts_every_step(spark, sf001):
    h = jobs.load_history(spark, sf001).collect()
    assert h and all(r.runs == 1 and r.failures == 0 and r.rows is not None for r in h)
    log = maintain.RunLog("example")
    try:
        log.step("failing step", lambda: 1 / 0)
    except RuntimeError:
        pass
    log.step("ok step", lambda: 3)
    out = {r.step: r for r in maintain.load_history(log.to_df(spark)).collect()}
    assert out["failing step"].failures == 1 and out["ok step"].rows == 3


def test_readers_see_all_tables_of_a_load_or_none(spark):
    store = Store.fresh(spark, "publication-test")
    store.write("a", spark.range(1))
    reader = Store(spark, store.root)
    with store.publication():
        store.write("a", spark.range(2))
        store.write("b", spark.range(3))
        assert store.read("a").count() == 2 and reader.read("a").count() == 1 and reader.read("b") is None
    assert (reader.read("a").count(), reader.read("b").count()) == (2, 3)
    with pytest.raises(ZeroDivisionError), store.publication():
        store.write("a", spark.range(9))
        1 / 0
    assert reader.read("a").count() == store.read("a").count() == 2


def test_a_failed_read_is_not_an_empty_store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    assert store.read("a") is None
    store.write("a", spark.range(1))
    for part in (tmp_path / "store" / "_published").glob("*/part-*"):
        part.write_text("")  # made-up damage
    with pytest.raises(Exception):
        store.read("a")


def test_stored_log_counts_runs_and_failures(spark, sf001):
    store = Store.fresh(spark, "log-test")
    for fails in (False, True):
        try:
            with loads._run(store, "example") as log:
                log.step("step", lambda: 1 // (0 if fails else 1))
        except RuntimeError:
            assert fails
    row = jobs.load_history(spark, sf001, store).first()
    assert (row.process, row.step, row.runs, row.failures) == ("example", "step", 2, 1)


def test_payment_cleared_anew_loses_its_old_links(spark):
    columns = "company string, pay_year int, pay_doc string, pay_line int, inv_doc string, clearing_date date"
    may, june = dt.date(2026, 5, 3), dt.date(2026, 6, 9)
    stored = spark.createDataFrame([("A", 2026, "P1", 1, "I1", may), ("A", 2026, "P2", 1, "I3", may),
                                    ("A", 2026, "P3", 1, "I4", may)], columns)
    links = spark.createDataFrame([("A", 2026, "P1", 1, "I2", june)], columns)
    arriving = spark.createDataFrame([("A", 2026, "P1", 1), ("A", 2026, "P3", 1)],
                                     "company string, fiscal_year int, doc_id string, line_no int")
    out = maintain.restate_links(stored, links, arriving, dt.date(2026, 6, 1), dt.date(2026, 7, 1))
    assert sorted((r.pay_doc, r.inv_doc) for r in out.collect()) == [("P1", "I2"), ("P2", "I3")]


def test_budget_run_refuses_a_changed_cutoff_unless_forced(spark, sf001):
    from arlake.operators.forecast import BudgetRefused
    store = Store.fresh(spark, "budget-test")
    first = loads.monthly_budget_run(spark, sf001, store=store).first()
    other = first.cutoff + dt.timedelta(days=1)
    with pytest.raises(BudgetRefused):
        loads.monthly_budget_run(spark, sf001, cutoff=other, store=store)
    again = loads.monthly_budget_run(spark, sf001, cutoff=other, force=True, store=store).first()
    assert again.cutoff == other
    assert store.read("daily_budget").where(F.col("cutoff") == other).count() > 0
