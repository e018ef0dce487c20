"""Daily, monthly and recovery loads.

A load writes each table it owns through a :class:`~arlake.plans.store.Store`
(new version, then pointer) and records one run-log row per step. The
returned DataFrame is the load's headline table or its step summary.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arlake.functions.columns import latest_per_key, ymd_date
from arlake.operators import application as app
from arlake.operators import cleanse, dimensions as dims, forecast as fc, maintain, marts, quality
from arlake.plans.budget import Budget
from arlake.plans.context import Ledger, add_months
from arlake.plans.store import Store, merge_window, month_of
from arlake.sources.schemas import RAW_KEYS, RAW_SCHEMAS

MASTER_TABLES = ["customer_master", "sales_areas", "partner_roles", "credit_master",
                 "company_codes", "dunning_areas", "employees", "route_names"]
HEADER_KEY = ["MANDT", "BUKRS", "BELNR", "GJAHR"]


def _write(log: maintain.RunLog, store: Store, table: str, df: DataFrame,
           partition_by: list[str] | None = None) -> DataFrame:
    holder = {}

    def action():
        holder["df"] = store.write(table, df, partition_by)
        return holder["df"].count()

    log.step(f"write {table}", action)
    return holder["df"]


@contextmanager
def _run(store: Store, process: str) -> Iterator[maintain.RunLog]:
    """One run: its tables are published together at the end, its log is stored even if it fails."""
    log = maintain.RunLog(process)
    try:
        with store.publication():
            yield log
    finally:
        store.append_log(log.to_df(store.spark))


def _summary(spark: SparkSession, log: maintain.RunLog) -> DataFrame:
    return maintain.load_history(log.to_df(spark))


# ------------------------------------------------------------------ raw layer

def _merge(log: maintain.RunLog, store: Store, table: str, arriving: DataFrame, keys: list[str], mutable: list[str], day: Column) -> None:
    log.step(f"write {table}", lambda: merge_window(store, table, arriving, keys, mutable, month_of(day)).count())


def raw_load(L: Ledger, store: Store, log: maintain.RunLog) -> None:
    """Replace masters and open lines; merge the other extracts into what is stored, by month.

    An empty store takes the whole history. Later runs take the pulls of
    cleared lines since the last one, headers posted and bank lines cleared
    since the window began. Stored rows that no longer arrive stay. A bank line
    that is opened again is in both bank tables; the newer row counts.
    """
    raw, start = L.raw, F.lit(L.window_start.strftime("%Y%m%d"))
    for name in MASTER_TABLES + ["open_lines"]:
        _write(log, store, name, maintain.full_refresh(getattr(raw, name), RAW_SCHEMAS[name]))

    pulls, known = raw.cleared_lines, store.read("cleared_lines")
    last = None if known is None else known.agg(F.max("EXTRACTED_AT")).first()[0]
    if last is not None:
        pulls = pulls.where(F.col("EXTRACTED_AT") > F.lit(last).cast("timestamp_ntz"))
    _merge(log, store, "cleared_lines", maintain.replay_cleared_pulls(pulls), RAW_KEYS["cleared_lines"], maintain.CLEARED_MUTABLE, ymd_date("AUGDT"))

    headers = raw.doc_headers if store.read("doc_headers") is None else raw.doc_headers.where(F.col("BUDAT") >= start)
    _merge(log, store, "doc_headers", latest_per_key(headers, HEADER_KEY), HEADER_KEY,
           ["STBLG", "STJAH", "STGRD", "XREVERSAL", "EXTRACTED_AT"], ymd_date("BUDAT"))

    stored_bank = store.read("bank_open")
    bank = (maintain.bank_split_refresh(raw.bank_lines, L.rules) if stored_bank is None
            else maintain.split_refresh(stored_bank, raw.bank_lines, L.window_start, L.rules))
    _write(log, store, "bank_open", bank)
    cleared = maintain.cleared_bank_lines(raw.bank_lines, L.rules)
    if store.read("bank_cleared") is not None:
        cleared = cleared.where(F.col("AUGDT") >= start)
    _merge(log, store, "bank_cleared", cleared, RAW_KEYS["bank_lines"], maintain.BANK_CLEARED_MUTABLE, ymd_date("AUGDT"))


def raw_daily_load(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Raw layer: masters and open items replaced, cleared items, headers and bank lines merged."""
    store = store or Store.fresh(spark, "raw")
    with _run(store, "raw_daily_load") as log:
        raw_load(Ledger.of(spark, base), store, log)
    return _summary(spark, log)


# ------------------------------------------------------------------ cleansed layer

def cleansed_load(L: Ledger, store: Store, log: maintain.RunLog) -> None:
    for name in ["customers", "partner_roles", "credit", "sales_areas", "company_codes",
                 "dunning", "employees", "open_items"]:
        _write(log, store, name, getattr(L, name))
    start = F.lit(L.window_start)
    headers = L.headers if store.read("headers") is None else L.headers.where(F.col("posting_date") >= start)
    _merge(log, store, "headers", headers, ["company", "fiscal_year", "doc_id"],
           ["reversal_doc", "reversal_year", "reversal_reason", "reversal_indicator", "header_text"], F.col("posting_date"))
    bank = L.bank if store.read("bank") is None else L.bank.where((F.col("posting_date") >= start) | (F.col("clearing_date") >= start))
    _merge(log, store, "bank", bank, ["company", "gl_account", "fiscal_year", "doc_id", "line_no"],
           ["clearing_date", "clearing_doc", "clearing_year", "is_cleared", "assignment", "text"], F.col("posting_date"))
    window = cleanse.clean_cleared_items(L.raw.cleared_lines, L.window_start, L.rules)
    stored = store.read("cleared_items")
    if stored is None:
        state = L.cleared
    else:
        mutable = ["clearing_date", "clearing_doc", "clearing_year", "posting_key", "text",
                   "ref_doc", "ref_year", "ref_line", "amount", "due_date", "term_days",
                   "dunning_level"]
        state = maintain.window_upsert(stored, window, cleanse.LINE_KEY, mutable)
    current = cleanse.evict_reopened(state, L.open_items)
    log.step("write cleared_items", lambda: store.write_parts("cleared_items", current, month_of("clearing_date")).count())


def cleansed_daily_load(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Cleansed layer: typed tables; cleared items, headers and bank lines merged on the window; reopened lines evicted."""
    store = store or Store.fresh(spark, "silver")
    with _run(store, "cleansed_daily_load") as log:
        cleansed_load(Ledger.of(spark, base), store, log)
    return _summary(spark, log)


# ------------------------------------------------------------------ dimensions

def dimensions_daily_load(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Calendar, employees, customers (type 1), commercial and credit history (type 2), collectors."""
    L = Ledger.of(spark, base)
    store = store or Store.fresh(spark, "gold")
    with _run(store, "dimensions_daily_load") as log:
        _write(log, store, "calendar", L.calendar.join(L.business, "day"))
        _write(log, store, "employees", dims.scd1_upsert(store.read("employees"), L.employees,
                                                         ["employee_id"]))
        _write(log, store, "customers", dims.scd1_upsert(
            store.read("customers"), dims.customer_dimension(L.customers, L.customer_types),
            ["customer_id"]))
        for name, snap, tracked in [("commercial_history", L.representative, dims.COMMERCIAL_TRACKED),
                                    ("credit_history", L.credit_profile, dims.CREDIT_TRACKED)]:
            _write(log, store, name, dims.scd2_apply(store.read(name), snap, tracked, L.as_of,
                                                     L.history_start))
        _write(log, store, "collectors", dims.classify_collectors(
            store.read("credit_history"), store.read("collectors"), L.rules))
        flags = quality.ambiguous_customers(L.status)
        _write(log, store, "ambiguous_customers", flags)
    return _summary(spark, log)


# ------------------------------------------------------------------ payment application

def application_load(L: Ledger, store: Store, log: maintain.RunLog, start: dt.date | None,
                     end: dt.date | None, derive: bool = True, undated: bool = False) -> DataFrame:
    """One run of payment application over a clearing window, restating stored facts.

    With ``derive`` off only payments and the bridge are restated; a backfill
    derives paid dates and unapplied reasons once, after its last period.
    """
    full = start is None and end is None
    if full:
        payments, bridge_w = L.payments, L.bridge
    else:
        payments = L._keep(L.net_payments(start, end, undated))
        bridge_w = app.bridge(*L.links(payments))
    stored_pay = store.read("payments")
    pay_state = maintain.restate_window(stored_pay, payments, L.open_payments, start, end,
                                        undated=undated)
    pay_state = _write(log, store, "payments", pay_state)
    key = cleanse.LINE_KEY
    arriving = payments.select(*key).union(L.open_payments.select(*key))
    bridge = maintain.restate_links(store.read("bridge"), bridge_w, arriving, start, end, undated)
    bridge = _write(log, store, "bridge", bridge)
    if not derive:
        return bridge
    cleared_pay = pay_state.join(L.open_payments.select(*cleanse.LINE_KEY), cleanse.LINE_KEY,
                                 "left_anti")
    facts = L.invoice_facts if full else app.effective_payment(L.invoices, bridge, cleared_pay)
    _write(log, store, "invoices", facts)
    unapplied = L.unapplied if full else app.unapplied_payments(
        cleared_pay, L.open_payments, bridge, L.hops, L.guard, L.invoices, L.headers)
    unapplied = _write(log, store, "unapplied", unapplied)
    checks = quality.application_invariants(cleared_pay, bridge, unapplied)
    counts = checks.select("in_both", "in_neither", "unexplained").first()
    for name, count in counts.asDict().items():
        log.step(f"invariant {name}", lambda count=count: int(count))
    return bridge


def payment_application_load(spark: SparkSession, base: str, start: dt.date | None = None,
                             end: dt.date | None = None, store: Store | None = None) -> DataFrame:
    """Payments, invoices, bridge, paid dates and unapplied reasons for a clearing window."""
    store = store or Store.fresh(spark, "gold")
    L = Ledger.of(spark, base).with_history(store)
    with _run(store, "payment_application_load") as log:
        if start is None and end is None:
            L.prepare(until="unapplied")
        bridge = application_load(L, store, log, start, end)
    return bridge.select(*app.BRIDGE_COLUMNS)


def application_history_backfill(spark: SparkSession, base: str, start: dt.date | None = None,
                                 months_per_period: int = 12,
                                 store: Store | None = None) -> DataFrame:
    """Rebuild the application facts period by period from ``start``; equals one full rebuild."""
    L = Ledger.of(spark, base)
    store = store or Store.fresh(spark, "gold")
    with _run(store, "application_history_backfill") as log:
        L.prepare(until="invoices")  # all invoices exist before any link
        period = (start or L.history_start).replace(day=1)
        stop = L.as_of + dt.timedelta(days=1)
        bridge = None
        while period < stop:
            end = min(add_months(period, months_per_period), stop)
            last = end >= stop
            bridge = application_load(L, store, log, period, end, derive=last, undated=last)
            period = end
        recon = quality.reconcile_layers(L.raw.cleared_lines, L.cleared, L.rules)
        log.step("reconcile", lambda: recon.where(F.col("verdict") != "OK").count())
    return bridge.select(*app.BRIDGE_COLUMNS)


# ------------------------------------------------------------------ budget

def publish(budget: Budget, store: Store, force: bool = False,
            log: maintain.RunLog | None = None) -> DataFrame:
    """Replace the month in the segment and daily budget tables, after the guards pass."""
    if log is None:
        with _run(store, "publish_budget") as log:
            return publish(budget, store, force, log)
    new_daily = budget.daily
    stored_daily = store.read("daily_budget")
    fc.check_publishable(new_daily, stored_daily, budget.collectors, budget.month,
                         budget.month_end, force)
    seg_cols = budget.segments.columns
    stored_seg = store.read("segment_budget")
    seg_state = budget.segments if stored_seg is None else stored_seg.where(
        F.col("month_start") != F.lit(budget.month)).select(*seg_cols).unionByName(
        budget.segments)
    _write(log, store, "segment_budget", seg_state)
    daily = _write(log, store, "daily_budget",
                   fc.publish_budget(stored_daily, new_daily, budget.month))
    summary, stored_summary = budget.summary(), store.read("budget_summary")
    if stored_summary is not None:
        summary = stored_summary.where(F.col("month_start") != F.lit(budget.month)).select(
            *summary.columns).unionByName(summary)
    _write(log, store, "budget_summary", summary)
    return daily


def monthly_budget_run(spark: SparkSession, base: str, month: dt.date | None = None,
                       cutoff: dt.date | None = None, force: bool = False,
                       store: Store | None = None) -> DataFrame:
    """Resolve the cut-off, refresh collectors, calibrate, build and publish; return the summary."""
    L = Ledger.of(spark, base)
    store = store or Store.fresh(spark, "budget")
    with _run(store, "monthly_budget_run") as log:
        reviewed = _write(log, store, "collectors", dims.classify_collectors(
            L.credit_history, store.read("collectors"), L.rules))
        budget = Budget(L, month, override=cutoff, collectors=reviewed).prepare()
        publish(budget, store, force, log)
    return store.read("budget_summary").where(F.col("month_start") == F.lit(budget.month))


def reporting_views_refresh(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Publish the reporting marts; returns rows written per view."""
    L = Ledger.of(spark, base)
    store = store or Store.fresh(spark, "bi")
    with _run(store, "reporting_views_refresh") as log:
        budget = Budget.of(L).prepare()
        views = {
            "calendar": marts.calendar_mart(L.calendar, L.business, L.as_of,
                                            budget.daily.select("month_start")),
            "customers": marts.customer_mart(L.customer_types),
            "payments": marts.payments_mart(L.payments, L.open_payments, L.unapplied,
                                            L.commercial_history, L.credit_history, L.as_of, L.rules),
            "invoices": marts.invoices_mart(L.invoice_facts, L.commercial_history, L.as_of, L.rules),
            "open_credits": marts.open_credits_mart(L.open_items, L.scope, L.commercial_history,
                                                    L.as_of),
            "links": marts.application_mart(L.bridge, L.as_of, L.rules),
            "collectors": L.collectors,
            "buckets": spark.createDataFrame([(b, i + 1) for i, b in enumerate(fc.BUCKETS)],
                                             "bucket string, sort_order int"),
            "segments": budget.segments,
            "daily_budget": budget.daily,
        }
        for name, df in views.items():
            _write(log, store, name, df)
    return log.to_df(spark).select(F.regexp_replace("step", "^write ", "").alias("view"),
                                   "rows", "status")
