"""Runnable jobs: each takes a session and the folder holding the raw extracts.

Every function reads the raw extracts (or tables Spark derived from them) and
returns a DataFrame. Defaults follow the data's own clock: ``as_of`` is the
day of the latest open-item pull, the daily window starts on the first day of
the month before it, and reports and budgets cover the month before ``as_of``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arlake.operators import application as app
from arlake.operators import (ageing, cleanse, credit_risk, exposure, forecast as fc, maintain, marts, quality, reports, settlement,
                              statements)
from arlake.operators import dimensions as dims
from arlake.plans.budget import Budget
from arlake.plans.context import Ledger, add_months
from arlake.plans.store import Store
from arlake.session import work_dir
from arlake.sources.extract import source_extract as _source_extract
from arlake.sources.schemas import LEDGER_LINE
from arlake.streaming import intake

BRIDGE_OUT = app.BRIDGE_COLUMNS


def _ledger(spark: SparkSession, base: str) -> Ledger:
    return Ledger.of(spark, base)


# ------------------------------------------------------------------ sources and maintenance

def source_extract(spark: SparkSession, base: str, floor: dt.date | None = None) -> DataFrame:
    """Raw cleared items with the extract's remote filters (client, optional clearing floor)."""
    return _source_extract(_ledger(spark, base).raw.cleared_lines, floor)


def open_items_full_refresh(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Replace the stored raw open items with today's extract."""
    store = store or Store.fresh(spark, "raw")
    state = maintain.full_refresh(_ledger(spark, base).raw.open_lines, LEDGER_LINE)
    return store.write("open_items", state)


def cleared_window_upsert(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Raw cleared items after replaying every daily pull's windowed merge from empty."""
    store = store or Store.fresh(spark, "raw")
    return store.write("cleared_items", maintain.replay_cleared_pulls(
        _ledger(spark, base).raw.cleared_lines))


def bank_split_refresh(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Open bank lines: never-clearing accounts upserted, open-item accounts replaced."""
    store = store or Store.fresh(spark, "raw")
    L = _ledger(spark, base)
    current = store.read("bank_open")
    state = (maintain.bank_split_refresh(L.raw.bank_lines, L.rules) if current is None
             else maintain.split_refresh(current, L.raw.bank_lines, L.window_start, L.rules))
    return store.write("bank_open", state)


def bank_open_reload(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Recovery: empty the stored open bank lines and reload them whole from the extract."""
    store = store or Store.fresh(spark, "raw")
    return store.write("bank_open", maintain.bank_split_refresh(_ledger(spark, base).raw.bank_lines))


def backfill_missing_years(spark: SparkSession, base: str, years: list[int] | None = None,
                           stored: DataFrame | None = None) -> DataFrame:
    """Cleansed cleared items of every listed clearing year the store lacks."""
    L = _ledger(spark, base)
    years = years or list(range(L.history_start.year, L.as_of.year + 1))
    return maintain.backfill_missing_years(stored, L.cleared, years)


def replace_period(spark: SparkSession, base: str, start: dt.date | None = None,
                   end: dt.date | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Delete and reload a clearing-date range of the cleansed cleared items."""
    L = _ledger(spark, base)
    return maintain.replace_period(stored, L.cleared, start or L.history_start,
                                   end or L.window_start)


def restate_window(spark: SparkSession, base: str, start: dt.date | None = None,
                   end: dt.date | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Payments fact after restating a clearing window (default: the daily window)."""
    L = _ledger(spark, base)
    start = start or L.window_start
    end = end or (L.as_of + dt.timedelta(days=1))
    arriving = L.net_payments(start, end)
    store = Store.fresh(spark, "gold")
    return store.write("payments", maintain.restate_window(stored, arriving, L.open_payments,
                                                           start, end))


def evict_reopened(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Stored cleansed cleared items without the lines that are open again today."""
    L = _ledger(spark, base)
    store = store or Store.fresh(spark, "silver")
    current = store.read("cleared_items")
    current = L.cleared if current is None else current
    return store.write("cleared_items", cleanse.evict_reopened(current, L.open_items))


def snapshot_append(spark: SparkSession, base: str, history: DataFrame | None = None) -> DataFrame:
    """Balance snapshot history with today's snapshot replacing any of the same date."""
    L = _ledger(spark, base)
    today = _snapshot(spark, base).select("snapshot_date", "customer_id", "balance",
                                          "overdue", "open_lines")
    return maintain.append_snapshot(history, today, L.as_of)


def insert_missing_members(spark: SparkSession, base: str,
                           stored: DataFrame | None = None) -> DataFrame:
    """Holiday list with the default holidays of the calendar's years added where missing."""
    L = _ledger(spark, base)
    if stored is None:
        stored = spark.createDataFrame([], "day date, name string, kind string")
    return dims.insert_missing(stored, L.holidays, ["day"])


def load_history(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Runs, rows, seconds and failures per step over all logged runs of a store.

    A store without a log first gets one by a cleansing run.
    """
    from arlake.plans.loads import cleansed_daily_load
    store = store or Store.fresh(spark, "silver")
    if store.read_log() is None:
        cleansed_daily_load(spark, base, store)
    return maintain.load_history(store.read_log())


# ------------------------------------------------------------------ cleansing

def clean_cleared_items(spark, base, start: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return L.cleared if start is None else L.cleared.where(F.col("clearing_date") >= F.lit(start))


def clean_open_items(spark, base) -> DataFrame:
    return _ledger(spark, base).open_items


def clean_customers(spark, base) -> DataFrame:
    return _ledger(spark, base).customers


def clean_partner_roles(spark, base) -> DataFrame:
    return _ledger(spark, base).partner_roles


def clean_credit_master(spark, base) -> DataFrame:
    return _ledger(spark, base).credit


def clean_sales_areas(spark, base) -> DataFrame:
    return _ledger(spark, base).sales_areas


def clean_doc_headers(spark, base, start: dt.date | None = None) -> DataFrame:
    h = _ledger(spark, base).headers
    return h if start is None else h.where(F.col("posting_date") >= F.lit(start))


def clean_bank_lines(spark, base) -> DataFrame:
    return _ledger(spark, base).bank


def clean_company_codes(spark, base) -> DataFrame:
    return _ledger(spark, base).company_codes


def clean_dunning(spark, base) -> DataFrame:
    return _ledger(spark, base).dunning


def clean_employees(spark, base) -> DataFrame:
    return _ledger(spark, base).employees


# ------------------------------------------------------------------ dimensions

def calendar_days(spark, base) -> DataFrame:
    return _ledger(spark, base).calendar


def business_days(spark, base) -> DataFrame:
    return _ledger(spark, base).business


def classify_customers(spark, base) -> DataFrame:
    return _ledger(spark, base).customer_types


def customer_scd1_upsert(spark, base, current: DataFrame | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return dims.scd1_upsert(current, dims.customer_dimension(L.customers, L.customer_types),
                            ["customer_id"])


def primary_partners(spark, base) -> DataFrame:
    return _ledger(spark, base).partners


def channel_status(spark, base) -> DataFrame:
    return _ledger(spark, base).status


def representative_channel(spark, base) -> DataFrame:
    return _ledger(spark, base).representative


def credit_profile(spark, base) -> DataFrame:
    return _ledger(spark, base).credit_profile


def profile_history_scd2(spark, base, profile: str = "commercial",
                         history: DataFrame | None = None) -> DataFrame:
    """Type 2 history of the commercial (default) or credit profile, written to a store."""
    L = _ledger(spark, base)
    if profile == "commercial" and history is None:
        out = L.commercial_history
    elif profile == "credit" and history is None:
        out = L.credit_history
    else:
        snap, tracked = ((L.representative, dims.COMMERCIAL_TRACKED) if profile == "commercial"
                         else (L.credit_profile, dims.CREDIT_TRACKED))
        out = dims.scd2_apply(history, snap, tracked, L.as_of, L.history_start)
    if "channel" not in out.columns:
        out = out.withColumn("channel", F.lit(None).cast("string")) \
            .withColumn("status", F.lit(None).cast("string"))
    store = Store.fresh(spark, "gold")
    stored = store.write(f"{profile}_history", out)
    return stored.select("version_key", "customer_id", "channel", "status", "hash", "valid_from",
                         "valid_to", "is_current")


def attach_version(spark, base, profile: str = "commercial",
                   date_col: str = "posting_date") -> DataFrame:
    """Version key valid on each ledger line's date (cleared and open lines)."""
    L = _ledger(spark, base)
    history = L.commercial_history if profile == "commercial" else L.credit_history
    lines = (L.cleared.withColumn("is_open", F.lit(False))
             .unionByName(L.open_items.withColumn("is_open", F.lit(True))))
    out = dims.attach_version(lines, history, date_col, "version_key")
    return out.select(*cleanse.LINE_KEY, "is_open", "version_key")


def classify_collectors(spark, base, store: Store | None = None) -> DataFrame:
    """Collector list with unseen analyst names added to the stored list."""
    L = _ledger(spark, base)
    store = store or Store.fresh(spark, "gold")
    return store.write("collectors", dims.classify_collectors(L.credit_history,
                                                              store.read("collectors"), L.rules))


def conformed_members(spark, base) -> DataFrame:
    return dims.conformed_members(_ledger(spark, base).commercial_history)


# ------------------------------------------------------------------ payment application

def scope_customers(spark, base) -> DataFrame:
    return _ledger(spark, base).scope


def cash_account(spark, base) -> DataFrame:
    return _ledger(spark, base).accounts


def cleared_payments(spark, base, start=None, end=None) -> DataFrame:
    return _ledger(spark, base).cleared_payments(start, end)


def net_reversals(spark, base, start=None, end=None) -> DataFrame:
    L = _ledger(spark, base)
    return L.payments if start is None and end is None else L.net_payments(start, end)


def open_payments(spark, base) -> DataFrame:
    return _ledger(spark, base).open_payments


def invoices(spark, base) -> DataFrame:
    return _ledger(spark, base).invoices


def link_by_group(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return app.link_by_group(L.payments, L.invoices)


def clearing_hops(spark, base) -> DataFrame:
    return _ledger(spark, base).hops


def link_by_second_hop(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return app.link_by_second_hop(L.payments, L.invoices, L.hops, L.guard)


def link_by_reference(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return app.link_by_reference(L.payments, L.open_items, L.invoices, L.guard)


def effective_payment(spark, base) -> DataFrame:
    return _ledger(spark, base).invoice_facts.select(
        *cleanse.LINE_KEY, "paid_date", "days_late", "timing")


def unapplied_payments(spark, base) -> DataFrame:
    return _ledger(spark, base).unapplied


# ------------------------------------------------------------------ proportional allocation

def _merge_on_line_key(store: Store, table: str, incoming: DataFrame, mutable: list[str]):
    current = store.read(table)
    state = incoming if current is None else maintain.window_upsert(
        current, incoming, cleanse.LINE_KEY, mutable)
    return store.write(table, state)


def settled_deposits(spark, base, store: Store | None = None) -> DataFrame:
    """Settled deposits, merged into the stored table on the line key."""
    return _merge_on_line_key(store or Store.fresh(spark, "gold"), "settled_deposits",
                              _ledger(spark, base).deposits,
                              ["clearing_date", "clearing_doc", "clearing_year", "amount",
                               "posting_date"])


def settled_invoices(spark, base, store: Store | None = None) -> DataFrame:
    """Settled invoices, merged into the stored table on the line key."""
    return _merge_on_line_key(store or Store.fresh(spark, "gold"), "settled_invoices",
                              _ledger(spark, base).settled_invoices,
                              ["clearing_date", "clearing_doc", "clearing_year", "amount",
                               "due_date"])


def single_identity_groups(spark, base) -> DataFrame:
    return _ledger(spark, base).identity_groups


def resolve_group(spark, base) -> DataFrame:
    return _ledger(spark, base).resolved


def refund_groups(spark, base) -> DataFrame:
    return _ledger(spark, base).refunds


def allocate_payments(spark, base) -> DataFrame:
    return _ledger(spark, base).allocations


# ------------------------------------------------------------------ reports

def _snapshot(spark, base, as_of: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.balance_snapshot(L.open_items, L.commercial_history, L.credit_history,
                                    as_of or L.as_of)


def balance_snapshot(spark, base, as_of: dt.date | None = None,
                     store: Store | None = None) -> DataFrame:
    """Today's balance snapshot, replacing the same day in the stored snapshot history."""
    L = _ledger(spark, base)
    as_of = as_of or L.as_of
    store = store or Store.fresh(spark, "gold")
    today = _snapshot(spark, base, as_of)
    history = store.write("balance_snapshots",
                          maintain.append_snapshot(store.read("balance_snapshots"), today, as_of),
                          partition_by=["snapshot_date"])
    return history.where(F.col("snapshot_date") == F.lit(as_of)).select(*today.columns)


def open_item_ageing(spark, base, as_of: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.open_item_ageing(L.open_items, L.customer_types, L.commercial_history,
                                    L.credit_history, as_of or L.as_of, L.rules)


def daily_collections(spark, base) -> DataFrame:
    return Budget.of(_ledger(spark, base)).daily_cash


def collections_breakdown(spark, base, month: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    ms, me = L.month_bounds(month)
    return reports.collections_breakdown(L.invoice_facts, L.all_payments, L.unapplied, ms, me)


def unapplied_summary(spark, base, month: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.unapplied_summary(L.unapplied, L.all_payments, *L.month_bounds(month))


def cash_by_date_basis(spark, base, month: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.cash_by_date_basis(L.all_payments, *L.month_bounds(month))


def slice_profile(spark, base, month: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.slice_profile(L.invoice_facts, *L.month_bounds(month))


def top_invoices(spark, base, month: dt.date | None = None, slice_name: str = "OVERDUE",
                 n: int = 100) -> DataFrame:
    L = _ledger(spark, base)
    ms, me = L.month_bounds(month)
    return reports.top_invoices(L.invoice_facts, L.customers, ms, me, slice_name, n)


def unapplied_worklist(spark, base, month: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.unapplied_worklist(L.unapplied, L.all_payments, L.customers,
                                      *L.month_bounds(month))


def cash_by_settlement(spark, base, month: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.cash_by_settlement(L.all_payments, L.bridge, L.invoice_facts,
                                      *L.month_bounds(month))


def link_coverage(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return reports.link_coverage(L.payments, L.bridge)


def payment_behaviour(spark, base, exclude_platforms: bool = True) -> DataFrame:
    L = _ledger(spark, base)
    return reports.payment_behaviour(L.invoice_facts, L.customer_types, L.commercial_history,
                                     exclude_platforms)


def lateness_bands(spark, base, month: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.lateness_bands(L.invoice_facts, *L.month_bounds(month))


def credit_utilisation(spark, base, as_of: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return reports.credit_utilisation(_snapshot(spark, base, as_of), L.credit_history)


def collections_by_dimension(spark, base, by: str = "channel") -> DataFrame:
    L = _ledger(spark, base)
    return reports.collections_by_dimension(L.all_payments, L.commercial_history,
                                            L.credit_history, L.customer_types, by)


# ------------------------------------------------------------------ forecast

def _budget(spark, base) -> Budget:
    return Budget.of(_ledger(spark, base))


def month_cutoffs(spark, base) -> DataFrame:
    return _budget(spark, base).cutoffs


def portfolio_at_cutoff(spark, base) -> DataFrame:
    return _budget(spark, base).portfolio.drop("cutoff", "month_end")


def recovery_rates(spark, base) -> DataFrame:
    return _budget(spark, base).rates


def in_month_factor(spark, base) -> DataFrame:
    return _budget(spark, base).k


def daily_profile(spark, base) -> DataFrame:
    return _budget(spark, base).profile


def segment_budget(spark, base) -> DataFrame:
    return _budget(spark, base).segments


def daily_budget(spark, base) -> DataFrame:
    return _budget(spark, base).daily.select("day", "is_business_day", "slot", "origin", "amount")


def publish_budget(spark, base, force: bool = False, store: Store | None = None) -> DataFrame:
    """Publish the month's segment and daily budgets, refusing unsafe republication."""
    from arlake.plans.loads import publish
    return publish(_budget(spark, base), store or Store.fresh(spark, "budget"), force)


def budget_summary(spark, base) -> DataFrame:
    return _budget(spark, base).summary()


def _backtest(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    last = L.report_month
    first_test = dt.date(last.year, 1, 1)
    first = dt.date(last.year - 2, 1, 1)
    lookback = (last.year - first.year) * 12 + last.month - first.month
    cutoffs = fc.month_cutoffs(spark, L.business, last, lookback, rules=L.rules)
    return fc.budget_backtest(L.invoice_facts, L.all_payments, cutoffs, first, last,
                              L.commercial_history,
                              (first, add_months(first_test, -1)), (first_test, last), L.rules)


def budget_backtest(spark, base) -> DataFrame:
    return _backtest(spark, base)


def backtest_error(spark, base) -> DataFrame:
    return fc.backtest_error(_backtest(spark, base))


def budget_vs_actual(spark, base) -> DataFrame:
    b = _budget(spark, base)
    published = publish_budget(spark, base)
    return fc.budget_vs_actual(published, b.daily_cash, b.month, b.month_end)


# ------------------------------------------------------------------ marts

def calendar_mart(spark, base, budget_months: DataFrame | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return marts.calendar_mart(L.calendar, L.business, L.as_of, budget_months)


def customer_mart(spark, base) -> DataFrame:
    return marts.customer_mart(_ledger(spark, base).customer_types)


def payments_mart(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return marts.payments_mart(L.payments, L.open_payments, L.unapplied, L.commercial_history,
                               L.credit_history, L.as_of, L.rules)


def invoices_mart(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return marts.invoices_mart(L.invoice_facts, L.commercial_history, L.as_of, L.rules)


def open_credits_mart(spark, base, as_of: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return marts.open_credits_mart(L.open_items, L.scope, L.commercial_history, as_of or L.as_of)


def application_mart(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return marts.application_mart(L.bridge, L.as_of, L.rules)


# ------------------------------------------------------------------ quality

def ambiguous_customers(spark, base, store: Store | None = None) -> DataFrame:
    """Daily flag of customers with several ACTIVE sales areas; replaces the stored flags and logs their number."""
    store = store or Store.fresh(spark, "dq")
    log = maintain.RunLog("data_quality")
    try:
        log.step("ambiguous_customers", lambda: store.write(
            "ambiguous_customers", quality.ambiguous_customers(_ledger(spark, base).status)).count())
    finally:
        store.append_log(log.to_df(spark))
    return store.read("ambiguous_customers")


def reconcile_layers(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return quality.reconcile_layers(L.raw.cleared_lines, L.cleared, L.rules)


def open_cleared_overlap(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return quality.open_cleared_overlap(L.open_items, L.cleared)


def application_invariants(spark, base, store: Store | None = None) -> DataFrame:
    """Conservation checks of payment application; the counts are logged in the store, never fatal."""
    L = _ledger(spark, base)
    store = store or Store.fresh(spark, "dq")
    checks = quality.application_invariants(L.payments, L.bridge, L.unapplied)
    counts = checks.first()
    log = maintain.RunLog("payment_application_load")
    for name in ("in_both", "in_neither", "unexplained"):
        log.step(f"invariant {name}", lambda name=name: int(counts[name]))
    store.append_log(log.to_df(spark))
    return checks


def guard_exclusions(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return quality.guard_exclusions(L.payments, L.invoices, L.hops)


def slice_partition_check(spark, base, month: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    return quality.slice_partition_check(L.invoice_facts, *L.month_bounds(month))


def boundary_effect(spark, base, start: dt.date | None = None) -> DataFrame:
    L = _ledger(spark, base)
    start = start or dt.date(L.as_of.year, 1, 1)
    return quality.boundary_effect(allocate_payments(spark, base), start)


def reference_data_check(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return quality.reference_data_check(L.collectors, L.business)


def key_violations(spark, base) -> DataFrame:
    L = _ledger(spark, base)
    return quality.key_violations(L.all_payments, L.invoices, L.bridge, L.commercial_history)


# ------------------------------------------------------------------ streaming

def _stream_source(base: str, table: str) -> str:
    # A one-character class makes the path a glob, so the stream source accepts
    # a table stored as a single file as well as a folder of files.
    return f"{base.rstrip('/')}/{table}.parque[t]"


def cleared_items_stream_intake(spark, base, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Stream the cleared-item pulls into a stored table that keeps each line's newest version.

    ``folder`` holds the table and the stream's progress. A later call with the
    same folder takes in only what has arrived since; without one, a call
    starts from nothing in a folder of its own.
    """
    folder = folder or f"{work_dir(spark)}/stream-{uuid.uuid4().hex}"
    return intake.run_intake(spark, _stream_source(base, "cleared_lines"), folder, max_files)


def deposit_cash_stream(spark, base, max_files: int | None = None, folder: str | None = None) -> DataFrame:
    """Running deposit cash per document date from the streamed cleared items; ``folder`` as for the intake."""
    return intake.deposit_cash(cleared_items_stream_intake(spark, base, max_files, folder))


# ------------------------------------------------------------------ collections team worklists

def open_items_by_collector(spark, base) -> DataFrame:
    """Open balance, overdue part and lines per collector at the latest pull."""
    L = _ledger(spark, base)
    return reports.open_items_by_collector(open_item_ageing(spark, base), L.credit_history,
                                           L.collectors, L.rules)


def unapplied_ageing(spark, base) -> DataFrame:
    """Unapplied payments by reason and age since document date at the latest pull."""
    L = _ledger(spark, base)
    return reports.unapplied_ageing(L.unapplied, L.all_payments, L.as_of)


def budget_by_collector(spark, base) -> DataFrame:
    """The month's frozen budget per collector against its cash so far."""
    b = _budget(spark, base)
    return reports.budget_by_collector(b.segments, b.target_portfolio)


# ------------------------------------------------------------------ credit control

def group_exposure(spark, base, as_of: dt.date | None = None) -> DataFrame:
    """Balance, limit and utilisation of each customer's whole group of related accounts."""
    L = _ledger(spark, base)
    return exposure.group_exposure(L.customers, L.credit, _snapshot(spark, base, as_of), L.rules)


def balance_history_backfill(spark, base, first_month: dt.date | None = None, as_of: dt.date | None = None,
                             store: Store | None = None) -> DataFrame:
    """Month-end balances and ageing per customer, added to the stored ones for the dates these lack."""
    L = _ledger(spark, base)
    store = store or Store.fresh(spark, "gold")
    history = ageing.balance_history(L.open_items, cleanse.evict_reopened(L.cleared, L.open_items), first_month or L.history_start, as_of or L.as_of)
    return store.write("month_end_balances", ageing.add_missing_snapshots(store.read("month_end_balances"), history))


def ageing_migration(spark, base, first_month: dt.date | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Invoice amounts that moved between ageing bands from each month end to the next."""
    L = _ledger(spark, base)
    return ageing.ageing_migration(spark, L.invoices, first_month or L.history_start, as_of or L.as_of)


# ------------------------------------------------------------------ customer contact

def customer_statement(spark, base) -> DataFrame:
    """Each customer's open items with running balance and the payments linked to them."""
    L = _ledger(spark, base)
    return statements.customer_statement(L.open_items, L.customers, L.bridge, L.payments)


def dunning_effectiveness(spark, base, as_of: dt.date | None = None) -> DataFrame:
    """Dunned amounts and what of them was paid within 30 days, per dunning level and month."""
    L = _ledger(spark, base)
    return statements.dunning_effectiveness(cleanse.clean_dunning_runs(L.raw.dunning_runs, L.rules), L.invoice_facts, as_of or L.as_of)


# ------------------------------------------------------------------ settlement and credit risk

def invoice_settlement(spark, base) -> DataFrame:
    """How each cleared invoice was settled, and the date from which to count its days to pay."""
    L = _ledger(spark, base)
    return settlement.invoice_settlement(L.invoice_facts, L.bridge, cleanse.evict_reopened(L.cleared, L.open_items))


def settlement_sets(spark, base) -> DataFrame:
    """The set of payments and invoices to which each cleared payment belongs, through chains and batches."""
    L = _ledger(spark, base)
    return settlement.settlement_sets(L.payments, L.invoices, L.cleared)


def bank_reconciliation(spark, base) -> DataFrame:
    """Money on the bank accounts against counted payments, for each payment document."""
    L = _ledger(spark, base)
    lines = cleanse.evict_reopened(L.cleared, L.open_items).unionByName(L.open_items, allowMissingColumns=True)
    return settlement.bank_reconciliation(L.bank, L.all_payments, lines, L.accounts, L.customer_types, L.scope, L.rules)


def unpaid_curve(spark, base, as_of: dt.date | None = None, exclude_platforms: bool = True) -> DataFrame:
    """Share of invoiced money still unpaid by days since the due date, for each channel."""
    L = _ledger(spark, base)
    return credit_risk.unpaid_curve(L.invoice_facts, L.customer_types, L.commercial_history, as_of or L.as_of, exclude_platforms)


def credit_limit_breaches(spark, base, first_day: dt.date | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Periods in which a customer owed more than today's credit limit."""
    L = _ledger(spark, base)
    return credit_risk.credit_limit_breaches(L.open_items, cleanse.evict_reopened(L.cleared, L.open_items), L.credit, first_day or L.history_start, as_of or L.as_of)


def customer_360(spark, base, as_of: dt.date | None = None) -> DataFrame:
    """One row for each customer: balance, limit, cash, payment behaviour and money not yet applied."""
    L = _ledger(spark, base)
    as_of = as_of or L.as_of
    return credit_risk.customer_360(L.customer_types, L.representative, _snapshot(spark, base, as_of), L.credit_profile, L.all_payments,
                                    L.unapplied, L.invoice_facts, as_of)
