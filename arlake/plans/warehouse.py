"""The daily chain over stored tables, and reloads of its longest ones.

The raw layer holds the newest version of every line, each growing table by
month. A run takes in what is new or newer, and only the months this touches
are written, cleansed and swapped; all others keep their files. Every later
step reads the stored layer before it, not the extracts. All tables of a run
are published together.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arlake.functions.columns import customer_id, int_of, latest_per_key, text, ymd_date
from arlake.operators import application as app
from arlake.operators import cleanse, maintain, quality, reports
from arlake.operators import dimensions as dims
from arlake.plans.context import Ledger
from arlake.plans.loads import MASTER_TABLES, _run
from arlake.plans.store import Store, merge_newer, month_of
from arlake.rules import DEFAULT_RULES, Rules
from arlake.session import stored
from arlake.sources.schemas import RAW_KEYS, RAW_SCHEMAS

#: Raw tables that grow, with the date that decides a row's month.
MONTH_COLUMN = {"cleared_lines": "AUGDT", "doc_headers": "BUDAT", "bank_lines": "BUDAT"}
#: Published tables whose totals a run returns, with their amount column.
AMOUNTS = {"cleared_items": "amount", "open_items": "amount", "doc_headers": None, "bank_lines": "amount", "commercial_history": None,
           "payments": "amount", "invoices": "amount", "links": None, "unapplied": None, "balance_snapshot": "balance"}


def _id_of(columns: list[Column]) -> Column:
    return F.concat_ws("|", *(F.coalesce(column.cast("string"), F.lit("")) for column in columns))


def line_id(table: str) -> Column:
    """The cleansed key of a raw row as one text, so that two spellings of a customer number are one line."""
    cleansed = {"KUNNR": customer_id, "GJAHR": int_of, "BUZEI": int_of}
    return _id_of([cleansed.get(name, text)(name) for name in RAW_KEYS[table] if name != "MANDT"])


def newest_rows(extract: DataFrame, table: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The newest row of every line of the production client, with its line_id."""
    own = extract.where(F.trim("MANDT") == rules.client).withColumn("line_id", line_id(table))
    return latest_per_key(own, ["line_id"], tiebreak=["KUNNR"] if "KUNNR" in RAW_KEYS[table] else None)


def merge_pulls(store: Store, table: str, extract: DataFrame, rules: Rules = DEFAULT_RULES) -> set[str]:
    """Take new and newer rows of an extract into the raw layer; returns the months written."""
    return merge_newer(store, f"raw_{table}", newest_rows(extract, table, rules), month_of(ymd_date(MONTH_COLUMN[table])))


class StoredExtracts:
    """The raw layer of a store, in place of the extracts."""

    def __init__(self, store: Store, run_day: dt.date):
        self.store = store
        self.run_day = run_day

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.store.read(f"raw_{name}")
        raise AttributeError(name)


def _cleanse_open_items(store: Store, raw: StoredExtracts, rules: Rules) -> set[str]:
    """Replace the open items; returns the months of cleared lines that were opened again or are no longer open."""
    before = store.read("open_items")
    now = store.write("open_items", cleanse.clean_open_items(raw.open_lines, rules))
    if before is None:
        return set()
    ids = [items.select(_id_of([F.col(name) for name in cleanse.LINE_KEY]).alias("line_id")) for items in (before, now)]
    moved = ids[0].subtract(ids[1]).union(ids[1].subtract(ids[0]))
    months = raw.cleared_lines.join(moved, "line_id", "left_semi").select(month_of(ymd_date("AUGDT"))).distinct()
    return {row[0] for row in months.collect()}


def _cleanse_cleared_items(store: Store, raw: StoredExtracts, months: set[str], rules: Rules) -> None:
    """Cleanse the cleared lines of some months; those that are open again go to a table of their own."""
    if months:
        items = stored(cleanse.clean_cleared_items(store.read("raw_cleared_lines", months), rules=rules), "cleansed-months")
        still_open = store.read("open_items").select(*cleanse.LINE_KEY)
        store.write_parts("cleared_items", cleanse.evict_reopened(items, still_open), month_of("clearing_date"), months)
        store.write_parts("reopened_items", items.join(still_open, cleanse.LINE_KEY, "left_semi").select(*items.columns), month_of("clearing_date"), months)


def control_totals(store: Store) -> DataFrame:
    """Rows and sum of amounts of each published table; no amount where a table has none."""
    def total(table: str, amount: str | None) -> DataFrame:
        value = F.coalesce(F.sum(amount), F.lit(0)) if amount else F.lit(None)
        return store.read(table).agg(F.count("*").alias("rows"), value.cast("decimal(19,2)").alias("amount")).select(F.lit(table).alias("table"), "rows", "amount")

    return reduce(DataFrame.union, (total(table, amount) for table, amount in AMOUNTS.items()))


def daily_warehouse_run(spark: SparkSession, base: str, as_of: dt.date | None = None, store: Store | None = None) -> DataFrame:
    """Run the whole daily chain and return the control totals of the published tables.

    An empty store takes in all history. Profile histories are extended, and
    ledger lines take the stored version valid on their date. If a step fails,
    readers keep the tables of the run before, and the log tells which it was.
    """
    extracts = Ledger.of(spark, base)
    rules, day = extracts.rules, as_of or extracts.as_of
    store = store or Store.fresh(spark, "warehouse")
    raw = StoredExtracts(store, day)
    with _run(store, "daily_warehouse_run") as log:
        for name in [*MASTER_TABLES, "open_lines"]:
            log.step(f"raw {name}", lambda name=name: store.write(
                f"raw_{name}", maintain.full_refresh(getattr(extracts.raw, name), RAW_SCHEMAS[name])).count())
        months: dict[str, set[str]] = {}

        def take_in(table: str) -> int:
            months[table] = merge_pulls(store, table, getattr(extracts.raw, table), rules)
            return store.read(f"raw_{table}", months[table]).count()

        for table in MONTH_COLUMN:
            log.step(f"raw {table}", lambda table=table: take_in(table))

        def cleansed(table: str) -> int:
            if table == "open_items":
                months["cleared_lines"] |= _cleanse_open_items(store, raw, rules)
            elif table == "cleared_items":
                _cleanse_cleared_items(store, raw, months["cleared_lines"], rules)
            elif months[table]:
                clean = {"doc_headers": cleanse.clean_doc_headers, "bank_lines": cleanse.clean_bank_lines}[table]
                store.write_parts(table, clean(store.read(f"raw_{table}", months[table]), rules=rules), month_of("posting_date"), months[table])
            return store.read(table).count()

        for table in ("open_items", "cleared_items", "doc_headers", "bank_lines"):
            log.step(f"cleanse {table}", lambda table=table: cleansed(table))

        ledger = Ledger(spark, base, rules)
        ledger.raw = raw
        ledger.__dict__.update(
            as_of=day, open_items=store.read("open_items"), headers=store.read("doc_headers"), bank=store.read("bank_lines"),
            cleared=store.read("cleared_items").unionByName(store.read("reopened_items")))

        def extend(name: str, profile: str, tracked: list[str]) -> int:
            history = store.write(name, dims.scd2_apply(store.read(name), getattr(ledger, profile), tracked, day, ledger.history_start))
            ledger.__dict__[name] = history
            return history.count()

        log.step("extend commercial_history", lambda: extend("commercial_history", "representative", dims.COMMERCIAL_TRACKED))
        log.step("extend credit_history", lambda: extend("credit_history", "credit_profile", dims.CREDIT_TRACKED))

        facts = {"payments": lambda: ledger.all_payments, "links": lambda: ledger.bridge,
                 "invoices": lambda: ledger.invoice_facts, "unapplied": lambda: ledger.unapplied}
        for name, fact in facts.items():
            log.step(f"apply {name}", lambda name=name, fact=fact: store.write_changed_parts(name, fact(), month_of("clearing_date")).count())
        snapshot = reports.balance_snapshot(ledger.open_items, ledger.commercial_history, ledger.credit_history, day)
        log.step("snapshot balances", lambda: store.write_parts(
            "balance_snapshot", snapshot, F.date_format("snapshot_date", "yyyy-MM-dd"), [day.isoformat()]).count())
        log.step("flag ambiguous_customers", lambda: store.write("ambiguous_customers", quality.ambiguous_customers(ledger.status)).count())
        checks = quality.application_invariants(ledger.payments, ledger.bridge, ledger.unapplied).first()
        for name in ("in_both", "in_neither", "unexplained"):
            log.step(f"check {name}", lambda name=name: int(checks[name]))
    return control_totals(store)


def _posting_years(rows: DataFrame, year: Column, net: Column | None, side: str) -> DataFrame:
    return rows.groupBy(year.alias("posting_year")).agg(
        F.count("*").alias(f"{side}_rows"), (F.lit(None) if net is None else F.sum(net)).cast("decimal(19,2)").alias(f"{side}_net"))


def reconcile_posting_years(source: DataFrame, loaded: DataFrame, table: str, first_year: int, last_year: int) -> DataFrame:
    """Rows and net amounts of each posting year in the newest raw rows and in the stored table, with a verdict.

    The raw side reads the year from the date's text, so rows whose date is not
    a real one, which are never loaded, show as a mismatch.
    """
    has_net = table == "bank_lines"

    def net(amount: str, side: Column) -> Column | None:
        value = F.coalesce(F.col(amount), F.lit(0))
        return F.when(side == "S", value).otherwise(-value) if has_net else None

    left = _posting_years(source, F.substring(F.trim("BUDAT"), 1, 4).try_cast("int"), net("DMBTR", F.trim("SHKZG")) if has_net else None, "source")
    right = _posting_years(loaded, F.year("posting_date"), net("amount", F.col("side")) if has_net else None, "stored")
    values = [F.coalesce(name, F.lit(0)).cast(kind).alias(name) if has_net or kind == "long" else F.col(name)
              for side in ("source", "stored") for name, kind in ((f"{side}_rows", "long"), (f"{side}_net", "decimal(19,2)"))]
    same = (F.col("source_rows") == F.col("stored_rows")) & F.col("source_net").eqNullSafe(F.col("stored_net"))
    return left.join(right, "posting_year", "full").where(F.col("posting_year").between(first_year, last_year)).select(
        F.lit(table).alias("table"), "posting_year", *values).withColumn("verdict", F.when(same, "OK").otherwise("MISMATCH"))


def header_and_bank_backfill(spark: SparkSession, base: str, first_year: int = 2022, last_year: int = 2026, store: Store | None = None) -> DataFrame:
    """Reload cleansed payment headers and bank lines year by year, and reconcile each year with the extracts.

    A year's months are replaced together; other stored months keep their files.
    """
    ledger = Ledger.of(spark, base)
    store = store or Store.fresh(spark, "silver")
    with _run(store, "header_and_bank_backfill") as log:
        for table, clean in (("doc_headers", ledger.headers), ("bank_lines", ledger.bank)):
            for year in range(first_year, last_year + 1):
                months = [f"{year}-{month:02d}" for month in range(1, 13)]
                log.step(f"{table} {year}", lambda table=table, clean=clean, year=year, months=months: store.write_parts(
                    table, clean.where(F.year("posting_date") == year), month_of("posting_date"), months).where(F.year("posting_date") == year).count())
    return reduce(DataFrame.union, (reconcile_posting_years(
        newest_rows(getattr(ledger.raw, table), table, ledger.rules), store.read(table), table, first_year, last_year) for table in ("doc_headers", "bank_lines")))


def _month_names(start: dt.date, end: dt.date) -> list[str]:
    """The parts that hold the days from ``start`` to before ``end``."""
    last = end - dt.timedelta(days=1)
    return [f"{i // 12}-{i % 12 + 1:02d}" for i in range(start.year * 12 + start.month - 1, last.year * 12 + last.month)]


def reload_period(store: Store, table: str, rows: DataFrame, day: Column, start: dt.date, end: dt.date) -> int:
    """Replace the days from ``start`` to before ``end`` of a table stored by month; returns the rows written for them.

    Only these days' months are written. Days of the first and last month that
    lie outside keep their stored rows.
    """
    months = _month_names(start, end)
    inside = (day >= F.lit(start)) & (day < F.lit(end))
    new = rows.where(inside)
    known = store.read(table, months)
    if known is not None:
        new = new.unionByName(known.where(~inside))
    store.write_parts(table, new, month_of(day), months)
    return store.read(table, months).where(inside).count()


def cleared_history_backfill(spark: SparkSession, base: str, start: dt.date | None = None, window_start: dt.date | None = None,
                             store: Store | None = None) -> DataFrame:
    """Reload raw and cleansed cleared items, headers and bank lines year by year up to the daily window.

    Each year's layers are reconciled in the run log. The daily merge owns the
    days from ``window_start`` on, which stay as they are. Returns the
    cleansed cleared items of the reloaded days.
    """
    ledger = Ledger.of(spark, base)
    store = store or Store.fresh(spark, "history")
    start, stop = start or ledger.history_start, window_start or ledger.window_start
    closed = stored(cleanse.evict_reopened(ledger.cleared, ledger.open_items), "closed-items")
    cleansed = {"cleared_lines": ("cleared_items", closed, "clearing_date"),
                "doc_headers": ("doc_headers", ledger.headers, "posting_date"), "bank_lines": ("bank_lines", ledger.bank, "posting_date")}
    layers = []
    for raw, column in MONTH_COLUMN.items():
        table, rows, day = cleansed[raw]
        newest = stored(newest_rows(getattr(ledger.raw, raw), raw, ledger.rules), "newest-rows")  # read for each year
        layers += [(f"raw_{raw}", newest, ymd_date(column)), (table, rows, F.col(day))]
    with _run(store, "cleared_history_backfill") as log:
        verdicts = stored(quality.reconcile_layers(ledger.raw.cleared_lines, ledger.cleared, ledger.rules), "reconciled-months")
        period = start
        while period < stop:
            end = min(dt.date(period.year + 1, 1, 1), stop)
            for table, rows, day in layers:
                log.step(f"{table} {period:%Y}", lambda table=table, rows=rows, day=day, period=period, end=end: reload_period(store, table, rows, day, period, end))
            months = [name.replace("-", "") for name in _month_names(period, end)]
            log.step(f"mismatched months {period:%Y}", verdicts.where(F.col("period").isin(months) & (F.col("verdict") != "OK")).count)
            period = end
    items = store.read("cleared_items")
    items = cleansed["cleared_lines"][1].limit(0) if items is None else items
    return items.where((F.col("clearing_date") >= F.lit(start)) & (F.col("clearing_date") < F.lit(stop)))


def missed_history_repair(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Bring the stored history of cleared items to what all pulls together say; returns the differences by clearing month.

    A daily load takes in a window of clearing dates, so a line that is pulled
    late, or cleared anew with an old date, can be missed. Only months that
    differ are written, and they are published together. A store without
    history first gets what the daily loads would have left there.
    """
    ledger = Ledger.of(spark, base)
    store = store or Store.fresh(spark, "history")
    by_month = month_of("clearing_date")
    if store.read("cleared_history") is None:
        store.write_parts("cleared_history", cleanse.clean_cleared_items(maintain.replay_cleared_pulls(ledger.raw.cleared_lines), rules=ledger.rules), by_month)
    with _run(store, "missed_history_repair") as log:
        found = stored(quality.differences_by_month(store.read("cleared_history"), ledger.cleared, cleanse.LINE_KEY, "clearing_date"), "history-differences")
        months = [row[0] for row in found.where("rewritten").select(month_of("month")).collect()]  # one row for each month
        if months:
            log.step("rewrite cleared_history", lambda: store.write_parts(
                "cleared_history", ledger.cleared.where(by_month.isin(months)), by_month, months).where(by_month.isin(months)).count())
    return found


def _links_before(ledger: Ledger, day: dt.date) -> DataFrame:
    """The links that the pulls of cleared items before a day gave, all other extracts being as they are."""
    before = Ledger(ledger.spark, ledger.base, ledger.rules)
    before.raw.cleared_lines = ledger.raw.cleared_lines.where(F.col("EXTRACTED_AT") < F.lit(day))
    for name in ("as_of", "open_items", "headers", "bank", "customers", "credit", "accounts", "customer_types", "commercial_history", "credit_history", "scope"):
        before.__dict__[name] = getattr(ledger, name)
    return before.bridge


def link_window_restate(spark: SparkSession, base: str, start: dt.date | None = None, end: dt.date | None = None, store: Store | None = None) -> DataFrame:
    """The stored payment-invoice links after restating those of a clearing window by payment.

    A payment that was cleared anew in the window, or is open again, loses all
    its old links, whatever their date. Only the window's payments are linked,
    and only months with other links than before are written. A store without
    links first gets those from before the window.
    """
    ledger = Ledger.of(spark, base)
    store = store or Store.fresh(spark, "links")
    start, end = start or ledger.window_start, end or ledger.as_of + dt.timedelta(days=1)
    by_month = month_of("clearing_date")
    if store.read("links") is None:
        store.write_parts("links", _links_before(ledger, start), by_month)
    with _run(store, "link_window_restate") as log:
        payment = ["company", "fiscal_year", "doc_id", "line_no"]
        arriving = ledger.net_payments(start, end)
        # Lines of two customers may share a payment key, and then only one of them keeps a link.
        same_key = ledger.payments.join(arriving.select(*payment), payment, "left_semi")
        links = app.bridge(*ledger.links(same_key)).where((F.col("clearing_date") >= F.lit(start)) & (F.col("clearing_date") < F.lit(end)))
        moved = arriving.select(*payment).union(ledger.open_payments.select(*payment))
        state = stored(maintain.restate_links(store.read("links"), links, moved, start, end), "restated-links")
        log.step("restate links", lambda: store.write_changed_parts("links", state, by_month).count())
    return store.read("links").select(*app.BRIDGE_COLUMNS)
