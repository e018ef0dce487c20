"""The ledger of one base folder: cleansed tables, dimensions and facts, built once.

Each attribute is a DataFrame built on first use. The tables that many
reports share (cleansed ledger, dimensions, payments, invoices, bridge) are
written once as Parquet under the session's shared work folder and read back:
later plans start from a short scan instead of the whole upstream lineage, a
lost executor costs nothing already written, and Catalyst sees real file sizes
when it picks join strategies. Dates default to the data's own clock:
``as_of`` is the day of the latest open-item pull.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arlake.operators import allocation as alloc
from arlake.operators import application as app
from arlake.operators import cleanse, dimensions as dims
from arlake.rules import DEFAULT_RULES, Rules
from arlake.plans.store import Store, list_folder
from arlake.session import plan_by_row_size, work_dir
from arlake.sources.extract import RawTables


def first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + day.month - 1 + months
    return dt.date(total // 12, total % 12 + 1, 1)


class Ledger:
    _cache: dict = {}

    @classmethod
    def of(cls, spark: SparkSession, base: str, rules: Rules = DEFAULT_RULES) -> "Ledger":
        files = list_folder(spark, base) or {}
        key = (spark.sparkContext.applicationId, base.rstrip("/"), tuple(sorted(files.items())), rules)
        found = cls._cache.get(key)
        if found is None:
            found = cls._cache[key] = cls(spark, base, rules)
        return found

    def __init__(self, spark: SparkSession, base: str, rules: Rules = DEFAULT_RULES):
        self.spark = spark
        self.base = base.rstrip("/")
        self.rules = rules
        plan_by_row_size(spark)
        self.raw = RawTables(spark, self.base)
        self._folder = f"{work_dir(spark)}/ledger-{uuid.uuid4().hex}"

    def with_history(self, store: Store) -> "Ledger":
        """This ledger, or one that uses the profile history a store holds instead of a fresh one."""
        stored = {name: store.read(name) for name in ("commercial_history", "credit_history")}
        if all(df is None for df in stored.values()):
            return self
        ledger = Ledger(self.spark, self.base, self.rules)
        for name in ("cleared", "open_items", "headers", "bank", "customers", "credit"):
            if name in self.__dict__:
                ledger.__dict__[name] = self.__dict__[name]
        ledger.__dict__.update({name: df for name, df in stored.items() if df is not None})
        return ledger

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a shared table once under this run's folder and read it back."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # Shared tables in dependency order; the tables of one step only depend on
    # earlier steps, so each step's Spark jobs can run at the same time.
    BUILD_STEPS = (
        ("as_of", "cleared", "open_items", "headers", "bank", "customers", "credit",
         "partner_roles", "sales_areas", "employees"),
        ("customer_types", "partners", "accounts", "hops", "guard", "business", "deposits",
         "settled_invoices"),
        ("status", "identity_groups", "refunds", "resolved"),
        ("commercial_history", "credit_history"),
        ("scope", "collectors"),
        ("payments", "open_payments", "invoices"),
        ("bridge",),
        ("invoice_facts", "unapplied"),
    )

    def prepare(self, until: str | None = None) -> "Ledger":
        """Build the shared tables step by step, running each step's jobs concurrently.

        Independent jobs submitted together keep all executors busy instead of
        waiting on one small job at a time. ``until`` stops after the step
        holding that table.
        """
        for step in self.BUILD_STEPS:
            pending = [name for name in step if name not in self.__dict__]
            if len(pending) == 1:
                getattr(self, pending[0])
            elif pending:
                with ThreadPoolExecutor(max_workers=len(pending)) as pool:
                    list(pool.map(lambda name: getattr(self, name), pending))
            if until is not None and until in step:
                break
        return self

    # ------------------------------------------------------------ clock
    @cached_property
    def as_of(self) -> dt.date:
        if self.raw.run_day is None:
            raise ValueError(f"{self.base}: open_lines has no pull, so the run day is unknown")
        return self.raw.run_day

    @property
    def window_start(self) -> dt.date:
        """First day of the month before ``as_of``: the daily load's window."""
        return add_months(first_of_month(self.as_of), -1)

    @property
    def report_month(self) -> dt.date:
        """The month before the run day: the default report and budget month."""
        return add_months(first_of_month(self.as_of), -1)

    @property
    def history_start(self) -> dt.date:
        return self.rules.history_start

    # ------------------------------------------------------------ cleansed layer
    @cached_property
    def cleared(self) -> DataFrame:
        return self._keep(cleanse.clean_cleared_items(self.raw.cleared_lines, rules=self.rules))

    @cached_property
    def open_items(self) -> DataFrame:
        return self._keep(cleanse.clean_open_items(self.raw.open_lines, rules=self.rules))

    @cached_property
    def headers(self) -> DataFrame:
        return self._keep(cleanse.clean_doc_headers(self.raw.doc_headers, rules=self.rules))

    @cached_property
    def bank(self) -> DataFrame:
        return self._keep(cleanse.clean_bank_lines(self.raw.bank_lines, rules=self.rules))

    @cached_property
    def customers(self) -> DataFrame:
        return self._keep(cleanse.clean_customers(self.raw.customer_master, rules=self.rules))

    @cached_property
    def employees(self) -> DataFrame:
        return cleanse.clean_employees(self.raw.employees, rules=self.rules)

    @cached_property
    def partner_roles(self) -> DataFrame:
        return cleanse.clean_partner_roles(self.raw.partner_roles, self.raw.employees,
                                           rules=self.rules)

    @cached_property
    def credit(self) -> DataFrame:
        return self._keep(cleanse.clean_credit_master(self.raw.credit_master, rules=self.rules))

    @cached_property
    def sales_areas(self) -> DataFrame:
        return cleanse.clean_sales_areas(self.raw.sales_areas, self.raw.route_names,
                                         rules=self.rules)

    @cached_property
    def company_codes(self) -> DataFrame:
        return cleanse.clean_company_codes(self.raw.company_codes, rules=self.rules)

    @cached_property
    def dunning(self) -> DataFrame:
        return cleanse.clean_dunning(self.raw.dunning_areas, rules=self.rules)

    # ------------------------------------------------------------ dimensions
    @cached_property
    def calendar(self) -> DataFrame:
        return dims.calendar_days(self.spark, self.history_start, self.as_of, self.rules)

    @cached_property
    def holidays(self) -> DataFrame:
        return dims.default_holidays(self.calendar, self.rules)

    @cached_property
    def business(self) -> DataFrame:
        return self._keep(dims.business_days(self.calendar, self.holidays))

    @cached_property
    def customer_types(self) -> DataFrame:
        return self._keep(dims.classify_customers(self.customers, self.credit, self.rules))

    @cached_property
    def partners(self) -> DataFrame:
        return self._keep(dims.primary_partners(self.partner_roles, self.rules))

    @cached_property
    def status(self) -> DataFrame:
        return self._keep(dims.channel_status(self.sales_areas, self.customers, self.partners,
                                              self.rules))

    @cached_property
    def representative(self) -> DataFrame:
        return dims.representative_channel(self.status)

    @cached_property
    def credit_profile(self) -> DataFrame:
        return dims.credit_profile(self.credit, self.representative, self.partners)

    @cached_property
    def commercial_history(self) -> DataFrame:
        return self._keep(dims.scd2_apply(None, self.representative, dims.COMMERCIAL_TRACKED,
                                          self.as_of, self.history_start))

    @cached_property
    def credit_history(self) -> DataFrame:
        return self._keep(dims.scd2_apply(None, self.credit_profile, dims.CREDIT_TRACKED,
                                          self.as_of, self.history_start))

    @cached_property
    def collectors(self) -> DataFrame:
        return dims.classify_collectors(self.credit_history, rules=self.rules)

    # ------------------------------------------------------------ facts
    @cached_property
    def scope(self) -> DataFrame:
        return self._keep(app.scope_customers(self.commercial_history, self.rules))

    @cached_property
    def accounts(self) -> DataFrame:
        return self._keep(app.cash_account(self.bank))

    def cleared_payments(self, start=None, end=None, undated: bool = False) -> DataFrame:
        return app.cleared_payments(self.cleared, self.open_items, self.accounts, self.scope,
                                    self.customer_types, self.commercial_history,
                                    self.credit_history, start, end, self.rules, undated)

    def net_payments(self, start=None, end=None, undated: bool = False) -> DataFrame:
        """Cleared payments of a clearing window after reversal netting.

        Reversals are netted over all history before the window is cut, since a
        payment may be reversed long after it was cleared. The counted lines are
        written first: netting reads them three times.
        """
        if start is not None or end is not None:
            inside = F.lit(True)
            if start is not None:
                inside &= F.col("clearing_date") >= F.lit(start)
            if end is not None:
                inside &= F.col("clearing_date") < F.lit(end)
            return self.payments.where(F.coalesce(inside, F.lit(undated)))
        counted = self._keep(self.cleared_payments(start, end, undated))
        return app.net_reversals(counted, self.cleared, self.open_items, self.headers,
                                 self.accounts, self.commercial_history, self.credit_history)

    @cached_property
    def payments(self) -> DataFrame:
        """Cleared payments of all history after reversal netting."""
        return self._keep(self.net_payments())

    @cached_property
    def open_payments(self) -> DataFrame:
        return self._keep(app.open_payments(self.open_items, self.cleared, self.accounts,
                                            self.scope, self.customer_types,
                                            self.commercial_history, self.credit_history,
                                            self.rules))

    @cached_property
    def all_payments(self) -> DataFrame:
        """Cleared (netted) plus open payments: the cash basis of the reports."""
        return self.payments.unionByName(self.open_payments)

    @cached_property
    def invoices(self) -> DataFrame:
        return self._keep(app.invoices(self.cleared, self.open_items, self.scope,
                                       self.commercial_history, self.credit_history))

    @cached_property
    def hops(self) -> DataFrame:
        return self._keep(app.clearing_hops(self.cleared))

    @cached_property
    def guard(self) -> DataFrame:
        return self._keep(app.payments_in(self.cleared))

    def links(self, payments: DataFrame | None = None):
        p = self.payments if payments is None else payments
        return (app.link_by_group(p, self.invoices),
                app.link_by_second_hop(p, self.invoices, self.hops, self.guard),
                app.link_by_reference(p, self.open_items, self.invoices, self.guard))

    @cached_property
    def bridge(self) -> DataFrame:
        return self._keep(app.bridge(*self.links()))

    @cached_property
    def invoice_facts(self) -> DataFrame:
        """Invoices with paid date, days late and timing."""
        return self._keep(app.effective_payment(self.invoices, self.bridge, self.payments))

    @cached_property
    def unapplied(self) -> DataFrame:
        return self._keep(app.unapplied_payments(self.payments, self.open_payments, self.bridge,
                                                 self.hops, self.guard, self.invoices,
                                                 self.headers))

    # ------------------------------------------------------------ allocation model
    @cached_property
    def deposits(self) -> DataFrame:
        return self._keep(alloc.settled_deposits(self.cleared, rules=self.rules))

    @cached_property
    def settled_invoices(self) -> DataFrame:
        return self._keep(alloc.settled_invoices(self.cleared))

    @cached_property
    def identity_groups(self) -> DataFrame:
        return self._keep(alloc.single_identity_groups(self.cleared, self.customers))

    @cached_property
    def refunds(self) -> DataFrame:
        return self._keep(alloc.refund_groups(self.deposits, self.cleared, self.rules))

    @cached_property
    def resolved(self) -> DataFrame:
        return self._keep(alloc.resolve_group(self.deposits, self.settled_invoices, self.cleared))

    @cached_property
    def allocations(self) -> DataFrame:
        return self._keep(alloc.allocate_payments(
            self.deposits, self.settled_invoices, self.identity_groups, self.refunds,
            self.resolved, self.customer_types, self.commercial_history, self.rules))

    def month_bounds(self, month: dt.date | None = None) -> tuple[dt.date, dt.date]:
        """First and last day of a month (default: the report month)."""
        start = first_of_month(month or self.report_month)
        end = add_months(start, 1) - dt.timedelta(days=1)
        return start, end
