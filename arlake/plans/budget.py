"""The monthly budget of one ledger: cut-offs, calibration, segments and daily budget."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arlake.operators import forecast as fc
from arlake.operators import reports
from arlake.plans.context import Ledger, add_months


class Budget:
    _cache: dict = {}

    @classmethod
    def of(cls, ledger: Ledger, month: dt.date | None = None, lookback: int | None = None,
           min_n: int | None = None, override: dt.date | None = None) -> "Budget":
        key = (id(ledger), month, lookback, min_n, override)
        found = cls._cache.get(key)
        if found is None:
            found = cls._cache[key] = cls(ledger, month, lookback, min_n, override)
        return found

    def __init__(self, ledger: Ledger, month=None, lookback=None, min_n=None, override=None, collectors=None):
        """``collectors``: the reviewed collector list; by default the one derived from the analysts."""
        self.L = ledger
        self.collectors = ledger.collectors if collectors is None else collectors
        self.override = override
        self.month = (month or ledger.report_month).replace(day=1)
        self.lookback = lookback if lookback is not None else ledger.rules.lookback_months
        self.min_n = min_n if min_n is not None else ledger.rules.min_rate_rows
        self.first_month = add_months(self.month, -self.lookback)
        self.month_end = add_months(self.month, 1) - dt.timedelta(days=1)

    @cached_property
    def cutoffs(self) -> DataFrame:
        return self.L._keep(fc.month_cutoffs(self.L.spark, self.L.business, self.month,
                                             self.lookback, self.override, rules=self.L.rules))

    @cached_property
    def cutoff(self) -> dt.date | None:
        """The target month's cut-off (one row of the bounded cut-off table)."""
        row = self.cutoffs.where(F.col("is_target")).select("cutoff").first()
        return row[0] if row else None

    @cached_property
    def daily_cash(self) -> DataFrame:
        return self.L._keep(reports.daily_collections(self.L.all_payments,
                                                      self.L.commercial_history, self.L.rules))

    @cached_property
    def portfolio(self) -> DataFrame:
        L = self.L
        return L._keep(fc.portfolio_at_cutoff(
            L.invoice_facts, self.cutoffs, self.first_month, self.month, L.commercial_history,
            L.credit_history, self.collectors, rules=L.rules))

    @property
    def calibration(self) -> DataFrame:
        return self.portfolio.where(F.col("month_start") != F.lit(self.month))

    @property
    def target_portfolio(self) -> DataFrame:
        return self.portfolio.where(F.col("month_start") == F.lit(self.month))

    @cached_property
    def rates(self) -> DataFrame:
        return self.L._keep(fc.recovery_rates(self.calibration, self.collectors, self.min_n))

    @cached_property
    def k(self) -> DataFrame:
        return self.L._keep(fc.in_month_factor(self.calibration, self.rates, self.daily_cash,
                                               self.cutoffs))

    @cached_property
    def profile(self) -> DataFrame:
        return self.L._keep(fc.daily_profile(self.L.business, self.daily_cash, self.cutoffs,
                                             self.L.rules))

    @cached_property
    def segments(self) -> DataFrame:
        return self.L._keep(fc.segment_budget(self.target_portfolio, self.rates))

    @cached_property
    def daily(self) -> DataFrame:
        return self.L._keep(fc.daily_budget(self.segments, self.k, self.profile, self.daily_cash,
                                            self.L.business, self.month, self.cutoff,
                                            self.L.rules))

    BUILD_STEPS = (("cutoffs", "daily_cash"), ("cutoff", "portfolio"), ("rates", "profile"),
                   ("k", "segments"), ("daily",))

    def prepare(self) -> "Budget":
        """Build the budget's tables step by step, each step's jobs concurrently."""
        self.L.prepare(until="invoice_facts")
        for step in self.BUILD_STEPS:
            pending = [name for name in step if name not in self.__dict__]
            with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
                list(pool.map(lambda name: getattr(self, name), pending))
        return self

    def summary(self) -> DataFrame:
        return fc.budget_summary(self.segments, self.k, self.daily_cash, self.collectors,
                                 self.month)
