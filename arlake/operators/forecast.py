"""Monthly collections budget: T1 (portfolio x recovery rate) + T2 (cash before the
cut-off) + T3 (k x T1), spread over the month's business days.

Only the portfolio touches fact-sized data. It is built by exploding each
invoice into the (few, bounded by the look-back) months whose portfolio holds
it and joining the month's cut-off on month equality, so there is no range or
Cartesian join. Scalars such as k stay one-row DataFrames joined on the month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arlake.operators.cleanse import LINE_KEY
from arlake.operators.dimensions import attach_version, collector_key, in_scope
from arlake.rules import DEFAULT_RULES, Rules

BUCKETS = ["A1", "A2", "B", "C", "D", "E", "F", "G"]
COLLECTION_TYPES = ["UNASSIGNED", "EXTRAJUDICIAL", "LEGAL", "INACTIVE", "MANAGED"]
SEGMENT_KEY = ["bucket", "collector_key", "collection_type", "region_key", "channel", "status"]


class BudgetRefused(ValueError):
    """Raised when a budget may not be published as asked."""


def month_cutoffs(spark: SparkSession, business: DataFrame, target: dt.date,
                  lookback: int = 24, override: dt.date | None = None,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Start, end and cut-off (n-th business day) of the target and each look-back month."""
    months = spark.range(1).select(F.explode(F.sequence(
        F.add_months(F.lit(target), -lookback), F.lit(target), F.expr("INTERVAL 1 MONTH")))
        .alias("month_start"))
    cut = (business.where(F.col("business_day_of_month") == rules.cutoff_business_day)
           .select(F.trunc("day", "month").alias("month_start"), F.col("day").alias("cutoff")))
    # One cut-off per calendar month.
    out = months.join(F.broadcast(cut), "month_start", "left")
    is_target = F.col("month_start") == F.lit(target)
    cutoff = F.col("cutoff")
    if override is not None:
        cutoff = F.when(is_target, F.lit(override)).otherwise(cutoff)
    return out.select("month_start", F.last_day("month_start").alias("month_end"),
                      cutoff.alias("cutoff"), is_target.alias("is_target"))


def bucket_of(cutoff="cutoff", month_end="month_end") -> F.Column:
    """Days-past-due bucket at the cut-off; B starts at day 0."""
    d = F.datediff(F.col(cutoff), F.col("due_date"))
    return (F.when((d < 0) & (F.col("due_date") <= F.col(month_end)), "A1")
            .when(d < 0, "A2").when(d <= 30, "B").when(d <= 60, "C").when(d <= 90, "D")
            .when(d <= 180, "E").when(d <= 365, "F").otherwise("G"))


def portfolio_at_cutoff(invoice_facts: DataFrame, cutoffs: DataFrame, first_month: dt.date,
                        last_month: dt.date, commercial: DataFrame,
                        credit: DataFrame | None, collectors: DataFrame | None,
                        require_status: bool = True, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open portfolio of each month at its cut-off, bucketed, with what was collected by month end.

    An invoice belongs to month m when it was issued before m, has a due date
    and was not cleared before m's cut-off. Each invoice is exploded into the
    months between its issue and its clearing (within the look-back range) and
    joined to the broadcast cut-off table (one row per month of
    ``[first_month, last_month]``) on the month.
    """
    cuts = cutoffs.where(F.col("cutoff").isNotNull()).select("month_start", "month_end", "cutoff")
    inv = invoice_facts.where(F.col("due_date").isNotNull() & F.col("doc_date").isNotNull())
    first, last = F.lit(first_month), F.lit(last_month)
    lo = F.greatest(first, F.add_months(F.trunc("doc_date", "month"), 1))
    hi = F.least(last, F.coalesce(F.trunc("clearing_date", "month"), last))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    inv = inv.withColumn("month_start", F.explode(months))
    # One row per month of the look-back.
    p = inv.join(F.broadcast(cuts), "month_start")
    p = p.where(F.col("clearing_date").isNull() | (F.col("clearing_date") >= F.col("cutoff")))
    p = attach_version(p, commercial, "cutoff", "_ck", how="inner",
                       extra=["channel", "status", "region"], prefix="v_")
    if require_status:
        p = p.where(in_scope("v_", rules))
    else:
        p = p.where(F.col("v_channel").isin(*rules.scope_channels))
    p = p.withColumn("bucket", bucket_of())
    collected = F.when((F.col("paid_date") >= F.col("cutoff"))
                       & (F.col("paid_date") <= F.col("month_end")), F.col("amount")) \
        .otherwise(F.lit(0)).cast("decimal(15,2)")
    p = p.withColumn("collected", collected)
    if credit is not None:
        p = attach_version(p, credit, "cutoff", "_crk", extra=["analyst_name"], prefix="v_")
        p = p.withColumn("collector_key", collector_key("v_analyst_name", rules))
        # Collectors are analyst names of the fixed-size employee list, plus one unassigned key.
        p = p.join(collectors.select("collector_key", "collection_type"),
                   "collector_key")
    else:
        p = p.withColumn("collector_key", F.lit(None).cast("string")) \
            .withColumn("collection_type", F.lit(None).cast("string"))
    return p.select("month_start", *LINE_KEY, "amount", "bucket", "collector_key",
                    "collection_type", F.col("v_region").alias("region"),
                    F.col("v_channel").alias("channel"), F.col("v_status").alias("status"),
                    "collected", "cutoff", "month_end")


def recovery_rates(calibration: DataFrame, collectors: DataFrame, min_n: int = 500) -> DataFrame:
    """Rate per bucket x collection type; thin or empty cells take the bucket rate."""
    ratio = lambda c, a: F.when(F.sum(a) != 0, F.sum(c).cast("double") / F.sum(a).cast("double"))
    buckets = calibration.groupBy("bucket").agg(ratio("collected", "amount").alias("_bucket_rate"))
    cells = calibration.groupBy("bucket", "collection_type").agg(
        F.count(F.lit(1)).alias("n"), ratio("collected", "amount").alias("_cell_rate"))
    # The grid pairs each present bucket with the fixed list of collection types,
    # restricted to the types the collector list uses.
    grid = buckets.withColumn("collection_type", F.explode(F.array(
        *[F.lit(t) for t in COLLECTION_TYPES])))
    used = collectors.select("collection_type").distinct()
    # At most the five collection types.
    grid = grid.join(F.broadcast(used), "collection_type", "left_semi")
    g = grid.join(cells, ["bucket", "collection_type"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    seg = n >= min_n
    return g.select("bucket", "collection_type", n.alias("n"),
                    F.when(seg, F.col("_cell_rate")).otherwise(F.col("_bucket_rate")).alias("rate"),
                    F.when(seg, "SEGMENT").otherwise("BUCKET").alias("origin"))


def _month_cash(daily_cash: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Cash before the cut-off (T2) and over the whole month, per month of ``cutoffs``."""
    d = daily_cash.withColumn("month_start", F.trunc("day", "month"))
    # One row per month of the look-back.
    j = d.join(F.broadcast(cutoffs.select("month_start", "cutoff")), "month_start")
    return j.groupBy("month_start").agg(
        F.sum(F.when(F.col("day") < F.col("cutoff"), F.col("amount"))).alias("t2"),
        F.sum("amount").alias("cash"))


def in_month_factor(calibration: DataFrame, rates: DataFrame, daily_cash: DataFrame,
                    cutoffs: DataFrame) -> DataFrame:
    """k = sum(cash - T1 - T2) / sum(T1) over the calibration months, six decimals."""
    cal_months = cutoffs.where(~F.col("is_target")).select("month_start", "cutoff")
    # Rates: at most eight buckets times five collection types.
    t1 = (calibration.join(F.broadcast(rates.select("bucket", "collection_type", "rate")),
                           ["bucket", "collection_type"])
          .groupBy("month_start")
          .agg(F.sum(F.col("amount").cast("double") * F.col("rate")).alias("t1")))
    m = (cal_months.join(t1, "month_start", "left")
         .join(_month_cash(daily_cash, cal_months), "month_start", "left"))
    m = m.select("month_start", F.coalesce("t1", F.lit(0.0)).alias("t1"),
                 F.coalesce("t2", F.lit(0)).cast("decimal(19,2)").alias("t2"),
                 F.coalesce("cash", F.lit(0)).cast("decimal(19,2)").alias("cash"))
    whole = Window.partitionBy()
    num = F.sum(F.col("cash").cast("double") - F.col("t1") - F.col("t2").cast("double")).over(whole)
    den = F.sum("t1").over(whole)
    k = F.when(den != 0, F.round(num / den, 6)).cast("decimal(12,6)")
    return m.withColumn("k", k)


def slot_of(rules: Rules = DEFAULT_RULES) -> F.Column:
    """Profile slot of a business day: I01-I03, F01-F08 from month end, else M + weekday."""
    nth = F.col("business_day_of_month")
    back = F.col("business_days_in_month") - nth + 1
    codes = F.array(*[F.lit(c) for c in rules.weekday_codes])
    weekday_code = F.element_at(codes, F.dayofweek("day") - 1)
    return (F.when(~F.col("is_business_day"), F.lit(None).cast("string"))
            .when(nth <= 3, F.concat(F.lit("I0"), nth.cast("string")))
            .when(back <= 8, F.concat(F.lit("F0"), back.cast("string")))
            .otherwise(F.concat(F.lit("M"), weekday_code)))


def daily_profile(business: DataFrame, daily_cash: DataFrame, cutoffs: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean share of a month's business-day cash per slot, over the calibration months."""
    months = cutoffs.where(~F.col("is_target")).select("month_start")
    days = (business.where(F.col("is_business_day"))
            .withColumn("month_start", F.trunc("day", "month"))
            .join(F.broadcast(months), "month_start")  # look-back months
            .withColumn("slot", slot_of(rules)))
    cash = daily_cash.select("day", F.col("amount").cast("double").alias("_cash"))
    d = days.join(cash, "day", "left").withColumn("_cash", F.coalesce("_cash", F.lit(0.0)))
    month_total = F.sum("_cash").over(Window.partitionBy("month_start"))
    d = d.withColumn("_total", month_total).where(F.col("_total") != 0)
    return d.groupBy("slot").agg(F.avg(F.col("_cash") / F.col("_total")).alias("weight"))


def segment_budget(target_portfolio: DataFrame, rates: DataFrame) -> DataFrame:
    """Target-month portfolio per segment with its rate and expected collection."""
    region = F.upper(F.trim("region"))
    p = target_portfolio.withColumn(
        "region_key", F.when(region.isNull() | (region == ""), "(NO REGION)").otherwise(region))
    g = p.groupBy("month_start", "cutoff", *SEGMENT_KEY).agg(
        F.sum("amount").cast("decimal(19,2)").alias("portfolio"))
    r = rates.select("bucket", "collection_type", "rate", F.col("origin").alias("rate_origin"))
    # Rates: at most eight buckets times five collection types.
    g = g.join(F.broadcast(r), ["bucket", "collection_type"])
    return g.select("month_start", "cutoff", *SEGMENT_KEY, "portfolio", "rate", "rate_origin",
                    (F.col("portfolio").cast("double") * F.col("rate")).alias("expected"))


def daily_budget(segments: DataFrame, k: DataFrame, profile: DataFrame, daily_cash: DataFrame,
                 business: DataFrame, month_start: dt.date, cutoff: F.Column | dt.date,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Observed cash before the cut-off; from it, (T1 + T3) spread by renormalised weight."""
    totals = segments.groupBy("month_start").agg(F.sum("expected").alias("_t1"))
    kf = k.select(F.lit(month_start).alias("month_start"), F.col("k").cast("double").alias("_k")) \
        .distinct()
    days = (business.where(F.trunc("day", "month") == F.lit(month_start))
            .withColumn("month_start", F.lit(month_start))
            .withColumn("cutoff", F.lit(cutoff) if isinstance(cutoff, dt.date) else cutoff)
            .withColumn("slot", slot_of(rules)))
    cash = daily_cash.select("day", F.col("amount").cast("double").alias("_cash"))
    d = (days.join(cash, "day", "left")
         .join(profile.select("slot", "weight"), "slot", "left")
         .join(totals, "month_start", "left").join(kf, "month_start", "left"))
    forecast = F.col("day") >= F.col("cutoff")
    spread = forecast & F.col("is_business_day")
    w_sum = F.sum(F.when(spread, F.col("weight"))).over(Window.partitionBy("month_start"))
    t1 = F.coalesce(F.col("_t1"), F.lit(0.0))
    t13 = t1 + t1 * F.col("_k")  # without a factor there is no forecast, as in the summary
    amount = (F.when(~forecast, F.coalesce(F.col("_cash"), F.lit(0.0)))
              .when(~F.col("is_business_day"), F.lit(0.0))
              .otherwise(t13 * F.col("weight") / w_sum))
    return d.select("day", "is_business_day", "slot",
                    F.when(forecast, "FORECAST").otherwise("OBSERVED").alias("origin"),
                    amount.cast("double").alias("amount"), "month_start", "cutoff") \
        .orderBy("day")


def check_publishable(new_daily: DataFrame, stored_daily: DataFrame | None, collectors: DataFrame,
                      month_start: dt.date, month_end: dt.date, force: bool = False) -> None:
    """Guards of publishing: refuse a bad cut-off, no collectors or a silently changed cut-off."""
    cut = new_daily.agg(F.min("cutoff").alias("c")).first()["c"]
    if cut is None or not (month_start <= cut <= month_end):
        raise BudgetRefused(f"cut-off {cut} is missing or outside {month_start:%Y-%m}")
    if collectors.limit(1).count() == 0:
        raise BudgetRefused("the collector list is empty")
    if stored_daily is not None and not force:
        old = (stored_daily.where(F.col("month_start") == F.lit(month_start))
               .agg(F.min("cutoff").alias("c")).first()["c"])
        if old is not None and old != cut:
            raise BudgetRefused(f"{month_start:%Y-%m} was published with cut-off {old}; "
                                f"use force to republish with {cut}")


def publish_budget(stored_daily: DataFrame | None, new_daily: DataFrame,
                   month_start: dt.date) -> DataFrame:
    """Next state of the daily budget table: other months unchanged, this month replaced."""
    cols = ["month_start", "day", "cutoff", "origin", "amount"]
    new = new_daily.select(*cols)
    if stored_daily is None:
        return new
    kept = stored_daily.where(F.col("month_start") != F.lit(month_start)).select(*cols)
    return kept.unionByName(new)


def budget_summary(segments: DataFrame, k: DataFrame, daily_cash: DataFrame,
                   collectors: DataFrame, month_start: dt.date) -> DataFrame:
    """One row: T1, T2, T3, k, total, collectable T1, segments and fallback segments."""
    coll = collectors.select("collector_key", "is_collectable")
    # Collectors come from the fixed-size employee list.
    s = segments.join(coll, "collector_key", "left")
    seg = s.groupBy("month_start").agg(
        F.min("cutoff").alias("cutoff"), F.sum("expected").alias("t1"),
        F.sum(F.when(F.col("is_collectable"), F.col("expected")).otherwise(0.0))
        .alias("collectable_t1"),
        F.count(F.lit(1)).alias("segments"),
        F.sum(F.when(F.col("rate_origin") == "BUCKET", 1).otherwise(0)).cast("bigint")
        .alias("fallback_segments"))
    kf = k.select(F.lit(month_start).alias("month_start"), "k").distinct()
    cash = daily_cash.where(F.trunc("day", "month") == F.lit(month_start)) \
        .select("day", "amount").withColumn("month_start", F.lit(month_start))
    j = seg.join(kf, "month_start", "left")
    t2 = (j.select("month_start", "cutoff").join(cash, "month_start")
          .where(F.col("day") < F.col("cutoff")).groupBy("month_start")
          .agg(F.sum("amount").alias("t2")))
    j = j.join(t2, "month_start", "left")
    t2c = F.coalesce(F.col("t2"), F.lit(0)).cast("decimal(19,2)")
    t3 = F.col("t1") * F.col("k").cast("double")
    return j.select("month_start", "cutoff", "t1", t2c.alias("t2"), t3.alias("t3"), "k",
                    (F.col("t1") + t2c.cast("double") + t3).alias("total"), "collectable_t1",
                    "segments", "fallback_segments")


def budget_backtest(invoice_facts: DataFrame, payments: DataFrame, cutoffs: DataFrame,
                    first_month: dt.date, last_month: dt.date,
                    commercial: DataFrame, train: tuple[dt.date, dt.date],
                    test: tuple[dt.date, dt.date], rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bucket-only rates and k fitted on training months; budget against cash per test month.

    Scope is channel only (no status filter) and cash is unscoped, so the
    error measures the method, not the production segment model.
    """
    port = portfolio_at_cutoff(invoice_facts, cutoffs, first_month, last_month, commercial,
                               None, None, require_status=False, rules=rules)
    in_train = (F.col("month_start") >= F.lit(train[0])) & (F.col("month_start") <= F.lit(train[1]))
    rates = (port.where(in_train).groupBy("bucket")
             .agg(F.when(F.sum("amount") != 0, F.sum("collected").cast("double")
                         / F.sum("amount").cast("double")).alias("rate")))
    # One rate per bucket.
    t1 = (port.join(F.broadcast(rates), "bucket")
          .groupBy("month_start").agg(F.sum(F.col("amount").cast("double") * F.col("rate"))
                                      .alias("t1")))
    cash_days = payments.where(F.col("doc_date").isNotNull()).groupBy(
        F.col("doc_date").alias("day")).agg(F.sum("amount").alias("amount"))
    months = cutoffs.where(F.col("cutoff").isNotNull()).select("month_start", "cutoff")
    m = (months.join(t1, "month_start", "left")
         .join(_month_cash(cash_days, months), "month_start", "left"))
    m = m.select("month_start", F.coalesce("t1", F.lit(0.0)).alias("t1"),
                 F.coalesce("t2", F.lit(0)).cast("decimal(19,2)").alias("t2"),
                 F.coalesce("cash", F.lit(0)).cast("decimal(19,2)").alias("cash"))
    # k over the training months; the month table holds one row per month.
    whole = Window.partitionBy()
    num = F.sum(F.when(in_train, F.col("cash").cast("double") - F.col("t1")
                       - F.col("t2").cast("double"))).over(whole)
    den = F.sum(F.when(in_train, F.col("t1"))).over(whole)
    m = m.withColumn("k", F.when(den != 0, F.round(num / den, 6)).cast("decimal(12,6)"))
    in_test = (F.col("month_start") >= F.lit(test[0])) & (F.col("month_start") <= F.lit(test[1]))
    t = m.where(in_test)
    t3 = F.col("t1") * F.col("k").cast("double")
    budget = F.col("t1") + F.col("t2").cast("double") + t3
    t = t.select("month_start", "t1", "t2", t3.alias("t3"), budget.alias("budget"), "cash")
    return t.withColumn("error_pct", F.when(F.col("budget") != 0, F.lit(100.0) * (
        F.col("cash").cast("double") - F.col("budget")) / F.col("budget")))


def backtest_error(backtest: DataFrame) -> DataFrame:
    """Mean absolute percentage error and signed bias over test months."""
    b = backtest.where(F.col("error_pct").isNotNull())
    return b.agg(F.count(F.lit(1)).alias("months"), F.avg(F.abs("error_pct")).alias("mape"),
                 F.avg("error_pct").alias("bias"))


def budget_vs_actual(published_daily: DataFrame, daily_cash: DataFrame,
                     month_start: dt.date, month_end: dt.date) -> DataFrame:
    """Frozen daily budget against live cash, with running totals from month start."""
    b = published_daily.where(F.col("month_start") == F.lit(month_start)) \
        .select("day", F.col("amount").alias("budget"))
    a = daily_cash.where((F.col("day") >= F.lit(month_start)) & (F.col("day") <= F.lit(month_end))) \
        .select("day", F.col("amount").alias("actual"))
    j = b.join(a, "day", "full").withColumn("actual", F.coalesce("actual", F.lit(0))
                                             .cast("decimal(19,2)"))
    w = Window.partitionBy(F.trunc("day", "month")).orderBy("day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return j.select("day", "budget", "actual",
                    (F.col("actual").cast("double") - F.col("budget")).alias("difference"),
                    F.sum(F.coalesce("budget", F.lit(0.0))).over(w).alias("cumulative_budget"),
                    F.sum("actual").over(w).cast("decimal(19,2)").alias("cumulative_actual")) \
        .orderBy("day")
