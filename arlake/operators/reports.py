"""Ageing and collections reports.

Monthly reports take the month's first and last day explicitly. Multi-line
reports are built as one pass that tags each input row with the report lines
it feeds (``inline`` of an array of structs), then one aggregation, so no
report needs a cross join of partial totals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arlake.functions.columns import signed_debit
from arlake.operators.application import BRIDGE_KEY
from arlake.operators.cleanse import LINE_KEY
from arlake.operators.dimensions import attach_version, in_scope
from arlake.rules import DEFAULT_RULES, Rules

BALANCE = "decimal(19,2)"


def _in_range(col: str, start: dt.date, end: dt.date) -> F.Column:
    return (F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(end))


def _zero(col) -> F.Column:
    return F.coalesce(col, F.lit(0)).cast(BALANCE)


def days_overdue(as_of: dt.date) -> F.Column:
    """Days past due at ``as_of``; NULL when not yet due or without a due date."""
    return F.when(F.col("due_date") < F.lit(as_of), F.datediff(F.lit(as_of), F.col("due_date")))


def balance_snapshot(open_items: DataFrame, commercial: DataFrame, credit: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """Per customer: signed open balance split by days overdue, line counts and dunning.

    One aggregation with conditional sums; partial aggregation runs before the
    shuffle, so a customer with a large share of open lines costs one row per task.
    """
    o = (open_items.where(F.col("doc_type") != "SA")
         .withColumn("_signed", signed_debit()).withColumn("_days", days_overdue(as_of)))
    d, s = F.col("_days"), F.col("_signed")

    def band(cond):
        return _zero(F.sum(F.when(cond, s)))

    agg = o.groupBy("customer_id").agg(
        _zero(F.sum(s)).alias("balance"),
        band(d.isNull()).alias("not_due"),
        band((d >= 1) & (d <= 16)).alias("grace_1_16"),
        band(d >= 17).alias("overdue"),
        band((d >= 17) & (d <= 31)).alias("overdue_17_31"),
        band((d >= 32) & (d <= 180)).alias("overdue_32_180"),
        band(d >= 181).alias("overdue_181_plus"),
        F.count(F.lit(1)).alias("open_lines"),
        F.max(d).cast("int").alias("max_days_overdue"),
        F.count("dunning_level").alias("dunned_lines"),
        F.max("dunning_level").alias("max_dunning_level"))
    agg = agg.withColumn("snapshot_date", F.lit(as_of))
    agg = attach_version(agg, commercial, "snapshot_date", "commercial_key")
    agg = attach_version(agg, credit, "snapshot_date", "credit_key")
    return agg.select("snapshot_date", "customer_id", "balance", "not_due", "grace_1_16",
                      "overdue", "overdue_17_31", "overdue_32_180", "overdue_181_plus",
                      "open_lines", "max_days_overdue", "dunned_lines", "max_dunning_level",
                      "commercial_key", "credit_key")


def open_item_ageing(open_items: DataFrame, customer_types: DataFrame, commercial: DataFrame,
                     credit: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open-line detail with its ageing band, for in-scope customers with a tax id."""
    o = open_items.where(F.col("doc_type") != "SA").join(
        customer_types.where(F.col("customer_type") != "NO_TAX_ID")
        .select("customer_id", "customer_type"), "customer_id")
    o = o.withColumn("_as_of", F.lit(as_of))
    o = attach_version(o, commercial, "_as_of", "commercial_key", how="inner",
                       extra=["channel", "status"])
    o = o.where(in_scope(rules=rules))
    o = attach_version(o, credit, "_as_of", "credit_key")
    return o.select(
        *LINE_KEY, "doc_type", "doc_date", "due_date", "side", "amount",
        signed_debit().alias("signed_amount"), days_overdue(as_of).alias("days_overdue"),
        ageing_band_expr(as_of).alias("band"), "customer_type", "channel", "status",
        "commercial_key", "credit_key")


def ageing_band_expr(as_of: dt.date) -> F.Column:
    d = days_overdue(as_of)
    return (F.when(d.isNull(), "NOT_DUE").when(d <= 16, "GRACE_1_16")
            .when(d <= 31, "OVERDUE_17_31").when(d <= 180, "OVERDUE_32_180")
            .otherwise("OVERDUE_181_PLUS"))


def scoped_on(df: DataFrame, commercial: DataFrame, date_col: str,
              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose customer's commercial version valid on ``date_col`` is in scope."""
    j = attach_version(df, commercial, date_col, "_scope_key", how="inner",
                       extra=["channel", "status"], prefix="_sc_")
    return j.where(in_scope("_sc_", rules)).drop("_scope_key", "_sc_channel", "_sc_status")


def daily_collections(payments: DataFrame, commercial: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cash per document date from customers in scope on that date (open payments included)."""
    p = scoped_on(payments.where(F.col("doc_date").isNotNull()), commercial, "doc_date", rules)
    return p.groupBy(F.col("doc_date").alias("day")).agg(
        _zero(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("payments"),
        F.count_distinct("customer_id").alias("customers"))


def settlement_slice(month_start: dt.date) -> F.Column:
    """Slice of an invoice paid in a month: issued in it, else its timing class."""
    return (F.when(F.col("doc_date") >= F.lit(month_start), "ISSUED_IN_MONTH")
            .when(F.col("timing") == "DUE_IN_MONTH", "DUE_IN_MONTH")
            .when(F.col("timing") == "EARLY", "EARLY")
            .otherwise("OVERDUE"))


def _fixed_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


BREAKDOWN_ROWS = [(1, "DUE_IN_MONTH"), (2, "ISSUED_IN_MONTH"), (3, "EARLY"), (4, "OVERDUE"),
                  (5, "INVOICES_SETTLED"), (6, "UNAPPLIED_CASH"), (7, "RESIDUAL"),
                  (8, "CASH_BY_DOC_DATE"), (9, "CASH_BY_CLEARING_DATE"),
                  (10, "CASH_BY_POSTING_DATE")]


def _tagged(df: DataFrame, tags: list[tuple[str, F.Column]]) -> DataFrame:
    """One (concept, amount) row per tag whose amount is not NULL."""
    structs = [F.struct(F.lit(name).alias("concept"), amt.cast(BALANCE).alias("amount"))
               for name, amt in tags]
    return df.select(F.inline(F.array(*structs))).where(F.col("amount").isNotNull())


def collections_breakdown(invoice_facts: DataFrame, payments: DataFrame, unapplied: DataFrame,
                          month_start: dt.date, month_end: dt.date) -> DataFrame:
    """Ten-line bridge from invoices settled in the month to the month's cash."""
    spark = invoice_facts.sparkSession
    settled = invoice_facts.where(_in_range("paid_date", month_start, month_end)) \
        .withColumn("_slice", settlement_slice(month_start))
    amt = F.col("amount")
    inv_rows = _tagged(settled, [
        ("DUE_IN_MONTH", F.when(F.col("_slice") == "DUE_IN_MONTH", amt)),
        ("ISSUED_IN_MONTH", F.when(F.col("_slice") == "ISSUED_IN_MONTH", amt)),
        ("EARLY", F.when(F.col("_slice") == "EARLY", amt)),
        ("OVERDUE", F.when(F.col("_slice") == "OVERDUE", amt)),
        ("INVOICES_SETTLED", amt), ("RESIDUAL", -amt)])
    unapp_keys = unapplied.select(*LINE_KEY).distinct().withColumn("_unapplied", F.lit(True))
    p = payments.join(unapp_keys, LINE_KEY, "left")
    in_doc = _in_range("doc_date", month_start, month_end)
    pay_rows = _tagged(p, [
        ("CASH_BY_DOC_DATE", F.when(in_doc, amt)),
        ("CASH_BY_CLEARING_DATE", F.when(_in_range("clearing_date", month_start, month_end), amt)),
        ("CASH_BY_POSTING_DATE", F.when(_in_range("posting_date", month_start, month_end), amt)),
        ("UNAPPLIED_CASH", F.when(in_doc & F.col("_unapplied").isNotNull(), amt)),
        ("RESIDUAL", F.when(in_doc & F.col("_unapplied").isNull(), amt))])
    sums = inv_rows.unionByName(pay_rows).groupBy("concept").agg(F.sum("amount").alias("amount"))
    rows = _fixed_rows(spark, BREAKDOWN_ROWS, "row int, concept string")
    out = rows.join(sums, "concept", "left").withColumn("amount", _zero(F.col("amount")))
    total = F.max(F.when(F.col("row") == 5, F.col("amount"))).over(Window.partitionBy())
    pct = (F.when(F.col("row") <= 4, F.when(total != 0, F.lit(100.0) * F.col("amount") / total))
           .when(F.col("row") == 5, F.lit(100.0)))
    return out.select("row", "concept", "amount", pct.cast("double").alias("pct")).orderBy("row")


def _month_payments(payments: DataFrame, month_start, month_end) -> DataFrame:
    return payments.where(_in_range("doc_date", month_start, month_end))


def unapplied_summary(unapplied: DataFrame, payments: DataFrame, month_start: dt.date,
                      month_end: dt.date) -> DataFrame:
    """Count and amount of the month's unapplied payments per reason, largest first."""
    j = unapplied.select(*LINE_KEY, "reason").join(
        _month_payments(payments, month_start, month_end).select(*LINE_KEY, "amount"), LINE_KEY)
    return (j.groupBy("reason").agg(F.count(F.lit(1)).alias("payments"),
                                    _zero(F.sum("amount")).alias("amount"))
            .orderBy(F.desc("amount"), "reason"))


def cash_by_date_basis(payments: DataFrame, month_start: dt.date, month_end: dt.date) -> DataFrame:
    """The month's payment count and amount by document, clearing and posting date."""
    spark = payments.sparkSession
    bases = [("DOC_DATE", "doc_date"), ("CLEARING_DATE", "clearing_date"),
             ("POSTING_DATE", "posting_date")]
    structs = [F.struct(F.lit(name).alias("basis"),
                        F.when(_in_range(col, month_start, month_end), F.col("amount"))
                        .alias("amount")) for name, col in bases]
    tagged = payments.select(F.inline(F.array(*structs))).where(F.col("amount").isNotNull())
    sums = tagged.groupBy("basis").agg(F.count(F.lit(1)).alias("payments"),
                                       F.sum("amount").alias("amount"))
    rows = _fixed_rows(spark, [(b,) for b, _ in bases], "basis string")
    return rows.join(sums, "basis", "left").select(
        "basis", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        _zero(F.col("amount")).alias("amount"))


def date_slice(month_start: dt.date, month_end: dt.date) -> F.Column:
    """Slice by dates only: issued in month, due in month, due after it (early), else overdue."""
    return (F.when(F.col("doc_date") >= F.lit(month_start), "ISSUED_IN_MONTH")
            .when(_in_range("due_date", month_start, month_end), "DUE_IN_MONTH")
            .when(F.col("due_date") > F.lit(month_end), "EARLY")
            .otherwise("OVERDUE"))


def slice_profile(invoice_facts: DataFrame, month_start: dt.date, month_end: dt.date) -> DataFrame:
    """Invoices paid in the month per slice: count, customers, amount, share, oldest dates."""
    s = invoice_facts.where(_in_range("paid_date", month_start, month_end)) \
        .withColumn("slice", date_slice(month_start, month_end))
    g = s.groupBy("slice").agg(
        F.count(F.lit(1)).alias("invoices"), F.count_distinct("customer_id").alias("customers"),
        _zero(F.sum("amount")).alias("amount"), F.min("doc_date").alias("oldest_doc_date"),
        F.min("due_date").alias("oldest_due_date"))
    total = F.sum("amount").over(Window.partitionBy())
    share = F.when(total != 0, F.lit(100.0) * F.col("amount") / total).cast("double")
    return g.select("slice", "invoices", "customers", "amount", share.alias("share"),
                    "oldest_doc_date", "oldest_due_date")


def top_invoices(invoice_facts: DataFrame, customers: DataFrame, month_start: dt.date,
                 month_end: dt.date, slice_name: str = "OVERDUE", n: int = 100) -> DataFrame:
    """The n largest invoices of one slice paid in the month (a top-k report)."""
    s = (invoice_facts.where(_in_range("paid_date", month_start, month_end))
         .where(date_slice(month_start, month_end) == slice_name))
    order = [F.col("amount").desc(), F.col("company").asc_nulls_last(),
             F.col("fiscal_year").asc_nulls_last(), F.col("doc_id").asc_nulls_last(),
             F.col("line_no").asc_nulls_last()]
    top = s.orderBy(*order).limit(n)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    named = top.join(customers.select("customer_id", "name"), "customer_id", "left")
    return named.select("rank", "company", "customer_id", "fiscal_year", "doc_id", "line_no",
                        "amount", "doc_date", "due_date", "paid_date", "name").orderBy("rank")


def unapplied_worklist(unapplied: DataFrame, payments: DataFrame, customers: DataFrame,
                       month_start: dt.date, month_end: dt.date) -> DataFrame:
    """Each unapplied payment of the month, by reason and descending amount."""
    p = _month_payments(payments, month_start, month_end).select(*LINE_KEY, "doc_date", "amount")
    j = unapplied.select(*LINE_KEY, "clearing_doc", "reason").join(p, LINE_KEY)
    j = j.join(customers.select("customer_id", "name"), "customer_id", "left")
    return j.select(*LINE_KEY, "name", "doc_date", "amount", "clearing_doc", "reason") \
        .orderBy("reason", F.desc("amount"), *LINE_KEY)


def cash_by_settlement(payments: DataFrame, bridge: DataFrame, invoice_facts: DataFrame,
                       month_start: dt.date, month_end: dt.date) -> DataFrame:
    """The month's cash split by whether each payment's linked invoices were paid in the month."""
    p = _month_payments(payments, month_start, month_end)
    inv = invoice_facts.select(
        "company", F.col("fiscal_year").alias("inv_year"), F.col("doc_id").alias("inv_doc"),
        F.col("line_no").alias("inv_line"),
        _in_range("paid_date", month_start, month_end).alias("_in_month")) \
        .groupBy("company", "inv_year", "inv_doc", "inv_line") \
        .agg(F.max(F.coalesce("_in_month", F.lit(False)).cast("int")).alias("_in_month"))
    links = bridge.select(*BRIDGE_KEY).join(inv, ["company", "inv_year", "inv_doc", "inv_line"],
                                            "left")
    per_pay = links.groupBy("company", F.col("pay_year").alias("fiscal_year"),
                            F.col("pay_doc").alias("doc_id"),
                            F.col("pay_line").alias("line_no")).agg(
        F.count(F.lit(1)).alias("_links"),
        F.sum(F.coalesce("_in_month", F.lit(0))).alias("_in"))
    j = p.join(per_pay, ["company", "fiscal_year", "doc_id", "line_no"], "left")
    cls = (F.when(F.col("_links").isNull(), "UNLINKED")
           .when(F.col("_in") == F.col("_links"), "ALL_IN_MONTH")
           .when(F.col("_in") == 0, "NONE_IN_MONTH").otherwise("SOME_IN_MONTH"))
    g = j.groupBy(cls.alias("class")).agg(F.count(F.lit(1)).alias("payments"),
                                          _zero(F.sum("amount")).alias("amount"))
    total = F.sum("amount").over(Window.partitionBy())
    return g.select("class", "payments", "amount",
                    F.when(total != 0, F.lit(100.0) * F.col("amount") / total).cast("double")
                    .alias("share"))


def link_coverage(payments: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per clearing year: payments, total cash and the part linked to invoices."""
    linked = bridge.select("company", F.col("pay_year").alias("fiscal_year"),
                           F.col("pay_doc").alias("doc_id"),
                           F.col("pay_line").alias("line_no")).distinct() \
        .withColumn("_linked", F.lit(True))
    j = payments.join(linked, ["company", "fiscal_year", "doc_id", "line_no"], "left")
    return j.groupBy("clearing_year").agg(
        F.count(F.lit(1)).alias("payments"), _zero(F.sum("amount")).alias("total"),
        _zero(F.sum(F.when(F.col("_linked"), F.col("amount")))).alias("linked"))


def payment_behaviour(invoice_facts: DataFrame, customer_types: DataFrame, commercial: DataFrame,
                      exclude_platforms: bool = True) -> DataFrame:
    """Days to pay, amount-weighted days and on-time share per month and channel (ratios of sums)."""
    i = invoice_facts.where(F.col("paid_date").isNotNull() & F.col("due_date").isNotNull())
    if exclude_platforms:
        platforms = customer_types.where(F.col("customer_type").isin("GATEWAY", "MARKETPLACE"))
        i = i.join(platforms.select("customer_id"), "customer_id", "left_anti")
    v = commercial.select(F.col("version_key").alias("commercial_key"), "channel")
    i = i.join(v, "commercial_key", "left")
    amt, days = F.col("amount").cast("double"), F.col("days_late").cast("double")
    total = F.sum(amt)
    return i.groupBy(F.trunc("paid_date", "month").alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("invoices"), F.avg(days).alias("avg_days"),
        F.when(total != 0, F.sum(days * amt) / total).alias("weighted_days"),
        F.when(total != 0, F.sum(F.when(days <= 0, amt).otherwise(0.0)) / total)
        .alias("on_time_share"))


def lateness_band() -> F.Column:
    d = F.col("days_late")
    return (F.when(d.isNull(), "NO_DUE_DATE").when(d < 0, "EARLY").when(d == 0, "ON_DAY")
            .when(d <= 15, "LATE_1_15").when(d <= 30, "LATE_16_30").when(d <= 60, "LATE_31_60")
            .otherwise("LATE_OVER_60"))


def lateness_bands(invoice_facts: DataFrame, month_start: dt.date, month_end: dt.date) -> DataFrame:
    """Invoices paid in the month by days late."""
    s = invoice_facts.where(_in_range("paid_date", month_start, month_end))
    return s.groupBy(lateness_band().alias("band")).agg(
        F.count(F.lit(1)).alias("invoices"), _zero(F.sum("amount")).alias("amount"))


def credit_utilisation(snapshot: DataFrame, credit_history: DataFrame) -> DataFrame:
    """Sum of balances over sum of limits per risk class; never a mean of ratios."""
    v = credit_history.select(F.col("version_key").alias("credit_key"), "risk_class",
                              "credit_limit")
    j = snapshot.join(v, "credit_key")
    limit = F.sum("credit_limit")
    return j.groupBy("risk_class").agg(
        F.count(F.lit(1)).alias("customers"), _zero(F.sum("balance")).alias("balance"),
        _zero(limit).alias("credit_limit"),
        F.when(limit != 0, F.sum("balance").cast("double") / limit.cast("double"))
        .alias("utilisation"))


DIMENSION_MEMBERS = {"channel": ("commercial", "channel"),
                     "salesperson": ("commercial", "salesperson_name"),
                     "field_collector": ("credit", "field_collector_name"),
                     "customer_type": ("types", "customer_type")}


def collections_by_dimension(payments: DataFrame, commercial: DataFrame, credit: DataFrame,
                             customer_types: DataFrame, by: str = "channel") -> DataFrame:
    """Monthly cash by channel, salesperson, field collector or customer type."""
    source, column = DIMENSION_MEMBERS[by]
    p = payments.where(F.col("doc_date").isNotNull())
    if source == "types":
        p = p.join(customer_types.select("customer_id", F.col(column).alias("member")),
                   "customer_id", "left")
    else:
        history = commercial if source == "commercial" else credit
        p = attach_version(p, history, "doc_date", "_member_key", extra=[column], prefix="_m_")
        p = p.withColumnRenamed(f"_m_{column}", "member")
    return p.groupBy(F.trunc("doc_date", "month").alias("month"), "member").agg(
        F.count(F.lit(1)).alias("payments"), _zero(F.sum("amount")).alias("amount"))


def open_items_by_collector(ageing: DataFrame, credit: DataFrame, collectors: DataFrame,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open balance, overdue part and line counts per collector at ``as_of`` (daily worklist).

    ``ageing`` is the open-item ageing detail; the collector is the analyst of
    the credit version it carries.
    """
    from arlake.operators.dimensions import collector_key
    v = credit.select(F.col("version_key").alias("credit_key"), "analyst_name")
    a = ageing.join(v, "credit_key", "left").withColumn("collector_key",
                                                        collector_key(rules=rules))
    a = a.join(collectors.select("collector_key", "collection_type"), "collector_key", "left")
    overdue = F.col("days_overdue") >= 17
    g = a.groupBy("collector_key", "collection_type").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("open_lines"),
        _zero(F.sum("signed_amount")).alias("balance"),
        _zero(F.sum(F.when(overdue, F.col("signed_amount")))).alias("overdue"),
        F.count(F.when(overdue, 1)).alias("overdue_lines"))
    return g.withColumn("overdue_share", F.when(F.col("balance") != 0, F.col("overdue").cast(
        "double") / F.col("balance").cast("double")))


def unapplied_ageing(unapplied: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Unapplied payments by reason and days since their document date, for follow-up."""
    j = unapplied.select(*LINE_KEY, "reason").join(
        payments.select(*LINE_KEY, "doc_date", "amount"), LINE_KEY)
    d = F.datediff(F.lit(as_of), F.col("doc_date"))
    band = (F.when(d.isNull(), "NO_DATE").when(d <= 7, "0-7 d").when(d <= 30, "8-30 d")
            .when(d <= 90, "31-90 d").otherwise("+90 d"))
    return j.groupBy("reason", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("payments"), _zero(F.sum("amount")).alias("amount"),
        F.min("doc_date").alias("oldest_doc_date"))


def budget_by_collector(segments: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Frozen expected collection per collector against what came in from the same invoices.

    Both sides cover the month's open portfolio from the cut-off to month end;
    cash on other invoices is in neither.
    """
    budget = segments.groupBy("collector_key").agg(F.sum("expected").alias("budget"))
    actual = portfolio.groupBy("collector_key").agg(_zero(F.sum("collected")).alias("actual"))
    return budget.join(actual, "collector_key", "full").select(
        "collector_key", "budget", _zero(F.col("actual")).alias("actual"),
        (_zero(F.col("actual")).cast("double") - F.col("budget")).alias("difference"))
