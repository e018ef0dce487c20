"""Data-quality and reconciliation checks.

Each check returns its findings as rows; none blocks a load. Loads log the
counts (see :mod:`arlake.plans.loads`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arlake.functions.columns import latest_per_key, signed_debit
from arlake.operators.application import BRIDGE_KEY, LINK_KEYS, invoice_groups
from arlake.operators.cleanse import LINE_KEY
from arlake.operators.reports import settlement_slice
from arlake.rules import DEFAULT_RULES, Rules
from arlake.sources.schemas import RAW_KEYS

BALANCE = "decimal(19,2)"


def ambiguous_customers(status: DataFrame) -> DataFrame:
    """Customers with more than one ACTIVE sales area, with the count."""
    return (status.where(F.col("status") == "ACTIVE").groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("active_areas")).where(F.col("active_areas") > 1))


def reconcile_layers(raw_cleared: DataFrame, clean_cleared: DataFrame,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows and signed net per clearing month on the raw and cleansed sides, with a verdict."""
    raw = raw_cleared.where(F.trim("MANDT") == rules.client)
    raw = latest_per_key(raw, RAW_KEYS["cleared_lines"])
    left = raw.groupBy(F.substring(F.trim("AUGDT"), 1, 6).alias("period")).agg(
        F.count(F.lit(1)).alias("left_rows"),
        F.coalesce(F.sum(signed_debit(F.coalesce(F.col("DMBTR"), F.lit(0)), F.trim("SHKZG"))),
                   F.lit(0)).cast(BALANCE).alias("left_net"))
    right = clean_cleared.groupBy(F.date_format("clearing_date", "yyyyMM").alias("period")).agg(
        F.count(F.lit(1)).alias("right_rows"),
        F.coalesce(F.sum(signed_debit()), F.lit(0)).cast(BALANCE).alias("right_net"))
    r = right.withColumnRenamed("period", "_rperiod")
    j = left.join(r, left["period"].eqNullSafe(r["_rperiod"]), "full")
    j = j.select(F.coalesce("period", "_rperiod").alias("period"),
                 F.coalesce("left_rows", F.lit(0)).alias("left_rows"),
                 F.coalesce("left_net", F.lit(0)).cast(BALANCE).alias("left_net"),
                 F.coalesce("right_rows", F.lit(0)).alias("right_rows"),
                 F.coalesce("right_net", F.lit(0)).cast(BALANCE).alias("right_net"))
    ok = (F.col("left_rows") == F.col("right_rows")) & (F.col("left_net") == F.col("right_net"))
    return j.withColumn("verdict", F.when(ok, "OK").otherwise("MISMATCH"))


def open_cleared_overlap(open_items: DataFrame, cleared: DataFrame) -> DataFrame:
    """Line keys present on both sides, with the cleared copy's clearing date and document."""
    return cleared.select(*LINE_KEY, "clearing_date", "clearing_doc") \
        .join(open_items.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi")


def application_invariants(payments: DataFrame, bridge: DataFrame,
                           unapplied: DataFrame) -> DataFrame:
    """Linked + unapplied = total; no payment in both or neither; nothing unexplained."""
    linked = bridge.select("company", F.col("pay_year").alias("fiscal_year"),
                           F.col("pay_doc").alias("doc_id"),
                           F.col("pay_line").alias("line_no")).distinct() \
        .withColumn("_linked", F.lit(1))
    u = unapplied.where(F.col("reason") != "PENDING").groupBy(*LINE_KEY).agg(
        F.lit(1).alias("_unapplied"),
        F.max((F.col("reason") == "UNEXPLAINED").cast("int")).alias("_unexplained"))
    j = (payments.join(linked, ["company", "fiscal_year", "doc_id", "line_no"], "left")
         .join(u, LINE_KEY, "left"))
    lk, un = F.col("_linked").isNotNull(), F.col("_unapplied").isNotNull()
    amt = F.col("amount")
    return j.agg(
        F.coalesce(F.sum(amt), F.lit(0)).cast(BALANCE).alias("total_amount"),
        F.coalesce(F.sum(F.when(lk, amt)), F.lit(0)).cast(BALANCE).alias("linked_amount"),
        F.coalesce(F.sum(F.when(un, amt)), F.lit(0)).cast(BALANCE).alias("unapplied_amount"),
        F.count(F.when(lk & un, 1)).alias("in_both"),
        F.count(F.when(~lk & ~un, 1)).alias("in_neither"),
        F.count(F.when(F.col("_unexplained") == 1, 1)).alias("unexplained"))


def guard_exclusions(payments: DataFrame, invoices: DataFrame, hops: DataFrame) -> DataFrame:
    """Payment documents kept out of second-hop linking because several payments feed the child."""
    guarded = hops.where(F.col("payments_in") > 1).select(
        F.col("child_doc").alias("clearing_doc"), "payments_in").distinct()
    p = (payments.where(F.col("posting_key").isin(*LINK_KEYS))
         .join(invoice_groups(invoices), ["clearing_doc", "clearing_year"], "left_anti")
         .join(guarded, "clearing_doc"))
    first = F.min(F.struct("clearing_doc", "payments_in"))
    return p.groupBy("doc_id").agg(first.alias("_first")).select(
        "doc_id", F.col("_first.clearing_doc").alias("child_doc"), "_first.payments_in")


def slice_partition_check(invoice_facts: DataFrame, month_start: dt.date,
                          month_end: dt.date) -> DataFrame:
    """Whether the month's four slices partition the invoices settled in the month."""
    s = invoice_facts.where((F.col("paid_date") >= F.lit(month_start))
                            & (F.col("paid_date") <= F.lit(month_end)))
    s = s.withColumn("_slice", settlement_slice(month_start))
    labelled = F.col("_slice").isin("ISSUED_IN_MONTH", "DUE_IN_MONTH", "EARLY", "OVERDUE")
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LINE_KEY])
    return s.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(BALANCE).alias("total"),
        F.coalesce(F.sum(F.when(labelled, F.col("amount"))), F.lit(0)).cast(BALANCE)
        .alias("sliced_total"),
        F.count(F.lit(1)).alias("invoices"), F.count_distinct(key).alias("distinct_invoices"),
        F.count(F.when(~labelled | F.col("_slice").isNull(), 1)).alias("unlabelled"))


def boundary_effect(allocations: DataFrame, start: dt.date) -> DataFrame:
    """Share of EARLY paid 1-3 days early and of DUE_IN_MONTH paid 17+ days late."""
    spark = allocations.sparkSession
    a = allocations.where(F.col("inv_doc").isNotNull() & (F.col("posting_date") >= F.lit(start)))
    d = F.col("days_to_pay")
    edge = F.when(F.col("timing") == "EARLY", (d >= -3) & (d <= -1)) \
        .when(F.col("timing") == "DUE_IN_MONTH", d >= 17).otherwise(F.lit(False))
    g = a.groupBy("timing").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("invoice_amount").cast(BALANCE).alias("invoice_amount"),
        F.count(F.when(edge, 1)).alias("edge_invoices"),
        F.sum(F.when(edge, F.col("invoice_amount"))).cast(BALANCE).alias("edge_amount"))
    rows = spark.createDataFrame([("EARLY",), ("DUE_IN_MONTH",)], "timing string")
    j = rows.join(g, "timing", "left")
    inv_amt = F.coalesce("invoice_amount", F.lit(0)).cast(BALANCE)
    edge_amt = F.coalesce("edge_amount", F.lit(0)).cast(BALANCE)
    return j.select("timing", F.coalesce("invoices", F.lit(0)).alias("invoices"),
                    inv_amt.alias("invoice_amount"),
                    F.coalesce("edge_invoices", F.lit(0)).alias("edge_invoices"),
                    edge_amt.alias("edge_amount"),
                    F.when(inv_amt != 0, F.lit(100.0) * edge_amt.cast("double")
                           / inv_amt.cast("double")).alias("edge_share"))


def reference_data_check(collectors: DataFrame, business: DataFrame) -> DataFrame:
    """Unreviewed collectors, and holidays per calendar year (years without any give 0)."""
    unreviewed = collectors.agg(F.count(F.when(~F.col("is_reviewed"), 1)).alias("value")) \
        .select(F.lit("UNREVIEWED_COLLECTORS").alias("check"),
                F.lit(None).cast("string").alias("member"), "value")
    holidays = business.groupBy(F.year("day").cast("string").alias("member")).agg(
        F.count(F.when(F.col("is_holiday"), 1)).alias("value"))
    holidays = holidays.select(F.lit("HOLIDAYS").alias("check"), "member", "value")
    return unreviewed.unionByName(holidays)


def _dupes(df: DataFrame, key: list[str]) -> DataFrame:
    return df.groupBy(*key).count().where(F.col("count") > 1) \
        .agg(F.count(F.lit(1)).alias("violations"))


def key_violations(payments: DataFrame, invoices: DataFrame, bridge: DataFrame,
                   commercial_history: DataFrame) -> DataFrame:
    """Constraint checks: duplicate keys, NULL required values, orphans, several current versions."""
    spark: SparkSession = payments.sparkSession

    def tag(df, table, rule):
        return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                         F.col("violations").cast("bigint"))

    pay_keys = payments.select("company", F.col("fiscal_year").alias("pay_year"),
                               F.col("doc_id").alias("pay_doc"),
                               F.col("line_no").alias("pay_line")).distinct()
    inv_keys = invoices.select(F.col("fiscal_year").alias("inv_year"),
                               F.col("doc_id").alias("inv_doc"),
                               F.col("line_no").alias("inv_line")).distinct()
    h = commercial_history
    nxt = Window.partitionBy("customer_id").orderBy("valid_from")
    overlaps = (h.withColumn("_prev_to", F.lag("valid_to").over(nxt))
                .withColumn("_prev_open", F.lag(F.col("valid_to").isNull()).over(nxt))
                .where(F.col("_prev_open") | (F.col("_prev_to") >= F.col("valid_from")))
                .select("customer_id").distinct().agg(F.count(F.lit(1)).alias("violations")))
    parts = [
        tag(_dupes(payments, LINE_KEY), "payments", "DUPLICATE_KEY"),
        tag(_dupes(invoices, LINE_KEY), "invoices", "DUPLICATE_KEY"),
        tag(_dupes(bridge, BRIDGE_KEY), "bridge", "DUPLICATE_KEY"),
        tag(bridge.join(pay_keys, ["company", "pay_year", "pay_doc", "pay_line"], "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")), "bridge", "ORPHAN_PAYMENT"),
        tag(bridge.join(inv_keys, ["inv_year", "inv_doc", "inv_line"], "left_anti")
            .agg(F.count(F.lit(1)).alias("violations")), "bridge", "ORPHAN_INVOICE"),
        tag(h.where(F.col("customer_id").isNull() | F.col("valid_from").isNull())
            .agg(F.count(F.lit(1)).alias("violations")), "commercial_history", "NULL_REQUIRED"),
        tag(h.where(F.col("is_current")).groupBy("customer_id").count()
            .where(F.col("count") > 1).agg(F.count(F.lit(1)).alias("violations")),
            "commercial_history", "SEVERAL_CURRENT"),
        tag(overlaps, "commercial_history", "OVERLAP"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def differences_by_month(stored: DataFrame, current: DataFrame, key: list[str], day: str) -> DataFrame:
    """Lines added, removed and changed between two states of a table, for each month of ``day``.

    A line is known by its key within its month, so one that moved to another
    month is removed from one and added to the other. Rows are compared by
    hash, which includes where a row has NULLs.
    """
    values = [name for name in current.columns if name not in key]
    row = F.xxhash64(*values, *(F.col(name).isNull() for name in values))
    sides = [rows.select(F.trunc(day, "month").alias("month"), *key, row.alias(name)) for name, rows in (("old", stored), ("new", current))]
    lines = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("month", *key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    found = lines.groupBy("month").agg(
        F.count("old").alias("stored_lines"), F.count("new").alias("current_lines"), F.count_if(F.col("old").isNull()).alias("added"),
        F.count_if(F.col("new").isNull()).alias("removed"), F.count_if(F.coalesce(F.col("old") != F.col("new"), F.lit(False))).alias("changed"))
    return found.withColumn("rewritten", F.col("added") + F.col("removed") + F.col("changed") > 0)
