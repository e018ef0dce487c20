"""Proportional allocation: the older settlement model, still reported alongside the bridge.

A settled deposit is spread over the invoices of its resolved clearing group in
proportion to their amounts. A group holding several deposits and several
invoices is a reconciliation batch and keeps one full-amount row per deposit.
Its rules differ from :mod:`arlake.operators.application`; the two are kept apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arlake.operators.application import timing_class
from arlake.operators.cleanse import LINE_KEY
from arlake.operators.dimensions import attach_version, in_scope
from arlake.rules import DEFAULT_RULES, Rules

GROUP = ["clearing_doc", "clearing_year"]
INVOICE_TYPES = ("F1", "F2", "F3", "F4", "F5", "F6")


def settled_deposits(cleared: DataFrame, start: dt.date | None = None,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credit payment lines with the deposit text or a bank reference, minus self-cancelling pairs.

    A self-cleared line is dropped when its own document has another debit
    payment line of the same amount (the pair cancels out).
    """
    d = cleared.where((F.col("doc_type") == "DZ")
                      & ((F.col("text") == rules.deposit_text)
                         | F.col("text").startswith(rules.bank_ref_prefix))
                      & F.col("side").isNotNull() & (F.col("side") != "S")
                      & (F.col("amount") > 0))
    if start is not None:
        d = d.where(F.col("clearing_date") >= F.lit(start))
    debits = cleared.where((F.col("doc_type") == "DZ") & (F.col("side") == "S")).select(
        "company", "customer_id", "fiscal_year", "doc_id",
        F.col("line_no").alias("_other_line"), "amount")
    cancelled = (d.where(F.col("clearing_doc") == F.col("doc_id"))
                 .join(debits, ["company", "customer_id", "fiscal_year", "doc_id", "amount"])
                 .where(F.col("_other_line") != F.col("line_no"))
                 .select(*LINE_KEY).distinct())
    return d.join(cancelled, LINE_KEY, "left_anti").select(
        *LINE_KEY, "doc_date", "posting_date", "clearing_date", "clearing_doc", "clearing_year",
        "amount")


def settled_invoices(cleared: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Cleared lines of invoice types F1-F6, debit or credit, without a scope filter."""
    i = cleared.where(F.col("doc_type").isin(*INVOICE_TYPES))
    if start is not None:
        i = i.where(F.col("clearing_date") >= F.lit(start))
    return i.select(*LINE_KEY, "doc_date", "due_date", "posting_date", "clearing_date",
                    "clearing_doc", "clearing_year", "amount")


def identity() -> F.Column:
    """Tax identity of a customer; one without a tax id is an identity of its own."""
    return F.coalesce(F.col("tax_id"), F.concat(F.lit("NO_TAX_ID_"), F.col("customer_id")))


def single_identity_groups(cleared: DataFrame, customers: DataFrame) -> DataFrame:
    """Clearing groups whose lines (of known customers) all share one tax identity."""
    j = cleared.select("customer_id", *GROUP).join(
        customers.select("customer_id", "tax_id"), "customer_id")
    g = j.groupBy(*GROUP).agg(F.count_distinct(identity()).alias("_n"),
                              F.min(identity()).alias("identity"))
    return g.where(F.col("_n") == 1).select(*GROUP, "identity")


def onward_groups(cleared: DataFrame) -> DataFrame:
    """Documents whose credit lines clear into exactly one other group (smallest year)."""
    edges = (cleared.where((F.col("side") == "H") & (F.col("clearing_doc") != F.col("doc_id")))
             .select("doc_id", "clearing_doc", "clearing_year").distinct())
    return (edges.groupBy("doc_id")
            .agg(F.count_distinct("clearing_doc").alias("_n"),
                 F.min("clearing_doc").alias("onward_doc"),
                 F.min("clearing_year").alias("onward_year"))
            .where(F.col("_n") == 1).drop("_n"))


def resolve_group(deposits: DataFrame, invoices: DataFrame, cleared: DataFrame) -> DataFrame:
    """Resolved invoice group per deposit group: own (DIRECT), unique onward (ONWARD), else own."""
    groups = deposits.select(*GROUP).distinct()
    inv = invoices.select(*GROUP).distinct()
    own = inv.withColumn("_own", F.lit(True))
    onward_inv = inv.select(F.col("clearing_doc").alias("onward_doc"),
                            F.col("clearing_year").alias("onward_year"),
                            F.lit(True).alias("_onward"))
    ow = onward_groups(cleared).withColumnRenamed("doc_id", "_from_doc")
    g = groups.join(own, GROUP, "left")
    g = g.join(ow, g["clearing_doc"] == ow["_from_doc"], "left")
    g = g.join(onward_inv, ["onward_doc", "onward_year"], "left")
    direct, onward = F.col("_own").isNotNull(), F.col("_onward").isNotNull()
    return g.select(
        *GROUP,
        F.when(direct, F.col("clearing_doc")).when(onward, F.col("onward_doc"))
        .otherwise(F.col("clearing_doc")).alias("resolved_doc"),
        F.when(direct, F.col("clearing_year")).when(onward, F.col("onward_year"))
        .otherwise(F.col("clearing_year")).alias("resolved_year"),
        F.when(direct, "DIRECT").when(onward, "ONWARD").otherwise("NONE").alias("how"))


def refund_groups(deposits: DataFrame, cleared: DataFrame,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Groups with one deposit that refund adjustments cancel to within the tolerance."""
    dep = (deposits.groupBy(*GROUP)
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("deposit_amount"))
           .where(F.col("_n") == 1).drop("_n"))
    ref = (cleared.where((F.col("doc_type") == "SA")
                         & F.col("text").startswith(rules.refund_text_prefix))
           .groupBy(*GROUP).agg(F.sum("amount").alias("refund_amount")))
    j = dep.join(ref, GROUP)
    tol = F.lit(rules.refund_tolerance).cast("decimal(15,2)")
    return j.where(F.abs(F.col("deposit_amount") - F.col("refund_amount")) < tol).select(
        *GROUP, F.col("deposit_amount").cast("decimal(15,2)"),
        F.col("refund_amount").cast("decimal(15,2)"))


def allocate_payments(deposits: DataFrame, invoices: DataFrame, identity_groups: DataFrame,
                      refunds: DataFrame, resolved: DataFrame, customer_types: DataFrame,
                      commercial: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deposit x invoice allocations of the resolved group, plus batch and unmatched rows.

    Output rows grow with deposits plus invoices: a batch group (2+ deposits and
    2+ invoices) never pairs its members, and other groups pair one side of
    size one with the other. Invoices of customers without a tax id are
    removed before totals are taken, so the shares of a deposit add up to it,
    and a deposit left without invoices keeps its row.
    """
    pay_counts = deposits.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_pays"))
    inv_counts = invoices.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("_invs"))
    no_tax_id = customer_types.where(F.col("customer_type") == "NO_TAX_ID").select("customer_id")
    invoices = invoices.join(no_tax_id, "customer_id", "left_anti")
    types = customer_types.select("customer_id", "customer_type")

    dep = (deposits.join(identity_groups.select(*GROUP), GROUP, "left_semi")
           .join(refunds.select(*GROUP), GROUP, "left_anti")
           .join(types, "customer_id"))
    dep = dep.where(F.col("customer_type") != "NO_TAX_ID").drop("customer_type")
    dep = attach_version(dep, commercial, "doc_date", "commercial_key", how="inner",
                         extra=["channel", "status"], prefix="_v_")
    dep = dep.where(in_scope("_v_", rules)).drop("_v_channel", "_v_status")
    dep = (dep.join(pay_counts, GROUP, "left").join(inv_counts, GROUP, "left")
           .join(resolved.select(*GROUP, "resolved_doc", "resolved_year"), GROUP, "left"))
    is_batch = (F.col("_pays") > 1) & (F.coalesce(F.col("_invs"), F.lit(0)) > 1)
    dep = dep.withColumn("_batch", is_batch).withColumnRenamed("amount", "deposit_amount")

    inv = invoices.select(
        F.col("clearing_doc").alias("resolved_doc"), F.col("clearing_year").alias("resolved_year"),
        F.col("fiscal_year").alias("inv_year"),
        F.col("doc_id").alias("inv_doc"), F.col("line_no").alias("inv_line"), "due_date",
        F.col("amount").alias("invoice_amount"))
    totals = inv.groupBy("resolved_doc", "resolved_year").agg(F.sum("invoice_amount").alias("_inv_total"))
    paired = (dep.where(~F.col("_batch"))
              .join(inv, ["resolved_doc", "resolved_year"])
              .join(totals, ["resolved_doc", "resolved_year"], "left"))
    allocated = F.when(F.col("_inv_total") != 0,
                       F.col("deposit_amount").cast("double") * F.col("invoice_amount").cast("double")
                       / F.col("_inv_total").cast("double"))
    paired = paired.select(
        *LINE_KEY, "posting_date", "deposit_amount", "inv_year", "inv_doc", "inv_line",
        "due_date", "invoice_amount", allocated.alias("allocated"),
        F.lit(None).cast("string").alias("reason"), "commercial_key")

    has_invoice = dep.join(inv.select("resolved_doc", "resolved_year").distinct(),
                           ["resolved_doc", "resolved_year"], "left_semi")
    unmatched = dep.where(F.col("_batch")).unionByName(
        dep.where(~F.col("_batch")).join(has_invoice.select(*LINE_KEY), LINE_KEY, "left_anti"))
    unmatched = unmatched.select(
        *LINE_KEY, "posting_date", "deposit_amount",
        F.lit(None).cast("int").alias("inv_year"), F.lit(None).cast("string").alias("inv_doc"),
        F.lit(None).cast("int").alias("inv_line"), F.lit(None).cast("date").alias("due_date"),
        F.lit(None).cast("decimal(15,2)").alias("invoice_amount"),
        F.col("deposit_amount").cast("double").alias("allocated"),
        F.when(F.col("_batch"), "BATCH").otherwise("NO_INVOICE").alias("reason"),
        "commercial_key")
    out = paired.unionByName(unmatched)
    return out.select(
        "company", "customer_id", "fiscal_year", "doc_id", "line_no", "posting_date",
        "deposit_amount", "inv_year", "inv_doc", "inv_line", "due_date", "invoice_amount",
        "allocated", F.datediff("posting_date", "due_date").alias("days_to_pay"), "reason",
        F.when(F.col("inv_doc").isNotNull(), timing_class("posting_date", "due_date"))
        .alias("timing"),
        "commercial_key")
