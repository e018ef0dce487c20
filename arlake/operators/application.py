"""Payment application: which invoices each customer payment settled.

Payments and invoices are built from the cleansed ledger; the bridge links a
payment to invoices through three rules, tried in order of certainty:

* GROUP: the payment and the invoice share a clearing group.
* SECOND_HOP: the payment cleared into a child document whose payment lines
  cleared the invoices' groups.
* REFERENCE: a partial payment's open child line names a still-open invoice.

The bridge carries no amounts: money is always summed from the payment or
invoice side through semi joins, so a group with many invoices never inflates
cash. Payments outside the bridge get the first reason that explains them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arlake.functions.columns import signed_credit
from arlake.operators.cleanse import LINE_KEY
from arlake.operators.dimensions import attach_version, in_scope
from arlake.rules import DEFAULT_RULES, Rules

PAYMENT_COLUMNS = ["company", "customer_id", "fiscal_year", "doc_id", "line_no", "clearing_doc",
                   "clearing_year", "doc_date", "posting_date", "clearing_date", "amount",
                   "text", "posting_key", "gl_account", "commercial_key", "credit_key"]
INVOICE_COLUMNS = ["company", "customer_id", "fiscal_year", "doc_id", "line_no", "clearing_doc",
                   "clearing_year", "doc_type", "doc_date", "due_date", "posting_date",
                   "clearing_date", "amount", "posting_key", "is_cleared", "commercial_key",
                   "credit_key"]
BRIDGE_COLUMNS = ["company", "customer_id", "pay_year", "pay_doc", "pay_line", "inv_year",
                  "inv_doc", "inv_line", "clearing_doc", "clearing_date", "rule"]
BRIDGE_KEY = ["company", "pay_year", "pay_doc", "pay_line", "inv_year", "inv_doc", "inv_line"]
RULE_ORDER = ["GROUP", "SECOND_HOP", "REFERENCE"]
LINK_KEYS = ("11", "15")


def scope_customers(commercial_history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customers with any commercial version in scope, current or not."""
    return (commercial_history.where(in_scope(rules=rules)).select("customer_id")
            .where(F.col("customer_id").isNotNull()).distinct())


def cash_account(bank_lines: DataFrame) -> DataFrame:
    """Lowest cash account of each payment document's payment-type bank lines."""
    return (bank_lines.where(F.col("doc_type") == "DZ")
            .groupBy("doc_id", "fiscal_year").agg(F.min("gl_account").alias("gl_account")))


def child_documents(cleared: DataFrame) -> DataFrame:
    """Documents that clear a deposit (a key-11 payment line); their lines are not new cash."""
    return (cleared.where((F.col("doc_type") == "DZ") & (F.col("posting_key") == "11")
                          & F.col("clearing_doc").isNotNull())
            .select(F.col("clearing_doc").alias("doc_id")).distinct())


def _payment_lines(lines: DataFrame, rules: Rules) -> DataFrame:
    return lines.where((F.col("doc_type") == "DZ")
                       & ((F.col("text") == rules.deposit_text)
                          | ((F.col("posting_key") == "11") & F.col("text").isNull())))


def _with_account_and_versions(lines: DataFrame, accounts: DataFrame, commercial: DataFrame,
                               credit: DataFrame) -> DataFrame:
    df = lines.join(accounts, ["doc_id", "fiscal_year"], "left")
    df = attach_version(df, commercial, "posting_date", "commercial_key")
    df = attach_version(df, credit, "posting_date", "credit_key")
    return df.withColumn("amount", signed_credit()).select(*PAYMENT_COLUMNS)


def _not_excluded(rules: Rules) -> F.Column:
    return F.col("gl_account").isNull() | ~F.col("gl_account").isin(*rules.excluded_accounts)


def cleared_payments(cleared: DataFrame, open_items: DataFrame, accounts: DataFrame,
                     scope: DataFrame, customer_types: DataFrame, commercial: DataFrame,
                     credit: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                     rules: Rules = DEFAULT_RULES, undated: bool = False) -> DataFrame:
    """Cleared customer payment lines counted as cash, credit-positive, windowed on clearing date.

    Child-document lines, reopened lines, gateway customers and excluded cash
    accounts are dropped; the child test always looks at all history. With
    ``undated`` a window also takes cleared lines whose clearing date could not
    be read (a backfill's last period uses it, so no line is left out).
    """
    lines = _payment_lines(cleared, rules)
    if start is not None or end is not None:
        in_window = F.lit(True)
        if start is not None:
            in_window = in_window & (F.col("clearing_date") >= F.lit(start))
        if end is not None:
            in_window = in_window & (F.col("clearing_date") < F.lit(end))
        in_window = F.coalesce(in_window, F.lit(False))
        if undated:
            in_window = in_window | F.col("clearing_date").isNull()
        lines = lines.where(in_window)
    gateways = customer_types.where(F.col("customer_type") == "GATEWAY").select("customer_id")
    lines = (lines.join(scope, "customer_id", "left_semi")
             .join(child_documents(cleared), "doc_id", "left_anti")
             .join(open_items.select(*LINE_KEY), LINE_KEY, "left_anti")
             .join(gateways, "customer_id", "left_anti"))
    out = _with_account_and_versions(lines, accounts, commercial, credit)
    return out.where(_not_excluded(rules))


def net_reversals(payments: DataFrame, cleared: DataFrame, open_items: DataFrame,
                  headers: DataFrame, accounts: DataFrame, commercial: DataFrame,
                  credit: DataFrame) -> DataFrame:
    """Counted deposits gain their reversal lines; reversals of uncounted lines leave.

    A reversal document (header indicator 2) mirrors each line of its
    original with the opposite amount; matching is line by line.
    """
    rev = headers.where(F.col("reversal_indicator") == "2").select(
        "company", F.col("fiscal_year").alias("_h_year"), F.col("doc_id").alias("_h_doc"),
        F.col("reversal_doc").alias("_orig_doc"), F.col("reversal_year").alias("_orig_year"))
    counted = payments.select(
        "company", "customer_id", "line_no", F.col("doc_id").alias("_orig_doc"),
        F.col("fiscal_year").alias("_orig_year"), (-F.col("amount")).alias("_mirror"))
    wanted = counted.join(rev, ["company", "_orig_doc", "_orig_year"]).select(
        "company", "customer_id", "line_no", F.col("_h_year").alias("fiscal_year"),
        F.col("_h_doc").alias("doc_id"), "_mirror")
    mirrors = (cleared.where(F.col("doc_type") == "DZ")
               .withColumn("_mirror", signed_credit())
               .join(wanted, ["company", "customer_id", "fiscal_year", "doc_id", "line_no",
                              "_mirror"], "left_semi")
               .join(payments.select(*LINE_KEY), LINE_KEY, "left_anti")
               .join(open_items.select(*LINE_KEY), LINE_KEY, "left_anti")
               .drop("_mirror").dropDuplicates(LINE_KEY))
    added = _with_account_and_versions(mirrors, accounts, commercial, credit)
    allp = payments.unionByName(added)

    own = allp.join(rev.withColumnRenamed("_h_year", "fiscal_year")
                    .withColumnRenamed("_h_doc", "doc_id"),
                    ["company", "fiscal_year", "doc_id"])
    originals = allp.select("company", "customer_id", "line_no",
                            F.col("fiscal_year").alias("_orig_year"),
                            F.col("doc_id").alias("_orig_doc"),
                            (-F.col("amount")).alias("amount"))
    orphans = own.join(originals, ["company", "customer_id", "line_no", "_orig_year",
                                   "_orig_doc", "amount"], "left_anti").select(*LINE_KEY)
    return allp.join(orphans, LINE_KEY, "left_anti")


def open_payments(open_items: DataFrame, cleared: DataFrame, accounts: DataFrame,
                  scope: DataFrame, customer_types: DataFrame, commercial: DataFrame,
                  credit: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open payment lines by the cash rule; no window, no reversal netting."""
    gateways = customer_types.where(F.col("customer_type") == "GATEWAY").select("customer_id")
    lines = (_payment_lines(open_items, rules)
             .join(scope, "customer_id", "left_semi")
             .join(child_documents(cleared), "doc_id", "left_anti")
             .join(gateways, "customer_id", "left_anti")
             .withColumn("clearing_doc", F.lit(None).cast("string"))
             .withColumn("clearing_year", F.lit(None).cast("int"))
             .withColumn("clearing_date", F.lit(None).cast("date")))
    out = _with_account_and_versions(lines, accounts, commercial, credit)
    return out.where(_not_excluded(rules))


def is_invoice() -> F.Column:
    """Debit lines of invoice types (F*, D1)."""
    return (F.col("side") == "S") & (F.col("doc_type").startswith("F")
                                     | (F.col("doc_type") == "D1"))


def invoices(cleared: DataFrame, open_items: DataFrame, scope: DataFrame, commercial: DataFrame,
             credit: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Invoice lines in scope, cleared or open; open wins. No upper date bound."""
    c = cleared.where(is_invoice())
    if start is not None:
        c = c.where(F.col("clearing_date") >= F.lit(start))
    c = (c.join(scope, "customer_id", "left_semi")
         .join(open_items.select(*LINE_KEY), LINE_KEY, "left_anti")
         .withColumn("is_cleared", F.lit(True)))
    o = (open_items.where(is_invoice()).join(scope, "customer_id", "left_semi")
         .withColumn("is_cleared", F.lit(False))
         .withColumn("clearing_doc", F.lit(None).cast("string"))
         .withColumn("clearing_year", F.lit(None).cast("int"))
         .withColumn("clearing_date", F.lit(None).cast("date")))
    cols = [c for c in INVOICE_COLUMNS if c not in ("commercial_key", "credit_key")]
    both = c.select(*cols).unionByName(o.select(*cols))
    both = attach_version(both, commercial, "posting_date", "commercial_key")
    both = attach_version(both, credit, "posting_date", "credit_key")
    return both.select(*INVOICE_COLUMNS)


def _bridge_rows(df: DataFrame, rule: str, clearing_doc: str = "clearing_doc") -> DataFrame:
    return df.select(
        "company", "customer_id", F.col("fiscal_year").alias("pay_year"),
        F.col("doc_id").alias("pay_doc"), F.col("line_no").alias("pay_line"),
        "inv_year", "inv_doc", "inv_line", F.col(clearing_doc).alias("clearing_doc"),
        "clearing_date", F.lit(rule).alias("rule"))


def _invoice_targets(invoices_df: DataFrame) -> DataFrame:
    return invoices_df.select(
        F.col("clearing_doc").alias("_g_doc"), F.col("clearing_year").alias("_g_year"),
        F.col("fiscal_year").alias("inv_year"), F.col("doc_id").alias("inv_doc"),
        F.col("line_no").alias("inv_line")).where(F.col("_g_doc").isNotNull()
                                                  & F.col("_g_year").isNotNull())


def link_by_group(payments: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Every payment x invoice pair sharing a clearing group (the result is the pair list)."""
    p = payments.where(F.col("clearing_doc").isNotNull() & F.col("clearing_year").isNotNull())
    t = _invoice_targets(invoices_df)
    j = p.join(t, (p["clearing_doc"] == t["_g_doc"]) & (p["clearing_year"] == t["_g_year"]))
    return _bridge_rows(j, "GROUP")


def clearing_hops(cleared: DataFrame) -> DataFrame:
    """Edges child document -> final group, with the count of payment documents feeding the child.

    Both use all history; years are not compared for child lookups.
    """
    dz = cleared.where(F.col("doc_type") == "DZ")
    edges = (dz.where((F.col("posting_key") == "15") & F.col("clearing_doc").isNotNull())
             .select(F.col("doc_id").alias("child_doc"), F.col("clearing_doc").alias("final_group"),
                     F.col("clearing_year").alias("final_year")).distinct())
    return edges.join(payments_in(cleared), "child_doc", "left")


def payments_in(cleared: DataFrame) -> DataFrame:
    """Distinct credit payment documents (keys 11 and 15) clearing into each document."""
    return (cleared.where((F.col("doc_type") == "DZ") & (F.col("side") == "H")
                          & F.col("posting_key").isin(*LINK_KEYS)
                          & F.col("clearing_doc").isNotNull())
            .groupBy(F.col("clearing_doc").alias("child_doc"))
            .agg(F.count_distinct("doc_id").alias("payments_in")))


def _guarded(payments: DataFrame, guard: DataFrame) -> DataFrame:
    p = payments.where(F.col("posting_key").isin(*LINK_KEYS) & F.col("clearing_doc").isNotNull())
    g = guard.select(F.col("child_doc").alias("_guard_doc"), "payments_in")
    p = p.join(g, p["clearing_doc"] == g["_guard_doc"], "left")
    return p.where(F.col("payments_in").isNull() | (F.col("payments_in") == 1)) \
        .drop("_guard_doc", "payments_in")


def invoice_groups(invoices_df: DataFrame, cleared_only: bool = False) -> DataFrame:
    df = invoices_df.where(F.col("is_cleared")) if cleared_only else invoices_df
    return (df.where(F.col("clearing_doc").isNotNull() & F.col("clearing_year").isNotNull())
            .select("clearing_doc", "clearing_year").distinct())


def link_by_second_hop(payments: DataFrame, invoices_df: DataFrame, hops: DataFrame,
                       guard: DataFrame) -> DataFrame:
    """Links through a child document to the invoices of all its final groups,
    for payments whose own group holds no invoice and whose child has one payer."""
    p = _guarded(payments, guard).join(invoice_groups(invoices_df),
                                       ["clearing_doc", "clearing_year"], "left_anti")
    e = hops.select("child_doc", "final_group", "final_year")
    pe = p.join(e, p["clearing_doc"] == e["child_doc"])
    t = _invoice_targets(invoices_df)
    j = pe.join(t, (pe["final_group"] == t["_g_doc"]) & (pe["final_year"] == t["_g_year"]))
    return _bridge_rows(j, "SECOND_HOP", clearing_doc="final_group").distinct()


def link_by_reference(payments: DataFrame, open_items: DataFrame, invoices_df: DataFrame,
                      guard: DataFrame) -> DataFrame:
    """Partial payments: the child's open key-15 line names a still-open invoice."""
    p = _guarded(payments, guard)
    refs = (open_items.where((F.col("doc_type") == "DZ") & (F.col("posting_key") == "15")
                             & F.col("ref_doc").isNotNull() & (F.col("ref_doc") != "V"))
            .select(F.col("doc_id").alias("_ref_child"), "ref_doc", "ref_year").distinct())
    pr = p.join(refs, p["clearing_doc"] == refs["_ref_child"])
    t = invoices_df.where(~F.col("is_cleared")).select(
        F.col("fiscal_year").alias("inv_year"), F.col("doc_id").alias("inv_doc"),
        F.col("line_no").alias("inv_line"))
    j = pr.join(t, (pr["ref_doc"] == t["inv_doc"]) & (pr["ref_year"] == t["inv_year"]))
    return _bridge_rows(j, "REFERENCE").distinct()


def bridge(group: DataFrame, second_hop: DataFrame, reference: DataFrame) -> DataFrame:
    """Union of the three rules, one row per key; the first rule in order wins."""
    allr = group.unionByName(second_hop).unionByName(reference)
    rank = F.when(F.col("rule") == RULE_ORDER[0], 0).when(F.col("rule") == RULE_ORDER[1], 1) \
        .otherwise(2)
    w = Window.partitionBy(*BRIDGE_KEY).orderBy(rank, F.col("customer_id").asc_nulls_last(),
                                                F.col("clearing_doc").asc_nulls_last())
    return (allr.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .select(*BRIDGE_COLUMNS))


def linked_payment_keys(bridge_df: DataFrame) -> DataFrame:
    """Distinct payment line keys that appear in the bridge, named like payment columns."""
    return bridge_df.select("company", F.col("pay_year").alias("fiscal_year"),
                            F.col("pay_doc").alias("doc_id"),
                            F.col("pay_line").alias("line_no")).distinct()


def timing_class(paid="paid_date", due="due_date") -> F.Column:
    """OVERDUE if due before the paid month, DUE_IN_MONTH if within it, else EARLY."""
    paid_c, due_c = F.col(paid), F.col(due)
    return (F.when(paid_c.isNull(), F.lit(None).cast("string"))
            .when(due_c < F.trunc(paid_c, "month"), "OVERDUE")
            .when(due_c <= F.last_day(paid_c), "DUE_IN_MONTH")
            .otherwise("EARLY"))


def effective_payment(invoices_df: DataFrame, bridge_df: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """Invoices with paid date (latest linked payment's document date), days late and timing."""
    pay = payments.select("company", F.col("fiscal_year").alias("pay_year"),
                          F.col("doc_id").alias("pay_doc"), F.col("line_no").alias("pay_line"),
                          "doc_date")
    paid = (bridge_df.join(pay, ["company", "pay_year", "pay_doc", "pay_line"])
            .groupBy("company", F.col("inv_year").alias("fiscal_year"),
                     F.col("inv_doc").alias("doc_id"), F.col("inv_line").alias("line_no"))
            .agg(F.max("doc_date").alias("paid_date")))
    out = invoices_df.join(paid, ["company", "fiscal_year", "doc_id", "line_no"], "left")
    return (out.withColumn("days_late", F.datediff("paid_date", "due_date"))
            .withColumn("timing", timing_class()))


def unapplied_payments(payments: DataFrame, open_pay: DataFrame, bridge_df: DataFrame,
                       hops: DataFrame, guard: DataFrame, invoices_df: DataFrame,
                       headers: DataFrame) -> DataFrame:
    """Payments outside the bridge, each with the first reason that explains it."""
    u = payments.join(linked_payment_keys(bridge_df),
                      ["company", "fiscal_year", "doc_id", "line_no"], "left_anti")
    hdr = headers.select("company", "fiscal_year", "doc_id", "reversal_indicator")
    u = u.join(hdr, ["company", "fiscal_year", "doc_id"], "left")
    has_hop = hops.select(F.col("child_doc").alias("_hop_doc")).distinct() \
        .withColumn("_has_hop", F.lit(True))
    cleared_groups = invoice_groups(invoices_df, cleared_only=True)
    reaches = (hops.join(cleared_groups, (hops["final_group"] == cleared_groups["clearing_doc"])
                         & (hops["final_year"] == cleared_groups["clearing_year"]), "left_semi")
               .select(F.col("child_doc").alias("_inv_doc")).distinct()
               .withColumn("_reaches", F.lit(True)))
    g = guard.select(F.col("child_doc").alias("_g_doc"), "payments_in")
    u = (u.join(has_hop, u["clearing_doc"] == has_hop["_hop_doc"], "left")
         .join(reaches, u["clearing_doc"] == reaches["_inv_doc"], "left")
         .join(g, u["clearing_doc"] == g["_g_doc"], "left"))
    reason = (F.when(F.col("reversal_indicator").isin("1", "2"), "REVERSED")
              .when(~F.col("posting_key").isin(*LINK_KEYS), "TECHNICAL_LINE")
              .when(F.col("_has_hop").isNull(), "NO_HOP")
              .when(F.col("_reaches").isNull(), "NO_INVOICE")
              .when(F.col("payments_in") > 1, "AMBIGUOUS_CHAIN")
              .otherwise("UNEXPLAINED"))
    cleared_part = u.select(*LINE_KEY, "clearing_doc", "clearing_date", reason.alias("reason"))
    open_reason = F.when(~F.col("posting_key").isin(*LINK_KEYS), "TECHNICAL_LINE") \
        .otherwise("PENDING")
    open_part = open_pay.select(*LINE_KEY, F.lit(None).cast("string").alias("clearing_doc"),
                                F.lit(None).cast("date").alias("clearing_date"),
                                open_reason.alias("reason"))
    return cleared_part.unionByName(open_part)
