"""Reporting marts: flat, conformed tables for the dashboard.

Payments, invoices and links cover the last 36 months plus everything still
open; conformed keys replace missing members with explicit unknowns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arlake.functions.columns import signed_debit
from arlake.operators.application import is_invoice
from arlake.operators.cleanse import LINE_KEY
from arlake.operators.dimensions import attach_version, collector_key
from arlake.operators.forecast import bucket_of
from arlake.rules import DEFAULT_RULES, Rules


def horizon(as_of: dt.date, months: int = 36) -> dt.date:
    """First day of the month ``months`` before ``as_of``'s month."""
    total = as_of.year * 12 + as_of.month - 1 - months
    return dt.date(total // 12, total % 12 + 1, 1)


def calendar_mart(calendar: DataFrame, business: DataFrame, as_of: dt.date,
                  budget_months: DataFrame | None = None) -> DataFrame:
    """All calendar and business-day columns with month start, Monday week start, months ago, period label and budget flag."""
    c = calendar.join(business, "day")
    c = c.withColumn("month_start", F.trunc("day", "month"))
    week_start = F.date_sub("day", F.pmod(F.dayofweek("day") + 5, 7))
    months_ago = F.lit(as_of.year * 12 + as_of.month) - (F.col("year") * 12 + F.col("month"))
    if budget_months is not None:
        flags = budget_months.select("month_start").distinct().withColumn("has_budget", F.lit(True))
        # One row per published month.
        c = c.join(F.broadcast(flags), "month_start", "left")
    else:
        c = c.withColumn("has_budget", F.lit(None).cast("boolean"))
    days = [name for name in calendar.columns if name != "day"]
    return c.select("day", *days, *(name for name in business.columns if name != "day"), "month_start",
                    week_start.alias("week_start"), months_ago.cast("int").alias("months_ago"),
                    F.when(months_ago == 0, F.lit("Mes actual")).otherwise(F.col("month_label"))
                    .alias("period"),
                    F.coalesce("has_budget", F.lit(False)).alias("has_budget"))


def customer_mart(customer_types: DataFrame) -> DataFrame:
    """Customers with a report category."""
    t = F.col("customer_type")
    category = (F.when(t == "MARKETPLACE", "Marketplace").when(t == "GATEWAY", "Transitoria")
                .when(t == "GENERIC", "Contado").otherwise("Mayoreo"))
    return customer_types.select("customer_id", "name", "customer_type",
                                 category.alias("report_category"))


def _channel_key(col="channel") -> F.Column:
    c = F.trim(F.col(col))
    return F.when(c.isNull() | (c == ""), "(NO CHANNEL)").otherwise(c)


def _region_key(col="region") -> F.Column:
    r = F.upper(F.trim(F.col(col)))
    return F.when(r.isNull() | (r == ""), "(NO REGION)").otherwise(r)


def account_type(rules: Rules = DEFAULT_RULES) -> F.Column:
    g = F.col("gl_account")
    bank = F.lit(False)
    for p in rules.bank_account_prefixes:
        bank = bank | g.startswith(p)
    gateway = F.lit(False)
    for p in rules.gateway_account_prefixes:
        gateway = gateway | g.startswith(p)
    return (F.when(g.isNull(), "NO_CASH_ACCOUNT").when(bank, "BANK")
            .when(gateway, "PAYMENT_GATEWAY").otherwise("OTHER"))


def payments_mart(cleared_payments: DataFrame, open_payments: DataFrame, unapplied: DataFrame,
                  commercial: DataFrame, credit: DataFrame, as_of: dt.date,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payments of the horizon plus all open ones, with conformed keys and applied status."""
    p = (cleared_payments.withColumn("is_open", F.lit(False))
         .unionByName(open_payments.withColumn("is_open", F.lit(True))))
    p = p.where((F.col("doc_date") >= F.lit(horizon(as_of, rules.report_horizon_months)))
                | F.col("is_open"))
    com = commercial.select(F.col("version_key").alias("commercial_key"), "channel", "region",
                            "status")
    cre = credit.select(F.col("version_key").alias("credit_key"), "analyst_name")
    u = unapplied.select(*LINE_KEY, F.col("reason").alias("_reason"))
    p = (p.join(com, "commercial_key", "left").join(cre, "credit_key", "left")
         .join(u, LINE_KEY, "left"))
    days = F.when(F.col("is_open"), F.datediff(F.lit(as_of), F.col("doc_date")))
    band = (F.when(days.isNull(), F.lit(None).cast("string")).when(days <= 7, "0-7 d")
            .when(days <= 30, "8-30 d").when(days <= 90, "31-90 d").otherwise("+90 d"))
    return p.select(
        *LINE_KEY, "doc_date", "clearing_date", "amount", _channel_key().alias("channel_key"),
        _region_key().alias("region_key"), collector_key(rules=rules).alias("collector_key"),
        F.coalesce("status", F.lit("(NO DATA)")).alias("status"),
        account_type(rules).alias("account_type"), F.col("_reason").isNull().alias("is_applied"),
        F.coalesce("_reason", F.lit("APPLIED")).alias("reason"), "is_open",
        days.alias("days_pending"), band.alias("pending_band"))


def invoices_mart(invoice_facts: DataFrame, commercial: DataFrame, as_of: dt.date,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Invoices of the horizon plus all open; open ones take today's version and a bucket."""
    i = invoice_facts.where((F.col("clearing_date") >= F.lit(horizon(
        as_of, rules.report_horizon_months))) | ~F.col("is_cleared"))
    i = i.withColumn("_as_of", F.lit(as_of))
    i = attach_version(i, commercial, "_as_of", "_today_key")
    i = i.withColumn("commercial_key", F.when(F.col("is_cleared"), F.col("commercial_key"))
                     .otherwise(F.col("_today_key")))
    com = commercial.select(F.col("version_key").alias("commercial_key"), "channel", "region")
    i = i.join(com, "commercial_key", "left")
    i = i.withColumn("_cutoff", F.lit(as_of)).withColumn("_month_end", F.last_day(F.lit(as_of)))
    bucket = F.when(~F.col("is_cleared") & F.col("due_date").isNotNull(),
                    bucket_of("_cutoff", "_month_end"))
    slice_ = (F.when(F.col("paid_date").isNull(), F.lit(None).cast("string"))
              .when(F.col("doc_date") >= F.trunc("paid_date", "month"), "ISSUED_IN_MONTH")
              .otherwise(F.col("timing")))
    return i.select(*LINE_KEY, "amount", "due_date", "paid_date", "is_cleared", "commercial_key",
                    bucket.alias("bucket"), slice_.alias("slice"),
                    _channel_key().alias("channel_key"), _region_key().alias("region_key"))


def open_credits_mart(open_items: DataFrame, scope: DataFrame, commercial: DataFrame,
                      as_of: dt.date) -> DataFrame:
    """Open lines that are not invoices, signed and typed, for in-scope customers."""
    o = open_items.where(~F.coalesce(is_invoice(), F.lit(False)))
    o = o.join(scope, "customer_id", "left_semi").withColumn("_as_of", F.lit(as_of))
    o = attach_version(o, commercial, "_as_of", "_ck", extra=["channel", "status"])
    t = F.col("doc_type")
    ctype = (F.when(t == "DZ", "DEPOSIT").when(t.startswith("C"), "CREDIT_NOTE")
             .when(t.isin("SA", "AB"), "ADJUSTMENT").otherwise("OTHER"))
    return o.select(*LINE_KEY, "doc_type", "posting_key", "doc_date",
                    signed_debit().alias("signed_amount"), ctype.alias("credit_type"),
                    "channel", "status")


def application_mart(bridge: DataFrame, as_of: dt.date, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Links of the horizon with single-column payment and invoice keys."""
    b = bridge.where(F.col("clearing_date") >= F.lit(horizon(as_of, rules.report_horizon_months)))

    def key(*cols):
        return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])

    return b.select(key("company", "pay_year", "pay_doc", "pay_line").alias("payment_key"),
                    key("company", "inv_year", "inv_doc", "inv_line").alias("invoice_key"),
                    "customer_id", "clearing_doc", "clearing_date", "rule")
