"""What customers are told about their accounts, and whether reminding them brings money in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arlake.functions.columns import signed_debit
from arlake.operators.cleanse import LINE_KEY

BALANCE = "decimal(19,2)"
#: Days after a dunning run within which a payment counts as its effect.
EFFECT_DAYS = 30


def customer_statement(open_items: DataFrame, customers: DataFrame, links: DataFrame, payments: DataFrame) -> DataFrame:
    """Every open item with its place in the customer's statement, the running balance, and linked payments.

    Items follow each other by document date. Sums per month come first, so a
    customer with very many open items is numbered month by month, not in one
    task. A payment is shown with its whole amount, even if it also paid other
    invoices, and does not change the running balance.
    """
    items = open_items.where("doc_type <> 'SA'").select(*LINE_KEY, "doc_type", "doc_date", "due_date", signed_debit().cast("decimal(15,2)").alias("amount"))
    items = items.withColumn("month", F.coalesce(F.trunc("doc_date", "month"), F.lit(dt.date(9999, 12, 1))))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    before = items.groupBy("customer_id", "month").agg(F.count("*").alias("items"), F.sum("amount").alias("total")).select(
        "customer_id", "month", (F.sum("items").over(by_month) - F.col("items")).alias("items_before"), (F.sum("total").over(by_month) - F.col("total")).alias("balance_before"))
    order = Window.partitionBy("customer_id", "month").orderBy(F.col("doc_date").asc_nulls_last(), "company", "fiscal_year", "doc_id", "line_no")
    entries = items.withColumn("nth", F.row_number().over(order)).withColumn(
        "so_far", F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0))).join(before, ["customer_id", "month"])

    paid = payments.select("company", F.col("fiscal_year").alias("pay_year"), F.col("doc_id").alias("pay_doc"), F.col("line_no").alias("pay_line"), "doc_date", "amount")
    shown = F.struct("pay_year", "pay_doc", "pay_line", "doc_date", "amount")
    place = F.struct(F.coalesce("doc_date", F.lit(dt.date(9999, 12, 31))).alias("day"), shown.alias("payment"))
    linked = links.join(paid, ["company", "pay_year", "pay_doc", "pay_line"]).groupBy(
        "company", F.col("inv_year").alias("fiscal_year"), F.col("inv_doc").alias("doc_id"), F.col("inv_line").alias("line_no")).agg(
        F.transform(F.array_sort(F.collect_set(place)), lambda entry: entry.payment).alias("payments"))
    names = customers.select("customer_id", "name")
    return (entries.join(linked, ["company", "fiscal_year", "doc_id", "line_no"], "left").join(names, "customer_id", "left").select(
        "customer_id", (F.col("items_before") + F.col("nth")).cast("int").alias("entry_no"), "name", "company", "fiscal_year", "doc_id", "line_no",
        "doc_type", "doc_date", "due_date", "amount", (F.col("balance_before") + F.col("so_far")).cast(BALANCE).alias("running_balance"),
        F.coalesce("payments", F.array().cast(linked.schema["payments"].dataType)).alias("payments")))


def dunning_effectiveness(runs: DataFrame, invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices dunned, amount dunned and the part of it paid within 30 days, per month and level.

    Only invoices that were open on the day of the run count, each once for a
    level and month, by its earliest run. ``is_final`` says that the 30 days
    are over for the whole month.
    """
    facts = invoices.select(*LINE_KEY, "clearing_date", "paid_date")
    listed = runs.where("level is not null and run_date is not null").join(facts, LINE_KEY).where("clearing_date is null or clearing_date >= run_date")
    month = F.trunc("run_date", "month").alias("month")
    first = listed.groupBy(month, "level", *LINE_KEY).agg(F.min(F.struct("run_date", "run_id", "dunned", "paid_date")).alias("run"))
    run = F.col("run")
    in_time = (run.paid_date >= run.run_date) & (run.paid_date <= F.date_add(run.run_date, EFFECT_DAYS))
    return first.groupBy("month", "level").agg(
        F.count("*").alias("invoices"), F.sum(run.dunned).cast(BALANCE).alias("dunned"),
        F.coalesce(F.sum(F.when(in_time, run.dunned)), F.lit(0)).cast(BALANCE).alias("collected")).select(
        "*", F.when(F.col("dunned") != 0, F.col("collected").cast("double") / F.col("dunned").cast("double")).alias("share"),
        (F.date_add(F.last_day("month"), EFFECT_DAYS) < F.lit(as_of)).alias("is_final"))
