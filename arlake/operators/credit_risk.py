"""Late payers, credit limits that were passed, and one view of each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arlake.functions.columns import signed_debit
from arlake.operators.cleanse import LINE_KEY

BALANCE = "decimal(19,2)"


def unpaid_curve(invoice_facts: DataFrame, customer_types: DataFrame, commercial: DataFrame, as_of: dt.date, exclude_platforms: bool = True) -> DataFrame:
    """Share of invoiced money still unpaid by days since the due date, for each channel (a Kaplan-Meier estimate).

    An invoice without payment date counts as unpaid for as long as it was
    watched: until it was cleared otherwise, or until ``as_of``. So customers
    who have not paid yet raise the curve instead of being left out.
    """
    invoices = invoice_facts.where("due_date is not null")
    if exclude_platforms:
        platforms = customer_types.where(F.col("customer_type").isin("GATEWAY", "MARKETPLACE")).select("customer_id")
        invoices = invoices.join(platforms, "customer_id", "left_anti")
    last_seen = F.coalesce("paid_date", F.when(F.col("is_cleared"), F.col("clearing_date")).otherwise(F.lit(as_of)))
    days = (invoices.join(commercial.select(F.col("version_key").alias("commercial_key"), "channel"), "commercial_key", "left")
            .groupBy("channel", F.date_diff(last_seen, "due_date").alias("day")).agg(
                F.sum("amount").alias("seen"), F.sum(F.when(F.col("paid_date").isNotNull(), F.col("amount"))).alias("paid")).where("day is not null"))
    # From here on there is one row for each channel and day.
    onward = Window.partitionBy("channel").orderBy(F.desc("day"))
    so_far = Window.partitionBy("channel").orderBy("day")
    left = 1 - F.col("paid").cast("double") / F.col("at_risk").cast("double")
    return (days.withColumn("at_risk", F.sum("seen").over(onward)).where("paid > 0")
            .select("channel", "day", F.col("at_risk").cast(BALANCE).alias("at_risk"), F.col("paid").cast(BALANCE).alias("paid"),
                    F.product(left).over(so_far).alias("unpaid_share")))


def credit_limit_breaches(open_items: DataFrame, cleared: DataFrame, credit: DataFrame, first_day: dt.date, as_of: dt.date) -> DataFrame:
    """Unbroken runs of days on which a customer owed more than today's credit limit, with length and peak.

    ``cleared`` must not hold lines that are open again. A line raises the
    balance on its posting date and lowers it on its clearing date; days in
    between are never listed, since a balance holds until the next change.
    """
    columns = ["customer_id", "doc_type", "side", "amount", "posting_date"]
    closed = F.greatest("posting_date", "clearing_date")
    lines = (open_items.select(*columns, F.lit(None).cast("date").alias("closed"))
             .unionByName(cleared.where("clearing_date is not null").select(*columns, closed.alias("closed")))
             .where("doc_type <> 'SA' and posting_date is not null"))
    limits = credit.where("credit_limit <> 0").select("customer_id", "credit_limit")
    first, last = F.lit(first_day), F.lit(as_of)
    change = lines.join(limits, "customer_id", "left_semi").select("customer_id", F.inline(F.array(
        F.struct(F.greatest("posting_date", first).alias("day"), signed_debit().alias("amount")),
        F.struct(F.when(F.col("closed").isNotNull(), F.greatest("closed", first)).alias("day"), (-signed_debit()).alias("amount")))))
    begin = limits.select("customer_id", first.alias("day"), F.lit(0).cast("decimal(15,2)").alias("amount"))
    changes = change.where(F.col("day") <= last).union(begin).groupBy("customer_id", "day").agg(F.sum("amount").alias("amount"))

    order = Window.partitionBy("customer_id").orderBy("day")
    states = (changes.select("customer_id", "day", F.sum("amount").over(order).alias("balance"),
                             F.coalesce(F.date_sub(F.lead("day").over(order), 1), last).alias("until"))
              .join(limits, "customer_id").withColumn("over", F.col("balance") > F.col("credit_limit")))
    runs = states.withColumn("run", F.sum(F.when(F.col("over"), 0).otherwise(1)).over(order)).where("over")
    peak = F.max(F.struct("balance", (-F.unix_date("day")).alias("earliest")))
    found = runs.groupBy("customer_id", "credit_limit", "run").agg(F.min("day").alias("first_day"), F.max("until").alias("last_day"), peak.alias("peak"))
    return found.select(
        "customer_id", "first_day", "last_day", (F.date_diff("last_day", "first_day") + 1).alias("days"), "credit_limit",
        F.col("peak.balance").cast(BALANCE).alias("peak_balance"), F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_day"),
        (F.col("last_day") == last).alias("is_current"))


def customer_360(customer_types: DataFrame, representative: DataFrame, balances: DataFrame, credit_profile: DataFrame, payments: DataFrame,
                 unapplied: DataFrame, invoice_facts: DataFrame, as_of: dt.date) -> DataFrame:
    """One row for each customer: what it owes and may owe, its cash and payment behaviour of the last year, and money not applied.

    ``payments`` are all counted ones, cleared and open. Each source is summed
    by customer before it is joined.
    """
    year_ago = F.add_months(F.lit(as_of), -12)

    def in_year(day: str):
        return (F.col(day) >= year_ago) & (F.col(day) < F.lit(as_of))

    cash = payments.groupBy("customer_id").agg(
        F.max(F.when((F.col("doc_date") < F.lit(as_of)) & (F.col("amount") > 0), F.col("doc_date"))).alias("last_payment"),
        F.sum(F.when(in_year("doc_date"), F.col("amount"))).alias("cash"))
    waiting = payments.join(unapplied.select(*LINE_KEY), LINE_KEY, "left_semi").groupBy("customer_id").agg(F.sum("amount").alias("unapplied"))
    amount = F.col("amount").cast("double")
    behaviour = invoice_facts.where(in_year("paid_date") & F.col("due_date").isNotNull()).groupBy("customer_id").agg(
        F.sum("amount").alias("paid_total"), F.sum(F.col("days_late") * amount).alias("late"),
        F.sum(F.when(F.col("days_late") <= 0, amount).otherwise(0.0)).alias("on_time"))
    total = F.when(F.col("paid_total") != 0, F.col("paid_total").cast("double"))
    joined = customer_types.select("customer_id", "name", "customer_type")
    for part in (representative.select("customer_id", "channel", "status"), balances.select("customer_id", "balance", "overdue"),
                 credit_profile.select("customer_id", "credit_limit"), cash, waiting, behaviour):
        joined = joined.join(part, "customer_id", "left")
    used = F.when(F.col("credit_limit") != 0, F.coalesce("balance", F.lit(0)).cast("double") / F.col("credit_limit").cast("double"))

    def money(name: str):
        return F.coalesce(name, F.lit(0)).cast(BALANCE).alias(name)

    return joined.select(
        "customer_id", "name", "customer_type", "channel", "status", money("balance"), money("overdue"), "credit_limit", used.alias("utilisation"),
        "last_payment", money("cash"), money("unapplied"), (F.col("late") / total).alias("weighted_days"), (F.col("on_time") / total).alias("on_time_share"))
