"""Credit exposure of customers that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arlake.operators.graph import connected_components
from arlake.rules import DEFAULT_RULES, Rules
from arlake.session import stored

BALANCE = "decimal(19,2)"


def related_customers(customers: DataFrame, credit: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The group of every customer: customer_id and group_id, the smallest customer_id of its group.

    Customers with one tax id are related, as are an account and its parent
    account, through any number of steps. A tax id is a node of the graph like
    an account, so one that very many customers share adds one link for each.
    """
    by_tax = customers.where(F.col("tax_id").isNotNull() & ~F.col("tax_id").isin(*rules.generic_tax_ids)).select(
        F.concat(F.lit("account "), "customer_id").alias("a"), F.concat(F.lit("tax "), "tax_id").alias("b"))
    by_parent = credit.where("parent_id is not null and parent_id <> customer_id").select(
        F.concat(F.lit("account "), "customer_id").alias("a"), F.concat(F.lit("account "), "parent_id").alias("b"))
    joined = connected_components(by_tax.union(by_parent)).withColumnRenamed("node", "account")
    placed = stored(customers.select("customer_id", F.concat(F.lit("account "), "customer_id").alias("account")).join(joined, "account", "left")
                    .select("customer_id", F.coalesce("component", "account").alias("component")), "customer-groups")
    names = placed.groupBy("component").agg(F.min("customer_id").alias("group_id"))
    return placed.join(names, "component").select("customer_id", "group_id")


def group_exposure(customers: DataFrame, credit: DataFrame, balances: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each customer with the size, balance, overdue part, credit limit and utilisation of its whole group.

    ``balances`` has customer_id, balance and overdue. Accounts that are no
    customers connect others but add nothing.
    """
    members = stored(related_customers(customers, credit, rules), "related-customers")
    totals = (members.join(balances.select("customer_id", "balance", "overdue"), "customer_id", "left")
              .join(credit.select("customer_id", "credit_limit"), "customer_id", "left")
              .groupBy("group_id").agg(F.count("*").alias("customers"), *(
                  F.coalesce(F.sum(name), F.lit(0)).cast(BALANCE).alias(name) for name in ("balance", "overdue", "credit_limit"))))
    used = F.when(F.col("credit_limit") != 0, F.col("balance").cast("double") / F.col("credit_limit").cast("double"))
    return members.join(totals, "group_id").select(
        "customer_id", "group_id", "customers", "balance", "overdue", "credit_limit", used.alias("utilisation"))
