"""How invoices were settled, and how bank money, payments and invoices agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arlake.operators.cleanse import LINE_KEY
from arlake.operators.graph import connected_components
from arlake.rules import DEFAULT_RULES, Rules

BALANCE = "decimal(19,2)"
DOCUMENT = ["company", "fiscal_year", "doc_id"]


def invoice_settlement(invoice_facts: DataFrame, links: DataFrame, cleared: DataFrame) -> DataFrame:
    """Each cleared invoice with what settled it: cash, credit notes and the like, both or neither.

    ``cleared`` must not hold lines that are open again. The settled date is
    that of the latest linked payment; without one it is the clearing date,
    which says when the books were matched, not when the customer paid.
    """
    cash = links.select(F.col("inv_year").alias("fiscal_year"), F.col("inv_doc").alias("doc_id"), F.col("inv_line").alias("line_no")).distinct()
    credit = cleared.where("side = 'H' and doc_type <> 'DZ'").select("clearing_doc", "clearing_year").distinct()
    marked = (invoice_facts.where("is_cleared").join(cash.withColumn("by_cash", F.lit(True)), ["fiscal_year", "doc_id", "line_no"], "left")
              .join(credit.withColumn("by_credit", F.lit(True)), ["clearing_doc", "clearing_year"], "left"))
    form = (F.when(F.col("by_cash") & F.col("by_credit"), "MIXTA").when(F.col("by_cash"), "EFECTIVO").when(F.col("by_credit"), "CREDITO"))
    settled = F.coalesce("paid_date", "clearing_date")
    return marked.select(*LINE_KEY, "amount", form.alias("settlement_form"), settled.alias("settled_date"),
                         F.col("paid_date").isNotNull().alias("is_reliable"), F.date_diff(settled, "due_date").alias("days_late"))


def _group(year: str, doc: str) -> Column:
    """A clearing group as one text; NULL if either part is."""
    return F.concat(F.col(year).cast("string"), F.lit("|"), F.col(doc))


def settlement_sets(payments: DataFrame, invoices: DataFrame, cleared: DataFrame) -> DataFrame:
    """Each cleared payment with the totals of the set of payments and invoices that its money belongs to.

    Payments and invoices of one clearing group form a set. A rest that is
    carried on joins its group to the next one, through any number of steps.
    Nothing is split over invoices and no pairs are made: both sides are summed
    for each set. A payment without a group is a set of its own.
    """
    carried = cleared.where("doc_type = 'DZ' and posting_key = '15'").select(
        _group("clearing_year", "clearing_doc").alias("a"), _group("fiscal_year", "doc_id").alias("b")).where("a <> b")
    joined = connected_components(carried).toDF("group", "component")

    def placed(lines: DataFrame) -> DataFrame:
        return lines.withColumn("group", _group("clearing_year", "clearing_doc")).join(joined, "group", "left").withColumn(
            "set", F.coalesce("component", "group"))

    paid = placed(payments)
    first = F.struct(F.col("clearing_year").alias("year"), F.col("clearing_doc").alias("doc"))
    cash = paid.where("set is not null").groupBy("set").agg(
        F.min(first).alias("first"), F.count("*").alias("payments"), F.sum("amount").alias("cash"))
    invoiced = placed(invoices.where("is_cleared")).where("set is not null").groupBy("set").agg(
        F.count("*").alias("invoices"), F.sum("amount").alias("invoiced"))
    sets = cash.join(invoiced, "set", "left")
    status = (F.when(F.col("invoices").isNull(), "UNIDENTIFIED")
              .when((F.coalesce("payments", F.lit(1)) == 1) | (F.col("invoices") == 1), "IDENTIFIED").otherwise("LOT"))
    return paid.join(sets, "set", "left").select(
        *LINE_KEY, "amount", F.coalesce("first.year", "clearing_year").alias("set_year"), F.coalesce("first.doc", "clearing_doc").alias("set_doc"),
        F.coalesce("payments", F.lit(1)).cast("long").alias("payments"), F.coalesce("cash", "amount").cast(BALANCE).alias("cash"),
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"), F.coalesce("invoiced", F.lit(0)).cast(BALANCE).alias("invoiced"),
        status.alias("status"))


def bank_reconciliation(bank_lines: DataFrame, payments: DataFrame, customer_lines: DataFrame, accounts: DataFrame,
                        customer_types: DataFrame, scope: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Money on the bank accounts against payments counted as cash, for each payment document, with the reason for a gap.

    ``payments`` are all counted ones, cleared and open; ``customer_lines`` are
    all ledger lines, each once. The three sides are stacked and summed by
    document in one aggregation, so a document may lack any of them.
    """
    money = F.when(F.col("side") == "S", F.col("amount")).otherwise(-F.col("amount"))
    gateways = customer_types.where("customer_type = 'GATEWAY'").select("customer_id", F.lit(True).alias("gateway"))
    customers = (customer_lines.where("doc_type = 'DZ'").select(*DOCUMENT, "customer_id").distinct()
                 .join(gateways, "customer_id", "left").join(scope.select("customer_id", F.lit(True).alias("in_scope")), "customer_id", "left"))
    sides = (bank_lines.where("doc_type = 'DZ'").select(*DOCUMENT, money.alias("bank"), F.col("posting_date").alias("bank_date"))
             .unionByName(payments.select(*DOCUMENT, F.col("amount").alias("counted"), F.col("posting_date").alias("counted_date")), allowMissingColumns=True)
             .unionByName(customers.select(*DOCUMENT, F.lit(True).alias("customer"), "gateway", "in_scope"), allowMissingColumns=True))
    documents = sides.groupBy(*DOCUMENT).agg(
        F.sum("bank").alias("bank"), F.sum("counted").alias("counted"), F.coalesce(F.min("bank_date"), F.min("counted_date")).alias("posting_date"),
        *(F.coalesce(F.bool_or(name), F.lit(False)).alias(name) for name in ("customer", "gateway", "in_scope"))
    ).where("bank is not null or counted is not null").join(accounts, ["doc_id", "fiscal_year"], "left")
    bank, counted = (F.coalesce(name, F.lit(0)).cast(BALANCE) for name in ("bank", "counted"))
    verdict = (F.when(F.col("bank") == F.col("counted"), "AGREES").when(F.col("bank") != F.col("counted"), "DIFFERS")
               .when(F.col("bank").isNull(), "NO_BANK_LINE").when(~F.col("customer"), "NO_CUSTOMER_LINE").when(F.col("gateway"), "GATEWAY")
               .when(F.col("gl_account").isin(*rules.excluded_accounts), "EXCLUDED_ACCOUNT").when(~F.col("in_scope"), "OUT_OF_SCOPE").otherwise("NOT_CASH"))
    return documents.select(*DOCUMENT, "posting_date", bank.alias("bank_amount"), counted.alias("counted_amount"),
                            (bank - counted).cast(BALANCE).alias("difference"), verdict.alias("verdict"))
