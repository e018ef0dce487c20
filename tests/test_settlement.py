"""Settlement forms and sets, bank reconciliation, late payers and passed credit limits, on hand-made ledgers."""

from pyspark.sql import functions as F

from arlake.operators import credit_risk, settlement
from tests.builders import D, accounts, customer_types, history, line, lines_df

LINKS = "inv_year int, inv_doc string, inv_line int"


def _facts(df, paid=None):
    """Invoices with the paid dates given by document."""
    paid_date = F.lit(None).cast("date")
    for doc, day in (paid or {}).items():
        paid_date = F.when(F.col("doc_id") == doc, F.lit(day)).otherwise(paid_date)
    return (df.withColumn("is_cleared", F.col("clearing_date").isNotNull()).withColumn("paid_date", paid_date)
            .withColumn("days_late", F.date_diff("paid_date", "due_date")).withColumn("commercial_key", F.concat("customer_id", F.lit("|2022-01-01"))))


def test_each_settlement_form(spark):
    def invoice(doc, group):
        return line(doc, doc_type="F1", side="S", clearing_doc=group, clearing_date=D(2026, 7, 9), due_date=D(2026, 7, 1))

    invoices = _facts(lines_df(spark, [invoice("1", "A"), invoice("2", "A"), invoice("3", "B"), invoice("4", None)]), {"1": D(2026, 6, 28)})
    cleared = lines_df(spark, [line("9", doc_type="G2", side="H", clearing_doc="A", clearing_date=D(2026, 7, 9)),
                               line("8", doc_type="DZ", side="H", clearing_doc="B", clearing_date=D(2026, 7, 9)),
                               line("7", doc_type=None, side="H", clearing_doc="B", clearing_date=D(2026, 7, 9)),
                               line("6", doc_type="G2", side="H", clearing_doc=None, clearing_date=D(2026, 7, 9))])
    links = spark.createDataFrame([(2026, "1", 1), (2026, "1", 1), (2026, "3", 1)], LINKS)
    found = {r.doc_id: (r.settlement_form, r.settled_date, r.is_reliable, r.days_late) for r in settlement.invoice_settlement(invoices, links, cleared).collect()}
    assert found == {"1": ("MIXTA", D(2026, 6, 28), True, -3), "2": ("CREDITO", D(2026, 7, 9), False, 8),
                     "3": ("EFECTIVO", D(2026, 7, 9), False, 8), "4": (None, D(2026, 7, 9), False, 8)}


def test_a_chain_of_carried_rests_is_one_set(spark):
    day = D(2026, 7, 9)
    payments = lines_df(spark, [line("P1", amount=10, clearing_doc="G0", clearing_date=day), line("P2", amount=5, clearing_doc="G9", clearing_date=day),
                                line("P3", amount=7, clearing_doc="X", clearing_date=day), line("P4", amount=1), line("P5", amount=2),
                                line("P6", amount=3, clearing_doc="Y", clearing_date=day)])
    carried = lines_df(spark, [line(f"G{i}", key="15", clearing_doc=f"G{i + 1}", clearing_date=day) for i in range(9)]
                       + [line("X", key="11", clearing_doc="G0", clearing_date=day), line("X", key="15")])
    invoices = lines_df(spark, [line(str(i), doc_type="F1", side="S", amount=4, clearing_doc=group, clearing_date=day) for i, group in enumerate(("G4", "G9", "X", "X"))])
    out = settlement.settlement_sets(payments, invoices.withColumn("is_cleared", F.lit(True)), carried)
    found = {r.doc_id: (r.set_doc, r.payments, int(r.cash), r.invoices, int(r.invoiced), r.status) for r in out.collect()}
    assert found == {"P1": ("G0", 2, 15, 2, 8, "LOT"), "P2": ("G0", 2, 15, 2, 8, "LOT"), "P3": ("X", 1, 7, 2, 8, "IDENTIFIED"),
                     "P4": (None, 1, 1, 0, 0, "UNIDENTIFIED"), "P5": (None, 1, 2, 0, 0, "UNIDENTIFIED"), "P6": ("Y", 1, 3, 0, 0, "UNIDENTIFIED")}


def test_every_gap_between_bank_and_payments_has_its_reason(spark):
    docs = {"agrees": "1", "differs": "1", "gateway": "2", "excluded": "1", "outside": "3", "other": "1", "no bank": "1"}
    lines = lines_df(spark, [line(doc, customer=customer) for doc, customer in docs.items()] + [line("gateway", 2, customer="1")])
    bank = lines_df(spark, [line(doc, side="S", amount=60) for doc in [*docs, "no customer"] if doc != "no bank"]
                    + [line("agrees", 2, side="S", amount=50), line("agrees", 3, side="H", amount=10), line("agrees", 4, side="S", doc_type="SA")])
    payments = lines_df(spark, [line(doc) for doc in ("agrees", "differs", "no bank")])
    out = settlement.bank_reconciliation(bank, payments, lines, accounts(spark, [("excluded", 2026, "1029900900")]),
                                         customer_types(spark, [("1", "STANDARD"), ("2", "GATEWAY"), ("3", "STANDARD")]),
                                         spark.createDataFrame([("1",)], "customer_id string"))
    found = {r.doc_id: (r.verdict, int(r.difference)) for r in out.collect()}
    assert found == {"agrees": ("AGREES", 0), "differs": ("DIFFERS", -40), "no bank": ("NO_BANK_LINE", -100), "no customer": ("NO_CUSTOMER_LINE", 60),
                     "gateway": ("GATEWAY", 60), "excluded": ("EXCLUDED_ACCOUNT", 60), "outside": ("OUT_OF_SCOPE", 60), "other": ("NOT_CASH", 60)}


def test_those_who_have_not_paid_hold_the_curve_up(spark):
    due = D(2026, 7, 1)
    invoices = _facts(lines_df(spark, [
        line("early", doc_type="F1", amount=20, due_date=due), line("late", doc_type="F1", amount=30, due_date=due), line("open", doc_type="F1", amount=40, due_date=due),
        line("credited", doc_type="F1", amount=10, due_date=due, clearing_doc="C", clearing_date=D(2026, 7, 3)), line("undated", doc_type="F1", amount=99),
        line("platform", doc_type="F1", amount=99, due_date=due, customer="2")]), {"early": D(2026, 6, 29), "late": D(2026, 7, 11), "platform": due})
    types = customer_types(spark, [("1000", "STANDARD"), ("2", "MARKETPLACE")])
    out = credit_risk.unpaid_curve(invoices, types, history(spark, ["1000", "2"]), D(2026, 8, 1)).orderBy("day").collect()
    assert [(r.channel, r.day, int(r.at_risk), int(r.paid), round(r.unpaid_share, 6)) for r in out] == [("10", -2, 100, 20, 0.8), ("10", 10, 70, 30, round(0.8 * 4 / 7, 6))]


def test_runs_over_the_limit_do_not_touch(spark):
    def owed(doc, amount, start, end=None, customer="1", side="S"):
        return line(doc, doc_type="F1", side=side, amount=amount, posting_date=start, clearing_date=end, customer=customer)

    lines = lines_df(spark, [
        owed("1", 100, D(2025, 12, 1), D(2026, 1, 5)), owed("2", 1, D(2026, 1, 2), D(2026, 1, 4)), owed("3", 50, D(2026, 1, 3), D(2026, 1, 10)),
        owed("4", 50, D(2026, 1, 3), D(2026, 1, 4), side="H"), owed("5", 51, D(2026, 1, 5), D(2026, 1, 8)), owed("6", 200, D(2026, 1, 20)),
        owed("7", 500, D(2026, 1, 9), D(2026, 1, 9)), owed("8", 500, D(2026, 1, 1), customer="2"), owed("9", 500, D(2026, 1, 1), customer="3")])
    limits = spark.createDataFrame([("1", 100), ("2", 0)], "customer_id string, credit_limit int").withColumn("credit_limit", F.col("credit_limit").cast("decimal(15,2)"))
    out = credit_risk.credit_limit_breaches(lines.where("clearing_date is null"), lines.where("clearing_date is not null"), limits, D(2026, 1, 1), D(2026, 1, 31))
    found = sorted((r.first_day, r.last_day, r.days, int(r.peak_balance), r.peak_day, r.is_current) for r in out.collect())
    assert found == [(D(2026, 1, 2), D(2026, 1, 7), 6, 150, D(2026, 1, 4), False), (D(2026, 1, 20), D(2026, 1, 31), 12, 200, D(2026, 1, 20), True)]


def test_a_customer_without_any_line_has_a_row(spark):
    lines = lines_df(spark, [line("1", amount=80, doc_date=D(2026, 7, 2)), line("2", amount=20, doc_date=D(2025, 7, 2)), line("3", amount=-5, doc_date=D(2026, 7, 9))])
    facts = _facts(lines_df(spark, [line("4", doc_type="F1", amount=30, due_date=D(2026, 7, 1)), line("5", doc_type="F1", amount=10, due_date=D(2026, 7, 4))]),
                   {"4": D(2026, 7, 3), "5": D(2026, 7, 3)})
    out = credit_risk.customer_360(
        customer_types(spark, [("1000", "STANDARD"), ("2", "STANDARD")]), history(spark, ["1000"]),
        spark.createDataFrame([("1000", 50, 10)], "customer_id string, balance int, overdue int"),
        spark.createDataFrame([("1000", 200)], "customer_id string, credit_limit int"), lines, lines.where("doc_id = '2'"), facts, D(2026, 8, 1))
    found = {r.customer_id: r for r in out.collect()}
    one, none = found["1000"], found["2"]
    assert (one.utilisation, one.last_payment, int(one.cash), int(one.unapplied), one.weighted_days, one.on_time_share) == (0.25, D(2026, 7, 2), 75, 20, 1.25, 0.25)
    assert (none.channel, int(none.balance), none.credit_limit, none.utilisation, none.last_payment, int(none.cash), none.weighted_days) == (None, 0, None, None, None, 0, None)
