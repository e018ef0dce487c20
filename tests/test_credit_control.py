"""Related customers, past balances, moves between ageing bands, statements and dunning, on hand-made ledgers."""

from decimal import Decimal

from pyspark.sql import functions as F

from arlake.operators import ageing, exposure, statements
from tests.builders import D, line, lines_df


def test_a_chain_of_tax_ids_and_parents_is_one_group(spark):
    """Each customer shares a tax id with the next or has the same parent, which is no customer itself."""
    customers = [(str(100 + i), f"T{i // 2}") for i in range(40)] + [("9", "GEN010101000"), ("8", "GEN010101000"), ("7", None)]
    parents = [(str(101 + 2 * i), f"P{i}", 10) for i in range(19)] + [(str(102 + 2 * i), f"P{i}", 0) for i in range(19)] + [("7", "7", 0), ("9", None, 5)]
    out = exposure.group_exposure(
        spark.createDataFrame(customers, "customer_id string, tax_id string"),
        spark.createDataFrame(parents, "customer_id string, parent_id string, credit_limit int"),
        spark.createDataFrame([("100", 38, 1), ("139", 0, 4), ("gone", 99, 99)], "customer_id string, balance int, overdue int"))
    found = {r.customer_id: (r.group_id, r.customers, r.balance, r.overdue, r.credit_limit, r.utilisation) for r in out.collect()}
    assert {found[str(100 + i)] for i in range(40)} == {("100", 40, 38, 5, 190, 0.2)}
    assert found["9"] == ("9", 1, 0, 0, 5, 0.0) and found["8"][:2] == ("8", 1) and found["7"] == ("7", 1, 0, 0, 0, None)


def _band(due, day):
    days = (day - due).days if due else 0
    return next(name for name, start in reversed(ageing.BANDS) if start is None or days >= start)


def _invoices():
    """Invoices opened, due and cleared on many combinations of days."""
    days = [D(2026, 1, 1), D(2026, 1, 31), D(2026, 2, 14), D(2026, 3, 31), D(2026, 4, 1), D(2026, 7, 20)]
    return [(posted, due, cleared) for posted in days for due in [None, D(2025, 6, 1), *days] for cleared in [None, *days]]


def test_past_balances_equal_a_count_day_by_day(spark):
    month_ends = [D(2026, 1, 31), D(2026, 2, 28), D(2026, 3, 31), D(2026, 4, 30), D(2026, 5, 31), D(2026, 6, 30), D(2026, 7, 31)]
    lines = [line(f"{i}", doc_type="F1", side="S" if i % 3 else "H", amount=i + 1, posting_date=posted, due_date=due, clearing_date=cleared, customer=str(i % 4))
             for i, (posted, due, cleared) in enumerate(_invoices())]
    extra = [line("x", doc_type="SA", customer="5"), line("y", doc_type=None, customer="5")]
    df = lines_df(spark, lines + extra)
    out = ageing.balance_history(df.where("clearing_date is null"), df.where("clearing_date is not null"), D(2026, 2, 1), D(2026, 8, 1))
    expected = {}
    for row in lines:
        for end in month_ends[1:]:
            if row["posting_date"] <= end and (row["clearing_date"] is None or row["clearing_date"] > end):
                bands = expected.setdefault((end, row["customer_id"]), dict.fromkeys([*(name for name, _ in ageing.BANDS), "lines"], 0))
                bands[_band(row["due_date"], end)] += row["amount"] if row["side"] == "S" else -row["amount"]
                bands["lines"] += 1
    found = {(r.snapshot_date, r.customer_id): dict(zip([*(name for name, _ in ageing.BANDS), "lines"], (
        r.not_due, r.grace_1_16, r.overdue_17_31, r.overdue_32_180, r.overdue_181_plus, r.open_lines))) for r in out.collect()}
    assert found == expected
    assert out.where("balance <> not_due + grace_1_16 + overdue").count() == 0
    stored = out.where("snapshot_date = '2026-03-31'").withColumn("balance", F.lit(Decimal("7.00")))
    again = ageing.add_missing_snapshots(stored, out)
    assert again.count() == out.count() and {r.balance for r in again.where("snapshot_date = '2026-03-31'").collect()} == {Decimal("7.00")}


def test_what_enters_a_band_starts_from_it_a_month_later(spark):
    rows = [(posted, due, cleared, cleared is not None, i + 1) for i, (posted, due, cleared) in enumerate(_invoices())]
    rows += [(None, None, None, False, 999), (D(2026, 1, 1), None, None, True, 999)]
    invoices = spark.createDataFrame(rows, "posting_date date, due_date date, clearing_date date, is_cleared boolean, amount int")
    found = ageing.ageing_migration(spark, invoices, D(2026, 1, 1), D(2026, 8, 1)).collect()
    ends = sorted({r.month_end for r in found})
    assert len(ends) == 7 and not any(r.from_band == "CLEARED" or r.to_band == "NEW" or r.amount >= 999 and r.invoices == 1 for r in found)
    for band, _ in ageing.BANDS:
        for end, later in zip(ends, ends[1:]):
            entered = sum(r.amount for r in found if r.month_end == end and r.to_band == band)
            assert entered == sum(r.amount for r in found if r.month_end == later and r.from_band == band)
            assert entered == sum(a for posted, due, cleared, _, a in rows if posted and a < 999 and posted <= end and (cleared is None or cleared > end) and _band(due, end) == band)


def test_statement_lists_each_payment_once_and_keeps_the_balance_running(spark):
    items = lines_df(spark, [
        line("1", doc_type="F1", side="S", amount=100, doc_date=D(2026, 5, 2)), line("2", doc_type="C1", side="H", amount=30, doc_date=D(2026, 5, 1)),
        line("3", doc_type="F1", side="S", amount=5, doc_date=D(2026, 7, 1)), line("4", doc_type="SA", side="S"), line("5", doc_type="F1", side="S", amount=1, customer="2")]
    ).withColumn("doc_date", F.when(F.col("doc_id") != "3", F.col("doc_date")))
    links = spark.createDataFrame([("A100", 2026, f"P{i}", 1, 2026, "1", 1) for i in (2, 1, 1)],
                                  "company string, pay_year int, pay_doc string, pay_line int, inv_year int, inv_doc string, inv_line int")
    payments = lines_df(spark, [line("P1", amount=70, doc_date=D(2026, 6, 9)), line("P2", amount=20, doc_date=D(2026, 6, 1))])
    out = statements.customer_statement(items, spark.createDataFrame([("1000", "One")], "customer_id string, name string"), links, payments)
    rows = {(r.customer_id, r.entry_no): r for r in out.collect()}
    assert [(rows["1000", i].doc_id, int(rows["1000", i].running_balance)) for i in (1, 2, 3)] == [("2", -30), ("1", 70), ("3", 75)]
    assert [p.pay_doc for p in rows["1000", 2].payments] == ["P2", "P1"] and rows["1000", 3].payments == []
    assert len(rows) == 4 and rows["2", 1].name is None


def test_an_invoice_dunned_twice_in_a_month_counts_once(spark):
    key = "company string, customer_id string, fiscal_year int, doc_id string, line_no int"
    runs = [("1", D(2026, 5, 20), "b", "1", 50), ("1", D(2026, 5, 10), "a", "1", 40), ("1", D(2026, 6, 10), "a", "1", 40),
            ("2", D(2026, 5, 10), "a", "1", 60), ("3", D(2026, 5, 10), "a", "1", 999), ("4", D(2026, 5, 10), "a", "2", 0), ("2", None, "a", "1", 5)]
    facts = [("1", D(2026, 6, 12), D(2026, 6, 9)), ("2", None, D(2026, 6, 10)), ("3", D(2026, 5, 9), D(2026, 5, 9)), ("4", None, None)]
    out = statements.dunning_effectiveness(
        spark.createDataFrame([("A", "1", 2026, doc, 1, *rest) for doc, *rest in runs], f"{key}, run_date date, run_id string, level string, dunned int"),
        spark.createDataFrame([("A", "1", 2026, doc, 1, *rest) for doc, *rest in facts], f"{key}, clearing_date date, paid_date date"), D(2026, 7, 1))
    found = {(r.month, r.level): (r.invoices, int(r.dunned), int(r.collected), r.share, r.is_final) for r in out.collect()}
    assert found == {(D(2026, 5, 1), "1"): (2, 100, 40, 0.4, True), (D(2026, 6, 1), "1"): (1, 40, 0, 0.0, False), (D(2026, 5, 1), "2"): (1, 0, 0, None, True)}
