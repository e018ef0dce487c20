"""Proportional allocation on hand-made groups (values invented for the tests)."""

from arlake.operators import allocation as alloc
from tests.builders import D, DEPOSIT, customer_types, history, line, lines_df

JUL = D(2026, 7, 15)


def allocate(spark, rows, customers=None, types=(("1000", "STANDARD"),)):
    cleared = lines_df(spark, rows)
    dep, inv = alloc.settled_deposits(cleared), alloc.settled_invoices(cleared)
    customers = customers or spark.createDataFrame([("1000", "TAX1")],
                                                   "customer_id string, tax_id string")
    groups = alloc.single_identity_groups(cleared, customers)
    out = alloc.allocate_payments(dep, inv, groups, alloc.refund_groups(dep, cleared),
                                  alloc.resolve_group(dep, inv, cleared),
                                  customer_types(spark, list(types)),
                                  history(spark, ["1000"]))
    return out.collect()


def test_single_deposit_split_by_invoice_amount(spark):
    rows = [line("P1", text=DEPOSIT, clearing_doc="G1", clearing_date=JUL),
            line("I1", doc_type="F1", key="01", side="S", amount=60, clearing_doc="G1",
                 clearing_date=JUL),
            line("I2", doc_type="F1", key="01", side="S", amount=40, clearing_doc="G1",
                 clearing_date=JUL)]
    out = allocate(spark, rows)
    assert sorted((r.inv_doc, r.allocated) for r in out) == [("I1", 60.0), ("I2", 40.0)]


def test_batch_group_keeps_full_amount_rows(spark):
    rows = [line(p, text=DEPOSIT, clearing_doc="G1", clearing_date=JUL) for p in ("P1", "P2")]
    rows += [line(i, doc_type="F1", key="01", side="S", clearing_doc="G1", clearing_date=JUL)
             for i in ("I1", "I2")]
    out = allocate(spark, rows)
    assert sorted((r.doc_id, r.inv_doc, r.reason, r.allocated) for r in out) == [
        ("P1", None, "BATCH", 100.0), ("P2", None, "BATCH", 100.0)]


def test_refund_tolerance_is_strict(spark):
    def rows(refund, group):
        return [line("P" + group, text=DEPOSIT, clearing_doc=group, clearing_date=JUL),
                line("S" + group, doc_type="SA", key="06", side="S", amount=refund,
                     text="DEVOLUCION A CLIENTE", clearing_doc=group, clearing_date=JUL)]
    cleared = lines_df(spark, rows(99.01, "G1") + rows(99.00, "G2"))
    dep = alloc.settled_deposits(cleared)
    assert [r.clearing_doc for r in alloc.refund_groups(dep, cleared).collect()] == ["G1"]


def test_identity_groups(spark):
    rows = [line("A", customer="1", clearing_doc="G1", clearing_date=JUL),
            line("B", customer="2", clearing_doc="G1", clearing_date=JUL),
            line("C", customer="3", clearing_doc="G2", clearing_date=JUL)]
    customers = spark.createDataFrame([("1", "T1"), ("2", "T2"), ("3", None)],
                                      "customer_id string, tax_id string")
    out = alloc.single_identity_groups(lines_df(spark, rows), customers).collect()
    assert [(r.clearing_doc, r.identity) for r in out] == [("G2", "NO_TAX_ID_3")]


def test_self_cancelling_deposit_dropped(spark):
    rows = [line("P1", 1, text=DEPOSIT, clearing_doc="P1", clearing_date=JUL),
            line("P1", 2, side="S", key="02", clearing_doc="P1", clearing_date=JUL),
            line("P2", 1, text=DEPOSIT, clearing_doc="G2", clearing_date=JUL)]
    dep = alloc.settled_deposits(lines_df(spark, rows)).collect()
    assert [r.doc_id for r in dep] == ["P2"]


def test_deposit_keeps_its_amount_without_invoices_of_untaxed_customers(spark):
    customers = spark.createDataFrame([("1000", "TAX1"), ("2000", "TAX1")], "customer_id string, tax_id string")
    types = (("1000", "STANDARD"), ("2000", "NO_TAX_ID"))
    deposit = line("P1", text=DEPOSIT, clearing_doc="G1", clearing_date=JUL)
    untaxed = line("I1", customer="2000", doc_type="F1", key="01", side="S", amount=60,
                   clearing_doc="G1", clearing_date=JUL)
    taxed = line("I2", doc_type="F1", key="01", side="S", amount=40, clearing_doc="G1", clearing_date=JUL)
    only = allocate(spark, [deposit, untaxed], customers, types)
    assert [(r.inv_doc, r.reason, r.allocated) for r in only] == [(None, "NO_INVOICE", 100.0)]
    both = allocate(spark, [deposit, untaxed, taxed], customers, types)
    assert [(r.inv_doc, r.reason, r.allocated) for r in both] == [("I2", None, 100.0)]
