"""Payment application on hand-sized ledgers: link rules, reversal netting, reasons."""

from arlake.operators import application as app
from tests.builders import (D, DEPOSIT, accounts, customer_types, empty_headers, headers, history,
                            line, lines_df)

JUL = D(2026, 7, 15)


def run(spark, cleared_rows, open_rows=(), hdr=None, types=(("1000", "STANDARD"),)):
    cleared = lines_df(spark, list(cleared_rows))
    open_items = lines_df(spark, list(open_rows))
    hist = history(spark, ["1000", "2000"])
    scope = hist.select("customer_id")
    ctypes = customer_types(spark, types)
    acc = accounts(spark)
    hdr = hdr if hdr is not None else empty_headers(spark)
    counted = app.cleared_payments(cleared, open_items, acc, scope, ctypes, hist, hist).checkpoint()
    pays = app.net_reversals(counted, cleared, open_items, hdr, acc, hist, hist).checkpoint()
    opens = app.open_payments(open_items, cleared, acc, scope, ctypes, hist, hist).checkpoint()
    inv = app.invoices(cleared, open_items, scope, hist, hist).checkpoint()
    hops = app.clearing_hops(cleared).checkpoint()
    guard = app.payments_in(cleared).checkpoint()
    bridge = app.bridge(app.link_by_group(pays, inv),
                        app.link_by_second_hop(pays, inv, hops, guard),
                        app.link_by_reference(pays, open_items, inv, guard)).checkpoint()
    facts = app.effective_payment(inv, bridge, pays)
    unapplied = app.unapplied_payments(pays, opens, bridge, hops, guard, inv, hdr)
    return pays, bridge, facts, unapplied


def links(bridge):
    return sorted((r.pay_doc, r.inv_doc, r.rule) for r in bridge.collect())


def reasons(unapplied):
    return sorted((r.doc_id, r.reason) for r in unapplied.collect())


def test_deposit_clears_two_invoices_in_its_group(spark):
    rows = [line("P1", text=DEPOSIT, clearing_doc="G1", clearing_date=JUL),
            line("I1", doc_type="F1", key="01", side="S", amount=60, clearing_doc="G1",
                 clearing_date=JUL, due_date=D(2026, 7, 31)),
            line("I2", doc_type="F2", key="01", side="S", amount=40, clearing_doc="G1",
                 clearing_date=JUL, due_date=D(2026, 7, 31))]
    pays, bridge, facts, unapplied = run(spark, rows)
    assert links(bridge) == [("P1", "I1", "GROUP"), ("P1", "I2", "GROUP")]
    assert unapplied.count() == 0
    assert {r.timing for r in facts.collect()} == {"DUE_IN_MONTH"}


def test_two_deposits_two_invoices_give_four_links(spark):
    rows = [line("P1", text=DEPOSIT, clearing_doc="G1", clearing_date=JUL),
            line("P2", text=DEPOSIT, clearing_doc="G1", clearing_date=JUL),
            line("I1", doc_type="F1", key="01", side="S", clearing_doc="G1", clearing_date=JUL),
            line("I2", doc_type="F1", key="01", side="S", clearing_doc="G1", clearing_date=JUL)]
    _, bridge, _, _ = run(spark, rows)
    assert len(links(bridge)) == 4


def _second_hop_rows(deposits):
    rows = [line(d, text=DEPOSIT, clearing_doc="C1", clearing_date=JUL) for d in deposits]
    rows += [line("C1", n, key="15", text=DEPOSIT, clearing_doc="G9", clearing_date=JUL)
             for n in (1, 2, 3)]
    rows.append(line("I9", doc_type="F1", key="01", side="S", clearing_doc="G9",
                     clearing_date=JUL))
    return rows


def test_second_hop_links_through_the_child(spark):
    pays, bridge, _, unapplied = run(spark, _second_hop_rows(["P1"]))
    assert links(bridge) == [("P1", "I9", "SECOND_HOP")]
    # the child document's own lines are not new cash
    assert sorted(r.doc_id for r in pays.collect()) == ["P1"]
    assert unapplied.count() == 0


def test_two_deposits_into_one_child_are_ambiguous(spark):
    _, bridge, _, unapplied = run(spark, _second_hop_rows(["P1", "P2"]))
    assert bridge.count() == 0
    assert reasons(unapplied) == [("P1", "AMBIGUOUS_CHAIN"), ("P2", "AMBIGUOUS_CHAIN")]


def test_partial_payment_links_by_reference(spark):
    cleared = [line("P1", amount=30, text=DEPOSIT, clearing_doc="C1", clearing_date=JUL)]
    opens = [line("C1", key="15", amount=30, ref_doc="I5", ref_year=2026),
             line("I5", doc_type="F1", key="01", side="S", amount=100, due_date=D(2026, 8, 30))]
    _, bridge, facts, unapplied = run(spark, cleared, opens)
    assert links(bridge) == [("P1", "I5", "REFERENCE")]
    inv = facts.where("doc_id = 'I5'").first()
    assert inv.is_cleared is False and inv.paid_date == D(2026, 7, 10)
    assert inv.timing == "EARLY"
    assert unapplied.count() == 0


def test_reference_v_means_none(spark):
    cleared = [line("P1", amount=30, text=DEPOSIT, clearing_doc="C1", clearing_date=JUL)]
    opens = [line("C1", key="15", amount=30, ref_doc="V", ref_year=2026),
             line("I5", doc_type="F1", key="01", side="S", amount=100)]
    _, bridge, _, unapplied = run(spark, cleared, opens)
    assert bridge.count() == 0
    assert reasons(unapplied) == [("P1", "NO_HOP")]


def test_hop_to_a_group_without_invoices(spark):
    rows = [line("P1", text=DEPOSIT, clearing_doc="C1", clearing_date=JUL),
            line("C1", key="15", text=DEPOSIT, clearing_doc="G7", clearing_date=JUL)]
    _, _, _, unapplied = run(spark, rows)
    assert reasons(unapplied) == [("P1", "NO_INVOICE")]


def test_reversal_of_a_counted_deposit_is_netted(spark):
    rows = [line("P1", amount=100, text=DEPOSIT, clearing_doc="G1", clearing_date=JUL),
            line("R1", key="02", side="S", amount=100, clearing_doc="G1", clearing_date=JUL)]
    hdr = headers(spark, [("P1", 2026, "1", "R1", 2026), ("R1", 2026, "2", "P1", 2026)])
    pays, _, _, unapplied = run(spark, rows, hdr=hdr)
    assert sorted((r.doc_id, float(r.amount)) for r in pays.collect()) == [
        ("P1", 100.0), ("R1", -100.0)]
    assert reasons(unapplied) == [("P1", "REVERSED"), ("R1", "REVERSED")]


def test_reversal_of_an_uncounted_line_leaves(spark):
    rows = [line("O1", amount=100, text="CHEQUE RECHAZADO", clearing_doc="G1", clearing_date=JUL),
            line("R1", key="02", side="S", amount=100, text=DEPOSIT, clearing_doc="G1",
                 clearing_date=JUL)]
    hdr = headers(spark, [("R1", 2026, "2", "O1", 2026)])
    pays, _, _, _ = run(spark, rows, hdr=hdr)
    assert pays.count() == 0


def test_cash_rule_text_and_gateways(spark):
    rows = [line("P1", text=None, clearing_doc="G1", clearing_date=JUL),
            line("P2", text="CHEQUE RECHAZADO", clearing_doc="G2", clearing_date=JUL),
            line("P3", text=DEPOSIT, clearing_doc="G3", clearing_date=JUL, customer="2000")]
    pays, _, _, _ = run(spark, rows, types=(("1000", "STANDARD"), ("2000", "GATEWAY")))
    assert [r.doc_id for r in pays.collect()] == ["P1"]


def test_open_deposit_pending_and_mirror_line_technical(spark):
    opens = [line("P1", text=DEPOSIT), line("M1", key="08", text=DEPOSIT)]
    _, _, _, unapplied = run(spark, [], opens)
    assert reasons(unapplied) == [("M1", "TECHNICAL_LINE"), ("P1", "PENDING")]


def test_line_open_and_cleared_counts_once_as_open(spark):
    inv = line("I1", doc_type="F1", key="01", side="S", clearing_doc="G1", clearing_date=JUL)
    reopened = dict(inv, clearing_doc=None, clearing_date=None, clearing_year=None)
    _, _, facts, _ = run(spark, [inv], [reopened])
    rows = facts.collect()
    assert len(rows) == 1 and rows[0].is_cleared is False


def test_timing_classes(spark):
    df = spark.createDataFrame(
        [(D(2026, 7, 10), D(2026, 6, 30)), (D(2026, 7, 10), D(2026, 7, 31)),
         (D(2026, 7, 10), D(2026, 8, 1)), (D(2026, 7, 10), None), (None, D(2026, 7, 1))],
        "paid_date date, due_date date")
    from pyspark.sql import functions as F
    out = df.select(app.timing_class().alias("t"),
                    F.datediff("paid_date", "due_date").alias("d")).collect()
    assert [(r.t, r.d) for r in out] == [("OVERDUE", 10), ("DUE_IN_MONTH", -21), ("EARLY", -22),
                                        ("EARLY", None), (None, None)]
