"""Cleansing rules on hand-made raw rows (values invented for the tests)."""

import datetime as dt
from decimal import Decimal

from arlake.operators import cleanse
from arlake.sources.schemas import (CUSTOMER_MASTER, DOC_HEADER, EMPLOYEES, LEDGER_LINE,
                                    PARTNER_ROLES, SALES_AREAS, ROUTE_NAMES)

D = dt.datetime


def raw_line(**kw):
    base = {f.name: None for f in LEDGER_LINE.fields}
    base.update(MANDT="310", BUKRS="A100", KUNNR="0000012345", GJAHR="2026", BELNR="9000000001",
                BUZEI="001", BLDAT="20260701", BUDAT="20260701", CPUDT="20260701", BLART="F1",
                BSCHL="01", SHKZG="S", DMBTR=Decimal("10.00"), AUGDT="00000000", AUGGJ="0000",
                EXTRACTED_AT=D(2026, 7, 2, 3, 0))
    base.update(kw)
    return tuple(base[f.name] for f in LEDGER_LINE.fields)


def test_ledger_line_typing(spark):
    raw = spark.createDataFrame([
        raw_line(ZFBDT="20260701", ZBD1T=Decimal(30), SGTXT="   "),
        raw_line(BELNR="9000000002", ZFBDT="20260701", ZBD1T=None, BLDAT="00000000",
                 BUDAT="20260230", SGTXT=" Depósito identificado auto  "),
        raw_line(BELNR="9000000003", MANDT="000"),
    ], LEDGER_LINE)
    out = {r.doc_id: r for r in cleanse.clean_open_items(raw).collect()}
    assert set(out) == {"9000000001", "9000000002"}
    a, b = out["9000000001"], out["9000000002"]
    assert a.customer_id == "12345" and a.text is None
    assert a.due_date == dt.date(2026, 7, 31) and a.term_days == 30
    assert b.due_date == dt.date(2026, 7, 1) and b.term_days == 0
    assert b.doc_date is None and b.posting_date is None
    assert b.text == "Depósito identificado auto"
    assert a.clearing_year is None and a.clearing_doc is None


def test_cleared_items_keep_newest_pull_and_zero_year(spark):
    raw = spark.createDataFrame([
        raw_line(AUGDT="20260301", AUGBL="1800000001", AUGGJ="2026", EXTRACTED_AT=D(2026, 3, 2)),
        raw_line(KUNNR="12345", AUGDT="20260702", AUGBL="1800000002", AUGGJ="2026",
                 EXTRACTED_AT=D(2026, 7, 3)),
        raw_line(BELNR="9000000009", AUGDT="20260702", AUGBL="1800000002", AUGGJ="0000"),
        raw_line(BELNR="9000000009", AUGDT="20260702", AUGBL="1800000002", AUGGJ="0000"),
    ], LEDGER_LINE)
    out = {r.doc_id: r for r in cleanse.clean_cleared_items(raw).collect()}
    assert len(out) == 2
    assert out["9000000001"].clearing_date == dt.date(2026, 7, 2)
    assert out["9000000001"].clearing_doc == "1800000002"
    assert out["9000000009"].clearing_year == 0
    windowed = cleanse.clean_cleared_items(raw, start=dt.date(2026, 7, 1)).count()
    assert windowed == 2


def test_customers_drop_deleted_and_decode_flags(spark):
    def row(kunnr, loevm, name="  ACME  ", stcd1="  ", sperr="X"):
        d = {f.name: None for f in CUSTOMER_MASTER.fields}
        d.update(MANDT="310", KUNNR=kunnr, LOEVM=loevm, NAME1=name, STCD1=stcd1, SPERR=sperr,
                 ERDAT="20250230")
        return tuple(d[f.name] for f in CUSTOMER_MASTER.fields)
    raw = spark.createDataFrame([row("0000000001", ""), row("0000000002", "X"),
                                 row("0000000003", None)], CUSTOMER_MASTER)
    out = cleanse.clean_customers(raw).collect()
    assert [(r.customer_id, r.name, r.tax_id, r.is_blocked, r.is_one_time, r.created)
            for r in out] == [("1", "ACME", None, True, False, None)]


def test_sales_areas_route_name_and_shipping_code(spark):
    def area(vsbed, kvgr1="R01"):
        d = {f.name: None for f in SALES_AREAS.fields}
        d.update(MANDT="310", KUNNR="0000000007", VKORG="1100", VTWEG="10 ", SPART="00",
                 KVGR1=kvgr1, VSBED=vsbed, LOEVM="")
        return tuple(d[f.name] for f in SALES_AREAS.fields)
    raw = spark.createDataFrame([area("1")], SALES_AREAS)
    routes = spark.createDataFrame([("310", "S", "R01", "RUTA UNO  "), ("310", "E", "R01", "ONE")],
                                   ROUTE_NAMES)
    r = cleanse.clean_sales_areas(raw, routes).first()
    assert (r.channel, r.shipping_code, r.route_name) == ("10", "01", "RUTA UNO")


def test_partner_roles_with_current_employee_name(spark):
    roles = spark.createDataFrame(
        [("310", "0000000007", "1100", "10", "00", "VE", "000", None, None, "00001234", "X"),
         ("310", "0000000007", "1100", "10", "00", "XX", "000", None, None, "", "")],
        PARTNER_ROLES)
    emps = spark.createDataFrame(
        [("310", "00001234", "0", "99991231", "20240101", "A100", "1", "1", " ANA PEREZ "),
         ("310", "00001234", "0", "20231231", "20200101", "A100", "1", "1", "ANA P")], EMPLOYEES)
    out = {r.role: r for r in cleanse.clean_partner_roles(roles, emps).collect()}
    assert out["VE"].role_name == "salesperson" and out["VE"].employee_name == "ANA PEREZ"
    assert out["VE"].employee_id == "00001234" and out["VE"].is_default is True
    assert out["XX"].role_name is None and out["XX"].employee_id is None


def test_headers_newest_pull(spark):
    def hdr(ind, stamp):
        d = {f.name: None for f in DOC_HEADER.fields}
        d.update(MANDT="310", BUKRS="A100", BELNR="1400000001", GJAHR="2026", BUDAT="20260701",
                 XREVERSAL=ind, STJAH="", EXTRACTED_AT=stamp)
        return tuple(d[f.name] for f in DOC_HEADER.fields)
    raw = spark.createDataFrame([hdr("", D(2026, 7, 2)), hdr("1", D(2026, 7, 5))], DOC_HEADER)
    out = cleanse.clean_doc_headers(raw).collect()
    assert len(out) == 1 and out[0].reversal_indicator == "1" and out[0].reversal_year is None


def test_jdbc_month_predicates():
    from arlake.sources.extract import month_predicates
    preds = month_predicates("AUGDT", dt.date(2026, 5, 15), dt.date(2026, 8, 1))
    assert preds == [
        "MANDT = '310' AND AUGDT >= '20260515' AND AUGDT < '20260601'",
        "MANDT = '310' AND AUGDT >= '20260601' AND AUGDT < '20260701'",
        "MANDT = '310' AND AUGDT >= '20260701' AND AUGDT < '20260801'"]
    assert len(month_predicates("BUDAT", dt.date(2022, 1, 1), dt.date(2026, 8, 1), months=12)) == 5
