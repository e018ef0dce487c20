"""Small hand-made ledgers for tests. All values are invented for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from arlake.operators.cleanse import LINE_COLUMNS

D = dt.date
DEPOSIT = "Depósito identificado auto"

LINE_SCHEMA = (
    "company string, customer_id string, fiscal_year int, doc_id string, line_no int, "
    "doc_date date, posting_date date, entry_date date, clearing_date date, clearing_doc string, "
    "clearing_year int, doc_type string, posting_key string, side string, amount decimal(15,2), "
    "text string, due_date date, term_days int, ref_doc string, ref_year int, ref_line int, "
    "dunning_level string")


def line(doc_id, line_no=1, *, doc_type="DZ", key="11", side="H", amount=100, text=None,
         clearing_doc=None, clearing_date=None, customer="1000", company="A100", year=2026,
         doc_date=D(2026, 7, 10), posting_date=None, due_date=None, ref_doc=None, ref_year=None,
         dunning=None):
    from decimal import Decimal
    posting_date = posting_date or doc_date
    clearing_year = clearing_date.year if clearing_date else None
    return {
        "company": company, "customer_id": customer, "fiscal_year": year, "doc_id": doc_id,
        "line_no": line_no, "doc_date": doc_date, "posting_date": posting_date,
        "entry_date": posting_date, "clearing_date": clearing_date, "clearing_doc": clearing_doc,
        "clearing_year": clearing_year, "doc_type": doc_type, "posting_key": key, "side": side,
        "amount": Decimal(str(amount)).quantize(Decimal("0.01")), "text": text,
        "due_date": due_date, "term_days": 0, "ref_doc": ref_doc, "ref_year": ref_year,
        "ref_line": None, "dunning_level": dunning}


def lines_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in LINE_COLUMNS) for r in rows], LINE_SCHEMA)


def history(spark: SparkSession, customers: list[str], channel="10", status="ACTIVE",
            start=D(2022, 1, 1), analyst=None) -> DataFrame:
    rows = [(f"{c}|{start:%Y-%m-%d}", c, channel, status, "REGION1", analyst, start, None, True)
            for c in customers]
    return spark.createDataFrame(rows, "version_key string, customer_id string, channel string, "
                                       "status string, region string, analyst_name string, "
                                       "valid_from date, valid_to date, is_current boolean")


def customer_types(spark, pairs):
    return spark.createDataFrame([(c, t, "TAX" + c, "NAME " + c) for c, t in pairs],
                                 "customer_id string, customer_type string, tax_id string, "
                                 "name string")


def headers(spark, rows):
    """rows: (doc_id, fiscal_year, reversal_indicator, reversal_doc, reversal_year)."""
    return spark.createDataFrame(
        [("A100", y, d, "DZ", ind, rd, ry) for d, y, ind, rd, ry in rows],
        "company string, fiscal_year int, doc_id string, doc_type string, "
        "reversal_indicator string, reversal_doc string, reversal_year int")


def empty_headers(spark):
    return headers(spark, [])


def accounts(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id string, fiscal_year int, gl_account string")


def keyset(df: DataFrame, cols) -> set:
    return {tuple(r) for r in df.select(*cols).collect()}
