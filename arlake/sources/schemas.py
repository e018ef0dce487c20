"""Declared schemas of the raw ERP extracts.

Columns keep the ERP's short names; every non-money column is text, exactly
as the extract delivers it. Schemas are declared, never inferred, and files
are resolved by column name.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, StructField, StructType,
                               TimestampNTZType, StringType)

MONEY_RAW = DecimalType(13, 2)
MONEY_MASTER = DecimalType(15, 2)
TERM_DAYS_RAW = DecimalType(3, 0)


def _schema(spec: str, typed: dict | None = None) -> StructType:
    typed = typed or {}
    fields = []
    for name in spec.split():
        fields.append(StructField(name, typed.get(name, StringType()), True))
    return StructType(fields)


_STAMP = {"EXTRACTED_AT": TimestampNTZType()}

LEDGER_LINE = _schema(
    "MANDT BUKRS KUNNR UMSKZ AUGDT AUGBL AUGGJ ZUONR GJAHR BELNR BUZEI BUDAT BLDAT CPUDT "
    "WAERS XBLNR BLART MONAT BSCHL SHKZG MWSKZ DMBTR WRBTR SGTXT ZFBDT ZTERM ZBD1T REBZG "
    "REBZJ REBZZ MABER MANST MSCHL MANSP MADAT XARCH EXTRACTED_AT",
    {"DMBTR": MONEY_RAW, "WRBTR": MONEY_RAW, "ZBD1T": TERM_DAYS_RAW, **_STAMP})

DOC_HEADER = _schema(
    "MANDT BUKRS BELNR GJAHR BLART BLDAT BUDAT MONAT CPUDT USNAM TCODE XBLNR BKTXT STBLG "
    "STJAH STGRD XREVERSAL WAERS EXTRACTED_AT", _STAMP)

BANK_LINE = _schema(
    "MANDT BUKRS HKONT AUGDT AUGBL AUGGJ ZUONR GJAHR BELNR BUZEI BUDAT BLDAT VALUT BLART "
    "SHKZG DMBTR WRBTR WAERS XBLNR SGTXT XOPVW XRAGL EXTRACTED_AT",
    {"DMBTR": MONEY_RAW, "WRBTR": MONEY_RAW, **_STAMP})

CUSTOMER_MASTER = _schema(
    "MANDT KUNNR LAND1 NAME1 NAME2 ORT01 PSTLZ REGIO STRAS TELF1 STCD1 ERDAT KTOKD AUFSD "
    "LOEVM SPERR XCPDK STKZN STKZU")

SALES_AREAS = _schema(
    "MANDT KUNNR VKORG VTWEG SPART BZIRK VKBUR VKGRP KDGRP KVGR1 ZTERM VSBED WAERS AUFSD "
    "LOEVM ERDAT")

PARTNER_ROLES = _schema("MANDT KUNNR VKORG VTWEG SPART PARVW PARZA KUNN2 LIFNR PERNR DEFPA")

CREDIT_MASTER = _schema(
    "MANDT KUNNR KKBER KNKLI KLIMK SKFOR SAUFT CRBLB CTLPC KRAUS GRUPP SBGRP DBEKR ERDAT AEDAT",
    {"KLIMK": MONEY_MASTER, "SKFOR": MONEY_MASTER, "SAUFT": MONEY_MASTER,
     "DBEKR": MONEY_MASTER})

COMPANY_CODES = _schema("MANDT BUKRS KUNNR ERDAT AKONT ZTERM ZWELS HBKID LOEVM SPERR")

DUNNING_AREAS = _schema("MANDT KUNNR BUKRS MABER MAHNA MAHNS MANSP MADAT")

DUNNING_RUNS = _schema("MANDT LAUFD LAUFI BUKRS KUNNR GJAHR BELNR BUZEI MAHNN DMSHB", {"DMSHB": MONEY_RAW})

EMPLOYEES = _schema("MANDT PERNR SUBTY ENDDA BEGDA BUKRS PERSG ORGEH ENAME")

ROUTE_NAMES = _schema("MANDT SPRAS KVGR1 BEZEI")

RAW_SCHEMAS: dict[str, StructType] = {
    "cleared_lines": LEDGER_LINE,
    "open_lines": LEDGER_LINE,
    "doc_headers": DOC_HEADER,
    "bank_lines": BANK_LINE,
    "customer_master": CUSTOMER_MASTER,
    "sales_areas": SALES_AREAS,
    "partner_roles": PARTNER_ROLES,
    "credit_master": CREDIT_MASTER,
    "company_codes": COMPANY_CODES,
    "dunning_areas": DUNNING_AREAS,
    "dunning_runs": DUNNING_RUNS,
    "employees": EMPLOYEES,
    "route_names": ROUTE_NAMES,
}

# Raw keys of the extracts (the ERP's own primary keys).
RAW_KEYS: dict[str, list[str]] = {
    "cleared_lines": ["MANDT", "BUKRS", "KUNNR", "GJAHR", "BELNR", "BUZEI"],
    "open_lines": ["MANDT", "BUKRS", "KUNNR", "GJAHR", "BELNR", "BUZEI"],
    "doc_headers": ["MANDT", "BUKRS", "BELNR", "GJAHR"],
    "bank_lines": ["MANDT", "BUKRS", "HKONT", "GJAHR", "BELNR", "BUZEI"],
}
