"""Cleansing: typed tables from the raw ERP extracts.

Every job keeps the production client, trims text, turns blank text into
NULL, parses ``yyyyMMdd`` dates (zero or impossible dates give NULL) and
strips leading zeros from customer numbers. Document, account and employee
numbers keep their zeros. Extracts that can deliver a row more than once keep
the newest pull of each key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arlake.functions.columns import (customer_id, flag_x, int_of, latest_per_key, text,
                                      ymd_date)
from arlake.rules import DEFAULT_RULES, Rules

MONEY = "decimal(15,2)"
LINE_KEY = ["company", "customer_id", "fiscal_year", "doc_id", "line_no"]
LINE_COLUMNS = ["company", "customer_id", "fiscal_year", "doc_id", "line_no", "doc_date",
                "posting_date", "entry_date", "clearing_date", "clearing_doc", "clearing_year",
                "doc_type", "posting_key", "side", "amount", "text", "due_date", "term_days",
                "ref_doc", "ref_year", "ref_line", "dunning_level"]


def _client(raw: DataFrame, rules: Rules) -> DataFrame:
    return raw.where(F.trim("MANDT") == F.lit(rules.client))


def _one_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def _typed_line(raw: DataFrame, is_open: bool) -> DataFrame:
    baseline = ymd_date("ZFBDT")
    term_days = F.coalesce(F.col("ZBD1T").cast("int"), F.lit(0))
    year_text = int_of("AUGGJ")
    if is_open:
        clearing_date = F.lit(None).cast("date")
        clearing_doc = F.lit(None).cast("string")
        clearing_year = F.when(year_text != 0, year_text)
    else:
        clearing_date = ymd_date("AUGDT")
        clearing_doc = text("AUGBL")
        clearing_year = year_text
    return raw.select(
        text("BUKRS").alias("company"),
        customer_id("KUNNR").alias("customer_id"),
        int_of("GJAHR").alias("fiscal_year"),
        text("BELNR").alias("doc_id"),
        int_of("BUZEI").alias("line_no"),
        ymd_date("BLDAT").alias("doc_date"),
        ymd_date("BUDAT").alias("posting_date"),
        ymd_date("CPUDT").alias("entry_date"),
        clearing_date.alias("clearing_date"),
        clearing_doc.alias("clearing_doc"),
        clearing_year.alias("clearing_year"),
        text("BLART").alias("doc_type"),
        text("BSCHL").alias("posting_key"),
        text("SHKZG").alias("side"),
        F.coalesce(F.col("DMBTR"), F.lit(0)).cast(MONEY).alias("amount"),
        text("SGTXT").alias("text"),
        F.date_add(baseline, term_days).alias("due_date"),
        term_days.alias("term_days"),
        text("REBZG").alias("ref_doc"),
        int_of("REBZJ").alias("ref_year"),
        int_of("REBZZ").alias("ref_line"),
        text("MANST").alias("dunning_level"),
        F.col("EXTRACTED_AT"),
        F.col("KUNNR").alias("_raw_customer"),
    )


def clean_cleared_items(raw: DataFrame, start: dt.date | None = None,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current version of each cleared line, optionally from a clearing date on.

    The newest pull of a line wins (a re-cleared line replaces its earlier
    clearing); the window applies to that current version. Reopened lines are
    not removed here (see ``evict_reopened``).
    """
    typed = _typed_line(_client(raw, rules), is_open=False)
    current = latest_per_key(typed, LINE_KEY, tiebreak=["_raw_customer"])
    if start is not None:
        current = current.where(F.col("clearing_date") >= F.lit(start))
    return current.select(*LINE_COLUMNS)


def clean_open_items(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed open lines of today's open-item extract, one per line key."""
    typed = _typed_line(_client(raw, rules), is_open=True)
    return latest_per_key(typed, LINE_KEY, tiebreak=["_raw_customer"]).select(*LINE_COLUMNS)


def clean_customers(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One typed row per customer not flagged for deletion (a NULL flag also drops)."""
    live = _client(raw, rules).where(F.trim("LOEVM") != F.lit("X"))
    typed = live.select(
        customer_id("KUNNR").alias("customer_id"),
        text("STCD1").alias("tax_id"), text("NAME1").alias("name"),
        text("NAME2").alias("name2"), text("LAND1").alias("country"),
        text("REGIO").alias("region"), text("ORT01").alias("city"),
        text("PSTLZ").alias("postal_code"), text("STRAS").alias("street"),
        text("AUFSD").alias("order_block"), text("KTOKD").alias("account_group"),
        ymd_date("ERDAT").alias("created"),
        flag_x("SPERR").alias("is_blocked"), flag_x("XCPDK").alias("is_one_time"),
        flag_x("STKZN").alias("is_natural_person"), flag_x("STKZU").alias("is_vat_liable"),
        F.col("KUNNR").alias("_raw"))
    return _one_per_key(typed, ["customer_id"], [F.col("_raw").asc()]).drop("_raw")


def clean_employees(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current name of each employee: the record ending 99991231."""
    current = _client(raw, rules).where(F.trim("ENDDA") == F.lit("99991231"))
    typed = current.select(text("PERNR").alias("employee_id"), text("ENAME").alias("name"),
                           F.trim("BEGDA").alias("_begda"), F.trim("SUBTY").alias("_subty"))
    one = _one_per_key(typed, ["employee_id"], [F.col("_begda").desc(), F.col("_subty").asc()])
    return one.where(F.col("employee_id").isNotNull()).drop("_begda", "_subty")


def clean_partner_roles(raw: DataFrame, raw_employees: DataFrame,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Partner functions of the real sales organisation with the employee's current name.

    The employee list is a fixed-size reference table, so it is broadcast.
    """
    role_map = F.create_map(*[F.lit(x) for pair in rules.role_names for x in pair])
    rows = _client(raw, rules).where(F.trim("VKORG") == F.lit(rules.sales_org))
    typed = rows.select(
        customer_id("KUNNR").alias("customer_id"), F.trim("VKORG").alias("sales_org"),
        F.trim("VTWEG").alias("channel"), F.trim("SPART").alias("division"),
        F.trim("PARVW").alias("role"), F.trim("PARZA").alias("counter"),
        customer_id("KUNN2").alias("partner_customer"), text("PERNR").alias("employee_id"),
        text("LIFNR").alias("carrier_id"), flag_x("DEFPA").alias("is_default"),
        F.col("KUNNR").alias("_raw"))
    typed = typed.withColumn("role_name", F.element_at(role_map, F.col("role")))
    key = ["customer_id", "sales_org", "channel", "division", "role", "counter"]
    one = _one_per_key(typed, key, [F.col("_raw").asc()]).drop("_raw")
    names = clean_employees(raw_employees, rules).withColumnRenamed("name", "employee_name")
    # The employee list is a fixed-size reference table.
    out = one.join(names, "employee_id", "left")
    return out.select(*key, "role_name", "partner_customer", "employee_id", "employee_name",
                      "carrier_id", "is_default")


def clean_credit_master(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Credit master of the real credit area; NULL money becomes 0, a 0 recommendation NULL."""
    rows = _client(raw, rules).where(F.trim("KKBER") == F.lit(rules.credit_area))
    typed = rows.select(
        customer_id("KUNNR").alias("customer_id"), customer_id("KNKLI").alias("parent_id"),
        F.coalesce("KLIMK", F.lit(0)).cast(MONEY).alias("credit_limit"),
        F.coalesce("SKFOR", F.lit(0)).cast(MONEY).alias("open_invoices"),
        F.coalesce("SAUFT", F.lit(0)).cast(MONEY).alias("open_orders"),
        F.when(F.col("DBEKR") != 0, F.col("DBEKR")).cast(MONEY).alias("recommended_limit"),
        text("CRBLB").alias("credit_block"), text("CTLPC").alias("risk_class"),
        text("KRAUS").alias("credit_label"), text("GRUPP").alias("credit_group"),
        text("SBGRP").alias("responsible_group"),
        ymd_date("ERDAT").alias("created"), ymd_date("AEDAT").alias("changed"),
        F.col("KUNNR").alias("_raw"))
    return _one_per_key(typed, ["customer_id"], [F.col("_raw").asc()]).drop("_raw")


def clean_sales_areas(raw: DataFrame, raw_routes: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sales areas of the real organisation, with the Spanish route name and padded shipping code."""
    rows = (_client(raw, rules).where(F.trim("VKORG") == F.lit(rules.sales_org))
            .where(F.trim("LOEVM") != F.lit("X")))
    ship = text("VSBED")
    typed = rows.select(
        customer_id("KUNNR").alias("customer_id"), F.trim("VKORG").alias("sales_org"),
        F.trim("VTWEG").alias("channel"), F.trim("SPART").alias("division"),
        text("BZIRK").alias("region"), text("KVGR1").alias("route"),
        text("ZTERM").alias("payment_terms"),
        F.when(F.length(ship) == 1, F.concat(F.lit("0"), ship)).otherwise(ship)
        .alias("shipping_code"),
        text("AUFSD").alias("order_block"), text("VKBUR").alias("sales_office"),
        text("KDGRP").alias("customer_group"), ymd_date("ERDAT").alias("created"),
        F.col("KUNNR").alias("_raw"))
    key = ["customer_id", "sales_org", "channel", "division"]
    one = _one_per_key(typed, key, [F.col("_raw").asc()]).drop("_raw")
    routes = (_client(raw_routes, rules).where(F.trim("SPRAS") == F.lit("S"))
              .select(text("KVGR1").alias("route"), text("BEZEI").alias("route_name")))
    routes = _one_per_key(routes, ["route"], [F.col("route_name").asc_nulls_last()])
    # Route names are a fixed-size reference list.
    out = one.join(F.broadcast(routes), "route", "left")
    return out.select(*key, "region", "route", "route_name", "payment_terms", "shipping_code",
                      "order_block", "sales_office", "customer_group", "created")


def clean_doc_headers(raw: DataFrame, start: dt.date | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payment-document headers with the reversal link, newest pull per document."""
    typed = _client(raw, rules).select(
        text("BUKRS").alias("company"), int_of("GJAHR").alias("fiscal_year"),
        text("BELNR").alias("doc_id"), text("BLART").alias("doc_type"),
        ymd_date("BLDAT").alias("doc_date"), ymd_date("BUDAT").alias("posting_date"),
        ymd_date("CPUDT").alias("entry_date"), text("USNAM").alias("user"),
        text("TCODE").alias("tcode"), text("XBLNR").alias("reference"),
        text("BKTXT").alias("header_text"), text("STBLG").alias("reversal_doc"),
        int_of("STJAH").alias("reversal_year"), text("STGRD").alias("reversal_reason"),
        text("XREVERSAL").alias("reversal_indicator"), F.col("EXTRACTED_AT"))
    out = latest_per_key(typed, ["company", "fiscal_year", "doc_id"]).drop("EXTRACTED_AT")
    if start is not None:
        out = out.where(F.col("posting_date") >= F.lit(start))
    return out


def clean_bank_lines(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleared and open bank-account lines in one typed shape, newest pull per line."""
    year = int_of("AUGGJ")
    typed = _client(raw, rules).select(
        text("BUKRS").alias("company"), text("HKONT").alias("gl_account"),
        int_of("GJAHR").alias("fiscal_year"), text("BELNR").alias("doc_id"),
        int_of("BUZEI").alias("line_no"), text("BLART").alias("doc_type"),
        text("SHKZG").alias("side"),
        F.coalesce(F.col("DMBTR"), F.lit(0)).cast(MONEY).alias("amount"),
        ymd_date("BUDAT").alias("posting_date"), ymd_date("BLDAT").alias("doc_date"),
        ymd_date("VALUT").alias("value_date"), ymd_date("AUGDT").alias("clearing_date"),
        text("AUGBL").alias("clearing_doc"), F.when(year != 0, year).alias("clearing_year"),
        text("ZUONR").alias("assignment"), text("SGTXT").alias("text"),
        flag_x("XOPVW").alias("open_item_flag"), F.col("EXTRACTED_AT"))
    key = ["company", "gl_account", "fiscal_year", "doc_id", "line_no"]
    out = latest_per_key(typed, key).drop("EXTRACTED_AT")
    return out.withColumn("is_cleared", F.col("clearing_doc").isNotNull())


def clean_company_codes(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Company-code data of customers not flagged for deletion."""
    live = _client(raw, rules).where(F.trim("LOEVM") != F.lit("X"))
    typed = live.select(
        text("BUKRS").alias("company"), customer_id("KUNNR").alias("customer_id"),
        text("AKONT").alias("recon_account"), text("ZTERM").alias("payment_terms"),
        text("ZWELS").alias("payment_methods"), text("HBKID").alias("house_bank"),
        text("SPERR").alias("posting_block"), ymd_date("ERDAT").alias("created"),
        F.col("KUNNR").alias("_raw"))
    return _one_per_key(typed, ["company", "customer_id"], [F.col("_raw").asc()]).drop("_raw")


def clean_dunning(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dunning procedure, level and last date per customer, company and dunning area."""
    typed = _client(raw, rules).select(
        customer_id("KUNNR").alias("customer_id"), text("BUKRS").alias("company"),
        F.trim("MABER").alias("dunning_area"), text("MAHNA").alias("procedure"),
        text("MAHNS").alias("level"), ymd_date("MADAT").alias("last_dunned"),
        F.col("KUNNR").alias("_raw"))
    key = ["customer_id", "company", "dunning_area"]
    return _one_per_key(typed, key, [F.col("_raw").asc()]).drop("_raw")


def clean_dunning_runs(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Ledger lines that a dunning run listed, with the level it gave them and the amount then open."""
    return _client(raw, rules).select(
        text("BUKRS").alias("company"), customer_id("KUNNR").alias("customer_id"), int_of("GJAHR").alias("fiscal_year"),
        text("BELNR").alias("doc_id"), int_of("BUZEI").alias("line_no"), ymd_date("LAUFD").alias("run_date"),
        F.trim("LAUFI").alias("run_id"), text("MAHNN").alias("level"), F.coalesce("DMSHB", F.lit(0)).cast(MONEY).alias("dunned"))


def evict_reopened(cleared: DataFrame, open_items: DataFrame) -> DataFrame:
    """Cleared lines without those open again today; the open copy is the truth."""
    return cleared.join(open_items.select(*LINE_KEY), LINE_KEY, "left_anti")
