"""Calendar, status, representative channel and type 2 history on hand-made rows.

Customer, analyst and collector names below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from arlake.operators import dimensions as dims
from arlake.operators import forecast as fc
from arlake.operators.quality import ambiguous_customers

D = dt.date


def _business(spark, holidays=()):
    cal = dims.calendar_days(spark, D(2026, 6, 1), D(2026, 7, 20))
    hol = spark.createDataFrame([(d, "H", "FIXED") for d in holidays],
                                "day date, name string, kind string")
    return dims.business_days(cal, hol)


def test_calendar_columns(spark):
    cal = dims.calendar_days(spark, D(2026, 1, 1), D(2026, 8, 1))
    assert cal.count() == (D(2027, 8, 1) - D(2026, 1, 1)).days + 1
    r = cal.where(F.col("day") == D(2026, 8, 2)).first()
    assert (r.weekday, r.day_name, r.is_weekend, r.month_label, r.yyyymm, r.quarter) == (
        1, "Domingo", True, "Ago 2026", 202608, 3)
    assert cal.where(F.col("day") == D(2026, 1, 1)).first().iso_week == 1


def test_cutoff_is_fourth_business_day(spark):
    for holidays, expected in [((), D(2026, 7, 6)), ((D(2026, 7, 3),), D(2026, 7, 7))]:
        cut = fc.month_cutoffs(spark, _business(spark, holidays), D(2026, 7, 1), lookback=1)
        target = cut.where("is_target").first()
        assert target.cutoff == expected and target.month_end == D(2026, 7, 31)


def test_next_business_day_and_counts(spark):
    b = {r.day: r for r in _business(spark, (D(2026, 7, 3),)).collect()}
    assert b[D(2026, 7, 3)].is_holiday and not b[D(2026, 7, 3)].is_business_day
    assert b[D(2026, 7, 4)].next_business_day == D(2026, 7, 6)
    assert b[D(2026, 7, 6)].business_day_of_month == 3
    assert b[D(2026, 7, 1)].business_days_in_month == 22


def _status_rows(spark):
    areas = spark.createDataFrame(
        [("1007", "1100", "10", "00", "R1", "RT", None, None, None),
         ("1007", "1100", "40", "00", "R1", "RT", None, None, None),
         ("1007", "1100", "60", "00", "R1", "RT", None, None, None)],
        "customer_id string, sales_org string, channel string, division string, region string, "
        "route string, route_name string, payment_terms string, order_block string")
    customers = spark.createDataFrame([("1007", "TAX7")], "customer_id string, tax_id string")
    partners = spark.createDataFrame(
        [("1007", "1100", "40", "00", "E1", "ANA", None, None, None, None, None, None),
         ("1007", "1100", "60", "00", "E1", "ANA", None, None, None, None, None, None)],
        "customer_id string, sales_org string, channel string, division string, "
        "salesperson_id string, salesperson_name string, analyst_id string, analyst_name string, "
        "manager_id string, manager_name string, field_collector_id string, "
        "field_collector_name string")
    return dims.channel_status(areas, customers, partners)


def test_representative_channel_and_ambiguity(spark):
    status = _status_rows(spark)
    assert sorted((r.channel, r.status) for r in status.collect()) == [
        ("10", "REVIEW"), ("40", "ACTIVE"), ("60", "ACTIVE")]
    rep = dims.representative_channel(status).first()
    assert rep.channel == "40"
    amb = ambiguous_customers(status).collect()
    assert [(r.customer_id, r.active_areas) for r in amb] == [("1007", 2)]


def test_gateway_exact_name(spark):
    customers = spark.createDataFrame(
        [("1", "ORBELPAGO SETTLEMENT", "T1"), ("2", "ORBELPAGO SETTLEMENT SERVICIOS SA", "T2"),
         ("3", "TIENDA BAZAR EN LINEA", "T3"), ("4", "X", None), ("5", "Y", "GEN010101000")],
        "customer_id string, name string, tax_id string")
    credit = spark.createDataFrame([("2", "FILIAL")], "customer_id string, credit_label string")
    out = {r.customer_id: r.customer_type
           for r in dims.classify_customers(customers, credit).collect()}
    assert out == {"1": "GATEWAY", "2": "SUBSIDIARY", "3": "MARKETPLACE", "4": "NO_TAX_ID",
                   "5": "GENERIC"}


def _snap(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, region string, status string")


def test_scd2_close_rerun_and_vanish(spark):
    tracked = ["region", "status"]
    h1 = dims.scd2_apply(None, _snap(spark, [("1", "N", "ACTIVE")]), tracked, D(2026, 7, 1),
                         D(2022, 1, 1)).checkpoint()
    h2 = dims.scd2_apply(h1, _snap(spark, [("1", "S", "ACTIVE")]), tracked, D(2026, 7, 20)) \
        .checkpoint()
    rows = sorted((r.valid_from, r.valid_to, r.is_current, r.region) for r in h2.collect())
    assert rows == [(D(2022, 1, 1), D(2026, 7, 19), False, "N"),
                    (D(2026, 7, 20), None, True, "S")]
    h3 = dims.scd2_apply(h2, _snap(spark, [("1", "S", "ACTIVE")]), tracked, D(2026, 7, 20))
    assert h3.count() == 2
    h4 = dims.scd2_apply(h2, _snap(spark, [("2", "N", "ACTIVE")]), tracked, D(2026, 7, 21))
    assert h4.where("customer_id = '1' and is_current").count() == 1
    same_day = dims.scd2_apply(h2, _snap(spark, [("1", "E", "ACTIVE")]), tracked,
                               D(2026, 7, 20)).collect()
    assert sorted((r.valid_from, r.region, r.is_current) for r in same_day) == [
        (D(2022, 1, 1), "N", False), (D(2026, 7, 20), "E", True)]


def test_attach_version_inclusive_interval(spark):
    hist = spark.createDataFrame(
        [("1|2022-01-01", "1", D(2022, 1, 1), D(2026, 7, 19)), ("1|2026-07-20", "1",
                                                              D(2026, 7, 20), None)],
        "version_key string, customer_id string, valid_from date, valid_to date")
    facts = spark.createDataFrame([("1", D(2026, 7, 19)), ("1", D(2026, 7, 20)),
                                   ("1", D(2021, 1, 1)), ("1", None)],
                                  "customer_id string, posting_date date")
    out = dims.attach_version(facts, hist, "posting_date", "k").collect()
    assert sorted((str(r.posting_date), r.k) for r in out) == [
        ("2021-01-01", None), ("2026-07-19", "1|2022-01-01"), ("2026-07-20", "1|2026-07-20"),
        ("None", None)]


def test_collectors(spark):
    versions = spark.createDataFrame(
        [("1", " ana perez "), ("2", None), ("3", "GESTION EXTERNA NORTE"),
         ("4", "MESA DE COBRANZA"), ("5", "ANA PEREZ")],
        "analyst_id string, analyst_name string")
    out = {r.collector_key: r for r in dims.classify_collectors(versions).collect()}
    assert out["ANA PEREZ"].analyst_id == "5" and out["ANA PEREZ"].is_person
    assert out["(UNASSIGNED)"].collection_type == "UNASSIGNED"
    assert not out["GESTION EXTERNA NORTE"].is_collectable
    assert out["MESA DE COBRANZA"].collection_type == "MANAGED"
    assert not out["MESA DE COBRANZA"].is_person


def test_salted_version_join_equals_plain_join_for_a_hot_customer(spark):
    hist = spark.createDataFrame(
        [("1|2022-01-01", "1", D(2022, 1, 1), D(2024, 12, 31)),
         ("1|2025-01-01", "1", D(2025, 1, 1), None), ("2|2022-01-01", "2", D(2022, 1, 1), None)],
        "version_key string, customer_id string, valid_from date, valid_to date")
    days = [D(2021, 12, 31) + dt.timedelta(days=i * 7) for i in range(300)]
    rows = [("1", d, i) for i, d in enumerate(days)] + [("2", days[0], 9999), ("3", days[5], 10000)]
    facts = spark.createDataFrame(rows, "customer_id string, posting_date date, n int")
    salted = dims.attach_version(facts, hist, "posting_date", "k", salt_buckets=16)
    plain = dims.attach_version(facts, hist, "posting_date", "k", salt_buckets=1)
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
    assert salted.count() == len(rows)
