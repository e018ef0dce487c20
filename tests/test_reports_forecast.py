"""Ageing bands, buckets, rate origins, the in-month factor and the daily budget spread."""

import datetime as dt

from pyspark.sql import functions as F

from arlake.operators import dimensions as dims
from arlake.operators import forecast as fc
from arlake.operators import reports
from tests.builders import D, history, line, lines_df


def test_balance_bands(spark):
    as_of = D(2026, 7, 20)
    rows = [line(f"I{d}", doc_type="F1", key="01", side="S", amount=10,
                 due_date=as_of - dt.timedelta(days=d)) for d in (0, 1, 16, 17, 31, 32, 180, 181)]
    rows.append(line("SA1", doc_type="SA", side="S", amount=999))
    rows.append(line("C1", doc_type="C1", key="11", side="H", amount=5, dunning="2"))
    hist = history(spark, ["1000"])
    snap = reports.balance_snapshot(lines_df(spark, rows), hist, hist, as_of).first()
    vals = [float(x) for x in (snap.balance, snap.not_due, snap.grace_1_16, snap.overdue,
                               snap.overdue_17_31, snap.overdue_32_180, snap.overdue_181_plus)]
    assert vals == [75.0, 5.0, 20.0, 50.0, 20.0, 20.0, 10.0]
    assert snap.open_lines == 9 and snap.max_days_overdue == 181
    assert snap.dunned_lines == 1 and snap.max_dunning_level == "2"
    assert snap.commercial_key == "1000|2022-01-01"


def test_buckets_at_cutoff(spark):
    df = spark.createDataFrame(
        [(D(2026, 7, 7),), (D(2026, 8, 1),), (D(2026, 7, 6),), (D(2026, 6, 6),), (D(2026, 6, 5),),
         (D(2025, 1, 1),)], "due_date date")
    df = df.withColumn("cutoff", F.lit(D(2026, 7, 6))).withColumn("month_end",
                                                                    F.lit(D(2026, 7, 31)))
    assert [r[0] for r in df.select(fc.bucket_of()).collect()] == ["A1", "A2", "B", "B", "C", "G"]


def test_rate_origin_threshold(spark):
    rows = [(D(2026, 6, 1), "B", "MANAGED", 1.0, 1.0)] * 500 + \
           [(D(2026, 6, 1), "B", "UNASSIGNED", 1.0, 0.0)] * 499
    cal = spark.createDataFrame(rows, "month_start date, bucket string, collection_type string, "
                                      "amount double, collected double")
    coll = spark.createDataFrame([("A", "MANAGED"), ("B", "UNASSIGNED"), ("C", "LEGAL")],
                                 "collector_key string, collection_type string")
    out = {r.collection_type: r for r in fc.recovery_rates(cal, coll, 500).collect()}
    assert out["MANAGED"].origin == "SEGMENT" and out["MANAGED"].rate == 1.0
    assert out["UNASSIGNED"].origin == "BUCKET" and abs(out["UNASSIGNED"].rate - 500 / 999) < 1e-12
    assert out["LEGAL"].n == 0 and out["LEGAL"].origin == "BUCKET"


def test_k_and_daily_budget_spread(spark):
    cal = dims.calendar_days(spark, D(2026, 5, 1), D(2026, 7, 1))
    business = dims.business_days(cal, dims.default_holidays(cal))
    cutoffs = fc.month_cutoffs(spark, business, D(2026, 7, 1), lookback=1)
    june_cut = cutoffs.where("month_start = '2026-06-01'").first().cutoff
    july_cut = cutoffs.where("is_target").first().cutoff
    calib = spark.createDataFrame([(D(2026, 6, 1), "B", "MANAGED", 100.0)],
                                  "month_start date, bucket string, collection_type string, "
                                  "amount double")
    rates = spark.createDataFrame([("B", "MANAGED", 1.0, "SEGMENT")],
                                  "bucket string, collection_type string, rate double, origin string")
    cash = spark.createDataFrame(
        [(june_cut - dt.timedelta(days=1), 10.0), (D(2026, 6, 15), 150.0),
         (july_cut - dt.timedelta(days=1), 15.0)], "day date, amount double") \
        .withColumn("amount", F.col("amount").cast("decimal(19,2)"))
    k = fc.in_month_factor(calib, rates, cash, cutoffs)
    assert float(k.first().k) == 0.5
    profile = fc.daily_profile(business, cash, cutoffs)
    segments = spark.createDataFrame([(D(2026, 7, 1), july_cut, 200.0)],
                                     "month_start date, cutoff date, expected double")
    daily = fc.daily_budget(segments, k, profile, cash, business, D(2026, 7, 1), july_cut)
    rows = daily.collect()
    assert len(rows) == 31
    forecast = sum(r.amount for r in rows if r.origin == "FORECAST")
    observed = sum(r.amount for r in rows if r.origin == "OBSERVED")
    assert abs(forecast - 300.0) < 1e-6 and abs(observed - 15.0) < 1e-9
    assert all(r.amount == 0.0 for r in rows if r.origin == "FORECAST" and not r.is_business_day)


def test_publish_guards(spark):
    import pytest
    daily = spark.createDataFrame([(D(2026, 7, 1), D(2026, 7, 1), D(2026, 7, 6), "OBSERVED", 1.0)],
                                  "month_start date, day date, cutoff date, origin string, "
                                  "amount double")
    coll = spark.createDataFrame([("A", True)], "collector_key string, is_collectable boolean")
    other = daily.withColumn("cutoff", F.lit(D(2026, 7, 7)))
    fc.check_publishable(daily, daily, coll, D(2026, 7, 1), D(2026, 7, 31))
    with pytest.raises(fc.BudgetRefused):
        fc.check_publishable(other, daily, coll, D(2026, 7, 1), D(2026, 7, 31))
    fc.check_publishable(other, daily, coll, D(2026, 7, 1), D(2026, 7, 31), force=True)
    with pytest.raises(fc.BudgetRefused):
        fc.check_publishable(daily, None, coll.limit(0), D(2026, 7, 1), D(2026, 7, 31))
    bad = daily.withColumn("cutoff", F.lit(D(2026, 8, 3)))
    with pytest.raises(fc.BudgetRefused):
        fc.check_publishable(bad, None, coll, D(2026, 7, 1), D(2026, 7, 31))
