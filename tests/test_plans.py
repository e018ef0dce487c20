"""Plan shape: filters reach the scan, no Cartesian products or Python UDFs in fact jobs."""

import datetime as dt

from pyspark.sql import functions as F

from arlake.operators.dimensions import attach_version
from arlake.plans import jobs
from arlake.session import FILE_SIZE_FACTOR, plan_by_row_size


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_source_filters_are_pushed_to_the_scan(spark, sf001):
    df = jobs.source_extract(spark, sf001, floor=dt.date(2026, 7, 1)).select("BELNR", "AUGDT")
    plan = _plan(df)
    assert "PushedFilters" in plan and "AUGDT" in plan.split("PushedFilters")[1]
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "DMBTR" not in read_schema


def test_fact_jobs_have_no_cartesian_products_or_python(spark, sf001):
    for name in ["cleared_payments", "net_reversals", "invoices", "link_by_group",
                 "link_by_second_hop", "link_by_reference", "unapplied_payments",
                 "balance_snapshot", "allocate_payments", "portfolio_at_cutoff",
                 "collections_breakdown", "cash_by_settlement", "daily_budget"]:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF",
                    "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (name, bad)


def test_copies_of_profile_versions_are_not_broadcast(spark):
    history = spark.range(1000).select(
        F.col("id").cast("string").alias("customer_id"), F.lit(dt.date(2022, 1, 1)).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.col("id").cast("string").alias("version_key"))
    lines = history.select("customer_id", F.lit(dt.date(2026, 7, 1)).alias("posting_date"))
    joined = attach_version(lines, history, "posting_date", "key")
    assert "BroadcastHashJoin" not in _plan(joined)
    assert joined.where("key = customer_id").count() == 1000


def test_a_small_file_of_many_rows_is_not_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset(FILE_SIZE_FACTOR)
    path = str(tmp_path / "keys")
    session.range(1_000_000).select(F.pmod(F.xxhash64("id"), F.lit(1000)).cast("string").alias("doc_id")).write.parquet(path)
    lines = session.range(10_000_000).select(F.col("id").cast("string").alias("doc_id"))

    def plan():
        return _plan(lines.join(session.read.parquet(path), "doc_id", "left_semi"))

    assert "BroadcastHashJoin" in plan()
    plan_by_row_size(session)
    assert "BroadcastHashJoin" not in plan()
    session.conf.set(FILE_SIZE_FACTOR, "1.5")
    plan_by_row_size(session)
    assert session.conf.get(FILE_SIZE_FACTOR) == "1.5"
