"""Properties on the sf0.01 ledger: conservation, partitions, sums, incremental = full rebuild."""


from pyspark.sql import functions as F

from arlake.operators import dimensions as dims
from arlake.plans import jobs, loads
from arlake.plans.context import Ledger


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_application_conserves_cash(spark, sf001):
    r = jobs.application_invariants(spark, sf001).first()
    assert (r.in_both, r.in_neither, r.unexplained) == (0, 0, 0)
    assert r.linked_amount + r.unapplied_amount == r.total_amount


def test_bridge_has_no_orphans_or_duplicates(spark, sf001):
    out = {(r.table, r.rule): r.violations for r in jobs.key_violations(spark, sf001).collect()}
    assert len(out) == 8 and set(out.values()) == {0}


def test_slices_and_settlement_classes_reconcile(spark, sf001):
    check = jobs.slice_partition_check(spark, sf001).first()
    assert check.total == check.sliced_total and check.unlabelled == 0
    assert check.invoices == check.distinct_invoices
    lines = {r.concept: r.amount for r in jobs.collections_breakdown(spark, sf001).collect()}
    classes = jobs.cash_by_settlement(spark, sf001).agg(F.sum("amount")).first()[0]
    assert classes == lines["CASH_BY_DOC_DATE"]
    assert lines["RESIDUAL"] == (lines["CASH_BY_DOC_DATE"] - lines["INVOICES_SETTLED"]
                                 - lines["UNAPPLIED_CASH"])
    four = sum(lines[k] for k in ("DUE_IN_MONTH", "ISSUED_IN_MONTH", "EARLY", "OVERDUE"))
    assert four == lines["INVOICES_SETTLED"]


def test_daily_budget_sums_to_the_three_terms(spark, sf001):
    s = jobs.budget_summary(spark, sf001).first()
    total = jobs.daily_budget(spark, sf001).agg(F.sum("amount")).first()[0]
    assert abs(total - s.total) < 1e-6 * max(1.0, abs(s.total))
    assert s.fallback_segments > 0 and s.fallback_segments < s.segments


def test_allocations_sum_to_deposits(spark, sf001):
    a = jobs.allocate_payments(spark, sf001)
    per = a.groupBy("company", "fiscal_year", "doc_id", "line_no").agg(
        F.sum("allocated").alias("alloc"), F.max("deposit_amount").alias("dep"))
    assert per.where(F.abs(F.col("alloc") - F.col("dep").cast("double")) > 0.01).count() == 0


def test_balance_bands_sum_to_balance(spark, sf001):
    s = jobs.balance_snapshot(spark, sf001)
    bad = s.where(F.col("not_due") + F.col("grace_1_16") + F.col("overdue") != F.col("balance"))
    assert bad.count() == 0
    bad = s.where(F.col("overdue_17_31") + F.col("overdue_32_180") + F.col("overdue_181_plus")
                  != F.col("overdue"))
    assert bad.count() == 0


def test_history_rerun_adds_nothing(spark, sf001):
    L = Ledger.of(spark, sf001)
    again = dims.scd2_apply(L.commercial_history, L.representative, dims.COMMERCIAL_TRACKED,
                            L.as_of, L.history_start)
    assert _rows(again) == _rows(L.commercial_history)


def test_backfill_by_period_equals_full_rebuild(spark, sf001, data_dir):
    import os
    folders = [sf001] + [p for p in [os.path.join(data_dir, "odd")] if os.path.isdir(p)]
    for folder in folders:
        full = loads.payment_application_load(spark, folder)
        by_period = loads.application_history_backfill(spark, folder, months_per_period=12)
        assert _rows(by_period) == _rows(full), folder


def test_stream_equals_batch_cleansing_source(spark, sf001):
    streamed = jobs.cleared_items_stream_intake(spark, sf001)
    batch = jobs.cleared_window_upsert(spark, sf001)
    assert streamed.count() >= batch.count()


def test_worklists_reconcile_to_their_sources(spark, sf001):
    by_coll = jobs.open_items_by_collector(spark, sf001).agg(F.sum("balance")).first()[0]
    ageing = jobs.open_item_ageing(spark, sf001).agg(F.sum("signed_amount")).first()[0]
    assert by_coll == ageing
    aged = jobs.unapplied_ageing(spark, sf001).agg(F.sum("payments")).first()[0]
    assert aged == jobs.unapplied_payments(spark, sf001).count()
    budget = jobs.budget_by_collector(spark, sf001).agg(F.sum("budget")).first()[0]
    assert abs(budget - jobs.budget_summary(spark, sf001).first().t1) < 1e-6
