"""The daily chain over stored tables: it writes what changed, and all or nothing of it becomes visible."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arlake.operators import reports
from arlake.plans import warehouse
from arlake.plans.store import Store, merge_newer, month_of
from arlake.sources.extract import read_raw
from arlake.sources.schemas import RAW_SCHEMAS
from tests.builders import D


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def later_extracts(spark, data_dir, tmp_path):
    """The smallest extracts with one line more, made up for the test: a line of June 2026 cleared anew in July."""
    for name in RAW_SCHEMAS:
        if name != "cleared_lines":
            os.symlink(f"{data_dir}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    lines = read_raw(spark, f"{data_dir}/sf0.001", "cleared_lines")
    moved = lines.where("MANDT = '310' and AUGDT like '202606%' and BLART = 'DZ'").orderBy("BELNR", "BUZEI").limit(1)
    anew = moved.withColumn("AUGDT", F.lit("20260730")).withColumn("EXTRACTED_AT", F.lit(dt.datetime(2026, 8, 1, 9)).cast("timestamp_ntz"))
    lines.unionByName(anew).write.parquet(str(tmp_path / "cleared_lines.parquet"))
    return str(tmp_path)


def test_a_run_writes_only_changed_months_and_a_failed_one_changes_nothing(spark, data_dir, later_extracts, monkeypatch):
    store = Store.fresh(spark, "warehouse-test")
    first = _rows(warehouse.daily_warehouse_run(spark, f"{data_dir}/sf0.001", store=store))
    assert len(first) == 10
    before = {table: store.parts(table) for table in ("raw_cleared_lines", "cleared_items", "raw_doc_headers", "bank_lines", "payments", "links")}
    assert len(before["cleared_items"]) > 40

    with monkeypatch.context() as broken:
        broken.setattr(reports, "balance_snapshot", lambda *args: spark.range(1).select(F.raise_error(F.lit("made-up failure")).alias("snapshot_date")))
        with pytest.raises(RuntimeError):
            warehouse.daily_warehouse_run(spark, later_extracts, store=store)
    assert {table: store.parts(table) for table in before} == before
    assert store.read_log().where("status = 'FAILED'").select("step").first().step == "snapshot balances"

    second = _rows(warehouse.daily_warehouse_run(spark, later_extracts, store=store))
    assert second == _rows(warehouse.daily_warehouse_run(spark, later_extracts))  # as from an empty store
    changed = {table: {part for part in {*old, *store.parts(table)} if old.get(part) != store.parts(table).get(part)} for table, old in before.items()}
    assert changed["raw_cleared_lines"] == changed["cleared_items"] == {"2026-06", "2026-07"}
    assert changed["raw_doc_headers"] == changed["bank_lines"] == set()
    assert changed["payments"] <= {"2026-06", "2026-07"} and changed["links"] <= {"2026-06", "2026-07", "none"}


def test_newer_rows_replace_older_ones_in_other_parts_too(spark):
    store = Store.fresh(spark, "merge-test")
    schema = "line_id string, day date, EXTRACTED_AT int"
    month = month_of("day")
    assert merge_newer(store, "t", spark.createDataFrame([("a", D(2026, 1, 5), 1), ("b", D(2026, 2, 5), 1), ("c", None, 1)], schema), month) == {
        "2026-01", "2026-02", "none"}
    old = store.parts("t")
    assert merge_newer(store, "t", spark.createDataFrame([("a", D(2026, 1, 9), 1), ("b", D(2026, 2, 6), 0)], schema), month) == set()
    assert merge_newer(store, "t", spark.createDataFrame([("a", D(2026, 3, 1), 2)], schema), month) == {"2026-01", "2026-03"}
    assert _rows(store.read("t")) == [("a", D(2026, 3, 1), 2), ("b", D(2026, 2, 5), 1), ("c", None, 1)]
    assert set(store.parts("t")) == {"", "2026-02", "2026-03", "none"} and store.parts("t")["2026-02"] == old["2026-02"]
    with pytest.raises(ValueError):
        store.write_parts("t", store.read("t"), month, ["2026-03"])


def test_unreadable_posting_dates_show_as_a_mismatch(spark):
    """The headers and bank lines are made up for this test; one of them is dated 30 February."""
    source = spark.createDataFrame([("20250230", "5.00", "S"), ("20250301", "2.00", "H"), ("20240301", "1.00", "X")], "BUDAT string, DMBTR string, SHKZG string") \
        .withColumn("DMBTR", F.col("DMBTR").cast("decimal(13,2)"))
    loaded = spark.createDataFrame([(D(2025, 3, 1), "2.00", "H"), (D(2024, 3, 1), "1.00", "X")], "posting_date date, amount string, side string") \
        .withColumn("amount", F.col("amount").cast("decimal(15,2)"))
    found = {r.posting_year: (r.source_rows, float(r.source_net), r.stored_rows, r.verdict)
             for r in warehouse.reconcile_posting_years(source, loaded, "bank_lines", 2022, 2026).collect()}
    assert found == {2025: (2, 3.0, 1, "MISMATCH"), 2024: (1, -1.0, 1, "OK")}
    headers = warehouse.reconcile_posting_years(source, loaded, "doc_headers", 2025, 2026).collect()
    assert [(r.posting_year, r.source_net, r.verdict) for r in headers] == [(2025, None, "MISMATCH")]
