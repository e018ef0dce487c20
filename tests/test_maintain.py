"""Next-state operators: replay equals a day-by-day merge, reloads are idempotent."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from arlake.operators import maintain
from arlake.sources.schemas import LEDGER_LINE
from tests.builders import D, line, lines_df

KEY = ["MANDT", "BUKRS", "KUNNR", "GJAHR", "BELNR", "BUZEI"]


def _raw_pulls(n_lines=25, seed=7):
    """Made-up pulls of a few lines: random clearing dates, stamps and amounts."""
    rnd = random.Random(seed)
    names = LEDGER_LINE.fieldNames()
    rows = []
    for i in range(n_lines):
        for _ in range(rnd.randint(1, 4)):
            day = dt.datetime(2026, rnd.randint(3, 7), rnd.randint(1, 28), rnd.randint(0, 5))
            aug = dt.date(2026, rnd.randint(1, 7), rnd.randint(1, 28)).strftime("%Y%m%d")
            r = {c: None for c in names}
            r.update(MANDT="310", BUKRS="A100", KUNNR="0000001000", GJAHR="2026",
                     BELNR=f"{i:010d}", BUZEI="001", AUGDT=aug, AUGBL=f"G{rnd.randint(1, 5)}",
                     AUGGJ="2026", SGTXT=f"text {rnd.randint(1, 9)}",
                     DMBTR=Decimal(rnd.randint(1, 500)), EXTRACTED_AT=day)
            rows.append(r)
    return rows


def _replay_by_day(rows):
    """Brute force: apply each day's pull in order to a dict-backed table."""
    names = LEDGER_LINE.fieldNames()
    table = {}
    for day in sorted({r["EXTRACTED_AT"].date() for r in rows}):
        m = day.month - 1 or 12
        y = day.year if day.month > 1 else day.year - 1
        start = f"{y:04d}{m:02d}01"
        pull = {}
        for r in rows:
            if r["EXTRACTED_AT"].date() == day and r["AUGDT"] >= start:
                k = tuple(r[c] for c in KEY)
                if k not in pull or r["EXTRACTED_AT"] > pull[k]["EXTRACTED_AT"]:
                    pull[k] = r
        for k, r in pull.items():
            if k in table:
                for c in maintain.CLEARED_MUTABLE:
                    table[k][c] = r[c]
            else:
                table[k] = dict(r)
    return sorted(tuple(v[c] for c in names) for v in table.values())


def test_replay_equals_day_by_day_merge(spark):
    rows = _raw_pulls()
    names = LEDGER_LINE.fieldNames()
    raw = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], LEDGER_LINE)
    got = sorted(tuple(r) for r in maintain.replay_cleared_pulls(raw).collect())
    assert got == _replay_by_day(rows)


def test_window_upsert_updates_only_mutable_columns(spark):
    cur = spark.createDataFrame([("k1", "a", 1), ("k2", "b", 2)], "k string, fixed string, m int")
    inc = spark.createDataFrame([("k1", "z", None), ("k3", "c", 3)], "k string, fixed string, m int")
    out = sorted(tuple(r) for r in maintain.window_upsert(cur, inc, ["k"], ["m"]).collect())
    assert out == [("k1", "a", None), ("k2", "b", 2), ("k3", "c", 3)]


def _clean(spark):
    rows = [line(f"D{i}", clearing_doc="G", clearing_date=d) for i, d in
            enumerate([D(2023, 5, 1), D(2024, 2, 1), D(2026, 6, 30), D(2026, 7, 2)])]
    rows.append(line("DN", clearing_doc="G", clearing_date=None))
    return lines_df(spark, rows)


def test_replace_period_is_idempotent(spark):
    clean = _clean(spark)
    once = maintain.replace_period(clean, clean, D(2022, 1, 1), D(2026, 7, 1)).checkpoint()
    twice = maintain.replace_period(once, clean, D(2022, 1, 1), D(2026, 7, 1))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 5


def test_backfill_skips_years_with_rows(spark):
    clean = _clean(spark)
    stored = clean.where(F.year("clearing_date") == 2024).limit(1)
    out = maintain.backfill_missing_years(stored, clean, [2023, 2024, 2026])
    assert sorted(r.doc_id for r in out.collect()) == ["D0", "D1", "D2", "D3"]


def test_restate_window_moves_reclearing_and_is_idempotent(spark):
    stored = lines_df(spark, [line("A", clearing_doc="G", clearing_date=D(2026, 5, 5)),
                              line("B", clearing_doc="G", clearing_date=D(2026, 7, 5)),
                              line("O", clearing_doc=None, clearing_date=None)])
    arriving = lines_df(spark, [line("A", clearing_doc="H", clearing_date=D(2026, 7, 9))])
    opens = lines_df(spark, [line("B")])
    out = maintain.restate_window(stored, arriving, opens, D(2026, 7, 1), D(2026, 8, 1))
    out = out.checkpoint()
    assert sorted((r.doc_id, r.clearing_doc) for r in out.collect()) == [("A", "H"), ("B", None)]
    again = maintain.restate_window(out, arriving, opens, D(2026, 7, 1), D(2026, 8, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def _bank(rows):
    from arlake.sources.schemas import BANK_LINE
    names = BANK_LINE.fieldNames()
    out = []
    for r in rows:
        d = {c: None for c in names}
        d.update(MANDT="310", BUKRS="A100", GJAHR="2026", BUZEI="001", **r)
        out.append(tuple(d[c] for c in names))
    return out


def test_split_refresh_upserts_never_clearing_and_replaces_open_item_lines(spark):
    from arlake.sources.schemas import BANK_LINE
    t0, t1 = dt.datetime(2026, 7, 1), dt.datetime(2026, 8, 1)
    stored = spark.createDataFrame(_bank([
        dict(HKONT="1020100101", BELNR="N1", BUDAT="20260702", SGTXT="old", XOPVW="",
             EXTRACTED_AT=t0),
        dict(HKONT="1020100101", BELNR="N0", BUDAT="20250102", SGTXT="keep", XOPVW="",
             EXTRACTED_AT=t0),
        dict(HKONT="1020300410", BELNR="O1", BUDAT="20260702", AUGBL="", XOPVW="X",
             EXTRACTED_AT=t0)]), BANK_LINE)
    raw = spark.createDataFrame(_bank([
        dict(HKONT="1020100101", BELNR="N1", BUDAT="20260702", SGTXT="new", XOPVW="",
             EXTRACTED_AT=t1),
        dict(HKONT="1020300410", BELNR="O1", BUDAT="20260702", AUGBL="5200000001", XOPVW="X",
             EXTRACTED_AT=t1),
        dict(HKONT="1020300410", BELNR="O2", BUDAT="20260705", AUGBL="", XOPVW="X",
             EXTRACTED_AT=t1)]), BANK_LINE)
    out = maintain.split_refresh(stored, raw, D(2026, 7, 1)).collect()
    assert sorted((r.BELNR, r.SGTXT) for r in out) == [("N0", "keep"), ("N1", "new"),
                                                      ("O2", None)]
