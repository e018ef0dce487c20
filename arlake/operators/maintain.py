"""Incremental maintenance: each operator returns the next state of a stored table.

Parquet has no row-level MERGE, UPDATE or DELETE, so maintenance is expressed
as joins and unions that compute the whole next state; the caller writes it to
a fresh location (see :class:`arlake.plans.loads.Store`).
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arlake.functions.columns import latest_per_key
from arlake.operators.cleanse import LINE_KEY
from arlake.rules import DEFAULT_RULES, Rules
from arlake.sources.schemas import RAW_KEYS, RAW_SCHEMAS

# Raw cleared items: columns a later pull may change; all others keep their first value.
CLEARED_MUTABLE = ["AUGDT", "AUGBL", "AUGGJ", "DMBTR", "WRBTR", "ZFBDT", "ZTERM", "ZBD1T",
                   "XARCH", "EXTRACTED_AT"]


def full_refresh(incoming: DataFrame, schema: StructType) -> DataFrame:
    """The next state is exactly the incoming extract, matched by column name and typed."""
    return incoming.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def window_upsert(current: DataFrame, incoming: DataFrame, keys: list[str],
                  mutable: list[str]) -> DataFrame:
    """Insert new keys whole; on a match take only the mutable columns (even NULLs); never delete.

    One full outer join on the key: a column is taken from the incoming row
    when it is mutable and the key arrived, otherwise from the stored row.
    """
    cols = current.columns
    cur = current.select(*[F.col(c).alias(f"_c_{c}") for c in cols]).withColumn("_c", F.lit(1))
    inc = incoming.select(*[F.col(c).alias(f"_i_{c}") for c in cols]).withColumn("_i", F.lit(1))
    cond = None
    for k in keys:
        eq = F.col(f"_c_{k}") == F.col(f"_i_{k}")
        cond = eq if cond is None else cond & eq
    j = cur.join(inc, cond, "full")
    has_c, has_i = F.col("_c").isNotNull(), F.col("_i").isNotNull()
    out = []
    for c in cols:
        if c in mutable:
            out.append(F.when(has_i, F.col(f"_i_{c}")).otherwise(F.col(f"_c_{c}")).alias(c))
        else:
            out.append(F.when(has_c, F.col(f"_c_{c}")).otherwise(F.col(f"_i_{c}")).alias(c))
    return j.select(*out)


def pull_window_start(stamp: str = "EXTRACTED_AT") -> F.Column:
    """First day of the month before the pull's day, as ``yyyyMMdd`` text."""
    return F.date_format(F.add_months(F.trunc(F.to_date(F.col(stamp)), "month"), -1), "yyyyMMdd")


def replay_cleared_pulls(raw_cleared: DataFrame, mutable: list[str] = CLEARED_MUTABLE) -> DataFrame:
    """State of the raw cleared table after applying every daily pull in order, from empty.

    A pull of day D holds the rows stamped on D whose clearing date text is
    within D's window; within a pull the newest row of a key wins. Applying
    the pulls one by one is equivalent to: immutable columns from each key's
    first pull, mutable columns from its last pull. That is one aggregation
    per key instead of one merge per day.
    """
    key = RAW_KEYS["cleared_lines"]
    cols = raw_cleared.columns
    eligible = raw_cleared.where(F.col("AUGDT") >= pull_window_start()) \
        .withColumn("_day", F.to_date("EXTRACTED_AT"))
    per_pull = latest_per_key(eligible, key + ["_day"])
    fixed = [c for c in cols if c not in mutable and c not in key]
    agg = per_pull.groupBy(*key).agg(
        F.min_by(F.struct(*fixed), "_day").alias("_first"),
        F.max_by(F.struct(*mutable), "_day").alias("_last"))
    out = agg.select(*key, "_first.*", "_last.*")
    return out.select(*cols)


def bank_split_refresh(raw_bank: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Open bank lines: every line of never-clearing accounts, plus still-open lines of
    open-item accounts, each at its latest pull. The split follows the line's own flag."""
    b = raw_bank.where(F.trim("MANDT") == rules.client)
    b = latest_per_key(b, RAW_KEYS["bank_lines"])
    open_item = F.coalesce(F.trim("XOPVW") == "X", F.lit(False))
    still_open = F.coalesce(F.trim("AUGBL"), F.lit("")) == ""
    return b.where(~open_item | still_open).select(*RAW_SCHEMAS["bank_lines"].fieldNames())


# Open bank lines: columns a later pull of a never-clearing line may change.
BANK_MUTABLE = ["ZUONR", "XBLNR", "SGTXT", "EXTRACTED_AT"]


def split_refresh(current: DataFrame, raw_bank: DataFrame, window_start: dt.date,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Daily refresh of stored open bank lines.

    Lines of accounts that never clear are upserted from the pulls posted since
    the window start (only assignment, reference and text change); lines of
    open-item accounts are replaced whole by those still open today. The split
    follows each line's own open-item flag.
    """
    key = RAW_KEYS["bank_lines"]
    b = latest_per_key(raw_bank.where(F.trim("MANDT") == rules.client), key)
    open_item = F.coalesce(F.trim("XOPVW") == "X", F.lit(False))
    cols = RAW_SCHEMAS["bank_lines"].fieldNames()
    never_new = b.where(~open_item & (F.col("BUDAT") >= F.lit(window_start.strftime("%Y%m%d"))))
    never = window_upsert(current.where(~open_item).select(*cols), never_new.select(*cols), key,
                          BANK_MUTABLE)
    still_open = b.where(open_item & (F.coalesce(F.trim("AUGBL"), F.lit("")) == ""))
    return never.unionByName(still_open.select(*cols))


# Cleared bank lines: columns a later pull may change.
BANK_CLEARED_MUTABLE = ["AUGDT", "AUGBL", "AUGGJ", "ZUONR", "SGTXT", "EXTRACTED_AT"]


def cleared_bank_lines(raw_bank: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cleared lines of open-item accounts at their latest pull: what :func:`bank_split_refresh` leaves out."""
    b = latest_per_key(raw_bank.where(F.trim("MANDT") == rules.client), RAW_KEYS["bank_lines"])
    cleared = (F.trim("XOPVW") == "X") & (F.trim("AUGBL") != "")
    return b.where(cleared).select(*RAW_SCHEMAS["bank_lines"].fieldNames())


def backfill_missing_years(stored: DataFrame | None, clean: DataFrame, years: list[int]) -> DataFrame:
    """Add whole clearing years the store lacks; a year with any stored row is skipped."""
    year = F.year("clearing_date")
    incoming = clean.where(year.isin(*years))
    if stored is None:
        return incoming
    present = stored.select(year.alias("_y")).where(F.col("_y").isNotNull()).distinct()
    # One row per stored year: bounded by the years of history.
    added = incoming.join(F.broadcast(present), year == F.col("_y"), "left_anti")
    return stored.unionByName(added.select(*stored.columns))


def replace_period(stored: DataFrame | None, clean: DataFrame, start: dt.date,
                   end: dt.date) -> DataFrame:
    """Idempotent delete-and-reload of ``[start, end)`` on clearing date."""
    in_range = (F.col("clearing_date") >= F.lit(start)) & (F.col("clearing_date") < F.lit(end))
    incoming = clean.where(in_range)
    if stored is None:
        return incoming
    kept = stored.where(F.col("clearing_date").isNull() | ~in_range)
    return kept.unionByName(incoming.select(*stored.columns))


PAYMENT_OF_LINK = ["company", "pay_year", "pay_doc", "pay_line"]


def restate_links(stored: DataFrame | None, links: DataFrame, arriving_payments: DataFrame,
                  start: dt.date | None, end: dt.date | None, undated: bool = False) -> DataFrame:
    """Replace every link of the payments that arrive, cleared or open again, by the new links.

    A payment that was cleared anew may now settle other invoices, so its
    stored links go as a whole, not only those that a new link repeats.
    """
    if stored is not None:
        arriving = arriving_payments.select(
            "company", F.col("fiscal_year").alias("pay_year"), F.col("doc_id").alias("pay_doc"),
            F.col("line_no").alias("pay_line"))
        stored = stored.join(arriving, PAYMENT_OF_LINK, "left_anti").select(*stored.columns)
    return restate_window(stored, links, links.limit(0), start, end, PAYMENT_OF_LINK, undated)


def restate_window(stored: DataFrame | None, arriving_cleared: DataFrame, arriving_open: DataFrame,
                   start: dt.date | None, end: dt.date | None,
                   keys: list[str] = LINE_KEY, undated: bool = False) -> DataFrame:
    """Drop stored rows of the window, stored open rows and arriving keys; insert the arrivals.

    A line re-cleared into another window moves; an un-cleared line returns as open.
    Without bounds the window is all history: every cleared row arrives, even one
    whose clearing date could not be read.
    """
    everything = start is None and end is None
    in_window = F.lit(True)
    if start is not None:
        in_window = in_window & (F.col("clearing_date") >= F.lit(start))
    if end is not None:
        in_window = in_window & (F.col("clearing_date") < F.lit(end))
    if not everything:
        in_window = F.coalesce(in_window, F.lit(False))
        if undated:
            in_window = in_window | F.col("clearing_date").isNull()
    arriving = arriving_cleared.where(in_window).unionByName(arriving_open)
    if stored is None or everything:
        return arriving.select(*(stored.columns if stored is not None else arriving.columns))
    kept = (stored.where(F.col("clearing_date").isNotNull() & ~in_window)
            .join(arriving.select(*keys), keys, "left_anti"))
    return kept.unionByName(arriving.select(*stored.columns))


def append_snapshot(history: DataFrame | None, today: DataFrame, as_of: dt.date,
                    date_col: str = "snapshot_date") -> DataFrame:
    """Replace the ``as_of`` snapshot; earlier snapshots are kept, never recomputed."""
    if history is None:
        return today
    kept = history.where(F.col(date_col) != F.lit(as_of))
    return kept.unionByName(today.select(*history.columns))


@dataclass
class RunLog:
    """Step log of a job run: one record per step, with rows written and timing.

    Records are a handful of small rows per run, kept on the driver and turned
    into a DataFrame for :func:`load_history`.
    """
    process: str
    records: list = field(default_factory=list)

    def step(self, step: str, action):
        """Run ``action`` (returning a row count), recording success or failure."""
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        t0 = time.time()
        try:
            rows = action()
            status, error = "OK", None
        except Exception as exc:
            rows, status, error = None, "FAILED", f"{type(exc).__name__}: {exc}"
        ended = started + dt.timedelta(seconds=time.time() - t0)
        self.records.append((self.process, step, status, rows, started, ended, error))
        if error is not None:
            raise RuntimeError(f"{self.process}/{step} failed: {error}")
        return rows

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            self.records, "process string, step string, status string, rows bigint, "
                          "started timestamp_ntz, ended timestamp_ntz, error string")


def load_history(log: DataFrame) -> DataFrame:
    """Per process and step: runs, rows, seconds and failures (a step with an error failed)."""
    failed = (F.col("status") == "FAILED") | F.col("error").isNotNull()
    secs = F.unix_micros(F.col("ended").cast("timestamp")) - F.unix_micros(
        F.col("started").cast("timestamp"))
    return log.groupBy("process", "step").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("rows").alias("rows"),
        F.round(F.sum(secs) / 1e6, 3).alias("seconds"),
        F.count(F.when(failed, 1)).alias("failures"),
        F.max("ended").alias("last_run"))
