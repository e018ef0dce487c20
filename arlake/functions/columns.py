"""Column helpers for ERP text: trimming, blank handling, dates, ids, signs.

They return Catalyst expressions only, so every job stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def text(col) -> Column:
    """Trimmed text; blank (or all spaces) becomes NULL."""
    t = F.trim(_c(col))
    return F.when(t != F.lit(""), t)


def ymd_date(col) -> Column:
    """Parse ``yyyyMMdd`` text; ``00000000``, blanks and impossible dates give NULL."""
    t = F.trim(_c(col))
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def customer_id(col) -> Column:
    """Customer number without its leading zeros ('0001001048' -> '1001048')."""
    return text(F.regexp_replace(F.trim(_c(col)), r"^0+(?=.)", ""))


def int_of(col) -> Column:
    """Integer value of trimmed text; blank or non-numeric gives NULL."""
    return text(col).try_cast("int")


def flag_x(col) -> Column:
    """True exactly when the trimmed value is 'X'."""
    return F.coalesce(F.trim(_c(col)) == F.lit("X"), F.lit(False))


def signed_credit(amount="amount", side="side") -> Column:
    """Credit-positive amount: credits count plus, anything else minus."""
    return F.when(_c(side) == F.lit("H"), _c(amount)).otherwise(-_c(amount))


def signed_debit(amount="amount", side="side") -> Column:
    """Debit-positive amount: debits plus, credits minus."""
    return F.when(_c(side) == F.lit("H"), -_c(amount)).otherwise(_c(amount))


def month_start(col) -> Column:
    return F.trunc(_c(col), "month")


def latest_per_key(df: DataFrame, keys: list[str], stamp: str = "EXTRACTED_AT",
                   tiebreak: list | None = None) -> DataFrame:
    """Keep the newest row of each key.

    ``row_number() == 1`` lets Spark insert a partial per-key limit before
    the shuffle, so repeated pulls of one line are dropped map-side.
    """
    order = [F.col(stamp).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in (tiebreak or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
