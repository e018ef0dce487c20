"""How open amounts aged in the past, from the dates on the lines alone.

A line is open from its posting until its clearing, and moves to an older band
on fixed days after its due date. So its whole history is a handful of events.
The reports add up the events of all lines per month first, and running sums
over these give every month end; no line is copied into the months it was open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arlake.functions.columns import signed_debit
from arlake.operators.cleanse import LINE_KEY

BALANCE = "decimal(19,2)"
#: Bands from the youngest on, each with the days past due from which it holds.
BANDS = (("NOT_DUE", None), ("GRACE_1_16", 1), ("OVERDUE_17_31", 17), ("OVERDUE_32_180", 32), ("OVERDUE_181_PLUS", 181))


def last_month_end(as_of: dt.date) -> dt.date:
    """The last month end before a day."""
    return as_of.replace(day=1) - dt.timedelta(days=1)


def band_stays(lines: DataFrame) -> DataFrame:
    """The lines with ``closed``, the first month end on which each is closed, and ``stays``.

    A stay holds a band's number and the month ends on which the line enters
    and leaves it; bands that a line passes between two month ends are left
    out. Lines without posting date, and closed ones without clearing date,
    have no known history and are dropped. ``is_cleared`` tells the two apart.
    """
    opened = F.last_day("posting_date")
    closed = F.when(F.col("is_cleared"), F.greatest(opened, F.last_day("clearing_date")))
    never = F.lit(dt.date(9999, 12, 31))
    # Month ends on which a line is first in each band or an older one.
    reached = [opened] + [F.greatest(opened, F.coalesce(F.last_day(F.date_add("due_date", days)), never)) for _, days in BANDS[1:]] + [never]
    stays = F.array(*(F.struct(F.lit(i).alias("band"), reached[i].alias("enters"), F.least(reached[i + 1], F.coalesce("closed", never)).alias("leaves"))
                      for i in range(len(BANDS))))
    known = lines.where(F.col("posting_date").isNotNull() & (~F.col("is_cleared") | F.col("clearing_date").isNotNull()))
    return known.withColumn("closed", closed).withColumn("stays", F.filter(stays, lambda stay: stay.enters < stay.leaves))


def balance_history(open_items: DataFrame, cleared: DataFrame, first_month: dt.date, as_of: dt.date) -> DataFrame:
    """Balance, ageing and open lines of every customer on each month end from ``first_month`` to before ``as_of``.

    ``cleared`` must not hold lines that are open again. Only customers with an
    open line on the day have a row.
    """
    columns = [*LINE_KEY, "doc_type", "side", "amount", "posting_date", "clearing_date", "due_date"]
    lines = (open_items.select(*columns, F.lit(False).alias("is_cleared"))
             .unionByName(cleared.select(*columns, F.lit(True).alias("is_cleared"))).where("doc_type <> 'SA'"))
    first, last = F.last_day(F.lit(first_month)), last_month_end(as_of)
    stay = F.col("stay")
    events = band_stays(lines).select("customer_id", signed_debit().alias("signed"), F.explode("stays").alias("stay")).select(
        "customer_id", stay.band.alias("band"), F.inline(F.array(
            F.struct(F.greatest(stay.enters, first).alias("snapshot_date"), F.col("signed").alias("amount"), F.lit(1).alias("lines")),
            F.struct(F.greatest(stay.leaves, first).alias("snapshot_date"), (-F.col("signed")).alias("amount"), F.lit(-1).alias("lines")))))
    bands = [F.sum(F.when(F.col("band") == i, F.col("amount")).otherwise(0)).alias(f"band_{i}") for i in range(len(BANDS))]
    changes = events.where(F.col("snapshot_date") <= F.lit(last)).groupBy("customer_id", "snapshot_date").agg(*bands, F.sum("lines").alias("open_lines"))

    order = Window.partitionBy("customer_id").orderBy("snapshot_date")
    until = F.coalesce(F.date_sub(F.trunc(F.lead("snapshot_date").over(order), "month"), 1), F.lit(last))
    states = changes.select(
        "customer_id", F.trunc("snapshot_date", "month").alias("begins"), until.alias("until"),
        *(F.sum(name).over(order).cast(BALANCE).alias(name) for name in (f"band_{i}" for i in range(len(BANDS)))),
        F.sum("open_lines").over(order).cast("long").alias("open_lines")).where("open_lines > 0")
    month = F.explode(F.sequence("begins", "until", F.expr("interval 1 month")))
    overdue = F.col("band_2") + F.col("band_3") + F.col("band_4")
    return states.withColumn("month", month).select(
        F.last_day("month").alias("snapshot_date"), "customer_id", (F.col("band_0") + F.col("band_1") + overdue).cast(BALANCE).alias("balance"),
        F.col("band_0").alias("not_due"), F.col("band_1").alias("grace_1_16"), overdue.cast(BALANCE).alias("overdue"),
        F.col("band_2").alias("overdue_17_31"), F.col("band_3").alias("overdue_32_180"), F.col("band_4").alias("overdue_181_plus"), "open_lines")


def add_missing_snapshots(stored: DataFrame | None, history: DataFrame) -> DataFrame:
    """The stored snapshots with those of further dates added; a stored date stays as it is."""
    if stored is None:
        return history
    dates = stored.select("snapshot_date").distinct()
    return stored.select(*history.columns).unionByName(history.join(F.broadcast(dates), "snapshot_date", "left_anti"))  # one row for each date


def _band_name(band: Column) -> Column:
    return F.element_at(F.array(*(F.lit(name) for name, _ in BANDS)), band + 1)


def ageing_migration(spark: SparkSession, invoices: DataFrame, first_month: dt.date, as_of: dt.date) -> DataFrame:
    """Invoices and amounts that moved between ageing bands, or stayed in one, from each month end to the next.

    Moves come from the invoices' events. What stayed in a band is what was in
    it a month before, by running sums of all moves, less what left it.
    """
    last = last_month_end(as_of)
    stays = F.col("stays")
    came_from = F.transform(stays, lambda stay, i: F.struct(
        stay.enters.alias("month_end"), F.when(i == 0, "NEW").otherwise(_band_name(F.get(stays, i - 1).band)).alias("from_band"), _band_name(stay.band).alias("to_band")))
    left = F.struct(F.col("closed").alias("month_end"), F.when(F.size(stays) == 0, "NEW").otherwise(_band_name(F.get(stays, F.size(stays) - 1).band)).alias("from_band"),
                    F.lit("CLEARED").alias("to_band"))
    steps = F.when(F.col("closed").isNull(), came_from).otherwise(F.concat(came_from, F.array(left)))
    moves = (band_stays(invoices).select("amount", F.inline(steps)).where(F.col("month_end") <= F.lit(last))
             .groupBy("month_end", "from_band", "to_band").agg(F.count("*").alias("invoices"), F.sum("amount").alias("amount")))

    # From here on there is at most one row for each month and pair of bands.
    ends = moves.select("month_end", F.inline(F.array(*(
        F.struct(F.col(side).alias("band"), *((sign * F.col(value)).cast(kind).alias(f"{prefix}_{value}")
                                              for prefix, sign in (("change", sign), ("gone", gone))
                                              for value, kind in (("invoices", "long"), ("amount", "decimal(38,2)"))))
        for side, sign, gone in (("to_band", 1, 0), ("from_band", -1, 1))))))
    names = F.array(*(F.lit(name) for name, _ in BANDS))
    months = moves.agg(F.trunc(F.min("month_end"), "month").alias("begins")).where("begins is not null").select(
        F.explode(F.sequence("begins", F.lit(last), F.expr("interval 1 month"))).alias("month"))
    every = months.select(F.last_day("month").alias("month_end"), F.explode(names).alias("band"))
    values = ["change_invoices", "change_amount", "gone_invoices", "gone_amount"]
    flows = every.join(ends.groupBy("month_end", "band").agg(*(F.sum(v).alias(v) for v in values)), ["month_end", "band"], "left").na.fill(0, values)
    before = Window.partitionBy("band").orderBy("month_end").rowsBetween(Window.unboundedPreceding, -1)
    stayed = flows.select("month_end", F.col("band").alias("from_band"), F.col("band").alias("to_band"), *(
        (F.coalesce(F.sum(f"change_{v}").over(before), F.lit(0)) - F.col(f"gone_{v}")).alias(v) for v in ("invoices", "amount")))
    return moves.unionByName(stayed.where("invoices > 0")).where(F.col("month_end") >= F.lit(first_month)).select(
        "month_end", "from_band", "to_band", F.col("invoices").cast("long").alias("invoices"), F.col("amount").cast(BALANCE).alias("amount"))
