"""Dimensions and history: calendar, customer types, commercial and credit profiles.

Type 2 history is computed as the next state of a version table (close,
open, keep), never updated in place. Versions are keyed by customer and the
first day they are valid, so keys are deterministic across reruns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arlake.rules import DEFAULT_RULES, Rules

AREA_KEY = ["customer_id", "sales_org", "channel", "division"]
STATUS_ORDER = ["ACTIVE", "LEGAL", "REVIEW", "INACTIVE", "OUT_OF_SCOPE"]

# Commercial profile attributes, and those whose change opens a new version.
COMMERCIAL_COLUMNS = ["sales_org", "channel", "division", "region", "route", "route_name",
                      "payment_terms", "salesperson_id", "salesperson_name", "manager_id",
                      "manager_name", "status"]
COMMERCIAL_TRACKED = ["region", "route", "route_name", "payment_terms", "salesperson_id",
                      "salesperson_name", "manager_id", "manager_name", "status"]
CREDIT_COLUMNS = ["credit_limit", "credit_block", "risk_class", "credit_label", "credit_group",
                  "analyst_id", "analyst_name", "field_collector_id", "field_collector_name"]
CREDIT_TRACKED = CREDIT_COLUMNS


def _starts_any(col, prefixes) -> F.Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond


def _contains_any(col, parts) -> F.Column:
    cond = F.lit(False)
    for p in parts:
        cond = cond | col.contains(p)
    return cond


# ---------------------------------------------------------------- calendar

def calendar_days(spark: SparkSession, start: dt.date, as_of: dt.date,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per day from ``start`` to ``as_of`` plus one year, both inclusive.

    The calendar's size is fixed by its dates, not by the data.
    """
    end = F.add_months(F.lit(as_of), 12)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), end, F.expr("INTERVAL 1 DAY"))).alias("day"))
    months = F.array(*[F.lit(m) for m in rules.month_names])
    day_names = F.array(*[F.lit(d) for d in rules.day_names])
    month = F.month("day")
    weekday = F.dayofweek("day")
    month_name = F.element_at(months, month)
    return days.select(
        "day", F.year("day").alias("year"), month.alias("month"),
        F.quarter("day").alias("quarter"), F.dayofmonth("day").alias("day_of_month"),
        month_name.alias("month_name"), weekday.alias("weekday"),
        F.element_at(day_names, weekday).alias("day_name"),
        weekday.isin(1, 7).alias("is_weekend"), F.weekofyear("day").alias("iso_week"),
        (F.year("day") * 100 + month).alias("yyyymm"),
        F.concat(F.substring(month_name, 1, 3), F.lit(" "), F.year("day").cast("string"))
        .alias("month_label"))


def default_holidays(calendar: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The fixed-date holidays of every year the calendar covers (kind FIXED)."""
    cond = None
    name = None
    for month, day, label in rules.holidays:
        hit = (F.col("month") == month) & (F.col("day_of_month") == day)
        cond = hit if cond is None else cond | hit
        name = F.when(hit, F.lit(label)) if name is None else name.when(hit, F.lit(label))
    return calendar.where(cond).select("day", name.alias("name"), F.lit("FIXED").alias("kind"))


def business_days(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Holiday and business-day flags, ordinal and count in month, next business day.

    The calendar is a few thousand rows, so the holiday list is broadcast and
    the forward-looking window runs over the whole calendar.
    """
    hol = holidays.select("day", F.col("name").alias("holiday_name")).dropDuplicates(["day"])
    # Holidays: a few per calendar year.
    cal = calendar.join(F.broadcast(hol), "day", "left")
    cal = cal.withColumn("is_holiday", F.col("holiday_name").isNotNull())
    cal = cal.withColumn("is_business_day", ~F.col("is_weekend") & ~F.col("is_holiday"))
    by_month = Window.partitionBy("yyyymm").orderBy("day")
    whole_month = Window.partitionBy("yyyymm")
    forward = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    bd = F.col("is_business_day").cast("int")
    return cal.select(
        "day", "is_holiday", "holiday_name", "is_business_day",
        F.when(F.col("is_business_day"), F.sum(bd).over(by_month)).cast("int")
        .alias("business_day_of_month"),
        F.sum(bd).over(whole_month).cast("int").alias("business_days_in_month"),
        F.min(F.when(F.col("is_business_day"), F.col("day"))).over(forward)
        .alias("next_business_day"))


# ---------------------------------------------------------------- customers

def classify_customers(customers: DataFrame, credit: DataFrame,
                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Customer type, first matching rule: gateway, marketplace, subsidiary, no tax id,
    generic tax id, else standard."""
    df = customers.join(credit.select("customer_id", "credit_label"), "customer_id", "left")
    name = F.col("name")
    ctype = (F.when(_starts_any(name, rules.gateway_name_prefixes)
                    | name.isin(*rules.gateway_exact_names), "GATEWAY")
             .when(_starts_any(name, rules.marketplace_name_prefixes)
                   | _contains_any(name, rules.marketplace_name_parts), "MARKETPLACE")
             .when(F.col("credit_label") == rules.subsidiary_label, "SUBSIDIARY")
             .when(F.col("tax_id").isNull(), "NO_TAX_ID")
             .when(F.col("tax_id").isin(*rules.generic_tax_ids), "GENERIC")
             .otherwise("STANDARD"))
    return df.select("customer_id", "tax_id", "name", ctype.alias("customer_type"))


def scd1_upsert(current: DataFrame | None, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Type 1: incoming rows overwrite matches and add new keys; departed keys stay."""
    if current is None:
        return incoming
    kept = current.join(incoming.select(*key), key, "left_anti")
    return incoming.unionByName(kept.select(*incoming.columns))


def customer_dimension(customers: DataFrame, types: DataFrame) -> DataFrame:
    """Incoming rows of the type 1 customer dimension."""
    return types.join(customers.select("customer_id", "country", "region", "created"),
                      "customer_id", "left").select(
        "customer_id", "tax_id", "name", "customer_type", "country", "region", "created")


# ---------------------------------------------------------------- commercial profile

def primary_partners(partner_roles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lowest-counter salesperson, analyst, manager and field collector per sales area."""
    codes = [code for code, _ in rules.primary_roles]
    rows = partner_roles.where(F.col("role").isin(*codes))
    w = Window.partitionBy(*AREA_KEY, "role").orderBy(F.col("counter").asc_nulls_last())
    first = rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    aggs = []
    for code, label in rules.primary_roles:
        hit = F.col("role") == code
        aggs.append(F.max(F.when(hit, F.col("employee_id"))).alias(f"{label}_id"))
        aggs.append(F.max(F.when(hit, F.col("employee_name"))).alias(f"{label}_name"))
    return first.groupBy(*AREA_KEY).agg(*aggs)


def channel_status(sales_areas: DataFrame, customers: DataFrame, partners: DataFrame,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Commercial status of every sales area, first matching rule wins."""
    df = (sales_areas.join(customers.select("customer_id", "tax_id"), "customer_id", "left")
          .join(partners, AREA_KEY, "left"))
    cid, route_name = F.col("customer_id"), F.col("route_name")
    sales_name, analyst_name = F.col("salesperson_name"), F.col("analyst_name")
    status = (
        F.when(~F.col("channel").isin(*rules.status_channels)
               | _starts_any(cid, rules.out_of_scope_id_prefixes), "OUT_OF_SCOPE")
        .when(route_name.startswith(rules.legal_route_prefix)
              | (F.col("region") == rules.legal_region)
              | sales_name.contains(rules.legal_name_part)
              | analyst_name.contains(rules.legal_name_part), "LEGAL")
        .when(route_name.startswith(rules.inactive_route_prefix)
              | sales_name.contains(rules.inactive_name_part), "INACTIVE")
        .when(F.col("tax_id").isNotNull() & ~F.col("tax_id").isin(*rules.generic_tax_ids)
              & F.col("order_block").isNull() & F.col("salesperson_id").isNotNull(), "ACTIVE")
        .otherwise("REVIEW"))
    return df.select(*AREA_KEY, "region", "route", "route_name", "payment_terms",
                     "salesperson_id", "salesperson_name", "analyst_id", "analyst_name",
                     "manager_id", "manager_name", "tax_id", status.alias("status"))


def _status_rank(col="status") -> F.Column:
    expr = F.when(F.lit(False), F.lit(0))
    for i, s in enumerate(STATUS_ORDER):
        expr = expr.when(F.col(col) == s, F.lit(i))
    return expr.otherwise(F.lit(len(STATUS_ORDER)))


def representative_channel(status: DataFrame) -> DataFrame:
    """One sales area per customer: best status, then lowest channel, division, sales org."""
    w = Window.partitionBy("customer_id").orderBy(
        _status_rank(), F.col("channel").asc_nulls_last(), F.col("division").asc_nulls_last(),
        F.col("sales_org").asc_nulls_last())
    best = status.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select("customer_id", *COMMERCIAL_COLUMNS)


def credit_profile(credit: DataFrame, representative: DataFrame,
                   partners: DataFrame) -> DataFrame:
    """Credit attributes plus analyst and field collector of the representative sales area."""
    area = representative.select(*AREA_KEY).join(
        partners.select(*AREA_KEY, "analyst_id", "analyst_name", "field_collector_id",
                        "field_collector_name"), AREA_KEY, "left")
    return credit.join(area.drop("sales_org", "channel", "division"), "customer_id", "left") \
        .select("customer_id", *CREDIT_COLUMNS)


# ---------------------------------------------------------------- type 2 history

def _hash(tracked: list[str]) -> F.Column:
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in tracked]
    return F.sha2(F.concat_ws("|", *parts), 256)


def _version_key() -> F.Column:
    return F.concat(F.col("customer_id"), F.lit("|"), F.date_format("valid_from", "yyyy-MM-dd"))


def empty_history(spark: SparkSession, attributes: DataFrame) -> DataFrame:
    """An empty version table shaped like ``scd2_apply`` output for these attributes."""
    cols = [c for c in attributes.columns if c != "customer_id"]
    return (attributes.limit(0)
            .select(F.lit(None).cast("string").alias("version_key"), "customer_id", *cols,
                    F.lit(None).cast("string").alias("hash"),
                    F.lit(None).cast("date").alias("valid_from"),
                    F.lit(None).cast("date").alias("valid_to"),
                    F.lit(None).cast("boolean").alias("is_current")))


def scd2_apply(history: DataFrame | None, snapshot: DataFrame, tracked: list[str],
               as_of: dt.date, initial_valid_from: dt.date | None = None) -> DataFrame:
    """Next state of a type 2 history from today's snapshot.

    A changed hash closes the current version at ``as_of - 1`` and opens one
    at ``as_of``; a current version that itself starts on ``as_of`` is replaced
    instead, so versions never end before they start. A customer without any
    version opens one at ``initial_valid_from`` (default ``as_of``). Customers
    absent from the snapshot keep their versions. Reruns add nothing.
    """
    attrs = [c for c in snapshot.columns if c != "customer_id"]
    snap = snapshot.withColumn("hash", _hash(tracked))
    first_from = initial_valid_from or as_of
    if history is None:
        opened = snap.select(
            "customer_id", *attrs, "hash", F.lit(first_from).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
        return opened.select(_version_key().alias("version_key"), *opened.columns)

    cols = ["version_key", "customer_id", *attrs, "hash", "valid_from", "valid_to", "is_current"]
    history = history.select(*cols)
    known = history.select("customer_id").distinct().withColumn("_known", F.lit(True))
    current = history.where("is_current").select(
        "customer_id", F.col("hash").alias("_old_hash"), F.col("valid_from").alias("_old_from"))
    j = snap.join(current, "customer_id", "left").join(known, "customer_id", "left")
    changed_or_new = j.where(F.col("_old_hash").isNull() | (F.col("_old_hash") != F.col("hash")))
    opened = changed_or_new.select(
        "customer_id", *attrs, "hash",
        F.when(F.col("_known").isNull(), F.lit(first_from)).otherwise(F.lit(as_of))
        .alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("is_current"))
    opened = opened.select(_version_key().alias("version_key"), *opened.columns)

    changed = changed_or_new.where(F.col("_old_hash").isNotNull()).select("customer_id")
    touched = history.where("is_current").join(changed, "customer_id", "left_semi")
    untouched = history.join(touched.select("version_key"), "version_key", "left_anti")
    closed = (touched.where(F.col("valid_from") < F.lit(as_of))
              .withColumn("valid_to", F.date_sub(F.lit(as_of), 1))
              .withColumn("is_current", F.lit(False)))
    return untouched.unionByName(closed).unionByName(opened.select(*cols))


# Buckets a customer's lines are spread over in the as-of join (versions are copied into each).
VERSION_SALT_BUCKETS = 16


def attach_version(facts: DataFrame, history: DataFrame, date_col: str, out_col: str,
                   how: str = "left", extra: list[str] | None = None,
                   prefix: str = "", salt_buckets: int = VERSION_SALT_BUCKETS) -> DataFrame:
    """As-of join: the version of the same customer whose inclusive interval holds the date.

    The join keeps the customer equality, so Spark plans a keyed join with a
    range condition, never a Cartesian product. A
    customer may hold a large share of all lines, so the fact side is salted by
    a deterministic hash of each row and the version table, which grows with
    customers rather than lines, is copied into every salt bucket: a hot
    customer's lines spread over ``salt_buckets`` tasks. The salt is a row
    hash, not a random number, so a retried task routes rows the same way.
    """
    extra = extra or []
    v = history.select(
        F.col("customer_id").alias("_v_customer"), F.col("valid_from").alias("_v_from"),
        F.col("valid_to").alias("_v_to"), F.col("version_key").alias(out_col),
        *[F.col(c).alias(prefix + c) for c in extra])
    d = F.col(date_col)
    cond = ((F.col("customer_id") == F.col("_v_customer")) & (d >= F.col("_v_from"))
            & (F.col("_v_to").isNull() | (d <= F.col("_v_to"))))
    if salt_buckets > 1:
        v = v.withColumn("_v_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        # Spark's size estimates leave out what explode adds, so it would broadcast all the copies.
        v = v.hint("merge")
        facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salt_buckets)))
        cond = cond & (F.col("_salt") == F.col("_v_salt"))
        return facts.join(v, cond, how).drop("_v_customer", "_v_from", "_v_to", "_v_salt",
                                             "_salt")
    return facts.join(v, cond, how).drop("_v_customer", "_v_from", "_v_to")


def in_scope(prefix: str = "", rules: Rules = DEFAULT_RULES) -> F.Column:
    """Channel in scope and a status other than OUT_OF_SCOPE."""
    return (F.col(prefix + "channel").isin(*rules.scope_channels)
            & (F.col(prefix + "status") != "OUT_OF_SCOPE"))


# ---------------------------------------------------------------- collectors and members

def collector_key(name_col="analyst_name", rules: Rules = DEFAULT_RULES) -> F.Column:
    key = F.upper(F.trim(F.col(name_col)))
    return F.when(key.isNull() | (key == ""), F.lit(rules.unassigned_key)).otherwise(key)


def classify_collectors(credit_versions: DataFrame, existing: DataFrame | None = None,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One member per upper-cased analyst name, with type, collectable and person flags.

    Existing members stay as they are (they may have been reviewed by hand);
    only unseen keys are added.
    """
    keyed = credit_versions.select(collector_key(rules=rules).alias("collector_key"),
                                   "analyst_id")
    members = keyed.groupBy("collector_key").agg(F.max("analyst_id").alias("analyst_id"))
    k = F.col("collector_key")
    ctype = (F.when((k == rules.unassigned_key) | k.startswith(rules.unassigned_prefix),
                    "UNASSIGNED")
             .when(k.contains(rules.extrajudicial_part) | k.isin(*rules.extrajudicial_exact),
                   "EXTRAJUDICIAL")
             .when(k.contains(rules.legal_name_part), "LEGAL")
             .when(k.contains(rules.inactive_name_part), "INACTIVE")
             .otherwise("MANAGED"))
    members = members.withColumn("collection_type", ctype)
    t = F.col("collection_type")
    new = members.select(
        "collector_key", "collection_type",
        (~t.isin("UNASSIGNED", "EXTRAJUDICIAL", "INACTIVE")).alias("is_collectable"),
        ((t == "MANAGED") & ~k.startswith(rules.service_desk_prefix)
         & ~k.contains(rules.service_desk_part)).alias("is_person"),
        "analyst_id", F.lit(False).alias("is_reviewed"))
    if existing is None:
        return new
    return insert_missing(existing, new, ["collector_key"])


def insert_missing(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Add unseen members; rows already stored are never altered."""
    added = incoming.join(current.select(*key), key, "left_anti")
    return current.unionByName(added.select(*current.columns))


def conformed_members(commercial_versions: DataFrame, labels: DataFrame | None = None,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Channel and region members over all versions, plus an unknown member each."""
    unknown = "(UNKNOWN)"
    channel = F.trim("channel")
    channels = (commercial_versions.where(channel.isin(*rules.scope_channels))
                .select(F.lit("channel").alias("dimension"), channel.alias("member_key"))
                .distinct())
    region = F.upper(F.trim("region"))
    regions = (commercial_versions.where(region.isNotNull() & (region != ""))
               .select(F.lit("region").alias("dimension"), region.alias("member_key"))
               .distinct())
    spark = commercial_versions.sparkSession
    unknowns = spark.createDataFrame([("channel", unknown), ("region", unknown)],
                                     "dimension string, member_key string")
    members = channels.unionByName(regions).unionByName(unknowns)
    if labels is not None:
        members = members.join(labels.select("dimension", "member_key", "label"),
                               ["dimension", "member_key"], "left")
    else:
        members = members.withColumn("label", F.lit(None).cast("string"))
    is_unknown = F.col("member_key") == unknown
    return members.select(
        "dimension", "member_key", F.coalesce("label", "member_key").alias("label"),
        ((F.col("dimension") == "channel") & ~is_unknown).alias("is_in_scope"),
        ((F.col("dimension") == "region") & ~is_unknown).alias("is_commercial"))
