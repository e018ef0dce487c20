"""Reading raw extracts with their declared schema.

A table is a Parquet dataset named ``<table>.parquet`` under a base folder.
Filters written right after the read (client, date floors on raw text) are
pushed into the Parquet scan by Catalyst, so only matching row groups are
decoded.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arlake.rules import DEFAULT_RULES, Rules
from arlake.sources.schemas import RAW_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw extract by column name with its declared types."""
    schema = RAW_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(base, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def source_extract(raw: DataFrame, floor: str | None = None,
                   rules: Rules = DEFAULT_RULES, date_col: str = "AUGDT") -> DataFrame:
    """Remote filters of the extract: production client and an optional date floor.

    ``floor`` is a ``yyyy-MM-dd`` or ``yyyyMMdd`` date; the comparison is on the
    raw ``yyyyMMdd`` text so the predicate reaches the scan unchanged and
    ``00000000`` never passes. Rows are otherwise returned as delivered.
    """
    out = raw.where(F.trim("MANDT") == F.lit(rules.client))
    if floor is not None:
        out = out.where(F.col(date_col) >= F.lit(str(floor).replace("-", "")))
    return out


def month_predicates(date_col: str, start, end, client: str = DEFAULT_RULES.client,
                     months: int = 1) -> list[str]:
    """WHERE clauses splitting ``[start, end)`` of a ``yyyyMMdd`` text column into month ranges.

    Each clause also carries the client filter, so the source database applies
    both before sending rows; one Spark partition reads each clause.
    """
    out = []
    y, m = start.year, start.month
    while (y, m) < (end.year, end.month) or (y, m) == (end.year, end.month) and end.day > 1:
        ny, nm = y + (m - 1 + months) // 12, (m - 1 + months) % 12 + 1
        lo = f"{y:04d}{m:02d}01" if (y, m) != (start.year, start.month) else start.strftime("%Y%m%d")
        hi_date = f"{ny:04d}{nm:02d}01"
        hi = min(hi_date, end.strftime("%Y%m%d"))
        out.append(f"MANDT = '{client}' AND {date_col} >= '{lo}' AND {date_col} < '{hi}'")
        y, m = ny, nm
    return out


def read_jdbc_extract(spark: SparkSession, url: str, table: str, name: str, date_col: str,
                      start, end, properties: dict, months: int = 1,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read a raw extract from a SQL source over JDBC, one partition per month range.

    ``name`` selects the declared schema; columns are matched by name and cast
    to it, as for Parquet extracts.
    """
    preds = month_predicates(date_col, start, end, rules.client, months)
    df = spark.read.jdbc(url, table, predicates=preds, properties=properties)
    schema = RAW_SCHEMAS[name]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """The raw extracts under one base folder, read lazily and once."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            df = read_raw(self.spark, self.base, name)
            self.__dict__[name] = df
            return df
        raise AttributeError(name)

    @cached_property
    def run_day(self):
        """The day of the latest pull: the date of the newest open-item stamp."""
        row = self.open_lines.agg(F.max("EXTRACTED_AT").alias("m")).first()
        return row["m"].date() if row and row["m"] is not None else None
