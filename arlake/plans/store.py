"""Where jobs write their tables: a folder of versioned Parquet tables.

Every write goes to a new folder. A small list of all current folders is then
published as one more numbered version, so readers see either all tables of a
load or none of them, and what a load does not touch keeps its files. A table
may be stored in parts, one for each month, say; then a load writes and swaps
only the parts that it changes. All data I/O goes through Spark, so the root
can be any filesystem the cluster reaches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arlake.operators.maintain import window_upsert
from arlake.session import stored, work_dir

#: Part of rows whose part is NULL.
NO_PART = "none"
_PART = "_part"


def list_folder(spark: SparkSession, path: str) -> dict[str, int] | None:
    """Names in a folder with their modification times; None only if the folder does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    return {item.getPath().getName(): item.getModificationTime() for item in files.listStatus(folder)}


def month_of(day: str | Column) -> Column:
    """The part of a date column when a table is stored by month."""
    return F.coalesce(F.date_format(day, "yyyy-MM"), F.lit(NO_PART))


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders by table and part; a part without a folder is gone.
        self._staged: dict[tuple[str, str], str | None] | None = None
        # A published version never changes, so the newest one is read once.
        self._newest: tuple[int, dict[tuple[str, str], str]] = (0, {})

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Store":
        """A new, empty store under the session's shared work folder."""
        return cls(spark, f"{work_dir(spark)}/store-{name}-{uuid.uuid4().hex[:12]}")

    def _published(self) -> tuple[int, dict[tuple[str, str], str]]:
        """Number and content of the newest complete version. A failed read raises; only a
        folder that does not exist means that nothing was ever published."""
        base = f"{self.root}/_published"
        versions = sorted(list_folder(self.spark, base) or {}, reverse=True)
        for version in versions:
            if int(version) == self._newest[0]:
                return self._newest
            if "_SUCCESS" in (list_folder(self.spark, f"{base}/{version}") or {}):
                rows = self.spark.read.schema("name string, part string, path string").csv(f"{base}/{version}", sep="\t").collect()
                if not rows:
                    raise OSError(f"{base}/{version} has lost its content")
                self._newest = int(version), {(row["name"], row["part"] or ""): row["path"] for row in rows}
                return self._newest
        return (int(versions[0]) if versions else 0), {}

    def _current(self) -> dict[tuple[str, str], str]:
        folders = self._published()[1] | (self._staged or {})
        return {key: path for key, path in folders.items() if path}

    def _publish(self, folders: dict[tuple[str, str], str | None]) -> None:
        """Make new folders current together. Two writers of one version collide and one fails."""
        number, current = self._published()
        rows = [(*key, path) for key, path in sorted((current | folders).items()) if path]
        (self.spark.createDataFrame(rows, "name string, part string, path string").coalesce(1)
         .write.csv(f"{self.root}/_published/{number + 1:012d}", sep="\t"))

    def _put(self, folders: dict[tuple[str, str], str | None]) -> None:
        if self._staged is None:
            self._publish(folders)
        else:
            self._staged |= folders

    @contextmanager
    def publication(self) -> Iterator[None]:
        """Hold back all tables written inside until the block ends; an error discards them.

        Reads through this object see the held-back tables, other readers the old ones.
        """
        if self._staged is not None:  # part of a larger publication
            yield
            return
        self._staged = {}
        try:
            yield
            if self._staged:
                self._publish(self._staged)
        finally:
            self._staged = None

    def parts(self, table: str) -> dict[str, str]:
        """The current folder of each part of a table; a table stored whole has one part without a name."""
        return {part: path for (name, part), path in self._current().items() if name == table}

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The current version of a table, or of some of its parts; None when it was never written."""
        folders = self.parts(table)
        wanted = None if parts is None else {"", *parts}
        paths = [path for part, path in sorted(folders.items()) if wanted is None or part in wanted]
        return self.spark.read.parquet(*paths) if folders else None

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write the next state as a new version and make it current, or hold it for the publication."""
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by or []).parquet(path)
        self._put({(table, part): None for part in self.parts(table)} | {(table, ""): path})
        return self.spark.read.parquet(path)

    def write_parts(self, table: str, df: DataFrame, part: Column, replaced: Iterable[str] | None = None) -> DataFrame:
        """Replace some parts of a table by the rows of ``df``, or all of them; other parts keep their files.

        ``part`` names the part of each row. A replaced part without new rows
        is gone. The rows of one part are written by as many tasks as their
        size needs.
        """
        path = f"{self.root}/{table}/v-{uuid.uuid4().hex}"
        df.withColumn(_PART, part).hint("rebalance", _PART).write.partitionBy(_PART).parquet(f"{path}/rows")
        new = {name.partition("=")[2]: f"{path}/rows/{name}" for name in list_folder(self.spark, f"{path}/rows") if name.startswith(f"{_PART}=")}
        old = self.parts(table)
        gone = set(old) if replaced is None else set(replaced)
        if replaced is not None and (set(new) - gone or old and not old[""].endswith("/columns")):
            raise ValueError(f"{table}: not stored in parts, or rows outside the replaced ones: {sorted(set(new) - gone)}")
        if replaced is None or not old:  # a table without rows still has its columns
            df.limit(0).write.parquet(f"{path}/columns")
            new[""] = f"{path}/columns"
        self._put({(table, name): None for name in gone} | {(table, name): folder for name, folder in new.items()})
        return self.read(table)

    def write_changed_parts(self, table: str, df: DataFrame, part: Column) -> DataFrame:
        """Bring a table to the rows of ``df``, writing only parts in which a row differs.

        Parts are compared by their row counts and sums of row hashes. ``df`` is
        read twice and must come straight from stored tables.
        """
        if not self.parts(table):
            return self.write_parts(table, df, part)
        old = self.read(table).select(*df.columns)
        row = F.xxhash64(*df.columns).cast("decimal(38,0)")
        sums = [rows.groupBy(part.alias("part")).agg(F.struct(F.count("*"), F.sum(row)).alias(name)) for name, rows in (("new", df), ("old", old))]
        # One row for each part.
        changed = [r["part"] for r in sums[0].join(sums[1], "part", "full").where(~F.col("new").eqNullSafe(F.col("old"))).select("part").collect()]
        return self.write_parts(table, df.where(part.isin(changed)), part, changed) if changed else self.read(table)

    def append_log(self, rows: DataFrame) -> None:
        """Add the rows of a run to the stored log at once, whether or not its tables are published."""
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_run_log")

    def read_log(self) -> DataFrame | None:
        """The log of all runs, or None before the first."""
        path = f"{self.root}/_run_log"
        return None if list_folder(self.spark, path) is None else self.spark.read.parquet(path)


def merge_newer(store: Store, table: str, arriving: DataFrame, part: Column) -> set[str]:
    """Take rows that are new or newer than the stored ones into a table of parts; returns the parts written.

    Both sides have one row for each ``line_id``, with its EXTRACTED_AT. Stored
    rows that do not arrive stay. A row may move to another part. Of parts that
    nothing touches only ids and stamps are read.
    """
    known = store.read(table)
    if known is None:
        store.write_parts(table, arriving, part)
        return set(store.parts(table)) - {""}
    old = known.select("line_id", F.col("EXTRACTED_AT").alias("stored_at"), part.alias("stored_part"))
    fresh = stored(arriving.join(old, "line_id", "left").where("stored_at is null or EXTRACTED_AT > stored_at"), "fresh-rows")
    # At most one value for each part.
    touched = {row[0] for row in fresh.select(part).union(fresh.select("stored_part")).distinct().collect()} - {None}
    if touched:
        kept = store.read(table, touched).join(fresh.select("line_id"), "line_id", "left_anti")
        store.write_parts(table, kept.unionByName(fresh.drop("stored_at", "stored_part")), part, touched)
    return touched


def merge_window(store: Store, table: str, arriving: DataFrame, keys: list[str], mutable: list[str], part: Column) -> DataFrame:
    """Merge arriving rows, one for each key, into a table of parts as :func:`window_upsert` does.

    Only the parts in which these rows lie, before or after, are read whole and written.
    """
    known = store.read(table)
    if known is None:
        return store.write_parts(table, arriving, part)
    arriving = stored(arriving, "arriving-rows")
    before = known.join(arriving.select(*keys), keys, "left_semi").select(part)
    touched = {row[0] for row in arriving.select(part).union(before).distinct().collect()}  # one value for each part
    if not touched:
        return known
    return store.write_parts(table, window_upsert(store.read(table, touched), arriving.select(*known.columns), keys, mutable), part, touched)
