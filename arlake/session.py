"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock, ANSI mode (bad casts use
# try_* functions explicitly), adaptive execution with skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}

#: Ledger rows take some twenty times the space of their Parquet files once they are read. Spark
#: plans with file sizes, so without this factor it takes tables of hundreds of MB for small ones
#: and sends them through the driver to every executor.
FILE_SIZE_FACTOR = "spark.sql.sources.fileCompressionFactor"
SESSION_DEFAULTS[FILE_SIZE_FACTOR] = "20"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "arlake", driver_memory: str = "8g") -> SparkSession:
    """A session with the settings above; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", driver_memory)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def plan_by_row_size(spark: SparkSession) -> None:
    """Let Spark plan with the size of rows instead of files, unless the session has a factor of its own."""
    if spark.conf.get(FILE_SIZE_FACTOR, None) is None:
        spark.conf.set(FILE_SIZE_FACTOR, SESSION_DEFAULTS[FILE_SIZE_FACTOR])


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and written state.

    On a cluster this is ``spark.checkpoint.dir`` (or the context's
    checkpoint directory), a folder every executor can reach. When the session
    names none, a local session gets a fresh folder, registered so later calls
    agree; on a cluster that is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arlake-work-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written as Parquet under the session's work folder and read back.

    This cuts the lineage: a lost executor costs a read, not a recomputation.
    The files stay until the work folder is emptied, which is safe once no job
    of the session runs any more.
    """
    path = f"{work_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
