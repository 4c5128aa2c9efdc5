"""Session helpers: recommended settings and the shared output folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffles, turns joins with a small measured side into broadcasts and splits
# skewed join partitions at run time; UTC keeps day and year boundaries fixed.
# Streaming state (one entry per film, kept without a watermark because rows
# may arrive years late) lives in RocksDB on local disk rather than in
# executor memory, and is checkpointed to the shared folder like any other
# state.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "halfstar",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables, shared by all executors.

    The cluster names it in ``spark.checkpoint.dir``; a folder already set on
    the context is used next. Only a local-mode session without either gets a
    fresh private folder, because a machine-local folder is not visible to
    other hosts.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            folder = None
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        folder = tempfile.mkdtemp(prefix="halfstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/halfstar-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder in the shared folder and
    return the written table: a lineage cut that survives lost executors and
    is read back column-pruned."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


@contextmanager
def bucketed(df: DataFrame, key: str, n_buckets: int, name: str) -> Iterator[DataFrame]:
    """``df`` written to the shared folder in buckets of ``key``: groupings and joins by that key
    need no shuffle, however often the table is read. Results must be computed within the
    ``with`` block; after it the catalogue forgets the table, and its files stay."""
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    (df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
     .option("path", run_folder(spark, name)).saveAsTable(table))
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files under ``paths``: their names, sizes and
    modification times. The listing is read as a table and folded on the
    executors into one row, so no file list passes through the Spark driver. A
    rewritten or added file changes the digest."""
    parts = []
    for p in paths:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(p)
                 .select("path", "modificationTime", "length"))
        row = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"),
                        F.max("modificationTime").cast("long").alias("latest"),
                        F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("h")).first()
        parts.append(f"{p}|{row['n']}|{row['bytes']}|{row['latest']}|{row['h']}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:24]


def reusable_folder(spark: SparkSession, name: str, key: str, build: Callable[[str], None]) -> str:
    """A folder of tables derived from fixed inputs, written once to the
    shared folder and found again by every later job with the same ``key``.

    ``build(folder)`` writes into a fresh folder; only after it returns is a
    one-row marker naming the folder written under ``done``. A reader takes
    a marked folder, so it never sees a half-written one, and two jobs that
    build at once each write their own complete copy.
    """
    base = f"{shared_dir(spark)}/halfstar-tables/{name}-{key}"
    try:
        marker = (spark.read.schema("folder string").option("recursiveFileLookup", "true")
                  .parquet(f"{base}/done").first())
    except AnalysisException:
        marker = None
    if marker is not None:
        return marker["folder"]
    folder = f"{base}/{uuid.uuid4().hex[:12]}"
    build(folder)
    (spark.createDataFrame([(folder,)], "folder string")
     .write.mode("overwrite").parquet(f"{base}/done/{uuid.uuid4().hex[:12]}"))
    return folder


def reusable_table(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame],
                   partition_by: list[str] | None = None) -> DataFrame:
    """A table derived from fixed inputs, written once (see
    ``reusable_folder``) and read back by every later job with the same
    ``key``."""
    def write(folder: str) -> None:
        writer = build().write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
    return spark.read.parquet(reusable_folder(spark, name, key, write))
