"""Shared pieces of the streaming jobs.

Each job reads a folder (or single file) of Parquet as a stream, keeps its
progress in a checkpoint folder, and writes every micro-batch to its own
``batch_id=N`` folder of an output table. Re-running a batch after a failure
overwrites that folder, so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern for a table stored as one Parquet file or a folder;
    the stream source needs a pattern or folder rather than a single file."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def batch_writer(table: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing one micro-batch to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return write


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with an available-now trigger."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The last emitted value of each key across update batches."""
    return (updates.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Read a per-batch table; an empty stream gives an empty frame."""
    try:
        return spark.read.parquet(table)
    except Exception as err:  # nothing written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise
