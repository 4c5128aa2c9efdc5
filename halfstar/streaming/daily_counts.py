"""Ratings and distinct raters per UTC day over a ratings stream.

Rows may arrive years after their rating time, so no watermark can close a
day. The stream therefore keeps no state: each micro-batch writes its own
counts per (day, user), and reading adds them up. A day's distinct raters
are its (day, user) keys, which stays exact however late a row comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import is_valid_rating, utc_day
from halfstar.session import run_folder
from halfstar.sources.tables import RATINGS_SCHEMA
from halfstar.streaming.common import batch_writer, read_batches, read_stream, run_to_end, table_glob


def write_batch_counts(table: str):
    """foreachBatch function writing one micro-batch's counts per day and user."""
    write = batch_writer(table)

    def count(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n")), batch_id)
    return count


def run_daily_counts(spark: SparkSession, source: str, folder: str,
                     max_files_per_trigger: int | None = None) -> None:
    raw = read_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    dated = (raw.where(is_valid_rating("rating") & F.col("ts").isNotNull())
             .select(utc_day("ts").alias("day"), "user_id"))
    q = (dated.writeStream.foreachBatch(write_batch_counts(f"{folder}/counts"))
         .option("checkpointLocation", f"{folder}/checkpoints/daily")
         .trigger(availableNow=True).start())
    run_to_end([q])


def daily_counts_table(spark: SparkSession, folder: str) -> DataFrame:
    batches = read_batches(spark, f"{folder}/counts", "day date, user_id bigint, n bigint")
    per_user = batches.groupBy("day", "user_id").agg(F.sum("n").alias("n"))
    return per_user.groupBy("day").agg(F.sum("n").cast("bigint").alias("n_ratings"),
                                       F.count(F.lit(1)).cast("bigint").alias("n_users"))


def stream_daily_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the daily counts stream over the ratings table; return the days."""
    out = folder or run_folder(spark, "daily-counts-stream")
    run_daily_counts(spark, table_glob(data_dir, "ratings"), out)
    return daily_counts_table(spark, out)


STREAM_DAILY_COUNTS_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5
  AND rating * 2 = floor(rating * 2) AND ts IS NOT NULL
GROUP BY 1"""
