"""Per-film rating counts and means maintained over a ratings stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import on_scale
from halfstar.operators.quality import quarantined_ratings
from halfstar.session import run_folder
from halfstar.sources.tables import RATINGS_SCHEMA
from halfstar.streaming.common import (batch_writer, latest_per_key, read_batches, read_stream,
                                       run_to_end, table_glob)


def run_film_stats(spark: SparkSession, source: str, folder: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Process everything now available in ``source``. Invalid rows go to a
    quarantine table; a streaming aggregate keeps (count, sum) per film in
    the checkpoint's state store and emits changed films each batch."""
    raw = read_stream(spark, source, RATINGS_SCHEMA, max_files_per_trigger)
    quarantine = (quarantined_ratings(raw).writeStream.format("parquet")
                  .option("path", f"{folder}/quarantine")
                  .option("checkpointLocation", f"{folder}/checkpoints/quarantine")
                  .trigger(availableNow=True).start())
    stats = (raw.where(on_scale("rating")).groupBy("film_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")))
    updates = (stats.writeStream.outputMode("update")
               .foreachBatch(batch_writer(f"{folder}/updates"))
               .option("checkpointLocation", f"{folder}/checkpoints/stats")
               .trigger(availableNow=True).start())
    run_to_end([quarantine, updates])


def film_stats_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current (film_id, n_ratings, mean_rating) from the emitted updates."""
    updates = read_batches(spark, f"{folder}/updates", "film_id bigint, n_ratings bigint, sum_rating double")
    latest = latest_per_key(updates, ["film_id"], ["n_ratings", "sum_rating"])
    return latest.select("film_id", "n_ratings", (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"))


def stream_film_stats(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the per-film statistics stream over the ratings table and return
    the final per-film table."""
    out = folder or run_folder(spark, "film-stats-stream")
    run_film_stats(spark, table_glob(data_dir, "ratings"), out)
    return film_stats_table(spark, out)


STREAM_FILM_STATS_SQL = """
SELECT film_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5
  AND rating * 2 = floor(rating * 2)
GROUP BY film_id"""
