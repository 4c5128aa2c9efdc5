"""Score a stream of raw rating lines with a fixed, saved final model.

The model is fitted once on the valid ratings and written as lookup tables;
every micro-batch is parsed, its rejected lines are quarantined, and its
accepted lines are scored by two joins against the saved tables (a
stream-static join) and appended to the scored table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.model import AdditiveModel
from halfstar.plans.common import films, prediction_sql, train_ratings
from halfstar.session import run_folder
from halfstar.sources.lines import parse_rating_line_columns
from halfstar.sources.tables import LINES_SCHEMA
from halfstar.streaming.common import read_batches, read_stream, run_to_end, table_glob

SCORED_COLUMNS = ["file_name", "line_no", "user_id", "film_id", "rating", "prediction"]


def run_score_lines(spark: SparkSession, source: str, model: AdditiveModel, folder: str,
                    max_files_per_trigger: int | None = None) -> None:
    lines = read_stream(spark, source, LINES_SCHEMA, max_files_per_trigger)
    parsed = parse_rating_line_columns(lines)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            (batch.where(~F.col("accepted")).select("file_name", "line_no", "line")
             .write.mode("overwrite").parquet(f"{folder}/quarantine/batch_id={batch_id}"))
            accepted = batch.where("accepted").select("file_name", "line_no", "user_id", "film_id", "rating")
            (model.predict(accepted, "4").select(*SCORED_COLUMNS)
             .write.mode("overwrite").parquet(f"{folder}/scored/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    q = (parsed.writeStream.foreachBatch(score_batch)
         .option("checkpointLocation", f"{folder}/checkpoints/score")
         .trigger(availableNow=True).start())
    run_to_end([q])


def scored_table(spark: SparkSession, folder: str) -> DataFrame:
    scored = read_batches(spark, f"{folder}/scored",
                          "file_name string, line_no bigint, user_id bigint, film_id bigint, "
                          "rating double, prediction double")
    return scored.select(*SCORED_COLUMNS)


def saved_model(spark: SparkSession, folder: str) -> AdditiveModel | None:
    """The model in ``folder`` if its saving was completed. Parameters are written
    last, with a success marker that Spark leaves when a write is done."""
    try:
        spark.read.format("binaryFile").load(f"{folder}/params/_SUCCESS").count()
    except AnalysisException:
        return None
    return AdditiveModel.load(spark, folder)


def stream_score_lines(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Score the rating-line stream with the final model and return every
    scored line. The model is fitted when the job first starts in ``folder``; a
    restart there goes on with the same model, whatever ratings came since."""
    out = folder or run_folder(spark, "score-lines-stream")
    model = saved_model(spark, f"{out}/model")
    if model is None:
        model = AdditiveModel.fit(train_ratings(spark, data_dir), films(spark, data_dir)).save(f"{out}/model")
    run_score_lines(spark, table_glob(data_dir, "rating_lines"), model, out)
    return scored_table(spark, out)


STREAM_SCORE_LINES_SQL = prediction_sql("pred_4")
