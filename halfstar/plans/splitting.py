"""Jobs that split the valid ratings and evaluate models fitted on the
train side."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import rmse
from halfstar.operators import splits
from halfstar.operators.factors import predict_with_factors
from halfstar.operators.model import AdditiveModel
from halfstar.operators.quality import quarantined_ratings
from halfstar.plans.common import (SPLIT_MODEL_CTES, THREE_WAY_CTES, VALID_CTE, films, model_rmse_sql,
                                   score_ctes, split_ctes, train_ratings, union_all)
from halfstar.plans.scoring import model_rmse_table
from halfstar.session import input_fingerprint, reusable_table, run_folder
from halfstar.sources.tables import read_ratings, table_path

RATING_COLUMNS = ["user_id", "film_id", "rating", "ts"]


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed 1, 10% holdout of valid ratings, exact per rating stratum."""
    valid = train_ratings(spark, data_dir).select(*RATING_COLUMNS)
    return splits.stratified_split(valid, seed=1, fraction=0.1).select(*RATING_COLUMNS, "held")


def repair_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed-1 holdout with unseen users or films moved back to dev."""
    valid = train_ratings(spark, data_dir).select(*RATING_COLUMNS)
    return splits.repair_holdout(splits.stratified_split(valid, 1, 0.1)).select(*RATING_COLUMNS, "side")


def write_three_way_split_frame(spark: SparkSession, data_dir: str, ratings: str = "ratings") -> DataFrame:
    """Valid ratings labelled train, test or validation, with title and
    genres (lazy; the first holdout is written on the way)."""
    valid = train_ratings(spark, data_dir, ratings).select(*RATING_COLUMNS)
    return (splits.three_way_split(valid)
            .join(films(spark, data_dir).select("film_id", "title", "genres"), "film_id", "left")
            .select(*RATING_COLUMNS, "title", "genres", "split"))


def write_three_way_split(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Label valid ratings train, test or validation, write the labelled
    table to ``folder`` and return it as written."""
    labelled = write_three_way_split_frame(spark, data_dir)
    labelled.write.mode("overwrite").partitionBy("split").parquet(folder)
    return spark.read.parquet(folder).select(*RATING_COLUMNS, "title", "genres", "split")


# Changes whenever the split's definition changes, so a table written by an
# earlier definition is never reused.
SPLIT_VERSION = "seed1-0.1-repaired/seed99-0.2/md5-order-v1"


def three_way_split(spark: SparkSession, data_dir: str, ratings: str = "ratings") -> DataFrame:
    """Every valid rating of the table ``ratings`` labelled 'train', 'test' or 'validation'.

    The labelled table is written once per input: later fits, tuning jobs
    and reports over the same ratings and films files read the written
    table instead of splitting again.
    """
    key = input_fingerprint(spark, [table_path(data_dir, ratings), table_path(data_dir, "films")])
    key = hashlib.sha256(f"{key}|{SPLIT_VERSION}".encode()).hexdigest()[:24]
    table = reusable_table(spark, "three-way-split", key,
                           lambda: write_three_way_split_frame(spark, data_dir, ratings), ["split"])
    return table.select(*RATING_COLUMNS, "title", "genres", "split")


def labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train side of the written three-way split; the split column is a
    partition folder, so this reads only train files."""
    return three_way_split(spark, data_dir).where(F.col("split") == "train").select(*RATING_COLUMNS)


def repeated_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten overlapping 80/20 holdouts (seeds 201 to 210) of the train rows."""
    return splits.repeated_holdout(labelled_train(spark, data_dir)) \
        .select("fold", *RATING_COLUMNS, "held")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the seven models fitted on the train split."""
    labelled = three_way_split(spark, data_dir)
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    model = AdditiveModel.fit(train, films(spark, data_dir))
    return model_rmse_table(model.score(test.select("user_id", "film_id", "rating")), spark)


def validation_rmse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End to end: quarantine invalid ratings, label and write the split
    (or read the labelled table already written for these input files),
    fit model 4 on train, write its tables, score and write the validation
    rows, and report the validation RMSE with the side counts."""
    folder = out_dir or run_folder(spark, "validation")
    quarantined_ratings(read_ratings(spark, data_dir)).write.mode("overwrite").parquet(f"{folder}/quarantine")
    labelled = three_way_split(spark, data_dir)
    counts = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    model = AdditiveModel.fit(labelled.where(F.col("split") == "train"), films(spark, data_dir))
    model = model.save(f"{folder}/model")
    validation = labelled.where(F.col("split") == "validation").select(*RATING_COLUMNS)
    model.predict(validation, "4").write.mode("overwrite").parquet(f"{folder}/predictions")
    scored = spark.read.parquet(f"{folder}/predictions")
    return scored.agg(rmse("rating", "prediction").alias("rmse")).select(
        "rmse",
        F.lit(counts.get("validation", 0)).cast("bigint").alias("n_validation"),
        F.lit(counts.get("train", 0)).cast("bigint").alias("n_train"),
        F.lit(counts.get("test", 0)).cast("bigint").alias("n_test"),
        F.lit(model.mu).alias("mu"))


FEEDS = {"ratings": "ratings", "panel": "panel_ratings"}


def residual_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feed, model, n_rows, base_rmse, rmse): test RMSE of the final model alone and with
    low-rank factors of its residuals, so far as those lower the error on held-out train
    rows; among ordinary users and in the panel, whose members rate the same films densely."""
    found = []
    for feed, table in FEEDS.items():
        labelled = three_way_split(spark, data_dir, table)
        train = labelled.where(F.col("split") == "train").select(*RATING_COLUMNS)
        test = labelled.where(F.col("split") == "test").select("user_id", "film_id", "rating")
        found.append(predict_with_factors(train, films(spark, data_dir), test).agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"), rmse("rating", "base_prediction").alias("base_rmse"),
            rmse("rating", "prediction").alias("rmse"))
            .select(F.lit(feed).alias("feed"), F.lit("4+factors").alias("model"), "n_rows", "base_rmse", "rmse"))
    return union_all(found)


STRATIFIED_SPLIT_SQL = ("WITH " + VALID_CTE + "," + split_ctes("s", "valid", 1, 0.1) +
                        " SELECT user_id, film_id, rating, ts, held FROM s")

REPAIR_HOLDOUT_SQL = "WITH " + THREE_WAY_CTES + " SELECT user_id, film_id, rating, ts, side FROM sides"

THREE_WAY_SPLIT_SQL = ("WITH " + THREE_WAY_CTES +
                       " SELECT l.user_id, l.film_id, l.rating, l.ts, f.title, f.genres, l.split"
                       " FROM labelled l LEFT JOIN films f ON f.film_id = l.film_id")

FOLDED_CTES = (SPLIT_MODEL_CTES + ", folded AS (SELECT t.*, k AS fold FROM train t, range(1, 11) r(k)),"
               + split_ctes("fh", "folded", "200 + fold", 0.2, partition="fold", strata_from="train"))

REPEATED_HOLDOUT_SQL = ("WITH " + FOLDED_CTES +
                        " SELECT CAST(fold AS INTEGER) AS fold, user_id, film_id, rating, ts, held FROM fh")

MODEL_LEADERBOARD_SQL = model_rmse_sql(
    SPLIT_MODEL_CTES + ", test_rows AS (SELECT *, row_number() OVER () AS rid FROM labelled WHERE split = 'test'),"
    + score_ctes("test_rows", ["rid"]), "scored")

VALIDATION_RMSE_SQL = ("WITH " + SPLIT_MODEL_CTES +
                       ", val_rows AS (SELECT *, row_number() OVER () AS rid FROM labelled WHERE split = 'validation'),"
                       + score_ctes("val_rows", ["rid"]) + """
SELECT sqrt(avg(power(rating - pred_4, 2))) AS rmse, count(*) AS n_validation,
       (SELECT count(*) FROM labelled WHERE split = 'train') AS n_train,
       (SELECT count(*) FROM labelled WHERE split = 'test') AS n_test,
       (SELECT mu FROM mu) AS mu
FROM scored""")
