"""Take a delivery of lines into the tables and refit the final model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.model import AdditiveModel
from halfstar.plans.common import LINES_CTES, MODEL_CTES, films, train_ratings
from halfstar.plans.ingest import INGEST_FILM_LINES_SQL, ingest_film_lines, ingest_rating_lines
from halfstar.plans.scoring import fitted_model
from halfstar.session import run_folder

RATING_COLUMNS = ["user_id", "film_id", "rating", "ts"]


def merged_catalogue(catalogue: DataFrame, delivered: DataFrame) -> DataFrame:
    """The catalogue with each delivered film replaced or added; of several
    lines for one film the last one counts, by file name and line number."""
    last = (delivered.groupBy("film_id")
            .agg(F.max_by(F.struct("title", "genres"), F.struct("file_name", "line_no")).alias("_new")))
    return (catalogue.join(last, "film_id", "full")
            .select("film_id", *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
                                 for c in ("title", "genres")]))


def refresh_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the delivered rating and catalogue lines into the tables, refit
    the final model on them, and show each user's number of ratings and
    residual effect before and after.

    Everything goes to one fresh folder: the parsed and quarantined lines, the
    merged ``ratings`` and ``films`` (which a later job can read as its
    tables), and the refitted ``model``. Users without new ratings are listed
    too, because film and genre effects move theirs.
    """
    folder = out_dir or run_folder(spark, "refresh")
    new_ratings = ingest_rating_lines(spark, data_dir, f"{folder}/rating-lines")
    new_films = ingest_film_lines(spark, data_dir, f"{folder}/film-lines")
    (train_ratings(spark, data_dir).select(*RATING_COLUMNS).unionByName(new_ratings.select(*RATING_COLUMNS))
     .write.parquet(f"{folder}/ratings.parquet"))
    merged_catalogue(films(spark, data_dir), new_films).write.parquet(f"{folder}/films.parquet")
    after = AdditiveModel.fit(train_ratings(spark, folder), films(spark, folder)).save(f"{folder}/model")
    before = fitted_model(spark, data_dir).users.select(
        "user_id", F.col("n_ratings").alias("n_before"), F.col("residual").alias("effect_before"))
    return (after.users.join(before, "user_id", "left")
            .select("user_id", F.coalesce("n_before", F.lit(0)).cast("bigint").alias("n_before"),
                    F.col("n_ratings").alias("n_after"), "effect_before", F.col("residual").alias("effect_after")))


# The same model SQL twice: over the tables, and over merged ones of the same names.
REFRESH_MODEL_SQL = ("SELECT a.user_id, coalesce(b.n, 0) AS n_before, a.n AS n_after, b.p1 AS effect_before,"
                     " a.p1 AS effect_after FROM (WITH " + LINES_CTES + f""",
ratings AS (SELECT user_id, film_id, rating, ts FROM main.ratings
            UNION ALL SELECT user_id, film_id, rating, ts FROM accepted),
delivered AS (SELECT film_id, title, genres FROM ({INGEST_FILM_LINES_SQL})
              QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY file_name DESC, line_no DESC) = 1),
films AS (SELECT film_id, title, genres FROM main.films WHERE film_id NOT IN (SELECT film_id FROM delivered)
          UNION ALL SELECT film_id, title, genres FROM delivered),""" + MODEL_CTES
                     + " SELECT * FROM users) a LEFT JOIN (WITH " + MODEL_CTES
                     + " SELECT * FROM users) b ON a.user_id = b.user_id")
