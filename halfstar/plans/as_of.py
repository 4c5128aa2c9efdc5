"""Predictions from what was known just before each rating was given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import HIGH, LOW, clamp
from halfstar.operators.earlier import earlier_sums
from halfstar.operators.model import ITEM_PENALTY
from halfstar.plans.common import VALID_CTE, train_ratings
from halfstar.session import materialize


def predict_as_of(ratings: DataFrame, item_penalty: float = ITEM_PENALTY, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """(user_id, film_id, rating, ts, prediction), one row per rating with a time.

    The prediction adds the mean of all earlier ratings, the film's shrunk effect and the
    mean of what these two left unexplained in the user's earlier ratings. Earlier means a
    smaller ``ts``, so ratings of the same second don't see each other, and no later
    rating can change a prediction. Ratings of the first second have none.
    """
    rows = ratings.where("ts IS NOT NULL").select("user_id", "film_id", "rating", "ts")
    count, total = F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    films = rows.groupBy("film_id", "ts").agg(count, total)
    # all ratings' sums come from those of the films: the ratings are read once for both
    films = materialize(films, "film-times")
    everything = earlier_sums(films.groupBy("ts").agg(F.sum("n").alias("n"), F.sum("s").alias("s")), [], "ts", {"n": "n_all", "s": "s_all"})
    known = earlier_sums(films, ["film_id"], "ts", {"n": "n_film", "s": "s_film"}).join(everything, "ts")
    mu, n = F.col("s_all") / F.col("n_all"), F.coalesce("n_film", F.lit(0))
    base = known.select("film_id", "ts", (mu + (F.coalesce("s_film", F.lit(0.0)) - n * mu) / (n + item_penalty)).alias("base"))
    based = materialize(rows.join(base, ["film_id", "ts"]).withColumn("rest", F.col("rating") - F.col("base")), "as-of")
    users = based.groupBy("user_id", "ts").agg(F.count("rest").alias("n"), F.sum("rest").alias("s"))
    own = earlier_sums(users, ["user_id"], "ts", {"n": "n_user", "s": "s_user"})
    habit = F.when(F.col("n_user") > 0, F.col("s_user") / F.col("n_user")).otherwise(0.0)
    return based.join(own, ["user_id", "ts"]).select(
        "user_id", "film_id", "rating", "ts", F.when(F.col("base").isNotNull(), clamp(F.col("base") + habit, lo, hi)).alias("prediction"))


def as_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rating with a time, predicted from earlier ratings only."""
    return predict_as_of(train_ratings(spark, data_dir))


AS_OF_PREDICTIONS_SQL = "WITH " + VALID_CTE + r""",
timed AS (SELECT * FROM valid WHERE ts IS NOT NULL),
means AS (
  SELECT *, avg(rating) OVER (ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mu,
         count(*) OVER film AS n, coalesce(sum(rating) OVER film, 0) AS s
  FROM timed WINDOW film AS (PARTITION BY film_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
based AS (SELECT *, mu + (s - n * mu) / (n + CAST(2.3 AS DOUBLE)) AS base FROM means),
habits AS (
  SELECT *, coalesce(avg(rating - base) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS p
  FROM based)
SELECT user_id, film_id, rating, ts, CASE WHEN base IS NOT NULL THEN least(greatest(base + p, 0.5), 5) END AS prediction FROM habits"""
