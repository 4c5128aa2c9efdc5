"""Jobs that report the model's effect tables on all valid ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import guard_side, release_year, shrunk, utc_year
from halfstar.operators.model import ITEM_PENALTY, TAG_PENALTY, fit_parts, residual_rows, train_totals, user_table
from halfstar.operators.tags import item_sums
from halfstar.plans.common import MODEL_CTES, TRAIN_CTE, films, train_ratings


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and number of all valid ratings."""
    return train_ratings(spark, data_dir).agg(F.avg("rating").alias("mu"),
                                              F.count(F.lit(1)).alias("n_ratings"))


def item_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: count, mean and mean minus mu, b(i;0)."""
    train = train_ratings(spark, data_dir)
    mu, _ = train_totals(train)
    return item_sums(train).select(
        "film_id", F.col("n_ratings").cast("bigint"),
        (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"),
        shrunk("sum_rating", "n_ratings", mu, 0.0).alias("effect"))


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: count, mean and mean minus mu, ignoring films."""
    train = train_ratings(spark, data_dir)
    mu, _ = train_totals(train)
    return (train.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s"))
            .select("user_id", F.col("n_ratings").cast("bigint"),
                    (F.col("s") / F.col("n_ratings")).alias("mean_rating"),
                    shrunk("s", "n_ratings", mu, 0.0).alias("effect")))


def item_effects_shrunk(spark: SparkSession, data_dir: str, penalty: float = ITEM_PENALTY) -> DataFrame:
    """Per film: raw effect and the effect shrunk with ``penalty``."""
    train = train_ratings(spark, data_dir)
    mu, _ = train_totals(train)
    return item_sums(train).select(
        "film_id", F.col("n_ratings").cast("bigint"),
        shrunk("sum_rating", "n_ratings", mu, 0.0).alias("raw_effect"),
        shrunk("sum_rating", "n_ratings", mu, penalty).alias("effect"))


def _parts(spark: SparkSession, data_dir: str):
    return fit_parts(train_ratings(spark, data_dir), films(spark, data_dir), ITEM_PENALTY, TAG_PENALTY)


def user_tag_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: the user's mean in the genre minus the genre mean."""
    return _parts(spark, data_dir).user_tags.select(
        "user_id", "genre", F.col("n_ratings").cast("bigint"),
        (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"),
        F.col("raw_effect").alias("effect"))


def user_tag_effects_shrunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and genre: raw and shrunk (4.3) user-genre effects."""
    return _parts(spark, data_dir).user_tags.select(
        "user_id", "genre", F.col("n_ratings").cast("bigint"), "raw_effect", "effect")


def rating_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training row: shrunk item effect, mean user-genre effect, partial
    prediction, residual and guard side."""
    parts = _parts(spark, data_dir)
    return residual_rows(parts).select(
        "user_id", "film_id", "rating", "ts", F.col("b").alias("item_effect"),
        F.col("a").alias("tag_effect"), F.col("q").alias("partial"),
        (F.col("rating") - F.col("q")).alias("residual"), guard_side("q").alias("guard"))


def user_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: guarded mean residual after the raw effects, p(u;0,0)."""
    return user_table(_parts(spark, data_dir)).select(
        "user_id", "n_ratings", F.col("n_guarded_raw").alias("n_guarded"),
        F.col("residual_raw").alias("effect"))


def user_residuals_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: guarded mean residual after the shrunk effects, p(u;2.3,4.3)."""
    return user_table(_parts(spark, data_dir)).select(
        "user_id", "n_ratings", "n_guarded", F.col("residual").alias("effect"))


def guard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows whose partial prediction leaves the scale, for raw and
    shrunk effects, above and below."""
    rows = residual_rows(_parts(spark, data_dir))
    sums = rows.agg(*[F.sum((F.col(q) > 5.0).cast("long")).alias(f"{name}_high")
                      for name, q in (("raw", "q_raw"), ("shrunk", "q"))],
                    *[F.sum((F.col(q) < 0.5).cast("long")).alias(f"{name}_low")
                      for name, q in (("raw", "q_raw"), ("shrunk", "q"))])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(e).alias("effects"), F.lit(s).alias("side"),
                 F.coalesce(F.col(f"{e}_{s}"), F.lit(0)).cast("bigint").alias("n_rows"))
        for e in ("raw", "shrunk") for s in ("high", "low")])).alias("x"))
    return stacked.select("x.*")


def release_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual r - mu - b(i;2.3) by the release year in the film's
    title. Residual sums per film need no pass over single ratings."""
    train = train_ratings(spark, data_dir)
    mu, _ = train_totals(train)
    per_film = (item_sums(train)
                .withColumn("b", shrunk("sum_rating", "n_ratings", mu, ITEM_PENALTY))
                .join(films(spark, data_dir).select("film_id", "title"), "film_id", "left")
                .withColumn("release_year", release_year("title")))
    return (per_film.groupBy("release_year")
            .agg(F.sum("n_ratings").alias("n"),
                 F.sum(F.col("sum_rating") - F.col("n_ratings") * (F.lit(mu) + F.col("b"))).alias("s"))
            .select("release_year", F.col("n").cast("bigint").alias("n_ratings"),
                    (F.col("s") / F.col("n")).alias("effect")))


def rating_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean residual r - mu - b(i;2.3) by UTC year of the rating time. Rows
    are summed per (film, year) before meeting the film effects."""
    train = train_ratings(spark, data_dir)
    mu, _ = train_totals(train)
    effects = item_sums(train).select(
        "film_id", shrunk("sum_rating", "n_ratings", mu, ITEM_PENALTY).alias("b"))
    per_film_year = (train.withColumn("rating_year", utc_year("ts"))
                     .groupBy("film_id", "rating_year")
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    return (per_film_year.join(effects, "film_id")
            .groupBy("rating_year")
            .agg(F.sum("n").alias("n"),
                 F.sum(F.col("s") - F.col("n") * (F.lit(mu) + F.col("b"))).alias("s"))
            .select("rating_year", F.col("n").cast("bigint").alias("n_ratings"),
                    (F.col("s") / F.col("n")).alias("effect")))


GLOBAL_MEAN_SQL = "WITH " + TRAIN_CTE + " SELECT mu, n AS n_ratings FROM mu"

ITEM_EFFECTS_SQL = ("WITH " + MODEL_CTES +
                    " SELECT film_id, n AS n_ratings, m AS mean_rating, m - (SELECT mu FROM mu) AS effect FROM item_eff")

USER_EFFECTS_SQL = ("WITH " + TRAIN_CTE +
                    " SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,"
                    " avg(rating) - (SELECT mu FROM mu) AS effect FROM train GROUP BY user_id")

ITEM_EFFECTS_SHRUNK_SQL = ("WITH " + MODEL_CTES +
                           " SELECT film_id, n AS n_ratings, b0 AS raw_effect, b23 AS effect FROM item_eff")

USER_TAG_EFFECTS_SQL = ("WITH " + MODEL_CTES +
                        " SELECT user_id, genre, n AS n_ratings, m AS mean_rating, a0 AS effect FROM ut")

USER_TAG_EFFECTS_SHRUNK_SQL = ("WITH " + MODEL_CTES +
                               " SELECT user_id, genre, n AS n_ratings, a0 AS raw_effect, a43 AS effect FROM ut")

RATING_RESIDUALS_SQL = ("WITH " + MODEL_CTES + """
SELECT user_id, film_id, rating, ts, b23 AS item_effect, a43 AS tag_effect, q1 AS partial,
       rating - q1 AS residual,
       CASE WHEN q1 > 5 THEN 'high' WHEN q1 < 0.5 THEN 'low' ELSE 'none' END AS guard
FROM resid""")

USER_RESIDUALS_SQL = ("WITH " + MODEL_CTES +
                      " SELECT user_id, n AS n_ratings, g0 AS n_guarded, p0 AS effect FROM users")

USER_RESIDUALS_ADJUSTED_SQL = ("WITH " + MODEL_CTES +
                               " SELECT user_id, n AS n_ratings, g1 AS n_guarded, p1 AS effect FROM users")

GUARD_COUNTS_SQL = ("WITH " + MODEL_CTES + """
SELECT 'raw' AS effects, 'high' AS side, count(*) FILTER (WHERE q0 > 5) AS n_rows FROM resid
UNION ALL SELECT 'raw', 'low', count(*) FILTER (WHERE q0 < 0.5) FROM resid
UNION ALL SELECT 'shrunk', 'high', count(*) FILTER (WHERE q1 > 5) FROM resid
UNION ALL SELECT 'shrunk', 'low', count(*) FILTER (WHERE q1 < 0.5) FROM resid""")

RELEASE_YEAR_EFFECTS_SQL = ("WITH " + MODEL_CTES + r"""
SELECT CAST(NULLIF(regexp_extract(f.title, '\((\d{4})\)[ \t]*$', 1), '') AS INTEGER) AS release_year,
       count(*) AS n_ratings, avg(t.rating - mu.mu - ie.b23) AS effect
FROM train t JOIN item_eff ie ON t.film_id = ie.film_id LEFT JOIN films f ON f.film_id = t.film_id, mu
GROUP BY 1""")

RATING_YEAR_EFFECTS_SQL = ("WITH " + MODEL_CTES + """
SELECT CAST(year(make_date(1970, 1, 1) + CAST(floor(t.ts / 86400) AS INTEGER)) AS INTEGER) AS rating_year,
       count(*) AS n_ratings, avg(t.rating - mu.mu - ie.b23) AS effect
FROM train t JOIN item_eff ie ON t.film_id = ie.film_id, mu
GROUP BY 1""")
