"""Jobs that profile rating activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import profiles
from halfstar.plans.common import TRAIN_CTE, labelled_rows, train_ratings


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per bin of ratings-per-user, width 20, within 0 to 4000."""
    return profiles.activity_histogram(profiles.user_activity(train_ratings(spark, data_dir)))


def user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of ratings per user."""
    return profiles.exact_quantiles(profiles.user_activity(train_ratings(spark, data_dir)))


def item_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of ratings per film."""
    return profiles.exact_quantiles(profiles.item_activity(train_ratings(spark, data_dir)))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based five-number summary of ratings per user."""
    return profiles.approx_quantiles(profiles.user_activity(train_ratings(spark, data_dir)))


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per film."""
    return profiles.approx_distinct_per_key(train_ratings(spark, data_dir), "film_id", "user_id") \
        .withColumnRenamed("n", "n_users")


def activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of user means in four activity bands cut at the quartiles."""
    banded = profiles.activity_band_of(profiles.user_activity(train_ratings(spark, data_dir)))
    stats = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n_users"), F.avg("m").alias("mean_of_means"))
    return (labelled_rows(spark, profiles.BANDS, "band").join(stats, "band", "left")
            .select("band", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"), "mean_of_means"))


ACTIVITY_HISTOGRAM_SQL = ("WITH " + TRAIN_CTE + """,
act AS (SELECT user_id, count(*) AS c FROM train GROUP BY user_id)
SELECT CAST(20 * ceil((c - 10) / 20) AS BIGINT) AS bin_centre, count(*) AS n_users
FROM act WHERE c <= 4000 GROUP BY 1""")

_QUANTILE_ROWS = " UNION ALL ".join(
    f" SELECT CAST({p} AS DOUBLE) AS probability, CAST(quantile_cont(c, {p}) AS DOUBLE) AS value FROM act"
    for p in ("0.0", "0.25", "0.5", "0.75", "1.0"))

USER_ACTIVITY_QUANTILES_SQL = ("WITH " + TRAIN_CTE +
                               ", act AS (SELECT user_id, count(*) AS c FROM train GROUP BY user_id)" +
                               _QUANTILE_ROWS)

ITEM_ACTIVITY_QUANTILES_SQL = ("WITH " + TRAIN_CTE +
                               ", act AS (SELECT film_id, count(*) AS c FROM train GROUP BY film_id)" +
                               _QUANTILE_ROWS)

ACTIVITY_BANDS_SQL = ("WITH " + TRAIN_CTE + """,
act AS (SELECT user_id, count(*) AS c, avg(rating) AS m FROM train GROUP BY user_id),
qs AS (SELECT quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS q2, quantile_cont(c, 0.75) AS q3 FROM act),
band AS (SELECT m, CASE WHEN c <= q1 THEN 'Low' WHEN c <= q2 THEN 'Medium' WHEN c <= q3 THEN 'High'
                        ELSE 'Very High' END AS band FROM act, qs),
bands AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High'), ('Very High')) v(band))
SELECT bs.band, count(b.m) AS n_users, avg(b.m) AS mean_of_means
FROM bands bs LEFT JOIN band b ON b.band = bs.band GROUP BY bs.band""")
