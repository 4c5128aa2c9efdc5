"""Jobs over the catalogue's genre lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import tags
from halfstar.operators.model import train_totals
from halfstar.plans.common import MODEL_CTES, TRAIN_CTE, films, train_ratings


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The film-to-genre bridge: one row per genre occurrence."""
    return tags.explode_tags(films(spark, data_dir))


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre strings with the number of films and list entries."""
    return tags.genre_vocabulary(films(spark, data_dir)).select(
        "genre", F.col("n_films").cast("bigint"), F.col("n_occurrences").cast("bigint"))


def tag_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of training ratings per genre, g(t)."""
    return tags.tag_means(train_ratings(spark, data_dir), films(spark, data_dir))


def single_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-genre strings with their number of training ratings."""
    return tags.single_tag_vocabulary(train_ratings(spark, data_dir), films(spark, data_dir))


def item_tag_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: mean of its genres' means, and the gap from the global mean."""
    train = train_ratings(spark, data_dir)
    mu, _ = train_totals(train)
    return tags.item_tag_prior(train, films(spark, data_dir), mu)


GENRE_VOCABULARY_SQL = """
SELECT genre, count(DISTINCT film_id) AS n_films, count(*) AS n_occurrences
FROM (SELECT film_id, unnest(string_split(genres, '|')) AS genre FROM films WHERE genres IS NOT NULL)
GROUP BY genre
"""

EXPLODE_TAGS_SQL = """
SELECT film_id, CAST(pos AS INTEGER) AS pos, genres_list[pos] AS genre
FROM (SELECT film_id, string_split(genres, '|') AS genres_list,
             unnest(range(1, len(string_split(genres, '|')) + 1)) AS pos
      FROM films WHERE genres IS NOT NULL)
"""

TAG_MEANS_SQL = ("WITH " + MODEL_CTES +
                 " SELECT genre, n AS n_ratings, g AS mean_rating FROM tag_means")

SINGLE_TAG_VOCABULARY_SQL = ("WITH " + TRAIN_CTE + """
SELECT f.genres AS genre, count(*) AS n_ratings
FROM train t JOIN films f ON t.film_id = f.film_id
WHERE f.genres IS NOT NULL AND strpos(f.genres, '|') = 0
GROUP BY f.genres""")

ITEM_TAG_PRIOR_SQL = ("WITH " + MODEL_CTES + """
SELECT b.film_id, count(*) AS n_tags, avg(tm.g) AS tag_mean, avg(tm.g) - (SELECT mu FROM mu) AS effect
FROM bridge b JOIN tag_means tm ON tm.genre = b.genre GROUP BY b.film_id""")
