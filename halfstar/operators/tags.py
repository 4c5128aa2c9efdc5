"""The film-to-genre bridge and the statistics built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import split_tags


def tag_lists(films: DataFrame) -> DataFrame:
    """(film_id, tags): each film's genre list as an array, null genres kept
    as a null array."""
    return films.select("film_id", split_tags("genres").alias("tags"))


def explode_tags(films: DataFrame) -> DataFrame:
    """(film_id, pos, genre): one row per genre occurrence, 1-based position.
    Films with null genres give no rows; 'A|A' gives two."""
    return (films.select("film_id", F.posexplode(split_tags("genres")).alias("pos0", "genre"))
            .select("film_id", (F.col("pos0") + 1).cast("int").alias("pos"), "genre"))


def genre_vocabulary(films: DataFrame) -> DataFrame:
    """Distinct genre strings with the films listing them and their entries."""
    return (explode_tags(films)
            .groupBy("genre")
            .agg(F.count_distinct("film_id").alias("n_films"),
                 F.count(F.lit(1)).alias("n_occurrences")))


def item_sums(train: DataFrame) -> DataFrame:
    """(film_id, n_ratings, sum_rating) over training rows; a partial
    aggregate per task keeps the shuffle at one row per film and task even
    for a film holding a large share of all ratings."""
    return train.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                        F.sum("rating").alias("sum_rating"))


def tag_sums_from_items(items: DataFrame) -> DataFrame:
    """(genre, n_ratings, sum_rating, mean_rating) from per-film sums and a
    ``tags`` array: each rating counts once per occurrence of the genre."""
    return (items.select("n_ratings", "sum_rating", F.explode("tags").alias("genre"))
            .groupBy("genre")
            .agg(F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating"))
            .withColumn("mean_rating", F.col("sum_rating") / F.col("n_ratings")))


def tags_with_means(items: DataFrame, means: DataFrame) -> DataFrame:
    """(film_id, tag_means): each genre occurrence of a film with the genre's
    mean rating, in no particular order. A table of films is small next to the
    ratings, so genres meet their means here and not once per rating or user."""
    return (items.select("film_id", F.explode("tags").alias("genre"))
            .join(means.select("genre", "mean_rating"), "genre")
            .groupBy("film_id").agg(F.collect_list(F.struct("genre", "mean_rating")).alias("tag_means")))


def items_with_tags(train: DataFrame, films: DataFrame) -> DataFrame:
    """Per film with training rows: sums and the film's tag array (null when
    the film is missing from the catalogue or has null genres)."""
    return item_sums(train).join(tag_lists(films), "film_id", "left")


def tag_means(train: DataFrame, films: DataFrame) -> DataFrame:
    """Count and mean of training ratings per genre, g(t)."""
    return (tag_sums_from_items(items_with_tags(train, films))
            .select("genre", F.col("n_ratings").cast("bigint"), "mean_rating"))


def single_tag_vocabulary(train: DataFrame, films: DataFrame) -> DataFrame:
    """Genre strings holding a single genre (no '|'), with the number of
    training ratings of films carrying exactly that string."""
    single = films.where(F.col("genres").isNotNull() & ~F.col("genres").contains("|"))
    return (item_sums(train)
            .join(single.select("film_id", F.col("genres").alias("genre")), "film_id")
            .groupBy("genre").agg(F.sum("n_ratings").cast("bigint").alias("n_ratings")))


def item_tag_prior(train: DataFrame, films: DataFrame, mu: float) -> DataFrame:
    """Per film with training rows and tags: unweighted mean of its genres'
    means h(i) + mu, and its gap from mu."""
    items = items_with_tags(train, films)
    means = tag_sums_from_items(items).select("genre", "mean_rating")
    return (items.select("film_id", F.explode("tags").alias("genre"))
            .join(means, "genre")
            .groupBy("film_id")
            .agg(F.count(F.lit(1)).alias("n_tags"), F.avg("mean_rating").alias("tag_mean"))
            .select("film_id", F.col("n_tags").cast("bigint"), "tag_mean",
                    (F.col("tag_mean") - F.lit(mu)).alias("effect")))
