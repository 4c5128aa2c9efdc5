"""Validation of the ratings feed: valid rows, quarantine, issue counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import HIGH, LOW, is_valid_rating, on_scale

RATING_COLUMNS = ["user_id", "film_id", "rating", "ts"]

ISSUES = ["null_rating", "nan_rating", "bad_rating", "null_ts",
          "unknown_film", "exact_repeat", "repeated_pair"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows whose rating is usable for training; repeats are kept."""
    return ratings.where(on_scale("rating"))


def quarantined_ratings(ratings: DataFrame) -> DataFrame:
    """Rows that fail validation, with the rule they fail."""
    r = F.col("rating")
    reason = (F.when(r.isNull(), F.lit("null_rating"))
              .when(F.isnan(r), F.lit("nan_rating"))
              .otherwise(F.lit("bad_rating")))
    return ratings.where(~is_valid_rating("rating")).withColumn("reason", reason)


def split_valid(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    return valid_ratings(ratings), quarantined_ratings(ratings)


def interactions(valid: DataFrame, films: DataFrame) -> DataFrame:
    """Valid ratings with the title and genres of their film (null when the
    catalogue lacks it). ``films`` holds one row per film."""
    return (valid.select(*RATING_COLUMNS)
            .join(films.select("film_id", "title", "genres"), "film_id", "left")
            .select(*RATING_COLUMNS, "title", "genres"))


def _row_groups(ratings: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity. Grouping treats nulls as
    equal and NaN as equal, so this is the null-safe distinct."""
    return ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _as_issue_rows(one_row: DataFrame, issues: list[str]) -> DataFrame:
    """Turn a one-row aggregate with one column per issue into
    (issue, n_rows) rows."""
    args = ", ".join(f"'{i}', `{i}`" for i in issues)
    return one_row.selectExpr(f"stack({len(issues)}, {args}) AS (issue, n_rows)")


def quality_summary(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Number of ratings rows under each validation issue; all seven issues
    always appear. The rows are shuffled once, grouped whole; one aggregate
    over those groups gives the five row-level counts. Their (user, film) pairs
    are summed up per film, and only films meet the catalogue."""
    rows = _row_groups(ratings)
    r = F.col("rating")
    c = F.col("copies")
    bad = r.isNotNull() & ~F.isnan(r) & ~is_valid_rating(r)
    per_row = rows.agg(
        F.sum(F.when(r.isNull(), c).otherwise(0)).alias("null_rating"),
        F.sum(F.when(r.isNotNull() & F.isnan(r), c).otherwise(0)).alias("nan_rating"),
        F.sum(F.when(bad, c).otherwise(0)).alias("bad_rating"),
        F.sum(F.when(F.col("ts").isNull(), c).otherwise(0)).alias("null_ts"),
        F.sum(c - 1).alias("exact_repeat"),
    )
    catalogue = films.select("film_id").distinct().withColumn("_known", F.lit(True))
    per_film = (rows.groupBy("user_id", "film_id").agg(F.sum(c).alias("n"))
                .groupBy("film_id").agg(F.sum("n").alias("n"),
                                        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated"))
                .join(catalogue, "film_id", "left"))
    per_pair = per_film.agg(
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("unknown_film"),
        F.sum("repeated").alias("repeated_pair"))
    out = (_as_issue_rows(per_row, ["null_rating", "nan_rating", "bad_rating", "null_ts", "exact_repeat"])
           .unionByName(_as_issue_rows(per_pair, ["unknown_film", "repeated_pair"])))
    return out.select("issue", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def duplicate_pairs(ratings: DataFrame) -> DataFrame:
    """Each (user, film) pair with two or more rows, and how its rows differ."""
    r = F.col("rating")
    return (_row_groups(ratings)
            .groupBy("user_id", "film_id")
            .agg(F.sum("copies").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_distinct_rows"),
                 F.count_distinct(F.when(~F.isnan(r), r)).alias("n_ratings"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .where(F.col("n_rows") >= 2)
            .select("user_id", "film_id", F.col("n_rows").cast("bigint"),
                    F.col("n_distinct_rows").cast("bigint"), F.col("n_ratings").cast("bigint"),
                    "first_ts", "last_ts"))


__all__ = ["valid_ratings", "quarantined_ratings", "split_valid", "interactions",
           "quality_summary", "duplicate_pairs", "ISSUES", "LOW", "HIGH"]
