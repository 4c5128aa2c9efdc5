"""Jobs that read raw deliveries and validate the ratings feed.

Each ingest job writes its accepted rows as a typed Parquet table and its
rejected lines or rows to a quarantine table, under a fresh folder in the
session's shared folder (``spark.checkpoint.dir``), and returns the written
accepted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.plans.common import LINES_CTES, TRAIN_CTE

from halfstar.operators import quality
from halfstar.session import run_folder
from halfstar.sources.lines import LINE_KEYS, parse_film_line_columns, parse_rating_line_columns
from halfstar.sources.tables import read_film_lines, read_films, read_rating_lines, read_ratings


def write_accepted_and_quarantine(accepted: DataFrame, rejected: DataFrame, folder: str) -> DataFrame:
    """Write both tables; return the accepted table as written."""
    accepted.write.mode("overwrite").parquet(f"{folder}/accepted")
    rejected.write.mode("overwrite").parquet(f"{folder}/quarantine")
    return accepted.sparkSession.read.parquet(f"{folder}/accepted")


def write_by_status(flagged: DataFrame, accepted_cols: list[str], folder: str) -> DataFrame:
    """Write parsed lines in one pass, partitioned by ``status``.

    ``flagged`` holds the line keys, the raw ``line``, the parsed columns and
    an ``accepted`` flag. Rows land in ``status=accepted`` (keys and parsed
    columns) or ``status=quarantine`` (keys and the raw line), so the input is
    read and parsed once. Returns the accepted table as written, which the
    reader prunes to that one partition.
    """
    parsed = [c for c in accepted_cols if c not in LINE_KEYS]
    ok = F.col("accepted")
    out = flagged.select(*LINE_KEYS, *[F.when(ok, F.col(c)).alias(c) for c in parsed],
                         F.when(~ok, F.col("line")).alias("line"),
                         F.when(ok, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("status"))
    schema = out.schema
    out.write.mode("overwrite").partitionBy("status").parquet(folder)
    return (flagged.sparkSession.read.schema(T.StructType(schema.fields)).parquet(folder)
            .where(F.col("status") == "accepted").select(*accepted_cols))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined lines (file_name, line_no, line) of an ingest folder."""
    return (spark.read.schema("file_name string, line_no bigint, line string, status string").parquet(folder)
            .where(F.col("status") == "quarantine").select(*LINE_KEYS, "line"))


def ingest_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse rating lines into typed ratings; quarantine lines that fail."""
    flagged = parse_rating_line_columns(read_rating_lines(spark, data_dir))
    return write_by_status(flagged, [*LINE_KEYS, "user_id", "film_id", "rating", "ts"],
                           out_dir or run_folder(spark, "rating-lines"))


def ingest_film_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse catalogue lines into film id, title and genres; quarantine
    lines without an integer id."""
    flagged = parse_film_line_columns(read_film_lines(spark, data_dir))
    return write_by_status(flagged, [*LINE_KEYS, "film_id", "title", "genres"],
                           out_dir or run_folder(spark, "film-lines"))


def build_interactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid ratings joined to their film's title and genres; invalid rows
    go to quarantine with the rule they fail."""
    ratings = read_ratings(spark, data_dir)
    valid, rejected = quality.split_valid(ratings)
    joined = quality.interactions(valid, read_films(spark, data_dir))
    return write_accepted_and_quarantine(joined, rejected, out_dir or run_folder(spark, "interactions"))


def rating_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ratings under each of the seven validation issues."""
    return quality.quality_summary(read_ratings(spark, data_dir), read_films(spark, data_dir))


def duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, film) pairs rated more than once, and how their rows differ."""
    return quality.duplicate_pairs(read_ratings(spark, data_dir))


INGEST_RATING_LINES_SQL = "WITH " + LINES_CTES + " SELECT * FROM accepted"

INGEST_FILM_LINES_SQL = r"""
WITH c AS (SELECT file_name, line_no,
                  regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS t FROM film_lines),
p AS (SELECT file_name, line_no, t, strpos(t, '::') AS i1 FROM c),
q AS (SELECT file_name, line_no, t, i1,
             CASE WHEN i1 = 0 THEN 0 ELSE strpos(substr(t, i1 + 2), '::') END AS j FROM p),
r AS (SELECT file_name, line_no,
             CASE WHEN i1 = 0 THEN t ELSE substr(t, 1, i1 - 1) END AS id_text,
             CASE WHEN i1 = 0 THEN '' WHEN j = 0 THEN substr(t, i1 + 2)
                  ELSE substr(t, i1 + 2, j - 1) END AS title,
             CASE WHEN i1 = 0 OR j = 0 THEN '' ELSE substr(t, i1 + 2 + j + 1) END AS genres
      FROM q),
s AS (SELECT *, regexp_replace(id_text, '^[ \t]+|[ \t]+$', '', 'g') AS idt FROM r)
SELECT file_name, line_no, TRY_CAST(idt AS BIGINT) AS film_id, title, genres FROM s
WHERE regexp_full_match(idt, '-?[0-9]+') AND TRY_CAST(idt AS BIGINT) IS NOT NULL
"""

BUILD_INTERACTIONS_SQL = ("WITH " + TRAIN_CTE + """
SELECT t.user_id, t.film_id, t.rating, t.ts, f.title, f.genres
FROM train t LEFT JOIN films f ON t.film_id = f.film_id""")

RATING_QUALITY_SUMMARY_SQL = """
WITH g AS (SELECT user_id, film_id, rating, ts, count(*) AS c FROM ratings GROUP BY ALL),
p AS (SELECT user_id, film_id, count(*) AS c FROM ratings GROUP BY ALL)
SELECT 'null_rating' AS issue, count(*) FILTER (WHERE rating IS NULL) AS n_rows FROM ratings
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM ratings
UNION ALL SELECT 'bad_rating', count(*) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)
    AND (rating < 0.5 OR rating > 5 OR rating * 2 <> floor(rating * 2))) FROM ratings
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM ratings
UNION ALL SELECT 'unknown_film', count(*) FROM ratings WHERE film_id NOT IN (SELECT film_id FROM films)
UNION ALL SELECT 'exact_repeat', coalesce(sum(c - 1), 0) FROM g
UNION ALL SELECT 'repeated_pair', coalesce(sum(c) FILTER (WHERE c > 1), 0) FROM p
"""

DUPLICATE_PAIRS_SQL = """
WITH g AS (SELECT user_id, film_id, rating, ts, count(*) AS c FROM ratings GROUP BY ALL)
SELECT user_id, film_id, sum(c) AS n_rows, count(*) AS n_distinct_rows,
       count(DISTINCT rating) FILTER (WHERE NOT isnan(rating)) AS n_ratings,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM g GROUP BY user_id, film_id HAVING sum(c) >= 2
"""
