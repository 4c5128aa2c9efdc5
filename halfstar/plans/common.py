"""Loading and small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.quality import valid_ratings
from halfstar.sources.lines import parse_rating_lines
from halfstar.sources.tables import read_films, read_rating_lines, read_table


def train_ratings(spark: SparkSession, data_dir: str, table: str = "ratings") -> DataFrame:
    """All valid ratings (user_id, film_id, rating, ts); repeats count."""
    return valid_ratings(read_table(spark, data_dir, table))


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_films(spark, data_dir)


def new_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted lines of the rating export, to be scored."""
    accepted, _ = parse_rating_lines(read_rating_lines(spark, data_dir))
    return accepted


def five_number_rows(spark: SparkSession, values: list[float] | None,
                     probabilities: list[float]) -> DataFrame:
    """(probability, value) rows from an already computed summary."""
    vals = values if values is not None else [None] * len(probabilities)
    rows = [(float(p), None if v is None else float(v)) for p, v in zip(probabilities, vals)]
    return spark.createDataFrame(rows, "probability double, value double")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def labelled_rows(spark: SparkSession, labels: list[str], name: str) -> DataFrame:
    """A fixed list of labels, used to return every category even when a
    category has no rows."""
    return spark.createDataFrame([(x, i) for i, x in enumerate(labels)], f"{name} string, _order int")


def percentiles(df: DataFrame, column: str, probabilities: list[float]) -> list[float] | None:
    """Exact type-7 percentiles of a numeric column; one small aggregate."""
    row = df.agg(F.percentile(column, probabilities).alias("q")).first()
    return None if row["q"] is None else [float(v) for v in row["q"]]


# Reference SQL (DuckDB dialect) used by the tests to check the jobs over
# the same tables. It is written in the plain join-and-regroup form, one row
# id per training row, so it checks the map-based scorer independently.

TRAIN_CTE = r"""
train AS (
  SELECT user_id, film_id, rating, ts FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5
    AND rating * 2 = floor(rating * 2)),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train)
"""

EFFECT_CTES = r"""
film_tags AS (
  SELECT film_id, unnest(string_split(genres, '|')) AS genre,
         unnest(range(1, len(string_split(genres, '|')) + 1)) AS pos
  FROM films WHERE genres IS NOT NULL),
item_eff AS (
  SELECT t.film_id, count(*) AS n, avg(t.rating) AS m,
         sum(t.rating - mu.mu) / count(*) AS b0,
         sum(t.rating - mu.mu) / (count(*) + CAST(2.3 AS DOUBLE)) AS b23
  FROM train t, mu GROUP BY t.film_id),
bridge AS (SELECT * FROM film_tags WHERE film_id IN (SELECT film_id FROM item_eff)),
tag_means AS (
  SELECT b.genre, count(*) AS n, avg(t.rating) AS g
  FROM train t JOIN bridge b ON t.film_id = b.film_id GROUP BY b.genre),
ut AS (
  SELECT t.user_id, b.genre, count(*) AS n, avg(t.rating) AS m,
         sum(t.rating - tm.g) / count(*) AS a0,
         sum(t.rating - tm.g) / (count(*) + CAST(4.3 AS DOUBLE)) AS a43
  FROM train t JOIN bridge b ON t.film_id = b.film_id JOIN tag_means tm ON tm.genre = b.genre
  GROUP BY t.user_id, b.genre),
train_rows AS (SELECT *, row_number() OVER () AS rid FROM train),
row_a AS (
  SELECT r.rid, avg(coalesce(ut.a0, 0)) AS a0, avg(coalesce(ut.a43, 0)) AS a43
  FROM train_rows r JOIN bridge b ON r.film_id = b.film_id
  LEFT JOIN ut ON ut.user_id = r.user_id AND ut.genre = b.genre
  GROUP BY r.rid),
resid AS (
  SELECT r.rid, r.user_id, r.film_id, r.rating, r.ts, ie.b0, ie.b23,
         coalesce(ra.a0, 0) AS a0, coalesce(ra.a43, 0) AS a43,
         mu.mu + ie.b0 + coalesce(ra.a0, 0) AS q0,
         mu.mu + ie.b23 + coalesce(ra.a43, 0) AS q1
  FROM train_rows r JOIN item_eff ie ON r.film_id = ie.film_id
  LEFT JOIN row_a ra ON ra.rid = r.rid, mu),
users AS (
  SELECT user_id, count(*) AS n, avg(rating) AS m,
         avg(CASE WHEN q0 > 5 OR q0 < 0.5 THEN 0.0 ELSE rating - q0 END) AS p0,
         avg(CASE WHEN q1 > 5 OR q1 < 0.5 THEN 0.0 ELSE rating - q1 END) AS p1,
         sum(CASE WHEN q0 > 5 OR q0 < 0.5 THEN 1 ELSE 0 END) AS g0,
         sum(CASE WHEN q1 > 5 OR q1 < 0.5 THEN 1 ELSE 0 END) AS g1
  FROM resid GROUP BY user_id)
"""

MODEL_CTES = TRAIN_CTE + "," + EFFECT_CTES

LINES_CTES = r"""
rl AS (SELECT file_name, line_no, line,
              string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM rating_lines),
rl2 AS (SELECT file_name, line_no, line, len(f) AS nf,
               regexp_replace(f[1], '^[ \t]+|[ \t]+$', '', 'g') AS f1,
               regexp_replace(f[2], '^[ \t]+|[ \t]+$', '', 'g') AS f2,
               regexp_replace(f[3], '^[ \t]+|[ \t]+$', '', 'g') AS f3,
               regexp_replace(f[4], '^[ \t]+|[ \t]+$', '', 'g') AS f4 FROM rl),
parsed AS (
  SELECT file_name, line_no, line, nf,
         CASE WHEN regexp_full_match(f1, '-?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f2, '-?[0-9]+') THEN TRY_CAST(f2 AS BIGINT) END AS film_id,
         CASE WHEN regexp_full_match(f3, '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(f4, '-?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts
  FROM rl2),
accepted AS (
  SELECT file_name, line_no, user_id, film_id, rating, ts FROM parsed
  WHERE nf = 4 AND user_id IS NOT NULL AND film_id IS NOT NULL AND ts IS NOT NULL
    AND rating >= 0.5 AND rating <= 5 AND rating * 2 = floor(rating * 2))
"""

def score_ctes(rows: str, keys: list[str]) -> str:
    """CTEs scoring table ``rows`` (unique in ``keys``) with the model CTEs;
    the last, ``scored``, has the terms, u_* and pred_* columns."""
    key_list = ", ".join(f"a.{k}" for k in keys)
    key_join = " AND ".join(f"la.{k} = a.{k}" for k in keys)
    return f"""
line_a AS (
  SELECT {key_list}, avg(coalesce(ut.a0, 0)) AS a0, avg(coalesce(ut.a43, 0)) AS a43
  FROM {rows} a JOIN bridge b ON a.film_id = b.film_id
  LEFT JOIN ut ON ut.user_id = a.user_id AND ut.genre = b.genre
  GROUP BY {key_list}),
terms AS (
  SELECT {key_list}, a.user_id, a.film_id, a.rating, mu.mu,
         coalesce(ie.b0, 0) AS b0, coalesce(ie.b23, 0) AS b23,
         coalesce(la.a0, 0) AS a0, coalesce(la.a43, 0) AS a43,
         coalesce(us.p0, 0) AS p0, coalesce(us.p1, 0) AS p1, us.m AS um,
         ie.film_id IS NOT NULL AS film_seen, us.user_id IS NOT NULL AS user_seen
  FROM {rows} a LEFT JOIN item_eff ie ON a.film_id = ie.film_id
  LEFT JOIN users us ON a.user_id = us.user_id
  LEFT JOIN line_a la ON {key_join}, mu),
raw_pred AS (
  SELECT *, mu AS u_a, mu + b0 AS u_b, coalesce(um, mu) AS u_c,
         mu + b0 + a0 + p0 AS u_1, mu + b23 + a0 + p0 AS u_2,
         mu + b23 + a43 + p0 AS u_3, mu + b23 + a43 + p1 AS u_4
  FROM terms),
scored AS (
  SELECT *, u_a AS pred_a, u_b AS pred_b, u_c AS pred_c,
         CASE WHEN u_1 > 5 THEN 5.0 WHEN u_1 < 0.5 THEN 0.5 ELSE u_1 END AS pred_1,
         CASE WHEN u_2 > 5 THEN 5.0 WHEN u_2 < 0.5 THEN 0.5 ELSE u_2 END AS pred_2,
         CASE WHEN u_3 > 5 THEN 5.0 WHEN u_3 < 0.5 THEN 0.5 ELSE u_3 END AS pred_3,
         CASE WHEN u_4 > 5 THEN 5.0 WHEN u_4 < 0.5 THEN 0.5 ELSE u_4 END AS pred_4
  FROM raw_pred)
"""


SCORED_CTES = MODEL_CTES + "," + LINES_CTES + "," + score_ctes("accepted", ["file_name", "line_no"])


def split_ctes(name: str, source: str, seed: int | str, fraction: float, partition: str = "",
               strata_from: str | None = None) -> str:
    """CTE ``name``: ``source`` rows with ``held``, the seeded stratified
    holdout. ``seed`` may be a SQL expression; ``partition`` adds grouping
    columns (for folds); strata come from ``strata_from`` (default source)."""
    base = strata_from or source
    part = f"{partition}, " if partition else ""
    seed_text = f"CAST({seed} AS VARCHAR)"
    return f"""
{name}_q AS (
  SELECT list_sort(list_distinct([quantile_cont(rating, 0.0), quantile_cont(rating, 0.25),
         quantile_cont(rating, 0.5), quantile_cont(rating, 0.75), quantile_cont(rating, 1.0)])) AS brk
  FROM {base}),
{name}_s AS (
  SELECT x.*, len(list_filter({name}_q.brk[2:], lambda v: v < x.rating)) AS stratum FROM {source} x, {name}_q),
{name}_r AS (
  SELECT *, row_number() OVER (PARTITION BY {part}stratum ORDER BY
              md5({seed_text} || ':' || CAST(user_id AS VARCHAR) || ':' || CAST(film_id AS VARCHAR)),
              user_id, film_id, ts NULLS FIRST, rating) AS rn,
         count(*) OVER (PARTITION BY {part}stratum) AS n_stratum
  FROM {name}_s),
{name} AS (
  SELECT * EXCLUDE (stratum, rn, n_stratum), rn <= ceil(n_stratum * CAST({fraction} AS DOUBLE)) AS held
  FROM {name}_r)"""


VALID_CTE = r"""
valid AS (
  SELECT user_id, film_id, rating, ts FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5
    AND rating * 2 = floor(rating * 2))
"""

THREE_WAY_CTES = VALID_CTE + "," + split_ctes("first_split", "valid", 1, 0.1) + r""",
kept_users AS (SELECT DISTINCT user_id FROM first_split WHERE NOT held),
kept_films AS (SELECT DISTINCT film_id FROM first_split WHERE NOT held),
sides AS (
  SELECT f.user_id, f.film_id, f.rating, f.ts,
         CASE WHEN f.held AND f.user_id IN (SELECT user_id FROM kept_users)
                   AND f.film_id IN (SELECT film_id FROM kept_films) THEN 'validation' ELSE 'dev' END AS side
  FROM first_split f),
dev AS (SELECT user_id, film_id, rating, ts FROM sides WHERE side = 'dev'),""" + split_ctes(
    "second_split", "dev", 99, 0.2) + r""",
labelled AS (
  SELECT user_id, film_id, rating, ts, CASE WHEN held THEN 'test' ELSE 'train' END AS split FROM second_split
  UNION ALL
  SELECT user_id, film_id, rating, ts, 'validation' FROM sides WHERE side = 'validation')
"""

# The model CTEs fitted on the train side of the three-way split.
SPLIT_MODEL_CTES = (THREE_WAY_CTES + r""",
train AS (SELECT user_id, film_id, rating, ts FROM labelled WHERE split = 'train'),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),""" + EFFECT_CTES)


def prediction_sql(column: str) -> str:
    """Reference SQL of one model's predictions on the accepted lines."""
    return ("WITH " + SCORED_CTES + f"SELECT file_name, line_no, user_id, film_id, rating, {column} AS prediction "
            "FROM scored")


def model_rmse_sql(ctes: str, table: str) -> str:
    """Seven rows (model, rmse, n_rows) over a table with pred_* columns."""
    parts = [f"SELECT '{m}' AS model, sqrt(avg(power(rating - pred_{m.lower()}, 2))) AS rmse, "
             f"count(*) AS n_rows FROM {table}" for m in ["A", "B", "C", "1", "2", "3", "4"]]
    return "WITH " + ctes + " " + " UNION ALL ".join(parts)
