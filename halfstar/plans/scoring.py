"""Jobs that fit the model on all valid ratings and score new rating lines."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import rmse, split_tags
from halfstar.operators.model import ITEM_PENALTY, MODELS, TAG_PENALTY, AdditiveModel
from halfstar.operators.profiles import BANDS, activity_band_of, user_activity
from halfstar.plans.common import (MODEL_CTES, SCORED_CTES, films, labelled_rows, model_rmse_sql, new_rating_rows,
                                   prediction_sql, train_ratings)
from halfstar.session import input_fingerprint, materialize, reusable_folder, run_folder
from halfstar.sources.tables import table_path

LINE_COLUMNS = ["file_name", "line_no", "user_id", "film_id", "rating"]
# Changes whenever the model's definition changes, so a model saved by an
# earlier definition is never loaded.
MODEL_VERSION = "additive-v1"


def fitted_model(spark: SparkSession, data_dir: str, collapse_duplicates: bool = False) -> AdditiveModel:
    """The model fitted on all valid ratings of ``data_dir``.

    Its lookup tables are saved once per input files and settings in the
    shared folder; every scoring job on the same inputs loads the saved
    model, which gives the same predictions as a fresh fit.
    """
    key = input_fingerprint(spark, [table_path(data_dir, "ratings"), table_path(data_dir, "films")])
    settings = f"{key}|{ITEM_PENALTY}|{TAG_PENALTY}|{collapse_duplicates}|{MODEL_VERSION}"
    folder = reusable_folder(
        spark, "all-ratings-model", hashlib.sha256(settings.encode()).hexdigest()[:24],
        lambda out: AdditiveModel.fit(train_ratings(spark, data_dir), films(spark, data_dir),
                                      collapse_duplicates=collapse_duplicates).save(out))
    return AdditiveModel.load(spark, folder)


def _predict(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    m = fitted_model(spark, data_dir)
    return m.predict(new_rating_rows(spark, data_dir), model, LINE_COLUMNS)


def predict_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model A: every line predicted as the training mean."""
    return _predict(spark, data_dir, "A")


def predict_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model B: mean plus the raw film effect."""
    return _predict(spark, data_dir, "B")


def predict_user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model C: the user's training mean (the global mean for a new user)."""
    return _predict(spark, data_dir, "C")


def predict_unshrunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 1: raw film, user-genre and user residual effects, limited."""
    return _predict(spark, data_dir, "1")


def predict_item_shrunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 2: as model 1 with the film effect shrunk."""
    return _predict(spark, data_dir, "2")


def predict_both_shrunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 3: shrunk film and user-genre effects, raw user residual."""
    return _predict(spark, data_dir, "3")


def predict_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 4: shrunk effects and the user residual refitted on them."""
    return _predict(spark, data_dir, "4")


def predict_final_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model 4 where rows equal in user, film and rating count once, both in
    the residual fit and among the scored lines."""
    m = fitted_model(spark, data_dir, collapse_duplicates=True)
    rows = new_rating_rows(spark, data_dir).select("user_id", "film_id", "rating").distinct()
    return m.predict(rows, "4", ["user_id", "film_id", "rating"])


def explain_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each final prediction broken into its terms, one row per genre."""
    m = fitted_model(spark, data_dir)
    return m.explain(new_rating_rows(spark, data_dir), ["file_name", "line_no"])


def model_rmse_table(scored: DataFrame, spark: SparkSession) -> DataFrame:
    """Seven rows (model, rmse, n_rows) from rows scored by every model."""
    agg = scored.agg(F.count(F.lit(1)).alias("n_rows"),
                     *[rmse("rating", f"pred_{m}").alias(f"rmse_{m}") for m in MODELS])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(f"rmse_{m}").alias("rmse"), F.col("n_rows"))
        for m in MODELS])).alias("x")).select("x.*")
    return stacked.select("model", "rmse", F.col("n_rows").cast("bigint"))


def compare_models_on_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the seven models, fitted on all valid ratings, on the lines."""
    m = fitted_model(spark, data_dir)
    return model_rmse_table(m.score(new_rating_rows(spark, data_dir)), spark)


def clamp_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose final prediction was limited at the top or bottom."""
    m = fitted_model(spark, data_dir)
    scored = m.score(new_rating_rows(spark, data_dir))
    agg = scored.agg(F.sum((F.col("unclamped_4") > m.hi).cast("long")).alias("high"),
                     F.sum((F.col("unclamped_4") < m.lo).cast("long")).alias("low"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("side"), F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("n_rows"))
        for s in ("high", "low")])).alias("x")).select("x.*")


COLD_START_CASES = ["both_seen", "new_user", "new_film", "both_new"]


def cold_start_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and final-model error by whether user and film were seen."""
    m = fitted_model(spark, data_dir)
    scored = m.score(new_rating_rows(spark, data_dir))
    case = (F.when(F.col("_user_seen") & F.col("_film_seen"), F.lit("both_seen"))
            .when(F.col("_film_seen"), F.lit("new_user"))
            .when(F.col("_user_seen"), F.lit("new_film"))
            .otherwise(F.lit("both_new")))
    stats = (scored.withColumn("case", case).groupBy("case")
             .agg(F.count(F.lit(1)).alias("n_rows"), rmse("rating", "pred_4").alias("rmse")))
    return (labelled_rows(spark, COLD_START_CASES, "case").join(stats, "case", "left")
            .select("case", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "rmse"))


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model error per distinct catalogue genre of the rated film;
    lines whose film has no genres go to a null genre."""
    m = fitted_model(spark, data_dir)
    scored = m.predict(new_rating_rows(spark, data_dir), "4", ["film_id", "rating"])
    genres = films(spark, data_dir).select("film_id", F.array_distinct(split_tags("genres")).alias("g"))
    return (scored.join(genres, "film_id", "left")
            .select("rating", "prediction", F.explode_outer("g").alias("genre"))
            .groupBy("genre")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), rmse("rating", "prediction").alias("rmse")))


def rmse_by_activity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model error by the rater's training activity band."""
    train = train_ratings(spark, data_dir)
    scored = fitted_model(spark, data_dir).predict(new_rating_rows(spark, data_dir), "4", ["user_id", "rating"])
    # read for the quartiles and for the bands
    activity = materialize(user_activity(train).select("user_id", "c"), "activity")
    bands = activity_band_of(activity).select("user_id", "band")
    labels = BANDS + ["Unseen"]
    stats = (scored.join(bands, "user_id", "left")
             .withColumn("band", F.coalesce("band", F.lit("Unseen")))
             .groupBy("band")
             .agg(F.count(F.lit(1)).alias("n_rows"), rmse("rating", "prediction").alias("rmse")))
    return (labelled_rows(spark, labels, "band").join(stats, "band", "left")
            .select("band", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "rmse"))


def fit_final_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit model 4 on all valid ratings, write its lookup tables and
    parameters, and return the reloaded model as one long table."""
    m = AdditiveModel.fit(train_ratings(spark, data_dir), films(spark, data_dir))
    reloaded = m.save(out_dir or run_folder(spark, "final-model"))
    return reloaded.lookup_table()


PREDICT_GLOBAL_MEAN_SQL = prediction_sql("pred_a")
PREDICT_ITEM_MEAN_SQL = prediction_sql("pred_b")
PREDICT_USER_MEAN_SQL = prediction_sql("pred_c")
PREDICT_UNSHRUNK_SQL = prediction_sql("pred_1")
PREDICT_ITEM_SHRUNK_SQL = prediction_sql("pred_2")
PREDICT_BOTH_SHRUNK_SQL = prediction_sql("pred_3")
PREDICT_FINAL_SQL = prediction_sql("pred_4")

COMPARE_MODELS_ON_LINES_SQL = model_rmse_sql(SCORED_CTES, "scored")

CLAMP_COUNTS_SQL = ("WITH " + SCORED_CTES + """
SELECT 'high' AS side, count(*) FILTER (WHERE u_4 > 5) AS n_rows FROM scored
UNION ALL SELECT 'low', count(*) FILTER (WHERE u_4 < 0.5) FROM scored""")

COLD_START_BREAKDOWN_SQL = ("WITH " + SCORED_CTES + """,
cases AS (SELECT * FROM (VALUES ('both_seen'), ('new_user'), ('new_film'), ('both_new')) v(case_name)),
labelled AS (SELECT CASE WHEN user_seen AND film_seen THEN 'both_seen' WHEN film_seen THEN 'new_user'
                         WHEN user_seen THEN 'new_film' ELSE 'both_new' END AS case_name, rating, pred_4
             FROM scored)
SELECT c.case_name AS "case", count(l.rating) AS n_rows, sqrt(avg(power(l.rating - l.pred_4, 2))) AS rmse
FROM cases c LEFT JOIN labelled l ON l.case_name = c.case_name GROUP BY c.case_name""")

RMSE_BY_GENRE_SQL = ("WITH " + SCORED_CTES + """,
dg AS (SELECT DISTINCT film_id, genre FROM film_tags),
x AS (SELECT s.rating, s.pred_4, dg.genre FROM scored s LEFT JOIN dg ON dg.film_id = s.film_id)
SELECT genre, count(*) AS n_rows, sqrt(avg(power(rating - pred_4, 2))) AS rmse FROM x GROUP BY genre""")

RMSE_BY_ACTIVITY_BAND_SQL = ("WITH " + SCORED_CTES + """,
act AS (SELECT user_id, count(*) AS c FROM train GROUP BY user_id),
qs AS (SELECT quantile_cont(c, 0.25) AS q1, quantile_cont(c, 0.5) AS q2, quantile_cont(c, 0.75) AS q3 FROM act),
band AS (SELECT user_id, CASE WHEN c <= q1 THEN 'Low' WHEN c <= q2 THEN 'Medium' WHEN c <= q3 THEN 'High'
                              ELSE 'Very High' END AS band FROM act, qs),
bands AS (SELECT * FROM (VALUES ('Low'), ('Medium'), ('High'), ('Very High'), ('Unseen')) v(band)),
x AS (SELECT coalesce(b.band, 'Unseen') AS band, s.rating, s.pred_4 FROM scored s LEFT JOIN band b ON b.user_id = s.user_id)
SELECT bs.band, count(x.rating) AS n_rows, sqrt(avg(power(x.rating - x.pred_4, 2))) AS rmse
FROM bands bs LEFT JOIN x ON x.band = bs.band GROUP BY bs.band""")

EXPLAIN_PREDICTION_SQL = ("WITH " + SCORED_CTES + """
SELECT s.file_name, s.line_no, CAST(b.pos AS INTEGER) AS pos, b.genre, s.mu, s.b23 AS item_effect,
       CASE WHEN b.genre IS NULL THEN NULL ELSE coalesce(ut.a43, 0) END AS genre_effect,
       s.a43 AS tag_effect, s.p1 AS user_effect, s.pred_4 AS prediction
FROM scored s LEFT JOIN bridge b ON b.film_id = s.film_id
LEFT JOIN ut ON ut.user_id = s.user_id AND ut.genre = b.genre""")

FIT_FINAL_MODEL_SQL = ("WITH " + MODEL_CTES + """
SELECT 'mu' AS kind, CAST(NULL AS BIGINT) AS user_id, CAST(NULL AS BIGINT) AS film_id, CAST(NULL AS INTEGER) AS pos,
       CAST(NULL AS VARCHAR) AS genre, mu AS value FROM mu
UNION ALL SELECT 'item', NULL, film_id, NULL, NULL, b23 FROM item_eff
UNION ALL SELECT 'item_tag', NULL, film_id, CAST(pos AS INTEGER), genre, NULL FROM bridge
UNION ALL SELECT 'user_tag', user_id, NULL, NULL, genre, a43 FROM ut
UNION ALL SELECT 'user', user_id, NULL, NULL, NULL, p1 FROM users""")

PREDICT_FINAL_COLLAPSED_SQL = ("WITH " + SCORED_CTES + """,
uc AS (SELECT user_id, avg(CASE WHEN q1 > 5 OR q1 < 0.5 THEN 0.0 ELSE rating - q1 END) AS p1c
       FROM (SELECT DISTINCT user_id, film_id, rating, q1 FROM resid) GROUP BY user_id),
d AS (SELECT DISTINCT user_id, film_id, rating, mu, b23, a43 FROM scored),
x AS (SELECT d.user_id, d.film_id, d.rating, d.mu + d.b23 + d.a43 + coalesce(uc.p1c, 0) AS u
      FROM d LEFT JOIN uc ON uc.user_id = d.user_id)
SELECT user_id, film_id, rating, CASE WHEN u > 5 THEN 5.0 WHEN u < 0.5 THEN 0.5 ELSE u END AS prediction FROM x""")


def top_n_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each training user, the ``n`` unrated films with the highest
    final-model prediction (ties to the smaller film id)."""
    from halfstar.operators.recommend import top_n
    return top_n(fitted_model(spark, data_dir), train_ratings(spark, data_dir), n)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the rated films are among any user's ten recommendations; one row.
    Without any valid rating there is no film, no recommendation and no share."""
    schema = "n_films long, n_recommended long, share double"
    n_films = train_ratings(spark, data_dir).agg(F.count_distinct("film_id")).first()[0]
    if not n_films:
        return spark.createDataFrame([(0, 0, None)], schema)
    shown = top_n_recommendations(spark, data_dir).agg(F.count_distinct("film_id").alias("n_recommended"))
    return shown.select(F.lit(n_films).cast("long").alias("n_films"), "n_recommended", (F.col("n_recommended") / n_films).alias("share"))


TOP_N_RECOMMENDATIONS_SQL = ("WITH " + MODEL_CTES + """,
rated AS (SELECT DISTINCT user_id, film_id FROM train),
pairs AS (SELECT u.user_id, i.film_id FROM users u CROSS JOIN item_eff i
          WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = u.user_id AND r.film_id = i.film_id)),
pa AS (SELECT p.user_id, p.film_id, avg(coalesce(ut.a43, 0)) AS a43
       FROM pairs p JOIN bridge b ON b.film_id = p.film_id
       LEFT JOIN ut ON ut.user_id = p.user_id AND ut.genre = b.genre GROUP BY p.user_id, p.film_id),
s AS (SELECT p.user_id, p.film_id, mu.mu + ie.b23 + coalesce(pa.a43, 0) + us.p1 AS u
      FROM pairs p JOIN item_eff ie ON ie.film_id = p.film_id JOIN users us ON us.user_id = p.user_id
      LEFT JOIN pa ON pa.user_id = p.user_id AND pa.film_id = p.film_id, mu),
c AS (SELECT user_id, film_id, CASE WHEN u > 5 THEN 5.0 WHEN u < 0.5 THEN 0.5 ELSE u END AS prediction FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, film_id) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, film_id, prediction FROM r WHERE rank <= 10""")
