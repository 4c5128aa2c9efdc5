"""The additive rating model: fit, score, explain, save and load.

prediction = clamp(mu + b(i; Li) + A(u, i; Lt) + p(u; Li, Lt))

* mu        mean training rating
* b(i; L)   sum(r - mu) / (n + L) over film i's ratings
* g(t)      mean rating over ratings of films with genre t, per occurrence
* a(u,t; L) sum(r - g(t)) / (n + L) over user u's ratings of films with t
* A(u,i; L) mean of a(u, t; L) over film i's genre occurrences, 0 for a
            pair the user never rated and 0 for a film without genres
* p(u; ..)  mean over u's ratings of r - q, where q = mu + b + A, counting 0
            for a row whose q lies outside the rating scale

Everything comes from sums and counts per film, per genre and per (user,
genre), so raw (penalty 0) and shrunk effects share one aggregate. The
residual needs a second pass over the ratings, because its guard is per row.
The model keeps distributed tables: films (effects and genre array) and users
(mean, residuals, and a map genre -> effect, at most one entry per genre).
Scoring is two left joins and array arithmetic, with no fan-out per genre.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.columns import (HIGH, LOW, clamp, guard_side, guarded_residual, shrunk)
from halfstar.operators.skew import (
    ROWS_PER_TASK, gather_by_key, hot_from_counts, hot_keys, join_splitting_hot_keys, may_have_hot_keys,
)
from halfstar.operators.tags import items_with_tags, tag_sums_from_items, tags_with_means
from halfstar.session import materialize

ITEM_PENALTY = 2.3
TAG_PENALTY = 4.3
# A catalogue of up to this many films (about 130 bytes each) is broadcast to the ratings.
BROADCAST_FILMS = 1_000_000

# Labels of the seven models that ``AdditiveModel.score`` predicts:
# A mu; B mu + b(i;0); C the user's mean;
# 1 mu + b(i;0) + A(u,i;0) + p(u;0,0);   2 as 1 with b(i;Li);
# 3 as 2 with A(u,i;Lt);                 4 as 3 with p(u;Li,Lt).
# Models 1 to 4 are limited to the rating scale.
MODELS = ["A", "B", "C", "1", "2", "3", "4"]
# A(u,i;0) is made of a user's raw effects per genre, A(u,i;Lt) of the shrunk ones.
GENRE_EFFECTS = ("raw_effect", "effect")


def mean_tag_effect(tags: str | Column, effects: str | Column, field: str) -> Column:
    """A(u, i): mean over the film's genre occurrences of the user's effect
    for that genre (``field`` of the map value), 0 when absent."""
    t = F.col(tags) if isinstance(tags, str) else tags
    m = F.col(effects) if isinstance(effects, str) else effects
    total = F.aggregate(t, F.lit(0.0), lambda acc, g: acc + F.coalesce(
        F.try_element_at(m, g).getField(field), F.lit(0.0)))
    return F.when(t.isNull() | (F.size(t) == 0), F.lit(0.0)).otherwise(total / F.size(t))


def train_totals(train: DataFrame) -> tuple[float, int]:
    """(mu, n) of the training ratings; one small aggregate."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no training ratings")
    return float(row["s"]) / n, n


def check_train(train: DataFrame) -> DataFrame:
    """Training rows must have keys and a usable rating; a null would make
    every sum silently skip it."""
    bad = (F.col("user_id").isNull() | F.col("film_id").isNull() | F.col("rating").isNull()
           | F.isnan("rating"))
    return train.withColumn("rating", F.when(bad, F.raise_error(F.lit(
        "training rows need user_id, film_id and a non-null, non-NaN rating"))).otherwise(F.col("rating")))


@dataclass
class ModelParts:
    """The lazy building blocks of a fit, shared by the model and by the
    reports that show its intermediate tables."""
    mu: float
    n_train: int
    item_penalty: float
    tag_penalty: float
    train: DataFrame        # user_id, film_id, rating, ts; each user's rows in one task
    hot_users: DataFrame | None  # users with too many rows for one task; then rows stay where they are
    items: DataFrame        # film_id, n_ratings, sum_rating, tags, raw_effect, effect
    tag_means: DataFrame    # genre, n_ratings, sum_rating, mean_rating
    user_tags: DataFrame    # user_id, genre, n_ratings, sum_rating, tag_mean, raw_effect, effect
    user_maps: DataFrame    # user_id, tag_effects map<genre, struct<raw_effect, effect>>
    tagged_train: DataFrame  # train rows with tags, b_raw, b


def fit_parts(train: DataFrame, films: DataFrame, item_penalty: float = ITEM_PENALTY,
              tag_penalty: float = TAG_PENALTY, rows_per_task: int = ROWS_PER_TASK,
              in_buckets: bool = False) -> ModelParts:
    """The parts of a fit. The sums per film are written to the shared folder; the rest is lazy.
    ``in_buckets`` says that ``train`` is read from buckets of users."""
    if "ts" not in train.columns:
        train = train.withColumn("ts", F.lit(None).cast("bigint"))
    t = check_train(train.select("user_id", "film_id", "rating", "ts"))
    # One pass over the ratings; the totals, the genre means and the hot films all come from these sums.
    sums = materialize(items_with_tags(t, films), "film-sums")
    totals = sums.agg(F.sum("n_ratings").alias("n"), F.sum("sum_rating").alias("s"),
                      F.count(F.lit(1)).alias("films")).first()
    if not totals["n"]:
        raise ValueError("no training ratings")
    n = int(totals["n"])
    mu = float(totals["s"]) / n
    items = (sums
             .withColumn("raw_effect", shrunk("sum_rating", "n_ratings", mu, 0.0))
             .withColumn("effect", shrunk("sum_rating", "n_ratings", mu, item_penalty)))
    means = tag_sums_from_items(items)
    hot_films = hot_from_counts(sums, ["film_id"], "n_ratings", rows_per_task)
    # All that follows is per user. So the ratings are shuffled by user once, while they are still narrow.
    # No key is null any more: the sums above read every row. Said here for all uses, else
    # Spark adds it to some of them, takes these for other rows and shuffles the ratings again.
    t = t.where("user_id IS NOT NULL AND film_id IS NOT NULL")
    hot_users = None
    if n > rows_per_task and may_have_hot_keys(t, ["user_id"], rows_per_task):
        hot_users = hot_keys(t, ["user_id"], rows_per_task)
    if hot_users is not None and hot_users.isEmpty():
        hot_users = None
    gather = (lambda rows: gather_by_key(rows, "user_id", n)) if hot_users is None else (lambda rows: rows)
    by_user = t if in_buckets else gather(t)

    def with_films(film_columns: DataFrame) -> DataFrame:
        if totals["films"] <= BROADCAST_FILMS:
            return by_user.join(F.broadcast(film_columns), "film_id")
        return gather(join_splitting_hot_keys(t, film_columns, ["film_id"], "inner", ["user_id", "rating", "ts"],
                                              rows_per_task, hot_films))

    tagged = with_films(items.select("film_id", "tags", F.col("raw_effect").alias("b_raw"), F.col("effect").alias("b")))
    user_tags = (with_films(tags_with_means(items, means))
                 .select("user_id", "rating", F.explode("tag_means").alias("_tag"))
                 .groupBy("user_id", F.col("_tag.genre").alias("genre"))
                 .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"),
                      F.max("_tag.mean_rating").alias("tag_mean"))
                 .withColumn("raw_effect", shrunk("sum_rating", "n_ratings", "tag_mean", 0.0))
                 .withColumn("effect", shrunk("sum_rating", "n_ratings", "tag_mean", tag_penalty)))
    user_maps = (user_tags.groupBy("user_id")
                 .agg(F.map_from_entries(F.collect_list(F.struct(
                     "genre", F.struct("raw_effect", "effect")))).alias("tag_effects")))
    return ModelParts(mu, n, item_penalty, tag_penalty, by_user, hot_users, items, means, user_tags, user_maps, tagged)


def residual_rows(parts: ModelParts, collapse_duplicates: bool = False,
                  rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Training rows with both partial predictions: q_raw = mu + b(i;0) +
    A(u,i;0) and q = mu + b(i;Li) + A(u,i;Lt). With ``collapse_duplicates``
    rows equal in user, film and rating count once."""
    base, salt = parts.tagged_train, ["film_id", "rating", "ts"]
    if collapse_duplicates:
        # which ts is left is arbitrary, so it must not pick a row's task
        base, salt = base.dropDuplicates(["user_id", "film_id", "rating"]), ["film_id", "rating"]
    mu = F.lit(parts.mu)
    if parts.hot_users is None:
        met = base.join(parts.user_maps, "user_id", "left")
    else:
        met = join_splitting_hot_keys(base, parts.user_maps, ["user_id"], "left", salt, rows_per_task, parts.hot_users)
    return (met
            .withColumn("a_raw", mean_tag_effect("tags", "tag_effects", "raw_effect"))
            .withColumn("a", mean_tag_effect("tags", "tag_effects", "effect"))
            .withColumn("q_raw", mu + F.col("b_raw") + F.col("a_raw"))
            .withColumn("q", mu + F.col("b") + F.col("a")))


def user_table(parts: ModelParts, collapse_duplicates: bool = False,
               rows_per_task: int = ROWS_PER_TASK, lo: float = LOW, hi: float = HIGH) -> DataFrame:
    """Per training user: count and mean rating, raw and fitted residuals,
    guarded-row counts and the genre-effect map."""
    if parts.hot_users is not None:
        parts = replace(parts, user_maps=materialize(parts.user_maps, "user-genre-maps"))
    rows = residual_rows(parts, collapse_duplicates, rows_per_task)
    out_raw = (F.col("q_raw") > hi) | (F.col("q_raw") < lo)
    out = (F.col("q") > hi) | (F.col("q") < lo)
    resid = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("rating").alias("sum_rows"),
        F.avg(guarded_residual("rating", "q_raw", lo, hi)).alias("residual_raw"),
        F.avg(guarded_residual("rating", "q", lo, hi)).alias("residual"),
        F.sum(out_raw.cast("long")).alias("n_guarded_raw"),
        F.sum(out.cast("long")).alias("n_guarded"),
        F.first("tag_effects").alias("tag_effects"))
    if collapse_duplicates:
        counts = parts.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                                    F.sum("rating").alias("sum_rating"))
        resid = resid.join(counts, "user_id")
    else:
        resid = resid.withColumnRenamed("n_rows", "n_ratings").withColumnRenamed("sum_rows", "sum_rating")
    return (resid
            .select("user_id", F.col("n_ratings").cast("bigint"), "sum_rating",
                    (F.col("sum_rating") / F.col("n_ratings")).alias("mean_rating"),
                    "residual_raw", "residual", "n_guarded_raw", "n_guarded", "tag_effects"))


class AdditiveModel:
    """A fitted model: a scalar and two distributed lookup tables."""

    def __init__(self, mu: float, n_train: int, items: DataFrame, users: DataFrame,
                 item_penalty: float = ITEM_PENALTY, tag_penalty: float = TAG_PENALTY,
                 lo: float = LOW, hi: float = HIGH, tag_means: DataFrame | None = None,
                 user_tags: DataFrame | None = None):
        self.mu = mu
        self.n_train = n_train
        self.items = items
        self.users = users
        self.item_penalty = item_penalty
        self.tag_penalty = tag_penalty
        self.lo = lo
        self.hi = hi
        self.tag_means = tag_means
        self.user_tags = user_tags

    @cached_property
    def few_films(self) -> bool:
        """Whether the table of films can be broadcast."""
        return self.items.count() <= BROADCAST_FILMS

    # ------------------------------------------------------------------ fit
    @classmethod
    def fit(cls, train: DataFrame, films: DataFrame, item_penalty: float = ITEM_PENALTY,
            tag_penalty: float = TAG_PENALTY, collapse_duplicates: bool = False,
            lo: float = LOW, hi: float = HIGH, rows_per_task: int = ROWS_PER_TASK,
            in_buckets: bool = False) -> "AdditiveModel":
        """Fit on training rows (user_id, film_id, rating[, ts]) and the
        catalogue (film_id, genres). The sums per film and the users' genre
        effects are written now; the tables stay lazy until used or saved.
        With ``in_buckets`` the rows come from a table in buckets of users and
        are not shuffled."""
        parts = fit_parts(train, films, item_penalty, tag_penalty, rows_per_task, in_buckets)
        users = user_table(parts, collapse_duplicates, rows_per_task, lo, hi)
        items = parts.items.select("film_id", F.col("n_ratings").cast("bigint"), "sum_rating",
                                   "raw_effect", "effect", "tags")
        return cls(parts.mu, parts.n_train, items, users, item_penalty, tag_penalty, lo, hi,
                   parts.tag_means, parts.user_tags)

    # -------------------------------------------------------------- scoring
    def score(self, rows: DataFrame, genre_effects: tuple[str, ...] = GENRE_EFFECTS) -> DataFrame:
        """Add the terms of every model and the seven predictions
        ``pred_A`` ... ``pred_4`` to rows carrying user_id and film_id.
        Missing effects are 0; the row count is unchanged. A caller that reads
        only predictions from raw or only from shrunk genre effects names these
        in ``genre_effects``: the others are then not shuffled, and predictions
        that need them are of no use."""
        items = self.items.select("film_id", F.col("raw_effect").alias("_b_raw"),
                                  F.col("effect").alias("_b"), F.col("tags").alias("_tags"))
        users = self.users.select("user_id", F.col("mean_rating").alias("_user_mean"),
                                  F.col("residual_raw").alias("_p_raw"), F.col("residual").alias("_p"),
                                  self._kept_effects(genre_effects).alias("_tag_effects"))
        mu = F.lit(self.mu)
        # rows are shuffled by user while they are narrow, if films need no shuffle
        met = (rows.join(users, "user_id", "left").join(F.broadcast(items), "film_id", "left") if self.few_films
               else rows.join(items, "film_id", "left").join(users, "user_id", "left"))
        x = (met
             .withColumn("_film_seen", F.col("_b").isNotNull())
             .withColumn("_user_seen", F.col("_user_mean").isNotNull())
             .withColumn("_b_raw", F.coalesce("_b_raw", F.lit(0.0)))
             .withColumn("_b", F.coalesce("_b", F.lit(0.0)))
             .withColumn("_p_raw", F.coalesce("_p_raw", F.lit(0.0)))
             .withColumn("_p", F.coalesce("_p", F.lit(0.0)))
             .withColumn("_a_raw", mean_tag_effect("_tags", "_tag_effects", "raw_effect"))
             .withColumn("_a", mean_tag_effect("_tags", "_tag_effects", "effect")))
        lo, hi = self.lo, self.hi
        return x.withColumns({
            "pred_A": mu,
            "pred_B": mu + F.col("_b_raw"),
            "pred_C": F.coalesce(F.col("_user_mean"), mu),
            "unclamped_1": mu + F.col("_b_raw") + F.col("_a_raw") + F.col("_p_raw"),
            "unclamped_2": mu + F.col("_b") + F.col("_a_raw") + F.col("_p_raw"),
            "unclamped_3": mu + F.col("_b") + F.col("_a") + F.col("_p_raw"),
            "unclamped_4": mu + F.col("_b") + F.col("_a") + F.col("_p"),
        }).withColumns({
            "pred_1": clamp("unclamped_1", lo, hi),
            "pred_2": clamp("unclamped_2", lo, hi),
            "pred_3": clamp("unclamped_3", lo, hi),
            "pred_4": clamp("unclamped_4", lo, hi),
        })

    @staticmethod
    def _kept_effects(kept: tuple[str, ...]) -> Column:
        """The users' genre effects, null where they are not in ``kept``."""
        if set(kept) == set(GENRE_EFFECTS):
            return F.col("tag_effects")
        return F.transform_values("tag_effects", lambda _, e: F.struct(*[
            (e.getField(f) if f in kept else F.lit(None).cast("double")).alias(f) for f in GENRE_EFFECTS]))

    def predict(self, rows: DataFrame, model: str = "4", keep: list[str] | None = None) -> DataFrame:
        """Rows with one model's ``prediction``. The three simplest models join
        only the table they need, if any."""
        keep = keep if keep is not None else rows.columns
        mu = F.lit(self.mu)
        if model == "A":
            return rows.select(*keep, mu.alias("prediction"))
        if model == "B":
            effects = self.items.select("film_id", F.col("raw_effect").alias("_effect"))
            return rows.join(effects, "film_id", "left").select(
                *keep, (mu + F.coalesce("_effect", F.lit(0.0))).alias("prediction"))
        if model == "C":
            means = self.users.select("user_id", F.col("mean_rating").alias("_mean"))
            return rows.join(means, "user_id", "left").select(*keep, F.coalesce("_mean", mu).alias("prediction"))
        effects = ("raw_effect",) if model in ("1", "2") else ("effect",)
        return self.score(rows, effects).select(*keep, F.col(f"pred_{model}").alias("prediction"))

    def explain(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """One row per scored row and genre occurrence of its film (as known
        to the model) with the terms of the final prediction; a film without
        genres gives one row with null pos and genre."""
        scored = self.score(rows)
        x = scored.select(*keep, "_tags", "_tag_effects", "_b", "_a", "_p", "pred_4",
                          F.posexplode_outer("_tags").alias("_pos0", "genre"))
        genre_effect = F.when(F.col("genre").isNull(), F.lit(None).cast("double")).otherwise(
            F.coalesce(F.try_element_at(F.col("_tag_effects"), F.col("genre")).getField("effect"),
                       F.lit(0.0)))
        return x.select(*keep, (F.col("_pos0") + 1).cast("int").alias("pos"), "genre",
                        F.lit(self.mu).alias("mu"), F.col("_b").alias("item_effect"),
                        genre_effect.alias("genre_effect"), F.col("_a").alias("tag_effect"),
                        F.col("_p").alias("user_effect"), F.col("pred_4").alias("prediction"))

    # ------------------------------------------------------------ save/load
    def save(self, folder: str) -> "AdditiveModel":
        """Write the lookup tables and parameters; return the model reloaded
        from them, so later plans start from the written tables."""
        spark = self.items.sparkSession
        self.items.write.mode("overwrite").parquet(f"{folder}/items")
        self.users.write.mode("overwrite").parquet(f"{folder}/users")
        params = {"mu": self.mu, "n_train": self.n_train, "item_penalty": self.item_penalty,
                  "tag_penalty": self.tag_penalty, "lo": self.lo, "hi": self.hi}
        spark.createDataFrame([(json.dumps(params),)], "params string").coalesce(1) \
            .write.mode("overwrite").text(f"{folder}/params")
        return AdditiveModel.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AdditiveModel":
        params = json.loads(spark.read.text(f"{folder}/params").first()[0])
        return cls(params["mu"], params["n_train"], spark.read.parquet(f"{folder}/items"),
                   spark.read.parquet(f"{folder}/users"), params["item_penalty"],
                   params["tag_penalty"], params["lo"], params["hi"])

    def lookup_table(self) -> DataFrame:
        """The model as one long table: kind 'mu', 'item', 'item_tag',
        'user_tag' and 'user' entries."""
        spark = self.items.sparkSession
        null_l, null_i, null_s, null_d = (F.lit(None).cast(t) for t in ("bigint", "int", "string", "double"))
        cols = ["kind", "user_id", "film_id", "pos", "genre", "value"]
        mu = spark.range(1).select(F.lit("mu").alias("kind"), null_l.alias("user_id"), null_l.alias("film_id"),
                                   null_i.alias("pos"), null_s.alias("genre"), F.lit(self.mu).alias("value"))
        items = self.items.select(F.lit("item").alias("kind"), null_l.alias("user_id"), "film_id",
                                  null_i.alias("pos"), null_s.alias("genre"), F.col("effect").alias("value"))
        item_tags = (self.items.select("film_id", F.posexplode("tags").alias("_p", "genre"))
                     .select(F.lit("item_tag").alias("kind"), null_l.alias("user_id"), "film_id",
                             (F.col("_p") + 1).cast("int").alias("pos"), "genre", null_d.alias("value")))
        user_tags = (self.users.select("user_id", F.explode("tag_effects").alias("genre", "_e"))
                     .select(F.lit("user_tag").alias("kind"), "user_id", null_l.alias("film_id"),
                             null_i.alias("pos"), "genre", F.col("_e.effect").alias("value")))
        users = self.users.select(F.lit("user").alias("kind"), "user_id", null_l.alias("film_id"),
                                  null_i.alias("pos"), null_s.alias("genre"), F.col("residual").alias("value"))
        return mu.unionByName(items).unionByName(item_tags).unionByName(user_tags).unionByName(users).select(*cols)


__all__ = ["AdditiveModel", "ModelParts", "fit_parts", "residual_rows", "user_table",
           "mean_tag_effect", "train_totals", "guard_side", "MODELS", "ITEM_PENALTY", "TAG_PENALTY"]
