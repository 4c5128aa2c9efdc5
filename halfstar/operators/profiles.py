"""Activity profiles of users and films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 1.0]
BANDS = ["Low", "Medium", "High", "Very High"]


def user_activity(train: DataFrame) -> DataFrame:
    """(user_id, c, m): number and mean of each user's ratings."""
    return train.groupBy("user_id").agg(F.count(F.lit(1)).alias("c"), F.avg("rating").alias("m"))


def item_activity(train: DataFrame) -> DataFrame:
    return train.groupBy("film_id").agg(F.count(F.lit(1)).alias("c"))


def exact_quantiles(counts: DataFrame, column: str = "c",
                    probabilities: list[float] = PROBABILITIES) -> DataFrame:
    """(probability, value): type-7 quantiles, i.e. linear interpolation at
    position 1 + p(n - 1). Spark's exact percentile keeps one counter per
    distinct value, and activity counts have few distinct values."""
    q = counts.agg(F.percentile(column, probabilities).alias("q"))
    return q.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("probability"),
        F.col("value").cast("double"))


def approx_quantiles(counts: DataFrame, column: str = "c", accuracy: int = 10_000,
                     probabilities: list[float] = PROBABILITIES) -> DataFrame:
    """(probability, value) from a mergeable quantile sketch, with rank error
    at most n / accuracy; the ends are the exact minimum and maximum."""
    inner = [p for p in probabilities if 0.0 < p < 1.0]
    agg = counts.agg(F.min(column).alias("lo"), F.max(column).alias("hi"),
                     F.percentile_approx(column, inner, accuracy).alias("mid"))
    values = []
    for p in probabilities:
        if p == 0.0:
            values.append(F.col("lo").cast("double"))
        elif p == 1.0:
            values.append(F.col("hi").cast("double"))
        else:
            values.append(F.element_at("mid", inner.index(p) + 1).cast("double"))
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(float(p)).alias("probability"), v.alias("value"))
        for p, v in zip(probabilities, values)])).alias("x")).select("x.*")


def activity_histogram(activity: DataFrame, width: int = 20, upper: int = 4000) -> DataFrame:
    """Users per right-closed bin of width ``width`` centred on multiples of
    the width; users above ``upper`` are left out."""
    half = width // 2
    return (activity.where(F.col("c") <= upper)
            .groupBy((F.ceil((F.col("c") - half) / width) * width).cast("bigint").alias("bin_centre"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_users")))


def activity_quartiles(activity: DataFrame) -> list[float] | None:
    """Q1, Q2, Q3 of ratings per user; three numbers."""
    row = activity.agg(F.percentile("c", [0.25, 0.5, 0.75]).alias("q")).first()
    return None if row["q"] is None else [float(v) for v in row["q"]]


def activity_band_of(activity: DataFrame, quartiles: list[float] | None = None) -> DataFrame:
    """Activity with a ``band`` cut at the quartiles by value, ties together:
    Low c <= Q1 < Medium <= Q2 < High <= Q3 < Very High."""
    q = quartiles if quartiles is not None else activity_quartiles(activity)
    if q is None:
        return activity.withColumn("band", F.lit(None).cast("string"))
    c = F.col("c")
    band = (F.when(c <= q[0], F.lit("Low")).when(c <= q[1], F.lit("Medium"))
            .when(c <= q[2], F.lit("High")).otherwise(F.lit("Very High")))
    return activity.withColumn("band", band)


def approx_distinct_per_key(rows: DataFrame, key: str, value: str, log_entries: int = 14) -> DataFrame:
    """(key, n): distinct ``value`` per ``key``, from one theta sketch per key.

    A sketch keeps up to 2^log_entries hashes: it is exact for keys with fewer
    values and within about one percent beyond. Partial sketches merge on the
    way, so a hot key sends one sketch per task."""
    return rows.groupBy(key).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(value, log_entries)).cast("bigint").alias("n"))
