"""How sure each model's gain over its predecessor is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators.model import MODELS, AdditiveModel
from halfstar.operators.resample import drawn_sums
from halfstar.plans.common import films
from halfstar.plans.splitting import three_way_split
from halfstar.session import materialize

BASE_MODEL = {"B": "A", "C": "A", "1": "B", "2": "1", "3": "2", "4": "3"}


def gain_table(scored: DataFrame) -> DataFrame:
    """(model, base_model, gain, low, high) of scored rows: by how much a model's error is
    below its base model's, and between which values that lies in 95% of all draws of users."""
    squares = [F.sum((F.col("rating") - F.col(f"pred_{m}")) ** 2).alias(f"error_{m}") for m in MODELS]
    errors = [f"error_{m}" for m in MODELS]
    users = materialize(scored.groupBy("user_id").agg(*squares), "user-errors")

    def gains(sums: DataFrame) -> DataFrame:
        rows = [F.struct(F.lit(m).alias("model"), F.lit(b).alias("base_model"),
                         (1 - F.sqrt(F.try_divide(f"error_{m}", f"error_{b}"))).alias("gain")) for m, b in BASE_MODEL.items()]
        return sums.select(F.inline(F.array(*rows)))
    whole = gains(users.agg(*[F.sum(e).alias(e) for e in errors]))
    spread = gains(drawn_sums(users, errors)).groupBy("model").agg(
        F.percentile("gain", F.lit(0.025)).alias("low"), F.percentile("gain", F.lit(0.975)).alias("high"))
    return whole.join(spread, "model").select("model", "base_model", "gain", "low", "high")


def gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's gain on the test rows, with a 95% interval over users."""
    labelled = three_way_split(spark, data_dir)
    model = AdditiveModel.fit(labelled.where("split = 'train'"), films(spark, data_dir))
    return gain_table(model.score(labelled.where("split = 'test'").select("user_id", "film_id", "rating")))
