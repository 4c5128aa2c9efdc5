"""Sums over all earlier rows of a key, without gathering a key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.session import materialize


def earlier_sums(rows: DataFrame, key: list[str], order: str, sums: dict[str, str]) -> DataFrame:
    """(key, order, new columns): for each column in ``sums`` its sum over the key's rows with
    a smaller ``order``, null without any, under the given new name.

    ``rows`` holds one row per key and order. They are cut into ranges of (key, order), so
    a key with many rows spans several. Each range is summed up on its own; only one
    total per key and range is then carried on to the later ranges. An empty ``key`` sums over all rows.
    """
    cut = materialize(rows.repartitionByRange(*key, order).withColumn("_part", F.spark_partition_id()), "earlier")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    over_parts = before(Window.partitionBy(*key).orderBy("_part"))
    carried = (cut.groupBy(*key, "_part").agg(*[F.sum(c).alias(c) for c in sums])
               .select(*key, "_part", *[F.sum(c).over(over_parts).alias(f"_{c}") for c in sums]))
    inside = before(Window.partitionBy(*key, "_part").orderBy(order))
    zero = F.lit(0)
    own = cut.select(*key, order, "_part", *[F.sum(c).over(inside).alias(c) for c in sums]).join(carried, [*key, "_part"])
    return own.select(*key, order, *[
        F.when(F.col(c).isNotNull() | F.col(f"_{c}").isNotNull(), F.coalesce(c, zero) + F.coalesce(f"_{c}", zero)).alias(new)
        for c, new in sums.items()])
