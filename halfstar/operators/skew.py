"""Equi-joins that stay balanced when a few keys carry most rows.

A film can hold a tenth or more of all ratings, and a single user can hold
thousands. A plain shuffle join sends every row of such a key to one task.
Here the keys holding more than ``rows_per_task`` rows are found with one
partial aggregate. A table of ``total`` rows has fewer than ``total /
rows_per_task`` of them, about 30 MB for three trillion rows, so that list can be
broadcast. The big side's rows of a hot key
are spread over several sub-keys by a hash of the row, and the matching row
of the small side, one per key, is copied once per sub-key. Rows are never
dropped, capped or sampled, and the result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One task should not receive more than this many rows of a single key.
ROWS_PER_TASK = 2_000_000


# Rows that a task should hold when they are gathered by a key.
GATHERED_ROWS = 500_000
KEY_GROUPS = 4096


def gathered_tasks(n_rows: int) -> int:
    """Number of tasks that ``n_rows`` rows are gathered in."""
    return max(1, -(-n_rows // GATHERED_ROWS))


def gather_by_key(rows: DataFrame, key: str, n_rows: int) -> DataFrame:
    """``rows`` shuffled so that all rows of a key share a task: groupings and joins by that
    key then need no further shuffle. Tasks grow in number, not in size, with ``n_rows``."""
    wanted = gathered_tasks(n_rows)
    few = wanted <= rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(key) if few else rows.repartition(wanted, key)


def hot_keys(big: DataFrame, keys: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys of ``big`` with more than ``rows_per_task`` rows, and the number of
    sub-keys that brings each part down to about that many."""
    return hot_from_counts(big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), keys, "_n", rows_per_task)


def may_have_hot_keys(big: DataFrame, keys: list[str], rows_per_task: int = ROWS_PER_TASK) -> bool:
    """False if surely no key has more than ``rows_per_task`` rows. Groups of keys are counted,
    a few thousand numbers per task, where ``hot_keys`` shuffles a count for every key."""
    groups = big.groupBy(F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))).agg(F.count(F.lit(1)).alias("_n"))
    return not groups.where(F.col("_n") > rows_per_task).isEmpty()


def hot_from_counts(counts: DataFrame, keys: list[str], count: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``hot_keys`` from a table that already has each key's number of rows."""
    return (counts.where(F.col(count) > rows_per_task)
            .select(*keys, F.ceil(F.col(count) / rows_per_task).cast("int").alias("_splits")))


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, keys: list[str], how: str,
                            salt_cols: list[str], rows_per_task: int = ROWS_PER_TASK,
                            hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, keys, how)`` with hot keys of ``big`` split.

    ``small`` must hold at most one row per key. ``salt_cols`` are columns of
    ``big`` hashed to pick a sub-key, so a retried task picks the same one. A
    caller that can count the keys on a cheaper table than ``big`` passes
    ``hot``, made by ``hot_keys`` or ``hot_from_counts``. Every table takes the
    same way, whatever its size; without hot keys each key has one part.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner and left joins keep one small row per big row")
    hot = F.broadcast(hot if hot is not None else hot_keys(big, keys, rows_per_task))
    salted_big = (big.join(hot, keys, "left")
                  .withColumn("_salt", F.when(F.col("_splits").isNull(), F.lit(0))
                              .otherwise(F.pmod(F.xxhash64(*salt_cols), F.col("_splits")).cast("int")))
                  .drop("_splits"))
    copied_small = (small.join(hot, keys, "left")
                    .withColumn("_salt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("_splits"), F.lit(1)) - 1)))
                    .drop("_splits"))
    return salted_big.join(copied_small, keys + ["_salt"], how).drop("_salt")
