"""Intervals for ratios of sums, by drawing users anew.

A bootstrap draws as many users as there are, with replacement. How often one user is
drawn is then close to a Poisson number with mean 1, and those can be drawn for each
user alone: from a hash of the user and the number of the draw. So every task adds up
its own users' sums for all draws, and only these sums meet. The result depends neither
on the order of rows nor on their partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2000
SLICE_USERS = 256
# Chance of being drawn at most 0, 1, 2, ... times.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(20)])


def times_drawn(users: np.ndarray, draws: int = DRAWS) -> np.ndarray:
    """How often each user (rows) is in each draw (columns)."""
    x = users.astype(np.int64).view(np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15) + np.arange(1, draws + 1, dtype=np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0xD6E8FEB86659FD93)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, (x >> np.uint64(11)).astype(float) / 2.0 ** 53, side="right")


def drawn_sums(sums: DataFrame, columns: list[str], draws: int = DRAWS) -> DataFrame:
    """(draw, columns) from a table with one row per ``user_id``: the columns' sums in each draw."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws, len(columns)))
        for b in batches:
            users = b.column(0).to_numpy()
            values = np.column_stack([b.column(k + 1).to_numpy() for k in range(len(columns))])
            for at in range(0, len(users), SLICE_USERS):
                total += times_drawn(users[at:at + SLICE_USERS], draws).T @ values[at:at + SLICE_USERS]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws)), *map(pa.array, total.T.copy())], ["draw", *columns])
    return (sums.select("user_id", *columns).mapInArrow(run, "draw long, " + ", ".join(f"{c} double" for c in columns))
            .groupBy("draw").agg(*[F.sum(c).alias(c) for c in columns]))
