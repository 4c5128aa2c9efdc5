"""Sketch-based profiles stay within their stated error."""

from pyspark.sql import functions as F

from halfstar.plans import profiles
from halfstar.plans.common import train_ratings


def test_approx_distinct_raters(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r.film_id: r.n for r in train_ratings(spark, d).groupBy("film_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    approx = {r.film_id: r.n_users for r in profiles.approx_distinct_raters(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for film, n in exact.items():
        err = abs(approx[film] - n)
        assert err <= (0.05 * n if n >= 1000 else 5), (film, n, approx[film])


def test_approx_activity_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    counts = sorted(r.c for r in train_ratings(spark, d).groupBy("user_id").agg(F.count("*").alias("c")).collect())
    n = len(counts)
    got = {r.probability: r.value for r in profiles.approx_activity_quantiles(spark, d).collect()}
    assert got[0.0] == counts[0] and got[1.0] == counts[-1]
    for p in (0.25, 0.5, 0.75):
        target = p * (n - 1) + 1
        ranks = [i + 1 for i, c in enumerate(counts) if c == got[p]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
