"""Recommendation coverage against ranking every unrated film of every user."""

import random

from halfstar.operators.model import AdditiveModel
from halfstar.plans.scoring import recommendation_coverage


def _write(spark, folder, rows, films):
    spark.createDataFrame(rows, "user_id long, film_id long, rating double, ts long").write.parquet(f"{folder}/ratings.parquet")
    spark.createDataFrame(films, "film_id long, title string, genres string").write.parquet(f"{folder}/films.parquet")


def test_coverage_matches_full_ranking(spark, tmp_path):
    rng = random.Random(4)
    films = [(f, "t", rng.choice(["A", "B", "A|B", None])) for f in range(60)]
    # films 40 to 55 have equal ratings by one user, so their predictions tie
    rows = [(u, f, rng.randrange(1, 11) / 2, 1) for u in range(12) for f in rng.sample(range(40), 8)] + [(50, f, 4.0, 1) for f in range(40, 56)]
    _write(spark, tmp_path, rows + [(1, 59, 7.0, 1), (1, 58, None, 1)], films)
    train = spark.createDataFrame(rows, "user_id long, film_id long, rating double, ts long")
    model = AdditiveModel.fit(train, spark.createDataFrame(films, "film_id long, title string, genres string"))
    rated, seen = {r[1] for r in rows}, {(r[0], r[1]) for r in rows}
    pairs = spark.createDataFrame([(u, f) for u in {r[0] for r in rows} for f in rated if (u, f) not in seen], "user_id long, film_id long")
    best, shown = {}, set()
    for r in model.predict(pairs, "4").collect():
        best.setdefault(r.user_id, []).append((-round(r.prediction, 9), r.film_id))
    for scored in best.values():
        shown.update(f for _, f in sorted(scored)[:10])
    assert [tuple(r) for r in recommendation_coverage(spark, str(tmp_path)).collect()] == [(len(rated), len(shown), len(shown) / len(rated))]


def test_coverage_without_valid_ratings(spark, tmp_path):
    _write(spark, tmp_path, [(1, 1, 9.0, 1), (1, 2, None, 1)], [(1, "t", "A")])
    assert [tuple(r) for r in recommendation_coverage(spark, str(tmp_path)).collect()] == [(0, 0, None)]
