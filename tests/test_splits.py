"""Exact stratified splits: counts, independence from partitioning, repair."""

import math

from pyspark.sql import functions as F

from halfstar.operators import splits


def _ratings(spark, n=3000):
    # made-up ratings with repeats and a null time
    rows = [(u % 97, u % 41, 0.5 * (1 + (u * 7) % 10), None if u % 13 == 0 else 1000 + u)
            for u in range(n)]
    rows += rows[:50]
    return spark.createDataFrame(rows, "user_id long, film_id long, rating double, ts long")


def test_held_count_per_stratum(spark):
    df = _ratings(spark)
    out = splits.stratified_split(df, seed=1, fraction=0.1)
    breaks = splits.rating_breaks(df)
    strata = df.withColumn("s", splits.stratum_of("rating", breaks)).groupBy("s").count().collect()
    assert out.where("held").count() == sum(math.ceil(r["count"] * 0.1) for r in strata)
    assert out.count() == df.count()


def test_result_does_not_depend_on_partitioning(spark):
    df = _ratings(spark)
    a = splits.stratified_split(df.repartition(3), seed=5, fraction=0.2)
    b = splits.stratified_split(df.repartition(11, "film_id"), seed=5, fraction=0.2)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_finer_buckets_give_the_same_split(spark, monkeypatch):
    df = _ratings(spark)
    coarse = splits.stratified_split(df, seed=3, fraction=0.15)
    monkeypatch.setattr(splits, "BOUNDARY_ROWS", 5)
    fine = splits.stratified_split(df, seed=3, fraction=0.15)
    assert coarse.exceptAll(fine).count() == 0 and fine.exceptAll(coarse).count() == 0


def test_repair_keeps_validation_keys_in_dev(spark):
    df = _ratings(spark).union(spark.createDataFrame([(999, 1, 4.0, 5)], "user_id long, film_id long, rating double, ts long"))
    sides = splits.repair_holdout(splits.stratified_split(df, 1, 0.3))
    dev = sides.where("side = 'dev'")
    val = sides.where("side = 'validation'")
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("film_id").distinct(), "film_id", "left_anti").count() == 0
    assert sides.where("user_id = 999").first()["side"] == "dev"


def test_repeated_holdout_folds(spark):
    df = _ratings(spark, 800)
    folds = splits.repeated_holdout(df, folds=3, first_seed=201, fraction=0.2)
    counts = {r.fold: r["count"] for r in folds.groupBy("fold").count().collect()}
    assert counts == {1: df.count(), 2: df.count(), 3: df.count()}
    one = splits.stratified_split(df, seed=202, fraction=0.2)
    two = folds.where(F.col("fold") == 2).drop("fold")
    assert one.exceptAll(two).count() == 0


def _brute_force_held(rows, seed, fraction):
    """Held multiset by sorting every row of each stratum in Python."""
    import hashlib
    vals = sorted(r[2] for r in rows)

    def q(p):
        h = (len(vals) - 1) * p
        lo = math.floor(h)
        return vals[lo] + (h - lo) * (vals[min(lo + 1, len(vals) - 1)] - vals[lo])

    breaks = sorted({q(p) for p in splits.PROBABILITIES})

    def stratum(v):
        for j in range(1, len(breaks)):
            if v <= breaks[j]:
                return j - 1
        return len(breaks) - 2

    by_stratum = {}
    for r in rows:
        by_stratum.setdefault(stratum(r[2]) if len(breaks) > 2 else 0, []).append(r)
    held = []
    for group in by_stratum.values():
        group.sort(key=lambda r: (hashlib.md5(f"{seed}:{r[0]}:{r[1]}".encode()).hexdigest(), r[0], r[1],
                                  (r[3] is not None, r[3] or 0), r[2]))
        held += group[:math.ceil(len(group) * fraction)]
    return sorted(held, key=repr)


def test_row_repeated_thousands_of_times(spark, monkeypatch):
    # made-up ratings where one row is copied 4000 times, so its copies fill
    # a boundary bucket and straddle the cutoff
    rows = [(u % 53, u % 29, 0.5 * (1 + (u * 3) % 10), None if u % 11 == 0 else 500 + u) for u in range(900)]
    rows += [(7, 7, 4.0, 123)] * 4000
    df = spark.createDataFrame(rows, "user_id long, film_id long, rating double, ts long")
    monkeypatch.setattr(splits, "BOUNDARY_ROWS", 300)
    for seed, fraction in ((1, 0.1), (4, 0.5), (9, 0.97)):
        out = splits.stratified_split(df, seed=seed, fraction=fraction)
        assert out.count() == len(rows)
        got = sorted((tuple(r[:4]) for r in out.where("held").collect()), key=repr)
        assert got == _brute_force_held(rows, seed, fraction)


def test_order_of_each_fold_is_hashed_once(spark):
    df = spark.createDataFrame([(u, f, (u + f) % 10 / 2 + 0.5, u) for u in range(30) for f in range(20)],
                               "user_id long, film_id long, rating double, ts long")
    folds = splits.repeated_holdout(df, folds=3)
    plan = folds._jdf.queryExecution().optimizedPlan().toString()
    # only rows at the cut, which are ranked exactly, need the whole digest again
    assert plan.count("md5(") == 1
    for k in (1, 2, 3):
        alone = splits.stratified_split(df, 200 + k, 0.2)
        assert folds.where(f"fold = {k}").drop("fold").exceptAll(alone).count() == 0
