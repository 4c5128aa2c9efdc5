"""Splitting hot keys changes the plan, never the result."""

import re

import pytest

from halfstar.operators.model import AdditiveModel
from halfstar.operators.skew import hot_keys, join_splitting_hot_keys, may_have_hot_keys
from halfstar.plans.common import films, train_ratings


def test_hot_key_join_equals_plain_join(spark):
    # made-up rows where key 1 holds most of the big side
    big = spark.createDataFrame([(1 if i % 4 else i, i) for i in range(2000)], "k long, v long")
    small = spark.createDataFrame([(k, f"s{k}") for k in range(0, 2000, 3)], "k long, s string")
    for how in ("inner", "left"):
        plain = big.join(small, ["k"], how)
        split = join_splitting_hot_keys(big, small, ["k"], how, ["v"], rows_per_task=50)
        assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_no_part_of_many_hot_keys_is_large(spark):
    # 3,000 keys above the limit, one of them far above it
    big = spark.range(60_000).selectExpr("id % 3000 AS k").union(spark.range(20_000).selectExpr("7L AS k"))
    parts = {r["k"]: r["_splits"] for r in hot_keys(big, ["k"], rows_per_task=10).collect()}
    assert len(parts) == 3000 and parts[7] == 2002 and parts[8] == 2


def test_model_fit_with_hot_keys_split(spark, data_root):
    d = f"{data_root}/sf0.001"
    train = train_ratings(spark, d)
    plain = AdditiveModel.fit(train, films(spark, d))
    split = AdditiveModel.fit(train, films(spark, d), rows_per_task=20)
    a = {r.user_id: (r.residual_raw, r.residual) for r in plain.users.collect()}
    b = {r.user_id: (r.residual_raw, r.residual) for r in split.users.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_fit_shuffles_ratings_by_user_only(spark, data_root):
    d = f"{data_root}/sf0.001"
    users = AdditiveModel.fit(train_ratings(spark, d), films(spark, d)).users
    plan = users._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    assert not [s for s in shuffles if "user_id" in s and "," in s]


def test_model_fit_same_without_broadcast_films(spark, data_root, monkeypatch):
    from halfstar.operators import model
    d = f"{data_root}/sf0.001"
    train = train_ratings(spark, d)
    a = {r.user_id: r for r in AdditiveModel.fit(train, films(spark, d)).users.collect()}
    monkeypatch.setattr(model, "BROADCAST_FILMS", 0)
    b = {r.user_id: r for r in AdditiveModel.fit(train, films(spark, d)).users.collect()}
    assert a.keys() == b.keys() and a
    for k in a:
        assert a[k].n_ratings == b[k].n_ratings and a[k].tag_effects.keys() == b[k].tag_effects.keys()
        assert a[k].residual == pytest.approx(b[k].residual, abs=1e-12)


def test_groups_of_keys_tell_whether_a_key_may_be_hot(spark):
    rows = spark.range(20_000).selectExpr("id % 5000 AS k")
    assert not may_have_hot_keys(rows, ["k"], rows_per_task=100)
    assert may_have_hot_keys(rows.union(spark.range(101).selectExpr("7L AS k")), ["k"], rows_per_task=100)


def test_fit_shuffles_ratings_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    users = AdditiveModel.fit(train_ratings(spark, d), films(spark, d)).users
    users.write.format("noop").mode("overwrite").save()
    frame = users.select("user_id", "residual")
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    by_user = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(by_user) == 2 and sum("ReusedExchange" in line for line in plan.splitlines()) >= 1


def test_scored_rows_are_shuffled_without_films(spark, data_root):
    d = f"{data_root}/sf0.001"
    train = train_ratings(spark, d)
    model = AdditiveModel.fit(train, films(spark, d))
    rows = train.select("user_id", "film_id", "rating")
    for name in ("1", "2", "3", "4"):
        a = {(r.user_id, r.film_id, r.rating): r.prediction for r in model.predict(rows, name).collect()}
        b = {(r.user_id, r.film_id, r.rating): r[3] for r in model.score(rows).select(*rows.columns, f"pred_{name}").collect()}
        assert a and a == pytest.approx(b, abs=1e-12)
    model.few_films = False
    c = {(r.user_id, r.film_id, r.rating): r.prediction for r in model.predict(rows, "4").collect()}
    assert c == pytest.approx(a, abs=1e-12)
