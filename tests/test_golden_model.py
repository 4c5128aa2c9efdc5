"""The small hand-checked case: thirteen training rows and eight test rows."""

import pytest

from halfstar.operators.model import AdditiveModel

FILMS = [(10, "t10", "A|B"), (20, "t20", "A"), (30, "t30", "B|C"), (40, "t40", "C"), (50, "t50", "A|C")]
TRAIN = [(1, 10, 5.0), (1, 20, 5.0), (1, 30, 5.0), (2, 10, 5.0), (2, 20, 3.0), (2, 40, 0.5),
         (3, 20, 0.5), (3, 30, 0.5), (3, 40, 0.5), (4, 20, 5.0), (4, 30, 5.0), (4, 40, 4.5),
         (5, 20, 2.5)]
TEST = [(1, 40, 4.0), (1, 50, 4.5), (2, 30, 3.0), (3, 10, 1.0), (4, 10, 5.0), (5, 10, 3.5),
        (6, 20, 3.0), (6, 50, 2.0)]


@pytest.fixture(scope="module")
def model(spark):
    films = spark.createDataFrame(FILMS, "film_id long, title string, genres string")
    train = spark.createDataFrame(TRAIN, "user_id long, film_id long, rating double")
    return AdditiveModel.fit(train, films)


def test_mu(model):
    assert model.mu == pytest.approx(3.230769, abs=1e-6)


def test_item_effects(model):
    got = {r.film_id: (r.raw_effect, r.effect) for r in model.items.collect()}
    assert got[10] == pytest.approx((1.769231, 0.822898), abs=1e-6)
    assert got[20] == pytest.approx((-0.030769, -0.021075), abs=1e-6)
    assert got[30] == pytest.approx((0.269231, 0.152395), abs=1e-6)
    assert got[40] == pytest.approx((-1.397436, -0.791001), abs=1e-6)
    assert 50 not in got


def test_tag_means(model):
    got = {r.genre: r.mean_rating for r in model.tag_means.collect()}
    assert got == pytest.approx({"A": 3.714286, "B": 4.1, "C": 2.666667}, abs=1e-6)


def test_users(model):
    got = {r.user_id: r for r in model.users.collect()}
    expect = {1: (0.408163, 0.285714, 0.440252, 0.171429, 1.078463),
              2: (0.090703, 0.169811, -0.408805, -0.161905, -0.338428),
              3: (-0.606469, -0.679245, -0.687831, -0.038889, -1.851596),
              4: (0.242588, 0.169811, 0.661376, 0.368651, 1.382606),
              5: (-0.229111, None, None, 0.514286, -0.480584)}
    for u, (a, b, c, raw, adj) in expect.items():
        row = got[u]
        effects = row.tag_effects
        for tag, value in zip("ABC", (a, b, c)):
            if value is None:
                assert tag not in effects
            else:
                assert effects[tag]["effect"] == pytest.approx(value, abs=1e-6)
        assert row.residual_raw == pytest.approx(raw, abs=1e-6)
        assert row.residual == pytest.approx(adj, abs=1e-6)
    assert got[1].n_guarded_raw + got[2].n_guarded_raw + got[3].n_guarded_raw == 6
    assert sum(r.n_guarded for r in got.values()) == 0


def test_predictions(model, spark):
    test = spark.createDataFrame(TEST, "user_id long, film_id long, rating double")
    got = {(r.user_id, r.film_id): (r.pred_1, r.pred_4) for r in model.score(test).collect()}
    expect = {(1, 40): (4.338095, 3.958482), (1, 50): (3.402198, 4.309232),
              (2, 30): (2.704762, 2.925239), (3, 10): (1.553968, 1.559214),
              (4, 10): (5.0, 5.0), (5, 10): (4.907143, 3.458528),
              (6, 20): (3.2, 3.209694), (6, 50): (3.230769, 3.230769)}
    for key, value in expect.items():
        assert got[key] == pytest.approx(value, abs=1e-6)


def test_rmse_of_seven_models(model, spark):
    from pyspark.sql import functions as F
    test = spark.createDataFrame(TEST, "user_id long, film_id long, rating double")
    scored = model.score(test)
    row = scored.agg(*[F.sqrt(F.avg(F.pow(F.col("rating") - F.col(f"pred_{m}"), 2))).alias(m)
                       for m in ["A", "B", "C", "1", "2", "3", "4"]]).first()
    expect = {"A": 1.224896, "B": 1.815220, "C": 0.717949, "1": 0.809967, "2": 0.723893,
              "3": 1.137267, "4": 0.489504}
    for m, v in expect.items():
        assert row[m] == pytest.approx(v, abs=1e-6)


def test_save_and_reload_give_same_predictions(model, spark, tmp_path):
    test = spark.createDataFrame(TEST, "user_id long, film_id long, rating double")
    reloaded = model.save(str(tmp_path / "model"))
    a = sorted((r.user_id, r.film_id, r.prediction) for r in model.predict(test).collect())
    b = sorted((r.user_id, r.film_id, r.prediction) for r in reloaded.predict(test).collect())
    assert [x[:2] for x in a] == [x[:2] for x in b]
    assert [x[2] for x in a] == pytest.approx([x[2] for x in b], abs=1e-12)
