"""Gain intervals against a plain bootstrap that draws users with replacement."""

import numpy as np

from halfstar.operators.model import MODELS
from halfstar.operators.resample import times_drawn
from halfstar.plans.gains import BASE_MODEL, gain_table


def test_intervals_match_a_plain_bootstrap(spark):
    rng = np.random.default_rng(7)
    users = np.repeat(np.arange(400), rng.integers(1, 12, 400))
    rating = rng.integers(1, 11, len(users)) / 2
    trust = rng.uniform(0, 1, 400)[users]
    predicted = {m: rating + rng.normal(0, 1.2 - 0.1 * k, len(users)) * (0.5 + trust) for k, m in enumerate(MODELS)}
    table = np.column_stack([users, rating, *predicted.values()]).tolist()
    schema = "user_id long, rating double, " + ", ".join(f"pred_{m} double" for m in MODELS)
    rows = spark.createDataFrame([(int(r[0]), *r[1:]) for r in table], schema)
    found = {r.model: r for r in gain_table(rows).collect()}
    again = {r.model: r for r in gain_table(rows.repartition(7, "rating")).collect()}
    errors = {m: np.bincount(users, (rating - p) ** 2) for m, p in predicted.items()}
    draws = rng.integers(0, 400, (20_000, 400))
    for m, b in BASE_MODEL.items():
        gain = lambda who: 1 - np.sqrt(errors[m][who].sum(-1) / errors[b][who].sum(-1))
        low, high = np.quantile(gain(draws), [0.025, 0.975])
        assert abs(found[m].gain - gain(np.arange(400))) < 1e-9 and found[m].base_model == b
        assert max(abs(found[m].low - low), abs(found[m].high - high)) < 0.1 * (high - low)
        assert np.allclose([found[m].low, found[m].high], [again[m].low, again[m].high], atol=1e-12)


def test_draws_are_poisson_with_mean_one():
    drawn = times_drawn(np.arange(2000) * 3, 500)
    assert abs(drawn.mean() - 1) < 0.01 and abs(drawn.var() - 1) < 0.01
    assert abs(np.corrcoef(drawn[:, 0], drawn[:, 1])[0, 1]) < 0.1 and abs(np.corrcoef(drawn[0], drawn[1])[0, 1]) < 0.2
