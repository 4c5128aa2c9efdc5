"""Predictions as of each rating: against plain loops and reference SQL."""

import os
import random

import pytest

from halfstar.plans.as_of import AS_OF_PREDICTIONS_SQL, as_of_predictions, predict_as_of
from tests.compare import assert_same_rows

SCHEMA = "user_id long, film_id long, rating double, ts long"


def plain(rows):
    out, rest = [], {}
    for k, (u, f, r, t) in sorted(enumerate(rows), key=lambda x: x[1][3]):
        earlier = [x for x in rows if x[3] < t]
        if earlier:
            mu = sum(x[2] for x in earlier) / len(earlier)
            film = [x[2] - mu for x in earlier if x[1] == f]
            base = mu + sum(film) / (len(film) + 2.3)
            rest[k] = r - base
            own = [rest[j] for j, x in enumerate(rows) if x[0] == u and x[3] < t and j in rest]
            out.append((u, f, r, t, min(5, max(0.5, base + (sum(own) / len(own) if own else 0)))))
        else:
            out.append((u, f, r, t, None))
    return sorted(out, key=str)


def close(a, b):
    return a[:4] == b[:4] and (a[4] is b[4] is None or abs(a[4] - b[4]) < 1e-9)


def test_predictions_match_plain_loops_and_ignore_later_ratings(spark):
    rng = random.Random(1)
    # film 0 has most rows, so it spans several ranges; some rows repeat
    rows = [(rng.randrange(9), rng.choice([0, 0, 0, 1, 2]), rng.randrange(1, 11) / 2, rng.randrange(50)) for _ in range(200)]
    rows += rows[:3]
    later = [(1, 0, 0.5, 60), (2, 1, 5.0, 61)]
    found = sorted(map(tuple, predict_as_of(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert len(found) == len(rows) and all(map(close, found, plain(rows)))
    more = predict_as_of(spark.createDataFrame(rows + later + [(1, 1, 3.0, None)], SCHEMA)).where("ts < 60").collect()
    assert all(map(close, sorted(map(tuple, more), key=str), found))
    assert predict_as_of(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_predictions_match_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same_rows(as_of_predictions(spark, folder), folder, AS_OF_PREDICTIONS_SQL)
