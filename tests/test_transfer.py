"""Backtests and subset fits against separate reference SQL for each year and subset."""

import os

import pytest

from halfstar.operators.model import AdditiveModel
from halfstar.plans.common import EFFECT_CTES, films, model_rmse_sql, score_ctes, train_ratings
from halfstar.session import bucketed
from tests.compare import duck_rows


def plain_errors(folder, ctes, train, test):
    """{model: (rmse, n_rows)} of a fit on the rows ``train``, scored on ``test``."""
    sql = model_rmse_sql(f"{ctes}, train AS ({train}), mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),{EFFECT_CTES}, "
                         f"test_rows AS (SELECT *, row_number() OVER () AS rid FROM ({test}))," + score_ctes("test_rows", ["rid"]), "scored")
    return {m: (error, n) for m, error, n in duck_rows(folder, sql)[1]}


def test_fit_on_buckets_of_users_shuffles_no_ratings(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    train, catalogue = train_ratings(spark, folder), films(spark, folder)
    expected = {r.user_id: r.residual for r in AdditiveModel.fit(train, catalogue).users.collect()}
    with bucketed(train, "user_id", 4, "ratings_of_users") as rated:
        name = rated.inputFiles()[0]
        users = AdditiveModel.fit(rated, catalogue, in_buckets=True).users
        assert "hashpartitioning(user_id" not in users._jdf.queryExecution().executedPlan().toString()
        assert {r.user_id: r.residual for r in users.collect()} == pytest.approx(expected, abs=1e-12)
    assert "ratings_of_users" in name and not [t for t in spark.catalog.listTables() if t.name.startswith("ratings_of_users")]
