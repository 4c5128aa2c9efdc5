"""Edge cases of the scalar functions, profiles and tuning helpers."""

import pytest

from halfstar.functions.columns import clamp, numeric_grid
from halfstar.operators import profiles, tags


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(None,), (6.0,), (0.1,), (5.0,)], "x double")
    assert [r.y for r in df.select(clamp("x").alias("y")).collect()] == [None, 5.0, 0.5, 5.0]


def test_grid_is_exact():
    g = numeric_grid(2.0, 2.6, 0.1)
    assert len(g) == 7 and g[3] == 2.3 and g[-1] == 2.6


def test_histogram_bins(spark):
    act = spark.createDataFrame([(i, c) for i, c in enumerate([10, 11, 30, 31, 4001])], "user_id long, c long")
    got = {r.bin_centre: r.n_users for r in profiles.activity_histogram(act).collect()}
    assert got == {0: 1, 20: 2, 40: 1}


def test_quantiles_type7(spark):
    act = spark.createDataFrame([(c,) for c in [1, 2, 4, 10]], "c long")
    assert [r.value for r in profiles.exact_quantiles(act).orderBy("probability").collect()] == [1, 1.75, 3, 5.5, 10]


def test_bands_with_equal_counts(spark):
    act = spark.createDataFrame([(u, 3, 4.0) for u in range(5)], "user_id long, c long, m double")
    bands = {r.band for r in profiles.activity_band_of(act).collect()}
    assert bands == {"Low"}


def test_repeated_tag_gives_two_bridge_rows(spark):
    films = spark.createDataFrame([(1, "t", "A|A"), (2, "t", None), (3, "t", "")], "film_id long, title string, genres string")
    rows = sorted((r.film_id, r.pos, r.genre) for r in tags.explode_tags(films).collect())
    assert rows == [(1, 1, "A"), (1, 2, "A"), (3, 1, "")]
