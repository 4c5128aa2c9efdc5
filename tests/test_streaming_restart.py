"""Streams stop and restart without losing or repeating rows."""

import os

from halfstar.operators.model import AdditiveModel
from halfstar.plans.common import films, new_rating_rows, train_ratings
from halfstar.sources.tables import read_rating_lines, read_ratings
from halfstar.streaming.film_stats import film_stats_table, run_film_stats
from halfstar.streaming.score_lines import run_score_lines, scored_table


def _halves(df, folder):
    a, b = df.randomSplit([0.5, 0.5], seed=3)
    a.write.parquet(os.path.join(folder, "part-a"))
    return b


def test_film_stats_resume(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    src = tmp_path / "src"
    src.mkdir()
    rest = _halves(read_ratings(spark, d), str(src / "a"))
    out = str(tmp_path / "out")
    glob = str(src) + "/*/*"
    run_film_stats(spark, glob, out)
    rest.write.parquet(str(src / "b" / "part-b"))
    run_film_stats(spark, glob, out)
    got = {r.film_id: (r.n_ratings, r.mean_rating) for r in film_stats_table(spark, out).collect()}
    from pyspark.sql import functions as F
    exp = {r.film_id: (r.n, r.m) for r in train_ratings(spark, d).groupBy("film_id")
           .agg(F.count("*").alias("n"), F.avg("rating").alias("m")).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0] and abs(got[k][1] - exp[k][1]) < 1e-9


def test_score_lines_resume(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.001"
    model = AdditiveModel.fit(train_ratings(spark, d), films(spark, d)).save(str(tmp_path / "model"))
    src = tmp_path / "src"
    src.mkdir()
    rest = _halves(read_rating_lines(spark, d), str(src / "a"))
    out = str(tmp_path / "out")
    glob = str(src) + "/*/*"
    run_score_lines(spark, glob, model, out)
    rest.write.parquet(str(src / "b" / "part-b"))
    run_score_lines(spark, glob, model, out)
    run_score_lines(spark, glob, model, out)
    got = scored_table(spark, out)
    expected = model.predict(new_rating_rows(spark, d), "4")
    assert got.count() == expected.count()
    assert got.select("file_name", "line_no").distinct().count() == got.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_restarted_job_keeps_its_first_model(spark, data_root, tmp_path):
    from halfstar.streaming.score_lines import stream_score_lines
    d = f"{data_root}/sf0.001"
    ours, out = tmp_path / "data", str(tmp_path / "out")
    for name in ("films", "rating_lines", "ratings"):
        table = spark.read.parquet(f"{d}/{name}.parquet")
        (table.where("user_id % 2 = 0") if name == "ratings" else table).write.parquet(str(ours / f"{name}.parquet"))
    first = stream_score_lines(spark, str(ours), out)
    rows = {(r.file_name, r.line_no): r.prediction for r in first.collect()}
    spark.read.parquet(f"{d}/ratings.parquet").write.mode("append").parquet(str(ours / "ratings.parquet"))
    read_rating_lines(spark, d).selectExpr("file_name", "line_no + 1000000 AS line_no", "line").write.mode(
        "append").parquet(str(ours / "rating_lines.parquet"))
    again = {(r.file_name, r.line_no): r.prediction for r in stream_score_lines(spark, str(ours), out).collect()}
    assert len(again) == 2 * len(rows) and rows
    assert all(again[f, n] == again[f, n + 1_000_000] == p for (f, n), p in rows.items())
