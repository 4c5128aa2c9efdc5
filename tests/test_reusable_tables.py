"""Written tables derived from fixed inputs are reused, and only then."""

from halfstar.plans import splitting
from halfstar.session import input_fingerprint, reusable_table


def test_reused_for_same_key_rebuilt_for_new_key(spark, tmp_path):
    calls = []

    def build(v):
        def make():
            calls.append(v)
            return spark.createDataFrame([(v,)], "v long")
        return make

    a = reusable_table(spark, "probe", f"k-{tmp_path.name}", build(1))
    b = reusable_table(spark, "probe", f"k-{tmp_path.name}", build(2))
    c = reusable_table(spark, "probe", f"other-{tmp_path.name}", build(3))
    assert [r.v for r in a.collect()] == [1]
    assert [r.v for r in b.collect()] == [1]
    assert [r.v for r in c.collect()] == [3]
    assert calls == [1, 3]


def test_fingerprint_follows_file_changes(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1,)], "v long").write.parquet(path)
    first = input_fingerprint(spark, [path])
    assert input_fingerprint(spark, [path]) == first
    spark.createDataFrame([(1,), (2,)], "v long").write.mode("append").parquet(path)
    assert input_fingerprint(spark, [path]) != first


def test_reused_split_equals_fresh_split(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    reused = splitting.three_way_split(spark, d)
    again = splitting.three_way_split(spark, d)
    fresh = splitting.write_three_way_split(spark, d, str(tmp_path / "fresh"))
    assert again.inputFiles() == reused.inputFiles()
    assert reused.exceptAll(fresh).count() == 0 and fresh.exceptAll(reused).count() == 0


def test_saved_model_scores_like_a_fresh_fit(spark, data_root):
    from halfstar.operators.model import AdditiveModel
    from halfstar.plans.common import films, new_rating_rows, train_ratings
    from halfstar.plans.scoring import fitted_model
    d = f"{data_root}/odd"
    rows = new_rating_rows(spark, d)
    fresh = AdditiveModel.fit(train_ratings(spark, d), films(spark, d)).predict(rows, "4", ["file_name", "line_no"])
    saved = fitted_model(spark, d)
    assert fitted_model(spark, d).items.inputFiles() == saved.items.inputFiles()
    a = {(r.file_name, r.line_no): r.prediction for r in fresh.collect()}
    b = {(r.file_name, r.line_no): r.prediction
         for r in saved.predict(rows, "4", ["file_name", "line_no"]).collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for k in a:
        assert abs(a[k] - b[k]) < 1e-9
