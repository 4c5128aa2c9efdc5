"""The corpus pipeline on odd rows and on empty tables, stage by stage."""

import pytest

import corpus_pipeline
from halfstar.session import materialize
from tests.llm.helpers import documents


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """A folder with odd documents and one with none, each with its labels."""
    docs, out = documents(spark), {}
    for name, rows in (("odd", docs), ("empty", docs.limit(0))):
        folder = str(tmp_path_factory.mktemp(name))
        rows.write.parquet(f"{folder}/documents.parquet")
        (rows.selectExpr("doc_id", "1 AS quality", "0 AS toxic").distinct()
         .write.parquet(f"{folder}/labels.parquet"))
        out[name] = folder
    return out


@pytest.mark.parametrize("name", ["odd", "empty"])
def test_each_stage_works_on_what_the_one_before_kept(spark, folders, name):
    docs = spark.read.parquet(f"{folders[name]}/documents.parquet")
    source, columns, n_before = docs, docs.columns, docs.count()
    for title, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folders[name]), "stage")
        assert docs.columns == columns, title
        # stages choose rows and change nothing in them
        assert docs.subtract(source).count() == 0, title
        n = docs.count()
        # mixing may repeat documents, the other stages only remove some
        assert n <= n_before * (2 if title == "mixing" else 1), title
        assert (n > 0) == (name == "odd"), title
        n_before = n
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folders[name])
    # every row that is left is packed from its first token on
    assert packed.where("start = 0").count() == n_before
