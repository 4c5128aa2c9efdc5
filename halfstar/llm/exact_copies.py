"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition is one run: its texts' digests in sorted order, each with
the best row seen so far and the number of rows. Runs then meet in binomial
rounds. In each round the runs whose numbers differ only in their lowest
``fan_in`` digits exchange their entries and merge into one, and of entries with
the same digest only the best row is retained. A text that fills a third of the
table is one entry per run from the first round on. Up to ``fan_in`` runs need
a single round, which is then one grouping by digest.

Digests are trusted only together with an independent check: entries merge when
their SHA-256, their length and a second, unrelated 64-bit hash all agree. This
is verified again at every level, because all three are the merge key.

Everything is a DataFrame operation. ``max`` over a struct makes Spark use
sort-based aggregation, which is the merge of sorted runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.common import BLANKS, keyed, read_parquet, row_id, row_key, text_or_empty
from halfstar.session import materialize

VERIFIED = ["digest", "check", "n_squeezed"]


def signatures(docs: DataFrame) -> DataFrame:
    """One narrow row per document: digest of the text without white space."""
    squeezed = (docs.select("doc_id", row_key().alias("row_key"), text_or_empty().alias("text"))
                .select("doc_id", "row_key", F.length("text").alias("n_chars"),
                        F.translate("text", BLANKS, "").alias("squeezed")))
    return squeezed.select(
        "doc_id", "row_key", "n_chars", F.unhex(F.sha2("squeezed", 256)).alias("digest"),
        F.xxhash64("squeezed").alias("check"), F.length("squeezed").alias("n_squeezed"),
        F.monotonically_increasing_id().alias("row_no"))


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Merges runs level by level until one is left."""
    while True:
        n_runs = -(-n_runs // fan_in)
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .groupBy("run", *VERIFIED).agg(F.max("best").alias("best"), F.sum("n").alias("n")))
        if n_runs <= 1:
            return runs


def copy_groups(docs: DataFrame, fan_in: int = 32) -> DataFrame:
    """(doc_id, row_key, keep_id, group_size, kept, text_sha256), one row per row of ``docs``.

    Texts are copies when they are equal without white space; null counts as
    empty, and all empty texts are copies. The longest original text stays, of
    several the one with the smallest doc_id. A null doc_id loses against any
    other. Of rows that repeat both id and text exactly one is kept. An empty
    table gives an empty result; other columns of ``docs`` are ignored.
    """
    rows = materialize(signatures(docs), "signatures")
    last = rows.agg(F.max(F.shiftright("row_no", 33))).first()[0]
    runs = rows.select(
        F.shiftright("row_no", 33).alias("run"), *VERIFIED, F.lit(1).cast("long").alias("n"),
        # bitwise_not turns the largest into the smallest and cannot overflow
        F.struct("n_chars", F.bitwise_not("doc_id").alias("low_id"), F.bitwise_not("row_no").alias("low_row"))
        .alias("best"))
    winners = merge_runs(runs, (last or 0) + 1, fan_in).select(
        *VERIFIED, F.col("n").alias("group_size"), F.bitwise_not("best.low_id").alias("keep_id"),
        F.bitwise_not("best.low_row").alias("keep_row"))
    # a plain equi-join: adaptive execution splits a digest that many rows share
    return rows.join(winners, VERIFIED).select(
        "doc_id", "row_key", "keep_id", "group_size", (F.col("row_no") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that are copies of a kept row."""
    groups = materialize(copy_groups(docs), "copies")
    key = ["row_key", "id"]
    dropped, kept = (groups.where(F.col("kept") == k).select("row_key", row_id()) for k in (False, True))
    # the same id and text more than once: one of the equal rows has to stay
    repeated = dropped.join(kept, key, "left_semi").distinct()
    rows = keyed(docs)
    rest = rows.join(dropped, key, "left_anti")
    if not repeated.isEmpty():
        rest = rest.unionByName(rows.join(repeated, key, "left_semi").dropDuplicates(key))
    return rest.select("row.*")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: which equal text stays, and how many there are."""
    return copy_groups(read_parquet(spark, data_dir, "documents")).drop("row_key")
