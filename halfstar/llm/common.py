"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.session import materialize
from halfstar.sources.tables import table_path

# The white space that separates words: blank, tab, line feed, vertical tab,
# form feed and carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"


def read_parquet(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words in a text, without building an array of them twice."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, BLANK_RUN))).cast("long")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Identifies a row by its id and text, so that two rows that share an id
    but not a text stay apart."""
    return F.xxhash64(F.col(id_column), text_or_empty(text_column))


def keyed(docs: DataFrame) -> DataFrame:
    """(row, row_key, id): each row whole under one name, so that no column of the
    caller's can clash with one of ours, and what identifies it. ``row.*`` gives it back."""
    return docs.select(F.struct("*").alias("row"), row_key().alias("row_key"), row_id())


def row_id() -> Column:
    """``doc_id`` as a number that also joins where it is null. Joined on next to
    ``row_key``, so that equal hashes of different documents do no harm."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows (doc_id, text, label), the same ones on each run.

    The label rows are taken in the order of a hash of their id. What is
    broadcast holds at most ``most`` ids.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
              .orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id").limit(most))
    return (docs.select("doc_id", text_or_empty().alias("text"))
            .join(F.broadcast(chosen), "doc_id"))


def running_totals(df: DataFrame, order: list[Column], size: str, out: str, name: str) -> DataFrame:
    """Adds ``out``: the sum of ``size`` over all rows that come before a row in
    ``order``, which must be a total order.

    Rows are range-partitioned and written once. Only one total per partition
    meets in one task; the sums inside a partition stay there.
    """
    dealt = (df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    written = materialize(dealt, name)
    totals = written.groupBy("_part").agg(F.sum(size).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (written.join(F.broadcast(starts), "_part")
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .drop("_part", "_start"))
