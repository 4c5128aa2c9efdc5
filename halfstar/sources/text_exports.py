"""Exports as plain '::' text files, one folder per archive and member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write (archive, member, line_no, line) as text files in line order.

    Text readers drop a byte-order mark at the start of a file. A first line
    that has one gets a second, so that reading the file gives the line back.
    """
    marked = (F.col("line_no") == 1) & F.col("line").startswith(BYTE_ORDER_MARK)
    line = F.when(marked, F.concat(F.lit(BYTE_ORDER_MARK), "line")).otherwise(F.col("line"))
    (lines.select("archive", "member", "line_no", line.alias("value"))
     .sortWithinPartitions("archive", "member", "line_no")
     .select("archive", "member", "value")
     .write.partitionBy("archive", "member").text(folder))


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """(archive, member, line) of a folder of text files. Only a line feed ends
    a line, so a carriage return stays part of it."""
    return (spark.read.schema("value string, archive string, member string").option("lineSep", "\n").text(folder)
            .select("archive", "member", F.col("value").alias("line")))
