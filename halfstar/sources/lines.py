"""Parsers for the '::'-separated export lines.

Both parsers are column expressions over a table of (file_name, line_no,
line), so they run on the executors and work unchanged on a stream. Each
returns the accepted rows and the quarantined lines; together they are
exactly the input lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.columns import is_valid_rating

INTEGER = r"^-?[0-9]+\z"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
LINE_KEYS = ["file_name", "line_no"]
SEPARATOR = "::"


def _strip_one_cr(line: str | Column) -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r\\z", "")


def _blank_trim(c: Column) -> Column:
    """Remove spaces and tabs around a field."""
    return F.btrim(c, F.lit(" \t"))


def _int64(text: Column) -> Column:
    """A decimal integer that fits 64 bits, else null."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def _field_count(line: Column) -> Column:
    """Number of '::' fields: separators found scanning left to right, plus one."""
    return (F.length(line) - F.length(F.replace(line, F.lit(SEPARATOR), F.lit("")))) / 2 + 1


def _field(line: Column, i: int) -> Column:
    """The i-th '::' field (1-based), found by plain string search."""
    return F.split_part(line, F.lit(SEPARATOR), F.lit(i))


def parse_rating_line_columns(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and an ``accepted`` flag to rating lines.

    A line is accepted when, after dropping one trailing carriage return, it
    has exactly four '::' fields; blanks around fields are ignored; the ids
    and time are 64-bit decimal integers and the rating is a plain decimal on
    the half-star scale. A carriage return can only end the fourth field, so
    only that field drops it. Fields are cut with plain string search, not
    regular expressions, and ``accepted`` reads each parsed value once: a
    filter on it is pushed into the scan's stage with every field expression
    inlined, so its cost is what bounds the parse.
    """
    line = F.col("line")
    last = _field(line, 4)
    last = F.when(last.endswith("\r"), F.expr("substring(split_part(line, '::', 4), 1, "
                                              "length(split_part(line, '::', 4)) - 1)")).otherwise(last)
    rating_text = _blank_trim(_field(line, 3))
    x = lines.select(*LINE_KEYS, "line", _field_count(line).alias("_n"),
                     _int64(_blank_trim(_field(line, 1))).alias("user_id"),
                     _int64(_blank_trim(_field(line, 2))).alias("film_id"),
                     F.when(rating_text.rlike(PLAIN_DECIMAL), rating_text.try_cast("double")).alias("rating"),
                     _int64(_blank_trim(last)).alias("ts"))
    ok = ((F.col("_n") == 4) & F.col("user_id").isNotNull() & F.col("film_id").isNotNull()
          & F.col("ts").isNotNull() & is_valid_rating("rating"))
    return x.withColumn("accepted", F.coalesce(ok, F.lit(False))).drop("_n")


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted ratings, quarantined lines)."""
    x = parse_rating_line_columns(lines)
    accepted = x.where("accepted").select(*LINE_KEYS, "user_id", "film_id", "rating", "ts")
    rejected = x.where(~F.col("accepted")).select(*LINE_KEYS, "line")
    return accepted, rejected


def parse_film_line_columns(lines: DataFrame) -> DataFrame:
    """Add film id, title, genres and ``accepted`` to catalogue lines.

    One leading byte-order mark and one trailing carriage return are
    dropped; the line is cut at its first two '::' so genres keep any further
    '::'; missing fields are empty strings. Only the id is checked.
    """
    text = _strip_one_cr(F.regexp_replace(F.col("line"), "^\ufeff", ""))
    parts = lines.select(*LINE_KEYS, "line", F.split(text, "::", 3).alias("_parts"))
    fields = parts.select(*LINE_KEYS, "line",
                          *[F.coalesce(F.get(F.col("_parts"), i), F.lit("")).alias(f"_f{i}") for i in range(3)])
    return (fields.select(*LINE_KEYS, "line", _int64(_blank_trim(F.col("_f0"))).alias("film_id"),
                          F.col("_f1").alias("title"), F.col("_f2").alias("genres"))
            .withColumn("accepted", F.col("film_id").isNotNull()))


def parse_film_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted catalogue rows, quarantined lines)."""
    x = parse_film_line_columns(lines)
    accepted = x.where("accepted").select(*LINE_KEYS, "film_id", "title", "genres")
    rejected = x.where(~F.col("accepted")).select(*LINE_KEYS, "line")
    return accepted, rejected
