"""From archived exports to the joined table that the models start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.session import run_folder
from halfstar.sources.archive import archived_lines
from halfstar.sources.lines import parse_film_line_columns, parse_rating_line_columns
from halfstar.sources.text_exports import read_text_files, write_text_files

RATINGS_MEMBER = "export/ratings.dat"
FILMS_MEMBER = "export/movies.dat"


def join_exports(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(joined ratings, quarantined lines) of export lines (archive, member, line).

    Each archive is an export of its own: a rating meets only the catalogue
    lines of its archive, and several lines for its film give a row each.
    """
    # The line parsers carry the two keys of a line through; here these are its archive and member.
    keyed = lines.select(F.col("archive").alias("file_name"), F.col("member").alias("line_no"), "line")
    ratings = parse_rating_line_columns(keyed.where(F.col("line_no") == RATINGS_MEMBER))
    catalogue = parse_film_line_columns(keyed.where(F.col("line_no") == FILMS_MEMBER))
    joined = (ratings.where("accepted").select(F.col("file_name").alias("archive"), "user_id", "film_id", "rating", "ts")
              .join(catalogue.where("accepted").select(F.col("file_name").alias("archive"), "film_id", "title", "genres"),
                    ["archive", "film_id"], "left")
              .select("archive", "user_id", "film_id", "rating", "ts", "title", "genres"))
    rejected = [x.where(~F.col("accepted")).select(F.col("file_name").alias("archive"),
                                                   F.col("line_no").alias("member"), "line")
                for x in (ratings, catalogue)]
    return joined, rejected[0].unionByName(rejected[1])


def load_text_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack both members of every archive to plain text files, parse ratings
    and catalogue from those, and write their join.

    The fresh folder holds ``text``, ``quarantine``, ``interactions`` and
    ``unreadable`` (archives that cannot be opened). A line with bytes that are no text
    is quarantined with those bytes escaped, and stays out of the text files.
    """
    folder = out_dir or run_folder(spark, "text-exports")
    lines = archived_lines(spark, data_dir, [RATINGS_MEMBER, FILMS_MEMBER])
    write_text_files(lines.where("is_text"), f"{folder}/text")
    no_text = lines.where("member IS NOT NULL AND NOT is_text").select("archive", "member", "line")
    lines.where(F.col("member").isNull()).select("archive").write.parquet(f"{folder}/unreadable")
    joined, rejected = join_exports(read_text_files(spark, f"{folder}/text"))
    rejected.unionByName(no_text).write.parquet(f"{folder}/quarantine")
    joined.write.parquet(f"{folder}/interactions")
    return spark.read.parquet(f"{folder}/interactions")
