"""Read the text lines of a named member inside zip archives.

Exports arrive as zip archives. Spark's binary file source lists and loads
the archives, one row per archive, and each task opens its archives with
the standard zipfile module, streaming the member's lines out in batches of
at most ``BATCH_LINES`` rows. An archive is read by one task; the source
limits a single file to 2 GB, so larger deliveries should be unpacked to
text files first and read with ``spark.read.text``.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from fnmatch import fnmatchcase

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.tables import table_path

BATCH_LINES = 50_000
ARCHIVE_LINES_SCHEMA = "archive string, member string, line_no bigint, line string, is_text boolean"
COLUMNS = ["archive", "member", "line_no", "line", "is_text"]


def decode_line(raw: bytes, encoding: str) -> tuple[str, bool]:
    """The line without its line feed, and whether all its bytes are text. Bytes that
    are not become escapes such as ``\\xe9``, so the line can still be looked at."""
    raw = raw.removesuffix(b"\n")
    try:
        return raw.decode(encoding), True
    except UnicodeDecodeError:
        return raw.decode(encoding, "backslashreplace"), False


def _member_lines(members: list[str], encoding: str):
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                if not zipfile.is_zipfile(io.BytesIO(content)):
                    yield pd.DataFrame([(path, None, 0, None, False)], columns=COLUMNS)
                    continue
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for name in archive.namelist():
                        if not any(fnmatchcase(name, member) for member in members):
                            continue
                        rows = []
                        with archive.open(name) as fh:
                            for no, raw in enumerate(fh, 1):
                                rows.append((path, name, no, *decode_line(raw, encoding)))
                                if len(rows) >= BATCH_LINES:
                                    yield pd.DataFrame(rows, columns=COLUMNS)
                                    rows = []
                        if rows:
                            yield pd.DataFrame(rows, columns=COLUMNS)
    return lines


def archive_lines(archives: DataFrame, member: str | list[str], encoding: str = "utf-8") -> DataFrame:
    """Lines of ``member`` in each archive of a binary-file frame (path, content).

    ``member`` is one or several whole names; ``*`` stands for any characters, so
    ``*/ratings.dat`` finds the file in any folder. Line numbers start at 1; the line
    break is removed, a carriage return before it is kept. A line with bytes that are no text
    has ``is_text`` false. An archive that cannot be read, for example one that is cut
    off, gives one row without member and line."""
    members = [member] if isinstance(member, str) else member
    return archives.select("path", "content").mapInPandas(_member_lines(members, encoding), ARCHIVE_LINES_SCHEMA)


def read_archive_lines(spark: SparkSession, path: str, member: str, encoding: str = "utf-8") -> DataFrame:
    """Read ``member`` from every zip archive matched by ``path``."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return archive_lines(archives, member, encoding)


def archived_lines(spark: SparkSession, data_dir: str, member: str | list[str] = "export/ratings.dat") -> DataFrame:
    """Lines of ``member`` in every archive of the ``archives`` table (archive, content)."""
    table = spark.read.schema("archive string, content binary").parquet(table_path(data_dir, "archives"))
    return archive_lines(table.withColumnRenamed("archive", "path"), member)
