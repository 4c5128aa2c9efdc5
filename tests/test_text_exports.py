"""Archived exports become text files and one joined table, line for line."""

import io
import os
import zipfile
from collections import Counter

import pytest

from halfstar.plans.exports import load_text_exports


def _write(spark, folder, archives):
    spark.createDataFrame([(name, bytearray(content)) for name, content in archives],
                          "archive string, content binary").write.parquet(f"{folder}/archives.parquet")


def _zipped(ratings, movies, **more):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("export/ratings.dat", ratings)
        z.writestr("export/movies.dat", movies)
        for name, text in more.items():
            z.writestr(name, text)
    return buffer.getvalue()


def test_lines_survive_the_text_files(spark, tmp_path):
    # Made-up exports: byte-order marks, carriage returns, empty and broken lines, and a cut-off archive.
    one = _zipped("\ufeff1::7::4::9\n1::7::4::9\r\n1::7::4::9\n\n2::8::3.5::9\n3::9::6::1\n\ufeff5::5::5::5",
                  "\ufeff7::\"Seven\" (1995) ::A|b\n7::Again\n\ufeff9::Nine::C::D\nx::bad::A\n")
    two = _zipped("4::7::1::2\n", "8::Eight::\r\n")
    _write(spark, tmp_path, [("001", one), ("a/b =c.zip", two), ("cut.zip", two[:40])])
    out = str(tmp_path / "out")
    rows = Counter(tuple(r) for r in load_text_exports(spark, str(tmp_path), out).collect())
    assert rows == Counter({
        ("001", 1, 7, 4.0, 9, '"Seven" (1995) ', "A|b"): 2,
        ("001", 1, 7, 4.0, 9, "Again", ""): 2,
        ("001", 2, 8, 3.5, 9, None, None): 1,
        ("a/b =c.zip", 4, 7, 1.0, 2, None, None): 1,
    })
    rejected = Counter(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect())
    ratings, movies = "export/ratings.dat", "export/movies.dat"
    assert rejected == Counter({("001", ratings, "\ufeff1::7::4::9"): 1, ("001", ratings, ""): 1,
                                ("001", ratings, "3::9::6::1"): 1, ("001", ratings, "\ufeff5::5::5::5"): 1,
                                ("001", movies, "x::bad::A"): 1})
    assert [r.archive for r in spark.read.parquet(f"{out}/unreadable").collect()] == ["cut.zip"]


def test_only_the_named_members_count_and_a_bad_byte_costs_one_line(spark, tmp_path):
    # Made-up export: one title in another encoding, and an older copy of the export further down.
    content = _zipped("1::7::4::9\n1::8::4::9\n", b"7::Caf\xe9::A\n8::Fine::B\n", **{"old/export/ratings.dat": "5::5::5::5\n"})
    _write(spark, tmp_path, [("x", content)])
    out = str(tmp_path / "out")
    rows = sorted(tuple(r) for r in load_text_exports(spark, str(tmp_path), out).collect())
    assert rows == [("x", 1, 7, 4.0, 9, None, None), ("x", 1, 8, 4.0, 9, "Fine", "B")]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [("x", "export/movies.dat", "7::Caf\\xe9::A")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_archived_line_is_joined_or_quarantined(spark, data_root, tmp_path, folder):
    d = f"{data_root}/{folder}"
    if not os.path.exists(f"{d}/archives.parquet"):
        pytest.skip("no archives here")
    lines = Counter()
    for row in spark.read.parquet(f"{d}/archives.parquet").collect():
        if zipfile.is_zipfile(io.BytesIO(row.content)):
            with zipfile.ZipFile(io.BytesIO(row.content)) as z:
                for name in z.namelist():
                    if name.endswith(("export/ratings.dat", "export/movies.dat")):
                        text = z.read(name).decode()
                        lines.update((row.archive, name, x) for x in text.removesuffix("\n").split("\n") if text)
    out = str(tmp_path / "out")
    load_text_exports(spark, d, out)
    from halfstar.sources.text_exports import read_text_files
    assert Counter(tuple(r) for r in read_text_files(spark, f"{out}/text").collect()) == lines
    rejected = Counter(tuple(r) for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert not rejected - lines
