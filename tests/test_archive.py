"""The zip reader returns a member's lines in order."""

import zipfile

from halfstar.sources.archive import read_archive_lines


def test_read_member_lines(spark, tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as zf:
        # made-up export content
        zf.writestr("ml/ratings.dat", "1::2::3::4\n5::6::4.5::7\r\n\n")
        zf.writestr("ml/movies.dat", "1::x::A\n")
    rows = read_archive_lines(spark, str(tmp_path), "*/ratings.dat").orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "1::2::3::4"), (2, "5::6::4.5::7\r"), (3, "")]
    assert all(r.member == "ml/ratings.dat" for r in rows)
    # a name without a star is the whole name
    assert read_archive_lines(spark, str(tmp_path), "ratings.dat").count() == 0


def test_archives_table_lines_match_plain_reading(spark, data_root):
    import io
    import zipfile

    from halfstar.sources.archive import archived_lines
    d = f"{data_root}/sf0.01"
    expected, broken = 0, 0
    for row in spark.read.parquet(f"{d}/archives.parquet").collect():
        if not zipfile.is_zipfile(io.BytesIO(row.content)):
            broken += 1
            continue
        text = zipfile.ZipFile(io.BytesIO(row.content)).read("export/ratings.dat")
        expected += text.count(b"\n") + (not text.endswith(b"\n"))
    found = archived_lines(spark, d)
    assert found.where("member = 'export/ratings.dat'").count() == expected
    assert found.where("member is null").count() == broken
