"""Raw line parsing: accepted rows, quarantine, and the odd cases."""

from halfstar.sources.lines import parse_film_lines, parse_rating_lines


def _lines(spark, texts):
    rows = [("f.dat", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_rating_lines(spark):
    # made-up export lines, clean and dirty
    texts = ["1::10::4.5::800000600", " 2 :: 20 :: 3 :: 800000601 ", "3::30::5::800000602\r",
             "", "   ", "4::40::4", "5::50::4::1::2", "u6::60::4::800000603", "7::70::4,5::800000604",
             "8::80::NA::800000605", "9::90::9::800000606", "10\t100\t4\t800000607",
             "11::110::4::", "12::120::4::99999999999999999999", "13::130::0.5::-5",
             "14::140::4.25::800000608", "15::150::1e0::800000609", "16::160::.5::1"]
    accepted, rejected = parse_rating_lines(_lines(spark, texts))
    got = {r.line_no: (r.user_id, r.film_id, r.rating, r.ts) for r in accepted.collect()}
    assert got == {1: (1, 10, 4.5, 800000600), 2: (2, 20, 3.0, 800000601), 3: (3, 30, 5.0, 800000602),
                   15: (13, 130, 0.5, -5)}
    bad = {r.line_no: r.line for r in rejected.collect()}
    assert len(bad) + len(got) == len(texts)
    assert bad[12] == "10\t100\t4\t800000607"


def test_film_lines(spark):
    # made-up catalogue lines, including the quote, extra '::', short and bad-id cases
    texts = ["\ufeff1::Toy (1995)::A|B\r", '2::"open (1991)::A', "3::x::y::Z", "4::x",
             "bad::x::A", "", " 5 ::Five (2000):: A | B ", "6::Six (2001)::"]
    accepted, rejected = parse_film_lines(_lines(spark, texts))
    got = {r.line_no: (r.film_id, r.title, r.genres) for r in accepted.collect()}
    assert got == {1: (1, "Toy (1995)", "A|B"), 2: (2, '"open (1991)', "A"), 3: (3, "x", "y::Z"),
                   4: (4, "x", ""), 7: (5, "Five (2000)", " A | B "), 8: (6, "Six (2001)", "")}
    assert sorted(r.line_no for r in rejected.collect()) == [5, 6]


def test_rating_ingest_round_trip(spark, tmp_path):
    # made-up export lines; the written folder holds every input line exactly once
    from halfstar.plans.ingest import read_quarantine, write_by_status
    from halfstar.sources.lines import parse_rating_line_columns
    texts = ["1::10::4.5::800000600", "", "3::30::5::800000602\r", "3::30::5::800000602\r\r",
             "4::40::4", "5:::50::4::1", "6::60::4.0::7 ", "1::10::4.5::800000600"]
    folder = str(tmp_path / "ingest")
    accepted = write_by_status(parse_rating_line_columns(_lines(spark, texts)),
                               ["file_name", "line_no", "user_id", "film_id", "rating", "ts"], folder)
    got = {r.line_no: (r.user_id, r.film_id, r.rating, r.ts) for r in accepted.collect()}
    assert got == {1: (1, 10, 4.5, 800000600), 3: (3, 30, 5.0, 800000602), 7: (6, 60, 4.0, 7),
                   8: (1, 10, 4.5, 800000600)}
    bad = {r.line_no: r.line for r in read_quarantine(spark, folder).collect()}
    assert bad == {2: "", 4: "3::30::5::800000602\r\r", 5: "4::40::4", 6: "5:::50::4::1"}


def test_film_ingest_covers_every_line(spark, data_root, tmp_path):
    from halfstar.plans.ingest import ingest_film_lines, read_quarantine
    from halfstar.sources.tables import read_film_lines
    d = f"{data_root}/odd"
    folder = str(tmp_path / "films")
    accepted = ingest_film_lines(spark, d, folder)
    rejected = read_quarantine(spark, folder)
    lines = read_film_lines(spark, d)
    keys = ["file_name", "line_no"]
    together = accepted.select(*keys).unionByName(rejected.select(*keys))
    assert together.exceptAll(lines.select(*keys)).count() == 0
    assert lines.select(*keys).exceptAll(together).count() == 0
    back = rejected.join(lines, keys).where(rejected["line"] != lines["line"])
    assert back.count() == 0
