"""Parsing of raw export lines: quoting, NULL versus '', bad lines and
numbering in file order."""

from pyspark.sql import functions as F

from outagekit.sources.export_lines import parse_lines

HEADER = "Timestamp;External timestamp;Object Type;Object;Category;Event;User;Description"


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((len(rows) + 1, name, i, line))
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_quoting_nulls_and_bad_lines(spark):
    # Made-up export files for the test, with a byte-order mark before one header.
    files = {
        "export_b.csv": [
            HEADER,
            '2028-01-02 03:04:05;;Radar;X-1-RD-A-1;;Disconnected;;"a;b"',
            '2028-01-02 03:04:06.120;"";Radar;"X-1-RD-A-1";"";Connected;;"say ""hi"""',
            "2028-02-30 00:00:00;;Radar;X;;Ok;;impossible date",
            "n/a;;Radar;X;;Ok;;unreadable",
            "2028-01-02 03:04:07;;Radar;X;;Ok",
            "2028-01-02 03:04:08;;Radar;X;;Ok;;;extra",
            '"2028-01-02 03:04:09";;Radar;" padded ";;Ok;;',
        ],
        "export_a.csv": ["﻿" + HEADER, "2028-01-01 00:00:00;2028-01-01 00:00:01;Server;S;c;e;u;d"],
    }
    parsed = parse_lines(_lines(spark, files))
    got = {r["id"]: r.asDict() for r in parsed.events.collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["object"] == "S" and str(got[1]["at_external"]) == "2028-01-01 00:00:01"
    assert got[2]["description"] == "a;b" and got[2]["category"] is None and got[2]["at_external"] is None
    assert got[3]["description"] == 'say "hi"' and got[3]["category"] == "" and got[3]["at_external"] is None
    assert str(got[3]["at"]) == "2028-01-02 03:04:06.120000"
    assert got[4]["object"] == " padded " and got[4]["description"] is None
    rejected = sorted((r["file_name"], r["line_no"], r["reason"]) for r in parsed.rejected.collect())
    assert [(f, n) for f, n, _ in rejected] == [("export_b.csv", 4), ("export_b.csv", 5), ("export_b.csv", 6), ("export_b.csv", 7)]
    assert rejected[2][2] == "expected 8 fields, found 6"
    assert rejected[0][2] == "unreadable timestamp"


def test_numbering_across_blocks(spark):
    # Made-up lines: one file long enough to span several numbering blocks.
    lines = [HEADER] + [f"2028-01-01 00:00:{i % 60:02d};;Radar;D;;Ok;;{i}" for i in range(25)]
    parsed = parse_lines(_lines(spark, {"f.csv": lines}), block_lines=4)
    got = sorted((r["id"], r["description"]) for r in parsed.events.collect())
    assert got == [(i + 1, str(i)) for i in range(25)]


def test_odd_table_parses(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/log_lines.parquet")
    parsed = parse_lines(lines)
    n_files = lines.select("file_name").distinct().count()
    total = lines.count()
    good, bad = parsed.events.count(), parsed.rejected.count()
    assert good + bad == total - n_files
    ids = parsed.events.agg(F.min("id"), F.max("id"), F.countDistinct("id")).collect()[0]
    assert tuple(ids) == (1, good, good)


def test_empty_first_field_stray_mark_and_text_after_quotes(spark):
    # Made-up export lines for the test.
    lines = [
        HEADER,
        ";2028-01-02 03:04:05;Radar;D;;Ok;;first",
        "\ufeff2028-01-02 03:04:05;;Radar;D;;Ok;;marked",
        '2028-01-02 03:04:05;;Radar;"D"x;;Ok;;"a ""b"";"c',
        ";;;;;;;",
    ]
    parsed = parse_lines(_lines(spark, {"f.csv": lines}))
    rows = parsed.events.orderBy("id").collect()
    assert [(r["at"] is None, r["object"], r["description"]) for r in rows] == [(True, "D", "first"), (False, "Dx", 'a "b";c'), (True, None, None)]
    assert [(r["line_no"], r["reason"]) for r in parsed.rejected.collect()] == [(3, "unreadable timestamp")]
