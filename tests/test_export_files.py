"""Export files read from disk against a plain reader of the same files."""

import csv
import datetime as dt
import io
import os
import random

import pytest

from outagekit.plans import queries as Q

LONG = "Timestamp;External timestamp;Object Type;Object;Category;Event;User;Description"
SHORT = "Timestamp;Object Type;Object;Event;Description"


def write(folder, files):
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content if isinstance(content, bytes) else content.encode())


def made_up_file(rng, records, short):
    """An export file made up for the test, with line breaks, separators and doubled quotes in descriptions."""
    rows, texts = [], []
    for k in range(records):
        at = dt.datetime(2028, 1, 1) + dt.timedelta(seconds=k)
        text = "".join(rng.choices(["a", '"', ";", "\n", "\r\n", " ", "é", '""'], k=rng.choice([0, 3, 3, 40])))
        fields = [str(at), "Radar", f"D{k}", "Ok"] if short else [str(at), "", "Radar", f"D{k}", "", "Ok", ""]
        texts.append(";".join([*fields, '"' + text.replace('"', '""') + '"']))
        rows.append((at, f"D{k}", text))
    end = rng.choice(["\n", "\r\n"])
    return rng.choice(["", "﻿"]) + end.join([SHORT if short else LONG, *texts]) + rng.choice(["", end]), rows


@pytest.mark.parametrize("split_bytes", ["300b", "128m"])
def test_files_in_splits_of_any_size(spark, scratch_dir, split_bytes):
    rng = random.Random(split_bytes)
    files, expected = {}, []
    for k in range(6):
        content, rows = made_up_file(rng, 80, k % 2)
        files[f"export_{k}.csv"] = content
        expected += rows
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    write(folder, {**files, "export_9.csv": b"", "export_8.csv": "﻿" + SHORT})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        found = Q.import_export_folder(spark, folder, scratch_dir).orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.id, r.at, r.object, r.description) for r in found] == [(n, *row) for n, row in enumerate(expected, 1)]
    assert (spark.read.parquet(f"{scratch_dir}/import_export_folder/splits").count() > 50) == (split_bytes == "300b")


def test_bad_records_and_stray_quotes(spark, scratch_dir):
    # Made-up records for the test.
    records = ["2028-01-01 00:00:00;Radar;5\" pole;Ok;x", "2028-13-01 00:00:00;Radar;D;Ok;x", "", "2028-01-01 00:00:01;Radar;D;Ok", '2028-01-01 00:00:02;Radar;D;Ok;"a\nb";c', "2028-01-01 00:00:03;;\"\";Ok;last"]
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    write(folder, {"a.csv": "\n".join([SHORT, *records])})
    found = Q.import_export_folder(spark, folder, scratch_dir).orderBy("id").collect()
    assert [(r.id, r.type, r.object, r.description) for r in found] == [(1, "Radar", '5" pole', "x"), (2, None, "", "last")]
    bad = spark.read.parquet(f"{scratch_dir}/import_export_folder/quarantine").orderBy("line_no").collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.reason) for r in bad] == [
        ("a.csv", 3, "unreadable timestamp"), ("a.csv", 4, "expected 5 fields, found 1"), ("a.csv", 5, "expected 5 fields, found 4"), ("a.csv", 6, "expected 5 fields, found 6"),
    ]


@pytest.mark.parametrize("content", ["a;b;c\n1;2;3", LONG + ";x", b"\xff\xfe" + SHORT.encode()])
def test_unreadable_files_stop_the_run(spark, scratch_dir, content):
    write(scratch_dir, {"good.csv": LONG, "wrong.csv": content})
    with pytest.raises(Exception, match="wrong.csv"):
        Q.import_export_folder(spark, f"{scratch_dir}/*.csv", scratch_dir)


def test_missing_folder_stops_the_run(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        Q.import_export_folder(spark, f"{scratch_dir}/none", scratch_dir)


def test_same_as_loaded_lines(spark, scratch_dir, odd_dir):
    """Files written from the loaded lines give the event log that those lines give."""
    lines = spark.read.parquet(f"{odd_dir}/log_lines.parquet").orderBy("file_name", "line_no").collect()
    texts = {}
    for row in lines:
        texts.setdefault(row.file_name, []).append(row.line)
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    write(folder, {name: "\n".join(rows) + "\n" for name, rows in texts.items()})
    found = Q.import_export_folder(spark, folder, scratch_dir)
    assert sorted(map(str, found.collect())) == sorted(map(str, Q.ingest_export_files(spark, odd_dir, scratch_dir).collect()))


def test_whole_files_of_the_tables(spark, scratch_dir, odd_dir):
    files = spark.read.parquet(f"{odd_dir}/export_files.parquet").orderBy("file_id").collect()
    folder = os.path.join(scratch_dir, "in")
    os.mkdir(folder)
    write(folder, {f"{r.file_id:012d}.csv": r.content for r in files})
    found = Q.import_export_folder(spark, folder, scratch_dir).orderBy("id").collect()
    expected = []
    for r in files:
        rows = list(csv.reader(io.StringIO(r.content.removeprefix("﻿"), newline=""), delimiter=";"))
        for row in rows[1:]:
            try:
                times = [t and dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S.%f" if "." in t else "%Y-%m-%d %H:%M:%S") for t in row[: 1 if len(rows[0]) == 5 else 2]]
            except ValueError:
                continue
            if len(row) == len(rows[0]):
                expected.append((times[0] or None, row[-1]))
    assert [(r.at, r.description or "") for r in found] == expected
