"""Sources and sinks: landed CSV files, report folders, part listing and JSON export."""

from __future__ import annotations

import json
import os

from cinemetric.plans import reports
from cinemetric.sources import landed
from cinemetric.sources.reports import export_json, list_report_parts, read_report, write_report


def test_landed_csv_quotes_padding_and_short_lines(spark, scratch):
    folder = os.path.join(scratch, "landing", "ratings", "2023")
    os.makedirs(folder)
    text = (
        '1,2,4.0,100\n'
        '" 7 ","say ""hi"", ok",5.,\n'
        '3,"line\nbreak",2.5,200\n'
        '4,5\n'
        '6,7,1.0,300,extra\n'
        ',,,\n'
    )
    with open(os.path.join(folder, "ratings-2023-01-01-00.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    df = landed.read_landed_csv(spark, os.path.join(scratch, "landing"))
    got = sorted((tuple(r) for r in df.collect()), key=str)
    src = "ratings/2023/ratings-2023-01-01-00.csv"
    assert got == sorted(
        [
            ("1", "2", "4.0", "100", src),
            (" 7 ", 'say "hi", ok', "5.", None, src),
            ("3", "line\nbreak", "2.5", "200", src),
            ("4", "5", None, None, src),
            ("6", "7", "1.0", "300", src),
            (None, None, None, None, src),
        ],
        key=str,
    )


def test_report_round_trip_keeps_text(spark, scratch):
    rows = [(" padded ", 1.25, 3), ('quote " and, comma', None, 1), ("café 经典", 2.0, 2), ("line\nbreak", 0.5, 0)]
    schema = "tag string, tag_avg_rating double, movie_count bigint"
    df = spark.createDataFrame(rows, schema).repartition(3)
    path = os.path.join(scratch, "report")
    write_report(df, path)
    back = sorted((tuple(r) for r in read_report(spark, path, schema).collect()), key=str)
    assert back == sorted(rows, key=str)
    parts = list_report_parts(spark, path).collect()
    names = sorted(os.path.basename(r.path) for r in parts)
    on_disk = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    assert names == on_disk and all(r.length > 0 for r in parts)


def test_empty_report_keeps_header(spark, scratch):
    path = os.path.join(scratch, "empty")
    write_report(spark.createDataFrame([], "genre string, genre_count bigint"), path)
    texts = [open(os.path.join(path, n)).read() for n in os.listdir(path) if n.startswith("part-")]
    assert any(t.startswith("genre,genre_count") for t in texts)
    assert read_report(spark, path, "genre string, genre_count bigint").count() == 0


def test_export_json_rounds_and_keeps_text(spark, scratch):
    df = spark.createDataFrame([("007", 2.125, None), ("经典", 1.005, 3)], "tag string, share double, n bigint")
    out = os.path.join(scratch, "json")
    assert export_json(df, out) == 2
    lines = []
    for name in sorted(os.listdir(out)):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert sorted(lines, key=str) == sorted(
        [{"tag": "007", "share": 2.13, "n": None}, {"tag": "经典", "share": 1.01, "n": 3}], key=str
    )
    raw = "".join(open(os.path.join(out, n), encoding="utf-8").read() for n in os.listdir(out) if n.startswith("part-"))
    assert "经典" in raw


def test_export_marks_missing_and_empty_reports(spark, scratch):
    report_dir = os.path.join(scratch, "reports")
    write_report(spark.createDataFrame([("Drama", 3)], "genre string, movie_count bigint").selectExpr(
        "genre", "movie_count", "cast(60.0 as double) as share_pct"), os.path.join(report_dir, "genre_distribution"))
    write_report(spark.createDataFrame([], "tag string, tag_count bigint"), os.path.join(report_dir, "high_score_tags"))
    # A damaged part file: a count that is not a number (made up for the test).
    damaged = os.path.join(report_dir, "top_active_users")
    os.makedirs(damaged)
    with open(os.path.join(damaged, "part-00000.csv"), "w") as fh:
        fh.write("user_id,rating_count\n1,12\n2,twelve\n")
    names = ("genre_distribution", "high_score_tags", "low_score_tags", "top_active_users")
    status = {
        r.report: (r.row_count, r.status)
        for r in reports.export_reports_json(spark, report_dir, os.path.join(scratch, "json"), names).collect()
    }
    assert status == {
        "genre_distribution": (1, "ok"),
        "high_score_tags": (0, "empty"),
        "low_score_tags": (0, "failed"),
        "top_active_users": (0, "failed"),
    }


def test_part_listing_skips_sub_folders_and_hidden_files(spark, scratch):
    path = os.path.join(scratch, "listed")
    write_report(spark.createDataFrame([("a", 1)], "tag string, tag_count bigint"), path)
    os.makedirs(os.path.join(path, "nested"))
    with open(os.path.join(path, "nested", "part-99999.csv"), "w") as fh:
        fh.write("tag,tag_count\nb,2\n")
    with open(os.path.join(path, ".part-hidden.csv"), "w") as fh:
        fh.write("x\n")
    listed = sorted(os.path.basename(r.path) for r in list_report_parts(spark, path).collect())
    expected = sorted(n for n in os.listdir(path) if n.startswith("part-") and os.path.isfile(os.path.join(path, n)))
    assert listed == expected and "part-99999.csv" not in listed
    assert list_report_parts(spark, path, prefix="nothing-").count() == 0


def test_paths_with_spaces_and_escapes(spark, scratch):
    root = os.path.join(scratch, "land ing #1+x%")
    os.makedirs(os.path.join(root, "ratings", "2023 q1"))
    with open(os.path.join(root, "ratings", "2023 q1", "f+1 %.csv"), "w") as fh:
        fh.write("1,2,4.0,100\n")
    assert [tuple(r) for r in landed.read_landed_csv(spark, root).collect()] == [
        ("1", "2", "4.0", "100", "ratings/2023 q1/f+1 %.csv")
    ]
    report = os.path.join(root, "rep ort")
    write_report(spark.createDataFrame([("a", 1)], "tag string, tag_count bigint"), report)
    listed = sorted(os.path.basename(r.path) for r in list_report_parts(spark, report).collect())
    assert listed == sorted(n for n in os.listdir(report) if n.startswith("part-"))
