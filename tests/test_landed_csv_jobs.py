"""From landed CSV files to typed tables and JSON reports, in one run and as a stream."""

from __future__ import annotations

import os
import shutil

from cinemetric.plans import refresh, reports
from cinemetric.sources.reports import read_report
from cinemetric.streaming import loads

# Made-up landed files: a header line, a quoted comma and line break, an out-of-range rating and a bad id.
FILES = {
    "ratings_raw/2023/a.csv": "UserID,MovieID,Rating,Timestamp\n1,1,4.0,100\n1,1,4.0,100\n2,1,9,100\n",
    "ratings_raw/b.csv": "x,1,3.0,\n 2 ,1,3.5,\n",
    "tags_raw/a.csv": '1,1,"good, ""old""\nfilm",7\n,1,lost,7\n',
    "movies_raw/a.csv": '1,"Alpha, The (1995)",Drama|Comedy\n2,,Drama\n',
}
FILE_COUNTS = [
    ("movies_raw", "a.csv", 2, 1, 1),
    ("ratings_raw", "2023/a.csv", 4, 2, 2),
    ("ratings_raw", "b.csv", 2, 1, 1),
    ("tags_raw", "a.csv", 2, 1, 1),
]


def land(folder, files):
    for name, text in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as out:
            out.write(text)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_goes_from_csv_to_json(spark, scratch):
    land(f"{scratch}/in", FILES)
    first = rows(reports.csv_refresh_run(spark, f"{scratch}/in", f"{scratch}/out"))
    assert len(first) == 14
    counts = {(kind, name): n for kind, name, n in first}
    assert [counts["table", t] for t in ("ratings", "tags", "movies")] == [3, 1, 1]
    assert counts["report", "rating_distribution"] == 2 and counts["report", "top_rated_movies"] == 0
    assert spark.read.json(f"{scratch}/out/json/rating_distribution").count() == 2
    schema = reports.REPORT_SCHEMAS["rating_distribution"]
    assert rows(read_report(spark, f"{scratch}/out/reports/rating_distribution", schema)) == [
        (3.5, 1, 33.33), (4.0, 2, 66.67),
    ]
    assert rows(reports.csv_refresh_run(spark, f"{scratch}/in", f"{scratch}/out")) == first


def test_refresh_writes_tables_without_rows(spark, scratch):
    for table in ("ratings_raw", "tags_raw", "movies_raw"):
        os.makedirs(f"{scratch}/in/{table}")
    counts = rows(reports.csv_refresh_run(spark, f"{scratch}/in", f"{scratch}/out"))
    assert len(counts) == 14
    assert all(n == 0 for kind, _, n in counts if kind == "table")


def test_refresh_command_prints_every_output(spark, scratch, capsys):
    land(f"{scratch}/in", FILES)
    refresh.main([f"{scratch}/in", f"{scratch}/out"])
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == 14 and "table\tratings\t3" in printed


def test_stream_loads_every_file_once(spark, scratch):
    landing, out, progress = f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress"
    early = {name: text for name, text in FILES.items() if name != "ratings_raw/b.csv"}
    land(landing, early)
    loads.load_csv_files(spark, landing, out, progress, files_per_batch=1)
    assert rows(loads.reconcile_files(spark, out)) == [c for c in FILE_COUNTS if c[1] != "b.csv"]
    # The last batch was written, but the run died before recording it.
    shutil.copytree(progress, f"{scratch}/replayed", ignore=shutil.ignore_patterns("commits"))
    land(landing, {"ratings_raw/b.csv": FILES["ratings_raw/b.csv"]})
    loads.load_csv_files(spark, landing, out, f"{scratch}/replayed", files_per_batch=5)
    assert rows(loads.reconcile_files(spark, out)) == FILE_COUNTS
    lost = spark.read.parquet(f"{out}/tags_raw/rejected").select("user_id", "movie_id", "tag", "tagged_at", "reason")
    assert rows(lost) == [(None, "1", "lost", "7", "missing_field")]
