"""Reports kept current from changes, exported arrays, day summaries, rating scales and late files."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from cinemetric.operators.active_users import active_users, active_users_by_period, day_summaries, merged_summaries
from cinemetric.operators.cleaning import clean_ratings, quarantine_ratings
from cinemetric.plans import current_reports, jobs
from cinemetric.plans.reports import REPORTS, export_report_arrays, write_reports
from cinemetric.sources.versions import superseded
from cinemetric.streaming import loads


def _records(reports) -> dict[str, list[str]]:
    out = defaultdict(list)
    for r in current_reports.report_records(reports).collect():
        out[r.report].append(r.record)
    return {name: sorted(rows) for name, rows in out.items()}


def _recomputed(ratings, tags, movies) -> dict[str, list[str]]:
    tables = {"ratings": ratings, "tags": tags, "movies": movies}
    return _records({r.name: r.build(tables) for r in REPORTS})


def test_reports_kept_current_equal_a_full_computation(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    typed = [jobs.ratings(spark, base), jobs.tags(spark, base), jobs.movies(spark, base)]
    typed = [t.persist() for t in typed]

    def landed(first: str, last: str):
        return [t.where(F.col("landed_at").between(F.lit(first).cast("timestamp"), F.lit(last).cast("timestamp"))) for t in typed]

    def load(*rows):
        current_reports.load_changes(spark, scratch, *rows)

    # A later year first, then one that overlaps it, then the rest.
    load(*landed("2023-01-01", "2024-01-01"))
    load(*landed("2022-06-01", "2023-03-01"))
    assert _records(current_reports.read_reports(spark, scratch)) == _recomputed(*landed("2022-06-01", "2024-01-01"))
    load(*typed)
    everything = _recomputed(*typed)
    assert _records(current_reports.read_reports(spark, scratch)) == everything
    load(*landed("2022-01-01", "2022-12-01"))
    assert _records(current_reports.read_reports(spark, scratch)) == everything

    users = [r.user_id for r in typed[0].groupBy("user_id").count().orderBy(F.desc("count")).limit(3).collect()]
    expected = _recomputed(*[t.where(~F.col("user_id").isin(users)) for t in typed[:2]], typed[2])
    for _ in range(2):
        current_reports.erase_users(spark, scratch, users)
        assert _records(current_reports.read_reports(spark, scratch)) == expected
    assert expected != everything
    assert superseded(spark, f"{scratch}/state").count() == 5


def test_report_arrays_are_whole_and_ordered(spark, scratch):
    ratings = spark.createDataFrame(
        [(1, 1, 3.0), (2, 1, 4.0), (2, 2, 4.125), (3, 2, 4.0)], "user_id int, movie_id int, rating double"
    )
    tags = spark.createDataFrame([(m, t) for m in (1, 2) for t in ("007", 'quote " é')], "movie_id int, tag string")
    movies = spark.createDataFrame([(1, "A", "x|y"), (2, "B", "x")], "movie_id int, title string, genres string")
    write_reports(spark, {"ratings": ratings, "tags": tags, "movies": movies}, f"{scratch}/csv")
    for _ in range(2):
        export_report_arrays(spark, f"{scratch}/csv", f"{scratch}/json")
    found = {}
    for name in (r.name for r in REPORTS):
        files = [f for f in os.listdir(f"{scratch}/json/{name}") if f.startswith("part-")]
        assert len(files) == 1
        with open(f"{scratch}/json/{name}/{files[0]}", encoding="utf-8") as f:
            found[name] = json.load(f)
    assert found["top_active_users"] == [{"user_id": u, "rating_count": n} for u, n in ((2, 2), (1, 1), (3, 1))]
    assert [r["rating"] for r in found["rating_distribution"]] == [3.0, 4.0, 4.13]
    assert found["top_rated_movies"] == []
    assert found["low_score_tags"] == []
    assert found["genre_distribution"][0] == {"genre": "x", "movie_count": 2, "share_pct": 100.0}


def test_active_users_of_any_period(spark):
    rng = random.Random(1)
    start = dt.date(2023, 12, 20)
    rows = [(rng.randint(1, 300), rng.choice([0, 1, 2, 5, 9, 40])) for _ in range(2000)]
    seconds = lambda day: int(dt.datetime(2023, 12, 20 + 0, 5, tzinfo=dt.timezone.utc).timestamp()) + day * 86400
    landed = dt.datetime(2024, 6, 1)
    table = [(u, 1, 4.0, seconds(d), landed) for u, d in rows]
    table += [(1, 1, 4.0, None, landed), (1, 1, 4.0, -5, landed), (1, 1, 4.0, seconds(900), landed)]
    ratings = spark.createDataFrame(table, "user_id int, movie_id int, rating double, rated_at long, landed_at timestamp")
    whole = day_summaries(ratings)
    parts = merged_summaries(day_summaries(ratings.where("user_id % 2 = 0")), day_summaries(ratings.where("user_id % 2 = 1")))
    for summaries in (whole, parts, merged_summaries(whole, whole)):
        got = {(r.period_days, r.end_day): r.approx_user_count for r in active_users_by_period(summaries, (1, 7, 30)).collect()}
        for period in (1, 7, 30):
            for end in range(41):
                exact = len({u for u, d in rows if end - period < d <= end})
                found = got.pop((period, start + dt.timedelta(end)), 0)
                assert abs(found - exact) <= 0.1 * exact
        assert not got
    assert active_users(whole, "2023-12-21", "2023-12-22").first()[0] == len({u for u, d in rows if d in (1, 2)})
    assert active_users_by_period(whole.where("false")).count() == 0


def test_other_rating_scales(spark):
    texts = ["0", "0.9", "1", "1.0", "01.00", "10", "10.000", "10.00000000000000000000001", "9.99", "0.99999999999999999999999999",
             "1e1", ".", "", None, "9" * 60, "0" * 60 + "7", ".5", "5.", "-1", " 7"]
    rows = [("1", "1", t, "5", dt.datetime(2024, 1, 1), "f") for t in texts]
    raw = spark.createDataFrame(rows, "user_id string, movie_id string, rating string, rated_at string, landed_at timestamp, src_file string")
    assert [r.rating for r in clean_ratings(raw, scale=("1", "10")).collect()] == [1.0, 1.0, 1.0, 10.0, 10.0, 9.99, 7.0, 5.0]
    assert quarantine_ratings(raw, scale=("1", "10")).count() == len(texts) - 8
    assert [r.rating for r in clean_ratings(raw, scale=("0.5", "0.9")).collect()] == [0.9, 0.5]
    assert clean_ratings(raw, scale=("0.0", "5.0")).collect() == clean_ratings(raw).collect()


def test_files_landed_long_ago_are_loaded(spark, scratch):
    landing = f"{scratch}/landing"
    for table in ("ratings_raw", "tags_raw", "movies_raw"):
        os.makedirs(f"{landing}/{table}")

    def land(name: str, days_ago: int) -> None:
        path = f"{landing}/ratings_raw/{name}.csv"
        with open(path, "w") as f:
            f.write("1,2,4.0,1600000000\n")
        then = dt.datetime.now().timestamp() - days_ago * 86400
        os.utime(path, (then, then))

    land("new", 0)
    loads.load_csv_files(spark, landing, f"{scratch}/out", f"{scratch}/checkpoint")
    land("year-old", 365)
    for _ in range(2):
        loads.load_csv_files(spark, landing, f"{scratch}/out", f"{scratch}/checkpoint")
    files = loads.reconcile_files(spark, f"{scratch}/out").collect()
    assert len(files) == 2 and all(r.loaded_count == 1 for r in files)
