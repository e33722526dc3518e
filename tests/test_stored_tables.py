"""Stored tables replaced as a whole: versions, erased users and the rating feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cinemetric.operators import history
from cinemetric.plans import erasure
from cinemetric.plans.reports import REPORT_SCHEMAS
from cinemetric.sources import versions
from cinemetric.sources.reports import read_report
from tests.fixtures import movies_df

DAY_1, DAY_2, DAY_3 = (dt.datetime(2023, 1, d, 2) for d in (1, 2, 3))
RAW = "user_id string, movie_id string, rating string, rated_at string, landed_at timestamp, src_file string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_version_is_read_only_when_complete(spark, scratch):
    path = f"{scratch}/table"
    assert versions.current(spark, path) is None
    versions.publish(spark.range(3), path)
    # A run that died while writing leaves a folder that no record names.
    spark.range(9).write.parquet(f"{path}/rows-unfinished")
    assert versions.current(spark, path).count() == 3
    versions.publish(versions.current(spark, path).where("id > 0"), path)
    assert rows(versions.current(spark, path)) == [(1,), (2,)]
    assert [r.version for r in versions.superseded(spark, path).collect()] == [1]


def test_erasing_users_leaves_every_other_row(spark, scratch):
    # Made-up lines; the ids ' 17 ' and '0017' both read as 17, '1.7' as nobody.
    ratings = spark.createDataFrame(
        [("17", "1", "4.0", "5", DAY_1, "a"), ("1", "1", "3.0", "5", DAY_1, "a"), ("1", "1", "3.0", "5", DAY_1, "a"),
         (" 17 ", "1", "9", "5", DAY_1, "a"), ("0017", "1", "x", None, DAY_1, "a"), ("1.7", "1", "3", "5", DAY_1, "a"),
         (None, "1", "3", "5", DAY_1, "a")], RAW)
    tags = spark.createDataFrame(
        [("2", "1", "fun", "5", DAY_1, "a")], RAW.replace("rating ", "tag ").replace("rated_at", "tagged_at"))
    store = f"{scratch}/store"
    erasure.store_tables(ratings, tags, store)

    def erase():
        return rows(erasure.erase_users(spark, store, movies_df(spark), [17], f"{scratch}/reports", f"{scratch}/work"))

    assert erase() == [("ratings", 1, 2), ("rejected_ratings", 2, 2), ("tags", 0, 1)]
    report = read_report(spark, f"{scratch}/reports/rating_distribution", REPORT_SCHEMAS["rating_distribution"])
    assert rows(report) == [(3.0, 2, 100.0)]
    assert erase() == [("ratings", 0, 2), ("rejected_ratings", 0, 2), ("tags", 0, 1)]


def test_catalogue_history_starts_a_version_at_each_change(spark):
    days = [dt.datetime(2023, 1, d) for d in range(1, 6)]
    titles = ["A", "A", "A ", "A", "A"]
    entries = [(1, t, "Drama", d) for t, d in zip(titles, days)] + [(1, "0", "Drama", days[0])]
    movies = spark.createDataFrame(entries, "movie_id int, title string, genres string, landed_at timestamp")
    assert rows(history.movie_catalogue_history(movies)) == rows(spark.createDataFrame(
        [(1, "A", "Drama", days[0], days[2]), (1, "A ", "Drama", days[2], days[3]), (1, "A", "Drama", days[3], None)],
        "movie_id int, title string, genres string, valid_from timestamp, valid_to timestamp"))


def test_a_shift_of_exactly_the_limit_is_reported(spark):
    january, march = 0, 60 * 86_400
    lines = [(u, 1, 3.1, january, DAY_1) for u in range(15)] + [(u, 1, 3.6, march, DAY_1) for u in range(15)]
    lines += [(u, 2, 3.1, january, DAY_1) for u in range(15)] + [(u, 2, 3.59, march, DAY_1) for u in range(15)]
    ratings = spark.createDataFrame(lines, "user_id int, movie_id int, rating double, rated_at bigint, landed_at timestamp")
    (found,) = history.movie_rating_shifts(ratings).collect()
    assert (found.movie_id, found.month, found.rating_count, found.earlier_count) == (1, dt.date(1970, 3, 1), 15, 15)
    assert found["shift"] == pytest.approx(0.5)


def test_a_merge_writes_only_the_parts_it_touches(spark, scratch):
    greatest = lambda df: df.groupBy("id").agg(F.max("value").alias("value"))
    numbers = lambda *ids, value=0: spark.createDataFrame([(i, value) for i in ids], "id long, value long")
    merge = lambda rows: versions.merge(rows, scratch, ["id"], greatest, parts=8)
    merge(numbers())
    assert versions.current(spark, scratch).count() == 0
    # The empty table was written as a whole, and so is this one; the next merge deals it into parts.
    versions.publish(numbers(*range(100)), scratch)
    merge(numbers(100))
    assert versions.superseded(spark, scratch).count() == 2
    merge(numbers(7, value=1))
    merge(numbers())
    replaced = versions.superseded(spark, scratch).where("version > 2").collect()
    assert len(replaced) == 1 and 7 in {r.id for r in spark.read.parquet(f"{scratch}/{replaced[0].folder}").collect()}
    assert rows(versions.current(spark, scratch)) == rows(numbers(*range(7), *range(8, 101)).union(numbers(7, value=1)))
