"""Exports of everything stored about a user."""

from __future__ import annotations

import datetime as dt
import os

from cinemetric.plans.data_export import export_users, read_export, stored_lines

LANDED = dt.datetime(2023, 1, 1, 2, 0, 0, 123456)
LINE = "user_id string, movie_id string, {} string, {} string, landed_at timestamp, src_file string"


def test_every_line_of_a_user_is_handed_out_as_written(spark, scratch):
    # Made-up lines; ' 17 ' and '0017' both read as 17, '1.7' as nobody.
    ratings = spark.createDataFrame(
        [(" 17 ", " 1", "4.0", "5", LANDED, "a"), (" 17 ", " 1", "4.0", "5", LANDED, "a"), ("0017", "x", "bad\n\"", None, LANDED, "a"),
         ("1.7", "1", "3", "5", LANDED, "a"), ("2", "1", "3", "5", LANDED, "a"), (None, "1", "3", "5", LANDED, "a")],
        LINE.format("rating", "rated_at"))
    tags = spark.createDataFrame([("17", "9", "", "", LANDED, "t")], LINE.format("tag", "tagged_at"))
    feed = spark.createDataFrame([(5, "2", "1", "1.0", "7", LANDED, "f")], "delivery_id bigint, " + LINE.format("rating", "rated_at"))
    catalogue = spark.createDataFrame([(1, " Alpha"), (2, "Beta")], "movie_id int, title string")
    lines = stored_lines(ratings, tags, feed, catalogue, [17, 2, 99])
    export_users(lines, [17, 2, 99], f"{scratch}/out")

    assert sorted(n for n in os.listdir(f"{scratch}/out") if n.startswith("user")) == ["user_id=17", "user_id=2", "user_id=99"]
    rows = sorted((tuple(r) for r in read_export(spark, f"{scratch}/out").collect()), key=repr)
    alpha = (17, "ratings_raw", None, " 1", " Alpha", "4.0", "5", LANDED, "a")
    assert rows == sorted(
        [alpha, alpha, (17, "ratings_raw", None, "x", None, "bad\n\"", None, LANDED, "a"), (17, "tags_raw", None, "9", None, "", "", LANDED, "t"),
         (2, "ratings_raw", None, "1", " Alpha", "3", "5", LANDED, "a"), (2, "ratings_feed", 5, "1", " Alpha", "1.0", "7", LANDED, "f")], key=repr)
    assert spark.read.text(f"{scratch}/out/user_id=99").count() == 0


def test_a_request_of_users_without_any_lines_is_answered(spark, scratch):
    none = spark.createDataFrame([], LINE.format("rating", "rated_at"))
    feed = spark.createDataFrame([], "delivery_id bigint, " + LINE.format("rating", "rated_at"))
    tags = spark.createDataFrame([], LINE.format("tag", "tagged_at"))
    catalogue = spark.createDataFrame([], "movie_id int, title string")
    export_users(stored_lines(none, tags, feed, catalogue, [1]), [1], f"{scratch}/out")
    assert read_export(spark, f"{scratch}/out").count() == 0
    assert os.path.isdir(f"{scratch}/out/user_id=1")
