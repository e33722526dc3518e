"""Cleaning rules on single raw lines, with strict and lenient casts."""

from __future__ import annotations

import datetime as dt

import pytest

from cinemetric.functions.text import normal_form
from cinemetric.operators import cleaning

LANDED = dt.datetime(2023, 1, 1, 2, 0)
RATING_RAW = "user_id string, movie_id string, rating string, rated_at string, landed_at timestamp, src_file string"
TAG_RAW = "user_id string, movie_id string, tag string, tagged_at string, landed_at timestamp, src_file string"
MOVIE_RAW = "movie_id string, title string, genres string, landed_at timestamp, src_file string"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", previous)


def clean_rating(spark, rating, uid="1", mid="2", rated_at="100"):
    raw = spark.createDataFrame([(uid, mid, rating, rated_at, LANDED, "f.csv")], RATING_RAW)
    out = cleaning.clean_ratings(raw).collect()
    reason = cleaning.quarantine_ratings(raw).collect()
    assert len(out) + len(reason) == 1
    return (tuple(out[0])[:4] if out else None), (reason[0].reason if reason else None)


@pytest.mark.parametrize(
    "text,value",
    [("4.5", 4.5), ("0", 0.0), ("5.", 5.0), (".5", 0.5), ("3.7", 3.7), ("0004.5", 4.5), ("5.000", 5.0)],
)
def test_valid_ratings(session, text, value):
    row, reason = clean_rating(session, text)
    assert reason is None and row == (1, 2, value, 100)


@pytest.mark.parametrize(
    "text,reason",
    [
        (None, "missing_field"), ("", "missing_field"), ("  ", "missing_field"),
        (" 4.0", "bad_rating_format"), ("4.0 ", "bad_rating_format"), ("-1", "bad_rating_format"),
        ("+4", "bad_rating_format"), ("1e0", "bad_rating_format"), ("NaN", "bad_rating_format"),
        ("4,5", "bad_rating_format"), ("rating", "bad_rating_format"), ("4.0\n", "bad_rating_format"),
        ("1.2.3", "bad_rating_value"), (".", "bad_rating_value"), ("5.5", "bad_rating_value"),
        ("5.0000001", "bad_rating_value"), ("10", "bad_rating_value"),
        ("5.0000000000000000000001", "bad_rating_value"), ("9" * 400, "bad_rating_value"),
    ],
)
def test_rejected_ratings(session, text, reason):
    row, got = clean_rating(session, text)
    assert row is None and got == reason


@pytest.mark.parametrize("uid,value", [(" 7 ", 7), ("007", 7), ("-3", -3), ("\t12", 12), ("2147483647", 2147483647)])
def test_valid_ids(session, uid, value):
    row, _ = clean_rating(session, "4.0", uid=uid)
    assert row[0] == value


@pytest.mark.parametrize("uid", ["userId", "1.5", "1e2", "3000000000", "12e3", "NULL", "abc", "2147483648"])
def test_bad_ids(session, uid):
    row, reason = clean_rating(session, "4.0", uid=uid)
    assert row is None and reason == "bad_id"


@pytest.mark.parametrize("rated_at,value", [(" 1600000000 ", 1600000000), ("x", None), (None, None), ("", None), ("-5", -5)])
def test_event_time(session, rated_at, value):
    row, _ = clean_rating(session, "4.0", rated_at=rated_at)
    assert row[3] == value


def test_header_line_is_rejected(session):
    raw = session.createDataFrame([("UserID", "MovieID", "Rating", "Timestamp", LANDED, "f.csv")], RATING_RAW)
    assert cleaning.clean_ratings(raw).count() == 0
    assert [r.reason for r in cleaning.quarantine_ratings(raw).collect()] == ["bad_rating_format"]


@pytest.mark.parametrize(
    "tag,clean",
    [
        (None, "unknown"), ("  ", "unknown"), (" Dark comedy ", "Dark comedy"), ("sci-fi", "scifi"),
        ("caf\u00e9", "caf"), ("cafe\u0301", "cafe"), ("!!!", ""), ("\u7ecf\u5178", ""), ("a !", "a "),
        ("! !", " "), ("007", "007"), ("a\tb", "a\tb"), ("no\u00a0break", "nobreak"),
        ("\uff46\uff55\uff4c\uff4c", ""),
    ],
)
def test_tag_cleaning(session, tag, clean):
    raw = session.createDataFrame([("1", "2", tag, "5", LANDED, "f.csv")], TAG_RAW)
    assert [r.tag for r in cleaning.clean_tags(raw).collect()] == [clean]


@pytest.mark.parametrize(
    "genres,clean",
    [
        (None, "Unknown"), ("  ", "Unknown"), ("Sci-Fi", "SciFi"), ("(no genres listed)", "no genres listed"),
        ("3D", "D"), ("123", ""), ("Drama|3D", "Drama|D"), ("Comédie", "Comdie"), ("Drama, Comedy", "Drama Comedy"),
        (" Drama ", " Drama "),
    ],
)
def test_genre_cleaning(session, genres, clean):
    raw = session.createDataFrame([("1", "T", genres, LANDED, "f.csv")], MOVIE_RAW)
    assert [r.genres for r in cleaning.clean_movies(raw).collect()] == [clean]


@pytest.mark.parametrize("title,kept", [(None, False), ("  ", False), (" Up (2009) ", True)])
def test_title_rules(session, title, kept):
    raw = session.createDataFrame([("1", title, "Drama", LANDED, "f.csv")], MOVIE_RAW)
    got = [r.title for r in cleaning.clean_movies(raw).collect()]
    assert got == ([title] if kept else [])


def test_reject_summary_partitions_each_table(session):
    ratings = session.createDataFrame(
        [("1", "2", "4.0", "1", LANDED, "f"), ("", "2", "4.0", "1", LANDED, "f"), ("x", "2", "4.0", "1", LANDED, "f"),
         ("x", "2", "4.0", "1", LANDED, "f")],
        RATING_RAW,
    )
    tags = session.createDataFrame([("1", " ", "t", "1", LANDED, "f")], TAG_RAW)
    movies = session.createDataFrame([("m", "T", "G", LANDED, "f")], MOVIE_RAW)
    got = sorted(tuple(r) for r in cleaning.reject_summary(ratings, tags, movies).collect())
    assert got == [
        ("movies_raw", "bad_id", 1), ("ratings_raw", "bad_id", 2), ("ratings_raw", "missing_field", 1),
        ("tags_raw", "missing_field", 1),
    ]


def test_tag_normal_form():
    # Case, width, accent encoding and spacing fold together; punctuation stays.
    assert normal_form("Dark  Plot ") == normal_form("DARK PLOT") == "dark plot"
    assert normal_form("ｆｕｎ") == "fun"
    assert normal_form("café") == normal_form("café")
    assert normal_form("slow-burn") != normal_form("slow burn")
