"""Reports over all ratings deal them out to many tasks before they group them, and hold no popular movie's ratings."""

from __future__ import annotations

import re

import pytest

from cinemetric.operators import cube, history, users


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    ratings = spark.sql(
        "SELECT int(id % 7) AS user_id, int(id % 5) AS movie_id, double(id % 6) AS rating, id * 700000 AS rated_at, timestamp'2024-01-01' AS landed_at FROM range(60)"
    )
    movies = spark.createDataFrame([(0, "A (1990)", "Drama|War"), (1, "B (1991)", "Drama"), (2, "C (2004)", ""), (3, "D", "War|War")], "movie_id int, title string, genres string")
    return ratings, movies.selectExpr("*", "timestamp'2023-01-01' AS landed_at")


def dealt_first(df, *keys: str) -> bool:
    """Whether rows go to 200 tasks by ``keys``, without sums by the user made before."""
    columns = ", ".join(rf"{k}#\d+L?" for k in keys)
    plan = plan_of(df)
    found = re.search(rf"hashpartitioning\({columns}, 200\), REPARTITION_BY_NUM", plan)
    return bool(found) and not re.search(r"HashAggregate\(keys=\[[^]]*user_id#", plan[found.end():])


def test_genre_rating_summary_spreads_ratings(tables):
    assert dealt_first(users.genre_rating_summary(*tables), "genre", "user_id")


def test_user_genre_counts_spreads_ratings(tables):
    assert dealt_first(users.user_genre_counts(*tables), "user_id", "genre")


def test_user_favourite_genre_spreads_counts(tables):
    assert re.search(r"hashpartitioning\(user_id#\d+, 200\), REPARTITION_BY_NUM", plan_of(users.user_favourite_genre(*tables)))


def test_ratings_as_catalogued_sorts_no_ratings(tables):
    ratings, movies = tables
    plan = plan_of(history.ratings_as_catalogued(ratings, history.movie_catalogue_history(movies)))
    assert "ShuffledHashJoin" in plan


def test_rating_totals_cube_copies_no_row_of_a_user(tables):
    plan = plan_of(cube.rating_totals_cube(*tables))
    copied = [line for line in plan.splitlines() if "Expand" in line]
    assert copied and not any("user_id" in line for line in copied)
