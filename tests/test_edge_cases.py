"""Boundaries: rounding, bands, cohorts, empty input and one genre."""

from __future__ import annotations

from cinemetric.operators import catalogue, movies, tags, users
from tests.fixtures import movies_df, ratings_df, tags_df


def test_half_up_rounding_on_exact_values(spark):
    # 17/8 = 2.125 must round to 2.13, and 1.005 to 1.01.
    r = ratings_df(spark, [(1, 1, 2.0)] * 7 + [(1, 1, 3.0)] + [(2, 2, 1.0)] * 199 + [(2, 2, 2.0)])
    m = movies_df(spark, [(1, "A", "X"), (2, "B", "X")])
    got = dict((row.movie_id, row.avg_rating) for row in movies.top_rated_movies(r, m, min_ratings=1).collect())
    assert got == {1: 2.13, 2: 1.01}


def test_gap_bands_are_exact(spark):
    # Means 4.1 and 3.6 give a gap of exactly 0.5: moderate, not high.
    rows = [(1, 1, 4.1), (1, 2, 3.6), (2, 1, 4.1), (2, 2, 3.1)]
    m = movies_df(spark, [(1, "A", "Drama"), (2, "B", "Comedy"), (3, "C", "Drama")])
    got = {r.user_id: (r.rating_gap, r.consistency_level) for r in users.user_genre_consistency(ratings_df(spark, rows), m).collect()}
    assert got == {1: (0.5, "moderate"), 2: (1.0, "inconsistent")}


def test_mean_just_below_threshold_is_out(spark):
    # 3.996 rounds to 4.0 for display but stays out of the high cohort.
    rows = [(u, 1, 4.0) for u in range(249)] + [(999, 1, 3.0)]
    t = tags_df(spark, [(1, 1, "x")])
    assert tags.high_score_tags(ratings_df(spark, rows), t).count() == 0


def test_min_counts_are_inclusive(spark):
    rows = [(u, 1, 4.0) for u in range(14)] + [(u, 2, 4.0) for u in range(15)]
    m = movies_df(spark, [(1, "A", "X"), (2, "B", "X")])
    assert [r.movie_id for r in movies.top_rated_movies(ratings_df(spark, rows), m).collect()] == [2]


def test_repeated_genre_counts_twice_in_bridge_once_in_distribution(spark):
    m = movies_df(spark, [(1, "A", "Drama|Drama")])
    assert [tuple(r) for r in catalogue.top_genres(m).collect()] == [("Drama", 2)]
    assert [tuple(r) for r in catalogue.genre_distribution(m).collect()] == [("Drama", 1, 100.0)]


def test_uncatalogued_movie(spark):
    r = ratings_df(spark, [(1, 9, 4.0)] * 20)
    m = movies_df(spark, [(1, "A", "X")])
    assert movies.top_rated_movies(r, m).count() == 0
    assert [tuple(x) for x in movies.orphan_ratings(r, m).collect()] == [(9, 20, 1)]


def test_empty_ratings_and_single_genre(spark):
    r = ratings_df(spark, [])
    m = movies_df(spark, [(1, "A", "Drama")])
    assert [tuple(x) for x in users.top_user_contribution(r).collect()] == [(0, None)]
    assert users.rating_distribution(r).count() == 0
    one = ratings_df(spark, [(1, 1, 4.0)])
    assert users.user_genre_consistency(one, m).count() == 0
