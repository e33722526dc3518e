"""The eleven reports and the genre bridge on a small hand-checked dataset."""

from __future__ import annotations

from cinemetric.operators import catalogue, movies, tags, users
from tests.fixtures import movies_df, ratings_df, tags_df


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_movie_genres(spark):
    got = sorted(rows(catalogue.movie_genres(movies_df(spark))))
    assert got == [(1, "Comedy"), (1, "Drama"), (2, "Drama"), (3, "Comedy"), (3, "SciFi"), (4, "Drama")]


def test_top_genres(spark):
    assert rows(catalogue.top_genres(movies_df(spark))) == [("Drama", 3), ("Comedy", 2)]


def test_rating_distribution(spark):
    assert rows(users.rating_distribution(ratings_df(spark))) == [
        (1.0, 2, 18.18), (1.5, 1, 9.09), (2.0, 1, 9.09), (4.0, 3, 27.27), (4.5, 3, 27.27), (5.0, 1, 9.09),
    ]


def test_top_active_users_breaks_ties_by_id(spark):
    assert rows(users.top_active_users(ratings_df(spark), 4)) == [(1, 4), (2, 3), (3, 2), (4, 1)]


def test_top_user_contribution(spark):
    assert rows(users.top_user_contribution(ratings_df(spark))) == [(1, 36.36)]


def test_user_genre_preference(spark):
    got = rows(users.user_genre_preference(ratings_df(spark), movies_df(spark), 2))
    assert got == [
        (1, "Drama", 3), (1, "Comedy", 2), (1, "SciFi", 1), (2, "Comedy", 2), (2, "Drama", 2), (2, "SciFi", 1),
    ]


def test_genre_distribution(spark):
    assert rows(catalogue.genre_distribution(movies_df(spark))) == [
        ("Drama", 3, 60.0), ("Comedy", 2, 40.0), ("SciFi", 1, 20.0),
    ]


def test_top_rated_movies(spark):
    got = rows(movies.top_rated_movies(ratings_df(spark), movies_df(spark), min_ratings=3))
    assert got == [(1, 4.5, 4, "Alpha, The (1995)"), (3, 2.0, 3, "Gamma")]


def test_user_genre_consistency(spark):
    got = sorted(rows(users.user_genre_consistency(ratings_df(spark), movies_df(spark))))
    assert got == [
        (1, "Drama", "Comedy", 3.67, 4.5, 0.83, "moderate"),
        (2, "Drama", "Comedy", 4.25, 2.5, 1.75, "inconsistent"),
        (3, "Drama", "Comedy", 4.5, 2.75, 1.75, "inconsistent"),
        (5, "Drama", "Comedy", 4.5, 4.5, 0.0, "high"),
    ]


def test_consistency_distribution(spark):
    c = users.user_genre_consistency(ratings_df(spark), movies_df(spark))
    assert sorted(rows(users.consistency_distribution(c))) == [("high", 1), ("inconsistent", 2), ("moderate", 1)]


def test_high_and_low_score_tags(spark):
    r, t = ratings_df(spark), tags_df(spark)
    assert rows(tags.high_score_tags(r, t)) == [("fun", 2), ("Fun", 1)]
    # Movie 3's mean is exactly 2.0, inside the low cohort.
    assert rows(tags.low_score_tags(r, t)) == [("dull", 2), ("unknown", 1)]


def test_tag_rating_preference(spark):
    got = rows(tags.tag_rating_preference(ratings_df(spark), tags_df(spark), min_movies=2))
    assert got == [("fun", 4.38, 2, 2), ("dull", 1.88, 2, 2)]


def test_user_genre_consistency_with_chosen_genres(spark):
    got = sorted(rows(users.user_genre_consistency(ratings_df(spark), movies_df(spark), genres=("Comedy", "SciFi"))))
    # Comedy is on movies 1 and 3, SciFi on movie 3; users 4 and 5 rated no SciFi movie.
    assert got == [
        (1, "Comedy", "SciFi", 4.5, 4.0, 0.5, "moderate"),
        (2, "Comedy", "SciFi", 2.5, 1.0, 1.5, "inconsistent"),
        (3, "Comedy", "SciFi", 2.75, 1.0, 1.75, "inconsistent"),
    ]
