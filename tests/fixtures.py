"""Small typed tables built by the tests, with hand-computed expected results."""

from __future__ import annotations

import datetime as dt

LANDED = dt.datetime(2023, 1, 1, 2, 0)

MOVIES = [
    (1, "Alpha, The (1995)", "Drama|Comedy"),
    (2, "Beta", "Drama"),
    (3, "Gamma", "Comedy|SciFi"),
    (4, "Delta", "Drama"),
    (5, "Epsilon", ""),
]
RATINGS = [
    (1, 1, 5.0), (1, 2, 4.0), (1, 3, 4.0), (1, 4, 2.0), (2, 1, 4.0), (2, 2, 4.5),
    (2, 3, 1.0), (3, 1, 4.5), (3, 3, 1.0), (4, 4, 1.5), (5, 1, 4.5),
]
TAGS = [
    (1, 1, "fun"), (2, 1, "fun"), (1, 2, "fun"), (2, 2, "Fun"), (1, 3, "dull"),
    (4, 4, "dull"), (3, 3, "unknown"), (3, 1, ""), (1, 5, "fun"),
]


def movies_df(spark, rows=MOVIES):
    return spark.createDataFrame(
        [(m, t, g, LANDED) for m, t, g in rows], "movie_id int, title string, genres string, landed_at timestamp"
    )


def ratings_df(spark, rows=RATINGS):
    return spark.createDataFrame(
        [(u, m, r, 1_600_000_000 + i, LANDED) for i, (u, m, r) in enumerate(rows)],
        "user_id int, movie_id int, rating double, rated_at bigint, landed_at timestamp",
    )


def tags_df(spark, rows=TAGS):
    return spark.createDataFrame(
        [(u, m, t, None, LANDED) for u, m, t in rows],
        "user_id int, movie_id int, tag string, tagged_at bigint, landed_at timestamp",
    )
