"""Catalogue operators: the movie–genre bridge and genre reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.numeric import percent
from cinemetric.operators.cleaning import TYPED_TABLES_SQL
from cinemetric.operators.ranking import top_k


def movie_genres(movies: DataFrame, sep: str = r"\|") -> DataFrame:
    """One row per non-empty genre token of every catalogue row.

    Tokens are neither trimmed nor case-folded; a repeated token or a movie
    listed twice gives repeated rows. This bridge is what genre reports join through.
    """
    return (
        movies.select("movie_id", F.explode(F.split(F.col("genres"), sep)).alias("genre"))
        .where(F.col("genre") != "")
    )


def genre_multiplicities(movies: DataFrame) -> DataFrame:
    """The bridge with one row per movie and genre, and how often it has them (``m``)."""
    return movie_genres(movies).groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("m"))


def top_genres(movies: DataFrame, k: int = 2) -> DataFrame:
    """The k genres with the most bridge rows, ties by genre ascending.

    Genres are ranked by catalogue size, not by ratings.
    """
    counts = movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("genre_count"))
    return top_k(counts, [F.desc("genre_count"), F.asc("genre")], k)


def numbered_top_genres(movies: DataFrame, k: int = 2) -> DataFrame:
    """:func:`top_genres` with a 1-based ``slot`` column (at most k rows)."""
    w = Window.orderBy(F.desc("genre_count"), F.asc("genre"))
    return top_genres(movies, k).withColumn("slot", F.row_number().over(w))


def genre_distribution(movies: DataFrame) -> DataFrame:
    """Distinct movies per genre and their share of all catalogue rows.

    The denominator counts every catalogue row, repeats and rows without a
    genre token included, so shares need not sum to 100.
    """
    per_genre = movie_genres(movies).groupBy("genre").agg(
        F.countDistinct("movie_id").alias("movie_count")
    )
    # The catalogue size is a scalar subquery: one global count, no join.
    total = movies.agg(F.count(F.lit(1))).scalar()
    return (
        per_genre.select("genre", "movie_count", percent("movie_count", total).alias("share_pct"))
        .orderBy(F.desc("movie_count"), F.asc("genre"))
    )


def genre_pair_cooccurrence(movies: DataFrame) -> DataFrame:
    """Movies carrying each unordered pair of different genres (``genre_a < genre_b``).

    Pairs are formed per movie from its distinct genres, so the work per movie
    is the square of its genre count, which is small and bounded by the genre
    vocabulary, never by the number of movies in a genre.
    """
    distinct = movie_genres(movies).select("movie_id", "genre").distinct()
    per_movie = distinct.groupBy("movie_id").agg(F.array_sort(F.collect_list("genre")).alias("gs"))
    pairs = per_movie.select(
        "movie_id",
        F.explode(
            F.flatten(
                F.transform(
                    F.col("gs"),
                    lambda a, i: F.transform(
                        F.slice(F.col("gs"), i + 2, F.size(F.col("gs"))),
                        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")),
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("movie_count")
    )


def current_catalogue(movies: DataFrame) -> DataFrame:
    """The current entry of each movie: latest ``landed_at``, then greatest title, then genres.

    An aggregate of ``max(struct(...))`` keeps one row per movie with map-side
    partial aggregation, so even a movie listed many times never gathers its
    rows in one place.
    """
    latest = movies.groupBy("movie_id").agg(
        F.max(F.struct("landed_at", "title", "genres")).alias("cur")
    )
    return latest.select(
        "movie_id",
        F.col("cur.title").alias("title"),
        F.col("cur.genres").alias("genres"),
        F.col("cur.landed_at").alias("landed_at"),
    )


# ----------------------------------------------------------------------------
# DuckDB SQL over the landed tables stating the same results, used to test the operators above.

MOVIE_GENRES_SQL = f"""{TYPED_TABLES_SQL}
SELECT movie_id, genre FROM movie_genres
"""

TOP_GENRES_SQL = f"""{TYPED_TABLES_SQL}
SELECT genre, count(*) AS genre_count FROM movie_genres
GROUP BY genre ORDER BY genre_count DESC, genre LIMIT 2
"""

GENRE_DISTRIBUTION_SQL = f"""{TYPED_TABLES_SQL}
SELECT genre, count(DISTINCT movie_id) AS movie_count,
       CAST((20000 * count(DISTINCT movie_id) + (SELECT count(*) FROM movies))
            // (2 * (SELECT count(*) FROM movies)) AS DOUBLE) / 100 AS share_pct
FROM movie_genres GROUP BY genre ORDER BY movie_count DESC, genre
"""

GENRE_PAIR_COOCCURRENCE_SQL = f"""{TYPED_TABLES_SQL},
d AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count
FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre
"""
