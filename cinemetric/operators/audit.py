"""Row counts through cleaning and report preparation, as one small table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.cleaning import (
    TYPED_TABLES_SQL,
    clean_movies,
    clean_ratings,
    clean_tags,
    movie_line_is_clean,
    rating_line_is_clean,
    tag_line_is_clean,
)
from cinemetric.operators.tags import tag_pairs
from cinemetric.operators.users import user_genre_preference

AUDIT_STAGES = (
    "ratings_raw",
    "ratings_clean",
    "tags_raw",
    "tags_clean",
    "movies_raw",
    "movies_clean",
    "top_users_with_genres",
    "tag_pairs",
    "rated_movies",
    "tag_pairs_rated",
)


def _stage(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count")


def cleaning_row_audit(ratings_raw: DataFrame, tags_raw: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """Row counts at each stage, one row per stage name in :data:`AUDIT_STAGES`.

    ``top_users_with_genres`` is how many of the 10 most active users have a
    genre preference row; ``tag_pairs`` counts distinct non-empty (movie, tag)
    pairs, ``rated_movies`` distinct rated movies, and ``tag_pairs_rated`` the
    pairs whose movie is rated. Every figure is a global aggregate, so each
    stage is one partial count per partition plus a one-row merge.
    """
    stages = [
        _raw_and_clean("ratings", ratings_raw, rating_line_is_clean()),
        _raw_and_clean("tags", tags_raw, tag_line_is_clean()),
        _raw_and_clean("movies", movies_raw, movie_line_is_clean()),
    ]
    typed = preparation_counts(clean_ratings(ratings_raw), clean_tags(tags_raw), clean_movies(movies_raw))
    return _union(stages).unionByName(typed)


def _raw_and_clean(name: str, raw: DataFrame, keep: Column) -> DataFrame:
    # One scan counts the raw lines and the lines cleaning keeps.
    counts = raw.agg(F.count(F.lit(1)).alias("raw"), F.count(F.when(keep, 1)).alias("clean"))
    pairs = F.array(
        F.struct(F.lit(f"{name}_raw").alias("stage"), F.col("raw").alias("row_count")),
        F.struct(F.lit(f"{name}_clean").alias("stage"), F.col("clean").alias("row_count")),
    )
    return counts.select(F.inline(pairs))


def preparation_counts(ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> DataFrame:
    """The report-preparation stages of the audit, from typed tables.

    A pipeline that has just written the typed tables (and observed the raw
    and clean counts while writing) adds these four rows without touching the
    raw tables again.
    """
    pairs = tag_pairs(tags)
    rated = ratings.select("movie_id").distinct()
    return _union(
        [
            _stage("top_users_with_genres", user_genre_preference(ratings, movies, 10).select("user_id").distinct()),
            _stage("tag_pairs", pairs),
            _stage("rated_movies", rated),
            _stage("tag_pairs_rated", pairs.join(rated, "movie_id", "left_semi")),
        ]
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# DuckDB SQL over the landed tables stating the same result, used to test the audit above.
CLEANING_ROW_AUDIT_SQL = f"""{TYPED_TABLES_SQL},
top AS (SELECT user_id FROM ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10),
pairs AS (SELECT DISTINCT movie_id, tag FROM tags WHERE tag <> ''),
rated AS (SELECT DISTINCT movie_id FROM ratings)
SELECT 'ratings_raw' AS stage, count(*) AS row_count FROM ratings_raw
UNION ALL SELECT 'ratings_clean', count(*) FROM ratings
UNION ALL SELECT 'tags_raw', count(*) FROM tags_raw
UNION ALL SELECT 'tags_clean', count(*) FROM tags
UNION ALL SELECT 'movies_raw', count(*) FROM movies_raw
UNION ALL SELECT 'movies_clean', count(*) FROM movies
UNION ALL SELECT 'top_users_with_genres', count(DISTINCT r.user_id)
  FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id WHERE r.user_id IN (SELECT user_id FROM top)
UNION ALL SELECT 'tag_pairs', count(*) FROM pairs
UNION ALL SELECT 'rated_movies', count(*) FROM rated
UNION ALL SELECT 'tag_pairs_rated', count(*) FROM pairs WHERE movie_id IN (SELECT movie_id FROM rated)
"""
