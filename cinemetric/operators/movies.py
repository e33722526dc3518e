"""Per-movie statistics and the movie reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.numeric import (
    exact_rating,
    half_up_hundredths,
    hundredths_to_double,
    mean_of_sum,
)
from cinemetric.functions.text import release_year
from cinemetric.operators.catalogue import current_catalogue, movie_genres
from cinemetric.operators.cleaning import TYPED_TABLES_SQL
from cinemetric.operators.ranking import top_k, top_k_per_group


def movie_sums(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating_count, rating_sum`` with an exact decimal sum.

    Every mean, cohort test and rounding of a movie's ratings derives from
    these two exact figures. Count and sum combine map-side, so a movie with a
    tenth of all ratings costs no more than any other.
    """
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.sum(exact_rating("rating")).alias("rating_sum"),
    )


def exact_mean(sum_col: str = "rating_sum", count_col: str = "rating_count"):
    """The exact mean of a decimal sum, as a double."""
    return mean_of_sum(sum_col, count_col)


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per rated movie: count, exact mean, extremes and distinct raters.

    The catalogue is not consulted, so movies missing from it are included.
    """
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.sum(exact_rating("rating")).alias("rating_sum"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.countDistinct("user_id").alias("user_count"),
    )
    return stats.select(
        "movie_id",
        "rating_count",
        exact_mean().alias("avg_rating"),
        "min_rating",
        "max_rating",
        "user_count",
    )


def top_rated_movies(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 20,
    min_ratings: int = 15,
    sums: DataFrame | None = None,
) -> DataFrame:
    """The k best catalogued movies by mean rounded half up to 2 decimals.

    Only movies with at least ``min_ratings`` ratings compete. The title join
    comes before the limit: a movie with several catalogue rows takes a slot per
    row and one without a row takes none. Ties go to the smaller movie id, then
    the smaller title. ``sums`` may pass a precomputed :func:`movie_sums`.
    """
    stats = (
        (movie_sums(ratings) if sums is None else sums)
        .where(F.col("rating_count") >= min_ratings)
        .withColumn("avg_h", half_up_hundredths("rating_sum", "rating_count"))
    )
    joined = stats.join(movies.select("movie_id", "title"), "movie_id")
    best = top_k(joined, [F.desc("avg_h"), F.asc("movie_id"), F.asc("title")], k)
    return best.select(
        "movie_id",
        hundredths_to_double("avg_h").alias("avg_rating"),
        "rating_count",
        "title",
    )


def top_rated_movies_by_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 15
) -> DataFrame:
    """For each genre, its k best movies with at least ``min_ratings`` ratings.

    A movie competes once per genre however often the genre is listed. Ranking
    is by the rounded mean descending, then movie id; a large genre is ranked in
    buckets first so no task sorts all of its movies.
    """
    stats = (
        movie_sums(ratings)
        .where(F.col("rating_count") >= min_ratings)
        .withColumn("avg_h", half_up_hundredths("rating_sum", "rating_count"))
    )
    candidates = movie_genres(movies).select("movie_id", "genre").distinct().join(stats, "movie_id")
    ranked = top_k_per_group(
        candidates,
        ["genre"],
        [F.desc("avg_h"), F.asc("movie_id")],
        k
    )
    return ranked.select(
        "genre",
        "rank",
        "movie_id",
        hundredths_to_double("avg_h").alias("avg_rating"),
        "rating_count",
    )


def movie_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings per (movie, rating value): each movie's rating distribution."""
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rating_count"))


def polarizing_movies(ratings: DataFrame, k: int = 20, min_ratings: int = 15) -> DataFrame:
    """The k movies with the widest spread of ratings (population standard deviation).

    The deviation is Spark's numerically stable central-moment aggregate.
    Spreads equal to within 1e-12 count as ties and go to the smaller movie id.
    """
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.sum(exact_rating("rating")).alias("rating_sum"),
        F.stddev_pop("rating").alias("rating_stddev"),
    ).where(F.col("rating_count") >= min_ratings)
    best = top_k(stats, [F.round("rating_stddev", 12).desc(), F.asc("movie_id")], k)
    return best.select(
        "movie_id",
        "rating_count",
        exact_mean().alias("avg_rating"),
        "rating_stddev",
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movies missing from every catalogue row, with their rating activity.

    Ratings are aggregated per movie first (map-side), so the anti join sees one
    row per movie rather than every rating of a popular one.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("user_id").alias("user_count"),
    )
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


def movies_without_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Current catalogue movies that nobody has rated, with their current title."""
    rated = ratings.select("movie_id").distinct()
    return current_catalogue(movies).join(rated, "movie_id", "left_anti").select("movie_id", "title")



def release_decade_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue size and ratings per release decade (NULL when a title has no year).

    Each movie's current catalogue row gives its year. Ratings are reduced
    per movie before the join, so the hot movie contributes one row.
    """
    current = current_catalogue(movies).select(
        "movie_id", (release_year("title") - F.pmod(release_year("title"), F.lit(10))).alias("decade")
    )
    joined = current.join(movie_sums(ratings), "movie_id", "left")
    out = joined.groupBy("decade").agg(
        F.count(F.lit(1)).alias("movie_count"),
        F.coalesce(F.sum("rating_count"), F.lit(0)).cast("bigint").alias("rating_count"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    return out.select(
        F.col("decade").cast("int").alias("decade"),
        "movie_count",
        "rating_count",
        F.when(F.col("rating_count") > 0, mean_of_sum("rating_sum", "rating_count")).alias("avg_rating"),
    )

# ----------------------------------------------------------------------------
# DuckDB SQL over the landed tables stating the same results, used to test the operators above.
# Ratings are summed as integers scaled by 10^10, so rounding half up is exact.

_MOVIE_SUMS_SQL = """movie_sums AS (
  SELECT movie_id, count(*) AS n,
         sum(CAST(CAST(rating AS DECIMAL(18,10)) * 10000000000 AS HUGEINT)) AS s
  FROM ratings GROUP BY movie_id),
movie_means AS (
  SELECT movie_id, n, s, (200 * s + n * 10000000000) // (2 * n * 10000000000) AS h FROM movie_sums)"""

MOVIE_RATING_STATS_SQL = f"""{TYPED_TABLES_SQL}
SELECT movie_id, count(*) AS rating_count,
       CAST(sum(CAST(rating AS DECIMAL(18,10))) AS DOUBLE) / count(*) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, count(DISTINCT user_id) AS user_count
FROM ratings GROUP BY movie_id
"""

TOP_RATED_MOVIES_SQL = f"""{TYPED_TABLES_SQL}, {_MOVIE_SUMS_SQL}
SELECT m.movie_id, CAST(m.h AS DOUBLE) / 100 AS avg_rating, m.n AS rating_count, c.title
FROM movie_means m JOIN movies c ON m.movie_id = c.movie_id
WHERE m.n >= 15
ORDER BY m.h DESC, m.movie_id, c.title LIMIT 20
"""

TOP_RATED_MOVIES_BY_GENRE_SQL = f"""{TYPED_TABLES_SQL}, {_MOVIE_SUMS_SQL},
cand AS (SELECT DISTINCT g.genre, g.movie_id FROM movie_genres g)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, avg_rating, rating_count FROM (
  SELECT c.genre, row_number() OVER (PARTITION BY c.genre ORDER BY m.h DESC, m.movie_id) AS rank,
         m.movie_id, CAST(m.h AS DOUBLE) / 100 AS avg_rating, m.n AS rating_count
  FROM cand c JOIN movie_means m ON c.movie_id = m.movie_id WHERE m.n >= 15)
WHERE rank <= 10
"""

MOVIE_RATING_HISTOGRAM_SQL = f"""{TYPED_TABLES_SQL}
SELECT movie_id, rating, count(*) AS rating_count FROM ratings GROUP BY movie_id, rating
"""

POLARIZING_MOVIES_SQL = f"""{TYPED_TABLES_SQL}
SELECT movie_id, count(*) AS rating_count,
       CAST(sum(CAST(rating AS DECIMAL(18,10))) AS DOUBLE) / count(*) AS avg_rating,
       stddev_pop(rating) AS rating_stddev
FROM ratings GROUP BY movie_id HAVING count(*) >= 15
ORDER BY round(stddev_pop(rating), 12) DESC, movie_id LIMIT 20
"""

ORPHAN_RATINGS_SQL = f"""{TYPED_TABLES_SQL}
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS user_count
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

MOVIES_WITHOUT_RATINGS_SQL = f"""{TYPED_TABLES_SQL},
cur AS (SELECT movie_id, arg_max(title, (landed_at, title, genres)) AS title FROM movies GROUP BY movie_id)
SELECT movie_id, title FROM cur WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""

RELEASE_DECADE_SUMMARY_SQL = f"""{TYPED_TABLES_SQL},
cur AS (SELECT movie_id, arg_max(title, (landed_at, title, genres)) AS title FROM movies GROUP BY movie_id),
y AS (SELECT movie_id,
             CASE WHEN regexp_matches(rtrim(title, ' '), '\\(([0-9]{{4}})\\)$')
                  THEN CAST(regexp_extract(rtrim(title, ' '), '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) END AS year
      FROM cur),
r AS (SELECT movie_id, count(*) AS n, sum(CAST(rating AS DECIMAL(18,10))) AS s FROM ratings GROUP BY movie_id)
SELECT CAST(y.year - y.year % 10 AS INTEGER) AS decade, count(*) AS movie_count,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS rating_count,
       CASE WHEN sum(r.n) > 0 THEN CAST(sum(r.s) AS DOUBLE) / sum(r.n) END AS avg_rating
FROM y LEFT JOIN r USING (movie_id) GROUP BY 1
"""
