"""User reports: rating distribution, activity, genre preference and consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.numeric import (
    decimal_literal,
    exact_rating,
    half_up_hundredths,
    hundredths_to_double,
    mean_of_sum,
    percent,
)
from cinemetric.operators.activity import epoch_timestamp
from cinemetric.operators.catalogue import genre_multiplicities, movie_genres, numbered_top_genres
from cinemetric.operators.cleaning import TYPED_TABLES_SQL
from cinemetric.operators.ranking import top_k
from cinemetric.operators.spread import spread

CONSISTENCY_LEVELS = ("high", "moderate", "inconsistent")


def rating_distribution(ratings: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Ratings per rating value and each value's share of all ratings, ascending by value.

    The total is a window sum over the grouped rows (one per distinct value),
    so it never needs a second scan of the ratings. ``counts`` may pass
    precomputed ``rating, rating_count`` rows.
    """
    if counts is None:
        counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count"))
    total = F.sum("rating_count").over(Window.partitionBy())
    return counts.select(
        "rating", "rating_count", percent(F.col("rating_count"), total).alias("share_pct")
    ).orderBy("rating")


def user_counts(ratings: DataFrame) -> DataFrame:
    """``user_id, rating_count``: rating rows per user, repeats counted."""
    return ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))


def top_active_users(ratings: DataFrame, k: int = 50, counts: DataFrame | None = None) -> DataFrame:
    """The k users with the most ratings; ties go to the smaller user id.

    ``counts`` may pass a precomputed :func:`user_counts`.
    """
    counts = user_counts(ratings) if counts is None else counts
    return top_k(counts, [F.desc("rating_count"), F.asc("user_id")], k)


def user_activity_histogram(ratings: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """How many users made exactly n ratings, for each n that occurs."""
    return (
        (user_counts(ratings) if counts is None else counts)
        .groupBy("rating_count")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


def top_user_contribution(
    ratings: DataFrame, fraction: float = 0.1, counts: DataFrame | None = None
) -> DataFrame:
    """Share of all ratings made by the ``max(1, floor(users * fraction))`` most active users.

    Computed over the activity histogram (users per rating count), which has at
    most a few thousand rows however many users there are: walking it from the
    most active end, each bucket contributes ``n * min(users, k - users_before)``.
    No ranking of all users is ever gathered in one task, and ties at the border
    cannot change the result. With no ratings the row is ``(0, NULL)``.
    """
    hist = user_activity_histogram(ratings, counts)
    desc = Window.orderBy(F.desc("rating_count"))
    everything = Window.partitionBy()
    walked = hist.select(
        "rating_count",
        "user_count",
        F.coalesce(
            F.sum("user_count").over(desc.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("before"),
        F.sum("user_count").over(everything).alias("users"),
    )
    k = F.greatest(F.lit(1), F.floor(F.col("users") * decimal_literal(fraction))).cast("bigint")
    taken = F.greatest(F.lit(0), F.least(F.col("user_count"), k - F.col("before")))
    summary = walked.agg(
        F.coalesce(F.max(k), F.lit(0)).cast("bigint").alias("top_user_count"),
        F.sum(F.col("rating_count") * taken).alias("top_ratings"),
        F.sum(F.col("rating_count") * F.col("user_count")).alias("all_ratings"),
    )
    return summary.select(
        "top_user_count", percent(F.col("top_ratings"), F.col("all_ratings")).alias("contribution_pct")
    )


def user_genre_preference(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    counts: DataFrame | None = None,
    genre_sums: DataFrame | None = None,
) -> DataFrame:
    """Ratings per genre for each of the k most active users.

    The users are chosen before any join (a user whose movies are all
    uncatalogued still takes a slot). The k-row user list is broadcast into a
    semi join, so only their ratings reach the genre join. A rating counts once
    per matching bridge row. ``genre_sums`` may pass precomputed ``user_id,
    genre, rating_count, rating_sum`` rows.
    """
    top = top_active_users(ratings, k, counts).select("user_id")
    if genre_sums is None:
        mine = ratings.join(F.broadcast(top), "user_id", "left_semi").join(movie_genres(movies), "movie_id")
        per_genre = mine.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("rating_count"))
    else:
        mine = genre_sums.join(F.broadcast(top), "user_id", "left_semi")
        per_genre = mine.select("user_id", "genre", "rating_count")
    return per_genre.orderBy(F.asc("user_id"), F.desc("rating_count"), F.asc("genre"))


def user_genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every user's ratings per genre; a rating counts once per matching bridge row.

    The bridge is first reduced to one row per (movie, genre) with a
    multiplicity, so a movie listed again never fans its ratings out.
    """
    matched = ratings.select("user_id", "movie_id").join(genre_multiplicities(movies).hint("shuffle_hash"), "movie_id")
    return spread(matched.drop("movie_id"), "user_id", "genre").groupBy("user_id", "genre").agg(F.sum("m").alias("rating_count"))


def user_favourite_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's most rated genre (ties by genre ascending) and its count.

    One aggregate per user: ``min_by(genre, (-count, genre))`` picks the winner.
    """
    counts = spread(user_genre_counts(ratings, movies), "user_id")
    return counts.groupBy("user_id").agg(
        F.min_by("genre", F.struct((-F.col("rating_count")).alias("c"), F.col("genre"))).alias("genre"),
        F.max("rating_count").alias("rating_count"),
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rating rows, distinct movies, exact mean, first and last rating time."""
    stats = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("movie_id").alias("movie_count"),
        F.sum(exact_rating("rating")).alias("rating_sum"),
        F.min("rated_at").alias("first_s"),
        F.max("rated_at").alias("last_s"),
    )
    return stats.select(
        "user_id",
        "rating_count",
        "movie_count",
        mean_of_sum("rating_sum", "rating_count").alias("avg_rating"),
        epoch_timestamp("first_s").alias("first_rated_at"),
        epoch_timestamp("last_s").alias("last_rated_at"),
    )


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: matched rating rows, distinct users and exact mean rating.

    Ratings meet the bridge reduced per (movie, genre), as in
    :func:`user_genre_counts`.
    """
    rated = ratings.select("user_id", "movie_id", exact_rating("rating").alias("rating"))
    matched = rated.join(genre_multiplicities(movies).hint("shuffle_hash"), "movie_id").drop("movie_id")
    per_user = (
        spread(matched, "genre", "user_id")
        .groupBy("genre", "user_id")
        .agg(F.sum("m").alias("n"), F.sum(F.col("rating") * F.col("m").cast("decimal(9,0)")).alias("s"))
    )
    out = per_user.groupBy("genre").agg(
        F.sum("n").alias("rating_count"),
        F.count(F.lit(1)).alias("user_count"),
        F.sum("s").alias("rating_sum"),
    )
    return out.select(
        "genre",
        "rating_count",
        "user_count",
        mean_of_sum("rating_sum", "rating_count").alias("avg_rating"),
    )


def user_genre_consistency(
    ratings: DataFrame,
    movies: DataFrame,
    bounds: tuple[float, float] = (0.5, 1.0),
    genres: tuple[str, str] | None = None,
    genre_sums: DataFrame | None = None,
) -> DataFrame:
    """Each user's rounded mean in the two largest genres, their gap and a level.

    The two genres come from :func:`top_genres`; their names stay values, not
    column names. The two-row genre list is broadcast onto the bridge, ratings
    join the bridge once, and one conditional aggregate per user yields both
    means. Means are rounded half up to 2 decimals and the gap is taken exactly
    on whole hundredths (4.1 and 3.6 give 0.5). Level: gap below the first bound
    is ``high``, below the second ``moderate``, else ``inconsistent``. With
    fewer than two genres the result is empty. ``genres`` may name the two
    genres to compare instead, and ``genre_sums`` may pass precomputed
    ``user_id, genre, rating_count, rating_sum`` rows.
    """
    if genres is None:
        genres = numbered_top_genres(movies, 2)
    else:
        genres = movies.sparkSession.createDataFrame(
            [(genres[0], 1), (genres[1], 2)], "genre string, slot int"
        )
    slots = F.broadcast(genres.select("genre", "slot"))
    if genre_sums is None:
        bridge = movie_genres(movies).join(slots, "genre").select("movie_id", "slot")
        rated = ratings.join(bridge, "movie_id").select("user_id", "slot", exact_rating("rating").alias("s"), F.lit(1).alias("n"))
    else:
        rated = genre_sums.join(slots, "genre").select("user_id", "slot", F.col("rating_sum").alias("s"), F.col("rating_count").alias("n"))
    of = lambda slot, c: F.sum(F.when(F.col("slot") == slot, F.col(c)))
    per_user = (
        rated.groupBy("user_id")
        .agg(
            of(1, "s").cast("decimal(28,10)").alias("sum_a"),
            of(1, "n").alias("n_a"),
            of(2, "s").cast("decimal(28,10)").alias("sum_b"),
            of(2, "n").alias("n_b"),
        )
        .where((F.col("n_a") > 0) & (F.col("n_b") > 0))
    )
    # The two genre names are scalar subqueries over the two-row genre list.
    genre_a = genres.agg(F.max(F.when(F.col("slot") == 1, F.col("genre")))).scalar()
    genre_b = genres.agg(F.max(F.when(F.col("slot") == 2, F.col("genre")))).scalar()
    lo, hi = (int(round(b * 100)) for b in bounds)
    ha = half_up_hundredths("sum_a", "n_a")
    hb = half_up_hundredths("sum_b", "n_b")
    gap = F.abs(F.col("ha") - F.col("hb"))
    return (
        per_user.select("user_id", ha.alias("ha"), hb.alias("hb"))
        .select(
            "user_id",
            genre_a.alias("genre_a"),
            genre_b.alias("genre_b"),
            hundredths_to_double("ha").alias("avg_rating_a"),
            hundredths_to_double("hb").alias("avg_rating_b"),
            hundredths_to_double(gap).alias("rating_gap"),
            F.when(gap < lo, F.lit("high"))
            .when(gap < hi, F.lit("moderate"))
            .otherwise(F.lit("inconsistent"))
            .alias("consistency_level"),
        )
    )


def consistency_distribution(consistency: DataFrame) -> DataFrame:
    """Users per consistency level; levels without users give no row."""
    return consistency.groupBy("consistency_level").agg(F.count(F.lit(1)).alias("user_count"))


__all__ = [
    "CONSISTENCY_LEVELS",
    "consistency_distribution",
    "genre_rating_summary",
    "rating_distribution",
    "top_active_users",
    "top_user_contribution",
    "user_activity_histogram",
    "user_counts",
    "user_favourite_genre",
    "user_genre_consistency",
    "user_genre_counts",
    "user_genre_preference",
    "user_rating_stats",
]


# ----------------------------------------------------------------------------
# DuckDB SQL over the landed tables stating the same results, used to test the operators above.
# Means are rounded half up on exact integers: ratings scaled by 10^10.

RATING_DISTRIBUTION_SQL = f"""{TYPED_TABLES_SQL},
c AS (SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating)
SELECT rating, rating_count,
       CAST((20000 * rating_count + sum(rating_count) OVER ()) // (2 * sum(rating_count) OVER ()) AS DOUBLE)
         / 100 AS share_pct
FROM c ORDER BY rating
"""

TOP_ACTIVE_USERS_SQL = f"""{TYPED_TABLES_SQL}
SELECT user_id, count(*) AS rating_count FROM ratings
GROUP BY user_id ORDER BY rating_count DESC, user_id LIMIT 50
"""

TOP_USER_CONTRIBUTION_SQL = f"""{TYPED_TABLES_SQL},
u AS (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id),
k AS (SELECT CASE WHEN count(*) = 0 THEN 0 ELSE greatest(1, CAST(floor(count(*) * 0.1) AS BIGINT)) END AS k,
             sum(n) AS total FROM u),
ranked AS (SELECT n, row_number() OVER (ORDER BY n DESC, user_id) AS r FROM u)
SELECT CAST(k.k AS BIGINT) AS top_user_count,
       CASE WHEN k.total IS NULL THEN NULL
            ELSE CAST((20000 * (SELECT coalesce(sum(n), 0) FROM ranked WHERE r <= k.k) + k.total)
                      // (2 * k.total) AS DOUBLE) / 100 END AS contribution_pct
FROM k
"""

USER_GENRE_PREFERENCE_SQL = f"""{TYPED_TABLES_SQL},
top AS (SELECT user_id FROM ratings GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 10)
SELECT r.user_id, g.genre, count(*) AS rating_count
FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id
WHERE r.user_id IN (SELECT user_id FROM top)
GROUP BY r.user_id, g.genre ORDER BY r.user_id, rating_count DESC, g.genre
"""

_CONSISTENCY_CTES_SQL = f"""{TYPED_TABLES_SQL},
tg AS (SELECT genre, row_number() OVER (ORDER BY count(*) DESC, genre) AS slot
       FROM movie_genres GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 2),
j AS (SELECT r.user_id, tg.slot, CAST(CAST(r.rating AS DECIMAL(18,10)) * 10000000000 AS HUGEINT) AS v
      FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id JOIN tg ON g.genre = tg.genre),
u AS (SELECT user_id,
             sum(CASE WHEN slot = 1 THEN v END) AS sa, count(CASE WHEN slot = 1 THEN 1 END) AS na,
             sum(CASE WHEN slot = 2 THEN v END) AS sb, count(CASE WHEN slot = 2 THEN 1 END) AS nb
      FROM j GROUP BY user_id HAVING count(CASE WHEN slot = 1 THEN 1 END) > 0
                                 AND count(CASE WHEN slot = 2 THEN 1 END) > 0),
h AS (SELECT user_id,
             (200 * sa + na * 10000000000) // (2 * na * 10000000000) AS ha,
             (200 * sb + nb * 10000000000) // (2 * nb * 10000000000) AS hb FROM u),
consistency AS (
  SELECT user_id,
         (SELECT genre FROM tg WHERE slot = 1) AS genre_a,
         (SELECT genre FROM tg WHERE slot = 2) AS genre_b,
         CAST(ha AS DOUBLE) / 100 AS avg_rating_a,
         CAST(hb AS DOUBLE) / 100 AS avg_rating_b,
         CAST(abs(ha - hb) AS DOUBLE) / 100 AS rating_gap,
         CASE WHEN abs(ha - hb) < 50 THEN 'high' WHEN abs(ha - hb) < 100 THEN 'moderate'
              ELSE 'inconsistent' END AS consistency_level
  FROM h)"""

USER_GENRE_CONSISTENCY_SQL = f"""{_CONSISTENCY_CTES_SQL}
SELECT * FROM consistency
"""

CONSISTENCY_DISTRIBUTION_SQL = f"""{_CONSISTENCY_CTES_SQL}
SELECT consistency_level, count(*) AS user_count FROM consistency GROUP BY consistency_level
"""

USER_ACTIVITY_HISTOGRAM_SQL = f"""{TYPED_TABLES_SQL}
SELECT n AS rating_count, count(*) AS user_count
FROM (SELECT user_id, count(*) AS n FROM ratings GROUP BY user_id) GROUP BY n
"""

USER_RATING_STATS_SQL = f"""{TYPED_TABLES_SQL}
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       CAST(sum(CAST(rating AS DECIMAL(18,10))) AS DOUBLE) / count(*) AS avg_rating,
       to_timestamp(min(rated_at)) AS first_rated_at, to_timestamp(max(rated_at)) AS last_rated_at
FROM ratings GROUP BY user_id
"""

USER_GENRE_COUNTS_SQL = f"""{TYPED_TABLES_SQL}
SELECT r.user_id, g.genre, count(*) AS rating_count
FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id GROUP BY r.user_id, g.genre
"""

USER_FAVOURITE_GENRE_SQL = f"""{TYPED_TABLES_SQL},
c AS (SELECT r.user_id, g.genre, count(*) AS rating_count
      FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id GROUP BY r.user_id, g.genre)
SELECT user_id, genre, rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating_count DESC, genre) AS rn FROM c)
WHERE rn = 1
"""

GENRE_RATING_SUMMARY_SQL = f"""{TYPED_TABLES_SQL}
SELECT g.genre, count(*) AS rating_count, count(DISTINCT r.user_id) AS user_count,
       CAST(sum(CAST(r.rating AS DECIMAL(18,10))) AS DOUBLE) / count(*) AS avg_rating
FROM ratings r JOIN movie_genres g ON r.movie_id = g.movie_id GROUP BY g.genre
"""
