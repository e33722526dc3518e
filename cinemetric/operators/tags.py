"""Tag reports: tags of well- and poorly-rated movies, tag ratings and tag frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.numeric import decimal_literal, half_up_hundredths, half_up_units, hundredths_to_double
from cinemetric.functions.parsing import parse_id
from cinemetric.functions.text import normalize_tag
from cinemetric.operators.catalogue import movie_genres
from cinemetric.operators.cleaning import TYPED_TABLES_SQL
from cinemetric.operators.movies import movie_sums
from cinemetric.operators.ranking import top_k, top_k_per_group


def tag_pairs(tags: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, tag)`` pairs with a non-empty tag, tags compared exactly."""
    return tags.where(F.col("tag") != "").select("movie_id", "tag").distinct()


def _score_tags(
    ratings: DataFrame, tags: DataFrame, threshold: float, k: int, high: bool, sums: DataFrame | None
) -> DataFrame:
    sums = movie_sums(ratings) if sums is None else sums
    bound = decimal_literal(threshold) * F.col("rating_count")
    cond = F.col("rating_sum") >= bound if high else F.col("rating_sum") <= bound
    cohort = sums.where(cond).select("movie_id")
    counted = (
        tag_pairs(tags)
        .join(cohort, "movie_id", "left_semi")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("tag_count"))
    )
    return top_k(counted, [F.desc("tag_count"), F.asc("tag")], k)


def high_score_tags(
    ratings: DataFrame, tags: DataFrame, threshold: float = 4.0, k: int = 10, sums: DataFrame | None = None
) -> DataFrame:
    """The k tags on the most movies whose exact mean rating is at least ``threshold``.

    The cohort test compares exact decimal sums (``sum >= threshold * count``),
    so a mean of 3.996 stays out. Ties go to the smaller tag. ``sums`` may pass
    a precomputed :func:`movie_sums`.
    """
    return _score_tags(ratings, tags, threshold, k, True, sums)


def low_score_tags(
    ratings: DataFrame, tags: DataFrame, threshold: float = 2.0, k: int = 10, sums: DataFrame | None = None
) -> DataFrame:
    """The k tags on the most movies whose exact mean rating is at most ``threshold``."""
    return _score_tags(ratings, tags, threshold, k, False, sums)


def tag_rating_preference(
    ratings: DataFrame, tags: DataFrame, min_movies: int = 10, sums: DataFrame | None = None
) -> DataFrame:
    """Each tag on at least ``min_movies`` rated movies, rated by its movies' mean rating.

    A movie's mean is rounded half up to 2 decimals; the tag's rating is the
    unweighted mean of those rounded means, rounded again. Both roundings are
    exact: means are carried as whole hundredths. ``pair_count`` counts the
    distinct (movie, tag) pairs and so always equals ``movie_count``.
    """
    means = (movie_sums(ratings) if sums is None else sums).select(
        "movie_id", half_up_hundredths("rating_sum", "rating_count").alias("h")
    )
    per_tag = (
        tag_pairs(tags)
        .join(means, "movie_id")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.count(F.lit(1)).alias("pair_count"),
            F.sum("h").alias("h_sum"),
        )
        .where(F.col("movie_count") >= min_movies)
    )
    return per_tag.select(
        "tag",
        hundredths_to_double(half_up_units("h_sum", "movie_count")).alias("tag_avg_rating"),
        "movie_count",
        "pair_count",
    ).orderBy(F.desc("tag_avg_rating"), F.asc("tag"))


def tag_frequency(tags: DataFrame) -> DataFrame:
    """Per exact non-empty tag: rows, distinct movies and distinct users."""
    return (
        tags.where(F.col("tag") != "")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.countDistinct("movie_id").alias("movie_count"),
            F.countDistinct("user_id").alias("user_count"),
        )
    )


def normalized_tags(tags_raw: DataFrame) -> DataFrame:
    """Raw tag lines with valid ids and their folded tag, ``user_id, movie_id, tag``.

    The fold is NFKC, full Unicode lower case, white-space runs to one space,
    then trimming, so case, width, accent encoding and spacing variants of a tag
    meet. Lines whose folded tag is empty or ``unknown`` are skipped.
    Punctuation and non-Latin text are kept.
    """
    uid, mid = parse_id("user_id"), parse_id("movie_id")
    typed = tags_raw.where(uid.isNotNull() & mid.isNotNull() & F.col("tag").isNotNull()).select(
        uid.alias("user_id"), mid.alias("movie_id"), normalize_tag(F.col("tag")).alias("tag")
    )
    return typed.where((F.col("tag") != "") & (F.col("tag") != "unknown"))


def normalized_tag_frequency(tags_raw: DataFrame) -> DataFrame:
    """Per folded tag: rows, distinct movies and distinct users."""
    return tag_frequency(normalized_tags(tags_raw))


def movie_top_tags(tags_raw: DataFrame, k: int = 3) -> DataFrame:
    """Each tagged movie's k folded tags with the most distinct users, ties by tag."""
    per_tag = (
        normalized_tags(tags_raw)
        .groupBy("movie_id", "tag")
        .agg(F.countDistinct("user_id").alias("user_count"))
    )
    ranked = top_k_per_group(
        per_tag, ["movie_id"], [F.desc("user_count"), F.asc("tag")], k
    )
    return ranked.select("movie_id", "rank", "tag", "user_count")


def approx_top_tags(tags_raw: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent folded tags and their line counts.

    One pass over the tag lines with a map-side partial count per tag; only
    the per-partition counts are shuffled and each partition sends its k best
    to the final merge. The counts are exact, which is within any error bound.
    """
    counts = normalized_tags(tags_raw).groupBy("tag").agg(F.count(F.lit(1)).alias("approx_line_count"))
    return top_k(counts, [F.desc("approx_line_count"), F.asc("tag")], k)


def tag_genre_association(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (genre, tag): distinct movies carrying both.

    Both sides are reduced to distinct pairs per movie before the join, so a
    movie contributes (its genres) x (its tags) rows once.
    """
    genres = movie_genres(movies).select("movie_id", "genre").distinct()
    return (
        tag_pairs(tags)
        .join(genres, "movie_id")
        .groupBy("genre", "tag")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


# ----------------------------------------------------------------------------
# DuckDB SQL over the landed tables stating the same results, used to test the operators above.

_COHORT_SQL = """cohort_sums AS (
  SELECT movie_id, count(*) AS n, sum(CAST(rating AS DECIMAL(18,10))) AS s FROM ratings GROUP BY movie_id),
pairs AS (SELECT DISTINCT movie_id, tag FROM tags WHERE tag <> '')"""

HIGH_SCORE_TAGS_SQL = f"""{TYPED_TABLES_SQL}, {_COHORT_SQL}
SELECT tag, count(*) AS tag_count FROM pairs
WHERE movie_id IN (SELECT movie_id FROM cohort_sums WHERE s >= 4.0 * n)
GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 10
"""

LOW_SCORE_TAGS_SQL = f"""{TYPED_TABLES_SQL}, {_COHORT_SQL}
SELECT tag, count(*) AS tag_count FROM pairs
WHERE movie_id IN (SELECT movie_id FROM cohort_sums WHERE s <= 2.0 * n)
GROUP BY tag ORDER BY tag_count DESC, tag LIMIT 10
"""

TAG_RATING_PREFERENCE_SQL = f"""{TYPED_TABLES_SQL}, {_COHORT_SQL},
means AS (SELECT movie_id,
                 (200 * CAST(s * 10000000000 AS HUGEINT) + n * 10000000000) // (2 * n * 10000000000) AS h
          FROM cohort_sums)
SELECT tag, CAST((2 * sum(h) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS tag_avg_rating,
       count(*) AS movie_count, count(*) AS pair_count
FROM pairs JOIN means USING (movie_id)
GROUP BY tag HAVING count(*) >= 10
ORDER BY tag_avg_rating DESC, tag
"""

TAG_FREQUENCY_SQL = f"""{TYPED_TABLES_SQL}
SELECT tag, count(*) AS line_count, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT user_id) AS user_count
FROM tags WHERE tag <> '' GROUP BY tag
"""

TAG_GENRE_ASSOCIATION_SQL = f"""{TYPED_TABLES_SQL}, {_COHORT_SQL}
SELECT g.genre, p.tag, count(DISTINCT p.movie_id) AS movie_count
FROM pairs p JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON p.movie_id = g.movie_id
GROUP BY g.genre, p.tag
"""
