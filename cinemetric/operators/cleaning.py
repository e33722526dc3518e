"""Cleaning: raw landed text to typed tables, plus the rows cleaning rejects.

Each function takes a raw DataFrame and returns a lazy DataFrame; nothing runs
until the caller writes or collects. The checks are pure column expressions,
so a whole cleaning pass is one narrow, code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.parsing import (
    RATING_SCALE,
    is_missing,
    parse_epoch_seconds,
    parse_id,
    parse_rating,
    rating_has_bad_chars,
    rating_is_valid,
    rating_is_valid_number,
)
from cinemetric.functions.text import clean_genres, clean_tag

# Reasons a raw line is rejected, in the order they are checked.
RATING_REJECT_REASONS = ("missing_field", "bad_rating_format", "bad_rating_value", "bad_id")
TAG_REJECT_REASONS = ("missing_field", "bad_id")
MOVIE_REJECT_REASONS = ("missing_field", "bad_id")


def rating_reject_reason(scale: tuple[str, str] = RATING_SCALE) -> Column:
    """The first check a raw rating line fails, or NULL when it passes all of them."""
    uid, mid, rating = F.col("user_id"), F.col("movie_id"), F.col("rating")
    return (
        F.when(is_missing(uid) | is_missing(mid) | is_missing(rating), F.lit("missing_field"))
        .when(rating_has_bad_chars(rating), F.lit("bad_rating_format"))
        .when(~rating_is_valid_number(rating, scale), F.lit("bad_rating_value"))
        .when(parse_id(uid).isNull() | parse_id(mid).isNull(), F.lit("bad_id"))
    )


def _id_reason(*id_cols: str, required: tuple[str, ...] = ()) -> Column:
    missing = None
    for name in (*id_cols, *required):
        cond = is_missing(F.col(name))
        missing = cond if missing is None else missing | cond
    bad = None
    for name in id_cols:
        cond = parse_id(F.col(name)).isNull()
        bad = cond if bad is None else bad | cond
    return F.when(missing, F.lit("missing_field")).when(bad, F.lit("bad_id"))


def tag_reject_reason() -> Column:
    """The first check a raw tag line fails, or NULL when it passes."""
    return _id_reason("user_id", "movie_id")


def movie_reject_reason() -> Column:
    """The first check a raw catalogue line fails, or NULL when it passes."""
    return _id_reason("movie_id", required=("title",))


def rating_line_is_clean(scale: tuple[str, str] = RATING_SCALE) -> Column:
    """True for a raw rating line that :func:`clean_ratings` keeps."""
    # One pattern covers the missing, format and value checks of a rating.
    return rating_is_valid(F.col("rating"), scale) & parse_id("user_id").isNotNull() & parse_id("movie_id").isNotNull()


def tag_line_is_clean() -> Column:
    """True for a raw tag line that :func:`clean_tags` keeps."""
    return parse_id("user_id").isNotNull() & parse_id("movie_id").isNotNull()


def movie_line_is_clean() -> Column:
    """True for a raw catalogue line that :func:`clean_movies` keeps."""
    return parse_id("movie_id").isNotNull() & ~is_missing("title")


def clean_ratings(raw: DataFrame, carry: tuple[str, ...] = (), scale: tuple[str, str] = RATING_SCALE) -> DataFrame:
    """Type raw rating lines, dropping lines with a missing or malformed field.

    Kept: both ids are integers fitting 32 bits (surrounding white space
    ignored), and the rating, exactly as written, is digits and dots forming one
    decimal number in ``scale``, both ends included: 0 to 5 unless given, as
    decimal texts of 0 or more. ``rated_at`` is the integer it holds, else NULL. Repeated lines stay repeated; header lines fail the checks. ``carry``
    names raw columns (such as ``src_file``) to keep alongside.
    """
    uid, mid = parse_id("user_id"), parse_id("movie_id")
    rating = F.col("rating")
    return raw.where(rating_line_is_clean(scale)).select(
        uid.alias("user_id"),
        mid.alias("movie_id"),
        parse_rating(rating).alias("rating"),
        parse_epoch_seconds("rated_at").alias("rated_at"),
        F.col("landed_at"),
        *carry,
    )


def clean_tags(raw: DataFrame, default: str = "unknown", carry: tuple[str, ...] = ()) -> DataFrame:
    """Type raw tag lines whose ids are valid; default, trim and strip the tag.

    A missing tag becomes ``default``; otherwise spaces are trimmed, then every
    character but ASCII letters, digits and white space is deleted. A tag that
    strips to ``''`` keeps its row.
    """
    uid, mid = parse_id("user_id"), parse_id("movie_id")
    return raw.where(tag_line_is_clean()).select(
        uid.alias("user_id"),
        mid.alias("movie_id"),
        clean_tag("tag", default).alias("tag"),
        parse_epoch_seconds("tagged_at").alias("tagged_at"),
        F.col("landed_at"),
        *carry,
    )


def clean_movies(raw: DataFrame, default: str = "Unknown", carry: tuple[str, ...] = ()) -> DataFrame:
    """Type raw catalogue lines with a valid id and a non-blank title.

    The title is kept exactly as written. A missing genre list becomes
    ``default``; otherwise every character but ASCII letters, ``|`` and white
    space is deleted, without trimming. Repeated and corrected entries all stay.
    """
    mid = parse_id("movie_id")
    return raw.where(movie_line_is_clean()).select(
        mid.alias("movie_id"),
        F.col("title"),
        clean_genres("genres", default).alias("genres"),
        F.col("landed_at"),
        *carry,
    )


def quarantine(raw: DataFrame, table: str) -> DataFrame:
    """Every line that cleaning drops from a raw ``table``, with all its columns and the first rule it broke."""
    reasons = {"ratings_raw": rating_reject_reason, "tags_raw": tag_reject_reason, "movies_raw": movie_reject_reason}
    return raw.withColumn("reason", reasons[table]()).where(F.col("reason").isNotNull())


def quarantine_ratings(raw: DataFrame, scale: tuple[str, str] = RATING_SCALE) -> DataFrame:
    """Every raw rating line that cleaning drops, unchanged, with the first rule it broke.

    Together with :func:`clean_ratings` it partitions the raw table: nothing is
    lost silently.
    """
    reason = rating_reject_reason(scale)
    return raw.select(
        "user_id", "movie_id", "rating", "rated_at", "landed_at", "src_file", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def reject_summary(ratings_raw: DataFrame, tags_raw: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """Rejected raw lines per table and first failing reason.

    Each table is aggregated on its own (partial counts are combined before the
    shuffle) and the three small results are unioned.
    """
    parts = []
    for name, raw, reason in (
        ("ratings_raw", ratings_raw, rating_reject_reason()),
        ("tags_raw", tags_raw, tag_reject_reason()),
        ("movies_raw", movies_raw, movie_reject_reason()),
    ):
        parts.append(
            raw.select(reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("reason")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "reason", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def rejected_tag_lines(tags_raw: DataFrame, movies_raw: DataFrame) -> DataFrame:
    """Every raw tag and catalogue line that cleaning drops, unchanged, with its first failing rule.

    Returns ``table_name, line, landed_at, src_file, reason``; ``line`` holds
    the raw text fields as an array, in their landed order, so both tables fit
    one schema.
    """
    tags = tags_raw.select(
        F.lit("tags_raw").alias("table_name"),
        F.array("user_id", "movie_id", "tag", "tagged_at").alias("line"),
        "landed_at",
        "src_file",
        tag_reject_reason().alias("reason"),
    )
    movies = movies_raw.select(
        F.lit("movies_raw").alias("table_name"),
        F.array("movie_id", "title", "genres").alias("line"),
        "landed_at",
        "src_file",
        movie_reject_reason().alias("reason"),
    )
    return tags.unionByName(movies).where(F.col("reason").isNotNull())

# ----------------------------------------------------------------------------
# DuckDB SQL over the landed tables stating the same results, used to test the operators above.

# An integer field with optional surrounding ASCII white space.
_SQL_INT = r"regexp_extract({f}, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)[ \t\n\x0B\f\r]*$', 1)"

_SQL_RATING_OK = r"""rating IS NOT NULL AND trim(rating, ' ') <> ''
  AND regexp_full_match(rating, '[0-9.]+')
  AND regexp_full_match(rating, '([0-9]+\.?[0-9]*|\.[0-9]+)')
  AND regexp_full_match(rating, '0*([0-4]?(\.[0-9]*)?|5(\.0*)?)')"""

CLEAN_RATINGS_SQL = f"""
SELECT TRY_CAST({_SQL_INT.format(f="user_id")} AS INTEGER) AS user_id,
       TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) AS movie_id,
       TRY_CAST(rating AS DOUBLE) AS rating,
       TRY_CAST({_SQL_INT.format(f="rated_at")} AS BIGINT) AS rated_at,
       landed_at
FROM ratings_raw
WHERE {_SQL_RATING_OK}
  AND TRY_CAST({_SQL_INT.format(f="user_id")} AS INTEGER) IS NOT NULL
  AND TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) IS NOT NULL
"""

CLEAN_TAGS_SQL = rf"""
SELECT TRY_CAST({_SQL_INT.format(f="user_id")} AS INTEGER) AS user_id,
       TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) AS movie_id,
       regexp_replace(CASE WHEN tag IS NULL OR trim(tag, ' ') = '' THEN 'unknown' ELSE trim(tag, ' ') END,
                      '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g') AS tag,
       TRY_CAST({_SQL_INT.format(f="tagged_at")} AS BIGINT) AS tagged_at,
       landed_at
FROM tags_raw
WHERE TRY_CAST({_SQL_INT.format(f="user_id")} AS INTEGER) IS NOT NULL
  AND TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) IS NOT NULL
"""

CLEAN_MOVIES_SQL = rf"""
SELECT TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) AS movie_id,
       title,
       CASE WHEN genres IS NULL OR trim(genres, ' ') = '' THEN 'Unknown'
            ELSE regexp_replace(genres, '[^A-Za-z| \t\n\x0B\f\r]', '', 'g') END AS genres,
       landed_at
FROM movies_raw
WHERE TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) IS NOT NULL
  AND title IS NOT NULL AND trim(title, ' ') <> ''
"""

# The typed tables and the genre bridge as common table expressions.
TYPED_TABLES_SQL = f"""WITH ratings AS ({CLEAN_RATINGS_SQL}),
tags AS ({CLEAN_TAGS_SQL}),
movies AS ({CLEAN_MOVIES_SQL}),
movie_genres AS (
  SELECT movie_id, genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> ''
)"""

RATING_REJECT_REASON_SQL = rf"""CASE
  WHEN user_id IS NULL OR trim(user_id, ' ') = '' OR movie_id IS NULL OR trim(movie_id, ' ') = ''
       OR rating IS NULL OR trim(rating, ' ') = '' THEN 'missing_field'
  WHEN NOT regexp_full_match(rating, '[0-9.]+') THEN 'bad_rating_format'
  WHEN NOT (regexp_full_match(rating, '([0-9]+\.?[0-9]*|\.[0-9]+)')
            AND regexp_full_match(rating, '0*([0-4]?(\.[0-9]*)?|5(\.0*)?)')) THEN 'bad_rating_value'
  WHEN TRY_CAST({_SQL_INT.format(f="user_id")} AS INTEGER) IS NULL
       OR TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) IS NULL THEN 'bad_id'
END"""

QUARANTINE_RATINGS_SQL = f"""
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at, landed_at, src_file, {RATING_REJECT_REASON_SQL} AS reason
  FROM ratings_raw
) WHERE reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
SELECT table_name, reason, count(*) AS row_count FROM (
  SELECT 'ratings_raw' AS table_name, {RATING_REJECT_REASON_SQL} AS reason FROM ratings_raw
  UNION ALL
  SELECT 'tags_raw', CASE
    WHEN user_id IS NULL OR trim(user_id, ' ') = '' OR movie_id IS NULL OR trim(movie_id, ' ') = ''
      THEN 'missing_field'
    WHEN TRY_CAST({_SQL_INT.format(f="user_id")} AS INTEGER) IS NULL
      OR TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) IS NULL THEN 'bad_id' END
  FROM tags_raw
  UNION ALL
  SELECT 'movies_raw', CASE
    WHEN movie_id IS NULL OR trim(movie_id, ' ') = '' OR title IS NULL OR trim(title, ' ') = ''
      THEN 'missing_field'
    WHEN TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) IS NULL THEN 'bad_id' END
  FROM movies_raw
) WHERE reason IS NOT NULL
GROUP BY table_name, reason
"""

REJECTED_TAG_LINES_SQL = f"""
SELECT * FROM (
  SELECT 'tags_raw' AS table_name, [user_id, movie_id, tag, tagged_at] AS line, landed_at, src_file,
         CASE WHEN user_id IS NULL OR trim(user_id, ' ') = '' OR movie_id IS NULL OR trim(movie_id, ' ') = ''
                THEN 'missing_field'
              WHEN TRY_CAST({_SQL_INT.format(f="user_id")} AS INTEGER) IS NULL
                OR TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) IS NULL THEN 'bad_id' END AS reason
  FROM tags_raw
  UNION ALL
  SELECT 'movies_raw', [movie_id, title, genres], landed_at, src_file,
         CASE WHEN movie_id IS NULL OR trim(movie_id, ' ') = '' OR title IS NULL OR trim(title, ' ') = ''
                THEN 'missing_field'
              WHEN TRY_CAST({_SQL_INT.format(f="movie_id")} AS INTEGER) IS NULL THEN 'bad_id' END
  FROM movies_raw
) WHERE reason IS NOT NULL
"""
