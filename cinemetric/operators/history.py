"""What changed over time: versions of catalogue entries, and months in which a movie's ratings shift."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.numeric import exact_rating
from cinemetric.operators.activity import timely, utc_month
from cinemetric.operators.cleaning import CLEAN_RATINGS_SQL, TYPED_TABLES_SQL

#: Ratings are summed in whole units of this fraction, so comparisons are exact.
RATING_UNITS = 10**10


def movie_catalogue_history(movies: DataFrame) -> DataFrame:
    """Every version of each movie's catalogue entry, with the time from which and until which it was valid.

    Entries of one movie landed at the same time count as one: the greatest
    title, then the greatest genres. An entry equal to the one before continues
    its version. The current version has no ``valid_to``.
    """
    entries = movies.groupBy("movie_id", "landed_at").agg(F.max(F.struct("title", "genres")).alias("entry"))
    by_time = Window.partitionBy("movie_id").orderBy("landed_at")
    before = F.lag("entry").over(by_time)
    starts = entries.withColumn("starts", before.isNull() | (before != F.col("entry"))).where("starts")
    return starts.select(
        "movie_id",
        "entry.title",
        "entry.genres",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_time).alias("valid_to"),
    )


def ratings_as_catalogued(ratings: DataFrame, history: DataFrame) -> DataFrame:
    """Every rating row with the title and genres that its movie had when it was rated, and since when.

    ``history`` holds the versions of :func:`movie_catalogue_history`. They are
    reduced to one row per movie before the join, so a rating matches one row at
    most. Tasks keep the versions of their movies and let the ratings pass by, so
    a popular movie's ratings are never held or sorted.
    All three columns are null for ratings without a time, those before the
    movie's first version, and movies that the catalogue lacks. A rating made in
    the moment of a correction gets the new version.
    """
    # A whole second is not before an instant exactly if it is not before the next whole second.
    since = F.call_function("div", F.unix_micros("valid_from") + F.lit(999_999), F.lit(1_000_000)).alias("since")
    versions = history.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("valid_from", since, "title", "genres"))).alias("versions"))
    then = F.filter("versions", lambda v: v["since"] <= F.col("rated_at"))
    found = ratings.join(versions.hint("shuffle_hash"), "movie_id", "left").withColumn("then", F.try_element_at(then, F.lit(-1)))
    return found.select(*ratings.columns, "then.title", "then.genres", "then.valid_from")


def movie_rating_shifts(ratings: DataFrame, min_ratings: int = 15, min_shift: float = 0.5) -> DataFrame:
    """Movies and months whose mean rating departs by ``min_shift`` or more from all earlier months.

    Both the month and the time before it need ``min_ratings`` ratings. Ratings
    are reduced per movie and month first, so a movie's window holds one row per
    month however popular it is. The shift is compared on exact integers.
    """
    units = (exact_rating("rating") * F.lit(Decimal(RATING_UNITS))).cast("decimal(15,0)")
    monthly = (
        timely(ratings)
        .where(F.col("rated_at") >= 0)
        .groupBy("movie_id", utc_month("rated_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("rating_count"), F.sum(units).alias("total"))
    )
    earlier = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    compared = monthly.select(
        "*",
        F.sum("rating_count").over(earlier).alias("earlier_count"),
        F.sum("total").over(earlier).cast("decimal(25,0)").alias("earlier_total"),
    ).where((F.col("rating_count") >= min_ratings) & (F.col("earlier_count") >= min_ratings))
    n, earlier_n = (F.col(c).cast("decimal(12,0)") for c in ("rating_count", "earlier_count"))
    # total / n - earlier_total / earlier_n, times both counts.
    difference = F.abs(F.col("total") * earlier_n - F.col("earlier_total") * n)
    limit = F.lit(Decimal(str(min_shift)) * RATING_UNITS).cast("decimal(11,0)")
    mean, earlier_mean = (
        F.col(total).cast("double") / (F.col(count) * F.lit(float(RATING_UNITS)))
        for total, count in (("total", "rating_count"), ("earlier_total", "earlier_count"))
    )
    return compared.where(difference >= n * earlier_n * limit).select(
        "movie_id",
        "month",
        "rating_count",
        mean.alias("avg_rating"),
        "earlier_count",
        earlier_mean.alias("earlier_avg"),
        (mean - earlier_mean).alias("shift"),
    )


# ----------------------------------------------------------------------------
# DuckDB SQL over the landed tables stating the same results, used to test the operators above.

MOVIE_CATALOGUE_HISTORY_SQL = f"""{TYPED_TABLES_SQL},
entries AS (SELECT movie_id, landed_at, arg_max(title, (title, genres)) AS title, arg_max(genres, (title, genres)) AS genres
            FROM movies GROUP BY movie_id, landed_at),
marked AS (SELECT *, lag(title) OVER w AS old_title, lag(genres) OVER w AS old_genres
           FROM entries WINDOW w AS (PARTITION BY movie_id ORDER BY landed_at))
SELECT movie_id, title, genres, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY movie_id ORDER BY landed_at) AS valid_to
FROM marked WHERE old_title IS NULL OR title <> old_title OR genres <> old_genres
"""

MOVIE_RATING_SHIFTS_SQL = f"""{TYPED_TABLES_SQL},
timed AS (
  SELECT movie_id, CAST(date_trunc('month', to_timestamp(rated_at) AT TIME ZONE 'UTC') AS DATE) AS month,
         CAST(CAST(rating AS DECIMAL(18,10)) * 10000000000 AS HUGEINT) AS units
  FROM ratings WHERE rated_at BETWEEN 0 AND CAST(floor(epoch(landed_at)) AS BIGINT))
SELECT a.movie_id, a.month, a.n AS rating_count, a.s / a.n / 1e10 AS avg_rating,
       CAST(sum(b.n) AS BIGINT) AS earlier_count, sum(b.s) / sum(b.n) / 1e10 AS earlier_avg,
       a.s / a.n / 1e10 - sum(b.s) / sum(b.n) / 1e10 AS shift
FROM (SELECT movie_id, month, count(*) AS n, sum(units) AS s FROM timed GROUP BY ALL) a
JOIN (SELECT movie_id, month, count(*) AS n, sum(units) AS s FROM timed GROUP BY ALL) b
  ON a.movie_id = b.movie_id AND b.month < a.month
GROUP BY a.movie_id, a.month, a.n, a.s
HAVING a.n >= 15 AND sum(b.n) >= 15 AND abs(a.s * sum(b.n) - sum(b.s) * a.n) * 2 >= 10000000000 * a.n * sum(b.n)
"""

RATINGS_AS_CATALOGUED_SQL = f"""WITH history AS ({MOVIE_CATALOGUE_HISTORY_SQL}),
ratings AS ({CLEAN_RATINGS_SQL})
SELECT r.*, h.title, h.genres, h.valid_from
FROM ratings r LEFT JOIN history h
  ON r.movie_id = h.movie_id AND CAST(r.rated_at AS HUGEINT) * 1000000 >= epoch_us(h.valid_from)
 AND (h.valid_to IS NULL OR CAST(r.rated_at AS HUGEINT) * 1000000 < epoch_us(h.valid_to))
"""
