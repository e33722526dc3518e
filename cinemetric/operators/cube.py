"""Rating totals by genre, release decade and month, with all subtotals, for dashboards to drill into."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.functions.numeric import exact_rating, mean_of_sum
from cinemetric.functions.text import release_year
from cinemetric.operators.activity import timely, utc_month
from cinemetric.operators.catalogue import current_catalogue
from cinemetric.operators.cleaning import TYPED_TABLES_SQL
from cinemetric.operators.spread import spread


def rating_totals_cube(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``rating_count``, ``user_count`` and exact ``avg_rating`` for all eight subsets of genre, decade and month.

    ``grouped_by`` names the subset, such as ``genre+month``; the grand total's
    is empty, and columns outside a subset are null. A rating counts once per
    distinct genre of its movie's current entry, and once in totals without
    genre, which movies without genres enter too. Ratings without a time, from
    before 1970, dated after their landing or of movies outside the catalogue are
    left out. Ratings shrink to one row per user, month, decade and genre, which
    is marked if it is the user's first in a subtotal. Sums of these marks count
    each subtotal's users, so subtotals are formed from the few full cells.
    """
    year = release_year("title")
    # Every movie appears once without a genre (level 0) and once per genre (level 1).
    genres = F.transform(F.array_distinct(F.filter(F.split("genres", r"\|"), lambda g: g != "")), lambda g: F.struct(F.lit(1).alias("level"), g.alias("genre")))
    alone = F.array(F.struct(F.lit(0).alias("level"), F.lit(None).cast("string").alias("genre")))
    catalogue = current_catalogue(movies).select("movie_id", (year - F.pmod(year, F.lit(10))).cast("int").alias("decade"), F.concat(alone, genres).alias("levels"))
    timed = timely(ratings).where("rated_at >= 0").select("user_id", "movie_id", utc_month("rated_at").alias("month"), exact_rating("rating").alias("rating"))
    found = spread(timed.join(catalogue.hint("shuffle_hash"), "movie_id").drop("movie_id"), "user_id")
    keys = ["level", "genre", "decade", "month"]
    per_user = found.select("user_id", "decade", "month", "rating", F.inline("levels")).groupBy("user_id", *keys).agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))

    def first(per: list[str], order: list[str]):
        return F.row_number().over(Window.partitionBy("user_id", "level", "genre", *per).orderBy(*order)) == 1

    marked = per_user.select(
        "*",
        first(["decade"], ["month"]).alias("first_decade"),
        first([], ["decade", "month"]).alias("first_genre"),
        first(["month"], ["decade"]).alias("first_month"),
    )
    known = F.col("user_id").isNotNull()
    cells = marked.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        F.count_if(known).alias("users"),
        *[F.count_if(known & F.col(f"first_{c}")).alias(f"{c}_users") for c in ("decade", "month", "genre")],
    )
    by_decade, by_month = F.grouping("decade") == 0, F.grouping("month") == 0
    subsets = [["level", "genre", *some] for size in range(3) for some in combinations(["decade", "month"], size)]
    totals = cells.groupingSets(subsets, *keys).agg(
        F.concat_ws(
            "+",
            F.when(F.col("level") == 1, "genre"),
            F.when(by_decade, "decade"),
            F.when(by_month, "month"),
        ).alias("grouped_by"),
        F.sum("n").alias("rating_count"),
        F.when(by_decade & by_month, F.sum("users"))
        .when(by_decade, F.sum("decade_users"))
        .when(by_month, F.sum("month_users"))
        .otherwise(F.sum("genre_users"))
        .alias("user_count"),
        F.sum("s").alias("rating_sum"),
    )
    return totals.select(
        "grouped_by", "genre", "decade", "month", "rating_count", "user_count", mean_of_sum("rating_sum", "rating_count").alias("avg_rating")
    )


# DuckDB SQL over the landed tables stating the same result, each subset summarised on its own; used to test the operator above.

_SUBSETS = [some for size in range(4) for some in combinations(("genre", "decade", "month"), size)]

RATING_TOTALS_CUBE_SQL = f"""{TYPED_TABLES_SQL},
cur AS (SELECT movie_id, arg_max(title, (landed_at, title, genres)) AS title, arg_max(genres, (landed_at, title, genres)) AS genres
        FROM movies GROUP BY movie_id),
dated AS (SELECT movie_id, genres, TRY_CAST(regexp_extract(rtrim(title, ' '), '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) // 10 * 10 AS decade FROM cur),
single AS (
  SELECT r.user_id, r.rating, d.decade, d.genres,
         CAST(date_trunc('month', to_timestamp(r.rated_at) AT TIME ZONE 'UTC') AS DATE) AS month
  FROM ratings r JOIN dated d USING (movie_id) WHERE r.rated_at BETWEEN 0 AND CAST(floor(epoch(r.landed_at)) AS BIGINT)),
by_genre AS (SELECT * FROM (SELECT user_id, rating, decade, month, unnest(list_distinct(string_split(genres, '|'))) AS genre FROM single) WHERE genre <> '')
""" + "\nUNION ALL\n".join(
    f"""SELECT '{"+".join(some)}' AS grouped_by, {", ".join(c if c in some else f"NULL AS {c}" for c in ("genre", "decade", "month"))},
       count(*) AS rating_count, count(DISTINCT user_id) AS user_count,
       CAST(sum(CAST(rating AS DECIMAL(18,10))) AS DOUBLE) / count(*) AS avg_rating
FROM {"by_genre" if "genre" in some else "single"} {"GROUP BY " + ", ".join(some) if some else "HAVING count(*) > 0"}"""
    for some in _SUBSETS
)
