"""Users who rated nearly the same movies, by a prefix-filtered set join.

Two sets that overlap strongly must share one of their rarest movies, so each
user is looked up by a few rare movies only, and pairs whose sizes or places of
the shared movie already rule out enough overlap are never compared. Users with
equal sets count as one: their smallest id leads them, and only leaders are
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.cleaning import CLEAN_RATINGS_SQL
from cinemetric.operators.lineage import checkpointed


def similar_users(ratings: DataFrame, percent: int = 70, min_movies: int = 10) -> DataFrame:
    """Pairs of users of whose rated movies at least ``percent`` in 100 are common: ``user_a < user_b``.

    The share is that of common movies in all movies of either user
    (``similarity``). Users with fewer than ``min_movies`` movies are left out.
    A group of users with equal sets gives one row per member with its leader;
    between groups, only the leaders are paired. So two users are similar exactly
    if they have the same leader or their leaders form a row. Repeated ratings
    and rating values don't matter.
    """
    rated = ratings.select("user_id", "movie_id").distinct()
    rarity = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    sets = checkpointed(
        rated.join(rarity, "movie_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("raters", "movie_id")))["movie_id"].alias("movies"))
        .where(F.size("movies") >= min_movies)
    )
    groups = checkpointed(sets.groupBy("movies").agg(F.min("user_id").alias("leader")))
    members = sets.join(groups, "movies").where("user_id <> leader").select(
        F.col("leader").alias("user_a"), F.col("user_id").alias("user_b"), F.size("movies").alias("common"), F.size("movies").alias("either")
    )

    n = F.size("movies")
    looked_up = n - F.ceil(n * percent / 100).cast("int") + 1
    rare = groups.select("leader", n.alias("n"), F.posexplode(F.slice("movies", 1, looked_up)).alias("at", "movie_id"))
    a, b = rare.alias("a"), rare.alias("b")

    def enough(common: Column, sizes: Column) -> Column:
        return common * (100 + percent) >= sizes * percent

    # With the first common movie at these places, no more than this can be common.
    most = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    near = (
        a.join(b, (F.col("a.movie_id") == F.col("b.movie_id")) & (F.col("a.leader") < F.col("b.leader")) & enough(most, F.col("a.n") + F.col("b.n")))
        .select(F.col("a.leader").alias("user_a"), F.col("b.leader").alias("user_b"))
        .distinct()
    )
    common = F.size(F.array_intersect("movies_a", "movies_b"))
    compared = (
        near.join(groups.select(F.col("leader").alias("user_a"), F.col("movies").alias("movies_a")), "user_a")
        .join(groups.select(F.col("leader").alias("user_b"), F.col("movies").alias("movies_b")), "user_b")
        .select("user_a", "user_b", common.alias("common"), (F.size("movies_a") + F.size("movies_b")).alias("sizes"))
        .where(enough(F.col("common"), F.col("sizes")))
        .select("user_a", "user_b", "common", (F.col("sizes") - F.col("common")).alias("either"))
    )
    return compared.unionByName(members).select(
        "user_a", "user_b", F.col("common").cast("long").alias("common_movies"), (F.col("common") / F.col("either")).alias("similarity")
    )


# DuckDB SQL over the landed tables that compares all users, used to test the operator above.

SIMILAR_USERS_SQL = f"""
WITH typed AS ({CLEAN_RATINGS_SQL} UNION ALL {CLEAN_RATINGS_SQL.replace("FROM ratings_raw", "FROM ratings_feed")}),
rated AS (SELECT DISTINCT user_id, movie_id FROM typed),
sets AS (SELECT user_id, list(movie_id ORDER BY movie_id) AS movies, count(*) AS n FROM rated GROUP BY user_id HAVING count(*) >= 10),
led AS (SELECT *, min(user_id) OVER (PARTITION BY movies) AS leader FROM sets),
leaders AS (SELECT r.user_id, r.movie_id, l.n FROM rated r JOIN led l ON r.user_id = l.user_id AND l.leader = l.user_id),
common AS (SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS c, any_value(a.n + b.n) AS sizes
           FROM leaders a JOIN leaders b ON a.movie_id = b.movie_id AND a.user_id < b.user_id GROUP BY ALL)
SELECT user_a, user_b, c AS common_movies, c / (sizes - c) AS similarity FROM common WHERE c * 100 >= (sizes - c) * 70
UNION ALL
SELECT leader, user_id, n, 1.0 FROM led WHERE leader < user_id
"""
