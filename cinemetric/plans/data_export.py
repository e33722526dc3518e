"""Everything stored about chosen users, as data access requests demand."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.parsing import parse_id

_EXPORT = (
    "source string, delivery_id bigint, movie_id string, title string, content string, event_time string, "
    "landed_at timestamp, src_file string, user_id int"
)
# Keeps the microseconds and the time zone of landing times.
_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def stored_lines(
    ratings_raw: DataFrame, tags_raw: DataFrame, ratings_feed: DataFrame, catalogue: DataFrame, user_ids: Iterable[int]
) -> DataFrame:
    """Every landed rating, tag and feed line of some users, fields as written, with the movie's current title.

    A line counts as a user's if cleaning would read that id from it, whether or
    not it passes cleaning otherwise; repeated lines all stay. ``catalogue`` holds
    one row per movie. The title is null for movies it lacks and unreadable ids.
    """
    ids = [int(i) for i in user_ids]

    def lines(raw: DataFrame, source: str, content: str, event_time: str) -> DataFrame:
        delivery = F.col("delivery_id") if "delivery_id" in raw.columns else F.lit(None)
        return raw.where(parse_id("user_id").isin(ids)).select(
            parse_id("user_id").alias("user_id"),
            F.lit(source).alias("source"),
            delivery.cast("bigint").alias("delivery_id"),
            "movie_id",
            F.col(content).alias("content"),
            F.col(event_time).alias("event_time"),
            "landed_at",
            "src_file",
        )

    found = reduce(
        DataFrame.unionByName,
        [
            lines(ratings_raw, "ratings_raw", "rating", "rated_at"),
            lines(tags_raw, "tags_raw", "tag", "tagged_at"),
            lines(ratings_feed, "ratings_feed", "rating", "rated_at"),
        ],
    )
    titles = catalogue.select(F.col("movie_id").alias("listed"), "title")
    return found.join(titles, parse_id("movie_id") == F.col("listed"), "left").select(
        "user_id", "source", "delivery_id", "movie_id", "title", "content", "event_time", "landed_at", "src_file"
    )


def export_users(lines: DataFrame, user_ids: Iterable[int], out_dir: str) -> None:
    """Write the lines of each user as JSON Lines to a folder of their own, ``user_id=<id>``.

    ``lines`` are those of :func:`stored_lines`. A user without any gets an empty
    folder, so that every request has an answer. One pass writes all users, and
    nobody's folder holds another user's lines.
    """
    # Rebalancing gathers each user's lines in few files, but splits those of very active users.
    lines.hint("rebalance", "user_id").write.partitionBy("user_id").option("ignoreNullFields", False).options(**_JSON).json(out_dir)
    answered = {r["user_id"] for r in read_export(lines.sparkSession, out_dir).select("user_id").distinct().collect()}
    for user_id in {int(i) for i in user_ids} - answered:
        lines.sparkSession.createDataFrame([], lines.drop("user_id").schema).write.json(f"{out_dir}/user_id={user_id}")


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """The exported lines of all users, read back."""
    rows = spark.read.schema(_EXPORT).options(**_JSON).json(out_dir)
    return rows.select("user_id", *[c for c in rows.columns if c != "user_id"])
