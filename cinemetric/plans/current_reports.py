"""The eleven reports, kept current from changes instead of computed anew from all ratings.

A store holds the sums that the reports are made of: ratings per value, per
user, per movie, and per user and genre, and the tags of each movie. A change is
a set of signed rows: newly landed ratings and tags add to the sums, those of
erased users take back what they added. Ratings themselves are kept as
compacted rows and are read again only where the change touches them: those of
movies with new catalogue entries, whose genres then count for older ratings
too, and those of users to erase.

Sums and reports of a change are written to folders of their own. One small
list then names everything that belongs to the new state, so readers never see
reports of two states, and a job that dies leaves the store as it was. Landing
days are noted once they are loaded; loading one again changes nothing. Of two
changes made at the same time, the later one fails and can be made again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.numeric import RATING_DECIMAL
from cinemetric.operators.activity import utc_date
from cinemetric.operators.catalogue import movie_genres
from cinemetric.plans.reports import REPORT_SCHEMAS, write_reports
from cinemetric.sources.reports import read_report
from cinemetric.sources.versions import current, newest_version, publish

#: Parts by movie in which ratings are kept, so that a few movies can be read alone.
PARTS = 64
_RATED = "user_id int, movie_id int, rating double, n bigint, part int"
_TAGGED = "user_id int, movie_id int, tag string, n bigint"
_MOVIES = "movie_id int, title string, genres string"
_DAYS = "table_name string, day date"
_SUM = "decimal(28,10)"
_COUNT, _TOTAL = "rating_count", "rating_sum"
_SUMS = {
    "rating_counts": ("rating double", [_COUNT]),
    "user_counts": ("user_id int", [_COUNT]),
    "movie_sums": ("movie_id int", [_COUNT, _TOTAL]),
    "user_genre_sums": ("user_id int, genre string", [_COUNT, _TOTAL]),
    "movie_tags": ("movie_id int, tag string", [_COUNT]),
}


class _State:
    """The newest state of a store: which changes wrote its tables."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark, self.store = spark, store
        self.version = newest_version(spark, f"{store}/state")
        listed = current(spark, f"{store}/state")
        self.entries = [tuple(r) for r in listed.select("name", "change").collect()] if listed else []

    def read(self, name: str, schema: str) -> DataFrame:
        return read_changes(self.spark, self.store, name, [change for own, change in self.entries if own == name], schema)


def read_changes(spark: SparkSession, store: str, name: str, changes: list[str], schema: str) -> DataFrame:
    """What some changes wrote of one table of the store."""
    none = spark.createDataFrame([], schema)
    if not changes:
        return none
    table = f"{store}/{name}"
    found = spark.read.schema(schema).option("basePath", table).parquet(*[f"{table}/change={c}" for c in changes])
    return found.select(none.columns)


def _sums_schema(name: str) -> str:
    keys, sums = _SUMS[name]
    return ", ".join([keys, *[f"{c} {'bigint' if c == _COUNT else _SUM}" for c in sums]])


def _signed_sums(rows: DataFrame, keys: list[str], rating: bool = True) -> DataFrame:
    """Signed counts, and the ratings they stand for, per key."""
    total = F.sum(F.col("rating").cast(RATING_DECIMAL) * F.col("n").cast("decimal(18,0)")).cast(_SUM)
    return rows.groupBy(*keys).agg(F.sum("n").alias(_COUNT), *([total.alias(_TOTAL)] if rating else []))


def _apply(spark: SparkSession, store: str, state: _State, rated: DataFrame, tagged: DataFrame, movies: DataFrame, days: DataFrame) -> None:
    """Add signed ratings and tags and new catalogue rows to the store, and write all reports anew."""
    change = uuid.uuid4().hex
    part = F.pmod(F.hash("movie_id"), F.lit(PARTS))
    changes = {
        "ratings": rated.withColumn("part", part).repartition("part").sortWithinPartitions("part", "user_id"),
        "tags": tagged, "movies": movies, "days": days,
    }
    for name, rows in changes.items():
        writer = rows.write.partitionBy("part") if name == "ratings" else rows.write
        writer.parquet(f"{store}/{name}/change={change}")
    schemas = {"ratings": _RATED, "tags": _TAGGED, "movies": _MOVIES}
    rated, tagged, added = (read_changes(spark, store, name, [change], schema) for name, schema in schemas.items())
    catalogue = state.read("movies", _MOVIES).unionByName(added)

    genres = movie_genres(catalogue).groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("times"))
    new_genres = movie_genres(added).groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("times")).withColumn("part", part)
    by_genre = rated.join(genres, "movie_id").unionByName(
        state.read("ratings", _RATED).join(new_genres, ["part", "movie_id"]), allowMissingColumns=True
    ).withColumn("n", F.col("n") * F.col("times"))
    changed = {
        "rating_counts": _signed_sums(rated, ["rating"], False),
        "user_counts": _signed_sums(rated, ["user_id"], False),
        "movie_sums": _signed_sums(rated, ["movie_id"]),
        "user_genre_sums": _signed_sums(by_genre, ["user_id", "genre"]),
        "movie_tags": _signed_sums(tagged, ["movie_id", "tag"], False),
    }
    tables: dict[str, DataFrame | None] = {"ratings": None, "movies": catalogue}
    for name, (_, sums) in _SUMS.items():
        keys = [c for c in changed[name].columns if c not in sums]
        merged = state.read(name, _sums_schema(name)).unionByName(changed[name]).groupBy(*keys)
        merged = merged.agg(*[F.sum(c).cast("bigint" if c == _COUNT else _SUM).alias(c) for c in sums])
        merged.where(F.col(_COUNT) != 0).write.parquet(f"{store}/{name}/change={change}")
        tables[name] = read_changes(spark, store, name, [change], _sums_schema(name))
    tables["tags"] = tables.pop("movie_tags")
    write_reports(spark, tables, f"{store}/reports/{change}")

    kept = [entry for entry in state.entries if entry[0] in changes]
    new = [(name, change) for name in [*changes, *_SUMS, "reports"]]
    publish(spark.createDataFrame(kept + new, "name string, change string").coalesce(1), f"{store}/state", state.version)


def load_changes(spark: SparkSession, store: str, ratings: DataFrame, tags: DataFrame, movies: DataFrame) -> None:
    """Bring a store's reports up to date with typed rows of whole landing days.

    Days may come one by one, together and in any order. Rows of a day that was
    loaded before are left out.
    """
    state = _State(spark, store)
    loaded = state.read("days", _DAYS)
    fresh, days = {}, []
    for name, rows in {"ratings": ratings, "tags": tags, "movies": movies}.items():
        dated = rows.withColumn("day", utc_date(F.unix_seconds("landed_at")))
        fresh[name] = dated.join(loaded.where(F.col("table_name") == name), "day", "left_anti")
        days.append(fresh[name].select(F.lit(name).alias("table_name"), "day").distinct())
    count = F.count(F.lit(1)).alias("n")
    _apply(
        spark, store, state,
        fresh["ratings"].groupBy("user_id", "movie_id", "rating").agg(count),
        fresh["tags"].groupBy("user_id", "movie_id", "tag").agg(count),
        fresh["movies"].select("movie_id", "title", "genres"),
        reduce(DataFrame.unionByName, days),
    )


def erase_users(spark: SparkSession, store: str, user_ids: Iterable[int]) -> None:
    """Take all ratings and tags of some users out of a store's reports.

    The store keeps their rows together with the rows that take them back;
    deletion of the rows themselves is for ``cinemetric.plans.erasure``.
    """
    state = _State(spark, store)
    own = F.col("user_id").isin([int(i) for i in user_ids])
    taken_back = (-F.sum("n")).alias("n")
    _apply(
        spark, store, state,
        state.read("ratings", _RATED).where(own).groupBy("user_id", "movie_id", "rating").agg(taken_back).where("n <> 0"),
        state.read("tags", _TAGGED).where(own).groupBy("user_id", "movie_id", "tag").agg(taken_back).where("n <> 0"),
        spark.createDataFrame([], _MOVIES),
        spark.createDataFrame([], _DAYS),
    )


def read_reports(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The current reports, all of the same state, by name."""
    folder = f"{store}/reports/{dict(_State(spark, store).entries)['reports']}"
    return {name: read_report(spark, f"{folder}/{name}", schema) for name, schema in REPORT_SCHEMAS.items()}


def report_records(reports: dict[str, DataFrame]) -> DataFrame:
    """``report, record``: every row of some reports as a JSON object."""
    records = [
        rows.select(F.lit(name).alias("report"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"))
        for name, rows in reports.items()
    ]
    return reduce(DataFrame.unionByName, records)
