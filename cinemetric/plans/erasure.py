"""Erasing users from the stored tables and from the reports, as deletion requests demand."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.functions.parsing import parse_id
from cinemetric.operators.cleaning import clean_ratings, clean_tags, quarantine_ratings
from cinemetric.plans.reports import analysis_reports_run
from cinemetric.sources.versions import current, newest_version, publish

STORED = ("ratings", "tags", "rejected_ratings")


def store_tables(ratings_raw: DataFrame, tags_raw: DataFrame, store_dir: str) -> None:
    """Store the typed ratings and tags and the rejected rating lines under ``store_dir``."""
    publish(clean_ratings(ratings_raw), f"{store_dir}/ratings")
    publish(clean_tags(tags_raw), f"{store_dir}/tags")
    publish(quarantine_ratings(ratings_raw), f"{store_dir}/rejected_ratings")


def erase_users(
    spark: SparkSession, store_dir: str, movies: DataFrame, user_ids: Iterable[int], report_dir: str, work_dir: str
) -> DataFrame:
    """Remove every row of some users from the stored tables and compute the eleven reports anew.

    Returns ``table_name, removed_count, kept_count`` per stored table. Rejected
    lines hold the user as text, which counts as the id that cleaning would
    read from it. Each table is replaced in one step by a new version; the
    folders of earlier versions, which still hold the users' rows, are listed by
    ``cinemetric.sources.versions.superseded`` and are for their owner to remove.
    """
    ids = [int(i) for i in user_ids]
    counts = []
    for name in STORED:
        path = f"{store_dir}/{name}"
        version, rows = newest_version(spark, path), current(spark, path)
        user = parse_id("user_id") if name == "rejected_ratings" else F.col("user_id")
        erased = F.coalesce(user.isin(ids), F.lit(False))
        found = rows.agg(F.count_if(erased).alias("removed"), F.count_if(~erased).alias("kept")).first()
        publish(rows.where(~erased), path, version)
        counts.append((name, found["removed"], found["kept"]))
    ratings, tags = (current(spark, f"{store_dir}/{name}") for name in ("ratings", "tags"))
    analysis_reports_run(spark, ratings, movies, tags, report_dir, work_dir)
    return spark.createDataFrame(counts, "table_name string, removed_count bigint, kept_count bigint")
