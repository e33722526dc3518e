"""Laws between reports, invariance to partitioning, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinemetric.operators import catalogue, movies, tags, users
from cinemetric.operators.cleaning import clean_ratings, quarantine_ratings
from cinemetric.plans import jobs
from cinemetric.plans.reports import REPORTS


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    return {"ratings": jobs.ratings(spark, base), "movies": jobs.movies(spark, base), "tags": jobs.tags(spark, base),
            "ratings_raw": jobs.ratings_raw(spark, base), "base": base}


def test_clean_and_quarantine_partition_the_raw_lines(tables):
    raw = tables["ratings_raw"]
    assert clean_ratings(raw).count() + quarantine_ratings(raw).count() == raw.count()


def test_report_laws(tables):
    r, m, t = tables["ratings"], tables["movies"], tables["tags"]
    assert users.rating_distribution(r).agg(F.sum("rating_count")).first()[0] == r.count()
    c = users.user_genre_consistency(r, m)
    assert users.consistency_distribution(c).agg(F.sum("user_count")).first()[0] == c.count()
    pref = tags.tag_rating_preference(r, t)
    assert pref.where(F.col("pair_count") != F.col("movie_count")).count() == 0
    hist = users.user_activity_histogram(r).agg(
        F.sum("user_count"), F.sum(F.col("rating_count") * F.col("user_count"))
    ).first()
    assert tuple(hist) == (r.select("user_id").distinct().count(), r.count())


def test_results_do_not_depend_on_partitioning(tables):
    r, m = tables["ratings"], tables["movies"]
    shuffled = r.repartition(13, "rating")
    for build in (
        lambda x: movies.top_rated_movies(x, m),
        lambda x: users.top_active_users(x),
        lambda x: users.user_genre_consistency(x, m),
        lambda x: users.top_user_contribution(x),
    ):
        assert sorted(build(r).collect()) == sorted(build(shuffled).collect())


def test_building_reports_starts_no_job(spark, tables):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup())
    built = {"ratings": tables["ratings"], "movies": tables["movies"], "tags": tables["tags"]}
    frames = [report.build(built) for report in REPORTS]
    assert set(tracker.getJobIdsForGroup()) == before
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_rated_movies_scans_ratings_once_with_pruned_columns(tables):
    df = movies.top_rated_movies(tables["ratings"], tables["movies"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ratings_raw.parquet") == 1
    assert "ReadSchema: struct<user_id:string,movie_id:string,rating:string>" in plan
    assert "rated_at" not in plan.split("ratings_raw.parquet")[1].split("\n")[0]


def test_genre_bridge_is_not_collected(tables):
    plan = catalogue.top_genres(tables["movies"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
