"""Runnable jobs: each takes a session and the folder holding the landed tables.

A job reads ``ratings_raw``, ``tags_raw`` and ``movies_raw`` from ``base_dir``,
cleans what it needs and returns the result as a DataFrame. Jobs whose purpose
includes storing a table or a report write it under a fresh run folder of the
shared checkpoint location and return what they wrote, read back, which also
cuts the lineage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import active_users as active_user_ops
from cinemetric.operators import activity as activity_ops
from cinemetric.operators import approx as approx_ops
from cinemetric.operators import audit as audit_ops
from cinemetric.operators import catalogue as catalogue_ops
from cinemetric.operators import cleaning as cleaning_ops
from cinemetric.operators import cube as cube_ops
from cinemetric.operators import duplicate_titles as duplicate_ops
from cinemetric.operators import graph as graph_ops
from cinemetric.operators import history as history_ops
from cinemetric.operators import importance as importance_ops
from cinemetric.operators import models as model_ops
from cinemetric.operators import movies as movie_ops
from cinemetric.operators import quality as quality_ops
from cinemetric.operators import rater_groups as rater_group_ops
from cinemetric.operators import similarity as similarity_ops
from cinemetric.operators import similar_users as similar_user_ops
from cinemetric.operators import tag_rules as tag_rule_ops
from cinemetric.operators import tags as tag_ops
from cinemetric.operators import upserts as upsert_ops
from cinemetric.operators import users as user_ops
from cinemetric.plans import current_reports, data_export, erasure
from cinemetric.plans import reports as report_plans
from cinemetric.plans.workspace import run_folder, shared_root
from cinemetric.sources.landed import read_landed, read_table, write_table
from cinemetric.sources.reports import read_json_array, read_report, write_report

log = logging.getLogger(__name__)


# ----------------------------------------------------------------------------
# Inputs


def ratings_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "ratings_raw")


def tags_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "tags_raw")


def movies_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_landed(spark, base_dir, "movies_raw")


def ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ratings, cleaned on the fly from the landed table."""
    return cleaning_ops.clean_ratings(ratings_raw(spark, base_dir))


def tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed tags, cleaned on the fly from the landed table."""
    return cleaning_ops.clean_tags(tags_raw(spark, base_dir))


def movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed catalogue rows, cleaned on the fly from the landed table."""
    return cleaning_ops.clean_movies(movies_raw(spark, base_dir))


def _report(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write one report as a CSV folder and return it read back with its schema."""
    path = f"{run_folder(spark, name)}/{name}"
    write_report(df, path)
    return read_report(spark, path, report_plans.REPORT_SCHEMAS[name])


def _cleaned_table(
    spark: SparkSession, name: str, raw: DataFrame, clean: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write a typed table, logging row counts before and after cleaning, and read it back."""
    before, after = Observation(f"{name}_raw"), Observation(f"{name}_clean")
    raw_counted = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    path = f"{run_folder(spark, name)}/{name}"
    write_table(clean(raw_counted).observe(after, F.count(F.lit(1)).alias("rows")), path)
    log.info("%s: %s raw rows, %s clean rows", name, before.get.get("rows"), after.get.get("rows"))
    return read_table(spark, path)


# ----------------------------------------------------------------------------
# Cleaning


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the landed ratings into the typed ratings table (written, then read back)."""
    return _cleaned_table(spark, "ratings", ratings_raw(spark, base_dir), cleaning_ops.clean_ratings)


def clean_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the landed tags into the typed tags table (written, then read back)."""
    return _cleaned_table(spark, "tags", tags_raw(spark, base_dir), cleaning_ops.clean_tags)


def clean_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the landed catalogue into the typed catalogue table (written, then read back)."""
    return _cleaned_table(spark, "movies", movies_raw(spark, base_dir), cleaning_ops.clean_movies)


def quarantine_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every rejected rating line with its reason to a quarantine table."""
    path = f"{run_folder(spark, 'quarantine')}/ratings_quarantine"
    write_table(cleaning_ops.quarantine_ratings(ratings_raw(spark, base_dir)), path)
    return read_table(spark, path)


def rejected_tag_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every rejected tag and catalogue line with its reason to a quarantine table."""
    path = f"{run_folder(spark, 'quarantine')}/tag_and_catalogue_quarantine"
    write_table(cleaning_ops.rejected_tag_lines(tags_raw(spark, base_dir), movies_raw(spark, base_dir)), path)
    return read_table(spark, path)


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw lines per table and reason."""
    return cleaning_ops.reject_summary(
        ratings_raw(spark, base_dir), tags_raw(spark, base_dir), movies_raw(spark, base_dir)
    )


def cleaning_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts through cleaning and report preparation."""
    return audit_ops.cleaning_row_audit(
        ratings_raw(spark, base_dir), tags_raw(spark, base_dir), movies_raw(spark, base_dir)
    )


# ----------------------------------------------------------------------------
# The eleven reports, each written as a CSV folder


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, "rating_distribution", user_ops.rating_distribution(ratings(spark, base_dir)))


def top_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, "top_active_users", user_ops.top_active_users(ratings(spark, base_dir)))


def top_user_contribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, "top_user_contribution", user_ops.top_user_contribution(ratings(spark, base_dir)))


def user_genre_preference(spark: SparkSession, base_dir: str) -> DataFrame:
    df = user_ops.user_genre_preference(ratings(spark, base_dir), movies(spark, base_dir))
    return _report(spark, "user_genre_preference", df)


def genre_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return _report(spark, "genre_distribution", catalogue_ops.genre_distribution(movies(spark, base_dir)))


def top_rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    df = movie_ops.top_rated_movies(ratings(spark, base_dir), movies(spark, base_dir))
    return _report(spark, "top_rated_movies", df)


def user_genre_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    df = user_ops.user_genre_consistency(ratings(spark, base_dir), movies(spark, base_dir))
    return _report(spark, "user_genre_consistency", df)


def consistency_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    consistency = user_ops.user_genre_consistency(ratings(spark, base_dir), movies(spark, base_dir))
    return _report(spark, "consistency_distribution", user_ops.consistency_distribution(consistency))


def high_score_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tag_ops.high_score_tags(ratings(spark, base_dir), tags(spark, base_dir))
    return _report(spark, "high_score_tags", df)


def low_score_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tag_ops.low_score_tags(ratings(spark, base_dir), tags(spark, base_dir))
    return _report(spark, "low_score_tags", df)


def tag_rating_preference(spark: SparkSession, base_dir: str) -> DataFrame:
    df = tag_ops.tag_rating_preference(ratings(spark, base_dir), tags(spark, base_dir))
    return _report(spark, "tag_rating_preference", df)


def top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two largest genres by catalogue rows (written as a report folder too)."""
    df = catalogue_ops.top_genres(movies(spark, base_dir))
    path = f"{run_folder(spark, 'top_genres')}/top_genres"
    write_report(df, path)
    return read_report(spark, path, "genre string, genre_count bigint")


# ----------------------------------------------------------------------------
# Catalogue, movie, user and tag queries


def movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_ops.movie_genres(movies(spark, base_dir))


def movie_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_ops.movie_rating_stats(ratings(spark, base_dir))


def top_rated_movies_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_ops.top_rated_movies_by_genre(ratings(spark, base_dir), movies(spark, base_dir))


def movie_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_ops.movie_rating_histogram(ratings(spark, base_dir))


def polarizing_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_ops.polarizing_movies(ratings(spark, base_dir))


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_ops.orphan_ratings(ratings(spark, base_dir), movies(spark, base_dir))


def movies_without_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_ops.movies_without_ratings(ratings(spark, base_dir), movies(spark, base_dir))


def genre_pair_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalogue_ops.genre_pair_cooccurrence(movies(spark, base_dir))


def genre_rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_ops.genre_rating_summary(ratings(spark, base_dir), movies(spark, base_dir))


def user_activity_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_ops.user_activity_histogram(ratings(spark, base_dir))


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_ops.user_rating_stats(ratings(spark, base_dir))


def user_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_ops.user_genre_counts(ratings(spark, base_dir), movies(spark, base_dir))


def user_favourite_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_ops.user_favourite_genre(ratings(spark, base_dir), movies(spark, base_dir))


def tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_ops.tag_frequency(tags(spark, base_dir))


def normalized_tag_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_ops.normalized_tag_frequency(tags_raw(spark, base_dir))


def movie_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_ops.movie_top_tags(tags_raw(spark, base_dir))


def approx_top_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_ops.approx_top_tags(tags_raw(spark, base_dir))


def tag_genre_association(spark: SparkSession, base_dir: str) -> DataFrame:
    return tag_ops.tag_genre_association(tags(spark, base_dir), movies(spark, base_dir))


def release_decade_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return movie_ops.release_decade_summary(ratings(spark, base_dir), movies(spark, base_dir))


# ----------------------------------------------------------------------------
# Landing quality and activity over time


def repeated_rating_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.repeated_rating_lines(ratings_raw(spark, base_dir))


def dedup_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the de-duplicated ratings table and return it read back."""
    path = f"{run_folder(spark, 'dedup_ratings')}/ratings_dedup"
    write_table(quality_ops.dedup_ratings(ratings(spark, base_dir)), path)
    return read_table(spark, path)


def landing_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.landing_file_audit(ratings_raw(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_ops.late_arrival_report(ratings(spark, base_dir))


def monthly_rating_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_ops.monthly_rating_volume(ratings(spark, base_dir))


def hourly_activity_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_ops.hourly_activity_profile(ratings(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_ops.cohort_retention(ratings(spark, base_dir))


def rating_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_ops.rating_sessions(ratings(spark, base_dir))


def genre_monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_ops.genre_monthly_trend(ratings(spark, base_dir), movies(spark, base_dir))


def rating_totals_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return cube_ops.rating_totals_cube(ratings(spark, base_dir), movies(spark, base_dir))


def trending_movies_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity_ops.trending_movies_weekly(ratings(spark, base_dir))


# ----------------------------------------------------------------------------
# Standing tables: the history first, then the newest landing day merged into it


def _in_two_merges(spark: SparkSession, rows: DataFrame, path: str, merge: Callable[..., None]) -> None:
    day = F.date_trunc("day", "landed_at")
    newest = rows.agg(F.max(day)).first()[0]
    merge(spark, rows.where(day < F.lit(newest)), path)
    merge(spark, rows.where(day == F.lit(newest)), path)


def latest_ratings_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all landed ratings into a standing latest-ratings table and read it."""
    path = f"{run_folder(spark, 'latest_ratings')}/latest_ratings"
    _in_two_merges(spark, ratings(spark, base_dir), path, upsert_ops.merge_ratings)
    return upsert_ops.read_latest_ratings(spark, path)


def movie_catalogue_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all landed catalogue files into a standing catalogue and read it."""
    path = f"{run_folder(spark, 'catalogue')}/catalogue"
    _in_two_merges(spark, movies(spark, base_dir), path, upsert_ops.merge_catalogue)
    return upsert_ops.read_catalogue(spark, path)


def rating_feed_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the landed feed files into the standing feed ratings, keyed by delivery id, and read them."""
    out = run_folder(spark, "rating_feed")

    def merge(session: SparkSession, lines: DataFrame, path: str) -> None:
        upsert_ops.merge_feed(session, lines, path, f"{out}/quarantine")

    _in_two_merges(spark, read_landed(spark, base_dir, "ratings_feed"), f"{out}/ratings", merge)
    return upsert_ops.read_feed(spark, f"{out}/ratings")


def movie_catalogue_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every version of each movie's catalogue entry and read them back."""
    path = f"{run_folder(spark, 'catalogue_history')}/history"
    write_table(history_ops.movie_catalogue_history(movies(spark, base_dir)), path)
    return read_table(spark, path)


def ratings_as_catalogued(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with its movie's title and genres of the time it was given."""
    history = history_ops.movie_catalogue_history(movies(spark, base_dir))
    return history_ops.ratings_as_catalogued(ratings(spark, base_dir), history)


def movie_rating_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies and months whose ratings depart from all earlier ones."""
    return history_ops.movie_rating_shifts(ratings(spark, base_dir))


# ----------------------------------------------------------------------------
# Approximate statistics


def approx_distinct_raters_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ops.approx_distinct_raters_per_movie(ratings(spark, base_dir))


def approx_movie_median_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ops.approx_movie_median_rating(ratings(spark, base_dir))


def approx_user_activity_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_ops.approx_user_activity_percentiles(ratings(spark, base_dir))


def active_users_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a summary of active users per day, merge the newest landing day into it, and estimate every period from it."""
    out, rows = run_folder(spark, "active_users"), ratings(spark, base_dir)
    day = F.date_trunc("day", "landed_at")
    newest = rows.agg(F.max(day)).first()[0]
    write_table(active_user_ops.day_summaries(rows.where(day < F.lit(newest))), f"{out}/earlier")
    landed = active_user_ops.day_summaries(rows.where(day == F.lit(newest)))
    write_table(active_user_ops.merged_summaries(read_table(spark, f"{out}/earlier"), landed), f"{out}/days")
    return active_user_ops.active_users_by_period(read_table(spark, f"{out}/days"))


# ----------------------------------------------------------------------------
# Graph and item-to-item similarity


def similar_user_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who rated nearly the same movies, on the site or in the app."""
    shared_root(spark)
    feed = cleaning_ops.clean_ratings(read_landed(spark, base_dir, "ratings_feed"))
    return similar_user_ops.similar_users(ratings(spark, base_dir).unionByName(feed))


def user_movie_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the user–movie graph (rounds checkpoint to the shared folder)."""
    shared_root(spark)
    return graph_ops.user_movie_components(ratings(spark, base_dir))


def co_rated_movie_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_root(spark)
    return similarity_ops.co_rated_movie_pairs(ratings(spark, base_dir))


def movie_similarity_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_root(spark)
    return similarity_ops.movie_similarity_topk(ratings(spark, base_dir))


def movie_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often a random walk between movies and their raters passes each movie."""
    shared_root(spark)
    return importance_ops.movie_importance(ratings(spark, base_dir))


def coordinated_rater_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """The app users and movies most densely linked by the feed's ratings, a sign of users who rate in concert."""
    shared_root(spark)
    feed = cleaning_ops.clean_ratings(read_landed(spark, base_dir, "ratings_feed"), carry=("delivery_id", "src_file"))
    return rater_group_ops.densest_rater_group(upsert_ops.feed_ratings(feed))


def duplicate_catalogue_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current catalogue entries that are probably the same film under two ids."""
    shared_root(spark)
    return duplicate_ops.duplicate_titles(catalogue_ops.current_catalogue(movies(spark, base_dir)))


def tag_implications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tags that imply others, spelling variants of a tag counted as one."""
    shared_root(spark)
    return tag_rule_ops.tag_implications(tag_ops.normalized_tags(tags_raw(spark, base_dir)))


# ----------------------------------------------------------------------------
# Rating models


def baseline_bias_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regularised global, user and movie biases (rounds checkpoint to the shared folder)."""
    shared_root(spark)
    return model_ops.baseline_bias_model(ratings(spark, base_dir))


def als_rating_model(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_root(spark)
    return model_ops.als_rating_model(ratings(spark, base_dir))


def top_n_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_root(spark)
    return model_ops.top_n_recommendations(ratings(spark, base_dir), movies(spark, base_dir))


def rating_model_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    shared_root(spark)
    return model_ops.rating_model_evaluation(ratings(spark, base_dir))


# ----------------------------------------------------------------------------
# Pipelines


def analysis_reports_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute and write the eleven reports from freshly written typed tables."""
    out = run_folder(spark, "analysis_reports_run")
    typed = {"ratings": ratings(spark, base_dir), "tags": tags(spark, base_dir), "movies": movies(spark, base_dir)}
    with ThreadPoolExecutor(max_workers=len(typed)) as pool:
        list(pool.map(lambda name: write_table(typed[name], f"{out}/tables/{name}"), typed))
    t = {name: read_table(spark, f"{out}/tables/{name}") for name in ("ratings", "tags", "movies")}
    return report_plans.analysis_reports_run(
        spark, t["ratings"], t["movies"], t["tags"], f"{out}/reports", f"{out}/work"
    )


def export_reports_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the eleven reports, then export every report folder as JSON Lines."""
    out = run_folder(spark, "export_reports_json")
    report_plans.analysis_reports_run(
        spark, ratings(spark, base_dir), movies(spark, base_dir), tags(spark, base_dir), f"{out}/reports", f"{out}/work"
    )
    return report_plans.export_reports_json(spark, f"{out}/reports", f"{out}/json")


def report_json_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the eleven reports, export each as one JSON array, and return the arrays' elements as read back."""
    out = run_folder(spark, "report_json_arrays")
    report_plans.analysis_reports_run(
        spark, ratings(spark, base_dir), movies(spark, base_dir), tags(spark, base_dir), f"{out}/reports", f"{out}/work"
    )
    report_plans.export_report_arrays(spark, f"{out}/reports", f"{out}/json")
    elements = []
    for name, schema in report_plans.REPORT_SCHEMAS.items():
        rows = read_json_array(spark, f"{out}/json/{name}", schema)
        record = F.to_json(F.struct(*[c for c in rows.columns if c != "position"]), {"ignoreNullFields": "false"})
        elements.append(rows.select(F.lit(name).alias("report"), "position", record.alias("record")))
    return reduce(DataFrame.unionByName, elements)


def reports_kept_current(
    spark: SparkSession, base_dir: str, start: str = "2024-01-01", user_ids: tuple[int, ...] = (17, 23, 31)
) -> DataFrame:
    """The reports as of ``start``, brought up to date with all later landing days, and with some users erased."""
    store = f"{run_folder(spark, 'reports_kept_current')}/store"
    typed = [ratings(spark, base_dir), tags(spark, base_dir), movies(spark, base_dir)]
    before = F.unix_seconds("landed_at") < F.unix_seconds(F.lit(f"{start}T00:00:00Z").cast("timestamp"))
    states = []
    for state, change in (
        ("start", lambda: current_reports.load_changes(spark, store, *[t.where(before) for t in typed])),
        ("loaded", lambda: current_reports.load_changes(spark, store, *[t.where(~before) for t in typed])),
        ("erased", lambda: current_reports.erase_users(spark, store, user_ids)),
    ):
        change()
        records = current_reports.report_records(current_reports.read_reports(spark, store))
        states.append(records.select(F.lit(state).alias("state"), "report", "record"))
    return reduce(DataFrame.unionByName, states)


def full_refresh_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, audit, report and export end to end under a fresh run folder."""
    return report_plans.full_refresh_run(spark, base_dir, run_folder(spark, "full_refresh_run"))


def user_erasure_run(spark: SparkSession, base_dir: str, user_ids: tuple[int, ...] = (17, 23, 31)) -> DataFrame:
    """Store the typed and rejected ratings and tags, then erase some users from them and from the reports."""
    out = run_folder(spark, "user_erasure_run")
    erasure.store_tables(ratings_raw(spark, base_dir), tags_raw(spark, base_dir), f"{out}/store")
    return erasure.erase_users(
        spark, f"{out}/store", movies(spark, base_dir), user_ids, f"{out}/reports", f"{out}/work"
    )


def user_data_export(spark: SparkSession, base_dir: str, user_ids: tuple[int, ...] = (17, 23, 31)) -> DataFrame:
    """Write everything stored about some users, a folder for each, and return it read back."""
    out = run_folder(spark, "user_data_export")
    catalogue = catalogue_ops.current_catalogue(movies(spark, base_dir))
    feed = read_landed(spark, base_dir, "ratings_feed")
    lines = data_export.stored_lines(ratings_raw(spark, base_dir), tags_raw(spark, base_dir), feed, catalogue, user_ids)
    data_export.export_users(lines, user_ids, out)
    return data_export.read_export(spark, out)
