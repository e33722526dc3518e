"""The eleven analysis reports: their schemas, the CSV run, the JSON export and the full refresh."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators import movies as movie_ops
from cinemetric.operators import tags as tag_ops
from cinemetric.operators import users as user_ops
from cinemetric.operators.audit import preparation_counts
from cinemetric.operators.catalogue import genre_distribution
from cinemetric.operators.cleaning import clean_movies, clean_ratings, clean_tags
from cinemetric.sources.landed import LANDED_TABLES, landed_csv_table, read_landed, read_table, write_table
from cinemetric.sources.reports import export_json, export_json_array, read_report, write_report

log = logging.getLogger(__name__)

# Report jobs submitted at once; each is a full Spark job over the cluster.
CONCURRENT_JOBS = 4


@dataclass(frozen=True)
class Report:
    """A report: how to compute it from the typed tables, and its column schema."""

    name: str
    schema: str
    build: Callable[[dict[str, DataFrame]], DataFrame]


def _consistency(t: dict[str, DataFrame]) -> DataFrame:
    if "user_genre_consistency" in t:
        return t["user_genre_consistency"]
    return user_ops.user_genre_consistency(t["ratings"], t["movies"], genre_sums=t.get("user_genre_sums"))


REPORTS: tuple[Report, ...] = (
    Report(
        "rating_distribution",
        "rating double, rating_count bigint, share_pct double",
        lambda t: user_ops.rating_distribution(t["ratings"], counts=t.get("rating_counts")),
    ),
    Report(
        "top_active_users",
        "user_id int, rating_count bigint",
        lambda t: user_ops.top_active_users(t["ratings"], counts=t.get("user_counts")),
    ),
    Report(
        "top_user_contribution",
        "top_user_count bigint, contribution_pct double",
        lambda t: user_ops.top_user_contribution(t["ratings"], counts=t.get("user_counts")),
    ),
    Report(
        "user_genre_preference",
        "user_id int, genre string, rating_count bigint",
        lambda t: user_ops.user_genre_preference(
            t["ratings"], t["movies"], counts=t.get("user_counts"), genre_sums=t.get("user_genre_sums")
        ),
    ),
    Report(
        "genre_distribution",
        "genre string, movie_count bigint, share_pct double",
        lambda t: genre_distribution(t["movies"]),
    ),
    Report(
        "top_rated_movies",
        "movie_id int, avg_rating double, rating_count bigint, title string",
        lambda t: movie_ops.top_rated_movies(t["ratings"], t["movies"], sums=t.get("movie_sums")),
    ),
    Report(
        "user_genre_consistency",
        "user_id int, genre_a string, genre_b string, avg_rating_a double, avg_rating_b double, "
        "rating_gap double, consistency_level string",
        _consistency,
    ),
    Report(
        "consistency_distribution",
        "consistency_level string, user_count bigint",
        lambda t: user_ops.consistency_distribution(_consistency(t)),
    ),
    Report(
        "high_score_tags",
        "tag string, tag_count bigint",
        lambda t: tag_ops.high_score_tags(t["ratings"], t["tags"], sums=t.get("movie_sums")),
    ),
    Report(
        "low_score_tags",
        "tag string, tag_count bigint",
        lambda t: tag_ops.low_score_tags(t["ratings"], t["tags"], sums=t.get("movie_sums")),
    ),
    Report(
        "tag_rating_preference",
        "tag string, tag_avg_rating double, movie_count bigint, pair_count bigint",
        lambda t: tag_ops.tag_rating_preference(t["ratings"], t["tags"], sums=t.get("movie_sums")),
    ),
)

REPORT_NAMES = tuple(r.name for r in REPORTS)
REPORT_SCHEMAS = {r.name: r.schema for r in REPORTS}

#: By which column, greatest first, a report's JSON array is ordered; users' genres are ordered by user before.
ARRAY_ORDER = {
    "top_active_users": "rating_count",
    "user_genre_preference": "rating_count",
    "genre_distribution": "movie_count",
    "top_rated_movies": "avg_rating",
    "high_score_tags": "tag_count",
    "low_score_tags": "tag_count",
    "tag_rating_preference": "tag_avg_rating",
}


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    observation = Observation(f"rows_{name}")
    write_report(df.observe(observation, F.count(F.lit(1)).alias("rows")), path)
    return int(observation.get.get("rows", 0))


def analysis_reports_run(
    spark: SparkSession,
    ratings: DataFrame,
    movies: DataFrame,
    tags: DataFrame,
    report_dir: str,
    work_dir: str | None = None,
) -> DataFrame:
    """Compute the eleven reports from typed tables and write each as a CSV folder.

    Every report is written, empty ones with their header. With a
    ``work_dir``, the per-movie sums and per-user counts that seven reports
    share are aggregated once and written there, so ratings are aggregated
    twice instead of seven times. The consistency distribution is read back
    from the written consistency report instead of recomputing the genre
    join. Returns ``report, row_count`` with the rows written for each report.
    """
    tables: dict[str, DataFrame] = {"ratings": ratings, "movies": movies, "tags": tags}
    if work_dir:
        shared = {"movie_sums": movie_ops.movie_sums(ratings), "user_counts": user_ops.user_counts(ratings)}
        for name, df in shared.items():
            write_table(df, f"{work_dir}/{name}")
            tables[name] = read_table(spark, f"{work_dir}/{name}")
    return write_reports(spark, tables, report_dir)


def write_reports(spark: SparkSession, tables: dict[str, DataFrame | None], report_dir: str) -> DataFrame:
    """Write the eleven reports from ``ratings``, ``movies`` and ``tags``, or from what they share.

    With ``rating_counts``, ``user_counts``, ``movie_sums`` and
    ``user_genre_sums`` given, no report reads ``ratings``, which may then be
    None. Returns ``report, row_count``.
    """

    def run(report: Report) -> int:
        n = _write_counted(report.build(tables), f"{report_dir}/{report.name}", report.name)
        log.info("report %s: %d rows", report.name, n)
        return n

    # Reports are independent jobs, submitted from a few threads so small ones
    # share the cluster; the distribution waits for the consistency report it reads.
    later = {"consistency_distribution"}
    counts: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        futures = {r.name: pool.submit(run, r) for r in REPORTS if r.name not in later}
        counts.update({name: f.result() for name, f in futures.items()})
    consistency = REPORT_SCHEMAS["user_genre_consistency"]
    tables["user_genre_consistency"] = read_report(spark, f"{report_dir}/user_genre_consistency", consistency)
    for report in REPORTS:
        if report.name in later:
            counts[report.name] = run(report)
    rows = [(name, counts[name]) for name in REPORT_NAMES]
    return spark.createDataFrame(rows, "report string, row_count bigint")


def export_reports_json(
    spark: SparkSession,
    report_dir: str,
    json_dir: str,
    names: tuple[str, ...] = REPORT_NAMES,
) -> DataFrame:
    """Convert each report folder to JSON Lines, recording ``ok``, ``empty`` or ``failed``.

    Every part file of a folder is read with the report's known schema, so a
    tag ``'007'`` stays text. A missing folder, or a part file that does not
    fit the schema, marks that report ``failed`` with 0 rows, and the
    remaining reports are still exported.
    """

    def export(name: str) -> tuple[str, int, str]:
        try:
            df = read_report(spark, f"{report_dir}/{name}", REPORT_SCHEMAS[name], strict=True)
            n = export_json(df, f"{json_dir}/{name}")
            return name, n, "ok" if n > 0 else "empty"
        except (PySparkException, Py4JJavaError, OSError) as err:
            log.warning("export of %s failed: %s", name, err)
            return name, 0, "failed"

    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        rows = list(pool.map(export, names))
    return spark.createDataFrame(rows, "report string, row_count bigint, status string")


def export_report_arrays(spark: SparkSession, report_dir: str, json_dir: str) -> None:
    """Convert each report folder to one file with an ordered JSON array.

    Ties, and reports that ``ARRAY_ORDER`` doesn't name, are ordered by their columns from left to right.
    """

    def export(name: str) -> None:
        rows = read_report(spark, f"{report_dir}/{name}", REPORT_SCHEMAS[name], strict=True)
        first = ["user_id"] if name == "user_genre_preference" else []
        greatest = [F.desc(ARRAY_ORDER[name])] if name in ARRAY_ORDER else []
        export_json_array(rows, f"{json_dir}/{name}", [*map(F.asc, first), *greatest, *map(F.asc, rows.columns)])

    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        list(pool.map(export, REPORT_NAMES))


def _refresh(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> tuple[DataFrame, dict[str, int]]:
    """Tables, audit, reports and JSON exports from the three raw tables: the export's status, and row counts by stage."""
    cleaners = {"ratings": clean_ratings, "tags": clean_tags, "movies": clean_movies}
    observed: dict[str, tuple[Observation, Observation]] = {}

    def clean_and_write(name: str) -> None:
        # Raw and clean row counts are observed while the typed table is written.
        before, after = Observation(f"{name}_raw"), Observation(f"{name}_clean")
        lines = raw[f"{name}_raw"].observe(before, F.count(F.lit(1)).alias("rows"))
        write_table(cleaners[name](lines).observe(after, F.count(F.lit(1)).alias("rows")), f"{out_dir}/tables/{name}")
        observed[name] = (before, after)

    with ThreadPoolExecutor(max_workers=CONCURRENT_JOBS) as pool:
        list(pool.map(clean_and_write, cleaners))
    counted = {}
    for name, (before, after) in sorted(observed.items()):
        counted |= {f"{name}_raw": int(before.get["rows"]), f"{name}_clean": int(after.get["rows"])}
    tables = {name: read_table(spark, f"{out_dir}/tables/{name}") for name in cleaners}
    audit = spark.createDataFrame(list(counted.items()), "stage string, row_count bigint").unionByName(
        preparation_counts(tables["ratings"], tables["tags"], tables["movies"])
    )
    write_table(audit.coalesce(1), f"{out_dir}/audit")
    analysis_reports_run(
        spark, tables["ratings"], tables["movies"], tables["tags"], f"{out_dir}/reports", f"{out_dir}/work"
    )
    return export_reports_json(spark, f"{out_dir}/reports", f"{out_dir}/json"), counted


def full_refresh_run(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Clean the three raw tables, audit, compute the eleven reports and export them.

    Writes ``tables/{ratings,tags,movies}``, ``audit``, ``reports/<name>`` and
    ``json/<name>`` under ``out_dir``, each replacing earlier output, so a rerun
    on the same input gives the same files. Reports read the written typed
    tables, which cuts the lineage back to the raw scans. Returns ``report,
    row_count, status`` from the export.
    """
    return _refresh(spark, {name: read_landed(spark, raw_dir, name) for name in LANDED_TABLES}, out_dir)[0]


def csv_refresh_run(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """The full refresh from landed CSV files in ``landing_dir``'s folders ``ratings_raw``, ``tags_raw`` and ``movies_raw``.

    Returns ``kind, name, row_count``: the three typed tables and the eleven
    exported reports, those without rows included. A report that can't be
    exported is an error.
    """
    raw = {name: landed_csv_table(spark.read, f"{landing_dir}/{name}", name) for name in LANDED_TABLES}
    exported, counted = _refresh(spark, raw, out_dir)
    reports = exported.collect()
    failed = [r.report for r in reports if r.status == "failed"]
    if failed:
        raise RuntimeError(f"reports not exported: {', '.join(failed)}")
    rows = [("table", name, counted[f"{name}_clean"]) for name in ("ratings", "tags", "movies")]
    rows += [("report", r.report, r.row_count) for r in reports]
    return spark.createDataFrame(rows, "kind string, name string, row_count bigint")
