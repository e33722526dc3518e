"""The eleven-report run and the full refresh, end to end on the sf0.01 landed tables."""

from __future__ import annotations

import json
import os

from cinemetric.operators.audit import cleaning_row_audit
from cinemetric.plans import jobs
from cinemetric.plans.reports import REPORT_NAMES, REPORTS, analysis_reports_run, full_refresh_run
from cinemetric.sources.reports import read_report


def test_written_reports_equal_their_operators(spark, sf001, scratch):
    r, m, t = jobs.ratings(spark, sf001), jobs.movies(spark, sf001), jobs.tags(spark, sf001)
    counts = {
        row.report: row.row_count
        for row in analysis_reports_run(spark, r, m, t, f"{scratch}/reports", f"{scratch}/work").collect()
    }
    assert list(counts) == list(REPORT_NAMES)
    tables = {"ratings": r, "movies": m, "tags": t}
    for report in REPORTS:
        written = sorted(tuple(x) for x in read_report(spark, f"{scratch}/reports/{report.name}", report.schema).collect())
        direct = sorted(tuple(x) for x in report.build(tables).collect())
        assert written == direct, report.name
        assert counts[report.name] == len(direct), report.name


def _json_rows(folder):
    rows = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                rows += [json.dumps(json.loads(x), sort_keys=True) for x in fh if x.strip()]
    return sorted(rows)


def test_full_refresh_is_repeatable(spark, sf001, scratch):
    first = sorted(tuple(x) for x in full_refresh_run(spark, sf001, f"{scratch}/out").collect())
    snapshot = {n: _json_rows(f"{scratch}/out/json/{n}") for n in REPORT_NAMES}
    second = sorted(tuple(x) for x in full_refresh_run(spark, sf001, f"{scratch}/out").collect())
    assert first == second
    assert all(status in ("ok", "empty") for _, _, status in first)
    assert {n: _json_rows(f"{scratch}/out/json/{n}") for n in REPORT_NAMES} == snapshot
    assert {n: rows for n, rows, _ in first} == {n: len(snapshot[n]) for n in REPORT_NAMES}
    audit = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out/audit").collect())
    direct = cleaning_row_audit(
        jobs.ratings_raw(spark, sf001), jobs.tags_raw(spark, sf001), jobs.movies_raw(spark, sf001)
    )
    assert audit == sorted(tuple(r) for r in direct.collect())
