"""The full refresh as a command: landed CSV files in, typed tables and reports out.

    spark-submit --py-files cinemetric.zip cinemetric/plans/refresh.py LANDING_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cinemetric.plans.reports import csv_refresh_run


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Clean landed CSV files, compute the eleven reports and export them.")
    parser.add_argument("landing_dir", help="holds the folders ratings_raw, tags_raw and movies_raw")
    parser.add_argument("output_dir", help="gets the tables, reports and JSON exports; earlier ones are replaced")
    paths = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("cinemetric-refresh").getOrCreate()
    for row in csv_refresh_run(spark, paths.landing_dir, paths.output_dir).collect():
        print(f"{row.kind}\t{row.name}\t{row.row_count}")


if __name__ == "__main__":
    main()
