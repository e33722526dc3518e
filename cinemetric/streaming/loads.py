"""Incremental loads: landed files appended to the typed tables batch by batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.operators.cleaning import clean_movies, clean_ratings, clean_tags, quarantine, quarantine_ratings
from cinemetric.sources.landed import LANDED_TABLES, landed_csv_table
from cinemetric.streaming.landing import MAX_FILE_AGE, landed_file_stream, read_batches, run_until_caught_up, write_batch

RATINGS_SCHEMA = "user_id int, movie_id int, rating double, rated_at bigint, landed_at timestamp, src_file string"
TAGS_SCHEMA = "user_id int, movie_id int, tag string, tagged_at bigint, landed_at timestamp, src_file string"
QUARANTINE_SCHEMA = (
    "user_id string, movie_id string, rating string, rated_at string, landed_at timestamp, "
    "src_file string, reason string"
)


def load_ratings_incrementally(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    files_per_batch: int = 200,
) -> None:
    """Append the clean rows of newly landed rating files to the typed ratings table.

    Rejected lines go to the quarantine table with their reason. Progress is
    the stream checkpoint; a restart resumes after the last committed batch.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(clean_ratings(batch, carry=("src_file",)), table_dir, batch_id)
        write_batch(quarantine_ratings(batch), quarantine_dir, batch_id)
        batch.unpersist()

    stream = landed_file_stream(spark, landing_dir, "ratings_raw", files_per_batch)
    run_until_caught_up(stream, checkpoint, load, name="incremental_rating_load")


def load_tags_incrementally(
    spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str, files_per_batch: int = 200
) -> None:
    """Append the clean rows of newly landed tag files to the typed tags table."""

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_tags(batch, carry=("src_file",)), table_dir, batch_id)

    stream = landed_file_stream(spark, landing_dir, "tags_raw", files_per_batch)
    run_until_caught_up(stream, checkpoint, load, name="incremental_tag_load")


def read_loaded_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed ratings table built by :func:`load_ratings_incrementally`."""
    return read_batches(spark, table_dir, RATINGS_SCHEMA).drop("batch_id")


def read_loaded_tags(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed tags table built by :func:`load_tags_incrementally`."""
    return read_batches(spark, table_dir, TAGS_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """The quarantined rating lines written by :func:`load_ratings_incrementally`."""
    return read_batches(spark, quarantine_dir, QUARANTINE_SCHEMA).drop("batch_id")


# ----------------------------------------------------------------------------
# Landed CSV files of all three tables

_CLEANERS = {"ratings_raw": clean_ratings, "tags_raw": clean_tags, "movies_raw": clean_movies}
_COUNTS = ("line_count", "loaded_count", "rejected_count")


def load_csv_files(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 200
) -> None:
    """Load newly landed rating, tag and catalogue CSV files into the typed tables.

    ``landing_dir`` holds a folder of files per raw table. Under ``out_dir``,
    each raw table gets its typed rows (``loaded``), its dropped lines with all
    fields unchanged (``rejected``) and the lines of each file (``files``).
    Every batch writes to folders of its own number, which a replay replaces,
    so no file is lost or loaded twice.
    """
    for table, clean in _CLEANERS.items():

        def load(batch: DataFrame, batch_id: int, table: str = table, clean=clean) -> None:
            lines = batch.persist()
            write_batch(clean(lines, carry=("src_file",)), f"{out_dir}/{table}/loaded", batch_id)
            write_batch(quarantine(lines, table), f"{out_dir}/{table}/rejected", batch_id)
            per_file = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"))
            write_batch(per_file, f"{out_dir}/{table}/files", batch_id)
            lines.unpersist()

        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE)
        stream = landed_csv_table(reader, f"{landing_dir}/{table}", table)
        run_until_caught_up(stream, f"{checkpoint}/{table}", load, name=f"csv_load_{table}")


def reconcile_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per raw table and landed file: its lines, and how many of them were loaded and rejected."""
    counts = []
    for table in LANDED_TABLES:
        files = read_batches(spark, f"{out_dir}/{table}/files", "src_file string, lines bigint")
        loaded, rejected = (
            read_batches(spark, f"{out_dir}/{table}/{part}", "src_file string").withColumn("lines", F.lit(1))
            for part in ("loaded", "rejected")
        )
        for name, rows in zip(_COUNTS, (files, loaded, rejected)):
            counted = [(F.col("lines") if c == name else F.lit(0)).cast("bigint").alias(c) for c in _COUNTS]
            counts.append(rows.select(F.lit(table).alias("table_name"), "src_file", *counted))
    both = reduce(DataFrame.unionByName, counts)
    return both.groupBy("table_name", "src_file").agg(*[F.sum(c).alias(c) for c in _COUNTS])
