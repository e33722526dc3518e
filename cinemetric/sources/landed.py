"""Landed raw tables and typed tables: reading and writing.

Raw landing tables hold every field as text, exactly as it arrived, plus the
landing columns ``landed_at`` and ``src_file``. Typed tables are Snappy Parquet
folders written in overwrite mode, so a rerun replaces the earlier version.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Positional fields of each landed comma-separated file.
RATING_FIELDS = ("user_id", "movie_id", "rating", "rated_at")
TAG_FIELDS = ("user_id", "movie_id", "tag", "tagged_at")
MOVIE_FIELDS = ("movie_id", "title", "genres")

LANDED_TABLES = {
    "ratings_raw": RATING_FIELDS,
    "tags_raw": TAG_FIELDS,
    "movies_raw": MOVIE_FIELDS,
}


def text_schema(fields: tuple[str, ...] | list[str]) -> T.StructType:
    """A schema of nullable text columns, one per positional field."""
    return T.StructType([T.StructField(f, T.StringType(), True) for f in fields])


def raw_schema(name: str) -> T.StructType:
    """Schema of a landed raw table: its text fields plus ``landed_at`` and ``src_file``."""
    schema = text_schema(LANDED_TABLES[name])
    schema = schema.add("landed_at", T.TimestampType(), False)
    return schema.add("src_file", T.StringType(), False)


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a landed raw table (``ratings_raw``, ``tags_raw`` or ``movies_raw``) under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a typed Parquet table from any Hadoop-compatible path."""
    return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a typed table as Snappy Parquet, replacing any earlier version at ``path``."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _path_without_scheme(path: str) -> str:
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme else path
    return local.rstrip("/")


def decoded_path(file_path: Column) -> Column:
    """A scanned file's path with URI escapes (``%20`` and the like) decoded.

    A literal ``+`` is protected first, since the decoder would read it as a space.
    """
    return F.url_decode(F.regexp_replace(file_path, r"\+", "%2B"))


def relative_path(file_path: Column, root: str, encoded: bool = True) -> Column:
    """The part of a scanned file's path below ``root`` (``a/b/file.csv``).

    ``_metadata.file_path`` is a URI with escapes (``encoded``); the path
    column of the binary-file source is already plain text.
    """
    root_path = _path_without_scheme(root)
    plain = decoded_path(file_path) if encoded else file_path
    start = F.instr(plain, root_path + "/") + F.lit(len(root_path) + 1)
    return plain.substr(start, F.lit(1 << 30))


def _csv_lines(reader, path: str, fields: tuple[str, ...] | list[str], header: bool = False) -> DataFrame:
    return (
        reader.schema(text_schema(fields))
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .csv(path)
    )


def read_landed_csv(
    spark: SparkSession,
    path: str,
    fields: tuple[str, ...] | list[str] = RATING_FIELDS,
    header: bool = False,
) -> DataFrame:
    """Read headerless comma-separated landing files with a fixed positional text schema.

    Quoted fields keep commas, line breaks and spaces, and a doubled quote reads
    as one quote (the quote is its own escape character, not the backslash). An
    empty field is NULL. A short line is padded with NULLs and extra fields are
    dropped. ``src_file`` is the file's path relative to ``path``. Every file
    under ``path`` is read, however deep. Because a quoted field may span
    lines, each file is parsed whole by one task; parallelism comes from the
    number of landed files, which a daily landing keeps high.
    """
    lines = _csv_lines(spark.read, path, fields, header)
    return lines.select(*fields, relative_path(F.col("_metadata.file_path"), path).alias("src_file"))


def landed_csv_table(reader, path: str, table: str) -> DataFrame:
    """Landed CSV files under ``path`` as a raw table: its text fields, ``landed_at`` and ``src_file``.

    A file's modification time is its landing time. ``reader`` is
    ``spark.read``, or ``spark.readStream`` to take the files as they land.
    """
    fields = LANDED_TABLES[table]
    return _csv_lines(reader, path, fields).select(
        *fields,
        F.col("_metadata.file_modification_time").alias("landed_at"),
        relative_path(F.col("_metadata.file_path"), path).alias("src_file"),
    )
