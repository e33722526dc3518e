"""Report folders: the CSV writer, part listing, typed read-back and JSON export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinemetric.sources.landed import relative_path

# CSV options shared by the writer and the reader: the quote character escapes
# itself, and values keep their leading and trailing spaces.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report(df: DataFrame, path: str) -> None:
    """Write a report as a CSV folder with a header line, replacing earlier output.

    Fields holding commas, quotes or line breaks are quoted, spaces and
    non-ASCII text are kept, and an empty report still gets its header.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def list_report_parts(spark: SparkSession, path: str, prefix: str = "part-") -> DataFrame:
    """List the data files directly inside a report folder, with their sizes.

    Only file metadata is read: the ``content`` column of the binary-file
    source is never selected, so no file is opened. Markers, checksums and
    hidden files never match the prefix; files in sub-folders are dropped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"{prefix}*")
        .option("recursiveFileLookup", "true")
        .load(path)
    )
    rel = relative_path(F.col("path"), path, encoded=False)
    return files.where(~rel.contains("/")).select("path", "length")


def read_report(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    prefix: str = "part-",
    strict: bool = False,
) -> DataFrame:
    """Read a report folder back as rows, every part file included.

    With a ``schema`` the columns are typed as written; without one the types
    are inferred. A missing folder raises; with ``strict`` a line that does
    not fit the schema raises too, instead of reading as NULLs.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
    reader = reader.option("mode", "FAILFAST" if strict else "PERMISSIVE")
    reader = reader.option("pathGlobFilter", f"{prefix}*")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def round_floating(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every float and double column half up to ``digits`` decimals.

    The double goes through its shortest decimal form, so 2.125 gives 2.13.
    """
    return df.select(*_rounded(df, digits))


def _rounded(df: DataFrame, digits: int) -> list[Column]:
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.round(F.col(field.name).cast("decimal(38,18)"), digits).cast("double")
            cols.append(c.alias(field.name))
        else:
            cols.append(F.col(field.name))
    return cols


def export_json(df: DataFrame, path: str, digits: int = 2) -> int:
    """Write a report as JSON Lines and return the number of rows written.

    Floating columns are rounded half up, NULL is written as ``null`` and
    text is kept exactly (non-ASCII unescaped). The row count is observed
    during the write, so the report is scanned once.
    """
    observation = Observation("export_json")
    out = round_floating(df, digits).observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return int(observation.get.get("rows", 0))


def export_json_array(df: DataFrame, path: str, order: Sequence[Column], digits: int = 2) -> None:
    """Write a report as one JSON array in a single file, the form that web pages load, replacing earlier output.

    Elements stand in the order of the columns ``order``; floating columns are
    rounded half up afterwards. A report without rows gives an empty array. One
    task sorts and writes the file, which suits reports, not tables.
    """
    element = F.to_json(F.struct(*_rounded(df, digits)), {"ignoreNullFields": "false"})
    ends = df.sparkSession.createDataFrame([(0, "["), (2, "]")], "_part int, _line string")
    lines = df.withColumns({"_part": F.lit(1), "_line": element}).unionByName(ends, allowMissingColumns=True)
    in_order = lines.repartition(1).sortWithinPartitions("_part", *order).withColumn("_place", F.monotonically_increasing_id())
    comma = F.when((F.col("_part") == 1) & (F.col("_place") > 1), F.lit(",")).otherwise("")
    in_order.select(F.concat(comma, "_line").alias("value")).write.mode("overwrite").text(path)


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The elements of an exported array as rows, with their ``position`` from 1."""
    elements = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return elements.withColumn("position", F.monotonically_increasing_id() + 1)
