"""Stored tables that are replaced as a whole and never seen half written.

Every new state of a table is written to a folder of its own. Only when that is
complete does one small record name it as the table's newest version, and
readers follow the newest record. Records are claimed by a rename that fails if
the version exists, so of two jobs that build on the same version, one gets it
and the other is told. A job that dies while writing leaves the table as it was.

A table can be dealt into parts by the hash of its key. A change then writes only
the parts that it touches, and the new version takes the others from the one
before. Folders that the newest version no longer reads stay on disk until their
owner removes them; :func:`superseded` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# One row per folder of a version. Tables written as a whole have no ``part``.
_RECORD = "version long, folder string, part int, parts int"


class VersionConflict(RuntimeError):
    """Another job has published a version since the one that these rows build on."""


def _records(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_RECORD).option("recursiveFileLookup", "true").parquet(f"{path}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _RECORD)


def _claim(spark: SparkSession, record: str, versions: str, version: int) -> bool:
    """Move a written record to its version's place; False if that is taken."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    fs = jvm.org.apache.hadoop.fs
    files = fs.FileContext.getFileContext(fs.Path(versions).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdir(fs.Path(versions), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    try:
        files.rename(fs.Path(record), fs.Path(f"{versions}/{version}"), gateway.new_array(getattr(fs, "Options$Rename"), 0))
    except Py4JJavaError as taken:
        if "FileAlreadyExistsException" not in taken.java_exception.getClass().getName():
            raise
        return False
    return True


def _newest(spark: SparkSession, path: str) -> tuple[int, list[Row]]:
    """The newest version and its records, no more than the table has parts."""
    by_version = _records(spark, path).groupBy("version").agg(F.collect_list(F.struct("folder", "part", "parts")).alias("records"))
    newest = by_version.orderBy(F.desc("version")).first()
    return (newest["version"], newest["records"]) if newest else (0, [])


def newest_version(spark: SparkSession, path: str) -> int:
    """The number of the newest version of the table at ``path``; 0 before the first."""
    return _newest(spark, path)[0]


def _publish(spark: SparkSession, path: str, version: int, records: list[tuple]) -> None:
    record = f"{path}/records/{uuid.uuid4().hex}"
    spark.createDataFrame([(version, *r) for r in records], _RECORD).coalesce(1).write.parquet(record)
    if not _claim(spark, record, f"{path}/versions", version):
        raise VersionConflict(f"version {version} of {path} was published by another job")


def publish(df: DataFrame, path: str, after: int | None = None) -> None:
    """Write ``df`` as the version of the table at ``path`` that follows version ``after``, which it may read.

    ``after`` is the newest version of the moment, unless given.

    Raises :class:`VersionConflict` if another job has published that version;
    the table then stays as that job left it, and the change can be made anew on top.
    """
    spark = df.sparkSession
    after = newest_version(spark, path) if after is None else after
    folder = f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    _publish(spark, path, after + 1, [(folder, None, None)])


def merge(
    rows: DataFrame, path: str, key: list[str], reduce: Callable[[DataFrame], DataFrame], parts: int = 64
) -> None:
    """Add ``rows`` to the table at ``path`` and let ``reduce`` bring those of each ``key`` to what the table keeps of them.

    Only the parts of the table that hold keys of ``rows`` are read and written.
    The first merge deals the table into ``parts``; give it enough for a part to be
    written quickly and for a usual delivery to leave some out. ``reduce`` drops no
    key. Raises :class:`VersionConflict` like :func:`publish`.
    """
    spark = rows.sparkSession
    version, records = _newest(spark, path)
    parts = next((r["parts"] for r in records if r["parts"]), parts)

    def dealt(df: DataFrame) -> DataFrame:
        return df.withColumn("part", F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int"))

    new = dealt(reduce(rows)).persist()
    try:
        touched = {r["part"] for r in new.select("part").distinct().collect()}
        if not touched:
            return None if records else publish(new.drop("part"), path, version)
        # A table that was written as a whole is dealt into parts now.
        whole = any(r["part"] is None for r in records)
        replaced = [r for r in records if whole or r["part"] in touched]
        merged = new
        if replaced:
            standing = dealt(spark.read.parquet(*[f"{path}/{r['folder']}" for r in replaced]))
            if whole:
                touched |= {r["part"] for r in standing.select("part").distinct().collect()}
            merged = dealt(reduce(standing.unionByName(new)))
        folder = f"rows-{uuid.uuid4().hex}"
        # Rebalancing gathers each part in few files, but splits large ones.
        merged.hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/{folder}")
        kept = [r for r in records if r not in replaced]
        return _publish(spark, path, version + 1, [*kept, *[(f"{folder}/part={p}", p, parts) for p in touched]])
    finally:
        new.unpersist()


def current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of the table at ``path``, or None before the first."""
    folders = [f"{path}/{r['folder']}" for r in _newest(spark, path)[1]]
    return spark.read.parquet(*folders) if folders else None


def superseded(spark: SparkSession, path: str) -> DataFrame:
    """``version, folder`` of every folder that is no longer read, with the last version that did."""
    last = _records(spark, path).groupBy("folder").agg(F.max("version").alias("version"))
    return last.where(F.col("version") < newest_version(spark, path)).select("version", "folder")
