"""A training corpus from raw documents, in five stages.

``run`` applies ``STAGES`` in turn. Each stage gets what the one before it kept,
written as Parquet and read again, so a lost executor repeats one stage at
most. All but the last return the columns of ``documents``.

Rows are told apart by their place in the Parquet files that a stage reads, not
by ``doc_id``: documents without an id, or with one that others share, are judged
and removed like all others. Null and empty texts are clean, have no copies and
stay; empty tables give an empty corpus; further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.decontamination import leaked_items
from cinemetric.llm.jobs import read
from cinemetric.llm.mixing import mixed
from cinemetric.llm.neardup import near_duplicates
from cinemetric.llm.sharding import sharded
from cinemetric.llm.toxicity import toxicity
from cinemetric.plans.workspace import run_folder

SHARDS = 40
#: Holds each row's key while a stage decides.
KEY = "_row_key"


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the models trained on all labels don't find toxic."""
    rows = keyed(docs)
    labels = read(spark, sf_dir, "labels").select("doc_id", "toxic").join(rows.select("doc_id", KEY), "doc_id")
    return without(rows, toxicity(rows, labels, KEY).where("predicted = 1"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = keyed(docs)
    return without(rows, near_duplicates(rows, KEY).where("not kept"))


def remove_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = keyed(docs)
    return without(rows, leaked_items(rows, read(spark, sf_dir, "benchmark"), KEY))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and their slot there."""
    return sharded(docs, SHARDS)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", remove_leaks),
    ("source mix", mix_sources),
    ("sharding", assign_shards),
]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs``, as read from Parquet, with a key that stays the same however often and wherever a row is read."""
    return docs.withColumn(KEY, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Keyed ``rows`` but for the ``rejected`` ones, without their keys."""
    return rows.join(rejected.select(KEY).distinct(), KEY, "left_anti").drop(KEY)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The finished corpus, with each stage's result kept under the shared checkpoint folder."""
    docs = read(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
