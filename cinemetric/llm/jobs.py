"""Runnable jobs over the document tables: each takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.decontamination import leaked_items
from cinemetric.llm.divergence import source_divergence
from cinemetric.llm.language import identify_languages
from cinemetric.llm.licences import licence_notices
from cinemetric.llm.mixing import mix_plan
from cinemetric.llm.neardup import near_duplicates
from cinemetric.llm.pages import main_text
from cinemetric.llm.passages import without_repeated_passages
from cinemetric.llm.search import top_k_inner_product
from cinemetric.llm.sharding import numbered_tree, shard_of, sharded
from cinemetric.llm.toxicity import bucket, toxicity
from cinemetric.plans.workspace import shared_root


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """One Parquet table, with the checkpoint folder set up for the operators that cut their lineage."""
    shared_root(spark)
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are 85% alike."""
    return near_duplicates(read(spark, base_dir, "documents"), words=3, similarity=0.85)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors of greatest integer inner product with each vector whose id is divisible by 20."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = read(spark, base_dir, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k_inner_product(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a mix of all sources by weight, half as large again as the corpus, takes of each document."""
    plan = mix_plan(read(spark, base_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "shards")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in 40 shards, and its shard once a 41st is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown = shard_of(F.col("doc_id").cast("string"), numbered_tree(41))
    return sharded(docs, 40, text_col="text_crc32").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", grown.alias("grown_shard")
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the languages given for two thirds of them."""
    docs = read(spark, base_dir, "documents")
    held_out = bucket("doc_id", 3) == 1
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    held_out = bucket("doc_id", 5) == 0
    labels = read(spark, base_dir, "labels").where(~held_out)
    found = toxicity(read(spark, base_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read(spark, base_dir, "pages"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return leaked_items(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that documents name."""
    return licence_notices(read(spark, base_dir, "documents"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's number of words, and what is left of it without passages of 35 words that stand elsewhere too."""
    found = without_repeated_passages(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_summary(found: DataFrame) -> DataFrame:
    """Per row of ``periods.collapsed_runs``: the number of runs, the longest one, and digests of all runs and of the text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the vocabulary of each source of documents departs from its language and from other sources."""
    return source_divergence(read(spark, base_dir, "documents"))
