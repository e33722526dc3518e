"""The runnable jobs and the corpus pipeline over small made-up tables, odd rows included, and over empty ones."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from zlib import crc32

import pytest

import corpus_pipeline
from cinemetric.llm import jobs

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, shard string"
ODD = [None, "", "  \t", "one", "É ß 中文", "long " * 40_000]


def _prose(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, its documents by id, and which of them are copies, leaks and toxic."""
    rng = random.Random(7)
    texts = dict(enumerate(ODD))
    benchmark = [_prose(rng, 30) for _ in range(5)]
    kinds = defaultdict(set)
    for i in range(10, 700):
        text = _prose(rng, rng.randint(40, 90), "abcdefgh" if i % 2 else "mnopqrst")
        if i % 7 == 0:
            text += " gruk grukker gruks"  # a made-up insult
            kinds["toxic"].add(i)
        elif i % 23 == 0:
            text = f"{text} {benchmark[i % 5]} end"
            kinds["leaks"].add(i)
        elif i % 29 == 0:
            text = texts[10 + i % 3]
        texts[i] = text
    by_text = defaultdict(set)
    for i, text in texts.items():
        by_text[text].add(i)
    kinds["copies"] = [ids for text, ids in by_text.items() if len(ids) > 1 and (text or "").split()]
    rows = [(i, t, ("xx" if i % 2 else "yy") if i % 11 else None, ["a", "b", None][i % 3], 0, "s", "t") for i, t in texts.items()]
    base = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": (rows, DOCS),
        "labels": ([(i, 1, int(i in kinds["toxic"])) for i in texts] + [(99_999, 0, None)], "doc_id long, quality int, toxic int"),
        "benchmark": ([*enumerate(benchmark), (9, None)], "item_id long, text string"),
        "embeddings": ([(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(200)] + [(900, None)], "vec_id long, embedding array<float>"),
        "pages": ([(1, "u", "<nav>Home</nav><article>Main text</article>"), (2, None, None)], "page_id long, url string, html string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{base}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{base}/empty/{name}.parquet")
    return base, texts, kinds


def _words(text: str | None) -> list[str]:
    return (text or "").split()


def test_jobs_on_small_tables(spark, corpus):
    base, texts, kinds = corpus
    rows = {job: {r.doc_id: r for r in getattr(jobs, job)(spark, base).collect()} for job in (
        "near_duplicate_documents", "source_mix", "document_shards", "document_languages", "document_toxicity", "document_passages",
    )}
    assert all(set(found) == set(texts) for found in rows.values())

    for ids in kinds["copies"]:
        assert {rows["near_duplicate_documents"][i].component_id for i in ids} == {min(ids)}
    sizes = Counter()
    for i, r in rows["source_mix"].items():
        assert r.size == len(_words(texts[i])) and r.taken <= 2 * r.size
        sizes[i % 3] += r.size
    assert all(r.source_size == sizes[i % 3] for i, r in rows["source_mix"].items())

    slots = defaultdict(list)
    for i, r in rows["document_shards"].items():
        assert r.size == len((texts[i] or "").encode()) + 16 and r.text_crc32 == crc32((texts[i] or "").encode())
        assert r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())

    held = {i: r for i, r in rows["document_languages"].items() if r.held_out}
    assert set(held) == {i for i in texts if crc32(str(i).encode()) % 3 == 1}
    assert all(r.lang_pred == ("xx" if i % 2 else "yy") for i, r in held.items() if i >= 10 and i % 7 and i % 23 and i % 29)
    assert {rows["document_languages"][i].lang_pred for i in (0, 1, 2)} == {"und"}

    tested = {i: r for i, r in rows["document_toxicity"].items() if r.held_out}
    assert set(tested) == {i for i in texts if crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == (i in kinds["toxic"]) for i, r in tested.items()) >= 0.97 * len(tested)

    windows = Counter(tuple(w[i : i + 35]) for w in map(_words, texts.values()) for i in range(len(w) - 34))
    for i, r in rows["document_passages"].items():
        w = _words(texts[i])
        gone = {k for s in range(len(w) - 34) if windows[tuple(w[s : s + 35])] > 1 for k in range(s, s + 35)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())

    assert {r.doc_id for r in jobs.benchmark_leaks(spark, base).collect()} == kinds["leaks"]
    assert {(r.page_id, r.text, r.n_chars) for r in jobs.page_texts(spark, base).collect()} == {(1, "Main text", 9), (2, "", 0)}
    assert Counter(r.query_id for r in jobs.nearest_vectors(spark, base).collect()) == {q: 20 for q in range(0, 200, 20)}


def test_jobs_on_empty_tables(spark, corpus):
    for job in (
        jobs.near_duplicate_documents, jobs.nearest_vectors, jobs.source_mix, jobs.document_shards, jobs.document_languages,
        jobs.document_toxicity, jobs.page_texts, jobs.benchmark_leaks, jobs.document_licences, jobs.document_passages,
        jobs.document_sources, corpus_pipeline.run,
    ):
        assert job(spark, f"{corpus[0]}/empty").count() == 0


def test_stages_judge_rows_and_not_ids(spark, corpus, tmp_path):
    base, texts, kinds = corpus
    stored = spark.read.parquet(f"{base}/documents.parquet")
    # Rows without an id, rows that share one, and a row that occurs twice.
    clean, toxic, leak = texts[11], texts[14], texts[23]
    extra = [(None, toxic), (None, leak), (13, toxic), (13, leak), (None, "no id and clean"), (77_777, "twice the same row"), (77_777, "twice the same row")]
    more = spark.createDataFrame([(i, t, None, "a", 0, "s", "t") for i, t in extra], DOCS)
    stored.unionByName(more).write.parquet(f"{tmp_path}/in")
    docs = spark.read.parquet(f"{tmp_path}/in")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == stored.columns
    left = Counter((r.doc_id, r.text) for r in docs.collect())
    kept = Counter(text for _, text in left.elements())
    assert kept[toxic] == kept[leak] == 0 and kept[clean] == 1
    assert left[None, "no id and clean"] == left[77_777, "twice the same row"] == left[13, texts[13]] == 1
    assert all(kept[texts[i]] == 1 for i in texts if i not in kinds["toxic"] | kinds["leaks"])


def test_pipeline_gives_a_sharded_corpus(spark, corpus):
    base, texts, kinds = corpus
    rows = corpus_pipeline.run(spark, base).collect()
    found = Counter(r.doc_id for r in rows)
    assert set(found) <= set(texts) - kinds["toxic"] - kinds["leaks"] and max(found.values()) <= 2
    assert len(found) > 300 and all(0 <= r.shard < corpus_pipeline.SHARDS for r in rows)
