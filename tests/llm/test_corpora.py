"""Search, near duplicates, leaks, mixing, sharding and tool calls against brute force on small made-up rows."""

from __future__ import annotations

import json
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cinemetric.llm.decontamination import leaked_items
from cinemetric.llm.mixing import mix_plan, mixed, split_quotas
from cinemetric.llm.neardup import near_duplicates
from cinemetric.llm.search import top_k_inner_product
from cinemetric.llm.sharding import numbered_tree, shard_of, sharded
from cinemetric.llm.toolcalls import call_steps, linked_calls


def _prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_search_equals_comparing_all(spark):
    rng = random.Random(1)
    vectors = {i: [rng.randint(-3, 3) for _ in range(4)] for i in range(300)}
    rows = [(i, [float(x) for x in v]) for i, v in vectors.items()]
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame([*rows, *rows[:3], *odd, (905, [9.0])], "id long, vector array<double>")
    got: dict[int, list] = {}
    for r in top_k_inner_product(table, table.where("id % 20 = 0 or id = 905"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        assert got.pop(q) == [(i, -s) for s, i in scores[:5]]
    assert got == {}


@pytest.mark.parametrize("words,similarity", [(3, 0.85), (5, 0.8)])
def test_near_duplicates_equal_comparing_all(spark, words, similarity):
    rng = random.Random(words)
    base = _prose(rng, 120)
    texts: list[str | None] = [None, "", " ", "Short Text", "short text", "short", "other text"]
    for _ in range(60):
        own = list(base)
        for _ in range(rng.randint(0, 6)):
            own[rng.randrange(len(own))] = rng.choice(["new", "words", "here"])
        texts.append(" ".join(own))
    texts += [" ".join(_prose(rng, rng.randint(1, 200))) for _ in range(60)] + [texts[20]] * 5

    def shingles(text: str | None) -> frozenset:
        w = (text or "").lower().split()
        return frozenset(tuple(w[i : i + words]) for i in range(len(w) - words + 1)) or frozenset({tuple(w)} if w else ())

    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) - 1e-9 and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    got = near_duplicates(docs, words=words, similarity=similarity).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == label
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.kept for r in got] == [i == c for i, c in enumerate(label)]
    assert near_duplicates(docs.where("false")).count() == 0


def test_leaked_items_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(3)
    items = [_prose(rng, n) for n in (12, 20, 35, 60)]
    edited = list(items[3])
    edited[20] = "changed"
    docs = [" ".join(_prose(rng, 100)) for _ in range(20)] + [None, "", "a b"]
    holds = {30: items[0], 31: items[1], 32: items[2], 33: items[3], 34: edited}
    rows = list(enumerate(docs)) + [(i, " ".join([*_prose(rng, 40), *w, *_prose(rng, 9)]).upper()) for i, w in holds.items()]
    rows += [(35, " ".join(items[2])), (35, " ".join(items[2])), (36, " ".join(items[2][:15]))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(map(" ".join, items)), (8, None), (9, "too short")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.word) for r in leaked_items(table, bench).collect())
    assert got == [(30, 0, 40), (31, 1, 40), (32, 2, 40), (33, 3, 40), (34, 3, 40), (35, 2, 0), (35, 2, 0)]
    assert leaked_items(table, bench.where("false")).count() == leaked_items(table.where("false"), bench).count() == 0


def test_leaks_edited_anywhere_are_found(spark):
    rng = random.Random(5)
    items = [_prose(rng, n) for n in (22, 30, 41, 59, 100) for _ in range(6)]
    rows = []
    for i, item in enumerate(items):
        quoted = ['"' + item[0], *item[1:-1], item[-1] + '"']
        middle = [*item[: len(item) // 2], "changed", *item[len(item) // 2 + 1 :]]
        both = [quoted[0], *middle[1:-1], quoted[-1]]
        swapped = item[len(item) // 2 :] + item[: len(item) // 2]
        for edit, words in enumerate((quoted, middle, both, swapped)):
            rows.append((10 * i + edit, " ".join([*_prose(rng, 30), *words, *_prose(rng, 30)])))

    def shingles(words):
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    expected = {}
    for doc, text in rows:
        words, item = text.split(), items[doc // 10]
        pairs = [(shingles(words[k : k + len(item)]), shingles(item)) for k in range(len(words) - len(item) + 1)]
        if (alike := max(len(a & b) / len(a | b) for a, b in pairs)) >= 0.8:
            expected[doc, doc // 10] = pytest.approx(alike)
    assert {doc % 10 for doc, _ in expected} == {0, 1, 2, 3}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id long, text string")
    found = leaked_items(docs, bench).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == expected
    assert all(r.word == 30 for r in found if r.doc_id % 10 < 3)


def test_leaks_do_not_depend_on_the_passes(spark, monkeypatch):
    rng = random.Random(6)
    asked = _prose(rng, 12)
    items = [[*asked, *_prose(rng, 20)] for _ in range(12)]
    docs = [(i, " ".join(["changed", *item[1:6], "too", *item[7:]])) for i, item in enumerate(items)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame([*enumerate(map(" ".join, items))], "item_id long, text string")
    whole = sorted(leaked_items(table, bench).collect())
    monkeypatch.setattr("cinemetric.llm.decontamination.ITEMS_PER_PASS", 2)
    assert len(whole) == 12 and sorted(leaked_items(table, bench).collect()) == whole


def test_mix_meets_the_targets_of_uneven_documents(spark):
    rows = [(f"s{s:02}", 1000 * s + i, "w " * (900 if i == 0 else 10)) for s in range(24) for i in range(101)]
    plan = mix_plan(spark.createDataFrame(rows, "source string, doc_id long, text string"))
    per_source = plan.groupBy((F.col("doc_id") / 1000).cast("int")).agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 0.02 * r.target for r in per_source.collect())


def test_mix_meets_the_targets(spark):
    rng = random.Random(4)
    sources = ["a", "b", "c", None]
    rows = [(i, " ".join(_prose(rng, rng.randint(1, 60))), sources[i % 4], 1) for i in range(1200)]
    rows += [(5000, None, "a", 1), (5001, "", None, 1), (5002, "only one here", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    plan = {r.doc_id: r for r in mix_plan(docs, shards=5).collect()}
    assert len(plan) == len(rows)
    held = {s: sum(len((t or "").split()) for _, t, own, _ in rows if own == s) for s in [*sources, "z"]}
    weights = dict(zip(["a", "b", "c", "z", None], [3, 1, 2, 3, 1]))
    open_, left, targets = set(held), 1.5 * sum(held.values()), {}
    while over := {s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 2 * held[s]}:
        targets |= {s: 2.0 * held[s] for s in over}
        left -= sum(2 * held[s] for s in over)
        open_ -= over
    targets |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for source in held:
        own = [plan[i] for i, _, s, _ in rows if s == source]
        assert own[0].target == pytest.approx(targets[source]) and own[0].source_size == held[source]
        assert abs(sum(r.taken for r in own) - targets[source]) <= 5
    assert all(r.taken == r.copies * r.size <= 2 * r.size and len(r.shards) == r.copies for r in plan.values())
    taken = sorted(r.doc_id for r in mixed(docs, shards=5).collect())
    assert taken == sorted(i for i, r in plan.items() for _ in range(r.copies))
    assert mix_plan(docs.where("false")).count() == 0


def test_splitting_tree_shares_out_every_draw(spark):
    quotas = [1000, 1, 0, 350]
    got = split_quotas(spark.createDataFrame([(quotas,)], "quotas array<long>"), 6, seed=1).collect()
    assert sorted(r.shard for r in got) == list(range(6))
    assert [sum(x) for x in zip(*(r.draws for r in got))] == quotas
    assert {sum(r.draws) for r in got} <= {225, 226}
    assert all(120 < r.draws[0] < 205 for r in got)


def test_shards_are_stable_and_gapless(spark):
    rows = [(i, "t", "x") for i in range(3000)] + [(7, "t", "x"), (None, "t", "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    placed = sharded(docs, 40).collect()
    slots: dict[int, list[int]] = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(placed) == len(rows) and len(slots) == 40
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shard = lambda n, **w: shard_of(F.col("doc_id").cast("string"), numbered_tree(n, **w))
    ids = spark.range(3000).withColumnRenamed("id", "doc_id")
    moved = ids.select(shard(40).alias("a"), shard(41).alias("b"), shard(40, weights={3: 0.0}).alias("c")).collect()
    assert {r.b for r in moved if r.a != r.b} == {40}
    assert all(r.c != 3 for r in moved)
    # Only documents of the shard's own region, or entering and leaving it, move.
    assert all(r.a // 20 == 0 for r in moved if r.a != r.c)
    assert sharded(docs.where("false"), 40).count() == 0


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # Invented calls of a weather tool and a conversion tool.
    schemas = {"weather": {"city": "string", "days": "integer?"}, "convert": {"value": "number", "to": "string"}}
    use = lambda call: f'{{"to": "F", "value": {{"$result": "{call}"}}}}'
    calls = [
        (1, "a", 1, "weather", '{"days": 2,  "city": "Ulm"}'), (1, "a", 1, "weather", '{"days": 2,  "city": "Ulm"}'),
        (1, "b", 3, "convert", use("a")), (1, "c", 5, "convert", use("b")), (2, "b", 1, "convert", use("gone")),
        (1, "d", 7, "weather", '{"days": "two", "town": "Ulm"}'), (1, "e", 7, "weather", "not json"), (1, "f", 7, None, "{}"),
        (1, "g", 9, "convert", use("h")), (1, "h", 9, "convert", use("g")), (1, "i", 9, "dig", "{}"), (1, None, 9, "dig", "{}"),
    ]
    results = [(1, "a", 2, "sun"), (1, "b", 4, None), (1, "c", 4, "x"), (3, "a", 1, "lost"), (1, None, 1, "x")]
    got = {
        (r.conversation, r.call_id): r
        for r in linked_calls(
            spark.createDataFrame(calls, "conversation long, call_id string, turn long, name string, arguments string"),
            spark.createDataFrame(results, "conversation long, call_id string, turn long, content string"),
            schemas,
        ).collect()
    }
    states = {k: r.state for k, r in got.items()}
    assert states == {
        (1, "a"): "linked", (1, "b"): "linked", (1, "c"): "early", (2, "b"): "no result", (3, "a"): "no call",
        (1, "d"): "invalid", (1, "e"): "invalid", (1, "f"): "invalid", (1, "i"): "invalid",
        (1, "g"): "circular", (1, "h"): "circular",
    }
    assert [got[1, c].step for c in "abc"] == [0, 1, 2]
    assert got[1, "d"].errors == ["city is missing", "days is not of type integer", "town is unknown"]
    assert got[1, "a"].json == (
        '{"arguments":{"city":"Ulm","days":2},"id":"a","name":"weather","result":"sun","step":0}'
    )
    assert json.loads(got[1, "b"].json)["result"] == ""


def test_steps_equal_the_longest_chain_of_uses(spark):
    rng = random.Random(6)
    uses = {i: rng.sample(range(i), min(i, rng.choice([0, 1, 1, 1, 1, 2, 3]))) for i in range(120)}
    uses |= {i: [i - 1] for i in range(121, 200)} | {120: []}
    depth: dict[int, int] = {}
    for i in range(200):
        depth[i] = max((depth[j] + 1 for j in uses[i]), default=0)
    uses |= {300: [301], 301: [302], 302: [300], 303: [302], 304: [303, 5], 305: [304], 306: [306], 307: [999]}
    depth[307] = 0
    calls = spark.createDataFrame([(1, str(i), [str(j) for j in u]) for i, u in uses.items()], "conversation long, call_id string, uses array<string>")
    assert {int(r.call_id): r.step for r in call_steps(calls).collect()} == depth
    assert call_steps(calls.where("false")).count() == 0


def test_columns_of_any_name_pass_through(spark):
    names = ["id", "_id", "row", "order", "piece", "start", "nth", "own_id", "own_hash", "text_hash", "shards", "copies", "turn", "size"]
    rows = [(1, "a b c", "s"), (1, "a b c", "s"), (None, None, None), (2, "", "s"), (3, "d e f", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select("*", *[F.lit(n).alias(n) for n in names])
    placed = sharded(docs, 3)
    assert placed.columns == [*docs.columns, "shard", "slot"] and placed.count() == len(rows)
    mix = mixed(docs, shards=2)
    assert mix.columns == docs.columns
    assert all(r[n] == n for r in mix.collect() + placed.collect() for n in names)
    assert near_duplicates(docs).count() == len(rows)
