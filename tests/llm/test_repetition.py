"""Repeated passages, periodic runs and source vocabularies against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from cinemetric.llm import divergence, passages
from cinemetric.llm.divergence import source_divergence
from cinemetric.llm.passages import without_repeated_passages
from cinemetric.llm.periods import collapsed_runs

ODD_TEXTS = [None, "", " \t\n", "one", "a a", "É é ß x 中文 中文", "\x0b\x0ctab\x1funit"]


def _words(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(3)) for _ in range(n)]


def _without_repeats(texts: list[str | None], size: int) -> list[tuple[int, int, str]]:
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return out


@pytest.mark.parametrize("size,cells", [(35, 1 << 28), (35, 1 << 12), (5, 1 << 20)])
def test_passages_equal_comparing_all_windows(spark, monkeypatch, size, cells):
    monkeypatch.setattr(passages, "CELLS", cells)
    rng = random.Random(size)
    shared = [_words(rng, n) for n in (size - 1, size, size + 1, 3 * size, 400)]
    texts = list(ODD_TEXTS)
    for i in range(120):
        own = _words(rng, rng.randint(0, 3 * size))
        for part in rng.sample(shared, rng.randint(0, 2)):
            own[rng.randint(0, len(own)) : 0] = part
        texts.append("  ".join(own) if i % 3 else "\n".join(own).upper())
    texts += [texts[20], texts[21], " ".join(["same"] * (size + 1)), " ".join(["alone"] * size), " ".join(_words(rng, 60_000))]
    rows = [(i if i % 10 else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long")
    got = [(r.n_words, r.n_removed, r.text) for r in without_repeated_passages(docs, size).collect()]
    assert sorted(got) == sorted(_without_repeats(texts, size))
    assert without_repeated_passages(docs.where("false"), size).count() == 0


def _brute_runs(words: list[str], shortest: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i < len(words) - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(shortest, 2 * q):
                    found.setdefault((start, i + q), q)
                start = None
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("shortest", [12, 5])
def test_runs_equal_trying_every_period(spark, shortest):
    rng = random.Random(shortest)
    texts = list(ODD_TEXTS) + [" ".join(["again"] * n) for n in (11, 12, 13, 5000)]
    for _ in range(300):
        words = [rng.choice("abcdefgABCDEFG"[: rng.choice([1, 2, 3, 14])]) for _ in range(rng.randint(0, 50))]
        for _ in range(rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:0] = words[at : at + rng.randint(1, 10)] * rng.randint(1, 9)
        texts.append("  ".join(words))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a " * 20, "x"), (8, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = defaultdict(list)
    for r in collapsed_runs(docs, shortest).collect():
        got[r.doc_id].append(([tuple(x) for x in r.runs], r.text))
    assert got.pop(None) == [([(0, 20, 1)], "a")]
    assert ([], "") in got[8]
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _brute_runs(words, shortest)
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert (runs, " ".join(w for j, w in enumerate(words) if j not in dropped)) in got[i]
    assert collapsed_runs(docs.where("false")).count() == 0


def _brute_divergence(rows, least_docs, k):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [[x or "" for x in row] for row in rows]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(fold))
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    kept = {lang: sorted((t for t, n in docs[lang].items() if n >= least_docs), key=str.encode) for lang, _ in uses}

    def shares(lang, counts):
        size = sum(counts[t] for t in kept[lang]) + 5 * len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 5) // size for t in kept[lang]}

    own = {group: shares(group[0], counts) for group, counts in uses.items()}
    out = set()
    for (lang, source), p in own.items():
        q = shares(lang, sum((c for (other, _), c in uses.items() if other == lang), Counter()))
        terms = [(q[t] - p[t], t.encode()) for t in p if uses[lang, source][t] and p[t] > q[t]]
        pairs = [(-sum(abs(p[t] - r[t]) for t in p), s.encode()) for (other, s), r in own.items() if other == lang and s != source]
        for part, items in (("term", sorted(terms)[:k]), ("pair", sorted(pairs))):
            out |= {(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_divergence_equals_ranking_all_terms(spark, monkeypatch, at_once):
    monkeypatch.setattr(divergence, "AT_ONCE", at_once)
    rng = random.Random(3)
    rows = [(None, None, None), ("xx", "lone", None), ("en", "empty", "12 34 _"), ("en", None, "Ünder-THE über x"), (None, "a", "The the")]
    vocabulary = [*_words(rng, 150), "é", "É", "中文", "Zoo"]
    for i in range(900):
        lang = rng.choice(["en", "en", "de", None])
        source = rng.choice(["a", "b", "c", "B", None, "ü"])
        first = rng.randint(0, 60) if source == "a" else 0
        rows.append((lang, source, rng.choice(", -1_").join(rng.choice(vocabulary[first:]) for _ in range(rng.randint(0, 40)))))
    rows += rows[5:30] + [("en", "a", "rare " * 100_000)]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, source string, text string, rank int")
    got = [tuple(r) for r in source_divergence(docs, k=7).collect()]
    expected = _brute_divergence(rows, 30, 7)
    assert len(got) == len(expected) and set(got) == expected
    assert source_divergence(docs.where("false")).count() == 0
