"""Periodic runs: stretches of words that repeat themselves at a fixed distance.

A run with period q and n words is a maximal pair at distance q: its first
n - q words stand again q words later, and neither the words before the two
occurrences nor those after them agree. Such pairs are read off the LCP-interval
tree of a text's suffixes, bottom-up. Every interval keeps the places of its
common prefix in order, each in the class of the word to its left. When two
intervals merge, places of different classes that become neighbours, no
further apart than the prefix is long, are runs as they are.

The suffixes of many texts are sorted at once with NumPy. Only texts in which
some piece half as long as the shortest run repeats are sorted at all.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.words import AS_WRITTEN, mix, shingle_hashes, text_slices, word_hashes


def repetitive(words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Which texts hold the same ``size`` words at two places."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    pieces = shingle_hashes(words, size)
    begins = np.flatnonzero(text[: len(pieces)] == text[size - 1 :])
    keys = mix(pieces[begins] + mix(text[begins].astype(np.uint64)))
    order = np.argsort(keys)
    again = order[1:][keys[order[1:]] == keys[order[:-1]]]
    found = np.zeros(len(offsets) - 1, bool)
    found[text[begins[again]]] = True
    return found


def sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of all texts in order, text by text, and how many words each shares with the one before.

    Suffixes end with their text; those of different texts share nothing.
    """
    n = len(words)
    _, code = np.unique(words, return_inverse=True)
    _, rank = np.unique(text * (n + 1) + code, return_inverse=True)
    levels = [rank]
    while rank.max() < n - 1:
        step = 1 << (len(levels) - 1)
        after = np.zeros(n, np.int64)
        same = text[:-step] == text[step:]
        after[:-step][same] = rank[step:][same] + 1
        _, rank = np.unique(rank * (n + 1) + after, return_inverse=True)
        levels.append(rank)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    shared = np.zeros(n, np.int64)
    one, other = order[:-1].copy(), order[1:].copy()
    for level in range(len(levels) - 1, -1, -1):
        inside = np.maximum(one, other) < n
        equal = np.zeros(n - 1, bool)
        equal[inside] = levels[level][one[inside]] == levels[level][other[inside]]
        for x in (shared[1:], one, other):
            x[equal] += 1 << level
    return order, shared


def maximal_pairs(places: list[int], shared: list[int], left: list[int], least: int, shortest: int) -> list[tuple[int, int, int]]:
    """Runs as ``(start, end, period)`` from suffixes in order that each share at least ``least`` words with the next."""
    pairs = []

    def merge(one: list[int], other: list[int], prefix: int) -> list[int]:
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for x in small:
            at = bisect(large, x)
            for y in large[max(at - 1, 0) : at + 1]:
                apart = abs(x - y)
                if apart <= prefix and apart + prefix >= shortest and left[x] != left[y]:
                    pairs.append((min(x, y), max(x, y) + prefix, apart))
        if len(small) * 8 < len(large):
            for x in small:
                insort(large, x)
        else:
            large.extend(small)
            large.sort()
        return large

    above: list[tuple[int, list[int]]] = []
    for place, prefix in zip(places, [*shared[1:], 0]):
        current = [place]
        while above and above[-1][0] >= max(prefix, least):
            depth, members = above.pop()
            current = merge(members, current, depth)
        if prefix >= least:
            above.append((prefix, current))
    return pairs


def periodic_runs(words: np.ndarray, offsets: np.ndarray, shortest: int) -> np.ndarray:
    """All runs of at least ``shortest`` words and two periods: rows of text, start, end and period, in this order."""
    least = (shortest + 1) // 2
    some = repetitive(words, offsets, least)
    if not some.any():
        return np.zeros((0, 4), np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    at = np.flatnonzero(some[text])
    text = text[at]
    order, shared = sorted_suffixes(words[at], text)
    _, left = np.unique(words[at], return_inverse=True)
    left = np.where(np.diff(text, prepend=-1) != 0, -1, np.concatenate([[-1], left[:-1]])).tolist()
    found: list[tuple[int, int, int]] = []
    cuts = np.flatnonzero(shared < least)
    for low, high in zip(cuts, np.append(cuts[1:], len(order))):
        if high - low > 1:
            found += maximal_pairs(order[low:high].tolist(), shared[low:high].tolist(), left, least, shortest)
    if not found:
        return np.zeros((0, 4), np.int64)
    runs = np.array(found)
    runs = runs[np.lexsort(runs.T[::-1])]
    runs = runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])]
    first = at[runs[:, 0]]
    own = text[runs[:, 0]]
    start = first - offsets[own]
    runs = np.stack([own, start, start + runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return runs[np.lexsort(runs[:, [3, 1, 0]].T)]


def _runs(shortest: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                words, offsets = word_hashes(texts, codes=AS_WRITTEN)
                runs = periodic_runs(words, offsets, shortest)
                ends = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
                kept = [(text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist()]
                for row in np.unique(runs[:, 0]):
                    stays = np.ones(len(kept[row]), bool)
                    for _, low, high, period in runs[ends[row] : ends[row + 1]]:
                        stays[low + period : high] = False
                    kept[row] = compress(kept[row], stays.tolist())
                fields = [pa.array(x) for x in (runs[:, 1], runs[:, 2] - runs[:, 1], runs[:, 3])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                        pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string()),
                    ],
                    ["id", "runs", "text"],
                )

    return find


def collapsed_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``runs`` and ``text`` with each run cut to its first period.

    ``runs`` are structs of ``start`` (word number from 0), ``length`` and
    ``period``, ordered by start and period: stretches of at least ``shortest``
    words and two periods whose words repeat at the distance of their smallest
    period and that no neighbouring word continues. The words that stay are
    joined by spaces. Null texts count as empty and have no runs; ids may be null
    or repeat. Texts are processed whole, at up to 300 bytes of memory per word.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start long, length long, period long>>, text string"
    return given.mapInArrow(_runs(shortest), schema).withColumnRenamed("id", id_col)
