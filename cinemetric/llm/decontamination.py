"""Benchmark items that leaked into documents, found by SimHash.

Fingerprints are SimHashes of windows as long as a word shingle. An item is
looked up by those of its shingles, rarest first, that together weigh more than
a match may lack, so every match leaves one of them untouched, wherever the item
was edited. Fingerprints of 64 bits are split into four blocks: two that differ
in at most three bits agree in at least one block, so looking up the blocks
misses none of them. Around each fingerprint found, the item is laid over the
document at every place that holds it, and the weighted similarity of their
word shingles decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.words import shingle_hashes, text_slices, word_hashes

RADIUS = 3
BLOCKS = RADIUS + 1
#: Items looked up in one pass over the documents.
ITEMS_PER_PASS = 10_000


class Fingerprints:
    """SimHashes of windows of items, found by any of their four 16-bit blocks."""

    def __init__(self, prints: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        self.prints, self.item, self.offset = prints, item, offset
        self.order, self.starts = [], []
        for block in range(BLOCKS):
            part = _block(prints, block)
            self.order.append(np.argsort(part, kind="stable"))
            self.starts.append(np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << 16))]))

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a position in ``prints`` and a fingerprint of an item that differ in ``RADIUS`` bits at most."""
        found = []
        for block, (order, starts) in enumerate(zip(self.order, self.starts)):
            part = _block(prints, block)
            counts = np.diff(starts)[part]
            at = np.flatnonzero(counts)
            counts = counts[at]
            where = np.repeat(at, counts)
            nth = np.arange(len(where)) - np.repeat(np.cumsum(counts) - counts, counts)
            which = order[starts[part[where]] + nth]
            near = np.bitwise_count(prints[where] ^ self.prints[which]) <= RADIUS
            found.append(np.stack([where[near], which[near]]))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pairs[0], pairs[1]


def _block(prints: np.ndarray, block: int) -> np.ndarray:
    return ((prints >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)


def bit_sums(words: np.ndarray) -> np.ndarray:
    """How many of the first n words have each bit set, for n from 0 on, modulo 2**16."""
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8)).reshape(-1, 64)
    sums = np.zeros((len(words) + 1, 64), np.uint16)
    np.cumsum(bits, axis=0, dtype=np.uint16, out=sums[1:])
    return sums


def simhashes(sums: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of each window of ``size`` words: the bits that more than half of them have set."""
    return np.packbits((sums[size:] - sums[:-size]) > size // 2, axis=1).view(np.uint64).ravel()


def untouched(weights: np.ndarray, similarity: float) -> np.ndarray:
    """The fewest shingles, heaviest first, of which any match of ``similarity`` or more holds one."""
    order = np.argsort(-weights, kind="stable")
    enough = np.cumsum(weights[order]) > (1 - similarity) * weights.sum() + 1e-9
    return order[: int(np.argmax(enough)) + 1] if enough.any() else order


def laid_similarities(
    text: np.ndarray, weights: np.ndarray, item: np.ndarray, weight: float, size: int, first: int, count: int
) -> np.ndarray:
    """Weight of the common shingles over the weight of all, for ``size`` shingles of ``text`` from each place on.

    The ``count`` places begin at ``first``, which is negative if the item may
    stand out over the start of the text. ``weight`` is that of the whole item.
    """
    at = np.arange(len(text))
    order = np.argsort(text, kind="stable")
    again = text[order[1:]] == text[order[:-1]]
    since = at - size + 1
    since[order[1:][again]] = np.maximum(since[order[1:][again]], order[:-1][again] + 1)
    since, until = np.clip(since - first, 0, count), np.clip(at + 1 - first, 0, count)

    def held(values: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(since, values, count + 1) - np.bincount(until, values, count + 1))[:count]

    common = held(np.where(np.isin(text, item), weights, 0.0))
    return (common / (weight + held(weights) - common)).round(12)


def _item_shingles(size: int):
    """Each item's shingles, once per item."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, offsets = word_hashes(batch.column(0))
            for low, high in zip(offsets[:-1], offsets[1:]):
                own = np.unique(shingle_hashes(hashes[low:high], size))
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], ["shingle"])

    return shingles


def _leaks(items: pa.Table, known: np.ndarray, weights: np.ndarray, size: int, similarity: float):
    hashes, offsets = word_hashes(items["text"].combine_chunks())
    words = [hashes[offsets[i] : offsets[i + 1]] for i in range(len(items))]
    ids = items["item"].to_pylist()
    firsts = [np.unique(shingle_hashes(w, size), return_index=True) for w in words]
    shingles = [own for own, _ in firsts]

    def weigh(some: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.ones(len(some))
        at = np.minimum(np.searchsorted(known, some), len(known) - 1)
        return np.where(known[at] == some, weights[at], 1.0)

    totals = [float(weigh(own).sum()) for own in shingles]
    prints, rows = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.int64)]
    for i, (own, begins) in enumerate(firsts):
        if len(own):
            some = begins[untouched(weigh(own), similarity)]
            prints.append(simhashes(bit_sums(words[i]), size)[some])
            rows.append(np.stack([np.full(len(some), i), some]))
    index = Fingerprints(np.concatenate(prints), *np.concatenate(rows, axis=1))
    lengths = np.array([max(len(w) - size + 1, 0) for w in words], np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1), 1 << 20):
                hashes, offsets = word_hashes(texts)
                best: dict[tuple[int, int], tuple[float, int]] = {}
                if len(hashes) >= size and len(index.prints):
                    at, which = index.within_radius(simhashes(bit_sums(hashes), size))
                    rows = np.searchsorted(offsets, at, side="right") - 1
                    inside = at + size <= offsets[rows + 1]
                    hits = np.stack([rows, index.item[which], at, at - index.offset[which]])[:, inside]
                    hits = hits[:, np.lexsort(hits[2::-1])]
                    apart = (np.diff(hits[:2]) != 0).any(axis=0) | (np.diff(hits[2]) >= lengths[hits[1, 1:]])
                    for near in np.split(hits, np.flatnonzero(apart) + 1, axis=1) if hits.size else ():
                        row, item, low = (int(x) for x in near[:3, 0])
                        low -= lengths[item] - 1
                        count = int(near[2, -1]) - low + 1
                        begin, end = max(low, offsets[row]), min(near[2, -1] + len(words[item]), offsets[row + 1])
                        text = shingle_hashes(hashes[begin:end], size)
                        alike = laid_similarities(
                            text, weigh(text), shingles[item], totals[item], lengths[item], low - begin, count
                        )
                        if alike.max() >= similarity:
                            places = low + np.flatnonzero(alike == alike.max())
                            in_line = places[np.isin(places, near[3])]
                            place = max((in_line if len(in_line) else places)[0], offsets[row])
                            found = float(alike.max()), -int(place - offsets[row])
                            best[row, item] = max(found, best.get((row, item), found))
                keys = list(best)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([start + r for r, _ in keys], pa.int64())),
                        pa.array([ids[i] for _, i in keys], items["item"].type),
                        pa.array([best[k][0] for k in keys], pa.float64()),
                        pa.array([-best[k][1] for k in keys], pa.int64()),
                    ],
                    ["id", "item", "similarity", "word"],
                )

    return find


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """Which benchmark items stand in which documents: ``id_col``, ``item_col``, ``similarity`` and ``word``.

    One row per document and item, with the best similarity and the number of
    words before that place. Shingles of ``words`` words weigh less the more
    items of the whole benchmark share them. Null and empty texts and items shorter than a shingle
    match nothing. Documents are read once per ``ITEMS_PER_PASS`` items, so a
    benchmark of any size fits.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    shared = items.select("text").mapInArrow(_item_shingles(words), "shingle long").groupBy("shingle").count()
    shared = shared.where("count > 1").toArrow()
    known = shared["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, weights = known[order], 1.0 / shared["count"].to_numpy()[order]
    schema = (
        f"id {given.schema['id'].dataType.simpleString()}, item {items.schema['item'].dataType.simpleString()}, "
        "similarity double, word long"
    )
    found = None
    for part in range(passes):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).toArrow()
        leaks = given.mapInArrow(_leaks(some, known, weights, words, similarity), schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "similarity", "word")
