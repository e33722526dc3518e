"""Removal of passages that stand in more than one place.

A window is a run of consecutive words. Its 12-word piece of least hash, its
anchor, depends on the window's words alone, so a window occurs at most as
often as its anchor. Every task counts the anchors of its texts in a sketch of
fixed size; merged, the sketches overestimate how often a window occurs, but
never underestimate it. A second pass groups exactly those windows whose
estimate is two or more, by 128-bit hashes, and returns the ones that turn out
to occur only once. All other estimated repeats are real.

The sketch takes 32 MB at any size of the corpus. Once a corpus has far more
than ``CELLS`` times ten words, nearly all its windows go to the second pass,
at 24 bytes each: slower, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.words import AS_WRITTEN, mix, shingle_hashes, text_slices, word_hashes

ANCHOR = 12
#: Cells of the sketch in all its rows. A cell counts to two, in one bit for each step.
CELLS = 1 << 28
ROWS = 2
#: Pieces in which sketches are merged.
PIECES = 256
#: Anchors or windows that a task collects before it counts or sends them.
AT_ONCE = 1 << 20

_LOW = np.uint64(0xFFFFFFFF)


def anchors(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all pieces, and for each window of ``size`` words the place of its anchor among them."""
    piece = min(ANCHOR, size)
    hashes = shingle_hashes(words, piece)
    least = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    left = size - piece + 1
    width = 1
    while width < left:
        step = min(width, left - width)
        least = np.minimum(least[: max(len(least) - step, 0)], least[step:])
        width += step
    return hashes, (least & _LOW).astype(np.int64)


def whole_windows(offsets: np.ndarray, size: int) -> np.ndarray:
    """Where windows of ``size`` words begin that lie within one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(np.arange(size, len(ends) + size) <= ends)


def cells(hashes: np.ndarray, row: int) -> np.ndarray:
    """The cell of each hash in one row of the sketch."""
    return (mix(hashes + np.uint64(row + 1)) % np.uint64(CELLS // ROWS)).astype(np.int64) + row * (CELLS // ROWS)


def _set(plane: np.ndarray, places: np.ndarray) -> None:
    """Set the bits at ascending, distinct ``places``."""
    if len(places):
        byte = places >> 3
        starts = np.flatnonzero(np.diff(byte, prepend=-1))
        plane[byte[starts]] |= np.bitwise_or.reduceat(np.uint8(1) << (places & 7).astype(np.uint8), starts)


def _is_set(plane: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (plane[places >> 3] >> (places & 7).astype(np.uint8)) & np.uint8(1) > 0


def count_anchors(once: np.ndarray, twice: np.ndarray, hashes: np.ndarray) -> None:
    """Add one occurrence of each hash to the sketch."""
    for row in range(ROWS):
        places, counts = np.unique(cells(hashes, row), return_counts=True)
        _set(twice, places[(counts > 1) | _is_set(once, places)])
        _set(once, places)


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(CELLS // 8, np.uint8), np.zeros(CELLS // 8, np.uint8)
        waiting: list[np.ndarray] = []
        windows = 0
        for batch in batches:
            for _, texts in text_slices(batch.column(0)):
                words, offsets = word_hashes(texts, codes=AS_WRITTEN)
                hashes, at = anchors(words, size)
                begins = whole_windows(offsets, size)
                windows += len(begins)
                waiting.append(hashes[np.unique(at[begins])])
                if sum(map(len, waiting)) >= AT_ONCE:
                    count_anchors(once, twice, np.concatenate(waiting))
                    waiting = []
        if windows:
            count_anchors(once, twice, np.concatenate(waiting or [np.zeros(0, np.uint64)]))
            yield from _pieces({i: [a, b, windows] for i, (a, b) in enumerate(zip(np.split(once, PIECES), np.split(twice, PIECES)))})

    return sketch


def _pieces(planes: dict[int, list]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for piece, (once, twice, windows) in planes.items():
        packed = [pa.array([codec.compress(x.tobytes(), asbytes=True)], pa.binary()) for x in (once, twice)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([piece], pa.int32()), *packed, pa.array([windows], pa.int64())], ["piece", "once", "twice", "windows"]
        )


def _plane(packed: bytes) -> np.ndarray:
    return np.frombuffer(pa.Codec("zstd").decompress(packed, CELLS // 8 // PIECES), np.uint8)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches of all tasks, piece by piece."""
    planes: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = _plane(row["once"]), _plane(row["twice"])
            if row["piece"] in planes:
                known = planes[row["piece"]]
                known[1] = known[1] | twice | (known[0] & once)
                known[0] = known[0] | once
                known[2] += row["windows"]
            else:
                planes[row["piece"]] = [once, twice, row["windows"]]
    yield from _pieces(planes)


def _estimated(texts: pa.Array, size: int, twice: np.ndarray):
    """The words of ``texts``, their offsets, and where windows begin whose estimate is two or more."""
    words, offsets = word_hashes(texts, codes=AS_WRITTEN)
    hashes, at = anchors(words, size)
    begins = whole_windows(offsets, size)
    places, which = np.unique(at[begins], return_inverse=True)
    often = np.ones(len(places), bool)
    for row in range(ROWS):
        often &= _is_set(twice, cells(hashes[places], row))
    return words, offsets, begins[often[which]]


def _candidates(size: int, sketch: Broadcast, buckets: int):
    """Windows with an estimate of two or more, as (hash, second hash, text) triples dealt into buckets.

    Of a window that a task sees more often within ``AT_ONCE``, two triples tell enough.
    """

    def deal(waiting: list[np.ndarray]) -> pa.RecordBatch:
        found = np.concatenate(waiting)
        found = found[np.argsort(found[:, 0], kind="stable")]
        again = np.concatenate([[False], (found[1:, :2] == found[:-1, :2]).all(axis=1)])
        found = found[~(again & np.concatenate([[False], again[:-1]]))]
        of = (found[:, 0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        parts = np.split(found, np.flatnonzero(np.diff(of)) + 1)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([int(p[0, 0] >> np.uint64(32)) * buckets >> 32 for p in parts], pa.int64()),
                pa.array([p.tobytes() for p in parts], pa.binary()),
            ],
            ["bucket", "windows"],
        )

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = sketch.value
        waiting: list[np.ndarray] = []
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                words, offsets, begins = _estimated(texts, size, twice)
                if len(begins):
                    keys = batch.column(0).slice(start, len(texts)).to_numpy(zero_copy_only=False).view(np.uint64)
                    second = shingle_hashes(mix(words + np.uint64(1)), size)
                    text = keys[np.searchsorted(offsets, begins, side="right") - 1]
                    waiting.append(np.stack([shingle_hashes(words, size)[begins], second[begins], text], axis=1))
                if sum(map(len, waiting)) >= AT_ONCE:
                    yield deal(waiting)
                    waiting = []
        if waiting:
            yield deal(waiting)

    return candidates


def _single(table: pa.Table) -> pa.Table:
    """The windows of one bucket that occur once, with the text that holds them."""
    found = np.frombuffer(b"".join(table["windows"].to_pylist()), np.uint64).reshape(-1, 3)
    found = found[np.lexsort((found[:, 1], found[:, 0]))]
    apart = np.concatenate([[True], (found[1:, :2] != found[:-1, :2]).any(axis=1), [True]])
    found = np.ascontiguousarray(found[apart[1:] & apart[:-1]].T).view(np.int64)
    return pa.table({"key": found[2], "window": found[0]})


def _removed(size: int, sketch: Broadcast):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = sketch.value
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                words, offsets, begins = _estimated(texts, size, twice)
                single = batch.column(2).slice(start, len(texts)).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                if len(single):
                    begins = begins[~np.isin(shingle_hashes(words, size)[begins], single)]
                n = len(words) + 1
                covered = np.cumsum(np.bincount(begins, minlength=n) - np.bincount(begins + size, minlength=n)) > 0
                before = np.concatenate([[0], np.cumsum(covered[:-1])])[offsets]
                removed = np.diff(before)
                kept = [(text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist()]
                for row in np.flatnonzero(removed):
                    kept[row] = compress(kept[row], (~covered[offsets[row] : offsets[row + 1]]).tolist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        pa.array(np.diff(offsets)),
                        pa.array(removed),
                        pa.array([b" ".join(k) for k in kept], pa.binary()).cast(pa.string()),
                    ],
                    ["id", "n_words", "n_removed", "text"],
                )

    return remove


def without_repeated_passages(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``n_words``, ``n_removed`` and ``text``, the words that stay, joined by spaces.

    A word goes if it lies in a run of ``size`` words that also begins anywhere
    else, in the same text or another; every occurrence goes. Words are compared
    as written. Null texts count as empty, ids may be null or repeat, and a row
    that occurs twice loses all that is long enough. Texts of any length are
    processed whole, at about 100 bytes of memory per word.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    key = F.xxhash64("text").alias("key")
    merged = (
        given.select("text").mapInArrow(_sketch(size), "piece int, once binary, twice binary, windows long")
        .repartition("piece")
        .mapInArrow(_merge, "piece int, once binary, twice binary, windows long")
        .select("piece", "twice", "windows")
        .toArrow()
        .to_pylist()
    )
    twice = np.zeros((PIECES, CELLS // 8 // PIECES), np.uint8)
    for row in merged:
        twice[row["piece"]] = _plane(row["twice"])
    sketch = docs.sparkSession.sparkContext.broadcast(twice.ravel())
    buckets = max(64, (merged[0]["windows"] if merged else 0) // AT_ONCE * 2)
    single = (
        given.select(key, "text").mapInArrow(_candidates(size, sketch, buckets), "bucket long, windows binary")
        .groupBy("bucket")
        .applyInArrow(_single, "key long, window long")
        .groupBy("key")
        .agg(F.collect_list("window").alias("single"))
    )
    kind = given.schema["id"].dataType.simpleString()
    return (
        given.withColumn("key", key).join(single, "key", "left").select("id", "text", "single")
        .mapInArrow(_removed(size, sketch), f"id {kind}, n_words long, n_removed long, text string")
        .withColumnRenamed("id", id_col)
    )
