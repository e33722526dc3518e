"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy.

A word is a run of characters other than space and ASCII 9 to 13; A-Z count as
a-z, if wanted. Both rules concern ASCII bytes only, so they hold on UTF-8 directly, and
a batch of texts is hashed in a few passes over its bytes without creating one
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A code per byte: as it stands, and with A-Z as a-z.
AS_WRITTEN = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FOLDED = AS_WRITTEN[_FOLD]
_BASE = 0xD1342543DE82EF95


def _powers(n: int, base: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out[:n]


def text_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of whole rows holding about ``most_bytes`` each, with the first row's index."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, side="right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column with a space after each text, and the offsets of its rows in them.

    Null texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    joined = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    if not len(joined):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(
    texts: pa.Array, blanks: np.ndarray = _SPACE, codes: np.ndarray = FOLDED
) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit hash per word of all texts, in order, and the offsets of each text's words in them.

    ``blanks`` marks the bytes that separate words: white space, unless given.
    Letters A-Z count as a-z, unless ``codes`` is ``AS_WRITTEN``.
    """
    data, rows = text_bytes(texts)
    space = blanks[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
    codes = np.where(blanks, np.uint64(0), codes)[data]
    codes *= _powers(len(data), _BASE)
    sums = np.add.reduceat(codes, starts)
    sums *= _powers(len(data), pow(_BASE, -1, 1 << 64))[starts]
    return mix(sums), np.searchsorted(starts, rows)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each position on; the last ``size`` - 1 positions are left out."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_BASE)
        out += words[k : n + k]
    return mix(out)
