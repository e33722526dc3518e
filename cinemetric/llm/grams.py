"""Trigrams of whole Arrow text columns as numbers, computed with NumPy.

A trigram is three successive bytes of a text's UTF-8, read as one number below
``TRIGRAMS``, so different trigrams never share one. A-Z count as a-z and all
white space counts as one kind of blank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from cinemetric.llm.words import text_bytes

TRIGRAMS = 1 << 24

_FOLD = np.arange(256, dtype=np.int32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The trigram that ends at each byte, and each text's offsets.

    A blank follows each text, so a trigram never holds more of the text before
    than its last byte.
    """
    data, rows = text_bytes(texts)
    data = _FOLD[data]
    grams = data.copy()
    grams[1:] += data[:-1] << 8
    grams[2:] += data[:-2] << 16
    return grams, rows
