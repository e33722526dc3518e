"""Licence notices in documents, by Dice coefficient over word bigrams.

Texts are normalised to lower-case runs of letters and digits. A notice may
stand anywhere in a text: where enough bigrams of a template lie close together,
windows of every length that could reach the coefficient are compared with it.
Of matches that overlap, the nearest one counts, as notices of different
versions of a licence are much alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.decontamination import laid_similarities
from cinemetric.llm.words import shingle_hashes, text_slices, word_hashes

#: Short notices by which works commonly name their licence, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
SIMILARITY = 0.8
#: Window lengths tried per template: every one that can match a notice of up to 15 words, evenly spread ones above.
LENGTHS = 12

_APART = np.ones(256, dtype=bool)
_APART[48:58] = _APART[65:91] = _APART[97:123] = _APART[128:] = False


def licence_templates() -> list[tuple[str, str]]:
    """SPDX identifiers with the short notices, the licences' full texts and their standard headers."""
    texts = sorted(files("cinemetric.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name)
    return [*NOTICES.items(), *((f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in texts)]


class _Template:
    """A licence's bigrams, and how many of them within how many places a match has."""

    def __init__(self, words: np.ndarray, similarity: float) -> None:
        pairs = shingle_hashes(words, 2)
        self.bigrams = np.unique(pairs)
        least = similarity / (2 - similarity)
        self.need = max(1, int(np.ceil(least * len(self.bigrams) - 1e-9)))
        low, high = max(1, int(np.ceil(least * len(pairs) - 1e-9))), int(len(pairs) / least + 1e-9)
        self.lengths = np.unique(np.append(np.linspace(low, high, LENGTHS).round().astype(int), len(pairs))).tolist()

    def regions(self, at: np.ndarray, rows: np.ndarray) -> list[tuple[int, int, int]]:
        """Row, first and last place of each stretch in which enough of the places ``at`` lie close together."""
        if len(at) < self.need:
            return []
        first, last = at[: len(at) - self.need + 1], at[self.need - 1 :]
        own = rows[: len(first)]
        close = (last - first < self.lengths[-1]) & (own == rows[self.need - 1 :])
        low, high, own = last[close] - self.lengths[-1] + 1, first[close] + self.lengths[-1] - 1, own[close]
        new = np.flatnonzero((low[1:] > high[:-1]) | (own[1:] != own[:-1])) + 1
        if not len(low):
            return []
        return list(zip(own[[0, *new]].tolist(), low[[0, *new]].tolist(), high[[*(new - 1), -1]].tolist()))

    def nearest(self, text: np.ndarray) -> tuple[float, int, int]:
        """The best Dice coefficient of a window of ``text``, and where that window begins and ends."""
        best = 0.0, 0, 0
        weights = np.ones(len(text))
        for length in self.lengths:
            length = min(length, len(text))
            alike = laid_similarities(text, weights, self.bigrams, len(self.bigrams), length, 0, len(text) - length + 1)
            place = int(np.argmax(alike))
            dice = 2 * float(alike[place]) / (1 + float(alike[place]))
            if dice > best[0]:
                best = dice, place, place + length
        return best


def _apart(found: list[tuple[float, int, int, int]]) -> Iterator[tuple[float, int]]:
    """Dice coefficient and template of the matches that share less than half their length with a nearer one."""
    taken: list[tuple[int, int]] = []
    for dice, template, begin, end in sorted(found, key=lambda match: (-match[0], match[1])):
        if all(2 * (min(end, e) - max(begin, b)) < min(end - begin, e - b) for b, e in taken):
            taken.append((begin, end))
            yield dice, template


def _scan(templates: list[tuple[str, str]], similarity: float):
    names = [name for name, _ in templates]
    hashes, offsets = word_hashes(pa.array([text for _, text in templates], pa.string()), _APART)
    wanted = [_Template(hashes[offsets[i] : offsets[i + 1]], similarity) for i in range(len(names))]
    known = np.unique(np.concatenate([t.bigrams for t in wanted]))
    holds = np.stack([np.isin(known, t.bigrams) for t in wanted])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                words, rows_at = word_hashes(texts, _APART)
                pairs = shingle_hashes(words, 2)
                which = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                at = np.flatnonzero(known[which] == pairs)
                rows = np.searchsorted(rows_at, at, side="right") - 1
                inside = at + 1 < rows_at[rows + 1]
                at, rows = at[inside], rows[inside]
                found: dict[int, list[tuple[float, int, int, int]]] = {}
                for i, template in enumerate(wanted):
                    own = holds[i, which[at]]
                    for row, low, high in template.regions(at[own], rows[own]):
                        low, high = max(low, int(rows_at[row])), min(high + 1, int(rows_at[row + 1]) - 1)
                        dice, begin, end = template.nearest(pairs[low:high])
                        if dice >= similarity:
                            found.setdefault(row, []).append((dice, i, low + begin, low + end))
                best: dict[tuple[int, str], float] = {}
                for row, matches in found.items():
                    for dice, i in _apart(matches):
                        best[row, names[i]] = max(dice, best.get((row, names[i]), 0.0))
                keys = list(best)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([start + r for r, _ in keys], pa.int64())),
                        pa.array([name for _, name in keys], pa.string()),
                        pa.array([best[k] for k in keys], pa.float64()),
                    ],
                    ["id", "licence", "dice"],
                )

    return scan


def licence_notices(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Mapping[str, str] | None = None,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Licences that documents name: ``id_col``, ``licence`` and its best ``dice``, one row per document and licence.

    Unless ``templates`` are given, those of ``licence_templates`` are sought.
    Templates need two words or more. Null and empty texts name none. A place
    counts for the template it is nearest to, the first one of equals.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    wanted = licence_templates() if templates is None else list(templates.items())
    found = given.mapInArrow(_scan(wanted, similarity), f"id {kind}, licence string, dice double")
    return found.withColumnRenamed("id", id_col)
