"""Toxicity of texts by two class-conditional Kneser-Ney language models.

One character model learns from toxic texts, one from ordinary ones. Both
discount what they have counted and hand the rest to one shared model of all
labelled texts, which backs off from long contexts to short ones, down to how
many contexts a character occurs in. An expression that either class has hardly
seen so gets nearly the same likelihood from both, and only what labels speak
for tells them apart. Counts are kept per real n-gram: Spark adds them up, and
the models grow with the labelled texts.

Toxic texts are mostly ordinary ones with a few toxic words. Their likelihood is
therefore that of a mixture, in which a word comes from the toxic model with
probability ``TOXIC_WORDS`` and from the ordinary one otherwise. Its logarithm
less that of the ordinary likelihood is summed over all words and normalised by
the root of their number, as noise grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.keyfilter import mostly_matching
from cinemetric.llm.words import text_bytes, text_slices, word_hashes
from cinemetric.operators.lineage import checkpointed

#: Bytes of an n-gram, the predicted one included.
ORDER = 4
DISCOUNT = 0.75
#: Observations that the shared model is worth in every context of a class model.
SHARED = 10.0
#: Share of the words of a toxic text that the toxic model accounts for.
TOXIC_WORDS = 0.01
#: Steps per unit in which the threshold is sought, and the greatest ratio told apart.
STEPS, MOST = 20, 50
#: n-grams that a task holds before it adds up equal ones.
AT_ONCE = 1 << 21

_BLANK = 32
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = _BLANK


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of each distinct word, where each word's begin, and the words of each text by number, with offsets.

    An n-gram is its bytes as one number. Words are read on their own, with
    blanks before them and one after them.
    """
    data, _ = text_bytes(texts)
    data = _FOLD[data]
    blank = data == _BLANK
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    ends = np.flatnonzero(blank & np.concatenate([[False], ~blank[:-1]]))
    hashes, offsets = word_hashes(texts)
    _, first, words = np.unique(hashes, return_index=True, return_inverse=True)
    sizes = (ends - starts)[first] + 1
    begins = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) - np.repeat(begins, sizes)
    letters = data[np.repeat(starts[first], sizes) + inside].astype(np.int64)
    grams = letters.copy()
    for back in range(1, ORDER):
        before = np.full(len(letters), _BLANK, np.int64)
        before[back:] = letters[:-back] if back < len(letters) else letters[:0]
        grams += np.where(inside >= back, before, _BLANK) << (8 * back)
    return grams, begins, words, offsets


def _added_up(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, which = np.unique(grams, return_inverse=True)
    return found, np.stack([np.bincount(which, c, len(found)) for c in counts])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of ``text`` by ``toxic`` over a whole task."""
    waiting = [(np.zeros(0, np.int64), np.zeros((2, 0)))]
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False) > 0
        for start, texts in text_slices(batch.column(0)):
            grams, begins, words, offsets = distinct_words(texts)
            if len(words):
                of = np.repeat(toxic[start : start + len(texts)], np.diff(offsets))
                uses = np.stack([np.bincount(words[of == label], minlength=len(begins)) for label in (False, True)])
                waiting.append(_added_up(grams, np.repeat(uses, np.diff(begins, append=len(grams)), axis=1)))
            if sum(len(g) for g, _ in waiting) > AT_ONCE:
                waiting = [_added_up(*(np.concatenate(x, axis=-1) for x in zip(*waiting)))]
    grams, (plain, toxic) = _added_up(*(np.concatenate(x, axis=-1) for x in zip(*waiting)))
    for at in range(0, len(grams), 1 << 16):
        some = slice(at, at + (1 << 16))
        yield pa.RecordBatch.from_arrays(
            [pa.array(grams[some]), pa.array(plain[some].astype(np.int64)), pa.array(toxic[some].astype(np.int64))],
            ["gram", "plain", "toxic"],
        )


def _per_context(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The contexts of ascending ``grams``, the number of each gram's, and per context the sum of counts and of discounts."""
    contexts, which = np.unique(grams >> 8, return_inverse=True)
    return contexts, which, np.bincount(which, counts), np.bincount(which, np.minimum(counts, DISCOUNT))


def shared_likelihoods(grams: np.ndarray, counts: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The Kneser-Ney likelihood of the last byte of each of some ascending ``grams`` of ``order`` bytes after the others."""
    if order == 0:
        return np.full(len(grams), 1 / 256)
    shorter, which, others = np.unique(grams & ((1 << 8 * (order - 1)) - 1), return_inverse=True, return_counts=True)
    below = shared_likelihoods(shorter, others.astype(float), order - 1)[which]
    _, of, total, cut = _per_context(grams, counts)
    return (counts - np.minimum(counts, DISCOUNT) + cut[of] * below) / total[of]


class Ratios:
    """The logarithm of what the toxic model finds more likely than the ordinary one, for any n-gram."""

    def __init__(self, grams: np.ndarray, plain: np.ndarray, toxic: np.ndarray) -> None:
        """``grams`` are ascending, ``plain`` and ``toxic`` their counts."""
        self.grams = grams
        below = shared_likelihoods(grams, plain + toxic)
        self.seen, self.unseen = np.zeros(len(grams)), 0.0
        for counts, sign in ((toxic, 1), (plain, -1)):
            self.contexts, of, total, cut = _per_context(grams, counts)
            left = cut + SHARED
            likely = (counts - np.minimum(counts, DISCOUNT) + left[of] * below) / (total + SHARED)[of]
            self.seen = self.seen + sign * np.log(likely)
            self.unseen = self.unseen + sign * np.log(left / (total + SHARED))

    def of(self, grams: np.ndarray) -> np.ndarray:
        """Zero for n-grams whose context neither class has seen."""
        out = np.zeros(len(grams))
        for keys, wanted, ratios in ((self.contexts, grams >> 8, self.unseen), (self.grams, grams, self.seen)):
            if len(keys):
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                out = np.where(keys[at] == wanted, ratios[at], out)
        return out


def text_ratios(texts: pa.Array, ratios: Ratios) -> np.ndarray:
    """Per text, the log-likelihood ratio of the toxic mixture, normalised by the root of the number of words."""
    grams, begins, words, offsets = distinct_words(texts)
    if not len(words):
        return np.zeros(len(texts))
    own = np.logaddexp(np.log(1 - TOXIC_WORDS), np.log(TOXIC_WORDS) + np.add.reduceat(ratios.of(grams), begins))
    sums = np.concatenate([[0], np.cumsum(own[words])])[offsets]
    return np.diff(sums) / np.sqrt(np.maximum(np.diff(offsets), 1))


def _ratio(ratios: Ratios):
    def ratio(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                found = np.maximum(text_ratios(texts, ratios), 0).round(9)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(found)], ["id", "ratio"])

    return ratio


def best_threshold(plain: np.ndarray, toxic: np.ndarray) -> float:
    """The step with the fewest errors, given how many documents of each class reach each step; the middle of equals."""
    errors = np.cumsum(toxic) - toxic + plain[::-1].cumsum()[::-1]
    errors[0] = plain.sum() + errors.max()
    return float(np.flatnonzero(errors == errors.min()).mean())


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``score`` from 0 to 1 and ``predicted``, 1 from a score of 0.5 on.

    ``labels`` has ``id_col`` and ``toxic`` (1 or 0; rows with null are left
    out). Four fifths of the labelled documents, by hash of their id, train the
    models; the others set the threshold. Null and empty texts score 0, and so
    does everything if no label is given. Rows without an id are scored too.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).cast("long").alias("id"), "toxic").where("id is not null and toxic is not null")
    known = known.groupBy("id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    training = F.pmod(F.xxhash64("id"), F.lit(5)) > 0
    counted = (
        mostly_matching(given, known.where(training)).join(known.where(training), "id").select("text", "toxic")
        .mapInArrow(_count, "gram long, plain long, toxic long")
        .groupBy("gram").agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic"))
        .orderBy("gram")
        .toArrow()
    )
    ratios = Ratios(counted["gram"].to_numpy(), *(counted[name].to_numpy().astype(float) for name in ("plain", "toxic")))
    scored = checkpointed(given.mapInArrow(_ratio(ratios), "id long, ratio double"))

    step = F.least(F.ceil(F.col("ratio") * STEPS), F.lit(MOST * STEPS)).cast("int")
    reached = scored.join(known.where(~training), "id").groupBy(step.alias("step"), "toxic").count().toArrow().to_pylist()
    steps = np.zeros((2, MOST * STEPS + 1), np.int64)
    for row in reached:
        steps[int(row["toxic"] > 0), row["step"]] += row["count"]
    threshold = max(best_threshold(*steps), 1.0) / STEPS
    score = F.col("ratio") / (F.col("ratio") + threshold)
    return scored.select(F.col("id").alias(id_col), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def bucket(id_col: str, parts: int) -> Column:
    """The CRC-32 of the id as text, modulo ``parts``: a stable split of documents."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts
