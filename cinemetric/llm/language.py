"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, over
trigrams, tells the languages whose bit is set from the others. A text's margins
for all bits are decoded to the codeword with the least loss, so that one
classifier's mistake is outvoted by the rest; a text whose two best codewords are
close is flagged as ambiguous. The classifiers hold a weight for each trigram that
occurs in the examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm.grams import TRIGRAMS, trigrams
from cinemetric.llm.words import text_slices

#: Added to each trigram's share of a language's text, so that trigrams known from other languages only have one too.
UNSEEN = 1e-7
#: Probability of the best language below which a text counts as ambiguous.
CERTAIN = 0.9
UNDETERMINED = "und"


def codewords(languages: int) -> np.ndarray:
    """One row of -1 and 1 per language: rows of a Hadamard matrix, which differ from each other in half their bits.

    Bits that are equal for all languages are left out.
    """
    width = 1 << max(languages, 1).bit_length()
    rows, columns = np.arange(1, languages + 1)[:, None], np.arange(1, width)[None, :]
    bits = np.bitwise_count(rows & columns) % 2
    return np.where(bits[:, bits.min(axis=0) < bits.max(axis=0)] > 0, 1, -1) if languages > 1 else np.ones((languages, 0), int)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count trigrams by language, a few megabytes of text at a time."""
    for batch in batches:
        names = batch.column(1).dictionary_encode()
        own = names.indices.to_numpy()
        for start, texts in text_slices(batch.column(0)):
            grams, rows = trigrams(texts)
            keys = np.repeat(own[start : start + len(texts)].astype(np.int64) * TRIGRAMS, np.diff(rows)) + grams
            found, counts = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [names.dictionary.take(pa.array(found // TRIGRAMS)), pa.array(found % TRIGRAMS), pa.array(counts.astype(np.int64))],
                ["lang", "gram", "n"],
            )


def bit_weights(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Per bit and trigram, the log-odds of the trigram between languages with the bit and those without.

    Each language has the same weight, however much text it came with.
    """
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) + UNSEEN
    return np.stack(
        [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T] or [np.zeros(counts.shape[1])]
    ).astype(np.float32)


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each row of margins and its probability, by logistic loss summed over the bits."""
    loss = np.logaddexp(0, -margins[:, None, :] * codes[None, :, :]).sum(axis=2)
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    best = loss.argmin(axis=1)
    return best, 1 / chance.sum(axis=1)


def _predict(languages: list[str], known: np.ndarray, weights: np.ndarray, codes: np.ndarray):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Trigrams without a weight share a last column of zeros.
        column = np.full(TRIGRAMS, len(known), np.int32)
        column[known] = np.arange(len(known))
        table = np.pad(weights, ((0, 0), (0, 1)))
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                grams, rows = trigrams(texts)
                columns = column[grams]
                # Ten characters' worth of evidence at full weight; more text settles the sign, not the scale.
                sums = np.stack([np.add.reduceat(w[columns], rows[:-1]) for w in table], axis=1)
                margins = sums[:, : codes.shape[1]] / np.sqrt(np.diff(rows))[:, None]
                best, chance = decode(margins, codes)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)),
                        batch.column(2).slice(start, len(texts)),
                        pa.array([languages[i] for i in best], pa.string()),
                        pa.array(chance.astype(np.float64)),
                    ],
                    ["id", "has_letter", "lang_pred", "score"],
                )

    return predict


def identify_languages(
    docs: DataFrame, examples: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``lang_pred``, ``score`` from 0 to 1 and ``ambiguous``.

    ``examples`` has ``text_col`` and ``lang_col``; rows with null in either
    are left out. Texts that are null or have no letter are ``und`` with score
    0, as is everything without examples. Predictions see the text alone.
    """
    learned = (
        examples.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
        .where("text is not null and lang is not null")
        .mapInArrow(_count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(set(learned["lang"].to_pylist()))
    given = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
    )
    kind = given.schema["id"].dataType.simpleString()
    if languages:
        known, at = np.unique(learned["gram"].to_numpy(), return_inverse=True)
        counts = np.zeros((len(languages), len(known)))
        counts[np.searchsorted(languages, learned["lang"].to_pylist()), at] = learned["n"].to_numpy()
        codes = codewords(len(languages))
        predict = _predict(languages, known, bit_weights(counts, codes), codes)
        found = given.mapInArrow(predict, f"id {kind}, has_letter boolean, lang_pred string, score double")
    else:
        found = given.select("id", F.lit(False).alias("has_letter"), F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"))
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"),
        (~F.col("has_letter") | (F.col("score") < CERTAIN)).alias("ambiguous"),
    )
