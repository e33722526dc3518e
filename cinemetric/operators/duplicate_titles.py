"""Catalogue entries that are probably the same film under two ids, misspelt titles included.

Names that differ in few characters share most of their pairs of neighbouring
characters. Each name gets 256 bits that mark its pairs, so that names of one year
and similar length are told apart by counting the bits in which they differ, and
only the few that may match are compared by character. This happens where names
of one year and length meet, so that nothing but matching pairs leaves the task
(and pairs of very long names). Movies with equal names count as one, led by their
smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.functions.text import RELEASE_YEAR, normalize_tag, release_year
from cinemetric.operators.lineage import checkpointed


# Longest names whose distances are counted for many pairs at once; the few longer ones are compared one by one.
SHORT = 64
# Pairs of names whose marks are compared at once, which fit a processor's cache, and whose distances are counted at once.
MARKED_PAIRS = 1 << 16
COUNTED_PAIRS = 1 << 15

_PAIRS_SCHEMA = "leader_a int, leader_b int, edits int, longer int, changed int, name_a string, name_b string"


def _near_names(percent: int):
    """Pairs of a name ``a``, all of one length, and a name ``b``, as long or longer, that may match.

    ``changed`` is the distance of short names, of which only matching pairs are returned.
    """

    def characters(names: pd.Series) -> np.ndarray:
        texts = np.array(names.tolist(), dtype=str)
        return texts.view(np.uint32).reshape(len(texts), -1)

    def marks(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """256 bits a name, of which each pair of neighbouring characters sets one."""
        bits = np.zeros((4, len(codes)), np.uint64)
        for at in range(codes.shape[1] - 1):
            rows = np.flatnonzero(lengths > at + 1)
            pair = (codes[rows, at].astype(np.uint64) << np.uint64(32)) + codes[rows, at + 1]
            place = (pair * np.uint64(0x9E3779B97F4A7C15) ^ pair) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(56)
            bits[(place >> np.uint64(6)).astype(int), rows] |= np.uint64(1) << (place & np.uint64(63))
        return bits

    def distances(a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Characters to insert, delete or replace between the names in the columns of ``a`` and ``b``."""
        column = [np.full(a.shape[1], i, np.uint8) for i in range(len(a) + 1)]
        found = np.zeros(a.shape[1], np.uint8)
        for j in range(1, int(lengths.max()) + 1):
            before, column[0] = column[0], np.full(a.shape[1], j, np.uint8)
            for i in range(1, len(a) + 1):
                replaced = before + (a[i - 1] != b[j - 1])
                before = column[i]
                column[i] = np.minimum(np.minimum(before, column[i - 1]) + np.uint8(1), replaced)
            found = np.where(lengths == j, column[-1], found)
        return found

    def alike(a: pd.DataFrame, b: pd.DataFrame, codes_a: np.ndarray, codes_b: np.ndarray, most: np.ndarray) -> Iterator[np.ndarray]:
        """Places in ``a`` and ``b`` of the names whose marks differ in no more than ``most`` bits, in batches."""
        lengths_a, lengths_b = a["length"].to_numpy(), b["length"].to_numpy()
        leaders_a, leaders_b = a["leader"].to_numpy(), b["leader"].to_numpy()
        marks_a, marks_b = marks(codes_a, lengths_a), marks(codes_b, lengths_b)
        held, rows, limit = [np.empty((2, 0), int)], max(1, MARKED_PAIRS // len(b)), np.minimum(most, 255).astype(np.uint8)
        for start in range(0, len(a), rows):
            some = marks_a[:, start : start + rows, None]
            i, j = np.nonzero(np.bitwise_count(some[0] ^ marks_b[0]) + np.bitwise_count(some[1] ^ marks_b[1]) <= limit)
            i += start
            unlike = sum(np.bitwise_count(marks_a[n, i] ^ marks_b[n, j]).astype(int) for n in range(4))
            kept = (unlike <= most[j]) & ((lengths_b[j] > lengths_a[i]) | (leaders_a[i] < leaders_b[j]))
            held.append(np.stack([i[kept], j[kept]]))
            if sum(h.shape[1] for h in held) >= COUNTED_PAIRS:
                yield np.concatenate(held, axis=1)
                held = []
        if held:
            yield np.concatenate(held, axis=1)

    def near(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        columns = ["leader_a", "leader_b", "edits", "longer", "changed", "name_a", "name_b"]
        pairs = []
        if len(a) and len(b):
            length, lengths = int(a["length"].iat[0]), b["length"].to_numpy()
            edits = lengths * (100 - percent) // 100
            codes_a, codes_b = characters(a["name"]), characters(b["name"])
            # A replaced character changes two pairs into two others, an added one turns one pair into two.
            for i, j in alike(a, b, codes_a, codes_b, 4 * edits - (lengths - length)):
                changed = None
                if length <= SHORT and len(i):
                    changed = distances(np.ascontiguousarray(codes_a[i, :length].T), np.ascontiguousarray(codes_b[j].T), lengths[j])
                    kept = changed <= edits[j]
                    i, j, changed = i[kept], j[kept], changed[kept].astype(int)
                if len(i):
                    names = (a["name"].to_numpy()[i], b["name"].to_numpy()[j]) if length > SHORT else (None, None)
                    found = (a["leader"].to_numpy()[i], b["leader"].to_numpy()[j], edits[j], lengths[j], changed, *names)
                    pairs.append(pd.DataFrame(dict(zip(columns, found))))
        return pd.concat(pairs) if pairs else pd.DataFrame(columns=columns)

    return near


def duplicate_titles(catalogue: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of movies of one release year (or both without) whose names are at least ``percent`` in 100 alike.

    ``catalogue`` holds one row per movie. A name is the title without its year,
    folded for case, width, accents' encoding and white space. ``similarity`` is 1
    less the share of characters of the longer name that must be inserted, deleted
    or replaced. Movies with equal names give one row each with their leader;
    between such groups only the leaders are paired. So two movies match exactly if
    they have the same leader or their leaders form a row.
    """
    if not 80 <= percent <= 100:
        raise ValueError("names less than 80 in 100 alike may share no pair of characters")
    named = checkpointed(
        catalogue.select(
            "movie_id",
            "title",
            F.coalesce(release_year("title"), F.lit(-1)).alias("year"),
            normalize_tag(F.regexp_replace(F.rtrim("title"), RELEASE_YEAR, "")).alias("name"),
        )
    )
    groups = checkpointed(named.groupBy("year", "name").agg(F.min("movie_id").alias("leader")))
    members = named.join(groups, ["year", "name"]).where("movie_id <> leader").select(
        F.col("leader").alias("movie_a"), F.col("movie_id").alias("movie_b"), F.lit(1.0).alias("similarity")
    )

    names = groups.select("leader", "year", "name", F.char_length("name").alias("length"))
    # A name may differ from one that is no longer in so many characters, and so be longer by as many.
    edits = F.floor(F.col("length") * (100 - percent) / 100).cast("int")
    longer = names.where(edits > 0).withColumn("other", F.explode(F.sequence(F.col("length") - edits, F.col("length"))))
    near = names.groupBy("year", "length").cogroup(longer.groupBy("year", "other")).applyInPandas(_near_names(percent), _PAIRS_SCHEMA)
    matching = (
        near.withColumn("changed", F.coalesce("changed", F.expr("levenshtein(name_a, name_b, edits)")))
        .where("changed >= 0")
        .select(
            F.least("leader_a", "leader_b").alias("movie_a"),
            F.greatest("leader_a", "leader_b").alias("movie_b"),
            (F.lit(1.0) - F.col("changed") / F.col("longer")).alias("similarity"),
        )
    )
    titles = named.select("movie_id", "title")
    return (
        matching.unionByName(members)
        .join(titles.toDF("movie_a", "title_a"), "movie_a")
        .join(titles.toDF("movie_b", "title_b"), "movie_b")
        .select("movie_a", "movie_b", "title_a", "title_b", "similarity")
    )
