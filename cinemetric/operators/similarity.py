"""Item-to-item co-rating counts and cosine similarity, by a sparse product.

Counting, for every pair of movies, the users who rated both is the product
``AᵀA`` of the user × movie rating matrix. Most pairs have few common users, yet
each has to be counted, so a row per pair and user, or even one per pair and task,
would need far more room than the ratings. Instead movies are dealt into blocks and
each task gets the packed ratings of two of them, about four bytes a rating. It sums
all pairs between the two in numpy, so only pairs with enough common users ever
leave a task. The sums of one task are kept as sorted, compressed lists of two to
four bytes a pair until they are added up. A few very busy users would have more
pairs than all others together; they only matter for pairs that nearly reach the
threshold without them. Movies with too few users to reach the threshold are pruned
first, which is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.cleaning import TYPED_TABLES_SQL
from cinemetric.operators.lineage import checkpointed
from cinemetric.operators.ranking import top_k, top_k_per_group
from cinemetric.operators.upserts import latest_ratings

# Most users whose ratings are looked at together, and how many movie ids make one stretch.
BLOCK_USERS = 16384
BLOCK_MOVIES = 1024
# Pairs summed together (about 500 MB of working memory; twice as many at most are held at once), and how often a task does so.
TASK_PAIRS = 1 << 23
TASK_STEPS = 4
# Most ratings in one block of movies, about 130 MB unpacked.
BLOCK_RATINGS = 1 << 23
# Ratings from which a user counts as very busy: more than 8 million pairs.
BUSY_RATINGS = 4096

_BLOCK_SCHEMA = "block int, ratings long, packed binary"
_GRAM_SCHEMA = "movie_a int, movie_b int, common long, dot double"


def _summed_pairs(parts: int, block_movies: int, most_pairs: int, with_dots: bool):
    """Co-rating counts (and rating dot products) among one task's users, packed for each part of the movie pairs.

    The rows come sorted by user and movie. A pair is one number, the smaller id in its upper half.
    If the rows name the ``block`` of their movie, only pairs between different blocks count.
    """

    def pack(codes: np.ndarray, common: np.ndarray, dots: np.ndarray | None) -> bytes:
        # Differences of sorted numbers, small counts and round sums are mostly zero bytes, which compress best side by side.
        columns = [np.diff(codes.view(np.uint64), prepend=np.uint64(0)), common.astype(np.uint32)]
        columns += [] if dots is None else [dots]
        planes = b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns)
        return pa.compress(planes, codec="zstd", asbytes=True)

    def sums(table: pd.DataFrame) -> Iterator[pd.DataFrame]:
        users, movies, values = (table[c].to_numpy() for c in ("user_id", "movie_id", "value"))
        blocks = table["block"].to_numpy() if "block" in table else None
        first = np.flatnonzero(np.r_[True, users[1:] != users[:-1]])
        start = np.repeat(first, np.diff(np.r_[first, len(users)]))
        # Each rating meets the earlier ones of its user.
        earlier = np.arange(len(users)) - start
        upto = np.cumsum(earlier)
        at = 0
        while at < len(users):
            end = max(at + 1, int(np.searchsorted(upto, upto[at] - earlier[at] + most_pairs, "right")))
            times = earlier[at:end]
            right = np.repeat(np.arange(at, end), times)
            left = np.arange(len(right)) - np.repeat(np.cumsum(times) - times - start[at:end], times)
            at = end
            if blocks is not None:
                across = blocks[left] != blocks[right]
                left, right = left[across], right[across]
            if not len(right):
                continue
            codes = (movies[left] << 32) + movies[right] + 2**31
            if with_dots:
                order = np.argsort(codes, kind="stable")
                codes, products = codes[order], (values[left] * values[right])[order]
            else:
                codes.sort()
            del left, right
            new = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
            common = np.diff(np.r_[new, len(codes)])
            dots = np.add.reduceat(products, new) if with_dots else None
            codes = codes[new]
            part = ((codes >> 32) * 1000003 + (codes & 0xFFFFFFFF) // block_movies) % parts
            order = np.argsort(part, kind="stable")
            found, begins = np.unique(part[order], return_index=True)
            pieces = np.split(order, begins[1:])
            yield pd.DataFrame(
                {
                    "part": found.astype(np.int32),
                    "pairs": [len(p) for p in pieces],
                    "packed": [pack(codes[p], common[p], dots[p] if with_dots else None) for p in pieces],
                }
            )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= 1 << 20:
                table = pd.concat(held)
                users = table["user_id"].to_numpy()
                # The last user's ratings may go on in the next batch.
                whole = int(np.searchsorted(users, users[-1]))
                if whole:
                    yield from sums(table.iloc[:whole])
                held, rows = [table.iloc[whole:]], len(table) - whole
        if rows:
            yield from sums(pd.concat(held))

    return count


def _total_pairs(min_common: int, with_dots: bool):
    """Adds up the packed sums of one part of the movie pairs and keeps those with enough common users."""
    kinds = [np.uint64, np.uint32] + [np.float64] * with_dots

    def unpack(pairs: int, packed: bytes) -> list[np.ndarray]:
        widths = [np.dtype(kind).itemsize for kind in kinds]
        planes = np.frombuffer(pa.decompress(packed, decompressed_size=pairs * sum(widths), codec="zstd", asbytes=True), np.uint8)
        columns = np.split(planes, np.cumsum(widths)[:-1] * pairs)
        columns = [np.ascontiguousarray(c.reshape(-1, pairs).T).view(kind)[:, 0] for c, kind in zip(columns, kinds)]
        return [np.cumsum(columns[0], dtype=np.uint64).view(np.int64), *columns[1:]]

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        codes, common, *dots = [np.concatenate(c) for c in zip(*map(unpack, pdf["pairs"], pdf["packed"]))]
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        new = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        common = np.add.reduceat(common[order].astype(np.int64), new)
        keep = common >= min_common
        codes = codes[new][keep]
        return pd.DataFrame(
            {
                "movie_a": (codes >> 32).astype(np.int32),
                "movie_b": ((codes & 0xFFFFFFFF) - 2**31).astype(np.int32),
                "common": common[keep],
                "dot": np.add.reduceat(dots[0][order], new)[keep] if with_dots else 0.0,
            }
        )

    return total


def _pack_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """The ratings of one block of movies in one row, sorted by user and movie."""
    pdf = pdf.sort_values(["user_id", "movie_id"])
    columns = (pdf["user_id"].to_numpy(np.int32), pdf["movie_id"].to_numpy(np.int32), pdf["value"].to_numpy(np.float64))
    # Users hardly differ from row to row and values are few, which compresses best side by side.
    steps = np.diff(columns[0], prepend=np.int32(0))
    planes = b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in (steps, *columns[1:]))
    return pd.DataFrame({"block": pdf["block"].iloc[:1], "ratings": len(pdf), "packed": [pa.compress(planes, codec="zstd", asbytes=True)]})


def _unpack_block(block: int, ratings: int, packed: bytes) -> pd.DataFrame:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=16 * ratings, codec="zstd", asbytes=True), np.uint8)
    columns = zip(np.split(planes, [4 * ratings, 8 * ratings]), (np.int32, np.int32, np.float64))
    steps, movies, values = (np.ascontiguousarray(c.reshape(-1, ratings).T).view(kind)[:, 0] for c, kind in columns)
    return pd.DataFrame({"user_id": np.cumsum(steps, dtype=np.int32), "movie_id": movies, "value": values, "block": np.int32(block)})


def _pairs_of_blocks(min_common: int, with_dots: bool, block_users: int, block_movies: int, task_pairs: int):
    """All pairs between two blocks of movies, or within one, that have enough common users."""
    summed = _summed_pairs(2 * TASK_STEPS, block_movies, 2 * task_pairs, with_dots)
    total = _total_pairs(min_common, with_dots)

    def pairs(pdf: pd.DataFrame) -> pd.DataFrame:
        table = pd.concat(map(_unpack_block, pdf["block"], pdf["ratings"], pdf["packed"]))
        if pdf["a"].iat[0] == pdf["b"].iat[0]:
            table = table.drop(columns="block")
        table = table.sort_values(["user_id", "movie_id"], ignore_index=True)
        users = table["user_id"].to_numpy()
        ends = np.r_[np.flatnonzero(users[1:] != users[:-1]) + 1, len(users)]
        ends = np.unique(np.r_[0, ends[block_users - 1 :: block_users], len(users)])
        slices = (table.iloc[a:b].astype({"movie_id": np.int64}) for a, b in zip(ends[:-1], ends[1:]))
        sums = list(summed(slices))
        found = [total(part) for _, part in pd.concat(sums).groupby("part")] if sums else []
        return pd.concat(found) if found else pd.DataFrame({"movie_a": [], "movie_b": [], "common": [], "dot": []})

    return pairs


def pair_products(
    entries: DataFrame,
    min_common: int = 1,
    with_dots: bool = True,
    block_users: int = BLOCK_USERS,
    block_movies: int = BLOCK_MOVIES,
    task_pairs: int = TASK_PAIRS,
    busy_ratings: int = BUSY_RATINGS,
) -> DataFrame:
    """``movie_a < movie_b, common, dot`` over distinct ``(user_id, movie_id, value)`` entries.

    ``common`` counts users with an entry for both movies and ``dot`` sums the
    products of their values (0 without ``with_dots``). Pairs with fewer than
    ``min_common`` common users are left out. The most active users with more than
    ``busy_ratings`` entries, a fifth of ``min_common`` at most, are added to the
    pairs that may still reach the threshold with them.
    """
    per_user = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).persist()
    busiest = top_k(per_user.where(F.col("n") > busy_ratings), [F.desc("n"), F.asc("user_id")], min_common // 5)
    busy = [r["user_id"] for r in busiest.collect()]
    is_busy = F.col("user_id").isin(busy)
    sizes = per_user.where(~is_busy).agg(F.sum("n").alias("ratings"), F.sum(F.expr("n * (n - 1) div 2")).alias("pairs")).first()
    per_user.unpersist()
    blocks = max(
        1, math.ceil((sizes["ratings"] or 0) / BLOCK_RATINGS), math.ceil(math.sqrt(2 * (sizes["pairs"] or 0) / (TASK_STEPS * task_pairs)))
    )
    packed = checkpointed(
        entries.where(~is_busy)
        .select(F.pmod(F.hash("movie_id"), F.lit(blocks)).alias("block"), "user_id", "movie_id", F.col("value").cast("double").alias("value"))
        .groupBy("block")
        .applyInPandas(_pack_block, _BLOCK_SCHEMA)
    )
    # Each block meets every other one, and itself.
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other")
    counted = (
        packed.select("*", other)
        .select("block", "ratings", "packed", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
        .repartition(blocks * (blocks + 1) // 2, "a", "b")
        .groupBy("a", "b")
        .applyInPandas(_pairs_of_blocks(min_common - len(busy), with_dots, block_users, block_movies, task_pairs), _GRAM_SCHEMA)
    )
    if not busy:
        return counted
    near = checkpointed(counted)
    theirs = entries.where(is_busy).select("user_id", "movie_id", F.col("value").cast("double").alias("value"))
    added = (
        near.select("movie_a", "movie_b")
        .join(theirs.toDF("user_id", "movie_a", "value_a"), "movie_a")
        .join(theirs.toDF("user_id", "movie_b", "value_b"), ["user_id", "movie_b"])
        .select("movie_a", "movie_b", F.lit(1).cast("long").alias("common"), (F.col("value_a") * F.col("value_b") if with_dots else F.lit(0.0)).alias("dot"))
    )
    summed = near.unionByName(added).groupBy("movie_a", "movie_b").agg(F.sum("common").alias("common"), F.sum("dot").alias("dot"))
    return summed.where(F.col("common") >= min_common)


def _movies_with_users(entries: DataFrame, min_users: int) -> DataFrame:
    counts = entries.groupBy("movie_id").agg(F.count(F.lit(1)).alias("users"))
    return counts.where(F.col("users") >= min_users).select("movie_id")


def co_rated_movie_pairs(ratings: DataFrame, min_users: int = 50) -> DataFrame:
    """Pairs of movies (``movie_a < movie_b``) rated by at least ``min_users`` common users.

    Repeats and re-ratings count once: the input is distinct (user, movie).
    """
    # Used for block sizing and for the product: computed once, checkpointed.
    seen = checkpointed(ratings.select("user_id", "movie_id").distinct())
    kept = seen.join(_movies_with_users(seen, min_users), "movie_id", "left_semi")
    pairs = pair_products(kept.withColumn("value", F.lit(1.0)), min_users, with_dots=False)
    return pairs.select(
        "movie_a", "movie_b", F.col("common").alias("user_count")
    )


def movie_similarity_topk(ratings: DataFrame, k: int = 10, min_common: int = 20) -> DataFrame:
    """Each movie's k most similar movies by cosine similarity of users' latest ratings.

    A movie's vector holds each user's latest rating of it. Pairs need at
    least ``min_common`` common users; the norms cover all of each movie's
    users. Ties go to the smaller similar movie id.
    """
    # Used for the norms, block sizing and the product: computed once, checkpointed.
    latest = checkpointed(latest_ratings(ratings).select("user_id", "movie_id", F.col("rating").alias("value")))
    norms = latest.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    kept = latest.join(_movies_with_users(latest, min_common), "movie_id", "left_semi")
    pairs = pair_products(kept, min_common)
    na = norms.select(F.col("movie_id").alias("movie_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("movie_id").alias("movie_b"), F.col("norm").alias("norm_b"))
    scored = (
        pairs.join(na, "movie_a")
        .join(nb, "movie_b")
        .where((F.col("norm_a") > 0) & (F.col("norm_b") > 0))
        .select(
            "movie_a",
            "movie_b",
            "common",
            (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("similarity"),
        )
    )
    ends = [F.struct(F.col(x).alias("movie_id"), F.col(y).alias("similar_movie_id")) for x, y in (("movie_a", "movie_b"), ("movie_b", "movie_a"))]
    both = scored.select(F.inline(F.array(*ends)), "similarity", "common")
    ranked = top_k_per_group(
        both,
        ["movie_id"],
        [F.desc("similarity"), F.asc("similar_movie_id")],
        k
    )
    return ranked.select(
        "movie_id", "rank", "similar_movie_id", "similarity", F.col("common").alias("common_users")
    )


# ----------------------------------------------------------------------------
# DuckDB SQL over the landed tables: the brute-force self-join that
# the product above replaces, used to test it.

CO_RATED_MOVIE_PAIRS_SQL = f"""{TYPED_TABLES_SQL},
d AS (SELECT DISTINCT user_id, movie_id FROM ratings)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS user_count
FROM d a JOIN d b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 50
"""

MOVIE_SIMILARITY_TOPK_SQL = f"""{TYPED_TABLES_SQL},
l AS (SELECT user_id, movie_id, arg_max(rating, (rated_at, landed_at, rating)) AS r
      FROM ratings WHERE rated_at IS NOT NULL GROUP BY user_id, movie_id),
n AS (SELECT movie_id, sqrt(sum(r * r)) AS norm FROM l GROUP BY movie_id),
p AS (SELECT a.movie_id AS m1, b.movie_id AS m2, count(*) AS common, sum(a.r * b.r) AS dot
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
      GROUP BY 1, 2 HAVING count(*) >= 20),
s AS (SELECT m1, m2, common, dot / (n1.norm * n2.norm) AS similarity
      FROM p JOIN n n1 ON p.m1 = n1.movie_id JOIN n n2 ON p.m2 = n2.movie_id
      WHERE n1.norm > 0 AND n2.norm > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY m1 ORDER BY similarity DESC, m2) AS rank FROM s)
SELECT m1 AS movie_id, CAST(rank AS INTEGER) AS rank, m2 AS similar_movie_id, similarity, common AS common_users
FROM r WHERE rank <= 10
"""
