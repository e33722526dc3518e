"""Exact top-k search by inner product over vector-approximation files.

Vectors are dealt into blocks. A block's approximation file holds one byte per
component: the cell, out of 256 between the block's least and greatest value of
that component, that the component falls in. A query scans the cells first,
which bounds every score from both sides, then reads exact vectors in the order
of their best possible score until the kth result is certain. Each block
returns k rows a query, and the best of these over all blocks are the answer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.lineage import checkpointed
from cinemetric.operators.ranking import top_k_per_group

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096
CELLS = 256


def approximation_file(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells of all components, and per component the first cell's lower edge and the cells' width."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    width = np.where(high > low, (high - low) / CELLS, 1.0)
    cells = np.clip((vectors - low) / width, 0, CELLS - 1).astype(np.uint8)
    return cells, low, width


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, positions and scores of its k best vectors, its own id left out and ties to the smaller id."""
    cells, low, width = approximation_file(vectors)
    middles = low + (cells + 0.5) * width
    out = []
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        near = some @ middles.T
        slack = np.abs(some) @ (width * 0.5000001) + 1e-12 * (np.abs(some) @ np.abs(vectors).max(axis=0))
        for i, query in enumerate(some):
            best = near[i] + slack[i]
            others = ids != query_ids[start + i]
            certain = near[i][others] - slack[i]
            floor = np.partition(certain, -k)[-k] if len(certain) > k else -np.inf
            order = np.flatnonzero(others & (best >= floor))
            order = order[np.argsort(-best[order], kind="stable")]
            at, scores, read, step = order[:0], np.zeros(0), 0, 2 * k
            while read < len(order) and (len(at) < k or best[order[read]] >= scores[-1]):
                more = order[read : read + step]
                at = np.concatenate([at, more])
                scores = np.concatenate([scores, vectors[more] @ query])
                keep = np.lexsort((ids[at], -scores))[:k]
                at, scores, read, step = at[keep], scores[keep], read + len(more), step * 2
            out.append((at, scores))
    return out


def _search(k: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        found = []
        if asks.any() and not asks.all():
            found = search_block(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k)
        at = np.concatenate([np.zeros(0, np.int64), *[a for a, _ in found]])
        return pa.table(
            {
                "query_id": np.repeat(ids[asks], [len(a) for a, _ in found]) if found else np.zeros(0, np.int64),
                "id": ids[~asks][at],
                "score": np.concatenate([np.zeros(0), *[s for _, s in found]]),
            }
        )

    return search


def top_k_inner_product(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` rows of greatest inner product, but for its own id.

    Both inputs have ``id`` (bigint) and ``vector`` (array of numbers). Ties go
    to the smaller id; with fewer vectors, all are returned. Vectors that are
    null or empty or hold null or non-finite components take no part, vectors
    of other lengths than the query's don't match it, and of several rows with
    one id the least vector counts. Scores are exact as long as they fit the
    53 bits of a double.
    """

    def valid(rows: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return (
            rows.select("id", F.col("vector").cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite)
            .groupBy("id").agg(F.min("vector").alias("vector"))
        )

    vectors, queries = checkpointed(valid(vectors)), checkpointed(valid(queries))
    parts = math.ceil(vectors.count() / BLOCK_VECTORS) or 1
    groups = math.ceil(queries.count() / BLOCK_QUERIES) or 1

    def dealt(rows: DataFrame, own: str, n: int, other: str, m: int, asks: bool) -> DataFrame:
        return rows.select(
            "id",
            "vector",
            F.size("vector").alias("length"),
            F.lit(asks).alias("asks"),
            F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))).alias(other),
        )

    pairs = dealt(vectors, "part", parts, "group", groups, False).unionByName(
        dealt(queries, "group", groups, "part", parts, True)
    )
    found = pairs.groupBy("length", "part", "group").applyInArrow(_search(k), "query_id long, id long, score double")
    ranked = top_k_per_group(found, ["query_id"], [F.desc("score"), "id"], k)
    return ranked.select("query_id", "rank", "id", "score")
