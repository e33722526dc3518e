"""Cutting the lineage of iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    ``checkpoint()`` on an uncached frame runs its plan twice (once to count,
    once to write); caching first makes the write read the cached rows. The
    returned frame reads the checkpoint files, so a lost executor recomputes
    from there rather than from the start of the iteration.
    """
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out
