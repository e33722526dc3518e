"""Dealing rows out by key to many tasks, so that no task holds many groups at once."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Up to 200 partitions, Spark writes rows to their partitions' files as they come, without holding them in memory.
TASKS = 200


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``; an aggregate or window by them, or by more columns, then needs no further shuffle.

    Where most groups have few rows, summing them before the shuffle shrinks
    nothing and fills each task's memory with groups. Spark also merges small
    shuffled partitions into large ones unless their number is given.
    """
    return df.repartition(TASKS, *keys)
