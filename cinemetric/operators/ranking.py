"""Deterministic top-k, globally and per group, that never sorts a whole group in one task.

For a filter on ``row_number()``, Spark cuts every group to its first k rows
within each task before it shuffles them, so a group that holds a third of all
rows sends k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order: include a unique tie-break).

    Planned as a take-ordered: each partition keeps its own k best and only
    those reach the final merge.
    """
    return df.orderBy(*_as_cols(order)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with an int ``rank_col``.

    ``order`` must be a total order within a group.
    """
    w = Window.partitionBy(*group).orderBy(*_as_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
