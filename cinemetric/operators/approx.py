"""Approximate statistics that stay cheap at any scale.

All three use Spark's mergeable sketches (HyperLogLog and the
Greenwald–Khanna quantile summary), which build per partition and merge in
the shuffle, so the work per group is bounded whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.users import user_counts

# 2**12 registers: a relative standard error of 1.6%, at 2 KB per popular movie.
DISTINCT_LOG2_REGISTERS = 12
# Quantile accuracy: the rank error is at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
ACTIVITY_PERCENTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_raters_per_movie(ratings: DataFrame, log2_registers: int = DISTINCT_LOG2_REGISTERS) -> DataFrame:
    """An estimate of the distinct users who rated each movie, from one sketch per movie in one pass.

    The sketch holds few users exactly and turns into registers as it grows.
    """
    sketch = F.hll_sketch_agg("user_id", F.lit(log2_registers))
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(sketch).alias("approx_user_count"))


def approx_movie_median_rating(
    ratings: DataFrame, min_ratings: int = 15, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact rating count and an approximate median rating of movies with enough ratings."""
    return (
        ratings.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.percentile_approx("rating", 0.5, accuracy).alias("approx_median"),
        )
        .where(F.col("rating_count") >= min_ratings)
    )


def approx_user_activity_percentiles(
    ratings: DataFrame,
    percentiles: tuple[float, ...] = ACTIVITY_PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate percentiles of the number of ratings per user, one row per percentile."""
    probs = F.array(*[F.lit(p) for p in percentiles])
    summary = user_counts(ratings).agg(
        F.percentile_approx("rating_count", probs, accuracy).alias("values")
    )
    return summary.select(F.posexplode("values").alias("i", "rating_count")).select(
        F.element_at(probs, F.col("i") + 1).alias("percentile"),
        F.col("rating_count").cast("bigint").alias("rating_count"),
    )
