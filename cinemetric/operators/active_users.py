"""Active users of any period, from one stored summary per day.

A summary is a HyperLogLog sketch of the users with a rating on that day.
Sketches merge without counting anyone twice, so every range of days is answered
from its days' summaries, and newly landed ratings only touch their own days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.activity import timely, utc_date

# 2**12 registers: a relative standard error of 1.6%, at 4 KB or less per day.
LOG2_REGISTERS = 12
PERIODS = (1, 7, 30, 365)


def day_summaries(ratings: DataFrame) -> DataFrame:
    """``day, users``: a sketch of the users who rated on each UTC day.

    Ratings without a time, from before 1970 or dated after their landing are left out.
    """
    rated = timely(ratings).where("rated_at >= 0").select(utc_date("rated_at").alias("day"), "user_id")
    return rated.groupBy("day").agg(F.hll_sketch_agg("user_id", F.lit(LOG2_REGISTERS)).alias("users"))


def merged_summaries(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Stored summaries with those of newly landed ratings merged in; only days that landed ratings fall on change."""
    return stored.unionByName(landed).groupBy("day").agg(F.hll_union_agg("users").alias("users"))


def active_users(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """One row with the estimated number of users active from day ``first`` to day ``last``, both included."""
    some = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return some.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).alias("approx_user_count"))


def active_users_by_period(summaries: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Estimated active users of the ``period_days`` days that end with ``end_day``, for every day up to the last summary's.

    Periods without ratings give no row. The windows run over one small summary
    per calendar day, however many ratings there are.
    """
    days = summaries.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("end_day"))
    daily = days.join(summaries.withColumnRenamed("day", "end_day"), "end_day", "left")
    by_day = Window.orderBy("end_day")
    counts = [
        F.struct(
            F.lit(n).alias("period_days"),
            F.hll_sketch_estimate(F.hll_union_agg("users").over(by_day.rowsBetween(1 - n, 0))).alias("approx_user_count"),
        )
        for n in periods
    ]
    found = daily.withColumn("counts", F.array(*counts)).select("end_day", F.explode("counts").alias("found"))
    return found.where("found.approx_user_count > 0").select("found.period_days", "end_day", "found.approx_user_count")
