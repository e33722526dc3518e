"""Alerts on movies whose newest ratings suddenly depart from all earlier ones.

Each micro-batch numbers a movie's new ratings after those before it and compares
their running sums. What a batch needs of the past is the last few rows of each
movie, so that is the whole state: it is kept as a table, written by one batch and
read by the next. Two folders take turns, so a batch that is replayed after a
crash finds the state it started from. An alert is put out in the batch that
opens it, and again in each batch that continues or closes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.functions.numeric import exact_rating
from cinemetric.operators.cleaning import clean_ratings
from cinemetric.streaming.landing import landed_file_stream, read_batches, run_until_caught_up, write_batch

#: The last rows of each movie: their number, the sum of all ratings up to them, and the first row of the alert they are in.
_STATE = "movie_id int, number bigint, total decimal(28,10), first_row bigint"
_ALERTS = "movie_id int, first_row bigint, opened_at timestamp, closed_at timestamp, row_count bigint, first_shift double"


def judged_ratings(ratings: DataFrame, state: DataFrame, newest: int, min_rows: int, limit: int) -> DataFrame:
    """New ``ratings`` and the rows of ``state``, numbered per movie and each with the alert it is in.

    A row is in an alert if the mean of the movie's ``newest`` ratings up to it
    departs from the mean of all ratings before those by ``limit`` or more, and
    it is the movie's ``min_rows``-th or later. Means are compared exactly.
    """
    new = ratings.select("movie_id", "landed_at", "rated_at", "user_id", exact_rating("rating").alias("rating"))
    rows = state.withColumn("known", F.struct("number", "total")).unionByName(new, allowMissingColumns=True)
    # Known rows come first, then new ones in landing order.
    order = Window.partitionBy("movie_id").orderBy(
        F.col("number").asc_nulls_last(), "landed_at", F.col("rated_at").asc_nulls_last(), "user_id", "rating"
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.max("known").over(so_far)
    zero = F.lit(0).cast("decimal(28,10)")
    numbered = rows.select(
        "*",
        F.col("number").isNull().alias("is_new"),
        (F.coalesce(known["number"], F.lit(0)) + F.count_if(F.col("number").isNull()).over(so_far)).alias("at"),
        (F.coalesce(known["total"], zero) + F.coalesce(F.sum("rating").over(so_far), zero)).cast("decimal(28,10)").alias("sum"),
    )
    before = F.lag("sum", newest).over(order)
    earlier = (F.col("at") - newest).cast("decimal(18,0)")
    # Both means times both counts, so nothing is divided before it is compared.
    departs = ((F.col("sum") - F.col("before")).cast("decimal(16,10)") * earlier - F.col("before") * newest).alias("departs")
    compared = numbered.withColumn("before", before).select("*", earlier.alias("earlier"), departs)
    alert = F.when(F.col("is_new"), (F.col("at") >= min_rows) & (F.abs("departs") >= F.col("earlier") * (newest * limit)))
    flagged = compared.withColumn("alert", F.coalesce(alert, F.col("first_row").isNotNull()))
    was = F.coalesce(F.lag("alert").over(order), F.lit(False))
    starts = flagged.withColumn("was", was).withColumn("starts", F.col("is_new") & F.col("alert") & ~F.col("was"))
    start = F.max(F.when(F.col("starts"), F.col("at")).otherwise(F.col("first_row"))).over(so_far)
    shift = F.col("departs").cast("double") / (F.col("earlier") * newest).cast("double")
    closes = F.col("was") & ~F.col("alert")
    kept = ("movie_id", "is_new", "at", "sum", "landed_at", "alert", "starts")
    return starts.select(*kept, closes.alias("closes"), start.alias("start"), shift.alias("shift"))


def stream_rating_alerts(
    spark: SparkSession,
    landing_dir: str,
    alert_dir: str,
    checkpoint: str,
    files_per_batch: int = 200,
    newest: int = 15,
    min_rows: int = 30,
    limit: int = 1,
) -> None:
    """Watch landed rating files for movies whose ``newest`` ratings depart from all earlier ones by ``limit`` stars.

    Files are taken in landing order, each with a landing time of its own; rows
    of one file count in the order of rating time, user and rating. The alerts
    don't depend on how files are grouped into batches or on restarts.
    """

    def watch(batch: DataFrame, batch_id: int) -> None:
        known = spark.createDataFrame([], _STATE)
        if batch_id:
            known = spark.read.schema(_STATE).parquet(f"{alert_dir}/state/{(batch_id - 1) % 2}")
        rows = judged_ratings(clean_ratings(batch), known, newest, min_rows, limit).persist()
        alerts = (
            rows.where(F.col("is_new") & (F.col("alert") | F.col("closes")))
            .groupBy("movie_id", F.col("start").alias("first_row"))
            .agg(
                F.min(F.when(F.col("starts"), F.col("landed_at"))).alias("opened_at"),
                F.min(F.when(F.col("closes"), F.col("landed_at"))).alias("closed_at"),
                F.count_if("alert").alias("row_count"),
                F.min(F.when(F.col("starts"), F.col("shift"))).alias("first_shift"),
            )
        )
        write_batch(alerts, f"{alert_dir}/alerts", batch_id)
        last = F.max("at").over(Window.partitionBy("movie_id"))
        state = rows.withColumn("last", last).where(F.col("at") > F.col("last") - newest)
        in_alert = F.when(F.col("alert"), F.col("start")).alias("first_row")
        state.select("movie_id", F.col("at").alias("number"), F.col("sum").alias("total"), in_alert).write.mode("overwrite").parquet(
            f"{alert_dir}/state/{batch_id % 2}"
        )
        rows.unpersist()

    run_until_caught_up(landed_file_stream(spark, landing_dir, "ratings_raw", files_per_batch), checkpoint, watch, name="rating_alerts")


def read_rating_alerts(spark: SparkSession, alert_dir: str) -> DataFrame:
    """Every alert so far, with the rows it lasted; ``closed_at`` is null while it is open."""
    parts = read_batches(spark, f"{alert_dir}/alerts", _ALERTS)
    return parts.groupBy("movie_id", "first_row").agg(
        F.min("opened_at").alias("opened_at"),
        F.min("closed_at").alias("closed_at"),
        F.sum("row_count").alias("row_count"),
        F.min("first_shift").alias("first_shift"),
    )
