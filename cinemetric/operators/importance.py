"""Importance of movies by a random walk between movies and their raters.

A walker goes from a movie to one of its raters and on to one of that user's
movies, each with equal chance, and now and then starts anew. How often they pass
a movie is its importance. A user who rates thousands of movies lends each of
them little, so the measure resists those who rate in bulk better than a count of
ratings does.

The shares of visits solve a linear system whose eigenvalues lie between the
chance to start anew and 1. Chebyshev iteration uses these bounds to get there in
some twenty rounds instead of a hundred steps of the walk. Ratings stay packed in
blocks of users, so each round sends the movies' values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.lineage import checkpointed
from cinemetric.operators.user_blocks import BLOCK_CELLS, UserBlocks

RESTART = 0.15
TOLERANCE = 1e-6
MAX_ROUNDS = 100


def movie_importance(
    ratings: DataFrame,
    start: DataFrame | None = None,
    restart: float = RESTART,
    tolerance: float = TOLERANCE,
    max_rounds: int = MAX_ROUNDS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Per rated movie: ``movie_id``, ``rater_count`` and ``importance``, its share of all visits.

    The walk starts anew with a chance of ``restart`` at each movie, at any rated
    movie or, if given, at those in the ``movie_id`` column of ``start``; then
    importance means closeness to these. Repeated ratings and rating values don't
    matter, and ratings without a user or a movie are left out. Importances add up
    to 1, and their errors to no more than ``tolerance``; if ``max_rounds`` don't
    suffice for that, an error is raised. There are no rows without ratings, or if
    none of the movies in ``start`` is rated.
    """
    rated = ratings.select("user_id", "movie_id").where("user_id is not null and movie_id is not null").distinct()
    links = checkpointed(rated.withColumn("n", F.lit(1.0)))
    packed = UserBlocks(links, block_cells)
    movies = links.groupBy("movie_id").agg(F.count(F.lit(1)).alias("rater_count"), F.collect_set(packed.block).alias("blocks"))
    if start is None:
        begun = movies.withColumn("begins", F.lit(1.0))
    else:
        chosen = start.select("movie_id").distinct().withColumn("begins", F.lit(1.0))
        begun = movies.join(chosen, "movie_id", "left").fillna(0.0, ["begins"])
    begun = checkpointed(begun)
    starts = begun.agg(F.sum("begins")).first()[0]
    if not starts:
        return begun.where("false").select("movie_id", "rater_count", F.lit(0.0).alias("importance"))

    # x is the solution so far, r what it lacks, p the direction of the next step.
    residual = F.col("begins") * restart / starts
    x = checkpointed(begun.select("movie_id", "rater_count", "blocks", F.lit(0.0).alias("x"), residual.alias("r"), residual.alias("p")))
    middle, spread = (1 + restart) / 2, (1 - restart) / 2
    step = 1 / middle
    for done in range(max_rounds):
        moved = F.col("p") - (1 - restart) * F.coalesce("next", F.lit(0.0))
        # From a movie to one of its raters, and on to one of that user's movies.
        at = x.select("movie_id", "blocks", (F.col("p") / F.col("rater_count")).alias("p"))
        walked = packed.through_users(at).groupBy(F.col("id").alias("movie_id")).agg(F.sum("value").alias("next"))
        after = x.join(walked, "movie_id", "left").select(
            "movie_id", "rater_count", "blocks", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * moved).alias("r"), "p"
        )
        kept = (spread * step) ** 2 / (4 if done else 2)
        step = 1 / (middle - kept / step)
        x = checkpointed(after.withColumn("p", F.col("r") + kept * F.col("p")))
        # What is lacking is walked on until the walk starts anew, which bounds the error.
        if x.agg(F.sum(F.abs("r"))).first()[0] <= tolerance * restart:
            return x.select("movie_id", "rater_count", F.col("x").alias("importance"))
    raise RuntimeError(f"importances are not within {tolerance:g} after {max_rounds} rounds")
