"""The group of users and movies most densely linked by ratings, as users who rate in concert leave it.

Each link is split between its user and its movie. However that is done, no
group can be denser than the greatest load of a member, since a group's links
are all borne by its members. Round by round, links are shifted from heavily to
lightly loaded ends. Users and movies that stay heavily loaded then are the
dense group, and its density and the greatest load close in on each other from
both sides, which proves how good the group is.

Between rounds only one weight per user and movie is kept: a link's split
follows from the weights of its two ends. Users and movies with fewer links than
the density already found can't belong to the densest group and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.lineage import checkpointed

#: Steps of the load, from 0 to the greatest one, at which a group may end.
BANDS = 1000
MAX_ROUNDS = 200
MEMBERS = "kind string, id int, link_count bigint"


def _ends(links: DataFrame, members: DataFrame) -> DataFrame:
    """Links whose user and movie are both members, with the other columns of each end as ``user_*`` and ``movie_*``."""
    for kind in ("user", "movie"):
        own = members.where(F.col("kind") == kind).select(
            F.col("id").alias(f"{kind}_id"), *[F.col(c).alias(f"{kind}_{c}") for c in members.columns if c not in ("kind", "id")]
        )
        links = links.join(own, f"{kind}_id")
    return links


def _per_end(links: DataFrame, *totals: Column) -> DataFrame:
    """``totals`` of the links of each user and of each movie, as rows of ``kind`` and ``id``, from one pass."""
    is_user = F.grouping("user_id") == 0
    return links.groupingSets([["user_id"], ["movie_id"]], "user_id", "movie_id").agg(
        F.when(is_user, "user").otherwise("movie").alias("kind"), F.coalesce("user_id", "movie_id").alias("id"), *totals
    ).drop("user_id", "movie_id")


def densest_rater_group(ratings: DataFrame, share: float = 0.9, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per member of a group with at least ``share`` of the greatest density: ``kind``, ``id``, ``link_count``.

    A user and a movie are linked if the user rated the movie, however often and
    whatever the value; ratings without a user or a movie link nothing. A
    group's density is the number of links between its users and its movies
    over the number of its members. ``link_count`` counts a member's links
    within the group. Without links there are no rows. A group not proven good
    enough after ``max_rounds`` raises an error.
    """
    links = checkpointed(ratings.select("user_id", "movie_id").where("user_id is not null and movie_id is not null").distinct())
    kept = links.count()
    if not kept:
        return ratings.sparkSession.createDataFrame([], MEMBERS)

    count = F.count(F.lit(1))
    members = checkpointed(_per_end(links, count.alias("links")).selectExpr("*", "double(links) as load", "0D as weight"))
    density, bound, group = 0.0, float("inf"), None
    for _ in range(max_rounds):
        members = members.where(F.col("links") >= density)
        greatest = members.agg(F.max("load")).first()[0]
        bound = min(bound, greatest)
        banded = members.select(
            "kind", "id", F.floor(F.col("load") / greatest * BANDS).cast("int").alias("band"),
            # Heavily loaded ends give more of each link away.
            (F.col("weight") - F.log(F.greatest("load", F.lit(1e-300)))).alias("weight"),
        )
        ends = _ends(links, banded).persist()
        sizes = dict(banded.groupBy("band").agg(count).collect())
        inside = dict(ends.groupBy(F.least("user_band", "movie_band")).agg(count).collect())

        held = linked = 0
        for band in sorted(sizes, reverse=True):
            held, linked = held + sizes[band], linked + inside.get(band, 0)
            if linked / held > density:
                density, group = linked / held, (links, banded.where(F.col("band") >= band).select("kind", "id"))
        if density >= share * bound:
            ends.unpersist()
            break

        borne_by_user = 1 / (1 + F.exp(F.col("movie_weight") - F.col("user_weight")))
        is_user = F.grouping("user_id") == 0
        members = checkpointed(_per_end(
            ends,
            count.alias("links"),
            F.when(is_user, F.sum(borne_by_user)).otherwise(F.sum(1 - borne_by_user)).alias("load"),
            F.when(is_user, F.max("user_weight")).otherwise(F.max("movie_weight")).alias("weight"),
        ))
        if linked <= kept / 2:
            links, kept = checkpointed(ends.select("user_id", "movie_id")), linked
        ends.unpersist()
    else:
        raise RuntimeError(f"a density of {density:g} is found, but up to {bound:g} possible after {max_rounds} rounds")
    return _per_end(_ends(*group), count.alias("link_count"))
