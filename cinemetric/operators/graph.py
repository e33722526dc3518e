"""Connected components of the user–movie rating graph.

The graph is bipartite: a user node per user, a movie node per movie, an edge
per rated (user, movie). Components are found with the alternating large-star /
small-star rounds of Kiveris et al. (2014), which converge in O(log² n) rounds
and need only joins and ``min`` aggregates per round, so no node's neighbour
list is ever gathered in one place. Each round's edges are checkpointed, which
bounds the lineage and lets a lost executor recompute from the last round. The
minima are checkpointed before they are joined back: only then are both sides
of the join plain shuffles, whose skewed partitions adaptive execution splits,
and the centre of a giant component does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.operators.lineage import checkpointed

MAX_ROUNDS = 200


def _user_node(c):
    return c.cast("bigint") * F.lit(2)


def _movie_node(c):
    return c.cast("bigint") * F.lit(2) + F.lit(1)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    m = checkpointed(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return (
        both.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger node u to the smaller v.
    oriented = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = checkpointed(oriented.groupBy("u").agg(F.min("v").alias("m")))
    joined = oriented.join(m, "u")
    moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    )
    return moved.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def component_labels(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, label`` with label = the smallest node of the node's component.

    ``edges`` holds undirected edges as ``a, b`` (bigint nodes). Rounds repeat
    until a round leaves the edge set unchanged; an unconverged graph after
    ``max_rounds`` raises rather than returning a wrong answer.
    """
    current = checkpointed(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
    )
    size = current.count()
    for _ in range(max_rounds):
        nxt = checkpointed(_small_star(_large_star(current)))
        # Both are sets of edges: equal sizes and no new edge mean no change.
        nxt_size = nxt.count()
        unchanged = nxt_size == size and nxt.exceptAll(current).limit(1).count() == 0
        current, size = nxt, nxt_size
        if unchanged:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every component is a star around its smallest node.
    return current.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("label"))
    ).groupBy("node").agg(F.min("label").alias("label"))


def user_movie_components(ratings: DataFrame) -> DataFrame:
    """Per user: its component (smallest user id in it) and the component's user and movie counts."""
    pairs = ratings.select("user_id", "movie_id").distinct()
    edges = pairs.select(_user_node(F.col("user_id")).alias("a"), _movie_node(F.col("movie_id")).alias("b"))
    labels = component_labels(edges)
    nodes = labels.select(
        "label",
        F.when(F.col("node") % 2 == 0, (F.col("node") / 2).cast("int")).alias("user_id"),
        (F.col("node") % 2 != 0).alias("is_movie"),
    )
    per_component = nodes.groupBy("label").agg(
        F.min("user_id").alias("component_id"),
        F.count("user_id").alias("component_users"),
        F.sum(F.col("is_movie").cast("long")).alias("component_movies"),
    )
    return (
        nodes.where(F.col("user_id").isNotNull())
        .join(per_component, "label")
        .select("user_id", "component_id", "component_users", "component_movies")
    )
