"""Tags that imply others, from the closed sets of tags that many movies carry together.

A set of tags is closed if no further tag is on all of its movies. There can be
exponentially fewer closed sets than sets, and they tell the support of every
other one. Each is found once, from the one closed set that it extends (the
prefix-preserving extension of Uno et al., 2004), level by level: one aggregation
per level counts the movies of all extensions and intersects their tags, held
as bits. Movies with the same frequent tags count as one row with a weight.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.lineage import checkpointed

BITS = 64


def _shifted(bits: int, tag: Column) -> Column:
    """``bits`` moved to the place of ``tag`` in its word."""
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), (tag % BITS).cast("int"))


def _has(words: Column, tag: Column) -> Column:
    return F.getbit(F.get(words, F.floor(tag / BITS).cast("int")), (tag % BITS).cast("int")) == 1


def _members(words: Column, tag_count: int) -> Column:
    return F.filter(F.sequence(F.lit(0), F.lit(tag_count - 1)), lambda t: _has(words, t))


def _below(words: Column, tag: Column) -> Column:
    """The bits of all tags before ``tag``."""

    def kept(word: Column, at: Column) -> Column:
        before, first = F.bitwise_not(_shifted(-1, tag)), F.floor(tag / BITS)
        return F.when(at < first, word).when(at == first, word.bitwiseAND(before)).otherwise(F.lit(0).cast("bigint"))

    return F.transform(words, kept)


def tag_implications(tags: DataFrame, min_share: int = 1, min_confidence: int = 50) -> DataFrame:
    """Rules ``given_tags`` imply ``tag``: movies with all the former mostly carry the latter too.

    ``tags`` holds ``movie_id, tag``; who tagged and how often doesn't matter. For
    each closed set of two or more tags that at least ``min_share`` in 100 tagged
    movies carry, and each tag of it, there is a row if at least ``min_confidence``
    in 100 movies with the other tags carry that one too. ``movie_count`` movies
    carry the whole set.

    There are never more frequent tags than 100 / ``min_share`` times the mean
    number of tags of a movie, so they fit the driver, and a set fits a few 64-bit words.
    """
    spark = tags.sparkSession
    pairs = checkpointed(tags.select("movie_id", "tag").distinct())
    movies = pairs.select("movie_id").distinct().count()
    by_name = Window.orderBy("tag")
    names = checkpointed(
        pairs.groupBy("tag")
        .agg(F.count(F.lit(1)).alias("movies"))
        .where(F.col("movies") * 100 >= F.lit(movies * min_share))
        .select("tag", (F.row_number().over(by_name) - 1).alias("bit"))
    )
    vocabulary = [r["tag"] for r in names.orderBy("bit").collect()]
    tag_count = len(vocabulary)
    if not tag_count:
        return spark.createDataFrame([], "given_tags array<string>, tag string, movie_count bigint, confidence double")
    width = range(-(-tag_count // BITS))
    words = F.array(*[F.coalesce(F.bit_or(F.when(F.floor(F.col("bit") / BITS) == i, _shifted(1, F.col("bit")))), F.lit(0).cast("bigint")) for i in width])
    # Movies without any frequent tag still count in the total.
    carried = checkpointed(
        pairs.join(names, "tag").groupBy("movie_id").agg(words.alias("tags")).groupBy("tags").agg(F.count(F.lit(1)).alias("weight"))
    )

    common = F.array(*[F.bit_and(F.get("tags", F.lit(i))) for i in width])
    frequent = F.col("movie_count") * 100 >= F.lit(movies * min_share)
    # The tags that all movies carry are the smallest closed set, which all others extend.
    total = carried.agg(F.sum("weight").alias("movies"), common.alias("tags")).first()
    everywhere = total["tags"] if total["movies"] == movies else [0 for _ in width]
    found = [spark.createDataFrame([(everywhere, movies)], "closed array<bigint>, movie_count bigint")]
    rows = carried.select("*", F.array(*[F.lit(w).cast("bigint") for w in everywhere]).alias("closed"), F.lit(-1).alias("core"))
    while True:
        further = F.filter(_members(F.col("tags"), tag_count), lambda t: (t > F.col("core")) & ~_has(F.col("closed"), t))
        extended = rows.withColumn("added", F.explode(further))
        level = checkpointed(
            extended.groupBy("closed", "added")
            .agg(F.sum("weight").alias("movie_count"), common.alias("wider"))
            .where(frequent & (_below(F.col("wider"), F.col("added")) == _below(F.col("closed"), F.col("added"))))
        )
        if level.isEmpty():
            break
        found.append(level.select(F.col("wider").alias("closed"), "movie_count"))
        rows = checkpointed(
            extended.join(level.select("closed", "added", "wider"), ["closed", "added"])
            .select("tags", "weight", F.col("wider").alias("closed"), F.col("added").alias("core"))
        )
    sets = reduce(DataFrame.unionByName, found).withColumn("members", _members(F.col("closed"), tag_count)).where(F.size("members") > 1)

    # Movies with all tags of a set but one: they hold at least one of any two of its tags, so two are enough to look them up.
    looked_up = sets.select("closed", "movie_count", F.explode(F.slice("members", 1, 2)).alias("bit"), F.get("members", F.lit(0)).alias("first"))
    holders = carried.withColumn("bit", F.explode(_members(F.col("tags"), tag_count)))
    lacking = F.zip_with("closed", "tags", lambda s, t: s.bitwiseAND(F.bitwise_not(t)))
    lacks = F.aggregate(lacking, F.lit(0), lambda n, w: n + F.bit_count(w))
    once = (F.col("bit") == F.col("first")) | ~_has(F.col("tags"), F.col("first"))
    almost = (
        looked_up.join(holders, "bit")
        .where(once & (lacks == 1))
        .groupBy("closed", F.get(_members(lacking, tag_count), F.lit(0)).alias("bit"))
        .agg(F.sum("weight").alias("without"))
    )
    rules = (
        sets.withColumn("bit", F.explode("members"))
        .join(almost, ["closed", "bit"], "left")
        .withColumn("given_count", F.col("movie_count") + F.coalesce("without", F.lit(0)))
        .where(F.col("movie_count") * 100 >= F.col("given_count") * min_confidence)
        .select("members", "bit", "movie_count", (F.col("movie_count") / F.col("given_count")).alias("confidence"))
    )
    # Bits follow the tags' binary order, so the names come out in order too.
    name = lambda t: F.get(F.array(*[F.lit(tag) for tag in vocabulary]), t)
    given = F.transform(F.filter("members", lambda t: t != F.col("bit")), name)
    return rules.select(given.alias("given_tags"), name(F.col("bit")).alias("tag"), "movie_count", "confidence")
