"""Mixing document sources to target weights.

Every source gets a target in words: a share of the mix by its weight, at most
twice what it holds. Its documents are dealt by hash into permuted blocks, and
the target becomes an exact quota of block draws: whole passes over all blocks,
then the first blocks of one more pass, whose last block is taken in part.

A splitting tree spreads the draws over output shards. At each node the quotas
of all sources are split between the two halves of its shards by multivariate
hypergeometric draws, which is how a full random shuffle of all draws would
have split them; only counts travel down the tree. Each shard then takes its
own run of every source's permuted blocks and shuffles what it got.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.operators.lineage import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: Documents per permuted block, until a source has MOST_BLOCKS; from there on, its blocks grow.
BLOCK_DOCS = 256
MOST_BLOCKS = 4096
#: How often a source's last block is searched for documents that still fit its target.
FILLS = 4
#: Parts of an output shard that different tasks shuffle and write.
SHARD_PIECES = 256


def _uniform(*key: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") + 0.5) / float(1 << 53)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (x * 12) - 1 / (x * x * x * 360)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(total: Column, marked: Column, drawn: Column, u: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked`` ones: the quantile at ``u``.

    Only counts within ten standard deviations of the mean are summed up; the
    others' chance is below the resolution of ``u``.
    """
    share = marked / F.greatest(total, F.lit(1))
    spread = F.sqrt(drawn * share * (1 - share)) * 10 + 10
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(drawn * share - spread)).cast("long")
    high = F.least(drawn, marked, F.ceil(drawn * share + spread)).cast("long")
    chance = lambda k: F.exp(
        _log_choose(marked, k) + _log_choose(total - marked, drawn - k) - _log_choose(total, drawn)
    )
    start = F.struct(F.lit(0.0).alias("sum"), low.alias("k"))
    step = lambda acc, k: F.when(acc["sum"] > u, acc).otherwise(
        F.struct((acc["sum"] + chance(k)).alias("sum"), k.alias("k"))
    )
    return F.aggregate(F.sequence(low, high), start, step)["k"]


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources take ``weights`` in turn, by code point, null last, and share
    ``share`` times the sum of all sizes. No target exceeds ``most`` times its
    source's size; what is over goes to the others by weight. With sources in
    the order in which they fill up, that settles at the highest level found.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * F.lit(most)
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("turn", turn)
        .withColumns({"weight": weight, "cap": cap})
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
        .drop("cap", "level")
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split the draws of all sources over ``shards`` output shards: ``shard, draws``.

    ``quotas`` is one row with ``quotas``, the number of draws of each source;
    ``draws`` has each shard's part of them in the same order. Shards get
    equally many draws, give or take one. Each step below is one level of the
    tree, where nodes are runs of shards.
    """
    everything = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q)
    nodes = quotas.select(
        F.lit(0).alias("low"), F.lit(shards).alias("high"), F.col("quotas").alias("draws"), everything.alias("all")
    )
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    bound = lambda shard: F.floor(F.col("all") * F.col(shard) / shards).cast("long")
    start = F.struct(
        F.array().cast("array<bigint>").alias("taken"),
        (bound("high") - bound("low")).alias("total"),
        (bound("middle") - bound("low")).alias("open"),
    )

    def step(acc: Column, quota: Column) -> Column:
        u = _uniform(F.lit(seed), F.col("low"), F.col("high"), F.size(acc["taken"]))
        n = hypergeometric(acc["total"], quota, acc["open"], u)
        after = lambda n: F.struct(
            F.concat(acc["taken"], F.array(n)).alias("taken"),
            (acc["total"] - quota).alias("total"),
            (acc["open"] - n).alias("open"),
        )
        return F.element_at(F.transform(F.array(n), after), 1)

    for _ in range(math.ceil(math.log2(shards))):
        halves = F.array(
            F.struct("low", F.col("middle").alias("high"), F.col("left").alias("draws")),
            F.struct(
                F.col("middle").alias("low"), "high", F.zip_with("draws", "left", lambda q, n: q - n).alias("draws")
            ),
        )
        nodes = (
            nodes.withColumn("middle", middle)
            .withColumn("left", F.aggregate("draws", start, step)["taken"])
            .select(F.explode(halves).alias("node"), "all")
            .select("node.*", "all")
            .where("low < high")
        )
    return nodes.select(F.col("low").alias("shard"), "draws")


def mix_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    shards: int = 16,
    seed: int = 1,
) -> DataFrame:
    """What the mix takes of each row of ``docs``.

    Returns ``id_col``, ``text_hash`` (tells rows that share an id apart),
    ``size`` in words, its source's ``source_size`` and ``target``, ``copies``,
    ``taken`` = copies times size, and ``shards``: the output shard of each
    copy. Documents are taken whole, at most twice. Documents without words
    take no share of a target; they come along whenever their block does.
    Reruns give the same mix.
    """
    sized = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).cast("string").alias("source"),
            F.xxhash64(text_col).alias("text_hash"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    blocks = F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCKS), F.ceil(F.col("rows") / BLOCK_DOCS))).cast("int")
    targets = checkpointed(source_targets(sources, weights, share).withColumn("blocks", blocks))
    block = F.pmod(F.xxhash64("id", "text_hash", F.lit(seed)), F.col("blocks")).cast("int")
    on_source = sized["source"].eqNullSafe(targets["source"])
    dealt = sized.join(targets, on_source).select(
        "turn", "id", "text_hash", "size", "source_size", "target", "blocks", block.alias("block")
    )

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    before = Window.partitionBy("turn").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        dealt.groupBy("turn", "block")
        .agg(F.sum("size").alias("block_size"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
        .withColumn("passes", passes)
        .withColumn("open", rest - F.coalesce(F.sum("block_size").over(before), F.lit(0)))
        .where("open > 0 and open <= block_size")
        .groupBy("turn")
        .agg(F.min_by("block", "block").alias("last_block"), F.min_by("open", "block").alias("open"))
    )
    quotas = checkpointed(
        targets.join(last, "turn", "left")
        .withColumn("passes", passes)
        .withColumn("last_block", F.coalesce("last_block", F.lit(-1)))
        .withColumn("quota", (F.col("passes") * F.col("blocks") + F.col("last_block") + 1).cast("long"))
        .select("turn", "passes", "last_block", "open", "quota")
    )
    listed = quotas.agg(F.sort_array(F.collect_list(F.struct("turn", "quota"))).alias("all"))
    split = split_quotas(listed.select(F.col("all.quota").alias("quotas")), shards, seed)
    runs = (
        split.select("shard", F.posexplode("draws").alias("turn", "n"))
        .groupBy("turn")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("draws"))
        .select("turn", F.col("draws.n").alias("draws"))
    )
    placed = dealt.join(checkpointed(quotas.join(runs, "turn")), "turn")

    # Large documents first, so that small ones can fill what is left.
    order = Window.partitionBy("turn").orderBy(F.desc("size"), F.xxhash64("text_hash", "id", F.lit(seed)), "id", "text_hash")
    partly = placed.where("block = last_block").withColumns({"fits": F.lit(False), "spare": F.col("open")})
    for _ in range(FILLS):
        # A document larger than what is left is passed over; smaller ones after it may still fit.
        may = ~F.col("fits") & (F.col("size") <= F.col("spare"))
        so_far = F.sum(F.when(may, F.col("size"))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        partly = partly.withColumn("fits", F.col("fits") | (may & (so_far <= F.col("spare"))))
        taken = F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(Window.partitionBy("turn"))
        partly = partly.withColumn("spare", F.col("open") - taken)
    gap = F.when(~F.col("fits"), F.abs(F.col("size") - F.col("spare")))
    closest = F.row_number().over(Window.partitionBy("turn").orderBy(gap.asc_nulls_last(), "id", "text_hash")) == 1
    partly = (
        partly.withColumn("closest", closest)
        .withColumn("extra", F.col("fits") | (F.col("closest") & (gap < F.col("spare"))))
        .drop("fits", "spare", "closest")
    )
    whole = placed.where("block <> last_block").withColumn("extra", F.col("block") < F.col("last_block"))

    copies = F.col("passes") + F.col("extra").cast("int")
    ends = lambda draw: F.aggregate(
        "draws",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).alias("shard")),
        lambda acc, n: F.struct(
            (acc["end"] + n).alias("end"), (acc["shard"] + (acc["end"] + n <= draw).cast("int")).alias("shard")
        ),
    )["shard"]
    draws = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda p: ends(p * F.col("blocks") + F.col("block")))
    return (
        whole.unionByName(partly)
        .withColumn("copies", copies)
        .select(
            F.col("id").alias(id_col),
            "text_hash",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            F.when(F.col("copies") > 0, draws).otherwise(F.array().cast("array<int>")).alias("shards"),
        )
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16, seed: int = 1, **plan) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as taken, shuffled within their output shards.

    Rows equal in id and text are taken alike. The columns are those of ``docs``.
    """
    taken = (
        mix_plan(docs, id_col, text_col=text_col, shards=shards, seed=seed, **plan)
        .where("copies > 0")
        .groupBy(F.col(id_col).alias("id"), "text_hash")
        .agg(F.max_by("shards", "copies").alias("shards"))
    )
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash")
    )
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash"))
    return (
        rows.join(taken, same)
        .withColumn("shard", F.explode("shards"))
        .repartition("shard", F.pmod(F.xxhash64("id", "text_hash"), F.lit(SHARD_PIECES)))
        .sortWithinPartitions("shard", F.xxhash64("id", "text_hash", "shard", F.lit(seed)))
        .select("row.*")
    )
