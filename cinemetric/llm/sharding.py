"""Stable assignment of documents to storage shards by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions. A document descends the tree: at each
level every child draws a hash of the document and its own name, stretched by
its weight, and the best draw wins. A child wins in proportion to its weight,
and its draws do not depend on its siblings, so a change of weight moves
documents only into or out of the subtree where it happened.

All of it is column expressions over a constant tree; no row needs another.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREE_SCHEMA = (
    "array<struct<name:string, weight:double, children:array<struct<name:string, weight:double, "
    "children:array<struct<shard:int, name:string, weight:double>>>>>>"
)
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
#: Rows that one task numbers at a time.
SLOT_ROWS = 100_000


def numbered_tree(shards: int, weights: dict[int, float] | None = None) -> list[dict]:
    """Regions of four racks of five shards, filled in the order of the shards' numbers.

    Shards weigh 1 unless ``weights`` says otherwise. When all regions are
    full, the next shard opens a region of its own, so that documents move
    only into it.
    """
    tree: dict[int, dict[int, list[dict]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        leaf = {"shard": shard, "name": f"shard {shard}", "weight": float((weights or {}).get(shard, 1.0))}
        tree.setdefault(rack // RACKS_PER_REGION, {}).setdefault(rack, []).append(leaf)

    def node(name: str, children: list[dict]) -> dict:
        return {"name": name, "weight": sum(c["weight"] for c in children), "children": children}

    return [node(f"region {r}", [node(f"rack {k}", v) for k, v in racks.items()]) for r, racks in tree.items()]


def _winner(children: Column, key: Column) -> Column:
    """The child with the least exponential draw: -ln(u) / weight."""

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(F.filter(children, lambda c: c["weight"] > 0), draw))["child"]


def shard_of(key: Column, tree: list[dict]) -> Column:
    """The shard that ``key`` reaches in ``tree``; a child without weight gets nothing."""
    region = _winner(F.from_json(F.lit(json.dumps(tree)), TREE_SCHEMA), key)
    return _winner(_winner(region["children"], key)["children"], key)["shard"]


def with_slots(rows: DataFrame, shard_col: str, order: list[Column], slot_col: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is numbered in pieces of about ``SLOT_ROWS`` rows; each piece
    starts where the pieces before it end.
    """
    pieces = max(1, math.ceil(rows.select(shard_col).count() / SLOT_ROWS))
    cut = rows.select(
        F.struct("*").alias("row"), F.col(shard_col).alias("shard"), F.struct(*order).alias("order")
    ).withColumn("piece", F.pmod(F.xxhash64("order"), F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy("shard", "piece").agg(F.count("*").alias("rows"))
        .select("shard", "piece", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("order"))
    return (
        cut.withColumn("nth", within)
        .join(starts, ["shard", "piece"])
        .select("row.*", (F.col("start") + F.col("nth") - 1).cast("long").alias(slot_col))
    )


def sharded(
    docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", weights: dict[int, float] | None = None
) -> DataFrame:
    """``docs`` with an int ``shard`` and its gapless ``slot`` there; columns of these names are replaced.

    The id and the tree alone decide the shard; rows without an id go by their
    text, so that many of them do not meet in one shard. Rows that share an id
    share a shard. Null and empty texts are rows like any other.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.coalesce(F.md5(F.col(text_col).cast("string")), F.lit(""))))
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(key, numbered_tree(shards, weights)))
    return with_slots(placed, "shard", [F.col(id_col), F.xxhash64(text_col)])
