"""A filter of fixed size that spares rows without a partner the shuffle of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces of 32,768 bits (4 kB) each.
PARTS = 512


def mostly_matching(rows: DataFrame, wanted: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``.

    A bitmap of hashed keys goes to every task. It is 2 MB at any input size;
    the fuller it gets, the more rows without a partner stay for the join.
    """
    place = F.pmod(F.xxhash64(key), F.lit(PARTS * 32768))
    part, bit = F.floor(place / 32768).cast("int"), (place % 32768).cast("int")
    bitmaps = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bitmap"))
    byte = F.conv(F.hex(F.substring("_bitmap", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        rows.withColumns({"_part": part, "_bit": bit})
        .join(F.broadcast(bitmaps), "_part")
        .withColumn("_byte", byte)
        .where("shiftright(_byte, _bit % 8) & 1 = 1")
        .select(*rows.columns)
    )
