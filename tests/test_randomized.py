"""Randomised checks of the column expressions and the bucketed ranking against plain Python."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from cinemetric.functions.numeric import round_ratio
from cinemetric.functions.parsing import parse_id, rating_is_valid
from cinemetric.operators.ranking import top_k_per_group

WS = " \t\n\x0b\f\r"
ALPHABET = "0123456789+-. e\tx "


def python_id(text):
    if text is None:
        return None
    core = text.strip(WS)
    if not re.fullmatch(r"[+-]?[0-9]+", core):
        return None
    value = int(core)
    return value if -(2**31) <= value < 2**31 else None


def python_rating_ok(text):
    if text is None or not re.fullmatch(r"[0-9.]+", text) or text.count(".") > 1 or text == ".":
        return False
    return Decimal("0" + text if text.startswith(".") else text) <= 5


def random_texts(rng, n):
    out = [None, "", " ", "007", "2147483647", "2147483648", "-2147483648", "5.", ".5", "5.0000000001"]
    for _ in range(n):
        k = rng.randint(1, 12)
        out.append("".join(rng.choice(ALPHABET) for _ in range(k)))
    return out


def test_id_parsing_matches_python(spark):
    texts = random_texts(random.Random(7), 3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_id("t").alias("v")).collect()}
    assert got == {i: python_id(t) for i, t in enumerate(texts)}


def test_rating_validity_matches_python(spark):
    texts = random_texts(random.Random(11), 3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: bool(r.ok) for r in df.select("i", F.coalesce(rating_is_valid("t"), F.lit(False)).alias("ok")).collect()}
    assert got == {i: python_rating_ok(t) for i, t in enumerate(texts)}


def test_half_up_rounding_matches_decimal(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(0, 10**6), rng.randint(1, 10**4)) for _ in range(2000)] + [(17, 8), (201, 200), (1, 3)]
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r.v for r in df.select(round_ratio("num", "den").alias("v")).collect()]
    want = [
        float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs
    ]
    assert got == want


def test_top_k_per_group_equals_sorting_each_group(spark):
    rng = random.Random(5)
    # One hot group holds most rows, with many ties on the score.
    rows = [(("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 30)}"), i, rng.randint(0, 20)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, item int, score int")
    order = [F.desc("score"), F.asc("item")]
    got = sorted((r.g, r.rank, r.item) for r in top_k_per_group(df, ["g"], order, 7).collect())
    groups = {g for g, _, _ in rows}
    best = {g: sorted((-score, item) for own, item, score in rows if own == g)[:7] for g in groups}
    assert got == sorted((g, rank, item) for g in groups for rank, (_, item) in enumerate(best[g], 1))
