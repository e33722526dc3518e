"""Distributed algorithms against brute force: components, sessions, approximations, upserts, biases."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinemetric.operators import approx, graph, similarity, users
from cinemetric.plans import jobs
from tests.fixtures import ratings_df


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in pairs:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        users = sorted(x[1] for x in members if x[0] == "u")
        movies = [x for x in members if x[0] == "m"]
        for u in users:
            out[u] = (users[0], len(users), len(movies))
    return out


def test_components_on_a_long_chain(spark):
    # A path u0-m0-u1-m1-... needs several rounds; plus a separate pair.
    pairs = [(i, i) for i in range(30)] + [(i + 1, i) for i in range(29)] + [(100, 500)]
    got = {r.user_id: (r.component_id, r.component_users, r.component_movies)
           for r in graph.user_movie_components(ratings_df(spark, [(u, m, 3.0) for u, m in pairs])).collect()}
    assert got == union_find_components(pairs)


def test_components_on_landed_tables(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    r = jobs.ratings(spark, base)
    pairs = [(x.user_id, x.movie_id) for x in r.select("user_id", "movie_id").distinct().collect()]
    got = {x.user_id: (x.component_id, x.component_users, x.component_movies)
           for x in graph.user_movie_components(r).collect()}
    assert got == union_find_components(pairs)


def test_approximations_meet_their_bounds(spark, data_root):
    r = jobs.ratings(spark, os.path.join(data_root, "sf0.01"))
    exact = {x.movie_id: x.n for x in r.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {x.movie_id: x.approx_user_count for x in approx.approx_distinct_raters_per_movie(r).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03

    values = {}
    for x in r.select("movie_id", "rating").collect():
        values.setdefault(x.movie_id, []).append(x.rating)
    for row in approx.approx_movie_median_rating(r).collect():
        v = sorted(values[row.movie_id])
        n = len(v)
        assert row.rating_count == n >= 15
        slack = max(1, math.ceil(0.01 * n))
        target = math.ceil(n / 2)
        allowed = {v[i - 1] for i in range(max(1, target - slack), min(n, target + slack) + 1)}
        assert row.approx_median in allowed

    counts = sorted(x.n for x in r.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect())
    u = len(counts)
    for row in approx.approx_user_activity_percentiles(r).collect():
        slack = max(1, math.ceil(0.005 * u))
        target = math.ceil(row.percentile * u)
        allowed = {counts[i - 1] for i in range(max(1, target - slack), min(u, target + slack) + 1)}
        assert row.rating_count in allowed


@pytest.mark.parametrize("block_users,block_movies", [(1000, 1000), (1000, 7), (9, 1000), (9, 7)])
def test_pair_products_equal_brute_force_for_any_blocks(spark, block_users, block_movies):
    rng = np.random.default_rng(5)
    # Most users rate few movies, two rate nearly all.
    seen = rng.random((40, 30)) < np.where(np.arange(40) < 2, 0.9, 0.15)[:, None]
    value = rng.integers(1, 11, seen.shape) / 2 * seen
    entries = spark.createDataFrame(
        [(int(u), int(m), float(value[u, m])) for u, m in zip(*np.nonzero(seen))], "user_id int, movie_id int, value double"
    )
    common, dots = seen.T.astype(int) @ seen.astype(int), value.T @ value
    expected = {(a, b): (common[a, b], dots[a, b]) for a in range(30) for b in range(a + 1, 30) if common[a, b] >= 2}
    got = similarity.pair_products(entries, 2, block_users=block_users, block_movies=block_movies).collect()
    assert {(r.movie_a, r.movie_b): (r.common, r.dot) for r in got} == expected and len(got) == len(expected)


def test_movie_pairs_are_summed_before_they_are_shuffled():
    # A thousand users rate the same forty movies: 780 pairs, not 780,000.
    entries = pd.DataFrame({"user_id": np.repeat(np.arange(1000), 40), "movie_id": np.tile(np.arange(40), 1000), "value": 1.5})
    rows = pd.concat(similarity._summed_pairs(4, 8, 1 << 20, True)(iter([entries[:25_000], entries[25_000:]])))
    assert rows["pairs"].sum() == 780 and rows["packed"].str.len().sum() < 8 * 780


def test_only_pairs_with_enough_common_users_leave_a_task():
    # One user rates 600 movies, which makes 179,700 pairs; only one pair has a second user.
    entries = pd.DataFrame({"user_id": [1] * 600 + [-2] * 2, "movie_id": [*range(600), 5, 304], "value": 2.5})
    blocks = [similarity._pack_block(part.assign(block=i)) for i, part in entries.groupby(entries["movie_id"] // 300)]
    pairs = similarity._pairs_of_blocks(2, True, 100, 64, 1 << 12)
    assert pairs(pd.concat(blocks).assign(a=0, b=1)).values.tolist() == [[5, 304, 2, 12.5]]
    # Pairs within a block are summed where it meets itself, not where it meets others.
    assert pairs(blocks[0].assign(a=0, b=0)).empty and pairs(blocks[0].assign(a=0, b=1)).empty


@pytest.mark.parametrize("task_pairs,busy_ratings", [(1 << 23, 20), (40, 20), (40, 1000)])
def test_pair_products_are_the_same_with_busy_users_and_many_tasks(spark, task_pairs, busy_ratings):
    rng = np.random.default_rng(6)
    # Three users rate nearly everything; only two of them may be added afterwards.
    seen = rng.random((60, 30)) < np.where(np.arange(60) < 3, 0.9, 0.45)[:, None]
    value = rng.integers(1, 11, seen.shape) / 2 * seen
    entries = spark.createDataFrame(
        [(int(u), int(m), float(value[u, m])) for u, m in zip(*np.nonzero(seen))], "user_id int, movie_id int, value double"
    )
    common, dots = seen.T.astype(int) @ seen.astype(int), value.T @ value
    expected = {(a, b): (common[a, b], dots[a, b]) for a in range(30) for b in range(a + 1, 30) if common[a, b] >= 13}
    assert 50 < len(expected) < 400
    got = similarity.pair_products(entries, 13, block_movies=5, task_pairs=task_pairs, busy_ratings=busy_ratings).collect()
    assert {(r.movie_a, r.movie_b): (r.common, r.dot) for r in got} == expected and len(got) == len(expected)
