"""Movie importance against a dense solution."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cinemetric.operators.importance import movie_importance

RATED = "user_id int, movie_id int, rating double"


def _dense(links: set[tuple[int, int]], start: set[int], restart: float) -> dict[int, float]:
    users, movies = sorted({u for u, _ in links}), sorted({m for _, m in links})
    rated = np.array([[float((u, m) in links) for m in movies] for u in users])
    walk = (rated / rated.sum(axis=1, keepdims=True)).T @ (rated / rated.sum(axis=0))
    begins = np.array([float(m in start) for m in movies])
    shares = np.linalg.solve(np.eye(len(movies)) - (1 - restart) * walk, restart * begins / begins.sum())
    return dict(zip(movies, shares))


@pytest.mark.parametrize("start", [None, [3, 3, 40, 999]])
def test_importance_equals_a_dense_solution(spark, start):
    rng = random.Random(3)
    # Two groups without a link between them, a user who rates everything in one, and repeated ratings.
    rows = [(rng.randrange(30), int(rng.paretovariate(0.8)) % 25, 3.0) for _ in range(200)] + [(99, m, 1.0) for m in range(25)]
    rows += [(200 + rng.randrange(5), 40 + rng.randrange(6), 5.0) for _ in range(15)]
    links = {(u, m) for u, m, _ in rows}
    odd = [(None, 1, 1.0), (1, None, 1.0)]
    given = None if start is None else spark.createDataFrame([(m,) for m in start], "movie_id int")
    found = movie_importance(spark.createDataFrame(rows + odd, RATED), given, tolerance=1e-8).collect()
    expected = _dense(links, {m for _, m in links} if start is None else set(start), 0.15)
    assert {r.movie_id: r.rater_count for r in found} == {m: sum(m == x for _, x in links) for m in expected}
    assert sum(abs(r.importance - expected[r.movie_id]) for r in found) <= 1e-8
    assert sum(r.importance for r in found) == pytest.approx(1, abs=1e-8)


def test_importance_is_the_same_over_many_blocks_of_users(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(40), rng.randrange(12), 3.0) for _ in range(150)]
    links = {(u, m) for u, m, _ in rows}
    found = movie_importance(spark.createDataFrame(rows, RATED), block_cells=15).collect()
    expected = _dense(links, {m for _, m in links}, 0.15)
    assert len(found) == len(expected) and sum(abs(r.importance - expected[r.movie_id]) for r in found) <= 1e-6


def test_nothing_rated_and_too_few_rounds(spark):
    some = spark.createDataFrame([(1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0)], RATED)
    unrated = spark.createDataFrame([(7,)], "movie_id int")
    assert movie_importance(some.where("false")).count() == 0
    assert movie_importance(some, unrated).count() == 0
    with pytest.raises(RuntimeError, match="after 1 rounds"):
        movie_importance(some, max_rounds=1)
