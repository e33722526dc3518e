"""The densest group of users and movies, against all groups of small graphs and a planted ring."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cinemetric.operators.rater_groups import densest_rater_group

RATED = "user_id int, movie_id int, rating double"


def _greatest_density(links: set[tuple[int, int]]) -> float:
    """The density of the best group: for each set of users, movies are taken by their links with it."""
    users, best = sorted({u for u, _ in links}), 0.0
    for size in range(1, len(users) + 1):
        for chosen in combinations(users, size):
            own = [m for u, m in links if u in chosen]
            counts = sorted((own.count(m) for m in set(own)), reverse=True)
            best = max(best, *[sum(counts[:n]) / (size + n) for n in range(1, len(counts) + 1)])
    return best


def _checked_density(found, links: set[tuple[int, int]]) -> float:
    """The density of a result, whose link counts must be those of its members."""
    counts = {(r.kind, r.id): r.link_count for r in found.collect()}
    inside = [(u, m) for u, m in links if ("user", u) in counts and ("movie", m) in counts]
    assert counts == {**{("user", u): sum(u == x for x, _ in inside) for u, _ in inside},
                      **{("movie", m): sum(m == x for _, x in inside) for _, m in inside}}
    return len(inside) / len(counts)


@pytest.mark.parametrize("seed", range(3))
def test_the_group_is_nearly_as_dense_as_the_best(spark, seed):
    rng = random.Random(seed)
    # User and movie ids overlap, and ratings repeat.
    rows = [(rng.randrange(9), int(rng.paretovariate(0.6)) % 12, float(rng.randrange(5))) for _ in range(60)]
    links = {(u, m) for u, m, _ in rows}
    odd = [(None, 3, 1.0), (3, None, 1.0), (None, None, None)]
    found = densest_rater_group(spark.createDataFrame(rows + odd, RATED), share=0.95)
    assert _checked_density(found, links) >= 0.95 * _greatest_density(links)


def test_a_ring_is_found_among_busier_users_and_movies(spark):
    rng = random.Random(7)
    # Made up: 12 users who rate the same 15 movies, a user who rates everything and a movie that everybody rates.
    ring = {(1000 + u, 2000 + m) for u in range(12) for m in range(15)}
    crowd = {(rng.randrange(400), rng.randrange(300)) for _ in range(1500)}
    links = ring | crowd | {(5, m) for m in range(300)} | {(u, 5) for u in range(400)}
    found = densest_rater_group(spark.createDataFrame([(*link, 4.0) for link in links], RATED))
    members = {(r.kind, r.id) for r in found.collect()}
    assert {("user", 1000 + u) for u in range(12)} | {("movie", 2000 + m) for m in range(15)} == members
    assert _checked_density(found, links) == 180 / 27


def test_one_link_and_none(spark):
    one = densest_rater_group(spark.createDataFrame([(7, 7, 1.0)] * 3, RATED))
    assert sorted(map(tuple, one.collect())) == [("movie", 7, 1), ("user", 7, 1)]
    none = densest_rater_group(spark.createDataFrame([(None, 7, 1.0)], RATED))
    assert none.count() == 0 and none.dtypes == one.dtypes


def test_a_group_that_is_not_proven_is_an_error(spark):
    links = [(u, m, 1.0) for u in range(20) for m in range(u + 1)]
    with pytest.raises(RuntimeError, match="possible"):
        densest_rater_group(spark.createDataFrame(links, RATED), share=1.0, max_rounds=2)
