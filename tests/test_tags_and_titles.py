"""Tag counts, tag implications and duplicate titles equal a comparison of everything with everything."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import Counter, defaultdict

import pytest

from cinemetric.operators.duplicate_titles import duplicate_titles
from cinemetric.operators.tag_rules import tag_implications
from cinemetric.operators.tags import approx_top_tags, movie_top_tags, normalized_tag_frequency


def implied(movies: dict[int, set[str]], min_share: int, min_confidence: int) -> list[tuple]:
    support = lambda s: sum(s <= tags for tags in movies.values())
    closed = set()
    # Every closed set is what some movies have in common.
    for tags in movies.values():
        closed |= {frozenset(tags & other) for other in closed} | {frozenset(tags)}
    rows = []
    for tags in closed:
        if len(tags) > 1 and support(tags) * 100 >= len(movies) * min_share:
            for tag in tags:
                given = support(tags - {tag})
                if support(tags) * 100 >= given * min_confidence:
                    rows.append((tuple(sorted(tags - {tag})), tag, support(tags), support(tags) / given))
    return sorted(rows)


@pytest.mark.parametrize("seed,share,everywhere", [(1, 10, False), (2, 4, True), (3, 30, False)])
def test_tag_implications_equal_brute_force(spark, seed, share, everywhere):
    rng = random.Random(seed)
    vocabulary = [f"t{i}" for i in range(12)] + ["Z", "é"]
    movies = {m: {t for i, t in enumerate(vocabulary) if rng.random() < 0.7 / (1 + i % 5)} for m in range(60)}
    # Seventy tags that always come together are one closed set, not 2 ** 70 sets.
    for m in range(0, 60, 7):
        movies[m] |= {f"always together {i}" for i in range(70)}
    if everywhere:
        movies = {m: tags | {"film", "seen"} for m, tags in movies.items()}
    movies = {m: tags for m, tags in movies.items() if tags}
    lines = [(m, t) for m, tags in movies.items() for t in tags for _ in range(rng.randint(1, 2))]
    result = tag_implications(spark.createDataFrame(lines, "movie_id int, tag string"), share, 50)
    got = sorted((tuple(r.given_tags), r.tag, r.movie_count, r.confidence) for r in result.collect())
    assert got == implied(movies, share, 50)


def test_no_tags_imply_nothing(spark):
    assert tag_implications(spark.createDataFrame([], "movie_id int, tag string")).count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_duplicate_titles_equal_brute_force(spark):
    rng = random.Random(3)
    names = ["The Long Night", "Banana", "Anna", "Up", "Il était une fois", "東京物語の夜", "The Long Way Home", "aaaaaaaaaa", ""]
    movies = []
    for number in range(150):
        name = list(rng.choice(names))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randint(0, len(name))
            name[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "n", "é"])
        year = rng.choice([" (1995)", " (1996) ", ""])
        movies.append((number, "".join(name).lower().strip() + year, year.strip()))
    leaders, expected = {}, {}
    for number, title, year in movies:
        name = title.replace("(1995)", "").replace("(1996)", "").strip()
        first = leaders.setdefault((year, name), number)
        if first != number:
            expected[first, number] = 1.0
    for ((year_a, a), i), ((year_b, b), j) in itertools.combinations(leaders.items(), 2):
        longer = max(len(a), len(b))
        if year_a == year_b and distance(a, b) * 5 <= longer:
            expected[i, j] = 1 - distance(a, b) / longer
    catalogue = spark.createDataFrame([m[:2] for m in movies], "movie_id int, title string")
    rows = duplicate_titles(catalogue).collect()
    assert {(r.movie_a, r.movie_b): r.similarity for r in rows} == pytest.approx(expected) and len(rows) == len(expected)
    assert all((r.title_a, r.title_b) == (movies[r.movie_a][1], movies[r.movie_b][1]) for r in rows)


def rows_of_joins(plan) -> list[int]:
    """How many rows each join of an executed plan returned."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return rows_of_joins(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return rows_of_joins(plan.plan())
    rows = [plan.metrics().apply("numOutputRows").value()] if "Join" in plan.nodeName() else []
    return rows + [n for at in range(plan.children().size()) for n in rows_of_joins(plan.children().apply(at))]


def test_titles_that_only_look_similar_are_not_passed_on(spark):
    rng = random.Random(5)
    syllables = ["tra", "vel", "mir", "nox", "sol", "qui", "hra", "lin"]
    titles = {"".join(rng.choices(syllables, k=6)) + " (1995)" for _ in range(400)}
    catalogue = spark.createDataFrame(list(enumerate(sorted(titles))), "movie_id int, title string")
    found = duplicate_titles(catalogue)
    rows = len(found.collect())
    assert max(rows_of_joins(found._jdf.queryExecution().executedPlan())) <= rows + len(titles)


def test_long_titles_are_compared_too(spark):
    rng = random.Random(6)
    titles = []
    for length in (62, 64, 66, 90, 300):
        name = "".join(rng.choices("abcdefghij", k=length))
        # As many characters are replaced or added as the limit allows, and one more.
        titles += [name, "z" * (length // 5) + name[length // 5 :], "z" * (length // 5 + 1) + name[length // 5 + 1 :], name + "y" * (length // 4)]
    expected = {
        (i, j): 1 - distance(a, b) / max(len(a), len(b))
        for (i, a), (j, b) in itertools.combinations(enumerate(titles), 2)
        if abs(len(a) - len(b)) * 5 <= max(len(a), len(b)) and distance(a, b) * 5 <= max(len(a), len(b))
    }
    rows = duplicate_titles(spark.createDataFrame(list(enumerate(titles)), "movie_id int, title string")).collect()
    assert {(r.movie_a, r.movie_b): r.similarity for r in rows} == pytest.approx(expected) and len(expected) >= 15


def test_spelling_variants_of_a_tag_count_together(spark):
    rng = random.Random(4)
    variants = ["Film Noir", " film\tnoir ", "FILM\x1c\x0bNOIR", "ｆｉｌｍ noir", "film\u00a0noir", "Café", "cafe\u0301", "CAFÉ ", "İ", "ΟΔΟΣ", "a.b", " ", "UnKnown", None]
    lines = [(str(rng.randint(1, 6)), rng.choice(["1", "2", "3", "x"]), rng.choice(variants)) for _ in range(400)]
    raw = spark.createDataFrame(lines, "user_id string, movie_id string, tag string")
    counted = []
    for user, movie, tag in lines:
        name = " ".join(unicodedata.normalize("NFKC", tag or "").lower().split())
        if name not in ("", "unknown") and movie != "x":
            counted.append((name, int(movie), int(user)))
    times = Counter(name for name, _, _ in counted)
    of = lambda name, column: len({c[column] for c in counted if c[0] == name})
    assert {tuple(r) for r in normalized_tag_frequency(raw).collect()} == {(n, times[n], of(n, 1), of(n, 2)) for n in times}
    most = sorted(times.items(), key=lambda t: (-t[1], t[0].encode()))[:3]
    assert [tuple(r) for r in approx_top_tags(raw, 3).collect()] == most
    users = defaultdict(set)
    for name, movie, user in counted:
        users[movie, name].add(user)
    top = []
    for movie in (1, 2, 3):
        ranked = sorted(((-len(u), n.encode(), n) for (m, n), u in users.items() if m == movie))[:2]
        top += [(movie, rank, name, -count) for rank, (count, _, name) in enumerate(ranked, 1)]
    assert sorted(tuple(r) for r in movie_top_tags(raw, 2).collect()) == top
