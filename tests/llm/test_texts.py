"""Word hashing, page text, languages, toxicity and licences on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cinemetric.llm.grams import trigrams
from cinemetric.llm.language import codewords, identify_languages
from cinemetric.llm.licences import NOTICES, licence_notices, licence_templates
from cinemetric.llm.pages import is_main, main_text, text_blocks, trained_tree
from cinemetric.llm import toxicity as models
from cinemetric.llm.toxicity import best_threshold, toxicity
from cinemetric.llm.words import shingle_hashes, text_slices, word_hashes

ODD_TEXTS = [None, "", " \t\n ", "One two two  ONE", "É é", "x" * 70_000, "a b c " * 30_000]


def test_word_hashes_follow_the_words():
    hashes, offsets = word_hashes(pa.array(ODD_TEXTS, pa.string()))
    words = [[w for w in (t or "").replace("\t", " ").replace("\n", " ").split(" ") if w] for t in ODD_TEXTS]
    assert list(np.diff(offsets)) == [len(w) for w in words]
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    flat = [w.translate(fold) for own in words for w in own]
    assert len(set(hashes.tolist())) == len(set(flat))
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat))


def test_slices_cover_every_row_and_shingles_depend_on_order():
    texts = pa.array(["a b c"] * 50 + [None] * 3 + ["x" * 500], pa.string())
    parts = list(text_slices(texts, 100))
    assert sum(len(t) for _, t in parts) == len(texts) and len(parts) > 2
    abc, cba = (word_hashes(pa.array([t]))[0] for t in ("a b c", "c b a"))
    assert shingle_hashes(abc, 3) != shingle_hashes(cba, 3) and len(shingle_hashes(abc, 4)) == 0


# An invented page with every part that is not main text.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header>Site name</header>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies for this and for that.</div>
<article><header><h1>A &amp; B</h1></header><p>First  <b>bo</b>ld<br>line&nbsp;&#233;.</p><script>var t = "</p>";</script>
<p>Short.</p><div class="ad">Buy this wonderful thing today, only today.</div><p><a href="/x">A link alone</a></p>
<section id="comments"><p>A reader writes a rather long comment on what the article says.</p></section></article>
<aside>Read more of the same in this box.</aside><form>Your name</form><footer>All rights reserved by us.</footer></body>"""


def test_main_text_is_the_article(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<article><p>cut off <b>he"), (5, "u", "<p>" + "word " * 40)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text(pages).collect()}
    assert got[1][0] == "A & B First bold line é. Short. A link alone"
    assert got[2] == got[3] == ("", 0)
    assert got[4] == ("cut off he", 10)
    assert got[5][0] == " ".join(["word"] * 40)


@pytest.mark.parametrize(
    "page,main",
    [
        ("<body><form action=x><input type=hidden name=s><nav>Home</nav><article>{0}</article></form></body>", "{0}"),
        ("<form><input type=hidden><input name=q><p>{0}</p><p>{0}</p></form>", "{0} {0}"),
        ("<nav><ul><li><a href=/>Home</a></ul><article><h1>Title</h1>{0}</article><footer>Imprint of ours</footer>", "Title {0}"),
        ("<body class='no-login'><p>{0}</p></body>", "{0}"),
        ("<body class='cookies-not-set'><div class=menu><a href=/>Home</a></div><p>{0}</p></body>", "{0}"),
        ("<article><p>{0}</p><form>Sign up for letters <input name=mail><button>Go</button></form><p>{0}</p></article>", "{0} {0}"),
        ("<article>{0}</article><aside><article>Another story, told in a box of its own.</article></aside>", "{0}"),
        ("<article>{0}</article><section class=comments><form>Leave a reply <textarea></textarea></form><p>{0}</p></section>", "{0}"),
        ("<form><p>{0}</p><p>{0}</p>", "{0} {0}"),
    ],
)
def test_articles_in_telling_wrappers_are_found(page, main):
    prose = " ".join(["word"] * 50)
    blocks, features = text_blocks(page.format(prose))
    kept = [b for b, keep in zip(blocks, is_main(trained_tree(), features)) if keep]
    assert " ".join(kept) == main.format(prose)


def test_names_do_not_hide_running_text(spark):
    prose = " ".join(["word"] * 50)
    pages = [
        f"<div class='layout has-sidebar'><div class='sidebar'><a href='/'>Home</a></div><article><p>Short.</p><p>{prose}</p></article></div>",
        f"<article><p>{prose}</p><section id='related-work'><h2>Related work</h2><p>{prose}</p></section></article>",
        f"<article><h2 id='search-results'>Results</h2><p>{prose}</p><div class='share'><a href='/'>Share</a></div></article>",
        f"<article><p>{prose}</p><div id='comments'><article class='comment'><p>{prose}</p></article></div></article>",
        f"<div class='has-header'><p>{prose}</p></div><div id='comments'><article class='comment'><p>{prose}</p></article></div>",
    ]
    table = spark.createDataFrame([(i, "u", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = [r.text for r in main_text(table).orderBy("page_id").collect()]
    assert got == [f"Short. {prose}", f"{prose} Related work {prose}", f"Results {prose}", prose, prose]


@pytest.mark.parametrize("n", [2, 3, 4, 9, 40])
def test_codewords_differ_in_half_their_bits(n):
    codes = codewords(n)
    apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
    assert min(apart) >= codes.shape[1] // 2 and min(apart) >= 1


def _words(rng: random.Random, letters: str, n: int) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_trigrams_are_the_bytes_of_each_text():
    grams, rows = trigrams(pa.array(["Ab\tc", None, "é"]))
    text = b"ab c " + b" " + b"\xc3\xa9 "
    assert list(rows) == [0, 5, 6, 9]
    assert list(grams) == [int.from_bytes(text[max(i - 2, 0) : i + 1], "big") for i in range(len(text))]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    alphabets = {"aa": "abcdeé", "bb": "cdefgh", "cc": "aehijß"}
    rows = [(i, _words(rng, alphabets[lang], 30), lang) for i, lang in enumerate(list(alphabets) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id % 5 > 0")).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate([*ODD_TEXTS, "123 !"])], docs.schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(odd, docs).collect()}
    assert {i for i, (lang, _) in got.items() if lang == "und"} == {0, 1, 2, 7}
    assert all(0 <= score <= 1 for _, score in got.values())
    nothing = identify_languages(docs, docs.where("false")).select("lang_pred").distinct().collect()
    assert [r.lang_pred for r in nothing] == ["und"] and identify_languages(docs.where("false"), docs).count() == 0


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words = _words(rng, "aeinorst", 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = words[5] = "gruk" + rng.choice(["", "s", "ed"])  # a made-up insult
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity(docs.select("doc_id", "text"), docs.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    right = [(r.predicted == int(r.doc_id % 4 == 0)) for r in found.where("doc_id % 5 = 0").collect()]
    assert sum(right) >= 0.97 * len(right)
    odd = spark.createDataFrame([(i if i else None, t) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string")
    scores = [r.score for r in toxicity(odd, docs.select("doc_id", "toxic")).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in toxicity(odd, docs.select("doc_id", "toxic").where("false")).collect()} == {0.0}


def _plain_ratio(training: list[tuple[str, int]], text: str) -> float:
    """The same models with dictionaries, one character after the other."""
    n, cut, shared = models.ORDER, models.DISCOUNT, models.SHARED

    def grams(word: str) -> list[str]:
        padded = " " * (n - 1) + word + " "
        return [padded[i : i + n] for i in range(len(word) + 1)]

    counts = [Counter(g for t, toxic in training if toxic == label for w in t.lower().split() for g in grams(w)) for label in (0, 1)]
    levels = {n: counts[0] + counts[1]}
    for k in range(n - 1, 0, -1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])

    def seen(level: Counter, context: str) -> list[int]:
        return [c for g, c in level.items() if g[:-1] == context]

    def both(gram: str) -> float:
        if not gram:
            return 1 / 256
        others = seen(levels[len(gram)], gram[:-1])
        left = sum(min(c, cut) for c in others) * both(gram[1:])
        return (max(levels[len(gram)][gram] - cut, 0) + left) / sum(others)

    def ratio(gram: str) -> float:
        if not seen(levels[n], gram[:-1]):
            return 0.0
        likely = []
        for own in counts:
            others = seen(own, gram[:-1])
            below = both(gram) if gram in levels[n] else 1.0  # equal for both classes
            likely.append((max(own[gram] - cut, 0) + (sum(min(c, cut) for c in others) + shared) * below) / (sum(others) + shared))
        return math.log(likely[1] / likely[0])

    words = text.lower().split()
    mixture = [math.log(1 - models.TOXIC_WORDS + models.TOXIC_WORDS * math.exp(sum(map(ratio, grams(w))))) for w in words]
    return sum(mixture) / math.sqrt(max(len(words), 1))


def test_models_equal_plain_ones():
    rng = random.Random(9)
    training = [(_words(rng, "abcde"[: 3 + i % 3], 30), i % 3 == 0) for i in range(12)]
    texts = [_words(rng, "abcdef", 20), "", "a", "Zz zz  ABCA", training[0][0]]
    batch = pa.RecordBatch.from_arrays([pa.array([t for t, _ in training]), pa.array([int(x) for _, x in training])], ["text", "toxic"])
    counted = pa.Table.from_batches(models._count([batch]))
    ratios = models.Ratios(counted["gram"].to_numpy(), *(counted[c].to_numpy().astype(float) for c in ("plain", "toxic")))
    assert models.text_ratios(pa.array(texts), ratios) == pytest.approx([_plain_ratio(training, t) for t in texts])


def test_threshold_has_the_fewest_errors():
    assert best_threshold(np.array([50, 3, 0, 0, 0, 0]), np.array([1, 0, 0, 0, 4, 6])) == 3.0


def test_licence_notices(spark):
    texts = [
        "Some prose.\nreleased under the MIT license\nMore prose of any kind.",
        "This work is licensed under the GNU General Public License, version 3.",
        "A licence is a permit. The license office is closed.",
        "Licensed under the Apache License,\nVersion 2.0.",
        *ODD_TEXTS,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.licence) for r in licence_notices(docs).collect()}
    assert got == {(0, "MIT"), (1, "GPL-3.0"), (3, "Apache-2.0")}


def test_licence_notices_within_prose(spark):
    notice = "This work is licensed under the GNU General Public License, version 2."
    texts = [
        "Some prose comes first. Released under the MIT License. More text of any kind follows on the same line.",
        f"Before it stands prose. {notice} Licensed under CC BY-SA 4.0. After it stands more.",
        "One may be released from it under the terms of a licence.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.licence, r.dice) for r in licence_notices(docs).collect()}
    assert got == {(0, "MIT", 1.0), (1, "GPL-2.0", 1.0), (1, "CC-BY-SA-4.0", 1.0)}


def test_whole_licence_texts_and_headers(spark):
    """Each text stands whole and with every 40th word changed, between prose."""
    rows, expected = [], set()
    for licence, text in licence_templates()[len(NOTICES) :]:
        edited = [w if i % 40 != 20 else "changed" for i, w in enumerate(text.split())]
        for words in (text, " ".join(edited)):
            expected.add((len(rows), licence))
            rows.append((len(rows), f"Some prose comes before it. {words} And some more comes after it."))
    got = licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence) for r in got} == expected and len(expected) == 28
