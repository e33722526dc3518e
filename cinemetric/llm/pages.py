"""Main text of web pages from flat text blocks.

A page becomes a flat list of text blocks. Each block is described by its
number of words and the share of them inside links, the same for its two
neighbours, whether the innermost telling element around it is the article or a
part like a menu or a footer, and what the names of elements around it suggest.
Such names also stand on whole layouts and on sections of articles, so running
text outvotes all but those of adverts, comments and the like. A decision tree trained on the
small labelled table below decides which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled blocks: words, link density, the same of the block before and of the block after, place, name, main text.
#: The place is 1 inside an article, -1 inside a part that is not, 0 where no element tells.
#: The name is 1 inside a part named like a sidebar or a search, 2 inside one named like an advert or comments.
LABELLED_BLOCKS = """
 9 0.0   0 0.0  60 0.0  1 0 1
 1 0.0  45 0.0  80 0.0  1 0 1
 2 0.0   3 0.0   1 0.0  1 0 1
60 0.0   9 0.0  75 0.1  1 0 1
75 0.1  60 0.0   4 0.0  1 0 1
 4 1.0  75 0.0  50 0.0  1 0 1
35 0.6  40 0.1  30 0.0  1 0 1
220 0.0  1 0.0   6 1.0  1 0 1
 1 1.0   1 1.0   1 1.0  1 0 1
 2 1.0   0 0.0   2 1.0  1 0 1
 3 1.0   2 1.0   1 1.0  1 0 1
 6 0.8  55 0.0   4 1.0  1 0 1
 4 0.0   2 1.0   3 1.0  1 0 1
30 0.9   4 1.0   5 1.0  1 0 1
 1 1.0   0 0.0   1 1.0 -1 0 0
 1 1.0   1 1.0   1 1.0 -1 0 0
 2 1.0   1 1.0   8 0.0 -1 0 0
 8 0.0   1 1.0   9 0.0 -1 0 0
12 0.0  70 0.0   0 0.0 -1 0 0
40 0.0  12 0.0  30 0.0 -1 0 0
90 0.0  80 0.0  60 0.0 -1 0 0
25 0.2  60 0.0  25 0.2 -1 0 0
 3 0.0  20 0.0   2 0.0 -1 0 0
55 0.0   6 0.0  62 0.0 -1 0 0
62 0.1  55 0.0  48 0.0 -1 0 0
48 0.0  62 0.1   3 1.0 -1 0 0
14 0.0  70 0.0  66 0.0 -1 0 0
 7 0.0   1 1.0  58 0.0 -1 0 0
 5 0.0  64 0.0  71 0.0 -1 0 0
110 0.2  3 0.0   2 1.0 -1 0 0
20 0.0   0 0.0   0 0.0 -1 0 0
 3 0.0   0 0.0   0 0.0 -1 0 0
55 0.0   6 0.0  62 0.0  0 0 1
62 0.1  55 0.0  48 0.0  0 0 1
48 0.0  62 0.1   3 1.0  0 0 1
14 0.0  70 0.0  66 0.0  0 0 1
 7 0.0   1 1.0  58 0.0  0 0 1
 5 0.0  64 0.0  71 0.0  0 0 1
110 0.2  3 0.0   2 1.0  0 0 1
20 0.0   0 0.0   0 0.0  0 0 1
 3 0.0   0 0.0   0 0.0  0 0 1
 2 1.0   0 0.0   2 1.0  0 0 0
 3 1.0   2 1.0   1 1.0  0 0 0
 1 1.0   3 1.0   7 0.0  0 0 0
30 0.9   4 1.0   5 1.0  0 0 0
 6 0.8  55 0.0   4 1.0  0 0 0
 4 0.0   2 1.0   3 1.0  0 0 0
 6 0.0   3 1.0   2 1.0  0 0 0
16 0.7  12 0.8   9 1.0  0 0 0
60 0.0   2 0.0  50 0.0  1 1 1
30 0.1  60 0.0  40 0.0  1 1 1
45 0.0  30 0.1   3 0.0  1 1 1
 2 0.0  70 0.0  60 0.0  1 1 1
 3 0.0  40 0.0  35 0.0  1 1 1
 3 1.0  60 0.0   3 1.0  1 1 0
 1 1.0   3 1.0   1 1.0  1 1 0
 2 0.0  60 0.0   3 1.0  1 1 0
 5 0.0  55 0.0   6 0.8  1 1 0
30 0.9   4 1.0   5 1.0  1 1 0
 8 0.0   3 1.0   5 0.0  1 1 0
12 0.0  70 0.0   0 0.0  1 1 0
 3 0.0  40 0.0  12 0.0  1 2 0
12 0.0   3 0.0  60 0.0  1 2 0
60 0.0  12 0.0  45 0.1  1 2 0
90 0.0  60 0.0   2 1.0  1 2 0
 2 1.0  90 0.0   1 1.0  1 2 0
60 0.0   2 0.0  50 0.0  0 1 1
30 0.1  60 0.0  40 0.0  0 1 1
45 0.0  30 0.1   3 0.0  0 1 1
 2 0.0  70 0.0  60 0.0  0 1 1
 3 0.0  40 0.0  35 0.0  0 1 1
 3 1.0  60 0.0   3 1.0  0 1 0
 1 1.0   3 1.0   1 1.0  0 1 0
 2 0.0  60 0.0   3 1.0  0 1 0
 5 0.0  55 0.0   6 0.8  0 1 0
30 0.9   4 1.0   5 1.0  0 1 0
 8 0.0   3 1.0   5 0.0  0 1 0
12 0.0  70 0.0   0 0.0  0 1 0
 3 0.0  40 0.0  12 0.0  0 2 0
12 0.0   3 0.0  60 0.0  0 2 0
60 0.0  12 0.0  45 0.1  0 2 0
90 0.0  60 0.0   2 1.0  0 2 0
 2 1.0  90 0.0   1 1.0  0 2 0
50 0.0  55 0.0   0 0.0  1 2 0
25 0.0   0 0.0   0 0.0  1 2 0
40 0.0  30 0.0  35 0.0  1 2 0
 7 0.0  60 0.0   1 1.0  1 2 0
70 0.1   1 1.0  80 0.0  1 2 0
 2 0.0  45 0.0  50 0.0  1 2 0
220 0.0  2 0.0   6 0.0  1 2 0
50 0.0  55 0.0   0 0.0  1 1 1
35 0.0   0 0.0   0 0.0  1 1 1
80 0.1   1 1.0   2 1.0  1 1 1
50 0.0  55 0.0   0 0.0  0 2 0
25 0.0   0 0.0   0 0.0  0 2 0
40 0.0  30 0.0  35 0.0  0 2 0
 7 0.0  60 0.0   1 1.0  0 2 0
70 0.1   1 1.0  80 0.0  0 2 0
 2 0.0  45 0.0  50 0.0  0 2 0
220 0.0  2 0.0   6 0.0  0 2 0
50 0.0  55 0.0   0 0.0  0 1 1
35 0.0   0 0.0   0 0.0  0 1 1
80 0.1   1 1.0   2 1.0  0 1 1
 3 1.0  60 0.0  50 0.0  1 1 0
12 0.8   5 0.0  90 0.0  1 1 0
25 0.0  60 0.0  40 0.0  1 1 1
 3 1.0  60 0.0  50 0.0  0 1 0
12 0.8   5 0.0  90 0.0  0 1 0
25 0.0  60 0.0  40 0.0  0 1 1
"""

_SILENT = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "iframe", "svg", "head", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rt rp s samp small span strike "
    "strong sub sup time tt u var wbr img".split()
)
#: Elements around other things than the article. Those of the first kind are sometimes left open, or wrap a whole page.
_BEFORE, _OUTSIDE = {"nav", "menu", "header"}, {"footer", "aside", "dialog"}
_FIELDS = {"input", "select", "textarea", "button"}
#: Words per field from which a form is a page with fields rather than fields with labels.
FORM_WORDS = 40
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:(ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|popup|modal|newsletter|subscribe|comments?|"
    r"replies|disqus|login)|banner|notice|sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|footer|masthead|related|"
    r"share|sharing|social|search|widget)(?=$|[\s_-])",
    re.IGNORECASE,
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}


def _name(attrs: dict[str, str | None]) -> int:
    """What an element's class and id suggest, as in ``LABELLED_BLOCKS``."""
    found = _NAMES.finditer(f"{attrs.get('class') or ''} {attrs.get('id') or ''}")
    return max((2 if match[1] else 1 for match in found), default=0)


class _Blocks(HTMLParser):
    """Collects ``[text parts, words in links, (place, name)]`` per flat block.

    The place is -2 where no article can begin, -1 where one still can.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = [[[], 0, (0, 0)]]
        self.open: list[tuple[str, tuple[int, int], bool]] = []
        self.place, self.silent, self.link = (0, 0), False, False
        #: Open forms: the depth and the first block of each, its fields, and whether an article stands in it.
        self.forms: list[list] = []

    def _cut(self) -> None:
        if self.blocks[-1][0]:
            self.blocks.append([[], 0, self.place])
        else:
            self.blocks[-1][1:] = [0, self.place]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.link = True
        if self.forms and tag in _FIELDS and dict(attrs).get("type") != "hidden":
            self.forms[-1][2] += 1
        if tag in _INLINE and not (tag == "span" and attrs):
            return
        if tag == "br":
            self.handle_data(" ")
            return
        if tag in _VOID or tag == "p":
            self.link = False
            self._cut()
            return
        self.open.append((tag, self.place, self.silent))
        self.silent = self.silent or tag in _SILENT
        given = dict(attrs)
        place, name = self.place
        if tag in ("article", "main"):
            for form in self.forms:
                form[3] = True
            if place in (-1, 0) or (tag == "main" and place < 0):
                self.place = 1, 2 if name == 2 and _name(given) == 2 else 0
        elif tag == "body":
            self.silent = False
        elif tag in _OUTSIDE or given.get("role") in _ROLES or "hidden" in given:
            self.place = -2, 0
        elif tag in _BEFORE and not (tag == "header" and place == 1):
            self.place = min(place, -1), 0
        if tag not in ("html", "body", "article", "main", *_HEADINGS) and self.place[0] >= 0:
            self.place = self.place[0], max(name, _name(given))
        if tag != "span":
            self.link = False
            self._cut()
        elif self.place != self.blocks[-1][2]:
            self._cut()
        if tag == "form":
            self.forms.append([len(self.open), len(self.blocks) - 1, 0, False])

    def _close_forms(self, depth: int) -> None:
        """Put the text of forms opened at ``depth`` or deeper outside the article, unless they wrap it."""
        while self.forms and self.forms[-1][0] > depth:
            _, first, fields, article = self.forms.pop()
            if self.forms:
                self.forms[-1][2] += fields
            inside = self.blocks[first:]
            if not article and sum(len("".join(b[0]).split()) for b in inside) <= FORM_WORDS * (fields + 1):
                for block in inside:
                    block[2] = -2, 0

    def close(self) -> None:
        super().close()
        self._close_forms(-1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = False
        if tag == "p":
            self._cut()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close_forms(depth)
                before = self.place
                _, self.place, self.silent = self.open[depth]
                del self.open[depth:]
                if tag != "span" or before != self.place:
                    self._cut()
                if tag == "form" and not self.blocks[-1][0]:
                    self.blocks[-1][2] = self.place
                break

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.blocks[-1][0].append(data)
            if self.link:
                self.blocks[-1][1] += len(data.split())


def text_blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Texts of a page's blocks with white space collapsed, and one row of features for each."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    found = [(words, linked, place) for parts, linked, place in parser.blocks if (words := "".join(parts).split())]
    own = np.array([[len(w), linked / len(w)] for w, linked, _ in found]).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(max(p, -1), name) for _, _, (p, name) in found]).reshape(-1, 2)
    return [" ".join(w) for w, _, _ in found], np.hstack([own, around[:-2], around[2:], place])


def fit_tree(features: np.ndarray, main: np.ndarray, depth: int = 6) -> tuple:
    """A decision tree by Gini impurity: ``(feature, limit, at most, above)`` or a leaf ``(is main,)``."""
    if depth == 0 or main.min() == main.max():
        return (bool(main.mean() >= 0.5),)
    best = None
    for column in range(features.shape[1]):
        values = np.unique(features[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = features[:, column] <= limit
            impurity = sum(part.sum() * main[part].mean() * (1 - main[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, limit, low
    if best is None:
        return (bool(main.mean() >= 0.5),)
    _, column, limit, low = best
    return column, limit, fit_tree(features[low], main[low], depth - 1), fit_tree(features[~low], main[~low], depth - 1)


def is_main(tree: tuple, features: np.ndarray) -> np.ndarray:
    """The tree's decision for each row."""
    if len(tree) == 1:
        return np.full(len(features), tree[0])
    column, limit, low, high = tree
    return np.where(features[:, column] <= limit, is_main(low, features), is_main(high, features))


def trained_tree() -> tuple:
    """The tree of the labelled blocks, parted first by whether a name tells, so named ones don't sway the others."""
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], dtype=float)
    name = table.shape[1] - 2
    parts = [table[table[:, name] == 0], table[table[:, name] > 0]]
    return name, 0.5, *(fit_tree(part[:, :-1], part[:, -1] > 0) for part in parts)


def _extract(tree: tuple):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch.column(1):
                blocks, features = text_blocks(html.as_py() or "")
                texts.append(" ".join(b for b, keep in zip(blocks, is_main(tree, features)) if keep))
            yield pa.RecordBatch.from_arrays([*batch.columns[:1], *batch.columns[2:], pa.array(texts, pa.string())], names)

    names = ["id", "url", "text"]
    return extract


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: ``id_col``, ``url_col``, ``text`` and ``n_chars``, its number of code points.

    The text of a null, empty or textless page is empty. Character references
    are decoded, white space within a block becomes one space, and blocks are
    joined by one. Pages cut off in the middle keep what is there.
    """
    given = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string"), F.col(url_col).cast("string").alias("url"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(_extract(trained_tree()), f"id {kind}, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars")
    )
