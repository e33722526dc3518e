"""Text cleaning and normalisation of tags, genres and titles."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetric.functions.parsing import WS

# Characters kept in a cleaned tag: ASCII letters, ASCII digits and the six
# ASCII white-space characters; everything else is deleted.
TAG_DELETE = r"[^A-Za-z0-9 \t\n\x0B\f\r]"
# Characters kept in a cleaned genre list: ASCII letters, the pipe and the six
# ASCII white-space characters.
GENRES_DELETE = r"[^A-Za-z| \t\n\x0B\f\r]"

# A release year: four digits in parentheses at the very end of the title,
# after trailing spaces are removed.
RELEASE_YEAR = r"\(([0-9]{4})\)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_tag(tag: Column | str, default: str = "unknown") -> Column:
    """Default a missing tag, trim spaces, then delete non-ASCII-alphanumeric characters.

    Trimming comes first, so ``'a !'`` gives ``'a '`` and ``'!!!'`` gives ``''``.
    """
    t = _col(tag)
    filled = F.when(t.isNull() | (F.trim(t) == ""), F.lit(default)).otherwise(F.trim(t))
    return F.regexp_replace(filled, TAG_DELETE, "")


def clean_genres(genres: Column | str, default: str = "Unknown") -> Column:
    """Default a missing genre list, then delete characters other than letters, pipes and white space."""
    g = _col(genres)
    return F.when(g.isNull() | (F.trim(g) == ""), F.lit(default)).otherwise(
        F.regexp_replace(g, GENRES_DELETE, "")
    )


def release_year(title: Column | str) -> Column:
    """Year of a final ``(dddd)`` in the title, ignoring trailing spaces; NULL otherwise."""
    t = F.rtrim(_col(title))
    return F.when(t.rlike(RELEASE_YEAR), F.regexp_extract(t, RELEASE_YEAR, 1).cast("int"))


def _make_folder():
    # Built in a closure so the folding function travels to Python workers by
    # value: the workers then need only the standard library, not this package.
    import re as _re
    import unicodedata as _unicodedata

    runs = _re.compile(r"\s+")

    def fold(text: str | None) -> str | None:
        if text is None:
            return None
        folded = _unicodedata.normalize("NFKC", text).lower()
        return runs.sub(" ", folded).strip(" ")

    return fold


normal_form = _make_folder()
normal_form.__doc__ = "NFKC, full Unicode lower case, white-space runs collapsed to one space, trimmed."


def normalize_tag(tag: Column | str) -> Column:
    """Folded form of a raw tag, so spelling variants of one tag compare equal.

    ASCII text, most tags by far, is folded in the JVM. Spark has no Unicode
    normalisation function, so only the rest goes to an Arrow-batched pandas UDF.
    """
    fold, text = normal_form, _col(tag)
    is_ascii = text.rlike(r"^[\x00-\x7F]*\z")

    def fold_series(texts: pd.Series) -> pd.Series:
        return texts.map(fold, na_action="ignore")

    folded = F.trim(F.regexp_replace(F.lower(text), r"[\t-\r\x1C-\x1F ]+", " "))
    return F.when(is_ascii, folded).otherwise(F.pandas_udf(fold_series, "string")(F.when(~is_ascii, text)))


__all__ = [
    "GENRES_DELETE",
    "RELEASE_YEAR",
    "TAG_DELETE",
    "WS",
    "clean_genres",
    "clean_tag",
    "normal_form",
    "normalize_tag",
    "release_year",
]
