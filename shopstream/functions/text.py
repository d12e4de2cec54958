"""Keyword matching for the sale search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_words(keyword: str | None) -> list[str]:
    """The whitespace-separated words of a search keyword (none for a blank one)."""
    return (keyword or "").split()


def contains_all_words(text: Column, keyword: str | None) -> Column:
    """True when lower-cased ``text`` contains every word of the lower-cased keyword.

    Each word is a plain substring test, so the check stays a JVM string
    predicate. A blank keyword matches every row, a null text none.
    """
    words = keyword_words(keyword)
    if not words:
        return F.lit(True)
    lowered = F.lower(text)
    tests = [lowered.contains(F.lower(F.lit(w))) for w in words]
    return F.coalesce(reduce(lambda a, b: a & b, tests), F.lit(False))
