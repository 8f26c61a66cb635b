"""Column helpers shared by the corpus operators: words, counts and local names for values."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, which alone separates words.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also when ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The text's words, split at ASCII white space; an empty array for NULL and blank texts."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of words as a long; 0 for NULL."""
    return F.size(words(text)).cast("long")
