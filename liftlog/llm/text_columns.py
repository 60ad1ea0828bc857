"""Column expressions on whole texts, shared by the native operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: With the space, the characters that end a word.
SPACE_CONTROLS = "\t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was.

    ``lower`` does just that for pure ASCII, much faster than ``translate``.
    """
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for text without words.

    A word is a run of anything but spaces and the controls from tab to return.
    Turning those controls into spaces first lets the split avoid the slower
    pattern matching; the words come out the same.
    """
    for control in SPACE_CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def neighbours(values: Column, both) -> Column:
    """``both(a, b)`` for each two neighbours in the array ``values``."""
    n = F.greatest(F.size(values) - 1, F.lit(0))
    return F.zip_with(F.slice(values, F.lit(1), n), F.slice(values, F.lit(2), n), both)
