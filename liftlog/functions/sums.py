"""Sums of doubles that don't depend on the order of the rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Holds every digit of a double from 0.1 to 10^19, and smaller ones to 18 places.
DIGITS = "decimal(38,18)"


def exact_sum(column: str) -> Column:
    """Aggregate: the sum of a double column, added up in decimals; null without values.

    Rows can arrive in any order and the result is the same to the last bit. Values too
    large for that (or infinite) make it a plain sum.
    """
    values = F.col(column)
    digits = values.try_cast(DIGITS)
    total = F.try_sum(digits).cast("double")
    return F.coalesce(F.when(F.count(values) == F.count(digits), total), F.sum(values))
