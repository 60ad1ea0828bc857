"""Dealing rows to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` over all shuffle partitions of the session.

    The number is given because Spark otherwise merges partitions up to a size that they
    have in the shuffle. Lines of a training log are so alike that they take many times
    that room once a task holds them.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
