"""Tables as JSON arrays of records, the form a prompt embeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stringify_dates(df: DataFrame) -> DataFrame:
    """Every date or timestamp column as text (``YYYY-MM-DD`` for dates)."""
    return df.withColumns(
        {
            f.name: F.col(f.name).cast("string")
            for f in df.schema.fields
            if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
        }
    )


def json_safe(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Record fields ready for JSON: dates as text, NaN as null."""
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        c = F.col(name)
        if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            c = c.cast("string")
        elif isinstance(dtype, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(name))
    return out


def order_key(keys: Sequence[Column]) -> Column:
    """One text value that sorts like the tuple of ``keys`` (ascending, nulls last).

    Keys must be dates or text. Each becomes a flag (``0`` present, ``1`` null)
    plus its text, with NUL escaped as NUL + U+0001, and components are joined by
    two NULs, so comparing the texts compares the components in order, a shorter
    value before any longer one that extends it. Comparing one string is much
    cheaper than comparing a struct of keys.
    """
    parts = []
    for key in keys:
        text = F.replace(key.cast("string"), F.lit("\u0000"), F.lit("\u0000\u0001"))
        parts.append(F.coalesce(F.concat(F.lit("0"), text), F.lit("1")))
    return F.concat_ws("\u0000\u0000", *parts)


def sorted_record_list(record: Column, order_keys: Sequence[Column]) -> Column:
    """Aggregate: the group's records as an array in ascending key order, nulls last.

    Records are collected with their ``order_key`` text, sorted on it with
    ``array_sort`` and the key is dropped again.
    """
    entry = F.struct(order_key(order_keys).alias("k"), record.alias("r"))
    return F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["r"])


def records_json(records: Column) -> Column:
    """A JSON array of records, keeping null fields as JSON null."""
    return F.to_json(records, {"ignoreNullFields": "false"})
