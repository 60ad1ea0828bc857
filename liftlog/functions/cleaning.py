"""Typing of dirty text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftlog.schemas import NULL_TOKENS


#: Decimal text, exponents and signed infinity or NaN; not the suffixed or hexadecimal
#: forms that a plain cast also takes.
NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\s*$"


def number_or_null(c: Column) -> Column:
    """Number text as a double; null for any other text."""
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def null_if_token(c: Column | str) -> Column:
    """The value, or null when it is exactly one of the missing-value tokens."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*NULL_TOKENS), c)


def parse_double_strict(c: Column | str, name: str) -> Column:
    """Decimal text as a double; null stays null, unparseable text fails the job.

    ``100`` and ``100.0`` give the same value. The check does not depend on the
    session's ANSI setting.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = number_or_null(c)
    # Looked at in this order, a text is parsed once.
    return F.coalesce(
        parsed, F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot parse {name} as a number: "), c)))
    )


def timestamp_or_null(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a zone-less timestamp; null for any other text."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), c.try_cast("timestamp_ntz"))


def parse_timestamp_strict(c: Column | str, name: str) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as a zone-less timestamp; other text fails the job.

    The layout is checked first, so a date without a time or an ISO ``T`` form is
    rejected rather than read leniently; no session time zone is involved.
    """
    c = F.col(c) if isinstance(c, str) else c
    parsed = timestamp_or_null(c)
    # Looked at in this order, a text is parsed once.
    return F.coalesce(
        parsed, F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot parse {name} as a timestamp: "), c)))
    )


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN turned into null, so sums and JSON skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def whole_number_from_text(c: Column | str, name: str = "total_reps") -> Column:
    """Saved reps text as a whole number, truncated toward zero.

    Null, missing-value tokens, NaN and non-numeric text give 0; exponent notation
    is allowed (``4e+01`` is 40). An infinite value fails the job.
    """
    c = F.col(c) if isinstance(c, str) else c
    value = number_or_null(c)
    return (
        F.when(
            F.abs(value) == F.lit(float("inf")),
            F.raise_error(F.concat(F.lit(f"infinite {name}: "), c)),
        )
        .when(value.isNull() | F.isnan(value), F.lit(0))
        .otherwise(value.cast("long"))
        .cast("long")
    )


def strip_unicode_space(c: Column | str) -> Column:
    """Text without leading and trailing white space of any kind.

    Unicode spaces, tabs, newlines and no-break spaces are stripped; inner text is
    unchanged and a blank value becomes the empty string. ``trim`` only removes
    ASCII spaces, so a Unicode-aware pattern is used instead.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def duration_minutes(c: Column | str) -> Column:
    """Session length text such as ``1h 5m`` or ``48m`` in minutes; null when absent or unreadable."""
    c = F.col(c) if isinstance(c, str) else c
    pattern = r"^\s*(?:(\d+)h)?\s*(?:(\d+)m)?\s*$"
    hours = F.regexp_extract(c, pattern, 1)
    minutes = F.regexp_extract(c, pattern, 2)
    readable = c.rlike(pattern) & ((hours != "") | (minutes != ""))
    total = F.coalesce(F.nullif(hours, F.lit("")).cast("long"), F.lit(0)) * 60 + F.coalesce(
        F.nullif(minutes, F.lit("")).cast("long"), F.lit(0)
    )
    return F.when(readable, total)
