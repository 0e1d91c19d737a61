"""Identifier clean-up for route, vehicle and trip texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS_EDGES = r"^\s+|\s+$"


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _WS_EDGES, "")


def all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"^[0-9]+\z")


def normalize_id(c: Column | str) -> Column:
    """Trimmed id; all-digit text loses leading zeros; empty text is null.

    The services pad some numbers ('020') and the live tables store them
    unpadded ('20'), so every comparison of ids goes through this form.
    """
    return normalize_trimmed(trimmed(c))


def normalize_trimmed(t: Column) -> Column:
    """:func:`normalize_id` of a text that is trimmed already."""
    return (
        F.when(t == "", F.lit(None).cast("string"))
        .when(all_digits(t), F.regexp_replace(t, "^0+(?=.)", ""))
        .otherwise(t)
    )


def numeric_id(c: Column | str, dtype: str = "bigint") -> Column:
    """The text as an integer when it is all digits after trimming, else null."""
    t = trimmed(c)
    return F.when(all_digits(t), t.try_cast(dtype))
