"""Keep an expensive expression from being copied into every reader of it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluated_once(c: Column) -> Column:
    """The same value, computed once per row however many columns read it.

    The optimizer merges projections and substitutes an aliased expression
    into each expression that refers to it, so one parse of an XML body read
    by five status tests would run five times.  Passing the value through a
    generator (a one-element explode) gives later projections a plain
    column to refer to.  Use it in ``select`` as a generator column.
    """
    return F.explode(F.array(c))


def with_value(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it, also for each element of an array."""
    return F.get(F.transform(F.array(c), use), F.lit(0))
