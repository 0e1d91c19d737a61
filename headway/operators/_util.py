"""Small helpers shared by operators."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that an operator broadcasts after counting it.
BROADCAST_ROW_LIMIT = 2_000_000


def small_side(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``row_limit`` rows.

    Used for registry-sized inputs (one row per feed).  The count is an
    action on that small input; a larger one falls back to a shuffle join.
    """
    if df.limit(row_limit + 1).count() <= row_limit:
        return F.broadcast(df)
    return df


def is_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``row_limit`` rows (one small counting job)."""
    return df.limit(row_limit + 1).count() <= row_limit


def ship_by_value(module: ModuleType) -> None:
    """Send a kernel module's code with each task instead of importing it there."""
    cloudpickle.register_pickle_by_value(module)
