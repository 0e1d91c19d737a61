"""Ordered windows per key that stay balanced when one key is hot.

A window partitioned by vehicle puts all of a vehicle's rows in one task.
When one vehicle holds a large share of the rows, these helpers split each
key into buckets of about ``target_rows`` consecutive rows (by a timestamp
that leads the order), run the windows inside (key, bucket), and carry what
crosses a bucket edge through a small table:

* the ``k`` values preceding each bucket (a "halo"), for lags and sliding
  windows over the last few rows;
* the number of rows, and a running aggregate, of all earlier buckets.

Buckets are cut by row counts: rows are counted per key and hour, and an
hour belongs to the bucket in which its first row falls.  A stray early
timestamp or a burst therefore moves no other rows together.  A quiet key
stays in one bucket and a hot key spreads over many tasks.  Results are
exactly those of the plain per-key window, rows with a null key included:
joins go by the key wrapped in a struct, in which null equals null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

DEFAULT_TARGET_ROWS = 1_000_000
HOUR = 3_600_000_000  # microseconds


def _hour(df: DataFrame, col: str) -> Column:
    """The hour of a timestamp (of a number: spans of equal width); null sorts first, as in windows."""
    value = F.unix_micros(F.col(col)) if isinstance(df.schema[col].dataType, TimestampType) else F.col(col).cast("long")
    return F.coalesce(F.floor(value / F.lit(HOUR)), F.lit(-(2**62))).cast("long")


def with_buckets(df: DataFrame, key: str, ts: str, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``_key`` (the key in a struct) and ``_bucket``: consecutive hours of a key, about ``target_rows`` rows each."""
    cells = df.withColumn("_key", F.struct(F.col(key).alias("k"))).withColumn("_hour", _hour(df, ts))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    buckets = cells.groupBy("_key", "_hour").agg(F.count(F.lit(1)).alias("_n")).select(
        "_key", "_hour", F.floor(F.coalesce(F.sum("_n").over(earlier), F.lit(0)) / F.lit(target_rows)).alias("_bucket")
    )
    return cells.join(buckets, ["_key", "_hour"]).drop("_hour")


def preceding_values(df: DataFrame, key: str, ts: str, order: list[str], value: Column | str, k: int,
                     target_rows: int = DEFAULT_TARGET_ROWS, with_position: bool = False) -> DataFrame:
    """Add ``_prev``: the ``k`` values preceding each row in (key, order) order, oldest first.

    ``order`` must start with ``ts``.  Rows of a bucket see the bucket's
    earlier rows directly and the rows before the bucket through its halo:
    the last ``k`` rows of earlier buckets, read off a small table of each
    bucket's first row and last ``k`` rows.  With ``with_position`` also add
    ``_pos``, the 1-based position of the row within its key.
    """
    v = F.col(value) if isinstance(value, str) else value
    # Values are wrapped so that collect_list keeps nulls in place.
    b = with_buckets(df.withColumn("_v", F.struct(v.alias("x"))), key, ts, target_rows)
    inner = Window.partitionBy("_key", "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(inner)).withColumn(
        "_cnt", F.count(F.lit(1)).over(Window.partitionBy("_key", "_bucket"))
    )
    edges = b.filter((F.col("_rn") == 1) | (F.col("_rn") > F.col("_cnt") - k)).select(
        "_key", "_bucket", "_rn", "_cnt", *order, "_v"
    )
    along = Window.partitionBy("_key").orderBy("_bucket", *order)
    halo = edges.select(
        "_key", "_bucket", "_rn",
        F.collect_list("_v").over(along.rowsBetween(-k, -1)).alias("_halo"),
        F.coalesce(
            F.sum(F.when(F.col("_rn") == 1, F.col("_cnt")).otherwise(0)).over(along.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_before"),
    ).filter(F.col("_rn") == 1).drop("_rn")
    within = F.collect_list("_v").over(inner.rowsBetween(-k, -1))
    joined = b.join(halo, ["_key", "_bucket"]).withColumn("_in", within)
    both = F.concat(F.col("_halo"), F.col("_in"))
    prev = F.slice(both, F.greatest(F.size(both) - k + 1, F.lit(1)), k)
    out = joined.withColumn("_prev", F.transform(prev, lambda e: e["x"]))
    if with_position:
        out = out.withColumn("_pos", F.col("_before") + F.col("_rn"))
    return out.drop("_v", "_rn", "_cnt", "_halo", "_in", "_bucket", "_before", "_key")


def running_position(df: DataFrame, key: str, ts: str, order: list[str],
                     target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``_pos``: 1-based position of each row in (key, order) order."""
    b = with_buckets(df, key, ts, target_rows)
    inner = Window.partitionBy("_key", "_bucket").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(inner))
    sizes = b.groupBy("_key", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.withColumn(
        "_before",
        F.coalesce(F.sum("_n").over(Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_key", "_bucket", "_before")
    return b.join(before, ["_key", "_bucket"]).withColumn("_pos", F.col("_before") + F.col("_rn")).drop(
        "_rn", "_before", "_bucket", "_key"
    )


def running_max_before(df: DataFrame, key: str, ts: str, order: list[str], value: Column | str,
                       target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``_max_before``: the largest value over all earlier rows of the key (null if none)."""
    v = F.col(value) if isinstance(value, str) else value
    b = with_buckets(df.withColumn("_v", v), key, ts, target_rows)
    inner = Window.partitionBy("_key", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max("_v").over(inner))
    per = b.groupBy("_key", "_bucket").agg(F.max("_v").alias("_m"))
    earlier = per.withColumn(
        "_earlier", F.max("_m").over(Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_key", "_bucket", "_earlier")
    out = b.join(earlier, ["_key", "_bucket"])
    return out.withColumn(
        "_max_before",
        F.when(F.col("_in").isNull(), F.col("_earlier"))
        .when(F.col("_earlier").isNull(), F.col("_in"))
        .otherwise(F.greatest("_in", "_earlier")),
    ).drop("_v", "_in", "_earlier", "_bucket", "_key")
