"""Split-by-range windows equal plain per-key windows, whatever the bucket size.

Rows are made up: one hot key with most rows and one far-off early time, a few
quiet keys, a null key, repeated timestamps and null values.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from headway.operators import ordered


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    data = []
    rid = 0
    for key, n in [("hot", 400), ("a", 7), ("b", 1), ("c", 30), (None, 25)]:
        t = 0
        for _ in range(n):
            t += rnd.choice([0, 1, 5, 60, 3600])
            rid += 1
            v = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
            data.append((key, base + dt.timedelta(seconds=t), rid, v))
    data.append(("hot", dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc), rid + 1, 9))
    return spark.createDataFrame(data, "k string, ts timestamp, id long, v long")


@pytest.mark.parametrize("target", [1, 3, 50, 1_000_000])
def test_preceding_values_and_position(rows, target):
    w = Window.partitionBy("k").orderBy("ts", "id")
    plain = rows.select(
        "id",
        F.transform(F.collect_list(F.struct("v")).over(w.rowsBetween(-4, -1)), lambda e: e["v"]).alias("prev"),
        F.row_number().over(w).alias("pos"),
    )
    got = ordered.preceding_values(rows, "k", "ts", ["ts", "id"], "v", 4, target, with_position=True)
    a = {r.id: (r.prev, r.pos) for r in plain.collect()}
    b = {r.id: (r._prev, r._pos) for r in got.collect()}
    assert a == b


@pytest.mark.parametrize("target", [1, 3, 50, 1_000_000])
def test_running_max_before(rows, target):
    w = Window.partitionBy("k").orderBy("ts", "id").rowsBetween(Window.unboundedPreceding, -1)
    plain = {r.id: r.m for r in rows.select("id", F.max("v").over(w).alias("m")).collect()}
    got = {r.id: r._max_before for r in ordered.running_max_before(rows, "k", "ts", ["ts", "id"], "v", target).collect()}
    assert plain == got


def test_one_early_time_leaves_buckets_even(rows):
    """Hours, not equal spans, make the buckets: the far-off time takes no rows along."""
    hot = ordered.with_buckets(rows, "k", "ts", 50).filter("k = 'hot'").groupBy("_bucket").count().collect()
    assert len(hot) >= 6
    assert max(r["count"] for r in hot) < 100
