"""A table stored as changes: its state before every batch, batches that run again, and how much is written."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import functions as F

from headway.storage import ChangingTable


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_state_before_every_batch(spark, tmp_path):
    rnd = random.Random(3)
    state = {None: "none", **{i: f"first {i}" for i in range(50)}}
    initial = spark.createDataFrame(list(state.items()), "id long, value string")
    table = ChangingTable(str(tmp_path), "t", "id", initial, most_changes=3)
    states = [dict(state)]
    for batch in range(8):
        changed = {i: f"{batch} {i}" for i in rnd.sample(range(60), 3)} | ({None: str(batch)} if batch % 3 == 0 else {})
        for _ in range(1 + (batch == 4)):  # the fifth batch runs twice
            table.write(spark.createDataFrame(list(changed.items()), "id long, value string"), batch)
        states.append(states[-1] | changed)
    for batch, expected in enumerate(states):
        assert rows(table.read(batch)) == sorted(expected.items(), key=str)
    some = spark.createDataFrame([(1,), (None,), (99,)], "id long")
    assert rows(table.read(keys=some)) == sorted(((k, states[-1][k]) for k in (1, None)), key=str)


def test_bytes_follow_the_changes(spark, tmp_path):
    initial = spark.range(200_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("value"))
    table = ChangingTable(str(tmp_path), "t", "id", initial)
    for batch in range(5):
        table.write(spark.createDataFrame([(batch, "new")], "id long, value string"), batch)
    size = lambda name: sum(f.stat().st_size for f in Path(tmp_path, name).rglob("*.parquet"))
    assert [p.name for p in Path(tmp_path, "t").iterdir()] == ["batch=000000000000"]
    assert size("t_changes") < size("t") / 100
    assert table.read().filter("value = 'new'").count() == 5 and table.read().count() == 200_000


def test_no_batch_leaves_the_table_as_it_was(spark, tmp_path):
    initial = spark.createDataFrame([(1, "a"), (1, "b")], "id long, value string")
    assert rows(ChangingTable(str(tmp_path), "t", "id", initial).read()) == [(1, "a"), (1, "b")]
