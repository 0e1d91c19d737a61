"""Reproducible shuffle into shards by a keyed permutation of row numbers.

Rows are numbered from 0 without a global sort: rows fall into hash blocks,
block sizes give each block its first number, and a window numbers the rows
inside a block.  A Feistel network over a grid of ``a * b`` cells, the least
such grid with ``a * b >= n``, permutes the numbers; a number that leaves the
range 0 to n-1 walks on along its cycle until it returns.  Shard and slot
follow from the permuted number by division, so shard sizes differ by one at
most and any row's place can be computed from its number alone.

Null texts count as empty.  Rows equal in every part are numbered in any order.
An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.inputs import read

ROUNDS = 6
BLOCKS = 4096


def _permuted(number: Column, n: int, seed: int) -> Column:
    """One pass of the network over the grid; a bijection of 0 to a*b-1."""
    a = math.isqrt(max(n - 1, 0)) + 1
    b = -(-n // a)
    rounds = F.array(*[F.lit(seed * 1000 + k).cast("long") for k in range(ROUNDS)])

    def step(at: Column, key: Column) -> Column:
        left, right = at["l"], at["r"]
        even = key % 2 == 0
        return F.struct(
            F.when(even, (left + F.pmod(F.xxhash64(right, key), F.lit(a))) % a).otherwise(left).alias("l"),
            F.when(even, right).otherwise((right + F.pmod(F.xxhash64(left, key), F.lit(b))) % b).alias("r"),
        )

    start = F.struct((number % a).cast("long").alias("l"), F.floor(number / a).cast("long").alias("r"))
    return F.aggregate(rounds, start, step, lambda at: at["r"] * a + at["l"])


def _longest_walk(spark: SparkSession, n: int, seed: int) -> int:
    """Passes after which every number of 0 to n-1 is back in range.

    Only the few cells beyond n (less than the square root of n) prolong a walk.
    """
    a = math.isqrt(max(n - 1, 0)) + 1
    outside = spark.range(n, a * -(-n // a)).select("id")
    steps = 1
    while outside.limit(1).count():
        steps += 1
        outside = outside.select(_permuted(F.col("id"), n, seed).alias("id")).where(F.col("id") >= n)
    return steps


def permute(spark: SparkSession, number: Column, n: int, seed: int = 1) -> Column:
    """Keyed permutation of the numbers 0 to n-1."""
    walk = F.sequence(F.lit(1), F.lit(_longest_walk(spark, n, seed)))
    return F.aggregate(
        walk, F.struct(number.cast("long").alias("x"), F.lit(False).alias("done")),
        lambda at, _: F.when(at["done"], at).otherwise(
            F.transform(F.array(_permuted(at["x"], n, seed)), lambda x: F.struct(x.alias("x"), (x < n).alias("done")))[0]
        ),
        lambda at: at["x"],
    )


def numbered(rows: DataFrame, keys: list[str], name: str = "row_number", blocks: int = BLOCKS) -> tuple[DataFrame, int]:
    """Number rows from 0 in an order that depends on their keys alone; also returns how many there are."""
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(*keys), F.lit(blocks)))
    sizes = blocked.groupBy("_block").agg(F.count("*").alias("n")).collect()  # one row a block
    first, total = {}, 0
    for block, n in sorted((r["_block"], r["n"]) for r in sizes):
        first[block], total = total, total + n
    starts = rows.sparkSession.createDataFrame(list(first.items()), "_block long, _first long")
    within = F.row_number().over(Window.partitionBy("_block").orderBy(*keys))
    out = blocked.withColumn("_row", within).join(F.broadcast(starts), "_block")
    return out.withColumn(name, F.col("_first") + F.col("_row") - 1).drop("_block", "_first", "_row"), total


def shard(docs: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Place, size and checksum of every row: id, size, text_crc32, shard, slot."""
    body = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(F.col(id_column).alias("id"), (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    rows, n = numbered(narrow, ["id", "size", "text_crc32"])
    placed = rows.withColumn("place", permute(docs.sparkSession, F.col("row_number"), max(n, 1), seed))
    return placed.select(
        F.col("id").alias(id_column), "size", "text_crc32",
        (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in 24 shards of equal row counts."""
    placed = shard(read(spark, folder, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
