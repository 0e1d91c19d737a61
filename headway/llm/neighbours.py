"""Approximate nearest neighbours by cross-polytope hashing.

Each table rotates unit vectors by random signs and fast Hadamard transforms, three
times over, and files a vector under the signed axis nearest to it.  A query looks into the buckets of its
``probes`` nearest signed axes in every table; candidates are ranked by their
exact Euclidean distance on the original vectors.

Buckets are split into blocks of bounded size, on the side of the rows and of
the queries, so a crowded bucket is the work of many tasks; each block answers with at most ``k`` rows a query.
Queries that find fewer than ``k`` rows are compared with all rows, in blocks.

Vectors that are null, zero, or hold null or non-finite components take no part, nor do those whose
length differs from the most common one.  Equal distances go to the smaller id.
Where an id repeats, the pair of its rows that lie nearest counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.inputs import read

TABLES = 4
PROBES = 24
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 4_000
FOUND = "query_id long, vec_id long, score double"


def hadamard(x: np.ndarray) -> np.ndarray:
    """Normalized Walsh-Hadamard transform of each row; the width is a power of two."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The signed axes (2 * axis + 1 for a positive one) nearest to each rotated vector."""
    width = 1 << max(1, int(np.ceil(np.log2(max(2, vectors.shape[1])))))
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        x = hadamard(x * signs)
    both = np.stack([-x, x], axis=2).reshape(len(x), -1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _filed(probes: int, tables: int):
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                vectors = np.stack(b["vector"].to_numpy()).astype(float)
                for t in range(tables):
                    axes = nearest_axes(vectors, t, probes)
                    each = np.repeat(np.arange(len(b)), axes.shape[1])
                    yield pd.DataFrame({"slot": t * 65536 + axes.ravel(), "id": b["id"].to_numpy()[each], "vector": b["vector"].to_numpy()[each]})

    return file


def _closest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of each query, by exact distance."""
    out = []
    if len(queries) and len(rows):
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()).astype(float)
        repeated = len(np.unique(ids)) < len(ids)
        for q, v in zip(queries["id"], queries["vector"]):
            d = np.sqrt(((vectors - np.asarray(v, float)) ** 2).sum(axis=1))
            d[ids == q] = np.inf
            near = np.flatnonzero(d <= np.partition(d, k - 1)[k - 1]) if len(d) > k and not repeated else np.arange(len(d))
            near = near[np.lexsort((ids[near], d[near]))]
            if repeated:
                near = near[np.sort(np.unique(ids[near], return_index=True)[1])]
            out += [(q, ids[i], d[i]) for i in near[:k] if np.isfinite(d[i])]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def usable(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    """Rows (id, vector) that take part, with components as doubles."""
    v = F.col(vector).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    fit = rows.select(F.col(id_column).alias("id"), v.alias("vector")).where(
        F.col("vector").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
    )
    sizes = fit.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return fit.where(F.size("vector") == (sizes[0]["n"] if sizes else 0)).withColumn("vector", F.col("vector").cast("array<float>") if dict(rows.dtypes)[vector] == "array<float>" else F.col("vector"))


def nearest(rows: DataFrame, is_query: Column, k: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The k nearest other rows found for each query: query_id, rank, vec_id, score.

    ``rows`` has columns id and vector, as from ``usable``; ``is_query`` is a condition on id.
    """
    spark = rows.sparkSession
    kind = dict(rows.dtypes)["vector"]
    filed = f"slot int, id long, vector {kind}"
    queries = rows.where(is_query)
    index = rows.mapInPandas(_filed(1, tables), filed)
    probing = queries.mapInPandas(_filed(probes, tables), filed)

    # One entry a bucket: how many blocks its rows and its queries fill.
    blocks = (
        index.groupBy("slot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("row_blocks"))
        .join(probing.groupBy("slot").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks")), "slot")
    )
    sizes = blocks.collect()
    sides = lambda: F.broadcast(spark.createDataFrame(sizes, "slot int, row_blocks int, query_blocks int"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = probing.join(sides(), "slot").withColumn("q", own("query_blocks")).withColumn("r", every("row_blocks"))
    right = index.join(sides(), "slot").withColumn("r", own("row_blocks")).withColumn("q", every("query_blocks"))
    keys = ["slot", "q", "r"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(lambda q, r: _closest(q, r, k), FOUND)
    best = _best(found, k).checkpoint()

    full = best.groupBy("query_id").count().where(F.col("count") >= k)
    short = queries.join(full, F.col("id") == F.col("query_id"), "left_anti").select("id", "vector").checkpoint()
    n = short.count()
    if not n:
        return best
    rest = _by_scan(short.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(-(-n // BLOCK_QUERIES)))), rows, -(-n // BLOCK_QUERIES), k)
    return best.join(full, "query_id", "left_semi").unionByName(_best(rest, k))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_scan(queries: DataFrame, rows: DataFrame, parts: int, k: int) -> DataFrame:
    """Exact answers for queries by comparing each block of them with all rows."""
    out = None
    for p in range(parts):
        block = pd.DataFrame(queries.where(F.col("part") == p).select("id", "vector").collect(), columns=["id", "vector"])

        def scan(batches: Iterator[pd.DataFrame], block: pd.DataFrame = block) -> Iterator[pd.DataFrame]:
            for b in batches:
                yield _closest(block, b, k)

        found = rows.mapInPandas(scan, FOUND)
        out = found if out is None else out.unionByName(found)
    return out


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all embeddings."""
    rows = usable(read(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest(rows, F.col("id") % 100 == 0).select("query_id", "rank", "vec_id", "score")
