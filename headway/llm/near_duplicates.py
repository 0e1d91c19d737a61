"""Near-duplicate texts by SetSketch registers.

A text's set holds its distinct shingles of five words.  Each register keeps the least of many
exponential hashes of the set, on a logarithmic scale: sketches of parts merge by taking the
larger register, and two sets agree in a register about as often as their Jaccard similarity.

1. Texts of equal sets fall together at once; one stands for all.
2. Bands of registers file each set; sets that share a band form candidate clusters.
3. Within a cluster, a pair's similarity is estimated jointly from the registers that are
   equal, larger and smaller, by maximum likelihood given both sizes.
4. Pairs that may reach the limit are verified on the full sets.  A search along verified links
   compares a text only with those not reached yet, and gives one component for each, not pairs.

Clusters are cut into blocks of bounded size, and each pair of blocks is a task of its own.
At a similarity of 0.85, a pair shares no band in about 1 of 100,000 cases; above it, fewer.

Null and empty texts have an empty set and are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.components import components
from headway.llm.inputs import read

SHINGLE = 5
LIMIT = 85  # percent
BANDS, ROWS = 24, 6
BASE = 1.001
BLOCK_SHINGLES = 2_000_000
MARGIN = 0.15

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; a text of fewer words is one shingle."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").encode().lower().split()  # bytes: only A to Z change case
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    n = len(words) - size + 1
    mixed = np.full(n, size, np.uint64)
    for k in range(size):
        mixed = _mix(mixed + ids[k : k + n])
    return np.unique(mixed)


def registers(hashes: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set: the least exponential hash on a logarithmic scale."""
    least = np.full(len(_MULTIPLIERS), np.iinfo(np.uint64).max)
    for k in range(0, len(hashes), 256):
        np.minimum(least, (hashes[k : k + 256, None] * _MULTIPLIERS).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64)
    return np.floor(1 - np.log(exponential) / np.log(BASE)).astype(np.int32)


def may_reach(registers_: np.ndarray, others: np.ndarray, n: int, sizes: np.ndarray, limit: float) -> np.ndarray:
    """Whether the likeliest similarity of a set with each of ``others`` is at least ``limit``.

    The likelihood is concave in the similarity, so its slope at the limit tells on which side the maximum lies.
    """
    larger = (registers_ > others).sum(axis=1)
    smaller = (registers_ < others).sum(axis=1)
    equal = others.shape[1] - larger - smaller
    u, v = n / (n + sizes), sizes / (n + sizes)
    only_u, only_v = np.maximum(u - v * limit, 1e-9), np.maximum(v - u * limit, 1e-9)
    return equal / limit >= larger * v / only_u + smaller * u / only_v


def linked(ids: np.ndarray, sets: list[np.ndarray], limit: int = LIMIT) -> list[tuple[int, int]]:
    """(id, least id reachable) over links of at least ``limit`` percent."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    codes = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    member = np.zeros(max(c.max() for c in codes) + 1, bool)
    rest, out = np.argsort(ids), []
    while len(rest):
        seed, rest = rest[0], rest[1:]
        queue = [seed]
        while queue and len(rest):
            at = queue.pop()
            n = sizes[at]
            near = np.flatnonzero((100 * np.minimum(n, sizes[rest]) >= limit * np.maximum(n, sizes[rest])))
            near = near[may_reach(sketches[at], sketches[rest[near]], n, sizes[rest[near]], limit / 100 - MARGIN)]
            if not len(near):
                continue
            member[codes[at]] = True
            theirs = sizes[rest[near]]
            common = np.add.reduceat(member[np.concatenate([codes[i] for i in rest[near]])], np.cumsum(theirs) - theirs, dtype=np.int64)
            member[codes[at]] = False
            reached = near[100 * common >= limit * (n + theirs - common)]
            found = rest[reached]
            queue += found.tolist()
            out += [(ids[i], ids[seed]) for i in found]
            rest = np.delete(rest, reached)
    return out


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for b in batches:
        rows = []
        for i, text in zip(b["id"], b["text"]):
            s = shingles(text)
            if len(s):
                bands = registers(s).reshape(BANDS, ROWS)
                keys = [int.from_bytes(hashlib.blake2b(bytes([k]) + row.tobytes(), digest_size=8).digest(), "little", signed=True) for k, row in enumerate(bands)]
                rows.append((i, len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), keys))
            else:
                rows.append((i, 0, None, None))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "digest", "bands"])


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", limit: int = LIMIT) -> DataFrame:
    """One row per text: id, n_shingles, component_id (least id reachable) and kept (it is that id).

    Texts that share an id are taken for one node: their groups run together.
    """
    narrow = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = narrow.mapInPandas(_sketched, "id long, n_shingles long, digest binary, bands array<long>").checkpoint()
    sets = sketched.where("digest is not null and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    ).checkpoint()

    filed = sets.select("id", F.explode("bands").alias("band"))
    shared = filed.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    clusters = components(filed.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    sized = clusters.withColumnRenamed("node", "id").join(sets.select("id", "n_shingles"), "id").checkpoint()

    # A cluster of n blocks has a task for each pair of blocks; nearly all clusters have one block.
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    tasks = (
        sized.join(blocks, "component").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where((F.col("blocks") == 1) | (F.col("own") != F.col("other")))
        .select("id", "component", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = linked(group["id"].to_numpy(), [shingles(t) for t in group["text"]], limit)
        return pd.DataFrame(found, columns=["a", "b"])

    one_each = narrow.where("id is not null")
    links = tasks.join(one_each, "id").groupBy("component", "x", "y").applyInPandas(compare, "a long, b long")
    found = components(links).select(F.col("node").alias("id"), "component")
    named = sets.select("id", "digest").join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return sketched.select("id", "n_shingles", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"),
    )


def keep_one_each(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose text stands for its group; all columns stay as they are.

    Rows without an id stay.  Where ids repeat, rows are told apart by a number in the order of the ids.
    """
    has_id = F.col(id_column).isNotNull()
    if docs.where(has_id).groupBy(id_column).count().where("count > 1").limit(1).count():
        once = docs.where(has_id).dropDuplicates([id_column, text]).orderBy(id_column, text)
        numbered = once.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
        return _without_copies(numbered, "_row", text).drop("_row").unionByName(docs.where(~has_id))
    return _without_copies(docs, id_column, text)


def _without_copies(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    copies = near_duplicates(docs, id_column, text).where(~F.col("kept")).select(F.col(id_column).alias("_id")).distinct().checkpoint()
    return docs.join(copies, docs[id_column] == copies["_id"], "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read(spark, folder, "documents"))
