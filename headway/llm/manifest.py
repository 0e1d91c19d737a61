"""A Merkle tree over a table: one digest that stands for all rows, and a proof for each.

Rows are leaves of one tree per group, in the order of their ids; the group trees' tops are the leaves of a last
tree, whose top is the root.  Every two neighbours have the digest of both as their parent, a last single one
the digest of itself.

Trees are cut into blocks of 4096 aligned leaves, so a task builds a block whatever the size of its group, and
the tops of the blocks are the leaves of the next blocks.  A changed row makes a new version of the tree that
shares every node but the row's ancestors: these are copied within its block, then on through the blocks above.

Null fields count as such; null groups come first.  Rows with equal ids are put in the order of their digests.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.inputs import read
from headway.session import scratch_folder

HEIGHT = 12  # levels of a block above its leaves
NODE = "tree string, place long, n long, digest string"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*fields: Column) -> Column:
    """Digest of a row's fields, each written with its length, so that no two rows are written alike."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Block:
    """Digests over a run of neighbouring leaves, level by level; versions copy only what a change touches."""

    def __init__(self, leaves: list[str], leaves_in_tree: int, height: int) -> None:
        self.levels = [leaves]
        while len(self.levels) <= height if leaves_in_tree > 1 << height else len(self.levels[-1]) > 1:
            below = self.levels[-1]
            self.levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> list[str]:
        """What stands beside the leaf's ancestors: a mark for its side, and its digest if there is any."""
        out = []
        for nodes in self.levels[:-1]:
            out.append("<" + nodes[leaf - 1] if leaf % 2 else ">" + "".join(nodes[leaf + 1 : leaf + 2]))
            leaf //= 2
        return out


def copied(digest: str, siblings: list[str]) -> list[str]:
    """The nodes that a version with this leaf has of its own, from the leaf to the root."""
    out = [digest]
    for s in siblings:
        out.append(_digest(s[1:] + out[-1] if s[0] == "<" else out[-1] + s[1:]))
    return out


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write to the shared checkpoint folder and read from there."""
    path = scratch_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """Number the rows of each tree from 0, in order; also how many each has."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = _stored(ordered.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_at", 33))
    # A row for each tree in each range of rows: a tree's rows are consecutive within a range.
    parts = rows.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = "coalesce(sum(_n) over (partition by tree order by _part rows between unbounded preceding and 1 preceding), 0)"
    parts = parts.select("tree", "_part", (F.expr(before) - F.col("_first")).alias("_shift"), F.expr("sum(_n) over (partition by tree)").alias("n"))
    return rows.join(parts, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _raised(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The given nodes and those that top their blocks, level by level, and the one that tops each tree."""

    def topped(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows, n = rows.sort_values("place"), int(rows["n"].iloc[0])
        return pd.DataFrame({"tree": key[0], "place": key[1], "n": -(-n // (1 << height)), "digest": Block(rows["digest"].tolist(), n, height).top}, index=[0])

    levels = [nodes]
    while True:
        blocks = levels[-1].select("tree", "place", "n", "digest").groupBy("tree", F.shiftright("place", height).alias("block"))
        tops = _stored(blocks.applyInPandas(topped, NODE), "blocks")
        if (tops.agg(F.max("n")).first()[0] or 0) <= 1:
            return levels, tops
        levels.append(tops)


def _with_siblings(nodes: DataFrame, above: DataFrame, tops: list[str], height: int) -> DataFrame:
    """The nodes (tree, place, n, digest, ...) with the siblings of all their ancestors; ``above`` has those of each block's top.

    Nodes also take over the columns ``tops``, which name what stands over the whole tree.
    """
    schema = nodes.select("*", F.array(F.lit("")).alias("siblings"), *[F.lit("").alias(c) for c in tops]).schema

    def extended(rows: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place").drop(columns="block")
        block, rest = Block(rows["digest"].tolist(), int(rows["n"].iloc[0]), height), list(top["siblings"].iloc[0])
        return rows.assign(siblings=[block.siblings(i) + rest for i in range(len(rows))], **{c: top[c].iloc[0] for c in tops})

    blocks = nodes.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block")
    over = above.select("tree", F.col("place").alias("block"), "siblings", *tops).groupBy("tree", "block")
    return blocks.cogroup(over).applyInPandas(extended, schema)


def _lowered(levels: list[DataFrame], above: DataFrame, tops: list[str], height: int) -> DataFrame:
    """The lowest level's nodes with all their siblings."""
    for nodes in reversed(levels):
        above = _with_siblings(nodes, above, tops, height)
    return above


def merkle_tree(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Tree over rows (id, group, leaf, changed), where ``changed`` is the leaf of an altered row, or null.

    Returns id, group, leaf, the top of its group, the root, the siblings up to the root (each after ``<`` or ``>``
    for its side), and the nodes that the row's own version has, from its leaf to its root.
    """
    # Groups as text that sorts nulls first.
    leaves = _stored(rows.select("id", "group", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree"), F.col("leaf").alias("digest"), "changed"), "leaves")
    levels, tops = _raised(_placed(leaves, "id", "digest"), height)
    group_levels, root = _raised(_placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "name"), height)
    groups = _lowered(group_levels, root.withColumn("siblings", F.array().cast("array<string>")), [], height)
    top = root.first()
    above = groups.select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings",
        F.col("digest").alias("subroot"), F.lit(top and top["digest"]).cast("string").alias("root"),
    )

    @F.pandas_udf("array<string>")
    def version(digest: pd.Series, siblings: pd.Series) -> pd.Series:
        return pd.Series([copied(d, s) for d, s in zip(digest, siblings)], dtype=object)

    return _lowered(levels, above, ["subroot", "root"], height).select(
        "id", "group", F.col("digest").alias("leaf"), "subroot", "root", "siblings", version(F.coalesce("changed", "digest"), "siblings").alias("version")
    )


def manifest(docs: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Digests and proofs of documents, and a tamper test: a seventh gets a wrong length, which its version's root shows."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.crc32(fields[0].cast("string")) % 7 == 0
    wrong = row_digest(*fields[:3], fields[3] + 1, fields[4])
    rows = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("group"), row_digest(*fields).alias("leaf"), F.when(tampered, wrong).alias("changed")
    )
    proof = F.sha2(F.array_join(F.transform("siblings", lambda s: F.substring(s, 2, 64)), ""), 256)
    folded = F.element_at("version", -1)
    return merkle_tree(rows, height).select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", proof.alias("proof_sha256"), folded.alias("folded_root"), (folded == F.col("root")).alias("verified"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and proofs of all documents."""
    return manifest(read(spark, folder, "documents"))
