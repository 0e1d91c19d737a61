"""Best-fit packing of token sequences: large items are matched, small ones fill the gaps.

Texts are tokenized, closed with an end token, and cut only where they exceed the
capacity.  Which lengths share a sequence depends on lengths alone, so packing
works on the histogram of lengths, which has at most as many entries as the
capacity, however many pieces there are:

* Pieces above one third of the capacity fit at most twice in a sequence.  From the longest on, each
  takes the longest partner that still fits.
* Smaller pieces then go, longest first, into the smallest gap that holds them;
  only when none does, a new sequence opens.

The outcome is a list of layouts (lengths of a sequence, and how many sequences
have them).  Pieces are numbered within their length, which gives each its sequence
and offset by a join with the layouts.

Null and empty texts hold the end token alone.  An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.inputs import read, tokenizer_file

CAPACITY = 4096
END = 1
CACHED_WORDS = 1_000_000
LONG_WORD = 64
BLOCKS = 1024
_PLAIN = re.compile(r"([A-Za-z]+)([!-&(-/:-@\[-`{-~]*)")  # punctuation but the apostrophe


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(path)
    t.encode_special_tokens = True
    t.no_padding()
    t.no_truncation()
    return t


@functools.lru_cache(maxsize=1)
def _known(path: str) -> dict[str, bytes]:
    """Ids of the words this Python process has met; emptied when it grows too large."""
    return {}


def _encode_words(words: set[str], known: dict[str, bytes], path: str) -> None:
    """Add the ids of ``words`` to ``known``.

    Most words are ASCII letters with or without punctuation behind.  The tokenizer lower-cases such letters and
    cuts them off as a unit, so its merge model alone encodes them, once for all punctuation that follows.
    """
    tokenizer = _tokenizer(path)
    model = tokenizer.model
    plain, other = [], set()
    for word in words:
        if m := _PLAIN.fullmatch(word):
            plain.append((word, m[1].lower(), m[2]))
            other.add(m[2])
        else:
            other.add(word)
    whole = list(other.difference(known))
    for k in range(0, len(whole), 50_000):
        part = whole[k : k + 50_000]
        for word, e in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
            known[word] = struct.pack(f"<{len(e.ids)}I", *e.ids)
    for word, letters, end in plain:
        ids = known.get(letters)
        if ids is None:
            found = [t.id for t in model.tokenize(letters)]
            ids = known[letters] = struct.pack(f"<{len(found)}I", *found)
        known[word] = ids + known[end]


def encode_texts(texts, path: str) -> Iterator[bytes]:
    """Token ids of each text as little-endian 32-bit integers.

    This tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in a row, and each distinct word is encoded once.
    Long words, such as whole texts of scripts without spaces, are forgotten after the batch.
    """
    known = _known(path)
    if len(known) > CACHED_WORDS:
        known.clear()
    split = [(t or "").replace("\n", " ").split(" ") for t in texts]
    new = {w for ws in split for w in ws}.difference(known)
    long = {w for w in new if len(w) > LONG_WORD}
    _encode_words(new - long, known, path)
    once: dict[str, bytes] = {}
    _encode_words(long, once, path)
    ids = (lambda w: once[w] if w in once else known[w]) if once else known.__getitem__
    for words in split:
        yield b"".join(map(ids, words))


PIECE = "id {id}, piece int, start long, length long, ids_crc32 long"


def pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of every text: id, piece, start, length, ids_crc32."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for i, ids in zip(b["id"], encode_texts(b["text"], tokenizer)):
                ids += struct.pack("<I", END)
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((i, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    narrow = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    return narrow.mapInPandas(cut, PIECE.format(id=narrow.schema["id"].dataType.simpleString()))


def layouts(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """How many sequences hold which lengths, for a histogram of piece lengths."""
    left = {n: c for n, c in counts.items() if c}
    large = sorted(n for n in left if 3 * n > capacity)
    open_: dict[int, list[tuple[int, list[int]]]] = {}  # by free space
    while large:
        n = large[-1]
        fit = bisect_left(large, capacity - n + 1) - 1
        if fit < 0:
            times, lengths = left[n], [n]
        else:
            m = large[fit]
            times, lengths = (left[n] // 2, [n, n]) if m == n else (min(left[n], left[m]), [n, m])
            if not times:  # the one left over of a length that pairs with itself
                times, lengths = (1, [n]) if fit == 0 else (1, [n, large[fit - 1]])
        open_.setdefault(capacity - sum(lengths), []).append((times, lengths))
        for x in lengths:
            left[x] -= times
        large = [x for x in large if left[x]]
    gaps = sorted(open_)
    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(gaps, n)
            if at == len(gaps):
                each = min(capacity // n, left[n])
                times, lengths, free = left[n] // each, [], capacity
            else:
                free = gaps[at]
                times, lengths = open_[free].pop()
                if not open_[free]:
                    del open_[free], gaps[at]
                each = min(free // n, left[n])
                used = min(times, left[n] // each)
                if used < times:
                    _put(open_, gaps, free, (times - used, lengths))
                times = used
            _put(open_, gaps, free - each * n, (times, lengths + [n] * each))
            left[n] -= times * each
    return [x for rows in open_.values() for x in rows]


def _put(open_: dict, gaps: list[int], free: int, layout: tuple[int, list[int]]) -> None:
    if free not in open_:
        open_[free] = []
        insort(gaps, free)
    open_[free].append(layout)


def pack(parts: DataFrame, capacity: int = CAPACITY, blocks: int = BLOCKS) -> DataFrame:
    """Add sequence_id and offset to token pieces.

    ``parts`` is read twice, so it should come from storage.  Pieces of one length are numbered block by
    block, which splits a frequent length over many tasks.
    """
    spark = parts.sparkSession
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows, sequence, taken = [], 0, dict.fromkeys(counts, 0)
    for times, lengths in layouts(counts, capacity):
        offset = 0
        for n in lengths:
            rows.append((n, taken[n], taken[n] + times, sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    slots = spark.createDataFrame(rows, "length long, first long, end long, sequence long, offset long")

    keys = ["id", "piece", "ids_crc32"]
    blocked = parts.withColumn("block", F.pmod(F.xxhash64(*keys), F.lit(blocks)))
    sizes = blocked.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block")) - F.col("n")
    starts = sizes.select("length", "block", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "block").orderBy(*keys)) - 1
    ranked = blocked.withColumn("within", within).join(starts, ["length", "block"]).withColumn("rank", F.col("within") + F.col("before"))
    # A length has few slot ranges: the right one is the last that starts at or before the rank.
    ranges = slots.groupBy("length").agg(F.array_sort(F.collect_list(F.struct("first", "end", "sequence", "offset"))).alias("slots"))
    slot = F.filter("slots", lambda s: (s["first"] <= F.col("rank")) & (F.col("rank") < s["end"]))[0]
    placed = ranked.join(F.broadcast(ranges), "length").withColumn("slot", slot)
    return placed.select(
        "id", "piece", "start", "length", "ids_crc32",
        (F.col("slot.sequence") + F.col("rank") - F.col("slot.first")).alias("sequence_id"), F.col("slot.offset").alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack all texts."""
    parts = pieces(docs, tokenizer, id_column, text, capacity).checkpoint()
    return pack(parts, capacity).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    return pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
