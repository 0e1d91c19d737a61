"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers read a text with one space before it.  Where a token of each ends at the same byte, the text is
cut; tokens between two cuts form a group, and every pair of tokens within a group is a link.  The number of
texts that hold a linked pair of ids tells which token of one vocabulary corresponds best to one of the other,
for example to carry embeddings or losses from one model to another.

Cuts come from the spans the tokenizers report.  Those are exact for ASCII; a character of several bytes may be
spread over tokens that all report the whole character, or nothing.  There, the decoded bytes of the tokens
decide.  Texts are encoded in chunks that start at a single space or line feed between other characters, where
neither tokenizer joins anything; each process remembers the chunks it has met.

Null and empty texts have no tokens, and neither has a text that a tokenizer doesn't give back byte by byte.
Repeated rows count as texts of their own.
"""

from __future__ import annotations

import functools
import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.llm.inputs import read, tokenizer_file
from headway.session import scratch_folder

CHUNKS_BYTES = 200 << 20  # text and links of the chunks a process remembers
#: Pairs that hold at least this part of all links are looked up in a broadcast table, which so has no more rows than this.
FREQUENT = 100_000

PART = 1 << 20  # characters of a long text that are aligned at once
LARGE_GROUP = 4096  # links above which a group's distinct ids are paired instead of its tokens


def _byte_level() -> dict[str, int]:
    """The byte for each character that byte-level vocabularies write: printable ones stand for themselves, others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE (A) and a SentencePiece model with byte fallback (B), with the bytes of each of their ids."""

    def __init__(self, bpe_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(bpe_file)
        self.a.encode_special_tokens = True
        byte = _byte_level()
        special = self.a.get_added_tokens_decoder()
        ids = {i: t for t, i in self.a.get_vocab().items()}
        self.a_bytes = [b"" if i in special else bytes(byte[c] for c in ids.get(i, "")) for i in range(max(ids) + 1)]
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        # A never joins a single space or line feed to what stands before it; B doesn't if no piece of its vocabulary does.
        apart = [s for s in " \n" if not any(re.search(f"[^{s}]{s}", p.replace("▁", " ")) for p in pieces)]
        self.cut = re.compile(rf"(?<=\S)(?=[{''.join(apart)}]\S)" if apart else "(?!)")

    def chunks(self, text: str) -> Iterator[list[str]]:
        """The text with a space before it, in chunks that are encoded alike alone and within the text; a long text comes in parts."""
        text, at = " " + text, 0
        while len(text) - at > PART and (m := self.cut.search(text, at + PART)):
            yield self.cut.split(text[at : m.start()])
            at = m.start()
        yield self.cut.split(text[at:])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids of A and where they end in bytes, then those of B; none if a tokenizer doesn't give back the text.

        The text starts with a space or line feed.
        """
        data = text.encode()
        a = self.a.encode(text, add_special_tokens=False)
        # B puts a space before its input: the text's own, or one to leave out again.
        own = int(text[0] == " ")
        pieces = self.b.encode(text[own:], return_type="proto").pieces[1 - own :]
        a_ids, b_ids = np.array(a.ids), [p.id for p in pieces]
        # A's tokens are the text's own bytes, so none can differ unless some are missing.
        if self.a_sizes[a_ids].sum() != len(data) or b"".join(map(self.b_bytes.__getitem__, b_ids)) != data:
            return None
        b_ids = np.array(b_ids)
        start, a_end = np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2).T
        b_end = np.array([p.end for p in pieces]) + own
        if len(data) > len(text):
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            at = np.append(0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
            start, a_end = at[start], at[a_end]
        # A token of A may share a character with the next one, and one of B may cover nothing: the space before the text, or a byte.
        shared, bare = np.append(start[1:] < a_end[:-1], False), np.diff(b_end, prepend=own) == 0
        return a_ids, _refined(a_end, shared, self.a_sizes[a_ids]), b_ids, _refined(b_end, bare, self.b_sizes[b_ids])


def _refined(ends: np.ndarray, unsure: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where tokens end: as their spans say, but by the bytes they decode to where the span is unsure."""
    return np.where(unsure, np.cumsum(sizes), ends) if unsure.any() else ends


def _links(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times) of the links of each group; tokens come group by group."""
    n = np.where(n_a * n_b > LARGE_GROUP, 0, n_a * n_b)
    a_start, b_start = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    group = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
    pair = a[a_start[group] + k // n_b[group]] * width + b[b_start[group] + k % n_b[group]]
    out = [(group, pair, np.ones_like(pair))]
    for g in np.flatnonzero(n_a * n_b > LARGE_GROUP):
        of_a, of_b = (np.unique(ids[s : s + m], return_counts=True) for ids, s, m in ((a, a_start[g], n_a[g]), (b, b_start[g], n_b[g])))
        pair = np.add.outer(of_a[0] * width, of_b[0]).ravel()
        out.append((np.full(len(pair), g), pair, np.multiply.outer(of_a[1], of_b[1]).ravel()))
    return tuple(map(np.concatenate, zip(*out)))


def _summed(key: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their times."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return key[first], np.add.reduceat(times[order], first) if len(first) else times


def _entries(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of runs of entries, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class _Aligned:
    """Alignments of the chunks met so far: numbers and group texts by chunk, links one after another."""

    def __init__(self, both: Tokenizers) -> None:
        self.both, self.width = both, len(both.b_bytes)
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.texts: list[str | None] = []
        self.numbers = array("q")  # tokens of A, of B, groups, links; first link entry and number of entries
        self.pairs, self.times = array("q"), array("q")
        self.uses = np.zeros(0, np.int64)
        self.size = 0

    def keep(self, at: np.ndarray) -> None:
        """Forget all chunks but those at the given places."""
        numbers = np.frombuffer(self.numbers, np.int64).reshape(-1, 6)[at]
        entries = _entries(numbers[:, 4], numbers[:, 5])
        pairs, times = (np.frombuffer(x, np.int64)[entries] for x in (self.pairs, self.times))
        chunks, texts, uses = list(self.place), [self.texts[i] for i in at], self.uses[at] // 2
        self.clear()
        self.uses = uses
        self.place, self.texts = {chunks[i]: k for k, i in enumerate(at)}, texts
        numbers[:, 4] = np.cumsum(numbers[:, 5]) - numbers[:, 5]
        for kept, new in ((self.numbers, numbers), (self.pairs, pairs), (self.times, times)):
            kept.frombytes(new.tobytes())
        self.size = 350 * len(at) + sum(len(t or "") for t in texts) + 16 * len(pairs)

    def add(self, chunks: list[str]) -> None:
        """Align chunks; those that neither start nor end with more white space are encoded together."""
        together = [c for c in chunks if not (c[1:2].isspace() or c[-1].isspace())]
        for k in range(0, len(together), 1000):
            self._add(together[k : k + 1000])
        for c in set(chunks).difference(together):
            self._add([c])

    def _add(self, chunks: list[str]) -> None:
        encoded = self.both.encode("".join(chunks))
        if encoded is None and len(chunks) > 1:
            for c in chunks:
                self._add([c])
            return
        self.place.update(zip(chunks, range(len(self.texts), len(self.texts) + len(chunks))))
        if encoded is None:
            self.texts.append(None)
            self.numbers.extend([0] * 6)
            return
        a, a_ends, b, b_ends = encoded
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        chunk = np.searchsorted(np.cumsum([len(c.encode()) for c in chunks]), cuts)  # of each group
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        of, pairs, times = _links(a, b, n_a, n_b, self.width)
        order = np.argsort(chunk[of], kind="stable")
        entries = np.bincount(chunk[of], minlength=len(chunks))
        totals = [np.bincount(chunk, w, len(chunks)).astype(np.int64) for w in (n_a, n_b, np.ones_like(n_a), n_a * n_b)]
        numbers = np.stack([*totals, len(self.pairs) + np.cumsum(entries) - entries, entries], 1)
        self.numbers.frombytes(numbers.astype(np.int64).tobytes())
        self.pairs.frombytes(pairs[order].astype(np.int64).tobytes())
        self.times.frombytes(times[order].astype(np.int64).tobytes())
        # Groups as text: the ids of A, a bar, those of B, and a semicolon.
        side = np.concatenate([2 * a_group, 2 * b_group + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        marks = np.where(side[:-1] == side[1:], ",", np.where(side[:-1] % 2, ";", "|")).tolist() + [""]
        written = [f"{i}{m}" for i, m in zip(np.concatenate([a, b])[order].tolist(), marks)]
        ends = np.cumsum(totals[0] + totals[1]).tolist()
        self.texts += ["".join(written[s:e]).rstrip(";") for s, e in zip([0, *ends], ends)]
        self.size += 350 * len(chunks) + 10 * len(written) + 16 * len(pairs)

    def rows(self, texts: list[str | None], digest: bool = True) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text its numbers and its groups or their digest, then (text, pair, times) of its distinct links."""
        totals, groups, broken = np.zeros((len(texts), 4), np.int64), [[] for _ in texts], set()
        hashes = [hashlib.sha256() for _ in texts]
        links, part, size = [], [], 0

        def finish() -> None:
            if new := {c for _, chunks in part for c in chunks if c not in self.place}:
                self.add(list(new))
            used = [list(map(self.place.__getitem__, chunks)) for _, chunks in part]
            for (t, _), at in zip(part, used):
                found = list(map(self.texts.__getitem__, at))
                if None in found:
                    broken.add(t)
                elif digest:
                    hashes[t].update((";" * bool(totals[t, 0]) + ";".join(found)).encode())
                else:
                    groups[t] += found
                totals[t] += np.frombuffer(self.numbers, np.int64).reshape(-1, 6)[at, :4].sum(0)
            places = np.fromiter(chain.from_iterable(used), np.int64)
            of = np.frombuffer(self.numbers, np.int64).reshape(-1, 6)[places]
            at = _entries(of[:, 4], of[:, 5])
            text = np.repeat(np.repeat([t for t, _ in part], [len(at) for at in used]), of[:, 5])
            links.append(_summed(text << 40 | np.frombuffer(self.pairs, np.int64)[at], np.frombuffer(self.times, np.int64)[at]))
            uses = np.bincount(places, minlength=len(self.texts))
            uses[: len(self.uses)] += self.uses
            self.uses = uses
            if self.size > CHUNKS_BYTES:
                self.keep(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 3])

        for t, text in enumerate(texts):
            for chunks in self.both.chunks(text) if text else ():
                part.append((t, chunks))
                size += len(chunks)
                if size > PART // 4:
                    finish()
                    part, size = [], 0
        if part:
            finish()
        key, times = _summed(*map(np.concatenate, zip(*links))) if links else (np.zeros(0, np.int64),) * 2
        if broken:
            totals[list(broken)] = 0
            whole = ~np.isin(key >> 40, list(broken))
            key, times = key[whole], times[whole]
        out = [("" if not n else h.hexdigest() if digest else ";".join(g)) for n, h, g in zip(totals[:, 0], hashes, groups)]
        return totals, out, key >> 40, key & ((1 << 40) - 1), times


@functools.lru_cache(maxsize=1)
def _known(bpe_file: str, piece_file: str) -> _Aligned:
    """Both tokenizers and what they made of the chunks met, once per Python process."""
    return _Aligned(Tokenizers(bpe_file, piece_file))


def token_groups(docs: DataFrame, bpe_file: str, piece_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, a number of its own, counts, a digest of its groups, and its distinct linked pairs with how often each occurs.

    A pair is (id of A) * (ids of B) + (id of B).
    """
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    schema = T.StructType([
        T.StructField("row", T.LongType()), T.StructField(id_column, docs.schema[id_column].dataType),
        *[T.StructField(c, T.LongType()) for c in counts], T.StructField("groups_sha256", T.StringType()),
        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.LongType())),
    ])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(bpe_file, piece_file)
        for b in batches:
            totals, digests, of, pairs, times = known.rows(b.column(2).to_pylist())
            ends = np.searchsorted(of, np.arange(b.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in (pairs, times)]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), *map(pa.array, totals.T.copy()), pa.array(digests, pa.string()), *lists], names=schema.names)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column), F.col(text))
    return rows.mapInArrow(aligned, schema)


def pair_counts(groups: DataFrame, width: int) -> DataFrame:
    """(pair, n, best): how many texts hold a linked pair, and whether no pair with the same id of A is in more."""
    counts = groups.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / width))))


def align(docs: DataFrame, bpe_file: str, piece_file: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: counts and digest of its groups; how many of its links are best ones, and the sum of their counts.

    Groups and counts are written to the shared checkpoint folder, so a lost executor costs its own tasks only.
    Few pairs make up most links; these are looked up in a table of bounded size, and the rest are joined by pair.
    """
    spark = docs.sparkSession
    out = scratch_folder(spark, "alignment")
    token_groups(docs, bpe_file, piece_file, id_column, text).write.parquet(f"{out}/groups")
    groups = spark.read.parquet(f"{out}/groups")
    pair_counts(groups, _known(bpe_file, piece_file).width).write.parquet(f"{out}/pairs")
    counts = spark.read.parquet(f"{out}/pairs")
    links = counts.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("n") * FREQUENT >= links))
    found = groups.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    rare = found.join(frequent, "pair", "left_anti").join(counts.where(F.col("n") * FREQUENT < links), "pair")
    sums = found.join(frequent, "pair").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    return groups.drop("pairs", "times").join(sums, "row", "left").select(
        id_column, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups of every document under two public vocabularies."""
    return align(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
