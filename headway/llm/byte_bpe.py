"""Byte-level BPE: encoding and decoding by recursive queries inside each partition.

The distinct pre-tokens of a batch become rows of (word, position, token).  A
recursive query joins neighbouring tokens with the merge table and contracts each
word's leftmost pair of lowest rank, until no word has a pair left.  Ordered
aggregation turns the rows into ids, and the ids back into bytes.  Each process
remembers the words it has met.

Pieces above ``LONG_PIECE`` bytes, such as unbroken runs of one letter, would need as many rounds
as they have merges; the tiktoken library encodes these.  Null texts count as empty; empty texts have no ids.
"""

from __future__ import annotations

import functools
import hashlib
import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.inputs import read, tokenizer_file
from headway.llm.secrets import SPLIT_PATTERN, encoding

LONG_PIECE = 256
CACHED_WORDS = 1_000_000
WORDS_A_QUERY = 5_000

# Rows are keyed by word * 1024 + position.  Each round finds every open word's best pair, the least rank and then
# the leftmost place, writes the merged token over its first half and closes the gap; a word without a pair is done.
MERGED_TOKENS = """
with recursive tokens as (
    select key, token, false as done from bytes
    union all
    (
        with pairs as (
            select a.key, a.token, m.merged
            from tokens a
            left join tokens b on b.key = a.key + 1
            left join merges m on m.pair = a.token * 65536 + b.token
            where not a.done
        ), chosen as (
            select key // 1024 as word, min(merged * 1024 + key % 1024) as best from pairs group by word
        ), placed as (
            select p.key, p.token, p.key % 1024 as pos, c.best % 1024 as place, c.best // 1024 as merged
            from pairs p join chosen c on p.key // 1024 = c.word
        )
        select if(pos > place, key - 1, key) as key, if(pos = place, merged, token) as token, place is null as done
        from placed
        where place is null or pos <> place + 1
    )
)
select t.key // 1024 as word, list(t.token order by t.key) as ids, list(v.bytes order by t.key) as decoded
from tokens t join vocabulary v on v.id = t.token
where t.done
group by word
"""


@functools.lru_cache(maxsize=1)
def _database(ranks_file: str):
    """An in-memory database with the vocabulary and every pair that merges to a token."""
    import duckdb

    ranks = encoding(ranks_file)._mergeable_ranks
    merges = [(ranks[t[:k]] * 65536 + ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
    con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
    vocabulary = pd.DataFrame({"id": list(ranks.values()), "bytes": list(ranks)})
    pairs = pd.DataFrame(merges, columns=["pair", "merged"])
    con.register("v", vocabulary)
    con.register("m", pairs)
    con.execute("create table vocabulary as select * from v; create table merges as select * from m")
    con.unregister("v")
    con.unregister("m")
    return con


def _byte_rows(words: list[bytes], token_of: np.ndarray) -> pd.DataFrame:
    """One row (key, token) for each byte of each word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    keys = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)) * 1024 - starts, sizes)
    return pd.DataFrame({"key": keys, "token": token_of[np.frombuffer(b"".join(words), np.uint8)]})


def encode_words(words: list[str], ranks_file: str) -> dict[str, tuple[bytes, bytes]]:
    """Ids (little-endian 32-bit) and decoded bytes of each distinct pre-token."""
    enc, con, out = encoding(ranks_file), _database(ranks_file), {}
    token_of = np.array([enc.encode_single_token(bytes([b])) for b in range(256)], np.int64)
    short = []
    for w in words:
        if len(data := w.encode()) > LONG_PIECE:
            ids = enc.encode_ordinary(w)
            out[w] = struct.pack(f"<{len(ids)}I", *ids), enc.decode_bytes(ids)
        else:
            short.append((w, data))
    for k in range(0, len(short), WORDS_A_QUERY):
        part = short[k : k + WORDS_A_QUERY]
        con.register("bytes", _byte_rows([data for _, data in part], token_of))
        for i, ids, decoded in con.execute(MERGED_TOKENS).fetchall():
            out[part[i][0]] = struct.pack(f"<{len(ids)}I", *ids), b"".join(decoded)
        con.unregister("bytes")
    return out


@functools.lru_cache(maxsize=1)
def _known(ranks_file: str) -> dict[str, tuple[bytes, bytes]]:
    return {}


def encode_texts(texts, ranks_file: str):
    """Ids and decoded bytes of each text."""
    import regex

    known = _known(ranks_file)
    if len(known) > CACHED_WORDS:
        known.clear()
    split = [regex.findall(SPLIT_PATTERN, t or "") for t in texts]
    known.update(encode_words(list({w for ws in split for w in ws}.difference(known)), ranks_file))
    for words in split:
        found = [known[w] for w in words]
        yield b"".join([x[0] for x in found]), b"".join([x[1] for x in found])


def byte_bpe(text: Column, ranks_file: str) -> Column:
    """Struct of token count, digest of the ids, and digest of the bytes they decode to."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(back).hexdigest()) for ids, back in encode_texts(texts, ranks_file)]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded(text)


def document_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE of every document, encoded and decoded again."""
    encoded = byte_bpe(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return read(spark, folder, "documents").select("doc_id", encoded.alias("e")).select("doc_id", "e.*")
