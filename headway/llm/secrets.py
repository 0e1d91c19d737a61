"""Secret scans: credential patterns, and strings that a tokenizer finds hard to shorten.

Byte-pair vocabularies spend few tokens on language and many on random
strings.  A run of key characters that mixes letters and digits and yields few
characters per token is taken for a secret, unless it is a known digest (hex of
a usual length), a UUID or an identifier of readable parts.  What the patterns found is taken out
of a run first; where the rest as a whole reads well, as a path does, its parts are judged one by one.

Spans are in code points, end exclusive.  Null and empty texts have none.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.inputs import read, tokenizer_file

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KINDS = ["assign", "access", "hex", "random"]

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Parts of a run: between slashes and equal signs, then between all separators.
_PARTS = (re.compile(r"[A-Za-z0-9+_-]{20,}"), re.compile(r"[A-Za-z0-9]{20,}"))
_DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}  # hex digits of MD5, SHA-1 and the SHA-2 family
_UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
MAX_CHARS_PER_TOKEN = 2.2


@functools.lru_cache(maxsize=2)
def encoding(path: str):
    """The tiktoken encoding of a rank file, loaded once per Python process."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(run: str, enc) -> bool:
    """Whether a run of key characters has a low ratio of characters to tokens and is no digest or identifier."""
    if not (re.search("[0-9]", run) and re.search("[A-Za-z]", run)):
        return False
    if _UUID.fullmatch(run) or len(run) in _DIGEST_LENGTHS and re.fullmatch("[0-9a-f]+|[0-9A-F]+", run):
        return False
    if all(part.isdigit() or part.isalpha() for part in re.split("[-_/=+]", run) if part):
        return False
    return len(run) <= MAX_CHARS_PER_TOKEN * len(enc.encode_ordinary(run))


def _random_spans(text: str, start: int, end: int, enc, parts: tuple[re.Pattern, ...] = _PARTS) -> list[tuple[int, int, str]]:
    """The whole span if it looks random, else those of its parts that do."""
    if end - start < 20:
        return []
    if looks_random(text[start:end], enc):
        return [(start, end, "random")]
    return [s for p in parts[:1] for m in p.finditer(text, start, end) for s in _random_spans(text, *m.span(), enc, parts[1:])]


def find_secrets(text: str | None, enc) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of a text, by start and then kind."""
    text = text or ""
    spans = []
    if ":" in text or "=" in text:
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    known: list[tuple[int, int]] = []  # in order, joined where they overlap
    for a, b, _ in sorted(spans):
        if known and a <= known[-1][1]:
            a, b = known[-1][0], max(b, known.pop()[1])
        known.append((a, b))
    known.reverse()
    for m in _CANDIDATE.finditer(text):
        at = m.start()
        while known and known[-1][0] < m.end():
            a, b = known[-1]
            if at < b:
                spans += _random_spans(text, at, a, enc)
                at = b
            if b > m.end():
                break
            known.pop()
        spans += _random_spans(text, at, m.end(), enc)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str:
    """The text with each span, or run of overlapping spans, replaced by a mark."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _joined(spans) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def secrets(text: Column, ranks_file: str) -> Column:
    """Struct of span counts per kind, a digest of the pattern spans, and all spans as text."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = find_secrets(t, encoding(ranks_file))
            base = [s for s in spans if s[2] != "random"]
            n = [sum(s[2] == k for s in spans) for k in KINDS]
            rows.append((*n[:3], hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), n[3]))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return scanned(text)


def without_secrets(text: Column, ranks_file: str) -> Column:
    """The text with its secrets replaced by a mark; null stays null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact(t, find_secrets(t, encoding(ranks_file))))

    return redacted(text)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    docs = read(spark, folder, "documents")
    found = secrets(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", found.alias("s")).select("doc_id", "s.*")
