"""Quality rules: counts per text, and divergence from what a language looks like.

Two histograms of each text are compared with language references by
Jensen-Shannon distance: character classes, and common words.  Words made of marks alone, as
between the items of a list, are counted apart from other words.  References are
measured over the whole corpus, one per language with a word list below.
A text is held against its nearest reference, so a wrong language label does
not cost it its place.  Short texts have noisy histograms: the limit for common words falls
with the number of words as sampling noise does.  Character classes are compared only from a
minimum length on, as one long number outweighs the rest of a shorter text.
All references are of languages in Latin script: texts in other scripts are held to the base rules alone.

Null and empty texts have no words: all counts are 0 and they fail the base rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.inputs import read

# Frequent function words per language.
COMMON_WORDS = {
    "en": "the of and to a in is it that for was with as on be at by this are from or an not but which".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il avec".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero".split(),
}

WHITE = " \t\n\r\v\f"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.20
WINDOW = 5

# Distances lie between 0 and 1.
MAX_CHAR_DISTANCE = 0.27
MIN_CHARS = 150
# Limit of the word distance for endless texts, and what sampling noise adds for a single word.
MAX_WORD_DISTANCE = 0.25
WORD_NOISE = 1.2

_WORD_BINS = {w.encode(): i for i, w in enumerate(sorted({w for ws in COMMON_WORDS.values() for w in ws}))}
_OTHER = len(_WORD_BINS)
_MARKS = _OTHER + 1
_ASCII_MARKS = string.punctuation.encode()


def _char_classes() -> np.ndarray:
    """Class of each UTF-8 byte: 0 lower, 1 upper, 2 letter beyond ASCII, 3 digit, 4 white, 5 punctuation, 6 symbol, 7 inner byte."""
    classes = np.full(256, 6)
    for members, k in ((range(97, 123), 0), (range(65, 91), 1), (range(0xC0, 256), 2), (range(48, 58), 3), (WHITE.encode(), 4), (b".,;:'\"?-()", 5), (range(0x80, 0xC0), 7)):
        classes[list(members)] = k
    return classes


_CLASSES = _char_classes()


def _histograms(data: bytes, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    chars = np.bincount(_CLASSES, weights=by_byte, minlength=8)[:7]
    bins = np.fromiter((_WORD_BINS.get(w, _OTHER) for w in words), np.int64, len(words))
    common = np.bincount(bins, minlength=_MARKS + 1).astype(float)
    common[_MARKS] = sum(not w.strip(_ASCII_MARKS) for w in words)
    common[_OTHER] -= common[_MARKS]
    return chars, common


def other_script(data: bytes) -> bool:
    """Whether most letters of a UTF-8 text belong to scripts other than Latin, by their first bytes."""
    by_byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    latin = by_byte[65:91].sum() + by_byte[97:123].sum() + by_byte[0xC3:0xCA].sum()
    others = by_byte[0xCD:0xF0].sum() - by_byte[0xE2]  # 0xE2 begins dashes, quotes and other marks
    return bool(others > latin)


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Square root of the Jensen-Shannon divergence (base 2) of two histograms."""
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    divergence = sum(float(np.sum(a[a > 0] * np.log2(a[a > 0] / m[a > 0]))) for a in (p, q)) / 2
    return max(0.0, divergence) ** 0.5


def repeated_words(words: list[bytes], size: int = WINDOW) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + n]
    order = np.argsort(mixed, kind="stable")
    same = mixed[order][1:] == mixed[order][:-1]
    if not same.any():
        return 0
    suspects = np.zeros(n, bool)
    suspects[order[1:][same]] = suspects[order[:-1][same]] = True
    # Equal hashes are confirmed on the words themselves.
    found: dict[tuple, int] = {}
    covered = np.zeros(len(words) + 1, np.int64)
    for i in np.flatnonzero(suspects).tolist():
        key = tuple(words[i : i + size])
        first = found.setdefault(key, i)
        if first != i:
            for at in (first, i):
                covered[at] += 1
                covered[at + size] -= 1
    return int((np.cumsum(covered[:-1]) > 0).sum())


def _batch_references(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    for b in batches:
        for lang, text in zip(b["lang"], b["text"]):
            data = (text or "").encode()
            h = np.concatenate(_histograms(data, data.lower().split()))
            total[lang] = total[lang] + h if lang in total else h
    yield pd.DataFrame([(k, i, float(v)) for k, h in total.items() for i, v in enumerate(h) if v], columns=["lang", "bin", "n"])


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Character-class and common-word histograms per language, over all texts that carry a known label."""
    rows = (
        docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .where(F.col("lang").isin(list(COMMON_WORDS)))
        .mapInPandas(_batch_references, "lang string, bin int, n double")
        .groupBy("lang", "bin").agg(F.sum("n").alias("n")).collect()
    )
    whole = {k: np.zeros(7 + _MARKS + 1) for k in {r.lang for r in rows}}
    for r in rows:
        whole[r.lang][r.bin] = r.n
    return {k: (h[:7], h[7:]) for k, h in whole.items() if h[:7].sum() and h[7:].sum()}


VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, char_distance double, word_distance double, kept boolean"
)


def _judge(text: str | None, references) -> tuple:
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > 100 * MAX_REPEATED_SHARE * len(words)
    char_distance = word_distance = None
    if references and words and not other_script(data):
        chars, common = _histograms(data, data.lower().split())
        if len(text) >= MIN_CHARS:
            char_distance = min(js_distance(chars, r[0]) for r in references.values())
        word_distance = min(js_distance(common, r[1]) for r in references.values())
    max_word_distance = MAX_WORD_DISTANCE + WORD_NOISE / max(len(words), 1) ** 0.5
    kept = not failed and (char_distance or 0) <= MAX_CHAR_DISTANCE and (word_distance or 0) <= max_word_distance
    return (
        len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated, failed, char_distance, word_distance, kept,
    )


def quality(text: Column, references: dict[str, tuple[np.ndarray, np.ndarray]]) -> Column:
    """Struct of counts, distances and verdict for each text."""
    names = [x.split()[0] for x in VERDICT.split(", ")]

    @F.pandas_udf(VERDICT)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_judge(t, references) for t in texts], columns=names)

    return judged(text)


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows whose text passes; all columns stay as they are."""
    return docs.where(quality(F.col(text), language_references(docs, text, lang))["kept"])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read(spark, folder, "documents")
    verdict = quality(F.col("text"), language_references(docs))
    return docs.select("doc_id", verdict.alias("v")).select("doc_id", "v.*")
