"""Toxicity from document labels alone, by multiple-instance learning.

A text is toxic if any of its sentences is: with sentence probabilities p, the text's
is the noisy-or 1 - (1 - p1)(1 - p2)...  Fitting this to document labels teaches the
sentence model which sentences offend, so it also locates them.

A sentence's logit is a bias plus the weights of its distinct words; a word's weight sums those of its
character runs, so inflected and compound forms share what was learned.  The runs
that the model weighs are chosen by how much more often toxic texts have them.

The model is fitted on at most ``max_rows`` labelled texts, chosen by a hash of their id before any text is read.
Ids that several rows share are not used, as it's unclear which text their label is for.
Null and empty texts count as one sentence without words.  Without labels of both kinds every
text scores the smoothed share of toxic labels.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.inputs import read

BUCKETS = 1 << 18
MAX_ROWS = 10_000
FEATURES = 1500
CACHED_WORDS = 400_000
CACHED_LENGTH = 64  # longer words, such as sentences written without spaces, are weighed anew each time
_SENTENCE = re.compile(r"[^.!?\n。！？]+")
_EDGES = ".,;:!?\"'()[]#*$%&|<>-_"


def word_runs(word: str) -> Iterable[bytes]:
    """A word's runs of 4 and 6 bytes, with its ends marked, and the whole word; those of a long word come one by one."""
    w = b"^" + word.strip(_EDGES).lower().encode() + b"$"
    if len(w) < 5:
        return set()
    if len(word) > CACHED_LENGTH:
        return chain((w[i : i + n] for n in (4, 6) for i in range(len(w) - n + 1)), (w,))
    return {w[i : i + n] for n in (4, 6) for i in range(len(w) - n + 1)} | {w}


def _buckets(word: str) -> set[int]:
    return {zlib.crc32(r) % BUCKETS for r in word_runs(word)}


def sentences(text: str | None) -> list[str]:
    return [s for s in _SENTENCE.findall(text or "") if s.strip()] or [""]


class _WordWeights(dict):
    """Weight of each word met so far; emptied when it grows too large."""

    def __init__(self, weights: dict[bytes, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        w = sum(self.weights[r] for r in self.weights.keys() & word_runs(word))
        if len(word) <= CACHED_LENGTH:
            self[word] = w
        return w


@dataclass
class ToxicityModel:
    bias: float
    weights: dict[bytes, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.words = _WordWeights(self.weights)

    def __reduce__(self):
        return ToxicityModel, (self.bias, self.weights)

    def sentence_scores(self, text: str | None) -> np.ndarray:
        """Probability of each sentence that it offends."""
        logits = np.array([sum(map(self.words.__getitem__, set(s.split()))) for s in sentences(text)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))

    def score(self, text: str | None) -> float:
        return float(-np.expm1(np.log1p(-np.minimum(self.sentence_scores(text), 1 - 1e-12)).sum()))

    def offending_spans(self, text: str | None, threshold: float = 0.5) -> list[tuple[int, int]]:
        """Where the sentences stand that score at or above a threshold, in code points."""
        spans = [m.span() for m in _SENTENCE.finditer(text or "") if m[0].strip()]
        return [s for s, p in zip(spans, self.sentence_scores(text)) if p >= threshold]

    def offending(self, text: str | None, threshold: float = 0.5) -> list[str]:
        """The sentences that score at or above a threshold."""
        return [text[a:b] for a, b in self.offending_spans(text, threshold)]


def _run_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, known = np.zeros((2, BUCKETS), np.int64), {}
    for b in batches:
        for text, y in zip(b["text"], b["y"]):
            words = set((text or "").split())
            long = {w for w in words if len(w) > CACHED_LENGTH}
            words -= long
            for w in words - known.keys():
                known[w] = _buckets(w)
            counts[int(y), list({r for w in words for r in known[w]}.union(*map(_buckets, long)))] += 1
            if len(known) > CACHED_WORDS:
                known.clear()
    at = np.flatnonzero(counts.sum(0))
    yield pd.DataFrame({"bucket": at, "clean": counts[0, at], "toxic": counts[1, at]})


def _choose(labelled: DataFrame, clean: int, toxic: int) -> list[int]:
    """The buckets that toxic texts have most in excess, in standard deviations."""
    share = F.col("toxic") / toxic
    other = F.col("clean") / clean
    excess = (share - other) / F.sqrt((F.col("toxic") + F.col("clean") + 1.0) / (toxic + clean) / toxic)
    counts = labelled.mapInPandas(_run_counts, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    best = counts.where((F.col("toxic") >= 3) & (share > 2 * other)).orderBy(excess.desc(), "bucket").limit(FEATURES)
    return [r["bucket"] for r in best.collect()]


def _fit(y: np.ndarray, empty: np.ndarray, doc: np.ndarray, sentence: np.ndarray, run: np.ndarray, n_runs: int) -> np.ndarray:
    """Weights and, last, bias: gradient descent on the likelihood of the document labels.

    ``empty`` counts sentences without any weighed run; ``doc`` is the document of each other sentence;
    ``sentence`` and ``run`` list which runs those hold.
    """
    theta = np.zeros(n_runs + 1)
    theta[-1] = -5.0
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, 601):
        p = sigmoid(np.bincount(sentence, theta[run], len(doc)) + theta[-1])
        p0 = sigmoid(theta[-1])
        clean = np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), len(y)) + empty * np.log1p(-p0)
        # d loss / d log(1 - P): -1 for a clean text, odds of being clean for a toxic one.
        pull = np.where(y == 1, np.exp(clean) / np.maximum(-np.expm1(clean), 1e-9), -1.0)
        per_sentence = -pull[doc] * p
        grad = np.zeros_like(theta)
        grad[:-1] = np.bincount(run, per_sentence[sentence], n_runs)
        grad[-1] = per_sentence.sum() - (pull * empty).sum() * p0
        grad = grad / len(y) + 1e-5 * np.append(theta[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        theta -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return theta


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows (text, y) with y 0 or 1; they are held in memory as lists of the runs they have."""
    rows = labelled.where("y in (0, 1)").select("text", "y").repartition(24).checkpoint()
    n = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    clean, toxic = n.get(0, 0), n.get(1, 0)
    chosen = _choose(rows, clean, toxic) if clean and toxic else []
    if not chosen:
        return ToxicityModel(float(np.log((toxic + 0.5) / (clean + 1.5))))
    at_bucket = {b: i for i, b in enumerate(chosen)}

    def runs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        met: set[str] = set()
        for b in batches:
            words = {w for text in b["text"] for w in (text or "").split()} - met
            met |= {w for w in words if len(w) <= CACHED_LENGTH}
            yield pd.DataFrame({"run": list({r for w in words for r in word_runs(w) if zlib.crc32(r) % BUCKETS in at_bucket})})

    # A bucket stands for the few runs that fall into it.
    place = {bytes(r["run"]): at_bucket[zlib.crc32(r["run"]) % BUCKETS] for r in rows.mapInPandas(runs_of, "run binary").distinct().collect()}

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[int]] = {}
        for b in batches:
            out = []
            for text, y in zip(b["text"], b["y"]):
                empty, found = 0, []
                for s in sentences(text):
                    runs = []
                    for w in set(s.split()):
                        own = known.get(w)
                        if own is None:
                            own = [place[r] for r in place.keys() & word_runs(w)]
                            if len(w) <= CACHED_LENGTH:
                                known[w] = own
                        runs += own
                    if runs:
                        found.append(runs)
                    else:
                        empty += 1
                out.append((y, empty, [len(r) for r in found], [x for r in found for x in r]))
            if len(known) > CACHED_WORDS:
                known.clear()
            yield pd.DataFrame(out, columns=["y", "empty", "sizes", "runs"])

    seen = rows.mapInPandas(weighed, "y int, empty int, sizes array<int>, runs array<int>").toPandas()
    per_doc = seen["sizes"].map(len).to_numpy()
    sizes = np.concatenate([np.asarray(x, np.int64) for x in seen["sizes"]])
    runs = np.concatenate([np.asarray(x, np.int64) for x in seen["runs"]])
    theta = _fit(seen["y"].to_numpy(), seen["empty"].to_numpy(), np.repeat(np.arange(len(seen)), per_doc), np.repeat(np.arange(len(sizes)), sizes), runs, len(chosen))
    return ToxicityModel(float(theta[-1]), {r: float(theta[i]) for r, i in place.items()})


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Struct of a text's probability to be toxic and, from one half on, the spans (start:end) of its offending sentences."""

    @F.pandas_udf("score double, offending string")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for t in texts:
            scores = [model.score(x) for x in t]
            spans = [",".join(f"{a}:{b}" for a, b in model.offending_spans(x)) if p >= 0.5 else "" for x, p in zip(t, scores)]
            yield pd.DataFrame({"score": np.array(scores, np.float64), "offending": pd.Series(spans, dtype=object)})

    return scored(text)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all rows that training leaves out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> DataFrame:
    """At most ``max_rows`` labelled documents outside the held-out fifth."""
    marks = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("id"), F.col("toxic").alias("y")).where(~held_out("id"))
    marks = marks.groupBy("id").agg(F.max("y").alias("y"))
    single = docs.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n")).where("n = 1")
    chosen = marks.join(single, "id", "left_semi").orderBy(F.xxhash64("id"), "id").limit(max_rows)
    return docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), "id")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows whose text scores below one half; all columns stay as they are."""
    return docs.where(toxicity(F.col("text"), model)["score"] < 0.5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out fifth."""
    docs = read(spark, folder, "documents")
    model = fit(training_rows(docs, read(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity(F.col("text"), model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.offending")
