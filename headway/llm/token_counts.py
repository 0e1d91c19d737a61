"""Token counts under a unigram model, with work shared between words of one prefix.

The distinct words of a batch are inserted in a trie.  A walk over the trie
computes, at each node, the best score of any split of the prefix into
vocabulary pieces, and the number of pieces in it: once per node, however many
words pass through it.  The last piece is looked for backwards from the node, for as long
as some piece ends like that.  Nodes where a word ends store its count.  A text's count
is the sum over its words.

Piece scores follow Zipf's law, the logarithm of 1 / (rank + 2), as the vocabulary file gives
ranks and no probabilities.  A character that no piece covers costs one token per UTF-8 byte.
Equal scores go to the split whose last piece is longest.
Null and empty texts have no tokens.
"""

from __future__ import annotations

import functools
import math
from array import array

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.inputs import read, tokenizer_file

SPACE = "▁"  # stands for the white space before a word in the vocabulary
UNKNOWN_BYTE = -20.0
CACHED_WORDS = 400_000
LONG_WORD = 256  # bytes; longer words are forgotten after their batch


@functools.lru_cache(maxsize=2)
def piece_scores(path: str) -> dict[str, float]:
    """Score of each ordinary piece of a sentencepiece vocabulary file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.IsControl(i) or model.IsUnknown(i) or model.IsByte(i)
    return {model.IdToPiece(i): -math.log(i + 2) for i in range(model.GetPieceSize()) if not special(i)}


def scores_by_ending(scores: dict[str, float]) -> dict[str, float]:
    """The scores of all pieces, and minus infinity for what only ends a piece."""
    endings = {piece[at:]: -math.inf for piece in scores for at in range(1, len(piece))}
    return endings | scores


@functools.lru_cache(maxsize=2)
def piece_endings(path: str) -> dict[str, float]:
    return scores_by_ending(piece_scores(path))


def trie_of(words) -> dict:
    """Nodes are dictionaries by next character, with the word itself under the empty key where one ends.

    An edge (word, end, node) stands for all characters up to the next branch: those of ``word`` from the depth
    it starts at to ``end``.  So a long word takes no more nodes than a short one.
    """
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while depth < len(word):
            first = word[depth]
            other, end, below = node.get(first) or (word, len(word), {})
            shared = depth + 1
            if other is word:
                shared = end
            while shared < min(end, len(word)) and other[shared] == word[shared]:
                shared += 1
            if shared < end:
                below = {other[shared]: (other, end, below)}
            node[first] = (other, shared, below)
            node, depth = below, shared
        node[""] = word
    return root


def count_words(words, scores: dict[str, float], endings: dict[str, float] | None = None) -> dict[str, int]:
    """Tokens of each distinct word, by one forward pass over the trie.

    ``endings`` are the :func:`scores_by_ending` of ``scores``, for callers that keep them.
    """
    score_of = (scores_by_ending(scores) if endings is None else endings).get
    counts: dict[str, int] = {}
    # Best score and count of the current prefix, by length.
    # A walk in depth-first order overwrites what lies deeper than the current edge.
    best, tokens = array("d", [0.0]), array("q", [0])
    stack = [(0, edge) for edge in trie_of(SPACE + w for w in words).values()]
    while stack:
        start, (word, end, node) = stack.pop()
        del best[start + 1 :], tokens[start + 1 :]
        for depth in range(start + 1, end + 1):
            top, n, at = -math.inf, 0, depth - 1
            while at >= 0 and (score := score_of(word[at:depth])) is not None:
                score += best[at]
                if score >= top:
                    top, n = score, tokens[at] + 1
                at -= 1
            if top <= best[depth - 1] + UNKNOWN_BYTE:
                size = len(word[depth - 1].encode())
                unknown = best[depth - 1] + UNKNOWN_BYTE * size
                if unknown >= top:
                    top, n = unknown, tokens[depth - 1] + size
            best.append(top)
            tokens.append(n)
        for first, edge in node.items():
            if first:
                stack.append((end, edge))
            else:
                counts[edge[len(SPACE) :]] = tokens[end]
    return counts


@functools.lru_cache(maxsize=2)
def _known(path: str) -> dict[str, int]:
    """Counts that this Python process has found so far; emptied when it grows too large."""
    return {}


def token_counts(text: Column, model_file: str) -> Column:
    """Number of unigram tokens of each text."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        known = _known(model_file)
        if len(known) > CACHED_WORDS:
            known.clear()
        split = [(t or "").encode().split() for t in texts]
        new = {w for ws in split for w in ws}.difference(known)
        known.update({k.encode(): n for k, n in count_words([w.decode() for w in new], piece_scores(model_file), piece_endings(model_file)).items()})
        sums = pd.Series([sum(map(known.__getitem__, ws)) for ws in split], dtype="int64")
        for w in new:
            if len(w) > LONG_WORD:
                del known[w]
        return sums

    return counted(text)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token count of every document."""
    model = tokenizer_file("piece_bpe_32k.model")
    return read(spark, folder, "documents").select("doc_id", token_counts(F.col("text"), model).alias("n_tokens"))
