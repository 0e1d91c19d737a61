"""Token groups and links of two tokenizers, against byte offsets and pairs listed one by one."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from headway.llm import alignment
from headway.llm.inputs import ready, tokenizer_file

BPE, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def both() -> alignment.Tokenizers:
    return alignment.Tokenizers(tokenizer_file(BPE), tokenizer_file(PIECES))


def plain_groups(both: alignment.Tokenizers, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Encode the whole text and cut it where tokens of both end at the same byte."""
    if not text:
        return []
    a, b = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text, return_type=int)
    of_a, of_b = [both.a_bytes[i] for i in a], [both.b_bytes[i] for i in b]
    if not b"".join(of_a) == b"".join(of_b) == f" {text}".encode():
        return []
    a_ends, b_ends = (list(accumulate(map(len, x))) for x in (of_a, of_b))
    out, i, j = [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        out.append((a[i:k], b[j:m]))
        i, j = k, m
    return out


def written(groups: list[tuple[list[int], list[int]]]) -> str:
    return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)


@pytest.mark.parametrize(("part", "large"), [(1 << 20, 4096), (30, 3)])
def test_groups_equal_byte_offsets(both, monkeypatch, part, large):
    monkeypatch.setattr(alignment, "PART", part)
    monkeypatch.setattr(alignment, "LARGE_GROUP", large)
    r = random.Random(4)
    letters = ["a b\n", "the \n\t,.é漢€x1 ", "  \n\r\tab", "▁a <s>|endoftext", "   a\x00\x1c b\n", "😀é 'll don't"]
    texts = [None, "", " ", *("".join(r.choice(x) for _ in range(r.randrange(60))) for x in letters * 300)]
    known = alignment._Aligned(both)
    numbers, groups, of, pairs, times = known.rows(texts, digest=False)
    links = defaultdict(dict)
    for t, pair, n in zip(of.tolist(), pairs.tolist(), times.tolist()):
        links[t][pair] = n
    for i, t in enumerate(texts):
        own = plain_groups(both, t)
        assert groups[i] == written(own)
        each = Counter(x * known.width + y for a, b in own for x in a for y in b)
        assert links[i] == each
        assert numbers[i].tolist() == [sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(each.values())]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20])
def test_counts_over_all_texts(spark, both, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = ["the cat sat on the mat", "the cat sat", "The naïve cat", None, "", "a▁b", "漢字 the", "the the the", "x" * 3000]
    rows = [(i % 7, t, 1, "x") for i, t in enumerate(texts)]
    docs = ready(spark).createDataFrame(rows, "doc_id long, text string, row int, pairs string")
    found = Counter(tuple(r) for r in alignment.align(docs, tokenizer_file(BPE), tokenizer_file(PIECES)).collect())
    groups = [plain_groups(both, t) for t in texts]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    count = Counter(p for one in links for p in set(one))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    expected = Counter(
        (i % 7, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(ls), sum(count[p] == best[p[0]] for p in ls), sum(count[p] for p in ls),
         hashlib.sha256(written(g).encode()).hexdigest() if g else "")
        for i, (g, ls) in enumerate(zip(groups, links))
    )
    assert found == expected


def test_no_rows(spark):
    docs = ready(spark).createDataFrame([], "doc_id long, text string")
    assert not alignment.align(docs, tokenizer_file(BPE), tokenizer_file(PIECES)).count()
