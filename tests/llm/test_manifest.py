"""The Merkle tree against one built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from headway.llm import manifest
from headway.llm.inputs import ready

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple, more: int = 0) -> str:
    i, text, lang, source, n = row
    fields = (i, source, lang, None if n is None else n + more, text)
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i : i + 2])) for i in range(0, len(out[-1]), 2)])
    return out


def expected(rows: list[tuple]) -> list[tuple]:
    order = lambda r: (r[0] is not None, r[0] or 0, leaf(r))
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == x), key=order) for x in langs]
    trees = [levels([leaf(r) for r in g]) for g in groups]
    top = levels([t[-1][0] for t in trees])
    out = []
    for k, (group, tree) in enumerate(zip(groups, trees)):
        for i, r in enumerate(group):
            node = leaf(r, int(r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0))
            proof = ""
            for nodes, at in ((tree, i), (top, k)):
                for level in nodes[:-1]:
                    beside = level[at - 1] if at % 2 else "".join(level[at + 1 : at + 2])
                    node = digest(beside + node if at % 2 else node + beside)
                    proof, at = proof + beside, at // 2
            out.append((r[0], leaf(r), tree[-1][0], top[-1][0], digest(proof), node, node == top[-1][0]))
    return out


@pytest.mark.parametrize(("n", "height"), [(1, 12), (2, 12), (90, 12), (90, 2), (0, 12)])
def test_equals_plain_tree(spark, n, height):
    rows = [(i, f"text é {i}", ["en", "de", None, "", "é"][i * i % 5] if i < 80 else "en", "s", i if i % 3 else None) for i in range(n)]
    rows += rows[5:7] + [(None, None, None, None, None)] * (2 if n > 2 else 0)
    docs = ready(spark).createDataFrame([(*r, "own", 7) for r in rows], SCHEMA)
    found = [tuple(r) for r in manifest.manifest(docs, height).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    if n > 2:
        assert {r[-1] for r in found} == {True, False}
