"""Personal data: spans against plain patterns, checks by known numbers, and texts of unusual length.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from headway.llm import personal
from headway.llm.inputs import ready


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", r"[0-9]([\x20-]?[0-9])+", 12, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], personal.BASE_KINDS.index(s[2])))


@pytest.mark.parametrize("letters", ["a1.@-_ ", "0123 -.", "+1 2().-5", "a@b.c+1 0-é", "25 -0 1 1111111"])
def test_equals_plain_patterns(letters):
    r = random.Random(letters)
    for _ in range(5000):
        text = "".join(r.choice(letters) for _ in range(r.randrange(60)))
        assert [s[:3] for s in personal.find_personal(text) if s[2] in personal.BASE_KINDS] == plain_spans(text)


def test_validators():
    assert personal.luhn("4111111111111111") and not personal.luhn("4111111111111112")
    assert personal.mod97("DE89370400440532013000") and personal.mod97("GB82WEST12345698765432")
    assert not personal.mod97("DE88370400440532013000") and not personal.mod97("DE8937040044053201300")


def test_words_nearby_decide():
    kinds = lambda text: {k: s for _, _, k, s in personal.find_personal(text)}
    assert kinds("pay to DE89 3704 0044 0532 0130 00 AND wait") == {"iban": 0.6}
    assert kinds("IBAN: DE89 3704 0044 0532 0130 00.") == {"iban": 0.95}
    assert kinds("call 555-123-4567 today") == {"local_phone": 0.65} and kinds("order 555-123-4567 today") == {}
    assert kinds("born on 1980-02-03") == {"birth_date": 0.65} and kinds("shipped on 1980-02-03") == {}
    assert kinds("social security 123-45-6789") == {"ssn": 0.65} and kinds("part 123-45-6789") == {}


@pytest.mark.parametrize("unit", ["a", "1", "1 2-", "+1", "a@", "1.", "+1 " + " " * 50, "DE89", "AB12 "])
def test_long_texts(unit):
    text = unit * (400_000 // len(unit))
    assert len(personal.find_personal(text + " me@example.com")) >= 1


def test_columns(spark):
    texts = [None, "", "é: me@example.com, +1 (234) 555-0199", "none here"]
    df = ready(spark).createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = df.select(personal.personal_data(F.col("text")).alias("p"), personal.without_personal(F.col("text")).alias("t")).collect()
    assert [tuple(r["p"])[:4] for r in rows] == [(0, 0, 0, 0), (0, 0, 0, 0), (1, 0, 0, 1), (0, 0, 0, 0)]
    assert rows[2]["p"]["spans"] == "email:3:17,phone:19:36"
    assert rows[2]["p"]["base_sha256"] == hashlib.sha256(b"email:3:17,phone:19:36").hexdigest()
    assert [r["t"] for r in rows] == [None, "", "é: [private], [private]", "none here"]
