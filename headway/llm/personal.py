"""Personal data in texts: patterns propose spans, validators confirm them, words nearby set how sure each is.

Every kind has a pattern, a validator and words that usually stand near it.  E-mail and IP addresses, card
numbers that pass the Luhn check and international phone numbers are always reported.  Bank accounts (IBAN)
must pass their mod-97 check.  Phone numbers without a country code, social security numbers and dates of
birth look like many other numbers, so they are reported only beside a word that names them and outside
what other kinds found.

Spans are in code points, end exclusive.  Each pattern reads a text in linear time, whatever its length.
Null and empty texts have no spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.inputs import read
from headway.llm.secrets import redact

BASE_KINDS = ["email", "ip", "card", "phone"]
REPORTED = 0.5  # least score of a span
BEFORE, AFTER = 50, 25  # code points around a span in which a word counts as near
NEARBY = 0.35  # what a word nearby adds to a span's score

# Length of an IBAN by country code.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NOT_DIGITS = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether a string of digits passes the Luhn check."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without spaces has its country's length and passes the mod-97 check."""
    moved = account[4:] + account[:4]
    return IBAN_LENGTHS.get(account[:2]) == len(account) and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _address_parts(match: str) -> bool:
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in match.split(".")))


def _digits(least: int, most: int, check: Callable[[str], bool] = lambda _: True) -> Callable[[str], bool]:
    def valid(match: str) -> bool:
        digits = _NOT_DIGITS.sub("", match)
        return least <= len(digits) <= most and check(digits)

    return valid


def _security_number(match: str) -> bool:
    area, group, serial = match.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is written, checked and talked about."""

    name: str
    pattern: re.Pattern
    valid: Callable[[str], bool]
    score: float  # of a valid span without a word nearby
    words: re.Pattern


def _words(text: str) -> re.Pattern:
    return re.compile(rf"\b(?:{text})", re.I)


_PHONE_WORDS = _words("phone|telephone|tel\\b|mobile|cell|fax|call|telefon|handy|anruf|téléphone|appel|teléfono|móvil|llam")
KINDS = [
    Kind("ip", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _address_parts, 0.6, _words("ip\\b|address|host|server|login|adresse|dirección")),
    # Runs of digits with single separators; a leading part of such a run is never a match of its own.
    Kind("card", re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"), _digits(12, 19, luhn), 0.6, _words("card|visa|mastercard|credit|debit|karte|carte|tarjeta")),
    Kind("phone", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _digits(9, 15), 0.6, _PHONE_WORDS),
]
_EMAIL_WORDS = _words("e-?mail|contact|write|kontakt|courriel|correo")
_IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=\x20?[A-Z0-9])")
_IBAN_WORDS = _words("iban|account|bank|konto|compte|cuenta")
#: Kinds that need a word nearby, as their score alone is below the least one.
UNSURE = [
    Kind("ssn", re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), _security_number, 0.3, _words("ssn\\b|social security")),
    Kind("local_phone", re.compile(r"(?<![0-9+(-])\(?[0-9]{2,5}\)?(?:[\x20./-]?[0-9]{2,5}){2,4}(?![0-9-])"), _digits(9, 12), 0.3, _PHONE_WORDS),
    Kind(
        "birth_date", re.compile(r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9/-])"), lambda _: True, 0.3,
        _words("born|birth|dob\\b|geboren|geburt|née?\\b|naissance|nacid|nacimiento"),
    ),
]
_ORDER = {name: i for i, name in enumerate([*BASE_KINDS, "iban", *(k.name for k in UNSURE)])}

Span = tuple[int, int, str, float]


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right: each domain with all it can have as its local part."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append((start, free := m.end()))
    return found


def _accounts(text: str) -> list[tuple[int, int]]:
    """Bank accounts, written closed up or with single spaces."""
    found = []
    for m in _IBAN_START.finditer(text):
        left, end = IBAN_LENGTHS.get(m[0][:2], 0), m.start()
        while left and end < len(text):
            if text[end] == " " and text[end - 1] != " ":
                end += 1
            elif text[end].isascii() and text[end].isalnum():
                left, end = left - 1, end + 1
            else:
                break
        account = text[m.start() : end].replace(" ", "")
        if not left and not text[end : end + 1].isalnum() and account == account.upper() and mod97(account):
            found.append((m.start(), end))
    return found


def _score(text: str, start: int, end: int, alone: float, words: re.Pattern) -> float:
    near = words.search(text[max(0, start - BEFORE) : start]) or words.search(text[end : end + AFTER])
    return round(alone + NEARBY * bool(near), 2)


def find_personal(text: str | None) -> list[Span]:
    """Spans (start, end, kind, score) of a text, by start and then kind."""
    text = text or ""
    spans = [(a, b, "email", _score(text, a, b, 0.6, _EMAIL_WORDS)) for a, b in _emails(text)] if "@" in text else []
    for k in KINDS:
        spans += [(*m.span(), k.name, _score(text, *m.span(), k.score, k.words)) for m in k.pattern.finditer(text) if k.valid(m[0])]
    spans += [(a, b, "iban", _score(text, a, b, 0.6, _IBAN_WORDS)) for a, b in _accounts(text)]
    for k in UNSURE:
        known, at = sorted(spans), 0
        for m in k.pattern.finditer(text):
            while at < len(known) and known[at][1] <= m.start():
                at += 1
            if k.valid(m[0]) and not (at < len(known) and known[at][0] < m.end()):
                score = _score(text, *m.span(), k.score, k.words)
                if score >= REPORTED:
                    spans.append((*m.span(), k.name, score))
    return sorted(spans, key=lambda s: (s[0], _ORDER[s[2]]))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind, _ in spans)


def personal_data(text: Column) -> Column:
    """Struct of counts per kind, a digest of the spans that are always reported, all spans as text, and their scores."""

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, scores string")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = find_personal(t)
            base = [s for s in spans if s[2] in BASE_KINDS]
            counts = [sum(s[2] == k for s in base) for k in BASE_KINDS]
            rows.append((*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), ",".join(str(s[3]) for s in spans)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans", "scores"])

    return scanned(text)


def without_personal(text: Column, mark: str = "[private]") -> Column:
    """The text with its personal data replaced by a mark; null stays null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact(t, [s[:3] for s in find_personal(t)], mark))

    return redacted(text)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return read(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("p")).select("doc_id", "p.*")
