"""Personal data in texts, from labelers that vote and a classifier that learns from their votes.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  Looser
patterns propose further candidates: numbers without a country code and e-mail
addresses written out in words.  For every candidate in the corpus, labelers by
pattern, word list and context vote for, against or not at all.  Expectation
maximisation estimates from all votes together how reliable each labeler is, and a
logistic classifier learns the resulting probabilities from votes and shape.  Loose
candidates that it accepts are added to what the fixed patterns found.

Only counts of equal vote and shape patterns leave the tasks; there are at most a
few thousand of these however large the corpus.

Results for odd input: a null or empty text has no spans; a corpus without
candidates needs no classifier; other columns are left alone; an empty table gives
an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.spans import Span, base_digest, count_of, find_spans, listed, overlaps
from vitrine.tables import read

KINDS = ("email", "ip", "card", "phone", "written_email", "local_phone")
THRESHOLD = 0.5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WRITTEN = re.compile(r"\b[A-Za-z0-9._-]{1,64}\x20?[\[(]?\x20?at\x20?[\])]?\x20?[A-Za-z0-9-]{1,64}\x20?[\[(]?\x20?dot\x20?[\])]?\x20?[A-Za-z]{2,10}\b")
_NUMBER = re.compile(r"(?<![0-9+.])\(?[0-9]{2,5}\)?[\x20./-][0-9]{2,5}(?:[\x20./-]?[0-9]{2,5}){1,3}(?![0-9])")

#: Top-level domains of most e-mail addresses.
_DOMAINS = frozenset("com org net edu gov info io de fr es it uk us eu ch at nl be pl ca au jp cn in br mx example".split())
#: First digits of card numbers by issuer.
_ISSUERS = ("34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "65")
#: Country calling codes of one or two digits.
_CALLING = ("1", "20", "27", "30", "31", "32", "33", "34", "36", "39", "4", "5", "60", "61", "62", "63", "64", "65", "66", "7", "81", "82", "84", "86", "9")
_FOR = re.compile(r"(?i)\b(e-?mail|mail|contact|write|reach|phone|tel|call|mobile|fax|card|visa|pay|ip|address|host|from)\b[^\n]{0,20}$")
_AGAINST = re.compile(r"(?i)\b(version|isbn|order|invoice|total|page|section|release|price|id|no)\b[^\n]{0,12}$")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right; going by the @ signs keeps long runs without one cheap."""
    found, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at)):
            found.append((start, m.end()))
            last = m.end()
        at = text.find("@", max(at + 1, last))
    return found


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def fixed_spans(text: str) -> list[Span]:
    """What the fixed patterns find."""
    spans = [Span(a, b, "email", True) for a, b in emails(text)]
    spans += [Span(*m.span(), "ip", True) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [Span(*m.span(), "card", True) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    return spans + [Span(*m.span(), "phone", True) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def loose_spans(text: str, found: list[Span]) -> list[Span]:
    """Further candidates, outside of what is ``found``."""
    spans = [Span(*m.span(), "written_email", False) for m in _WRITTEN.finditer(text)] if "dot" in text else []
    spans += [Span(*m.span(), "local_phone", False) for m in _NUMBER.finditer(text) if 7 <= len(_digits(m[0])) <= 12]
    return [s for s in spans if not overlaps(found, s.start, s.end)]


def features(text: str, span: Span) -> str:
    """Kind, four votes (``+`` for, ``-`` against, ``0`` none) and shape of a candidate, as one short string."""
    value, before, after = text[span.start : span.end], text[max(0, span.start - 40) : span.start], text[span.end : span.end + 1]
    digits = _digits(value)
    gazetteer = {
        "email": value.rpartition(".")[2].lower() in _DOMAINS, "written_email": value.split()[-1].lower() in _DOMAINS,
        "ip": not value.startswith(("0.", "127.", "255.")), "card": digits.startswith(_ISSUERS), "phone": digits.startswith(_CALLING), "local_phone": digits.startswith("0") or value.startswith("("),
    }[span.kind]
    context = "+" if _FOR.search(before) else "-" if _AGAINST.search(before) else "0"
    alone = not (before[-1:].isalnum() or after.isalnum() or before[-1:] in tuple("$#/=_"))
    votes = "".join(("+" if span.base else "0", "+" if gazetteer else "-", context, "+" if alone else "-"))
    return f"{KINDS.index(span.kind)}{votes}{min(len(digits), 19):02d}{min(len(re.findall('[^A-Za-z0-9]', value)), 9)}"


def reliabilities(votes: np.ndarray, counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Probability that each pattern of votes (1, -1 or 0) marks personal data, by expectation maximisation.

    Each labeler has a chance of its own for every vote on true and on false candidates.
    """
    truth = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
    for _ in range(turns):
        odds = np.zeros(len(votes))
        for side, sign in ((truth * counts, 1), ((1 - truth) * counts, -1)):
            odds += sign * np.log(side.sum() + 1)
            for labeler in votes.T:
                heard = np.array([side[labeler == v].sum() + 1 for v in (-1, 0, 1)])
                odds += sign * np.log(heard / heard.sum())[labeler + 1]
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def encoded(patterns: list[str]) -> np.ndarray:
    """Inputs of the classifier for feature strings: a column for each kind, vote, number of digits and of signs."""
    rows = np.zeros((len(patterns), 6 + 12 + 20 + 10 + 1))
    for row, p in zip(rows, patterns, strict=True):
        row[[int(p[0]), *(6 + 3 * i + "-0+".index(v) for i, v in enumerate(p[1:5])), 18 + int(p[5:7]), 38 + int(p[7]), 48]] = 1
    return rows


@dataclass(frozen=True)
class SpanClassifier:
    weights: np.ndarray

    def accepts(self, patterns: list[str]) -> np.ndarray:
        return encoded(patterns) @ self.weights >= np.log(THRESHOLD / (1 - THRESHOLD))


def learn_spans(docs: DataFrame, text: Column) -> SpanClassifier | None:
    """The classifier taught by the votes on every candidate of a corpus; none if it has no candidates."""

    def candidates(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            t = t.as_py() or ""
            found = fixed_spans(t)
            rows.append([features(t, s) for s in found + loose_spans(t, found)])
        return pa.array(rows, pa.list_(pa.string()))

    seen = docs.select(F.explode(F.arrow_udf(candidates, "array<string>")(text)).alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    if not seen:
        return None
    patterns, counts = [r.pattern for r in seen], np.array([r["count"] for r in seen], float)
    truth = reliabilities(np.array([["-0+".index(v) - 1 for v in p[1:5]] for p in patterns]), counts)
    inputs, share = encoded(patterns), counts / counts.sum()
    weights = np.zeros(inputs.shape[1])
    for _ in range(2_000):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (share * (guess - truth)) + 1e-4 * weights)
    return SpanClassifier(weights)


def find_personal(classifier: SpanClassifier | None, text: Column) -> Column:
    """The spans of personal data in each text."""

    def find(text: str) -> list[Span]:
        found = fixed_spans(text)
        loose = loose_spans(text, found) if classifier else []
        if loose:
            accepted = classifier.accepts([features(text, s) for s in loose])
            found = found + [s for s, yes in zip(loose, accepted, strict=True) if yes]
        return found

    return find_spans(find, KINDS, text)


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document: counts for each fixed pattern, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", find_personal(learn_spans(docs, F.col("text")), F.col("text")).alias("found"))
    spans = F.col("found")
    counts = [count_of(spans, kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, base_digest(spans).alias("base_sha256"), listed(spans).alias("spans"))
