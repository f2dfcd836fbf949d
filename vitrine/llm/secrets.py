"""Secrets in texts: fixed patterns, and formats learned from what these find.

Patterns find assignments such as ``token = ...``, access keys and long hex
digests.  The credentials that they find in the corpus, and ordinary long words
beside them, teach two probabilistic automata.  Every other long run of credential
characters is then scored by how much likelier the first automaton is to write it;
likely ones are found as kind ``format``.  Of a run that a pattern covers in part, the
rest is scored.

Results for odd input: a null or empty text has no spans; where a corpus holds no
credentials there is no format to learn and only the patterns apply; other columns
are left alone; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.automata import Automaton, infer
from vitrine.llm.spans import Span, base_digest, count_of, find_spans, listed, overlaps
from vitrine.session import materialize
from vitrine.tables import read

KINDS = ("assign", "access", "hex", "format")
#: Distinct credentials, and as many ordinary words, that the automata are learned from: those with the smallest hashes.
EXAMPLES = 1_500
#: Longer examples teach no more about a format.
EXAMPLE_LENGTH = 200
#: Bits for each character by which a credential must be the likelier reading.
MARGIN = 0.75
#: Characters of the shortest credential.
SHORTEST = 8

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
_WORD = re.compile(r"[^\W_]{8,}")
#: Characters count by class, so that a format shows and not a single value.
_CLASSES = {**dict.fromkeys("0123456789", "9"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"), **dict.fromkeys("ABCDEF", "A"), **dict.fromkeys("GHIJKLMNOPQRSTUVWXYZ", "G")}
_TABLE = str.maketrans(_CLASSES)
_SYMBOLS = 12


def known_secrets(text: str) -> list[tuple[Span, str]]:
    """What the fixed patterns find, each with its credential."""
    found = [(Span(m.start(), m.end(), "assign", True), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(Span(m.start(), m.end(), "access", True), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [(Span(m.start(), m.end(), "hex", True), m[0]) for m in _HEX.finditer(text)]


@dataclass(frozen=True)
class Formats:
    """Automata of credentials and of ordinary words."""

    credentials: Automaton
    words: Automaton

    def margin(self, run: str) -> float:
        """Bits for each character by which a run reads more like a credential than like a word."""
        run = run.translate(_TABLE)
        return (self.credentials.likelihood(run, _SYMBOLS) - self.words.likelihood(run, _SYMBOLS)) / len(run)


def examples(texts: pa.Array) -> pa.Array:
    """Credentials of each text, and its longest word outside of them."""
    rows = []
    for text in texts:
        text = text.as_py() or ""
        secrets = known_secrets(text)
        spans = [s for s, _ in secrets]
        words = [m[0] for m in _WORD.finditer(text) if not overlaps(spans, *m.span())]
        row = [{"value": v, "secret": True} for _, v in secrets] + [{"value": w, "secret": False} for w in [max(words, key=len, default="")] if w]
        rows.append([x for x in row if len(x["value"]) <= EXAMPLE_LENGTH])
    return pa.array(rows, pa.list_(pa.struct([("value", pa.string()), ("secret", pa.bool_())])))


def learn_formats(spark: SparkSession, text: Column, docs: DataFrame) -> Formats | None:
    """Formats of the credentials in a corpus; none if it holds no credentials or no words."""
    found = docs.select(F.inline(F.arrow_udf(examples, "array<struct<value: string, secret: boolean>>")(text))).distinct()
    found = materialize(spark, found, "credentials")
    secrets, words = (
        [r.value.translate(_TABLE) for r in found.filter(F.col("secret") == which).orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect()] for which in (True, False)
    )
    return Formats(infer(secrets), infer(words)) if secrets and words else None


def uncovered(spans: list[Span], start: int, end: int) -> list[tuple[int, int]]:
    """The parts from ``start`` up to ``end`` outside of all spans that are long enough for a credential."""
    parts = []
    for s in sorted(s for s in spans if start < s.end and s.start < end):
        parts.append((start, s.start))
        start = max(start, s.end)
    return [(a, b) for a, b in [*parts, (start, end)] if b - a >= SHORTEST]


def scan(formats: Formats | None, text: str) -> list[Span]:
    """The secrets of one text."""
    spans = [s for s, _ in known_secrets(text)]
    if formats:
        runs = [part for m in _RUN.finditer(text) for part in uncovered(spans, *m.span())]
        spans += [Span(a, b, "format", False) for a, b in runs if formats.margin(text[a:b]) >= MARGIN]
    return spans


def find_secrets(formats: Formats | None, text: Column) -> Column:
    """The spans of secrets in each text."""
    return find_spans(lambda text: scan(formats, text), KINDS, text)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one mark."""
    step = lambda done, s: F.when(s["end"] <= done["at"], done).otherwise(F.struct(
        F.concat(done["out"], F.when(s["start"] >= done["at"], F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).otherwise(F.lit(""))).alias("out"),
        s["end"].alias("at"),
    ))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text) - done["at"]))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts for each fixed pattern, and all spans."""
    docs = read(spark, tables_dir, "documents")
    found = docs.select("doc_id", find_secrets(learn_formats(spark, F.col("text"), docs), F.col("text")).alias("found"))
    spans = F.col("found")
    counts = [count_of(spans, kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, base_digest(spans).alias("base_sha256"), listed(spans).alias("spans"))
