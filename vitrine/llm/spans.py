"""Spans that scanners find in texts, as columns."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


class Span(NamedTuple):
    """A finding of one ``kind``: code points from ``start`` up to ``end``; ``base`` if a fixed pattern found it."""

    start: int
    end: int
    kind: str
    base: bool


def overlaps(spans: list[Span], start: int, end: int) -> bool:
    return any(start < s.end and s.start < end for s in spans)


def find_spans(find: Callable[[str], list[Span]], kinds: tuple[str, ...], text: Column) -> Column:
    """An array of the spans in each text, by start and then by the order of ``kinds``; none for a null text."""
    fields = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("base", pa.bool_())]

    def scan(texts: pa.Array) -> pa.Array:
        order = {k: i for i, k in enumerate(kinds)}
        found = [sorted(find(t.as_py() or ""), key=lambda s: (s.start, order[s.kind])) for t in texts]
        return pa.array([[s._asdict() for s in spans] for spans in found], pa.list_(pa.struct(fields)))

    return F.arrow_udf(scan, "array<struct<start: int, end: int, kind: string, base: boolean>>")(text)


def count_of(spans: Column, kind: str) -> Column:
    """How many spans a fixed pattern found of one kind."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def base_digest(spans: Column) -> Column:
    return F.sha2(listed(F.filter(spans, lambda s: s["base"])), 256)
