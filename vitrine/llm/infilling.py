"""Fill-in-the-middle examples: documents whose middle a model learns to fill in.

Texts are cut at token boundaries only: a run of letters or any other single
character is a token.  The boundaries of a text form a set of positions kept as
compressed containers, one for each 65,536 characters: a sorted array where they are
rare, a bitmap where they are common, and runs where they follow each other.  With the
containers' cumulative sizes, the position after any number of tokens is found by a
search for its container and a selection within it, so two of them give both cuts.

What becomes of a document depends on its identifier and the seed alone, so a rerun,
or another order of the rows, gives the same examples.

Results for odd input: null and empty texts, and texts that hold one of the marks
themselves, stay plain; a null identifier counts as an empty one; repeated rows give
repeated examples; other columns are carried in ``doc``, where their names can't clash;
an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import limit_batches
from vitrine.tables import read

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Positions that share a container.
SPAN = 1 << 16


@dataclass(frozen=True)
class Listed:
    """Positions one by one."""

    places: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.places[rank])


@dataclass(frozen=True)
class Bitmap:
    """A bit for each position, and how many are set up to the end of each word of 64."""

    words: np.ndarray
    totals: np.ndarray

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.totals, rank, "right"))
        before = int(self.totals[word - 1]) if word else 0
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        return 64 * word + int(np.flatnonzero(bits)[rank - before])


@dataclass(frozen=True)
class Runs:
    """First positions of runs, and how many positions there are up to the end of each."""

    starts: np.ndarray
    totals: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.totals, rank, "right"))
        return int(self.starts[run]) + rank - (int(self.totals[run - 1]) if run else 0)


def container(places: np.ndarray) -> Listed | Bitmap | Runs:
    """The smallest container for ascending positions under ``SPAN``."""
    firsts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(places), SPAN // 8):
        return Runs(places[firsts].astype(np.uint16), np.append(firsts[1:], len(places)))
    if 2 * len(places) <= SPAN // 8:
        return Listed(places.astype(np.uint16))
    bits = np.zeros(SPAN, np.uint8)
    bits[places] = 1
    words = np.packbits(bits, bitorder="little").view("<u8")
    return Bitmap(words, np.cumsum(np.bitwise_count(words), dtype=np.int64))


class Boundaries:
    """Where the tokens of a text end: position 0 and the end of each token, in characters."""

    def __init__(self, places: np.ndarray):
        edges = np.searchsorted(places, np.arange(0, int(places[-1]) + SPAN + 1, SPAN))
        self.containers = [container(places[a:b] - SPAN * i) if b > a else None for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
        self.totals = edges[1:]

    @classmethod
    def of(cls, text: str) -> Boundaries:
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        letter = ((points | 32) - ord("a")) < 26  # unsigned, so smaller signs wrap to large numbers
        inside = letter[1:] & letter[:-1]
        return cls(np.concatenate([[0], np.flatnonzero(~inside) + 1, [len(points)]]) if len(points) else np.zeros(1, int))

    @property
    def tokens(self) -> int:
        return int(self.totals[-1]) - 1

    def select(self, rank: int) -> int:
        """The position after the first ``rank`` tokens."""
        at = int(np.searchsorted(self.totals, rank, "right"))
        return SPAN * at + self.containers[at].select(rank - (int(self.totals[at - 1]) if at else 0))


def cuts(text: Column, one: Column, other: Column) -> Column:
    """The struct ``n, low, high``: a text's number of tokens, and the positions that two random numbers choose."""

    @F.arrow_udf("struct<n: bigint, low: int, high: int>")
    def choose(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for t, a, b in zip(texts, ones.to_pylist(), others.to_pylist(), strict=True):
            ends = Boundaries.of(t.as_py() or "")
            ranks = sorted((a % (ends.tokens + 1), b % (ends.tokens + 1)))
            found.append((ends.tokens, *map(ends.select, ranks)))
        n, low, high = np.array(found, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(n), pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32))], ["n", "low", "high"])

    return choose(text, one, other)


def fill_in_middle(docs: DataFrame, text: str = "text", key: str = "doc_id", seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """Each document (``doc``) as a training example ``output`` of some ``form``.

    ``share`` percent of the texts are cut in three; the others stay ``plain``.  Of the cut
    ones, ``suffix_first`` percent put the suffix before the prefix (``spm``), the others
    after it (``psm``).  ``n`` is the number of tokens; ``prefix_chars`` and
    ``middle_chars`` are null for plain texts.
    """
    limit_batches(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[key].cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
    whole = F.coalesce(docs[text], F.lit(""))
    plain = (whole == "") | F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE)) | (draw(2) % 100 >= share)
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), whole.alias("whole"), form.alias("form"), cuts(docs[text], draw(0), draw(1)).alias("cut"))
    low, high = F.col("cut.low"), F.col("cut.high")
    prefix, middle = F.col("whole").substr(F.lit(1), low), F.col("whole").substr(low + 1, high - low)
    suffix = F.col("whole").substr(high + 1, F.char_length("whole"))
    mark = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    return cut.select(
        "doc", "cut.n", "form",
        F.when(F.col("form") != "plain", low).cast("bigint").alias("prefix_chars"),
        F.when(F.col("form") != "plain", high - low).cast("bigint").alias("middle_chars"),
        F.when(F.col("form") == "psm", mark(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
        .when(F.col("form") == "spm", mark(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
        .otherwise(F.col("whole")).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    part = lambda i: F.get(F.split(output, "<[PSM]>", -1), F.lit(i))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, its cuts, and digests of the example and of the text rebuilt from it."""
    examples = fill_in_middle(read(spark, tables_dir, "documents"))
    return examples.select(
        "doc.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
