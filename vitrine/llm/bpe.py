"""Byte-pair encoding of whole texts to ids, and decoding of ids to text.

In each word, the pair of neighbouring symbols with the lowest merge rank is
joined until no pair can be.  A priority queue holds the ranks of neighbouring
pairs over a doubly linked list of symbols; entries whose symbols have changed
since are skipped when they surface, so a word of n bytes takes O(n log n).

Results for odd input: a null, empty or white-space text has no ids and decodes
to the empty text; a special token's own string inside a text becomes that
token's id.  Other columns are left alone, so repeated rows, null identifiers
and clashing names need no care; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import heapq
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import TextEncoder, byte_symbols, limit_batches, read_vocabulary
from vitrine.tables import read


class BytePairCodec(TextEncoder):
    """Encodes texts to ids and decodes ids to text under one vocabulary."""

    #: Merging a word takes longer here than in the library, so more of them are worth the memory.
    kept_words = 600_000

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        model = self.spec["model"]
        ids: dict[str, int] = model["vocab"]
        self.tokens = pa.array([t for t, _ in sorted((ids | self.specials).items(), key=lambda x: x[1])])
        # ranks[left][right] is the rank of merging two neighbours, merged[rank] the id that replaces them.
        self.ranks: list[dict[int, int]] = [{} for _ in self.tokens]
        self.merged = [ids[a + b] for a, b in model["merges"]]
        for rank, (a, b) in enumerate(model["merges"]):
            self.ranks[ids[a]][ids[b]] = rank
        self.inner = [ids[s] for s in byte_symbols()]
        self.final = [ids[s + model["end_of_word_suffix"]] for s in byte_symbols()]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The vocabulary's strings of each row's ids with one space between them: this vocabulary names no other decoder."""
        strings = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(strings, " ")

    def merge(self, words: list[str]) -> np.ndarray:
        merged = {w: self.merge_word(w.encode()) for w in set(words)}
        return np.fromiter(itertools.chain.from_iterable(map(merged.__getitem__, words)), "<u4")

    def merge_word(self, word: bytes) -> list[int]:
        inner, ranks, merged = self.inner, self.ranks, self.merged
        ids = [inner[b] for b in word]
        ids[-1] = self.final[word[-1]]
        n = len(ids)
        # An entry is rank * n + place: the lowest rank first, and of equal ranks the leftmost.
        queue = []
        left = ids[0]
        for i in range(1, n):
            right = ids[i]
            if right in ranks[left]:
                queue.append(ranks[left][right] * n + i - 1)
            left = right
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if j >= n or ids[i] < 0 or ranks[ids[i]].get(ids[j]) != rank:
                continue  # stale: one of the two symbols has been merged meanwhile
            ids[i] = left = merged[rank]
            ids[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if ids[k] in ranks[left]:
                    heapq.heappush(queue, ranks[left][ids[k]] * n + i)
            h = before[i]
            if h >= 0 and left in ranks[ids[h]]:
                heapq.heappush(queue, ranks[ids[h]][left] * n + h)
        return [i for i in ids if i >= 0]


@functools.lru_cache(maxsize=2)
def codec(vocabulary: str) -> BytePairCodec:
    """One codec for each vocabulary and Python worker, so that known words last from task to task."""
    return BytePairCodec(vocabulary)


def encode(text: Column, vocabulary: str) -> Column:
    """Ids of each text, an array of integers."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        rows = codec(vocabulary).encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
        flat = np.concatenate([np.empty(0, "<u4"), *rows]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """Text of each array of ids; null ids decode to the empty text."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        return codec(vocabulary).decode(rows)

    return text(ids)


def encoding_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """For every document the number of ids, and digests of the ids and of the text that they decode to.

    Comparing the digests between two vocabularies' versions or two releases of
    this library shows which documents tokenise differently.
    """
    limit_batches(spark)
    vocabulary = vocabulary or read_vocabulary()
    docs = read(spark, tables_dir, "documents").select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))
    decoded = docs.withColumn("decoded", decode(F.col("ids"), vocabulary))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
