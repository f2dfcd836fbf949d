"""Packing documents into training sequences of a fixed number of tokens.

A document longer than a sequence is first cut into full windows, each a
sequence of its own; what remains is packed by best fit decreasing: longest
piece first, each into the open sequence with the least room that still holds
it.  A segment tree over the amounts of free room finds that sequence in
O(log capacity).

Each partition packs its own pieces, a window of ``WINDOW`` at a time, so no row is
shuffled and memory is bounded, however many documents there are; only the last
sequences of each window can stay half empty.

Results for odd input: a null or empty text is one piece that holds the end
token alone; repeated rows are packed once for each row; extra columns are
carried in the column ``doc``, where their names can't clash, but for the text itself; an empty table
packs to an empty result.  A piece's place depends on the order of the rows in
a partition, which a scan keeps when a lost task runs again.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from vitrine.llm.words import TextEncoder, byte_symbols, limit_batches, read_vocabulary, returning_memory
from vitrine.tables import read

CAPACITY = 2048
#: The id that closes each document.
END = 1
#: Words that the library gets in one call, which takes a few hundred bytes for each.
AT_ONCE = 2_000
#: Pieces that are packed together, in whatever batches they arrive.
WINDOW = 8_192


class LibraryEncoder(TextEncoder):
    """Merges words with the ``tokenizers`` library's own model."""

    def __init__(self, vocabulary: str):
        super().__init__(vocabulary)
        self.library = Tokenizer(Tokenizer.from_str(vocabulary).model)
        self.library.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.symbols = {byte: symbol for byte, symbol in enumerate(byte_symbols()) if byte != ord(" ")}

    def merge(self, words: list[str]) -> np.ndarray:
        ids = [np.empty(0, "<u4")]
        for some in itertools.batched(words, AT_ONCE):
            symbols = " ".join(some).encode().decode("latin-1").translate(self.symbols)
            ids += [np.array(e.ids, "<u4") for e in self.library.encode_batch_fast([symbols], add_special_tokens=False)]
        return np.concatenate(ids)


class OpenSequences:
    """Open sequences by free room, with the tightest fit found through a segment tree.

    Leaf ``r`` of the tree tells whether a sequence with room ``r`` is open, and
    each inner node whether any leaf below it does.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def put(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = True
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """A sequence with the least room of at least ``length``, and that room; it is no longer open then."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: nothing larger under this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.any[node] = False
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = False
        return sequence, room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences; no length may exceed ``capacity``."""
    places, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    sequences = OpenSequences(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if (found := sequences.take(length)) is None:
            found = used, capacity
            used += 1
        places[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            sequences.put(found[0], found[1] - length)
    return places, offsets, used


def pieces(docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """The documents as pieces of at most ``capacity`` tokens, all but each document's last one full.

    ``doc`` holds the row without its text, ``start`` the number of its ids before the piece,
    ``ids`` the piece's ids as unsigned 32-bit little-endian integers, ``length``
    their number and ``doc_tokens`` that of the whole document.
    """
    kind = "array<struct<start: bigint, length: bigint, ids: binary, doc_tokens: bigint>>"

    @F.arrow_udf(kind)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = LibraryEncoder(vocabulary)  # for one task: what idle workers keep is missing elsewhere
        for texts in returning_memory(batches):
            ends, starts, lengths, chunks, totals = [0], [], [], [], []
            for ids in encoder.encode(texts.to_pylist()):
                ids = np.append(ids, np.uint32(END)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity]
                    starts.append(start)
                    lengths.append(len(part))
                    chunks.append(part.tobytes())
                    totals.append(len(ids))
                ends.append(len(starts))
            fields = [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(chunks, pa.binary()), pa.array(totals, pa.int64())]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "ids", "doc_tokens"]))

    # Within one select, Spark adds no filter on the pieces, which would run the encoder a second time.
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns if c != text]).alias("doc"), F.inline(cut(docs[text])))


def windows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[tuple[int, np.ndarray]]:
    """A partition's number with the lengths of its next ``WINDOW`` pieces, or of those that are left."""
    partition, waiting = 0, np.empty(0, np.int64)
    for partitions, lengths in batches:
        partition = partitions[0].as_py() if len(partitions) else partition
        waiting = np.concatenate([waiting, lengths.to_numpy(zero_copy_only=False)])
        while len(waiting) >= WINDOW:
            yield partition, waiting[:WINDOW]
            waiting = waiting[WINDOW:]
    if len(waiting):
        yield partition, waiting


def place(length: Column, capacity: int = CAPACITY) -> Column:
    """Where each piece goes: the struct ``sequence_id, offset``, unique over all partitions."""

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        opened = 0
        for partition, lengths in windows(batches):
            places, offsets, used = best_fit_decreasing(lengths, capacity)
            first = (partition << 33) + opened
            opened += used
            yield pa.StructArray.from_arrays([pa.array(places + first), pa.array(offsets)], ["sequence_id", "offset"])

    return pack.asNondeterministic()(F.spark_partition_id(), length)


def pack(docs: DataFrame, vocabulary: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` of the documents with the ``sequence_id`` and ``offset`` that each is packed at."""
    limit_batches(docs.sparkSession)
    cuts = pieces(docs, vocabulary, text, capacity)
    return cuts.withColumn("place", place(F.col("length"), capacity)).select(*cuts.columns, "place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces joined up: for each sequence its ``ids`` and how many there are, ready for a trainer to pad."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens: one row for each piece, with a checksum of its ids."""
    packed = pack(read(spark, tables_dir, "documents"), vocabulary or read_vocabulary())
    return packed.select("doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
