"""Byte-level byte-pair encoding of whole texts, and decoding, without regular expressions.

Texts are first cut into words, numbers, runs of other signs and white space, the way
the vocabulary's split pattern does.  A small automaton describes these cuts: each
character is a function from the state before it to the state after it, and such
functions can be joined in any grouping.  As there are only a few dozen different ones, a
table holds what any two of them give together, and a prefix scan over that table finds
the state after every character of many texts at once.  Neighbouring states then tell
where pieces begin.

Pieces are slices of the texts' bytes.  Each different piece is merged once in a batch,
and every worker keeps the ids of the pieces that it has met.  For each id, the byte at
which it begins in the text is kept: decoding puts the vocabulary's strings there, and
part of a text can be found from part of its ids.

Results for odd input: a null or empty text has no ids and decodes to no bytes; strings
that look like special tokens are ordinary text; repeated rows are encoded alike; other
columns are left alone, so clashing names need no care; an empty table gives an empty
result.  Texts are scanned some megabytes at a time, but never cut.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import KEPT_LENGTH, KEPT_WORDS, limit_batches, read_vocabulary, vocabulary_path
from vitrine.tables import read

#: Bytes of texts that are scanned together; a longer text is scanned alone.
BLOCK = 1 << 20
#: Longer pieces are merged one by one, with a queue.
LONG = 48
#: Rank of symbols that can't be merged.
NEVER = np.iinfo(np.int32).max

# Classes of characters.  Letters that can follow an apostrophe in 's 't 're 've 'm 'll 'd have classes of their own.
OTHER, APOSTROPHE, BLANK, WHITE, NUMBER, LETTER, ENDS, R_OR_V, E, L = range(10)
# States after a character: within which piece it is, or how much of a shortened word like 've has been seen.
START, LETTERS, NUMBERS, OTHERS, AFTER_BLANK, AFTER_WHITE, QUOTE, QUOTE_RV, QUOTE_L, SHORTENED = range(10)
# Whether a piece begins at a character: no, yes, unless it and the next one complete a shortened word, or only before a last white space.
INSIDE, BEGINS, UNLESS_SHORTENED, IF_LAST = range(4)


@functools.cache
def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version of the ``regex`` library; others may not know its newest letters yet."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    points = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, points):
            classes[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    for kind, signs in ((APOSTROPHE, "'"), (BLANK, " "), (ENDS, "stmd"), (R_OR_V, "rv"), (E, "e"), (L, "l")):
        classes[[ord(s) for s in signs]] = kind
    return classes


def after(state: int, kind: int) -> int:
    """The state after a character."""
    if kind >= LETTER:
        shortened = {(QUOTE, ENDS): SHORTENED, (QUOTE, R_OR_V): QUOTE_RV, (QUOTE, L): QUOTE_L, (QUOTE_RV, E): SHORTENED, (QUOTE_L, L): SHORTENED}
        return shortened.get((state, kind), LETTERS)
    if kind == APOSTROPHE:
        return OTHERS if state in (AFTER_BLANK, OTHERS, QUOTE) else QUOTE
    return {OTHER: OTHERS, BLANK: AFTER_BLANK, WHITE: AFTER_WHITE, NUMBER: NUMBERS}[kind]


def beginning(state: int, kind: int) -> int:
    """Whether a piece begins at a character of a kind, after a state."""
    if state == START:
        return BEGINS
    if kind in (BLANK, WHITE):
        return IF_LAST if state in (AFTER_BLANK, AFTER_WHITE) else BEGINS
    if state == QUOTE and kind >= LETTER:
        return {ENDS: INSIDE, R_OR_V: UNLESS_SHORTENED, L: UNLESS_SHORTENED}.get(kind, BEGINS)
    going_on = (LETTERS, QUOTE_RV, QUOTE_L) if kind >= LETTER else (NUMBERS,) if kind == NUMBER else (OTHERS, QUOTE)
    return INSIDE if state in (AFTER_BLANK, *going_on) else BEGINS


class Automaton:
    """All functions from states to states that texts can give, and what any two of them give together."""

    def __init__(self) -> None:
        states, kinds = range(SHORTENED + 1), range(L + 1)
        of_kind = [tuple(after(s, k) for s in states) for k in kinds]
        first = [tuple(after(START, k) for _ in states) for k in kinds]  # at the start of a text, whatever was before
        known = {f: i for i, f in enumerate(dict.fromkeys(of_kind + first))}
        waiting = list(known)
        while waiting:
            f = waiting.pop()
            for g in of_kind + first:
                joined = tuple(g[s] for s in f)
                if joined not in known:
                    known[joined] = len(known)
                    waiting.append(joined)
        self.of_kind = np.array([known[f] for f in of_kind], np.uint8)
        self.first = np.array([known[f] for f in first], np.uint8)
        joined = np.zeros((256, 256), np.uint8)
        for f, i in known.items():
            for g, j in known.items():
                joined[i, j] = known[tuple(g[s] for s in f)]
        self.joined = joined.ravel()
        self.state = np.array([f[START] for f in known], np.uint8)
        self.begins = np.array([[beginning(s, k) for k in kinds] for s in states], np.uint8)

    def join(self, f: np.ndarray, g: np.ndarray) -> np.ndarray:
        return self.joined[(f.astype(np.uint16) << 8) | g]

    def scan(self, functions: np.ndarray) -> np.ndarray:
        """For each place, all functions up to there joined: pairs are joined and scanned, then single ones put in between."""
        if len(functions) < 2:
            return functions
        whole = functions.copy()
        pairs = len(functions) // 2
        whole[1::2] = self.scan(self.join(functions[0 : 2 * pairs : 2], functions[1::2]))
        whole[2::2] = self.join(whole[1:-1:2], functions[2::2])
        return whole

    def beginnings(self, kinds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where pieces begin in texts that follow each other and start at the given places."""
        functions = self.of_kind[kinds]
        functions[starts] = self.first[kinds[starts]]
        state = self.state[self.scan(functions)]
        before = np.append(np.uint8(START), state[:-1])
        before[starts] = START
        solid = ~np.isin(kinds, (BLANK, WHITE))
        solid[starts] = False  # nothing follows the end of a text
        how = self.begins[before, kinds]
        unfinished = np.append(state[1:] != SHORTENED, True)
        return np.flatnonzero((how == BEGINS) | ((how == UNLESS_SHORTENED) & unfinished) | ((how == IF_LAST) & np.append(solid[1:], False)))


class ByteCodec:
    """Ids of texts and bytes of ids under the ranks of one vocabulary."""

    def __init__(self, ranks: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.automaton, self.known = Automaton(), {}
        size = max(self.ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.text = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([0, *map(len, tokens)])
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        # What pairs of neighbours (left * step + right) merge to; the same once more as ordered arrays.
        self.step, self.becomes = size + 1, {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.becomes[left * self.step + right] = rank
        self.pairs = np.array([*sorted(self.becomes), np.iinfo(np.int64).max])
        self.merged = np.array([*(self.becomes[p] for p in self.pairs[:-1].tolist()), NEVER], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that two neighbours merge to, which is also the merge's rank; missing neighbours are negative."""
        pair = left.astype(np.int64) * self.step + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)

    def merge_all(self, pieces: list[bytes]) -> Iterator[tuple[int, bytes]]:
        """Packed ids of each piece with its number: all pieces make their lowest-ranking merge in each turn."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        number = np.arange(len(pieces))
        ids = np.full((len(pieces), lengths.max(initial=1) + 1), -1, np.int32)
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            row, at = np.arange(len(ids)), ranks.argmin(1)
            low = ranks[row, at]
            if (done := low == NEVER).any():
                kept = ids[done] >= 0
                flat, ends = ids[done][kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
                yield from zip(number[done].tolist(), (flat[a:b] for a, b in itertools.pairwise([0, *ends])), strict=True)
                number, ids, ranks, at, low = number[~done], ids[~done], ranks[~done], at[~done], low[~done]
                row = np.arange(len(ids))
            ids[row, at] = low
            place = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, place + (place > at[:, None]), 1)
            ranks = np.take_along_axis(ranks, place[:-1] + (place[:-1] >= at[:, None]), 1)
            inner = at < ranks.shape[1]
            ranks[row[inner], at[inner]] = self.rank(low[inner], ids[row[inner], at[inner] + 1])
            later = at > 0
            ranks[row[later], at[later] - 1] = self.rank(ids[row[later], at[later] - 1], low[later])

    def merge_long(self, piece: bytes) -> bytes:
        """Packed ids of one long piece, by a queue of merges over linked symbols."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        queue = [(self.becomes[pair], i) for i, (a, b) in enumerate(itertools.pairwise(ids)) if (pair := a * self.step + b) in self.becomes]
        heapq.heapify(queue)
        before, following = list(range(-1, len(piece) - 1)), [*range(1, len(piece)), -1]
        while queue:
            rank, i = heapq.heappop(queue)
            j = following[i]
            if ids[i] < 0 or j < 0 or self.becomes.get(ids[i] * self.step + ids[j]) != rank:
                continue  # one of the two has been merged since
            ids[i], ids[j], following[i] = rank, -1, following[j]
            if following[i] >= 0:
                before[following[i]] = i
            for left, right in ((before[i], i), (i, following[i])):
                if left >= 0 and right >= 0 and (found := self.becomes.get(ids[left] * self.step + ids[right])) is not None:
                    heapq.heappush(queue, (found, left))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def packed(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of different pieces."""
        found = {p: self.known.get(p) for p in pieces}
        fresh = []
        for piece in [p for p, ids in found.items() if ids is None]:
            if (rank := self.ranks.get(piece)) is not None:
                found[piece] = rank.to_bytes(4, "little")
            elif len(piece) > LONG:
                found[piece] = self.merge_long(piece)
            else:
                fresh.append(piece)
        fresh.sort(key=len)  # pieces of like length share a matrix
        for some in itertools.batched(fresh, 4096):
            for i, ids in self.merge_all(list(some)):
                found[some[i]] = ids
        for piece in itertools.islice(fresh, KEPT_WORDS - len(self.known)):
            if len(piece) <= KEPT_LENGTH:
                self.known[piece] = found[piece]
        return [found[p] for p in pieces]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and the byte at which each begins, with the text's length at the end."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK, "right")) - 1)
            yield from self._block(texts.buffers()[2], ends[first : last + 1])
            first = last

    def _block(self, data: pa.Buffer | None, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if ends[0] == ends[-1]:
            yield from [(np.zeros(0, "<u4"), np.zeros(1, "<u4"))] * (len(ends) - 1)
            return
        data, ends = data.slice(int(ends[0]), int(ends[-1] - ends[0])), ends - ends[0]
        raw = np.frombuffer(data, np.uint8)
        points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        starts = np.unique(ends[:-1][ends[:-1] < ends[1:]])
        if len(points) == len(raw):
            cuts = self.automaton.beginnings(character_classes()[points], starts)
        else:
            byte = np.flatnonzero((raw & 0xC0) != 0x80)
            cuts = byte[self.automaton.beginnings(character_classes()[points], np.searchsorted(byte, starts))]
        cuts = np.append(cuts, len(raw))
        slices = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        packed = self.packed(slices.dictionary.to_pylist())
        pieces = pa.LargeListArray.from_arrays(pa.array(np.cumsum([0, *map(len, packed)]) // 4), pa.array(np.frombuffer(b"".join(packed), "<u4")))
        coded = pieces.take(slices.indices)
        ids, id_ends = coded.flatten().to_numpy(), coded.offsets.to_numpy()
        at = np.append(0, np.cumsum((self.ends[1:] - self.ends[:-1])[ids]))
        text_ends = id_ends[np.searchsorted(cuts, ends)].tolist()
        for (a, b), start in zip(itertools.pairwise(text_ends), ends.tolist(), strict=False):
            yield ids[a:b], (at[a : b + 1] - start).astype("<u4")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The vocabulary's strings put where each id begins; ``offsets`` may start anywhere in a text."""
        offsets = offsets.astype(np.int64) - int(offsets[0])
        source = np.repeat(self.ends[ids] - offsets[:-1], np.diff(offsets)) + np.arange(offsets[-1])
        return self.text[source].tobytes()


@functools.lru_cache(maxsize=2)
def codec(ranks: str) -> ByteCodec:
    """One codec for each vocabulary and Python worker, so that known pieces last from task to task."""
    return ByteCodec(ranks)


def encode(text: Column, ranks: str) -> Column:
    """The struct ``ids, offsets`` of each text, both packed as unsigned 32-bit little-endian integers."""

    @F.arrow_udf("struct<ids: binary, offsets: binary>")
    def encoded(texts: pa.Array) -> pa.Array:
        rows = [(ids.tobytes(), offsets.tobytes()) for ids, offsets in codec(ranks).encode(texts)]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)], ["ids", "offsets"])

    return encoded(text)


def decode(encoded: Column, ranks: str) -> Column:
    """The bytes that encoded texts stand for."""

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array, offsets: pa.Array) -> pa.Array:
        numbers = lambda values: (np.frombuffer(v.as_buffer(), "<u4") for v in values)
        return pa.array([codec(ranks).decode(i, o) for i, o in zip(numbers(ids), numbers(offsets), strict=True)], pa.binary())

    return decoded(encoded["ids"], encoded["offsets"])


def byte_encoding_round_trip(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """For every document the number of its byte-level ids, and digests of the ids and of the bytes that they decode to."""
    limit_batches(spark)
    ranks = ranks or read_vocabulary(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    docs = read(spark, tables_dir, "documents").select("doc_id", encode(F.col("text"), ranks).alias("coded"))
    decoded = docs.withColumn("decoded", decode(F.col("coded"), ranks))
    return decoded.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
