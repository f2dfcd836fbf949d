"""Word shingles of texts as sets of 64-bit hashes, and fast similarity sketches of such sets.

Words are what stands between white space, with A to Z in lower case.  A text's
set holds each run of five words once; a text with fewer words is one shingle.

A sketch has one coordinate for each of ``COORDINATES`` bins.  In each round
every shingle is thrown into a bin by a new hash, and a bin keeps its smallest
value, a value of an earlier round being smaller than any later one.  A first
half of rounds throws at random; each round of the second half aims every shingle
at one bin in turn, so that no bin stays empty even for a single shingle.  Two
sets share a coordinate with the probability of their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
COORDINATES = 128  # a power of two
#: Bytes, and thrown hashes, that are worked on at a time.
BLOCK = 1 << 20
THROWN = 1536

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers; different ones stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _numbers(count: int, seed: int) -> np.ndarray:
    """Fixed random-looking 64-bit integers, the first ones the same for any ``count``."""
    return mix((np.arange(count, dtype=np.uint64) + np.uint64(1 + (seed << 40))) * np.uint64(0x9E3779B97F4A7C15))


_LETTERS = _numbers(256, 1)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_PLACES = _numbers(WORDS, 3) | np.uint64(1)
_FEWER = _numbers(WORDS, 4)


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK)))
        lengths = ends[i:j] - starts[i:j]
        firsts = np.cumsum(lengths) - lengths
        place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
        letters = _LETTERS[data[place + np.repeat(starts[i:j], lengths)]] * _numbers(int(lengths.max()), 2)[place]
        hashes[i:j] = mix(np.add.reduceat(letters, firsts) + lengths.astype(np.uint64))
        i = j
    return hashes


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for a null, empty or blank one."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    sets, i = [], 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + BLOCK, side="right")) - 1)
        sets += _block_sets(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        i = j
    return sets


def _block_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    letter = ~_SPACES[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    edge = np.concatenate([[False], letter, [False]])
    starts = np.flatnonzero(letter & (~edge[:-2] | cut[:-1]))
    ends = np.flatnonzero(letter & (~edge[2:] | cut[1:])) + 1
    words = _word_hashes(data, starts, ends)
    runs = sum(_PLACES[k] * words[k : len(words) - WORDS + 1 + k] for k in range(WORDS)) if len(words) >= WORDS else words[:0]
    runs = mix(runs)
    first = np.searchsorted(starts, bounds)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a : b - WORDS + 1]))
        elif b > a:
            sets.append(mix((_PLACES[: b - a] * words[a:b]).sum(keepdims=True) + _FEWER[b - a]))
        else:
            sets.append(words[:0])
    return sets


_ROUNDS = _numbers(2 * COORDINATES, 5)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The fast similarity sketch of a set that isn't empty."""
    filled = np.full(COORDINATES, np.iinfo(np.uint64).max)
    rounds, at_once = 2 * COORDINATES, -(-THROWN // len(shingles))
    for i in range(0, rounds, at_once):
        now = np.arange(i, min(i + at_once, rounds))
        thrown = mix(shingles[None, :] ^ _ROUNDS[now][:, None])
        bins = np.where(now[:, None] < COORDINATES, thrown & np.uint64(COORDINATES - 1), now[:, None] - COORDINATES).astype(np.int64)
        values = now.astype(np.uint64)[:, None] << np.uint64(55) | thrown >> np.uint64(9)
        np.minimum.at(filled, bins.ravel(), values.ravel())
        if filled.max() < np.iinfo(np.uint64).max:
            break
    return filled
