"""From text to token ids by a public vocabulary file, with each different word encoded once.

The vocabulary is a ``tokenizers`` JSON file of the kind whose words end in a
suffix such as ``</w>``: text is composed (NFC), lower-cased and cut into letter
runs, single digits and runs of other signs; each word becomes byte symbols,
which merges then join.  Real text repeats its words, so each worker keeps the
ids of the words that it has met.  How words are merged is left to subclasses.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import SparkSession

#: Words whose ids a Python worker keeps; further words are encoded whenever they come up.
KEPT_WORDS = 200_000
#: Longer words are rare and not worth keeping.
KEPT_LENGTH = 40
#: White space as the vocabulary's split pattern sees it; Arrow also cuts at U+001C to U+001F.
SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
SEPARATORS = "\x1c\x1d\x1e\x1f"


def vocabulary_path(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str | None = None) -> str:
    """The file's content, which jobs send to the tasks, so that executors need no copy of the file."""
    with open(path or vocabulary_path(), encoding="utf-8") as f:
        return f.read()


def limit_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Let the session send Python so many rows at a time: a batch's texts and ids are in memory together."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def returning_memory(batches: Iterator[pa.RecordBatch | pa.Array]) -> Iterator[pa.RecordBatch | pa.Array]:
    """The batches of a task; after the last one, memory that Arrow holds unused goes back to the system.

    Spark keeps a task's Python worker for a while, and what it holds then is missing in the next stage.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def byte_symbols() -> list[str]:
    """A printable character for each byte: itself where it is printable, else the next unused one from U+0100."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TextEncoder:
    """Ids of whole texts; a subclass says how the symbols of words are merged.

    A batch's texts are cut at white space and each different piece is encoded once.
    """

    kept_words = KEPT_WORDS

    def __init__(self, vocabulary: str):
        self.spec = json.loads(vocabulary)
        self.specials = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.at_specials = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        split = next(p for p in self.spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"] + "|\n").findall
        ids, suffix = self.spec["model"]["vocab"], self.spec["model"]["end_of_word_suffix"]
        #: Whether an id closes a word, as the last one of every word does and no other.
        self.closes = np.zeros(max([*ids.values(), *self.specials.values()]) + 1, bool)
        self.closes[[i for token, i in ids.items() if token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[str]) -> np.ndarray:
        """The ids of all words, one after the other."""
        raise NotImplementedError

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each whole text as unsigned 32-bit integers; none for a null or empty text."""
        # The string of a special token stands for that token, so every second part is one.
        cut = [self.at_specials.split(t) if t and any(s in t for s in self.specials) else [t or ""] for t in texts]
        plain = iter(self._plain([p for parts in cut for p in parts[::2]]))
        return [next(plain) if len(parts) == 1 else np.concatenate([np.array([self.specials[p]], "<u4") if i % 2 else next(plain) for i, p in enumerate(parts)]) for parts in cut]

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        # str.lower() gives a word's last capital sigma a form of its own; the vocabulary's rule goes letter by letter.
        lowered = pa.array([unicodedata.normalize("NFC", t).replace("\u03a3", "\u03c3").lower() for t in texts], pa.large_string())
        odd = any(s in t for t in texts for s in SEPARATORS)
        pieces = pc.split_pattern_regex(lowered, SPACE) if odd else pc.utf8_split_whitespace(lowered)
        coded = pieces.values.dictionary_encode()
        packed = self._packed(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<u4"))).take(coded.indices)
        flat, ends = ids.values.to_numpy(), ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
        return [flat[a:b] for a, b in itertools.pairwise(ends.tolist())]

    def _packed(self, pieces: list[str]) -> list[bytes]:
        """Packed 32-bit ids of different pieces of text without white space."""
        fresh = [p for p in pieces if p not in self.known]
        found = self.words("\n".join([*fresh, ""]))
        ids = self.merge([w for w in found if w != "\n"]).astype("<u4")
        word_ends = np.append(0, np.flatnonzero(self.closes[ids]) + 1)
        line_ends = np.array([i for i, w in enumerate(found) if w == "\n"], np.int64)
        ends, raw = 4 * word_ends[line_ends - np.arange(len(line_ends))], ids.tobytes()
        room = self.kept_words - len(self.known)
        self.known.update(zip(fresh, [raw[a:b] for a, b in itertools.pairwise([0, *ends.tolist()])], strict=True))
        packed = list(map(self.known.__getitem__, pieces))
        for i, piece in enumerate(fresh):
            if i >= room or len(piece) > KEPT_LENGTH:
                del self.known[piece]
        return packed
