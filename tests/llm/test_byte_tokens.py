"""Byte-level encoding against the tiktoken library, on made-up texts."""

import base64
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from vitrine.llm import byte_tokens
from vitrine.llm.words import read_vocabulary, vocabulary_path

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [
    None, "", " ", "  \n", "don't we'll  they've 'red 'r' 'll's ''s 's's", "a  b\n\n c\t d  e", "'", "x'", "'l", "l'l", "'ve", "<|endoftext|>",
    "über 1234 ½ ² 中文 ไทย é ́ 🙂👍🏽 \x1c \x85 　x", "a" * 3000, "\U0010fffe ͸ ꟍ", "xyzzy" * 40 + "!" * 99, "'" * 70,
]


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    known = {base64.b64decode(t): int(r) for t, r in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})


def test_ids_equal_the_library(ranks, library):
    rng = random.Random(1)
    signs = [*"''''  \n\tstmdrvel lx19.,!?-", " ", "é", "中", "🙂", "٣"]
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000)]
    own = byte_tokens.ByteCodec(ranks)
    for text, (ids, offsets) in zip(texts, own.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == library.encode_ordinary(text or ""), text
        assert own.decode(ids, offsets) == (text or "").encode()
        half = len(ids) // 2
        assert own.decode(ids[half:], offsets[half:]) == (text or "").encode()[int(offsets[half]) :]


def test_classes_of_all_characters(ranks, library):
    """Between two letters, each character shows its class by what it joins."""
    texts = [f"a{chr(c)}a{chr(c)}1 {chr(c)}" for c in range(0x110000) if unicodedata.category(chr(c)) not in ("Cs", "Cn") and c % 7 in (0, 3)]
    for text, (ids, _) in zip(texts, byte_tokens.ByteCodec(ranks).encode(pa.array(texts)), strict=True):
        assert ids.tolist() == library.encode_ordinary(text), text


def test_blocks_and_sliced_batches(ranks, monkeypatch):
    texts, own = pa.array(TEXTS * 3), byte_tokens.ByteCodec(ranks)
    whole = [ids.tolist() for ids, _ in own.encode(texts)]
    monkeypatch.setattr(byte_tokens, "BLOCK", 50)
    assert [ids.tolist() for ids, _ in own.encode(texts.slice(5))] == whole[5:]


def test_encoding_in_spark(spark, ranks, library):
    rows = spark.createDataFrame([(t, 1) for t in TEXTS], "text string, ids int")
    coded = rows.select("text", byte_tokens.encode(F.col("text"), ranks).alias("coded"))
    found = coded.select("text", "coded.ids", byte_tokens.decode(F.col("coded"), ranks).alias("decoded")).collect()
    assert len(found) == len(TEXTS)
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    assert rows.limit(0).select(byte_tokens.encode(F.col("text"), ranks)).count() == 0
