"""The digests that the text queries return, against plain patterns and the public library."""

import hashlib
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import bpe, packing, personal, secrets
from vitrine.llm.words import vocabulary_path

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


def corpus(spark, folder, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def mixed(seed, fragments):
    rng = random.Random(seed)
    return [None, "", *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(400))]


def base_spans(text, kinds):
    """``kind:start:end`` of what the patterns match and the conditions accept."""
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, accept) in enumerate(kinds) for m in re.finditer(pattern, text or "") if accept(m)]
    return [s for *_, s in sorted(found)]


def check_spans(rows, texts, kinds):
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        expected = base_spans(texts[r.doc_id], kinds)
        assert r.base_sha256 == sha(",".join(expected)), texts[r.doc_id]
        assert [r[f"n_{kind}"] for kind, *_ in kinds] == [sum(s.startswith(kind + ":") for s in expected) for kind, *_ in kinds]
        spans = r.spans.split(",") if r.spans else []
        assert [s for s in spans if s in expected] == expected and [int(s.split(":")[1]) for s in spans] == sorted(int(s.split(":")[1]) for s in spans)


def test_secrets(spark, tmp_path):
    """Credentials are made up for the test."""
    kinds = [
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32),
    ]
    texts = mixed(1, ["password", "Api_Key", "token", "ſecret", "secret", '"', " ", " = ", ":", "abcdefgh", "x1", "AKIA", "Q7Q7Q7Q7", "deadbeef01234567", "é", "\n", "=", "words "])
    check_spans(secrets.secret_spans(spark, corpus(spark, tmp_path, texts)).collect(), texts, kinds)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, tmp_path):
    """Addresses and numbers are made up for the test."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    texts = mixed(2, ["jo.x", "@", "mail", ".de", ".", "10.0.0.7", "300.1", " ", "-", "4111 1111 1111 1111", "5500000000000004", "+49 (30) ", "123456", "7", "é", "\n", "call "])
    check_spans(personal.personal_spans(spark, corpus(spark, tmp_path, texts)).collect(), texts, kinds)


def test_token_ids(spark, tmp_path):
    texts = mixed(3, ["some ", "Words", "é", "中文", " ", "\n", "123", "<|endoftext|>", "a" * 50, "!?", "🙂"]) + ["long text " * 3000]
    library, folder = Tokenizer.from_file(vocabulary_path()), corpus(spark, tmp_path, texts)
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for r in bpe.encoding_round_trip(spark, folder).collect():
        own = ids[r.doc_id]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(own), sha(" ".join(map(str, own))), sha(library.decode(own, skip_special_tokens=False)))
    pieces = packing.packed_documents(spark, folder).collect()
    for r in pieces:
        own = [*ids[r.doc_id], 1]
        assert (r.doc_tokens, r.ids_crc32) == (len(own), zlib.crc32(np.array(own[r.start : r.start + r.length], "<u4").tobytes()))
    assert sum(r.length for r in pieces) == sum(len(own) + 1 for own in ids)


def test_votes_reveal_their_reliability():
    """Three labelers that are mostly right and one that guesses."""
    rng = np.random.default_rng(4)
    truth = rng.random(5000) < 0.4
    right = rng.random((5000, 4)) < [0.9, 0.85, 0.8, 0.5]
    votes = np.where(right == truth[:, None], 1, -1)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    believed = personal.reliabilities(patterns, counts.astype(float))[which.ravel()]
    assert ((believed > 0.5) == truth).mean() > 0.9
    assert believed[truth].mean() > 0.8 > 0.2 > believed[~truth].mean()


def test_loose_candidates_are_judged_by_their_surroundings(spark):
    """Addresses and numbers are made up for the test."""
    rng = random.Random(5)
    good = [f"please call (0{rng.randint(20, 99)}) {rng.randint(100, 999)} {rng.randint(1000, 9999)} or mail jo{i}@mail.example" for i in range(60)]
    bad = [f"see invoice {rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(1000, 9999)}/ for details" for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in good + bad], "text string")
    found = docs.select("text", personal.find_personal(personal.learn_spans(docs, F.col("text")), F.col("text")).alias("s")).collect()
    kinds = {r.text: {s.kind for s in r.s} for r in found}
    assert all("local_phone" in kinds[t] for t in good) and not any(kinds[t] for t in bad)
