"""Fill-in-the-middle examples against a plain statement of their rules, on made-up texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import infilling

ODD = [None, "", " ", "word", "é1 a\nb", "x <P> y", "<M>", "<S", "🙂 don't 中文", "a" * 70_000 + "!", "ab " * 40_000, "!?" * 50_000]


def expected(doc_id, text):
    """The example, token by token."""
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    low, high = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples(spark):
    rng = random.Random(1)
    texts = ODD * 4 + ["".join(rng.choices("ab <>PSM.é", k=rng.randrange(80))) for _ in range(300)]
    ids = [None if i % 50 == 49 else i for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(ids, texts, texts, strict=True)), "doc_id long, text string, output string")
    found = infilling.fill_in_middle(rows).withColumn("again", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(texts) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc.doc_id, r.doc.text)
        assert r.again == (r.doc.text or "")
    assert infilling.fill_in_middle(rows.limit(0)).count() == 0


@pytest.mark.parametrize("share, kind", [(0.01, infilling.Listed), (0.5, infilling.Bitmap), (0.9999, infilling.Runs)])
def test_selection_in_every_container(share, kind):
    rng = np.random.default_rng(2)
    places = np.flatnonzero(rng.random(200_000) < share)
    places = places[(places < 70_000) | (places > 140_000)]  # leaves one span empty but for its edges
    places = np.unique(np.append(places, [0, 200_000]))
    ends = infilling.Boundaries(places)
    assert kind in {type(c) for c in ends.containers} and ends.tokens == len(places) - 1
    for rank in [0, len(places) - 1, *rng.integers(len(places), size=300).tolist()]:
        assert ends.select(rank) == places[rank]
