"""The corpus pipeline and each of its stages, on small made-up documents with odd ones among them."""

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from vitrine.llm.words import vocabulary_path

DOCUMENTS, LABELS = "doc_id bigint, text string, n_chars int, digest string", "doc_id bigint, toxic int"
#: Made up for the test.
INSULTS, SECRET = ["grumblo", "snarfix", "blortan"], "q7Zt2XvB9kLm4RwP"


def tables(spark, folder, texts, labels):
    """The two tables that the pipeline reads; one column has the name of a stage's result."""
    rows = [(i, t, len(t or ""), "x") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(labels.items()), LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture
def corpus():
    """Texts by id, the ids of toxic ones and those of copies that go."""
    rng = random.Random(21)
    syllables = [a + b for a in "bdfgklm" for b in ("ab", "eru", "iko")]
    say = lambda: " ".join("".join(rng.choices(syllables, k=2)) for _ in range(60))
    texts = {i: say() for i in range(300)}
    toxic = set(range(0, 300, 5))
    for i in toxic:
        texts[i] += " " + " ".join(rng.sample(INSULTS, 2))
    original, similar = say(), say().split()
    exact = {400: original, 401: original.upper(), 402: original}
    near = {500 + i: " ".join([*similar[:30], f"changed{i}", *similar[31:]]) for i in range(4)}
    odd = {600: None, 601: "", 602: "one word", 603: f"{say()} password: {SECRET} {say()}"}
    return texts | exact | near | odd, toxic, {400, 401}, {501, 502, 503}


def test_what_each_stage_keeps(spark, corpus, tmp_path):
    texts, toxic, exact, near = corpus
    folder = tables(spark, tmp_path, texts, {i: int(i in toxic) for i in range(300)})
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), set(texts)
    columns = docs.columns
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:4], (toxic, exact | {600}, near, set()), strict=True):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs, left = spark.read.parquet(f"{folder}/{name}"), left - gone
        rows = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns and set(rows) == left, name
        assert all(rows[i].text == texts[i] for i in left - {603}), name
    assert rows[603].text.count("[secret]") == 1 and SECRET not in rows[603].text and rows[603].n_chars == len(rows[603].text)


def test_packed_result(spark, corpus, tmp_path):
    texts, toxic, exact, near = corpus
    packed = corpus_pipeline.run(spark, tables(spark, tmp_path, texts, {i: int(i in toxic) for i in range(300)})).collect()
    assert sorted(r.doc_id for r in packed) == sorted(set(texts) - toxic - exact - near - {600})
    library = Tokenizer.from_file(vocabulary_path())
    for r in packed:
        ids = memoryview(r.ids).cast("I").tolist()
        assert len(ids) == r.length == r.doc_tokens and ids[-1] == 1
        assert r.doc_id == 603 or ids[:-1] == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, {}, {})).count() == 0
