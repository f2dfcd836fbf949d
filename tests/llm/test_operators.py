"""Text operators against brute force, round trips and held-out labels, on small made-up rows with odd ones among them."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import bpe, copies, near_copies, neighbours, packing, personal, preferences, secrets, sharding, toxicity
from vitrine.llm.words import read_vocabulary, vocabulary_path


DOCUMENTS = "doc_id bigint, text string, kept string, shard int"  # the last two clash with names of results
ODD = [None, "", "  \t\n", "ΑΣ ΣΑΣ don't", "J̌ x\x1cy a<|endoftext|>b 123", "é ́ à̖ 🙂👍🏽", "中文 ไทย", "a" * 3000, "!!!... ,., x.,"]


def documents(spark, texts):
    rows = [(None if i % 7 == 6 else i, t, "x", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(2)


def words(rng, count):
    return [" ".join(rng.choices([a + b for a in "bdfgklm" for b in ("ab", "eru", "iko")], k=rng.randint(1, 60))) for _ in range(count)]


def test_encoding_equals_the_library():
    library, own, fast = Tokenizer.from_file(vocabulary_path()), bpe.BytePairCodec(read_vocabulary()), packing.LibraryEncoder(read_vocabulary())
    for text in [t or "" for t in ODD] + words(random.Random(1), 50):
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode([text])[0].tolist() == fast.encode([text])[0].tolist() == ids
        assert own.decode(pa.array([ids], pa.list_(pa.int32())))[0].as_py() == library.decode(ids, skip_special_tokens=False)


def test_best_fit_decreasing():
    rng = np.random.default_rng(2)
    for _ in range(20):
        lengths, open_rooms, used = rng.integers(1, 101, 200), [], 0
        for length in sorted(lengths.tolist(), reverse=True):  # plain best fit, by search through all sequences
            fits = [r for r in open_rooms if r >= length]
            used += not fits
            room = min(fits, default=100)
            if fits:
                open_rooms.remove(room)
            open_rooms.append(room - length)
        places, offsets, count = packing.best_fit_decreasing(lengths, 100)
        assert count == used
        for s in range(count):
            own = sorted(zip(offsets[places == s].tolist(), lengths[places == s].tolist(), strict=True))
            assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 100


def test_packing_does_not_depend_on_batches(spark):
    size, lengths = "spark.sql.execution.arrow.maxRecordsPerBatch", spark.range(0, 9000, 1, 2).select((F.pmod(F.xxhash64("id"), F.lit(100)) + 1).alias("length"))
    before, packed = spark.conf.get(size), []
    for rows in (7, 5000):
        spark.conf.set(size, rows)
        packed.append([tuple(r.p) for r in lengths.select(packing.place(F.col("length"), 100).alias("p")).collect()])
    spark.conf.set(size, before)
    assert packed[0] == packed[1] and len(packed[0]) == 9000


def test_packed_pieces_rebuild_the_documents(spark):
    texts, encoder = ODD + words(random.Random(3), 30), packing.LibraryEncoder(read_vocabulary())
    packed = packing.pack(documents(spark, texts).withColumn("row", F.monotonically_increasing_id()), read_vocabulary(), capacity=32)
    assert "text" not in packed.select("doc.*").columns
    joined = {}
    for r in packed.orderBy("start").collect():
        joined[r.doc.row] = joined.get(r.doc.row, b"") + bytes(r.ids)
    assert sorted(joined.values()) == sorted(ids.tobytes() + b"\1\0\0\0" for ids in encoder.encode(texts))
    assert packing.pack(documents(spark, []), read_vocabulary()).count() == 0


def test_texts_are_encoded_once(spark):
    packed = packing.pack(documents(spark, ["some words"]), read_vocabulary())
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cut(text") == 1, plan


@pytest.mark.parametrize("digest", [copies.sha256, lambda text: F.length(text).cast("string")])
def test_exact_copies(spark, digest):
    """Also with a digest that many texts share, where only the texts themselves tell them apart."""
    texts = ["Ab", "aB", "ab", "É", "é", None, "", "xy", "ab", "Zz"]
    rows = copies.mark_copies(spark, documents(spark, texts), digest=digest).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault((t or "").translate({c: c + 32 for c in range(65, 91)}), []).append(-1 if i % 7 == 6 else i)
    expected = {(len(g), max(g)) for g in groups.values()}
    assert {(r.group_size, -1 if r.keep_id is None else r.keep_id) for r in rows} == expected
    assert len(rows) == len(texts) and sum(r.kept for r in rows) == len(groups)


def test_near_copies_equal_all_pairs(spark):
    rng, texts = random.Random(4), [None, "", " ", "One two", "one TWO", "one two three"]
    for text in words(rng, 12):
        for _ in range(5):
            own = text.split()
            own[rng.randrange(len(own))] = "changed"
            texts.append(" ".join(own))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w)} if 0 < len(w) < 5 else {tuple(w[i : i + 5]) for i in range(len(w) - 4)})
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min(i for i, h in enumerate(group) if h == g) for g in group}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(spark, rows).collect()}
    assert found == {i: (len(sets[i]), smallest[g], smallest[g] == i) for i, g in enumerate(group)}


def test_shards_are_even_and_stay_when_one_is_added(spark):
    rows = documents(spark, ODD + words(random.Random(5), 2000))
    before = sharding.shard(spark, rows, 4).collect()
    sizes = [sum(r.size for r in before if r.shard == s) for s in range(4)]
    assert max(sizes) < 1.1 * min(sizes)
    slots = [sharding.Slot(i, 10 + i % 7, 1) for i in range(400)]
    four = sharding.balance(slots, 4)
    five = sharding.balance(slots, 5, four)
    assert all(five[s] in (four[s], 4) for s in four) and 60 <= sum(shard == 4 for shard in five.values()) <= 100
    for s in range(4):
        assert sorted(r.place for r in before if r.shard == s) == list(range(sum(r.shard == s for r in before)))


def test_secrets_and_learned_formats(spark):
    """The credentials are random and made up for the test."""
    rng = random.Random(6)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"plain words surrounding everything token = {key(40)} end" for _ in range(60)] + [f"loose {key(24)} here", None, "", "password: token = abcdefgh", "considerationandmore words"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.withColumn("s", secrets.find_secrets(secrets.learn_formats(spark, F.col("text"), rows), F.col("text")))
    got = {r.text: r for r in found.withColumn("out", secrets.redact(F.col("text"), F.col("s"))).collect()}
    assert [s.kind for s in got[texts[0]].s] == ["assign", "hex"] and got[texts[0]].out == "plain words surrounding everything [secret] end"
    assert [s.kind for s in got[texts[60]].s] == ["format"] and got[texts[60]].out == "loose [secret] here"
    assert not any(got[t].s for t in texts[61:])


def test_personal_data_patterns():
    """Addresses and numbers are made up for the test."""
    kinds = lambda text: [(s.kind, text[s.start : s.end]) for s in personal.fixed_spans(text)]
    assert kinds("é a.b@c.de, 10.0.0.256 10.0.0.7") == [("email", "a.b@c.de"), ("ip", "10.0.0.7")]
    assert kinds("4111 1111 1111 1111 and 4111 1111 1111 1112") == [("card", "4111 1111 1111 1111")]
    assert ("phone", "+49 (30) 123456-7") in kinds("call +49 (30) 123456-7 now")
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choices("ab.@_- ", k=20))
        assert personal.emails(text) == [m.span() for m in pattern.finditer(text)]


def test_short_secrets_and_rests_of_runs():
    """Credentials are made up for the test."""
    rng = random.Random(12)
    mixed = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=n))
    shape = lambda values: secrets.infer([v.translate(secrets._TABLE) for v in values])
    formats = secrets.Formats(shape([mixed(rng.randint(8, 40)) for _ in range(500)]), shape([w for t in words(rng, 60) for w in t.replace(" ", "").split()]))
    rest, short = "k7Qz9XvT2mLp4RwB8nYc6HdJ3sGf5KtA1eUq0ZxV", "q7Zt2XvB9k"
    text = f"AKIA{'Q7' * 8}/{rest} and {short} follow surroundings"
    found = secrets.scan(formats, text)
    assert [text[s.start : s.end].strip("/") for s in found if s.kind == "format"] == [rest, short]


def test_toxicity_on_held_out_documents(spark):
    """Insults are stand-ins made up for the test."""
    rng, bad = random.Random(8), ["grumblo", "snarfix", "blortan"]
    texts = [" ".join([*w.split(), *rng.sample(bad, 2)]) if i % 5 == 0 else w for i, w in enumerate(words(rng, 400))] + [None, ""]
    docs = documents(spark, texts).withColumn("doc_id", F.xxhash64("text"))
    labels = docs.select("doc_id", F.coalesce(F.col("text").rlike("|".join(bad)), F.lit(False)).cast("int").alias("toxic"))
    index = toxicity.learn(docs, labels.filter(F.pmod("doc_id", F.lit(4)) != 2))
    rated = docs.join(labels, "doc_id").select("toxic", (toxicity.toxicity(index, F.col("text"))["score"] >= toxicity.THRESHOLD).cast("int").alias("said"))
    assert rated.filter("toxic != said").count() == 0
    asked, vectors = pa.array(["grumblo Snarfix snarfix", "bab deru"]), []
    contents = pa.array([t for t in texts if t])
    index = toxicity.ExampleIndex(index.terms, index.weights, contents, np.zeros(len(contents)), np.arange(len(contents)))
    for some in (contents, asked):
        vectors.append([{} for _ in some])
        for text, term, count in zip(*index.terms.count(some), strict=True):
            vectors[-1][text][term] = (1 + np.log(count)) * index.weights[term]
    length = lambda v: sum(x * x for x in v.values()) ** 0.5
    for query, (_, near) in zip(vectors[1], index.nearest(asked, 5), strict=True):
        cosines = sorted((sum(query.get(w, 0) * x for w, x in v.items()) / length(v) / length(query) for v in vectors[0]), reverse=True)
        assert near.tolist() == pytest.approx([c for c in cosines[:5] if c > 0], rel=1e-4)


def test_toxicity_of_texts_without_telling_words(spark):
    """So few labels tie no word to them; the texts are made up for the test."""
    rows = [(0, "red apples fall", 1), (1, "blue rivers run", 0), (2, "green hills rise", 0), (3, "ripe red apples", None), (4, "wide blue rivers", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    rated = docs.withColumn("rated", toxicity.toxicity(toxicity.learn(docs, docs), F.col("text"))).orderBy("doc_id").collect()
    assert [r.rated.score >= toxicity.THRESHOLD for r in rated] == [True, False, False, True, False, False]
    assert [[e.example for e in r.rated.evidence] for r in rated[3:]] == [[0], [1], []]


def test_copies_of_a_toxic_text_hide_no_others(spark):
    """Insults are stand-ins made up for the test."""
    rng, bad = random.Random(10), ["grumblo", "snarfix", "blortan"]
    long = " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(1500))
    texts = [f"{w} {rng.choice(bad)}" if i % 5 == 0 else w for i, w in enumerate(words(rng, 400))]
    rows = [(i, t, int(i % 5 == 0)) for i, t in enumerate(texts)] + [(1000 + i, long, 1) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    index = toxicity.learn(docs, docs.filter("doc_id % 4 != 2").select("doc_id", "toxic"))
    said = docs.filter("doc_id % 4 = 2 AND toxic = 1").select(toxicity.toxicity(index, F.col("text"))["score"].alias("score"))
    assert said.filter(F.col("score") < toxicity.THRESHOLD).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(1500, 8)) + 4 * rng.normal(size=(12, 8))[rng.integers(12, size=1500)]
    odd = [(9000, None), (9100, [0.0] * 8), (9200, [float("nan")] * 8), (9300, [1.0, None] * 4), (9400, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(spark, rows, rows.filter("vec_id % 100 = 0")).collect()
    near = {(r.query_id, r.id) for r in found}
    true = set()
    for q in range(0, 1500, 100):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        true |= {(q, int(i)) for i in np.argsort(distance)[1:11]}
    assert len(near & true) >= 0.9 * len(true) and {r.query_id for r in found} == set(range(0, 1500, 100))


def test_queries_in_thin_parts_go_on(spark):
    rng = np.random.default_rng(11)
    centres, sizes = 100 * rng.normal(size=(40, 8)), [60] * 20 + [3] * 20
    vectors = np.concatenate([c + rng.normal(size=(n, 8)) for c, n in zip(centres, sizes, strict=True)])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(spark, rows, rows.filter("vec_id % 20 = 0 OR vec_id >= 1200"), k=50, recall=0.3).groupBy("query_id").count().collect()
    assert {r["count"] for r in found} == {50} and len(found) == 120


def test_preference_examples(spark):
    """Chat turns are made up for the test."""
    said = [("user", "Hi"), ("assistant", "Hello"), ("user", "Why?")]
    rows = [(1, c, i, r, t) for c, end in ((True, "Because."), (False, "No.")) for i, (r, t) in enumerate([*said, ("assistant", end)])]
    rows += [(2, c, 0, "user", None) for c in (True, False)] + [(3, True, 0, "assistant", "alone")]
    found = {r.pair_id: r for r in preferences.preference_examples(spark.createDataFrame(rows, "pair_id int, chosen boolean, turn int, role string, text string")).collect()}
    assert found[1].shared_turns == 3 and found[1].prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nWhy?\n"
    for side, end in (("chosen", "Because."), ("rejected", "No.")):
        assert [found[1][side][s.start : s.end] for s in found[1][side + "_mask"]] == [end]
    assert (found[2].shared_turns, found[2].chosen, found[2].rejected) == (1, "", "")
    assert (found[3].prompt, found[3].rejected) == ("", "") and found[3].chosen.endswith("alone\n")


def test_nearest_examples_without_looking_everywhere(spark):
    """Texts in several made-up languages; brute force compares with every example."""
    rng = random.Random(13)
    tongues = [["".join(rng.choices("bcdfghklmnprstvaeiou", k=6)) for _ in range(60)] for _ in range(8)]
    say = lambda tongue: " ".join(rng.choices(tongue, k=rng.randint(5, 40)))
    contents, asked = pa.array([say(tongues[i % 8]) for i in range(1600)]), pa.array([say(tongues[i % 8]) for i in range(40)] + ["", "unknown"])
    words = [w for tongue in tongues for w in tongue]
    terms = toxicity.Terms(np.unique(toxicity.hashed(pa.array(words))), pa.array([], pa.string()))
    index = toxicity.ExampleIndex(terms, np.array([rng.uniform(1, 5) for _ in range(len(terms))]), contents, np.zeros(1600), np.arange(1600))

    def dense(texts):
        found = np.zeros((len(texts), len(terms)), np.float32)
        text, term, weight = index.vectors(texts)
        found[text, term] = weight
        return found

    every = dense(asked) @ dense(contents).T
    for cosines, (near, found) in zip(every, index.nearest(asked, 7), strict=True):
        assert found.tolist() == pytest.approx([c for c in sorted(cosines, reverse=True)[:7] if c > 0], rel=1e-4)
        assert cosines[near] == pytest.approx(found, rel=1e-4)
    looked = index.compare(asked, 7)[2]
    assert looked.shape == (42, 25) and looked[:40].mean() < 0.5


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.score for r in docs.select(toxicity.toxicity(toxicity.learn(docs, none), F.col("text"))["score"].alias("score")).collect()] == [0, 0]
    assert docs.limit(0).select(toxicity.toxicity(toxicity.learn(docs.limit(0), none), F.col("text"))).count() == 0
