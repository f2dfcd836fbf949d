"""Toxicity of texts by their nearest labelled examples.

Labelled documents are examples; the nearest ones to a text, by the cosine of TF-IDF
vectors, vote with their similarity as weight.

They are found exactly, through an inverted index in blocks.  Examples that are alike
share a block, and for each common term the index knows its largest weight in every
block.  A text's rare terms have short lists, which are read whole.  With the largest
weights of its common terms, they bound how near it can come to any example of a block.
The long lists are then read in the most promising blocks first, and after that only in
those that could still hold one of the nearest.

The vectors hold every word of the examples, and how many documents hold each word is
counted over the whole corpus.  Beginnings of words that toxic examples hold more often
than chance explains are terms of their own, which weigh more the surer that is.  They
also cover languages that inflect or compound their words.

Copies of a labelled text are one example, whose vote is the share of toxic ones.

Results for odd input: a text that shares no word with any example, so also a null or
empty one, gets the share of toxic examples among those without words; without any
labels or documents there is nothing to learn and every score is 0; rows labelled
both ways count as toxic; null labels don't count; extra columns are left alone.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import returning_memory
from vitrine.session import materialize
from vitrine.tables import read

#: Labelled documents that are learned from, those with the smallest hashed ids.
EXAMPLES = 20_000
#: Letters of the shortest and the longest stem.
STEM = 3, 8
#: Examples that vote, and how many average examples their votes are weighed against.
VOTES, PRIOR = 32, 0.5
#: Examples of a block, and the blocks that each text is compared with first.
BLOCK, FIRST = 64, 6
#: Share of the examples from which on a term's weights are kept as a full matrix.
COMMON = 0.08
#: Examples that others are compared with to tell which ones are alike.
PIVOTS = 16
#: Texts that are split into words at once, and texts that are compared at once.
BATCH, COMPARED = 256, 128
THRESHOLD = 0.3


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each word of the texts, in lower case, the number of its text and its place among the distinct words, which come last."""
    parts = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+")
    words = pc.list_flatten(parts).dictionary_encode()
    text, word = pc.list_parent_indices(parts).to_numpy(), words.indices.to_numpy()
    real = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)[word]
    return text[real], word[real], words.dictionary


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.diff(np.append(first, len(keys)))


def beginnings(words: pa.Array, length: int) -> pa.Array:
    """The first letters of each word; null for shorter words."""
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), pc.utf8_slice_codeunits(words, 0, length), None)


def places(values: pa.Array, among: pa.Array) -> np.ndarray:
    """The place of each value ``among`` others, -1 for none."""
    return pc.fill_null(pc.index_in(values, value_set=among, skip_nulls=True), -1).to_numpy()


def surprise(toxic: np.ndarray, total: np.ndarray, all_toxic: float, everything: int) -> np.ndarray:
    """Twice the log-likelihood ratio of terms that toxic examples hold more often than others; 0 for the rest."""

    def fit(hits: np.ndarray, tries: np.ndarray, share: np.ndarray | float) -> np.ndarray:
        share = np.clip(share, 1e-12, 1 - 1e-12)
        return hits * np.log(share) + (tries - hits) * np.log(1 - share)

    share, inside, outside = all_toxic / everything, toxic / total, (all_toxic - toxic) / np.maximum(everything - total, 1)
    rest = all_toxic - toxic, everything - total
    gain = fit(toxic, total, inside) + fit(*rest, outside) - fit(toxic, total, share) - fit(*rest, share)
    return np.where(inside > share, 2 * gain, 0.0)


def telling_stems(examples: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """All stems that toxic examples hold so often that not one in all stems would by chance, and how surprising each is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                texts, toxic = batch["text"][start : start + BATCH], batch["toxic"][start : start + BATCH].to_numpy()
                text, word, words = split_words(texts)
                for length in range(STEM[0], STEM[1] + 1):
                    coded = beginnings(words, length).dictionary_encode()
                    stem, size = pc.fill_null(coded.indices, -1).to_numpy()[word], max(1, len(coded.dictionary))
                    held, _ = runs(text[stem >= 0].astype(np.int64) * size + stem[stem >= 0])
                    total, hits = np.bincount(held % size, minlength=size), np.bincount(held % size, toxic[held // size], minlength=size)
                    used = slice(len(coded.dictionary))
                    yield pa.record_batch([coded.dictionary.cast(pa.string()), pa.array(total[used].astype(float)), pa.array(hits[used].astype(float))], ["stem", "total", "hits"])

    counts = examples.select("text", "toxic").mapInArrow(count, "stem string, total double, hits double").groupBy("stem").agg(F.sum("total").alias("total"), F.sum("hits").alias("hits"))
    counts = materialize(examples.sparkSession, counts, "stems")
    everything, all_toxic = examples.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not everything or not 0 < all_toxic < everything:
        return pa.array([], pa.string()), np.zeros(0)
    found = counts.filter(F.col("hits") * everything > F.col("total") * all_toxic).toArrow().sort_by("stem").combine_chunks()
    gain = surprise(found["hits"].to_numpy(), found["total"].to_numpy(), all_toxic, everything)
    telling = gain >= max(1.0, 2 * math.log(max(1, counts.count())))
    stems = pa.concat_arrays([pa.array([], pa.string()), *(c.cast(pa.string()) for c in found["stem"].chunks)])
    return stems.filter(pa.array(telling)), gain[telling]


def distinct_words(examples: DataFrame) -> np.ndarray:
    """The hashed words of all examples, in order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                words = split_words(batch["text"][start : start + BATCH])[2]
                yield pa.record_batch([pa.array(hashed(words.filter(pc.not_equal(words, ""))).view(np.int64))], ["word"])

    found = examples.select("text").mapInArrow(count, "word long").distinct().toArrow()
    return np.sort(found["word"].to_numpy().view(np.uint64))


def hashed(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each word."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


@dataclass
class Terms:
    """The terms of vectors: hashed words in order first, then stems."""

    words: np.ndarray
    stems: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.stems)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's terms, by text and term, and how often it holds them."""
        text, word, words = split_words(texts)
        names = hashed(words)
        at = np.searchsorted(self.words[:-1], names) if len(self.words) else np.zeros(len(names), int)
        kinds = [np.where(self.words[at] == names, at, -1)] if len(self.words) else []
        if len(self.stems):
            stems = [places(beginnings(words, n), self.stems) for n in range(STEM[0], STEM[1] + 1)]
            kinds += [np.where(s >= 0, s + len(self.words), -1) for s in stems]
        keys = [np.zeros(0, np.int64)]
        for kind in kinds:
            term = kind[word]
            keys.append(text[term >= 0].astype(np.int64) * len(self) + term[term >= 0])
        keys, counts = runs(np.concatenate(keys))
        return keys // max(1, len(self)), keys % max(1, len(self)), counts


def alike(example: np.ndarray, term: np.ndarray, weight: np.ndarray, count: int, terms: int) -> np.ndarray:
    """The examples in an order that keeps those together which are nearest to the same pivot."""
    pivots = np.random.default_rng(0).choice(count, min(PIVOTS, count), replace=False)
    similar, ends = np.zeros((len(pivots), count), np.float32), np.searchsorted(example, np.arange(count + 1))
    for i, pivot in enumerate(pivots.tolist()):
        own, vector = slice(ends[pivot], ends[pivot + 1]), np.zeros(terms, np.float32)
        vector[term[own]] = weight[own]
        similar[i] = np.bincount(example, weight * vector[term], minlength=count)
    return np.lexsort((-similar.max(0), similar.argmax(0)))


class Weighting:
    """How texts become vectors."""

    def __init__(self, terms: Terms, weights: np.ndarray):
        self.terms, self.weights = terms, weights.astype(np.float32)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' vectors of length 1 as numbers of texts, terms and weights."""
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
        for start in range(0, len(texts), BATCH):
            text, term, count = self.terms.count(texts[start : start + BATCH])
            raw = (1 + np.log(count)) * self.weights[term]
            length = np.sqrt(np.bincount(text, raw * raw))
            found.append(((text + start).astype(np.int32), term.astype(np.int32), (raw / length[text]).astype(np.float32)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def vectors_of(self, examples: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray, np.ndarray]:
        """The vectors of examples (``id, text, toxic``), formed in Spark, with their labels and ids, in the order of ids."""

        def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                text, term, weight = self.vectors(batch["text"])
                ends = np.searchsorted(text, np.arange(len(batch) + 1)).tolist()
                packed = [pa.array([v[a:b].tobytes() for a, b in itertools.pairwise(ends)], pa.binary()) for v in (term, weight)]
                yield pa.record_batch([batch["id"], batch["toxic"], *packed], ["id", "toxic", "terms", "weights"])

        rows = examples.select("id", "text", "toxic").mapInArrow(form, "id long, toxic double, terms binary, weights binary").toLocalIterator()
        rows = sorted(rows, key=lambda r: r.id)
        lengths = [len(r.terms) // 4 for r in rows]
        flat = [np.frombuffer(b"".join([r[name] for r in rows]), kind) for name, kind in (("terms", np.int32), ("weights", np.float32))]
        return (np.repeat(np.arange(len(rows), dtype=np.int32), lengths), *flat), np.array([r.toxic for r in rows], float), np.array([r.id for r in rows], np.int64)


class ExampleIndex(Weighting):
    """Vectors of distinct examples with their votes, by term and block.

    The weights of common terms are kept as a matrix for each block, with the largest ones
    apart.  Those of each other term are listed with the places of the examples that hold it.
    """

    def __init__(self, terms: Terms, weights: np.ndarray, examples: pa.Array | tuple[np.ndarray, np.ndarray, np.ndarray], toxic: np.ndarray, names: np.ndarray):
        super().__init__(terms, weights)
        self.toxic, self.names = toxic, names
        example, term, weight = examples if isinstance(examples, tuple) else self.vectors(examples)
        count, self.blocks = len(toxic), -(-len(toxic) // BLOCK)
        wordless = np.bincount(example, minlength=count) == 0
        self.base = float(toxic[wordless].mean()) if wordless.any() else 0.0
        held = np.bincount(term, minlength=len(terms))
        common = np.flatnonzero(held > COMMON * count)
        self.row = np.full(len(terms), -1, np.int32)
        self.row[common] = np.arange(len(common))
        often = self.row[term] >= 0
        self.order = alike(example[often], self.row[term[often]], weight[often], count, len(common))
        place = np.empty(count, np.int32)
        place[self.order] = np.arange(count)
        place = place[example]
        self.matrix = np.zeros((self.blocks, len(common), BLOCK), np.float32)
        self.matrix[place[often] // BLOCK, self.row[term[often]], place[often] % BLOCK] = weight[often]
        self.most_common = self.matrix.max(2).T
        term, place, weight = term[~often], place[~often], weight[~often]
        order = np.argsort(term, kind="stable")
        self.places, self.shares = place[order].astype(np.uint16 if count < 1 << 16 else np.int32), weight[order]
        self.ends = np.append(0, np.cumsum(np.where(self.row >= 0, 0, held)))

    def compare(self, texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cosines of some texts with the examples, in the index's order, the least that a text's ``k`` nearest have, and the blocks compared.

        Where a block can't hold any of the ``k`` nearest, only rare terms count.
        """
        text, term, weight = self.vectors(texts)
        often = self.row[term] >= 0
        asked = np.zeros((len(texts), self.matrix.shape[1]), np.float32)
        asked[text[often], self.row[term[often]]] = weight[often]
        text, weight, first, last = text[~often], weight[~often], self.ends[term[~often]], self.ends[term[~often] + 1]
        cosine = np.zeros((len(texts), self.blocks, BLOCK), np.float32)
        for i, (a, b) in enumerate(itertools.pairwise(np.searchsorted(text, np.arange(len(texts) + 1)).tolist())):
            if a < b:
                lists = [slice(*ends) for ends in zip(first[a:b].tolist(), last[a:b].tolist(), strict=True)]
                shares = np.concatenate([self.shares[x] for x in lists]) * np.repeat(weight[a:b], last[a:b] - first[a:b])
                cosine[i] = np.bincount(np.concatenate([self.places[x] for x in lists]), shares, minlength=cosine[i].size).reshape(cosine[i].shape)
        bound = cosine.max(2) + asked @ self.most_common

        def look(into: np.ndarray) -> None:
            for b in np.flatnonzero(into.any(0)).tolist():
                rows = np.flatnonzero(into[:, b])
                cosine[rows, b] += asked[rows] @ self.matrix[b]

        looked = np.zeros(bound.shape, bool)
        few = min(self.blocks, max(FIRST, -(-k // BLOCK)))
        best = np.argpartition(-bound, few - 1, axis=1)[:, :few]
        np.put_along_axis(looked, best, True, axis=1)
        look(looked)
        # As many of these cosines are at least this large as texts are wanted, so nothing smaller counts.
        first = np.take_along_axis(cosine, best[:, :, None], 1).reshape(len(texts), -1)
        least = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] > k else np.zeros(len(texts), np.float32)
        more = ~looked & (bound > 0) & (1.0001 * bound >= least[:, None])  # some room for rounding
        look(more)
        flat = cosine.reshape(len(texts), -1)
        return flat, least, looked | more

    def nearest(self, texts: pa.Array, k: int = VOTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the ``k`` examples with the largest cosine over 0, at equal cosine the first ones, and these cosines."""
        for start in range(0, len(texts), COMPARED):
            for cosine, least in zip(*self.compare(texts[start : start + COMPARED], k)[:2], strict=True):
                near = np.flatnonzero(cosine >= least if least > 0 else cosine > 0)
                near = near[np.lexsort((self.order[near], -cosine[near]))][:k]
                yield self.order[near], cosine[near]

    def score(self, texts: pa.Array) -> Iterator[tuple[float, list[tuple[int, float]]]]:
        """Probability of the toxic label and the examples it rests on, with their similarity."""
        for near, cosine in self.nearest(texts):
            toxic = (cosine @ self.toxic[near] + PRIOR * self.base) / (cosine.sum() + PRIOR)
            yield float(min(1.0, toxic)), list(zip(self.names[near[:5]].tolist(), cosine[:5].tolist(), strict=True))


def documents_with(terms: Terms, texts: DataFrame) -> np.ndarray:
    """How many texts hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms), np.int64)
        for batch in returning_memory(batches):
            for start in range(0, len(batch), BATCH):
                held += np.bincount(terms.count(batch["text"][start : start + BATCH])[1], minlength=len(terms))
        term = np.flatnonzero(held)
        yield pa.record_batch([pa.array(term), pa.array(held[term])], ["term", "n"])

    found = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(terms), np.int64)
    held[found["term"].to_numpy()] = found["n"].to_numpy()
    return held


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic") -> ExampleIndex:
    """The index of up to ``EXAMPLES`` labelled documents, with word statistics of all ``docs``."""
    known = labels.select(labels[key].alias("id"), labels[label].alias("label")).dropna().groupBy("id").agg(F.max("label").cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(EXAMPLES)
    texts = docs.select(docs[key].alias("id"), docs[text].alias("text"))
    labelled = texts.join(F.broadcast(chosen), "id")  # at most EXAMPLES rows of two numbers
    content = F.coalesce("text", F.lit("")).alias("text")
    same = labelled.groupBy(content).agg(F.min("id").cast("long").alias("id"), F.avg("label").alias("toxic"))
    examples = materialize(docs.sparkSession, same, "examples")
    stems, gains = telling_stems(examples)
    terms = Terms(distinct_words(examples), stems)
    idf = np.log((1 + docs.count()) / (1 + documents_with(terms, texts))) + 1
    weights = idf * np.concatenate([np.ones(len(terms.words)), gains])
    vectors, toxic, names = Weighting(terms, weights).vectors_of(examples)
    if not len(names):
        vectors, toxic, names = pa.array([""]), np.zeros(1), np.zeros(1, np.int64)
    return ExampleIndex(terms, weights, vectors, toxic, names)


def toxicity(index: ExampleIndex, text: Column) -> Column:
    """The struct ``score, evidence`` of a text; ``evidence`` names the nearest examples and how similar they are."""

    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("example", pa.int64()), ("similarity", pa.float64())]))
        for texts in returning_memory(batches):
            distinct = pc.fill_null(texts, "").dictionary_encode()
            found = list(index.score(distinct.dictionary))
            evidence = pa.array([[{"example": n, "similarity": c} for n, c in near] for _, near in found], kind)
            yield pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), evidence], ["score", "evidence"]).take(distinct.indices)

    return F.arrow_udf(rate, "struct<score: double, evidence: array<struct<example: bigint, similarity: double>>>")(text)


def held_out(key: Column) -> Column:
    """Whether a row is left for testing: a quarter of all, by the checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def rated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of the documents that aren't held out."""
    docs, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    index = learn(docs, labels.filter(~held_out(F.col("doc_id"))))
    rated = docs.withColumn("rated", toxicity(index, F.col("text")))
    return rated.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "rated.score", (F.col("rated.score") >= THRESHOLD).cast("int").alias("predicted"), "rated.evidence"
    )
