"""Toxicity of documents by a classifier chain.

The labels are predicted one after the other. Each linear model also sees the
probabilities of the labels before it. While a chain is trained, these come
from models that did not see the row in question (out-of-fold), so later models
learn from probabilities as uncertain as those they will get.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decisio.llm.common import SideTables, read_table, text_of
from decisio.llm.text_bytes import SpanHash, blocks

LABELS = ("quality", "toxic")  # order of the chain; the last one decides
TRAIN_ROWS = 20_000  # labelled documents to fit on, at most; drawn by a hash of their ids
FOLDS = 3
STEMS = (4, 5, 6)  # bytes of the word beginnings that stand for inflected and compound forms
BUCKETS = 1 << 20  # words and beginnings are told apart by so many hash values
SEEN_IN = 8  # training documents that a feature must occur in
PER_LABEL = 1_000  # features kept for each label, those that tell its classes apart best
ROWS_AT_ONCE = 1_000
FEATURE_HASH = SpanHash(seed=21)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.array([chr(c).isalnum() or c >= 128 for c in range(256)])


def block_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, feature) pairs of a block: its lower-case words and the beginnings of longer ones."""
    data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    text = np.searchsorted(bounds, start, "right") - 1
    sums = FEATURE_HASH.sums(data)
    pairs = [text * BUCKETS + (FEATURE_HASH.spans(sums, start, end) & np.uint64(BUCKETS - 1)).astype(np.int64)]
    for size in STEMS:
        longer = end - start > size
        begin = start[longer]
        stems = FEATURE_HASH.spans(sums, begin, begin + size) >> np.uint64(32)
        pairs.append(text[longer] * BUCKETS + (stems & np.uint64(BUCKETS - 1)).astype(np.int64))
    pairs = np.unique(np.concatenate(pairs))
    return pairs // BUCKETS, pairs % BUCKETS


def counted(batches: Iterator[pa.RecordBatch], labels: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    """How many documents of the partition have each feature, in all and for each label."""
    totals = np.zeros((len(labels) + 1, BUCKETS), np.int32)
    for batch in batches:
        given = np.stack([np.ones(batch.num_rows), *(batch.column(name).to_numpy() for name in labels)]).astype(np.int32)
        for rows, data, bounds in blocks(batch.column("text")):
            text, feature = block_features(data, bounds)
            for total, weight in zip(totals, given[:, rows], strict=True):
                np.add.at(total, feature, weight[text])
    some = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(t[some].astype(np.int64)) for t in totals)],
                                     ["feature", "documents", *labels])


def chosen(data: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``block_features`` whose feature is one of ``kept``, by its place there."""
    place = np.full(BUCKETS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    text, feature = block_features(data, bounds)
    feature = place[feature]
    return text[feature >= 0], feature[feature >= 0]


def training_rows(batches: Iterator[pa.RecordBatch], labels: tuple[str, ...], kept: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in blocks(batch.column("text")):
            text, feature = chosen(data, bounds, kept)
            ends = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature))
            yield pa.RecordBatch.from_arrays([*(batch.column(name)[rows] for name in labels), lists], [*labels, "features"])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Linear:
    """Logistic regression on present features and the probabilities of earlier labels."""

    def __init__(self, size: int, before: int):
        self.weights, self.chained, self.bias = np.zeros(size), np.zeros(before), 0.0

    def predict(self, text: np.ndarray, feature: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Probabilities for the rows of ``before``, whose columns are the earlier labels."""
        present = np.bincount(text, self.weights[feature], len(before))
        return sigmoid(present + (before - 0.5) @ self.chained + self.bias)

    def fit(self, text: np.ndarray, feature: np.ndarray, before: np.ndarray, label: np.ndarray,
            steps: int = 200, rate: float = 0.1, penalty: float = 1e-4) -> Linear:
        """Adam on the mean log loss with a small quadratic penalty."""
        size, both = len(self.weights), np.zeros(len(self.weights) + len(self.chained) + 1)
        mean, square = np.zeros_like(both), np.zeros_like(both)
        for step in range(1, steps + 1):
            wrong = (self.predict(text, feature, before) - label) / max(1, len(label))
            grad = np.concatenate([np.bincount(feature, wrong[text], size), (before - 0.5).T @ wrong, [wrong.sum()]]) + penalty * both
            mean += 0.1 * (grad - mean)
            square += 0.01 * (grad**2 - square)
            both -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights, self.chained, self.bias = both[:size], both[size:-1], both[-1]
        return self


class Chain:
    """Fitted models in the order of the labels."""

    def __init__(self, kept: np.ndarray, links: list[Linear]):
        self.kept, self.links = kept, links

    def score(self, texts: pa.Array) -> np.ndarray:
        """A row of label probabilities for each text."""
        out = np.zeros((len(texts), len(self.links)))
        for rows, data, bounds in blocks(texts):
            text, feature = chosen(data, bounds, self.kept)
            for at, link in enumerate(self.links):
                out[rows, at] = link.predict(text, feature, out[rows, :at])
        return out


def fit_chain(docs: DataFrame, labels: DataFrame, names: tuple[str, ...] = LABELS, most: int = TRAIN_ROWS) -> Chain:
    """Fit the chain on at most ``most`` labelled documents; this bounds what reaches the driver.

    Rows with a NULL in any label are left out. Without labelled documents every
    probability is one half.
    """
    side = SideTables(docs.sparkSession, "toxicity")
    known = labels.select("doc_id", *(F.col(name).cast("double").alias(name) for name in names)).dropna().dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = side.keep(docs.select("doc_id", text_of("text").alias("text")).join(F.broadcast(known), "doc_id"))
    fields = ", ".join(f"{name} long" for name in names)
    seen = side.keep(rows.mapInArrow(partial(counted, labels=names), f"feature long, documents long, {fields}")
                     .groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("documents", *names))).where(f"documents >= {SEEN_IN}"))
    size = rows.agg(F.count(F.lit(1)).alias("documents"), *(F.sum(name).alias(name) for name in names)).first()
    kept: set[int] = set()
    for name in names:
        if size.documents and 0 < size[name] < size.documents:
            with_it, without = F.col(name), F.col("documents") - F.col(name)
            apart = F.abs(with_it / F.lit(size[name]) - without / F.lit(size.documents - size[name]))
            spread = F.sqrt(F.col("documents") / F.lit(size.documents))
            kept |= {r.feature for r in seen.orderBy((apart / spread).desc(), "feature").limit(PER_LABEL).collect()}
    kept = np.array(sorted(kept), np.int64)
    fields = ", ".join(f"{name} double" for name in names)
    found = rows.mapInArrow(partial(training_rows, labels=names, kept=kept), f"{fields}, features array<int>").toArrow()
    side.drop()

    lists = found.column("features").combine_chunks()
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
    feature = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    fold = np.random.default_rng(5).integers(0, FOLDS, len(lists))
    before, links = np.zeros((len(lists), 0)), []
    for name in names:
        label = found.column(name).to_numpy()

        def fitted(use: np.ndarray, before: np.ndarray = before, label: np.ndarray = label) -> Linear:
            number = np.cumsum(use) - 1
            own = use[text]
            return Linear(len(kept), before.shape[1]).fit(number[text[own]], feature[own], before[use], label[use])

        links.append(fitted(np.ones(len(lists), bool)))
        unseen = np.zeros(len(lists))
        for k in range(FOLDS if name != names[-1] else 0):
            unseen[fold == k] = fitted(fold != k).predict(text, feature, before)[fold == k]
        before = np.column_stack([before, unseen])
    return Chain(kept, links)


def scored(batches: Iterator[pa.RecordBatch], chain: Chain, names: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chances = chain.score(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, chances.T), pa.array(chances[:, -1] > 0.5)],
                                         ["doc_id", *(f"p_{name}" for name in names), "toxic"])


def score_documents(docs: DataFrame, labels: DataFrame, names: tuple[str, ...] = LABELS) -> DataFrame:
    """``doc_id, p_<label>...`` for every document, and ``toxic``: the last label is more likely than not.

    NULL and empty texts are scored as texts without words.
    """
    chain = fit_chain(docs, labels, names)
    fields = ", ".join(f"p_{name} double" for name in names)
    return docs.select("doc_id", "text").mapInArrow(partial(scored, chain=chain, names=names), f"doc_id long, {fields}, toxic boolean")


def harmless(batches: Iterator[pa.RecordBatch], chain: Chain) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):  # so that no second copy of a large batch is held
            some = batch[at : at + ROWS_AT_ONCE]
            yield some.filter(pa.array(chain.score(some.column("text"))[:, -1] <= 0.5))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the chain does not call toxic."""
    return docs.mapInArrow(partial(harmless, chain=fit_chain(docs, labels)), docs.schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its label probabilities and the verdict."""
    return score_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
