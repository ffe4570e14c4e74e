"""Toxicity scores from subword embeddings averaged into a linear softmax.

Every text is the bag of its words' character n-grams.  Each n-gram has an embedding; their mean
goes through a linear layer and a softmax.  Embeddings and layer are trained together, so an unseen
misspelling or inflection scores by the n-grams it shares with words seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimfold.llm.ngrams import subwords
from dimfold.llm.tables import bound_batches

SIZES = (3, 4, 5)
BUCKETS = 1 << 17
DIMENSIONS = 8
#: N-grams without meaning that every text counts besides its own, so that a few cannot decide.
NEUTRAL = 200
#: Factor on the mean embedding: a few telling words among hundreds must still move the softmax.
SCALE = 30.0
#: Labelled texts that training may use: of class 1, and twice as many of class 0; all if there are fewer.
MOST_EXAMPLES = 2000
#: Longest text, in characters, that may be a training example.  Scores have no such limit.
LONGEST_EXAMPLE = 50_000
#: N-grams of all training examples together (6 bytes each); later examples are left out.
MOST_NGRAMS = 80_000_000


@dataclass(frozen=True)
class Model:
    """``weights``: by n-gram bucket, its embedding's share in the log-odds of class 1."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        logits = [self.bias + (float(self.weights[b].sum()) / (len(b) + NEUTRAL)) for b in subwords(column, SIZES, BUCKETS)]
        return 1 / (1 + np.exp(-np.clip(np.array(logits, float), -500, 500)))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 480, batch: int = 64, rate: float = 0.05) -> Model:
    """Fit embeddings and softmax layer by Adagrad on ``bags`` (bucket ids, share of each), in
    whole passes of ``steps`` batches together or a few more.

    Classes weigh by their frequency in ``labels``.  With one class only, the score is constant.
    """
    if not len(labels) or labels.min() == labels.max():
        return Model(np.zeros(BUCKETS, np.float32), -20.0 if not len(labels) or labels[0] == 0 else 20.0)
    rng = np.random.default_rng(5)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = np.stack([-np.ones(DIMENSIONS), np.ones(DIMENSIONS)]).astype(np.float32) * 0.5
    bias = np.log(np.bincount(labels, minlength=2) / len(labels)).astype(np.float32)
    seen, seen_layer, seen_bias = np.full(BUCKETS, 1e-8, np.float32), np.full_like(layer, 1e-8), np.full(2, 1e-8, np.float32)
    scale = np.float32(SCALE)
    for _ in range(-(-steps * batch // len(labels))):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), batch):
            picked = order[k:k + batch]
            ids = np.concatenate([bags[i][0] for i in picked])
            shares = np.concatenate([bags[i][1] for i in picked]) * scale
            starts = np.concatenate([[0], np.cumsum([len(bags[i][0]) for i in picked])[:-1]])
            means = np.add.reduceat(embeddings[ids] * shares[:, None], starts)
            logits = means @ layer.T + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(picked)), labels[picked]] -= 1
            error /= len(picked)
            back = error @ layer
            sizes = np.diff(np.append(starts, len(ids)))
            buckets, where = np.unique(ids, return_inverse=True)
            pull = np.stack([np.bincount(where, shares * np.repeat(back[:, d], sizes)) for d in range(DIMENSIONS)], 1).astype(np.float32)
            seen[buckets] += (pull ** 2).mean(axis=1)
            embeddings[buckets] -= rate * pull / np.sqrt(seen[buckets])[:, None]
            for value, slope, past in ((layer, error.T @ means, seen_layer), (bias, error.sum(axis=0), seen_bias)):
                past += slope ** 2
                value -= rate * slope / np.sqrt(past)
    return Model((embeddings @ (layer[1] - layer[0]) * scale).astype(np.float32), float(bias[1] - bias[0]))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, shares = [], []
        for found in subwords(batch.column("text"), SIZES, BUCKETS):
            buckets, counts = np.unique(found, return_counts=True)
            ids.append(buckets.astype(np.int32).tobytes())
            shares.append((counts / (len(found) + NEUTRAL)).astype(np.float16).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("place"), pa.array(ids, pa.binary()), pa.array(shares, pa.binary()), batch.column("label")],
                                         ["place", "ids", "shares", "label"])


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row: the model of all examples, and how many there were of each class."""
    bags, labels, held = [], [], 0
    for batch in batches:
        for ids, shares, label in zip(*(batch.column(c).to_pylist() for c in ("ids", "shares", "label"))):
            held += len(ids) // 4
            if ids and held <= MOST_NGRAMS:
                bags.append((np.frombuffer(ids, np.int32), np.frombuffer(shares, np.float16)))
                labels.append(label)
    model, used = train(bags, np.array(labels, int)), np.bincount(np.array(labels, int), minlength=2)
    yield pa.RecordBatch.from_arrays([pa.array([model.weights.astype("<f4").tobytes()], pa.binary()), pa.array([model.bias]), pa.array([used.tolist()], pa.list_(pa.int64()))],
                                     ["weights", "bias", "used"])


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on the texts of ``docs`` whose doc_id has a ``label`` of 0 or 1 in ``labels``.

    Rows of ``labels`` with another label, or null, are ignored; of conflicting labels of one
    doc_id the greater counts.  At most ``MOST_EXAMPLES`` documents of class 1 and twice as many of
    class 0 are used, chosen by a hash of the doc_id, with ``MOST_NGRAMS`` n-grams together; how common
    the classes are is counted over all labels.
    """
    bound_batches(docs.sparkSession)
    known = labels.filter("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    most = {0: 2 * MOST_EXAMPLES, 1: MOST_EXAMPLES}
    chosen = None
    for label, n in most.items():
        part = known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        chosen = part if chosen is None else chosen.unionAll(part)
    # The choice has a fixed number of rows at most, so it is safe to broadcast.
    examples = docs.select("doc_id", "text").filter(F.length("text") <= LONGEST_EXAMPLE).join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("doc_id", "text").alias("place"), "text", "label")
    # The examples are few and bounded, so one task holds them all; the model alone goes to the driver.
    bags = examples.mapInArrow(_bags, "place long, ids binary, shares binary, label int").repartition(1).sortWithinPartitions("place", "label")
    learned = bags.mapInArrow(_learn, "weights binary, bias double, used array<long>").collect()
    if not learned:
        return train([], np.zeros(0, int))
    [row] = learned
    model = Model(np.frombuffer(row.weights, "<f4"), row.bias)
    if min(row.used) and len(counts) == 2:
        model = Model(model.weights, model.bias + float(np.log(counts[1] / counts[0]) - np.log(row.used[1] / row.used[0])))
    return model


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that its ``text`` is toxic, in place of
    any column of that name.

    Whole texts count.  A null or empty text, or one without letters, scores by the share of toxic
    texts in training alone.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("toxicity", pa.array(shared.value.scores(batch.column("text")), pa.float64()))

    return rest.mapInArrow(score, T.StructType([*rest.schema, T.StructField("toxicity", T.DoubleType())]))
