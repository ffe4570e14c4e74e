"""Language of texts: sparse multinomial logistic regression on TF-IDF of character n-grams.

The regression is trained by follow-the-regularised-leader with L1 and L2 penalties, which leaves
most weights at zero, and calibrated by one temperature on examples kept back from training.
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

SIZES = (3, 4)
BUCKETS = 1 << 14
#: Labelled texts of each language that training may use; all if there are fewer.
MOST_EXAMPLES = 600
#: Longest text, in characters, that may be a training example.  Predictions have no such limit.
LONGEST_EXAMPLE = 50_000
UNKNOWN = "und"


def _weigh(found: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of one text and their TF-IDF, scaled to unit length."""
    counts = np.bincount(found, minlength=BUCKETS)
    ids = np.flatnonzero(counts)
    values = np.log1p(counts[ids]) * idf[ids]
    return ids, values / max(1e-12, float(np.linalg.norm(values)))


@dataclass(frozen=True)
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # by bucket and language; the last row is the bias
    temperature: float

    def predict(self, column: pa.Array) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for found in subwords(column, SIZES, BUCKETS):
            if not len(found) or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            ids, values = _weigh(found, self.idf)
            odds = _softmax((values @ self.weights[ids] + self.weights[-1])[None] / self.temperature)[0]
            names.append(self.languages[int(odds.argmax())])
            scores.append(float(odds.max()))
        return names, scores


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 3,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights by FTRL-proximal, one example at a time."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def current(ids: np.ndarray) -> np.ndarray:
        pull = z[ids]
        return np.where(np.abs(pull) <= l1, 0, -(pull - np.sign(pull) * l1) / ((beta + np.sqrt(n[ids])) / alpha + l2))

    rng = np.random.default_rng(3)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            ids, values = np.append(examples[i][0], BUCKETS), np.append(examples[i][1], 1.0)
            weights = current(ids)
            error = _softmax((values @ weights)[None])[0]
            error[labels[i]] -= 1
            slope = np.outer(values, error)
            grown = n[ids] + slope ** 2
            z[ids] += slope - (np.sqrt(grown) - np.sqrt(n[ids])) / alpha * weights
            n[ids] = grown
    return current(np.arange(BUCKETS + 1))


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that makes the labels likeliest."""
    choices = np.geomspace(0.02, 5, 80)
    loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmin(loss))]) if len(labels) else 1.0


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each bucket occurs; bucket -1 counts the texts."""
    total, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for found in subwords(batch.column("text"), SIZES, BUCKETS):
            total[np.flatnonzero(np.bincount(found, minlength=BUCKETS))] += 1
            texts += 1
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total[used], texts))], ["bucket", "texts"])


def fit(labelled: DataFrame) -> Model:
    """Learn from ``text`` and ``lang``; rows where either is null are ignored.

    Document frequencies are counted over all labelled texts.  The regression sees at most
    ``MOST_EXAMPLES`` texts of a language, chosen by a hash of all columns, so that copies of a text are
    drawn one by one if their other columns differ; every fifth of them sets the temperature only.  Without labelled texts the model answers ``und``.
    """
    bound_batches(labelled.sparkSession)
    known = labelled.withColumn("_draw", F.xxhash64(*labelled.columns)).select("text", "lang", "_draw").filter("text is not null and lang is not null")
    counts = known.select("text").mapInArrow(_document_counts, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts")).toArrow()
    frequency = dict(zip(*(c.to_pylist() for c in counts.columns)))
    n = frequency.pop(-1, 0)
    idf = np.full(BUCKETS, np.log(1.0 + n))
    idf[list(frequency)] = np.log((1 + n) / (1 + np.array(list(frequency.values()), float))) + 0.1

    sized = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not sized:
        return Model([], idf, np.zeros((BUCKETS + 1, 0)), 1.0)
    languages = sorted(sized)
    # A share of each language by hash, so that no text is moved to choose examples.
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, MOST_EXAMPLES / sized[lang]))])
    draw = F.pmod(F.col("_draw"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.filter((F.length("text") <= LONGEST_EXAMPLE) & (draw < F.element_at(share, F.col("lang"))))
    rows = chosen.select("text", "lang").mapInArrow(_buckets, "found binary, lang string").limit(2 * MOST_EXAMPLES * len(languages)).toArrow()
    pairs = sorted(zip(rows.column("found").to_pylist(), rows.column("lang").to_pylist()))
    examples = []
    for found, _ in pairs:
        counts_ = np.frombuffer(found, np.int32).reshape(2, -1)
        values = np.log1p(counts_[1]) * idf[counts_[0]]
        examples.append((counts_[0], values / max(1e-12, float(np.linalg.norm(values)))))
    labels = np.array([languages.index(lang) for _, lang in pairs], int)
    check = np.arange(len(labels)) % 5 == 4
    taught = np.flatnonzero(~check)
    weights = train([examples[i] for i in taught], labels[taught], len(languages))
    kept = np.flatnonzero(check)
    logits = np.array([examples[i][1] @ weights[examples[i][0]] + weights[-1] for i in kept]).reshape(len(kept), -1)
    return Model(languages, idf, weights, temperature(logits, labels[kept]))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.stack(np.unique(f, return_counts=True)).astype(np.int32).tobytes() for f in subwords(batch.column("text"), SIZES, BUCKETS)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("lang")], ["found", "lang"])


def languages(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (its probability) for each whole ``text``, in place
    of any columns of those names.  Null texts and texts without letters get ``und`` and 0."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text"))
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column("score", pa.array(scores, pa.float64()))

    # N-grams take every non-ASCII character for a letter; dashes, quotes, digits and emoji are none.
    marked = rest.withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    judged = marked.mapInArrow(predict, T.StructType([*marked.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
    return judged.select(*rest.columns, F.when(F.col("_letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                         F.when(F.col("_letters"), F.col("score")).otherwise(0.0).alias("score"))
