"""A quality classifier: a factorisation machine over words and text structure.

Each text becomes a set of hashed words, weighted so that its length doesn't
matter, and a few measures of its structure.  Besides a weight, every feature has
a short vector, and each pair of features adds the product of their vectors to the
score.  The sum over all pairs is half the difference between the squared sum and
the sum of squares, so a text is scored in time linear in its words.

The model is fitted on the driver, on a sample of labelled documents whose size
is bounded by ``sample_size``; scoring runs over all documents.

Defined results for odd input: null and empty texts are scored on the model's
bias and their (empty) structure; rows without a label are not learned from;
repeated labels count again; without any labels every score is one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import words
from cardwatch.session import ship_package

BUCKETS = 1 << 16
FACTORS = 8
#: Share of a text's characters that match each pattern.
CHARACTER_SHARES = {"symbols": r"[#*$%&|<>]", "capitals": r"\p{Lu}", "digits": r"[0-9]", "marks": r"[!?.,;:]"}
STRUCTURE = len(CHARACTER_SHARES) + 4


class Model(NamedTuple):
    bias: float
    weights: np.ndarray  # one for every word bucket, then one for every measure
    vectors: np.ndarray


def features(df: DataFrame, text: str) -> DataFrame:
    """Add ``buckets``, the distinct hashed words, and ``structure``, measures between 0 and about 1."""
    source = F.coalesce(F.col(text), F.lit(""))
    length = F.greatest(F.length("_text"), F.lit(1))
    count = F.greatest(F.size("_words"), F.lit(1))
    lines = F.split("_text", "\n")
    shares = [(F.length("_text") - F.length(F.regexp_replace("_text", p, ""))) / length for p in CHARACTER_SHARES.values()]
    structure = F.array(
        *shares,
        F.size(F.array_distinct("_words")) / count,
        F.log1p(F.size("_words")) / 10,
        F.least(length / count / 20, F.lit(1.0)),
        F.size(F.array_distinct(lines)) / F.size(lines),
    )
    buckets = F.array_distinct(F.transform("_words", lambda w: F.pmod(F.hash(w), F.lit(BUCKETS))))
    df = df.withColumn("_text", source).withColumn("_words", words(F.col("_text")))
    return df.withColumns({"buckets": buckets, "structure": structure}).drop("_text", "_words")


def _flat(buckets: list[np.ndarray], structure: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of several texts in a row, and where each text starts."""
    measures = np.arange(BUCKETS, BUCKETS + STRUCTURE)
    ids = np.concatenate([part for b in buckets for part in (b, measures)]).astype(np.int64)
    values = np.concatenate([p for b, s in zip(buckets, structure) for p in (np.full(len(b), max(len(b), 1) ** -0.5), s)])
    sizes = np.array([len(b) + STRUCTURE for b in buckets])
    return ids, values.astype(np.float32), np.cumsum(sizes) - sizes


def raw_scores(model: Model, ids: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text, and the sum of its vectors."""
    parts = model.vectors[ids] * values[:, None]
    sums = np.add.reduceat(parts, starts)
    pairs = (sums**2 - np.add.reduceat(parts**2, starts)).sum(axis=1) / 2
    return model.bias + np.add.reduceat(model.weights[ids] * values, starts) + pairs, sums


def probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit(buckets: list[np.ndarray], structure: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.1, seed: int = 42) -> Model:
    """Fit by logistic loss with AdaGrad steps on small batches."""
    random = np.random.default_rng(seed)
    size = BUCKETS + STRUCTURE
    weights, vectors, bias = np.zeros(size, np.float32), random.normal(0, 0.05, (size, FACTORS)).astype(np.float32), 0.0
    seen_weights, seen_vectors, seen_bias = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6
    for _ in range(epochs if len(labels) else 0):
        order = random.permutation(len(labels))
        for chosen in np.array_split(order, max(len(order) // 64, 1)):
            ids, values, starts = _flat([buckets[k] for k in chosen], structure[chosen])
            score, sums = raw_scores(Model(bias, weights, vectors), ids, values, starts)
            error = (probability(score) - labels[chosen]) / len(chosen)
            owner = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, len(ids))))
            slope = (error[owner] * values)[:, None]
            used, place = np.unique(ids, return_inverse=True)
            step = np.zeros((len(used), FACTORS + 1))
            np.add.at(step, place, np.hstack([slope, slope * (sums[owner] - vectors[ids] * values[:, None])]))
            seen_weights[used] += step[:, 0] ** 2
            seen_vectors[used] += step[:, 1:] ** 2
            seen_bias += error.sum() ** 2
            weights[used] -= rate * step[:, 0] / np.sqrt(seen_weights[used])
            vectors[used] -= rate * step[:, 1:] / np.sqrt(seen_vectors[used])
            bias -= rate * error.sum() / seen_bias**0.5
    return Model(float(bias), weights, vectors)


def train(docs: DataFrame, labels: DataFrame, text: str, doc_id: str, label: str, sample_size: int) -> Model:
    """Fit on at most ``sample_size`` labelled documents, chosen by a hash of their id."""
    sample = (
        labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
        .select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(sample_size)
    )
    # the sample has a fixed bound, so it can be sent to every task
    known = docs.select(doc_id, text).join(F.broadcast(sample), F.col(doc_id) == F.col("_id"))
    rows = features(known, text).select("_id", "_label", "buckets", "structure").toPandas().sort_values(["_id", "_label"])
    structure = np.array(rows["structure"].tolist(), np.float32).reshape(-1, STRUCTURE)
    return fit([np.asarray(b) for b in rows["buckets"]], structure, rows["_label"].to_numpy(float))


def _score_column(shared):
    @F.pandas_udf("double")
    def column(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for buckets, structure in batches:
            found = []
            for k in range(0, len(buckets), 256):  # bounds the vectors held at once
                part = structure.iloc[k : k + 256]
                flat = _flat([np.asarray(b) for b in buckets.iloc[k : k + 256]], np.stack(part.to_numpy()))
                found.append(probability(raw_scores(shared.value, *flat)[0]))
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return column


def score_documents(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every text: ``row`` (the input columns named in ``keep``, all by default) and ``score``, 0 to 1."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row")
    scored = features(docs.select(row, F.col(text).alias("_source")), "_source")
    return scored.select("row", _score_column(shared)("buckets", "structure").alias("score"))
