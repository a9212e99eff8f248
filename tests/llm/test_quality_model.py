"""The quality classifier: scores against all pairs, and accuracy on documents it never saw."""

from __future__ import annotations

import numpy as np

from cardwatch.llm import quality_model as q
from llm.documents import SCHEMA, odd_documents, random_documents


def test_linear_time_score_equals_the_sum_over_all_pairs():
    random = np.random.default_rng(1)
    size = q.BUCKETS + q.STRUCTURE
    model = q.Model(0.3, random.normal(size=size), random.normal(size=(size, q.FACTORS)))
    ids, values = np.array([3, 70, 500, 9, 4]), random.normal(size=5)
    got, _ = q.raw_scores(model, ids, values, np.array([0, 3]))
    for score, part in zip(got, (slice(0, 3), slice(3, 5))):
        i, x = ids[part], values[part]
        pairs = sum(model.vectors[i[a]] @ model.vectors[i[b]] * x[a] * x[b] for a in range(len(i)) for b in range(a))
        assert np.isclose(score, 0.3 + model.weights[i] @ x + pairs)


def test_held_out_accuracy(spark):
    # made-up junk: every word shouted
    good = random_documents(400, seed=4)
    junk = [(1000 + r[0], " ".join(w.upper() + "!!" for w in r[1].split()), *r[2:]) for r in random_documents(200, seed=5)]
    docs = spark.createDataFrame(good + junk + odd_documents(), SCHEMA)
    labels = [(r[0], 1) for r in good[:300]] + [(r[0], 0) for r in junk[:150]] + [(None, 1), (101, None)]
    model = q.train(docs, spark.createDataFrame(labels, "doc_id long, quality int"), "text", "doc_id", "quality", 1000)
    scores = {r.row.doc_id: r.score for r in q.score_documents(docs, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 612
    assert np.mean([scores[r[0]] > 0.5 for r in good[300:]]) > 0.95
    assert np.mean([scores[r[0]] < 0.5 for r in junk[150:]]) > 0.95


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = q.train(docs, none, "text", "doc_id", "quality", 10)
    assert q.score_documents(docs, model).count() == len(odd_documents())
    assert q.score_documents(docs.limit(0), model).count() == 0
