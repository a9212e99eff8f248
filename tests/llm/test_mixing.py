"""Mixing to target weights against a step-by-step allocation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.mixing import leaf_budgets, mix_documents
from llm.documents import SCHEMA, odd_documents, random_documents


def fill(capacities, weights, budget):
    """Share a budget by weight, again and again among the children that are not full."""
    got = dict.fromkeys(capacities, 0.0)
    open_ = {k for k, c in capacities.items() if c > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if capacities[k] - got[k] <= budget * weights[k] / total + 1e-9}
        share = {k: capacities[k] - got[k] if k in full else 0 for k in open_} if full else {k: budget * weights[k] / total for k in open_}
        for k, s in share.items():
            got[k] += s
            budget -= s
        open_ = open_ - full if full else set()
    return got


@pytest.mark.parametrize("target", [0, 100, 900, 2000, 5000])
def test_siblings_take_up_shortages_before_ancestors(spark, target):
    tokens = {("x", "1"): 10, ("x", "2"): 500, ("x", "3"): 700, ("y", "1"): 50, ("y", "2"): 60, ("z", "1"): 0}
    weights = {"top": {"x": 1.0, "y": 3.0}, "leaf": {"1": 2.0}}
    leaves = spark.createDataFrame([(f"={a}", f"={b}", n, 1) for (a, b), n in tokens.items()], "top string, leaf string, tokens long, n_docs long")
    got = {(r.top[1:], r.leaf[1:]): r.budget for r in leaf_budgets(leaves, ["top", "leaf"], weights, target, 2.0).collect()}
    tops = {t: 2.0 * sum(n for (a, _), n in tokens.items() if a == t) for t in "xyz"}
    for top, budget in fill(tops, {"x": 1, "y": 3, "z": 1}, target).items():
        below = {b: 2.0 * n for (a, b), n in tokens.items() if a == top}
        for leaf, want in fill(below, {"1": 2, "2": 1, "3": 1}, budget).items():
            assert got[top, leaf] == pytest.approx(want, abs=1e-6)


def test_leaves_take_full_epochs_and_a_prefix(spark, monkeypatch):
    monkeypatch.setattr("cardwatch.llm.mixing.RANGE_DOCS", 7)  # many ranges even for few documents
    docs = spark.createDataFrame(random_documents(300, seed=8) + odd_documents(), SCHEMA)
    levels = {"language": F.col("lang"), "host": F.col("source")}
    mixed = mix_documents(docs, levels, {"language": {"en": 3.0}}, target_share=0.7, max_epochs=2).collect()
    again = mix_documents(docs, levels, {"language": {"en": 3.0}}, target_share=0.7, max_epochs=2).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    total = sum(len((r[1] or "").split()) for r in random_documents(300, seed=8) + odd_documents() if r[0] != 10)
    longest = 30_000  # the one long text may not fit the end of its leaf
    assert total * 0.7 - longest - 300 < sum(r.tokens for r in mixed) <= total * 0.7 + 20
    epochs = {}
    for r in mixed:
        epochs.setdefault((r.row.lang, r.row.source, r.epoch), set()).add(r.row.doc_id)
    for (lang, source, epoch), ids in epochs.items():
        if epoch:
            assert ids <= epochs[lang, source, epoch - 1]


def test_empty_table(spark):
    assert mix_documents(spark.createDataFrame([], SCHEMA), {"lang": F.col("lang")}, {}).count() == 0
