"""Ranked search against a plain scan that scores every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm import lexical_search
from llm.documents import SCHEMA, odd_documents, random_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(rows, items, k):
    docs = [(row[0], TERM.findall((row[1] or "").translate(LOWER))) for row in rows]
    docs = [(key, Counter(terms), len(terms)) for key, terms in docs if terms]
    total = sum(n for _, _, n in docs)
    found = set()
    for item, text in items:
        hits = []
        for key, counts, n in docs:
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                df = sum(term in other for _, other, _ in docs)
                weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df + 1)))
                size = 100 - 25 + (25 * n * len(docs)) // total
                score += weight * ((1_000_000_000 * counts[term]) // (1000 * counts[term] + 12 * size))
            if score > 0:
                hits.append((-score, key is None, key))
        found |= {(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(hits)[:k], 1)}
    return found


ITEMS = [
    (1, "ka lo KA mi ka"), (2, "one two three"), (3, None), (4, " .,; "), (5, "absent terms only"), (6, "söme ünïcode TEXT Zeile"),
    (7, "we vu ti so ra pe nu mi lo ka " * 3), (7, "word x"), (2, "one two three"), (None, "b c"),
]


@pytest.mark.parametrize("k, block_terms, shard", [(20, 200_000, 500_000), (3, 8, 40), (1, 1, 1)])
def test_ranks_match_a_plain_scan(spark, monkeypatch, k, block_terms, shard):
    monkeypatch.setattr(lexical_search.index_documents, "__defaults__", (shard,))
    rows = odd_documents() + random_documents(80, seed=3) + random_documents(20, seed=3, first_id=900)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = lexical_search.search(docs, spark.createDataFrame(ITEMS, "item_id long, text string"), k, block_terms=block_terms)
    expected = plain_search(rows, set(ITEMS), k)
    result = [tuple(r) for r in found.collect()]
    assert set(result) == expected and len(result) == len(expected)


def test_new_accumulators_stop_but_survivors_stay_exact():
    rare, common = np.array([1, 3]), np.arange(6)
    lists = {0: (rare, np.array([90, 80]), 90), 1: (common, np.array([5, 6, 7, 8, 9, 10]), 10)}
    assert lexical_search.search_shard([(0, 1), (1, 2)], lists, 6, k=2, floor=0).tolist() == [0, 102, 0, 96, 0, 0]
    assert lexical_search.search_shard([(0, 1), (1, 2)], lists, 6, k=3, floor=0).tolist() == [10, 102, 14, 96, 18, 20]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert lexical_search.search(docs, items).count() == 0
    assert lexical_search.search(spark.createDataFrame(odd_documents(), SCHEMA), items.limit(0)).count() == 0
