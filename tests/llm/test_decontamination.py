"""Benchmark decontamination: edit distances against the full table, and planted items."""

from __future__ import annotations

import random

from cardwatch.llm import decontamination as d
from llm.documents import SCHEMA, odd_documents


def plain_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != t)))
        row = new
    return min(row), row.index(min(row))


def test_bit_parallel_distance():
    choice = random.Random(6)
    for _ in range(800):
        pattern = "".join(choice.choices("abc", k=choice.randint(1, 90)))
        text = "".join(choice.choices("abcd", k=choice.randint(0, 60)))
        assert d.best_match(pattern, text) == plain_distance(pattern, text)


def test_every_item_within_its_budget_is_found(spark):
    choice = random.Random(7)
    text = lambda n: "".join(choice.choices("abcdefghij ", k=n))
    items = [(k, text(choice.randint(60, 300)).strip()) for k in range(12)]
    rows = [(None, "a b c d e f"), (98, None), (99, ""), (97, "too short"), *items, items[0]]
    planted = []
    for k, item in items:
        chars = list(d.normalise(item))
        for _ in range(len(chars) // 10):  # replacements only, so that white space stays as it is
            place = choice.randrange(len(chars))
            chars[place] = chars[place] if chars[place] == " " else "z"
        planted.append((k, text(400) + "x" + "".join(chars).upper() + "x" + text(200)))
    docs = [(k, t, *odd_documents()[0][2:]) for k, t in planted] + [(50 + k, text(3000), *odd_documents()[0][2:]) for k in range(5)]
    found = d.leaked_items(
        spark.createDataFrame(docs + odd_documents(), SCHEMA), spark.createDataFrame(rows, "item_id long, text string"), block_chars=900
    ).collect()
    assert len(found) == len(docs) + len(odd_documents())
    for r in found[: len(planted)]:
        assert r.row.doc_id in {leak.item_id for leak in r.leaks}
        assert all(leak.distance <= 30 for leak in r.leaks)
    assert not any(r.leaks for r in found if r.row.doc_id is not None and 50 <= r.row.doc_id < 60)


def test_all_leaks_match_a_plain_search(spark):
    choice = random.Random(8)
    words = ["ka", "lo", "mi", "nu", "pe", "7"]
    line = lambda low, high: " ".join(choice.choices(words, k=choice.randint(low, high)))
    items = [(k, line(1, 4) if k % 2 else line(5, 9)) for k in range(30)] + [(30, "Paris."), (31, None)]
    docs = [(k, line(5, 60)) for k in range(25)] + [(25, "in paris. Or"), (26, "comparis."), (27, "kalo mi"), (28, "Ka, LO\n mi")]
    found = d.leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        text, want = d.normalise(row.row.text), set()
        for k, item in items:
            item = d.normalise(item)
            if len(item.split()) >= 5:
                if plain_distance(item, text)[0] <= len(item) // 10:
                    want.add(k)
            elif item:
                starts = [s for s in range(len(text)) if text.startswith(item, s)]
                if any(not text[s - 1 : s].isalnum() and not text[s + len(item) : s + len(item) + 1].isalnum() for s in starts):
                    want.add(k)
        assert {leak.item_id for leak in row.leaks} == want, row


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(odd_documents(), SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert [r.leaks for r in d.leaked_items(docs, items).collect()] == [[]] * len(odd_documents())
    assert d.leaked_items(docs.limit(0), spark.createDataFrame([(1, "a b c d e f")], items.schema)).count() == 0
