"""Token packing: exact round trips and the fit against a plain best-fit search."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from cardwatch.llm import packing
from llm.documents import SCHEMA, odd_documents, random_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_rows_match_a_plain_best_fit_search(length):
    choice = random.Random(length)
    sizes = [choice.randint(1, length) for _ in range(300)]
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else length) - size)
    packed = packing.best_fit_decreasing(sizes, length)
    assert sorted(k for row in packed for k in row) == list(range(300))
    assert sorted(length - sum(sizes[k] for k in row) for row in packed) == sorted(rooms)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizers that TOKENIZER_DIR names")
def test_documents_are_restored_from_their_rows(spark):
    rows = odd_documents()[:-3] + random_documents(50, seed=9)
    packed = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), TOKENIZER, row_length=64, buffer_tokens=5000).collect()
    with open(TOKENIZER, "rb") as file:
        encoding = packing.load_tokenizer(file.read())
    found = {}
    for row in packed:
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[0] == 0
        for doc_id, offset, a, b in zip(row.doc_ids, row.doc_offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            assert list(positions[a:b]) == list(range(b - a))
            found.setdefault(doc_id, {})[offset] = ids[a:b]
        assert (ids[row.cu_seqlens[-1] :] == encoding.n_vocab).all()
    texts = {}
    for doc_id, parts in found.items():
        ids = np.concatenate([parts[k] for k in sorted(parts)])
        assert ids[-1] == encoding.n_vocab
        texts[doc_id] = encoding.decode(ids[:-1].tolist())
    assert texts == {r[0]: r[1] for r in rows if r[1]}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizers that TOKENIZER_DIR names")
def test_a_long_run_of_spaces_is_packed(spark):
    text = " " * 2_000_000 + "word"
    packed = packing.pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), TOKENIZER).collect()
    assert sum(r.cu_seqlens[-1] for r in packed) == 2_000_001


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizers that TOKENIZER_DIR names")
def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), TOKENIZER).count() == 0
