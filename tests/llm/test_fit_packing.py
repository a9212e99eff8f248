"""Bulk-synchronous packing: exact round trips, and the number of rows against one sweep over everything."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from cardwatch.llm import fit_packing
from cardwatch.llm.tokens import encode, load_tokenizer
from llm.documents import SCHEMA, odd_documents, random_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizers that TOKENIZER_DIR names")


def rows_used(packed, row_length):
    """The number of rows; fails if pieces overlap, leave gaps or exceed their row."""
    filled = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset, r.row.length or 0)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + (row.row.length or 0)
    assert max(filled.values(), default=0) <= row_length
    return len(filled)


@pytest.mark.parametrize("low, high", [(1, 100), (1, 9), (40, 60), (33, 33)])
def test_decks_pack_as_tightly_as_one_sweep(spark, low, high):
    choice = random.Random(low)
    sizes = [choice.randint(low, high) for _ in range(1500)]
    pieces = spark.createDataFrame([(k, n, "clash") for k, n in enumerate(sizes)], "id long, length int, size string")
    packed = fit_packing.pack_pieces(pieces.repartition(4), row_length=100, deck_size=100).collect()
    assert sorted((r.row.id, r.row.length) for r in packed) == list(enumerate(sizes))
    _, rows, _ = fit_packing.sweep(list(zip(sizes, range(1500))), [], 100, True)
    assert rows_used(packed, 100) <= len(rows) + 2


def test_odd_lengths(spark):
    pieces = spark.createDataFrame([(None,), (0,), (10,), (10,), (3,)], "length int")
    assert rows_used(fit_packing.pack_pieces(pieces, row_length=10).collect(), 10) == 3
    assert fit_packing.pack_pieces(pieces.limit(0)).count() == 0


@needs_tokenizer
def test_documents_are_restored_from_their_pieces(spark):
    rows = odd_documents()[:-3] + random_documents(50, seed=9)
    pieces = fit_packing.token_pieces(spark.createDataFrame(rows, SCHEMA), TOKENIZER, 2, row_length=64, batch_tokens=500).collect()
    with open(TOKENIZER, "rb") as file:
        encoding = load_tokenizer(file.read())
    found = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = np.frombuffer(piece.ids, "<u4")
        earlier = found.setdefault(piece.doc_id, [])
        assert piece.start == len(earlier) and (len(ids) == 64 or piece.piece == 0)
        earlier.extend(ids.tolist())
    assert {key: encoding.decode(ids[:-1]) for key, ids in found.items()} == {r[0]: r[1] or "" for r in rows}
    assert all(ids[-1] == 2 for ids in found.values())


@needs_tokenizer
def test_long_white_space_has_the_ids_of_the_public_tokenizer():
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(TOKENIZER.replace(".tiktoken", ".json"))
    with open(TOKENIZER, "rb") as file:
        encoding = load_tokenizer(file.read())
    for text in [" " * 2_000_000 + "word", "a" + "\n \t" * 20_000, " " * 12_000 + "  b" + " " * 12_000 + "'s \x1c!", "plain  text \n"]:
        assert encode(encoding, text).tolist() == public.encode(text, add_special_tokens=False).ids
