"""Result columns of the operators under their production settings."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from cardwatch.llm import queries
from cardwatch.llm.tokens import encode, load_tokenizer
from llm.documents import SCHEMA, odd_documents, random_documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizers that TOKENIZER_DIR names")
def test_pieces_carry_the_checksum_of_their_ids(spark, tmp_path):
    rows = odd_documents()[:-3] + random_documents(20, seed=2)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.documents_in_sequences(spark, str(tmp_path), TOKENIZER)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    with open(TOKENIZER, "rb") as file:
        encoding = load_tokenizer(file.read())
    want = set()
    for doc_id, text, *_ in rows:
        ids = np.append(encode(encoding, text or ""), 2).astype("<u4")
        cuts = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want |= {(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    assert {tuple(r)[:5] for r in found.collect()} == want


def test_secret_digests_and_spans(spark, tmp_path):
    # made-up credentials
    texts = [None, "password=hunter2hunter2", "user=deploy aB3dE6gH9jK2mN5pQ8sT1vW4"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_secrets(spark, str(tmp_path)).collect()}
    assert [(found[k].n_assign, found[k].n_access, found[k].n_hex) for k in range(3)] == [(0, 0, 0), (1, 0, 0), (0, 0, 0)]
    assert [found[k].spans for k in range(3)] == ["", "assign:0:23", "login:0:11,random:12:36"]
    assert found[0].base_sha256 == found[2].base_sha256 != found[1].base_sha256


def test_whitened_rows_by_component(spark, tmp_path):
    values = np.random.default_rng(3).standard_normal((40, 3)).round(3).tolist()
    spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert sorted(set(zip(found.vec_id, found.component))) == [(v, c) for v in range(40) for c in (1, 2, 3)]
    assert (found.n == 40).all() and found.identity_error.max() < 1e-9
    assert abs(found.drop_duplicates("component").explained.sum() - 1) < 1e-9
