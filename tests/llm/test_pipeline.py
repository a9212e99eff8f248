"""The corpus pipeline on the small tables: every stage keeps the columns and its decisions hold."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from cardwatch.llm import decontamination, simhash
from cardwatch.session import materialize

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages(spark, request, folder):
    source = request.getfixturevalue(folder)
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, source), "stage")
        assert docs.columns == columns, name
        kept.append(docs)
    counts = [d.count() for d in kept]
    assert spark.read.parquet(os.path.join(source, "documents.parquet")).count() > counts[0] > counts[1] > counts[2] > 0
    assert simhash.near_duplicate_groups(kept[1]).where("not representative").count() == 0
    benchmark = spark.read.parquet(os.path.join(source, "benchmark.parquet"))
    assert decontamination.leaked_items(kept[2], benchmark).where("size(leaks) > 0").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, source).count() > 0
