"""From raw documents to packed training rows.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before it kept, and the folder of the source tables.  ``run``
applies them all and writes each stage's result to the shared checkpoint folder,
so a failed run never repeats a finished stage's work within the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, mixing, packing, quality_rules, queries, simhash
from cardwatch.llm.common import words
from cardwatch.session import materialize
from cardwatch.sources import read_table


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and whose host passes too."""
    return quality_rules.judge_documents(docs).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return simhash.near_duplicate_groups(docs).where("representative").select("row.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item of five words or more.

    Shorter items, such as a name that answers a question, occur in many documents that never saw the benchmark.
    """
    items = read_table(spark, sf_dir, "benchmark").where(F.size(words(F.col("text"))) >= 5)
    found = decontamination.leaked_items(docs, items)
    return found.where(F.size("leaks") == 0).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring domains, languages and sources to their target weights; a document comes once per epoch."""
    return mixing.mix_documents(docs, queries.mix_levels(), queries.MIX_WEIGHTS).select("row.*")


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents into rows of equal length."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("mixing to weights", mix_to_weights),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
