"""The text operators applied to their tables with production settings.

Every function takes ``(spark, source_dir)`` and reads ``<source_dir>/<table>.parquet`` whole.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    decontamination,
    fit_packing,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    quality_model,
    quality_rules,
    secrets,
    simhash,
    whitening,
)
from cardwatch.sources import read_table


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    judged = quality_rules.judge_documents(docs, keep=["doc_id"])
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host_failure_rate",
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    groups = simhash.near_duplicate_groups(docs, keep=["doc_id"])
    return groups.select(
        "row.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "representative"
    )


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edit distance."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.leaked_items(docs, read_table(spark, source_dir, "benchmark"))
    return found.select("row.doc_id", F.inline("leaks"))


#: Relative weights of the training mix, by level and value; all others weigh 1.
MIX_WEIGHTS = {"domain": {"prose": 9.0, "tables": 1.0}, "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def mix_levels() -> dict[str, Column]:
    """The tree of the training mix: kind of text, language, source."""
    tables = F.coalesce(F.contains("text", F.lit(" | ")), F.lit(False))
    return {"domain": F.when(tables, "tables").otherwise("prose"), "lang": F.col("lang"), "source": F.col("source")}


def training_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents, by epoch, that bring domains, languages and sources to their target weights."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    mixed = mixing.mix_documents(docs, mix_levels(), MIX_WEIGHTS)
    return mixed.select("row.doc_id", "row.lang", "row.source", "tokens", "epoch")


def tokenizer_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A tokenizer's rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token ids, packed into rows of equal length."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer or tokenizer_path())


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: how many of each kind, where, and a digest of those that stand alone."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, keep=["doc_id"])
    alone = [name for name, kind in secrets.KINDS.items() if kind[2]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    counts = [F.size(F.filter("secrets", lambda s: s.kind == name)).cast("long").alias(f"n_{name}") for name in alone]
    base = F.filter("secrets", lambda s: s.kind.isin(alone))
    return found.select(
        "row.doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def quality_scores(spark: SparkSession, source_dir: str, sample_size: int = 10_000) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out fifth."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, source_dir, "labels").where(~held_out)
    model = quality_model.train(docs, labels, "text", "doc_id", "quality", sample_size)
    scored = quality_model.score_documents(docs, model, keep=["doc_id"])
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def repeated_line_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.remove_repeated_lines(docs)
    return cleaned.select("row.doc_id", "removed", "clean_text")


def documents_in_sequences(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    pieces = fit_packing.token_pieces(docs, tokenizer or tokenizer_path(), end_id=2)
    measured = pieces.select(
        "doc_id", "piece", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32")
    )
    return fit_packing.pack_pieces(measured).select("row.*", "sequence_id", F.col("offset").cast("long"))


def documents_about_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return lexical_search.search(docs, read_table(spark, source_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the table's main components, a row for each, with unit variance."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    table, explained, error = whitening.whiten(vectors)
    shares = F.array(*[F.lit(float(share)) for share in explained]).cast("array<double>")
    return table.select("row.vec_id", "n", F.col("deviation").cast("long"), F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id", (F.col("k") + 1).alias("component"), "n", "deviation", "whitened", F.get(shares, "k").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
