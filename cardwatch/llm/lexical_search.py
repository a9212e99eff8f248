"""Ranked lexical search: the documents that score highest for each query text.

A term's weight falls with the number of documents that hold it; a document's
score sums its terms' weights, damped by repetition and length.  All scores are
whole numbers, so they don't depend on any order.

The documents are indexed in shards of bounded size: each holds the postings of
the queries' terms, term by term.  Every shard is searched on its own by
accumulator-limited term-at-a-time evaluation: rarest term first, a document gets
an accumulator when a term first scores it.  As soon as all remaining terms
together could not lift a new document to the score that the k-th best document
already has, no more accumulators are made; those that exist are still updated
exactly.  A task carries its best documents from shard to shard, and the tasks'
best are ranked at the end.

Queries are searched in blocks of bounded size, one after the other, so their
number has no limit.  Defined results for odd input: a null text has no terms; a
query without terms, or whose terms no document holds, finds nothing; equal query
rows count as one; documents with equal scores rank by id, null ids last;
repeated documents are ranked each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize, ship_package

#: Bytes of letters and digits, A-Z lowered, and of all characters beyond ASCII; the others separate terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

SHARD = "doc_ids array<long>, lengths binary, n_terms long, terms array<int>, sizes array<int>, docs binary, counts binary"
SHARD_ARROW = pa.schema(
    [
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())),
        ("sizes", pa.list_(pa.int32())), ("docs", pa.binary()), ("counts", pa.binary()),
    ]
)
HITS = "query int, doc_id long, score long"
HITS_ARROW = pa.schema([("query", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text, in order."""
    return (text or "").encode().translate(TERM_BYTES).split()


def build_shard(doc_ids: list, lengths: list[int], postings: list[tuple[int, int, int]]) -> pa.RecordBatch:
    """Documents and their ``(term, document, count)`` postings, ordered by term; ``sizes`` are the terms' numbers of postings."""
    table = np.array(postings, np.int32).reshape(-1, 3)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    terms, sizes = np.unique(table[:, 0], return_counts=True)
    docs, counts = table[:, 1].tobytes(), table[:, 2].tobytes()
    row = doc_ids, np.array(lengths, np.int64).tobytes(), sum(lengths), terms, sizes, docs, counts
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SHARD_ARROW)], schema=SHARD_ARROW)


def index_documents(docs: DataFrame, vocabulary: Broadcast, shard_postings: int = 500_000) -> DataFrame:
    """Shards of the documents (id, text) that have terms, with the postings of the vocabulary's terms."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        ids, lengths, postings = [], [], []
        for batch in batches:
            for key, value in zip(batch.column(0), batch.column(1)):
                terms = terms_of(value.as_py())
                if terms:
                    postings += [(number[t], len(ids), n) for t, n in Counter(terms).items() if t in number]
                    ids.append(key.as_py())
                    lengths.append(len(terms))
                if len(postings) + len(ids) >= shard_postings:
                    yield build_shard(ids, lengths, postings)
                    ids, lengths, postings = [], [], []
        if ids:
            yield build_shard(ids, lengths, postings)

    return docs.mapInArrow(build, SHARD)


def term_scores(weight: np.ndarray, count: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What postings add to a score: the term's weight, damped by a long document and by repetition."""
    size = 100 - 25 + (25 * length * n_docs) // n_terms
    return weight * ((1_000_000_000 * count) // (1000 * count + 12 * size))


def kth_best(scores: np.ndarray, k: int) -> int:
    """The k-th highest score; 0 if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def search_shard(
    query: list[tuple[int, int]], lists: dict[int, tuple[np.ndarray, np.ndarray, int]], n_docs: int, k: int, floor: int
) -> np.ndarray:
    """Scores of a shard's documents for one query of ``(term, repeats)``, rarest first.

    ``lists`` has each term's documents, their scores and the highest one.  ``floor`` is a score that
    k documents elsewhere reach; documents that cannot reach the k best may stay at zero.
    """
    scores = np.zeros(n_docs, np.int64)
    found = [(*lists[term], repeats) for term, repeats in query if term in lists]
    remaining = sum(repeats * highest for _, _, highest, repeats in found)
    growing = True
    for docs, added, highest, repeats in found:
        if growing and remaining < max(floor, kth_best(scores, k)):
            growing = False
        if growing:
            scores[docs] += repeats * added
        else:
            held = scores[docs] > 0
            scores[docs[held]] += repeats * added[held]
        remaining -= repeats * highest
    return scores


def search_shards(shards: DataFrame, queries: Broadcast, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query; ``queries`` holds them and the terms' weights."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = queries.value
        best: list[list[tuple]] = [[] for _ in wanted]  # by descending score, then id
        for shard in (row for batch in batches for row in batch.to_pylist()):
            ids, terms, sizes = shard["doc_ids"], shard["terms"], shard["sizes"]
            docs, counts = np.frombuffer(shard["docs"], np.int32), np.frombuffer(shard["counts"], np.int32).astype(np.int64)
            lengths = np.frombuffer(shard["lengths"], np.int64)[docs]
            added = term_scores(np.repeat(weights[terms], sizes), counts, lengths, n_docs, n_terms)
            bounds = np.cumsum([0, *sizes]).tolist()
            lists = {t: (docs[a:b], added[a:b], int(added[a:b].max())) for t, a, b in zip(terms, bounds, bounds[1:])}
            for number, query in enumerate(wanted):
                floor = best[number][-1][0] if len(best[number]) == k else 0
                scores = search_shard(query, lists, len(ids), k, floor)
                least = max(1, floor, kth_best(scores, k))
                new = [(int(scores[d]), ids[d]) for d in np.flatnonzero(scores >= least)]
                if new:
                    best[number] = sorted(best[number] + new, key=lambda h: (-h[0], h[1] is None, h[1]))[:k]
        hits = [(number, doc, score) for number, found in enumerate(best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([h[c] for h in hits], f.type) for c, f in enumerate(HITS_ARROW)], schema=HITS_ARROW)

    return shards.mapInArrow(search, HITS)


def query_blocks(queries: DataFrame, block_terms: int) -> Iterator[list[Row]]:
    """The queries ``item, text`` in blocks of so many terms, or of one query."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(terms_of(row.text))
        if size >= block_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    text: str = "text",
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    block_terms: int = 200_000,
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id, rank, doc_id, score``, all above zero."""
    spark = docs.sparkSession
    ship_package(spark)
    queries = queries.select(F.col(item_id).cast("long").alias("item"), F.col(text).alias("text")).distinct()
    docs = docs.select(F.col(doc_id).cast("long"), F.col(text))
    results = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for block in query_blocks(queries, block_terms):
        counted = [Counter(terms_of(row.text)) for row in block]
        numbers = {term: number for number, term in enumerate(sorted(set().union(*counted)))}
        vocabulary = spark.sparkContext.broadcast(numbers)
        shards = materialize(index_documents(docs, vocabulary), "search-index")
        n_docs, n_terms = shards.agg(F.sum(F.size("doc_ids")), F.sum("n_terms")).first()
        if n_docs:
            holding = np.zeros(len(numbers), np.int64)
            per_term = shards.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes"))
            for term, size in per_term.collect():  # at most the block's terms
                holding[term] = size
            weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding], np.int64)
            rarest = [sorted(((numbers[t], n) for t, n in terms.items()), key=lambda q: (holding[q[0]], q[0])) for terms in counted]
            wanted = spark.sparkContext.broadcast((rarest, weights))
            hits = search_shards(shards, wanted, n_docs, n_terms, k)
            items = spark.createDataFrame([(number, row.item) for number, row in enumerate(block)], "query int, item_id long")
            order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            results.append(materialize(ranked.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score"), "search-hits"))
            wanted.destroy()
        vocabulary.destroy()
    return reduce(DataFrame.union, results)
