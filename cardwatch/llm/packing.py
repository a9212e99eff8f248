"""Token packing by best-fit decreasing.

Texts are tokenized and packed into rows of one fixed length.  A document longer
than a row is split into full rows and a remainder, without loss.  Pieces are
placed longest first, each into the open row with the least room that still
holds it; a segment tree over the possible amounts of room finds that row in
logarithmic time.

Each task packs its own documents in buffers of bounded size, so nothing is
shuffled and a lost task is simply run again.  Defined results for odd input:
null and empty texts have no tokens and appear in no row; repeated documents are
packed each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tokens import encode, load_tokenizer
from cardwatch.session import ship_package

PACKED = pa.schema(
    [
        ("input_ids", pa.binary()),
        ("position_ids", pa.binary()),
        ("cu_seqlens", pa.list_(pa.int32())),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_offsets", pa.list_(pa.int32())),
    ]
)
PACKED_DDL = (
    "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<int>"
)


class OpenRows:
    """Rows by the room left in them, with a segment tree that finds the tightest fit."""

    def __init__(self, length: int):
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]
        self.leaves = 1 << length.bit_length()
        self.tree = [False] * (2 * self.leaves)

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.tree[node] = bool(self.rows[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._mark(room)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``need``, and that room."""
        node = self.leaves + need
        while not self.tree[node]:
            while node & 1:  # a right child, or the root: nothing larger beside it
                node //= 2
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        self._mark(room)
        return row, room


def best_fit_decreasing(lengths: list[int], row_length: int) -> list[list[int]]:
    """Indices of the pieces in each row; every piece is at most ``row_length`` long."""
    packed: list[list[int]] = []
    rows = OpenRows(row_length)
    for piece in sorted(range(len(lengths)), key=lambda k: (-lengths[k], k)):
        found = rows.take(lengths[piece])
        if found is None:
            packed.append([])
            found = len(packed) - 1, row_length
        packed[found[0]].append(piece)
        if found[1] > lengths[piece]:
            rows.add(found[0], found[1] - lengths[piece])
    return packed


def pack(documents: list[tuple[int | None, np.ndarray]], row_length: int, pad: int) -> pa.RecordBatch:
    """Pack tokenized documents into rows of ``row_length`` ids."""
    segments = [
        (doc_id, start, ids[start : start + row_length])
        for doc_id, ids in documents
        for start in range(0, len(ids), row_length)
    ]
    columns: list[list] = [[] for _ in PACKED]
    steps = np.arange(row_length, dtype=np.uint32)
    for row in best_fit_decreasing([len(ids) for _, _, ids in segments], row_length):
        chosen = [segments[k] for k in row]
        bounds = np.cumsum([0, *(len(ids) for _, _, ids in chosen)], dtype=np.int32)
        matrix = np.full(row_length, pad, dtype=documents[0][1].dtype)
        matrix[: bounds[-1]] = np.concatenate([ids for _, _, ids in chosen])
        starts = np.repeat(np.append(bounds[:-1], bounds[-1]), np.append(np.diff(bounds), row_length - bounds[-1]))
        values = (
            matrix.tobytes(), (steps - starts).astype(matrix.dtype).tobytes(), bounds,
            [doc_id for doc_id, _, _ in chosen], [start for _, start, _ in chosen],
        )
        for column, value in zip(columns, values):
            column.append(value)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PACKED)], schema=PACKED)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    doc_id: str = "doc_id",
    row_length: int = 2048,
    buffer_tokens: int = 4_000_000,
) -> DataFrame:
    """Tokenize all texts and pack them into rows of ``row_length`` ids.

    ``tokenizer`` is the path of a rank file on the driver.  The id after its last
    one ends each document and fills each row.  Every row has ``input_ids`` and
    ``position_ids`` (little-endian numbers of 16 bits, or 32 where the vocabulary or
    the row needs them; positions restart with each segment), ``cu_seqlens`` (bounds
    of the segments), and for each segment its ``doc_ids`` and ``doc_offsets``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    if row_length < 1:
        raise ValueError("a row holds at least one id")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(ranks.value)
        end = encoding.n_vocab
        kind = np.uint16 if max(end, row_length) < 1 << 16 else np.uint32
        waiting, size = [], 0
        for batch in batches:
            for number, value in zip(batch.column(0), batch.column(1)):
                ids = encode(encoding, value.as_py() or "")
                if len(ids):
                    ids = np.append(ids, end).astype(kind)
                    waiting.append((number.as_py(), ids))
                    size += len(ids)
                if size >= buffer_tokens:
                    yield pack(waiting, row_length, end)
                    waiting, size = [], 0
        if waiting:
            yield pack(waiting, row_length, end)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(pack_partition, PACKED_DDL)
