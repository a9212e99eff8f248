"""Best-fit packing of a whole corpus in bulk-synchronous rounds.

Texts become pieces of at most one row of tokens, and pieces share rows so that
as few rows as possible are needed.  Each round

1. sorts the open pieces and the gaps of started rows by size, over all tasks,
   and deals them out in that order, so every deck holds the same mix of sizes;
2. sweeps all decks at once, largest piece first: a piece goes to its successor,
   the smallest gap that holds it, and where several want one gap the piece of
   higher rank (longer, then lower number) gets it;
3. updates the gaps and repeats with the pieces that are still open.

Pieces without a gap start new rows.  The row that a deck starts last is usually
poorly filled, so its pieces stay open for the next round while there are other
decks.  Open pieces shrink about a thousandfold a round; a deck has a bounded
size, whatever the number of documents or of equal lengths.

Defined results for odd input: a null or empty text has the end token only;
repeated rows are packed each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tokens import encode, load_tokenizer
from cardwatch.session import materialize, ship_package

PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("ids", pa.binary())])


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    text: str = "text",
    doc_id: str = "doc_id",
    row_length: int = 1024,
    batch_tokens: int = 4_000_000,
) -> DataFrame:
    """All texts as token ids, each ended by ``end_id``, in pieces of at most ``row_length``.

    Of a longer document every piece but the first has full length.  ``ids`` are
    little-endian 32-bit numbers; ``start`` counts the document's ids before the piece.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_tokenizer(ranks.value)
        rows, size = [], 0
        for batch in batches:
            for number, value in zip(batch.column(0), batch.column(1)):
                ids = np.append(encode(encoding, value.as_py() or ""), np.uint32(end_id))
                bounds = [0, *range(len(ids) % row_length or row_length, len(ids) + 1, row_length)]
                rows += [(number.as_py(), k, a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                size += len(ids)
                if size >= batch_tokens:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECES)], schema=PIECES)

    chosen = docs.select(F.col(doc_id).cast("long"), F.col(text))
    return chosen.mapInArrow(cut, "doc_id long, piece int, start long, ids binary")


def sweep(pieces: list[tuple[int, int]], gaps: list[tuple[int, int]], row_length: int, may_start: bool) -> tuple[list, dict, int | None]:
    """Give each ``(length, id)``, longest first, the smallest gap ``(size, row)`` that holds it.

    Returns the placements ``(id, length, row, offset)``, the gap of every row, and
    the row started last.  A started row is named after its first piece.
    """
    rows: list[list[int]] = [[] for _ in range(row_length + 1)]  # by gap
    free = 0  # bit g is set if there is a gap of g
    placed, left, last = [], {}, None
    for gap, row in gaps:
        rows[gap].append(row)
        free |= 1 << gap
        left[row] = gap
    for length, piece in sorted(pieces, key=lambda p: (-p[0], p[1])):
        fitting = free >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            row = rows[gap].pop()
            if not rows[gap]:
                free ^= 1 << gap
        elif may_start:
            gap, row = row_length, piece
            last = piece
        else:
            continue
        placed.append((piece, length, row, row_length - gap))
        left[row] = gap - length
        rows[left[row]].append(row)
        free |= 1 << left[row]
    return placed, left, last


def _round(pieces: DataFrame, gaps: DataFrame | None, decks: int, row_length: int) -> DataFrame:
    """One round: ``id, size, row, at`` of placed pieces, with ``row`` null for those still open, and of gaps with ``id`` null.

    With gaps, pieces only fill them; without, they start new rows.
    """
    may_start = gaps is None

    def deal(deck: pd.DataFrame) -> pd.DataFrame:
        is_gap = deck["row"].notna()
        open_pieces = list(zip(deck["size"][~is_gap].tolist(), deck["id"][~is_gap].tolist()))
        held = list(zip(deck["size"][is_gap].tolist(), deck["row"][is_gap].astype("int64").tolist()))
        placed, left, last = sweep(open_pieces, held, row_length, may_start)
        if may_start and decks > 1 and len(left) > 1:
            left.pop(last)
            placed = [p for p in placed if p[2] != last]
        done = {p[0] for p in placed}
        found = [*placed, *((i, n, None, None) for n, i in open_pieces if i not in done), *((None, g, r, None) for r, g in left.items())]
        return pd.DataFrame(found, columns=["id", "size", "row", "at"], dtype="object")

    both = pieces.select("size", "id", F.lit(None).cast("long").alias("row"))
    if gaps is not None:
        both = both.union(gaps.select("size", F.lit(None).cast("long"), "row"))
    ordered = both.repartitionByRange("size", "id", "row").sortWithinPartitions("size", "id", "row")
    dealt = ordered.withColumn("deck", F.monotonically_increasing_id() % decks)
    return materialize(dealt.groupBy("deck").applyInPandas(deal, "id long, size int, row long, at int"), "packing-round")


def pack_pieces(pieces: DataFrame, length: str = "length", row_length: int = 1024, deck_size: int = 4000) -> DataFrame:
    """Pack pieces into rows of ``row_length``.

    Returns ``row`` (the input columns), ``sequence_id`` and ``offset``.  Lengths go
    from 0 to ``row_length``; a null counts as 0, a longer piece has a row of its own.
    """
    ship_package(pieces.sparkSession)
    size = F.coalesce(F.col(f"`{length}`"), F.lit(0)).cast("int")
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")
    pieces = materialize(pieces.select(row, size.alias("size"), F.monotonically_increasing_id().alias("id")), "pieces")
    waiting, rounds, gaps = pieces.where(F.col("size") < row_length).select("id", "size"), [], None
    while True:
        count, least = waiting.agg(F.count("*"), F.min("size")).first()
        if not count:
            break
        if gaps is not None:
            fitting = gaps.where(F.col("size") >= least)
            matched = _round(waiting, fitting, -(-(count + fitting.count()) // deck_size), row_length)
            updated = matched.where("id is null").select("row", "size")
            gaps = materialize(gaps.where(F.col("size") < least).union(updated), "packing-gaps")
            rounds.append(matched)
            waiting = matched.where("id is not null and row is null").select("id", "size")
            count = max(waiting.count(), 1)
        started = _round(waiting, None, -(-count // deck_size), row_length)
        rounds.append(started)
        new_gaps = started.where("id is null").select("row", "size")
        gaps = new_gaps if gaps is None else gaps.union(new_gaps)
        waiting = started.where("id is not null and row is null").select("id", "size")
    alone = pieces.select("row", F.col("id").alias("sequence_id"), F.lit(0).alias("offset"), "size").where(F.col("size") >= row_length)
    if not rounds:
        return alone.drop("size")
    placed = reduce(DataFrame.union, rounds).where("id is not null and row is not null")
    shared = pieces.join(placed.select("id", F.col("row").alias("sequence_id"), F.col("at").alias("offset")), "id")
    return alone.drop("size").union(shared.select("row", "sequence_id", "offset"))
