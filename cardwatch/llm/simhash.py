"""SimHash near-duplicate groups by a segment-popcount grid.

A document's 64-bit fingerprint is the majority vote over the hashes of its
word shingles.  Two fingerprints link if at most three bits differ.  To find
the links without comparing all pairs, each fingerprint is mapped to the bit
counts of its two-bit segments.  A bit that differs changes one count by one at
most, so the Manhattan distance of the counts never exceeds the bit distance.
Links therefore lie within Manhattan distance three, which puts at least one
half of the 32 counts within distance one: that is a range join on a grid with
unit cells, where one side visits its own cell and the adjacent ones.  Every
candidate is then verified on its exact bits.

Equal fingerprints are merged before the join, so a large group of copies is
one grid point.  Defined results for odd input: a text without words has
fingerprint zero, linked like any other; repeated rows are copies of each
other; a row with a null id joins its group but never names it unless all ids
are null; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.components import connected_components
from cardwatch.session import materialize, ship_package

HASH_SEED = 42
LOW_BITS = 0x5555555555555555  # the lower bit of each two-bit segment
HALF = 0xFFFFFFFF


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one UTF-8 text as a signed 64-bit number.

    ``bytes.lower`` and ``bytes.split`` fold A-Z and split at ASCII white space only.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    count = max(len(words) - shingle_words + 1, 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):  # bounds the unpacked bits of a very long text
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def _fingerprint_column(shingle_words: int):
    @F.pandas_udf(T.LongType())
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return column


def _neighbour_cells(cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For cells of sixteen two-bit counts (0 to 2): each adjacent cell, and the index of the cell it lies next to."""
    found, owner = [], []
    for k in range(16):
        count = (cell >> (2 * k)) & 3
        for step in (1, -1):
            inside = np.flatnonzero((count + step >= 0) & (count + step <= 2))
            found.append(cell[inside] + (step << (2 * k)))
            owner.append(inside)
    return np.concatenate(found), np.concatenate(owner)


def _grid_points(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Place fingerprints on the grid: a row per half for the own cell, and for odd points the adjacent cells.

    Adjacent cells differ by one in the sum of their counts, so of two adjacent
    points exactly one is odd; only that one visits its neighbours.
    """
    for batch in batches:
        bits = batch["fp"].to_numpy(np.int64)
        unsigned = bits.view(np.uint64)
        counts = (unsigned & np.uint64(LOW_BITS)) + ((unsigned >> np.uint64(1)) & np.uint64(LOW_BITS))
        for half in (0, 1):
            cell = ((counts >> np.uint64(32 * half)) & np.uint64(HALF)).astype(np.int64)
            total = sum((cell >> (2 * k)) & 3 for k in range(16))
            odd = np.flatnonzero(total % 2 == 1)
            near, owner = _neighbour_cells(cell[odd])
            yield pd.DataFrame({"cell": 2 * cell + half, "fp": bits, "visits": False})
            yield pd.DataFrame({"cell": 2 * near + half, "fp": bits[odd][owner], "visits": True})


def link_fingerprints(points: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``fp``) that differ in at most ``max_distance`` bits, 3 at most."""
    if not 0 <= max_distance <= 3:
        raise ValueError("the grid finds links of up to three bits")
    ship_package(points.sparkSession)
    grid = materialize(points.mapInPandas(_grid_points, "cell long, fp long, visits boolean"), "fingerprint-grid")
    home = grid.where(~F.col("visits")).select("cell", F.col("fp").alias("b"))
    seeker = grid.select("cell", F.col("fp").alias("a"), "visits")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    pairs = seeker.join(home, "cell").where(near & (F.col("visits") | (F.col("a") < F.col("b"))))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
    keep: list[str] | None = None,
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``row`` (the input columns named in ``keep``, all by default),
    ``fingerprint`` (long), ``component_id`` (smallest id of the group) and
    ``representative`` (true for exactly one row of each group, one with the smallest id).
    """
    ship_package(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row")
    prints = docs.select(
        row,
        F.col(doc_id).alias("id"),
        _fingerprint_column(shingle_words)(F.col(text).cast("binary")).alias("fp"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    prints = materialize(prints, "fingerprints")
    # one row per distinct fingerprint; null ids order last
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_id")).alias("first")
    points = materialize(prints.groupBy("fp").agg(first), "fingerprint-points")
    links = link_fingerprints(points.select("fp"), max_distance)
    components = connected_components(links).select(F.col("node").alias("fp"), "component")
    grouped = points.join(components, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("chosen"))
    chosen = materialize(
        grouped.join(firsts, "component").select("fp", F.col("chosen.id").alias("component_id"), F.col("chosen.row_id").alias("chosen_row")),
        "fingerprint-components",
    )
    return prints.join(chosen, "fp").select(
        "row", F.col("fp").alias("fingerprint"), "component_id", (F.col("row_id") == F.col("chosen_row")).alias("representative")
    )
