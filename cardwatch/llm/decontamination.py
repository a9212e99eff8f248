"""Benchmark decontamination by pigeonhole edit matching.

A test item of n characters counts as leaked if some stretch of a document
differs from it by at most a tenth of n edits.  If an item is cut into one piece
more than its error budget, any such stretch holds at least one piece unchanged.
So one automaton finds all exact piece hits in a single pass over a text, and
only the places of hits are verified, with Myers' bit-parallel edit distance.

The pieces come from halving the item again and again, and the budget with it,
so that a half always stays within its budget where the whole does.  A hit is
verified on ever larger parts, and a chance hit ends at the first, short one.

Case and white space are normalised on both sides.  Items of fewer than ``exact_words``
words are too short for errors: they count only unchanged, as whole words.  Defined
results for odd input: null and empty texts hold no item, and such items are in no text;
repeated items are reported once each; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.session import ship_package

MATCHES = "array<struct<item_id: long, distance: int, end: int>>"


class Item(NamedTuple):
    item_id: int
    text: str
    budget: int
    whole_words: bool = False


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


class Part(NamedTuple):
    """A part of an item with its share of the error budget, and the part it was cut from."""

    item: int
    start: int
    text: str
    budget: int
    whole: Part | None


def pieces(part: Part) -> Iterator[Part]:
    """Cut an item into budget-plus-one pieces without errors.

    With budgets that add up to one less than the whole's, errors within the
    whole's budget cannot exceed those of both halves.
    """
    if part.budget == 0:
        yield part
        return
    left = (part.budget - 1) // 2
    cut = len(part.text) * (left + 1) // (part.budget + 1)
    yield from pieces(Part(part.item, part.start, part.text[:cut], left, part))
    yield from pieces(Part(part.item, part.start + cut, part.text[cut:], part.budget - 1 - left, part))


@lru_cache(maxsize=1 << 14)
def best_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``pattern`` and any stretch of ``text``, and where that stretch ends.

    Myers' algorithm: the column of the distance table is kept as bit vectors of
    its vertical steps (+1 in ``up``, -1 in ``down``) in Python integers of any length.
    """
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = {}
    for k, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << k
    up, down, score = full, 0, len(pattern)
    best, end = score, 0
    for k, char in enumerate(text, 1):
        equal = places.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up = down | (full & ~(diagonal | up))
        right_down = up & diagonal
        score += bool(right_up & last) - bool(right_down & last)
        if score < best:
            best, end = score, k
        right_up, right_down = (right_up << 1) & full, (right_down << 1) & full
        up = right_down | (full & ~(diagonal | right_up))
        down = right_up & diagonal
    return best, end


def build_automaton(items: list[Item]) -> ahocorasick.Automaton:
    found: dict[str, list[Part]] = {}
    for k, item in enumerate(items):
        for piece in pieces(Part(k, 0, item.text, item.budget, None)):
            found.setdefault(piece.text, []).append(piece)
    automaton = ahocorasick.Automaton()
    for text, same in found.items():
        automaton.add_word(text, same)
    if found:
        automaton.make_automaton()
    return automaton


def verify(piece: Part, end: int, text: str) -> tuple[int, int] | None:
    """Distance and end of the item around a piece that ends at ``end``, or None if it isn't there."""
    start, part, found = end - len(piece.text), piece, (0, end)
    while part.whole is not None:
        part = part.whole
        first = max(start - (piece.start - part.start) - part.budget, 0)
        distance, stop = best_match(part.text, text[first : first + len(part.text) + 2 * part.budget])
        if distance > part.budget:
            return None
        found = distance, first + stop
    return found


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit touches a stretch of the text."""
    return not (start and text[start - 1].isalnum()) and not text[end : end + 1].isalnum()


def find_items(text: str | None, items: list[Item], automaton: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """Items leaked into one text, as ``(item_id, distance, end)`` of the first stretch found for each."""
    text = normalise(text)
    leaked: dict[int, tuple[int, int]] = {}
    for last, same in automaton.iter(text):
        for piece in same:
            if items[piece.item].whole_words and not stands_alone(text, last + 1 - len(piece.text), last + 1):
                continue
            if piece.item not in leaked and (found := verify(piece, last + 1, text)):
                leaked[piece.item] = found
    return [(items[k].item_id, *found) for k, found in sorted(leaked.items())]


def _match_column(shared):
    @F.pandas_udf(MATCHES)
    def column(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = [Item(*x) for x in shared.value]
        automaton = build_automaton(items)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "distance", "end"), m)) for m in find_items(t, items, automaton)] for t in texts])

    return column


def _blocks(benchmark: DataFrame, item_id: str, text: str, error_rate: float, exact_words: int, block_chars: int):
    """The benchmark in lists of at most ``block_chars`` characters (or one item), streamed through the driver."""
    block, size = [], 0
    for number, raw in benchmark.select(item_id, text).toLocalIterator():
        item = normalise(raw)
        if not item:
            continue
        short = len(item.split()) < exact_words
        if block and size + len(item) > block_chars:
            yield block
            block, size = [], 0
        block.append((number, item, 0 if short else int(len(item) * error_rate), short))
        size += len(item)
    if block:
        yield block


def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.1,
    exact_words: int = 5,
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Search every document for every benchmark item.

    Returns ``row`` (all input columns) and ``leaks``, an array of ``item_id``,
    edit ``distance`` and the ``end`` of the stretch in the normalised text.
    The benchmark reaches the executors in blocks of bounded size, all applied in one pass.
    """
    spark = docs.sparkSession
    ship_package(spark)
    leaks: Column = F.array().cast(MATCHES)
    for block in _blocks(benchmark, item_id, item_text, error_rate, exact_words, block_chars):
        leaks = F.concat(leaks, _match_column(spark.sparkContext.broadcast(block))(F.col(text)))
    return docs.select(F.struct("*").alias("row"), leaks.alias("leaks"))
