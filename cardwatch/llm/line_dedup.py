"""Removal of repeated passages by winnowing over line hashes.

A passage of at least ``min_words`` words that already occurred in an earlier
document is deleted, wherever its lines begin and end; its first occurrence stays.
A passage repeated within one document goes if a whole line lies in it, so a single
line of recurring words stays as it is.

1. Each line is hashed, long lines in pieces.  A line is cut after words chosen by
   their own hash, so the same words make the same pieces in any surroundings.
2. Of every few neighbouring runs of pieces the one with the smallest hash is a
   fingerprint.  Each passage with enough pieces so has one, in all its copies.
3. Each fingerprint is joined to the place where it occurred first.  Fingerprints of
   one document that lie equally far from their first places form one match.
4. Matches are extended both ways, word by word, to where the texts differ.

Work grows with the number of pieces; only documents that share a fingerprint are
compared word by word, each with the first places of its fingerprints.  A passage is
missed if it has too few cuts, or if all its fingerprints occurred first in shorter
matches; both happen mostly to runs of a single repeated word.  With ``min_words``
below 26 every word is a piece, and none lacks cuts.

A deleted passage goes with the white space after it; if it began inside a line
and held a line break, one line break stays.

Defined results for odd input: null and blank texts have nothing to delete;
documents with a null id count as the latest; repeated rows are copies of each
other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.common import SPACE
from cardwatch.operators.ordered import split_marked
from cardwatch.session import materialize

#: Where a word begins after white space: cuts a text into words with the white space after them.
WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"

#: What words are made of.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

#: The white space within lines, besides spaces.
BLANKS = "\t\x0b\x0c\r"

#: The type of a list of passages, by their first and last word.
PASSAGES = "array<struct<first: int, last: int>>"

#: Of so many neighbouring runs of pieces, the one with the smallest hash is a fingerprint.
WINNOWED = 3

#: Shared fingerprints and documents to compare are looked up in a broadcast table of so many
#: 64-bit words at most, so neither all fingerprints nor all texts are shuffled.
LOOKUP_WORDS = 1 << 20


def _slide(df: DataFrame, column: str, width: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each entry of an array by ``width`` entries from it on, combined.

    Combined entries are combined again, so the work grows with the logarithm of ``width``.
    """
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        count = F.greatest(F.size(column) - step, F.lit(0))
        df = df.withColumn(column, F.zip_with(F.slice(column, 1, count), F.slice(column, step + 1, count), combine))
        reached += step
    return df


def _split(text: Column, blanks: str) -> Column:
    """The text cut at spaces and the given other characters; a single character needs no regular expression."""
    for blank in blanks:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.split(text, " ")


def _is_least(value: Column, k: Column) -> Column:
    """Whether entry ``k`` of ``hashes`` is the smallest of any ``WINNOWED`` neighbours that hold it."""
    def below(step: int) -> Column:
        return F.coalesce(value <= F.get("hashes", k + step), F.lit(True))

    return (below(-1) & (below(1) | below(-2))) | (below(1) & below(2))


def _fingerprints(texts: DataFrame, min_words: int) -> DataFrame:
    """The ``fingerprint`` hashes of all texts, each with the number of its first word, ``place``."""
    piece_words = max(1, (min_words - 10) // 8)
    run = 4 if piece_words > 1 else max(1, min_words - WINNOWED + 1)
    # line breaks stay at the end of the word before them
    marked = _split(F.replace("text", F.lit("\n"), F.lit("\n ")), BLANKS)
    # texts without words are told by the text itself: a filter on the words would split each text twice
    df = texts.where(F.col("text").rlike(WORD_CHARACTER))
    df = df.select("row_id", "unnamed", "id", F.array_remove(F.array_remove(marked, ""), "\n").alias("words"))
    cut = F.transform("words", lambda w, k: F.when(F.endswith(w, F.lit("\n")) | (F.xxhash64(w) % piece_words == 0), k + 1))
    df = df.withColumn("cuts", F.array_compact(cut))
    df = df.withColumn("starts", F.concat(F.array(F.lit(0)), "cuts"))
    piece = F.zip_with("starts", "cuts", lambda a, b: F.xxhash64(
        F.replace(F.array_join(F.slice("words", a + 1, F.coalesce(b, F.size("words")) - a), " "), F.lit("\n"), F.lit(""))
    ))
    # a text of few pieces is one run, filled up with zeros
    hashes = F.concat(piece, F.array_repeat(F.lit(0).cast("long"), F.greatest(run - F.size("starts"), F.lit(0))))
    df = df.select("row_id", "unnamed", "id", "starts", hashes.alias("hashes"))
    df = _slide(df, "hashes", run, lambda a, b: F.xxhash64(a, b))

    def chosen(value: Column, k: Column) -> Column:
        found = F.struct(value.alias("fingerprint"), F.get("starts", k).alias("place"))
        return F.when(_is_least(value, k), found) if min_words >= WINNOWED else found

    return df.select("row_id", "unnamed", "id", F.inline(F.array_compact(F.transform("hashes", chosen))))


def _matches(texts: DataFrame, min_words: int) -> DataFrame:
    """Documents that share fingerprints with an earlier place.

    Columns: ``row_id``, the earlier document ``first_row``, how many words later the
    match lies, ``shift``, and the places of its outermost fingerprints, ``low`` and ``high``.
    """
    prints = materialize(_fingerprints(texts, min_words), "line-fingerprints")
    shared = prints.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("fingerprint")
    # a few others that come along are only at their first place
    prints = materialize(split_marked(prints, ["fingerprint"], shared, LOOKUP_WORDS)[0], "shared-places")
    place = F.struct("unnamed", "id", "row_id", "place")
    firsts = materialize(prints.groupBy("fingerprint").agg(F.min(place).alias("first")), "first-places")
    later = prints.join(firsts, "fingerprint").where(place != F.col("first"))
    shift = F.col("place") - F.col("first.place")
    matches = later.groupBy("row_id", F.col("first.row_id").alias("first_row"), shift.alias("shift"))
    return materialize(matches.agg(F.min("place").alias("low"), F.max("place").alias("high")), "matches")


def _equal_stretches(texts: DataFrame, min_words: int) -> DataFrame:
    """The stretches of words, ``first`` to ``last``, in which a document equals an earlier place."""
    matches = _matches(texts, min_words)
    rows = matches.select("row_id").union(matches.select("first_row"))
    # short hashes: one passage in billions may end a word late
    hashed = F.transform(F.array_remove(_split(F.col("text"), BLANKS + "\n"), ""), lambda word: F.hash(word))
    compared_texts, _ = split_marked(texts, ["row_id"], rows, LOOKUP_WORDS)
    hashes = materialize(compared_texts.select("row_id", hashed.alias("hashes")), "compared-words")
    # farther on, a passage has other fingerprints
    reach = 2 * min_words
    start = F.greatest(F.lit(0), "shift", F.col("low") - reach)
    around = F.slice("hashes", start + 1, F.col("high") + reach - start)
    own = matches.join(hashes, "row_id").select(
        "row_id", "first_row", start.alias("start"), (start - F.col("shift")).alias("opposite"), around.alias("own")
    )
    earlier = hashes.select(F.col("row_id").alias("first_row"), F.col("hashes").alias("earlier"))
    differs = F.transform("own", lambda word, k: F.when(~word.eqNullSafe(F.get("earlier", F.col("opposite") + k)), k))
    ends = F.concat(F.array(F.lit(-1)), F.array_compact(differs), F.array(F.size("own")))
    df = own.join(earlier, "first_row").select("row_id", "first_row", "start", ends.alias("ends"))
    stretches = F.zip_with("ends", F.slice("ends", 2, F.size("ends")), lambda a, b: F.when(
        b - a > min_words, F.struct((F.col("start") + a + 1).alias("first"), (F.col("start") + b - 1).alias("last"))
    ))
    return df.select("row_id", (F.col("first_row") != F.col("row_id")).alias("elsewhere"), F.inline(F.array_compact(stretches)))


def _joined(stretches: DataFrame, name: str) -> DataFrame:
    """Each document's stretches as one sorted array, those that overlap or touch joined."""
    by_place = Window.partitionBy("row_id").orderBy("first", "last")
    reached = F.max("last").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    df = stretches.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    df = df.withColumn("passage", F.sum("new").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.groupBy("row_id", "passage").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return df.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias(name))


def _breaks(first: Column, last: Column) -> Column:
    """How many of the words ``first`` to ``last`` have a line break after them."""
    return F.size(F.filter(F.slice("pieces", first + 1, last - first + 1), lambda piece: F.contains(piece, F.lit("\n"))))


def _holds_line(passage: Column) -> Column:
    """Whether a whole line lies in a passage: at least two ends of lines do, those of the text included."""
    first, last = passage["first"], passage["last"]
    at_end = (last == F.size("pieces") - 1) & ~F.contains(F.get("pieces", last), F.lit("\n"))
    before = F.when(first == 0, 1).otherwise(_breaks(first - 1, first - 1))
    return before + _breaks(first, last) + at_end.cast("int") >= 2


def _remaining(text: Column) -> Column:
    """The text without its ``removed`` ranges of words."""
    start = F.get("removed", F.lit(0))["first"]
    head = F.when(start == 0, "").otherwise(
        F.concat(F.regexp_extract(text, f"^{SPACE}*", 0), F.array_join(F.slice("pieces", 1, start), ""))
    )

    def after(passage: Column, following: Column) -> Column:
        first, last = passage["first"], passage["last"]
        end = F.coalesce(following["first"], F.size("pieces"))
        inside = (first > 0) & (_breaks(first - 1, first - 1) == 0) & (last < F.size("pieces") - 1)
        line_end = F.when(inside & (_breaks(first, last) > 0), "\n").otherwise("")
        return F.concat(line_end, F.array_join(F.slice("pieces", last + 2, end - last - 1), ""))

    return F.concat(head, F.array_join(F.zip_with("removed", F.slice("removed", 2, F.size("removed")), after), ""))


def remove_repeated_lines(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = 50
) -> DataFrame:
    """Delete later repeats of passages with at least ``min_words`` words.

    Returns ``row`` (all input columns), ``removed``, the deleted passages as an array of
    ``first`` and ``last`` word number from zero, and ``clean_text``.
    """
    numbered = materialize(
        docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_id")), "numbered-documents"
    )
    ident, source = F.col(f"row.`{doc_id}`"), F.col(f"row.`{text}`")
    texts = numbered.select("row_id", ident.isNull().alias("unnamed"), ident.alias("id"), source.alias("text"))
    stretches = materialize(_equal_stretches(texts, min_words).distinct(), "equal-stretches")
    found = _joined(stretches, "repeated").join(_joined(stretches.where("elsewhere"), "elsewhere"), "row_id", "left")
    found = found.withColumn("elsewhere", F.coalesce("elsewhere", F.array().cast(PASSAGES)))
    found = materialize(found, "repeated-passages")
    repeating, others = split_marked(numbered, ["row_id"], found, LOOKUP_WORDS)
    result = repeating.join(found, "row_id", "left")
    # each word with the white space after it
    pieces = F.split(F.regexp_replace(source, f"^{SPACE}+", ""), WORD_START)
    result = result.withColumn("pieces", F.when(F.col("repeated").isNotNull(), pieces))
    removed = F.flatten(F.transform("repeated", lambda r: F.when(_holds_line(r), F.array(r)).otherwise(
        F.filter("elsewhere", lambda e: (e["first"] >= r["first"]) & (e["last"] <= r["last"]))
    )))
    result = result.withColumn("removed", F.when(F.col("repeated") == F.col("elsewhere"), F.col("repeated")).otherwise(removed))
    clean = F.when(F.size("removed") > 0, _remaining(source)).otherwise(source)
    nothing = F.array().cast(PASSAGES)
    return result.select("row", F.coalesce("removed", nothing).alias("removed"), clean.alias("clean_text")).union(
        others.select("row", nothing, source)
    )
