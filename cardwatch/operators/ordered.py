"""Order-dependent computations that stay parallel under skew.

Running totals "in log order" are naturally written as a window with an
unbounded-preceding frame.  Partitioned only by the business key, one hot
key (or, with no key, the whole table) would then run in a single task.
These helpers split the order into coarse *buckets* (for example minutes of
record time) and work in two levels, where a key has too many rows for one task:

1. aggregate each ``(key, bucket)`` - a small table with map-side combine;
2. a running aggregate over the buckets of each key gives the carry-in of
   every bucket (the table is bounded by buckets per key, not rows);
3. a window partitioned by ``(key, bucket)`` finishes each bucket with its
   carry-in added.

The bucket column must be monotone in the order (a coarser version of the
order's leading column), so all rows of an earlier bucket come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows of one key that a single task may put in order.
BUSY_ROWS = 100_000

#: Keys are counted in this many groups, so the list of busy groups stays small at any size.
_COUNTED_GROUPS = 1 << 16

#: Keys to look for are marked as bits of so many 64-bit words, so the table of words stays small at any size.
_MARKED_WORDS = 1 << 18


def mark_busy(df: DataFrame, keys: list[str], busy_rows: int = BUSY_ROWS, counted: Column | None = None) -> DataFrame:
    """Add ``_busy``: true for every key with more than ``busy_rows`` rows (those that are ``counted``).

    Keys are counted by hash, so a few others may be marked with a busy one.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(_COUNTED_GROUPS))
    rows = df if counted is None else df.where(counted)
    busy = rows.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > busy_rows)
    marked = df.withColumn("_group", group).join(F.broadcast(busy), "_group", "left")
    return marked.withColumn("_busy", F.col("_n").isNotNull()).drop("_group", "_n")


def split_marked(
    df: DataFrame, keys: list[str], marked: DataFrame, table_words: int = _MARKED_WORDS
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` are in ``marked``, and the others.

    Each marked key sets one bit, chosen by its hash, in a table of at most ``table_words``
    64-bit words that is broadcast.  However many keys are marked, ``df`` is thus never
    shuffled; a few of the other rows, whose keys share a bit with a marked one, come with
    the marked rows.
    """
    code = F.xxhash64(*keys)
    word, place = F.pmod(code, F.lit(table_words)), F.pmod(F.shiftright(code, 32), F.lit(64)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    words = F.broadcast(marked.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits")))
    found = (word == F.col("_word")) & (F.getbit("_bits", place) == 1)
    return df.join(words, found, "left_semi"), df.join(words, found, "left_anti")


def split_shared(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that share their key with others, and those that are alone with theirs.

    Only hashes of the keys are shuffled to tell them apart, so a few lone rows may come
    with the shared ones.
    """
    df = df.withColumn("_group", F.xxhash64(*keys))
    shared = df.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_group")
    return tuple(rows.drop("_group") for rows in split_marked(df, ["_group"], shared))


def _add(a: Column, b: Column) -> Column:
    """Sum of two partial sums, null only when both are null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def running_aggregates(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: str,
    sums: dict[str, str] | None = None,
    maxes: dict[str, str] | None = None,
    inclusive: bool = True,
    exclusive: bool = False,
    busy_rows: int = BUSY_ROWS,
    mostly_alone: bool = False,
) -> DataFrame:
    """Add running sums and maxima per ``keys`` in ``order``.

    ``sums`` / ``maxes`` map an output prefix to an input column.  With
    ``inclusive`` the columns ``<name>`` cover rows up to and including the
    current one; with ``exclusive`` the columns ``<name>_before`` cover only
    earlier rows.  Sums skip nulls and are null when nothing was added.
    ``order`` must totally order the rows within a key.  Only keys with more than about
    ``busy_rows`` rows are cut into buckets; without keys, all rows are.  ``df`` is read
    three times, so a costly one should be written first.

    With ``mostly_alone``, rows that are the only ones of their key are neither shuffled nor
    sorted.  This saves work where few keys have several rows.
    """
    sums = sums or {}
    maxes = maxes or {}
    if mostly_alone:
        shared, alone = split_shared(df, keys)
        ran = running_aggregates(shared, keys, order, bucket, sums, maxes, inclusive, exclusive, busy_rows)
        for n, c in {**sums, **maxes}.items():
            if inclusive:
                alone = alone.withColumn(n, F.col(c))
            if exclusive:
                alone = alone.withColumn(f"{n}_before", F.lit(None).cast(ran.schema[f"{n}_before"].dataType))
        return ran.unionByName(alone)
    df = mark_busy(df, keys, busy_rows) if keys else df.withColumn("_busy", F.lit(True))
    df = df.withColumn("_cut", F.when(F.col("_busy"), F.col(bucket)))
    part = [*keys, "_cut"]
    per_bucket = df.where("_busy").groupBy(*part).agg(
        *[F.sum(c).alias(f"_s_{n}") for n, c in sums.items()],
        *[F.max(c).alias(f"_m_{n}") for n, c in maxes.items()],
    )
    earlier = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_cut").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_bucket.select(
        *part,
        *[F.sum(f"_s_{n}").over(earlier).alias(f"_cs_{n}") for n in sums],
        *[F.max(f"_m_{n}").over(earlier).alias(f"_cm_{n}") for n in maxes],
    )
    joined = df.join(carry, on=part, how="left")
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for n, c in sums.items():
        if inclusive:
            out = out.withColumn(n, _add(F.col(f"_cs_{n}"), F.sum(c).over(upto)))
        if exclusive:
            out = out.withColumn(f"{n}_before", _add(F.col(f"_cs_{n}"), F.sum(c).over(before)))
    for n, c in maxes.items():
        if inclusive:
            out = out.withColumn(n, F.greatest(F.col(f"_cm_{n}"), F.max(c).over(upto)))
        if exclusive:
            out = out.withColumn(f"{n}_before", F.greatest(F.col(f"_cm_{n}"), F.max(c).over(before)))
    return out.drop("_busy", "_cut", *[f"_cs_{n}" for n in sums], *[f"_cm_{n}" for n in maxes])


def global_position(df: DataFrame, order: list[str], bucket: str) -> DataFrame:
    """Add ``position``: 0, 1, 2... over the whole frame in ``order``.

    Deterministic (no sampling or partition ids), so recomputation after a
    lost executor yields the same numbers.  ``order`` must be unique.
    """
    with_one = df.withColumn("_one", F.lit(1))
    out = running_aggregates(with_one, [], order, bucket, sums={"_n": "_one"}, inclusive=False, exclusive=True)
    return out.withColumn("position", F.coalesce(F.col("_n_before"), F.lit(0)).cast("long")).drop("_one", "_n_before")


def previous_in_order(
    df: DataFrame,
    keys: list[str],
    order: str,
    bucket_width: int,
    values: list[str],
) -> DataFrame:
    """Add ``prev_<v>`` for each value: the value at the next lower ``order`` within ``keys``.

    ``order`` is an integral column that is unique within the keys (for
    example a log offset); rows are grouped into ``order // bucket_width``
    buckets so a single huge key is still processed in parallel.
    """
    b = F.floor(F.col(order) / F.lit(bucket_width))
    with_b = df.withColumn("_b", b)
    part = [*keys, "_b"]
    tails = with_b.groupBy(*part).agg(
        *[F.max_by(F.col(v), F.col(order)).alias(f"_tail_{v}") for v in values]
    )
    earlier = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_b")
    carry = tails.select(*part, *[F.lag(f"_tail_{v}").over(earlier).alias(f"_carry_{v}") for v in values])
    joined = with_b.join(carry, on=part, how="left")
    w = Window.partitionBy(*part).orderBy(order)
    out = joined
    for v in values:
        first = F.row_number().over(w) == 1
        out = out.withColumn(f"prev_{v}", F.when(first, F.col(f"_carry_{v}")).otherwise(F.lag(v).over(w)))
    return out.drop("_b", *[f"_carry_{v}" for v in values])
