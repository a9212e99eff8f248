"""URL filters: host and path rules first, then a list of exact URLs.

A URL is judged by the longest rule that fits it.  Where no rule fits, the URL is
blocked if its canonical form is on the list.  The list may be far larger than
memory, so a blocked Bloom filter of it, of bounded size, passes the few URLs
that may be listed to an exact hash join, which removes the filter's false
positives.  Each URL touches a single 512-bit block of the filter.

Defined results for odd input: a null URL, or one without ``://``, has an empty
host and path, no canonical form, and is allowed; repeated rows are judged each;
an empty list blocks nothing.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize, ship_package

WORDS = 8  # 64-bit words in a block; a URL sets one bit in each
BITS_PER_URL = 16
#: Query parameters that track a visit and don't change the page.
TRACKING = r"^(utm_\w+|ref|fbclid|gclid)(=|$)"


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """One form for all spellings of an address: no scheme, ``www.`` or ``m.``, port 80 or 443, fragment,
    final slash or tracking parameters, and the other parameters in order; null without a host."""
    host = F.regexp_replace(F.regexp_replace(host_of(url), r"^(www|m)\.", ""), r":(80|443)$", "")
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(TRACKING))
    parameters = F.array_join(F.array_sort(kept), "&")
    path = F.regexp_replace(path_of(url), "/+$", "")
    return F.when(host != "", F.concat(host, path, F.when(parameters == "", "").otherwise(F.concat(F.lit("?"), parameters))))


def best_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``length``, ``rule`` and ``verdict``; null if none does."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(
                F.lit(len(rule.host + rule.path)).alias("length"),
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fitting).cast("array<struct<length: int, rule: string, verdict: string>>"))


def _bits(url: Column) -> list[Column]:
    """The bit that a URL has in each word of its block."""
    second = F.xxhash64(url, F.lit("bits"))
    return [F.shiftrightunsigned(second, 6 * k).bitwiseAND(F.lit(63)).cast("int") for k in range(WORDS)]


def bloom_filter(listed: DataFrame, max_blocks: int) -> np.ndarray:
    """The filter of a ``canonical`` column, as blocks of eight 64-bit words.

    Spark combines the bits of each block; the driver receives ``max_blocks`` rows
    at most, whatever the length of the list.
    """
    blocks = min(max(listed.count() * BITS_PER_URL // (64 * WORDS), 1), max_blocks)
    words = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(f"word{k}")
        for k, bit in enumerate(_bits(F.col("canonical")))
    ]
    rows = listed.groupBy(F.pmod(F.xxhash64("canonical"), F.lit(blocks)).alias("block")).agg(*words).toPandas()
    table = np.zeros((blocks, WORDS), np.int64)
    table[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.int64)
    return table


def _may_be_listed(shared):
    @F.pandas_udf("boolean")
    def column(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        table = shared.value
        for first, second in batches:
            block = table[np.mod(first.to_numpy(np.int64), len(table))]
            second = second.to_numpy(np.int64).view(np.uint64)
            found = np.ones(len(block), bool)
            for k in range(WORDS):
                bit = (second >> np.uint64(6 * k)) & np.uint64(63)
                found &= (block[:, k].view(np.uint64) >> bit) & np.uint64(1) == 1
            yield pd.Series(found)

    return column


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: list[Rule], url: str = "url", max_blocks: int = 1 << 17
) -> DataFrame:
    """Judge every URL by rules and by a list of blocked URLs.

    ``listed`` has a column ``url``.  Returns ``row`` (all input columns), ``host``,
    ``path``, ``rule`` (null if none fits), ``listed`` and ``verdict``.  The default bound
    of the filter is 8 MB; a longer list makes it pass more URLs to the exact join.
    """
    spark = pages.sparkSession
    ship_package(spark)
    listed = materialize(
        listed.select(canonical(F.col("url")).alias("canonical")).where(F.col("canonical").isNotNull()).distinct(), "listed-urls"
    )
    table = spark.sparkContext.broadcast(bloom_filter(listed, max_blocks))
    judged = pages.select(
        F.struct("*").alias("row"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"),
        canonical(F.col(url)).alias("canonical"),
    )
    judged = judged.withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
    judged = materialize(
        judged.withColumn("possible", _may_be_listed(table)(F.xxhash64("canonical"), F.xxhash64("canonical", F.lit("bits")))),
        "judged-urls",
    )
    possible = F.col("possible") & F.col("canonical").isNotNull()
    exact = judged.where(possible).join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    known = judged.where(~possible).withColumn("listed", F.lit(False)).unionByName(exact)
    is_listed = F.coalesce("listed", F.lit(False))
    return known.select(
        "row", "host", "path", F.col("best.rule").alias("rule"), is_listed.alias("listed"),
        F.coalesce(F.col("best.verdict"), F.when(is_listed, "block").otherwise("allow")).alias("verdict"),
    )
