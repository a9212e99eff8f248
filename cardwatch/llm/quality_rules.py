"""Host-level quality rules.

Each document is first judged by rules on its own text.  The failures are then
summed by host; a host's failure rate is shrunk towards the rate of all hosts
with a beta prior fitted to the corpus, so a host with three documents is not
condemned for three failures while one with thousands is judged on its own
record.  Documents of a host whose shrunken rate is too high are rejected too.

Defined results for odd input: a null or blank text has no words and fails;
a null host takes part in no host verdict; repeated rows are judged alike and
each counts; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import words
from cardwatch.session import materialize

WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"


def _repeated_words(df: DataFrame, hashes: str) -> DataFrame:
    """Add ``n_repeat_words``: words that lie in a five-word window occurring more than once in the text.

    Windows are sorted by hash, neighbours with equal hashes give the repeated
    start positions, and each start covers the words up to the next one, at most
    five: O(n log n) in the words of a text, with no pairs of windows.
    """
    n = F.size(hashes) - (WINDOW - 1)
    window = F.transform(
        F.slice(hashes, 1, F.greatest(n, F.lit(0))),
        lambda h, i: F.struct(
            F.xxhash64(h, *[F.get(F.col(hashes), i + k) for k in range(1, WINDOW)]).alias("h"), i.alias("i")
        ),
    )
    df = df.withColumn("_windows", F.sort_array(window))
    rest = F.slice("_windows", 2, F.greatest(F.size("_windows"), F.lit(1)))
    # the shorter side of zip_with is padded with nulls, so the last window pairs with nothing
    equal = F.zip_with("_windows", rest, lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    df = df.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal)))))
    following = F.slice("_starts", 2, F.greatest(F.size("_starts"), F.lit(1)))
    covered = F.zip_with(
        "_starts", following, lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))
    )
    return df.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)).drop(
        "_windows", "_starts", hashes
    )


def text_statistics(df: DataFrame, text: Column) -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _repeated_words(
        df.withColumns({"_words": words(text), "_lines": lines, "_text": text})
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            }
        )
        .drop("_words", "_lines", "_text"),
        "_hashes",
    )


def host_failure_rates(judged: DataFrame) -> DataFrame:
    """Failure rate of every host, shrunk with an empirical beta prior.

    ``judged`` has ``host`` and ``base_failed``.  The prior's mean and strength
    come from the hosts' own rates by the method of moments.  With B the variance
    between hosts and ``noise`` the mean of 1 / n, the rates vary by
    B * (1 - noise) + noise * mean * (1 - mean), which is solved for B.  Where every
    host has one document, nothing tells hosts apart and all get the mean rate.
    """
    hosts = materialize(
        judged.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")),
        "host-failures",
    )
    rate = F.col("failed") / F.col("n")
    seen = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance"), F.avg(1 / F.col("n")).alias("noise")
    ).first()
    mean = seen["mean"] or 0.0
    spread = mean * (1 - mean)
    noise = seen["noise"] or 0.0
    between = max(((seen["variance"] or 0.0) - noise * spread) / (1 - noise), 1e-6) if noise < 1 else 1e-6
    strength = max(spread / between - 1, 1.0)
    return hosts.select(
        "host", ((F.col("failed") + mean * strength) / (F.col("n") + strength)).alias("host_failure_rate")
    )


def judge_documents(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    min_words: int = 10,
    max_repeated_percent: int = 20,
    max_host_failure_rate: float = 0.9,
    keep: list[str] | None = None,
) -> DataFrame:
    """Judge every document by its own text and by its host's record.

    Returns ``row`` (the input columns named in ``keep``, all by default), the
    text statistics, ``base_failed``, ``host_failure_rate`` (null for a null host) and ``kept``.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row")
    judged = text_statistics(docs.select(row, F.col(host).alias("host"), F.col(text).alias("_source")), F.col("_source"))
    judged = materialize(
        judged.drop("_source").withColumn(
            "base_failed",
            (F.col("n_words") < min_words)
            | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")),
        ),
        "judged-documents",
    )
    joined = judged.join(materialize(host_failure_rates(judged), "host-rates"), "host", "left")
    host_failed = F.coalesce(F.col("host_failure_rate") > max_host_failure_rate, F.lit(False))
    return joined.drop("host").withColumn("kept", ~F.col("base_failed") & ~host_failed)
