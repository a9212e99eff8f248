"""Secret scans with multipart credential linking.

Passwords given by name, access identifiers of a known form and long
hexadecimal strings are secrets on their own.  Other parts of a credential, such
as a user name, a random-looking string or an endpoint, are everyday text unless
they stand together.  These weak candidates are reported only when a
complementary part starts within the same scope, a stretch of a few lines.

The scopes are found by an interval join on cells as wide as a scope: all parts
of a cell are within a scope of each other, and of the two adjacent cells only
the nearest part of each class matters.  So a candidate meets three rows,
however many parts a document holds.

Defined results for odd input: null and empty texts hold nothing; repeated rows
are scanned each; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.session import materialize

#: Kinds in the order in which equal starts are listed: pattern, class of the part, whether it is a secret on its own.
KINDS = {
    "assign": (
        r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "secret", True
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", "identifier", True),
    "hex": (r"([0-9a-f]{32,})", "secret", True),
    "login": (
        r"""(?:(?i:access_?key_?id|client_?id|user_?name|user|login))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""",
        "identifier", False,
    ),
    "random": (r"(\b(?=[a-z]*[A-Z0-9])(?=\w*[0-9])(?=\w*[A-Z])(?=\w*[a-z])[A-Za-z0-9+/_-]{20,})", "secret", False),
    "endpoint": (r"""(\b(?:https?|ftp|jdbc:\w+|postgresql|mysql|redis|amqp|mongodb)://[^\s"'<>]+)""", "endpoint", False),
}
MIN_VALUE = {"assign": 8, "login": 3}
#: Which classes make a weak candidate of a class credible.
COMPLEMENTS = {"identifier": ["secret"], "secret": ["identifier", "endpoint"], "endpoint": ["secret"]}
NOTHING = "array<struct<rank: int, number: int, gap: int, length: int, valid: boolean>>"


def _matches(text: Column, rank: int, pattern: str, min_value: int) -> Column:
    """All matches of a pattern, each with its length and that of the text since the match before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    placed = F.transform(
        F.zip_with(found, between, lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap"))),
        lambda x, number: F.struct(
            F.lit(rank).alias("rank"),
            number.alias("number"),
            x.gap.alias("gap"),
            F.length(x.match).alias("length"),
            (F.length(F.regexp_extract(x.match, pattern, 1)) >= min_value).alias("valid"),
        ),
    )
    # the text after the last match has no match beside it
    placed = F.filter(placed, lambda x: x.length.isNotNull())
    return F.when(F.size(found) > 0, placed).otherwise(F.array()).cast(NOTHING)


def _spans(scanned: DataFrame) -> DataFrame:
    """Positions of all valid matches: ``row_id, rank, start, end``."""
    found = scanned.where(F.size("found") > 0).select("row_id", F.inline("found"))
    so_far = Window.partitionBy("row_id", "rank").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return found.withColumn("end", end).where("valid").select("row_id", "rank", (F.col("end") - F.col("length")).alias("start"), "end")


def _by_rank(values: list) -> Column:
    """The entry of a short list for the kind in ``rank``."""
    return F.get(F.array(*[F.lit(v) for v in values]), F.col("rank"))


def link_candidates(spans: DataFrame, scope: int) -> DataFrame:
    """The weak candidates with a complementary part beside them that starts at most ``scope`` characters away.

    Parts that overlap are one string and don't complete each other.  A cell is as long
    as the scope, so it holds a bounded number of parts.
    """
    classes = [kind[1] for kind in KINDS.values()]
    spans = spans.withColumns({"part": _by_rank(classes), "cell": F.floor(F.col("start") / scope)})
    parts = F.collect_list(F.struct("start", "end")).alias("parts")
    cells = spans.groupBy("row_id", "cell", F.col("part").alias("other")).agg(parts)
    others = F.create_map(*[x for part, names in COMPLEMENTS.items() for x in (F.lit(part), F.array(*map(F.lit, names)))])
    weak = spans.where(~_by_rank([kind[2] for kind in KINDS.values()])).withColumn("other", F.explode(others[F.col("part")]))
    weak = weak.withColumn("side", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn("cell", F.col("cell") + F.col("side"))
    beside = lambda p: ((p.end <= F.col("start")) | (p.start >= F.col("end"))) & (F.abs(p.start - F.col("start")) <= scope)
    joined = weak.join(cells, ["row_id", "cell", "other"]).where(F.exists("parts", beside))
    return joined.select("row_id", "rank", "start", "end").distinct()


def find_secrets(docs: DataFrame, text: str = "text", scope: int = 200, keep: list[str] | None = None) -> DataFrame:
    """Find secrets and linked parts of credentials in every text.

    Returns ``row`` (the input columns named in ``keep``, all by default) and
    ``secrets``, an array of ``start``, ``rank`` (position in ``KINDS``), ``end`` and
    ``kind`` in that order; positions count characters and ends are exclusive.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row")
    source = F.coalesce(F.col(text), F.lit(""))
    found = [_matches(source, k, kind[0], MIN_VALUE.get(name, 1)) for k, (name, kind) in enumerate(KINDS.items())]
    scanned = materialize(
        docs.select(row, F.concat(*found).alias("found"), F.monotonically_increasing_id().alias("row_id")), "scanned-texts"
    )
    spans = materialize(_spans(scanned), "secret-spans")
    strong = spans.where(_by_rank([kind[2] for kind in KINDS.values()]))
    secret = F.struct("start", "rank", "end", _by_rank(list(KINDS)).alias("kind"))
    listed = (
        strong.unionByName(link_candidates(spans, scope))
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    )
    nothing = F.array().cast("array<struct<start: bigint, rank: int, end: bigint, kind: string>>")
    return scanned.join(materialize(listed, "secrets-by-text"), "row_id", "left").select(
        "row", F.coalesce("secrets", nothing).alias("secrets")
    )
