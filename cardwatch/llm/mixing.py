"""Mixing sources to target weights by hierarchical budgeting.

The token budget flows down a tree such as domain, language, source.  At each
node it is shared out by weight; a child that cannot use its share (its tokens
times the allowed epochs are fewer) gets all it can use, and its siblings take up
the rest by weight.  Only what a whole subtree cannot use reaches the siblings of
an ancestor.  Each leaf then takes full epochs of its documents and, for the
remainder, the prefix of a seeded order that fits.

The prefix needs no global sort: token sums over ranges of the seeded order
show in which range a leaf's budget ends, and only that range is ordered.

Defined results for odd input: a null level value is a value of its own; texts
without words have no tokens; documents with the same id and text are taken or
left together; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.common import words
from cardwatch.session import materialize

RANGE_DOCS = 1_000


def _share_out(nodes: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Share each parent's ``parent_budget`` among its children by ``weight``, none above its ``capacity``.

    With the children in order of capacity per weight, the budget per weight that
    is left when all earlier children are full peaks at the rate that the
    unfilled children get.
    """
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    earlier = siblings.orderBy(F.col("capacity") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.sum("capacity").over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    # the sum of weights may round to zero for a last child of tiny weight
    nodes = nodes.withColumn("rate", (F.col("parent_budget") - used) / F.greatest(weight_left, F.col("weight")))
    budget = F.least(F.col("capacity"), F.col("weight") * F.max("rate").over(siblings))
    return nodes.select(*parent, level, F.greatest(budget, F.lit(0.0)).alias("budget"))


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], target: float, max_epochs: float
) -> DataFrame:
    """Token budget of each leaf: ``levels``, ``tokens``, ``n_docs`` and ``budget``.

    ``weights`` gives relative weights by level and value; all others weigh 1.
    """
    tree = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    shares = None
    for depth, level in enumerate(levels):
        parent = levels[:depth]
        nodes = tree.groupBy(*parent, level).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("parent_budget", F.lit(float(target))) if shares is None else nodes.join(
            shares.withColumnRenamed("budget", "parent_budget"), parent
        )
        weight = F.lit(1.0)
        for value, relative in weights.get(level, {}).items():
            if relative <= 0:
                raise ValueError(f"the weight of {value} in {level} must be positive")
            weight = F.when(F.col(level) == _key(F.lit(value)), float(relative)).otherwise(weight)
        shares = _share_out(nodes.withColumn("weight", weight), parent, level)
    return leaves.join(shares, levels)


def _key(value: Column) -> Column:
    """A level value as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def mix_documents(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[str, dict[str, float]],
    text: str = "text",
    doc_id: str = "doc_id",
    target_share: float = 0.8,
    max_epochs: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Select documents so that the leaves of the ``levels`` tree meet their token budgets.

    The whole budget is ``target_share`` of the corpus's tokens.  Returns ``row``
    (all input columns), ``tokens`` and ``epoch``; a document appears once for
    every epoch that takes it.
    """
    names = list(levels)
    measured = docs.select(
        F.struct("*").alias("row"),
        *[_key(column).alias(name) for name, column in levels.items()],
        F.size(words(F.col(text))).cast("long").alias("tokens"),
        F.xxhash64(doc_id, text).alias("document"),
    )
    counted = materialize(measured.drop("row"), "document-tokens")
    leaves = materialize(
        counted.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n_docs")), "leaf-tokens"
    )
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, weights, total * target_share, max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    budgets = materialize(
        budgets.withColumn("epochs", epochs.cast("int")).select(
            *names,
            "epochs",
            (F.col("budget") - F.col("epochs") * F.col("tokens")).alias("rest"),
            F.ceil(F.col("n_docs") / RANGE_DOCS).alias("ranges"),
        ),
        "leaf-budgets",
    )

    def ordered(frame: DataFrame) -> DataFrame:
        """Place documents in the seeded order of their leaf's last, partial epoch."""
        frame = frame.join(budgets, names).withColumn("place", F.xxhash64(F.lit(seed), "epochs", "document"))
        unit = F.col("place") / F.lit(2.0**64) + 0.5
        return frame.withColumn("range", F.floor(unit * F.col("ranges")))

    placed = ordered(counted)
    sums = placed.groupBy(*names, "range", "rest").agg(F.sum("tokens").alias("tokens"))
    running = Window.partitionBy(*names).orderBy("range")
    sums = sums.withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
    last = materialize(
        sums.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
        .groupBy(*names)
        .agg(F.min_by(F.struct("range", "before"), "range").alias("last")),
        "last-ranges",
    )
    # joined and ordered by range too, so that only the rows of that range meet in a task
    inside = placed.join(last.select(*names, "last.range", "last.before"), [*names, "range"])
    taken = F.col("before") + F.sum("tokens").over(Window.partitionBy(*names, "range").orderBy("place"))
    ends = (
        inside.withColumn("taken", taken)
        .where(F.col("taken") <= F.col("rest"))
        .groupBy(*names)
        .agg(F.max("place").alias("end"))
    )
    ends = materialize(last.select(*names, "last.range").join(ends, names, "left").withColumnRenamed("range", "last"), "prefix-ends")
    chosen = ordered(measured).join(ends, names, "left")
    in_prefix = (F.col("range") < F.col("last")) | ((F.col("range") == F.col("last")) & (F.col("place") <= F.col("end")))
    copies = F.col("epochs") + F.coalesce(in_prefix, F.lit(False)).cast("int")
    return (
        chosen.withColumn("copies", copies)
        .where(F.col("copies") > 0)
        .select("row", "tokens", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("epoch"))
    )
