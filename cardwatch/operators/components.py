"""Connected components of cards linked by shared source addresses.

Each card is linked to the smallest card of every address it was used from, which
connects the same cards as linking all pairs would; cards in one connected component
were used together from the same machines.  Components are found with the alternating *large-star* /
*small-star* algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (SoCC 2014): each round is two keyed aggregations and joins
over the edge list, and it converges in O(log^2 n) rounds.  A node with very many
neighbours, as the smallest of a large component gets, has its few values broadcast,
so its edges stay spread over all tasks.

Each round's edges are written to the shared checkpoint folder, so a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.ordered import BUSY_ROWS
from cardwatch.session import materialize


def join_groups(rows: DataFrame, groups: DataFrame, key: str, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Inner join of rows with one row for each ``key``, whose ``n`` counts the rows of that key.

    Keys with more than ``busy_rows`` rows, of which there can be few, are broadcast, so
    their rows don't meet in one task.
    """
    busy = F.broadcast(groups.where(F.col("n") > busy_rows))
    others = rows.join(busy.select(key), key, "left_anti").join(groups.where(F.col("n") <= busy_rows), key)
    return rows.join(busy, key).unionByName(others)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbourhood member."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"), F.count_if(F.col("b") > F.col("a")).alias("n"))
    larger = both.where(F.col("b") > F.col("a"))
    out = join_groups(larger, m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).where(F.col("hi") != F.col("lo"))
    m = oriented.groupBy("hi").agg(F.min("lo").alias("m"), F.count(F.lit(1)).alias("n"))
    spokes = join_groups(oriented, m, "hi").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    hubs = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(hubs).where(F.col("a") != F.col("b")).distinct()


def _edge_set(edges: DataFrame) -> tuple[int, int | None]:
    """Size and order-free digest of a set of edges, to see whether a round changed it."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``a`` and ``b`` of one orderable type.  Returns
    ``node, component`` for every node that appears in an edge (a self-loop
    ``(x, x)`` makes an isolated node appear).  Rounds go on until one changes nothing.
    """
    edges = materialize(edges.select("a", "b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    current = edges.where(F.col("a") != F.col("b"))
    before, after = None, _edge_set(current)
    while after != before:
        current = materialize(_small_star(_large_star(current)), "edges")
        before, after = after, _edge_set(current)
    # converged: every edge joins a node to its component's smallest node
    stars = current.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    labels = stars.groupBy("node").agg(F.min("component").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )


def card_clusters(transactions: DataFrame) -> DataFrame:
    """Cards grouped into clusters linked by shared addresses.

    Returns ``credit_card_number, cluster, size``: ``cluster`` is the
    smallest card number (code-point order) of the card's component and
    ``size`` the number of cards in it.
    """
    used = transactions.where(F.col("credit_card_number").isNotNull() & F.col("ip_address").isNotNull())
    used = materialize(used.select(F.col("credit_card_number").alias("a"), "ip_address"), "used-cards")
    smallest = used.groupBy("ip_address").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n"))
    links = join_groups(used, smallest, "ip_address").where(F.col("a") != F.col("b")).select("a", "b")
    linked = connected_components(links)
    cards = used.select(F.col("a").alias("node")).distinct().join(linked, "node", "left").select(
        F.col("node").alias("credit_card_number"), F.coalesce("component", "node").alias("cluster")
    )
    cards = materialize(cards, "card-clusters")
    sizes = cards.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    return join_groups(cards, sizes, "cluster").select("credit_card_number", "cluster", F.col("n").alias("size"))
