"""Connected components of a graph given as a table of links.

The links are rewritten in rounds until every component is a star around its
smallest node. In each round every node points its larger neighbours at its
smallest neighbour, then its smaller neighbours too; both steps shorten long
chains by a constant factor, so the number of rounds grows with the logarithm
of a chain's length, and no limit on rounds is needed. Each step is one
aggregation and one join on the node, both of which Spark can split when a node
has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlake.sources.tables import materialize, new_run_folder


def _toward_smallest(links: DataFrame) -> DataFrame:
    """Point the neighbours of every ``src`` at the smallest among them and itself."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return links.join(smallest, "src")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); the component is its smallest node.

    Nodes may be of any ordered type. Links count in both directions; repeated
    links and links from a node to itself change nothing, except that a node
    linked only to itself is a component of its own. Rows with a null end are
    left out. An empty table gives no rows.
    """
    run = new_run_folder(links.sparkSession, "components")
    links = links.filter("src is not null and dst is not null").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    links = materialize(links.distinct(), f"{run}/links")
    before, number = None, 0
    while True:
        pairs = links.filter("src != dst")
        both = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        larger = (
            _toward_smallest(both)
            .filter("dst > src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
            .distinct()
        )
        smaller = _toward_smallest(larger)
        stars = smaller.select("src", F.col("low").alias("dst")).union(
            smaller.filter("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        )
        seen = Observation(f"links-{number}")
        counted = stars.distinct().observe(
            seen, F.count("*").alias("links"), F.bit_xor(F.xxhash64("src", "dst")).alias("content")
        )
        stars = materialize(counted, f"{run}/links-{number}")
        found = tuple(seen.get.values())
        if found == before:
            break
        links, before, number = stars, found, number + 1
    start = links.sparkSession.read.parquet(f"{run}/links")
    nodes = start.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    roots = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
