"""Connected clusters of customer ids that share a phone or a card.

Most phones and cards belong to one customer and link nobody. Of each other key
(normalized phone, exact card number) every id is linked to the smallest one, so a
phone shared by very many ids costs one link per id, not one per pair. The
connected components of these links are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.keys import phone_key
from orderlake.operators.components import connected_components
from orderlake.sources.tables import materialize, new_run_folder


def link_edges(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, link) edges: ``p:<phone key>`` and ``c:<card number>``."""
    rows = orders.select(
        F.col("customer_info.customer_id").alias("customer_id"),
        phone_key(F.col("customer_info.customer_phone_number")).alias("phone"),
        F.col("payment_info.card_number").alias("card"),
    ).filter(F.col("customer_id").isNotNull())
    links = F.array(
        F.when(F.col("phone").isNotNull(), F.concat(F.lit("p:"), F.col("phone"))),
        F.when(F.col("card").isNotNull() & (F.trim(F.col("card")) != ""), F.concat(F.lit("c:"), F.col("card"))),
    )
    return (
        rows.select("customer_id", F.explode(links).alias("link"))
        .filter(F.col("link").isNotNull())
        .distinct()
    )


def shared_links(edges: DataFrame) -> DataFrame:
    """Links (src, dst) from the ids that share a key to the smallest of them."""
    smallest = edges.groupBy("link").agg(F.min("customer_id").alias("dst"), F.max("customer_id").alias("last"))
    shared = smallest.filter("dst != last").select("link", "dst")
    return edges.join(shared, "link").filter("customer_id != dst").select(F.col("customer_id").alias("src"), "dst")


def connected_labels(edges: DataFrame) -> DataFrame:
    """(customer_id, label) of the ids that share a key with another; label is the smallest id of the component.

    Ids are compared as strings, i.e. in code-point order.
    """
    return connected_components(shared_links(edges)).select(F.col("node").alias("customer_id"), F.col("component").alias("label"))


def identity_clusters(orders: DataFrame) -> DataFrame:
    """Customer ids in clusters of two or more: (customer_id, cluster_id, cluster_size)."""
    run = new_run_folder(orders.sparkSession, "clusters")
    edges = materialize(link_edges(orders), f"{run}/edges")
    labels = materialize(connected_labels(edges), f"{run}/labels")
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (
        labels.join(sizes.filter(F.col("cluster_size") >= 2), "label")
        .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size")
    )
