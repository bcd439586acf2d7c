"""Which products the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchases(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (customer_id, product_id) once, for catalog products bought by a known customer."""
    bought = orders.select("customer_info.customer_id", "product_info.product_id").filter("customer_id is not null").distinct()
    return bought.join(catalog.select("product_id").distinct(), "product_id", "left_semi").select("customer_id", "product_id")


def bought_together(bought: DataFrame, block_products: int = 1000) -> DataFrame:
    """For each pair of products how many customers bought both, and how many each.

    ``bought`` holds distinct (customer_id, product_id) rows. A customer's products
    are dealt to blocks of about ``block_products``, and every two blocks are paired
    on their own, so that a customer who bought everything is spread over many
    tasks. Pairs are counted before they are shuffled. Returns (product_a,
    product_b, customers, customers_a, customers_b), product_a being the smaller id.
    """
    blocks = F.ceil(F.count("*") / block_products).cast("int")
    dealt = bought.join(bought.groupBy("customer_id").agg(blocks.alias("blocks")), "customer_id")
    block = F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("block", block)
    # each product meets its own block and all others, as the first side of a pair of blocks or as the second
    first = dealt.select("customer_id", F.col("product_id").alias("one"), F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    second = dealt.select("customer_id", F.col("product_id").alias("other"), F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))
    pairs = first.join(second, ["customer_id", "i", "j"]).filter((F.col("i") < F.col("j")) | (F.col("one") < F.col("other")))
    counted = pairs.groupBy(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b")).agg(
        F.count("*").alias("customers")
    )
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    a = buyers.select(F.col("product_id").alias("product_a"), F.col("buyers").alias("customers_a"))
    b = buyers.select(F.col("product_id").alias("product_b"), F.col("buyers").alias("customers_b"))
    return counted.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "customers", "customers_a", "customers_b")


# ---------------------------------------------------------------- reference SQL (DuckDB)

BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT customer_info.customer_id AS c, product_info.product_id AS p FROM order_landing
           WHERE customer_info.customer_id IS NOT NULL
             AND product_info.product_id IN (SELECT product_id FROM product_catalog)),
n AS (SELECT p, count(*) AS buyers FROM p GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS customers,
       any_value(na.buyers) AS customers_a, any_value(nb.buyers) AS customers_b
FROM p a JOIN p b ON a.c = b.c AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY 1, 2
"""
