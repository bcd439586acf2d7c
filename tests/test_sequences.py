"""Bucketed ordered helpers against plain per-key windows on random data."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.sequences import previous_values, ranked_within


def _frame(spark, seed=7, n=400):
    rnd = random.Random(seed)
    rows = [("hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 5)}", rnd.randint(0, 999), i, rnd.choice(["a", "b", None])) for i in range(n)]
    return spark.createDataFrame(rows, "k string, t int, i int, v string").withColumn("bucket", (F.col("t") / 50).cast("int"))


def test_previous_values_cross_buckets(spark):
    df = _frame(spark)
    order = [F.col("t"), F.col("i")]
    w = Window.partitionBy("k").orderBy(*order)
    expected = {r["i"]: r["v"] for r in df.select("i", F.lag("v").over(w).alias("v")).collect()}
    assert {r["i"]: r["prev_v"] for r in previous_values(df, ["k"], "bucket", order, ["v"]).collect()} == expected


def test_ranked_within_matches_row_number(spark):
    df = _frame(spark, seed=11).withColumn("id", F.format_string("%03d", F.col("t")))
    order = [F.col("id").asc_nulls_last(), F.col("i").asc()]
    got = {r["i"]: r["n"] for r in ranked_within(df, ["k"], F.substring("id", 1, 1), order, "n").collect()}
    w = Window.partitionBy("k").orderBy(*order)
    exp = {r["i"]: r["n"] for r in df.select("i", (F.row_number().over(w) - 1).alias("n")).collect()}
    assert got == exp


def test_number_and_next(spark):
    from orderlake.operators.sequences import number_and_next

    df = _frame(spark, seed=3)
    order = [F.col("t"), F.col("i")]
    w = Window.partitionBy("k").orderBy(*order)
    exp = {r["i"]: (r["p"], r["n"]) for r in df.select("i", F.row_number().over(w).alias("p"), F.lead("t").over(w).alias("n")).collect()}
    got = {r["i"]: (r["position"], r["next_t"]) for r in number_and_next(df, ["k"], "bucket", order, "t").collect()}
    assert got == exp


def test_ranked_within_weighted_groups(spark):
    rows = [("d1", "a", 3), ("d1", "b", 1), ("d1", "c", 2), ("d2", "a", 5), ("d2", None, 2)]
    df = spark.createDataFrame(rows, "g string, id string, w long")
    got = {(r["g"], r["id"]): r["first"] for r in ranked_within(df, ["g"], F.col("id"), [F.col("id").asc_nulls_last()], "first", weight="w").collect()}
    assert got == {("d1", "a"): 0, ("d1", "b"): 3, ("d1", "c"): 4, ("d2", "a"): 0, ("d2", None): 5}
