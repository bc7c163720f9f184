"""Products bought together, and what that suggests to each customer.

A basket is a paid in-period order with at least one line; it holds each product once.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.expressions import DEFAULT_PERIOD, ReportPeriod
from orderlens.operators.revenue import paid_orders
from orderlens.schemas import KEY

# Products of one basket that are paired in one group; the pairs of larger baskets spread over several.
GROUP_PRODUCTS = 64
# Products offered to customers that one task adds up, so that its memory doesn't grow with the tables.
OFFERS_PER_TASK = 2_000_000


def baskets(orders: DataFrame, items: DataFrame, period: ReportPeriod = DEFAULT_PERIOD) -> DataFrame:
    """``order_id``, ``customer_id`` and ``product_id``: one row per product of a basket."""
    paid = paid_orders(orders, period).drop("order_date")
    return items.select(*KEY).join(paid, "order_id").select("order_id", "customer_id", "product_id").distinct()


def product_affinity_pairs(bought: DataFrame, min_support: float = 0.0001) -> DataFrame:
    """Pairs of products found together in at least 2 baskets and ``min_support`` of all of them.

    A pair can't be more frequent than its rarer product, so rare products go before anything is paired.
    The products of a basket are then dealt into groups of about ``GROUP_PRODUCTS``; each group meets the
    whole basket, so the pairs of a very large basket are made by many tasks, and each once.
    """
    (n,) = bought.agg(F.count_distinct("order_id")).first()
    least = max(2, math.ceil(Fraction(str(min_support)) * n))
    sold = bought.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= least)
    size = F.count("*").over(Window.partitionBy("order_id"))
    kept = bought.join(sold, "product_id", "left_semi").select("order_id", "product_id", F.ceil(size / GROUP_PRODUCTS).alias("groups"))
    group = F.pmod(F.xxhash64("product_id"), "groups")
    one = kept.select("order_id", group.alias("group"), F.col("product_id").alias("product_a"))
    all_groups = F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)
    other = kept.select("order_id", F.explode(all_groups).alias("group"), F.col("product_id").alias("product_b"))
    together = (
        one.join(other, ["order_id", "group"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= least)
    )
    return (
        together.join(sold.toDF("product_a", "orders_a"), "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            ((F.col("orders_together") * n).cast("double") / (F.col("orders_a") * F.col("orders_b")).cast("double")).alias("lift"),
        )
    )


def cross_sell_recommendations(bought: DataFrame, pairs: DataFrame, count: int = 5) -> DataFrame:
    """Per customer, the ``count`` products they lack that are most often bought with those they have.

    Customers are dealt to the tasks with what they have, and meet the few linked products there. So each
    task adds up and ranks all scores of its customers, and no score is shuffled. Every product is also linked
    to itself, without a score, which rules out what a customer has. A shared account that bought nearly
    everything is no larger than the list of linked products.
    """
    linked = pairs.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("candidate"), "orders_together").union(
        pairs.select("product_b", "product_a", "orders_together")
    )
    itself = linked.select("product_id", F.col("product_id").alias("candidate"), F.lit(None).cast("long").alias("orders_together")).distinct()
    links = linked.groupBy("product_id").agg(F.count("*").alias("links"))
    offers = bought.join(links, "product_id").agg(F.sum("links")).first()[0] or 0
    tasks = max(bought.sparkSession.sparkContext.defaultParallelism, math.ceil(offers / OFFERS_PER_TASK))
    have = bought.select("customer_id", "product_id").distinct().repartition(tasks, "customer_id")
    scored = (
        have.join(linked.union(itself), "product_id")
        .groupBy("customer_id", F.col("candidate").alias("product_id"))
        .agg(F.sum("orders_together").alias("score"), F.count_if(F.col("orders_together").isNull()).alias("had"))
        .where(F.col("had") == 0)
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id"))
    return scored.select("customer_id", rank.alias("rank"), "product_id", "score").where(F.col("rank") <= count)
