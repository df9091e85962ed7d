"""Sanity and headline totals: status mix, revenue, volumes, order value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, percent, ratio
from tallyhouse.operators.relations import distinct_orders, lines
from tallyhouse.plans.oracle import LINES_CTE, ORDERS_CTE, cents, rdiv
from tallyhouse.sources.readers import tables


def order_status_mix(spark: SparkSession, source) -> DataFrame:
    """Orders of every status with each status's percent of all orders; largest first."""
    t = tables(spark, source)
    # One row per order after deduplication, so counting rows counts orders.
    per_status = (distinct_orders(t, "order_status")
                  .groupBy("order_status").agg(F.count(F.lit(1)).alias("total_orders")))
    # One row per status: the whole-frame window runs over a handful of rows.
    everything = Window.partitionBy()
    return (per_status
            .withColumn("pct_of_total", percent("total_orders", F.sum("total_orders").over(everything)))
            .orderBy(F.desc("total_orders"), "order_status"))


ORDER_STATUS_MIX_SQL = f"""WITH {ORDERS_CTE},
s AS (SELECT order_status, count(DISTINCT order_id) AS total_orders FROM o GROUP BY 1)
SELECT order_status, total_orders,
       {rdiv('100 * total_orders', 'sum(total_orders) OVER ()', 2, 'DECIMAL(10,2)')} AS pct_of_total
FROM s ORDER BY total_orders DESC, order_status"""


def total_revenue(spark: SparkSession, source) -> DataFrame:
    """Price plus freight summed over the lines of delivered orders; one row."""
    t = tables(spark, source)
    return lines(t).agg(money(F.sum("value")).alias("total_revenue_brl"))


TOTAL_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT CAST(sum(value) AS DECIMAL(20,2)) AS total_revenue_brl FROM l"""


def headline_volumes(spark: SparkSession, source) -> DataFrame:
    """Delivered orders with lines, their lines, accounts, sellers and products; one row."""
    t = tables(spark, source)
    return lines(t, "customer_id", line_columns=("seller_id", "product_id")).agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.count(F.lit(1)).alias("line_items"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_distinct("product_id").alias("products"),
    )


HEADLINE_VOLUMES_SQL = f"""WITH {LINES_CTE}
SELECT count(DISTINCT order_id) AS delivered_orders, count(*) AS line_items,
       count(DISTINCT customer_id) AS customers, count(DISTINCT seller_id) AS sellers,
       count(DISTINCT product_id) AS products
FROM l"""


def approx_headline_volumes(spark: SparkSession, source, rsd: float = 0.01) -> DataFrame:
    """Headline volumes with HyperLogLog++ distinct counts for very large inputs.

    Exact distinct counts shuffle every distinct key; the sketches are merged
    map-side and keep a relative standard error of about ``rsd``.
    """
    t = tables(spark, source)
    return lines(t, "customer_id", line_columns=("seller_id", "product_id")).agg(
        F.approx_count_distinct("order_id", rsd).alias("delivered_orders"),
        F.count(F.lit(1)).alias("line_items"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.approx_count_distinct("seller_id", rsd).alias("sellers"),
        F.approx_count_distinct("product_id", rsd).alias("products"),
    )


def average_order_value(spark: SparkSession, source) -> DataFrame:
    """Count, mean, minimum and maximum of delivered order totals; one row."""
    t = tables(spark, source)
    per_order = lines(t).groupBy("order_id").agg(F.sum("value").alias("total"))
    return per_order.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("total").alias("s"),
        F.min("total").alias("mn"),
        F.max("total").alias("mx"),
    ).select(
        "delivered_orders",
        ratio("s", "delivered_orders", 2, num_scale=2).alias("aov_brl"),
        money("mn").alias("min_order"),
        money("mx").alias("max_order"),
    )


AVERAGE_ORDER_VALUE_SQL = f"""WITH {LINES_CTE},
t AS (SELECT order_id, sum(value) AS total FROM l GROUP BY 1)
SELECT count(*) AS delivered_orders,
       {rdiv(cents('sum(total)'), '100 * count(*)', 2, 'DECIMAL(20,2)')} AS aov_brl,
       CAST(min(total) AS DECIMAL(20,2)) AS min_order,
       CAST(max(total) AS DECIMAL(20,2)) AS max_order
FROM t"""
