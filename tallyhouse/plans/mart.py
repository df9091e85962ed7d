"""The sales mart: one wide, stored table of delivered order lines for dashboards and ad-hoc reports.

The joins that most questions need are made once.  The table is stored by
purchase month, so a dashboard over a few months reads those months only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, ratio
from tallyhouse.functions.times import calendar_days, received_late, year_month
from tallyhouse.operators.cleaning import dedup_latest_review
from tallyhouse.operators.relations import category_names_of_products, distinct_shoppers, lines
from tallyhouse.plans.oracle import LINES_CTE
from tallyhouse.plans.sellers import _LATEST_REVIEW_SQL
from tallyhouse.sources.readers import tables
from tallyhouse.sources.store import latest_table, replace_table, source_tag, work_root

MART_COLUMNS = (
    "order_id", "order_item_id", "year_month", "customer_unique_id", "customer_state", "seller_id", "seller_state",
    "product_id", "category", "price", "freight_value", "value", "delivery_days", "late", "review_score",
)


def wide_lines(spark: SparkSession, source) -> DataFrame:
    """Every delivered line with what is known of its buyer, seller, product, delivery and review.

    What is missing is NULL; no line drops out because of it.
    """
    t = tables(spark, source)
    sold = lines(t, "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
                 "order_estimated_delivery_date",
                 line_columns=("product_id", "seller_id", "price", "freight_value"))
    sellers = t.dedup(t.merchants.select("seller_id", "seller_state"))
    return (sold
            .join(distinct_shoppers(t, "customer_unique_id", "customer_state"), "customer_id", "left")
            .join(category_names_of_products(t), "product_id", "left")
            .join(sellers, "seller_id", "left")
            .join(dedup_latest_review(t.order_reviews, "review_score"), "order_id", "left")
            .withColumns({"year_month": year_month("order_purchase_timestamp"),
                          "value": F.col("value").cast("decimal(11,2)"),
                          "delivery_days": calendar_days("order_purchase_timestamp", "order_delivered_customer_date"),
                          "late": received_late()})
            .select(*MART_COLUMNS))


def _mart_root(spark: SparkSession, source, root: str | None) -> str:
    return root or work_root(spark, "mart", source_tag(source))


def build_sales_mart(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Store the wide lines by purchase month and return them as stored.

    A rerun replaces the mart; readers keep the version they opened.  Rows are
    dealt by month before they are written, which keeps the files few; a month
    that is too large for one task is split.
    """
    dealt = wide_lines(spark, source).hint("rebalance", "year_month")
    return replace_table(dealt, _mart_root(spark, source, root), "year_month").select(*MART_COLUMNS)


def sales_mart(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """The mart as last built from ``source`` (or under ``root``)."""
    return latest_table(spark, _mart_root(spark, source, root)).select(*MART_COLUMNS)


def seller_dashboard(mart: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Per seller, what the mart shows for some months: orders, revenue, delivery and reviews.

    An order counts once per seller with a line in it.  The delivery days, late
    orders and score are means and counts over these orders.
    """
    orders = (mart.where(F.col("year_month").between(first_month, last_month))
              .groupBy("seller_id", "order_id")
              .agg(F.sum("value").alias("value"), F.max("delivery_days").alias("days"), F.max("late").alias("late"),
                   F.max("review_score").alias("score")))
    return (orders.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"), F.sum("days").alias("days"),
                 F.count("days").alias("dated"), F.count_if("late").alias("late_orders"),
                 F.sum("score").alias("score"), F.count("score").alias("scored"))
            .select("seller_id", "orders", money("value").alias("revenue_brl"),
                    ratio("days", "dated", 1, out=(10, 1)).alias("avg_delivery_days"), "late_orders",
                    ratio("score", "scored", 2, out=(10, 2)).alias("avg_review_score")))


BUILD_SALES_MART_SQL = f"""WITH {LINES_CTE}, {_LATEST_REVIEW_SQL},
c AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM shoppers),
m AS (SELECT DISTINCT seller_id, seller_state FROM merchants),
p AS (SELECT product_id, coalesce(n.product_category_name_english, 'unknown') AS category
      FROM products LEFT JOIN category_names n USING (product_category_name))
SELECT l.order_id, order_item_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       customer_unique_id, customer_state, l.seller_id, seller_state, l.product_id, category, price, freight_value,
       CAST(value AS DECIMAL(11,2)) AS value,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE))
            AS INTEGER) AS delivery_days,
       CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late, review_score
FROM l LEFT JOIN c USING (customer_id) LEFT JOIN m USING (seller_id) LEFT JOIN p USING (product_id)
LEFT JOIN r ON r.order_id = l.order_id"""
