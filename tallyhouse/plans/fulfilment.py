"""Work lists for support and logistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.exact import line_value, money
from tallyhouse.functions.labels import UNFILLED_STATUSES
from tallyhouse.operators.relations import DELIVERED, distinct_orders
from tallyhouse.plans.oracle import ORDERS_CTE
from tallyhouse.sources.readers import tables


def overdue_open_orders(spark: SparkSession, source) -> DataFrame:
    """Orders neither delivered nor given up though their promised date has passed, longest overdue first.

    Today is the latest purchase date.  Lines are looked up for these few orders only.
    """
    t = tables(spark, source)
    today = t.shop_orders.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()
    open_orders = (distinct_orders(t, "order_status", "order_estimated_delivery_date", "order_delivered_carrier_date")
                   .where(~F.col("order_status").isin(DELIVERED, *UNFILLED_STATUSES))
                   .withColumns({"days_overdue": F.datediff(today, F.to_date("order_estimated_delivery_date")),
                                 "with_carrier": F.col("order_delivered_carrier_date").isNotNull()})
                   .where("days_overdue >= 1"))
    own = t.dedup(t.order_lines.select("order_id", "order_item_id", "seller_id", "price", "freight_value"))
    keys = ("order_id", "order_status", "days_overdue", "with_carrier")
    return (open_orders.join(own, "order_id", "left")
            .groupBy(*keys, "seller_id").agg(F.sum(line_value()).alias("value"))
            .groupBy(*keys).agg(F.count("seller_id").alias("sellers"),
                                money(F.coalesce(F.sum("value"), F.lit(0))).alias("order_value"))
            .orderBy(F.desc("days_overdue"), "order_id"))


OVERDUE_OPEN_ORDERS_SQL = f"""WITH {ORDERS_CTE},
t AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) AS today FROM shop_orders),
x AS (SELECT order_id, count(DISTINCT seller_id) AS sellers, sum(price + freight_value) AS value
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1)
SELECT o.order_id, order_status,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), today) AS INTEGER) AS days_overdue,
       order_delivered_carrier_date IS NOT NULL AS with_carrier, coalesce(sellers, 0) AS sellers,
       CAST(coalesce(value, 0) AS DECIMAL(20,2)) AS order_value
FROM o CROSS JOIN t LEFT JOIN x USING (order_id)
WHERE order_status NOT IN ('delivered', 'canceled', 'unavailable') AND CAST(order_estimated_delivery_date AS DATE) < today
ORDER BY days_overdue DESC, 1"""
