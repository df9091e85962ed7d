"""Payment reports: method mix, value share, installments, reconciliation with lines.

Payments are all distinct payment rows, whatever the order's status and even
when the order is unknown; payment value is never revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, percent, ratio
from tallyhouse.operators.relations import distinct_orders
from tallyhouse.plans.oracle import ORDERS_CTE, cents, rdiv
from tallyhouse.sources.readers import tables


def _payments(t, *columns: str) -> DataFrame:
    """Distinct payments with the requested columns (rows equal on the key are copies)."""
    return t.dedup(t.order_payments.select("order_id", "payment_sequential", *columns))


def _per_type(t) -> DataFrame:
    return (_payments(t, "payment_type", "payment_value").groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("payment_value").alias("total")))


def payment_method_mix(spark: SparkSession, source) -> DataFrame:
    """Count, total, mean and share of transactions per payment type; largest total first."""
    t = tables(spark, source)
    # One row per payment type: the whole-frame window is over a handful of rows.
    everything = Window.partitionBy()
    return (_per_type(t).select(
        "payment_type", "transactions",
        money("total").alias("total_paid_brl"),
        ratio("total", "transactions", 2, num_scale=2).alias("avg_payment"),
        percent("transactions", F.sum("transactions").over(everything)).alias("pct_of_transactions"))
        .orderBy(F.desc("total_paid_brl"), "payment_type"))


_PAYMENTS_SQL = """p AS (SELECT DISTINCT * FROM order_payments),
pt AS (SELECT payment_type, count(*) AS transactions, sum(payment_value) AS total
       FROM p GROUP BY 1)"""

PAYMENT_METHOD_MIX_SQL = f"""WITH {_PAYMENTS_SQL}
SELECT payment_type, transactions, CAST(total AS DECIMAL(20,2)) AS total_paid_brl,
       {rdiv(cents('total'), '100 * transactions', 2, 'DECIMAL(20,2)')} AS avg_payment,
       {rdiv('100 * transactions', 'sum(transactions) OVER ()', 2, 'DECIMAL(10,2)')}
         AS pct_of_transactions
FROM pt ORDER BY total DESC, payment_type"""


def payment_value_share(spark: SparkSession, source) -> DataFrame:
    """Each payment type's share of the total value paid."""
    t = tables(spark, source)
    everything = Window.partitionBy()
    return (_per_type(t).select(
        "payment_type", money("total").alias("total_paid_brl"),
        percent("total", F.sum("total").over(everything), num_scale=2, den_scale=2)
        .alias("pct_of_value"))
        .orderBy(F.desc("total_paid_brl"), "payment_type"))


PAYMENT_VALUE_SHARE_SQL = f"""WITH {_PAYMENTS_SQL}
SELECT payment_type, CAST(total AS DECIMAL(20,2)) AS total_paid_brl,
       {rdiv(f"100 * {cents('total')}", cents('sum(total) OVER ()'), 2, 'DECIMAL(10,2)')} AS pct_of_value
FROM pt ORDER BY total DESC, payment_type"""


def installment_profile(spark: SparkSession, source) -> DataFrame:
    """Per payment type: mean installments and the share of split payments."""
    t = tables(spark, source)
    return (_payments(t, "payment_type", "payment_installments").groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("payment_installments").alias("s"),
                 F.count_if(F.col("payment_installments") > 1).alias("multi"),
                 F.max("payment_installments").alias("max_installments"))
            .select("payment_type", "transactions",
                    ratio("s", "transactions", 2, out=(10, 2)).alias("avg_installments"),
                    percent("multi", "transactions").alias("multi_installment_pct"),
                    "max_installments")
            .orderBy("payment_type"))


INSTALLMENT_PROFILE_SQL = """WITH p AS (SELECT DISTINCT * FROM order_payments)
SELECT payment_type, count(*) AS transactions,
       {avg} AS avg_installments,
       {pct} AS multi_installment_pct,
       max(payment_installments) AS max_installments
FROM p GROUP BY 1 ORDER BY 1""".format(
    avg=rdiv("sum(payment_installments)", "count(*)", 2, "DECIMAL(10,2)"),
    pct=rdiv("100 * count(*) FILTER (WHERE payment_installments > 1)", "count(*)", 2, "DECIMAL(10,2)"))


def order_payment_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Each order's line total against what was paid, for every order of any status.

    Line and payment totals are reduced per order before the join, so each
    side shuffles one row per order rather than one per line or payment.
    """
    t = tables(spark, source)
    orders = distinct_orders(t, "order_status")
    line_totals = (t.dedup(t.order_lines.select("order_id", "order_item_id", "price",
                                                "freight_value"))
                   .groupBy("order_id")
                   .agg(F.sum(F.col("price") + F.col("freight_value")).alias("line_total")))
    paid = (_payments(t, "payment_value").groupBy("order_id")
            .agg(F.sum("payment_value").alias("paid_total"), F.count(F.lit(1)).alias("payments")))
    return (orders.join(line_totals, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id", "order_status",
                    money("line_total").alias("line_total"),
                    money("paid_total").alias("paid_total"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    money(F.col("paid_total") - F.col("line_total")).alias("gap")))


ORDER_PAYMENT_RECONCILIATION_SQL = f"""WITH {ORDERS_CTE},
lt AS (SELECT order_id, sum(price + freight_value) AS line_total
       FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
pp AS (SELECT order_id, sum(payment_value) AS paid_total, count(*) AS payments
       FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
oo AS (SELECT DISTINCT order_id, order_status FROM o)
SELECT oo.order_id, oo.order_status, CAST(lt.line_total AS DECIMAL(20,2)) AS line_total,
       CAST(pp.paid_total AS DECIMAL(20,2)) AS paid_total, coalesce(pp.payments, 0) AS payments,
       CAST(pp.paid_total - lt.line_total AS DECIMAL(20,2)) AS gap
FROM oo LEFT JOIN lt USING (order_id) LEFT JOIN pp USING (order_id)"""
