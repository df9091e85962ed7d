"""Revenue and order trends over purchase time.

Months and years come from the purchase time (wall clock, no zone shift).
The month-level results have one row per month in the data's time span, so
the whole-frame windows used for growth and shares run over a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, percent, ratio
from tallyhouse.functions.times import received_late, year_month
from tallyhouse.operators.relations import (
    dated_orders,
    delivered_orders,
    distinct_orders,
    lines,
    rollup_by_order,
)
from tallyhouse.plans.oracle import LINES_CTE, ORDERS_CTE, cents, rdiv
from tallyhouse.sources.readers import tables

PURCHASE = "order_purchase_timestamp"


def _monthly(t) -> DataFrame:
    return rollup_by_order(lines(t, PURCHASE), year_month(PURCHASE).alias("year_month"),
                           revenue="value")


def monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Delivered orders and revenue per purchase month, oldest first."""
    t = tables(spark, source)
    return (_monthly(t).select("year_month", "orders", money("revenue").alias("revenue_brl"))
            .orderBy("year_month"))


MONTHLY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       count(DISTINCT order_id) AS orders, CAST(sum(value) AS DECIMAL(20,2)) AS revenue_brl
FROM l GROUP BY 1 ORDER BY 1"""


def mom_revenue_growth(spark: SparkSession, source) -> DataFrame:
    """Monthly revenue, the previous listed month's revenue and the percent change."""
    t = tables(spark, source)
    by_month = Window.orderBy("year_month")
    m = _monthly(t).select("year_month", money("revenue").alias("revenue_brl"))
    m = m.withColumn("prev_month_revenue", F.lag("revenue_brl").over(by_month))
    return (m.withColumn("mom_growth_pct", percent(
        F.col("revenue_brl") - F.col("prev_month_revenue"), "prev_month_revenue",
        num_scale=2, den_scale=2, out=(20, 2)))
        .orderBy("year_month"))


MOM_REVENUE_GROWTH_SQL = f"""WITH {LINES_CTE},
m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, sum(value) AS revenue
      FROM l GROUP BY 1),
g AS (SELECT year_month, revenue, lag(revenue) OVER (ORDER BY year_month) AS prev FROM m)
SELECT year_month, CAST(revenue AS DECIMAL(20,2)) AS revenue_brl,
       CAST(prev AS DECIMAL(20,2)) AS prev_month_revenue,
       {rdiv(f"100 * {cents('revenue - prev')}", cents('prev'), 2, 'DECIMAL(20,2)')} AS mom_growth_pct
FROM g ORDER BY year_month"""


def seasonal_revenue(spark: SparkSession, source) -> DataFrame:
    """Revenue and orders per calendar month, all years summed; January first."""
    t = tables(spark, source)
    per_month = rollup_by_order(
        lines(t, PURCHASE),
        [F.month(PURCHASE).alias("month_num"), F.date_format(PURCHASE, "MMMM").alias("month_name")],
        revenue="value")
    return (per_month.select("month_num", "month_name", money("revenue").alias("revenue_brl"),
                             "orders")
            .orderBy("month_num"))


SEASONAL_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT CAST(month(order_purchase_timestamp) AS INTEGER) AS month_num,
       monthname(order_purchase_timestamp) AS month_name,
       CAST(sum(value) AS DECIMAL(20,2)) AS revenue_brl, count(DISTINCT order_id) AS orders
FROM l GROUP BY 1, 2 ORDER BY 1"""


def seasonal_index(spark: SparkSession, source) -> DataFrame:
    """Mean revenue per calendar month over its years, and its ratio to the mean month.

    The index is (sum_m / years_m) / (total / months), computed as the exact
    fraction sum_m * months / (years_m * total) and rounded once.
    """
    t = tables(spark, source)
    ym = (lines(t, PURCHASE)
          .groupBy(F.year(PURCHASE).alias("y"), F.month(PURCHASE).alias("month_num"))
          .agg(F.sum("value").alias("revenue")))
    per_month = ym.groupBy("month_num").agg(F.count(F.lit(1)).alias("years"),
                                            F.sum("revenue").alias("revenue"))
    everything = Window.partitionBy()
    return (per_month
            .withColumn("all_months", F.sum("years").over(everything))
            .withColumn("all_revenue", F.sum("revenue").over(everything))
            .select(
                "month_num", "years",
                ratio("revenue", "years", 2, num_scale=2).alias("avg_revenue_brl"),
                ratio(F.col("revenue") * F.col("all_months"), F.col("years") * F.col("all_revenue"),
                      4, num_scale=2, den_scale=2, out=(10, 4)).alias("seasonal_index"))
            .orderBy("month_num"))


SEASONAL_INDEX_SQL = f"""WITH {LINES_CTE},
ym AS (SELECT year(order_purchase_timestamp) AS y, month(order_purchase_timestamp) AS m,
              sum(value) AS revenue FROM l GROUP BY 1, 2),
pm AS (SELECT m, count(*) AS years, sum(revenue) AS revenue FROM ym GROUP BY 1),
w AS (SELECT *, sum(years) OVER () AS all_months, sum(revenue) OVER () AS all_revenue FROM pm)
SELECT CAST(m AS INTEGER) AS month_num, years,
       {rdiv(cents('revenue'), '100 * years', 2, 'DECIMAL(20,2)')} AS avg_revenue_brl,
       {rdiv(f"{cents('revenue')} * all_months", f"years * {cents('all_revenue')}", 4, 'DECIMAL(10,4)')}
         AS seasonal_index
FROM w ORDER BY month_num"""


def yoy_revenue_growth(spark: SparkSession, source) -> DataFrame:
    """Revenue per purchase year and percent change from the previous listed year."""
    t = tables(spark, source)
    y = (lines(t, PURCHASE).groupBy(F.year(PURCHASE).alias("order_year"))
         .agg(F.count_distinct(F.month(PURCHASE)).alias("months"),
              money(F.sum("value")).alias("revenue_brl")))
    prev = F.lag("revenue_brl").over(Window.orderBy("order_year"))
    return (y.withColumn("yoy_growth_pct", percent(F.col("revenue_brl") - prev, prev,
                                                   num_scale=2, den_scale=2, out=(20, 2)))
            .orderBy("order_year"))


YOY_REVENUE_GROWTH_SQL = f"""WITH {LINES_CTE},
y AS (SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
             count(DISTINCT month(order_purchase_timestamp)) AS months, sum(value) AS revenue
      FROM l GROUP BY 1),
g AS (SELECT *, lag(revenue) OVER (ORDER BY order_year) AS prev FROM y)
SELECT order_year, months, CAST(revenue AS DECIMAL(20,2)) AS revenue_brl,
       {rdiv(f"100 * {cents('revenue - prev')}", cents('prev'), 2, 'DECIMAL(20,2)')} AS yoy_growth_pct
FROM g ORDER BY order_year"""


def monthly_cancellation_rate(spark: SparkSession, source) -> DataFrame:
    """Share of the orders placed each purchase month that end canceled."""
    t = tables(spark, source)
    o = distinct_orders(t, "order_status", PURCHASE)
    return (o.groupBy(year_month(PURCHASE).alias("year_month"))
            # One row per order after deduplication, so counting rows counts orders.
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"))
            .withColumn("canceled_pct", percent("canceled_orders", "orders"))
            .orderBy("year_month"))


MONTHLY_CANCELLATION_RATE_SQL = f"""WITH {ORDERS_CTE},
m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
             count(DISTINCT order_id) AS orders,
             count(DISTINCT CASE WHEN order_status = 'canceled' THEN order_id END) AS canceled_orders
      FROM o GROUP BY 1)
SELECT year_month, orders, canceled_orders,
       {rdiv('100 * canceled_orders', 'orders', 2, 'DECIMAL(10,2)')} AS canceled_pct
FROM m ORDER BY year_month"""


def approval_lag_by_month(spark: SparkSession, source) -> DataFrame:
    """Mean and largest hours from purchase to payment approval, per purchase month."""
    t = tables(spark, source)
    o = distinct_orders(t, PURCHASE, "order_approved_at").where(
        F.col("order_approved_at").isNotNull())
    # Wall-clock difference with no zone: no daylight-saving hour can creep in.
    secs = F.expr(f"timestampdiff(SECOND, {PURCHASE}, order_approved_at)")
    per_month = (o.withColumn("lag_s", secs)
                 .groupBy(year_month(PURCHASE).alias("year_month"))
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("lag_s").alias("s"),
                      F.max("lag_s").alias("mx")))
    return (per_month.select(
        "year_month", "orders",
        ratio("s", F.col("orders") * 3600, 2, out=(12, 2)).alias("avg_approval_hours"),
        ratio("mx", F.lit(3600), 2, out=(12, 2)).alias("max_approval_hours"))
        .orderBy("year_month"))


APPROVAL_LAG_BY_MONTH_SQL = f"""WITH {ORDERS_CTE},
a AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
             epoch(order_approved_at) - epoch(order_purchase_timestamp) AS lag_s
      FROM o WHERE order_approved_at IS NOT NULL)
SELECT year_month, count(*) AS orders,
       {rdiv('sum(CAST(lag_s AS BIGINT))', '3600 * count(*)', 2, 'DECIMAL(12,2)')} AS avg_approval_hours,
       {rdiv('max(CAST(lag_s AS BIGINT))', '3600', 2, 'DECIMAL(12,2)')} AS max_approval_hours
FROM a GROUP BY 1 ORDER BY 1"""


def delivery_vs_estimate_by_month(spark: SparkSession, source) -> DataFrame:
    """Mean days delivered ahead of the estimate, and late orders, per purchase month."""
    t = tables(spark, source)
    o = (delivered_orders(t, PURCHASE, "order_delivered_customer_date",
                          "order_estimated_delivery_date")
         .where(F.col("order_delivered_customer_date").isNotNull()
                & F.col("order_estimated_delivery_date").isNotNull())
         .withColumn("margin", F.datediff(F.to_date("order_estimated_delivery_date"),
                                          F.to_date("order_delivered_customer_date"))))
    return (o.groupBy(year_month(PURCHASE).alias("year_month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("margin").alias("s"),
                 F.count_if(F.col("margin") < 0).alias("late_orders"))
            .select("year_month", "orders",
                    ratio("s", "orders", 1, out=(10, 1)).alias("avg_days_early"), "late_orders")
            .orderBy("year_month"))


DELIVERY_VS_ESTIMATE_BY_MONTH_SQL = f"""WITH {ORDERS_CTE},
j AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
             date_diff('day', CAST(order_delivered_customer_date AS DATE),
                       CAST(order_estimated_delivery_date AS DATE)) AS margin
      FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL)
SELECT year_month, count(*) AS orders,
       {rdiv('sum(margin)', 'count(*)', 1, 'DECIMAL(10,1)')} AS avg_days_early,
       count(*) FILTER (WHERE margin < 0) AS late_orders
FROM j GROUP BY 1 ORDER BY 1"""


def november_peak_delivery(spark: SparkSession, source) -> DataFrame:
    """Delivery days and late share of orders bought in November against all other months.

    Over delivered orders with a valid receipt time: mean and largest
    calendar days to receipt, and, among those with an estimated date, the
    orders received after it.  Two rows, 'november' and 'other months', so
    the peak season's strain on delivery shows against the rest of the year.
    """
    t = tables(spark, source)
    o = dated_orders(t, "order_estimated_delivery_date").where(F.col("days").isNotNull())
    late = received_late()
    season = F.when(F.month(PURCHASE) == 11, F.lit("november")).otherwise(F.lit("other months"))
    return (o.groupBy(season.alias("season"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("days").alias("s"),
                 F.max("days").alias("max_delivery_days"),
                 F.count_if(F.col("order_estimated_delivery_date").isNotNull()).alias("judged_orders"),
                 F.count_if(late).alias("late_orders"))
            .select("season", "orders", ratio("s", "orders", 1, out=(10, 1)).alias("avg_delivery_days"),
                    "max_delivery_days", "judged_orders", "late_orders",
                    percent("late_orders", "judged_orders").alias("late_pct"))
            .orderBy("season"))


NOVEMBER_PEAK_DELIVERY_SQL = f"""WITH {ORDERS_CTE},
j AS (SELECT CASE WHEN month(order_purchase_timestamp) = 11 THEN 'november'
                  ELSE 'other months' END AS season,
             date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_customer_date AS DATE)) AS days,
             CAST(order_delivered_customer_date AS DATE) AS got,
             CAST(order_estimated_delivery_date AS DATE) AS due
      FROM o WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_purchase_timestamp IS NOT NULL),
s AS (SELECT season, count(*) AS orders, sum(days) AS sd, max(days) AS max_delivery_days,
             count(*) FILTER (WHERE due IS NOT NULL) AS judged_orders,
             count(*) FILTER (WHERE got > due) AS late_orders
      FROM j GROUP BY 1)
SELECT season, orders, {rdiv('sd', 'orders', 1, 'DECIMAL(10,1)')} AS avg_delivery_days,
       CAST(max_delivery_days AS INTEGER) AS max_delivery_days, judged_orders, late_orders,
       {rdiv('100 * late_orders', 'judged_orders', 2, 'DECIMAL(10,2)')} AS late_pct
FROM s ORDER BY season"""


def weekday_purchase_mix(spark: SparkSession, source) -> DataFrame:
    """Delivered orders and revenue per purchase weekday and six-hour band."""
    t = tables(spark, source)
    first_hour = F.floor(F.hour(PURCHASE) / 6) * 6
    keys = [(F.weekday(PURCHASE) + 1).alias("weekday_num"), F.date_format(PURCHASE, "EEEE").alias("weekday"),
            F.format_string("%02d-%02d", first_hour, first_hour + 5).alias("hour_band")]
    return (rollup_by_order(lines(t, PURCHASE), keys, revenue="value")
            .select("weekday_num", "weekday", "hour_band", "orders", money("revenue").alias("revenue_brl"))
            .orderBy("weekday_num", "hour_band"))
