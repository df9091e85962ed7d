"""Customer behaviour: repeat buying, frequency segments, cohorts, lifetime value.

A buyer is a person (``customer_unique_id``), who may hold several accounts.
Buyer counts come from delivered orders of known accounts, never from lines,
so a delivered order without lines still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, percent, ratio
from tallyhouse.functions.labels import frequency_segment
from tallyhouse.functions.times import year_month
from tallyhouse.operators.relations import buyer_orders, lines
from tallyhouse.plans.oracle import BUYERS_CTE, LINES_CTE, cents, rdiv
from tallyhouse.sources.readers import tables
from tallyhouse.sources.store import replace_table, source_tag, work_root


def _orders_per_buyer(t) -> DataFrame:
    return (buyer_orders(t).groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("n")))


def repeat_buyer_rate(spark: SparkSession, source) -> DataFrame:
    """Buyers with one delivered order and with more, and the repeat percent; one row."""
    t = tables(spark, source)
    return (_orders_per_buyer(t)
            .agg(F.count(F.lit(1)).alias("unique_customers"),
                 F.sum(F.when(F.col("n") == 1, 1).otherwise(0)).cast("long").alias("one_time_buyers"),
                 F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).cast("long").alias("repeat_buyers"))
            .withColumn("repeat_rate_pct", percent("repeat_buyers", "unique_customers")))


REPEAT_BUYER_RATE_SQL = f"""WITH {BUYERS_CTE},
b AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM bo GROUP BY 1),
a AS (SELECT count(*) AS unique_customers,
             CAST(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS one_time_buyers,
             CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers FROM b)
SELECT unique_customers, one_time_buyers, repeat_buyers,
       {rdiv('100 * repeat_buyers', 'unique_customers', 2, 'DECIMAL(10,2)')} AS repeat_rate_pct
FROM a"""


def buyer_frequency_segments(spark: SparkSession, source) -> DataFrame:
    """Buyers by how many delivered orders they placed, in four bands; largest first."""
    t = tables(spark, source)
    return (_orders_per_buyer(t)
            .groupBy(frequency_segment(F.col("n")).alias("segment"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "segment"))


BUYER_FREQUENCY_SEGMENTS_SQL = f"""WITH {BUYERS_CTE},
b AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM bo GROUP BY 1)
SELECT CASE WHEN n = 1 THEN '1 order' WHEN n BETWEEN 2 AND 3 THEN '2-3 orders'
            WHEN n BETWEEN 4 AND 9 THEN '4-9 orders' ELSE '10+ orders' END AS segment,
       count(*) AS customers
FROM b GROUP BY 1 ORDER BY customers DESC, segment"""


def repeat_rate_by_state(spark: SparkSession, source) -> DataFrame:
    """Repeat-buyer rate per state, a buyer's state being that of their earliest order."""
    t = tables(spark, source)
    per_buyer = (buyer_orders(t, "order_purchase_timestamp", shopper_columns=("customer_state",))
                 .groupBy("customer_unique_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.min(F.struct("order_purchase_timestamp", "customer_state")).alias("first")))
    return (per_buyer.groupBy(F.col("first.customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate_pct", percent("repeat_buyers", "buyers"))
            .orderBy("state"))


REPEAT_RATE_BY_STATE_SQL = f"""WITH {BUYERS_CTE},
b AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n,
             arg_min(customer_state, (order_purchase_timestamp, customer_state)) AS state
      FROM bo GROUP BY 1),
s AS (SELECT state, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers
      FROM b GROUP BY 1)
SELECT state, buyers, repeat_buyers,
       {rdiv('100 * repeat_buyers', 'buyers', 2, 'DECIMAL(10,2)')} AS repeat_rate_pct
FROM s ORDER BY state"""


def buyer_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Buyers by month of first delivered order, and how many order again in later months."""
    t = tables(spark, source)
    month = (F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1)
    # A buyer's months are as many as the calendar has, however many orders they hold.
    buyers = (buyer_orders(t, "order_purchase_timestamp")
              .groupBy("customer_unique_id").agg(F.collect_set(month).alias("months"))
              .select(F.array_min("months").alias("first"), "months"))
    active = (buyers.select("first", F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active_buyers")))
    # Every buyer is active in the first month, so that count is the cohort's size.
    sizes = active.where("month = first").select("first", F.col("active_buyers").alias("cohort_size"))
    year = F.floor(F.col("first") / 12)
    return (active.join(sizes, "first")
            .select(F.format_string("%04d-%02d", year, F.col("first") % 12 + 1).alias("cohort_month"),
                    (F.col("month") - F.col("first")).cast("int").alias("months_since"),
                    "cohort_size", "active_buyers")
            .orderBy("cohort_month", "months_since"))


BUYER_COHORT_RETENTION_SQL = f"""WITH {BUYERS_CTE},
f AS (SELECT customer_unique_id, min(order_purchase_timestamp) AS first_ts FROM bo GROUP BY 1),
a AS (SELECT bo.customer_unique_id, strftime(f.first_ts, '%Y-%m') AS cohort_month,
             CAST((year(bo.order_purchase_timestamp) - year(f.first_ts)) * 12
                  + month(bo.order_purchase_timestamp) - month(f.first_ts) AS INTEGER) AS months_since
      FROM bo JOIN f USING (customer_unique_id)),
s AS (SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT a.cohort_month, a.months_since, s.cohort_size,
       count(DISTINCT a.customer_unique_id) AS active_buyers
FROM a JOIN s USING (cohort_month) GROUP BY 1, 2, 3 ORDER BY 1, 2"""


def buyer_lifetime_value(spark: SparkSession, source) -> DataFrame:
    """Per buyer: delivered orders, total line value and first and last purchase times."""
    t = tables(spark, source)
    bo = buyer_orders(t, "order_purchase_timestamp")
    order_value = (lines(t, line_columns=("order_id", "order_item_id", "price", "freight_value"))
                   .groupBy("order_id").agg(F.sum("value").alias("v")))
    return (bo.join(order_value, "order_id", "left")
            .groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 money(F.coalesce(F.sum("v"), F.lit(0))).alias("revenue_brl"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase")))


BUYER_LIFETIME_VALUE_SQL = f"""WITH {LINES_CTE},
acc AS (SELECT DISTINCT * FROM shoppers),
bo AS (SELECT DISTINCT o.order_id, o.order_purchase_timestamp, acc.customer_unique_id
       FROM o JOIN acc USING (customer_id) WHERE o.order_status = 'delivered'),
ov AS (SELECT order_id, sum(value) AS v FROM l GROUP BY 1)
SELECT customer_unique_id, count(DISTINCT bo.order_id) AS orders,
       CAST(coalesce(sum(ov.v), 0) AS DECIMAL(20,2)) AS revenue_brl,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM bo LEFT JOIN ov USING (order_id) GROUP BY 1"""


def repeat_revenue_share(spark: SparkSession, source) -> DataFrame:
    """Per purchase month: delivered revenue and the part from buyers' second and later orders.

    A buyer's first order is their earliest delivered order by purchase time
    (order id breaks ties), whether or not it has lines; every later
    delivered order is a repeat order.  Revenue is that of lines of orders
    whose account is known.  Repeat figures are the month's totals less the
    first orders' share of them: the first order is a grouped minimum per
    buyer, combined map-side, so a buyer with very many orders never sits in
    one task, and no per-buyer join back to the orders is needed.  The only
    join after that is between two results with one row per month.
    """
    t = tables(spark, source)
    value = lines(t).groupBy("order_id").agg(F.sum("value").alias("value"))
    orders = buyer_orders(t, "order_purchase_timestamp").join(value, "order_id", "left")
    month = year_month("order_purchase_timestamp").alias("year_month")
    totals = (orders.where(F.col("value").isNotNull()).groupBy(month)
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("revenue")))
    firsts = (orders.groupBy("customer_unique_id")
              .agg(F.min(F.struct("order_purchase_timestamp", "order_id", "value")).alias("f"))
              .where(F.col("f.value").isNotNull())
              .groupBy(year_month("f.order_purchase_timestamp").alias("first_month"))
              .agg(F.count(F.lit(1)).alias("first_orders"), F.sum("f.value").alias("first_revenue")))
    joined = totals.join(firsts, totals["year_month"].eqNullSafe(firsts["first_month"]), "left")
    repeat_orders = F.col("orders") - F.coalesce("first_orders", F.lit(0))
    repeat_revenue = F.col("revenue") - F.coalesce("first_revenue", F.lit(0))
    return (joined.select("year_month", "orders", repeat_orders.alias("repeat_orders"),
                          "revenue", repeat_revenue.alias("repeat_revenue"))
            .select("year_month", "orders", "repeat_orders",
                    money("revenue").alias("revenue_brl"),
                    money("repeat_revenue").alias("repeat_revenue_brl"),
                    percent("repeat_revenue", "revenue", num_scale=2, den_scale=2)
                    .alias("repeat_revenue_pct"))
            .orderBy("year_month"))


REPEAT_REVENUE_SHARE_SQL = f"""WITH {LINES_CTE},
acc AS (SELECT DISTINCT * FROM shoppers),
bo AS (SELECT DISTINCT o.order_id, o.order_purchase_timestamp, acc.customer_unique_id
       FROM o JOIN acc USING (customer_id) WHERE o.order_status = 'delivered'),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id
                                         ORDER BY order_purchase_timestamp NULLS FIRST, order_id) AS k
           FROM bo),
v AS (SELECT order_id, sum(value) AS value FROM l GROUP BY 1),
m AS (SELECT strftime(r.order_purchase_timestamp, '%Y-%m') AS year_month, count(*) AS orders,
             count(*) FILTER (WHERE r.k > 1) AS repeat_orders,
             sum(v.value) AS revenue,
             coalesce(sum(v.value) FILTER (WHERE r.k > 1), 0) AS repeat_revenue
      FROM v JOIN ranked r USING (order_id) GROUP BY 1)
SELECT year_month, orders, repeat_orders, CAST(revenue AS DECIMAL(20,2)) AS revenue_brl,
       CAST(repeat_revenue AS DECIMAL(20,2)) AS repeat_revenue_brl,
       {rdiv(cents('repeat_revenue') + ' * 100', cents('revenue'), 2, 'DECIMAL(10,2)')} AS repeat_revenue_pct
FROM m ORDER BY year_month"""


#: Days after an order at which a buyer who hasn't ordered again gets a win-back coupon.
WINBACK_DAYS = (30, 60, 90)


def _order_days(t) -> DataFrame:
    """Per buyer and purchase date: orders, the last of them, and the buyer's next purchase date.

    All orders of a date but the last one are followed by another on the same
    date.  A buyer has at most one row per calendar date, however many orders.
    """
    days = (buyer_orders(t, "order_purchase_timestamp")
            .groupBy("customer_unique_id", F.to_date("order_purchase_timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("orders"), F.max(F.struct("order_purchase_timestamp", "order_id")).alias("last")))
    following = Window.partitionBy("customer_unique_id").orderBy("day")
    return days.select("customer_unique_id", "day", "orders", "last.order_id",
                       F.lead("day").over(following).alias("next_day"))


def _latest_purchase(t) -> F.Column:
    """The latest purchase date of any order."""
    return t.shop_orders.agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()


def time_to_next_order(spark: SparkSession, source) -> DataFrame:
    """Per win-back mark, how many delivered orders were followed by another of the buyer's in time.

    Only orders old enough to have had that many days until the latest purchase
    count, so recent orders don't look like lost buyers.
    """
    t = tables(spark, source)
    age, wait = F.datediff(_latest_purchase(t), F.col("day")), F.datediff("next_day", "day")
    counts = []
    for mark in WINBACK_DAYS:
        old, soon = age >= mark, wait <= mark
        # All orders of the date but the last were followed after no days.
        counts.append(F.struct(
            F.lit(mark).alias("day_mark"),
            F.sum(F.when(old, F.col("orders"))).alias("orders"),
            F.sum(F.when(old, F.col("orders") - F.when(soon, 0).otherwise(1))).alias("reordered"),
            F.sum(F.when(old & soon, wait)).alias("days")))
    # An aggregate without groups has one row even if there are no orders.
    marks = (_order_days(t).agg(F.array(*counts).alias("marks")).select(F.inline("marks"))
             .select("day_mark", "days", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "reordered")]))
    return (marks.select("day_mark", "orders", "reordered", (F.col("orders") - F.col("reordered")).alias("not_reordered"),
                         percent("reordered", "orders").alias("reordered_pct"),
                         ratio(F.coalesce("days", F.lit(0)), "reordered", 2, out=(10, 2)).alias("avg_days_to_next"))
            .orderBy("day_mark"))


_NEXT_ORDERS_SQL = f"""{BUYERS_CTE},
x AS (SELECT *, CAST(order_purchase_timestamp AS DATE) AS day,
             CAST(lead(order_purchase_timestamp) OVER (
                 PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS DATE) AS next_day
      FROM bo),
t AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS today FROM shop_orders),
k AS (SELECT unnest([30, 60, 90]) AS day_mark)"""

TIME_TO_NEXT_ORDER_SQL = f"""WITH {_NEXT_ORDERS_SQL},
c AS (SELECT day_mark, count(day) AS orders, count(*) FILTER (WHERE next_day - day <= day_mark) AS reordered,
             coalesce(sum(next_day - day) FILTER (WHERE next_day - day <= day_mark), 0) AS days
      FROM k CROSS JOIN t LEFT JOIN x ON today - day >= day_mark GROUP BY 1)
SELECT day_mark, orders, reordered, orders - reordered AS not_reordered,
       {rdiv('100 * reordered', 'orders', 2, 'DECIMAL(10,2)')} AS reordered_pct,
       {rdiv('days', 'reordered', 2, 'DECIMAL(10,2)')} AS avg_days_to_next
FROM c ORDER BY 1"""


def due_coupons(t) -> DataFrame:
    """Win-back coupons that fell due by the latest purchase date: buyer, order, mark, due date, next purchase date.

    A coupon is due so many days after an order's date, unless the buyer's next
    order came by then.  Only a date's last order can have one.
    """
    mark = F.col("day_mark")
    return (_order_days(t).withColumn("day_mark", F.explode(F.array(*map(F.lit, WINBACK_DAYS))))
            .withColumn("due_date", F.date_add("day", mark))
            .where((F.col("next_day").isNull() | (F.col("next_day") > F.col("due_date")))
                   & (F.col("due_date") <= _latest_purchase(t)))
            .select("customer_unique_id", "order_id", "day_mark", "due_date", F.col("next_day").alias("next_order_date")))


def winback_coupon_list(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Store the due win-back coupons for the mailing to read, and return them as stored.

    A rerun replaces the list; a mailing that is under way keeps the one it opened.
    ``latest_table`` of the store reads the last complete list.
    """
    return replace_table(due_coupons(tables(spark, source)), root or work_root(spark, "coupons", source_tag(source)))


WINBACK_COUPON_LIST_SQL = f"""WITH {_NEXT_ORDERS_SQL}
SELECT customer_unique_id, order_id, day_mark, CAST(day + day_mark AS DATE) AS due_date, next_day AS next_order_date
FROM x CROSS JOIN k CROSS JOIN t
WHERE (next_day IS NULL OR next_day > day + day_mark) AND day + day_mark <= today"""
