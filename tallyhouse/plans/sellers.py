"""Seller performance: revenue, delivery speed, reviews and concentration.

Sellers come from the lines (``seller_id``); the seller table is read only
for the seller's state.  One seller may hold a large share of all lines, so
every per-seller measure is a sum or count that Spark combines map-side
before the shuffle, and distinct counts are planned as a two-level
aggregation keyed by (seller, order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, percent, ratio
from tallyhouse.functions.labels import SPEED_BUCKETS, UNFILLED_STATUSES, below_bands
from tallyhouse.functions.times import received_late, year_month
from tallyhouse.operators.cleaning import dedup_latest_review
from tallyhouse.operators.ranking import global_row_number, top_n
from tallyhouse.operators.relations import (
    SELLER_VALUE_COLUMNS,
    dated_lines,
    distinct_orders,
    lines,
    rollup_by_order,
)
from tallyhouse.plans.oracle import LINES_CTE, ORDERS_CTE, cents, rdiv
from tallyhouse.sources.readers import tables


def top_sellers(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Highest-revenue sellers by delivered line value; no minimum."""
    t = tables(spark, source)
    s = (rollup_by_order(lines(t, line_columns=SELLER_VALUE_COLUMNS), "seller_id", revenue="value")
         .select("seller_id", "orders", money("revenue").alias("revenue_brl")))
    return top_n(s, [F.desc("revenue_brl"), F.asc("seller_id")], n)


TOP_SELLERS_SQL = f"""WITH {LINES_CTE}
SELECT seller_id, count(DISTINCT order_id) AS orders, CAST(sum(value) AS DECIMAL(20,2)) AS revenue_brl
FROM l GROUP BY 1 ORDER BY revenue_brl DESC, seller_id LIMIT 10"""


def slowest_sellers(spark: SparkSession, source, n: int = 15, min_orders: int = 50) -> DataFrame:
    """Sellers with the longest mean delivery days per dated line, among those with enough orders."""
    t = tables(spark, source)
    s = (rollup_by_order(dated_lines(t, line_columns=("seller_id",)), "seller_id", days="days")
         .where(F.col("orders") >= min_orders)
         .select("seller_id", F.col("orders").alias("delivered_orders"),
                 ratio("days", "lines", 1, out=(10, 1)).alias("avg_delivery_days")))
    return top_n(s, [F.desc("avg_delivery_days"), F.asc("seller_id")], n)


_DATED_SQL = LINES_CTE + """,
dl AS (SELECT l.*, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                             CAST(order_delivered_customer_date AS DATE)) AS days
       FROM l WHERE order_delivered_customer_date IS NOT NULL)"""

SLOWEST_SELLERS_SQL = f"""WITH {_DATED_SQL},
s AS (SELECT seller_id, count(DISTINCT order_id) AS delivered_orders,
             {rdiv('sum(days)', 'count(*)', 1, 'DECIMAL(10,1)')} AS avg_delivery_days
      FROM dl GROUP BY 1)
SELECT * FROM s WHERE delivered_orders >= 50 ORDER BY avg_delivery_days DESC, seller_id LIMIT 15"""


def _speed_buckets(pairs: DataFrame, min_orders: int) -> DataFrame:
    """Bucket sellers by mean delivery days over (dated line, review) pairs."""
    # ``lines`` counts (line, review) pairs, the weight of each mean.
    per_seller = (rollup_by_order(pairs, "seller_id", sd="days", ss="review_score")
                  .where(F.col("orders") >= min_orders)
                  .select("orders",
                          ratio("sd", "lines", 4, out=(20, 4)).alias("mean_days"),
                          ratio("ss", "lines", 4, out=(20, 4)).alias("mean_score")))
    return (per_seller.groupBy(below_bands(F.col("mean_days"), SPEED_BUCKETS).alias("delivery_bucket"))
            .agg(F.count(F.lit(1)).alias("sellers"), F.sum("mean_score").alias("s"),
                 F.sum("orders").alias("total_orders"))
            .select("delivery_bucket", "sellers",
                    ratio("s", "sellers", 2, num_scale=4, out=(10, 2)).alias("avg_review_score"),
                    F.col("total_orders").cast("long").alias("total_orders"))
            .orderBy("delivery_bucket"))


def _review_pairs(t, reviews: DataFrame) -> DataFrame:
    dl = dated_lines(t, line_columns=("order_id", "order_item_id", "seller_id"))
    return dl.join(reviews.select("order_id", "review_score"), "order_id")


def delivery_speed_vs_review(spark: SparkSession, source, min_orders: int = 50) -> DataFrame:
    """Seller delivery-speed buckets with each bucket's mean review score, sellers and orders."""
    t = tables(spark, source)
    reviews = t.dedup(t.order_reviews.select("order_id", "review_id", "review_score"))
    return _speed_buckets(_review_pairs(t, reviews), min_orders)


def _buckets_sql(reviews_cte: str) -> str:
    return f"""WITH {_DATED_SQL},
{reviews_cte},
p AS (SELECT dl.seller_id, dl.order_id, dl.days, r.review_score FROM dl JOIN r USING (order_id)),
s AS (SELECT seller_id, count(DISTINCT order_id) AS orders,
             {rdiv('sum(days)', 'count(*)', 4, 'DECIMAL(20,4)')} AS mean_days,
             {rdiv('sum(review_score)', 'count(*)', 4, 'DECIMAL(20,4)')} AS mean_score
      FROM p GROUP BY 1 HAVING count(DISTINCT order_id) >= 50),
b AS (SELECT CASE WHEN mean_days < 7 THEN '1. <7 days' WHEN mean_days < 15 THEN '2. 7-14 days'
                  WHEN mean_days < 25 THEN '3. 15-24 days' ELSE '4. 25+ days' END AS delivery_bucket,
             * FROM s)
SELECT delivery_bucket, count(*) AS sellers,
       {rdiv('sum(mean_score * 10000)', 'count(*) * 10000', 2, 'DECIMAL(10,2)')} AS avg_review_score,
       CAST(sum(orders) AS BIGINT) AS total_orders
FROM b GROUP BY 1 ORDER BY 1"""


DELIVERY_SPEED_VS_REVIEW_SQL = _buckets_sql("r AS (SELECT DISTINCT * FROM order_reviews)")

# Latest review per order: answer time, then creation time, then review id, NULLs lowest.
_LATEST_REVIEW_SQL = """r AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST,
      review_creation_date DESC NULLS LAST, review_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM order_reviews)) WHERE rn = 1)"""

DELIVERY_SPEED_VS_LATEST_REVIEW_SQL = _buckets_sql(_LATEST_REVIEW_SQL)

DEDUP_LATEST_REVIEW_SQL = f"""WITH {_LATEST_REVIEW_SQL}
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp FROM r"""


def delivery_speed_vs_latest_review(spark: SparkSession, source, min_orders: int = 50) -> DataFrame:
    """As ``delivery_speed_vs_review``, using only each order's latest review."""
    t = tables(spark, source)
    return _speed_buckets(_review_pairs(t, dedup_latest_review(t.order_reviews, "review_score")), min_orders)


def delivery_review_gap(spark: SparkSession, source, min_orders: int = 50) -> DataFrame:
    """Mean review score of the fastest delivery bucket minus that of the slowest; one row."""
    b = delivery_speed_vs_review(spark, source, min_orders)
    fast = F.max(F.when(F.col("delivery_bucket") == SPEED_BUCKETS[0][1], F.col("avg_review_score")))
    slow = F.max(F.when(F.col("delivery_bucket") == SPEED_BUCKETS[-1][1], F.col("avg_review_score")))
    return (b.agg(fast.alias("fast_score"), slow.alias("slow_score"))
            .withColumn("score_gap", (F.col("fast_score") - F.col("slow_score")).cast("decimal(10,2)")))


DELIVERY_REVIEW_GAP_SQL = f"""WITH b AS ({DELIVERY_SPEED_VS_REVIEW_SQL})
SELECT max(avg_review_score) FILTER (WHERE delivery_bucket = '1. <7 days') AS fast_score,
       max(avg_review_score) FILTER (WHERE delivery_bucket = '4. 25+ days') AS slow_score,
       CAST(max(avg_review_score) FILTER (WHERE delivery_bucket = '1. <7 days')
            - max(avg_review_score) FILTER (WHERE delivery_bucket = '4. 25+ days') AS DECIMAL(10,2))
         AS score_gap
FROM b"""


def seller_scorecard(spark: SparkSession, source) -> DataFrame:
    """One row per seller: state, revenue, orders, delivery days, late orders, review score.

    Review pairs are reduced to per-(seller, order) sums before they meet the
    seller totals, so no step multiplies lines by reviews beyond what the
    mean needs.
    """
    t = tables(spark, source)
    base = lines(t, "order_purchase_timestamp", "order_delivered_customer_date",
                 "order_estimated_delivery_date", line_columns=SELLER_VALUE_COLUMNS)
    days = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp"))
    late = received_late()
    # Reduce per (seller, order) first: the order count and the late-order
    # count become plain counts, with no distinct aggregation.
    per_order = (base.groupBy("seller_id", "order_id")
                 .agg(F.sum("value").alias("v"), F.sum(days).alias("sd"),
                      F.count(days).alias("nd"), F.max(late).alias("late")))
    per_seller = (per_order.groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       money(F.sum("v")).alias("revenue_brl"),
                       F.sum("sd").alias("sd"), F.sum("nd").alias("nd"),
                       F.count_if(F.col("late")).alias("late_orders")))
    reviews = (t.dedup(t.order_reviews.select("order_id", "review_id", "review_score"))
               .groupBy("order_id").agg(F.sum("review_score").alias("rs"),
                                        F.count(F.lit(1)).alias("rn")))
    line_reviews = (base.select("seller_id", "order_id").join(reviews, "order_id")
                    .groupBy("seller_id").agg(F.sum("rs").alias("rs"), F.sum("rn").alias("rn")))
    sellers = t.dedup(t.merchants.select("seller_id", "seller_state"))
    return (per_seller.join(line_reviews, "seller_id", "left").join(sellers, "seller_id", "left")
            .select("seller_id", "seller_state", "orders", "revenue_brl",
                    ratio("sd", "nd", 1, out=(10, 1)).alias("avg_delivery_days"),
                    "late_orders",
                    ratio("rs", "rn", 2, out=(10, 2)).alias("avg_review_score")))


SELLER_SCORECARD_SQL = f"""WITH {LINES_CTE},
ps AS (SELECT seller_id, count(DISTINCT order_id) AS orders, sum(value) AS revenue,
              sum(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                            CAST(order_delivered_customer_date AS DATE))) AS sd,
              count(order_delivered_customer_date) AS nd,
              count(DISTINCT CASE WHEN CAST(order_delivered_customer_date AS DATE)
                                       > CAST(order_estimated_delivery_date AS DATE)
                                  THEN order_id END) AS late_orders
       FROM l GROUP BY 1),
r AS (SELECT DISTINCT * FROM order_reviews),
pr AS (SELECT l.seller_id, sum(r.review_score) AS rs, count(*) AS rn
       FROM l JOIN r USING (order_id) GROUP BY 1),
m AS (SELECT DISTINCT seller_id, seller_state FROM merchants)
SELECT ps.seller_id, m.seller_state, ps.orders, CAST(ps.revenue AS DECIMAL(20,2)) AS revenue_brl,
       {rdiv('ps.sd', 'ps.nd', 1, 'DECIMAL(10,1)')} AS avg_delivery_days, ps.late_orders,
       {rdiv('pr.rs', 'pr.rn', 2, 'DECIMAL(10,2)')} AS avg_review_score
FROM ps LEFT JOIN pr USING (seller_id) LEFT JOIN m USING (seller_id)"""


def seller_monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Delivered orders, lines and revenue per seller and purchase month."""
    t = tables(spark, source)
    return (rollup_by_order(lines(t, "order_purchase_timestamp", line_columns=SELLER_VALUE_COLUMNS),
                            ["seller_id", year_month("order_purchase_timestamp").alias("year_month")],
                            revenue="value")
            .select("seller_id", "year_month", "orders", "lines",
                    money("revenue").alias("revenue_brl")))


SELLER_MONTHLY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(value) AS DECIMAL(20,2)) AS revenue_brl
FROM l GROUP BY 1, 2"""


def seller_revenue_concentration(spark: SparkSession, source) -> DataFrame:
    """Share of delivered revenue held by the top 1% and top 10% of sellers; one row.

    Sellers are numbered by revenue with a distributed global row number
    (range partitioning, no single-partition window), so the ranking scales
    with the number of sellers.
    """
    t = tables(spark, source)
    per_seller = lines(t, line_columns=("order_id", "order_item_id", "seller_id", "price",
                                        "freight_value")) \
        .groupBy("seller_id").agg(F.sum("value").alias("revenue"))
    ranked = global_row_number(per_seller, [F.desc("revenue"), F.asc("seller_id")], "rank")
    # The ranked sellers are checkpointed, so counting them is one cheap scan.
    s = ranked.count()
    cut1, cut10 = (s + 99) // 100, (s + 9) // 10
    return (ranked.agg(F.count(F.lit(1)).alias("sellers"), F.sum("revenue").alias("all_rev"),
                       F.sum(F.when(F.col("rank") <= cut1, F.col("revenue"))).alias("top1"),
                       F.sum(F.when(F.col("rank") <= cut10, F.col("revenue"))).alias("top10"))
            .select("sellers",
                    percent("top1", "all_rev", num_scale=2, den_scale=2).alias("top1_share_pct"),
                    percent("top10", "all_rev", num_scale=2, den_scale=2).alias("top10_share_pct")))


SELLER_REVENUE_CONCENTRATION_SQL = f"""WITH {LINES_CTE},
s AS (SELECT seller_id, sum(value) AS revenue FROM l GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, seller_id) AS rk,
             count(*) OVER () AS sellers, sum(revenue) OVER () AS all_rev FROM s),
a AS (SELECT max(sellers) AS sellers, max(all_rev) AS all_rev,
             sum(revenue) FILTER (WHERE rk <= ceil(sellers * 0.01)) AS top1,
             sum(revenue) FILTER (WHERE rk <= ceil(sellers * 0.10)) AS top10 FROM r)
SELECT sellers, {rdiv(f"100 * {cents('top1')}", cents('all_rev'), 2, 'DECIMAL(10,2)')} AS top1_share_pct,
       {rdiv(f"100 * {cents('top10')}", cents('all_rev'), 2, 'DECIMAL(10,2)')} AS top10_share_pct
FROM a WHERE sellers IS NOT NULL"""


def seller_delivery_sla(spark: SparkSession, source, within_days: int = 14) -> DataFrame:
    """Per seller: dated delivered orders and the share received within ``within_days`` of purchase.

    An order counts once per seller that has a line in it; every seller is
    listed, however few its orders, so a service-level rule can be enforced
    on all of them.  Lines are first reduced per (seller, order), so a seller
    holding a large share of the lines is combined map-side.
    """
    t = tables(spark, source)
    per_order = (dated_lines(t, line_columns=("seller_id",))
                 .groupBy("seller_id", "order_id").agg(F.max("days").alias("days")))
    return (per_order.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count_if(F.col("days") <= within_days).alias("within_sla_orders"))
            .withColumn("sla_pct", percent("within_sla_orders", "delivered_orders"))
            .orderBy("seller_id"))


SELLER_DELIVERY_SLA_SQL = f"""WITH {_DATED_SQL},
so AS (SELECT seller_id, order_id, max(days) AS days FROM dl GROUP BY 1, 2),
s AS (SELECT seller_id, count(*) AS delivered_orders,
             count(*) FILTER (WHERE days <= 14) AS within_sla_orders
      FROM so GROUP BY 1)
SELECT seller_id, delivered_orders, within_sla_orders,
       {rdiv('100 * within_sla_orders', 'delivered_orders', 2, 'DECIMAL(10,2)')} AS sla_pct
FROM s ORDER BY seller_id"""


def seller_cancellation_rate(spark: SparkSession, source) -> DataFrame:
    """Per seller: orders of any status holding one of its lines, and the share left unfilled.

    An order counts once per seller with a line in it; it is unfilled when
    its status is 'canceled' or 'unavailable'.  Every seller is listed, so
    sellers who accept orders they cannot fill can be flagged.  Lines are
    reduced to distinct (order, seller) pairs before the join, map-side.
    """
    t = tables(spark, source)
    pairs = t.dedup(t.order_lines.select("order_id", "seller_id"))
    unfilled = F.col("order_status").isin(*UNFILLED_STATUSES)
    return (pairs.join(distinct_orders(t, "order_status"), "order_id")
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(unfilled).alias("unfilled_orders"))
            .withColumn("unfilled_pct", percent("unfilled_orders", "orders"))
            .orderBy("seller_id"))


SELLER_CANCELLATION_RATE_SQL = f"""WITH {ORDERS_CTE},
p AS (SELECT DISTINCT order_id, seller_id FROM order_lines),
s AS (SELECT p.seller_id, count(*) AS orders,
             count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS unfilled_orders
      FROM p JOIN o USING (order_id) GROUP BY 1)
SELECT seller_id, orders, unfilled_orders,
       {rdiv('100 * unfilled_orders', 'orders', 2, 'DECIMAL(10,2)')} AS unfilled_pct
FROM s ORDER BY seller_id"""


def seller_monthly_review_score(spark: SparkSession, source, min_orders: int = 50) -> DataFrame:
    """Per seller and purchase month: scored delivered orders and their mean latest-review score.

    An order counts once per seller with a line in it, when its latest review
    carries a score.  Only sellers with at least ``min_orders`` such orders
    over all months are listed, so a slipping seller's monthly trend stands
    on enough reviews.  The per-seller total is a window over the seller's
    month rows, a few dozen at most.
    """
    t = tables(spark, source)
    reviews = (dedup_latest_review(t.order_reviews, "review_score").select("order_id", "review_score")
               .where(F.col("review_score").isNotNull()))
    pairs = (lines(t, "order_purchase_timestamp", line_columns=("seller_id",))
             .select("seller_id", "order_id", "order_purchase_timestamp").distinct())
    per_month = (pairs.join(reviews, "order_id")
                 .groupBy("seller_id", year_month("order_purchase_timestamp").alias("year_month"))
                 .agg(F.count(F.lit(1)).alias("reviewed_orders"), F.sum("review_score").alias("s")))
    seller_total = F.sum("reviewed_orders").over(Window.partitionBy("seller_id"))
    return (per_month.withColumn("all_orders", seller_total)
            .where(F.col("all_orders") >= min_orders)
            .select("seller_id", "year_month", "reviewed_orders",
                    ratio("s", "reviewed_orders", 2, out=(10, 2)).alias("avg_review_score"))
            .orderBy("seller_id", "year_month"))


SELLER_MONTHLY_REVIEW_SCORE_SQL = f"""WITH {LINES_CTE}, {_LATEST_REVIEW_SQL},
pr AS (SELECT DISTINCT seller_id, order_id, order_purchase_timestamp FROM l),
m AS (SELECT pr.seller_id, strftime(pr.order_purchase_timestamp, '%Y-%m') AS year_month,
             count(*) AS reviewed_orders, sum(r.review_score) AS s
      FROM pr JOIN r USING (order_id) WHERE r.review_score IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, sum(reviewed_orders) OVER (PARTITION BY seller_id) AS all_orders FROM m)
SELECT seller_id, year_month, reviewed_orders,
       {rdiv('s', 'reviewed_orders', 2, 'DECIMAL(10,2)')} AS avg_review_score
FROM w WHERE all_orders >= 50 ORDER BY seller_id, year_month"""


def dispatch_lag_by_seller_state(spark: SparkSession, source) -> DataFrame:
    """Per seller state: orders handed to the carrier, and mean and largest hours from approval.

    Over orders of any status with both a payment approval time and a
    carrier handoff time; an order counts once per seller state it has a
    line from.  Wall-clock hours, negative when the handoff is recorded
    before the approval.  Shows which regions' sellers are slow to ship.
    """
    t = tables(spark, source)
    orders = (distinct_orders(t, "order_approved_at", "order_delivered_carrier_date")
              .where(F.col("order_approved_at").isNotNull()
                     & F.col("order_delivered_carrier_date").isNotNull())
              .withColumn("lag_s", F.expr(
                  "timestampdiff(SECOND, order_approved_at, order_delivered_carrier_date)")))
    sellers = t.dedup(t.merchants.select("seller_id", "seller_state"))
    pairs = t.dedup(t.order_lines.select("order_id", "seller_id")).join(sellers, "seller_id")
    per_state = (pairs.join(orders, "order_id")
                 .select("seller_state", "order_id", "lag_s").distinct()
                 .groupBy("seller_state")
                 .agg(F.count(F.lit(1)).alias("orders"), F.sum("lag_s").alias("s"),
                      F.max("lag_s").alias("mx")))
    return (per_state.select(
        "seller_state", "orders",
        ratio("s", F.col("orders") * 3600, 2, out=(12, 2)).alias("avg_dispatch_hours"),
        ratio("mx", F.lit(3600), 2, out=(12, 2)).alias("max_dispatch_hours"))
        .orderBy("seller_state"))


DISPATCH_LAG_BY_SELLER_STATE_SQL = f"""WITH {ORDERS_CTE},
p AS (SELECT DISTINCT order_id, seller_id FROM order_lines),
m AS (SELECT DISTINCT seller_id, seller_state FROM merchants),
d AS (SELECT DISTINCT m.seller_state, o.order_id,
             CAST(epoch(o.order_delivered_carrier_date) - epoch(o.order_approved_at) AS BIGINT) AS lag_s
      FROM p JOIN m USING (seller_id) JOIN o USING (order_id)
      WHERE o.order_approved_at IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL)
SELECT seller_state, count(*) AS orders,
       {rdiv('sum(lag_s)', '3600 * count(*)', 2, 'DECIMAL(12,2)')} AS avg_dispatch_hours,
       {rdiv('max(lag_s)', '3600', 2, 'DECIMAL(12,2)')} AS max_dispatch_hours
FROM d GROUP BY 1 ORDER BY 1"""


def november_seller_load(spark: SparkSession, source) -> DataFrame:
    """Per seller and year, November's orders against the seller's usual month, and the busiest day."""
    t = tables(spark, source)
    day = F.to_date("order_purchase_timestamp")
    days = (lines(t, "order_purchase_timestamp", line_columns=("seller_id",))
            .groupBy("seller_id", "order_id", day.alias("day")).agg(F.count(F.lit(1)))
            .groupBy("seller_id", "day").agg(F.count(F.lit(1)).alias("n")))
    november, year = F.month("day") == 11, F.year("day").alias("order_year")
    per_seller = (days.groupBy("seller_id", year)
                  .agg(F.sum(F.when(november, F.col("n"))).alias("november_orders"),
                       F.max(F.when(november, F.col("n"))).alias("peak_day_orders"),
                       F.coalesce(F.sum(F.when(~november, F.col("n"))), F.lit(0)).alias("others"))
                  .where("november_orders > 0"))
    # Months in which the marketplace sold at all: one row per year.
    months = (days.where(~november).select(year, F.month("day").alias("month")).distinct()
              .groupBy("order_year").agg(F.count(F.lit(1)).alias("months")))
    return (per_seller.join(months, "order_year", "left")
            .select("seller_id", "order_year", "november_orders", "peak_day_orders",
                    ratio("others", "months", 2).alias("usual_monthly_orders"),
                    ratio(F.col("november_orders") * F.col("months"), "others", 2).alias("load_ratio"))
            .orderBy("seller_id", "order_year"))


def seller_repeat_buyer_share(spark: SparkSession, source) -> DataFrame:
    """Per seller, the share of its buyers who ordered from it more than once."""
    t = tables(spark, source)
    orders = (lines(t, "customer_id", line_columns=("seller_id",))
              .groupBy("seller_id", "order_id", "customer_id").agg(F.count(F.lit(1))))
    accounts = t.dedup(t.shoppers.select("customer_id", "customer_unique_id"))
    return (orders.join(accounts, "customer_id")
            .groupBy("seller_id", "customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))
            .groupBy("seller_id").agg(F.count(F.lit(1)).alias("buyers"),
                                      F.count_if(F.col("orders") > 1).alias("repeat_buyers"))
            .withColumn("repeat_share_pct", percent("repeat_buyers", "buyers"))
            .orderBy("seller_id"))


def sla_repeat_offenders(spark: SparkSession, source, within_days: int = 14, min_orders: int = 50) -> DataFrame:
    """Sellers whose mean delivery days were above the standard in two or more months, with the longest run of these.

    Over sellers with dated lines in enough orders.  A month without such lines
    ends a run.  The windows are over a seller's months, as many as the calendar has.
    """
    t = tables(spark, source)
    month = F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp") - 1
    dated = dated_lines(t, line_columns=("seller_id",))
    own = Window.partitionBy("seller_id")
    months = (rollup_by_order(dated, ["seller_id", month.alias("month")], days="days")
              .withColumns({"seller_orders": F.sum("orders").over(own), "months": F.count(F.lit(1)).over(own)})
              .where((F.col("seller_orders") >= min_orders) & (F.col("days") > F.col("lines") * within_days)))
    # Consecutive months less their place among the breached ones have one start in common.
    start = F.col("month") - F.row_number().over(own.orderBy("month"))
    runs = (months.withColumn("start", start).groupBy("seller_id", "months", "start")
            .agg(F.count(F.lit(1)).alias("streak"), F.max("month").alias("last")))
    last = F.max("last")
    return (runs.groupBy("seller_id", "months")
            .agg(F.sum("streak").alias("breached_months"), F.max("streak").alias("longest_streak"),
                 F.format_string("%04d-%02d", F.floor(last / 12), last % 12 + 1).alias("last_breached_month"))
            .where("breached_months >= 2")
            .select("seller_id", "months", "breached_months", "longest_streak", "last_breached_month")
            .orderBy(F.desc("longest_streak"), F.desc("breached_months"), "seller_id"))


SLA_REPEAT_OFFENDERS_SQL = f"""WITH {_DATED_SQL},
s AS (SELECT seller_id FROM dl GROUP BY 1 HAVING count(DISTINCT order_id) >= 50),
m AS (SELECT seller_id, date_trunc('month', order_purchase_timestamp) AS m, sum(days) > 14 * count(*) AS breached
      FROM dl JOIN s USING (seller_id) GROUP BY 1, 2),
b AS (SELECT *, m - to_months(CAST(row_number() OVER (PARTITION BY seller_id ORDER BY m) AS INTEGER)) AS start
      FROM m WHERE breached),
r AS (SELECT seller_id, start, count(*) AS n, max(m) AS last FROM b GROUP BY 1, 2),
c AS (SELECT seller_id, count(*) AS months FROM m GROUP BY 1)
SELECT seller_id, any_value(months) AS months, CAST(sum(n) AS BIGINT) AS breached_months, max(n) AS longest_streak,
       strftime(max(last), '%Y-%m') AS last_breached_month
FROM r JOIN c USING (seller_id) GROUP BY 1 HAVING sum(n) >= 2 ORDER BY longest_streak DESC, breached_months DESC, 1"""
