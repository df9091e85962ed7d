"""Geographic reports: customer states, zip prefixes, seller-to-customer flows, distance.

A line's state is its order's account's ``customer_state``; seller state is
used only where a report says so.  There are a few dozen states, so the
whole-frame windows over per-state results stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, percent, ratio
from tallyhouse.functions.geo import haversine_km
from tallyhouse.functions.labels import DISTANCE_BANDS, UNFILLED_STATUSES, below_bands
from tallyhouse.functions.times import calendar_days, received_late, year_month
from tallyhouse.operators.cleaning import zip_centroids
from tallyhouse.operators.relations import (
    SELLER_VALUE_COLUMNS,
    dated_orders,
    delivered_orders,
    distinct_orders,
    distinct_shoppers,
    lines,
    rollup_by_order,
    state_lines,
)
from tallyhouse.operators.ranking import top_n
from tallyhouse.plans.oracle import ORDERS_CTE, STATE_CTE, cents, rdiv
from tallyhouse.sources.readers import tables


def _per_state(t) -> DataFrame:
    return rollup_by_order(state_lines(t), F.col("customer_state").alias("state"), revenue="value")


def top_states(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Highest-revenue customer states with orders and mean line value; no minimum."""
    t = tables(spark, source)
    s = _per_state(t).select("state", "orders", money("revenue").alias("revenue_brl"),
                             ratio("revenue", "lines", 2, num_scale=2).alias("avg_item_value"))
    return top_n(s, [F.desc("revenue_brl"), F.asc("state")], n)


TOP_STATES_SQL = f"""WITH {STATE_CTE},
s AS (SELECT customer_state AS state, count(DISTINCT order_id) AS orders, count(*) AS n,
             sum(value) AS revenue FROM sl GROUP BY 1)
SELECT state, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue_brl,
       {rdiv(cents('revenue'), '100 * n', 2, 'DECIMAL(20,2)')} AS avg_item_value
FROM s ORDER BY revenue DESC, state LIMIT 10"""


def bottom_states(spark: SparkSession, source, n: int = 10, min_orders: int = 100) -> DataFrame:
    """Lowest-revenue customer states among those with at least ``min_orders`` orders."""
    t = tables(spark, source)
    s = (_per_state(t).where(F.col("orders") >= min_orders)
         .select("state", "orders", money("revenue").alias("revenue_brl")))
    return top_n(s, [F.asc("revenue_brl"), F.asc("state")], n)


BOTTOM_STATES_SQL = f"""WITH {STATE_CTE},
s AS (SELECT customer_state AS state, count(DISTINCT order_id) AS orders, sum(value) AS revenue
      FROM sl GROUP BY 1)
SELECT state, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue_brl
FROM s WHERE orders >= 100 ORDER BY revenue, state LIMIT 10"""


def state_revenue_concentration(spark: SparkSession, source, top: int = 3,
                                bottom: int = 10) -> DataFrame:
    """Revenue share of the top and bottom states, ranked over all states; one row."""
    t = tables(spark, source)
    s = (state_lines(t).groupBy(F.col("customer_state").alias("state"))
         .agg(F.sum("value").alias("revenue")))
    high = Window.orderBy(F.desc("revenue"), F.asc("state"))
    low = Window.orderBy(F.asc("revenue"), F.asc("state"))
    ranked = s.withColumn("hi", F.row_number().over(high)).withColumn("lo", F.row_number().over(low))
    agg = ranked.agg(F.sum(F.when(F.col("hi") <= top, F.col("revenue"))).alias("top_rev"),
                     F.sum(F.when(F.col("lo") <= bottom, F.col("revenue"))).alias("bottom_rev"),
                     F.sum("revenue").alias("all_rev"))
    return agg.select(
        percent("top_rev", "all_rev", num_scale=2, den_scale=2).alias("top_share_pct"),
        percent("bottom_rev", "all_rev", num_scale=2, den_scale=2).alias("bottom_share_pct"))


STATE_REVENUE_CONCENTRATION_SQL = f"""WITH {STATE_CTE},
s AS (SELECT customer_state AS state, sum(value) AS revenue FROM sl GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, state) AS hi,
             row_number() OVER (ORDER BY revenue, state) AS lo FROM s),
a AS (SELECT sum(revenue) FILTER (WHERE hi <= 3) AS top_rev,
             sum(revenue) FILTER (WHERE lo <= 10) AS bottom_rev, sum(revenue) AS all_rev FROM r)
SELECT {rdiv(f"100 * {cents('top_rev')}", cents('all_rev'), 2, 'DECIMAL(10,2)')} AS top_share_pct,
       {rdiv(f"100 * {cents('bottom_rev')}", cents('all_rev'), 2, 'DECIMAL(10,2)')} AS bottom_share_pct
FROM a"""


def state_monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Delivered orders and revenue per customer state and purchase month."""
    t = tables(spark, source)
    per = rollup_by_order(state_lines(t, "order_purchase_timestamp"),
                          [F.col("customer_state").alias("state"),
                           year_month("order_purchase_timestamp").alias("year_month")],
                          revenue="value")
    return (per.select("state", "year_month", "orders", money("revenue").alias("revenue_brl"))
            .orderBy("state", "year_month"))


STATE_MONTHLY_REVENUE_SQL = f"""WITH {STATE_CTE}
SELECT customer_state AS state, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       count(DISTINCT order_id) AS orders, CAST(sum(value) AS DECIMAL(20,2)) AS revenue_brl
FROM sl GROUP BY 1, 2 ORDER BY 1, 2"""


def _judged_orders_by_state(t) -> DataFrame:
    accounts = distinct_shoppers(t, "customer_state")
    return dated_orders(t, "customer_id", "order_estimated_delivery_date").join(accounts, "customer_id")


def late_delivery_rate_by_state(spark: SparkSession, source) -> DataFrame:
    """Share of judged delivered orders received after their estimated date, per state."""
    t = tables(spark, source)
    judged = _judged_orders_by_state(t).where(F.col("order_estimated_delivery_date").isNotNull())
    late = received_late()
    return (judged.groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("judged_orders"), F.count_if(late).alias("late_orders"))
            .withColumn("late_pct", percent("late_orders", "judged_orders"))
            .orderBy("state"))


_JUDGED_SQL = ORDERS_CTE + """,
acc AS (SELECT DISTINCT * FROM shoppers),
j AS (SELECT o.*, acc.customer_state,
             date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                       CAST(o.order_delivered_customer_date AS DATE)) AS days
      FROM o JOIN acc USING (customer_id)
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL)"""

LATE_DELIVERY_RATE_BY_STATE_SQL = f"""WITH {_JUDGED_SQL},
s AS (SELECT customer_state AS state, count(*) AS judged_orders,
             count(*) FILTER (WHERE CAST(order_delivered_customer_date AS DATE)
                                    > CAST(order_estimated_delivery_date AS DATE)) AS late_orders
      FROM j WHERE order_estimated_delivery_date IS NOT NULL GROUP BY 1)
SELECT state, judged_orders, late_orders,
       {rdiv('100 * late_orders', 'judged_orders', 2, 'DECIMAL(10,2)')} AS late_pct
FROM s ORDER BY state"""


def state_delivery_days(spark: SparkSession, source) -> DataFrame:
    """Mean and largest delivery days per customer state over dated delivered orders."""
    t = tables(spark, source)
    return (_judged_orders_by_state(t).groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("days").alias("s"),
                 F.max("days").alias("max_delivery_days"))
            .select("state", "orders", ratio("s", "orders", 1, out=(10, 1)).alias("avg_delivery_days"),
                    "max_delivery_days")
            .orderBy("state"))


STATE_DELIVERY_DAYS_SQL = f"""WITH {_JUDGED_SQL}
SELECT customer_state AS state, count(*) AS orders,
       {rdiv('sum(days)', 'count(*)', 1, 'DECIMAL(10,1)')} AS avg_delivery_days,
       CAST(max(days) AS INTEGER) AS max_delivery_days
FROM j GROUP BY 1 ORDER BY 1"""


def approx_delivery_days_quantiles(spark: SparkSession, source,
                                   accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of delivery days per state, within a small rank error.

    ``percentile_approx`` keeps a mergeable quantile summary per state, so a
    state's orders are never gathered in one place; with ``accuracy`` 10000
    the rank error is at most 1/10000 of the state's orders.
    """
    t = tables(spark, source)
    return (_judged_orders_by_state(t).groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"))
            .select("state", "orders", F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"))
            .orderBy("state"))


def seller_state_flow(spark: SparkSession, source) -> DataFrame:
    """Delivered revenue and orders from each seller state to each customer state."""
    t = tables(spark, source)
    sellers = t.dedup(t.merchants.select("seller_id", "seller_state"))
    per = rollup_by_order(state_lines(t, line_columns=SELLER_VALUE_COLUMNS).join(sellers, "seller_id"),
                          ["seller_state", "customer_state"], revenue="value")
    return (per.select("seller_state", "customer_state", "orders",
                       money("revenue").alias("revenue_brl"))
            .orderBy("seller_state", "customer_state"))


SELLER_STATE_FLOW_SQL = f"""WITH {STATE_CTE}
SELECT m.seller_state, sl.customer_state, count(DISTINCT sl.order_id) AS orders,
       CAST(sum(sl.value) AS DECIMAL(20,2)) AS revenue_brl
FROM sl JOIN merchants m USING (seller_id) GROUP BY 1, 2 ORDER BY 1, 2"""


def _line_distances(t, *order_columns: str, line_columns=("seller_id",)) -> DataFrame:
    """Lines with the great-circle distance between customer and seller zip centroids.

    Zip prefixes are five-digit numbers, so the centroid table has at most
    100,000 rows however many samples there are; it is broadcast, which also
    keeps a busy seller's prefix from piling its lines onto one join task.
    """
    centroids = zip_centroids(t.geo_samples).select("zip_code_prefix", "lat", "lng")
    sellers = t.dedup(t.merchants.select("seller_id", "seller_zip_code_prefix"))
    base = (state_lines(t, *order_columns, shopper_columns=("customer_zip_code_prefix",),
                        line_columns=line_columns)
            .join(sellers, "seller_id"))
    cust = centroids.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
                            F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    sell = centroids.select(F.col("zip_code_prefix").alias("seller_zip_code_prefix"),
                            F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    return (base.join(cust, "customer_zip_code_prefix").join(sell, "seller_zip_code_prefix")
            .where(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull()
                   & F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull())
            .withColumn("distance_km", haversine_km(F.col("c_lat"), F.col("c_lng"),
                                                    F.col("s_lat"), F.col("s_lng"))))


def customer_seller_distance(spark: SparkSession, source) -> DataFrame:
    """Great-circle km between customer and seller zip-prefix centroids, per delivered line."""
    t = tables(spark, source)
    return _line_distances(t).select("order_id", "order_item_id", "seller_id", "distance_km")


def delivery_days_by_distance_band(spark: SparkSession, source) -> DataFrame:
    """Mean delivery days of dated delivered lines by customer-to-seller distance band."""
    t = tables(spark, source)
    d = (_line_distances(t, "order_purchase_timestamp", "order_delivered_customer_date")
         .where(F.col("order_delivered_customer_date").isNotNull())
         .withColumn("days", calendar_days("order_purchase_timestamp",
                                           "order_delivered_customer_date")))
    per = rollup_by_order(d, below_bands(F.col("distance_km"), DISTANCE_BANDS)
                          .alias("distance_band"), days="days")
    return (per.select("distance_band", "lines", "orders",
                       ratio("days", "lines", 1, out=(10, 1)).alias("avg_delivery_days"))
            .orderBy("distance_band"))


def zip_prefix_revenue_map(spark: SparkSession, source) -> DataFrame:
    """Delivered revenue per customer zip prefix with the prefix's mean coordinates."""
    t = tables(spark, source)
    per_zip = (rollup_by_order(state_lines(t, shopper_columns=("customer_zip_code_prefix",)),
                               F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
                               revenue="value")
               .select("zip_code_prefix", "orders", money("revenue").alias("revenue_brl")))
    centroids = zip_centroids(t.geo_samples).select("zip_code_prefix", "lat", "lng")
    return per_zip.join(centroids, "zip_code_prefix", "left").orderBy("zip_code_prefix")


_CENTROIDS_SQL = f"""z AS (
  SELECT geolocation_zip_code_prefix AS zip,
         {rdiv('sum(geolocation_lat * 1000000)', 'count(geolocation_lat) * 1000000', 6, 'DECIMAL(10,6)')}
           AS lat,
         {rdiv('sum(geolocation_lng * 1000000)', 'count(geolocation_lng) * 1000000', 6, 'DECIMAL(10,6)')}
           AS lng,
         count(*) AS samples
  FROM geo_samples WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1)"""

ZIP_CENTROIDS_SQL = f"""WITH {_CENTROIDS_SQL}
SELECT CAST(zip AS INTEGER) AS zip_code_prefix, lat, lng, samples FROM z ORDER BY 1"""

ZIP_PREFIX_REVENUE_MAP_SQL = f"""WITH {STATE_CTE}, {_CENTROIDS_SQL},
r AS (SELECT customer_zip_code_prefix AS zip_code_prefix, count(DISTINCT order_id) AS orders,
             CAST(sum(value) AS DECIMAL(20,2)) AS revenue_brl FROM sl GROUP BY 1)
SELECT CAST(r.zip_code_prefix AS INTEGER) AS zip_code_prefix, r.orders, r.revenue_brl, z.lat, z.lng
FROM r LEFT JOIN z ON z.zip = r.zip_code_prefix ORDER BY 1"""

_DISTANCE_SQL = f"""{STATE_CTE}, {_CENTROIDS_SQL},
m AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM merchants),
d AS (
  SELECT sl.order_id, sl.order_item_id, sl.seller_id, sl.order_purchase_timestamp,
         sl.order_delivered_customer_date, sl.price, sl.freight_value,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin((radians(CAST(zs.lat AS DOUBLE)) - radians(CAST(zc.lat AS DOUBLE))) / 2), 2)
           + cos(radians(CAST(zc.lat AS DOUBLE))) * cos(radians(CAST(zs.lat AS DOUBLE)))
             * pow(sin((radians(CAST(zs.lng AS DOUBLE)) - radians(CAST(zc.lng AS DOUBLE))) / 2), 2))))
           AS distance_km
  FROM sl JOIN m USING (seller_id)
  JOIN z zc ON zc.zip = sl.customer_zip_code_prefix
  JOIN z zs ON zs.zip = m.seller_zip_code_prefix)"""

CUSTOMER_SELLER_DISTANCE_SQL = f"""WITH {_DISTANCE_SQL}
SELECT order_id, order_item_id, seller_id, distance_km FROM d"""

DELIVERY_DAYS_BY_DISTANCE_BAND_SQL = f"""WITH {_DISTANCE_SQL},
b AS (SELECT CASE WHEN distance_km < 100 THEN '0-99 km' WHEN distance_km < 500 THEN '100-499 km'
                  WHEN distance_km < 1000 THEN '500-999 km' ELSE '1000+ km' END AS distance_band,
             order_id,
             date_diff('day', CAST(order_purchase_timestamp AS DATE),
                       CAST(order_delivered_customer_date AS DATE)) AS days
      FROM d WHERE order_delivered_customer_date IS NOT NULL)
SELECT distance_band, count(*) AS lines, count(DISTINCT order_id) AS orders,
       {rdiv('sum(days)', 'count(*)', 1, 'DECIMAL(10,1)')} AS avg_delivery_days
FROM b GROUP BY 1 ORDER BY 1"""


def state_freight_burden(spark: SparkSession, source) -> DataFrame:
    """Per customer state: delivered lines, mean price and freight, and freight as a percent of price.

    Every state is listed, most burdened first, so remote regions where
    shipping weighs most on the buyer stand out for freight negotiation.
    """
    t = tables(spark, source)
    s = (state_lines(t).groupBy(F.col("customer_state").alias("state"))
         .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("sp"),
              F.sum("freight_value").alias("sf"))
         .select("state", "items",
                 ratio("sp", "items", 2, num_scale=2).alias("avg_price"),
                 ratio("sf", "items", 2, num_scale=2).alias("avg_freight"),
                 percent("sf", "sp", num_scale=2, den_scale=2, out=(20, 2))
                 .alias("freight_pct_of_price")))
    return s.orderBy(F.desc_nulls_last("freight_pct_of_price"), F.asc("state"))


STATE_FREIGHT_BURDEN_SQL = f"""WITH {STATE_CTE},
c AS (SELECT customer_state AS state, count(*) AS items, sum(price) AS sp, sum(freight_value) AS sf
      FROM sl GROUP BY 1)
SELECT state, items,
       {rdiv(cents('sp'), '100 * items', 2, 'DECIMAL(20,2)')} AS avg_price,
       {rdiv(cents('sf'), '100 * items', 2, 'DECIMAL(20,2)')} AS avg_freight,
       {rdiv(f"100 * {cents('sf')}", cents('sp'), 2, 'DECIMAL(20,2)')} AS freight_pct_of_price
FROM c ORDER BY freight_pct_of_price DESC NULLS LAST, state"""


def freight_by_distance_band(spark: SparkSession, source) -> DataFrame:
    """Mean freight per delivered line and freight as a percent of price, by distance band.

    Distance is the great-circle km between the customer's and the seller's
    zip-prefix centroids; lines whose either prefix has no coordinates drop
    out.  Shows how shipping charges grow with distance, for pricing freight.
    """
    t = tables(spark, source)
    d = _line_distances(t, line_columns=("seller_id", "price", "freight_value"))
    return (d.groupBy(below_bands(F.col("distance_km"), DISTANCE_BANDS).alias("distance_band"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("sp"),
                 F.sum("freight_value").alias("sf"))
            .select("distance_band", "lines",
                    ratio("sf", "lines", 2, num_scale=2).alias("avg_freight"),
                    percent("sf", "sp", num_scale=2, den_scale=2, out=(20, 2))
                    .alias("freight_pct_of_price"))
            .orderBy("distance_band"))


FREIGHT_BY_DISTANCE_BAND_SQL = f"""WITH {_DISTANCE_SQL},
b AS (SELECT CASE WHEN distance_km < 100 THEN '0-99 km' WHEN distance_km < 500 THEN '100-499 km'
                  WHEN distance_km < 1000 THEN '500-999 km' ELSE '1000+ km' END AS distance_band,
             price, freight_value
      FROM d),
g AS (SELECT distance_band, count(*) AS lines, sum(price) AS sp, sum(freight_value) AS sf
      FROM b GROUP BY 1)
SELECT distance_band, lines,
       {rdiv(cents('sf'), '100 * lines', 2, 'DECIMAL(20,2)')} AS avg_freight,
       {rdiv(f"100 * {cents('sf')}", cents('sp'), 2, 'DECIMAL(20,2)')} AS freight_pct_of_price
FROM g ORDER BY 1"""


def state_cancellation_rate(spark: SparkSession, source) -> DataFrame:
    """Per customer state: orders of any status and the share that end canceled or unavailable.

    Orders whose account is unknown drop out.  Every state is listed, worst
    first, to show where fulfilment fails by region.
    """
    t = tables(spark, source)
    orders = distinct_orders(t, "customer_id", "order_status").join(
        distinct_shoppers(t, "customer_state"), "customer_id")
    unfilled = F.col("order_status").isin(*UNFILLED_STATUSES)
    return (orders.groupBy(F.col("customer_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(unfilled).alias("unfilled_orders"))
            .withColumn("unfilled_pct", percent("unfilled_orders", "orders"))
            .orderBy(F.desc_nulls_last("unfilled_pct"), F.asc("state")))


STATE_CANCELLATION_RATE_SQL = f"""WITH {ORDERS_CTE},
acc AS (SELECT DISTINCT customer_id, customer_state FROM shoppers),
s AS (SELECT acc.customer_state AS state, count(*) AS orders,
             count(*) FILTER (WHERE o.order_status IN ('canceled', 'unavailable')) AS unfilled_orders
      FROM o JOIN acc USING (customer_id) GROUP BY 1)
SELECT state, orders, unfilled_orders,
       {rdiv('100 * unfilled_orders', 'orders', 2, 'DECIMAL(10,2)')} AS unfilled_pct
FROM s ORDER BY unfilled_pct DESC NULLS LAST, state"""
