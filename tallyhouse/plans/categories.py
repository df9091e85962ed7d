"""Product category reports: rankings, freight burden, monthly mix, products.

The category lookup is a short list of names, which Spark broadcasts by its measured size.
Product lookups grow with the catalogue and are joined by the planner's
choice (adaptive execution broadcasts them only when their measured size is
small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, percent, ratio
from tallyhouse.functions.labels import WEIGHT_BANDS, below_bands
from tallyhouse.functions.times import received_late, year_month
from tallyhouse.operators.relations import (
    category_lines,
    distinct_shoppers,
    lines,
    rollup_by_order,
)
from tallyhouse.operators.ranking import top_n
from tallyhouse.plans.oracle import CATEGORY_CTE, LINES_CTE, cents, rdiv
from tallyhouse.sources.readers import tables


def _per_category(t) -> DataFrame:
    return rollup_by_order(category_lines(t), "category", revenue="value")


def top_categories(spark: SparkSession, source, n: int = 10, min_orders: int = 50) -> DataFrame:
    """Highest-revenue categories with at least ``min_orders`` orders, with mean line value."""
    t = tables(spark, source)
    c = (_per_category(t).where(F.col("orders") >= min_orders)
         .select("category", "orders", money("revenue").alias("revenue_brl"),
                 ratio("revenue", "lines", 2, num_scale=2).alias("avg_item_value")))
    return top_n(c, [F.desc("revenue_brl"), F.asc("category")], n)


TOP_CATEGORIES_SQL = f"""WITH {CATEGORY_CTE},
c AS (SELECT category, count(DISTINCT order_id) AS orders, count(*) AS n, sum(value) AS revenue
      FROM cl GROUP BY 1)
SELECT category, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue_brl,
       {rdiv(cents('revenue'), '100 * n', 2, 'DECIMAL(20,2)')} AS avg_item_value
FROM c WHERE orders >= 50 ORDER BY revenue DESC, category LIMIT 10"""


def bottom_categories(spark: SparkSession, source, n: int = 10, min_orders: int = 50) -> DataFrame:
    """Lowest-revenue categories with at least ``min_orders`` orders, lowest first."""
    t = tables(spark, source)
    c = (_per_category(t).where(F.col("orders") >= min_orders)
         .select("category", "orders", money("revenue").alias("revenue_brl")))
    return top_n(c, [F.asc("revenue_brl"), F.asc("category")], n)


BOTTOM_CATEGORIES_SQL = f"""WITH {CATEGORY_CTE},
c AS (SELECT category, count(DISTINCT order_id) AS orders, sum(value) AS revenue FROM cl GROUP BY 1)
SELECT category, orders, CAST(revenue AS DECIMAL(20,2)) AS revenue_brl
FROM c WHERE orders >= 50 ORDER BY revenue, category LIMIT 10"""


def category_freight_burden(spark: SparkSession, source, n: int = 15,
                            min_items: int = 100) -> DataFrame:
    """Categories where freight weighs most against price, among those with enough lines."""
    t = tables(spark, source)
    c = (category_lines(t).groupBy("category")
         .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("sp"),
              F.sum("freight_value").alias("sf"))
         .where(F.col("items") >= min_items)
         .select("category",
                 ratio("sp", "items", 2, num_scale=2).alias("avg_price"),
                 ratio("sf", "items", 2, num_scale=2).alias("avg_freight"),
                 percent("sf", "sp", num_scale=2, den_scale=2, out=(20, 2))
                 .alias("freight_pct_of_price")))
    return top_n(c, [F.desc_nulls_last("freight_pct_of_price"), F.asc("category")], n)


CATEGORY_FREIGHT_BURDEN_SQL = f"""WITH {CATEGORY_CTE},
c AS (SELECT category, count(*) AS items, sum(price) AS sp, sum(freight_value) AS sf
      FROM cl GROUP BY 1 HAVING count(*) >= 100),
r AS (SELECT category,
             {rdiv(cents('sp'), '100 * items', 2, 'DECIMAL(20,2)')} AS avg_price,
             {rdiv(cents('sf'), '100 * items', 2, 'DECIMAL(20,2)')} AS avg_freight,
             {rdiv(f"100 * {cents('sf')}", cents('sp'), 2, 'DECIMAL(20,2)')} AS freight_pct_of_price
      FROM c)
SELECT * FROM r ORDER BY freight_pct_of_price DESC NULLS LAST, category LIMIT 15"""


def category_monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Delivered orders and revenue per category and purchase month."""
    t = tables(spark, source)
    per = rollup_by_order(category_lines(t, "order_purchase_timestamp"),
                          ["category", year_month("order_purchase_timestamp").alias("year_month")],
                          revenue="value")
    return (per.select("category", "year_month", "orders", money("revenue").alias("revenue_brl"))
            .orderBy("category", "year_month"))


CATEGORY_MONTHLY_REVENUE_SQL = f"""WITH {CATEGORY_CTE}
SELECT category, strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       count(DISTINCT order_id) AS orders, CAST(sum(value) AS DECIMAL(20,2)) AS revenue_brl
FROM cl GROUP BY 1, 2 ORDER BY 1, 2"""


def top_products(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Highest-revenue products over delivered lines, with their category."""
    t = tables(spark, source)
    p = (rollup_by_order(category_lines(t), ["product_id", "category"], revenue="value")
         .select("product_id", "category", "orders", "lines", money("revenue").alias("revenue_brl")))
    return top_n(p, [F.desc("revenue_brl"), F.asc("product_id")], n)


TOP_PRODUCTS_SQL = f"""WITH {CATEGORY_CTE}
SELECT product_id, category, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(value) AS DECIMAL(20,2)) AS revenue_brl
FROM cl GROUP BY 1, 2 ORDER BY revenue_brl DESC, product_id LIMIT 10"""


def untranslated_categories(spark: SparkSession, source) -> DataFrame:
    """Category keys with no English name, and products with no category, with their sales."""
    t = tables(spark, source)
    names = t.category_names.select("product_category_name").distinct()
    untranslated = (t.products.select("product_id", "product_category_name")
                    .join(names, "product_category_name", "left_anti"))
    per_product = (lines(t, line_columns=("product_id", "price", "freight_value"))
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("v")))
    return (untranslated.join(per_product, "product_id", "left")
            .groupBy(F.col("product_category_name").alias("category_key"))
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"),
                 money(F.coalesce(F.sum("v"), F.lit(0))).alias("revenue_brl"))
            .orderBy(F.asc_nulls_first("category_key")))


UNTRANSLATED_CATEGORIES_SQL = f"""WITH {LINES_CTE},
u AS (SELECT p.product_id, p.product_category_name FROM products p
      WHERE p.product_category_name IS NULL
         OR p.product_category_name NOT IN (SELECT product_category_name FROM category_names)),
pl AS (SELECT product_id, count(*) AS n, sum(value) AS v FROM l GROUP BY 1)
SELECT u.product_category_name AS category_key, count(*) AS products,
       CAST(coalesce(sum(pl.n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(pl.v), 0) AS DECIMAL(20,2)) AS revenue_brl
FROM u LEFT JOIN pl USING (product_id) GROUP BY 1 ORDER BY 1 NULLS FIRST"""


def freight_by_weight_band(spark: SparkSession, source) -> DataFrame:
    """Mean freight and freight as a percent of price, by product weight band."""
    t = tables(spark, source)
    weights = t.products.select("product_id", "product_weight_g")
    return (lines(t, line_columns=("product_id", "price", "freight_value"))
            .join(weights, "product_id")
            .groupBy(below_bands(F.col("product_weight_g"), WEIGHT_BANDS, "unknown")
                     .alias("weight_band"))
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("sp"),
                 F.sum("freight_value").alias("sf"))
            .select("weight_band", "lines",
                    ratio("sf", "lines", 2, num_scale=2).alias("avg_freight"),
                    percent("sf", "sp", num_scale=2, den_scale=2, out=(20, 2))
                    .alias("freight_pct_of_price"))
            .orderBy("weight_band"))


FREIGHT_BY_WEIGHT_BAND_SQL = f"""WITH {LINES_CTE},
b AS (SELECT CASE WHEN p.product_weight_g IS NULL THEN 'unknown'
                  WHEN p.product_weight_g < 500 THEN '0-499 g'
                  WHEN p.product_weight_g < 2000 THEN '500-1999 g'
                  WHEN p.product_weight_g < 10000 THEN '2000-9999 g'
                  ELSE '10000+ g' END AS weight_band, l.price, l.freight_value
      FROM l JOIN products p USING (product_id))
SELECT weight_band, count(*) AS lines,
       {rdiv(cents('sum(freight_value)'), '100 * count(*)', 2, 'DECIMAL(20,2)')} AS avg_freight,
       {rdiv(f"100 * {cents('sum(freight_value)')}", cents('sum(price)'), 2, 'DECIMAL(20,2)')}
         AS freight_pct_of_price
FROM b GROUP BY 1 ORDER BY 1"""


def freight_loss_estimate(spark: SparkSession, source, recovered_share_pct: int = 10) -> DataFrame:
    """How much freight the marketplace ships per category, and what a cut would save.

    Freight charged on delivered lines is treated as the shipping cost passed
    through to carriers, so freight beyond a category's typical share of price
    is the "hidden" margin loss.  Per category: lines, price and freight
    totals, freight as a percent of price, the freight above the all-category
    freight-to-price ratio (``excess_freight_brl``, never negative) and the
    saving from cutting that category's freight by ``recovered_share_pct``
    percent.  Sorted by excess freight, largest first.
    """
    t = tables(spark, source)
    per_cat = (category_lines(t).groupBy("category")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("sp"),
                    F.sum("freight_value").alias("sf")))
    # One row per category (a few dozen): the whole-frame window adds the
    # marketplace-wide totals to each of them.
    everything = Window.partitionBy()
    with_all = (per_cat.withColumn("all_p", F.sum("sp").over(everything))
                .withColumn("all_f", F.sum("sf").over(everything)))
    expected = F.try_divide(F.col("sp").cast("decimal(24,2)") * F.col("all_f"),
                            F.col("all_p").cast("decimal(20,2)"))
    return (with_all.select(
        "category", "lines",
        money("sp").alias("price_brl"),
        money("sf").alias("freight_brl"),
        percent("sf", "sp", num_scale=2, den_scale=2, out=(20, 2)).alias("freight_pct_of_price"),
        money(F.round(F.greatest(F.col("sf") - expected, F.lit(0)), 2)).alias("excess_freight_brl"),
        money(F.round(F.col("sf") * F.lit(recovered_share_pct) / F.lit(100), 2))
        .alias("saving_brl"))
        .orderBy(F.desc("excess_freight_brl"), "category"))


def category_review_scores(spark: SparkSession, source) -> DataFrame:
    """Mean review score and delivered orders per category, over line and review pairs."""
    t = tables(spark, source)
    reviews = t.dedup(t.order_reviews.select("order_id", "review_id", "review_score"))
    pairs = category_lines(t, line_columns=()).join(reviews, "order_id")
    return (pairs.groupBy("category")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("review_id").alias("reviews"),
                 F.sum("review_score").alias("s"), F.count(F.lit(1)).alias("n"))
            .select("category", "orders", "reviews",
                    ratio("s", "n", 2, out=(10, 2)).alias("avg_review_score"))
            .orderBy("category"))


CATEGORY_REVIEW_SCORES_SQL = f"""WITH {CATEGORY_CTE},
r AS (SELECT DISTINCT * FROM order_reviews),
p AS (SELECT cl.category, cl.order_id, r.review_id, r.review_score FROM cl JOIN r USING (order_id))
SELECT category, count(DISTINCT order_id) AS orders, count(DISTINCT review_id) AS reviews,
       {rdiv('sum(review_score)', 'count(*)', 2, 'DECIMAL(10,2)')} AS avg_review_score
FROM p GROUP BY 1 ORDER BY 1"""


def category_late_delivery_rate(spark: SparkSession, source) -> DataFrame:
    """Per category: judged delivered orders and the share received after their estimated date.

    An order is judged when it has a receipt time and an estimated date, and
    counts once for each category it has a line in.  Lines are first reduced
    per (category, order), so a category holding most of the lines is
    combined map-side.  Every category is listed, worst first.
    """
    t = tables(spark, source)
    judged = (category_lines(t, "order_delivered_customer_date", "order_estimated_delivery_date",
                             line_columns=())
              .where(F.col("order_delivered_customer_date").isNotNull()
                     & F.col("order_estimated_delivery_date").isNotNull()))
    late = received_late()
    per_order = judged.groupBy("category", "order_id").agg(F.max(late).alias("late"))
    return (per_order.groupBy("category")
            .agg(F.count(F.lit(1)).alias("judged_orders"), F.count_if("late").alias("late_orders"))
            .withColumn("late_pct", percent("late_orders", "judged_orders"))
            .orderBy(F.desc_nulls_last("late_pct"), F.asc("category")))


CATEGORY_LATE_DELIVERY_RATE_SQL = f"""WITH {CATEGORY_CTE},
co AS (SELECT category, order_id,
              bool_or(CAST(order_delivered_customer_date AS DATE)
                      > CAST(order_estimated_delivery_date AS DATE)) AS late
       FROM cl WHERE order_delivered_customer_date IS NOT NULL
         AND order_estimated_delivery_date IS NOT NULL GROUP BY 1, 2),
c AS (SELECT category, count(*) AS judged_orders, count(*) FILTER (WHERE late) AS late_orders
      FROM co GROUP BY 1)
SELECT category, judged_orders, late_orders,
       {rdiv('100 * late_orders', 'judged_orders', 2, 'DECIMAL(10,2)')} AS late_pct
FROM c ORDER BY late_pct DESC NULLS LAST, category"""


def category_installment_profile(spark: SparkSession, source) -> DataFrame:
    """Per category: payments of delivered orders with a line in it, card share and card installments.

    An order's payment transactions count once for each category the order
    has a line in.  ``card_pct`` is the share of those transactions paid by
    credit card and ``avg_card_installments`` the mean installments of the
    card payments, showing which categories buyers finance.
    """
    t = tables(spark, source)
    pairs = category_lines(t, line_columns=()).select("category", "order_id").distinct()
    payments = t.dedup(t.order_payments.select("order_id", "payment_sequential", "payment_type",
                                               "payment_installments"))
    card = F.col("payment_type") == "credit_card"
    return (pairs.join(payments, "order_id").groupBy("category")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(card).alias("card_transactions"),
                 F.sum(F.when(card, F.col("payment_installments"))).alias("s"))
            .select("category", "transactions", "card_transactions",
                    percent("card_transactions", "transactions").alias("card_pct"),
                    ratio("s", "card_transactions", 2, out=(10, 2)).alias("avg_card_installments"))
            .orderBy("category"))


CATEGORY_INSTALLMENT_PROFILE_SQL = f"""WITH {CATEGORY_CTE},
co AS (SELECT DISTINCT category, order_id FROM cl),
p AS (SELECT DISTINCT * FROM order_payments),
g AS (SELECT co.category, count(*) AS transactions,
             count(*) FILTER (WHERE p.payment_type = 'credit_card') AS card_transactions,
             sum(p.payment_installments) FILTER (WHERE p.payment_type = 'credit_card') AS s
      FROM co JOIN p USING (order_id) GROUP BY 1)
SELECT category, transactions, card_transactions,
       {rdiv('100 * card_transactions', 'transactions', 2, 'DECIMAL(10,2)')} AS card_pct,
       {rdiv('s', 'card_transactions', 2, 'DECIMAL(10,2)')} AS avg_card_installments
FROM g ORDER BY category"""


def category_repeat_purchase_rate(spark: SparkSession, source) -> DataFrame:
    """Per category: buyers with a delivered order in it, and those who ordered in it again.

    A buyer is a person (``customer_unique_id``) behind an order's account;
    a repeat buyer of a category has two or more distinct delivered orders
    with a line in it.  Rows are reduced per (category, buyer) first, so a
    buyer with very many orders is combined map-side.  Every category is
    listed, highest repeat share first.
    """
    t = tables(spark, source)
    buyers = distinct_shoppers(t, "customer_unique_id")
    per_buyer = (category_lines(t, "customer_id", line_columns=()).join(buyers, "customer_id")
                 .select("category", "customer_unique_id", "order_id").distinct()
                 .groupBy("category", "customer_unique_id").agg(F.count(F.lit(1)).alias("n")))
    return (per_buyer.groupBy("category")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_pct", percent("repeat_buyers", "buyers"))
            .orderBy(F.desc_nulls_last("repeat_pct"), F.asc("category")))


CATEGORY_REPEAT_PURCHASE_RATE_SQL = f"""WITH {CATEGORY_CTE},
acc AS (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers),
b AS (SELECT cl.category, acc.customer_unique_id, count(DISTINCT cl.order_id) AS n
      FROM cl JOIN acc USING (customer_id) GROUP BY 1, 2),
c AS (SELECT category, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers
      FROM b GROUP BY 1)
SELECT category, buyers, repeat_buyers,
       {rdiv('100 * repeat_buyers', 'buyers', 2, 'DECIMAL(10,2)')} AS repeat_pct
FROM c ORDER BY repeat_pct DESC NULLS LAST, category"""
