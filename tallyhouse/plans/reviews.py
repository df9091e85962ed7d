"""Review reports: the scores, what moves with them, and the words behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import line_value, pearson, percent, ratio
from tallyhouse.functions.times import calendar_days
from tallyhouse.operators.cleaning import dedup_latest_review
from tallyhouse.operators.relations import dated_orders
from tallyhouse.plans.oracle import LINES_CTE, rdiv
from tallyhouse.plans.sellers import _LATEST_REVIEW_SQL
from tallyhouse.sources.readers import tables


def review_score_distribution(spark: SparkSession, source) -> DataFrame:
    """Count and share of review scores over each order's latest review."""
    t = tables(spark, source)
    # Five scores at most: the whole-frame window is over five rows.
    everything = Window.partitionBy()
    return (dedup_latest_review(t.order_reviews, "review_score").groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"))
            .withColumn("pct_of_reviews", percent("reviews", F.sum("reviews").over(everything)))
            .orderBy("review_score"))


REVIEW_SCORE_DISTRIBUTION_SQL = f"""WITH {_LATEST_REVIEW_SQL}
SELECT review_score, count(*) AS reviews,
       {rdiv('100 * count(*)', 'sum(count(*)) OVER ()', 2, 'DECIMAL(10,2)')} AS pct_of_reviews
FROM r GROUP BY 1 ORDER BY 1"""


def review_engagement_by_score(spark: SparkSession, source) -> DataFrame:
    """Per review score: how often buyers write a comment, and how fast reviews are answered.

    Over each order's latest review.  A comment counts when its message holds
    more than spaces; the answer time is the wall-clock hours from the review's
    creation to its answer, over reviews that carry both times.  Low scores
    that draw long comments and slow answers point at where service effort
    pays most.
    """
    t = tables(spark, source)
    commented = F.col("commented")
    # Only whether there is a comment is carried, not its text.
    r = dedup_latest_review(
        t.order_reviews.withColumn("commented", F.length(F.trim("review_comment_message")) > 0),
        "review_score", "review_creation_date", "review_answer_timestamp", "commented")
    timed = F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    secs = F.expr("timestampdiff(SECOND, review_creation_date, review_answer_timestamp)")
    return (r.groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(commented).alias("commented_reviews"),
                 F.count_if(timed).alias("answered_reviews"),
                 F.sum(F.when(timed, secs)).alias("s"))
            .select("review_score", "reviews", "commented_reviews",
                    percent("commented_reviews", "reviews").alias("commented_pct"),
                    "answered_reviews",
                    ratio("s", F.col("answered_reviews") * 3600, 2, out=(12, 2)).alias("avg_answer_hours"))
            .orderBy("review_score"))


REVIEW_ENGAGEMENT_BY_SCORE_SQL = f"""WITH {_LATEST_REVIEW_SQL},
g AS (SELECT review_score, count(*) AS reviews,
             count(*) FILTER (WHERE length(trim(review_comment_message, ' ')) > 0) AS commented_reviews,
             count(*) FILTER (WHERE review_creation_date IS NOT NULL
                                AND review_answer_timestamp IS NOT NULL) AS answered_reviews,
             sum(CAST(epoch(review_answer_timestamp) - epoch(review_creation_date) AS BIGINT)) AS s
      FROM r GROUP BY 1)
SELECT review_score, reviews, commented_reviews,
       {rdiv('100 * commented_reviews', 'reviews', 2, 'DECIMAL(10,2)')} AS commented_pct,
       answered_reviews,
       {rdiv('s', '3600 * answered_reviews', 2, 'DECIMAL(12,2)')} AS avg_answer_hours
FROM g ORDER BY review_score"""


def review_terms_by_score(spark: SparkSession, source) -> DataFrame:
    """Every word of low (1, 2) and high (4, 5) reviews, with how many of them hold it and their share.

    A word is a run of letters and combining marks in title or message, whatever
    its case.  A review counts once for each of its words.
    """
    t = tables(spark, source)
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    reviews = (t.dedup(t.order_reviews.select("order_id", "review_id", "review_score", text.alias("text")))
               .where(F.col("review_score").isin(1, 2, 4, 5)).withColumn("low", F.col("review_score") <= 2))
    worded = reviews.where(F.col("text").rlike("[\\p{L}\\p{M}]"))
    # One row of two counts that every word is set against.
    totals = worded.agg(F.struct(F.count_if("low").alias("low"), F.count_if(~F.col("low")).alias("high"))).scalar()
    words = F.transform(F.regexp_extract_all("text", F.lit("[\\p{L}\\p{M}]+"), F.lit(0)), F.lower)
    return (worded.select("low", F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("word").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("high_reviews"))
            .withColumn("totals", totals)
            .select("word", "low_reviews", "high_reviews", percent("low_reviews", "totals.low").alias("low_pct"),
                    percent("high_reviews", "totals.high").alias("high_pct")))


REVIEW_TERMS_BY_SCORE_SQL = f"""WITH r AS (
  SELECT review_score <= 2 AS low, list_distinct(list_transform(regexp_extract_all(
             concat_ws(chr(10), review_comment_title, review_comment_message), '[\\p{{L}}\\p{{M}}]+'), lambda w: lower(w))) AS words
  FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score <> 3),
t AS (SELECT count(*) FILTER (WHERE low) AS low, count(*) FILTER (WHERE NOT low) AS high FROM r WHERE len(words) > 0),
w AS (SELECT word, count(*) FILTER (WHERE low) AS low_reviews, count(*) FILTER (WHERE NOT low) AS high_reviews
      FROM (SELECT low, unnest(words) AS word FROM r) GROUP BY 1)
SELECT word, low_reviews, high_reviews, {rdiv('100 * low_reviews', 't.low', 2, 'DECIMAL(10,2)')} AS low_pct,
       {rdiv('100 * high_reviews', 't.high', 2, 'DECIMAL(10,2)')} AS high_pct
FROM w CROSS JOIN t"""


def review_score_drivers(spark: SparkSession, source) -> DataFrame:
    """How closely five facts of a delivered order move with its latest review's score, in one pass."""
    t = tables(spark, source)
    totals = (t.dedup(t.order_lines.select("order_id", "order_item_id", "price", "freight_value")).groupBy("order_id")
              .agg((F.sum(line_value()) * 100).cast("decimal(18,0)").alias("order_value"),
                   (F.sum("freight_value") * 100).cast("decimal(18,0)").alias("freight_value"),
                   F.count(F.lit(1)).alias("line_count")))
    orders = (dated_orders(t, "order_estimated_delivery_date").where("order_estimated_delivery_date IS NOT NULL")
              .withColumns({"delivery_days": F.col("days"),
                            "days_late": calendar_days("order_estimated_delivery_date", "order_delivered_customer_date")})
              .join(totals, "order_id").join(dedup_latest_review(t.order_reviews, "review_score"), "order_id"))
    factors = ("delivery_days", "days_late", "order_value", "freight_value", "line_count")
    return (orders.agg(F.count(F.lit(1)).alias("orders"), F.array(*[
        F.struct(F.lit(factor).alias("factor"), pearson(factor, "review_score").alias("correlation"))
        for factor in factors]).alias("factors"))
        .select("orders", F.inline("factors")).select("factor", "orders", "correlation"))


REVIEW_SCORE_DRIVERS_SQL = f"""WITH {LINES_CTE}, {_LATEST_REVIEW_SQL},
o2 AS (SELECT order_id, any_value(review_score) AS score,
              any_value(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_delivered_customer_date AS DATE)))
                AS delivery_days,
              any_value(date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                  CAST(order_delivered_customer_date AS DATE))) AS days_late,
              sum(value) AS order_value, sum(freight_value) AS freight_value, count(*) AS line_count
       FROM l JOIN r USING (order_id)
       WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL GROUP BY 1)
""" + "\nUNION ALL\n".join(
    f"SELECT '{factor}' AS factor, count(*) AS orders, "
    f"CASE WHEN min({factor}) < max({factor}) AND min(score) < max(score) THEN corr({factor}, score) END AS correlation FROM o2"
    for factor in ("delivery_days", "days_late", "order_value", "freight_value", "line_count"))
