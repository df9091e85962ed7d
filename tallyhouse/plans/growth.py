"""Where growth is lost, and where to test what could bring it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import money, pearson, ratio
from tallyhouse.functions.labels import frequency_segment
from tallyhouse.operators.relations import (
    buyer_orders,
    category_names_of_products,
    distinct_shoppers,
    lines,
    state_lines,
)
from tallyhouse.plans.oracle import LINES_CTE, STATE_CTE, cents, rdiv
from tallyhouse.sources.readers import tables


def _month(time: str) -> F.Column:
    """Calendar months as consecutive whole numbers."""
    return F.year(time) * 12 + F.month(time)


def growth_drag_report(spark: SparkSession, source) -> DataFrame:
    """Revenue and freight weight of the last 12 months against the 12 before, by category, state and segment.

    The lines are rolled up once by all three dimensions and the month, which
    leaves at most as many rows as these have combinations.  The dimensions are
    told apart only after that, so no line is copied for them.
    """
    t = tables(spark, source)
    segments = (buyer_orders(t).groupBy("customer_unique_id").agg(frequency_segment(F.count(F.lit(1))).alias("segment")))
    # State and segment are attached to the accounts first, so lines are joined to accounts once.
    accounts = (distinct_shoppers(t, "customer_unique_id", "customer_state").join(segments, "customer_unique_id", "left")
                .select("customer_id", "customer_state", "segment"))
    sold = (lines(t, "customer_id", "order_purchase_timestamp", line_columns=("product_id", "price", "freight_value"))
            .join(category_names_of_products(t), "product_id", "left").join(accounts, "customer_id", "left")
            .groupBy("category", "customer_state", "segment", _month("order_purchase_timestamp").alias("month"))
            .agg(F.sum("price").alias("price"), F.sum("freight_value").alias("freight")))
    members = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).alias("member"))
                        for name, column in (("category", "category"), ("state", "customer_state"),
                                             ("segment", "segment"))])
    # Lines without a member only tell which month is the latest.
    by_month = (sold.select(F.inline(members), "month", "price", "freight").groupBy("dimension", "member", "month")
                .agg(F.sum("price").alias("price"), F.sum("freight").alias("freight"))
                .withColumn("age", F.max("month").over(Window.partitionBy()) - F.col("month"))
                .where("member IS NOT NULL AND age < 24"))

    def period(column: str, now: bool) -> F.Column:
        return F.coalesce(F.sum(F.when((F.col("age") < 12) == now, F.col(column))), F.lit(0)).cast("decimal(24,2)")

    sums = by_month.groupBy("dimension", "member").agg(*[
        period(column, now).alias(f"{column}_{name}") for column in ("price", "freight")
        for name, now in (("before", False), ("now", True))])
    revenue = {name: money(F.col(f"price_{name}") + F.col(f"freight_{name}")) for name in ("before", "now")}
    return sums.select(
        "dimension", "member", revenue["before"].alias("revenue_before"), revenue["now"].alias("revenue_now"),
        money(revenue["now"] - revenue["before"]).alias("revenue_change"),
        *[ratio(F.col(f"freight_{name}") * 100, f"price_{name}", 2, num_scale=2, den_scale=2).alias(f"freight_pct_{name}")
          for name in ("before", "now")]).orderBy("dimension", "revenue_change", "member")


GROWTH_DRAG_REPORT_SQL = f"""WITH {LINES_CTE},
acc AS (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM shoppers),
n AS (SELECT customer_unique_id, count(*) AS n FROM dlv JOIN acc USING (customer_id) GROUP BY 1),
x AS (SELECT l.*, year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) AS m FROM l),
d AS (SELECT 'category' AS dimension, coalesce(c.product_category_name_english, 'unknown') AS member, m, price, freight_value
      FROM x JOIN products p USING (product_id) LEFT JOIN category_names c USING (product_category_name)
      UNION ALL SELECT 'state', customer_state, m, price, freight_value FROM x JOIN acc USING (customer_id)
      UNION ALL SELECT 'segment', CASE WHEN n = 1 THEN '1 order' WHEN n < 4 THEN '2-3 orders'
                                       WHEN n < 10 THEN '4-9 orders' ELSE '10+ orders' END, m, price, freight_value
      FROM x JOIN acc USING (customer_id) JOIN n USING (customer_unique_id)),
a AS (SELECT *, (SELECT max(m) FROM x) - m AS age FROM d),
s AS (SELECT dimension, member,
             coalesce(sum(price) FILTER (WHERE age >= 12), 0) AS pb, coalesce(sum(price) FILTER (WHERE age < 12), 0) AS pn,
             coalesce(sum(freight_value) FILTER (WHERE age >= 12), 0) AS fb,
             coalesce(sum(freight_value) FILTER (WHERE age < 12), 0) AS fn
      FROM a WHERE age < 24 GROUP BY 1, 2)
SELECT dimension, member, CAST(pb + fb AS DECIMAL(20,2)) AS revenue_before, CAST(pn + fn AS DECIMAL(20,2)) AS revenue_now,
       CAST(pn + fn - pb - fb AS DECIMAL(20,2)) AS revenue_change,
       {rdiv('100 * ' + cents('fb'), cents('pb'), 2, 'DECIMAL(20,2)')} AS freight_pct_before,
       {rdiv('100 * ' + cents('fn'), cents('pn'), 2, 'DECIMAL(20,2)')} AS freight_pct_now
FROM s ORDER BY 1, 5, 2"""


def match_experiment_states(spark: SparkSession, source, skip_top: int = 3, skip_bottom: int = 10) -> DataFrame:
    """Pairs of mid-tier states with the correlation of their monthly revenues and how alike they are in size.

    A marketing experiment in one state can be judged against the other.  Months
    in which a state sells nothing count as 0.  All steps after the monthly totals
    work on one row per state, or per pair of states.
    """
    t = tables(spark, source)
    monthly = (state_lines(t, "order_purchase_timestamp")
               .groupBy(F.col("customer_state").alias("state"), _month("order_purchase_timestamp").alias("month"))
               .agg((F.sum("value") * 100).cast("decimal(18,0)").alias("revenue")))
    everything = Window.partitionBy()
    states = (monthly.groupBy("state").agg(F.sum("revenue").alias("total"), F.map_from_entries(
        F.collect_list(F.struct("month", "revenue"))).alias("by_month"))
        .withColumns({"place": F.row_number().over(Window.orderBy(F.desc("total"), "state")),
                      "states": F.count(F.lit(1)).over(everything),
                      "months": F.array_distinct(F.flatten(F.collect_list(F.map_keys("by_month")).over(everything)))})
        .where((F.col("place") > skip_top) & (F.col("place") <= F.col("states") - skip_bottom)))
    pairs = (states.withColumn("others", F.collect_list(F.struct("state", "total", "by_month")).over(everything))
             .withColumn("other", F.explode("others")).where("state < other.state"))
    smaller, larger = F.least("total", "other.total"), F.greatest("total", "other.total")
    values = pairs.select(F.col("state").alias("state_a"), F.col("other.state").alias("state_b"),
                          F.try_divide(smaller.cast("double"), larger.cast("double")).alias("revenue_ratio"),
                          "by_month", F.col("other.by_month").alias("other_by_month"), F.explode("months").alias("month"))
    a, b = (F.coalesce(F.element_at(c, F.col("month")), F.lit(0)) for c in ("by_month", "other_by_month"))
    return (values.groupBy("state_a", "state_b", "revenue_ratio").agg(pearson(a, b).alias("correlation"))
            .select("state_a", "state_b", "correlation", "revenue_ratio").orderBy("state_a", "state_b"))


MATCH_EXPERIMENT_STATES_SQL = f"""WITH {STATE_CTE},
m AS (SELECT customer_state AS s, date_trunc('month', order_purchase_timestamp) AS m, sum(value) AS v
      FROM sl GROUP BY 1, 2),
r AS (SELECT s, sum(v) AS total, row_number() OVER (ORDER BY sum(v) DESC, s) AS k, count(*) OVER () AS n
      FROM m GROUP BY 1),
g AS (SELECT r.s, r.total, d.m, CAST(coalesce(m.v, 0) AS DOUBLE) AS v
      FROM r CROSS JOIN (SELECT DISTINCT m FROM m) d LEFT JOIN m ON m.s = r.s AND m.m = d.m
      WHERE k > 3 AND k <= n - 10)
SELECT a.s AS state_a, b.s AS state_b,
       CASE WHEN min(a.v) = max(a.v) OR min(b.v) = max(b.v) THEN NULL ELSE corr(a.v, b.v) END AS correlation,
       CAST(least(any_value(a.total), any_value(b.total)) AS DOUBLE)
         / nullif(CAST(greatest(any_value(a.total), any_value(b.total)) AS DOUBLE), 0) AS revenue_ratio
FROM g a JOIN g b ON a.m = b.m AND a.s < b.s GROUP BY 1, 2 ORDER BY 1, 2"""
