"""Building blocks for the reference SQL that the tests run in DuckDB.

The reports are checked against independently written SQL over the same
tables.  DuckDB divides decimals as doubles, so every rounded mean or percent
in that SQL is computed from integers (cents, counts) as
``sign(n) * sign(d) * ((2 * |n| * 10^k + |d|) div (2 * |d|)) / 10^k``, which
rounds half away from zero exactly.
"""

from __future__ import annotations


def rdiv(n: str, d: str, k: int, out: str) -> str:
    """SQL for round(n / d, k) half away from zero over integer-valued n and d."""
    p = 10 ** k
    step = "1" if k == 0 else "0." + "0" * (k - 1) + "1"
    nn = f"CAST(({n}) AS HUGEINT)"
    dd = f"CAST(({d}) AS HUGEINT)"
    q = f"(2 * abs({nn}) * {p} + abs({dd})) // (2 * abs({dd}))"
    return (f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL "
            f"ELSE CAST(CAST(sign({nn}) * sign({dd}) * {q} AS DECIMAL(38,0)) * {step} AS {out}) END)")


def cents(expr: str) -> str:
    """Integer cents of an exact money amount."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


TEXT_TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def text_time(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{TEXT_TIME_RE}') "
            f"THEN try_cast({col} AS TIMESTAMP) END)")


# Distinct orders with typed text times.
ORDERS_CTE = f"""o AS (
  SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
         {text_time('order_approved_at')} AS order_approved_at,
         {text_time('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {text_time('order_delivered_customer_date')} AS order_delivered_customer_date,
         order_estimated_delivery_date
  FROM shop_orders)"""

# Distinct delivered lines with their order's columns and value.
LINES_CTE = ORDERS_CTE + """,
dlv AS (SELECT * FROM o WHERE order_status = 'delivered'),
l AS (
  SELECT x.*, x.price + x.freight_value AS value,
         dlv.customer_id, dlv.order_purchase_timestamp, dlv.order_delivered_customer_date,
         dlv.order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM order_lines) x JOIN dlv USING (order_id))"""

CATEGORY_CTE = LINES_CTE + """,
cl AS (
  SELECT l.*, coalesce(c.product_category_name_english, 'unknown') AS category
  FROM l JOIN products p USING (product_id)
  LEFT JOIN category_names c ON c.product_category_name = p.product_category_name)"""

STATE_CTE = LINES_CTE + """,
acc AS (SELECT DISTINCT * FROM shoppers),
sl AS (SELECT l.*, acc.customer_state, acc.customer_zip_code_prefix
       FROM l JOIN acc USING (customer_id))"""

BUYERS_CTE = ORDERS_CTE + """,
acc AS (SELECT DISTINCT * FROM shoppers),
bo AS (SELECT DISTINCT o.order_id, o.order_purchase_timestamp, acc.customer_unique_id,
              acc.customer_state
       FROM o JOIN acc USING (customer_id) WHERE o.order_status = 'delivered')"""
