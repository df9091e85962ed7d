"""The shared relations most reports are built on.

* delivered orders: distinct orders whose status is exactly 'delivered';
* lines: distinct order lines of delivered orders, with ``value`` = price +
  freight; lines that name an unknown order drop out;
* category lines: lines whose product is known, with the English category
  name or 'unknown';
* state lines: lines whose order's account is known, with the customer state;
* buyer orders: delivered orders mapped to the person (``customer_unique_id``)
  behind their account, whether or not the order has lines.

Exact repeats are collapsed by a distinct over the columns a report needs,
after pruning the rest (rows equal on a table's key are copies, so nothing
else can differ).  Every table is deduplicated before it is joined: the
distinct's partial aggregation collapses copies map-side, so a row repeated
very many times never reaches one join task, and a join never multiplies
copies on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.exact import line_value
from tallyhouse.functions.times import calendar_days
from tallyhouse.sources.readers import Tables

DELIVERED = "delivered"
UNKNOWN_CATEGORY = "unknown"


@contextmanager
def joined_once(t: Tables) -> Iterator[Tables]:
    """The same tables for several reports in a row, which share one join of orders and one of lines.

    Only for the clean store, where every order has its account and every line its
    order and product.  The joined rows lie on the executors' disks, dealt by
    order, so that reports neither join nor shuffle them to count orders.
    """
    spark = t.spark
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = buyer_orders(t, "order_purchase_timestamp", "order_delivered_customer_date",
                          shopper_columns=("customer_state",)).repartition(parts, "order_id")
    items = t.order_lines.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value") \
        .join(category_names_of_products(t).select("product_id", "category"), "product_id")
    joined = {"orders": orders.persist(StorageLevel.DISK_ONLY)}
    try:
        joined["orders"].count()  # made before it is used, so that Spark knows how it is dealt
        joined["lines"] = items.join(joined["orders"], "order_id").repartition(parts, "order_id") \
            .persist(StorageLevel.DISK_ONLY)
        joined["lines"].count()
        yield replace(t, joined=joined)
    finally:
        for rows in joined.values():
            rows.unpersist()


def _joined(t: Tables, name: str, *columns: str) -> DataFrame | None:
    """The columns of a relation joined before, if it has them all."""
    rows = t.joined.get(name)
    return rows.select(*dict.fromkeys(columns)) if rows is not None and set(columns) <= set(rows.columns) else None


def distinct_orders(t: Tables, *columns: str) -> DataFrame:
    cols = ["order_id", *[c for c in columns if c != "order_id"]]
    return t.dedup(t.shop_orders.select(cols))


def delivered_orders(t: Tables, *columns: str) -> DataFrame:
    """Distinct delivered orders with the requested order columns."""
    cols = ["order_id", *[c for c in columns if c not in ("order_id", "order_status")]]
    return t.dedup(t.shop_orders.where(F.col("order_status") == DELIVERED).select(cols))


def distinct_shoppers(t: Tables, *columns: str) -> DataFrame:
    cols = ["customer_id", *[c for c in columns if c != "customer_id"]]
    return t.dedup(t.shoppers.select(cols))


# Line columns beyond the key (order_id, order_item_id) that reports ask for.
VALUE_COLUMNS = ("price", "freight_value")
SELLER_VALUE_COLUMNS = ("seller_id", "price", "freight_value")


def lines(t: Tables, *order_columns: str, line_columns=VALUE_COLUMNS) -> DataFrame:
    """Distinct lines of delivered orders with the requested line and order columns.

    ``value`` (price plus freight) is added when price and freight are among
    the line columns.  Only the requested columns are read: rows equal on
    (order_id, order_item_id) are copies, so the distinct over the key and the
    requested columns equals the distinct over whole rows.
    """
    keep = ["order_id", "order_item_id", *[c for c in line_columns
                                           if c not in ("order_id", "order_item_id")]]
    joined = _joined(t, "lines", *keep, *order_columns)
    if joined is None:
        joined = t.dedup(t.order_lines.select(keep)).join(delivered_orders(t, *order_columns), "order_id")
    if "price" in keep and "freight_value" in keep:
        joined = joined.withColumn("value", line_value())
    return joined


def category_names_of_products(t: Tables) -> DataFrame:
    """Every product with its ``category`` (English name or 'unknown')."""
    names = t.dedup(t.category_names.select("product_category_name", "product_category_name_english"))
    return (t.products.select("product_id", "product_category_name").join(names, "product_category_name", "left")
            .withColumn("category", F.coalesce("product_category_name_english", F.lit(UNKNOWN_CATEGORY))))


def category_lines(t: Tables, *order_columns: str, line_columns=VALUE_COLUMNS) -> DataFrame:
    """Lines whose product is known, with ``category`` (English name or 'unknown')."""
    line_columns = ("product_id", *[c for c in line_columns if c != "product_id"])
    if _joined(t, "lines", *line_columns, *order_columns) is not None:
        return lines(t, "category", *order_columns, line_columns=line_columns)
    # Names are attached to the products, which are far fewer than the lines.
    return lines(t, *order_columns, line_columns=line_columns).join(category_names_of_products(t), "product_id")


def state_lines(t: Tables, *order_columns: str, shopper_columns=("customer_state",),
                line_columns=VALUE_COLUMNS) -> DataFrame:
    """Lines whose order's account is known, with the account's columns (state by default)."""
    if _joined(t, "lines", *line_columns, *order_columns, *shopper_columns) is not None:
        return lines(t, "customer_id", *order_columns, *shopper_columns, line_columns=line_columns)
    accounts = distinct_shoppers(t, *shopper_columns)
    base = lines(t, "customer_id", *order_columns, line_columns=line_columns)
    return base.join(accounts, "customer_id")


def buyer_orders(t: Tables, *order_columns: str, shopper_columns=()) -> DataFrame:
    """Delivered orders of known accounts with the buyer (``customer_unique_id``)."""
    joined = _joined(t, "orders", "customer_id", "order_id", *order_columns, "customer_unique_id", *shopper_columns)
    if joined is not None:
        return joined
    accounts = distinct_shoppers(t, "customer_unique_id", *shopper_columns)
    return delivered_orders(t, "customer_id", *order_columns).join(accounts, "customer_id")


def dated_lines(t: Tables, *order_columns: str, line_columns=VALUE_COLUMNS) -> DataFrame:
    """Lines whose order has a valid receipt time, with calendar ``days`` to receipt."""
    base = lines(t, "order_purchase_timestamp", "order_delivered_customer_date",
                 *order_columns, line_columns=line_columns)
    return (base.where(F.col("order_delivered_customer_date").isNotNull())
            .withColumn("days", calendar_days("order_purchase_timestamp",
                                              "order_delivered_customer_date")))


def dated_orders(t: Tables, *order_columns: str) -> DataFrame:
    """Delivered orders with a valid receipt time and their calendar ``days`` to receipt."""
    base = delivered_orders(t, "order_purchase_timestamp", "order_delivered_customer_date",
                            *order_columns)
    return (base.where(F.col("order_delivered_customer_date").isNotNull())
            .withColumn("days", calendar_days("order_purchase_timestamp",
                                              "order_delivered_customer_date")))



def rollup_by_order(df: DataFrame, keys, **sums) -> DataFrame:
    """Per ``keys``: ``orders`` (distinct order ids), ``lines`` and a sum per named column.

    ``keys`` are column names or aliased column expressions; ``sums`` maps an
    output name to the column to sum.  Rows are first reduced per (keys,
    order): that grouping needs no shuffle when the input is already
    partitioned by order id, as the join on order id leaves the lines, and a
    key holding many lines is combined map-side.  The order count is then a
    plain count of those groups instead of a distinct count, which would
    expand and shuffle the rows once more.
    """
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    partial = df.groupBy(*keys, "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), *[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    return partial.groupBy(*partial.columns[:len(keys)]).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_lines").alias("lines"),
        *[F.sum(f"_{n}").alias(n) for n in sums])
