"""Cleaning and integrity jobs over a folder of tables.

Each job takes a Spark session and a table folder (or a ``Tables`` bundle)
and returns a DataFrame; the operators they use live in
``tallyhouse.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import cleaning, integrity
from tallyhouse.plans.geography import ZIP_CENTROIDS_SQL
from tallyhouse.plans.sellers import DEDUP_LATEST_REVIEW_SQL
from tallyhouse.sources.readers import tables

__all__ = ["ZIP_CENTROIDS_SQL", "DEDUP_LATEST_REVIEW_SQL", "CLEAN_ZERO_DATES_SQL",
           "CHECK_NOT_NULL_SQL", "CHECK_PRIMARY_KEYS_SQL", "CHECK_FOREIGN_KEYS_SQL",
           "FIND_ORPHAN_ROWS_SQL"]


def clean_zero_dates(spark: SparkSession, source) -> DataFrame:
    """Orders as received with the zero date turned into NULL in the three text times."""
    return cleaning.clean_zero_dates(tables(spark, source).raw("shop_orders"))


CLEAN_ZERO_DATES_SQL = """SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       nullif(order_approved_at, '0000-00-00 00:00:00') AS order_approved_at,
       nullif(order_delivered_carrier_date, '0000-00-00 00:00:00') AS order_delivered_carrier_date,
       nullif(order_delivered_customer_date, '0000-00-00 00:00:00') AS order_delivered_customer_date,
       order_estimated_delivery_date
FROM shop_orders"""


def dedup_latest_review(spark: SparkSession, source) -> DataFrame:
    """One review per order: latest answered, then latest created, then greatest id."""
    return cleaning.dedup_latest_review(tables(spark, source).order_reviews)


def zip_centroids(spark: SparkSession, source) -> DataFrame:
    """Mean coordinates and sample count per zip prefix."""
    return cleaning.zip_centroids(tables(spark, source).geo_samples)


def check_not_null(spark: SparkSession, source, strict: bool = False) -> DataFrame:
    """NULL counts of every required column of the eight keyed tables."""
    return integrity.check_not_null(tables(spark, source), strict)


def check_primary_keys(spark: SparkSession, source, strict: bool = False) -> DataFrame:
    """Duplicated key values and surplus rows of the eight declared keys."""
    return integrity.check_primary_keys(tables(spark, source), strict)


def check_foreign_keys(spark: SparkSession, source, strict: bool = False) -> DataFrame:
    """Child rows with a missing parent, for the six declared links."""
    return integrity.check_foreign_keys(tables(spark, source), strict)


def find_orphan_rows(spark: SparkSession, source) -> DataFrame:
    """Orphan key values of each declared link and how many child rows carry them."""
    return integrity.find_orphan_rows(tables(spark, source))


def _not_null_sql() -> str:
    from tallyhouse.model import REQUIRED

    parts = []
    for table, columns in REQUIRED.items():
        for c in columns:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _primary_keys_sql() -> str:
    from tallyhouse.model import KEYS

    parts = []
    for table, key in KEYS.items():
        cols = ", ".join(key)
        present = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(
            f"SELECT '{table}' AS table_name, count(*) AS duplicate_keys, "
            f"CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows FROM "
            f"(SELECT {cols}, count(*) AS n FROM {table} WHERE {present} "
            f"GROUP BY {cols} HAVING count(*) > 1)")
    return "\nUNION ALL\n".join(parts)


def _orphans_sql(per_key: bool) -> str:
    from tallyhouse.model import LINKS

    parts = []
    for name, (child, ccol, parent, pcol) in LINKS.items():
        base = (f"FROM {child} c WHERE c.{ccol} IS NOT NULL "
                f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})")
        if per_key:
            parts.append(f"SELECT '{name}' AS constraint_name, c.{ccol} AS key_value, "
                         f"count(*) AS child_rows {base} GROUP BY c.{ccol}")
        else:
            parts.append(f"SELECT '{name}' AS constraint_name, count(*) AS orphan_rows {base}")
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEYS_SQL = _primary_keys_sql()
CHECK_FOREIGN_KEYS_SQL = _orphans_sql(per_key=False)
FIND_ORPHAN_ROWS_SQL = _orphans_sql(per_key=True)
