"""Sources and sinks: declared-schema readers and the table store."""

from tallyhouse.sources.readers import (
    SchemaMismatch,
    Tables,
    load_category_names,
    load_geo_samples,
    load_merchants,
    load_order_lines,
    load_order_payments,
    load_order_reviews,
    load_products,
    load_shop_orders,
    load_shoppers,
    load_table,
    read_raw,
    tables,
    type_failures,
    typed,
)
from tallyhouse.sources.store import store_tables, work_root, write_table

__all__ = [
    "SchemaMismatch",
    "Tables",
    "load_category_names",
    "load_geo_samples",
    "load_merchants",
    "load_order_lines",
    "load_order_payments",
    "load_order_reviews",
    "load_products",
    "load_shop_orders",
    "load_shoppers",
    "load_table",
    "read_raw",
    "store_tables",
    "tables",
    "type_failures",
    "typed",
    "work_root",
    "write_table",
]
