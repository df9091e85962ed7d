"""Loaders, CSV reading, schema checks and the table store."""

import datetime as dt
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyhouse.functions.times import parse_text_time
from tallyhouse.model import RAW_SCHEMAS, SCHEMAS, TABLE_NAMES
from tallyhouse.session import size_shuffle_partitions
from tallyhouse.sources import (
    SchemaMismatch,
    load_order_reviews,
    load_shop_orders,
    store_tables,
    type_failures,
)
from tallyhouse.sources.readers import Tables, load_table, read_raw
from tests import compare
from tests.example import tables_of


def test_text_times(spark):
    values = ["2019-11-30 21:04:27.000000", "2019-11-30 21:04:27", "2019-02-30 10:00:00",
              "0000-00-00 00:00:00", "", None, " 2019-11-30 21:04:27", "2019-11-30T21:04:27",
              "2019-1-30 21:04:27", "2020-02-29 23:59:59"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_text_time("s")).collect()]
    t = dt.datetime
    assert got == [t(2019, 11, 30, 21, 4, 27), t(2019, 11, 30, 21, 4, 27), None, None, None, None,
                   None, None, None, t(2020, 2, 29, 23, 59, 59)]


def test_loaders_keep_every_row(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    orders = load_shop_orders(spark, folder)
    assert orders.schema == SCHEMAS["shop_orders"]
    assert orders.count() == read_raw(spark, folder, "shop_orders").count()
    failures = type_failures(spark, folder, "shop_orders").collect()
    assert {r.column_name for r in failures} == set(SCHEMAS["shop_orders"].fieldNames())
    assert all(r.failed_values == 0 for r in failures)


def test_missing_or_mistyped_table_fails_loudly(spark, scratch):
    with pytest.raises(SchemaMismatch):
        read_raw(spark, scratch, "shop_orders")
    bad = spark.createDataFrame([("o1", "x")], "order_id string, customer_id string")
    bad.write.parquet(f"{scratch}/shop_orders.parquet")
    with pytest.raises(SchemaMismatch, match="missing column order_status"):
        read_raw(spark, scratch, "shop_orders")
    wrong = spark.createDataFrame([("p1", "c", 1.5, 1, 1, 1, 1, 1, 1)],
                                  "product_id string, product_category_name string, "
                                  "product_name_length double, product_description_length int, "
                                  "product_photos_qty int, product_weight_g int, "
                                  "product_length_cm int, product_height_cm int, "
                                  "product_width_cm int")
    wrong.write.parquet(f"{scratch}/products.parquet")
    with pytest.raises(SchemaMismatch, match="product_name_length is double"):
        read_raw(spark, scratch, "products")


def _write_csv(df, path):
    (df.coalesce(1).write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .mode("overwrite").csv(path))


def test_csv_round_trip_keeps_text_byte_for_byte(spark, scratch):
    t = tables_of(spark)
    for name in TABLE_NAMES:
        _write_csv(t.raw(name), f"{scratch}/{name}.csv")
    back = Tables.at(spark, scratch, fmt="csv")
    for name in TABLE_NAMES:
        want = compare.rows_of_spark(t.table(name))
        got = compare.rows_of_spark(back.table(name))
        assert compare.diff(got, want) is None, (name, compare.diff(got, want))
    # The made-up review message with CRLF, a comma and quotes stays one row.
    messages = [r[0] for r in load_order_reviews(spark, scratch, fmt="csv")
                .where(F.col("review_id") == "r2").select("review_comment_message").collect()]
    assert messages == ['line one\r\nline two, "quoted"']


def test_csv_type_failures_are_counted(spark, scratch):
    rows = [("o1", "c1", "delivered", "2019-01-01 10:00:00", "2019-01-01 11:00:00", "soon",
             "0000-00-00 00:00:00", "2019-01-10 00:00:00"),
            ("o2", "c2", "delivered", "not a time", "", None, None, "2019-01-10 00:00:00")]
    cols = RAW_SCHEMAS["shop_orders"].fieldNames()
    _write_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)),
               f"{scratch}/shop_orders.csv")
    failures = {r.column_name: r.failed_values
                for r in type_failures(spark, scratch, "shop_orders", fmt="csv").collect()}
    assert failures["order_purchase_timestamp"] == 1
    assert failures["order_delivered_carrier_date"] == 1
    assert failures["order_approved_at"] == 0
    assert failures["order_delivered_customer_date"] == 0
    loaded = load_shop_orders(spark, scratch, fmt="csv").orderBy("order_id").collect()
    assert loaded[1].order_purchase_timestamp is None


def test_store_tables_round_trip_and_overwrite(spark, scratch):
    t = tables_of(spark)
    first = dict(store_tables(spark, t, f"{scratch}/store").collect())
    again = dict(store_tables(spark, t, f"{scratch}/store").collect())
    expected = {name: t.raw(name).count() for name in TABLE_NAMES}
    assert first == expected and again == expected
    reopened = Tables.at(spark, f"{scratch}/store")
    for name in TABLE_NAMES:
        assert reopened.raw(name).schema == SCHEMAS[name]
        got, want = compare.rows_of_spark(reopened.table(name)), compare.rows_of_spark(t.table(name))
        assert compare.diff(got, want) is None
    assert spark.table("order_reviews").count() == 4


def test_shuffle_partitions_follow_the_input_size(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    size = sum(os.path.getsize(os.path.join(d, f))
               for d, _, files in os.walk(root) for f in files)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffle_partitions(spark, root) == spark.sparkContext.defaultParallelism
        n = size_shuffle_partitions(spark, root, bytes_per_partition=64 * 1024)
        assert n == max(spark.sparkContext.defaultParallelism, -(-size // (64 * 1024)))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(n)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_loader_counts_failed_values_as_it_reads(spark, scratch):
    # Made-up orders; a line break after a time makes it malformed.
    times = ["2019-11-30 21:04:27\n", "2019-11-30 21:04:27\r\n", "2019-11-30 21:04:27", "", None]
    frame = spark.createDataFrame(
        [(str(i), "c", "delivered", dt.datetime(2019, 1, 1), t, None, None, None) for i, t in enumerate(times)],
        RAW_SCHEMAS["shop_orders"])
    frame.write.parquet(f"{scratch}/shop_orders.parquet")
    failures = Observation("failures")
    rows = load_table(spark, scratch, "shop_orders", failures=failures).collect()
    assert sum(r.order_approved_at is not None for r in rows) == 1
    assert failures.get["order_approved_at"] == 2 and failures.get["order_id"] == 0
