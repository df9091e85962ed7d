"""Integrity checks and cleaning steps over small tables with planted defects."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyhouse.model import RAW_SCHEMAS, REQUIRED
from tallyhouse.operators import IntegrityError, cleaning, integrity
from tallyhouse.sources.readers import Tables
from tests.example import tables_of


@pytest.fixture(scope="module")
def clean(spark):
    return tables_of(spark)


def _with(spark, base: Tables, **extra) -> Tables:
    """The example tables with extra made-up raw rows appended to some of them."""
    frames = {}
    for name in RAW_SCHEMAS:
        df = base.raw(name)
        if name in extra:
            df = df.unionByName(spark.createDataFrame(extra[name], RAW_SCHEMAS[name]))
        frames[name] = df
    return Tables.of(spark, **frames)


def test_clean_example_counts(spark, clean):
    nulls = integrity.check_not_null(clean)
    assert nulls.count() == sum(len(c) for c in REQUIRED.values()) == 32
    assert nulls.where(F.col("null_rows") > 0).count() == 0
    keys = {r.table_name: (r.duplicate_keys, r.surplus_rows)
            for r in integrity.check_primary_keys(clean).collect()}
    # Exact repeats in the example: one order, one line, one account, one payment.
    assert keys == {"shoppers": (1, 1), "shop_orders": (1, 1), "order_lines": (1, 1),
                    "products": (0, 0), "category_names": (0, 0), "merchants": (0, 0),
                    "order_payments": (1, 1), "order_reviews": (0, 0)}
    links = dict(integrity.check_foreign_keys(clean).collect())
    assert links == {"orders_customer": 0, "items_order": 1, "items_product": 0,
                     "items_seller": 0, "payments_order": 0, "reviews_order": 0}
    assert [tuple(r) for r in integrity.find_orphan_rows(clean).collect()] == [
        ("items_order", "o9", 1)]


def test_planted_defects_are_counted(spark, clean):
    t0 = dt.datetime(2018, 1, 1)
    t = _with(
        spark, clean,
        shoppers=[("c9", None, 1, "x", "SP"), ("c9", "u9", 1, "x", None)],
        order_lines=[("o1", 1, "p1", "s9", t0, D("1.00"), D("1.00")),
                     (None, 7, "p7", "s1", t0, D("1.00"), None)],
        order_reviews=[("r1", "o8", 3, None, None, None, None)],
        order_payments=[("o8", 1, "boleto", 1, D("5.00")), ("o8", 1, "boleto", 1, D("5.00"))],
    )
    nulls = {(r.table_name, r.column_name): r.null_rows
             for r in integrity.check_not_null(t).collect()}
    assert nulls[("shoppers", "customer_unique_id")] == 1
    assert nulls[("shoppers", "customer_state")] == 1
    assert nulls[("order_lines", "order_id")] == 1
    assert nulls[("order_lines", "freight_value")] == 1
    assert sum(nulls.values()) == 4
    keys = {r.table_name: (r.duplicate_keys, r.surplus_rows)
            for r in integrity.check_primary_keys(t).collect()}
    assert keys["shoppers"] == (2, 2)  # c4 repeat and the two c9 rows
    assert keys["order_lines"] == (2, 2)  # (o1, 1) and (o1, 2) twice each
    assert keys["order_reviews"] == (1, 1)  # r1 on two orders
    assert keys["order_payments"] == (2, 2)  # (o4, 1) and (o8, 1) twice each
    links = dict(integrity.check_foreign_keys(t).collect())
    assert links["items_seller"] == 1 and links["items_product"] == 1
    assert links["items_order"] == 1  # a NULL order id is not an orphan
    assert links["reviews_order"] == 1 and links["payments_order"] == 2
    orphans = {(r.constraint_name, r.key_value): r.child_rows
               for r in integrity.find_orphan_rows(t).collect()}
    assert orphans == {("items_order", "o9"): 1, ("items_product", "p7"): 1,
                       ("items_seller", "s9"): 1, ("reviews_order", "o8"): 1,
                       ("payments_order", "o8"): 2}
    with pytest.raises(IntegrityError):
        integrity.check_foreign_keys(t, strict=True)
    with pytest.raises(IntegrityError):
        integrity.check_not_null(t, strict=True)


def test_clean_zero_dates_keeps_other_text(spark, clean):
    out = cleaning.clean_zero_dates(clean.raw("shop_orders")).orderBy("order_id").collect()
    assert len(out) == 6
    o2 = [r for r in out if r.order_id == "o2"][0]
    o3 = [r for r in out if r.order_id == "o3"][0]
    assert o2.order_delivered_carrier_date == ""  # the empty string stays
    assert o3.order_approved_at is None and o3.order_delivered_customer_date is None
    assert [r for r in out if r.order_id == "o1"][0].order_approved_at == "2017-02-01 00:00:00.000000"
    again = cleaning.clean_zero_dates(cleaning.clean_zero_dates(clean.raw("shop_orders")))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, out), key=str)


def test_latest_review_tie_breaks(spark):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    rows = [("a", "o1", 1, None, None, t0, t1), ("b", "o1", 2, None, None, t1, t1),
            ("c", "o1", 3, None, None, t1, t1),   # same times as b: greatest id wins
            ("d", "o2", 4, None, None, t0, None), ("e", "o2", 5, None, None, None, None),
            ("f", "o3", 1, None, None, None, None), ("f", "o3", 1, None, None, None, None),
            ("g", "o4", 2, None, None, None, t0), ("h", "o4", 3, None, None, t1, None)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["order_reviews"])
    kept = {r.order_id: (r.review_id, r.review_score)
            for r in cleaning.dedup_latest_review(df).collect()}
    assert kept == {"o1": ("c", 3), "o2": ("d", 4), "o3": ("f", 1), "o4": ("g", 2)}


def test_zip_centroids_round_half_away_from_zero(spark):
    rows = [(1, D("0.000001"), D("-0.000001"), None, "S"), (1, D("0.000002"), D("-0.000002"), None, "S"),
            (2, D("10.000000"), D("20.000000"), "x", "S"), (None, D("1.0"), D("1.0"), "x", "S")]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["geo_samples"])
    got = sorted(tuple(r) for r in cleaning.zip_centroids(df).collect())
    assert got == [(1, D("0.000002"), D("-0.000002"), 2), (2, D("10.000000"), D("20.000000"), 1)]
