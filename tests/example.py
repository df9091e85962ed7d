"""A small hand-checked marketplace, with repeats and strays, used by several tests.

Five orders, six lines, four accounts of three people, three products, two
sellers, four reviews and five payments.  The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tallyhouse.model import RAW_SCHEMAS
from tallyhouse.sources.readers import Tables

T0 = dt.datetime(2017, 1, 1)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def orders_rows():
    est = ts("2019-01-01 00:00:00")
    return [
        ("o1", "c1", "delivered", ts("2017-01-31 23:59:00"), "2017-02-01 00:00:00.000000",
         "2017-02-01 00:00:00.000000", "2017-02-01 00:01:00.000000", est),
        # An exact repeat of o1: counts once everywhere.
        ("o1", "c1", "delivered", ts("2017-01-31 23:59:00"), "2017-02-01 00:00:00.000000",
         "2017-02-01 00:00:00.000000", "2017-02-01 00:01:00.000000", est),
        ("o2", "c2", "delivered", ts("2017-03-10 10:00:00"), "2017-03-10 11:00:00", "",
         "2017-03-20 09:00:00", est),
        ("o3", "c3", "delivered", ts("2018-01-05 12:00:00"), "0000-00-00 00:00:00", None,
         "0000-00-00 00:00:00", est),
        ("o4", "c3", "canceled", ts("2018-01-06 12:00:00"), None, None, None, est),
        ("o5", "c4", "delivered", ts("2018-02-01 08:00:00"), "2018-02-01 09:00:00",
         "2018-02-02 08:00:00", "2018-02-03 08:00:00", est),
    ]


def lines_rows():
    lim = ts("2017-01-01 00:00:00")
    return [
        ("o1", 1, "p1", "s1", lim, D("100.00"), D("10.00")),
        ("o1", 2, "p1", "s1", lim, D("100.00"), D("10.00")),
        ("o1", 2, "p1", "s1", lim, D("100.00"), D("10.00")),  # exact repeat
        ("o2", 1, "p2", "s1", lim, D("50.00"), D("25.00")),
        ("o2", 2, "p3", "s2", lim, D("20.00"), D("5.01")),
        ("o3", 1, "p1", "s2", lim, D("80.00"), D("0.00")),
        ("o4", 1, "p1", "s1", lim, D("999.00"), D("1.00")),
        ("o9", 1, "p1", "s1", lim, D("500.00"), D("5.00")),  # names an unknown order
    ]


def tables_of(spark) -> Tables:
    shoppers = [("c1", "u1", 1037, "sao paulo", "SP"), ("c2", "u1", 1037, "Sao Paulo ", "SP"),
                ("c3", "u2", 20000, "rio", "RJ"), ("c4", "u3", 30000, "bh", "MG"),
                ("c4", "u3", 30000, "bh", "MG")]
    products = [("p1", "moveis", 10, 100, 1, 300, 10, 10, 10),
                ("p2", None, 10, 100, 1, None, 10, 10, 10),
                ("p3", "sem_traducao", 10, 100, 1, 12000, 10, 10, 10)]
    names = [("moveis", "furniture")]
    merchants = [("s1", 1037, "sao paulo", "SP"), ("s2", 20000, "rio / rj", "RJ")]
    reviews = [
        ("r1", "o1", 5, None, "fast", ts("2017-02-02 00:00:00"), ts("2017-02-03 00:00:00")),
        ("r2", "o2", 1, "late", "line one\r\nline two, \"quoted\"", ts("2017-03-21 00:00:00"),
         ts("2017-03-22 00:00:00")),
        ("r3", "o2", 3, None, None, ts("2017-03-21 00:00:00"), ts("2017-03-23 00:00:00")),
        ("r4", "o3", 4, None, None, None, None),
    ]
    payments = [("o1", 1, "credit_card", 1, D("200.00")), ("o1", 2, "voucher", 1, D("20.00")),
                ("o2", 1, "boleto", 1, D("100.01")), ("o3", 1, "credit_card", 3, D("80.00")),
                ("o4", 1, "credit_card", 10, D("1000.00")),
                ("o4", 1, "credit_card", 10, D("1000.00"))]  # exact repeat
    geo = [(1037, D("-23.500000"), D("-46.600000"), "sao paulo", "SP"),
           (1037, D("-23.500000"), D("-46.600000"), "sao paulo", "SP"),
           (1037, D("-23.800000"), D("-46.900000"), "Sao Paulo", "SP"),
           (20000, D("-22.900000"), D("-43.200000"), "rio", "RJ")]
    frames = {
        "shop_orders": orders_rows(), "shoppers": shoppers, "order_lines": lines_rows(),
        "products": products, "category_names": names, "merchants": merchants,
        "order_reviews": reviews, "order_payments": payments, "geo_samples": geo,
    }
    return Tables.of(spark, **{name: spark.createDataFrame(rows, RAW_SCHEMAS[name])
                               for name, rows in frames.items()})


def order(order_id, customer_id, purchased, received=None, status="delivered", estimated="2030-01-01", carrier=None):
    """An order row; times may leave out the time of day."""
    return (order_id, customer_id, status, ts(purchased), None, carrier, received, estimated and ts(estimated))


def line(order_id, number=1, product="p1", seller="s1", price="10.00", freight="1.00", limit="2030-01-01"):
    return (order_id, number, product, seller, ts(limit), D(price), D(freight))


def review(review_id, order_id, score, message=None, title=None, answered=None):
    return (review_id, order_id, score, title, message, None, answered and ts(answered))


def small_tables(spark, **rows) -> Tables:
    """The nine tables with the given rows; tables not named are empty."""
    return Tables.of(spark, **{name: spark.createDataFrame(rows.get(name, []), schema)
                               for name, schema in RAW_SCHEMAS.items()})
