"""Reports over the hand-checked example, rows and their order, every minimum set to 1."""

from decimal import Decimal as D

import pytest

from tallyhouse.plans import categories, customers, geography, payments, quality, reviews
from tallyhouse.plans import sellers, totals, trends
from tallyhouse.model import RAW_SCHEMAS
from tallyhouse.sources.readers import Tables
from tests.example import tables_of, ts


@pytest.fixture(scope="module")
def t(spark):
    return tables_of(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_status_mix(spark, t):
    assert rows(totals.order_status_mix(spark, t)) == [
        ("delivered", 4, D("80.00")), ("canceled", 1, D("20.00"))]


def test_totals(spark, t):
    assert rows(totals.total_revenue(spark, t)) == [(D("400.01"),)]
    assert rows(totals.headline_volumes(spark, t)) == [(3, 5, 3, 2, 3)]
    assert rows(totals.average_order_value(spark, t)) == [(3, D("133.34"), D("80.00"), D("220.00"))]
    assert rows(totals.approx_headline_volumes(spark, t)) == [(3, 5, 3, 2, 3)]


def test_time(spark, t):
    assert rows(trends.monthly_revenue(spark, t)) == [
        ("2017-01", 1, D("220.00")), ("2017-03", 1, D("100.01")), ("2018-01", 1, D("80.00"))]
    assert rows(trends.mom_revenue_growth(spark, t)) == [
        ("2017-01", D("220.00"), None, None),
        ("2017-03", D("100.01"), D("220.00"), D("-54.54")),
        ("2018-01", D("80.00"), D("100.01"), D("-20.01"))]
    assert rows(trends.seasonal_revenue(spark, t)) == [
        (1, "January", D("300.00"), 2), (3, "March", D("100.01"), 1)]
    assert rows(trends.yoy_revenue_growth(spark, t)) == [
        (2017, 2, D("320.01"), None), (2018, 1, D("80.00"), D("-75.00"))]


def test_seasonal_index(spark, t):
    # Three year-months averaging 400.01 / 3; January has two of them.
    assert rows(trends.seasonal_index(spark, t)) == [
        (1, 2, D("150.00"), D("1.1250")), (3, 1, D("100.01"), D("0.7501"))]


def test_categories(spark, t):
    assert rows(categories.top_categories(spark, t, min_orders=1)) == [
        ("furniture", 2, D("300.00"), D("100.00")), ("unknown", 1, D("100.01"), D("50.01"))]
    assert rows(categories.bottom_categories(spark, t, min_orders=1)) == [
        ("unknown", 1, D("100.01")), ("furniture", 2, D("300.00"))]
    assert rows(categories.category_freight_burden(spark, t, min_items=1)) == [
        ("unknown", D("35.00"), D("15.01"), D("42.87")),
        ("furniture", D("93.33"), D("6.67"), D("7.14"))]
    assert rows(categories.top_categories(spark, t)) == []


def test_states(spark, t):
    assert rows(geography.top_states(spark, t)) == [
        ("SP", 2, D("320.01"), D("80.00")), ("RJ", 1, D("80.00"), D("80.00"))]
    assert rows(geography.bottom_states(spark, t, min_orders=1)) == [
        ("RJ", 1, D("80.00")), ("SP", 2, D("320.01"))]
    assert rows(geography.state_revenue_concentration(spark, t, top=1, bottom=1)) == [
        (D("80.00"), D("20.00"))]


def test_customers(spark, t):
    assert rows(customers.repeat_buyer_rate(spark, t)) == [(3, 2, 1, D("33.33"))]
    assert rows(customers.buyer_frequency_segments(spark, t)) == [
        ("1 order", 2), ("2-3 orders", 1)]


def test_payments(spark, t):
    assert rows(payments.payment_method_mix(spark, t)) == [
        ("credit_card", 3, D("1280.00"), D("426.67"), D("60.00")),
        ("boleto", 1, D("100.01"), D("100.01"), D("20.00")),
        ("voucher", 1, D("20.00"), D("20.00"), D("20.00"))]


def test_sellers(spark, t):
    assert rows(sellers.top_sellers(spark, t)) == [("s1", 2, D("295.00")), ("s2", 2, D("105.01"))]
    # Per line, not per order: a per-order mean would give s1 5.5.
    assert rows(sellers.slowest_sellers(spark, t, min_orders=1)) == [
        ("s2", 1, D("10.0")), ("s1", 2, D("4.0"))]
    assert rows(sellers.delivery_speed_vs_review(spark, t, min_orders=1)) == [
        ("1. <7 days", 1, D("3.50"), 2), ("2. 7-14 days", 1, D("2.00"), 1)]
    assert rows(sellers.delivery_review_gap(spark, t, min_orders=1)) == [(D("3.50"), None, None)]


def test_latest_review(spark, t):
    kept = sorted(r.review_id for r in quality.dedup_latest_review(spark, t).collect())
    assert kept == ["r1", "r3", "r4"]
    assert rows(reviews.review_score_distribution(spark, t)) == [
        (3, 1, D("33.33")), (4, 1, D("33.33")), (5, 1, D("33.33"))]


def test_zip_centroids(spark, t):
    assert rows(quality.zip_centroids(spark, t).orderBy("zip_code_prefix")) == [
        (1037, D("-23.600000"), D("-46.700000"), 3), (20000, D("-22.900000"), D("-43.200000"), 1)]


def test_reordering(spark, t):
    # o1 was followed by o2 after 38 days; o3 and o5 are too recent to judge.
    assert rows(customers.time_to_next_order(spark, t)) == [
        (30, 2, 0, 2, D("0.00"), None), (60, 2, 1, 1, D("50.00"), D("38.00")),
        (90, 2, 1, 1, D("50.00"), D("38.00"))]
    assert rows(customers.buyer_cohort_retention(spark, t)) == [
        ("2017-01", 0, 1, 1), ("2017-01", 2, 1, 1), ("2018-01", 0, 1, 1), ("2018-02", 0, 1, 1)]
    assert rows(sellers.seller_repeat_buyer_share(spark, t)) == [
        ("s1", 1, 1, D("100.00")), ("s2", 2, 0, D("0.00"))]


def test_purchase_weekdays(spark, t):
    assert rows(trends.weekday_purchase_mix(spark, t)) == [
        (2, "Tuesday", "18-23", 1, D("220.00")), (5, "Friday", "06-11", 1, D("100.01")),
        (5, "Friday", "12-17", 1, D("80.00"))]


def test_november_load(spark):
    # Made-up orders: order, seller, purchase date.
    sold = [("a", "s1", "2019-11-01"), ("b", "s1", "2019-11-20"), ("c", "s1", "2019-11-20"), ("d", "s1", "2019-01-05"),
            ("e", "s2", "2019-02-05"), ("f", "s2", "2019-11-05"), ("g", "s3", "2019-11-05"), ("h", "s3", "2020-11-05")]
    orders = [(o, "c", "delivered", ts(f"{day} 10:00:00"), None, None, None, None) for o, _, day in sold]
    lines = [(o, n, "p", s, ts("2019-01-01 00:00:00"), D("1.00"), D("0.00")) for o, s, _ in sold for n in (1, 2)]
    t = Tables.of(spark, shop_orders=spark.createDataFrame(orders, RAW_SCHEMAS["shop_orders"]),
                  order_lines=spark.createDataFrame(lines, RAW_SCHEMAS["order_lines"]))
    assert rows(sellers.november_seller_load(spark, t)) == [
        ("s1", 2019, 3, 2, D("0.50"), D("6.00")), ("s2", 2019, 1, 1, D("0.50"), D("2.00")),
        ("s3", 2019, 1, 1, D("0.00"), None), ("s3", 2020, 1, 1, None, None)]
