"""The sales mart, the city lookup and the delivery model: results, reruns and what is stored."""

import datetime as dt
import os
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import cities, delivery_model, mart, trends
from tests.example import line, order, review, small_tables, tables_of


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_mart_keeps_lines_with_missing_parts(spark, scratch):
    t = small_tables(
        spark, shoppers=[("c1", "u1", 1, "x", "SP")], merchants=[("s1", 1, "x", "RJ")], products=[("p1", None, *[1] * 7)],
        shop_orders=[order("o1", "c1", "2020-01-31 23:59:00", "2020-02-02 00:01:00", estimated="2020-02-01"),
                     order("o2", "c9", "2020-02-01"), order("o3", "c1", "2020-02-01", status="shipped")],
        order_lines=[line("o1"), line("o1"), line("o2", product="p9", seller="s9"), line("o3")],
        order_reviews=[review("a", "o1", 2, answered="2020-03-01"), review("b", "o1", 4, answered="2020-03-02")])
    expected = [("o1", 1, "2020-01", "u1", "SP", "s1", "RJ", "p1", "unknown", D("10.00"), D("1.00"), D("11.00"), 2, True, 4),
                ("o2", 1, "2020-02", None, None, "s9", None, "p9", None, D("10.00"), D("1.00"), D("11.00"), None, None, None)]
    for _ in range(2):  # a rerun replaces the mart
        assert sorted(rows(mart.build_sales_mart(spark, t, scratch)), key=lambda r: r[0]) == expected
    assert mart.sales_mart(spark, t, scratch).count() == 2


def test_mart_gives_the_monthly_revenue_and_reads_only_the_asked_months(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    mart.build_sales_mart(spark, folder, scratch)
    sales = mart.sales_mart(spark, folder, scratch)
    months = (sales.groupBy("year_month").agg(F.countDistinct("order_id"), F.sum("value").cast("decimal(20,2)"))
              .orderBy("year_month"))
    assert rows(months) == rows(trends.monthly_revenue(spark, folder))
    board = mart.seller_dashboard(sales, "2020-03", "2020-04")
    plan = board._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan and "2020-03" in plan
    assert board.agg(F.sum("revenue_brl")).first()[0] == sum(r[2] for r in rows(months) if r[0] in ("2020-03", "2020-04"))


def test_seller_dashboard(spark):
    board = mart.seller_dashboard(mart.wide_lines(spark, tables_of(spark)), "2017-01", "2017-12")
    # Seller s1: order o1 took 1 day and has a score of 5, o2 took 10 days and its latest score is 3.
    assert sorted(rows(board)) == [("s1", 2, D("295.00"), D("5.5"), 0, D("4.00")),
                                   ("s2", 1, D("25.01"), D("10.0"), 0, D("3.00"))]


def test_city_keys():
    assert [cities.city_key(c) for c in ("São  Paulo / SP", " SÃO PAULO\t", "São Paulo", "/ x", "  ", "d'Oeste")] \
        == ["sao paulo", "sao paulo", "sao paulo", "", "", "d'oeste"]


def test_cities_take_their_most_frequent_spelling(spark, scratch):
    point = (D("1.000000"), D("1.000000"))
    t = small_tables(spark, shoppers=[("c1", "u1", 1, "São Paulo", "SP"), ("c1", "u1", 1, "São Paulo", "SP"),
                                      ("c2", "u2", 1, None, "SP"), ("c3", "u3", 1, "sao paulo", "RJ")],
                     merchants=[("s1", 1, "sao paulo / sp", "SP"), ("s2", 1, " ", "SP")],
                     geo_samples=[(1, *point, "Itu", "SP"), (1, *point, "ITU", "SP"), (1, *point, "SAO PAULO", "SP")])
    for _ in range(2):
        assert sorted(rows(cities.standardize_city_names(spark, t, scratch))) == [
            ("RJ", "sao paulo", "sao paulo", 1, 1), ("SP", "itu", "ITU", 2, 2), ("SP", "sao paulo", "São Paulo", 3, 4)]
    lookup = {(r.state, r.city): r.city_key for r in cities.city_lookup(spark, t, scratch).collect()}
    assert lookup["SP", "sao paulo / sp"] == "sao paulo" and len(lookup) == 6


def _deliveries(spark, count):
    """Made-up deliveries: seller s0 takes 5 days, s1 takes 20, and the last tenth of the buyers is new."""
    rng, orders, sold = random.Random(5), [], []
    for i in range(count):
        start = dt.datetime(2020, 1, 1) + dt.timedelta(days=i * 300 // count)
        seller = f"s{rng.randint(0, 1)}"
        days = (5 if seller == "s0" else 20) + rng.randint(-1, 1)
        orders.append(order(f"o{i}", f"c{i}", str(start), str(start + dt.timedelta(days=days))))
        sold.append(line(f"o{i}", seller=seller if i < count - 1 else "new"))
    return small_tables(spark, shop_orders=orders, order_lines=sold, merchants=[("s0", 1, "x", "SP"), ("s1", 1, "x", "RJ")])


def test_model_learns_each_sellers_pace_and_is_saved(spark, scratch):
    t = _deliveries(spark, 600)
    predicted = delivery_model.predict_delivery_days(spark, t, scratch)
    found = {r.order_id: r.predicted_days for r in predicted.collect()}
    purchased = {f"o{i}" for i in range(600) if i * 300 // 600 > 299 - 90}
    assert set(found) == purchased and all(days >= 0 for days in found.values())
    model = delivery_model.saved_delivery_model(spark, t, scratch)
    errors = model.errors(spark).first()
    assert errors.tested_orders == len(purchased) and errors.mean_error < 2 < errors.median_error
    # Orders without any known seller or state still get a prediction.
    unseen = spark.createDataFrame([("s0", "SP", "", False), ("x", "y", "z", True)],
                                   "seller_id string, seller_state string, customer_state string, same_state boolean")
    pace = {r.seller_id: r.predicted_days for r in model.predict(unseen).collect()}
    assert pace["s0"] == pytest.approx(5, abs=1.5) and pace["x"] >= 0


def test_predictions_ignore_what_happens_later(spark, scratch):
    """Orders of the test span may change their receipt without changing any prediction."""
    t = _deliveries(spark, 300)
    later = t.shop_orders.withColumn("order_delivered_customer_date", F.when(
        F.col("order_purchase_timestamp") > "2020-10-01", F.expr("order_purchase_timestamp + interval 99 days"))
        .otherwise(F.col("order_delivered_customer_date")))
    changed = type(t).of(spark, **{**t.frames, "shop_orders": later})
    before, after = ({r.order_id: r.predicted_days for r in delivery_model.predict_delivery_days(spark, x, f"{scratch}/{i}")
                      .collect()} for i, x in enumerate((t, changed)))
    assert before == pytest.approx(after)


def test_better_than_the_median_on_real_sizes(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.1")
    delivery_model.predict_delivery_days(spark, folder, scratch)
    errors = delivery_model.saved_delivery_model(spark, folder, scratch).errors(spark).first()
    assert errors.learned_orders > 5000 and errors.mean_error <= 0.95 * errors.median_error


def test_nothing_to_learn_from(spark, scratch):
    t = small_tables(spark, shop_orders=[order("o1", "c1", "2020-01-01", "2020-01-03 00:00:00")], order_lines=[line("o1")])
    assert delivery_model.predict_delivery_days(spark, t, scratch).count() == 0
    assert delivery_model.predict_delivery_days(spark, small_tables(spark), f"{scratch}/none").count() == 0
