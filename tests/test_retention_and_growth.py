"""Win-back coupons, growth, offenders, reviews and open orders over made-up, hand-worked rows."""

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from tallyhouse.plans import customers, fulfilment, growth, reviews, sellers
from tallyhouse.sources.store import latest_table
from tests.example import line, order, review, small_tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def returning(spark):
    """Buyer u1 orders three times on one date through two accounts, then 31 days later; u2 orders once."""
    return small_tables(spark, shoppers=[("c1", "u1", 1, "x", "SP"), ("c2", "u1", 1, "x", "SP"), ("c3", "u2", 1, "x", "SP")],
                        shop_orders=[
                            order("b", "c1", "2020-01-01 08:00:00"), order("b", "c1", "2020-01-01 08:00:00"),
                            order("a", "c2", "2020-01-01 09:00:00"), order("c", "c2", "2020-01-01 09:00:00"),
                            order("d", "c1", "2020-02-01"), order("e", "c3", "2020-02-10"),
                            order("stray", "c9", "2020-02-10"), order("late", "c3", "2020-04-01", status="created")])


def test_time_to_next_order(spark, returning):
    # 91 days from the first date to the latest purchase, 60 from order d and 51 from order e.
    assert rows(customers.time_to_next_order(spark, returning)) == [
        (30, 5, 2, 3, D("40.00"), D("0.00")), (60, 4, 3, 1, D("75.00"), D("10.33")), (90, 3, 3, 0, D("100.00"), D("10.33"))]


def test_three_marks_without_orders(spark):
    assert rows(customers.time_to_next_order(spark, small_tables(spark))) == [
        (mark, 0, 0, 0, None, None) for mark in (30, 60, 90)]


def test_coupons_and_rerun(spark, returning, scratch):
    first_date, d, e = day("2020-01-01"), day("2020-02-01"), day("2020-02-10")
    # Of the orders at 9:00 on the first date the one with the greater id is the last.
    expected = [("u1", "c", 30, first_date + dt.timedelta(30), d), ("u1", "d", 30, d + dt.timedelta(30), None),
                ("u1", "d", 60, d + dt.timedelta(60), None), ("u2", "e", 30, e + dt.timedelta(30), None)]
    before = customers.winback_coupon_list(spark, returning, scratch)
    assert sorted(rows(before)) == expected
    assert sorted(rows(customers.winback_coupon_list(spark, returning, scratch))) == expected
    assert sorted(rows(latest_table(spark, scratch))) == sorted(rows(before)) == expected


def test_growth_drag(spark):
    t = small_tables(
        spark, shoppers=[("c1", "u1", 1, "x", "SP"), ("c2", "u2", 1, "x", "RJ")],
        products=[("p1", "moveis", *[1] * 7), ("p2", None, *[1] * 7)], category_names=[("moveis", "furniture")],
        shop_orders=[order("now", "c1", "2020-12-31"), order("then", "c1", "2019-12-31"), order("old", "c2", "2018-12-31"),
                     order("first", "c2", "2020-01-01"), order("stray", "c9", "2020-06-01"), order("bare", "c2", "2020-06-02")],
        order_lines=[line("now", price="100.00", freight="10.00"), line("then", price="200.00", freight="50.00"),
                     line("old", price="999.00"), line("first", product="p2", price="0.00", freight="3.00"),
                     line("stray", product="lost", price="7.00")])
    # The periods are 2020 and 2019; order "old" is before both, yet counts for the buyer's segment.
    assert rows(growth.growth_drag_report(spark, t)) == [
        ("category", "furniture", D("250.00"), D("110.00"), D("-140.00"), D("25.00"), D("10.00")),
        ("category", "unknown", D("0.00"), D("3.00"), D("3.00"), None, None),
        ("segment", "2-3 orders", D("250.00"), D("113.00"), D("-137.00"), D("25.00"), D("13.00")),
        ("state", "SP", D("250.00"), D("110.00"), D("-140.00"), D("25.00"), D("10.00")),
        ("state", "RJ", D("0.00"), D("3.00"), D("3.00"), None, None)]
    assert rows(growth.growth_drag_report(spark, small_tables(spark))) == []


def test_states_that_move_alike(spark):
    sold = {"A": (1, 2, 3), "B": (2, 4, 6), "C": (3, 2, 1), "D": (5, 5, 5), "E": (0, 0, 9), "big": (99, 99, 99), "low": (1, 0, 0)}
    orders = [(f"{s}{m}", s, f"2020-0{m}-15", v) for s, values in sold.items() for m, v in enumerate(values, 1) if v]
    t = small_tables(spark, shoppers=[(s, s, 1, "x", s) for s in sold], shop_orders=[order(o, s, d) for o, s, d, _ in orders],
                     order_lines=[line(o, price=f"{v}.00", freight="0.00") for o, _, _, v in orders])
    got = {(a, b): (c, r) for a, b, c, r in rows(growth.match_experiment_states(spark, t, skip_top=1, skip_bottom=1))}
    assert list(got) == [(a, b) for a in "ABCDE" for b in "ABCDE" if a < b]
    assert got["A", "B"] == (pytest.approx(1), 0.5) and got["A", "C"] == (pytest.approx(-1), 1.0)
    # State D doesn't vary; E sells nothing in the first two months.
    assert got["A", "D"] == (None, pytest.approx(0.4)) and got["A", "E"][0] == pytest.approx(math.sqrt(3) / 2)
    assert rows(growth.match_experiment_states(spark, t)) == []


def test_repeat_offenders(spark):
    # Two orders a month; "slow" breaches in November, December, January and March and has no lines in February.
    days = {"slow": {"2019-11": 15, "2019-12": 20, "2020-01": 15, "2020-03": 15, "2020-04": 14},
            "once": {"2020-01": 30, "2020-02": 3}, "few": {"2020-01": 30}}
    orders = [(f"{s}{m}{i}", s, dt.datetime.fromisoformat(f"{m}-01"), n) for s, months in days.items()
              for m, n in months.items() for i in range(2)]
    t = small_tables(spark, order_lines=[line(o, seller=s) for o, s, _, _ in orders], shop_orders=[
        order(o, "c", str(start), str(start + dt.timedelta(n))) for o, _, start, n in orders])
    assert rows(sellers.sla_repeat_offenders(spark, t, min_orders=4)) == [("slow", 5, 4, 3, "2020-03")]
    assert rows(sellers.sla_repeat_offenders(spark, t, min_orders=11)) == []


def test_review_terms(spark):
    t = small_tables(spark, order_reviews=[
        review("r1", "o1", 1, "Não chegou, NÃO!", "Atraso\n"), review("r1", "o1", 1, "Não chegou, NÃO!", "Atraso\n"),
        review("r2", "o2", 2, "chegou2dias"), review("r3", "o3", 5, "é bom 👍"), review("r4", "o4", 3, "chegou"),
        review("r5", "o5", 4, "123 !!"), review("r6", "o6", 5)])
    assert sorted(rows(reviews.review_terms_by_score(spark, t))) == sorted([
        ("atraso", 1, 0, D("50.00"), D("0.00")), ("não", 1, 0, D("50.00"), D("0.00")),
        ("chegou", 2, 0, D("100.00"), D("0.00")), ("dias", 1, 0, D("50.00"), D("0.00")),
        ("é", 0, 1, D("0.00"), D("100.00")), ("bom", 0, 1, D("0.00"), D("100.00"))])
    only_bad = small_tables(spark, order_reviews=[review("r1", "o1", 1, "ruim")])
    assert rows(reviews.review_terms_by_score(spark, only_bad)) == [("ruim", 1, 0, D("100.00"), None)]


def test_score_drivers(spark):
    made = [("o1", "2020-01-03", 5, "10.00"), ("o2", "2020-01-05", 3, "30.00"), ("o3", "2020-01-07", 1, "20.00")]
    t = small_tables(spark, shop_orders=[order(o, "c", "2020-01-01", f"{r} 00:00:00", estimated="2020-01-05")
                                         for o, r, _, _ in made] + [order("undated", "c", "2020-01-01")],
                     order_lines=[line(o, price=p) for o, _, _, p in made] + [line("undated")],
                     # Only the later of an order's two reviews counts.
                     order_reviews=[review(o, o, s, answered="2020-02-02") for o, _, s, _ in made] + [
                         review("early", "o1", 1, answered="2020-02-01"), review("u", "undated", 1)])
    got = {factor: (orders, c) for factor, orders, c in rows(reviews.review_score_drivers(spark, t))}
    assert got == {"delivery_days": (3, pytest.approx(-1)), "days_late": (3, pytest.approx(-1)),
                   "order_value": (3, pytest.approx(-0.5)), "freight_value": (3, None), "line_count": (3, None)}
    nothing = rows(reviews.review_score_drivers(spark, small_tables(spark)))
    assert [n for _, n, _ in nothing] == [0] * 5 and {c for *_, c in nothing} == {None}


def test_overdue_open_orders(spark):
    t = small_tables(spark, shop_orders=[
        order("new", "c", "2020-03-10 23:00:00", status="created"),
        order("stuck", "c", "2020-01-01", status="shipped", estimated="2020-03-01", carrier="2020-01-02 10:00:00"),
        order("bare", "c", "2020-01-01", status="approved", estimated="2020-03-09", carrier="0000-00-00 00:00:00"),
        order("due", "c", "2020-01-01", status="shipped", estimated="2020-03-10"),
        order("gone", "c", "2020-01-01", status="canceled", estimated="2020-02-01"),
        order("undated", "c", "2020-01-01", status="shipped", estimated=None)],
        order_lines=[line("stuck", 1, seller="s1"), line("stuck", 1, seller="s1"), line("stuck", 2, seller="s1"),
                     line("stuck", 3, seller="s2", price="5.00")])
    assert rows(fulfilment.overdue_open_orders(spark, t)) == [
        ("stuck", "shipped", 9, True, 2, D("28.00")), ("bare", "approved", 1, False, 0, D("0.00"))]
