"""Reports whose output is an estimate, checked against brute-force answers.

The sketches and the quantile summary are compared with exact counts and
sorted lists computed in DuckDB over the same tables; the freight estimate is
recomputed from its stated rule.
"""

import os
from decimal import Decimal

import pytest

from tallyhouse.plans import categories, geography, totals
from tallyhouse.plans.geography import _JUDGED_SQL
from tallyhouse.plans.oracle import CATEGORY_CTE
from tests import compare


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_sketch_counts_stay_near_exact_counts(spark, folder):
    approx = totals.approx_headline_volumes(spark, folder).first().asDict()
    exact = totals.headline_volumes(spark, folder).first().asDict()
    assert approx["line_items"] == exact["line_items"]
    for col in ("delivered_orders", "customers", "sellers", "products"):
        # rsd 0.01: five standard errors, plus one for the smallest counts.
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col] + 1, col


def test_quantiles_are_true_ranks_within_the_error_bound(spark, folder):
    con = compare.duck(folder)
    days = {state: sorted(v) for state, v in con.execute(
        f"WITH {_JUDGED_SQL} SELECT customer_state, list(days) FROM j GROUP BY 1").fetchall()}
    got = geography.approx_delivery_days_quantiles(spark, folder).collect()
    assert {r["state"] for r in got} == set(days)
    for r in got:
        values = days[r["state"]]
        n = len(values)
        assert r["orders"] == n
        slack = 1 + n / 10000
        for p, v in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            below = sum(1 for x in values if x < v)
            at_most = sum(1 for x in values if x <= v)
            assert below - slack <= p * n <= at_most + slack, (r["state"], p, v)


def test_freight_estimate_follows_its_rule(spark, folder):
    con = compare.duck(folder)
    sums = {c: (n, p, f) for c, n, p, f in con.execute(
        f"WITH {CATEGORY_CTE} SELECT category, count(*), sum(price), sum(freight_value) "
        "FROM cl GROUP BY 1").fetchall()}
    all_p = sum(p for _, p, _ in sums.values())
    all_f = sum(f for _, _, f in sums.values())
    got = categories.freight_loss_estimate(spark, folder).collect()
    assert {r["category"] for r in got} == set(sums)
    cent = Decimal("0.01")
    for r in got:
        n, p, f = sums[r["category"]]
        assert (r["lines"], r["price_brl"], r["freight_brl"]) == (n, p, f)
        excess = max(f - p * all_f / all_p, Decimal(0)) if all_p else None
        if excess is not None:
            assert abs(r["excess_freight_brl"] - excess) <= cent
        # The default cut is 10 percent of the freight.
        assert abs(r["saving_brl"] - f / 10) <= cent
    excesses = [r["excess_freight_brl"] for r in got]
    assert excesses == sorted(excesses, reverse=True)
