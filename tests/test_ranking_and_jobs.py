"""Distributed ranking against brute force, the setup job, and plan shapes."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import global_row_number
from tallyhouse.operators.relations import joined_once
from tallyhouse.plans import jobs, sellers
from tallyhouse.plans.catalog import REPORTS
from tests import compare
from tests.example import tables_of


def test_global_row_number_matches_sorting(spark):
    random.seed(7)
    rows = [(f"s{i:04d}", random.choice([0, 5, 5, 10, 250, 999])) for i in range(2000)]
    df = spark.createDataFrame(rows, "seller_id string, revenue int").repartition(7)
    got = {r.seller_id: r.rank for r in
           global_row_number(df, [F.desc("revenue"), F.asc("seller_id")], "rank").collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {sid: i + 1 for i, (sid, _) in enumerate(expected)}


def test_seller_concentration_brute_force(spark):
    t = tables_of(spark)
    got = [tuple(r) for r in sellers.seller_revenue_concentration(spark, t).collect()]
    # Sellers s1 (295.00) and s2 (105.01) of 400.01: the top 1% and top 10% are both s1.
    assert [(g[0], str(g[1]), str(g[2])) for g in got] == [(2, "73.75", "73.75")]


def test_ingest_quarantines_and_reruns_the_same(spark, scratch):
    t = tables_of(spark)
    root = f"{scratch}/store"
    first = {r.table_name: (r.rows_read, r.rows_stored, r.rows_quarantined)
             for r in jobs.ingest_marketplace(spark, t, root).collect()}
    # Repeats collapse; the line of unknown order o9 is set aside.
    assert first["shop_orders"] == (6, 5, 0)
    assert first["order_lines"] == (8, 6, 1)
    assert first["shoppers"] == (5, 4, 0)
    assert first["order_payments"] == (6, 5, 0)
    quarantined = jobs.quarantined_rows(spark, root, "order_lines").collect()
    assert [(r.order_id, r.reason, r.table_name) for r in quarantined] == [
        ("o9", "orphan:items_order", "order_lines")]
    stored = jobs.clean_tables(spark, root).shop_orders
    before = stored.collect()
    assert dict(stored.dtypes)["order_delivered_customer_date"] == "timestamp_ntz"
    again = {r.table_name: (r.rows_read, r.rows_stored, r.rows_quarantined)
             for r in jobs.ingest_marketplace(spark, t, root).collect()}
    assert again == first
    assert stored.collect() == before  # the earlier version stays readable


def test_stopped_ingest_leaves_the_store(spark, scratch, monkeypatch):
    root = f"{scratch}/store"
    jobs.ingest_marketplace(spark, tables_of(spark), root)
    version = jobs.latest(spark, f"{root}/tables")

    def screen(name, rows, parents):
        if name == "order_lines":
            raise RuntimeError("stopped")
        return rows.withColumn("reason", F.lit(None).cast("string"))

    monkeypatch.setattr(jobs, "screen", screen)
    with pytest.raises(RuntimeError):
        jobs.ingest_marketplace(spark, tables_of(spark), root)
    assert jobs.latest(spark, f"{root}/tables") == version


def test_reports_on_clean_store_match_raw(spark, scratch):
    t = tables_of(spark)
    root = f"{scratch}/store"
    counts = dict(jobs.run_all_reports(spark, t, root).collect())
    assert set(counts) == set(jobs.BUSINESS_REPORTS)
    clean = jobs.clean_tables(spark, root)
    for name, report in jobs.BUSINESS_REPORTS.items():
        saved = compare.rows_of_spark(jobs.saved_report(spark, root, name))
        assert counts[name] == len(saved)
        assert compare.diff(saved, compare.rows_of_spark(report(spark, clean))) is None
        # The example's only defect is a stray line, which no report counts.
        assert compare.diff(saved, compare.rows_of_spark(report(spark, t))) is None, name


def test_rows_are_shuffled_once_to_screen_them(spark):
    t = tables_of(spark)
    plan = jobs.screen("order_lines", t.order_lines, {})._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_reports_in_a_row_share_their_joins(spark, scratch):
    root = f"{scratch}/store"
    jobs.ingest_marketplace(spark, tables_of(spark), root)
    with joined_once(jobs.clean_tables(spark, root)) as clean:
        for name in ("monthly_revenue", "top_categories", "top_states", "top_sellers", "repeat_buyer_rate"):
            plan = jobs.BUSINESS_REPORTS[name](spark, clean)._jdf.queryExecution().optimizedPlan().toString()
            assert "InMemoryRelation" in plan and "Join" not in plan.split("InMemoryRelation")[0], name


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plans_stay_in_the_jvm(spark, data_dir, name):
    """No report runs Python per row or pairs every row with every other."""
    df = REPORTS[name](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, (name, banned)
