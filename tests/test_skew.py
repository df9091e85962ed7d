"""A hot join key is split across tasks, and splitting it changes no result.

The tables are the sf0.01 ones with a third of the orders moved to one
account and a third of the lines moved to one seller; the moves are made up
for the test.  With the skew thresholds lowered and broadcasting off, the
joins on those keys must be planned as split sort-merge joins, and the
reports must return the same rows as with the session's usual settings.
"""

import os

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans import geography
from tallyhouse.sources.readers import Tables, read_raw
from tests import compare

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

NAMES = ("shop_orders", "order_lines", "shoppers", "merchants", "products",
         "category_names", "order_payments", "order_reviews", "geo_samples")


@pytest.fixture(scope="module")
def hot_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    frames = {name: read_raw(spark, root, name) for name in NAMES}
    hot_account = frames["shoppers"].agg(F.min("customer_id")).first()[0]
    hot_seller = frames["merchants"].agg(F.min("seller_id")).first()[0]
    third = F.abs(F.xxhash64("order_id")) % 3 == 0
    frames["shop_orders"] = frames["shop_orders"].withColumn(
        "customer_id", F.when(third, F.lit(hot_account)).otherwise(F.col("customer_id")))
    frames["order_lines"] = frames["order_lines"].withColumn(
        "seller_id", F.when(third, F.lit(hot_seller)).otherwise(F.col("seller_id")))
    return Tables.of(spark, **frames)


def _run_with(spark, conf, report, t):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        df = report(spark, t)
        rows = compare.rows_of_spark(df)
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    return rows, plan


@pytest.mark.parametrize("report", [geography.top_states, geography.seller_state_flow])
def test_hot_key_is_split_without_changing_results(spark, hot_tables, report):
    split_rows, plan = _run_with(spark, SKEW_CONF, report, hot_tables)
    assert "skew=true" in plan
    usual_rows, _ = _run_with(spark, {}, report, hot_tables)
    assert compare.diff(split_rows, usual_rows) is None
