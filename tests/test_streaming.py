"""Streaming jobs: rows arriving in several files, out of order, repeated, with a restart.

The final stored results must equal the batch reports over everything that
arrived.  The rows are the made-up example marketplace.
"""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.model import RAW_SCHEMAS
from tallyhouse.plans import totals, trends
from tallyhouse.sources.readers import load_table
from tallyhouse.streaming import orders as streams
from tests import compare
from tests.example import lines_rows, orders_rows


def _arrow_type(t):
    name = t.simpleString()
    if name == "string":
        return pa.string()
    if name == "int":
        return pa.int32()
    if name.startswith("decimal"):
        p, s = name[8:-1].split(",")
        return pa.decimal128(int(p), int(s))
    if name == "timestamp_ntz":
        return pa.timestamp("us")
    raise ValueError(name)


def _write(folder, name, part, rows):
    schema = RAW_SCHEMAS[name]
    arrow = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    table = pa.table([pa.array(list(c), type=arrow.field(i).type) for i, c in enumerate(cols)],
                     schema=arrow)
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet/part-{part:03d}.parquet")


@pytest.fixture()
def arriving(scratch):
    """Lines arrive before their orders, a repeat arrives late; two rounds of files."""
    o, ln = orders_rows(), lines_rows()
    source = f"{scratch}/in"
    _write(source, "order_lines", 0, ln[:3])
    _write(source, "shop_orders", 0, o[2:4])
    first = [(source, "order_lines", 1, ln[3:6]), (source, "shop_orders", 1, o[:1])]
    later = [(source, "order_lines", 2, ln[6:] + ln[:1]), (source, "shop_orders", 2, o[4:] + o[:2])]
    return source, first, later


def _rows(df):
    return compare.rows_of_spark(df)


@pytest.mark.parametrize("job", ["ingest", "status", "monthly"])
def test_stream_survives_restart(spark, scratch, arriving, job):
    source, first, later = arriving
    state = f"{scratch}/state"
    run = {"ingest": streams.stream_ingest_orders, "status": streams.stream_order_status_counts,
           "monthly": streams.stream_monthly_revenue}[job]
    for args in first:
        _write(*args)
    run(spark, source, state, max_files_per_trigger=1)
    for args in later:
        _write(*args)
    # A fresh start from the same checkpoint picks up only the new files.
    got = _rows(run(spark, source, state, max_files_per_trigger=1))
    again = _rows(run(spark, source, state, max_files_per_trigger=1))
    if job == "ingest":
        expected = _rows(load_table(spark, source, "shop_orders").dropDuplicates())
    elif job == "status":
        expected = _rows(totals.order_status_mix(spark, source).drop("pct_of_total"))
    else:
        expected = _rows(trends.monthly_revenue(spark, source))
    assert compare.diff(got, expected) is None, compare.diff(got, expected)
    assert compare.diff(again, got) is None


def test_monthly_stream_matches_batch_on_tables(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = _rows(streams.stream_monthly_revenue(spark, folder, f"{scratch}/m"))
    assert compare.diff(got, _rows(trends.monthly_revenue(spark, folder))) is None


def test_status_stream_keeps_few_results(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "KEPT_RESULTS", 2)
    source, root = f"{scratch}/in", f"{scratch}/state"
    for part, row in enumerate(orders_rows()):
        _write(source, "shop_orders", part, [row])
    got = _rows(streams.stream_order_status_counts(spark, source, root, max_files_per_trigger=1))
    assert sorted(got) == [("canceled", 1), ("delivered", 4)]
    # Six batches ran; two results, their marks and nothing else are left.
    assert len(os.listdir(f"{root}/result")) == 3 and len(os.listdir(f"{root}/result/published")) == 2
