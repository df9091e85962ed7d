"""WARC records and the comparison of replicas with planted damage."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import fixity
from tallyhouse.llm.common import stored

# Made-up pages.
PAGES = [(i, f"http://example.org/{i}", f"<p>{'é text ' * (i * 37 % 3000)}</p>", "x") for i in range(120)]
PAGES += [(7, PAGES[7][1], PAGES[7][2], "x"), (500, None, None, None), (501, "http://a b\r\n", "", "")]
COLUMNS = "page_id bigint, url string, html string, record string"


@pytest.fixture(scope="module")
def records(spark):
    return stored(fixity.archive_pages(spark.createDataFrame(PAGES, COLUMNS).repartition(2), size=300_000), "records")


def test_archives_hold_the_pages(records):
    archives = {}
    for r in records.orderBy("archive", "offset").collect():
        assert r.offset == len(archives.setdefault(r.archive, b""))
        archives[r.archive] += bytes(r.record)
    assert len(archives) > 2
    bodies = []
    for data in archives.values():
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            size = int(re.search(rb"Content-Length: (\d+)", head)[1])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size:size + 4] == b"\r\n\r\n"
            bodies.append(rest[:size].decode())
            data = rest[size + 4:]
    assert sorted(bodies) == sorted(p[2] or "" for p in PAGES)


def test_damage_is_located(spark, records):
    rows = records.orderBy("archive", "offset").collect()
    lost, changed, nulled = rows[3], rows[40], rows[90]
    at = {name: (F.col("archive") == r.archive) & (F.col("offset") == r.offset)
          for name, r in (("lost", lost), ("changed", changed), ("nulled", nulled))}
    replica = records.where(~at["lost"]).withColumn("record", F.when(at["changed"], F.concat("record", F.lit(b"x")))
                                                    .when(~at["nulled"], F.col("record")))
    replica = replica.union(spark.createDataFrame([("new.warc", 5, b"y")], fixity.RECORDS))
    got = {tuple(r) for r in fixity.compare_replicas(records, replica).collect()}
    assert got == {(lost.archive, lost.offset, "missing"), (changed.archive, changed.offset, "changed"),
                   (nulled.archive, nulled.offset, "changed"), ("new.warc", 5, "extra")}


def test_equal_and_empty_replicas(records):
    assert fixity.compare_replicas(records, records.repartition(3)).count() == 0
    assert fixity.compare_replicas(records.limit(0), records.limit(0)).count() == 0
