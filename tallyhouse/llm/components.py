"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, group.

    ``links`` has two columns of ids, in either order; repeated links, links to
    oneself and links with a null are harmless.  Ids that are the smallest of
    their group, or in no link, get no row.

    Every round first links the larger neighbours of an id, then the id itself, to
    the smallest neighbour, until only stars are left.  Minima are aggregated
    before they are shuffled and the joins can be split, so a group may hold a
    large part of all ids.
    """
    a, b = (F.col(c) for c in links.columns)
    links = stored(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("group"))
                   .where(a != b).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("group"), F.col("id")))
        nearest = both.groupBy("id").agg(F.least(F.min("group"), F.col("id")).alias("least"))
        larger = (both.join(nearest, "id").where(F.col("group") > F.col("id"))
                  .select(F.col("group").alias("id"), F.col("least").alias("group")).distinct())
        lowest = larger.groupBy("id").agg(F.min("group").alias("least"))
        links = stored(larger.join(lowest, "id")
                       .select(F.explode(F.array(F.struct(F.col("id"), F.col("least").alias("group")),
                                                 F.struct(F.col("group").alias("id"), F.col("least").alias("group"))))
                               .alias("link"))
                       .select("link.*").where(F.col("id") != F.col("group")).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "group"))).first()
        if now == state:
            return links
        state = now
