"""One name for each city, whatever its spelling.

City names are free text: case, accents, stray spaces and a state after a slash
vary.  Spark has no function that takes accents apart, so the key of a spelling is
made in Python, once for each different spelling rather than for each row.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.sources.readers import tables
from tallyhouse.sources.store import latest_table, replace_table, source_tag, work_root

#: Where city names stand: table, city column, state column.
CITY_COLUMNS = (
    ("shoppers", "customer_city", "customer_state"),
    ("merchants", "seller_city", "seller_state"),
    ("geo_samples", "geolocation_city", "geolocation_state"),
)

#: Unicode's white space characters.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def city_key(city: str) -> str:
    """The text before the first slash in lower case, without accents and needless spaces."""
    letters = unicodedata.normalize("NFD", city.partition("/")[0].lower())
    return _SPACES.sub(" ", "".join(c for c in letters if unicodedata.category(c) != "Mn")).strip(" ")


@F.pandas_udf(StringType())
def _keys(cities: pd.Series) -> pd.Series:
    return cities.map(city_key)


def _lookup_root(spark: SparkSession, source, root: str | None) -> str:
    return root or work_root(spark, "cities", source_tag(source))


def standardize_city_names(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Store the lookup from spellings to cities, and list the cities with their most frequent spelling.

    Ties go to the smallest spelling in code point order.  Cities of one name in
    two states stay two cities.  ``city_lookup`` reads the stored lookup.
    """
    t = tables(spark, source)
    named = reduce(DataFrame.union, [t.table(table).select(F.col(state).alias("state"), F.col(city).alias("city"))
                                     for table, city, state in CITY_COLUMNS])
    spellings = named.where("city IS NOT NULL").groupBy("state", "city").agg(F.count(F.lit(1)).alias("rows"))
    lookup = replace_table(spellings.withColumn("city_key", _keys("city")).where("city_key <> ''"),
                           _lookup_root(spark, source, root))
    return (lookup.groupBy("state", "city_key")
            .agg(F.min(F.struct(-F.col("rows"), "city")).alias("best"), F.count(F.lit(1)).alias("spellings"),
                 F.sum("rows").alias("rows"))
            .select("state", "city_key", F.col("best.city").alias("city_name"), "spellings", "rows"))


def city_lookup(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """The stored lookup: state and city as received, city_key, and rows with this spelling."""
    return latest_table(spark, _lookup_root(spark, source, root)).select("state", "city", "city_key", "rows")
