"""Batch jobs: the setup job that stores clean tables, and the report run over them.

``ingest_marketplace`` reads the nine raw tables, types them, collapses exact
repeats, quarantines rows that break a required column, a key or a parent
link, and writes the clean tables and the quarantined rows under one root.
``run_all_reports`` runs the eighteen business reports over that clean store
and saves each result.

Every run writes a new version and publishes it when all nine tables are
complete, so a stopped run leaves the store as it was, and earlier results stay
readable.  Earlier versions may be deleted once nothing reads them.  Tables are
written parents first, and each child is screened against its parent as stored
(read back from disk), which also cuts the lineage between steps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.model import KEYS, LINKS, REQUIRED, SCHEMAS, TABLE_NAMES
from tallyhouse.operators.relations import joined_once
from tallyhouse.plans import categories, customers, geography, payments, sellers, totals, trends
from tallyhouse.sources.readers import Tables, tables, typed
from tallyhouse.sources.store import latest, new_version, publish, source_tag, work_root, write_table

# Parents before children, so every link is checked against a stored parent.
SCREEN_ORDER = (
    "shoppers",
    "products",
    "category_names",
    "merchants",
    "geo_samples",
    "shop_orders",
    "order_lines",
    "order_payments",
    "order_reviews",
)

# Links checked for each child, in the order they are applied.
CHILD_LINKS = {
    "shop_orders": ("orders_customer",),
    "order_lines": ("items_order", "items_product", "items_seller"),
    "order_payments": ("payments_order",),
    "order_reviews": ("reviews_order",),
}


def _any(conditions) -> F.Column:
    conditions = list(conditions)
    return reduce(lambda a, b: a | b, conditions) if conditions else F.lit(False)


def missing_parents(name: str, rows: DataFrame, parents: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """For each link of a table, the parent keys that its rows name and the stored parent lacks.

    Only keys are shuffled for this.  The few that are missing are stored in
    ``folder``, so Spark knows their size and need not shuffle the rows to mark orphans.
    """
    missing = {}
    for link in CHILD_LINKS.get(name, ()):
        _, ccol, parent, pcol = LINKS[link]
        (rows.select(F.col(ccol).alias("key")).where("key IS NOT NULL").distinct()
         .join(parents[parent].select(F.col(pcol).alias("key")), "key", "left_anti").write.parquet(f"{folder}/{link}"))
        missing[link] = rows.sparkSession.read.schema(T.StructType().add("key", SCHEMAS[name][ccol].dataType)) \
            .parquet(f"{folder}/{link}")
    return missing


def screen(name: str, rows: DataFrame, missing: dict[str, DataFrame]) -> DataFrame:
    """Distinct typed rows of one table with a ``reason`` column (NULL when the row is kept).

    Reasons, first match wins: ``null_required`` when a required column is
    NULL, ``duplicate_key`` when the key also appears on another distinct row,
    then ``orphan:<link>`` when a parent key is not among the stored parent's.
    ``missing`` holds the missing parent keys of each link.
    """
    columns = SCHEMAS[name].fieldNames()
    key = KEYS.get(name)
    # Copies share their key, so rows dealt by key are shuffled once for both steps.
    d = (rows.repartition(*key) if key else rows).distinct()
    reason = F.when(_any(F.col(c).isNull() for c in REQUIRED.get(name, ())), F.lit("null_required"))
    if key:
        # Copies are gone by now, so a key has one row unless it clashes.
        d = d.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*key)))
        reason = reason.when((F.col("_n") > 1) & ~_any(F.col(k).isNull() for k in key), F.lit("duplicate_key"))
    for link, keys in missing.items():
        child = F.col(LINKS[link][1])
        d = d.join(keys.withColumnRenamed("key", f"_no_{link}"), child == F.col(f"_no_{link}"), "left")
        reason = reason.when(child.isNull() | F.col(f"_no_{link}").isNotNull(), F.lit(f"orphan:{link}"))
    return d.select(*columns, reason.alias("reason"))


def _kept(spark: SparkSession, version: str, name: str, kept: bool = True) -> DataFrame:
    """The rows of a stored table that were kept, or those set aside with ``table_name`` and ``reason``."""
    rows = spark.read.schema(_stored_schema(name)).parquet(f"{version}/{name}.parquet") \
        .where(F.col("kept") == kept).drop("kept")
    return rows.drop("reason") if kept else rows.withColumn("table_name", F.lit(name))


def _stored_schema(name: str) -> T.StructType:
    return T.StructType([*SCHEMAS[name].fields]).add("reason", "string").add("kept", "boolean")


def ingest_marketplace(spark: SparkSession, source, root: str | None = None) -> DataFrame:
    """Read, clean, check and store the nine tables; one row of counts per table.

    ``clean_tables`` and ``quarantined_rows`` read what is stored under
    ``root``.  A missing or mistyped input table raises before anything is
    written.
    """
    t = tables(spark, source)
    version = new_version(f"{root or work_root(spark, 'store', source_tag(source))}/tables")
    raw = {name: t.raw(name) for name in TABLE_NAMES}  # validates every schema first
    stored: dict[str, DataFrame] = {}
    for name in SCREEN_ORDER:
        rows = typed(name, raw[name])
        missing = missing_parents(name, rows, stored, f"{version}/missing")
        # One pass writes both parts, so nothing is computed twice or kept in memory.
        (screen(name, rows, missing).withColumn("kept", F.col("reason").isNull())
         .write.partitionBy("kept").parquet(f"{version}/{name}.parquet"))
        stored[name] = _kept(spark, version, name)
    publish(spark, version)

    def tally(df: DataFrame, name: str, measure: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(measure).alias("measure"), "n")

    tallies = []
    for name in TABLE_NAMES:
        tallies += [tally(raw[name], name, "rows_read"), tally(stored[name], name, "rows_stored"),
                    tally(_kept(spark, version, name, False), name, "rows_quarantined")]
    # 27 one-row counts folded into one row per table.
    return (reduce(DataFrame.unionByName, tallies).groupBy("table_name")
            .agg(*[F.sum(F.when(F.col("measure") == m, F.col("n"))).cast("long").alias(m)
                   for m in ("rows_read", "rows_stored", "rows_quarantined")]))


def _ingest_sql() -> str:
    """Reference SQL for the counts of ``ingest_marketplace``, over the raw tables."""
    from tallyhouse.plans.oracle import text_time
    from tallyhouse.model import TEXT_TIME_COLUMNS

    ctes, selects = [], []
    for name in SCREEN_ORDER:
        cols = ", ".join(f"{text_time(c)} AS {c}" if name == "shop_orders" and c in TEXT_TIME_COLUMNS
                         else c for c in SCHEMAS[name].fieldNames())
        ctes.append(f"d_{name} AS (SELECT DISTINCT {cols} FROM {name})")
        bad = [f"{c} IS NULL" for c in REQUIRED.get(name, ())]
        key = KEYS.get(name)
        if key:
            k = ", ".join(key)
            bad.append(f"({k}) IN (SELECT ({k}) FROM d_{name} GROUP BY {k} HAVING count(*) > 1)")
        for link in CHILD_LINKS.get(name, ()):
            _, ccol, parent, pcol = LINKS[link]
            bad.append(f"{ccol} NOT IN (SELECT {pcol} FROM k_{parent} WHERE {pcol} IS NOT NULL)")
        where = " OR ".join(f"({b})" for b in bad) if bad else "FALSE"
        ctes.append(f"k_{name} AS (SELECT * FROM d_{name} WHERE NOT coalesce({where}, FALSE))")
    for name in TABLE_NAMES:
        selects.append(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
                       f"(SELECT count(*) FROM k_{name}) AS rows_stored, "
                       f"(SELECT count(*) FROM d_{name}) - (SELECT count(*) FROM k_{name}) "
                       f"AS rows_quarantined")
    return "WITH " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects)


INGEST_MARKETPLACE_SQL = _ingest_sql()


def clean_tables(spark: SparkSession, root: str) -> Tables:
    """The clean tables stored by the last complete ``ingest_marketplace`` under ``root``."""
    version = latest(spark, f"{root}/tables")
    return Tables(spark, None, "frames", {name: _kept(spark, version, name) for name in TABLE_NAMES}, True)


def quarantined_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of a table that the last complete ``ingest_marketplace`` set aside, with table and reason."""
    return _kept(spark, latest(spark, f"{root}/tables"), name, False)


# The eighteen business reports, with their default parameters.
BUSINESS_REPORTS = {
    "order_status_mix": totals.order_status_mix,
    "total_revenue": totals.total_revenue,
    "headline_volumes": totals.headline_volumes,
    "monthly_revenue": trends.monthly_revenue,
    "mom_revenue_growth": trends.mom_revenue_growth,
    "seasonal_revenue": trends.seasonal_revenue,
    "top_categories": categories.top_categories,
    "bottom_categories": categories.bottom_categories,
    "category_freight_burden": categories.category_freight_burden,
    "top_states": geography.top_states,
    "bottom_states": geography.bottom_states,
    "average_order_value": totals.average_order_value,
    "repeat_buyer_rate": customers.repeat_buyer_rate,
    "buyer_frequency_segments": customers.buyer_frequency_segments,
    "payment_method_mix": payments.payment_method_mix,
    "top_sellers": sellers.top_sellers,
    "slowest_sellers": sellers.slowest_sellers,
    "delivery_speed_vs_review": sellers.delivery_speed_vs_review,
}


def run_all_reports(spark: SparkSession, source, root: str | None = None,
                    ingest: bool = True) -> DataFrame:
    """Set up the clean store from ``source``, run the eighteen reports over it and save each.

    ``saved_report`` reads the results of the last complete run.
    Returns one row per report with the number of rows its saved result holds.
    With ``ingest=False`` the clean store already under ``root`` is used as is.
    """
    root = root or work_root(spark, "store", source_tag(source))
    if ingest:
        ingest_marketplace(spark, source, root)
    version, counts = new_version(f"{root}/reports"), []
    with joined_once(clean_tables(spark, root)) as clean:
        for name, report in BUSINESS_REPORTS.items():
            path = write_table(report(spark, clean), version, name)
            counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                          .select(F.lit(name).alias("report_name"), "rows"))
    publish(spark, version)
    return reduce(DataFrame.unionByName, counts)


def saved_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A report's result as saved by the last complete ``run_all_reports`` under ``root``."""
    return spark.read.parquet(f"{latest(spark, f'{root}/reports')}/{name}.parquet")
