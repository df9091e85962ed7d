"""Readers for the nine marketplace tables.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files) or ``<root>/<name>.csv``.  Every read uses a declared
schema.  Before reading, the stored schema is compared with the declared one
and a missing table, a missing column or a column of another type raises
``SchemaMismatch``, so a bad input fails loudly instead of reading as NULLs.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.times import ZERO_DATE, parse_text_time
from tallyhouse.model import RAW_SCHEMAS, SCHEMAS, TABLE_NAMES, TEXT_TIME_COLUMNS


class SchemaMismatch(ValueError):
    """A table is missing or does not have its declared columns and types."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _modified(spark: SparkSession, path: str) -> int | None:
    """Last modification time of a path, or None when nothing is there."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else None


# Stored schemas already checked, by (path, modification time): reading a
# footer is a round trip to storage that every report would otherwise repeat.
_CHECKED: dict[tuple[str, int], T.StructType] = {}


def _accepted_types(name: str, column: str) -> tuple[T.DataType, ...]:
    raw = RAW_SCHEMAS[name][column].dataType
    typed = SCHEMAS[name][column].dataType
    return (raw,) if raw == typed else (raw, typed)


def check_stored_schema(name: str, stored: T.StructType) -> None:
    """Raise SchemaMismatch unless ``stored`` has every declared column with its type."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for column in SCHEMAS[name].fieldNames():
        if column not in have:
            problems.append(f"missing column {column}")
        elif have[column] not in _accepted_types(name, column):
            problems.append(f"{column} is {have[column].simpleString()}, expected "
                            + " or ".join(t.simpleString() for t in _accepted_types(name, column)))
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_raw(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table as received, with its declared column types.

    Parquet keeps the stored types after the schema check; CSV is read as text
    and each column is cast with ``try_cast`` (see ``read_csv``).
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name}")
    path = table_path(root, name, fmt)
    modified = _modified(spark, path)
    if modified is None:
        raise SchemaMismatch(f"table {name}: nothing at {path}")
    if fmt == "csv":
        return read_csv(spark, path, name)
    if fmt != "parquet":
        raise ValueError(f"unsupported format {fmt}")
    stored = _CHECKED.get((path, modified))
    if stored is None:
        stored = spark.read.parquet(path).schema
        check_stored_schema(name, stored)
        _CHECKED[(path, modified)] = stored
    columns = SCHEMAS[name].fieldNames()
    schema = T.StructType([T.StructField(c, stored[c].dataType, True) for c in columns])
    return spark.read.schema(schema).parquet(path)


def _csv_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    columns = SCHEMAS[name].fieldNames()
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    reader = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", True)
    )
    if name == "order_reviews":
        # Review messages hold line breaks inside quotes; only this table
        # pays for reading each file as a whole.
        reader = reader.option("multiLine", True)
    return reader.csv(path)


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV file bound by position, casting each column to its declared type."""
    raw = _csv_text(spark, path, name)
    target = RAW_SCHEMAS[name]
    return raw.select(
        [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target.fields]
    )


def _failed(value: F.Column, ok: F.Column) -> F.Column:
    """Count of present, non-empty values for which ``ok`` is false."""
    return F.count_if(value.isNotNull() & (value != F.lit("")) & ~F.coalesce(ok, F.lit(False)))


def _time_ok(v: F.Column) -> F.Column:
    return (v == F.lit(ZERO_DATE)) | parse_text_time(v).isNotNull()


def _failure_counts(name: str, raw: DataFrame, fmt: str) -> dict[str, F.Column]:
    """Per column, the count of received values that fail their declared type."""
    checks = {}
    for f in (RAW_SCHEMAS[name] if fmt == "csv" else raw.schema).fields:
        v, text = F.col(f.name), isinstance(f.dataType, T.StringType)
        if f.name in TEXT_TIME_COLUMNS and (fmt == "csv" or text):
            checks[f.name] = _failed(v, _time_ok(v))
        elif fmt == "csv" and not text:
            checks[f.name] = _failed(v, v.try_cast(f.dataType).isNotNull())
        else:
            checks[f.name] = F.count_if(F.lit(False))
    return checks


def _as_received(spark: SparkSession, root: str, name: str, fmt: str) -> DataFrame:
    raw = read_raw(spark, root, name, fmt)
    return _csv_text(spark, table_path(root, name, fmt), name) if fmt == "csv" else raw


def type_failures(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Count, per column, received values that fail their declared type.

    Text times that are NULL, empty or the zero date are absent times, not
    failures; any other text that does not parse counts.  For CSV every other
    non-empty field that does not cast counts as well.
    """
    raw = _as_received(spark, root, name, fmt)
    checks = _failure_counts(name, raw, fmt)
    agg = raw.agg(*[c.alias(n) for n, c in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return agg.selectExpr(f"'{name}' AS table_name",
                          f"stack({len(checks)}, {stack}) AS (column_name, failed_values)")


def typed(name: str, df: DataFrame) -> DataFrame:
    """Declared typed columns of a table: text times become timestamps, nothing else changes."""
    out = []
    for f in SCHEMAS[name].fields:
        c = F.col(f.name)
        if f.name in TEXT_TIME_COLUMNS and isinstance(df.schema[f.name].dataType, T.StringType):
            c = parse_text_time(c)
        out.append(c.cast(f.dataType).alias(f.name))
    return df.select(out)


def load_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               failures: Observation | None = None) -> DataFrame:
    """One table as received, typed: one row per input row, repeats and NULLs kept.

    Values that fail their type are counted by column in the pass that reads
    them.  After the first action ``failures.get`` holds the counts; query
    listeners see them under the name "<table> type failures".
    """
    raw = _as_received(spark, root, name, fmt)
    counted = raw.observe(failures or Observation(f"{name} type failures"),
                          *[c.alias(n) for n, c in _failure_counts(name, raw, fmt).items()])
    if fmt == "csv":
        counted = counted.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields])
    return typed(name, counted)


@dataclass
class Tables:
    """The nine marketplace tables, loaded lazily by name and typed on access.

    Build one from a folder (``Tables.at``) or from DataFrames already in hand
    (``Tables.of``).  ``raw(name)`` gives a table as received, with text times
    still text.  ``unique_keys`` marks tables already stored with unique keys
    and no repeated rows (the clean store), so the reports skip deduplication.
    ``joined`` holds relations already joined for several reports, by name.
    """

    spark: SparkSession
    root: str | None = None
    fmt: str = "parquet"
    frames: dict | None = None
    unique_keys: bool = False
    joined: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self):
        self._typed: dict[str, DataFrame] = {}
        self._raw: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str, fmt: str = "parquet",
           unique_keys: bool = False) -> "Tables":
        return cls(spark, root, fmt, None, unique_keys)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, "frames", dict(frames))

    def dedup(self, df: DataFrame) -> DataFrame:
        """Collapse exact repeats, unless the tables are known to hold none.

        A whole-row distinct keeps every column as a grouping key, so Spark
        runs it as a hash aggregation whose partial step collapses the copies
        inside each map task: however many copies of a row there are, at most
        one per task crosses the shuffle.  The result is then shuffled by the
        join key like any other input, so adaptive execution stays free to
        split a join key that turns out to be hot (a partitioning fixed by
        hand would rule that out).
        """
        if self.unique_keys:
            return df
        return df.distinct()

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.frames is not None:
                if name not in self.frames:
                    raise SchemaMismatch(f"table {name}: not given")
                df = self.frames[name]
                check_stored_schema(name, df.schema)
                self._raw[name] = df.select(SCHEMAS[name].fieldNames())
            else:
                self._raw[name] = read_raw(self.spark, self.root, name, self.fmt)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._typed:
            self._typed[name] = typed(name, self.raw(name))
        return self._typed[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)


def tables(spark: SparkSession, source) -> Tables:
    """A Tables bundle from a folder path or an existing bundle."""
    if isinstance(source, Tables):
        return source
    return Tables.at(spark, os.fspath(source))


def _loader(name: str):
    def load(spark: SparkSession, root, fmt: str = "parquet") -> DataFrame:
        if isinstance(root, Tables):
            return root.table(name)
        return load_table(spark, os.fspath(root), name, fmt)

    load.__name__ = f"load_{name}"
    load.__doc__ = (f"Load ``{name}`` as received with its declared types: one row per "
                    "input row, repeats and NULLs kept; text times become timestamps.")
    return load


load_shop_orders = _loader("shop_orders")
load_shoppers = _loader("shoppers")
load_order_lines = _loader("order_lines")
load_products = _loader("products")
load_category_names = _loader("category_names")
load_order_payments = _loader("order_payments")
load_order_reviews = _loader("order_reviews")
load_merchants = _loader("merchants")
load_geo_samples = _loader("geo_samples")


# Reference SQL for the loaders: every input row, typed; text times parsed as in parse_text_time.
def _load_sql(name: str) -> str:
    from tallyhouse.plans.oracle import text_time

    cols = [f"{text_time(c)} AS {c}" if c in TEXT_TIME_COLUMNS and name == "shop_orders" else c
            for c in SCHEMAS[name].fieldNames()]
    return f"SELECT {', '.join(cols)} FROM {name}"


LOAD_SHOP_ORDERS_SQL = _load_sql("shop_orders")
LOAD_SHOPPERS_SQL = _load_sql("shoppers")
LOAD_ORDER_LINES_SQL = _load_sql("order_lines")
LOAD_PRODUCTS_SQL = _load_sql("products")
LOAD_CATEGORY_NAMES_SQL = _load_sql("category_names")
LOAD_ORDER_PAYMENTS_SQL = _load_sql("order_payments")
LOAD_ORDER_REVIEWS_SQL = _load_sql("order_reviews")
LOAD_MERCHANTS_SQL = _load_sql("merchants")
LOAD_GEO_SAMPLES_SQL = _load_sql("geo_samples")
