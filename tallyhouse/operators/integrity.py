"""Integrity checks: required columns, unique keys and parent links.

Each check returns a small report DataFrame.  With ``strict=True`` the report
is evaluated (it has one row per column, table or link, so it is tiny) and a
``IntegrityError`` is raised when any count is above zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import KEYS, LINKS, REQUIRED
from tallyhouse.sources.readers import Tables


class IntegrityError(ValueError):
    """A strict check found NULLs, duplicate keys or orphan rows."""


def _strict(report: DataFrame, count_col: str, what: str) -> DataFrame:
    bad = [r.asDict() for r in report.where(F.col(count_col) > 0).collect()]
    if bad:
        raise IntegrityError(f"{what}: {bad}")
    return report


def check_not_null(t: Tables, strict: bool = False) -> DataFrame:
    """One row per required column: how many input rows hold NULL there."""
    parts = []
    for table, columns in REQUIRED.items():
        df = t.raw(table)
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(agg.selectExpr(f"'{table}' AS table_name",
                                    f"stack({len(columns)}, {stack}) AS (column_name, null_rows)"))
    report = reduce(DataFrame.unionByName, parts)
    return _strict(report, "null_rows", "NULL in required columns") if strict else report


def duplicate_keys(df: DataFrame, key) -> DataFrame:
    """Key values held by more than one row, with how many rows hold each."""
    key = list(key)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def check_primary_keys(t: Tables, strict: bool = False) -> DataFrame:
    """One row per keyed table: duplicated key values and surplus rows beyond the first."""
    parts = []
    for table, key in KEYS.items():
        dups = duplicate_keys(t.raw(table), key)
        parts.append(dups.agg(
            F.count(F.lit(1)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        ).select(F.lit(table).alias("table_name"), "duplicate_keys", "surplus_rows"))
    report = reduce(DataFrame.unionByName, parts)
    if strict:
        _strict(report, "duplicate_keys", "duplicate keys")
    return report


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Child rows whose non-NULL key equals no parent key (a NULL key is not an orphan)."""
    keys = parent.select(F.col(parent_col).alias("_parent_key"))
    return (child.where(F.col(child_col).isNotNull())
            .join(keys, F.col(child_col) == F.col("_parent_key"), "left_anti"))


def check_foreign_keys(t: Tables, strict: bool = False) -> DataFrame:
    """One row per declared link: child rows whose parent is missing."""
    parts = []
    for name, (child, ccol, parent, pcol) in LINKS.items():
        lost = orphans(t.raw(child).select(ccol), ccol, t.raw(parent), pcol)
        parts.append(lost.agg(F.count(F.lit(1)).alias("orphan_rows"))
                     .select(F.lit(name).alias("constraint_name"), "orphan_rows"))
    report = reduce(DataFrame.unionByName, parts)
    return _strict(report, "orphan_rows", "orphan rows") if strict else report


def find_orphan_rows(t: Tables) -> DataFrame:
    """Per link, each orphan key value and how many child rows carry it."""
    parts = []
    for name, (child, ccol, parent, pcol) in LINKS.items():
        lost = orphans(t.raw(child).select(ccol), ccol, t.raw(parent), pcol)
        parts.append(lost.groupBy(F.col(ccol).alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("child_rows"))
                     .select(F.lit(name).alias("constraint_name"), "key_value", "child_rows"))
    return reduce(DataFrame.unionByName, parts)
