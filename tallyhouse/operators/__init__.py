"""Relational building blocks: shared relations, cleaning, integrity checks, ranking."""

from tallyhouse.operators.cleaning import clean_zero_dates, dedup_latest_review, zip_centroids
from tallyhouse.operators.integrity import (
    IntegrityError,
    check_foreign_keys,
    check_not_null,
    check_primary_keys,
    find_orphan_rows,
)
from tallyhouse.operators.ranking import global_row_number, top_n

__all__ = [
    "IntegrityError",
    "check_foreign_keys",
    "check_not_null",
    "check_primary_keys",
    "clean_zero_dates",
    "dedup_latest_review",
    "find_orphan_rows",
    "global_row_number",
    "top_n",
    "zip_centroids",
]
