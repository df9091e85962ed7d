"""Band and bucket labels used by the reports.

Each label set is written out in full, in its natural order, because the labels
are part of the published report output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivery-speed buckets of sellers by mean delivery days (upper bounds exclusive).
SPEED_BUCKETS = (
    (7, "1. <7 days"),
    (15, "2. 7-14 days"),
    (25, "3. 15-24 days"),
    (None, "4. 25+ days"),
)

# Buyer frequency segments by delivered orders (inclusive ranges).
FREQUENCY_SEGMENTS = (
    (1, 1, "1 order"),
    (2, 3, "2-3 orders"),
    (4, 9, "4-9 orders"),
    (10, None, "10+ orders"),
)

# Product weight bands in grams (upper bounds exclusive); NULL weight is 'unknown'.
WEIGHT_BANDS = (
    (500, "0-499 g"),
    (2000, "500-1999 g"),
    (10000, "2000-9999 g"),
    (None, "10000+ g"),
)

# Customer-to-seller distance bands in km (upper bounds exclusive).
DISTANCE_BANDS = (
    (100, "0-99 km"),
    (500, "100-499 km"),
    (1000, "500-999 km"),
    (None, "1000+ km"),
)


def below_bands(c: Column, bands, null_label: str | None = None) -> Column:
    """Label of the first band whose exclusive upper bound exceeds ``c``."""
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for bound, label in bands:
        cond = F.lit(True) if bound is None else (c < F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def frequency_segment(n: Column) -> Column:
    expr = None
    for lo, hi, label in FREQUENCY_SEGMENTS:
        cond = (n >= lo) if hi is None else n.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# Order statuses that mean the order was accepted but never filled.
UNFILLED_STATUSES = ("canceled", "unavailable")
