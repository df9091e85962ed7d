"""Column expressions shared by the reports: times, exact decimals, labels, distance."""

from tallyhouse.functions.exact import line_value, money, percent, ratio
from tallyhouse.functions.geo import haversine_km
from tallyhouse.functions.labels import below_bands, frequency_segment
from tallyhouse.functions.times import (
    ZERO_DATE,
    as_time,
    calendar_days,
    months_between_labels,
    parse_text_time,
    year_month,
)

__all__ = [
    "ZERO_DATE",
    "as_time",
    "below_bands",
    "calendar_days",
    "frequency_segment",
    "haversine_km",
    "line_value",
    "money",
    "months_between_labels",
    "parse_text_time",
    "percent",
    "ratio",
    "year_month",
]
