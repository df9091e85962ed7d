"""Column expressions for wall-clock times.

Order times arrive as text.  A text time is valid when it reads
``YYYY-MM-DD HH:MM:SS`` (the received data adds a fraction of up to six
digits, which is accepted) and names a real calendar instant; NULL, the empty
string, the zero date ``0000-00-00 00:00:00`` and anything else become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZERO_DATE = "0000-00-00 00:00:00"
TEXT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_time(c: str | Column) -> Column:
    """Text time -> TIMESTAMP_NTZ, NULL for empty, zero, malformed or impossible text."""
    c = _col(c)
    return F.when(c.rlike(TEXT_TIME_PATTERN), c.try_cast(T.TimestampNTZType()))


def as_time(c: str | Column, data_type: T.DataType) -> Column:
    """Typed time column from either a text time or an already typed one."""
    c = _col(c)
    if isinstance(data_type, T.StringType):
        return parse_text_time(c)
    return c.cast(T.TimestampNTZType())


def year_month(c: str | Column) -> Column:
    """'yyyy-MM' label of a wall-clock time."""
    return F.date_format(_col(c), "yyyy-MM")


def calendar_days(start: str | Column, end: str | Column) -> Column:
    """Calendar-date difference end - start: 23:59 to 00:01 the next day is 1."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def months_between_labels(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))


def received_late() -> Column:
    """True when an order was received on a later calendar day than its estimated date.

    NULL when either date is missing, so such orders are neither late nor on time.
    """
    return F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
