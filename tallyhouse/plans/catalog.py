"""Index of the reports and their reference SQL, for jobs and tests.

``REPORTS`` maps a report name to its function of (spark, source): every
public function of the plan modules whose first two parameters are
``spark`` and ``source``.  ``REFERENCE_SQL`` maps a report name to DuckDB SQL
over the raw tables (registered as views by table name) stating the same
result: every module constant ``<REPORT>_SQL``.  The tests compare the two.
"""

from __future__ import annotations

from tallyhouse.plans import (
    categories,
    customers,
    fulfilment,
    geography,
    growth,
    mart,
    payments,
    quality,
    reviews,
    sellers,
    totals,
    trends,
)

MODULES = (quality, totals, trends, categories, geography, customers, payments, sellers, reviews,
           growth, fulfilment, mart)


def _is_report(module, name: str, value) -> bool:
    code = getattr(value, "__code__", None)
    return (not name.startswith("_") and code is not None
            and getattr(value, "__module__", "") == module.__name__
            and code.co_varnames[:2] == ("spark", "source"))


REPORTS = {name: value for module in MODULES for name, value in vars(module).items()
           if _is_report(module, name, value)}

REFERENCE_SQL = {name[:-4].lower(): value for module in MODULES
                 for name, value in vars(module).items()
                 if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)}
