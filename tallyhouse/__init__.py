"""tallyhouse: marketplace order and revenue analytics on Spark.

Loads the nine marketplace tables with declared schemas, cleans and checks
them, and reports on revenue trends, categories, regions, customers, payments
and sellers.  Every report is a function ``report(spark, source, **params)``
returning a lazy DataFrame, where ``source`` is a table folder or a
``tallyhouse.sources.Tables`` bundle.
"""

__version__ = "0.1.0"
