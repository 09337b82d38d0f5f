"""shoplake: online-shop analytics, ingest and data-quality jobs on Spark DataFrames.

The package works on six stored shop tables (customers, payment cards, staff, products,
order headers and order lines) and four raw request tables (product submissions, sign-ups,
set-stock requests and sold-unit deltas), all kept as Parquet.  Every job is a plain
function from DataFrames to DataFrames built from Spark's own operators, plus a thin
``*_job(spark, root)`` wrapper that reads the tables under ``root`` and runs it.
"""

__all__ = ["schema"]
