"""Shop analytics on Spark.

Turns the raw tables of an online watch shop (catalog, customers, orders,
order lines, browser events, request logs and cart actions) into a star
schema, RFM and funnel marts, MLlib models, recommendations and dashboard
reports.  Every operator is a ``DataFrame -> DataFrame`` function; the jobs in
``tourbillon.plans`` and ``tourbillon.streaming`` compose them and write
Parquet tables.
"""

__version__ = "0.1.0"
