"""orderlake: change-data-capture ingestion and order analytics on Apache Spark.

Row-level change events of five e-commerce tables (customers, products,
shipments, payments, orders) are landed as a partitioned JSON lake with
rejects, restart-safe streaming and repeatable one-day backfills. On top of the
log and the source tables the package computes current row state, row history,
order lifecycle stages and transitions, gross merchandise value and sales
reports, data-quality checks and capture-traffic monitoring.
"""

__version__ = "0.1.0"
