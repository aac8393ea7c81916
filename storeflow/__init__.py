"""storeflow: Spark jobs that turn an online store's landed JSON into flat analytics tables.

The package reads landed bulk-export lines and API documents, rebuilds the ten store tables
(orders, line items, applied discounts, refunds, customers, products, variants, payment
transactions, discount catalog, order attribution), loads them as full or incremental batches,
and answers reporting questions over the current version of every record.

Layout:
  functions/  column rules shared by all builders (ids, money, timestamps, JSON text)
  sources/    reading landed tables, choosing landing batches, parsing JSON with fixed schemas
  operators/  table builders and current-version views, DataFrame in, DataFrame out
  plans/      load jobs and reports, each a function of (spark, landing folder)
  streaming/  Structured Streaming loads with checkpointed, exactly-once sinks
"""

__version__ = "0.1.0"
