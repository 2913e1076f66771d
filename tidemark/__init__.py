"""tidemark: keep analytical tables current as their inputs change, on Spark.

The library applies database change feeds to keyed tables, joins an order stream to the
shopper row that was visible when each order was processed (waiting for late shopper rows),
maintains summing and counting tables, reconciles one table's keys with another's, publishes
changelogs that named readers can resume, and compacts or expires old history.

Every job is a composition of DataFrame operations (joins, aggregates, windows) that Catalyst
plans; the streaming jobs are thin Structured Streaming wrappers around the same functions.
"""

__version__ = "0.1.0"
