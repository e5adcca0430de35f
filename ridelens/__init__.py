"""ridelens: trip analytics on Apache Spark.

Load trips, keep them in a store laid out for lookups, report demand by day, hour,
weekday, city and departure zone, compute the dashboard's headline figures, keep
running counters current in batch or with Structured Streaming, import the raw
document export, and answer whole logs of dashboard requests in bulk.
"""

__version__ = "0.1.0"
