"""eventlytics: event-log analytics for an online-course platform, built on Spark.

The library validates a raw behaviour log, loads it into day-partitioned Parquet
tables, computes traffic, error-rate, new-visitor and revenue metrics over the
whole log or a dashboard range, analyses sessions, funnels and refunds, audits
data quality and keeps a verified, compressed archive.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark expressions.
"""

__version__ = "0.1.0"
