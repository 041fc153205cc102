"""Streaming jobs that update tables incrementally as files arrive.

Each job maintains a streaming aggregation in Spark's state store and publishes its changes as Parquet tables.
Late data is always accepted, so there are no watermarks. Results are independent of arrival
order, micro-batch boundaries, duplicate rows and restarts.
"""
