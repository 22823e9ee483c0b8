"""Structured Streaming jobs over transactions and app events.

Records can arrive months late or be redelivered, and must still be counted exactly once. A
watermark would drop late data, and without one the state store would grow unbounded on the
executors. These jobs therefore keep their state in Parquet tables partitioned by event time.
Each micro-batch reads only the affected partitions and writes only the changed rows.
"""
