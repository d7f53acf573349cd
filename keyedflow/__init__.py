"""keyedflow: keyed record logs and the tables derived from them, on Spark.

The library treats a topic log (key, value, topic, partition, offset, ts)
as a DataFrame and offers the classic stream-processing operators as plain
``DataFrame -> DataFrame`` functions: decoding and encoding JSON payloads,
filtering, re-keying, fan-out, routing, latest-value tables, counts,
order-aware folds, tumbling windows with per-partition lateness, interval and
lookup joins, and materialized stores that can be queried.  Every operator
works on batch DataFrames; ``keyedflow.streaming`` runs the same logic
incrementally with Structured Streaming.
"""

from keyedflow.sources.topics import TOPIC_SCHEMA, distinct_records, read_topic

__all__ = ["TOPIC_SCHEMA", "distinct_records", "read_topic"]
