"""tributary: keyed-record analytics on Spark DataFrames and Structured Streaming.

The library turns message-log landings (key/value records with topic, partition,
offset and timestamp) into typed tables, windowed aggregates, keyed tables and
enriched streams.  Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so the same code serves batch replays and
streaming queries, and Catalyst plans the physical work.

Sub-packages:

``functions``  column expressions (decoding, JSON payloads, prices, tokens, time buckets)
``sources``    topic landings, files, Avro and the sinks that write them
``operators``  reusable relational operators (ingest, keyed tables, joins, scans, sketches)
``streaming``  Structured Streaming jobs with checkpoints and state
``plans``      the named analytics queries, each ``(spark, base_dir) -> DataFrame``
"""

__version__ = "0.1.0"
