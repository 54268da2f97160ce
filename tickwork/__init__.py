"""tickwork: market-tick analytics on Spark DataFrames and Structured Streaming.

The package turns a feed of Arrow-encoded tick messages into per-symbol window
totals with a late-data cutoff, publishes them as running updates or as a full
changelog, and analyses how long updates took to reach their consumers.

Layout:

- ``sources``   readers for tables, message logs, topics and NDJSON latency logs
- ``functions`` column expressions (window bounds, ISO-8601 text, delays) and the
                Arrow wire codecs used inside executor tasks
- ``operators`` DataFrame -> DataFrame building blocks (decode, windows, commit
                replay, profiles, histograms, latency statistics)
- ``plans``     the named jobs, each a function of ``(spark, folder)``
- ``streaming`` Structured Streaming jobs and sinks
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
