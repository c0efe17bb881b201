"""viewpulse: engagement analytics for trending-video charts on Apache Spark.

The package turns landed chart responses and topic messages into scored
observations, keeps a per-title leaderboard of one-minute peak scores,
loads stored history into a star schema insert-if-absent, and answers the
dashboard's ranking, trend and exploration questions.  Every step is a
DataFrame transformation, so batch jobs and Structured Streaming queries
share the same code and Catalyst plans all of it.

Layout:

- ``functions``: column expressions (JSON typing, dates, durations, scores, labels).
- ``operators``: DataFrame -> DataFrame building blocks (decode, peaks, keys, ...).
- ``sources``: table, topic, JDBC, sorted-set and versioned-table I/O.
- ``streaming``: the Structured Streaming consumers.
- ``plans``: complete jobs and reports, each a function of ``(spark, root)``.
"""

__version__ = "0.1.0"
