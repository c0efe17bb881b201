"""Structured Streaming consumers of the message topic.

``history``: decode and score every record and append it to history.
``leaderboard``: one-minute window peaks under an event-time watermark,
merged into a versioned per-title leaderboard with ``foreachBatch``.
``consumer``: both at once, the leaderboard fed from the history sink so
the two outputs share one processing time per row.
"""
