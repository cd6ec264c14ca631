"""Structured Streaming jobs over incoming captures.

Each function takes streaming DataFrames and a :class:`~clubstats.sources.store.Store`, and returns a
:class:`~clubstats.streaming.jobs.StreamJob`. Captures can arrive weeks late and must not be dropped, so no
job uses a watermark. Results don't depend on arrival order, batch boundaries or restarts. Each micro-batch
computes only the rows that it changes and rewrites only the affected partitions.
"""
