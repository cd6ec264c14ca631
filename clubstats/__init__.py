"""Sports-club activity analytics on Apache Spark.

Parses captured club pages into typed history tables, leaderboards and reports.

* ``functions``: column expressions that parse display text.
* ``operators``: ``DataFrame -> DataFrame`` transforms.
* ``sources``: readers, writers and the store of published tables with their fixed names.
* ``merging``: logic for merging a batch of captures into a history table.
* ``plans``: runnable jobs, each a function of a SparkSession and an input directory.
* ``streaming``: streaming versions of the merges and aggregations.
"""
