"""Runnable jobs. Each takes a Spark session and ``data_dir``, the directory of input tables.

Jobs that write output also take ``out_dir``, the table store directory, and return the written data. If
``out_dir`` is omitted, they write to a new directory under ``spark.checkpoint.dir``. Jobs that depend on
dates, a time zone or a list of clubs take a :class:`~clubstats.challenge.Challenge`.
"""
