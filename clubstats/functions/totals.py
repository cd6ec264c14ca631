"""Aggregate expressions that follow leaderboard conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(name: str) -> Column:
    """Sum a column and keep its name. Returns 0 if all values are null."""
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def sum_rounded_metres(name: str) -> Column:
    """Sum a distance column and round to whole metres so that floating-point error does not affect ranks."""
    return F.round(F.coalesce(F.sum(name), F.lit(0))).alias(name)
