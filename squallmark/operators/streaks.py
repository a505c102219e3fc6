"""Identify streaks of consecutive calendar days (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def streak_id(keys: Sequence[str], date_col: str) -> Column:
    """Return an ID for each streak of consecutive days within a key.

    A key must have at most one row per day, so its window size is bounded by the date range.
    """
    return F.date_sub(
        date_col, F.row_number().over(Window.partitionBy(*keys).orderBy(date_col))
    )
