"""Row filters of cubes and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slice_cube(df: DataFrame, members: Mapping[str, object]) -> DataFrame:
    """Rows equal to every given member, such as one month at one airport."""
    cond = F.lit(True)
    for col, value in members.items():
        cond = cond & (F.col(col) == F.lit(value))
    return df.filter(cond)


def invalid_rows(report: DataFrame, flag: str = "is_valid") -> DataFrame:
    """Rows of a check whose validity flag is false."""
    return report.filter(~F.col(flag))
