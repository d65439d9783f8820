"""Set differences between the members of two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_difference(left: DataFrame, right: DataFrame, col: str,
                   right_col: str | None = None) -> DataFrame:
    """Distinct non-null values of ``left[col]`` that ``right`` does not hold.

    Planned as a left anti-join after a distinct, not a collected Python set.
    """
    rc = right_col or col
    lhs = left.select(F.col(col)).filter(F.col(col).isNotNull()).distinct()
    rhs = right.select(F.col(rc).alias(col)).filter(F.col(col).isNotNull())
    return lhs.join(rhs, col, "left_anti")


def distinct_count_gap(left: DataFrame, right: DataFrame, col: str,
                       right_col: str | None = None) -> DataFrame:
    """One row: distinct non-null values before (``left``) and after (``right``), and the gap.

    Both counts come from one aggregation over the tagged union of the two sides.
    """
    rc = right_col or col
    tagged = (left.select(F.col(col).alias("_v"), F.lit(True).alias("_before"))
              .unionByName(right.select(F.col(rc).alias("_v"), F.lit(False).alias("_before"))))
    counts = tagged.agg(
        F.count_distinct(F.when(F.col("_before"), F.col("_v"))).alias("n_before"),
        F.count_distinct(F.when(~F.col("_before"), F.col("_v"))).alias("n_after"))
    return counts.withColumn("gap", F.col("n_before") - F.col("n_after"))
