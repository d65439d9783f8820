"""Dense surrogate keys and report ordering.

A global ``row_number`` would move every row into one task. Instead the rows are
range-partitioned and sorted, the result is checkpointed so that its partitions
stay fixed, and each row's id is its position inside its partition plus the number
of rows in all earlier partitions. Only one count per partition reaches a single
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above the lowest 33 bits
# and the position inside the partition in them.
_POSITION_BITS = 33


def _order_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def surrogate_key(df: DataFrame, order_by: Sequence[str | Column], name: str,
                  start: int = 0, dtype: str = "bigint") -> DataFrame:
    """Add ``name``: dense ids ``start .. start + n - 1`` in ascending ``order_by``.

    Ids depend only on the values, not on file or partition order. The sorted rows
    are written to the checkpoint folder once, which also cuts the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*_order_cols(order_by)).checkpoint(eager=True)
    tagged = (ordered
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total of the earlier partitions' sizes.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    keyed = tagged.join(F.broadcast(offsets), "_part", "inner")
    ident = (F.col("_offset") + F.col("_pos") + F.lit(start)).cast(dtype)
    return keyed.select(*[F.col(f"`{c}`") for c in df.columns], ident.alias(name))
