"""Aggregations over long cubes.

Long-to-wide reshapes are written as conditional aggregates in one ``groupBy``:
Spark combines them map-side and shuffles once, whereas ``pivot`` without members
first runs a job to discover them and then aggregates twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def member_sum(member_col: str, member, value: str | Column = "OBS_VALUE",
               zero_if_absent: bool = False) -> Column:
    """Sum of ``value`` over the rows of one member, a null value counting as 0.

    Null when the group has no row of the member, unless ``zero_if_absent``.
    """
    v = F.col(value) if isinstance(value, str) else value
    s = F.sum(F.when(F.col(member_col) == F.lit(member), F.coalesce(v, F.lit(0))))
    return F.coalesce(s, F.lit(0)) if zero_if_absent else s


def member_value(member_col: str, member, value: str | Column = "OBS_VALUE") -> Column:
    """The value of a member's single observation in the group.

    Repeated rows of an observation are identical copies, so the maximum is that
    value whether the row occurs once or several times; null when the member is
    absent or its value is null. No de-duplication shuffle is needed.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.max(F.when(F.col(member_col) == F.lit(member), v))


def has_member(member_col: str, members: Iterable) -> Column:
    """True when the group holds a row of any of ``members``."""
    return F.coalesce(F.max(F.col(member_col).isin(*list(members))), F.lit(False))


def pivot_sum(df: DataFrame, index: Sequence[str], column: str, value: str,
              members: Mapping[str, object] | Sequence,
              drop_null_keys: bool = True) -> DataFrame:
    """Long to wide: one column per member holding the sum of its values.

    Repeated rows are summed as often as they occur and a null value counts as 0;
    a cell with no rows is null. Rows with a null index key are dropped. Members are
    ``{output name: member}``; a plain list names each column after its member.
    """
    if not isinstance(members, Mapping):
        members = {str(m): m for m in members}
    base = df
    if drop_null_keys:
        for k in index:
            base = base.filter(F.col(k).isNotNull())
    aggs = [member_sum(column, m, value).alias(name) for name, m in members.items()]
    return base.groupBy(*index).agg(*aggs)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the number of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
        "n_columns", F.lit(len(df.columns)).cast("int"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Name, simple type and non-null count of each column, from one aggregation."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"c{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(entries))


def profile_domains(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Members of the given string columns with their row counts, in one scan.

    Each row becomes one (column, value) pair per profiled column; the counts are
    combined map-side, so only distinct members reach the shuffle.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs))
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


MERGE_GROUPS = 512  # sketches of a column that meet in the last task, at most


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column, in one scan.

    Uses Apache DataSketches sketches: ``lg_config_k`` 14 keeps 16384 buckets, a
    relative standard error near 0.8%, and small counts stay exact. Sketches take
    64-bit hashes, as they would skip empty strings. Every task sketches its rows;
    the sketches of many tasks are merged in groups, and those of the groups last.
    """
    def hashed(c: str) -> Column:
        return F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`")))

    names = [f"c{i}" for i in range(len(df.columns))]
    groups = df.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("group")).agg(
        *[F.hll_sketch_agg(hashed(c), lg_config_k).alias(n) for c, n in zip(df.columns, names)])
    merged = groups.agg(*[F.hll_sketch_estimate(F.hll_union_agg(n)).alias(n) for n in names])
    entries = F.array(*[F.struct(F.lit(c).alias("column"),
                                 F.coalesce(n, F.lit(0)).cast("double").alias("approx_distinct"))
                        for c, n in zip(df.columns, names)])
    return merged.select(F.inline(entries))


def change_on_year_before(yearly: DataFrame, key: str) -> DataFrame:
    """Compare the ``passengers`` of each ``key`` and ``year`` with the year before.

    Adds ``prev_passengers``, ``change`` and ``growth``; all are null when the year before
    has no row or the key is null, and ``growth`` is null after a year without passengers.
    """
    years = Window.partitionBy(key).orderBy("year")
    follows = F.col(key).isNotNull() & (F.lag("year").over(years) == F.col("year") - 1)
    previous = F.col("prev_passengers")
    return (yearly.withColumn("prev_passengers", F.when(follows, F.lag("passengers").over(years)))
            .select(key, "year", "passengers", "prev_passengers", (F.col("passengers") - previous).alias("change"),
                    F.when(previous != 0, F.col("passengers") / previous - 1).cast("double").alias("growth")))
