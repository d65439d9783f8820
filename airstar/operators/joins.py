"""Joins that keep every match, as lookups against reference lists need.

No side is forced to broadcast: adaptive execution turns a join into a broadcast
when the runtime size of a side is under ``spark.sql.autoBroadcastJoinThreshold``
and keeps a sort-merge join, with skewed partitions split, beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_country(gazetteer: DataFrame, countries: DataFrame, on: str = "iso_country") -> DataFrame:
    """Attach the country name to each gazetteer row; rows of other countries drop out."""
    return gazetteer.join(countries, on, "inner")
