"""Arrivals and departures of each route, checked against the published total of both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.plans import vocabulary as V
from airstar.sources.tables import read_table


def directions(movements: DataFrame, totals: DataFrame) -> DataFrame:
    """Arrivals, departures, their difference and total per airport observation.

    ``movements`` has a row for each direction with traffic, so a missing direction is 0,
    while a withheld value stays null. ``is_valid`` tells whether both add up to ``total``;
    it is null where a value is unknown. Repeated rows are copies and fold away. The totals
    are a third part of the same aggregation instead of a join, which shuffles once and
    leaves no large side to sort; observations that only they hold are dropped.
    """
    key = list(V.AIRPORT_OBSERVATION_KEY)
    parts = (movements.where(F.col(V.MOVEMENT).isin(*V.MOVEMENT_PARTS.values())).select(*key, V.MOVEMENT, V.VALUE)
             .unionByName(totals.select(*key, F.lit(V.MOVEMENT_TOTAL).alias(V.MOVEMENT), V.VALUE))
             .dropna(subset=key))

    def of(part: str) -> tuple:
        rows = F.col(V.MOVEMENT) == part
        return F.max(F.when(rows, F.col(V.VALUE))), F.count(F.when(rows, 1))

    sides = {name: of(code) for name, code in V.MOVEMENT_PARTS.items()}
    found = parts.groupBy(*key).agg(
        *[F.when(rows == 0, F.lit(0).cast("long")).otherwise(value).alias(name) for name, (value, rows) in sides.items()],
        of(V.MOVEMENT_TOTAL)[0].alias("total"),
        F.max(F.col(V.MOVEMENT) != V.MOVEMENT_TOTAL).alias("_moved"))
    both = F.col("arrivals") + F.col("departures")
    return found.where("_moved").select(
        *key, "arrivals", "departures", (F.col("arrivals") - F.col("departures")).alias("difference"), "total",
        (both == F.col("total")).alias("is_valid"))


def airport_arrivals_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals beside departures for every airport observation, and whether the total agrees.

    The totals are read only for the months that the movements cover, which lets the scan
    skip the rest of a much longer table.
    """
    movements, totals = (read_table(spark, tables_dir, t) for t in ("airport_movement_cube", "airport_cube"))
    first, last = movements.agg(F.min(V.PERIOD), F.max(V.PERIOD)).first()
    return directions(movements, totals.where(F.col(V.PERIOD).between(first, last)))
