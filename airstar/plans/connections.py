"""Journeys with one change between the reporting airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.plans.routes import route_months
from airstar.plans.vocabulary import airport_level_sql
from airstar.sources.tables import read_table


def connections(cube: DataFrame) -> DataFrame:
    """Airports that a base airport reaches in a year only by a change at another one.

    The passengers of a journey are those of its weaker leg. ``via_code`` is the change
    where they are most, the smaller code of equal ones; ``via_count`` counts the changes.
    Months are summed up before legs are joined, so a leg is one row a year.
    """
    traffic = (route_months(cube).where("value > 0").groupBy("base_code", "stopover_code", "year")
               .agg(F.sum("value").alias("passengers")))
    journey = ["base_code", "destination_code", "year"]
    to_change = traffic.withColumnsRenamed({"stopover_code": "via_code", "passengers": "before"})
    onward = traffic.withColumnsRenamed({"base_code": "via_code", "stopover_code": "destination_code"})
    weaker = F.least("before", "passengers")
    found = (to_change.join(onward, ["via_code", "year"]).where("base_code != destination_code")
             .groupBy(*journey).agg(F.count(F.lit(1)).alias("via_count"),
                                    F.min(F.struct((-weaker).alias("_less"), "via_code")).alias("_best")))
    out = traffic.select("base_code", F.col("stopover_code").alias("destination_code"), "year")
    back = traffic.select(F.col("stopover_code").alias("base_code"), F.col("base_code").alias("destination_code"), "year")
    return found.join(out, journey, "left_anti").join(back, journey, "left_anti").select(
        *journey, "via_count", "_best.via_code", (-F.col("_best._less")).alias("passengers"))


def one_stop_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which airports are one change away, but not served directly?"""
    return connections(read_table(spark, tables_dir, "airport_cube"))


ONE_STOP_CONNECTIONS_SQL = f"""
WITH o AS (
  SELECT DISTINCT AEROPUERTO_BASE_CODE AS x, AEROPUERTO_ESCALA_CODE AS y, TIME_PERIOD_CODE, OBS_VALUE
  FROM airport_cube
  WHERE regexp_full_match(TIME_PERIOD_CODE, '[0-9]{{4}}-M[0-9]{{2}}') AND SERVICIO_AEREO_CODE = 'COMERCIAL'
    AND MEDIDAS_CODE = 'PASAJEROS' AND OBS_VALUE > 0 AND {airport_level_sql('AEROPUERTO_ESCALA_CODE')}
), t AS (
  SELECT x, y, CAST(TIME_PERIOD_CODE[1:4] AS INTEGER) AS year, CAST(sum(OBS_VALUE) AS BIGINT) AS n FROM o GROUP BY ALL
), j AS (
  SELECT a.x, b.y, year, a.y AS via, least(a.n, b.n) AS n,
    count(*) OVER (PARTITION BY a.x, b.y, year) AS vias,
    row_number() OVER (PARTITION BY a.x, b.y, year ORDER BY least(a.n, b.n) DESC, a.y) AS place
  FROM t a JOIN t b USING (year) WHERE a.y = b.x AND a.x != b.y
)
SELECT x AS base_code, y AS destination_code, year, vias AS via_count, via AS via_code, n AS passengers
FROM j WHERE place = 1 AND NOT EXISTS (
  SELECT 1 FROM t WHERE t.year = j.year AND (t.x = j.x AND t.y = j.y OR t.x = j.y AND t.y = j.x))
"""
