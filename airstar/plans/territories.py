"""Traffic trends of the island territories, from the territory cube.

The territory cube publishes totals beside their parts in every dimension, so a
trend reads one level of each: the commercial total of services, the Total
movement and the Total stopover. Each observation's copies are identical and fold
with ``max`` before months are summed to years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions.periods import code_year, is_monthly_code
from airstar.operators.aggregates import change_on_year_before
from airstar.plans import vocabulary as V
from airstar.sources.tables import read_table


def territory_year_passengers(cube: DataFrame) -> DataFrame:
    """Commercial passengers per island and year over all stopovers and both movements."""
    rows = cube.filter(is_monthly_code(V.PERIOD) & F.col(V.TERRITORY).rlike(r"^ES70[0-9]\z")
                       & (F.col(V.SERVICE) == V.SERVICE_TOTAL) & (F.col(V.MEASURE) == V.PASSENGERS)
                       & (F.col(V.MOVEMENT) == V.MOVEMENT_TOTAL)
                       & (F.col(V.STOPOVER) == V.TERRITORY_STOPOVERS["total"]))
    months = rows.groupBy(V.TERRITORY, V.PERIOD).agg(F.max(V.VALUE).alias("value"))
    return (months.groupBy(F.col(V.TERRITORY).alias("territory_code"), code_year(V.PERIOD).alias("year"))
            .agg(F.sum(F.coalesce(F.col("value"), F.lit(0))).cast("bigint").alias("passengers")))


def territory_yearly_change(cube: DataFrame) -> DataFrame:
    """Each territory's yearly passengers with the change against the previous year."""
    return change_on_year_before(territory_year_passengers(cube), "territory_code")


def territory_passengers_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year commercial passengers per island territory."""
    return territory_yearly_change(read_table(spark, tables_dir, "territory_cube"))


TERRITORY_PASSENGERS_YOY_SQL = """
WITH m AS (
  SELECT TERRITORIO_CODE AS territory_code, TIME_PERIOD_CODE AS period, max(OBS_VALUE) AS value
  FROM territory_cube
  WHERE regexp_full_match(TIME_PERIOD_CODE, '[0-9]{4}-M[0-9]{2}') AND SERVICIO_AEREO_CODE = 'COMERCIAL'
    AND MEDIDAS_CODE = 'PASAJEROS' AND MOVIMIENTO_AERONAVE_CODE = 'TOTAL' AND AEROPUERTO_ESCALA_CODE = '_T'
    AND regexp_full_match(TERRITORIO_CODE, 'ES70[0-9]')
  GROUP BY ALL),
y AS (SELECT territory_code, CAST(substr(period, 1, 4) AS INTEGER) AS year,
             CAST(sum(coalesce(value, 0)) AS BIGINT) AS passengers FROM m GROUP BY ALL)
SELECT y.territory_code, y.year, y.passengers, p.passengers AS prev_passengers,
       CAST(y.passengers - p.passengers AS BIGINT) AS change,
       CASE WHEN p.passengers IS NULL OR p.passengers = 0 THEN NULL ELSE y.passengers / p.passengers - 1 END AS growth
FROM y LEFT JOIN y p ON p.territory_code = y.territory_code AND p.year = y.year - 1
"""
