"""Additivity checks: does a published total equal the sum of its parts?

The cubes publish totals beside their parts along several dimensions (the commercial
service total, the movement total, the stopover hierarchy, the archipelago and its
islands, years and their months). Each check is one ``groupBy`` of conditional
aggregates: partial aggregation combines rows map-side, so a hot key costs one row
per map task in the shuffle.

Repeated rows of an observation are identical copies. Where a check counts each
observation once and a group holds at most one observation per member, the member's
value is taken with ``max``, which needs no separate de-duplication shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions.codes import country_of_code, is_airport_level, is_country, regex_match
from airstar.functions.numeric import fill_null, is_close, row_sum
from airstar.functions.periods import CALENDAR_MONTH_CODE_PATTERN, is_annual_code, year_and_month
from airstar.operators.aggregates import has_member, member_sum, member_value
from airstar.operators.filters import invalid_rows
from airstar.plans import vocabulary as V
from airstar.plans.vocabulary import airport_level_sql
from airstar.session import job_dir
from airstar.sources.tables import read_table


def check_additivity(cube: DataFrame, keys: Sequence[str], dim: str, total: str,
                     parts: Mapping[str, str], value: str = V.VALUE,
                     atol: float = 1e-6, rtol: float = 1e-5) -> DataFrame:
    """Per group of ``keys``: is the ``total`` member of ``dim`` the sum of ``parts``?

    Repeated rows are summed as often as they occur and a null value counts as 0.
    A part is null when the group has no row of it; the total is 0 then. The
    tolerance is ``atol + rtol * |parts_sum|``; ``rtol=0`` gives the strict check.
    Rows with a null key or a member outside total and parts are left out.
    """
    members = [total, *parts.values()]
    rows = cube
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.filter(F.col(dim).isin(*members))
    report = rows.groupBy(*keys).agg(
        member_sum(dim, total, value, zero_if_absent=True).alias("total"),
        *[member_sum(dim, m, value).alias(name) for name, m in parts.items()])
    return (report
            .withColumn("parts_sum", row_sum(list(parts)))
            .withColumn("is_valid", is_close("total", "parts_sum", atol, rtol)))


TERRITORY_SERVICE_KEYS = (V.TERRITORY, V.STOPOVER, V.MOVEMENT, V.PERIOD, V.MEASURE)
AIRPORT_SERVICE_KEYS = (V.BASE, V.STOPOVER, V.PERIOD, V.MEASURE)


def service_additivity(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Is the commercial total the sum of regular, non-regular and other services?"""
    return check_additivity(cube, keys, V.SERVICE, V.SERVICE_TOTAL, V.SERVICE_PARTS)


def territory_additivity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service additivity per territory, stopover, movement, period and measure.

    The report and its invalid groups are stored separately; the stored report is
    returned.
    """
    report = service_additivity(read_table(spark, tables_dir, "territory_cube"),
                                TERRITORY_SERVICE_KEYS)
    return _store_report(spark, tables_dir, "territory_additivity", report)


def airport_additivity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service additivity per base airport, stopover, period and measure, stored like the territory check."""
    report = service_additivity(read_table(spark, tables_dir, "airport_cube"),
                                AIRPORT_SERVICE_KEYS)
    return _store_report(spark, tables_dir, "airport_additivity", report)


def _store_report(spark: SparkSession, tables_dir: str, name: str, report: DataFrame) -> DataFrame:
    root = job_dir(spark, tables_dir, name)
    report.write.mode("overwrite").parquet(f"{root}/report")
    stored = spark.read.parquet(f"{root}/report")
    invalid_rows(stored).write.mode("overwrite").parquet(f"{root}/failures")
    return stored


def territory_additivity_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the territory groups whose commercial total misses the sum of its parts."""
    return invalid_rows(service_additivity(read_table(spark, tables_dir, "territory_cube"),
                                           TERRITORY_SERVICE_KEYS))


def airport_additivity_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the airport groups whose commercial total misses the sum of its parts."""
    return invalid_rows(service_additivity(read_table(spark, tables_dir, "airport_cube"),
                                           AIRPORT_SERVICE_KEYS))


def movement_additivity(cube: DataFrame) -> DataFrame:
    """Is the Total movement equal to arrivals plus departures? Each observation counts once."""
    keys = (V.TERRITORY, V.STOPOVER, V.SERVICE, V.PERIOD, V.MEASURE)
    rows = cube
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.filter(F.col(V.MOVEMENT).isin(V.MOVEMENT_TOTAL, *V.MOVEMENT_PARTS.values()))
    out = rows.groupBy(*keys).agg(
        fill_null(member_value(V.MOVEMENT, V.MOVEMENT_TOTAL)).alias("total"),
        *[member_value(V.MOVEMENT, m).alias(n) for n, m in V.MOVEMENT_PARTS.items()])
    return (out.withColumn("parts_sum", row_sum(list(V.MOVEMENT_PARTS)))
            .withColumn("is_valid", F.col("total") == F.col("parts_sum"))
            .select(*keys, "total", "arrivals", "departures", "parts_sum", "is_valid"))


def territory_movement_additivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement additivity of the territory cube."""
    return movement_additivity(read_table(spark, tables_dir, "territory_cube"))


def stopover_hierarchy_additivity(cube: DataFrame) -> DataFrame:
    """Total = Spain + abroad and Spain = archipelago + rest of Spain, per group.

    Only groups with a Total or Spain stopover row are reported.
    """
    keys = (V.TERRITORY, V.MOVEMENT, V.SERVICE, V.PERIOD, V.MEASURE)
    codes = V.TERRITORY_STOPOVERS
    rows = cube
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    rows = rows.filter(F.col(V.STOPOVER).isin(*codes.values()))
    out = (rows.groupBy(*keys)
           .agg(*[member_value(V.STOPOVER, c).alias(n) for n, c in codes.items()],
                has_member(V.STOPOVER, [codes["total"], codes["spain"]]).alias("_anchor"))
           .filter(F.col("_anchor")))
    z = fill_null
    return out.select(
        *keys, *codes,
        (z("total") == z("spain") + z("abroad")).alias("total_ok"),
        (z("spain") == z("archipelago") + z("mainland")).alias("spain_ok"))


def territory_stopover_additivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopover hierarchy check of the territory cube."""
    return stopover_hierarchy_additivity(read_table(spark, tables_dir, "territory_cube"))


def archipelago_additivity(cube: DataFrame) -> DataFrame:
    """Does the archipelago territory equal the sum of its islands?

    Copies of an observation are identical, so each (group, territory) is first
    folded to one value with ``max``; the group then sums its islands. Both steps
    are hash aggregations with fixed-width buffers, combined map-side.
    """
    keys = (V.STOPOVER, V.MOVEMENT, V.SERVICE, V.PERIOD, V.MEASURE)
    rows = cube
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    terr = F.col(V.TERRITORY)
    is_island = regex_match(terr, r"ES70[0-9]")
    rows = rows.filter((terr == F.lit(V.ARCHIPELAGO)) | is_island)
    observations = rows.groupBy(*keys, V.TERRITORY).agg(F.max(V.VALUE).alias("_v"))
    out = (observations.groupBy(*keys)
           .agg(F.max(F.when(terr == F.lit(V.ARCHIPELAGO), F.col("_v"))).alias("archipelago"),
                F.max(terr == F.lit(V.ARCHIPELAGO)).alias("_anchor"),
                F.sum(F.when(is_island, F.coalesce(F.col("_v"), F.lit(0)))).alias("_sum"),
                F.count(F.when(is_island, 1)).alias("islands"))
           .filter(F.col("_anchor")))
    return out.select(
        *keys, fill_null("archipelago").alias("archipelago"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("islands_sum"),
        F.col("islands").cast("bigint").alias("islands"),
    ).withColumn("is_valid", F.col("archipelago") == F.col("islands_sum"))


def archipelago_island_additivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archipelago versus islands, per stopover, movement, service, period and measure."""
    return archipelago_additivity(read_table(spark, tables_dir, "territory_cube"))


MONTHS = range(1, 13)
PERIODS = (0, *MONTHS)  # the annual row, then the months


def series_years(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per series and year, with its periods side by side in ``v0`` (annual) to ``v12``.

    Copies of an observation are identical, so each value is taken with ``max``. ``held``
    has a bit for each period that has a row, as its value may be null. A period code that
    names no month is a ``year`` of its own. Cubes list a series month by month, so most of a
    year meets before the shuffle, which then moves the codes once a year, not once a month.
    """
    year, month = year_and_month(V.PERIOD)
    rows = rows.select(*keys, year.alias("year"), month.alias("_month"), F.col(V.VALUE).alias("_v"))
    return rows.groupBy(*keys, "year").agg(
        *[F.max(F.when(F.col("_month") == m, F.col("_v"))).alias(f"v{m}") for m in PERIODS],
        F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("_month"))).alias("held"))


def _holds(bits: str, month: int) -> Column:
    return F.col(bits).bitwiseAND(F.lit(1 << month)) != 0


def annual_consistency(cube: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Does each annual row equal the sum of the twelve months of its year?"""
    rows = cube
    for k in dims:
        rows = rows.filter(F.col(k).isNotNull())
    period = F.col(V.PERIOD)
    rows = rows.filter(is_annual_code(period) | regex_match(period, CALENDAR_MONTH_CODE_PATTERN))
    years = series_years(rows, dims).filter(_holds("held", 0))
    months_sum = sum((fill_null(f"v{m}") for m in MONTHS), F.lit(0))
    return years.select(
        *dims, F.col("year").cast("int").alias("year"), fill_null("v0").alias("annual"),
        months_sum.cast("bigint").alias("months_sum"),
        (F.bit_count("held") - 1).cast("bigint").alias("months"),
    ).withColumn("is_valid", F.col("annual") == F.col("months_sum"))


def airport_annual_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual versus monthly rows of the airport cube."""
    return annual_consistency(read_table(spark, tables_dir, "airport_cube"),
                              (V.BASE, V.STOPOVER, V.SERVICE, V.MEASURE))


def territory_annual_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual versus monthly rows of the territory cube."""
    return annual_consistency(read_table(spark, tables_dir, "territory_cube"),
                              (V.TERRITORY, V.STOPOVER, V.MOVEMENT, V.SERVICE, V.MEASURE))


def country_stopover_additivity(cube: DataFrame) -> DataFrame:
    """Does each country row equal its airports plus its rest-of-country row?

    A country holds an unbounded number of airports, so the observations of each stopover
    are first folded to series and years, then summed per country with all periods side
    by side, and listed by period last.
    """
    keys = (V.BASE, V.SERVICE, V.MEASURE)
    rows = cube.filter(F.col(V.STOPOVER).isNotNull())
    for k in (*keys, V.PERIOD):
        rows = rows.filter(F.col(k).isNotNull())
    code = F.col(V.STOPOVER)
    is_country_row = is_country(code)
    is_part = regex_match(code, r"[A-Z]{2}_O") | (is_airport_level(code) & regex_match(code, r"[A-Z]{2}_.*"))
    years = series_years(rows.filter(is_country_row | is_part), (*keys, V.STOPOVER))
    countries = years.groupBy(*keys, country_of_code(code).alias("country_code"), "year").agg(
        *[F.max(F.when(is_country_row, F.col(f"v{m}"))).alias(f"country{m}") for m in PERIODS],
        *[F.sum(F.when(~is_country_row, F.col(f"v{m}"))).alias(f"parts{m}") for m in PERIODS],
        F.bit_or(F.when(is_country_row, F.col("held"))).alias("published"))
    periods = F.array(*[F.when(_holds("published", m), F.struct(
        (F.concat("year", F.lit(f"-M{m:02}")) if m else F.col("year")).alias(V.PERIOD),
        fill_null(f"country{m}").alias("country_value"), fill_null(f"parts{m}").cast("bigint").alias("parts_sum")))
        for m in PERIODS])
    return (countries.filter(F.col("published").isNotNull())
            .select(*keys, "country_code", F.inline(F.filter(periods, lambda p: p.isNotNull())))
            .select(V.BASE, "country_code", V.SERVICE, V.PERIOD, V.MEASURE, "country_value", "parts_sum")
            .withColumn("is_valid", F.col("country_value") == F.col("parts_sum")))


def airport_stopover_additivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country rows of the airport cube versus their airports and remainder."""
    return country_stopover_additivity(read_table(spark, tables_dir, "airport_cube"))


_SERVICE_SUMS_SQL = """
    CAST(COALESCE(SUM(CASE WHEN SERVICIO_AEREO_CODE = 'COMERCIAL' THEN COALESCE(OBS_VALUE, 0) END), 0) AS BIGINT) AS total,
    CAST(SUM(CASE WHEN SERVICIO_AEREO_CODE = 'REGULAR' THEN COALESCE(OBS_VALUE, 0) END) AS BIGINT) AS regular,
    CAST(SUM(CASE WHEN SERVICIO_AEREO_CODE = 'NO_REGULAR' THEN COALESCE(OBS_VALUE, 0) END) AS BIGINT) AS no_regular,
    CAST(SUM(CASE WHEN SERVICIO_AEREO_CODE = 'OTROS_COMERCIALES' THEN COALESCE(OBS_VALUE, 0) END) AS BIGINT) AS otros"""

_VALIDITY_SQL = """
    CAST(COALESCE(regular, 0) + COALESCE(no_regular, 0) + COALESCE(otros, 0) AS BIGINT) AS parts_sum,
    abs(CAST(total AS DOUBLE) - CAST(COALESCE(regular, 0) + COALESCE(no_regular, 0) + COALESCE(otros, 0) AS DOUBLE))
      <= 0.000001 + 0.00001 * abs(CAST(COALESCE(regular, 0) + COALESCE(no_regular, 0) + COALESCE(otros, 0) AS DOUBLE)) AS is_valid"""

TERRITORY_ADDITIVITY_REPORT_SQL = f"""
SELECT TERRITORIO_CODE, AEROPUERTO_ESCALA_CODE, MOVIMIENTO_AERONAVE_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
  total, regular, no_regular, otros, {_VALIDITY_SQL}
FROM (
  SELECT TERRITORIO_CODE, AEROPUERTO_ESCALA_CODE, MOVIMIENTO_AERONAVE_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE, {_SERVICE_SUMS_SQL}
  FROM territory_cube
  WHERE TERRITORIO_CODE IS NOT NULL AND AEROPUERTO_ESCALA_CODE IS NOT NULL AND MOVIMIENTO_AERONAVE_CODE IS NOT NULL
    AND TIME_PERIOD_CODE IS NOT NULL AND MEDIDAS_CODE IS NOT NULL
    AND SERVICIO_AEREO_CODE IN ('REGULAR', 'NO_REGULAR', 'OTROS_COMERCIALES', 'COMERCIAL')
  GROUP BY ALL
) g
"""

AIRPORT_ADDITIVITY_REPORT_SQL = f"""
SELECT AEROPUERTO_BASE_CODE, AEROPUERTO_ESCALA_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
  total, regular, no_regular, otros, {_VALIDITY_SQL}
FROM (
  SELECT AEROPUERTO_BASE_CODE, AEROPUERTO_ESCALA_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE, {_SERVICE_SUMS_SQL}
  FROM airport_cube
  WHERE AEROPUERTO_BASE_CODE IS NOT NULL AND AEROPUERTO_ESCALA_CODE IS NOT NULL
    AND TIME_PERIOD_CODE IS NOT NULL AND MEDIDAS_CODE IS NOT NULL
    AND SERVICIO_AEREO_CODE IN ('REGULAR', 'NO_REGULAR', 'OTROS_COMERCIALES', 'COMERCIAL')
  GROUP BY ALL
) g
"""

TERRITORY_ADDITIVITY_FAILURES_SQL = f"SELECT * FROM ({TERRITORY_ADDITIVITY_REPORT_SQL}) r WHERE NOT is_valid"
AIRPORT_ADDITIVITY_FAILURES_SQL = f"SELECT * FROM ({AIRPORT_ADDITIVITY_REPORT_SQL}) r WHERE NOT is_valid"

TERRITORY_MOVEMENT_ADDITIVITY_SQL = """
WITH d AS (
  SELECT DISTINCT TERRITORIO_CODE, AEROPUERTO_ESCALA_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
         MOVIMIENTO_AERONAVE_CODE, OBS_VALUE
  FROM territory_cube
  WHERE TERRITORIO_CODE IS NOT NULL AND AEROPUERTO_ESCALA_CODE IS NOT NULL AND SERVICIO_AEREO_CODE IS NOT NULL
    AND TIME_PERIOD_CODE IS NOT NULL AND MEDIDAS_CODE IS NOT NULL
    AND MOVIMIENTO_AERONAVE_CODE IN ('LLEGADA', 'SALIDA', 'TOTAL')
), g AS (
  SELECT TERRITORIO_CODE, AEROPUERTO_ESCALA_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
    CAST(COALESCE(SUM(CASE WHEN MOVIMIENTO_AERONAVE_CODE = 'TOTAL' THEN OBS_VALUE END), 0) AS BIGINT) AS total,
    CAST(SUM(CASE WHEN MOVIMIENTO_AERONAVE_CODE = 'LLEGADA' THEN OBS_VALUE END) AS BIGINT) AS arrivals,
    CAST(SUM(CASE WHEN MOVIMIENTO_AERONAVE_CODE = 'SALIDA' THEN OBS_VALUE END) AS BIGINT) AS departures
  FROM d GROUP BY ALL
)
SELECT *, CAST(COALESCE(arrivals, 0) + COALESCE(departures, 0) AS BIGINT) AS parts_sum,
  total = COALESCE(arrivals, 0) + COALESCE(departures, 0) AS is_valid
FROM g
"""

TERRITORY_STOPOVER_ADDITIVITY_SQL = """
WITH d AS (
  SELECT DISTINCT TERRITORIO_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
         AEROPUERTO_ESCALA_CODE, OBS_VALUE
  FROM territory_cube
  WHERE TERRITORIO_CODE IS NOT NULL AND MOVIMIENTO_AERONAVE_CODE IS NOT NULL AND SERVICIO_AEREO_CODE IS NOT NULL
    AND TIME_PERIOD_CODE IS NOT NULL AND MEDIDAS_CODE IS NOT NULL
    AND AEROPUERTO_ESCALA_CODE IN ('_T', 'ES', 'ES70', 'ES_XES70', 'FOREIGN')
), g AS (
  SELECT TERRITORIO_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
    CAST(MAX(CASE WHEN AEROPUERTO_ESCALA_CODE = '_T' THEN OBS_VALUE END) AS BIGINT) AS total,
    CAST(MAX(CASE WHEN AEROPUERTO_ESCALA_CODE = 'ES' THEN OBS_VALUE END) AS BIGINT) AS spain,
    CAST(MAX(CASE WHEN AEROPUERTO_ESCALA_CODE = 'ES70' THEN OBS_VALUE END) AS BIGINT) AS archipelago,
    CAST(MAX(CASE WHEN AEROPUERTO_ESCALA_CODE = 'ES_XES70' THEN OBS_VALUE END) AS BIGINT) AS mainland,
    CAST(MAX(CASE WHEN AEROPUERTO_ESCALA_CODE = 'FOREIGN' THEN OBS_VALUE END) AS BIGINT) AS abroad,
    bool_or(AEROPUERTO_ESCALA_CODE IN ('_T', 'ES')) AS anchor
  FROM d GROUP BY ALL
)
SELECT TERRITORIO_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
  total, spain, archipelago, mainland, abroad,
  COALESCE(total, 0) = COALESCE(spain, 0) + COALESCE(abroad, 0) AS total_ok,
  COALESCE(spain, 0) = COALESCE(archipelago, 0) + COALESCE(mainland, 0) AS spain_ok
FROM g WHERE anchor
"""

ARCHIPELAGO_ISLAND_ADDITIVITY_SQL = """
WITH d AS (
  SELECT DISTINCT AEROPUERTO_ESCALA_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
         TERRITORIO_CODE, OBS_VALUE
  FROM territory_cube
  WHERE AEROPUERTO_ESCALA_CODE IS NOT NULL AND MOVIMIENTO_AERONAVE_CODE IS NOT NULL AND SERVICIO_AEREO_CODE IS NOT NULL
    AND TIME_PERIOD_CODE IS NOT NULL AND MEDIDAS_CODE IS NOT NULL
    AND (TERRITORIO_CODE = 'ES70' OR regexp_full_match(TERRITORIO_CODE, 'ES70[0-9]'))
), g AS (
  SELECT AEROPUERTO_ESCALA_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
    CAST(COALESCE(MAX(CASE WHEN TERRITORIO_CODE = 'ES70' THEN OBS_VALUE END), 0) AS BIGINT) AS archipelago,
    CAST(COALESCE(SUM(CASE WHEN TERRITORIO_CODE <> 'ES70' THEN COALESCE(OBS_VALUE, 0) END), 0) AS BIGINT) AS islands_sum,
    CAST(COUNT(CASE WHEN TERRITORIO_CODE <> 'ES70' THEN 1 END) AS BIGINT) AS islands,
    bool_or(TERRITORIO_CODE = 'ES70') AS anchor
  FROM d GROUP BY ALL
)
SELECT AEROPUERTO_ESCALA_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
  archipelago, islands_sum, islands, archipelago = islands_sum AS is_valid
FROM g WHERE anchor
"""


def _annual_sql(table: str, dims: str, not_null: str) -> str:
    return f"""
WITH d AS (
  SELECT DISTINCT {dims}, TIME_PERIOD_CODE, OBS_VALUE FROM {table}
  WHERE {not_null}
    AND (regexp_full_match(TIME_PERIOD_CODE, '[0-9]{{4}}')
         OR regexp_full_match(TIME_PERIOD_CODE, '[0-9]{{4}}-M(0[1-9]|1[0-2])'))
), g AS (
  SELECT {dims}, CAST(substr(TIME_PERIOD_CODE, 1, 4) AS INTEGER) AS year,
    CAST(COALESCE(MAX(CASE WHEN length(TIME_PERIOD_CODE) = 4 THEN OBS_VALUE END), 0) AS BIGINT) AS annual,
    CAST(COALESCE(SUM(CASE WHEN length(TIME_PERIOD_CODE) > 4 THEN COALESCE(OBS_VALUE, 0) END), 0) AS BIGINT) AS months_sum,
    CAST(COUNT(CASE WHEN length(TIME_PERIOD_CODE) > 4 THEN 1 END) AS BIGINT) AS months,
    bool_or(length(TIME_PERIOD_CODE) = 4) AS anchor
  FROM d GROUP BY ALL
)
SELECT {dims}, year, annual, months_sum, months, annual = months_sum AS is_valid FROM g WHERE anchor
"""


AIRPORT_ANNUAL_CONSISTENCY_SQL = _annual_sql(
    "airport_cube", "AEROPUERTO_BASE_CODE, AEROPUERTO_ESCALA_CODE, SERVICIO_AEREO_CODE, MEDIDAS_CODE",
    "AEROPUERTO_BASE_CODE IS NOT NULL AND AEROPUERTO_ESCALA_CODE IS NOT NULL AND SERVICIO_AEREO_CODE IS NOT NULL "
    "AND MEDIDAS_CODE IS NOT NULL")

TERRITORY_ANNUAL_CONSISTENCY_SQL = _annual_sql(
    "territory_cube",
    "TERRITORIO_CODE, AEROPUERTO_ESCALA_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, MEDIDAS_CODE",
    "TERRITORIO_CODE IS NOT NULL AND AEROPUERTO_ESCALA_CODE IS NOT NULL AND MOVIMIENTO_AERONAVE_CODE IS NOT NULL "
    "AND SERVICIO_AEREO_CODE IS NOT NULL AND MEDIDAS_CODE IS NOT NULL")

AIRPORT_STOPOVER_ADDITIVITY_SQL = f"""
WITH d AS (
  SELECT DISTINCT AEROPUERTO_BASE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE, AEROPUERTO_ESCALA_CODE, OBS_VALUE,
    CASE WHEN regexp_full_match(AEROPUERTO_ESCALA_CODE, '[A-Z]{{2}}') THEN 'country'
         WHEN regexp_full_match(AEROPUERTO_ESCALA_CODE, '[A-Z]{{2}}_O') THEN 'part'
         WHEN {airport_level_sql('AEROPUERTO_ESCALA_CODE')} AND regexp_full_match(AEROPUERTO_ESCALA_CODE, '[A-Z]{{2}}_.*') THEN 'part'
    END AS role
  FROM airport_cube
  WHERE AEROPUERTO_BASE_CODE IS NOT NULL AND SERVICIO_AEREO_CODE IS NOT NULL AND TIME_PERIOD_CODE IS NOT NULL
    AND MEDIDAS_CODE IS NOT NULL AND AEROPUERTO_ESCALA_CODE IS NOT NULL
), g AS (
  SELECT AEROPUERTO_BASE_CODE, substr(AEROPUERTO_ESCALA_CODE, 1, 2) AS country_code, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
    CAST(COALESCE(MAX(CASE WHEN role = 'country' THEN OBS_VALUE END), 0) AS BIGINT) AS country_value,
    CAST(COALESCE(SUM(CASE WHEN role = 'part' THEN COALESCE(OBS_VALUE, 0) END), 0) AS BIGINT) AS parts_sum,
    bool_or(role = 'country') AS anchor
  FROM d WHERE role IS NOT NULL GROUP BY ALL
)
SELECT AEROPUERTO_BASE_CODE, country_code, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE,
  country_value, parts_sum, country_value = parts_sum AS is_valid
FROM g WHERE anchor
"""
