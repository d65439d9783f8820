"""Cleaning, profiling and reshaping of the long cubes.

Profiles are computed in one scan: each row is turned into (column, value) pairs
and the counts are combined map-side, so only distinct members are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions.codes import code_level
from airstar.functions.periods import is_monthly_code, parse_period
from airstar.operators.aggregates import (approx_distinct_counts, member_value, pivot_sum,
                                          profile_columns, profile_domains, table_shape)
from airstar.operators.filters import slice_cube
from airstar.operators.projection import drop_by_suffix, drop_columns, select_by_type
from airstar.plans import vocabulary as V
from airstar.session import job_dir
from airstar.sources.csv import scan_cube_csv, write_csv
from airstar.sources.tables import CUBE_TABLES, read_table

STATUS_CODES = ("ESTADO_OBSERVACION_CODE", "CONFIDENCIALIDAD_OBSERVACION_CODE")
STATUS_LABELS = ("MEDIDAS_es", "CONFIDENCIALIDAD_OBSERVACION_es", "ESTADO_OBSERVACION_es")


def clean_cube(cube: DataFrame, drop_suffix: str = "_es", drop: Sequence[str] = STATUS_CODES) -> DataFrame:
    """Remove one family of labels or codes, then the named constant and status columns."""
    return drop_columns(drop_by_suffix(cube, drop_suffix), [c for c in drop if not c.endswith(drop_suffix)])


def classify_codes(cube: DataFrame, code_col: str = V.STOPOVER, level_col: str = "level") -> DataFrame:
    """Add the hierarchy level of each code (airport, country, island ...)."""
    return cube.withColumn(level_col, code_level(code_col))


def cube_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport cube without Spanish labels and status codes, every row kept."""
    return clean_cube(read_table(spark, tables_dir, "airport_cube"))


def cube_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of each cube table."""
    shapes = [table_shape(read_table(spark, tables_dir, t)).select(F.lit(t).alias("table"), "*")
              for t in CUBE_TABLES]
    return shapes[0].unionByName(shapes[1])


def cube_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of every airport-cube column."""
    return profile_columns(read_table(spark, tables_dir, "airport_cube"))


def cube_domain_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members and row counts of every string column of the airport cube but the period label."""
    cube = read_table(spark, tables_dir, "airport_cube")
    return profile_domains(select_by_type(cube, "string", exclude=["TIME_PERIOD_es"]))


def territory_cube_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the territory cube's label columns after dropping codes and status labels.

    The cleaned cube's shape and column profile are stored beside the job output.
    """
    cleaned = clean_cube(read_table(spark, tables_dir, "territory_cube"),
                         drop_suffix="_CODE", drop=STATUS_LABELS)
    root = job_dir(spark, tables_dir, "territory_cube_profile")
    table_shape(cleaned).write.mode("overwrite").parquet(f"{root}/shape")
    profile_columns(cleaned).write.mode("overwrite").parquet(f"{root}/columns")
    return profile_domains(select_by_type(cleaned, "string", exclude=["TIME_PERIOD_es"]))


def stopover_code_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level and row count of every stopover code of the airport cube."""
    cube = read_table(spark, tables_dir, "airport_cube")
    counts = cube.groupBy(F.col(V.STOPOVER).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("code", code_level("code").alias("level"), "rows")


def cube_repeated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the airport cube published more than once, with their copy counts."""
    return repeated_rows(read_table(spark, tables_dir, "airport_cube"), V.AIRPORT_OBSERVATION_KEY)


def repeated_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Groups of two or more identical rows (nulls equal), with ``key`` and the copy count.

    Rows are compared by ``key`` and a 64-bit digest of their other columns, so the
    shuffle carries no labels. Few rows have copies, so none are looked for before the
    shuffle: a task would have to hold all of its rows for that. The periods of a series go
    to one task, side by side as they are published, which makes the shuffled codes small.
    """
    others = [F.col(f"`{c}`") for c in df.columns if c not in key]
    # A hash skips nulls, so it also takes where they are.
    digest = F.xxhash64(*others, *[F.isnull(c) for c in others]).alias("digest")
    return (df.select(*key, digest).repartition(*[c for c in key if c != V.PERIOD]).groupBy(*key, "digest")
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2).select(*key, "copies"))


def confidential_cells_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, confidential rows and rows without value per cube, measure and year."""
    parts = []
    for t in CUBE_TABLES:
        cube = read_table(spark, tables_dir, t)
        parts.append(cube.select(
            F.lit(t).alias("table"), F.col(V.MEASURE).alias("measure"),
            F.substring(V.PERIOD, 1, 4).alias("year"),
            F.col("CONFIDENCIALIDAD_OBSERVACION_CODE"), F.col(V.VALUE)))
    rows = parts[0].unionByName(parts[1])
    return rows.groupBy("table", "measure", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("CONFIDENCIALIDAD_OBSERVACION_CODE") == "CONFIDENCIAL", 1)).alias("confidential"),
        F.count(F.when(F.col(V.VALUE).isNull(), 1)).alias("null_values"))


def labelled_dimensions(df: DataFrame) -> list[tuple[str, list[str]]]:
    """Dimensions with a ``_CODE`` column and the languages of their label columns."""
    out = []
    for c in df.columns:
        if c.endswith("_CODE"):
            stem = c[: -len("_CODE")]
            langs = [lang for lang in ("es", "en") if f"{stem}_{lang}" in df.columns]
            if langs:
                out.append((stem, langs))
    return out


def label_consistency(cube: DataFrame, table: str) -> DataFrame:
    """Codes of one cube holding two or more distinct labels in a language."""
    entries = F.array(*[
        F.struct(F.lit(stem).alias("dimension"), F.col(f"{stem}_CODE").alias("code"),
                 F.lit(lang).alias("language"), F.col(f"{stem}_{lang}").alias("label"))
        for stem, langs in labelled_dimensions(cube) for lang in langs])
    pairs = cube.select(F.inline(entries)).filter(F.col("code").isNotNull() & F.col("label").isNotNull())
    # Distinct pairs first: a map-side hash aggregate folds the repeated labels of
    # every row, so the label lists are gathered from the few distinct pairs only.
    sets = (pairs.distinct().groupBy("dimension", "code", "language")
            .agg(F.collect_list("label").alias("labels")))
    return sets.filter(F.size("labels") >= 2).select(
        F.lit(table).alias("table"), "dimension", "code", "language",
        F.array_sort("labels").alias("labels"))


def cube_label_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of either cube whose labels are not unique in a language."""
    a, t = (label_consistency(read_table(spark, tables_dir, n), n) for n in CUBE_TABLES)
    return a.unionByName(t)


def cube_distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null values per airport-cube column (about 0.8% standard error)."""
    return approx_distinct_counts(read_table(spark, tables_dir, "airport_cube"))


SERVICE_COLUMNS = {"REGULAR": "REGULAR", "NO_REGULAR": "NO_REGULAR",
                   "OTROS_COMERCIALES": "OTROS_COMERCIALES", "COMERCIAL": "COMERCIAL"}


def service_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airport-cube passengers, long to wide: one column per air service."""
    cube = read_table(spark, tables_dir, "airport_cube").filter(F.col(V.MEASURE) == V.PASSENGERS)
    return pivot_sum(cube, [V.BASE, V.STOPOVER, V.PERIOD], V.SERVICE, V.VALUE, SERVICE_COLUMNS)


def period_labels(*cubes: DataFrame) -> DataFrame:
    """Distinct non-null period labels of the cubes, parsed to a date and a granularity."""
    labels = cubes[0].select(F.col("TIME_PERIOD_es").alias("TIME_PERIOD"))
    for c in cubes[1:]:
        labels = labels.unionByName(c.select(F.col("TIME_PERIOD_es").alias("TIME_PERIOD")))
    labels = labels.filter(F.col("TIME_PERIOD").isNotNull()).distinct()
    date, granularity = parse_period("TIME_PERIOD")
    return labels.select("TIME_PERIOD", date.alias("Date"), granularity.alias("granularity"))


def period_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period label of both cubes with its first day and granularity."""
    return period_labels(*(read_table(spark, tables_dir, t) for t in ("territory_cube", "airport_cube")))


def combine_measures(cube: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key combination with the four measures side by side.

    Each (key, measure) is one observation whose copies are identical, so its value
    is taken with ``max`` in the same aggregation: one shuffle, no de-duplication.
    """
    rows = cube
    for k in keys:
        rows = rows.filter(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(*[member_value(V.MEASURE, code).alias(name)
                                     for name, code in V.MEASURE_COLUMNS.items()])


def measures_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly territory traffic with passengers, goods, mail and operations side by side."""
    cube = read_table(spark, tables_dir, "territory_cube").filter(is_monthly_code(V.PERIOD))
    return combine_measures(cube, [V.TERRITORY, V.STOPOVER, V.MOVEMENT, V.SERVICE, V.PERIOD])


SLICE_COLUMNS = ("AEROPUERTO_BASE_es", "AEROPUERTO_ESCALA_es", "SERVICIO_AEREO_es",
                 "TIME_PERIOD_es", V.VALUE)


def month_slice(cube: DataFrame, period_label: str, base_code: str,
                measure: str = V.PASSENGERS) -> DataFrame:
    """The rows of one base airport, month and measure, as published."""
    return slice_cube(cube, {"TIME_PERIOD_es": period_label, V.BASE: base_code,
                             V.MEASURE: measure}).select(*SLICE_COLUMNS)


def airport_month_slice_export(spark: SparkSession, tables_dir: str,
                               period_label: str = "06/2025", base_code: str = "ES_Q000000") -> DataFrame:
    """Export one base airport's passenger rows of one month to a single headed CSV file.

    Returns what the file holds. The next export replaces it.
    """
    rows = month_slice(read_table(spark, tables_dir, "airport_cube"), period_label, base_code)
    folder = f"{job_dir(spark, tables_dir, 'airport_month_slice')}/csv"
    write_csv(rows, folder, single_file=True)
    return scan_cube_csv(spark, folder, empty_is_null=False)


_AIRPORT_COLUMNS = ["AEROPUERTO_BASE_es", "AEROPUERTO_BASE_en", "AEROPUERTO_BASE_CODE",
                    "AEROPUERTO_ESCALA_es", "AEROPUERTO_ESCALA_en", "AEROPUERTO_ESCALA_CODE",
                    "MOVIMIENTO_AERONAVE_es", "MOVIMIENTO_AERONAVE_en", "MOVIMIENTO_AERONAVE_CODE",
                    "SERVICIO_AEREO_es", "SERVICIO_AEREO_en", "SERVICIO_AEREO_CODE",
                    "TIME_PERIOD_es", "TIME_PERIOD_en", "TIME_PERIOD_CODE",
                    "MEDIDAS_es", "MEDIDAS_en", "MEDIDAS_CODE",
                    "ESTADO_OBSERVACION_es", "ESTADO_OBSERVACION_CODE",
                    "CONFIDENCIALIDAD_OBSERVACION_es", "CONFIDENCIALIDAD_OBSERVACION_CODE", "OBS_VALUE"]

CUBE_CLEAN_SQL = "SELECT " + ", ".join(
    c for c in _AIRPORT_COLUMNS if not c.endswith("_es") and c not in STATUS_CODES) + " FROM airport_cube"

CUBE_SHAPE_SQL = """
SELECT t AS "table", CAST(n AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = t) AS INTEGER) AS n_columns
FROM (SELECT 'airport_cube' AS t, count(*) AS n FROM airport_cube
      UNION ALL SELECT 'territory_cube', count(*) FROM territory_cube)
"""

CUBE_COLUMN_PROFILE_SQL = """
WITH counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM airport_cube) ON COLUMNS(*) INTO NAME col VALUE non_null)
SELECT col AS "column",
  CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                   WHEN 'DOUBLE' THEN 'double' ELSE lower(c.data_type) END AS dtype,
  CAST(non_null AS BIGINT) AS non_null
FROM counts JOIN information_schema.columns c ON c.table_name = 'airport_cube' AND c.column_name = counts.col
"""

CUBE_DOMAIN_PROFILE_SQL = """
WITH s AS (SELECT COLUMNS(lambda c: c NOT IN ('TIME_PERIOD_es', 'OBS_VALUE')) FROM airport_cube)
SELECT "column", value, CAST(count(*) AS BIGINT) AS rows
FROM s UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
GROUP BY ALL
"""

TERRITORY_CUBE_PROFILE_SQL = """
WITH s AS (SELECT COLUMNS(lambda c: NOT ends_with(c, '_CODE') AND c NOT IN
             ('TIME_PERIOD_es', 'OBS_VALUE', 'MEDIDAS_es', 'CONFIDENCIALIDAD_OBSERVACION_es', 'ESTADO_OBSERVACION_es'))
           FROM territory_cube)
SELECT "column", value, CAST(count(*) AS BIGINT) AS rows
FROM s UNPIVOT INCLUDE NULLS (value FOR "column" IN (COLUMNS(*)))
GROUP BY ALL
"""

STOPOVER_CODE_LEVELS_SQL = """
SELECT AEROPUERTO_ESCALA_CODE AS code,
  CASE WHEN AEROPUERTO_ESCALA_CODE IS NULL THEN 'unknown'
       WHEN AEROPUERTO_ESCALA_CODE IN ('ES_XES70', 'ES70', 'FOREIGN') THEN 'group_total'
       WHEN ends_with(AEROPUERTO_ESCALA_CODE, '_O') THEN 'remainder'
       WHEN regexp_full_match(AEROPUERTO_ESCALA_CODE, '[A-Z]{2}') THEN 'country'
       WHEN regexp_full_match(AEROPUERTO_ESCALA_CODE, 'ES[0-9]{2}') THEN 'community'
       WHEN regexp_full_match(AEROPUERTO_ESCALA_CODE, 'ES70[0-9]') THEN 'island'
       ELSE 'airport' END AS level,
  CAST(count(*) AS BIGINT) AS rows
FROM airport_cube GROUP BY AEROPUERTO_ESCALA_CODE
"""

CUBE_REPEATED_ROWS_SQL = """
SELECT AEROPUERTO_BASE_CODE, AEROPUERTO_ESCALA_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE, copies
FROM (SELECT *, CAST(count(*) AS BIGINT) AS copies FROM airport_cube GROUP BY ALL) g
WHERE copies >= 2
"""

CONFIDENTIAL_CELLS_REPORT_SQL = """
SELECT "table", measure, year, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE conf = 'CONFIDENCIAL') AS BIGINT) AS confidential,
  CAST(count(*) FILTER (WHERE v IS NULL) AS BIGINT) AS null_values
FROM (SELECT 'airport_cube' AS "table", MEDIDAS_CODE AS measure, substr(TIME_PERIOD_CODE, 1, 4) AS year,
             CONFIDENCIALIDAD_OBSERVACION_CODE AS conf, OBS_VALUE AS v FROM airport_cube
      UNION ALL
      SELECT 'territory_cube', MEDIDAS_CODE, substr(TIME_PERIOD_CODE, 1, 4),
             CONFIDENCIALIDAD_OBSERVACION_CODE, OBS_VALUE FROM territory_cube)
GROUP BY ALL
"""


def _label_sql(table: str, stems: Sequence[tuple[str, Sequence[str]]]) -> str:
    parts = [f"SELECT '{table}' AS \"table\", '{s}' AS dimension, {s}_CODE AS code, '{lang}' AS language, "
             f"{s}_{lang} AS label FROM {table}" for s, langs in stems for lang in langs]
    return " UNION ALL ".join(parts)


_AIRPORT_STEMS = [("AEROPUERTO_BASE", ("es", "en")), ("AEROPUERTO_ESCALA", ("es", "en")),
                  ("MOVIMIENTO_AERONAVE", ("es", "en")), ("SERVICIO_AEREO", ("es", "en")),
                  ("TIME_PERIOD", ("es", "en")), ("MEDIDAS", ("es", "en")),
                  ("ESTADO_OBSERVACION", ("es",)), ("CONFIDENCIALIDAD_OBSERVACION", ("es",))]
_TERRITORY_STEMS = [("TERRITORIO", ("es", "en"))] + _AIRPORT_STEMS[1:]

CUBE_LABEL_CONSISTENCY_SQL = f"""
SELECT "table", dimension, code, language, list_sort(list(DISTINCT label) FILTER (WHERE label IS NOT NULL)) AS labels
FROM ({_label_sql('airport_cube', _AIRPORT_STEMS)} UNION ALL {_label_sql('territory_cube', _TERRITORY_STEMS)})
WHERE code IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT label) >= 2
"""

SERVICE_PIVOT_SQL = """
SELECT AEROPUERTO_BASE_CODE, AEROPUERTO_ESCALA_CODE, TIME_PERIOD_CODE,
  CAST(SUM(CASE WHEN SERVICIO_AEREO_CODE = 'REGULAR' THEN COALESCE(OBS_VALUE, 0) END) AS BIGINT) AS REGULAR,
  CAST(SUM(CASE WHEN SERVICIO_AEREO_CODE = 'NO_REGULAR' THEN COALESCE(OBS_VALUE, 0) END) AS BIGINT) AS NO_REGULAR,
  CAST(SUM(CASE WHEN SERVICIO_AEREO_CODE = 'OTROS_COMERCIALES' THEN COALESCE(OBS_VALUE, 0) END) AS BIGINT) AS OTROS_COMERCIALES,
  CAST(SUM(CASE WHEN SERVICIO_AEREO_CODE = 'COMERCIAL' THEN COALESCE(OBS_VALUE, 0) END) AS BIGINT) AS COMERCIAL
FROM airport_cube
WHERE MEDIDAS_CODE = 'PASAJEROS' AND AEROPUERTO_BASE_CODE IS NOT NULL AND AEROPUERTO_ESCALA_CODE IS NOT NULL
  AND TIME_PERIOD_CODE IS NOT NULL
GROUP BY ALL
"""

PERIOD_PARSE_SQL = """
SELECT p AS TIME_PERIOD,
  CASE WHEN regexp_full_match(p, '(0[1-9]|1[0-2])/[0-9]{4}') THEN make_date(CAST(substr(p, 4, 4) AS INTEGER), CAST(substr(p, 1, 2) AS INTEGER), 1)
       WHEN regexp_full_match(p, '[0-9]{4}') THEN make_date(CAST(p AS INTEGER), 1, 1) END AS Date,
  CASE WHEN regexp_full_match(p, '(0[1-9]|1[0-2])/[0-9]{4}') THEN 'month'
       WHEN regexp_full_match(p, '[0-9]{4}') THEN 'year' END AS granularity
FROM (SELECT TIME_PERIOD_es AS p FROM territory_cube UNION SELECT TIME_PERIOD_es FROM airport_cube)
WHERE p IS NOT NULL
"""

MEASURES_COMBINE_SQL = """
WITH d AS (
  SELECT DISTINCT TERRITORIO_CODE, AEROPUERTO_ESCALA_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE,
         MEDIDAS_CODE, OBS_VALUE
  FROM territory_cube
  WHERE regexp_full_match(TIME_PERIOD_CODE, '[0-9]{4}-M[0-9]{2}') AND TERRITORIO_CODE IS NOT NULL
    AND AEROPUERTO_ESCALA_CODE IS NOT NULL AND MOVIMIENTO_AERONAVE_CODE IS NOT NULL AND SERVICIO_AEREO_CODE IS NOT NULL
)
SELECT TERRITORIO_CODE, AEROPUERTO_ESCALA_CODE, MOVIMIENTO_AERONAVE_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE,
  CAST(MAX(CASE WHEN MEDIDAS_CODE = 'PASAJEROS' THEN OBS_VALUE END) AS BIGINT) AS Passengers,
  CAST(MAX(CASE WHEN MEDIDAS_CODE = 'MERCANCIAS' THEN OBS_VALUE END) AS BIGINT) AS Goods,
  CAST(MAX(CASE WHEN MEDIDAS_CODE = 'CORREOS' THEN OBS_VALUE END) AS BIGINT) AS Mail,
  CAST(MAX(CASE WHEN MEDIDAS_CODE = 'OPERACIONES' THEN OBS_VALUE END) AS BIGINT) AS Operations
FROM d GROUP BY ALL
"""

AIRPORT_MONTH_SLICE_EXPORT_SQL = """
SELECT AEROPUERTO_BASE_es, AEROPUERTO_ESCALA_es, SERVICIO_AEREO_es, TIME_PERIOD_es, OBS_VALUE
FROM airport_cube
WHERE TIME_PERIOD_es = '06/2025' AND AEROPUERTO_BASE_CODE = 'ES_Q000000' AND MEDIDAS_CODE = 'PASAJEROS'
"""
