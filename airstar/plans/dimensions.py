"""Dimensions of the star schema and the audits of how they were built.

The Airport dimension starts from the stopover codes of the airport cube that name
one airport, derives each code's gazetteer ident, and takes coordinates and country
from the open airport list, restricted to countries the cube itself names. Label
dimensions (territory, movement, service) number their distinct labels.

Members are made distinct before any join, so the joins see airports, not
observations. Dimension-sized joins are left to adaptive execution, which
broadcasts a side when its runtime size is small and keeps a sort-merge join
otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.functions.codes import code_to_ident, country_of_code, ends_with, is_airport_level, is_country
from airstar.operators.joins import join_country
from airstar.operators.keys import surrogate_key
from airstar.operators.sets import distinct_count_gap, set_difference
from airstar.plans import vocabulary as V
from airstar.plans.vocabulary import airport_level_sql
from airstar.session import job_dir
from airstar.sources.csv import write_csv
from airstar.sources.store import is_complete, store_once
from airstar.sources.tables import read_table

STOPOVER_LABEL = "AEROPUERTO_ESCALA_en"
AIRPORT_ORDER = ("AirportCode", "Latitude", "Longitude", "CountryName", "AirportName", "CountryCode")
AIRPORT_COLUMNS = ("AirportName", "AirportCode", "Latitude", "Longitude", "CountryCode", "CountryName")


def airport_members(cube: DataFrame) -> DataFrame:
    """Distinct (label, code) pairs of airport-level stopovers, with the derived ident."""
    return (cube.filter(is_airport_level(V.STOPOVER))
            .select(F.col(STOPOVER_LABEL).alias("label"), F.col(V.STOPOVER).alias("code"))
            .distinct()
            .withColumn("ident", code_to_ident("code")))


def countries(cube: DataFrame) -> DataFrame:
    """Countries named as stopovers: distinct (English label, two-letter code) pairs."""
    return (cube.filter(is_country(V.STOPOVER))
            .select(F.col(STOPOVER_LABEL).alias("CountryName"), F.col(V.STOPOVER).alias("iso_country"))
            .distinct())


GAZETTEER_FIELDS = ("id", "ident", "name", "latitude_deg", "longitude_deg", "iso_country")


def gazetteer_with_country(gazetteer: DataFrame, country_list: DataFrame) -> DataFrame:
    """Gazetteer rows whose country the cube names, with that country's label."""
    return join_country(gazetteer.select(*GAZETTEER_FIELDS), country_list).select(
        *GAZETTEER_FIELDS, "CountryName")


def members_with_gazetteer(members: DataFrame, gazetteer_countries: DataFrame) -> DataFrame:
    """Every (member, gazetteer row) pair with equal ident; repeated idents multiply."""
    return members.join(gazetteer_countries, "ident", "inner").select(
        "label", "code", "ident", "id", "name", "latitude_deg", "longitude_deg", "iso_country", "CountryName")


def airport_rows(cube: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Airport dimension rows before ids are assigned."""
    joined = members_with_gazetteer(airport_members(cube),
                                    gazetteer_with_country(gazetteer, countries(cube)))
    return joined.select(
        F.col("label").alias("AirportName"), F.col("code").alias("AirportCode"),
        F.col("latitude_deg").alias("Latitude"), F.col("longitude_deg").alias("Longitude"),
        F.col("iso_country").alias("CountryCode"), F.col("CountryName"))


def assign_airport_ids(rows: DataFrame) -> DataFrame:
    """Dense ids 0..n-1 by code, then coordinates and country."""
    return surrogate_key(rows.select(*AIRPORT_COLUMNS), AIRPORT_ORDER, "AirportId")


def airport_dimension(cube: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The Airport dimension: AirportName, AirportCode, coordinates, country and AirportId."""
    return assign_airport_ids(airport_rows(cube, gazetteer))


def lost_airports(cube: DataFrame, gazetteer: DataFrame, dimension: DataFrame) -> DataFrame:
    """Airport codes with no dimension row, and why: no gazetteer ident, or no cube country."""
    codes = cube.filter(is_airport_level(V.STOPOVER)).select(F.col(V.STOPOVER).alias("AirportCode")).distinct()
    lost = codes.join(dimension.select("AirportCode"), "AirportCode", "left_anti")
    lost = lost.withColumn("ident", code_to_ident("AirportCode"))
    known = gazetteer.select("ident").distinct().withColumn("_known", F.lit(True))
    return (lost.join(known, "ident", "left")
            .select("AirportCode", "ident",
                    F.when(F.col("_known"), F.lit("no_country")).otherwise(F.lit("no_ident")).alias("reason")))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "airport_cube"), read_table(spark, tables_dir, "airport_gazetteer")


def airport_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the Airport dimension, write it as one headed CSV file and report lost airports."""
    cube, gazetteer = _inputs(spark, tables_dir)
    dim = airport_dimension(cube, gazetteer)
    root = job_dir(spark, tables_dir, "airport_dimension")
    write_csv(dim, f"{root}/Airport", single_file=True)
    lost_airports(cube, gazetteer, dim).write.mode("overwrite").parquet(f"{root}/lost")
    return dim


def country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries named as stopovers in the airport cube."""
    return countries(read_table(spark, tables_dir, "airport_cube"))


def airport_code_idents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cube's distinct stopover airports with their gazetteer idents."""
    return airport_members(read_table(spark, tables_dir, "airport_cube"))


def gazetteer_country_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer entries with the cube's English name of their country."""
    cube, gazetteer = _inputs(spark, tables_dir)
    return gazetteer_with_country(gazetteer, countries(cube))


def airport_gazetteer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopover airports joined to the country-filtered gazetteer on ident."""
    cube, gazetteer = _inputs(spark, tables_dir)
    return members_with_gazetteer(airport_members(cube), gazetteer_with_country(gazetteer, countries(cube)))


def airport_label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English labels of airport-level stopovers that do not end in 'Airport'."""
    cube = read_table(spark, tables_dir, "airport_cube")
    return (cube.filter(is_airport_level(V.STOPOVER))
            .select(F.col(STOPOVER_LABEL).alias("label"))
            .filter(~ends_with("label", "Airport")).distinct())


def unmatched_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stopover airport codes the Airport dimension lost, with the reason."""
    cube, gazetteer = _inputs(spark, tables_dir)
    return lost_airports(cube, gazetteer, airport_rows(cube, gazetteer))


def _airport_labels(cube: DataFrame) -> DataFrame:
    return cube.filter(is_airport_level(V.STOPOVER)).select(F.col(STOPOVER_LABEL).alias("label"))


def unmatched_name_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stopover airport names before the joins, after them, and the difference."""
    cube, gazetteer = _inputs(spark, tables_dir)
    return distinct_count_gap(_airport_labels(cube), airport_rows(cube, gazetteer), "label", "AirportName")


def unmatched_name_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stopover airport names that no Airport dimension row carries."""
    cube, gazetteer = _inputs(spark, tables_dir)
    return set_difference(_airport_labels(cube), airport_rows(cube, gazetteer), "label", "AirportName")


def duplicate_keys(df: DataFrame, key: str, id_col: str, count_name: str) -> DataFrame:
    """Keys held by two or more rows, with the row count and their ids in ascending order."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias(count_name), F.array_sort(F.collect_list(id_col)).alias("ids"))
            .filter(F.col(count_name) >= 2))


def gazetteer_duplicate_idents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gazetteer idents held by more than one entry."""
    return duplicate_keys(read_table(spark, tables_dir, "airport_gazetteer"), "ident", "id", "entries")


def airport_dimension_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AirportCodes that occur in more than one Airport dimension row."""
    cube, gazetteer = _inputs(spark, tables_dir)
    return duplicate_keys(airport_dimension(cube, gazetteer), "AirportCode", "AirportId", "rows")


OVERRIDE_COLUMNS = ("override_id", "AirportName", "Latitude", "Longitude", "CountryCode",
                    "CountryName", "entered_at", "note")


def trim_space(c: str):
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(F.col(c), r"^\s+|\s+$", "")


def latest_overrides(overrides: DataFrame) -> DataFrame:
    """One row per trimmed AirportCode: the latest entry, ties to the larger override_id.

    Written as one aggregation (the maximum of an ordered struct), which combines
    map-side, so a code entered many times costs no more than one row per task.
    """
    rows = overrides.withColumn("AirportCode", trim_space("AirportCode"))
    latest = F.max(F.struct(F.col("entered_at"), F.col("override_id"),
                            *[F.col(c) for c in OVERRIDE_COLUMNS if c not in ("entered_at", "override_id")]))
    out = rows.groupBy("AirportCode").agg(latest.alias("_w"), F.count(F.lit(1)).alias("entries"))
    return out.select("AirportCode", *[F.col(f"_w.{c}").alias(c) for c in OVERRIDE_COLUMNS], "entries")


def overrides_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The intended hand-entered row per airport code."""
    return latest_overrides(read_table(spark, tables_dir, "airport_overrides"))


def apply_overrides(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Dimension rows without ids, with each overridden code replaced by its winning override."""
    winners = latest_overrides(overrides).select(*AIRPORT_COLUMNS)
    kept = rows.join(winners.select("AirportCode"), "AirportCode", "left_anti").select(*AIRPORT_COLUMNS)
    return kept.unionByName(winners)


def airport_overrides_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Airport dimension with hand-entered rows applied before ids are assigned."""
    cube, gazetteer = _inputs(spark, tables_dir)
    rows = apply_overrides(airport_rows(cube, gazetteer), read_table(spark, tables_dir, "airport_overrides"))
    return assign_airport_ids(rows)


def pieces(name: str) -> Column:
    """The distinct pairs of neighbouring characters of a name, its two ends included."""
    marked = F.concat(F.lit("\x01"), F.col(name), F.lit("\x01"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(name) + 1), lambda i: F.substring(marked, i, 2)))


def indexed(names: DataFrame, name: str, frequency: DataFrame, threshold: float) -> DataFrame:
    """One row for each piece under which a name must be looked up, its rarest ones.

    An edit breaks at most two pieces, and an added character only one. Two names of
    similarity ``threshold`` thus differ in at most ``2 * (1 - threshold)`` pieces for each
    character of either, so both have one of their rarest pieces, that many and one more,
    in common. Pieces that most names share, as those of "Airport", are hardly looked up.
    """
    number = F.floor(F.lit(2 * (1 - threshold)) * F.length(name) + 1e-9).cast("int") + 1
    keyed = names.withColumn("_key", F.struct(*names.columns))
    counted = keyed.select("_key", number.alias("_number"), F.explode(pieces(name)).alias("_piece")).join(
        frequency, "_piece", "left").fillna(0, ["_names"])
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("_names", "_piece"))), 1, F.first("_number"))
    return (counted.groupBy("_key").agg(rarest.alias("_rarest"))
            .select("_key.*", F.explode("_rarest._piece").alias("_piece")))


def name_candidates(members: DataFrame, gazetteer: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a member's ``label`` and a gazetteer ``name`` of its country that may be similar."""
    if not 0.5 <= threshold <= 1:
        raise ValueError("below a threshold of 0.5, similar names may have no piece in common")
    members = members.where("label != ''").select("label", "code", country_of_code("code").alias("_country")).distinct()
    names = gazetteer.where("name != ''").select(F.col("iso_country").alias("_country"), "ident", "id", "name").join(
        members.select("_country").distinct(), "_country", "left_semi")
    frequency = names.select(F.explode(pieces("name")).alias("_piece")).groupBy("_piece").agg(F.count(F.lit(1)).alias("_names"))
    pairs = indexed(members, "label", frequency, threshold).join(
        indexed(names, "name", frequency, threshold), ["_country", "_piece"])
    return pairs.select("label", "code", "ident", "id", "name").distinct()


def fuzzy_match_airports(members: DataFrame, gazetteer: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Best gazetteer name in the same country for each member, when similar enough.

    The score is 1 - levenshtein / length of the longer name. Only names that share a
    rare piece are compared, so the work grows with the names that resemble each other,
    not with the size of a country.
    """
    longest = F.greatest(F.length("label"), F.length("name"))
    # With a limit the distance of unlike names, -1, is found after a few characters.
    limit = F.ceil(longest * (1 - threshold)).cast("int")
    scored = (name_candidates(members, gazetteer, threshold)
              .withColumn("_distance", F.call_function("levenshtein", F.col("label"), F.col("name"), limit))
              .filter(F.col("_distance") >= 0)
              .withColumn("score", F.lit(1.0) - F.col("_distance") / longest)
              .filter(F.col("score") >= F.lit(float(threshold))))
    best = Window.partitionBy("code", "label").orderBy(F.col("score").desc(), F.col("ident").asc(), F.col("id").asc())
    return (scored.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1)
            .select(F.col("code").alias("AirportCode"), F.col("label").alias("AirportName"),
                    "ident", "id", F.col("score").cast("double").alias("score")))


def airport_fuzzy_match(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """Recover stopover airports that miss the gazetteer on ident by name within their country."""
    cube, gazetteer = _inputs(spark, tables_dir)
    unmatched = airport_members(cube).join(gazetteer.select("ident"), "ident", "left_anti")
    return fuzzy_match_airports(unmatched, gazetteer, threshold)


def label_members(labels: Sequence[DataFrame], name: str) -> DataFrame:
    """Distinct non-null labels of the given one-column frames."""
    union = labels[0].toDF(name)
    for lab in labels[1:]:
        union = union.unionByName(lab.toDF(name))
    return union.filter(F.col(name).isNotNull()).distinct()


def territory_members(territory_cube: DataFrame) -> DataFrame:
    """Reporting and stopover territory labels share one dimension."""
    return label_members([territory_cube.select("TERRITORIO_es"),
                          territory_cube.select("AEROPUERTO_ESCALA_es")], "Territory")


def movement_members(*cubes: DataFrame) -> DataFrame:
    """The English movement labels of the cubes."""
    return label_members([c.select("MOVIMIENTO_AERONAVE_en") for c in cubes], "AircraftMovement")


def service_members(*cubes: DataFrame) -> DataFrame:
    """The English service labels of the cubes."""
    return label_members([c.select("SERVICIO_AEREO_en") for c in cubes], "AirService")


def numbered(members: DataFrame, name: str) -> DataFrame:
    """A dimension of labels, with dense ids in byte order."""
    return surrogate_key(members, [name], f"{name}Id", dtype="smallint").select(f"{name}Id", name)


def extended(rows: DataFrame, order: Sequence[str], id_name: str, path: str, dtype: str) -> DataFrame:
    """Add to the dimension at ``path`` the ``rows`` that it lacks; return what is stored then.

    New rows are numbered on from the highest stored id, in ``order``. Stored rows are
    left as they are, so a repeated call adds nothing.
    """
    spark = rows.sparkSession
    if not is_complete(spark, path):
        surrogate_key(rows, order, id_name, dtype=dtype).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)
    stored = spark.read.parquet(path)
    new = rows.exceptAll(stored.select(*rows.columns))
    if new.isEmpty():
        return stored
    highest = stored.agg(F.max(id_name)).first()[0]
    start = 0 if highest is None else highest + 1
    surrogate_key(new, order, id_name, start=start, dtype=dtype).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _stored_dimension(spark: SparkSession, tables_dir: str, name: str,
                      members: Callable[[], DataFrame]) -> DataFrame:
    """A stored dimension is returned as it is; only a missing one is built."""
    path = f"{job_dir(spark, tables_dir, 'warehouse')}/{name}"
    return store_once(lambda: numbered(members(), name), path).select(f"{name}Id", name)


def territory_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Territory dimension, stored once; a later build returns the stored ids."""
    return _stored_dimension(spark, tables_dir, "Territory",
                             lambda: territory_members(read_table(spark, tables_dir, "territory_cube")))


def movement_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AircraftMovement dimension, stored once; a later build returns the stored ids."""
    return _stored_dimension(spark, tables_dir, "AircraftMovement", lambda: movement_members(
        read_table(spark, tables_dir, "territory_cube"), read_table(spark, tables_dir, "airport_cube")))


def service_dimension_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AirService dimension, stored once; a later build returns the stored ids."""
    return _stored_dimension(spark, tables_dir, "AirService", lambda: service_members(
        read_table(spark, tables_dir, "territory_cube"), read_table(spark, tables_dir, "airport_cube")))


_MEMBERS_SQL = f"""
  SELECT DISTINCT AEROPUERTO_ESCALA_en AS label, AEROPUERTO_ESCALA_CODE AS code, substr(AEROPUERTO_ESCALA_CODE, 4) AS ident
  FROM airport_cube WHERE {airport_level_sql('AEROPUERTO_ESCALA_CODE')}"""

_COUNTRIES_SQL = """
  SELECT DISTINCT AEROPUERTO_ESCALA_en AS CountryName, AEROPUERTO_ESCALA_CODE AS iso_country
  FROM airport_cube WHERE regexp_full_match(AEROPUERTO_ESCALA_CODE, '[A-Z]{2}')"""

_GAZ_COUNTRY_SQL = f"""
  SELECT g.id, g.ident, g.name, g.latitude_deg, g.longitude_deg, g.iso_country, c.CountryName
  FROM airport_gazetteer g JOIN ({_COUNTRIES_SQL}) c ON c.iso_country = g.iso_country"""

_AIRPORT_ROWS_SQL = f"""
  SELECT m.label AS AirportName, m.code AS AirportCode, gc.latitude_deg AS Latitude, gc.longitude_deg AS Longitude,
         gc.iso_country AS CountryCode, gc.CountryName
  FROM ({_MEMBERS_SQL}) m JOIN ({_GAZ_COUNTRY_SQL}) gc ON gc.ident = m.ident"""

_AIRPORT_ID_ORDER_SQL = ("AirportCode NULLS FIRST, Latitude NULLS FIRST, Longitude NULLS FIRST, CountryName NULLS FIRST, "
                         "AirportName NULLS FIRST, CountryCode NULLS FIRST")

AIRPORT_DIMENSION_BUILD_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY {_AIRPORT_ID_ORDER_SQL}) - 1 AS BIGINT) AS AirportId
FROM ({_AIRPORT_ROWS_SQL})
"""

COUNTRY_DIMENSION_SQL = _COUNTRIES_SQL
AIRPORT_CODE_IDENTS_SQL = _MEMBERS_SQL
GAZETTEER_COUNTRY_JOIN_SQL = _GAZ_COUNTRY_SQL

AIRPORT_GAZETTEER_JOIN_SQL = f"""
SELECT m.label, m.code, m.ident, gc.id, gc.name, gc.latitude_deg, gc.longitude_deg, gc.iso_country, gc.CountryName
FROM ({_MEMBERS_SQL}) m JOIN ({_GAZ_COUNTRY_SQL}) gc ON gc.ident = m.ident
"""

AIRPORT_LABEL_AUDIT_SQL = f"""
SELECT DISTINCT AEROPUERTO_ESCALA_en AS label FROM airport_cube
WHERE {airport_level_sql('AEROPUERTO_ESCALA_CODE')} AND NOT COALESCE(ends_with(AEROPUERTO_ESCALA_en, 'Airport'), FALSE)
"""

UNMATCHED_AIRPORTS_SQL = f"""
SELECT c.code AS AirportCode, substr(c.code, 4) AS ident,
  CASE WHEN EXISTS (SELECT 1 FROM airport_gazetteer g WHERE g.ident = substr(c.code, 4)) THEN 'no_country' ELSE 'no_ident' END AS reason
FROM (SELECT DISTINCT code FROM ({_MEMBERS_SQL})) c
WHERE c.code NOT IN (SELECT AirportCode FROM ({_AIRPORT_ROWS_SQL}))
"""

UNMATCHED_NAME_GAP_SQL = f"""
SELECT CAST(b AS BIGINT) AS n_before, CAST(a AS BIGINT) AS n_after, CAST(b - a AS BIGINT) AS gap
FROM (SELECT (SELECT count(DISTINCT label) FROM ({_MEMBERS_SQL})) AS b,
             (SELECT count(DISTINCT AirportName) FROM ({_AIRPORT_ROWS_SQL})) AS a)
"""

UNMATCHED_NAME_SET_SQL = f"""
SELECT DISTINCT label FROM ({_MEMBERS_SQL}) m
WHERE label IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ({_AIRPORT_ROWS_SQL}) r WHERE r.AirportName = m.label)
"""

GAZETTEER_DUPLICATE_IDENTS_SQL = """
SELECT ident, CAST(count(*) AS BIGINT) AS entries, list_sort(list(id)) AS ids
FROM airport_gazetteer GROUP BY ident HAVING count(*) >= 2
"""

AIRPORT_DIMENSION_DUPLICATES_SQL = f"""
SELECT AirportCode, CAST(count(*) AS BIGINT) AS rows, list_sort(list(AirportId)) AS ids
FROM ({AIRPORT_DIMENSION_BUILD_SQL}) GROUP BY AirportCode HAVING count(*) >= 2
"""

OVERRIDES_LATEST_SQL = r"""
SELECT code AS AirportCode, override_id, AirportName, Latitude, Longitude, CountryCode, CountryName, entered_at, note, entries
FROM (SELECT *, regexp_replace(AirportCode, '^\s+|\s+$', '', 'g') AS code,
        row_number() OVER (PARTITION BY regexp_replace(AirportCode, '^\s+|\s+$', '', 'g')
                           ORDER BY entered_at DESC, override_id DESC) AS rn,
        CAST(count(*) OVER (PARTITION BY regexp_replace(AirportCode, '^\s+|\s+$', '', 'g')) AS BIGINT) AS entries
      FROM airport_overrides) x
WHERE rn = 1
"""

AIRPORT_OVERRIDES_APPLY_SQL = f"""
WITH w AS ({OVERRIDES_LATEST_SQL}),
rows AS (
  SELECT * FROM ({_AIRPORT_ROWS_SQL}) r WHERE r.AirportCode NOT IN (SELECT AirportCode FROM w)
  UNION ALL
  SELECT AirportName, AirportCode, Latitude, Longitude, CountryCode, CountryName FROM w
)
SELECT *, CAST(row_number() OVER (ORDER BY {_AIRPORT_ID_ORDER_SQL}) - 1 AS BIGINT) AS AirportId FROM rows
"""


def _label_dimension_sql(name: str, id_name: str, selects: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {name}) - 1 AS SMALLINT) AS {id_name}, {name}
FROM (SELECT DISTINCT v AS {name} FROM ({selects}) WHERE v IS NOT NULL)
"""


TERRITORY_DIMENSION_BUILD_SQL = _label_dimension_sql(
    "Territory", "TerritoryId",
    "SELECT TERRITORIO_es AS v FROM territory_cube UNION ALL SELECT AEROPUERTO_ESCALA_es FROM territory_cube")
MOVEMENT_DIMENSION_BUILD_SQL = _label_dimension_sql(
    "AircraftMovement", "AircraftMovementId",
    "SELECT MOVIMIENTO_AERONAVE_en AS v FROM territory_cube UNION ALL SELECT MOVIMIENTO_AERONAVE_en FROM airport_cube")
SERVICE_DIMENSION_BUILD_SQL = _label_dimension_sql(
    "AirService", "AirServiceId",
    "SELECT SERVICIO_AEREO_en AS v FROM territory_cube UNION ALL SELECT SERVICIO_AEREO_en FROM airport_cube")
