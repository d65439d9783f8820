"""Routes for maps and the traffic analyses built on them.

A route is a (base airport, stopover airport) pair. The analyses read commercial
passenger rows of monthly periods at airport level. Repeated rows are identical
copies, so each one is first folded to one value per (route, month) with ``max``,
an aggregation that combines map-side; later aggregations work on those values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.functions.codes import is_airport_level
from airstar.functions.periods import code_month, code_year, is_monthly_code, month_start
from airstar.functions.routes import endpoint_array, great_circle_km, route_hover, route_name
from airstar.operators.aggregates import change_on_year_before
from airstar.plans import dimensions as D
from airstar.plans import facts as FA
from airstar.plans import vocabulary as V
from airstar.plans.vocabulary import airport_level_sql
from airstar.sources.tables import read_table

ROUTE_TABLE_COLUMNS = ("Base", "BaseLat", "BaseLon", "Layover", "LayoverLat", "LayoverLon", "Passengers", "Date")


def commercial_rows(cube: DataFrame, measures=(V.PASSENGERS,), services=(V.SERVICE_TOTAL,)) -> DataFrame:
    """Monthly airport-level rows of the given services and measures."""
    return cube.filter(is_monthly_code(V.PERIOD) & is_airport_level(V.STOPOVER)
                       & F.col(V.SERVICE).isin(*services) & F.col(V.MEASURE).isin(*measures))


def route_months(cube: DataFrame, measures=(V.PASSENGERS,), services=(V.SERVICE_TOTAL,)) -> DataFrame:
    """One row per observation (route, service, month, measure) with its value; copies fold away."""
    rows = commercial_rows(cube, measures, services)
    return (rows.groupBy(F.col(V.BASE).alias("base_code"), F.col(V.STOPOVER).alias("stopover_code"),
                         V.SERVICE, V.PERIOD, V.MEASURE)
            .agg(F.max(V.VALUE).alias("value"))
            .withColumn("year", code_year(V.PERIOD)))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def route_table(cube: DataFrame, airports: DataFrame) -> DataFrame:
    """Commercial passengers per base airport, stopover airport and month, with both endpoints' coordinates.

    Only the commercial total and the Total movement are needed, so the cube is first
    reduced to rows carrying those labels (looked up from their codes) and to passengers.
    These few labels are broadcast: a shuffle by label would put all rows into one task.
    A code with several airports takes the one with the smallest id.
    """
    total_service = cube.filter(F.col(V.SERVICE) == V.SERVICE_TOTAL).select("SERVICIO_AEREO_en").distinct()
    total_movement = cube.filter(F.col(V.MOVEMENT) == V.MOVEMENT_TOTAL).select("MOVIMIENTO_AERONAVE_en").distinct()
    slice_ = (cube.filter(F.col(V.MEASURE) == V.PASSENGERS)
              .join(F.broadcast(total_service), "SERVICIO_AEREO_en", "left_semi")
              .join(F.broadcast(total_movement), "MOVIMIENTO_AERONAVE_en", "left_semi"))
    traffic = (FA.monthly_series(slice_)
               .groupBy(F.col(V.BASE).alias("Base"), F.col(V.STOPOVER).alias("Layover"),
                        "MOVIMIENTO_AERONAVE_en", "SERVICIO_AEREO_en", "Date")
               .agg(F.sum("Passengers").alias("Passengers")).filter(F.col("Passengers").isNotNull()))
    ends = (airports.groupBy("AirportCode").agg(F.min(F.struct("AirportId", "Latitude", "Longitude")).alias("_a"))
            .select("AirportCode", "_a.Latitude", "_a.Longitude"))
    # A shuffle by airport would put a hub's routes into one task.
    ends = F.broadcast(ends)
    return (traffic
            .join(ends.toDF("Base", "BaseLat", "BaseLon"), "Base")
            .join(ends.toDF("Layover", "LayoverLat", "LayoverLon"), "Layover")
            .select(*ROUTE_TABLE_COLUMNS))


def _route_table_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    cube = read_table(spark, tables_dir, "airport_cube")
    return route_table(cube, D.airport_dimension(cube, read_table(spark, tables_dir, "airport_gazetteer")))


def route_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The map's route table from the airport cube and the Airport dimension."""
    return _route_table_of(spark, tables_dir)


def route_segments_of(routes: DataFrame) -> DataFrame:
    """One drawable segment per route row; A to B and B to A stay separate."""
    return routes.select(
        route_name("Base", "Layover").alias("name"),
        route_hover("Base", "Layover", "Passengers").alias("hover"),
        endpoint_array("BaseLon", "LayoverLon").alias("lon"),
        endpoint_array("BaseLat", "LayoverLat").alias("lat"),
        endpoint_array("Base", "Layover").alias("text"),
        "Passengers", "Date")


def route_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map segments of the route table."""
    return route_segments_of(_route_table_of(spark, tables_dir))


def geojson_features(segments: DataFrame) -> DataFrame:
    """Each segment as a GeoJSON LineString feature in JSON text."""
    coords = F.array(F.array(F.col("lon")[0], F.col("lat")[0]), F.array(F.col("lon")[1], F.col("lat")[1]))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), coords.alias("coordinates")).alias("geometry"),
        F.struct(F.col("name"), F.col("Passengers").alias("passengers"),
                 F.date_format("Date", "yyyy-MM-dd").alias("date")).alias("properties"))
    return segments.select("name", "Date", F.to_json(feature).alias("feature"))


def route_geojson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GeoJSON line features of the route segments, for web maps."""
    return geojson_features(route_segments_of(_route_table_of(spark, tables_dir)))


def kilometres_flown(routes: DataFrame) -> DataFrame:
    """Passengers, passenger-kilometres and mean distance per base airport and year of a route table."""
    distance = great_circle_km("BaseLat", "BaseLon", "LayoverLat", "LayoverLon")
    flown = routes.groupBy("Base", F.year("Date").alias("year")).agg(
        F.sum("Passengers").alias("passengers"), F.sum(F.col("Passengers") * distance).alias("passenger_km"))
    mean = F.when(F.col("passengers") != 0, F.col("passenger_km") / F.col("passengers"))
    return flown.withColumn("mean_km", mean)


def passenger_kilometres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far do each base airport's passengers fly in a year?"""
    return kilometres_flown(_route_table_of(spark, tables_dir))


def activity_spans(cube: DataFrame) -> DataFrame:
    """Per route: first and last month with passengers, active months and total passengers."""
    months = route_months(cube).filter(F.col("value") > 0).withColumn("month", month_start(V.PERIOD))
    return months.groupBy("base_code", "stopover_code").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count_distinct("month").alias("active_months"), F.sum("value").alias("passengers"))


def route_activity_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity span and passengers of every route."""
    return activity_spans(read_table(spark, tables_dir, "airport_cube"))


def month_gaps(cube: DataFrame) -> DataFrame:
    """Months strictly inside a route's active span with no passengers reported.

    Each active month is set beside the route's next one, and the months between the
    two are listed.
    """
    later = Window.partitionBy("base_code", "stopover_code").orderBy("month")
    active = (route_months(cube).filter(F.col("value") > 0)
              .select("base_code", "stopover_code", month_start(V.PERIOD).alias("month"))
              .filter(F.col("month").isNotNull()).withColumn("next", F.lead("month").over(later)))
    return active.filter(F.months_between("next", "month") >= 2).select(
        "base_code", "stopover_code", F.explode(F.sequence(
            F.add_months("month", 1), F.add_months("next", -1), F.expr("INTERVAL 1 MONTH"))).alias("month"))


def route_month_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silent months inside each route's active span."""
    return month_gaps(read_table(spark, tables_dir, "airport_cube"))


def route_year_passengers(cube: DataFrame) -> DataFrame:
    """Commercial passengers per route and year, nulls as 0."""
    return (route_months(cube).groupBy("base_code", "stopover_code", "year")
            .agg(F.sum(_zero("value")).alias("passengers")))


def top_stopovers(cube: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest stopovers per base airport and year; ties by stopover code.

    The ranking window sees one row per stopover of a base and year, never the
    observations themselves.
    """
    ranked = route_year_passengers(cube).withColumn("rank", F.row_number().over(
        Window.partitionBy("base_code", "year").orderBy(F.col("passengers").desc(), F.col("stopover_code").asc())))
    return ranked.filter(F.col("rank") <= k).select("base_code", "year", F.col("rank").cast("int"),
                                                    "stopover_code", "passengers")


def top_stopovers_by_passengers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest stopovers per base airport and year."""
    return top_stopovers(read_table(spark, tables_dir, "airport_cube"))


def country_passengers_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial passengers per base airport, stopover country and year, from airport rows."""
    months = route_months(read_table(spark, tables_dir, "airport_cube"))
    return (months.groupBy("base_code", F.substring("stopover_code", 1, 2).alias("country_code"), "year")
            .agg(F.sum(_zero("value")).alias("passengers")))


def yearly_change(cube: DataFrame) -> DataFrame:
    """Each base airport's yearly passengers with the change against the previous year."""
    yearly = (route_months(cube).groupBy("base_code", "year")
              .agg(F.sum(_zero("value")).alias("passengers")))
    return change_on_year_before(yearly, "base_code")


def base_passengers_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year commercial passengers per base airport."""
    return yearly_change(read_table(spark, tables_dir, "airport_cube"))


def reciprocity(cube: DataFrame) -> DataFrame:
    """Route-years between two reporting airports, with the passengers each side reports.

    A route A to B reported by base A should have its mirror B to A reported by base
    B when B is itself a reporting airport. ``reverse_passengers`` is B's figure for
    the mirror (null when B reports no such route that year); ``one_way`` marks
    routes with passengers whose mirror has none. A route and its mirror meet in one
    group of both airports and the year; the set of reporting airports is one row each.
    """
    bases = cube.select(F.col(V.BASE).alias("stopover_code")).distinct()
    between = route_year_passengers(cube).join(bases, "stopover_code", "left_semi")
    base, stopover = F.col("base_code"), F.col("stopover_code")
    both_ways = Window.partitionBy(F.least(base, stopover), F.greatest(base, stopover), "year")

    def passengers_of(route: Column) -> Column:
        return F.max(F.when(route, F.col("passengers"))).over(both_ways)

    reverse = (F.when(base < stopover, passengers_of(base > stopover))
               .when(base > stopover, passengers_of(base < stopover))
               .when(base == stopover, F.col("passengers")))
    one_way = (F.col("passengers") > 0) & (F.coalesce(F.col("reverse_passengers"), F.lit(0)) == 0)
    return between.withColumn("reverse_passengers", reverse).select(
        "base_code", "stopover_code", "year", "passengers", "reverse_passengers", one_way.alias("one_way"))


def route_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes between reporting airports and whether the other side reports them too."""
    return reciprocity(read_table(spark, tables_dir, "airport_cube"))


def seasonality(cube: DataFrame) -> DataFrame:
    """Each route's passenger share by calendar month over all years."""
    by_month = (route_months(cube).groupBy("base_code", "stopover_code", code_month(V.PERIOD).alias("month"))
                .agg(F.sum(_zero("value")).alias("passengers")))
    total = F.sum("passengers").over(Window.partitionBy("base_code", "stopover_code"))
    return (by_month.withColumn("_total", total).filter(F.col("_total") != 0)
            .select("base_code", "stopover_code", F.col("month").cast("int"), "passengers",
                    (F.col("passengers") / F.col("_total")).cast("double").alias("share")))


def route_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month passenger shares per route."""
    return seasonality(read_table(spark, tables_dir, "airport_cube"))


def passengers_per_operation_of(cube: DataFrame) -> DataFrame:
    """Commercial passengers, operations and their ratio per route and year."""
    months = route_months(cube, measures=(V.PASSENGERS, V.OPERATIONS))
    out = months.groupBy("base_code", "stopover_code", "year").agg(
        F.sum(F.when(F.col(V.MEASURE) == V.PASSENGERS, _zero("value")).otherwise(0)).alias("passengers"),
        F.sum(F.when(F.col(V.MEASURE) == V.OPERATIONS, _zero("value")).otherwise(0)).alias("operations"))
    ratio = F.when(F.col("operations") == 0, F.lit(None)).otherwise(F.col("passengers") / F.col("operations"))
    return out.withColumn("ratio", ratio.cast("double"))


def passengers_per_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per operation for each route and year."""
    return passengers_per_operation_of(read_table(spark, tables_dir, "airport_cube"))


def service_mix(cube: DataFrame) -> DataFrame:
    """Each base airport's yearly passengers by service part and their shares."""
    months = route_months(cube, services=tuple(V.SERVICE_PARTS.values()))
    out = months.groupBy("base_code", "year").agg(*[
        F.sum(F.when(F.col(V.SERVICE) == code, _zero("value")).otherwise(0)).alias(name)
        for name, code in V.SERVICE_PARTS.items()])
    total = sum((F.col(n) for n in V.SERVICE_PARTS), F.lit(0))
    shares = [F.when(total == 0, F.lit(None)).otherwise(F.col(n) / total).cast("double").alias(f"{n}_share")
              for n in V.SERVICE_PARTS]
    return out.select("base_code", "year", *V.SERVICE_PARTS, *shares)


def service_mix_by_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regular, non-regular and other commercial passengers per base airport and year."""
    return service_mix(read_table(spark, tables_dir, "airport_cube"))


def month_coverage(cube: DataFrame, prev_period: str, last_period: str) -> DataFrame:
    """Routes reporting per base airport in two months, and those missing from the later one."""
    rows = commercial_rows(cube).filter(F.col(V.PERIOD).isin(prev_period, last_period))
    routes = rows.groupBy(F.col(V.BASE).alias("base_code"), V.STOPOVER).agg(
        F.max(F.col(V.PERIOD) == prev_period).alias("_prev"),
        F.max(F.col(V.PERIOD) == last_period).alias("_last"))
    return routes.groupBy("base_code").agg(
        F.count(F.when(F.col("_prev"), 1)).alias("prev_routes"),
        F.count(F.when(F.col("_last"), 1)).alias("last_routes"),
        F.count(F.when(F.col("_prev") & ~F.col("_last"), 1)).alias("missing_routes"))


def latest_month_coverage(spark: SparkSession, tables_dir: str,
                          prev_period: str = "2025-M06", last_period: str = "2025-M07") -> DataFrame:
    """Route coverage of the last two published months per base airport."""
    return month_coverage(read_table(spark, tables_dir, "airport_cube"), prev_period, last_period)


def passenger_quantiles(cube: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly route passengers per base.

    ``percentile_approx`` keeps a mergeable summary per base, so a hub costs one
    summary per task; the rank error is at most n / ``accuracy``.
    """
    values = route_months(cube).filter(F.col("value").isNotNull())
    q = values.groupBy("base_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("base_code", "n", *[F.col("_q")[i].cast("bigint").alias(n)
                                         for i, n in enumerate(("p50", "p90", "p99"))])


def route_passenger_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base airport, approximate quantiles of monthly commercial passengers per route."""
    return passenger_quantiles(read_table(spark, tables_dir, "airport_cube"))


_ROUTE_MONTHS_SQL = f"""
  SELECT DISTINCT AEROPUERTO_BASE_CODE AS base_code, AEROPUERTO_ESCALA_CODE AS stopover_code, SERVICIO_AEREO_CODE AS service,
    TIME_PERIOD_CODE AS period, MEDIDAS_CODE AS measure, OBS_VALUE AS value,
    CAST(substr(TIME_PERIOD_CODE, 1, 4) AS INTEGER) AS year
  FROM airport_cube
  WHERE regexp_full_match(TIME_PERIOD_CODE, '[0-9]{{4}}-M[0-9]{{2}}') AND {airport_level_sql('AEROPUERTO_ESCALA_CODE')}"""

_PAX_SQL = f"SELECT * FROM ({_ROUTE_MONTHS_SQL}) WHERE service = 'COMERCIAL' AND measure = 'PASAJEROS'"
_MONTH_START_SQL = "make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 7, 2) AS INTEGER), 1)"

ROUTE_ACTIVITY_SPANS_SQL = f"""
SELECT base_code, stopover_code, min({_MONTH_START_SQL}) AS first_month, max({_MONTH_START_SQL}) AS last_month,
  CAST(count(DISTINCT period) AS BIGINT) AS active_months, CAST(sum(value) AS BIGINT) AS passengers
FROM ({_PAX_SQL}) WHERE value > 0 GROUP BY ALL
"""

ROUTE_MONTH_GAPS_SQL = f"""
WITH a AS (SELECT DISTINCT base_code, stopover_code, {_MONTH_START_SQL} AS month FROM ({_PAX_SQL}) WHERE value > 0),
s AS (SELECT base_code, stopover_code, min(month) AS f, max(month) AS l FROM a GROUP BY ALL),
e AS (SELECT base_code, stopover_code, CAST(unnest(generate_series(f + INTERVAL 1 MONTH, l - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS month
      FROM s WHERE l >= f + INTERVAL 2 MONTH)
SELECT e.base_code, e.stopover_code, e.month FROM e
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.base_code IS NOT DISTINCT FROM e.base_code AND a.stopover_code = e.stopover_code AND a.month = e.month)
"""

_ROUTE_YEAR_SQL = f"""
  SELECT base_code, stopover_code, year, CAST(sum(COALESCE(value, 0)) AS BIGINT) AS passengers FROM ({_PAX_SQL}) GROUP BY ALL"""

TOP_STOPOVERS_BY_PASSENGERS_SQL = f"""
SELECT base_code, year, CAST(rank AS INTEGER) AS rank, stopover_code, passengers FROM (
  SELECT *, row_number() OVER (PARTITION BY base_code, year ORDER BY passengers DESC, stopover_code ASC) AS rank
  FROM ({_ROUTE_YEAR_SQL})) WHERE rank <= 10
"""

COUNTRY_PASSENGERS_BY_YEAR_SQL = f"""
SELECT base_code, substr(stopover_code, 1, 2) AS country_code, year, CAST(sum(COALESCE(value, 0)) AS BIGINT) AS passengers
FROM ({_PAX_SQL}) GROUP BY ALL
"""

BASE_PASSENGERS_YOY_SQL = f"""
WITH y AS (SELECT base_code, year, CAST(sum(COALESCE(value, 0)) AS BIGINT) AS passengers FROM ({_PAX_SQL}) GROUP BY ALL)
SELECT y.base_code, y.year, y.passengers, p.passengers AS prev_passengers, CAST(y.passengers - p.passengers AS BIGINT) AS change,
  CASE WHEN p.passengers IS NULL OR p.passengers = 0 THEN NULL ELSE y.passengers / p.passengers - 1 END AS growth
FROM y LEFT JOIN y p ON p.base_code = y.base_code AND p.year = y.year - 1
"""

ROUTE_SEASONALITY_SQL = f"""
WITH m AS (SELECT base_code, stopover_code, CAST(substr(period, 7, 2) AS INTEGER) AS month,
             CAST(sum(COALESCE(value, 0)) AS BIGINT) AS passengers FROM ({_PAX_SQL}) GROUP BY ALL),
t AS (SELECT *, sum(passengers) OVER (PARTITION BY base_code, stopover_code) AS total FROM m)
SELECT base_code, stopover_code, month, passengers, passengers / total AS share FROM t WHERE total <> 0
"""

PASSENGERS_PER_OPERATION_SQL = f"""
WITH g AS (
  SELECT base_code, stopover_code, year,
    CAST(sum(CASE WHEN measure = 'PASAJEROS' THEN COALESCE(value, 0) ELSE 0 END) AS BIGINT) AS passengers,
    CAST(sum(CASE WHEN measure = 'OPERACIONES' THEN COALESCE(value, 0) ELSE 0 END) AS BIGINT) AS operations
  FROM ({_ROUTE_MONTHS_SQL}) WHERE service = 'COMERCIAL' AND measure IN ('PASAJEROS', 'OPERACIONES') GROUP BY ALL)
SELECT *, CASE WHEN operations = 0 THEN NULL ELSE passengers / operations END AS ratio FROM g
"""

SERVICE_MIX_BY_BASE_SQL = f"""
WITH g AS (
  SELECT base_code, year,
    CAST(sum(CASE WHEN service = 'REGULAR' THEN COALESCE(value, 0) ELSE 0 END) AS BIGINT) AS regular,
    CAST(sum(CASE WHEN service = 'NO_REGULAR' THEN COALESCE(value, 0) ELSE 0 END) AS BIGINT) AS no_regular,
    CAST(sum(CASE WHEN service = 'OTROS_COMERCIALES' THEN COALESCE(value, 0) ELSE 0 END) AS BIGINT) AS otros
  FROM ({_ROUTE_MONTHS_SQL}) WHERE service IN ('REGULAR', 'NO_REGULAR', 'OTROS_COMERCIALES') AND measure = 'PASAJEROS'
  GROUP BY ALL)
SELECT *, CASE WHEN regular + no_regular + otros = 0 THEN NULL ELSE regular / (regular + no_regular + otros) END AS regular_share,
  CASE WHEN regular + no_regular + otros = 0 THEN NULL ELSE no_regular / (regular + no_regular + otros) END AS no_regular_share,
  CASE WHEN regular + no_regular + otros = 0 THEN NULL ELSE otros / (regular + no_regular + otros) END AS otros_share
FROM g
"""

LATEST_MONTH_COVERAGE_SQL = f"""
WITH r AS (SELECT base_code, stopover_code, bool_or(period = '2025-M06') AS p, bool_or(period = '2025-M07') AS l
           FROM ({_PAX_SQL}) WHERE period IN ('2025-M06', '2025-M07') GROUP BY ALL)
SELECT base_code, CAST(count(*) FILTER (WHERE p) AS BIGINT) AS prev_routes, CAST(count(*) FILTER (WHERE l) AS BIGINT) AS last_routes,
  CAST(count(*) FILTER (WHERE p AND NOT l) AS BIGINT) AS missing_routes
FROM r GROUP BY base_code
"""

_ROUTE_TABLE_SQL = f"""
  SELECT b.AirportCode AS Base, b.Latitude AS BaseLat, b.Longitude AS BaseLon,
    o.AirportCode AS Layover, o.Latitude AS LayoverLat, o.Longitude AS LayoverLon, f.Passengers, f.Date
  FROM ({FA.TRAFFIC_PER_AIRPORT_LOAD_SQL}) f
  JOIN ({FA.AIRPORT_DIMENSION_BUILD_SQL}) b ON b.AirportId = f.BaseAirportId
  JOIN ({FA.AIRPORT_DIMENSION_BUILD_SQL}) o ON o.AirportId = f.StopoverAirportId
  WHERE f.Passengers IS NOT NULL
    AND f.AirServiceId IN (SELECT AirServiceId FROM ({FA.SERVICE_DIMENSION_BUILD_SQL})
                           WHERE AirService IN (SELECT SERVICIO_AEREO_en FROM airport_cube WHERE SERVICIO_AEREO_CODE = 'COMERCIAL'))
    AND f.AircraftMovementId IN (SELECT AircraftMovementId FROM ({FA.MOVEMENT_DIMENSION_BUILD_SQL})
                           WHERE AircraftMovement IN (SELECT MOVIMIENTO_AERONAVE_en FROM airport_cube WHERE MOVIMIENTO_AERONAVE_CODE = 'TOTAL'))"""

ROUTE_TABLE_BUILD_SQL = _ROUTE_TABLE_SQL

ROUTE_SEGMENTS_SQL = f"""
SELECT Base || ' → ' || Layover AS name,
  'Passengers: ' || CAST(Passengers AS VARCHAR) || '<br>Route: ' || Base || ' → ' || Layover AS hover,
  [BaseLon, LayoverLon] AS lon, [BaseLat, LayoverLat] AS lat, [Base, Layover] AS text, Passengers, Date
FROM ({_ROUTE_TABLE_SQL})
"""

ROUTE_RECIPROCITY_SQL = f"""
WITH ry AS ({_ROUTE_YEAR_SQL}),
b AS (SELECT DISTINCT AEROPUERTO_BASE_CODE AS code FROM airport_cube)
SELECT r.base_code, r.stopover_code, r.year, r.passengers, v.passengers AS reverse_passengers,
  (r.passengers > 0 AND coalesce(v.passengers, 0) = 0) AS one_way
FROM ry r LEFT JOIN ry v ON v.base_code = r.stopover_code AND v.stopover_code = r.base_code AND v.year = r.year
WHERE r.stopover_code IN (SELECT code FROM b)
"""
