"""Arrivals, departures and distances: SQL, and rows worked out by hand."""

import datetime as dt
import os

import pytest

from airstar.plans import directions as D
from airstar.plans import routes as R
from tests.oracle import assert_same, rows_of_spark

_KEY = "AEROPUERTO_BASE_CODE, AEROPUERTO_ESCALA_CODE, SERVICIO_AEREO_CODE, TIME_PERIOD_CODE, MEDIDAS_CODE"

AIRPORT_ARRIVALS_DEPARTURES_SQL = f"""
WITH m AS (SELECT DISTINCT {_KEY}, MOVIMIENTO_AERONAVE_CODE AS side, OBS_VALUE AS v FROM airport_movement_cube
           WHERE MOVIMIENTO_AERONAVE_CODE IN ('LLEGADA', 'SALIDA') AND AEROPUERTO_BASE_CODE IS NOT NULL
             AND AEROPUERTO_ESCALA_CODE IS NOT NULL AND SERVICIO_AEREO_CODE IS NOT NULL
             AND TIME_PERIOD_CODE IS NOT NULL AND MEDIDAS_CODE IS NOT NULL),
g AS (SELECT {_KEY}, CASE WHEN bool_or(side = 'LLEGADA') THEN max(v) FILTER (side = 'LLEGADA') ELSE 0 END AS arrivals,
             CASE WHEN bool_or(side = 'SALIDA') THEN max(v) FILTER (side = 'SALIDA') ELSE 0 END AS departures FROM m GROUP BY ALL),
t AS (SELECT DISTINCT {_KEY}, OBS_VALUE AS total FROM airport_cube)
SELECT {_KEY}, arrivals, departures, arrivals - departures AS difference, total, arrivals + departures = total AS is_valid
FROM g LEFT JOIN t USING ({_KEY})
"""

PASSENGER_KILOMETRES_SQL = f"""
WITH d AS (SELECT *, 2 * 6371 * asin(sqrt(pow(sin(radians(BaseLat - LayoverLat) / 2), 2) + cos(radians(BaseLat))
             * cos(radians(LayoverLat)) * pow(sin(radians(BaseLon - LayoverLon) / 2), 2))) AS km FROM ({R.ROUTE_TABLE_BUILD_SQL}))
SELECT Base, CAST(year(Date) AS INTEGER) AS year, CAST(sum(Passengers) AS BIGINT) AS passengers,
       sum(Passengers * km) AS passenger_km, sum(Passengers * km) / nullif(sum(Passengers), 0) AS mean_km FROM d GROUP BY 1, 2
"""


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (D.airport_arrivals_departures, AIRPORT_ARRIVALS_DEPARTURES_SQL), (R.passenger_kilometres, PASSENGER_KILOMETRES_SQL),
], ids=["directions", "kilometres"])
def test_jobs_match_sql(spark, job, sql, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(job(spark, folder), folder, sql)


def test_missing_and_withheld_directions(spark):
    # Stopover, movement, value; repeated rows are copies.
    moves = [("both", "LLEGADA", 5), ("both", "LLEGADA", 5), ("both", "SALIDA", 3), ("in", "LLEGADA", 4),
             ("out", "SALIDA", 2), ("withheld", "LLEGADA", None), ("withheld", "SALIDA", 1), ("wrong", "SALIDA", 9), (None, "SALIDA", 9)]
    totals = [("both", 8), ("both", 8), ("in", 4), ("withheld", 7), ("wrong", 8), ("only a total", 1)]
    frame = "AEROPUERTO_ESCALA_CODE string, MOVIMIENTO_AERONAVE_CODE string, OBS_VALUE long"
    names = ("AEROPUERTO_BASE_CODE", "SERVICIO_AEREO_CODE", "TIME_PERIOD_CODE", "MEDIDAS_CODE")
    keyed = [spark.createDataFrame(rows, f).withColumns({c: D.F.lit("x") for c in names})
             for rows, f in ((moves, frame), ([(s, "TOTAL", v) for s, v in totals], frame))]
    got = D.directions(*keyed).drop(*names)
    assert rows_of_spark(got) == sorted([
        ("both", 5, 3, 2, 8, True), ("in", 4, 0, 4, 4, True), ("out", 0, 2, -2, None, None),
        ("withheld", None, 1, None, 7, None), ("wrong", 0, 9, -9, 8, False)])


def test_distances_by_hand(spark):
    day, quarter = dt.date(2024, 5, 1), 6371 * 3.141592653589793 / 2
    rows = [("equator", 0.0, 0.0, 0.0, 90.0, 2, day), ("pole", 90.0, 12.0, 0.0, 77.0, 1, day),
            # One degree across the date line, in both directions.
            ("east", 0.0, 179.5, 0.0, -179.5, 1, day), ("west", 0.0, -179.5, 0.0, 179.5, 1, day),
            ("opposite", 12.3, 0.0, -12.3, 180.0, 1, day), ("same", 28.0, -16.0, 28.0, -16.0, 5, day), ("empty", 1.0, 1.0, 2.0, 2.0, 0, day)]
    table = spark.createDataFrame(rows, "Base string, BaseLat double, BaseLon double, LayoverLat double, "
                                        "LayoverLon double, Passengers long, Date date")
    got = {r.Base: r for r in R.kilometres_flown(table).collect()}
    expected = {"equator": quarter, "pole": quarter, "east": quarter / 90, "west": quarter / 90, "opposite": 2 * quarter, "same": 0}
    assert {k: got[k].mean_km for k in expected} == pytest.approx(expected)
    assert got["equator"].passenger_km == pytest.approx(2 * quarter) and got["east"].mean_km == got["west"].mean_km
    assert got["empty"].mean_km is None and got["empty"].passenger_km == 0
