import pytest

from airstar.plans import routes as R
from airstar.plans import territories as T
from tests.oracle import assert_same

CASES = [
    (R.route_reciprocity, R.ROUTE_RECIPROCITY_SQL),
    (T.territory_passengers_yoy, T.TERRITORY_PASSENGERS_YOY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def cube_rows(rows):
    """Made-up airport-cube rows: (base, stopover, period, value), commercial passengers."""
    return [(b, s, "COMERCIAL", p, "PASAJEROS", v) for b, s, p, v in rows]


def test_one_way_routes(spark):
    cube = spark.createDataFrame(cube_rows([
        ("ES_A", "ES_B", "2024-M01", 10), ("ES_A", "ES_B", "2024-M01", 10),
        ("ES_B", "ES_A", "2024-M01", 8),
        ("ES_A", "ES_C", "2024-M02", 5),
        ("ES_C", "ES_A", "2024-M02", None),
        ("ES_B", "FR_X", "2024-M03", 7),
        ("ES_A", "ES_B", "2025-M01", 3),
    ]), "AEROPUERTO_BASE_CODE string, AEROPUERTO_ESCALA_CODE string, SERVICIO_AEREO_CODE string, "
        "TIME_PERIOD_CODE string, MEDIDAS_CODE string, OBS_VALUE bigint")
    got = {(r.base_code, r.stopover_code, r.year): (r.passengers, r.reverse_passengers, r.one_way)
           for r in R.reciprocity(cube).collect()}
    assert got == {
        ("ES_A", "ES_B", 2024): (10, 8, False),
        ("ES_B", "ES_A", 2024): (8, 10, False),
        ("ES_A", "ES_C", 2024): (5, 0, True),
        ("ES_C", "ES_A", 2024): (0, 5, False),
        ("ES_A", "ES_B", 2025): (3, None, True),
    }
