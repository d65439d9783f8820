import pytest
from airstar.plans import additivity as A
from tests.oracle import assert_same, exchange_count, plan_text

CASES = [
    (A.territory_additivity_report, A.TERRITORY_ADDITIVITY_REPORT_SQL),
    (A.airport_additivity_report, A.AIRPORT_ADDITIVITY_REPORT_SQL),
    (A.territory_additivity_failures, A.TERRITORY_ADDITIVITY_FAILURES_SQL),
    (A.airport_additivity_failures, A.AIRPORT_ADDITIVITY_FAILURES_SQL),
    (A.territory_movement_additivity, A.TERRITORY_MOVEMENT_ADDITIVITY_SQL),
    (A.territory_stopover_additivity, A.TERRITORY_STOPOVER_ADDITIVITY_SQL),
    (A.archipelago_island_additivity, A.ARCHIPELAGO_ISLAND_ADDITIVITY_SQL),
    (A.airport_annual_consistency, A.AIRPORT_ANNUAL_CONSISTENCY_SQL),
    (A.territory_annual_consistency, A.TERRITORY_ANNUAL_CONSISTENCY_SQL),
    (A.airport_stopover_additivity, A.AIRPORT_STOPOVER_ADDITIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:2] + CASES[4:], ids=[c[0].__name__ for c in CASES[:2] + CASES[4:]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_both_outcomes_occur(spark, sf001):
    report = A.territory_additivity_report(spark, sf001)
    flags = {r[0] for r in report.select("is_valid").distinct().collect()}
    assert flags == {True, False}


def _cube(spark, rows):
    return spark.createDataFrame(
        rows, "k string, SERVICIO_AEREO_CODE string, OBS_VALUE bigint")


def test_tolerance_scales_with_parts(spark):
    rows = [("a", "COMERCIAL", 100000), ("a", "REGULAR", 99999),
            ("b", "COMERCIAL", 100001), ("b", "REGULAR", 100000)]
    report = {r["k"]: r["is_valid"] for r in A.service_additivity(_cube(spark, rows), ["k"]).collect()}
    assert report == {"a": False, "b": True}
    strict = A.check_additivity(_cube(spark, rows), ["k"], "SERVICIO_AEREO_CODE", "COMERCIAL",
                                {"regular": "REGULAR"}, rtol=0)
    assert {r["k"]: r["is_valid"] for r in strict.collect()} == {"a": False, "b": False}


def test_absent_part_and_absent_total(spark):
    rows = [("a", "COMERCIAL", 5), ("a", "REGULAR", 2), ("a", "NO_REGULAR", 3),
            ("b", "REGULAR", 4),
            ("c", "COMERCIAL", None), ("c", "REGULAR", None),
            (None, "COMERCIAL", 1),
            ("d", "REGULAR", 1), ("d", "REGULAR", 2), ("d", "COMERCIAL", 3)]
    out = {r["k"]: r for r in A.service_additivity(_cube(spark, rows), ["k"]).collect()}
    assert set(out) == {"a", "b", "c", "d"}
    assert out["a"]["otros"] is None and out["a"]["is_valid"]
    assert out["b"]["total"] == 0 and not out["b"]["is_valid"]
    assert out["c"]["regular"] == 0 and out["c"]["total"] == 0 and out["c"]["is_valid"]
    assert out["d"]["regular"] == 3 and out["d"]["is_valid"]


def test_single_shuffle(spark, sf001):
    report = A.airport_additivity_failures(spark, sf001)
    plan = plan_text(report)
    assert exchange_count(report) == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def one_base(spark, *rows):
    """Rows of one made-up base airport: stopover, period and value."""
    return spark.createDataFrame([("ES_A", stop, "REGULAR", period, "PASAJEROS", value) for stop, period, value in rows],
                                 "AEROPUERTO_BASE_CODE string, AEROPUERTO_ESCALA_CODE string, SERVICIO_AEREO_CODE string, "
                                 "TIME_PERIOD_CODE string, MEDIDAS_CODE string, OBS_VALUE long")


def test_years_meet_in_one_shuffle(spark):
    cube = one_base(spark, ("FR_B", "2020", 7), ("FR_B", "2020-M01", 3), ("FR_B", "2020-M01", 3), ("FR_B", "2020-M12", 4),
                    ("FR_B", "2020-M10", None), ("FR_B", "2020-M13", 9), ("FR_B", "2021", None), ("FR_B", "2022-M01", 1))
    out = A.annual_consistency(cube, A.AIRPORT_SERVICE_KEYS[:2])
    assert exchange_count(out) == 1
    assert sorted(tuple(r)[2:] for r in out.collect()) == [(2020, 7, 7, 3, True), (2021, 0, 0, 0, True)]


def test_countries_are_shuffled_by_year(spark):
    cube = one_base(spark, ("FR", "2020-M01", 7), ("FR_B", "2020-M01", 3), ("FR_B", "2020-M01", 3), ("FR_C", "2020-M01", None),
                    ("FR_O", "2020-M01", 4), ("FR", "2020", None), ("FR_B", "2020", 2), ("FR", "2020-M13", 1),
                    ("FR_B", "2020-M13", 1), ("FR_B", "2020-M02", 5), ("DE", "2020-M02", 0), ("ES70", "2020-M01", 8))
    out = A.country_stopover_additivity(cube)
    assert sorted((r[1], r[3], *r[5:]) for r in out.collect()) == [
        ("DE", "2020-M02", 0, 0, True), ("FR", "2020", 0, 2, False),
        ("FR", "2020-M01", 7, 7, True), ("FR", "2020-M13", 1, 1, True)]
    shuffles = [line for line in plan_text(out).splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("TIME_PERIOD_CODE" in line for line in shuffles)
