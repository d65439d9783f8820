"""Checks on small cubes made up for the tests, with results worked out by hand."""

from airstar.operators.aggregates import approx_distinct_counts, change_on_year_before
from airstar.plans import additivity as A
from airstar.plans import cube as C
from airstar.plans import dimensions as D
from airstar.plans import landed as L
from airstar.plans import routes as R

COLUMNS = {"TERRITORIO_CODE": "ES703", "AEROPUERTO_BASE_CODE": "ES_A", "AEROPUERTO_ESCALA_CODE": "_T",
           "MOVIMIENTO_AERONAVE_CODE": "TOTAL", "SERVICIO_AEREO_CODE": "COMERCIAL",
           "TIME_PERIOD_CODE": "2024-M01", "MEDIDAS_CODE": "PASAJEROS"}


def cube(spark, varied, rows):
    """A cube whose rows differ in the ``varied`` columns and the value."""
    schema = ", ".join(f"{c} string" for c in COLUMNS) + ", OBS_VALUE bigint"
    return spark.createDataFrame(
        [(*{**COLUMNS, **dict(zip(varied, row))}.values(), row[-1]) for row in rows], schema)


def test_total_movement_is_arrivals_and_departures(spark):
    got = A.movement_additivity(cube(spark, ["TIME_PERIOD_CODE", "MOVIMIENTO_AERONAVE_CODE"], [
        ("2024-M01", "TOTAL", 10), ("2024-M01", "LLEGADA", 6), ("2024-M01", "LLEGADA", 6), ("2024-M01", "SALIDA", 4),
        ("2024-M02", "TOTAL", 10), ("2024-M02", "LLEGADA", 6), ("2024-M02", "SALIDA", None),
        (None, "TOTAL", 3)])).collect()
    assert {r.TIME_PERIOD_CODE: (r.total, r.parts_sum, r.is_valid) for r in got} == {
        "2024-M01": (10, 10, True), "2024-M02": (10, 6, False)}


def test_stopovers_add_up_in_two_levels(spark):
    got = A.stopover_hierarchy_additivity(cube(spark, ["TIME_PERIOD_CODE", "AEROPUERTO_ESCALA_CODE"], [
        ("2024-M01", "_T", 10), ("2024-M01", "_T", 10), ("2024-M01", "ES", 7), ("2024-M01", "FOREIGN", 3),
        ("2024-M01", "ES70", 5), ("2024-M01", "ES_XES70", 2),
        ("2024-M02", "_T", 10), ("2024-M02", "ES", 7), ("2024-M02", "FOREIGN", None), ("2024-M02", "ES70", 7),
        ("2024-M03", "ES70", 1)])).collect()
    assert {r.TIME_PERIOD_CODE: (r.total_ok, r.spain_ok) for r in got} == {
        "2024-M01": (True, True), "2024-M02": (False, True)}


def test_archipelago_is_the_sum_of_its_islands(spark):
    got = A.archipelago_additivity(cube(spark, ["TIME_PERIOD_CODE", "TERRITORIO_CODE"], [
        ("2024-M01", "ES70", 9), ("2024-M01", "ES703", 4), ("2024-M01", "ES703", 4), ("2024-M01", "ES708", 5),
        ("2024-M02", "ES70", 9), ("2024-M02", "ES703", 4), ("2024-M02", "ES708", None),
        ("2024-M03", "ES703", 4)])).collect()
    assert {r.TIME_PERIOD_CODE: (r.islands_sum, r.islands, r.is_valid) for r in got} == {
        "2024-M01": (9, 2, True), "2024-M02": (4, 2, False)}


def test_country_is_its_airports_and_the_rest(spark):
    got = A.country_stopover_additivity(cube(spark, ["AEROPUERTO_ESCALA_CODE"], [
        ("GB", 9), ("GB_X", 4), ("GB_X", 4), ("GB_Y", 3), ("GB_O", 2), ("FR", 5), ("FR_X", None), ("DE_X", 1)])).collect()
    assert {r.country_code: (r.country_value, r.parts_sum, r.is_valid) for r in got} == {
        "GB": (9, 9, True), "FR": (5, 0, False)}


def test_year_is_the_sum_of_its_months(spark):
    got = A.annual_consistency(cube(spark, ["TIME_PERIOD_CODE"], [
        ("2023", 5), ("2023-M01", 2), ("2023-M01", 2), ("2023-M12", 3), ("2024", 5), ("2024-M01", None),
        ("2025-M01", 1)]), ["AEROPUERTO_BASE_CODE"]).collect()
    assert {r.year: (r.annual, r.months_sum, r.months, r.is_valid) for r in got} == {
        2023: (5, 5, 2, True), 2024: (5, 0, 1, False)}


def test_code_with_two_labels(spark):
    rows = [("A", "Uno", "One"), ("A", "Uno", "One"), ("A", "Otro", "One"), ("B", "Dos", None), (None, "x", "y"),
            (None, "z", "y"), ("C", None, "Three"), ("C", "Tres", "Three")]
    got = C.label_consistency(spark.createDataFrame(rows, "k_CODE string, k_es string, k_en string"), "t").collect()
    assert [tuple(r) for r in got] == [("t", "k", "A", "es", ["Otro", "Uno"])]


def test_keys_held_twice(spark):
    rows = [("A", 3), ("A", 1), ("B", 2), ("C", 4), ("C", 4)]
    got = D.duplicate_keys(spark.createDataFrame(rows, "ident string, id long"), "ident", "id", "entries").collect()
    assert sorted(tuple(r) for r in got) == [("A", 2, [1, 3]), ("C", 2, [4, 4])]


def test_empty_strings_count_as_a_value(spark):
    df = spark.createDataFrame([("", None), ("x", None), ("", None), (None, None)], "a string, b double").repartition(3)
    assert {tuple(r) for r in approx_distinct_counts(df).collect()} == {("a", 2.0), ("b", 0.0)}
    assert {tuple(r) for r in approx_distinct_counts(df.limit(0)).collect()} == {("a", 0.0), ("b", 0.0)}


def test_only_the_year_before_is_compared(spark):
    rows = [("A", 2020, 0), ("A", 2021, 4), ("A", 2022, 6), ("A", 2024, 9), (None, 2020, 1), (None, 2021, 2)]
    got = change_on_year_before(spark.createDataFrame(rows, "k string, year int, passengers long"), "k").collect()
    assert {(r.k, r.year): (r.prev_passengers, r.change, r.growth) for r in got} == {
        ("A", 2020): (None, None, None), ("A", 2021): (0, 4, None), ("A", 2022): (4, 2, 0.5),
        ("A", 2024): (None, None, None), (None, 2020): (None, None, None), (None, 2021): (None, None, None)}


def test_silent_months_between_active_ones(spark):
    got = R.month_gaps(cube(spark, ["AEROPUERTO_ESCALA_CODE", "TIME_PERIOD_CODE"], [
        ("ES_B", "2023-M11", 1), ("ES_B", "2023-M11", 1), ("ES_B", "2023-M12", 0), ("ES_B", "2024-M02", 5),
        ("ES_B", "2024-M03", 5), ("ES_C", "2024-M01", 5)])).collect()
    assert sorted((r.stopover_code, str(r.month)) for r in got) == [("ES_B", "2023-12-01"), ("ES_B", "2024-01-01")]


def test_latest_arrivals_beside_departures(spark):
    rows = [("ES_B", "LLEGADA", 1, 5), ("ES_B", "LLEGADA", 2, 7), ("ES_B", "SALIDA", 1, 4), ("ES_B", "TOTAL", 1, 9),
            ("ES_C", "SALIDA", 1, 3), ("ES_C", "LLEGADA", 2, None), ("ES_C", "LLEGADA", 1, 8)]
    lines = spark.createDataFrame(
        [("ES_A", s, m, "COMERCIAL", "2024-M01", "PASAJEROS", at, "f", 1, v) for s, m, at, v in rows],
        "AEROPUERTO_BASE_CODE string, AEROPUERTO_ESCALA_CODE string, MOVIMIENTO_AERONAVE_CODE string, "
        "SERVICIO_AEREO_CODE string, TIME_PERIOD_CODE string, MEDIDAS_CODE string, fetched_at int, "
        "file_id string, line_no int, OBS_VALUE bigint")
    got = {r.AEROPUERTO_ESCALA_CODE: (r.arrivals, r.departures, r.difference)
           for r in L.both_directions(lines).collect()}
    assert got == {"ES_B": (7, 4, 3), "ES_C": (None, 3, None)}
