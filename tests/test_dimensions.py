import os

import pytest
from pyspark.sql import functions as F

from airstar.plans import dimensions as D
from tests.oracle import assert_same

CASES = [
    (D.airport_dimension_build, D.AIRPORT_DIMENSION_BUILD_SQL),
    (D.country_dimension, D.COUNTRY_DIMENSION_SQL),
    (D.airport_code_idents, D.AIRPORT_CODE_IDENTS_SQL),
    (D.gazetteer_country_join, D.GAZETTEER_COUNTRY_JOIN_SQL),
    (D.airport_gazetteer_join, D.AIRPORT_GAZETTEER_JOIN_SQL),
    (D.airport_label_audit, D.AIRPORT_LABEL_AUDIT_SQL),
    (D.unmatched_airports, D.UNMATCHED_AIRPORTS_SQL),
    (D.unmatched_name_gap, D.UNMATCHED_NAME_GAP_SQL),
    (D.unmatched_name_set, D.UNMATCHED_NAME_SET_SQL),
    (D.gazetteer_duplicate_idents, D.GAZETTEER_DUPLICATE_IDENTS_SQL),
    (D.airport_dimension_duplicates, D.AIRPORT_DIMENSION_DUPLICATES_SQL),
    (D.overrides_latest, D.OVERRIDES_LATEST_SQL),
    (D.airport_overrides_apply, D.AIRPORT_OVERRIDES_APPLY_SQL),
    (D.territory_dimension_build, D.TERRITORY_DIMENSION_BUILD_SQL),
    (D.movement_dimension_build, D.MOVEMENT_DIMENSION_BUILD_SQL),
    (D.service_dimension_build, D.SERVICE_DIMENSION_BUILD_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_ids_ignore_partitioning(spark):
    rows = [(f"X{i % 7}", float(i), float(-i), "C", "N", "CC") for i in range(50)]
    df = spark.createDataFrame(rows, "AirportCode string, Latitude double, Longitude double, "
                                     "CountryName string, AirportName string, CountryCode string")
    a = {tuple(r[:-1]): r[-1] for r in D.assign_airport_ids(df).collect()}
    b = {tuple(r[:-1]): r[-1] for r in D.assign_airport_ids(df.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(50))


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_force_matches(members, gazetteer, t=0.7):
    known = {g["ident"] for g in gazetteer}
    out = {}
    for label, code in members:
        if label is None or code[3:] in known:
            continue
        best = None
        for g in gazetteer:
            if g["iso_country"] != code[:2]:
                continue
            longest = max(len(label), len(g["name"]))
            if longest == 0:
                continue
            score = 1 - _levenshtein(label, g["name"]) / longest
            if score >= t:
                key = (-score, g["ident"], g["id"])
                if best is None or key < best[0]:
                    best = (key, g)
        if best:
            out[(code, label)] = (best[1]["ident"], best[1]["id"], round(-best[0][0], 9))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fuzzy_match_equals_brute_force(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {(r["AirportCode"], r["AirportName"]): (r["ident"], r["id"], round(r["score"], 9))
           for r in D.airport_fuzzy_match(spark, tables).collect()}
    members = [tuple(r) for r in D.airport_code_idents(spark, tables).select("label", "code").collect()]
    gaz = [r.asDict() for r in spark.read.parquet(f"{tables}/airport_gazetteer.parquet")
           .select("ident", "id", "name", "iso_country").collect()]
    expected = _brute_force_matches(members, gaz)
    assert got == expected
    assert len(got) >= 1


def test_fuzzy_match_by_hand(spark):
    # Names made up for the test; one accented, one too far, one in another country.
    members = spark.createDataFrame(
        [("Ñandú Airport", "ES_A1"), ("Qwerty Field", "ES_A2"), ("Lima Airport", "PE_A3")],
        "label string, code string")
    gaz = spark.createDataFrame(
        [(1, "B2", "Nandu Airport", "ES"), (2, "B1", "Ñandú Airprt", "ES"),
         (3, "C1", "Zzzzzz", "ES"), (4, "D1", "Lima Airport", "CL")],
        "id long, ident string, name string, iso_country string")
    got = {r["AirportCode"]: (r["ident"], r["id"]) for r in D.fuzzy_match_airports(members, gaz).collect()}
    assert got == {"ES_A1": ("B1", 2)}


def test_overrides_trim_and_latest(spark):
    import datetime as dt
    rows = [(1, " ES_A ", "Old", 1.0, 2.0, "ES", None, dt.datetime(2025, 1, 1), None),
            (2, "ES_A", "New", 3.0, 4.0, "ES", "Spain", dt.datetime(2025, 6, 1), "fix"),
            (3, "ES_A\t", "Same time", 5.0, 6.0, "ES", None, dt.datetime(2025, 6, 1), None)]
    df = spark.createDataFrame(rows, "override_id long, AirportCode string, AirportName string, Latitude double, "
                                     "Longitude double, CountryCode string, CountryName string, "
                                     "entered_at timestamp, note string")
    out = D.latest_overrides(df).collect()
    assert len(out) == 1
    assert out[0]["AirportCode"] == "ES_A" and out[0]["override_id"] == 3 and out[0]["entries"] == 3


def test_dimension_stored_once(spark, sf001):
    first = D.movement_dimension_build(spark, sf001).collect()
    second = D.movement_dimension_build(spark, sf001).collect()
    assert sorted(first) == sorted(second)
