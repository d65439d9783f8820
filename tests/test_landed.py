import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airstar.plans import landed as L
from tests.oracle import assert_same, rows_of_rows, rows_of_spark

CASES = [
    (L.landed_csv_ingest, L.LANDED_CSV_INGEST_SQL),
    (L.landed_quarantine_report, L.LANDED_QUARANTINE_REPORT_SQL),
    (L.landed_fetch_audit, L.LANDED_FETCH_AUDIT_SQL),
    (L.landed_arrivals_departures, L.LANDED_ARRIVALS_DEPARTURES_SQL),
    (L.landed_snapshot_upsert, L.LANDED_SNAPSHOT_UPSERT_SQL),
    (L.landed_value_revisions, L.LANDED_VALUE_REVISIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_with_many_fetches(spark, sf01, job, sql):
    # sf0.1 holds several fetches per dataset, a byte-order mark and blank lines.
    tables = os.path.join(os.path.dirname(sf01), "sf0.1")
    assert_same(job(spark, tables), tables, sql)


def brute_force_fields(line):
    """Character-by-character reading of one CSV line: commas split only outside quotes,
    then a field enclosed in quotes loses them and its doubled quotes become single."""
    raw, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            raw.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    raw.append("".join(cur))
    return [f[1:-1].replace('""', '"') if len(f) >= 2 and f[0] == f[-1] == '"' else f
            for f in raw]


def brute_force_ingest(rows):
    heads = {}
    for f, d, t, n, line in rows:
        if n == 0:
            names = brute_force_fields(line[1:] if line.startswith("﻿") else line)
            heads[f] = [x.replace("#", "_") for x in names]
    parsed, bad = [], []
    for f, d, t, n, line in rows:
        if n == 0 or line == "":
            continue
        if f not in heads:
            bad.append((f, n, "no_header", line))
            continue
        fields = brute_force_fields(line)
        if len(fields) != len(heads[f]):
            bad.append((f, n, "field_count", line))
            continue
        rec = dict(zip(heads[f], fields))
        v = rec.get("OBS_VALUE", "")
        body = v[1:] if v.startswith("-") else v
        if v != "" and not (body.isdigit() and body.isascii()):
            bad.append((f, n, "bad_value", line))
            continue
        parsed.append((f, d, t, n, *[rec.get(c) for c in L.TEXT_COLUMNS], int(v) if v else None))
    return parsed, bad


T0 = dt.datetime(2025, 7, 1, 8, 0, 0)
T1 = dt.datetime(2025, 8, 1, 8, 0, 0)
HEAD = ("AEROPUERTO_BASE#es,AEROPUERTO_BASE_CODE,AEROPUERTO_ESCALA#es,AEROPUERTO_ESCALA_CODE,"
        "MOVIMIENTO_AERONAVE#es,MOVIMIENTO_AERONAVE_CODE,SERVICIO_AEREO#es,SERVICIO_AEREO_CODE,"
        "TIME_PERIOD#es,TIME_PERIOD_CODE,MEDIDAS#es,MEDIDAS_CODE,ESTADO_OBSERVACION#es,"
        "CONFIDENCIALIDAD_OBSERVACION#es,OBS_VALUE")
# A second header with the columns in another order, behind a byte-order mark.
HEAD_REORDERED = ("﻿OBS_VALUE,MEDIDAS_CODE,MEDIDAS#es,TIME_PERIOD_CODE,TIME_PERIOD#es,"
                  "SERVICIO_AEREO_CODE,SERVICIO_AEREO#es,MOVIMIENTO_AERONAVE_CODE,MOVIMIENTO_AERONAVE#es,"
                  "AEROPUERTO_ESCALA_CODE,AEROPUERTO_ESCALA#es,AEROPUERTO_BASE_CODE,AEROPUERTO_BASE#es,"
                  "ESTADO_OBSERVACION#es,CONFIDENCIALIDAD_OBSERVACION#es")


def row(base, stop, svc, period, measure, value):
    return (f'Aeropuerto "{base}",{base},"Escala, {stop}",{stop},Llegada,LLEGADA,'
            f'" {svc} ",{svc.upper()},01/2024,{period},Pasajeros,{measure},Definitivo,Libre,{value}')


def row_reordered(base, stop, svc, period, measure, value):
    return (f'{value},{measure},Pasajeros,{period},01/2024,{svc.upper()},{svc},LLEGADA,Llegada,'
            f'{stop},Escala {stop},{base},"Aeropuerto ""{base}""",Definitivo,Libre')


# Made-up landed lines for the test: two fetches of one dataset, a reordered file,
# a file whose header never landed, and every kind of bad line.
LINES = [
    (1, "AT1", T0, 0, HEAD),
    (1, "AT1", T0, 1, row("ES_A", "FR_B", "Comercial", "2024-M01", "PASAJEROS", "100")),
    (1, "AT1", T0, 2, row("ES_A", "FR_C", "Comercial", "2024-M01", "PASAJEROS", "")),
    (1, "AT1", T0, 3, row("ES_A", "FR_D", "Comercial", "2024-M01", "PASAJEROS", "n/d")),
    (1, "AT1", T0, 4, row("ES_A", "FR_E", "Comercial", "2024-M01", "PASAJEROS", '"1,234"')),
    (1, "AT1", T0, 5, row("ES_A", "FR_F", "Comercial", "2024-M01", "PASAJEROS", "12.0")),
    (1, "AT1", T0, 6, "too,few,fields"),
    (1, "AT1", T0, 7, row("ES_A", "FR_G", "Comercial", "2024-M01", "PASAJEROS", "5") + ",extra"),
    (1, "AT1", T0, 8, ""),
    (1, "AT1", T0, 9, row("ES_A", "FR_H", "Comercial", "2024-M01", "PASAJEROS", "-7")),
    (2, "AT1", T1, 0, HEAD_REORDERED),
    (2, "AT1", T1, 1, row_reordered("ES_A", "FR_B", "Comercial", "2024-M01", "PASAJEROS", "120")),
    (2, "AT1", T1, 2, row_reordered("ES_A", "FR_C", "Comercial", "2024-M01", "PASAJEROS", "9")),
    (2, "AT1", T1, 3, row_reordered("ES_A", "FR_H", "Comercial", "2024-M01", "PASAJEROS", "-7")),
    (2, "AT1", T1, 4, row_reordered("ES_A", "FR_I", "Comercial", "2024-M02", "PASAJEROS", "")),
    (3, "AT1", T1, 5, row("ES_A", "FR_B", "Comercial", "2024-M01", "PASAJEROS", "999")),
]
SCHEMA = "file_id bigint, dataset_id string, fetched_at timestamp, line_no bigint, line string"


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_ingest_matches_brute_force(spark, lines):
    parsed, bad = brute_force_ingest(LINES)
    got = L.parsed_observations(lines)
    assert tuple(got.columns) == L.OBSERVATION_COLUMNS
    assert rows_of_spark(got) == rows_of_rows(parsed)
    q = L.quarantined_lines(lines)
    assert sorted(map(tuple, q.collect())) == sorted(bad)
    reasons = {(r[0], r[1]): r[2] for r in bad}
    assert reasons[(1, 3)] == reasons[(1, 4)] == reasons[(1, 5)] == "bad_value"
    assert reasons[(1, 6)] == reasons[(1, 7)] == "field_count"
    assert reasons[(3, 5)] == "no_header"


def test_fields_bound_by_name_and_kept_as_read(spark, lines):
    got = {(r.file_id, r.line_no): r for r in L.parsed_observations(lines).collect()}
    a, b = got[(1, 1)], got[(2, 1)]
    assert a.AEROPUERTO_BASE_es == 'Aeropuerto "ES_A"' == b.AEROPUERTO_BASE_es
    assert a.SERVICIO_AEREO_es == " Comercial " and a.AEROPUERTO_ESCALA_es == "Escala, FR_B"
    assert (a.OBS_VALUE, b.OBS_VALUE, got[(1, 9)].OBS_VALUE, got[(1, 2)].OBS_VALUE) == (100, 120, -7, None)


def test_audit_counts(spark, lines):
    audit = {r.file_id: r for r in L.fetch_audit(lines).collect()}
    assert (audit[1].lines, audit[1].blank, audit[1].parsed, audit[1].quarantined) == (10, 1, 3, 5)
    assert (audit[1].bom, audit[1].columns, audit[2].bom, audit[2].columns) == (False, 15, True, 15)
    assert audit[3].parsed == 0 and audit[3].quarantined == 1 and audit[3].columns is None


def test_latest_fetch_wins_in_any_order(spark, lines):
    obs = L.parsed_observations(lines)
    merged = {r.AEROPUERTO_ESCALA_CODE: (r.OBS_VALUE, r.fetched_at) for r in L.latest_values(obs).collect()}
    assert merged["FR_B"] == (120, T1)
    assert merged["FR_C"] == (9, T1)
    assert merged["FR_I"] == (None, T1)
    shuffled = obs.orderBy(F.rand(7)).repartition(3)
    assert rows_of_spark(L.latest_values(shuffled)) == rows_of_spark(L.latest_values(obs))


def test_revisions(spark, lines):
    got = sorted((r.AEROPUERTO_ESCALA_CODE, r.old_value, r.new_value)
                 for r in L.value_revisions(L.parsed_observations(lines)).collect())
    assert got == [("FR_B", 100, 120), ("FR_C", None, 9)]


def test_ingest_rerun_adds_nothing(spark, sf001):
    first = L.landed_csv_ingest(spark, sf001).count()
    assert L.landed_csv_ingest(spark, sf001).count() == first


def test_parse_stays_in_the_jvm(spark, lines):
    from tests.oracle import plan_text
    plan = plan_text(L.parsed_observations(lines))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_odd_values_are_quarantined(spark):
    # Made-up lines: a carriage return, a number beyond 64 bits, a control character in a label.
    lines = ["AEROPUERTO_BASE#es,OBS_VALUE", "a,12", "a,12\r", "a,\r", "a,12345678901234567890123", "a\x01b,7", "a,"]
    rows = spark.createDataFrame([(1, "AT", dt.datetime(2025, 1, 1), n, x) for n, x in enumerate(lines)],
                                 "file_id long, dataset_id string, fetched_at timestamp, line_no long, line string")
    parsed = L.parsed_observations(rows).select("line_no", "AEROPUERTO_BASE_es", "OBS_VALUE").collect()
    assert sorted(map(tuple, parsed)) == [(1, "a", 12), (5, "a\x01b", 7), (6, "a", None)]
    bad = L.quarantined_lines(rows).select("line_no", "reason").collect()
    assert sorted(map(tuple, bad)) == [(2, "bad_value"), (3, "bad_value"), (4, "bad_value")]
