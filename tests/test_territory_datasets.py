"""Territory datasets in CSV and JSON against plain Python and SQL versions."""

import datetime as dt
import itertools
import json
import os
import random

import pytest

from airstar.plans import territory_datasets as T
from airstar.plans.landed import FETCH_ORDER
from airstar.sources import json_documents as J
from airstar.sources.tables import read_table
from tests.oracle import assert_same, rows_of_rows, rows_of_spark
from tests.territory_sql import TERRITORY_DATASETS_COMBINE_SQL

KEY = T.V.TERRITORY_OBSERVATION_KEY


def decoded(body):
    """All cells of a document as (codes, labels, value), by counting through the members."""
    doc = json.loads(body)
    names = [d["id"] for d in doc["dimensions"]]
    members = [[(m["code"], m["label"]) for m in d["members"]] for d in doc["dimensions"]]
    for combination, value in zip(itertools.product(*members), doc["observations"]):
        cell = dict(zip(names, combination))
        yield tuple(x for name in T.DIMENSIONS for x in cell[name]) + (value,)


def document(order, **changes):
    """A made-up document with its dimensions in ``order``."""
    dims = [{"id": name, "members": [{"code": f"{name[0]}{k}", "label": f"L, \"{k}\" é"} for k in range(1 + len(name) % 3)]}
            for name in order]
    size = 1
    for d in dims:
        size *= len(d["members"])
    return json.dumps({"dataset": "made up", "lang": "en", "dimensions": dims,
                       "observations": [None if k % 5 == 0 else k - 3 for k in range(size)], **changes})


def test_cells_equal_plain_decoding(spark):
    rng, bodies = random.Random(3), []
    for _ in range(6):
        bodies.append(document(rng.sample(T.DIMENSIONS, len(T.DIMENSIONS))))
    docs = spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string").repartition(3)
    got = J.cells(J.parsed_documents(docs, T.DIMENSIONS), T.DIMENSIONS, ["file_id"])
    assert rows_of_spark(got) == rows_of_rows((i, *cell) for i, body in enumerate(bodies) for cell in decoded(body))


def test_unusable_documents_are_named(spark, scratch_dir):
    whole = document(T.DIMENSIONS)
    size = len(json.loads(whole)["observations"])
    bodies = {
        "not_json": [whole[:-9], whole + " x", whole + "{}", f"{whole},{whole}", "", None],
        "other_form": ["[1]", "7", "null", "{}", document(T.DIMENSIONS, observations=["1"] * size),
                       document(T.DIMENSIONS, observations=[1.5] * size),
                       document(T.DIMENSIONS, dimensions=[{"id": "TERRITORIO"}])],
        "other_dimensions": [document(T.DIMENSIONS[:5]), document([*T.DIMENSIONS, "LAST"]),
                             document([*T.DIMENSIONS[:5], "TERRITORIO"])],
        "wrong_count": [document(T.DIMENSIONS, observations=[1] * (size - 1))],
    }
    rows = [(None if b is None else i, reason, b) for i, (reason, b) in enumerate((r, b) for r, bs in bodies.items() for b in bs)]
    docs = spark.createDataFrame(rows + [(99, None, whole)], "file_id long, dataset_id string, body string")
    assert {r.file_id for r in T.flattened(docs, scratch_dir).collect()} == {99}
    found = spark.read.parquet(scratch_dir).collect()
    assert len(found) == len(rows) and all(r.reason == r.dataset_id for r in found)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_published_documents_equal_plain_decoding(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    expected = []
    for r in read_table(spark, folder, "landed_json").collect():
        try:
            expected += [(r.file_id, r.dataset_id, *cell) for cell in decoded(r.body)]
        except (ValueError, TypeError):
            continue
    assert expected and rows_of_spark(T.dataset_json_flatten(spark, folder)) == rows_of_rows(expected)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_combined_datasets_match_sql(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert_same(T.territory_datasets_combine(spark, folder), folder, TERRITORY_DATASETS_COMBINE_SQL)


def test_three_headers_give_one_row(spark, scratch_dir):
    """Made-up files: every header has its own columns and order, and one territory lacks a dataset."""
    names = {"t": "TERRITORIO_CODE", "e": "AEROPUERTO_ESCALA_CODE", "m": "MOVIMIENTO_AERONAVE_CODE",
             "s": "SERVICIO_AEREO_CODE", "p": "TIME_PERIOD_CODE", "x": "MEDIDAS_CODE", "v": "OBS_VALUE", "l": "TERRITORIO#en"}
    files = [("AT000013", "temspxv", ["A,_T,TOTAL,C,2024-M01,PASAJEROS,5", "B,_T,TOTAL,C,2024-M01,PASAJEROS,",
                                      "A,_T,TOTAL,C,2024,PASAJEROS,60"]),
             ("AT000014", "vxlpsmet", ['7,MERCANCIAS,"A, the first",2024-M01,C,TOTAL,_T,A', "8,CORREOS,A,2024-M01,C,TOTAL,_T,A",
                                       "9,PASAJEROS,A,2024-M01,C,TOTAL,_T,A", "8,CORREOS"]),
             ("AT000015", "xtemspv", ["OPERACIONES,A,_T,TOTAL,C,2024-M01,1", "OPERACIONES,A,_T,TOTAL,C,2024-M01,1.5"])]
    lines = [(k, dataset, dt.datetime(2024, 3, k + 1), n, line) for k, (dataset, header, rows) in enumerate(files)
             for n, line in enumerate([",".join(names[c] for c in header), *rows])]
    landed = spark.createDataFrame(lines, "file_id long, dataset_id string, fetched_at timestamp, line_no long, line string")
    got = T.combined(T.landed_territories(landed, scratch_dir))
    assert rows_of_spark(got) == rows_of_rows([("A", "_T", "TOTAL", "C", "2024-M01", 5, 7, 8, 1),
                                               ("B", "_T", "TOTAL", "C", "2024-M01", None, None, None, None)])
    kept = spark.read.parquet(scratch_dir).where("outcome != 'parsed'")
    assert rows_of_spark(kept.select("file_id", "outcome")) == [(1, "field_count"), (2, "bad_value")]


def test_differences_between_the_forms(spark, sf01):
    """The latest value of each form, found row by row in Python."""
    latest = {}
    body = {r.file_id: r for r in read_table(spark, sf01, "landed_json").collect()}
    for r in T.dataset_json_flatten(spark, sf01).where("dataset_id = 'AT000013'").collect():
        order = (body[r.file_id].fetched_at, r.file_id, 0)
        latest.setdefault(tuple(r[c] for c in KEY), {}).setdefault("json", []).append((order, r.OBS_VALUE))
    root = T.job_dir(spark, sf01, "territory_datasets")
    T.territory_datasets_combine(spark, sf01)
    for r in spark.read.parquet(f"{root}/lines").where("outcome = 'parsed' and dataset_id = 'AT000013'").collect():
        latest.setdefault(tuple(r[c] for c in KEY), {}).setdefault("csv", []).append((tuple(r[c] for c in FETCH_ORDER), r.OBS_VALUE))
    held = {form: {(k[0], k[4]) for k, sides in latest.items() if form in sides} for form in ("json", "csv")}
    expected = []
    for key, sides in latest.items():
        a, b = (max(sides[f], key=lambda x: x[0])[1] if f in sides else None for f in ("json", "csv"))
        if a != b and (key[0], key[4]) in held["json"] & held["csv"]:
            expected.append((*key, a, b))
    assert expected and rows_of_spark(T.territory_json_csv_compare(spark, sf01)) == rows_of_rows(expected)
