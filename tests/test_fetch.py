import os

import pytest
from pyspark.errors import PythonException

from airstar.plans import landed as L
from airstar.sources import fetch as FE
from tests.test_landed import HEAD, HEAD_REORDERED, row, row_reordered


def write(path, lines, ending="\n"):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(ending.join(lines) + ending)


def test_fetch_lands_lines_that_parse(spark, scratch_dir):
    # Made-up dataset files for the test, one with Windows line ends and a blank last line.
    a = os.path.join(scratch_dir, "a.csv")
    b = os.path.join(scratch_dir, "b.csv")
    write(a, [HEAD, row("ES_A", "FR_B", "Comercial", "2024-M01", "PASAJEROS", "10"),
              row("ES_A", "FR_C", "Comercial", "2024-M01", "PASAJEROS", "n/d")])
    write(b, [HEAD_REORDERED, row_reordered("ES_A", "FR_B", "Comercial", "2024-M01", "PASAJEROS", "12"),
              ""], ending="\r\n")
    manifest = spark.createDataFrame([("D1", f"file://{a}"), ("D2", f"file://{b}")],
                                     "dataset_id string, url string")
    lines = FE.fetch_lines(manifest).cache()
    got = sorted((r.dataset_id, r.line_no, r.line) for r in lines.collect())
    assert [g[:2] for g in got] == [("D1", 0), ("D1", 1), ("D1", 2), ("D2", 0), ("D2", 1), ("D2", 2)]
    assert got[3][2] == HEAD_REORDERED and got[5][2] == ""
    assert lines.select("dataset_id", "file_id").distinct().count() == 2
    parsed = {r.dataset_id: r.OBS_VALUE for r in L.parsed_observations(lines).collect()}
    assert parsed == {"D1": 10, "D2": 12}
    assert [r.reason for r in L.quarantined_lines(lines).collect()] == ["bad_value"]

    landing = os.path.join(scratch_dir, "landing")
    FE.land_fetches(manifest, landing)
    assert spark.read.parquet(landing).count() == 6


def test_missing_dataset_fails(spark, scratch_dir):
    manifest = spark.createDataFrame([("D1", f"file://{scratch_dir}/absent.csv")],
                                     "dataset_id string, url string")
    with pytest.raises(Exception):
        FE.fetch_lines(manifest).collect()


def test_status_other_than_200_is_an_error():
    FE.check_status("https://stats.example.invalid/x.csv", 200)
    FE.check_status("file:///tmp/x.csv", None)
    with pytest.raises(FE.FetchError):
        FE.check_status("https://stats.example.invalid/x.csv", 404)


def test_whole_texts_stay_as_they_are(spark, scratch_dir):
    # Made-up files: a byte-order mark, blank lines and all kinds of line breaks; an empty one.
    texts = ["\ufeffa;b\r\n\n  é \r", "", "{}\n"]
    for k, text in enumerate(texts):
        with open(f"{scratch_dir}/{k}", "wb") as out:
            out.write(text.encode())
    files = spark.createDataFrame([(k, f"file://{scratch_dir}/{k}") for k in range(3)], "file_id long, url string")
    landed = FE.land_bodies(files, f"{scratch_dir}/landed")
    assert landed.columns == ["file_id", "body"]
    assert sorted(map(tuple, landed.collect())) == list(enumerate(texts))


def test_a_missing_file_is_named(spark, scratch_dir):
    files = spark.createDataFrame([(1, f"file://{scratch_dir}/absent")], "file_id long, url string")
    with pytest.raises(PythonException, match=f"fetching file://{scratch_dir}/absent failed: .*No such file"):
        FE.fetch_bodies(files).collect()
