import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from airstar.plans import cube as C
from tests.oracle import assert_same, plan_text

CASES = [
    (C.cube_clean, C.CUBE_CLEAN_SQL),
    (C.cube_shape, C.CUBE_SHAPE_SQL),
    (C.cube_column_profile, C.CUBE_COLUMN_PROFILE_SQL),
    (C.cube_domain_profile, C.CUBE_DOMAIN_PROFILE_SQL),
    (C.territory_cube_profile, C.TERRITORY_CUBE_PROFILE_SQL),
    (C.stopover_code_levels, C.STOPOVER_CODE_LEVELS_SQL),
    (C.cube_repeated_rows, C.CUBE_REPEATED_ROWS_SQL),
    (C.confidential_cells_report, C.CONFIDENTIAL_CELLS_REPORT_SQL),
    (C.cube_label_consistency, C.CUBE_LABEL_CONSISTENCY_SQL),
    (C.service_pivot, C.SERVICE_PIVOT_SQL),
    (C.period_parse, C.PERIOD_PARSE_SQL),
    (C.measures_combine, C.MEASURES_COMBINE_SQL),
    (C.airport_month_slice_export, C.AIRPORT_MONTH_SLICE_EXPORT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_code_levels_by_hand(spark):
    codes = ["ES_GCRR", "GB", "GB_O", "ES30", "ES708", "ES70", "FOREIGN", None, "ES_XES70", "NA", "gb"]
    df = spark.createDataFrame([(c,) for c in codes], "AEROPUERTO_ESCALA_CODE string")
    got = {r[0]: r[1] for r in C.classify_codes(df).collect()}
    assert got == {"ES_GCRR": "airport", "GB": "country", "GB_O": "remainder", "ES30": "community",
                   "ES708": "island", "ES70": "group_total", "FOREIGN": "group_total", None: "unknown",
                   "ES_XES70": "group_total", "NA": "country", "gb": "airport"}


def test_period_labels_by_hand(spark):
    df = spark.createDataFrame([("01/2025",), ("2025",), ("13/2025",), ("1/2025",), (" 2025",)],
                               "TIME_PERIOD_es string")
    got = {r[0]: (str(r[1]) if r[1] else None, r[2]) for r in C.period_labels(df).collect()}
    assert got == {"01/2025": ("2025-01-01", "month"), "2025": ("2025-01-01", "year"),
                   "13/2025": (None, None), "1/2025": (None, None), " 2025": (None, None)}


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.1"])
def test_distinct_estimates_within_five_percent(spark, sf001, sf):
    # sf0.1 holds columns with tens of thousands of distinct values, past exact counting.
    tables = os.path.join(os.path.dirname(sf001), sf)
    est = {r["column"]: r["approx_distinct"] for r in C.cube_distinct_counts_approx(spark, tables).collect()}
    cube = spark.read.parquet(os.path.join(tables, "airport_cube.parquet"))
    exact = cube.agg(*[F.count_distinct(c).alias(c) for c in cube.columns]).first().asDict()
    assert set(est) == set(cube.columns)
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n, (c, est[c], n)


def test_repeated_rows_null_keys_and_near_copies(spark):
    # Made-up rows: copies with a null key, and rows equal in key but not in value.
    rows = [("A", None, 1), ("A", None, 1), ("A", None, 1),
            ("B", "x", 1), ("B", "x", 2),
            ("C", "y", None), ("C", "y", None),
            ("D", "z", 5)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, v bigint")
    got = sorted(tuple(r) for r in C.repeated_rows(df, ["k1", "k2"]).collect())
    assert got == [("A", None, 3), ("C", "y", 2)]


def test_copies_are_counted_after_the_shuffle(spark):
    # Made-up rows: two copies with a null, two that differ in what is null, and a triple.
    rows = [("A", None, "x"), ("A", None, "x"), ("B", None, "x"), ("B", "x", None), *[("C", "y", "z")] * 3]
    out = C.repeated_rows(spark.createDataFrame(rows, "code string, first string, second string"), ["code"])
    steps = re.findall(r"^\((\d+)\) (Exchange|HashAggregate)", plan_text(out), flags=re.M)
    assert [name for _, name in sorted(steps, key=lambda s: int(s[0]))][0] == "Exchange"
    assert sorted(map(tuple, out.collect())) == [("A", 2), ("C", 3)]
