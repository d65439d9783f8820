import json
import math

import pytest
from pyspark.sql import functions as F

from airstar.plans import routes as R
from tests.oracle import assert_same, duck, plan_text

CASES = [
    (R.route_table_build, R.ROUTE_TABLE_BUILD_SQL),
    (R.route_segments, R.ROUTE_SEGMENTS_SQL),
    (R.route_activity_spans, R.ROUTE_ACTIVITY_SPANS_SQL),
    (R.route_month_gaps, R.ROUTE_MONTH_GAPS_SQL),
    (R.top_stopovers_by_passengers, R.TOP_STOPOVERS_BY_PASSENGERS_SQL),
    (R.country_passengers_by_year, R.COUNTRY_PASSENGERS_BY_YEAR_SQL),
    (R.base_passengers_yoy, R.BASE_PASSENGERS_YOY_SQL),
    (R.route_seasonality, R.ROUTE_SEASONALITY_SQL),
    (R.passengers_per_operation, R.PASSENGERS_PER_OPERATION_SQL),
    (R.service_mix_by_base, R.SERVICE_MIX_BY_BASE_SQL),
    (R.latest_month_coverage, R.LATEST_MONTH_COVERAGE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_geojson_parses_to_segments(spark, sf001):
    seg = {(r["name"], str(r["Date"])): r for r in R.route_segments(spark, sf001).collect()}
    feats = R.route_geojson(spark, sf001).collect()
    assert len(feats) == len(seg) > 0
    for f in feats:
        s = seg[(f["name"], str(f["Date"]))]
        obj = json.loads(f["feature"])
        assert obj["type"] == "Feature" and obj["geometry"]["type"] == "LineString"
        assert obj["geometry"]["coordinates"] == [[s["lon"][0], s["lat"][0]], [s["lon"][1], s["lat"][1]]]
        assert obj["properties"] == {"name": s["name"], "passengers": s["Passengers"], "date": str(s["Date"])}


def test_segments_by_hand(spark):
    # Made-up airports.
    routes = spark.createDataFrame(
        [("North", 60.5, 10.25, "South", -33.5, 151.75, 42, "2019-04-01"), ("South", -33.5, 151.75, "North", 60.5, 10.25, 7, "2019-04-01")],
        "Base string, BaseLat double, BaseLon double, Layover string, LayoverLat double, "
        "LayoverLon double, Passengers long, Date string").withColumn("Date", F.to_date("Date"))
    rows = {r["name"]: r for r in R.route_segments_of(routes).collect()}
    assert set(rows) == {"North → South", "South → North"}
    r = rows["North → South"]
    assert r["hover"] == "Passengers: 42<br>Route: North → South"
    assert r["lon"] == [10.25, 151.75] and r["lat"] == [60.5, -33.5] and r["text"] == ["North", "South"]


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, folder_fixture):
    tables = request.getfixturevalue(folder_fixture)
    got = {r["base_code"]: r for r in R.route_passenger_quantiles_approx(spark, tables).collect()}
    con = duck(tables)
    sql = f"SELECT base_code, list_sort(list(value)) FROM ({R._PAX_SQL}) WHERE value IS NOT NULL GROUP BY base_code"
    values = dict(con.execute(sql).fetchall())
    assert set(got) == set(values)
    for base, vals in values.items():
        n = len(vals)
        assert got[base]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[base][name]]
            assert any(abs(rk - target) <= 0.01 * n for rk in ranks), (base, name)


@pytest.mark.parametrize("job", [R.passenger_kilometres, R.route_table_build, R.route_geojson, R.route_segments])
def test_rows_are_not_shuffled_by_label(spark, sf001, job):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as with tables whose size Spark overestimates
    try:
        assert "SortMergeJoin LeftSemi" not in plan_text(job(spark, sf001))
    finally:
        spark.conf.set(threshold, before)
