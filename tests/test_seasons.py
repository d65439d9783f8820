import pytest
from pyspark.sql import functions as F

from airstar.plans import connections, seasons
from airstar.plans import vocabulary as V
from tests.oracle import assert_same

CASES = [(seasons.passengers_seasonally_adjusted, seasons.PASSENGERS_SEASONALLY_ADJUSTED_SQL),
         (connections.one_stop_connections, connections.ONE_STOP_CONNECTIONS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=["adjusted", "connections"])
@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(job(spark, folder), folder, sql)


def test_a_steady_season_is_removed(spark):
    # Twice the passengers in August, every year.
    months = spark.range(48).select(
        F.lit("A").alias("base_code"), F.expr("add_months(date'2020-01-01', cast(id as int))").alias("Date"),
        F.when(F.col("id") % 12 == 7, 2600).otherwise(1300).alias("passengers"))
    rows = seasons.seasonally_adjusted(months).collect()
    assert len(rows) == 48 and {round(r.adjusted) for r in rows} == {1408}
    assert sum(r.trend is None for r in rows) == 12
    short = seasons.seasonally_adjusted(months.where("Date < '2021-06-01'")).collect()
    assert len(short) == 17 and all(r.factor is None and r.adjusted is None for r in short)


def cube_of(spark, rows):
    return spark.createDataFrame(
        [(b, s, V.SERVICE_TOTAL, p, V.PASSENGERS, v) for b, s, p, v in rows],
        f"{V.BASE} string, {V.STOPOVER} string, {V.SERVICE} string, {V.PERIOD} string, {V.MEASURE} string, {V.VALUE} long")


def test_a_digit_too_many_is_suspect(spark):
    # A summer route and one with a single month; one value of the first has a digit too many.
    rows = [("ES_A", "GB_B", f"{year}-M{month:02}", 3000 if month in (7, 8) else 40)
            for year in (2020, 2021, 2022) for month in range(1, 13)]
    rows = [(b, s, p, 30000 if p == "2021-M07" else v) for b, s, p, v in rows]
    rows += [("ES_A", "GB_C", "2021-M01", 99999), ("ES_A", "GB_B", "2021", 10**7), ("ES_A", "GB_D", "2021-M01", None)]
    found = seasons.suspect_values(cube_of(spark, rows + rows[:20])).collect()
    assert [(r.stopover_code, r.period, r.value) for r in found] == [("GB_B", "2021-M07", 30000)]


def test_change_with_the_strongest_weaker_leg(spark):
    rows = [("ES_A", "ES_B", "2020-M01", 10), ("ES_B", "GB_X", "2020-M01", 7), ("ES_A", "ES_C", "2020-M02", 9),
            ("ES_C", "GB_X", "2020-M03", 7), ("ES_B", "ES_A", "2020-M01", 10), ("ES_C", "GB_Y", "2020-M01", 5),
            ("ES_A", "GB_Y", "2020-M07", 1), ("ES_C", "GB_Z", "2021-M01", 5), ("ES_C", "GB_W", "2020-M01", 0)]
    found = {tuple(r) for r in connections.connections(cube_of(spark, rows)).collect()}
    assert found == {("ES_A", "GB_X", 2020, 2, "ES_B", 7), ("ES_B", "ES_C", 2020, 1, "ES_A", 9),
                     ("ES_B", "GB_Y", 2020, 1, "ES_A", 1)}
