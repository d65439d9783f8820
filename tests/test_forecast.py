"""Passenger forecasts: better than last year's values, and blind to what they forecast."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airstar.plans import forecast as P


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_error_is_below_that_of_last_years_values(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = P.passenger_forecast(spark, folder).collect()
    root = P.job_dir(spark, folder, "passenger_forecast")
    known = {(r.base_code, r.Date): r.passengers for r in spark.read.parquet(f"{root}/months").collect()}
    bases = {base for base, day in known if day < dt.date(2024, 7, 1)}
    days = [dt.date(2024 + (m > 12), (m - 1) % 12 + 1, 1) for m in range(7, 19)]
    assert sorted((r.base_code, r.Date) for r in rows) == sorted((b, d) for b in bases for d in days)
    assert all(r.actual == known.get((r.base_code, r.Date), 0) and r.forecast >= 0 for r in rows)
    naive = sum(abs(known.get((r.base_code, r.Date.replace(year=r.Date.year - 1)), 0) - r.actual) for r in rows)
    assert sum(abs(r.forecast - r.actual) for r in rows) <= naive
    ahead = spark.read.parquet(f"{root}/next_year").agg(F.min("Date"), F.max("Date"), F.count("forecast")).first()
    assert ahead[0] == dt.date(2025, 8, 1) and ahead[1] == dt.date(2026, 7, 1) and ahead[2] >= 12


def test_steady_growth_is_carried_on(spark, scratch_dir):
    # A made-up airport that grows by a tenth a year, a new one, and one without traffic of late.
    start = dt.date(2020, 7, 1)
    rows = [("grows", dt.date(y, m, 1), round(1000 * m * 1.1 ** (y + (m >= 7) - 2018)))
            for y in range(2016, 2022) for m in range(1, 13)]
    rows += [("new", dt.date(2020, 6, 1), 50), ("closed", dt.date(2017, 1, 1), 9), ("later", start, 7)]
    months = spark.createDataFrame(rows, "base_code string, Date date, passengers long")
    trained = P.model(months, start, f"{scratch_dir}/a")
    got = {(r.base_code, r.Date): r.forecast for r in P.forecasts(trained, start).collect()}
    assert len(got) == 36 and {b for b, _ in got} == {"grows", "new", "closed"}
    for base, day, passengers in rows:
        if base == "grows" and start <= day < dt.date(2021, 7, 1):
            assert got[base, day] == pytest.approx(passengers, rel=0.01)
    assert got["new", dt.date(2021, 6, 1)] == 50 and got["new", start] == 0 == got["closed", start]
    blind = P.model(months.where(F.col("Date") < F.lit(start)), start, f"{scratch_dir}/b")
    assert sorted(map(tuple, blind.collect())) == sorted(map(tuple, trained.collect()))
