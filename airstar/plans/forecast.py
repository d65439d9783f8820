"""Monthly passenger forecasts for each base airport, a year ahead.

An airport's year has a shape of its own, which the last two years show. The forecast is
that shape at the level of the last year, carried on with a part of the growth between
the two. How much the older year counts and how much growth lasts are learned: the pair
with the smallest total error over the last known year, forecast from the years before it,
is taken. All airports share it, as a single year of one airport says too little.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions.periods import month_start
from airstar.plans import vocabulary as V
from airstar.plans.routes import route_months
from airstar.session import job_dir
from airstar.sources.tables import read_table

OLDER_YEAR = (0.0, 0.2, 0.4)  # weight of the year before the last
LASTING_GROWTH = (0.0, 0.25, 0.5, 0.75, 1.0)
MOST_GROWTH = 2.0  # a newly opened airport doesn't go on growing tenfold


def base_months(cube: DataFrame) -> DataFrame:
    """Commercial passengers per base airport and month; repeated rows count once, nulls as 0."""
    return (route_months(cube).groupBy("base_code", month_start(V.PERIOD).alias("Date"))
            .agg(F.sum(F.coalesce("value", F.lit(0))).alias("passengers")).where("Date is not null"))


def by_year(months: DataFrame, start: dt.date) -> DataFrame:
    """One row per base airport and calendar month with the passengers of whole years around ``start``.

    ``y0`` is the year that begins at ``start``, ``y1`` the one before it, up to ``y3``; a
    month without traffic is 0. ``t1`` to ``t3`` are the airport's totals. Airports without a
    row before ``start`` are left out, and each of the others gets all twelve months.
    """
    since = F.months_between("Date", F.lit(start))
    year = -F.floor(since / 12)
    bases = months.where(F.col("Date") < F.lit(start)).groupBy("base_code").agg(
        *[F.sum(F.when(year == k, F.col("passengers")).otherwise(0)).alias(f"t{k}") for k in (1, 2, 3)])
    frame = bases.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    values = months.where((year >= 0) & (year <= 3)).groupBy("base_code", F.month("Date").alias("month")).agg(
        *[F.sum(F.when(year == k, F.col("passengers")).otherwise(0)).alias(f"y{k}") for k in range(4)])
    return frame.join(values, ["base_code", "month"], "left").fillna(0, [f"y{k}" for k in range(4)])


def expected(last: int, older: float, lasting: float) -> Column:
    """The forecast for the year after year ``last``, from it and the one before."""
    y, before, t, t_before = (F.col(f"{c}{k}") for c in "yt" for k in (last, last + 1))
    growth = F.when((t > 0) & (t_before > 0), t / t_before).otherwise(F.lit(1.0))
    shape = (1 - older) * y + older * F.when((t > 0) & (t_before > 0), before * growth).otherwise(y)
    return shape * F.pow(F.least(F.greatest(growth, F.lit(1 / MOST_GROWTH)), F.lit(MOST_GROWTH)), F.lit(lasting))


def train(years: DataFrame) -> tuple[float, float]:
    """The weights that forecast ``y1`` best from earlier years, all tried in one pass."""
    tried = list(product(OLDER_YEAR, LASTING_GROWTH))
    errors = years.agg(*[F.sum(F.abs(expected(2, *w) - F.col("y1"))) for w in tried]).first()
    return min(zip((e or 0.0 for e in errors), tried))[1]


def model(months: DataFrame, start: dt.date, folder: str) -> DataFrame:
    """Train on the months before ``start`` and store the model: what each calendar month brings.

    The stored rows hold the learned weights too. Nothing from ``start`` on is used.
    """
    years = by_year(months.where(F.col("Date") < F.lit(start)), start)
    older, lasting = train(years)
    (years.select("base_code", "month", expected(1, older, lasting).alias("forecast"),
                  F.lit(older).alias("older_year"), F.lit(lasting).alias("lasting_growth"))
     .write.mode("overwrite").parquet(folder))
    return months.sparkSession.read.parquet(folder)


def forecasts(trained: DataFrame, first: dt.date) -> DataFrame:
    """``base_code, Date, forecast`` for the twelve months from ``first`` on."""
    ahead = F.pmod(F.col("month") - first.month, F.lit(12))
    return trained.select("base_code", F.add_months(F.lit(first), ahead).alias("Date"), "forecast")


def passenger_forecast(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 7, 1),
                       known_to: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Forecast the year from ``start`` on from what came before, beside the actual passengers.

    The forecasts of the twelve months after ``known_to`` are stored as well. That month is
    only partly reported, so nothing is learned from it.
    """
    root = job_dir(spark, tables_dir, "passenger_forecast")
    months = base_months(read_table(spark, tables_dir, "airport_cube"))
    months.write.mode("overwrite").parquet(f"{root}/months")
    months = spark.read.parquet(f"{root}/months")
    following = dt.date(known_to.year + known_to.month // 12, known_to.month % 12 + 1, 1)
    forecasts(model(months, known_to, f"{root}/latest_model"), following).write.mode("overwrite").parquet(f"{root}/next_year")
    found = forecasts(model(months, start, f"{root}/model"), start)
    return found.join(months, ["base_code", "Date"], "left").select(
        "base_code", "Date", F.coalesce("passengers", F.lit(0)).alias("actual"), "forecast")
