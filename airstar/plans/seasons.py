"""Passengers without their season, and values that don't fit their route's history.

Both compare a month with its neighbours and with the same month of other years. A series
has at most one row for each month of the calendar, so a window over one stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.functions.periods import month_start
from airstar.plans import vocabulary as V
from airstar.plans.forecast import base_months
from airstar.plans.routes import route_months
from airstar.plans.vocabulary import airport_level_sql
from airstar.sources.tables import read_table


def whole_series(months: DataFrame) -> DataFrame:
    """Every month from a base airport's first to its last, with 0 passengers where it has no row."""
    spans = months.groupBy("base_code").agg(F.min("Date").alias("first"), F.max("Date").alias("last"))
    dates = F.explode(F.sequence("first", "last", F.expr("interval 1 month")))
    return (spans.select("base_code", dates.alias("Date")).join(months, ["base_code", "Date"], "left")
            .fillna(0, ["passengers"]))


def seasonally_adjusted(months: DataFrame) -> DataFrame:
    """Trend, seasonal factor and adjusted passengers of ``base_code, Date, passengers``.

    The trend is a mean over a year around the month, so it holds no season. A calendar
    month's factor is its mean share of the trend. The twelve factors of an airport have a
    mean of 1; an airport that lacks one of them, as its series is too short, has none.
    """
    order = Window.partitionBy("base_code").orderBy("Date")
    half_year_off = F.lag("passengers", 6).over(order) + F.lead("passengers", 6).over(order)
    trend = (F.sum("passengers").over(order.rowsBetween(-5, 5)) + half_year_off / 2) / 12
    series = whole_series(months).withColumn("trend", trend).withColumn("month", F.month("Date"))
    share = F.when(F.col("trend") > 0, F.col("passengers") / F.col("trend"))
    base = Window.partitionBy("base_code")
    factors = series.groupBy("base_code", "month").agg(F.avg(share).alias("raw")).select(
        "base_code", "month", F.when(F.count("raw").over(base) == 12,
                                     F.try_divide("raw", F.avg("raw").over(base))).alias("factor"))
    return series.join(factors, ["base_code", "month"]).select(
        "base_code", "Date", "passengers", "trend", "factor",
        F.try_divide(F.col("passengers").cast("double"), F.col("factor")).alias("adjusted"))


def passengers_seasonally_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly commercial passengers of each base airport, comparable between any two months."""
    return seasonally_adjusted(base_months(read_table(spark, tables_dir, "airport_cube")))


def _median(values: Sequence[Column]) -> Column:
    """The median of a row's values that aren't null; null if none is left."""
    known = F.array_sort(F.array_compact(F.array(*values)))
    last = F.size(known) - 1
    return (F.get(known, F.floor(last / 2).cast("int")) + F.get(known, F.ceil(last / 2).cast("int"))) / 2


def suspect_values(cube: DataFrame, times: float = 4.0, least: int = 1000) -> DataFrame:
    """Monthly passenger values of at least ``times`` what the route's other values suggest.

    Expected is the geometric mean of two medians: of the two months before and after, and
    of the same month one and two years before and after. Either shows alone if the other
    has no value, and the median of the route if both have none. A value must also be twice
    either of them, so that the summer of a seasonal route isn't suspect. Values below ``least`` are
    not judged: such small counts jump by themselves. Repeated rows count once.
    """
    route = Window.partitionBy("base_code", "stopover_code")
    order = route.orderBy("_month")

    def around(*offsets: int) -> Column:
        return _median([F.max("value").over(order.rangeBetween(o, o)) for o in offsets])

    date = month_start(V.PERIOD)
    months = (route_months(cube).where(F.col("value").isNotNull() & date.isNotNull())
              .withColumn("_month", F.year(date) * 12 + F.month(date)))
    compared = months.select(
        "base_code", "stopover_code", F.col(V.PERIOD).alias("period"), "value",
        around(-2, -1, 1, 2).alias("_near"), around(-24, -12, 12, 24).alias("_yearly"),
        F.median("value").over(route).alias("_usual"))
    near, yearly = F.coalesce("_near", "_yearly", "_usual"), F.coalesce("_yearly", "_near", "_usual")
    return (compared.withColumn("expected", F.sqrt((near + 1) * (yearly + 1)) - 1)
            .where((F.col("value") >= least) & (F.col("value") >= times * F.col("expected"))
                   & (F.col("value") >= 2 * F.greatest(near, yearly)))
            .select("base_code", "stopover_code", "period", "value", "expected"))


PASSENGERS_SEASONALLY_ADJUSTED_SQL = f"""
WITH o AS (
  SELECT DISTINCT AEROPUERTO_BASE_CODE AS base_code, AEROPUERTO_ESCALA_CODE, TIME_PERIOD_CODE AS p, OBS_VALUE
  FROM airport_cube
  WHERE regexp_full_match(TIME_PERIOD_CODE, '[0-9]{{4}}-M(0[1-9]|1[0-2])') AND SERVICIO_AEREO_CODE = 'COMERCIAL'
    AND MEDIDAS_CODE = 'PASAJEROS' AND {airport_level_sql('AEROPUERTO_ESCALA_CODE')}
), m AS (
  SELECT base_code, make_date(CAST(p[1:4] AS INTEGER), CAST(p[7:8] AS INTEGER), 1) AS Date,
    CAST(sum(coalesce(OBS_VALUE, 0)) AS BIGINT) AS passengers
  FROM o GROUP BY ALL
), s AS (
  SELECT base_code, CAST(unnest(generate_series(min(Date), max(Date), INTERVAL 1 MONTH)) AS DATE) AS Date
  FROM m GROUP BY base_code
), f AS (SELECT s.*, coalesce(m.passengers, 0) AS passengers FROM s LEFT JOIN m USING (base_code, Date)),
t AS (
  SELECT f.base_code, f.Date, any_value(f.passengers) AS passengers,
    CASE WHEN count(*) = 13 THEN sum(n.passengers * CASE
      WHEN abs(date_diff('month', f.Date, n.Date)) = 6 THEN 0.5::DOUBLE ELSE 1 END) / 12 END AS trend
  FROM f JOIN f n ON n.base_code = f.base_code AND abs(date_diff('month', f.Date, n.Date)) <= 6
  GROUP BY f.base_code, f.Date
), r AS (
  SELECT base_code, month(Date) AS month, avg(CASE WHEN trend > 0 THEN passengers / trend END) AS raw
  FROM t GROUP BY ALL
), b AS (SELECT base_code, avg(raw) AS mean FROM r GROUP BY base_code HAVING count(raw) = 12)
SELECT t.base_code, Date, passengers, trend, raw / nullif(mean, 0) AS factor,
  passengers / nullif(raw / nullif(mean, 0), 0) AS adjusted
FROM t JOIN r ON r.base_code = t.base_code AND r.month = month(t.Date) LEFT JOIN b ON b.base_code = t.base_code
"""
