"""Period labels and codes.

Labels are ``MM/yyyy`` for months and ``yyyy`` for years; codes are ``yyyy-Mmm``
and ``yyyy``. Monthly and annual rows share one table, so every query that sums
traffic must choose one granularity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstar.functions.codes import regex_match

MONTH_LABEL_PATTERN = r"(0[1-9]|1[0-2])/[0-9]{4}"
YEAR_PATTERN = r"[0-9]{4}"
MONTH_CODE_PATTERN = r"[0-9]{4}-M[0-9]{2}"
CALENDAR_MONTH_CODE_PATTERN = r"[0-9]{4}-M(0[1-9]|1[0-2])"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(label: str | Column) -> tuple[Column, Column]:
    """(first day, granularity) of a period label; null for both when it is neither."""
    lab = _as_col(label)
    is_month = regex_match(lab, MONTH_LABEL_PATTERN)
    is_year = regex_match(lab, YEAR_PATTERN)
    date = (F.when(is_month, F.make_date(F.substring(lab, 4, 4).cast("int"),
                                         F.substring(lab, 1, 2).cast("int"), F.lit(1)))
            .when(is_year, F.make_date(lab.cast("int"), F.lit(1), F.lit(1))))
    granularity = F.when(is_month, F.lit("month")).when(is_year, F.lit("year"))
    return date, granularity


def is_monthly_code(code: str | Column) -> Column:
    """True for monthly period codes ``yyyy-Mmm``."""
    return regex_match(code, MONTH_CODE_PATTERN)


def is_annual_code(code: str | Column) -> Column:
    """True for annual period codes: exactly four digits."""
    return regex_match(code, YEAR_PATTERN)


def code_year(code: str | Column) -> Column:
    """Year of a period code as an int: its first four characters."""
    return F.substring(_as_col(code), 1, 4).cast("int")


def code_month(code: str | Column) -> Column:
    """Calendar month of a monthly period code as an int."""
    return F.substring(_as_col(code), 7, 2).cast("int")


def month_start(code: str | Column) -> Column:
    """First day of the month of a monthly code; null when the month is not 1-12."""
    c = _as_col(code)
    return F.when(regex_match(c, CALENDAR_MONTH_CODE_PATTERN),
                  F.make_date(code_year(c), code_month(c), F.lit(1)))


def year_and_month(code: str | Column) -> tuple[Column, Column]:
    """(year, month number) of a monthly code; any other code comes back whole, with month 0."""
    c = _as_col(code)
    is_month = regex_match(c, CALENDAR_MONTH_CODE_PATTERN)
    return F.when(is_month, F.substring(c, 1, 4)).otherwise(c), F.when(is_month, code_month(c)).otherwise(0)
