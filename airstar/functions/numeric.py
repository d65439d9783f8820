"""Null-aware arithmetic for totals and their parts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_null(c: str | Column, value=0) -> Column:
    """A missing value becomes ``value``."""
    return F.coalesce(_as_col(c), F.lit(value))


def row_sum(cols) -> Column:
    """Sum of columns, a missing value counting as zero."""
    return reduce(lambda a, b: a + b, [fill_null(c) for c in cols])


def is_close(a: str | Column, b: str | Column, atol: float = 1e-6, rtol: float = 1e-5) -> Column:
    """``|a - b| <= atol + rtol * |b|``: the tolerance scales with ``b`` only.

    With ``rtol=0`` the check is strict up to ``atol``.
    """
    x = _as_col(a).cast("double")
    y = _as_col(b).cast("double")
    return F.abs(x - y) <= F.lit(atol) + F.lit(rtol) * F.abs(y)
