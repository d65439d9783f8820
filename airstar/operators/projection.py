"""Column selection driven by names, suffixes and types."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def columns_with_suffix(df: DataFrame, suffix: str) -> list[str]:
    return [c for c in df.columns if c.endswith(suffix)]


def drop_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Drop every column whose name ends in ``suffix`` (for example all ``_es`` labels)."""
    return df.drop(*columns_with_suffix(df, suffix))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error, unlike ``DataFrame.drop``."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*names)


def select_by_type(df: DataFrame, dtype: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Columns of one simple type (``string``, ``bigint`` ...), except those excluded."""
    excluded = set(exclude)
    keep = [f.name for f in df.schema.fields
            if f.dataType.simpleString() == dtype and f.name not in excluded]
    return df.select(*keep)
