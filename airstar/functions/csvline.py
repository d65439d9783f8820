"""Splitting one CSV line held in a string column into its fields, with Spark built-ins.

Fields are separated by commas outside double quotes; inside quotes a doubled quote
stands for one quote; a field enclosed in quotes loses them. Nothing is trimmed.

The split runs in two regular-expression passes inside the JVM. The first replaces
every comma outside quotes with a separator character: the pattern is anchored with
``\\G`` so that each match starts where the previous one ended, and a match is one
whole field plus its comma, so a comma inside quotes is never taken for a separator.
The second pass splits on that separator and keeps empty trailing fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"
SEPARATOR = "\n"  # one landed line cannot hold it

# One field: quoted sections (a closing quote or the end of the line ends them) and
# characters other than comma and quote. Possessive quantifiers: no backtracking.
_FIELD = r'(?:"(?:[^"]|"")*+(?:"|\z)|[^,"]++)*+'
_FIELD_AND_COMMA = r"\G(" + _FIELD + "),"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """The raw fields of a CSV line, quotes still in place; an empty line has one empty field."""
    marked = F.regexp_replace(_col(line), _FIELD_AND_COMMA, "$1" + SEPARATOR)
    return F.split(marked, SEPARATOR, -1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble the quotes inside them; other fields stay as read."""
    enclosed = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when(enclosed, inner).otherwise(field)


def csv_fields(line: Column | str) -> Column:
    """The fields of a CSV line as text: split, then unquoted one by one."""
    return F.transform(split_fields(line), unquote)


def without_bom(line: Column | str) -> Column:
    """The line without one leading byte-order mark."""
    c = _col(line)
    return F.when(c.startswith(BYTE_ORDER_MARK), c.substr(F.lit(2), F.length(c))).otherwise(c)
