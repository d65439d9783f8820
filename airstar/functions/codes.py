"""Stopover code rules of the cubes.

A stopover column mixes hierarchy levels: airports (``CC_IDENT``), the rest of a
country (``CC_O``), countries (two letters), Spanish communities (``ESnn``), islands
(``ES70n``), and three group totals. The level follows from the shape of the code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Codes that total groups of stopovers: rest of Spain, all islands, abroad.
GROUP_TOTAL_CODES = ("ES_XES70", "ES70", "FOREIGN")
# Suffix of "rest of the country" remainder codes.
REMAINDER_SUFFIX = "_O"
# Whole-code patterns of the other aggregate levels, in the order they are tested.
COUNTRY_PATTERN = r"[A-Z]{2}"
COMMUNITY_PATTERN = r"ES[0-9]{2}"
ISLAND_PATTERN = r"ES70[0-9]"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_match(c: str | Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; a null value gives false.

    ``\\z`` anchors at the very end, so a trailing line break never matches.
    """
    return F.coalesce(_as_col(c).rlike(f"^(?:{pattern})\\z"), F.lit(False))


def ends_with(c: str | Column, suffix: str) -> Column:
    """Literal, case-sensitive suffix test; a null value gives false."""
    return F.coalesce(_as_col(c).endswith(F.lit(suffix)), F.lit(False))


def code_to_ident(c: str | Column) -> Column:
    """Gazetteer ident of an airport code: the code without its ``CC_`` prefix."""
    return F.substring(_as_col(c), 4, 1 << 30)


def country_of_code(c: str | Column) -> Column:
    """The two-letter country prefix of a code."""
    return F.substring(_as_col(c), 1, 2)


def is_country(c: str | Column) -> Column:
    return regex_match(c, COUNTRY_PATTERN)


def is_airport_level(c: str | Column) -> Column:
    """True for codes that name one airport rather than a total or remainder."""
    code = _as_col(c)
    return (code.isNotNull()
            & ~code.isin(*GROUP_TOTAL_CODES)
            & ~ends_with(code, REMAINDER_SUFFIX)
            & ~regex_match(code, COUNTRY_PATTERN)
            & ~regex_match(code, COMMUNITY_PATTERN)
            & ~regex_match(code, ISLAND_PATTERN))


def code_level(c: str | Column) -> Column:
    """Hierarchy level of a stopover code; the first rule that fits wins.

    The group totals are tested before the patterns so that ``ES70`` is named the
    all-islands total rather than a community.
    """
    code = _as_col(c)
    return (F.when(code.isNull(), F.lit("unknown"))
            .when(code.isin(*GROUP_TOTAL_CODES), F.lit("group_total"))
            .when(ends_with(code, REMAINDER_SUFFIX), F.lit("remainder"))
            .when(regex_match(code, COUNTRY_PATTERN), F.lit("country"))
            .when(regex_match(code, COMMUNITY_PATTERN), F.lit("community"))
            .when(regex_match(code, ISLAND_PATTERN), F.lit("island"))
            .otherwise(F.lit("airport")))
