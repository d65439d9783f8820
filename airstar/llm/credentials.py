"""Secrets in texts, and weaker parts of credentials that make sense only together.

Three kinds are reported wherever they stand: assignments to a secret's name, access
key ids and long hexadecimal strings. Three further kinds are weak by themselves: user
names, mixed strings of the length of a secret key, and endpoints. A weak part is
reported when a part of another role stands within its scope, so that together they
could open something.

Everything about a text is in its own row, so the scan moves no rows between machines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.expressions import bound, running
from airstar.sources.tables import read_table


class Kind(NamedTuple):
    name: str
    role: str
    pattern: str
    group: int = 0  # whose length decides
    least: int = 0  # characters of that group; shorter matches are dropped


STRONG = (
    Kind("assign", "secret",
         r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Kind("access", "identifier", "AKIA[A-Z0-9]{16,}"),
    Kind("hex", "secret", "[0-9a-f]{24,}"),
)
WEAK = (
    Kind("user", "identifier",
         r"""\b((?i)username|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9@_.-]+)", 2, 3),
    Kind("key", "secret", r"\b(?=[a-zA-Z]*[0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])[A-Za-z0-9]{32,}\b"),
    Kind("endpoint", "endpoint", r"""\b[a-z]{2,12}://[^\s"'<>]+""", 0, 10),
)
SCOPE = 400  # characters between the starts of two parts

_SPAN = "struct<start:int,rank:int,kind:string,role:string,end:int>"


def _no_spans() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """The kept matches of a kind, leftmost first and without overlap.

    Text between matches and the matches themselves alternate, so running totals of
    their lengths give each match's place, counted in code points.
    """
    pattern = F.lit(kind.pattern)
    lengths = F.filter(F.arrays_zip(
        F.transform(F.split(text, kind.pattern, -1), F.length).alias("between"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(kind.group)), F.length).alias("decides")),
        lambda m: m["match"].isNotNull())

    def placed(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda m: m["between"] + m["match"]), lambda a, b: a + b)
        spans = bound(ends, lambda end: F.transform(matches, lambda m, k: F.struct(
            (F.get(end, k + 1) - m["match"]).alias("start"), F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"), F.lit(kind.role).alias("role"),
            F.get(end, k + 1).alias("end"), m["decides"].alias("decides"))))
        kept = F.filter(spans, lambda s: s["decides"] >= kind.least)
        return F.transform(kept, lambda s: s.dropFields("decides")).cast(f"array<{_SPAN}>")

    return F.when(text.rlike(kind.pattern), bound(lengths, placed)).otherwise(_no_spans())


def linked(strong: Column, weak: Column, scope: int) -> Column:
    """The weak parts with a part of another role within ``scope``: an interval join.

    All parts are sorted by start and cut into runs of one role. The nearest part of another
    role then is the last one before a run or the first one after it, so each part is compared
    with two others. Two weak parts of different roles support each other too.
    """
    def of_runs(parts: Column, firsts: Column) -> Column:
        def near(first: Column, k: Column) -> Column:
            after = F.coalesce(F.get(firsts, k + 1), F.size(parts))
            run = F.slice(parts, first + 1, after - first)
            left = F.when(first > 0, F.get(parts, first - 1)["start"])
            right = F.get(parts, after)["start"]
            return bound(F.struct(left.alias("left"), right.alias("right")), lambda beside: F.filter(
                run, lambda p: (p["rank"] >= len(STRONG)) & (
                    F.coalesce(p["start"] - beside["left"] <= scope, F.lit(False))
                    | F.coalesce(beside["right"] - p["start"] <= scope, F.lit(False)))))

        return F.flatten(F.transform(firsts, near))

    def joined(parts: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(parts) - 1)
        firsts = F.filter(places, lambda k: (k == 0) | (
            F.get(parts, k)["role"] != F.get(parts, k - 1)["role"]))
        return bound(firsts, lambda f: of_runs(parts, f))

    return F.when(F.size(weak) > 0, bound(F.array_sort(F.concat(strong, weak)), joined)).otherwise(_no_spans())


def scan(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Add ``strong_spans`` and ``linked_spans`` to rows with a ``text``.

    Both are sorted by start, then kind. A null or empty text has none. Every row is
    scanned by itself, so repeated rows get equal results; other columns stay, and
    columns with these two names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def found(kinds: tuple[Kind, ...], first: int) -> Column:
        return F.array_sort(F.concat(*[spans_of(text, k, first + i) for i, k in enumerate(kinds)]))

    return (docs.withColumns({"strong_spans": found(STRONG, 0), "linked_spans": found(WEAK, len(STRONG))})
            .withColumn("linked_spans", linked(F.col("strong_spans"), F.col("linked_spans"), scope)))


def _without(blocks: Column, spans: Column, mark: str, block: int = 4096) -> Column:
    """A text with its ``spans`` replaced; overlapping ones get one mark.

    The text comes in ``blocks`` of so many characters, as finding a place in one long
    string means counting from its start.
    """
    def between(start: Column, end: Column) -> Column:
        first = F.floor(start / block).cast("int")
        held = F.array_join(F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1), "")
        return F.substring(held, start - first * block + 1, end - start)

    def cut(ends: Column) -> Column:
        apart = F.filter(F.transform(spans, lambda s, k: F.struct(
            F.get(ends, k).alias("from"), s["start"].alias("to"))), lambda gap: gap["to"] >= gap["from"])
        last = F.element_at(ends, -1)
        rest = between(last, F.size(blocks) * block)
        return F.array_join(F.concat(F.transform(apart, lambda gap: between(gap["from"], gap["to"])),
                                     F.array(rest)), mark)

    return bound(running(F.transform(spans, lambda s: s["end"]), F.greatest), cut)


def redact(docs: DataFrame, mark: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """Replace every reported span of ``text`` by ``mark``; all columns stay."""
    spans = F.array_sort(F.concat("strong_spans", "linked_spans"))
    clean = bound(F.struct(spans.alias("spans"), F.regexp_extract_all("text", F.lit("(?s).{1,4096}"), F.lit(0))
                           .alias("blocks")), lambda t: _without(t["blocks"], t["spans"], mark))
    has_any = F.size("strong_spans") + F.size("linked_spans") > 0
    # Columns get other names meanwhile, so that those of the scan replace none.
    names = [c if c == "text" else f"_{k}" for k, c in enumerate(docs.columns)]
    return (scan(docs.toDF(*names), scope).withColumn("text", F.when(has_any, clean).otherwise(F.col("text")))
            .select(names).toDF(*docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def documents_with_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan all documents: counts per kind, and every span as ``kind:start:end``."""
    found = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [_count("strong_spans", k.name).alias(f"n_{k.name}") for k in STRONG]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("strong_spans")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("strong_spans", "linked_spans"))).alias("spans"))
