"""A training mixture that takes a stated number of words from every source.

The rows of a source are put into a random order by hashes of their content. Hashes are
spread evenly, so their leading bits divide the order into ranges of even size, each of
which is sorted by a task of its own. A row's place in its source, counted in words, is
its place in the range plus the sizes of the earlier ranges. The mixture takes what lies
before the source's target: a source that is smaller than its target is taken again from
the start, and the row on the border is taken in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.llm.storage import run_folder, staged
from airstar.operators.keys import surrogate_key
from airstar.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
_WORD_END = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
SHARE, MOST = 1.5, 2.0
RANGE_BITS = 12  # 4,096 ranges a source


def filled(sources: DataFrame, total: float, most: float = MOST) -> DataFrame:
    """Add ``target`` to ``source, size, weight``: shares of ``total`` by weight.

    No target exceeds ``most`` times the source's size. What is cut off there goes to the
    other sources by weight, until none is above. Each step only sums up the sources, so
    there may be many of them.
    """
    limit = F.col("size") * F.lit(float(most))
    level, before = 0.0, None
    while level != before:
        full = limit <= F.col("weight") * F.lit(level)
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before = level
        if weight:
            level = max(level, (total - (taken or 0.0)) / weight)
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix(rows: DataFrame, weights: DataFrame, folder: str, share: float = SHARE,
        most: float = MOST, seed: int = 12) -> DataFrame:
    """How much of every row a mixture takes whose sources have the given ``weights``.

    ``rows`` holds ``doc_id, source, text`` and ``weights`` one ``source, weight`` for each
    source. A null source is a source like the others; one without a weight gets nothing.
    The mixture has ``share`` times the words of all rows, and ``target`` is a source's
    part of it. ``taken`` is the number of a row's words that it takes, repeats included:
    whole passes over the source, then the rows before the target in random order, the last
    of them in part. The words taken thus equal the target, rounded. A null or empty text
    has no words. Copies of a row are separate rows, of which one may be taken more often.
    Other columns are ignored, an empty table gives an empty one, and equal input gives
    equal results. ``folder`` takes the sizes of the rows.
    """
    def marked(df: DataFrame) -> DataFrame:  # equal for equal sources, nulls included
        return df.withColumn("mark", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = staged(marked(rows.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"), F.shiftright(order, 64 - RANGE_BITS).alias("range"))), f"{folder}/sizes")
    ranges = staged(sized.groupBy("mark", "range").agg(F.sum("size").alias("words")), f"{folder}/ranges")
    sources = (ranges.groupBy("mark").agg(F.sum("words").alias("size"))
               .join(marked(weights).select("mark", F.col("weight").cast("double").alias("weight")), "mark", "left")
               .fillna(0.0, ["weight"]))
    total = sources.agg(F.sum("size")).first()[0] or 0
    targets = filled(sources, share * total, most).select("mark", F.col("size").alias("source_size"), "target")
    # One row per range of a source: the words in its earlier ranges.
    earlier = Window.partitionBy("mark").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(targets, "mark").drop("words"))
    inside = (Window.partitionBy("mark", "range").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, ["mark", "range"])
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col("before") - F.col("within")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def first_words(text: Column | str, words: Column | str) -> Column:
    """The text up to the end of its first ``words`` words, white space as it is."""
    pieces = F.split(text, _WORD_END, F.col(words) + 1 if isinstance(words, str) else words + 1)
    rest = F.when(F.size(pieces) > words, F.length(F.element_at(pieces, -1))).otherwise(0)
    return F.substring(text, F.lit(1), F.length(text) - rest)


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The texts of a mixture: one row ``doc_id, source, pass, text`` each time one is taken.

    ``mixed`` comes from ``mix`` over the same ``docs``, whose ids must be unique. The last
    pass over a text may end early.
    """
    passes = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    turns = (mixed.where("taken > 0").select("doc_id", "size", "taken", F.explode(passes).alias("pass"))
             .withColumn("words", F.least(F.col("size"), F.col("taken") - F.col("pass") * F.col("size")).cast("int")))
    text = F.when(F.col("words") < F.col("size"), first_words("text", F.col("words"))).otherwise(F.col("text"))
    return docs.select("doc_id", "source", "text").join(turns, "doc_id").select("doc_id", "source", "pass", text.alias("text"))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources of ``docs``, sorted with null last, the ``weights`` in turn."""
    ranked = surrogate_key(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "rank")
    of_rank = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    return ranked.select("source", of_rank.alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, favouring some sources."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs, repeating_weights(docs), run_folder(spark, "mixture"))
