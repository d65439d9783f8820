"""Search for benchmark items inside the documents of a corpus.

A document is much longer than a test item, so the two sets of shingles are never
similar as wholes. What counts is containment: the share of the item's shingles that
the document holds. The search therefore samples the item, not the document: an item's
sketch is the smallest hashes among its shingles, and a document that contains the item
holds nearly all of them.

Items are partitioned by size, and each partition is searched by itself. A longer item has
smaller sketch hashes, so only document shingles up to the partition's own bound are looked
up there. A short item can lack few shingles, so a document must hit several of its sketch.
Items shorter than a shingle form partitions whose shingles are as long as the item.
Documents that hit a sketch often enough are compared with the item shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.expressions import bound
from airstar.llm.storage import run_folder, staged
from airstar.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH = 8
CONTAINMENT = 0.8


def words(text: Column) -> Column:
    """The lower-case runs of letters, digits and non-ASCII characters of a text."""
    return F.filter(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def shingle_hashes(found: Column, size: int) -> Column:
    """A hash of every run of ``size`` words; a shorter text is one run."""
    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return bound(found, runs)


def item_sketches(benchmark: DataFrame, threshold: float = CONTAINMENT, shingle: int = SHINGLE_WORDS,
                  sketch: int = SKETCH) -> DataFrame:
    """Per item: its shingles, their length, its sketch, the hits it needs and its partition.

    A document that holds ``threshold`` of the shingles lacks the rest at most, so it hits
    all of the sketch but for these.
    """
    found = words(F.col("text"))
    hashes = F.array_sort(F.array_distinct(shingle_hashes(found, shingle)))
    lacking = F.floor(F.size("shingles") * (1 - threshold) + 1e-9)
    return (benchmark.select(F.col("item_id").cast("long").alias("item_id"), hashes.alias("shingles"),
                             F.least(F.size(found), F.lit(shingle)).alias("width"))
            .where(F.size("shingles") > 0)
            .withColumn("sketch", F.slice("shingles", 1, sketch))
            .withColumn("hits", F.greatest(F.size("sketch") - lacking, F.lit(1)))
            .withColumn("partition", F.struct("width", F.floor(F.log2(F.size("shingles"))).cast("int").alias("size"))))


def contained_items(docs: DataFrame, benchmark: DataFrame, folder: str,
                    threshold: float = CONTAINMENT, shingle: int = SHINGLE_WORDS,
                    sketch: int = SKETCH) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document holds at least
    ``threshold`` of the item's distinct shingles, with that share as ``containment``.

    An item of fewer words than a shingle is found wherever its words stand in a row, so
    leave out items of a word or two that say nothing. Null and empty texts contain nothing
    and are contained in nothing, and so do rows without an id; an empty table gives no
    pairs. Documents that share an id count as one that holds the shingles of all; items
    that share one are searched one by one and give one row with the best share.
    The sketches are joined as a table, so the benchmark may grow. ``folder`` takes
    the sketches and the hits.
    """
    items = staged(item_sketches(benchmark.where("item_id is not null"), threshold, shingle, sketch)
                   .withColumn("item", F.xxhash64("item_id", "shingles")), f"{folder}/items")
    # One row for each length of a shingle and power of two of the size.
    partitions = items.groupBy("partition").agg(F.max(F.array_max("sketch")).alias("bound")).collect()
    widths = sorted({p.partition.width for p in partitions} | {shingle})
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), words(F.col("text")).alias("words"))
    hashed = texts.select("doc_id", *[
        F.array_distinct(shingle_hashes(F.col("words"), w)).alias(f"hashes{w}") for w in widths])

    def looked_up(part) -> Column:
        place = F.struct(F.lit(part.partition.width).alias("width"), F.lit(part.partition.size).alias("size"))
        return F.transform(F.filter(f"hashes{part.partition.width}", lambda h: h <= part.bound),
                           lambda h: F.struct(place.alias("partition"), h.alias("hash")))

    none = F.array().cast("array<struct<partition:struct<width:int,size:int>,hash:bigint>>")
    lookups = hashed.select("doc_id", F.explode(
        F.concat(none, *[looked_up(p) for p in partitions])).alias("at")).select("doc_id", "at.*")
    sketches = items.select("item", "hits", "partition", F.explode("sketch").alias("hash"))
    candidates = staged(lookups.join(sketches, ["partition", "hash"]).groupBy("doc_id", "item", "hits")
                        .agg(F.count_distinct("hash").alias("hit")).where("hit >= hits").select("doc_id", "item"),
                        f"{folder}/candidates")
    # The exact check reads only documents with enough hits, and of these only the item's shingles.
    pairs = candidates.join(items.select("item", "item_id", "shingles"), "item")
    sets = hashed.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", F.concat(*[f"hashes{w}" for w in widths]).alias("hashes"))
    shared = (pairs.join(sets, "doc_id")
              .select("doc_id", "item_id", "item", F.size("shingles").alias("n"),
                      F.explode(F.array_intersect("shingles", "hashes")).alias("hash"))
              .groupBy("doc_id", "item_id", "item", "n")
              .agg(F.count_distinct("hash").alias("held")))
    return (shared.withColumn("containment", F.col("held") / F.col("n"))
            .where(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that all documents contain."""
    return contained_items(read_table(spark, tables_dir, "documents"),
                           read_table(spark, tables_dir, "benchmark"),
                           run_folder(spark, "benchmark-leaks"))
