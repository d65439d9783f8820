"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. Sorted by their
fractional rank, from 0 to 1 within the source, the rows of all sources interleave in
proportion to the sources' sizes, so every cut of the sorted rows matches the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.operators.keys import surrogate_key
from airstar.sources.tables import read_table

SHARDS = 40


def interleave(rows: DataFrame, stratum: str, key: str, shards: int = SHARDS,
               seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot`` (the place in the shard, from 0) to every row.

    Shards differ by at most one row. A null stratum is a stratum of its own; rows
    that share a key, or have none, are placed one by one. An empty table stays empty.
    Ranks come from range-sorted partitions and their sizes, so a source that holds
    most rows is still ranked by many tasks.
    """
    held = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                       F.col(f"`{stratum}`").alias("stratum"),
                       F.xxhash64(F.lit(seed), F.col(f"`{key}`")).alias("shuffled"))
    ranked = surrogate_key(held, ["stratum", "shuffled", "row"], "rank")
    sizes = ranked.groupBy(F.col("stratum").alias("of")).agg(
        F.count(F.lit(1)).alias("size"), F.min("rank").alias("first"))
    share = (F.col("rank") - F.col("first") + F.lit(0.5)) / F.col("size")
    spread = (ranked.join(sizes, F.col("stratum").eqNullSafe(F.col("of")))
              .select("row", "stratum", "rank", share.alias("share")))
    placed = surrogate_key(spread, ["share", "stratum", "rank"], "place")
    total = placed.count()
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    return (placed.withColumn("shard", shard)
            .select("row.*", F.col("shard").cast("int").alias("shard"),
                    F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}").alias("slot")))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards with the same mixture of sources.

    ``size`` is the text in bytes plus 16 for its entry in an index; a null text
    has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(rows, "source", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")
