"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept and returns a DataFrame,
which is written as Parquet before the next one starts. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm import credentials, decontamination, language_id, near_dedup, packing
from airstar.llm.storage import run_folder, staged
from airstar.llm.tokens import tokenizer_path
from airstar.sources.tables import read_table

# Share of a text's positions that its language must have. Of 2,499 held-out documents in
# four languages one scored less, a short text that is mostly a key.
LEAST_SCORE = 0.4
SHINGLE_WORDS = 5  # four would also drop documents that only resemble each other

ROW = "_row"  # number of a row within a stage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a language; fill in the language where the source gave none.

    If no document has a language to learn from, every text with a letter stays.
    """
    model = language_id.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The operator's own columns must not replace any of the documents'.
    names = [f"_held_{c}" if c in ("lang_pred", "score") else c for c in docs.columns]
    found = language_id.identify(docs.toDF(*names), model).where(
        (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(names).toDF(*docs.columns)


def numbered(docs: DataFrame, folder: str) -> DataFrame:
    """Number the rows, as ids may be null or repeated; stored, so every step sees the same numbers."""
    return staged(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{folder}/rows")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates, whatever their ids are."""
    folder = run_folder(spark, "near-duplicates")
    rows = numbered(docs, folder)
    grouped = near_dedup.near_duplicates(
        rows.select(F.col(ROW).alias("doc_id"), "text"), folder, shingle=SHINGLE_WORDS)
    copies = grouped.where("not kept").select(F.col("doc_id").alias(ROW))
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text contains an item of the benchmark, whatever their ids are."""
    folder = run_folder(spark, "benchmark-leaks")
    rows = numbered(docs, folder)
    leaks = decontamination.contained_items(
        rows.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"), folder)
    return rows.join(leaks.select(F.col("doc_id").alias(ROW)).distinct(), ROW, "left_anti").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out the secrets in the texts; every document stays."""
    return credentials.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens, one row per piece."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
