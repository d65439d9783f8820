"""Territory datasets as the statistics service publishes them, in CSV and in JSON.

Passengers, goods and mail, and operations come as three datasets, fetched again and
again. Their files name different columns, so each line is bound by its own file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions.periods import is_monthly_code
from airstar.plans import landed as L
from airstar.plans import vocabulary as V
from airstar.session import job_dir
from airstar.sources.json_documents import cells, parsed_documents
from airstar.sources.tables import read_table

DIMENSIONS = ("TERRITORIO", "AEROPUERTO_ESCALA", "MOVIMIENTO_AERONAVE", "SERVICIO_AEREO", "TIME_PERIOD", "MEDIDAS")
PASSENGER_DATASET = "AT000013"
# The dataset that publishes each measure.
DATASET_OF = {"Passengers": PASSENGER_DATASET, "Goods": "AT000014", "Mail": "AT000014", "Operations": "AT000015"}
SERIES_KEY = tuple(c for c in V.TERRITORY_OBSERVATION_KEY if c != V.MEASURE)


def landed_territories(lines: DataFrame, folder: str) -> DataFrame:
    """The parsed lines of territory files; those that cannot be parsed are stored beside them.

    ``folder`` holds both afterwards, by ``outcome``. A column that a file lacks is null.
    """
    rows = L.classify_lines(lines.select(*L.LINE_COLUMNS, "line"), V.TERRITORY_OBSERVATION_KEY)
    rows.where(~F.col("outcome").isin(L.HEADER, L.BLANK)).write.mode("overwrite").partitionBy("outcome").parquet(folder)
    return lines.sparkSession.read.schema(rows.schema).parquet(folder).where(F.col("outcome") == L.PARSED)


def _latest(condition: Column | None = None) -> Column:
    """The row of the latest fetch as a struct; null if no row meets ``condition``."""
    row = F.struct(*L.FETCH_ORDER, V.VALUE)
    return F.max(row if condition is None else F.when(condition, row))


def combined(observations: DataFrame) -> DataFrame:
    """One row per territory, stopover, movement, service and month, with the four measures.

    A measure is null where its dataset has no row or no value. The latest fetch counts,
    and one aggregation finds it for all measures.
    """
    published = {name: (F.col("dataset_id") == dataset) & (F.col(V.MEASURE) == V.MEASURE_COLUMNS[name])
                 for name, dataset in DATASET_OF.items()}
    known = published["Passengers"] | published["Goods"] | published["Mail"] | published["Operations"]
    return (observations.where(is_monthly_code(V.PERIOD) & known).groupBy(*SERIES_KEY)
            .agg(*[_latest(condition)[V.VALUE].alias(name) for name, condition in published.items()]))


def territory_datasets_combine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine the landed territory datasets into one row per observation."""
    folder = f"{job_dir(spark, tables_dir, 'territory_datasets')}/lines"
    return combined(landed_territories(read_table(spark, tables_dir, "landed_territory_lines"), folder))


def flattened(documents: DataFrame, folder: str) -> DataFrame:
    """All cells of the usable documents; ``folder`` gets ``file_id, reason`` of the others."""
    parsed = parsed_documents(documents, DIMENSIONS)
    parsed.where("reason is not null").select("file_id", "dataset_id", "reason").write.mode("overwrite").parquet(folder)
    return cells(parsed, DIMENSIONS, [c for c in documents.columns if c != "body"])


def dataset_json_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cell of every dataset that was fetched as JSON."""
    quarantine = f"{job_dir(spark, tables_dir, 'json_datasets')}/quarantine"
    return flattened(read_table(spark, tables_dir, "landed_json"), quarantine).drop("fetched_at")


def differences(json_cells: DataFrame, csv_rows: DataFrame) -> DataFrame:
    """Observations whose latest values differ between the two forms of a dataset.

    Only territories and periods that both forms hold are compared. Null differs from
    any number. Both sides meet in one aggregation, so neither needs to fit in memory.
    """
    key = list(V.TERRITORY_OBSERVATION_KEY)
    sides = (json_cells.withColumn("line_no", F.lit(0).cast("long")).select(*key, *L.FETCH_ORDER, V.VALUE, F.lit("json").alias("form"))
             .unionByName(csv_rows.select(*key, *L.FETCH_ORDER, V.VALUE, F.lit("csv").alias("form"))))
    is_json, is_csv = F.col("form") == "json", F.col("form") == "csv"
    both = (sides.groupBy(V.TERRITORY, V.PERIOD).agg(F.max(is_json).alias("json"), F.max(is_csv).alias("csv"))
            .where("json and csv").select(V.TERRITORY, V.PERIOD))
    values = sides.groupBy(*key).agg(_latest(is_json)[V.VALUE].alias("json_value"), _latest(is_csv)[V.VALUE].alias("csv_value"))
    return values.where(~F.col("json_value").eqNullSafe(F.col("csv_value"))).join(both, [V.TERRITORY, V.PERIOD], "left_semi").select(
        *key, "json_value", "csv_value")


def territory_json_csv_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the JSON and the CSV form of the territory passenger dataset agree?"""
    documents = read_table(spark, tables_dir, "landed_json")
    passengers = F.col("dataset_id") == PASSENGER_DATASET
    lines = read_table(spark, tables_dir, "landed_territory_lines").where(passengers)
    root = job_dir(spark, tables_dir, "territory_forms")
    return differences(flattened(documents.where(passengers), f"{root}/documents"),
                       landed_territories(lines, f"{root}/lines"))
