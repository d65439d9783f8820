"""Landed CSV lines as a stream: parse on arrival, keep the current values, keep totals.

Three streaming queries, each with its own checkpoint, layered on stored tables:

``ingest``
    reads landed lines from a landing location in any order. A data line can only be
    bound once its file's header is known, so a stateful processor keyed by file
    holds data lines in the state store until the header arrives and then releases
    them; afterwards lines pass straight through and only the header stays in
    state. Released lines are parsed in the JVM by the batch parser and appended,
    parsed and quarantined alike, to a file sink, whose commit log makes the output
    exactly-once across restarts.

    A file may hold a large share of all lines. The processor's key is therefore
    (file, bucket), with data lines spread over ``buckets`` buckets by line number
    and the header copied to every bucket, so one file's lines are handled by up to
    ``buckets`` tasks.

``snapshot``
    reads the ingest output as a stream and keeps, in a streaming aggregation, the
    latest row of every observation key (the largest fetched_at, file_id, line_no).
    ``max`` is order-independent, so a late fetch never overwrites a newer one and a
    replayed batch changes nothing. The current table is stored in buckets of keys. A
    trigger hands on only the keys that changed, and rewrites only their buckets.

``totals``
    does the same for commercial passenger rows, in buckets by dataset, base airport and
    period. The totals of a rewritten bucket follow from its values, so a revised value
    replaces the older one instead of adding to it.

Each job function runs its query until everything available is processed
(``availableNow``) and returns the stored table. Run it again when new lines land:
the checkpoint makes it pick up only what is new.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from airstar.plans import landed as L
from airstar.plans import vocabulary as V
from airstar.session import job_dir
from airstar.sources.store import is_complete, replace_partitions, stored_table

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LANDED_SCHEMA = "file_id bigint, dataset_id string, fetched_at timestamp, line_no bigint, line string"
_PENDING_SCHEMA = "dataset_id string, fetched_at timestamp, line_no bigint, line string"
_RELEASED_SCHEMA = LANDED_SCHEMA + ", header string"
CLASSIFIED_COLUMNS = L.OBSERVATION_COLUMNS + ("outcome", "line")
DEFAULT_BUCKETS = 16
_RELEASE_CHUNK = 10_000


class HeaderGate(StatefulProcessor):
    """Holds the data lines of a (file, bucket) until the file's header has arrived.

    Input rows are landed lines; output rows are data lines with their header text.
    Header lines are consumed, and blank lines are expected to be dropped upstream.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._header = handle.getValueState("header", "header string")
        self._pending = handle.getListState("pending", _PENDING_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        file_id = key[0]
        header = self._header.get()[0] if self._header.exists() else None
        for chunk in rows:
            heads = chunk[chunk["line_no"] == 0]
            if header is None and len(heads):
                header = heads["line"].iloc[0]
                self._header.update((header,))
            data = chunk[chunk["line_no"] != 0]
            if not len(data):
                continue
            if header is None:
                self._pending.appendList(list(
                    data[["dataset_id", "fetched_at", "line_no", "line"]]
                    .itertuples(index=False, name=None)))
            else:
                yield _released(file_id, data, header)
        if header is not None and self._pending.exists():
            held = []
            for item in self._pending.get():
                held.append(item)
                if len(held) >= _RELEASE_CHUNK:
                    yield _released(file_id, _pending_frame(held), header)
                    held = []
            if held:
                yield _released(file_id, _pending_frame(held), header)
            self._pending.clear()

    def close(self) -> None:
        pass


def _pending_frame(items: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(items, columns=["dataset_id", "fetched_at", "line_no", "line"])


def _released(file_id: int, data: pd.DataFrame, header: str) -> pd.DataFrame:
    return pd.DataFrame({
        "file_id": file_id,
        "dataset_id": data["dataset_id"].to_numpy(),
        "fetched_at": data["fetched_at"].to_numpy(),
        "line_no": data["line_no"].to_numpy(),
        "line": data["line"].to_numpy(),
        "header": header,
    })


def gated_lines(lines: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Data lines of a landed stream, each released with its header once that is known."""
    keyed = (lines.filter(F.col("line") != "")
             .withColumn("bucket", F.when(F.col("line_no") == 0,
                                          F.sequence(F.lit(0), F.lit(buckets - 1)))
                         .otherwise(F.array(F.pmod(F.col("line_no"), F.lit(buckets)))))
             .withColumn("bucket", F.explode("bucket")))
    return (keyed.groupBy("file_id", "bucket")
            .transformWithStateInPandas(HeaderGate(), _RELEASED_SCHEMA, "Append", "None"))


def classify_released(released: DataFrame) -> DataFrame:
    """Parse released lines with the batch parser; keep what the ingest table stores."""
    return L.bind_fields(L.with_header_layout(released, "header")).select(*CLASSIFIED_COLUMNS)


def _paths(spark: SparkSession, tables_dir: str) -> dict[str, str]:
    root = job_dir(spark, tables_dir, "landed_stream")
    return {name: f"{root}/{name}" for name in
            ("ingest", "ingest_checkpoint", "snapshot", "snapshot_checkpoint",
             "totals", "totals_checkpoint", "quarantine")}


def landing_source(tables_dir: str) -> str:
    """The landed lines of an input folder as a stream source path.

    The table is one Parquet file; a file source needs a folder or a pattern, and
    ``[t]`` makes the path a pattern that matches exactly that file.
    """
    return f"{tables_dir.rstrip('/')}/landed_lines.parque[t]"


def run_ingest(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
               buckets: int = DEFAULT_BUCKETS, max_files_per_trigger: int | None = None) -> None:
    """Parse everything available under ``source`` into ``out_dir``; stop when done."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = classify_released(gated_lines(reader.parquet(source), buckets))
    query = (parsed.writeStream.format("parquet").outputMode("append")
             .option("path", out_dir).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = spark.read.parquet(out_dir).schema
    return spark.readStream.schema(schema).parquet(out_dir).filter(F.col("outcome") == L.PARSED)


def _latest_state(observations: DataFrame) -> DataFrame:
    latest = F.max(F.struct(*[F.col(c) for c in L.FETCH_ORDER], F.col(V.VALUE)))
    return observations.groupBy(*L.LANDED_KEY).agg(latest.alias("_w"))


def _current(state: DataFrame) -> DataFrame:
    return state.select(*L.LANDED_KEY, F.col("_w")[V.VALUE].alias(V.VALUE),
                        F.col("_w.fetched_at").alias("fetched_at"))


def period_totals(current: DataFrame, *also_by: str) -> DataFrame:
    """Commercial passengers and stopover rows per dataset, base airport and period."""
    return (current.filter((F.col(V.SERVICE) == V.SERVICE_TOTAL) & (F.col(V.MEASURE) == V.PASSENGERS))
            .groupBy(*_TOTAL_KEY, *also_by)
            .agg(F.sum(F.coalesce(F.col(V.VALUE), F.lit(0))).cast("bigint").alias("passengers"),
                 F.count(F.lit(1)).alias("stopovers")))


KEY_BUCKETS = 64
_TOTAL_KEY = ("dataset_id", V.BASE, V.PERIOD)


def merge_changes(changes: DataFrame, batch_id: int, table: str, checkpoint: str,
                  bucket_by: Sequence[str] = L.LANDED_KEY) -> DataFrame | None:
    """Put changed current values into the stored ``table``; return all rows of the buckets touched.

    The merged buckets are first written beside the checkpoint and then put in place. A
    batch that is repeated after a stop half-way finds them there complete, so it never
    builds on a bucket that was already taken away. Two such places serve in turn.
    """
    spark = changes.sparkSession
    changes = changes.withColumn("bucket", F.pmod(F.xxhash64(*bucket_by), F.lit(KEY_BUCKETS)).cast("int")).persist()
    touched = [r.bucket for r in changes.select("bucket").distinct().collect()]
    if not touched:
        return None
    place = f"{checkpoint}/merged-{batch_id % 2}"
    if not is_complete(spark, place) or spark.read.parquet(place).where(F.col("batch") == batch_id).isEmpty():
        rows = changes.withColumn("new", F.lit(True))
        stored = stored_table(spark, table)
        if stored is not None:
            rows = rows.unionByName(stored.where(F.col("bucket").isin(touched)).withColumn("new", F.lit(False)))
        row = F.max(F.struct("new", V.VALUE, "fetched_at"))
        merged = rows.groupBy(*L.LANDED_KEY, "bucket").agg(row.alias("row")).select(
            *L.LANDED_KEY, f"row.{V.VALUE}", "row.fetched_at", "bucket", F.lit(batch_id).alias("batch"))
        merged.write.mode("overwrite").parquet(place)
    changes.unpersist()
    merged = spark.read.parquet(place).drop("batch")
    replace_partitions(merged, table, ("bucket",))
    return merged


def stored_buckets(spark: SparkSession, table: str) -> DataFrame:
    """A table that is stored in buckets, without the bucket's number."""
    return spark.read.parquet(table).drop("bucket")


def run_snapshot(spark: SparkSession, ingest_dir: str, out_dir: str, checkpoint: str) -> None:
    """Bring the stored current values up to date with what the ingest has added."""
    def write(changes: DataFrame, batch_id: int) -> None:
        merge_changes(_current(changes), batch_id, out_dir, checkpoint)

    query = (_latest_state(_ingested(spark, ingest_dir)).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_totals(spark: SparkSession, ingest_dir: str, out_dir: str, checkpoint: str) -> None:
    """Bring the stored totals up to date; their values are kept beside them."""
    rows = _ingested(spark, ingest_dir).filter(
        (F.col(V.SERVICE) == V.SERVICE_TOTAL) & (F.col(V.MEASURE) == V.PASSENGERS))

    def write(changes: DataFrame, batch_id: int) -> None:
        merged = merge_changes(_current(changes), batch_id, f"{out_dir}_values", checkpoint, _TOTAL_KEY)
        if merged is not None:
            replace_partitions(period_totals(merged, "bucket"), out_dir, ("bucket",))

    query = (_latest_state(rows).writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def landed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed observations of the landed lines, produced by the streaming ingest."""
    p = _paths(spark, tables_dir)
    run_ingest(spark, landing_source(tables_dir), p["ingest"], p["ingest_checkpoint"])
    stored = spark.read.parquet(p["ingest"])
    return stored.filter(F.col("outcome") == L.PARSED).select(*L.OBSERVATION_COLUMNS)


def held_lines(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The data lines that the ingest still holds, as their file's header never came.

    They are read from the state store of the last batch; nothing is taken out of it, so a
    header that arrives later still releases them.
    """
    state = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "pending").load()
    return state.select(F.col("key.file_id").alias("file_id"), "list_element.line_no", "list_element.line")


def landed_stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines that the streaming ingest could not parse, each once, with the reason.

    Lines without a header are those that are still held after the run. The result is
    stored beside the parsed rows.
    """
    p = _paths(spark, tables_dir)
    run_ingest(spark, landing_source(tables_dir), p["ingest"], p["ingest_checkpoint"])
    return store_quarantine(spark, p["ingest"], p["ingest_checkpoint"], p["quarantine"])


def store_quarantine(spark: SparkSession, ingest_dir: str, checkpoint: str, out_dir: str) -> DataFrame:
    """Write all unparsable lines of an ingest as it stands to ``out_dir``, replacing the last list."""
    unparsed = spark.read.parquet(ingest_dir).filter(F.col("outcome") != L.PARSED).select(
        "file_id", "line_no", F.col("outcome").alias("reason"), "line")
    held = held_lines(spark, checkpoint).select("file_id", "line_no", F.lit(L.NO_HEADER).alias("reason"), "line")
    unparsed.unionByName(held).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def landed_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current value of every landed observation, kept up to date by the stream."""
    p = _paths(spark, tables_dir)
    run_ingest(spark, landing_source(tables_dir), p["ingest"], p["ingest_checkpoint"])
    run_snapshot(spark, p["ingest"], p["snapshot"], p["snapshot_checkpoint"])
    return stored_buckets(spark, p["snapshot"])


def landed_stream_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commercial passenger totals over the current landed values, kept by the stream."""
    p = _paths(spark, tables_dir)
    run_ingest(spark, landing_source(tables_dir), p["ingest"], p["ingest_checkpoint"])
    run_totals(spark, p["ingest"], p["totals"], p["totals_checkpoint"])
    return stored_buckets(spark, p["totals"])


# SQL stating the final results over the landed_lines view, for DuckDB: once every
# line has arrived, the stream equals the batch jobs.
LANDED_STREAM_INGEST_SQL = L.LANDED_CSV_INGEST_SQL
LANDED_STREAM_UPSERT_SQL = L.LANDED_SNAPSHOT_UPSERT_SQL
LANDED_STREAM_PERIOD_TOTALS_SQL = f"""
SELECT dataset_id, AEROPUERTO_BASE_CODE, TIME_PERIOD_CODE,
       CAST(sum(coalesce(OBS_VALUE, 0)) AS BIGINT) AS passengers, count(*) AS stopovers
FROM ({L.LANDED_SNAPSHOT_UPSERT_SQL}) s
WHERE SERVICIO_AEREO_CODE = 'COMERCIAL' AND MEDIDAS_CODE = 'PASAJEROS'
GROUP BY ALL
"""
