"""Landed CSV lines: parse fetched files into observations, quarantine, audit, merge.

Each fetch of a dataset lands as one row per line of the file: ``file_id``,
``line_no`` (0 for the header), the line text, the dataset and the fetch time. Column
order varies between files, so fields are bound by the names of their file's header.

The header of each file is parsed once into the positions of the wanted columns,
and the data lines are joined to that small table on ``file_id``. The join is left
to the optimizer: adaptive execution broadcasts the header side when its measured
size is under the broadcast threshold, and otherwise shuffles both sides, splitting
a file that holds a large share of the lines across tasks. Every line is split with
JVM regular expressions (see ``airstar.functions.csvline``); no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.functions.csvline import BYTE_ORDER_MARK, csv_fields, without_bom
from airstar.plans import vocabulary as V
from airstar.session import job_dir
from airstar.sources.tables import read_table

# The fourteen text columns of a landed airport dataset, in output order, named as
# the header names them with '#' read as '_'.
TEXT_COLUMNS = (
    "AEROPUERTO_BASE_es", "AEROPUERTO_BASE_CODE", "AEROPUERTO_ESCALA_es", "AEROPUERTO_ESCALA_CODE",
    "MOVIMIENTO_AERONAVE_es", "MOVIMIENTO_AERONAVE_CODE", "SERVICIO_AEREO_es", "SERVICIO_AEREO_CODE",
    "TIME_PERIOD_es", "TIME_PERIOD_CODE", "MEDIDAS_es", "MEDIDAS_CODE",
    "ESTADO_OBSERVACION_es", "CONFIDENCIALIDAD_OBSERVACION_es",
)
BOUND_COLUMNS = TEXT_COLUMNS + (V.VALUE,)
LINE_COLUMNS = ("file_id", "dataset_id", "fetched_at", "line_no")
OBSERVATION_COLUMNS = LINE_COLUMNS + TEXT_COLUMNS + (V.VALUE,)

# An observation of a landed dataset: the dataset and the cube's observation key.
LANDED_KEY = ("dataset_id", V.BASE, V.STOPOVER, V.SERVICE, V.PERIOD, V.MEASURE)
# Order of the rows of one key: later fetch, then larger file, then later line.
FETCH_ORDER = ("fetched_at", "file_id", "line_no")

# Outcomes of a line. Quarantine reasons are the last three.
HEADER, BLANK, PARSED = "header", "blank", "parsed"
FIELD_COUNT, BAD_VALUE, NO_HEADER = "field_count", "bad_value", "no_header"

# \z is the very end; $ would also match before a closing carriage return.
_INTEGER_OR_EMPTY = r"^(-?[0-9]+)?\z"


def with_header_layout(rows: DataFrame, header: str, text_columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Replace the column ``header`` by what it says: ``bom``, the field count ``columns`` and ``positions``.

    ``positions`` holds the 1-based position of every text column, and of the value,
    among the header's fields, 0 where the header lacks it. All three are null without a header.
    The header is split in a step of its own: within one, it would be split for every position.
    """
    others = [c for c in rows.columns if c != header]
    names = F.transform(csv_fields(without_bom(header)), lambda n: F.regexp_replace(n, "#", "_"))
    split = rows.select(*others, F.col(header).startswith(BYTE_ORDER_MARK).alias("bom"), names.alias("_names"))
    known = F.col("_names").isNotNull()
    return split.select(
        *others, "bom", F.when(known, F.size("_names")).alias("columns"),
        F.when(known, F.array(*[F.array_position("_names", c).cast("int")
                                for c in (*text_columns, V.VALUE)])).alias("positions"))


def headers(lines: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """One row per file with the layout of its header line (``line_no`` 0)."""
    return with_header_layout(lines.filter(F.col("line_no") == 0).select("file_id", "line"), "line", text_columns)


def _bound(fields: Column, positions: Column, i: int) -> Column:
    pos = positions[i]
    return F.when(pos > 0, F.try_element_at(fields, pos))


def bind_fields(rows: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Classify lines that carry their file's header layout, binding fields by name.

    ``rows`` holds the line columns, ``line`` and the columns of ``with_header_layout``.
    ``outcome`` is ``header``, ``blank``, ``parsed`` or a quarantine reason:
    ``no_header`` (its file has no header line), ``field_count`` (more or fewer
    fields than the header) or ``bad_value`` (``OBS_VALUE`` neither empty nor an
    optionally signed integer that fits 64 bits). Text columns keep the field exactly as read.
    """
    data = rows.select(*LINE_COLUMNS, "line", "bom", "columns", "positions",
                       csv_fields("line").alias("_fields"))
    raw = {c: _bound(F.col("_fields"), F.col("positions"), i) for i, c in enumerate((*text_columns, V.VALUE))}
    value = F.coalesce(raw[V.VALUE], F.lit(""))
    outcome = (F.when(F.col("line_no") == 0, F.lit(HEADER))
               .when(F.col("line") == "", F.lit(BLANK))
               .when(F.col("columns").isNull(), F.lit(NO_HEADER))
               .when(F.size("_fields") != F.col("columns"), F.lit(FIELD_COUNT))
               .when(~value.rlike(_INTEGER_OR_EMPTY) | ((value != "") & value.try_cast("bigint").isNull()),
                     F.lit(BAD_VALUE))
               .otherwise(F.lit(PARSED)))
    return data.select(
        *LINE_COLUMNS, "line", "bom", "columns", outcome.alias("outcome"),
        *[raw[c].alias(c) for c in text_columns],
        raw[V.VALUE].try_cast("bigint").alias(V.VALUE))


def classify_lines(lines: DataFrame, text_columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Every landed line with its outcome and, for data lines, its bound fields."""
    return bind_fields(lines.join(headers(lines, text_columns), "file_id", "left"), text_columns)


def parsed_observations(lines: DataFrame) -> DataFrame:
    """The typed observations of every parsable data line, all fetches kept."""
    return classify_lines(lines).filter(F.col("outcome") == PARSED).select(*OBSERVATION_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot be parsed, with the reason and the text unchanged."""
    return (classify_lines(lines)
            .filter(F.col("outcome").isin(FIELD_COUNT, BAD_VALUE, NO_HEADER))
            .select("file_id", "line_no", F.col("outcome").alias("reason"), "line"))


def fetch_audit(lines: DataFrame) -> DataFrame:
    """One row per fetched file: line counts by outcome, byte-order mark and header width."""
    c = classify_lines(lines)

    def count_of(*outcomes: str) -> Column:
        return F.count(F.when(F.col("outcome").isin(*outcomes), 1))

    return (c.groupBy("file_id")
            .agg(F.max("dataset_id").alias("dataset_id"), F.max("fetched_at").alias("fetched_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("line") == "", 1)).alias("blank"),
                 count_of(PARSED).alias("parsed"),
                 count_of(FIELD_COUNT, BAD_VALUE, NO_HEADER).alias("quarantined"),
                 F.max("bom").alias("bom"), F.max("columns").alias("columns")))


def latest_values(observations: DataFrame) -> DataFrame:
    """One row per landed key with the value and fetch time of its latest row.

    Latest means the largest (fetched_at, file_id, line_no). ``max`` over a struct
    combines map-side, so only one row per key and map task is shuffled, and the
    result does not depend on the order in which fetches were applied.
    """
    latest = F.max(F.struct(*[F.col(c) for c in FETCH_ORDER], F.col(V.VALUE)))
    return (observations.groupBy(*LANDED_KEY).agg(latest.alias("_w"))
            .select(*LANDED_KEY, F.col("_w")[V.VALUE].alias(V.VALUE),
                    F.col("_w.fetched_at").alias("fetched_at")))


def value_revisions(observations: DataFrame) -> DataFrame:
    """Pairs of consecutive rows of a key whose values differ; null differs from any number."""
    w = Window.partitionBy(*LANDED_KEY).orderBy(*FETCH_ORDER)
    paired = observations.select(
        *LANDED_KEY,
        F.lag(V.VALUE).over(w).alias("old_value"), F.col(V.VALUE).alias("new_value"),
        F.lag("fetched_at").over(w).alias("old_fetched_at"), F.col("fetched_at").alias("new_fetched_at"),
        F.lag("line_no").over(w).alias("_prev_line"))
    return (paired.filter(F.col("_prev_line").isNotNull()
                          & ~F.col("old_value").eqNullSafe(F.col("new_value")))
            .drop("_prev_line"))


def both_directions(observations: DataFrame) -> DataFrame:
    """Latest arrivals and departures side by side, with arrivals minus departures.

    One row per base, stopover, service, period and measure. A side that never landed is
    null, and so is the difference then. Both sides come from one aggregation.
    """
    row = F.struct(*FETCH_ORDER, V.VALUE)
    sides = [F.max(F.when(F.col(V.MOVEMENT) == code, row))[V.VALUE].alias(name)
             for name, code in V.MOVEMENT_PARTS.items()]
    return (observations.filter(F.col(V.MOVEMENT).isin(*V.MOVEMENT_PARTS.values()))
            .groupBy(*V.AIRPORT_OBSERVATION_KEY).agg(*sides)
            .withColumn("difference", F.col("arrivals") - F.col("departures")))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines").select(*LINE_COLUMNS, "line")


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` over whatever ``path`` held and read it back.

    The content is fully determined by the input lines, so a rerun, or a rerun after
    a stop half-way, leaves the same table: nothing is added twice.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def landed_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landed line into typed observations; store them and the quarantine.

    One pass classifies the lines and writes them partitioned by outcome, so the
    observations and the quarantine come from a single scan and a single join.
    """
    root = job_dir(spark, tables_dir, "landed")
    classified = classify_lines(_lines(spark, tables_dir)).filter(
        ~F.col("outcome").isin(HEADER, BLANK))
    (classified.write.mode("overwrite").partitionBy("outcome")
     .parquet(f"{root}/classified_lines"))
    stored = spark.read.parquet(f"{root}/classified_lines")
    return stored.filter(F.col("outcome") == PARSED).select(*OBSERVATION_COLUMNS)


def landed_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined_lines(_lines(spark, tables_dir))


def landed_fetch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_audit(_lines(spark, tables_dir))


def landed_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table: for each landed key, the value of its latest fetch; stored."""
    merged = latest_values(parsed_observations(_lines(spark, tables_dir)))
    return _stored(merged, job_dir(spark, tables_dir, "landed_snapshot"))


def landed_value_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_revisions(parsed_observations(_lines(spark, tables_dir)))


def landed_arrivals_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do as many passengers, goods and flights leave on a route as arrive?"""
    return both_directions(parsed_observations(_lines(spark, tables_dir)))


# SQL stating the same results over the landed_lines view, for DuckDB. Commas outside
# quotes are found by counting the quotes before each character (an even count means
# outside), replaced by a separator, and the line is split on it.
_SEP = "chr(1)"
_SPLIT_SQL = (
    "list_transform(string_split(array_to_string(list_transform(generate_series(1, length({t})), "
    "lambda i: CASE WHEN substr({t}, i, 1) = ',' AND (i - length(replace(substr({t}, 1, i), '\"', ''))) % 2 = 0 "
    f"THEN {_SEP} ELSE substr({{t}}, i, 1) END), ''), {_SEP}), "
    "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
    "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END)")

_CLASSIFIED_SQL = f"""
WITH h AS (
  SELECT file_id, starts_with(line, chr(65279)) AS bom,
         list_transform({_SPLIT_SQL.format(t="(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END)")},
                        lambda n: replace(n, '#', '_')) AS names
  FROM landed_lines WHERE line_no = 0),
d AS (
  SELECT l.file_id, l.dataset_id, l.fetched_at, l.line_no, l.line, h.bom, len(h.names) AS columns,
         h.names, {_SPLIT_SQL.format(t="l.line")} AS fields
  FROM landed_lines l LEFT JOIN h USING (file_id)),
b AS (
  SELECT *, {", ".join(f"fields[list_position(names, '{c}')] AS {c}" for c in BOUND_COLUMNS)}
  FROM d)
SELECT *, CASE WHEN line_no = 0 THEN 'header' WHEN line = '' THEN 'blank'
               WHEN columns IS NULL THEN 'no_header'
               WHEN len(fields) <> columns THEN 'field_count'
               WHEN NOT regexp_full_match(coalesce(OBS_VALUE, ''), '(-?[0-9]+)?') THEN 'bad_value'
               ELSE 'parsed' END AS outcome
FROM b
"""

_PARSED_SQL = f"""
SELECT {", ".join(LINE_COLUMNS)}, {", ".join(TEXT_COLUMNS)}, TRY_CAST(OBS_VALUE AS BIGINT) AS OBS_VALUE
FROM ({_CLASSIFIED_SQL}) c WHERE outcome = 'parsed'
"""

LANDED_CSV_INGEST_SQL = _PARSED_SQL

LANDED_QUARANTINE_REPORT_SQL = f"""
SELECT file_id, line_no, outcome AS reason, line
FROM ({_CLASSIFIED_SQL}) c WHERE outcome IN ('field_count', 'bad_value', 'no_header')
"""

LANDED_FETCH_AUDIT_SQL = f"""
SELECT file_id, max(dataset_id) AS dataset_id, max(fetched_at) AS fetched_at,
       count(*) AS lines, count(*) FILTER (WHERE line = '') AS blank,
       count(*) FILTER (WHERE outcome = 'parsed') AS parsed,
       count(*) FILTER (WHERE outcome IN ('field_count', 'bad_value', 'no_header')) AS quarantined,
       bool_or(bom) AS bom, CAST(max(columns) AS INTEGER) AS columns
FROM ({_CLASSIFIED_SQL}) c GROUP BY file_id
"""

_KEY_SQL = ", ".join(LANDED_KEY)

LANDED_SNAPSHOT_UPSERT_SQL = f"""
SELECT {_KEY_SQL}, OBS_VALUE, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY_SQL}
                               ORDER BY fetched_at DESC, file_id DESC, line_no DESC) AS rn
  FROM ({_PARSED_SQL}) p) WHERE rn = 1
"""

LANDED_VALUE_REVISIONS_SQL = f"""
SELECT {_KEY_SQL}, old_value, new_value, old_fetched_at, new_fetched_at FROM (
  SELECT {_KEY_SQL},
         lag(OBS_VALUE) OVER w AS old_value, OBS_VALUE AS new_value,
         lag(fetched_at) OVER w AS old_fetched_at, fetched_at AS new_fetched_at,
         row_number() OVER w AS rn
  FROM ({_PARSED_SQL}) p
  WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY fetched_at, file_id, line_no))
WHERE rn > 1 AND old_value IS DISTINCT FROM new_value
"""

LANDED_ARRIVALS_DEPARTURES_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(V.AIRPORT_OBSERVATION_KEY)}, MOVIMIENTO_AERONAVE_CODE
                                 ORDER BY fetched_at DESC, file_id DESC, line_no DESC) AS rn
    FROM ({_PARSED_SQL}) p WHERE MOVIMIENTO_AERONAVE_CODE IN ('LLEGADA', 'SALIDA')) WHERE rn = 1)
SELECT {", ".join(V.AIRPORT_OBSERVATION_KEY)},
       max(OBS_VALUE) FILTER (WHERE MOVIMIENTO_AERONAVE_CODE = 'LLEGADA') AS arrivals,
       max(OBS_VALUE) FILTER (WHERE MOVIMIENTO_AERONAVE_CODE = 'SALIDA') AS departures,
       arrivals - departures AS difference
FROM latest GROUP BY ALL
"""
