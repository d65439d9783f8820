import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airstar.plans import landed as L
from airstar.streaming import landed as S
from tests.oracle import assert_same, plan_text, rows_of_spark
from tests.test_landed import LINES


@pytest.mark.parametrize("job,sql", [
    (S.landed_stream_ingest, S.LANDED_STREAM_INGEST_SQL),
    (S.landed_stream_upsert, S.LANDED_STREAM_UPSERT_SQL),
    (S.landed_stream_period_totals, S.LANDED_STREAM_PERIOD_TOTALS_SQL),
    (S.landed_stream_quarantine, L.LANDED_QUARANTINE_REPORT_SQL),
], ids=["ingest", "upsert", "period_totals", "quarantine"])
def test_final_result_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
    # A second run finds nothing new and leaves the result as it was.
    assert_same(job(spark, sf001), sf001, sql)


def land(rows, folder, name):
    table = pa.table({
        "file_id": pa.array([r[0] for r in rows], pa.int64()),
        "dataset_id": pa.array([r[1] for r in rows], pa.string()),
        "fetched_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "line_no": pa.array([r[3] for r in rows], pa.int64()),
        "line": pa.array([r[4] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def shuffled_batches(rows, parts, seed):
    """The lines in random order, cut into ``parts`` arrivals; every header arrives last."""
    rng = random.Random(seed)
    data = [r for r in rows if r[3] != 0]
    rng.shuffle(data)
    heads = [r for r in rows if r[3] == 0]
    size = -(-len(data) // (parts - 1))
    return [data[i * size:(i + 1) * size] for i in range(parts - 1)] + [heads]


@pytest.fixture()
def landing(spark, scratch_dir):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    lines = [tuple(r) for r in L._lines(spark, tables).collect()] + [
        (100 + f, d, t, n, line) for f, d, t, n, line in LINES]
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    return lines, folder


def test_any_order_with_restart_equals_batch(spark, scratch_dir, landing):
    lines, folder = landing
    batches = shuffled_batches(lines, 4, seed=11)
    paths = {k: os.path.join(scratch_dir, k) for k in
             ("ingest", "ingest_ck", "snap", "snap_ck", "tot", "tot_ck", "quarantine")}

    def run():
        S.run_ingest(spark, folder, paths["ingest"], paths["ingest_ck"], buckets=3,
                     max_files_per_trigger=1)
        S.run_snapshot(spark, paths["ingest"], paths["snap"], paths["snap_ck"])
        S.run_totals(spark, paths["ingest"], paths["tot"], paths["tot_ck"])

    # Half the data lines land, the job runs and stops; the rest and the headers follow.
    for i, b in enumerate(batches[:2]):
        land(b, folder, f"part-{i}.parquet")
    run()
    assert spark.read.parquet(paths["ingest"]).count() == 0
    first_list = S.store_quarantine(spark, paths["ingest"], paths["ingest_ck"], paths["quarantine"]).count()
    for i, b in enumerate(batches[2:], start=2):
        land(b, folder, f"part-{i}.parquet")
    run()

    batch_lines = spark.createDataFrame(lines, L._lines(spark, os.path.join(
        os.environ["TEST_DATA_DIR"], "sf0.001")).schema)
    expected = L.parsed_observations(batch_lines)
    stored = spark.read.parquet(paths["ingest"])
    got = stored.filter(stored.outcome == L.PARSED).select(*L.OBSERVATION_COLUMNS)
    assert got.count() == got.select("file_id", "line_no").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(expected)
    quarantined = stored.filter(stored.outcome != L.PARSED).select(
        "file_id", "line_no", stored.outcome.alias("reason"), "line")
    # A line whose header never lands stays held, and is listed from there.
    everything = L.quarantined_lines(batch_lines)
    assert everything.filter("reason = 'no_header'").count() > 0
    assert rows_of_spark(quarantined) == rows_of_spark(everything.filter("reason != 'no_header'"))
    assert first_list == batch_lines.filter("line_no != 0 and line != ''").count() - len(
        [r for b in batches[2:] for r in b if r[3] != 0 and r[4] != ""])
    for _ in range(2):
        listed = S.store_quarantine(spark, paths["ingest"], paths["ingest_ck"], paths["quarantine"])
        assert rows_of_spark(listed) == rows_of_spark(everything)
    current = L.latest_values(expected)
    assert rows_of_spark(S.stored_buckets(spark, paths["snap"])) == rows_of_spark(current)
    assert rows_of_spark(S.stored_buckets(spark, paths["tot"])) == rows_of_spark(S.period_totals(current))


def test_late_older_fetch_never_overwrites(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    newer = [r for r in LINES if r[0] == 2]
    older = [r for r in LINES if r[0] == 1]
    paths = {k: os.path.join(scratch_dir, k) for k in ("i", "ic", "s", "sc")}
    for i, rows in enumerate([newer, older]):
        land(rows, folder, f"part-{i}.parquet")
        S.run_ingest(spark, folder, paths["i"], paths["ic"], buckets=2)
        S.run_snapshot(spark, paths["i"], paths["s"], paths["sc"])
    current = {r.AEROPUERTO_ESCALA_CODE: r.OBS_VALUE for r in S.stored_buckets(spark, paths["s"]).collect()}
    assert current["FR_B"] == 120 and current["FR_C"] == 9 and current["FR_I"] is None
    assert "FR_E" not in current


def values(spark, *rows):
    """Current values of made-up airports."""
    return spark.createDataFrame([("D", "B", stop, "S", "P", "M", value, None) for stop, value in rows],
                                 ", ".join(f"{c} string" for c in L.LANDED_KEY) + ", OBS_VALUE long, fetched_at timestamp")


def test_only_touched_buckets_are_rewritten(spark, scratch_dir):
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"

    def held():
        return {r.AEROPUERTO_ESCALA_CODE: r.OBS_VALUE for r in spark.read.parquet(table).collect()}

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.startswith("part-")}

    S.merge_changes(values(spark, *[(f"A{k}", k) for k in range(100)], (None, 7)), 0, table, checkpoint)
    before = files()
    S.merge_changes(values(spark, ("A3", None), ("new", 1)), 1, table, checkpoint)
    expected = {**{f"A{k}": k for k in range(100)}, None: 7, "A3": None, "new": 1}
    assert held() == expected
    assert len(before - files()) <= 2 and len(before & files()) > 20
    # A stop took a bucket away before the merged one was in place; the batch comes again.
    lost = spark.read.parquet(table).where("AEROPUERTO_ESCALA_CODE = 'A3'").first().bucket
    os.rename(f"{table}/bucket={lost}", f"{scratch_dir}/lost")
    assert "A3" not in held()
    S.merge_changes(values(spark, ("A3", None), ("new", 1)), 1, table, checkpoint)
    assert held() == expected
    assert S.merge_changes(values(spark, ("A3", 1)).limit(0), 2, table, checkpoint) is None


def test_a_header_is_split_once_for_a_line(spark):
    released = spark.range(1).selectExpr(
        "id AS file_id", "'D' AS dataset_id", "now() AS fetched_at", "id AS line_no", "uuid() AS line", "uuid() AS header")
    plan = plan_text(S.classify_released(released))
    assert "array_position(" in plan and "array_position(transform(" not in plan
