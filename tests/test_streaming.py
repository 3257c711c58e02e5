"""Test streaming jobs with shuffled micro-batches, checkpoint restarts and a replayed batch."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ledgerlake.plans.triggers import TriggerLog
from ledgerlake.plans.workflow import Lake, clean_and_export
from ledgerlake.queries import streams
from ledgerlake.queries.tables import SCHEMAS, TableFolder
from ledgerlake.streaming import micro_batches
from ledgerlake.streaming.orders import CleanOrderStream, LatestOrderValues
from ledgerlake.streaming.requests import (
    HourlyIngestHealth,
    OpenBatches,
    process_completed_batches,
)
from ledgerlake.streaming.staging import StagedFiles
from tests.support import (
    RUN_TIME,
    SimulatedCrash,
    to_multiset,
    connect_duckdb,
    get_store_path,
    read_parquet_rows,
)

NUM_BATCHES = 3


@pytest.fixture
def feed(spark, awkward_dir, tmp_path, monkeypatch, configure):
    configure("spark.sql.shuffle.partitions", 2)
    original_start = micro_batches.start

    def start_with_crash_after_write(stream, write_batch, *args):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise SimulatedCrash("stopped before the batch was marked as done")

        return original_start(stream, write_and_crash, *args)

    def run_stream(table_name: str, start_query) -> None:
        table = pq.read_table(awkward_dir / f"{table_name}.parquet")
        shuffled_indices = random.Random(8).sample(
            range(table.num_rows), table.num_rows
        )
        input_dir = tmp_path / "arrivals"
        checkpoint = str(tmp_path / "checkpoint")
        input_dir.mkdir()
        stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(str(input_dir))
        for batch_index in range(NUM_BATCHES):
            pq.write_table(
                table.take(shuffled_indices[batch_index::NUM_BATCHES]),
                input_dir / f"{batch_index}.parquet",
            )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="stopped"
                ):
                    patch.setattr(micro_batches, "start", start_with_crash_after_write)
                    start_query(stream, checkpoint).awaitTermination()
            start_query(stream, checkpoint).awaitTermination()

    return run_stream


@pytest.fixture
def assert_equals_sql(awkward_dir):
    def check(actual_df, sql: str) -> None:
        expected = connect_duckdb(awkward_dir).sql(sql).to_arrow_table()
        assert expected.num_rows
        assert to_multiset(actual_df.select(*expected.column_names)) == to_multiset(
            expected
        )

    return check


def test_valid_orders_are_appended_exactly_once(
    feed, assert_equals_sql, store, awkward_dir
):
    job = CleanOrderStream(store, clock=lambda: RUN_TIME)
    feed("sales_and_accounting_raw", job.start)
    assert_equals_sql(job.read(), streams.STREAM_CLEAN_ORDERS_SQL)
    assert_equals_sql(
        job.audit().agg((F.sum("rows_dropped") + job.read().count()).alias("checked")),
        "SELECT count(*) AS checked FROM sales_and_accounting_raw WHERE line_no <> 1",
    )


def test_older_rows_do_not_overwrite_latest_order_value(feed, assert_equals_sql, store):
    job = LatestOrderValues(store)
    feed("historical_raw_orders", job.start)
    assert_equals_sql(job.read(), streams.STREAM_LATEST_ORDER_VALUES_SQL)


def test_older_files_do_not_overwrite_staged_files(
    spark, feed, assert_equals_sql, awkward_dir
):
    raw_store = TableFolder(spark, awkward_dir).store("raw_objects")
    job = StagedFiles(raw_store)
    size = length("body")
    feed(
        "raw_objects",
        lambda df, checkpoint: job.start(df.withColumn("size_bytes", size), checkpoint),
    )
    staged_df = raw_store.with_md5(job.read(), staged_md5="catalog_key")
    assert_equals_sql(staged_df, streams.STREAM_STAGE_LANDED_FILES_SQL)


def test_late_and_duplicate_requests_are_counted_once(
    feed, assert_equals_sql, store, tmp_path
):
    job = HourlyIngestHealth(store)
    feed("ingest_requests", job.start)
    assert_equals_sql(job.read(), streams.STREAM_HOURLY_INGEST_HEALTH_SQL)
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_micro_batch_writes_only_changed_open_requests(frame, store):
    def make_requests(*rows):
        records = [
            (request_id, RUN_TIME, "t", source, "f", flag, 204, RUN_TIME, 1)
            for request_id, source, flag in rows
        ]
        return frame(records, SCHEMAS["ingest_requests"])

    def list_parquet_files():
        return set(get_store_path(store).rglob("*.parquet"))

    batches = OpenBatches(store)
    batches.write(
        make_requests((1, "idle", None), (2, "busy", None), (4, "busy", None)), 0
    )
    files_before = list_parquet_files()
    batches.write(make_requests((3, "busy", "True")), 1)

    written = pq.read_table(
        list(map(str, list_parquet_files() - files_before)),
        columns=["request_id", "closed"],
    )
    assert to_multiset(written) == to_multiset([(2, True), (3, False)])
    open_batches_df = batches.read(RUN_TIME).select("source_system", "open_requests")
    assert to_multiset(open_batches_df) == to_multiset([("idle", 1), ("busy", 1)])


def test_late_triggers_close_only_earlier_requests(feed, assert_equals_sql, store):
    feed(
        "ingest_requests",
        lambda df, checkpoint: OpenBatches(store).start(df, checkpoint),
    )
    assert_equals_sql(
        OpenBatches(store).read(RUN_TIME), streams.STREAM_OPEN_BATCHES_SQL
    )


def test_triggers_are_processed_and_logged_exactly_once(
    spark, feed, assert_equals_sql, new_store, awkward_dir
):
    lake = Lake(*map(new_store, ("raw", "clean", "drive")))
    orders_df = TableFolder(spark, awkward_dir).table("sales_and_accounting_raw")
    trigger_log, runs = TriggerLog(lake.clean), []

    def run_job(pending_df):
        runs.append(clean_and_export(orders_df, lake, pending_df, RUN_TIME))

    def start_query(requests_df, checkpoint):
        return process_completed_batches(
            requests_df, run_job, trigger_log, lake.drive, checkpoint
        )

    feed("ingest_requests", start_query)

    assert_equals_sql(trigger_log.read(), streams.STREAM_TRIGGERED_WORKFLOW_SQL)
    assert len(runs) == NUM_BATCHES
    exported_counts = {
        (row.client_id,): row.exported_rows for row in trigger_log.read().collect()
    }
    assert read_parquet_rows(lake.drive, "", "client_id_fk") == {
        k: n for k, n in exported_counts.items() if n
    }
