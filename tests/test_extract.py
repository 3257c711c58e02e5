from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from ledgerlake.plans.raw_zone import crawl_raw_catalog
from ledgerlake.sources.jdbc import SETTINGS_PREFIX, Database
from tests.support import to_multiset, put


@pytest.fixture
def database(spark) -> Database:
    return Database(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", readers=4
    )


@pytest.fixture
def load(database, frame):
    def write_table(name: str, rows, schema: str) -> None:
        writer = frame(rows, schema).coalesce(1).write
        if "client_id" in schema:
            # Spark maps strings to CLOB by default, which Derby can't compare.
            writer = writer.option("createTableColumnTypes", "client_id varchar(40)")
        writer.jdbc(database.url, name, mode="overwrite")

    return write_table


@pytest.fixture
def tenants(frame):
    rows = [("Beta", "erp"), ("BETA", "a/b"), ("idle", "erp")]
    return frame(rows, "client_id string, source_system string")


def test_partitioned_read_balances_sparse_ids_and_keeps_nulls(database, load):
    ids = [None, None, *range(-100, 200), *range(5_000, 5_100), 10**15]
    load("t", zip(ids), "id bigint")
    df = database.table("t", split_by="id")
    assert to_multiset(df) == to_multiset(zip(ids))
    assert max(df.rdd.glom().map(len).collect()) < len(ids) / 3


def test_nulls_and_skewed_id_are_spread_across_partitions(database, load):
    rows = list(zip([None] * 150 + [7] * 150 + list(range(100)), range(400)))
    load("t", rows, "id bigint, line int")
    database.readers = 8
    df = database.table("t", split_by="id")
    partition_sizes = df.rdd.glom().map(len).collect()
    assert to_multiset(df) == to_multiset(rows)
    assert len(partition_sizes) <= 8 and max(partition_sizes) <= 100


@pytest.mark.parametrize("ids", [[], [None], [5, 5, None], [1, 2]])
def test_tables_too_small_to_partition_are_read_in_full(database, load, ids):
    load("t", zip(ids), "id bigint")
    assert to_multiset(database.table("t", split_by="id")) == to_multiset(zip(ids))


def test_timestamps_are_independent_of_jvm_time_zone(spark, database, load):
    load("t", [(1,)], "id int")
    time_zone_cls = spark._jvm.java.util.TimeZone
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Europe/Rome"))
    try:
        df = database.read_sql_source(
            "SELECT TIMESTAMP('2023-07-01 12:00:00.5') AS noon FROM t"
        )
        assert to_multiset(df) == to_multiset(
            [(datetime(2023, 7, 1, 12, 0, 0, 500_000),)]
        )
    finally:
        time_zone_cls.setDefault(time_zone_cls.getTimeZone("UTC"))


def test_reads_credentials_from_session_config(spark, database, configure):
    # These are dummy credentials. Derby stores a user's tables in a schema named after that user.
    spark.range(3).write.jdbc(database.url, "t", properties={"user": "clerk"})
    configure(f"{SETTINGS_PREFIX}url", database.url)
    configure(f"{SETTINGS_PREFIX}user", "clerk")
    configure(f"{SETTINGS_PREFIX}password", "made-up")
    assert Database.from_settings(spark).table("t").count() == 3
