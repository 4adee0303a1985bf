"""Tests for warehouse loads into lake tables and an embedded JDBC database."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_sql, assert_rows, collect_rows
from tests.rows import (
    MicroBatchSource,
    utc_time,
    make_flow_minute,
    delete_last_commit,
    message,
    table,
)
from wirefold.plans.index import named_queries, sql_of
from wirefold.schemas import MESSAGES, RAW_PACKETS, TRAFFIC_STATS
from wirefold.session import scoped_conf
from wirefold.storage.jdbc import JdbcWarehouse
from wirefold.storage.warehouse import LakeWarehouse
from wirefold.streaming.ingest import warehouse_sink, start_ingest
from wirefold.workspace import Workspace

ROWS = [
    make_flow_minute(
        utc_time("12:00:00.000001"),
        2**40,
        src_ip=" padded ",
        dst_ip="",
        avg_packet_size=1 / 3,
    ),
    make_flow_minute(
        utc_time("02:59", "1969-03-30"), None, src_ip=None, dst_ip="\N{SNAKE}" * 45
    ),
]


@pytest.fixture(params=["jdbc", "lake"])
def warehouse(request, spark, jdbc_url):
    return (
        JdbcWarehouse(spark, jdbc_url)
        if request.param == "jdbc"
        else LakeWarehouse(Workspace(spark).database)
    )


def test_values_round_trip_and_load_is_idempotent(spark, warehouse):
    df = table(spark, TRAFFIC_STATS, ROWS)
    assert warehouse.table("stats", TRAFFIC_STATS).append_once(df, "load 'one'")
    target = warehouse.table("stats", TRAFFIC_STATS)
    assert not target.append_once(df, "load 'one'")
    assert_rows(target.read(), collect_rows(df))


def test_jdbc_read_filters_by_start_time(spark, jdbc_url):
    target = JdbcWarehouse(spark, jdbc_url).table("stats", TRAFFIC_STATS)
    target.append_once(table(spark, TRAFFIC_STATS, ROWS), "load")
    assert collect_rows(target.read(since=ROWS[0]["window_start"]), "src_ip") == [
        (" padded ",)
    ]


def test_lake_tables_declare_varchar_lengths_and_store_utc_as_timestamp_ntz(
    spark, database
):
    LakeWarehouse(database).table("stats", TRAFFIC_STATS).append_once(
        table(spark, TRAFFIC_STATS, ROWS[:1]), "load"
    )
    column_types = dict(
        collect_rows(
            spark.sql(f"DESCRIBE {database.qualified('stats')}"),
            "col_name",
            "data_type",
        )
    )
    assert (column_types["src_ip"], column_types["window_start"]) == (
        "varchar(45)",
        "timestamp_ntz",
    )
    assert collect_rows(database.read("stats"), "window_start") == [
        (ROWS[0]["window_start"].replace(tzinfo=None),)
    ]


@pytest.mark.parametrize(
    ("name", "table_name"),
    [
        ("warehouse_load_packets", "raw_packets"),
        ("warehouse_load_traffic_stats", "traffic_stats"),
        ("publish_warehouse_views", "traffic_anomalies"),
    ],
)
def test_plans_load_jdbc_warehouse_configured_in_session(
    spark, awkward_dir, jdbc_url, name, table_name
):
    with scoped_conf(spark, {"spark.wirefold.warehouse.url": jdbc_url}):
        assert_matches_sql(
            named_queries()[name](spark, awkward_dir), awkward_dir, sql_of(name)
        )
    assert spark.read.jdbc(jdbc_url, table_name).count() > 0


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, jdbc_url):
    target = JdbcWarehouse(spark, jdbc_url).table("stats", TRAFFIC_STATS)
    original_save = DataFrameWriter.save
    pending_retries = [True]

    def save_twice_on_first_call(writer):
        original_save(writer)
        if pending_retries and pending_retries.pop():
            original_save(writer.mode("append"))

    with patch.object(DataFrameWriter, "save", save_twice_on_first_call):
        target.append_once(table(spark, TRAFFIC_STATS, ROWS), "load")
    assert not pending_retries
    assert target.read().count() == len(ROWS)


def test_oversized_rows_are_quarantined_untruncated_and_retry_is_idempotent(
    spark, tmp_path, warehouse, database, runner
):
    source = MicroBatchSource(spark, tmp_path, MESSAGES)
    noon = utc_time("12:00")
    source.deliver(
        message(noon, dns_query="\xe9" * 500),
        message(noon, dns_query="x" * 501, transport="y" * 11),
    )
    for _ in range(2):
        queries = start_ingest(
            source.stream,
            runner,
            warehouse_sink(warehouse, "raw_packets", RAW_PACKETS, database),
        )
        runner.wait(*queries.values())
        assert collect_rows(
            warehouse.table("raw_packets", RAW_PACKETS).read(), "dns_query"
        ) == [("\xe9" * 500,)]
        assert collect_rows(
            database.read("raw_packets_oversized"), "reason", "dns_query"
        ) == [("transport", "x" * 501)]
        delete_last_commit(runner.checkpoints, "raw_packets")


def test_repr_omits_credentials(spark):
    # Dummy credentials for this test.
    assert "hunter2" not in repr(
        JdbcWarehouse(
            spark, "jdbc:example://host?password=hunter2", {"password": "hunter2"}
        )
    )
