"""Check that each plan with reference SQL returns the same rows as that SQL, on typical and edge-case data."""

from functools import partial

import pytest

from tests.comparing import assert_matches_sql, get_data_dir
from wirefold.plans.index import named_queries, sql_of
from wirefold.sources.datasets import read_table

QUERY_NAMES = [name for name in named_queries() if sql_of(name)]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_plan_matches_sql_on_typical_data(spark, name):
    data_dir = get_data_dir("sf0.01")
    assert (
        assert_matches_sql(
            named_queries()[name](spark, data_dir), data_dir, sql_of(name)
        )
        > 0
    )


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_plan_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert (
        assert_matches_sql(
            named_queries()[name](spark, awkward_dir), awkward_dir, sql_of(name)
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "ingest_both_tables",
        "warehouse_load_packets",
        "publish_sql_views",
        "publish_warehouse_views",
        "expire_old_rows",
        "backfill_traffic_stats",
        "dedupe_packets",
    ],
)
def test_rerun_in_same_work_dir_is_idempotent(spark, awkward_dir, tmp_path, name):
    run_query = partial(
        named_queries()[name], spark, awkward_dir, work_dir=str(tmp_path)
    )
    run_query()
    assert_matches_sql(run_query(), awkward_dir, sql_of(name))


def test_reads_table_from_multi_file_directory(spark, awkward_dir, tmp_path):
    messages_df = read_table(spark, awkward_dir, "packet_messages")
    messages_df.repartition(3).write.parquet(str(tmp_path / "packet_messages.parquet"))
    result_df = named_queries()["ingest_traffic_stats"](spark, f"{tmp_path}/")
    assert_matches_sql(result_df, awkward_dir, sql_of("ingest_traffic_stats"))
