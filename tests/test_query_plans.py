"""Check physical plan properties that affect scalability but cannot be verified from query results."""

import re

import pytest

from ledgerloom import catalog, model
from ledgerloom.analytics import jobs as analytics
from ledgerloom.analytics.transactions import top_customers
from ledgerloom.sources.tables import KeyedTable
from ledgerloom.warehouse.store import Warehouse
from tests.builders import make_dataframe, transaction

# Exclude the report jobs: they only run other jobs and return a scan of the stored results.
QUERIES = {
    name: job
    for package in ("profiling", "warehouse", "analytics")
    for name, job in catalog.get_package_jobs(package).items()
    if name not in ("profile_extract", "run_business_report")
}


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job, mode: str = "simple") -> str:
        job(spark, small_data).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_udfs_cross_joins_or_unpartitioned_windows(plan_of, name):
    plan = plan_of(QUERIES[name])
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoopJoin", plan)
    assert not re.search(r"Window .*\n(.* Sort .*\n)?.*Exchange SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        analytics.transaction_spikes,
        analytics.lifecycle_segments,
        analytics.cohort_retention,
    ],
)
def test_only_date_dimension_is_broadcast_when_auto_broadcast_is_disabled(
    no_broadcast, plan_of, job
):
    broadcast_keys = re.findall(r"BroadcastHashJoin \[(\w+)#", plan_of(job))
    assert broadcast_keys and set(broadcast_keys) <= {"date_key", "signup_date_key"}


def test_hll_sketches_are_pre_aggregated_before_single_partition_merge(plan_of):
    plan = plan_of(QUERIES["approx_column_cardinality"])
    assert re.search(
        r"(?s)SinglePartition.*partial_hll_union_agg.*hashpartitioning\(_group", plan
    )


def test_date_range_filter_prunes_month_partitions(
    spark, small_data, tmp_path, plan_of
):
    warehouse = Warehouse(spark, tmp_path, small_data)
    table = warehouse.table(model.FACT_TRANSACTION)
    table.append(
        make_dataframe(spark, table.schema, [transaction(month_key=202403)]), "march"
    )
    plan = plan_of(lambda *_: top_customers(warehouse.star()), "formatted")
    assert re.search(r"PartitionFilters: \[.*month_key#\d+L >=", plan)


def test_read_keys_applies_semi_join_before_ranking(spark, tmp_path, plan_of):
    table = KeyedTable(spark, str(tmp_path), spark.range(9).schema, ["id"])
    table.upsert(spark.range(9), 1)
    assert re.search(
        "(?s)Window.*LeftSemi", plan_of(lambda *_: table.read_keys(spark.range(2)))
    )


def test_scans_prune_unused_columns(plan_of):
    plan = plan_of(analytics.channel_usage, "formatted")
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<channel:string,amount:decimal(18,2)>"
    ]


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(product_type,Credit Card)" in plan_of(
        analytics.credit_utilisation, "formatted"
    )
    assert "GreaterThan(date_key,ScalarSubquery" in plan_of(
        analytics.top_customers, "formatted"
    )
