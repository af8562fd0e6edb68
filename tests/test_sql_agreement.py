"""Check that every job with a reference query in its package's `sql` module returns exactly that query's result."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom import catalog
from ledgerloom.runtime.session import run_concurrently
from tests.comparison import assert_matches_sql
from tests.failures import losing_shuffle_output

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

# (dataset fixture, broadcast threshold) pairs. Disabling auto-broadcast forces the join strategies used at scale.
SCENARIOS = [
    pytest.param(("medium_data", "10m"), id="sample data"),
    pytest.param(("awkward_data", "10m"), id="awkward rows"),
    pytest.param(
        ("empty_data", "10m"), id="empty tables", marks=pytest.mark.exhaustive
    ),
    pytest.param(
        ("awkward_data", "-1"), id="no broadcasts", marks=pytest.mark.exhaustive
    ),
]


def statements_by_job() -> dict[str, str]:
    statements = {}
    for package in catalog.PACKAGES:
        if importlib.util.find_spec(f"ledgerloom.{package}.sql"):
            module_vars = vars(importlib.import_module(f"ledgerloom.{package}.sql"))
            statements |= {
                name: module_vars[name.upper()]
                for name in catalog.get_package_jobs(package)
                if name.upper() in module_vars
            }
    return statements


STATEMENTS = statements_by_job()


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently because one small job cannot use all cores."""
    dataset_fixture, threshold = request.param
    data_dir = request.getfixturevalue(dataset_fixture)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def assert_job_matches_sql(name: str) -> None:
        assert_matches_sql(
            catalog.get_all_jobs()[name](spark, data_dir), STATEMENTS[name], data_dir
        )

    spark.conf.set(BROADCAST_THRESHOLD, threshold)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(assert_job_matches_sql, name)
        for name in STATEMENTS
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)
    spark.conf.unset(BROADCAST_THRESHOLD)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_load_spike_and_identity_jobs_match_reference_sql_without_broadcasts(
    spark, no_broadcast, awkward_data
):
    job_names = [
        "load_warehouse",
        "load_batches_in_order",
        "transaction_spikes",
        "trailing_spikes_with_reports",
    ]

    def assert_job_matches_sql(name: str) -> None:
        assert_matches_sql(
            catalog.get_all_jobs()[name](spark, awkward_data),
            STATEMENTS[name],
            awkward_data,
        )

    run_concurrently(
        spark,
        assert_job_matches_sql,
        [*job_names, *catalog.get_package_jobs("identity")],
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "name",
    [
        "load_batches_in_order",
        "scd1_upsert_clients",
        "single_customer_view",
        "shared_account_groups",
    ],
)
def test_recomputing_lost_shuffle_output_preserves_results(
    spark, settings, no_broadcast, medium_data, name
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with losing_shuffle_output(spark, every_seconds=2):
        assert_matches_sql(
            catalog.get_all_jobs()[name](spark, medium_data),
            STATEMENTS[name],
            medium_data,
        )
