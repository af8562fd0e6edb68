"""Verify that results are unchanged when shuffle output is lost and recomputed, as after an executor failure."""

import pytest

from ledgerloom.llm import jobs
from tests.comparison import to_multiset
from tests.failures import losing_shuffle_output


@pytest.mark.exhaustive
@pytest.mark.parametrize(
    "job",
    [
        jobs.token_file_contents,
        jobs.source_schedule,
        jobs.exact_copies,
        jobs.repeated_passages,
    ],
)
def test_results_are_unchanged_after_shuffle_recomputation(
    spark, no_broadcast, many_partitions, small_data, job
):
    baseline = to_multiset(job(spark, small_data))
    with losing_shuffle_output(spark, every_seconds=2):
        assert to_multiset(job(spark, small_data)) == baseline
