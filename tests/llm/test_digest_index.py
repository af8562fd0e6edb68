import re

import pytest

from ledgerloom.llm import jobs, sql
from ledgerloom.llm.digest_index import DigestIndex
from tests.comparison import assert_matches_sql, to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_add_keeps_document_from_earliest_batch_and_is_idempotent(
    spark, tmp_path, plan_of
):
    path = str(tmp_path / "it's an index")
    first_batch_df = documents(spark, [(1, "a"), (2, "a"), (3, "A"), (4, "a ")])
    second_batch_df = documents(spark, [(10, "a"), (11, "b"), (12, "b")])
    assert sorted(
        to_tuples(
            DigestIndex(spark, path, buckets=3).add(first_batch_df),
            *DEDUP_RESULT_COLUMNS,
        )
    ) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]

    for (table,) in to_tuples(
        spark.sql("SHOW TABLES LIKE 'digest_index_*'"), "tableName"
    ):
        spark.sql(f"DROP TABLE {table}")
    reopened_index = DigestIndex(spark, path)
    for _ in range(2):
        dedup_results = sorted(
            to_tuples(reopened_index.add(second_batch_df), *DEDUP_RESULT_COLUMNS)
        )
        assert dedup_results == [
            (10, 2, 1, False),
            (11, 12, 2, False),
            (12, 12, 2, True),
        ]
    assert sorted(to_tuples(reopened_index.entries(), "keep_id")) == [
        (2,),
        (3,),
        (4,),
        (12,),
    ]

    plan = plan_of(
        reopened_index.unseen(spark.range(5).selectExpr("binary(string(id)) AS digest"))
    )
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
    with pytest.raises(ValueError, match="3 buckets"):
        DigestIndex(spark, path, buckets=4)


def test_keeps_one_row_per_text_with_edge_cases_and_hot_key(
    spark, no_broadcast, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "one id"),
        *((doc_id, "hot") for doc_id in range(600)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = DigestIndex(spark, str(tmp_path)).drop_copies(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {*EDGE_CASE_ROWS, (599, "hot")} - {(900, None)}
    assert to_multiset(deduplicated_df, "doc_id", "text", "digest") == {
        (*row, "theirs"): 1 for row in expected
    }


def test_empty_batch_returns_no_rows(spark, tmp_path):
    assert (
        to_tuples(DigestIndex(spark, str(tmp_path)).drop_copies(documents(spark, [])))
        == []
    )


def test_job_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        jobs.exact_copies(spark, medium_data), sql.EXACT_DUPLICATES, medium_data
    )
