from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.runtime.scratch import materialize
from tests.comparison import to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, true_ids


@pytest.fixture
def data_folder(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        pq.write_table(
            pa.table({"doc_id": [1, 2], "toxic": [0, None]}),
            tmp_path / "labels.parquet",
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_targeted_documents(spark, data_folder):
    clean_rows = [
        (doc_id, prose(doc_id, 400), "web" if doc_id < 80 else "books")
        for doc_id in range(100)
    ]
    # The insult is synthetic test data.
    injected_rows = [
        (200, "You worthless idiot.", "web"),
        (201, prose(1, 400), "web"),
        (202, prose(2, 400) + "\n", "web"),
    ]
    data_dir = data_folder([*clean_rows, *injected_rows, *EDGE_CASE_ROWS])

    docs_df, removed_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        removed_by_stage[name] = Counter(
            to_tuples(docs_df, "doc_id", "source")
        ) - Counter(to_tuples(filtered_df, "doc_id", "source"))
        docs_df = filtered_df
    assert removed_by_stage["toxicity"] == {(200, "web"): 1}
    assert removed_by_stage["exact_dedup"] == {
        (1, "web"): 1,
        (900, None): 1,
        (903, None): 1,
    }
    assert removed_by_stage["simhash_near_dedup"] == {(202, "web"): 1, (902, None): 1}
    assert {source for _, source in removed_by_stage["mixing"]} == {"web"}

    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    assert sum(piece.length for piece in pieces_df.collect()) == sum(
        len(true_ids(row.text)) for row in docs_df.collect()
    )


def test_empty_corpus_returns_no_rows(spark, data_folder):
    assert to_tuples(corpus_pipeline.run(spark, data_folder([]))) == []
