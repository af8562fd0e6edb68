import os
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ledgerloom.llm import jobs, pfor, settings, tokens
from ledgerloom.llm.token_files import TokenFiles
from tests.comparison import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    sort_by_id,
    prose,
    tokenizer,
    true_ids,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    " ",
    "́",
    "'s",
    "Σ",
    "~",
    "7",
    ".",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.one_of(st.sampled_from(EDGE_CASE_FRAGMENTS), st.text(max_size=4)), max_size=12
).map("".join)


@given(st.lists(TEXTS, min_size=1, max_size=4))
@examples(deadline=None, database=None)
def test_per_word_encoding_matches_tokenizer(texts):
    ids, lengths = settings.load_vocabulary().encode(pa.array(texts, pa.string()))
    assert ids.tolist() == list(chain.from_iterable(map(true_ids, texts)))
    assert lengths.tolist() == [len(true_ids(text)) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    for seed in (1, 2, 1, 3):
        assert settings.load_vocabulary().encode(pa.array([prose(seed, 200)]))[
            0
        ].tolist() == true_ids(prose(seed, 200))


def test_whitespace_preserving_tokenizer_encodes_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  spaces\nand a line"
    ids, _ = tokens.Vocabulary(path, 0).encode(pa.array([text]))
    assert ids.tolist() == [
        *tokenizer(path).encode(text, add_special_tokens=False).ids,
        0,
    ]


@given(
    st.lists(
        st.one_of(st.integers(0, 9), st.integers(0, 2**32 - 1)), min_size=1, max_size=40
    ),
    st.integers(1, 20),
    st.sampled_from([0.1, 50, 90, 100]),
    st.data(),
)
@examples(deadline=None, database=None)
def test_pfor_round_trip_for_arbitrary_slices(pattern, repeats, percentile, data):
    values = np.array(pattern * repeats, np.uint32)
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    assert (
        pfor.decode(*pfor.encode(values, percentile), start, stop).tolist()
        == values[start:stop].tolist()
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = 40_000 + np.arange(256, dtype=np.uint32) % 8
    values[5] = 2**30
    encoded, block_offsets = pfor.encode(values, 90)
    header_bytes, packed_bytes, exception_bytes = (
        7,
        48,
        1 + 4,
    )  # 3 bits per value; exception = position + upper bits
    assert block_offsets.tolist() == [0, header_bytes + packed_bytes + exception_bytes]
    assert len(encoded) - block_offsets[1] == header_bytes + packed_bytes


def test_token_files_store_all_rows_sorted_by_doc_id(spark, many_partitions, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((i * 37 % 101, prose(i, i * 3)) for i in range(60))]
    files = TokenFiles(spark, str(tmp_path / "tokens"))
    files.write(documents(spark, rows), settings.load_vocabulary())

    sorted_rows = sort_by_id(rows)
    ids_per_doc = [true_ids(text) for _, text in sorted_rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    stored_rows = sorted(
        to_tuples(files.documents(), "start", "doc_id", "n_tokens", "token_ids")
    )
    assert [(*row[:3], unpack_token_ids(row[3])) for row in stored_rows] == [
        (offset, doc_id, len(ids), ids)
        for offset, (doc_id, _), ids in zip(offsets, sorted_rows, ids_per_doc)
    ]
    assert len(list((tmp_path / "tokens" / "segments").glob("*.parquet"))) > 1

    span = b"".join(
        token_ids for _, token_ids in sorted(to_tuples(files.span(1_000, 20_001)))
    )
    assert (
        unpack_token_ids(span) == list(chain.from_iterable(ids_per_doc))[1_000:20_001]
    )


def test_empty_table_writes_no_documents(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path / "tokens"))
    files.write(documents(spark, []), settings.load_vocabulary())
    assert to_tuples(files.documents()) == []


def test_job_reports_offsets_and_checksums(spark, small_data):
    rows = (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    ids_per_doc = [np.array(true_ids(row["text"]), "<u4") for row in rows]
    offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert sorted(to_tuples(jobs.token_file_contents(spark, small_data))) == expected


@pytest.mark.parametrize("different_texts", [1, 400])
def test_skewed_doc_id_is_split_across_partitions(
    spark, tmp_path, many_partitions, different_texts
):
    rows = [
        *((7, prose(i % different_texts, 5)) for i in range(400)),
        (None, "before"),
        (9, "after"),
    ]
    TokenFiles(spark, str(tmp_path)).write(
        documents(spark, rows).repartition(8), settings.load_vocabulary()
    )
    stored_rows = sorted(
        TokenFiles(spark, str(tmp_path)).documents().collect(),
        key=lambda row: row.start,
    )
    expected = [(doc_id, true_ids(text)) for doc_id, text in sort_by_id(rows)]
    assert [
        (row.doc_id, unpack_token_ids(row.token_ids)) for row in stored_rows
    ] == expected
    segments_df = spark.read.parquet(str(tmp_path / "segments")).selectExpr(
        "part", "size(doc_ids) AS documents"
    )
    assert (
        max(
            count for _, count in segments_df.groupBy("part").sum("documents").collect()
        )
        < len(rows) / 3
    )
