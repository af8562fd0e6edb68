import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ledgerloom.llm import jobs, settings
from ledgerloom.llm.packing import Piece, pack_documents, plan_windows
from tests.comparison import to_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    unpack_token_ids,
    prose,
    true_ids,
)


@given(st.lists(st.integers(1, 150), max_size=40))
@examples(deadline=None, database=None)
def test_each_token_is_packed_once_and_only_last_window_is_padded(lengths):
    windows = list(plan_windows(lengths, [16, 32, 64]))
    packed_positions = [
        (piece.document, piece.start + offset)
        for _, pieces in windows
        for piece in pieces
        for offset in range(piece.length)
    ]
    assert sorted(packed_positions) == [
        (doc_index, offset)
        for doc_index, length in enumerate(lengths)
        for offset in range(length)
    ]
    padding_per_window = [
        tier - sum(piece.length for piece in pieces) for tier, pieces in windows
    ]
    assert not any(padding_per_window[:-1]) and all(
        padding >= 0 for padding in padding_per_window
    )


def test_long_window_is_filled_with_whole_documents_from_shorter_tiers():
    assert list(plan_windows([40, 20, 4, 16], [16, 32, 64])) == [
        (64, [Piece(40, 0, 0), Piece(20, 1, 0), Piece(4, 2, 0)]),
        (16, [Piece(16, 3, 0)]),
    ]


def test_packed_token_ids_match_tokenizer_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, prose(doc_id, 5 * doc_id)) for doc_id in range(40)),
    ]
    packing = pack_documents(
        documents(spark, rows), settings.load_vocabulary(), (64, 256), pool_tokens=3_000
    )
    pieces = packing.manifest(with_token_ids=True).collect()

    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + offset, token)
        for piece in pieces
        for offset, token in enumerate(unpack_token_ids(piece.token_ids))
    )
    expected = [(doc_id, true_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), offset, token)
        for doc_id, ids in expected
        for offset, token in enumerate(ids)
    )
    assert all(piece.ids_crc32 == zlib.crc32(piece.token_ids) for piece in pieces)


def test_job_limits_padding_and_balances_steps_across_ranks(spark, medium_data):
    sequences = defaultdict(list)
    steps = defaultdict(lambda: defaultdict(list))
    for piece in jobs.packed_pieces(spark, medium_data).orderBy("offset").collect():
        sequences[piece.sequence_id].append(piece)
        steps[piece.step_id][piece.rank].append(piece)

    padding = 0
    for pieces in sequences.values():
        *offsets, length = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and length <= pieces[
            0
        ].tier
        padding += pieces[0].tier - length
    assert padding < 4096
    assert {pieces[0].tier for pieces in sequences.values()} == set(
        settings.CONTEXT_TIERS
    )

    assert sorted(steps) == list(range(len(steps)))
    assert all(
        len({piece.tier for rank_pieces in step.values() for piece in rank_pieces}) == 1
        for step in steps.values()
    )
    full_steps = [
        step
        for step in steps.values()
        if [sum(p.length for p in rank_pieces) for rank_pieces in step.values()]
        == [4096] * 8
    ]
    assert len(full_steps) >= len(steps) - len(settings.CONTEXT_TIERS) - 1
    attention_costs = [
        [sum(piece.length**2 for piece in rank_pieces) for rank_pieces in step.values()]
        for step in full_steps
    ]
    assert sum(8 * max(rank_costs) for rank_costs in attention_costs) < 1.05 * sum(
        map(sum, attention_costs)
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        to_tuples(
            pack_documents(documents(spark, []), settings.load_vocabulary()).manifest()
        )
        == []
    )


def test_rejects_tiers_that_do_not_divide_longest_tier(spark):
    with pytest.raises(ValueError, match="divide"):
        pack_documents(documents(spark, []), settings.load_vocabulary(), (100, 256))
