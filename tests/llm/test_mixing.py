from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import settings as examples
from hypothesis import strategies as st

from ledgerloom.llm import jobs
from ledgerloom.llm.mixing import (
    Mixture,
    select_scheduled_documents,
    schedule_pfair_period,
    schedule_documents,
    build_temperature_mixture,
)
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, max_partition_size


def make_corpus(spark, source_sizes: dict, partitions: int = 3):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return documents(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        partitions,
    )


def max_share_deviation(source_order: list, weights: dict) -> Fraction:
    """Return the largest difference between a source's slot count and its weighted share over all schedule prefixes."""
    slot_counts, lags = Counter(), []
    for num_slots, source in enumerate(source_order, 1):
        slot_counts[source] += 1
        lags += [
            abs(
                slot_counts[name]
                - Fraction(num_slots * weights[name], sum(weights.values()))
            )
            for name in weights
        ]
    return max(lags)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=8))
@example([50, *[1] * 50])
@examples(deadline=None, database=None)
def test_pfair_lag_stays_below_one_block(shares):
    weights = dict(enumerate(shares))
    stream_by_slot = {
        slot: stream
        for stream, slots in schedule_pfair_period(weights).items()
        for slot in slots
    }
    assert (
        max_share_deviation(
            [stream_by_slot[slot] for slot in range(sum(shares))], weights
        )
        < 1
    )


def test_schedule_follows_weights_until_a_source_is_exhausted(
    spark, no_broadcast, many_partitions
):
    source_sizes = {"web": 600, "code": 100, None: 90, "unwanted": 7}
    weights = {"web": 5, "code": 3, None: 1}
    mixture = Mixture({**weights, "absent": 4})
    schedule_df = schedule_documents(
        make_corpus(spark, source_sizes), mixture, block_documents=2
    )
    rows = (
        schedule_df.select("document.doc_id", "document.source", "*")
        .drop("document")
        .collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(797))

    selected = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )
    assert [row.position for row in selected] == list(range(len(selected)))
    assert max_share_deviation([row.source for row in selected[::2]], weights) < 1
    assert all(row.release <= row.slot < row.deadline for row in selected)
    assert Counter(row.source for row in selected)["code"] == 100
    assert {(row.slot, row.selected) for row in rows if row.source == "unwanted"} == {
        (None, False)
    }

    single_partition_df = make_corpus(spark, source_sizes, partitions=1)
    mixed_df = select_scheduled_documents(
        schedule_documents(single_partition_df, mixture, block_documents=2)
    )
    assert mixed_df.columns == single_partition_df.columns
    assert to_tuples(mixed_df, "doc_id", "slot") == [
        (row.doc_id, "theirs") for row in selected
    ]


@pytest.mark.parametrize("shared_id", ["7", "NULL"])
def test_skewed_id_is_ranked_across_multiple_partitions(
    spark, many_partitions, monkeypatch, shared_id
):
    docs_df = spark.range(0, 6_000, numPartitions=16).selectExpr(
        f"IF(id % 5 = 0, id, {shared_id}) AS doc_id",
        "IF(id % 4 = 0, 'code', 'web') AS source",
    )
    schedule_df = schedule_documents(docs_df, Mixture({"web": 2, "code": 1}))
    assert max_partition_size(schedule_df) < 2_000

    monkeypatch.setattr("ledgerloom.llm.mixing.slices_of_hot_keys", lambda *_: {})
    skewed_schedule_df = schedule_documents(docs_df, Mixture({"web": 2, "code": 1}))
    assert max_partition_size(skewed_schedule_df) > 3_000
    assert to_multiset(schedule_df) == to_multiset(skewed_schedule_df)


def test_small_source_is_repeated_up_to_epoch_limit(spark):
    schedule_df = schedule_documents(
        make_corpus(spark, {"web": 100, "books": 10}),
        Mixture({"books": 0.5}, 0.5),
        1,
        epochs=3,
    )
    read_counts = to_multiset(
        select_scheduled_documents(schedule_df), "source", "doc_id"
    )
    assert {(source, count) for (source, _), count in read_counts.items()} == {
        ("web", 1),
        ("books", 3),
    }
    assert read_counts.total() in (60, 61)


def test_temperature_mixture_upweights_small_sources_up_to_max_boost(spark):
    uncapped_mixture = build_temperature_mixture(
        make_corpus(spark, {"a": 900, "b": 100}), max_boost=9
    )
    assert uncapped_mixture.weights == pytest.approx({"a": 0.75, "b": 0.25})
    mixture = build_temperature_mixture(
        make_corpus(spark, {"a": 800, "b": 150, "c": 49, "d": 1})
    )
    assert mixture.weights == pytest.approx(
        {"a": 0.75, "b": 0.1875, "c": 0.06125, "d": 0.00125}
    )
    assert mixture.other_sources == 0


@pytest.mark.parametrize(
    "small", [[8] * 2_000, [1, 1, 1, *range(1, 150)]], ids=["equal", "unequal"]
)
def test_schedule_follows_per_source_weights_with_many_small_sources(
    spark, no_broadcast, monkeypatch, small
):
    monkeypatch.setattr("ledgerloom.llm.mixing._BROADCAST_TURNS", 4_500, raising=False)
    source_sizes = {
        None: sum(small) // 2,
        **{f"site{index}": size for index, size in enumerate(small)},
    }
    docs_df = make_corpus(spark, source_sizes).select("doc_id", "source")
    rows = (
        schedule_documents(docs_df, build_temperature_mixture(docs_df, max_boost=99))
        .select("document.*", "*")
        .collect()
    )
    assert (
        len({row.doc_id for row in rows})
        == len({row.position for row in rows})
        == len(rows)
        == sum(source_sizes.values())
    )

    sqrt_size_sum = sum(size**0.5 for size in source_sizes.values())
    weights = {row.source: row.weight for row in rows}
    assert weights == pytest.approx(
        {source: size**0.5 / sqrt_size_sum for source, size in source_sizes.items()},
        rel=1e-3,
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    source_by_slot = {row.slot: row.source for row in rows if row.selected}
    slot_counts = Counter()
    for slot in range(len(source_by_slot)):
        source = source_by_slot[slot]
        assert (
            slot * weights[source] - 1
            < slot_counts[source]
            < (slot + 1) * weights[source]
        )
        slot_counts[source] += 1
    assert all(
        abs(slot_counts[source] - len(source_by_slot) * weights[source]) < 1
        for source in source_sizes
    )
    assert any(4 * slot_counts[source] >= size for source, size in source_sizes.items())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_single_source_selects_all_documents(spark, rows):
    docs_df = documents(spark, rows)
    assert to_multiset(
        select_scheduled_documents(
            schedule_documents(docs_df, build_temperature_mixture(docs_df))
        )
    ) == to_multiset(docs_df)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"web": -1})


def test_job_schedules_every_document_without_python_udfs(spark, small_data, plan_of):
    schedule_df = jobs.source_schedule(spark, small_data)
    positions = {row.position for row in schedule_df.collect()}
    assert (
        len(positions) == spark.read.parquet(f"{small_data}/documents.parquet").count()
    )
    assert not any(
        keyword in plan_of(schedule_df)
        for keyword in ("Python", "Arrow", "ExistingRDD", "SinglePartition")
    )
