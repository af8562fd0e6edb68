import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, when

from ledgerloom.operators import increments, joins
from ledgerloom.operators.increments import possible_matches, unseen
from ledgerloom.operators.joins import many_to_many_join, skew_safe_join
from ledgerloom.runtime.scratch import materialize
from tests.builders import day, make_dataframe
from tests.comparison import to_multiset, to_tuples
from tests.measuring import count_broadcast_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 7 and a tenth of the rest have null keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 10 != 1, row_id % 5_000)
    return spark.range(0, 30_000, numPartitions=64).select(
        key.alias("key"), (row_id % 3).alias("value")
    )


@pytest.fixture
def lookup(spark):
    """Return a lookup table with a narrower key type (int), two rows for the hot key and many missing keys."""
    keys_df = spark.range(4_000).unionAll(spark.range(7, 8))
    return keys_df.select(
        col("id").cast("int").alias("key"), (col("id") * 2).alias("found")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(no_broadcast, skewed, lookup, how):
    assert to_multiset(skew_safe_join(skewed, lookup, ["key"], how)) == to_multiset(
        skewed.join(lookup, "key", how)
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(
    no_broadcast, settings, skewed, lookup
):
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = skew_safe_join(skewed, lookup.distinct(), ["key"], "left")
    partition_counts_df = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("key = 7")
        .groupBy("task")
        .count()
    )
    assert max(count for _, count in to_tuples(partition_counts_df)) < 10_000 / 3


def test_many_to_many_join_handles_skew_on_either_or_both_sides(spark, no_broadcast):
    def make_skewed_df(value_col: str, first_hot_key: int, second_hot_key: int):
        row_id = col("id")
        key = (
            when(row_id < 300, first_hot_key)
            .when(row_id < 900, second_hot_key)
            .otherwise(row_id)
        )
        return spark.range(2_000).select(
            key.alias("key"), (row_id % 7).alias(value_col)
        )

    left_df = make_skewed_df("a", 1_000, 1_001)
    right_df = make_skewed_df("b", 1_000, 1_002)
    assert to_multiset(many_to_many_join(left_df, right_df, ["key"])) == to_multiset(
        left_df.join(right_df, "key")
    )


def test_small_inputs_are_joined_without_salting(spark, capsys):
    df = make_dataframe(spark, "key int", [(1,)] * 500)
    skew_safe_join(df, df.distinct(), ["key"]).explain()
    assert "_slice" not in capsys.readouterr().out


@pytest.mark.parametrize("join", [skew_safe_join, many_to_many_join])
def test_small_files_are_salted_and_shuffled_when_broadcast_is_disabled(
    spark, skewed, lookup, join
):
    joined_df = join(
        materialize(skewed, "rows"),
        materialize(lookup, "lookup"),
        ["key"],
        may_broadcast=False,
    )
    hot_key_count = count_broadcast_rows(spark, lambda: joined_df)
    assert 0 < hot_key_count < 20
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup, "key"))


def test_rejects_join_types_that_would_duplicate_lookup_rows(skewed, lookup):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(skewed, lookup, ["key"], "full")


@pytest.mark.parametrize("route", ["small", "filtered by hashes", "shuffled"])
def test_unseen_keeps_duplicates_only_within_a_batch(
    spark, settings, monkeypatch, route
):
    if route != "small":
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    if route == "shuffled":
        monkeypatch.setattr(increments, "BROADCAST_IDENTITIES", 0)
    first_batch = day("2025-01-01")
    second_batch = day("2025-01-08")
    existing_df = make_dataframe(
        spark, "name string, day int", [("stored", 5), ("stored", 5), ("older", 1)]
    )
    new_rows = [
        ("late", 3, second_batch),
        ("twice", 9, first_batch),
        ("twice", 9, first_batch),
        ("undated", 9, None),
    ]
    resent_rows = [
        ("stored", 5, first_batch),
        ("stored", 5, None),
        ("twice", 9, second_batch),
    ]
    df = make_dataframe(
        spark, "name string, day int, batch date", new_rows + resent_rows
    )
    assert (
        sorted(
            to_tuples(
                unseen(
                    df, existing_df, [col("name"), col("day")], day="day", batch="batch"
                )
            )
        )
        == new_rows
    )


def test_unseen_keeps_all_rows_when_dates_do_not_overlap(spark, no_broadcast):
    existing_df = make_dataframe(spark, "day int", [(1,)])
    incoming_df = make_dataframe(spark, "day int", [(2,), (2,)])
    assert to_tuples(unseen(incoming_df, existing_df, [col("day")], day="day")) == [
        (2,),
        (2,),
    ]


@pytest.mark.parametrize("stored_days", [100, 1_000])
def test_shuffled_rows_scale_with_batch_size_not_history(
    spark, monkeypatch, stored_days
):
    monkeypatch.setattr(increments, "BROADCAST_IDENTITIES", 20)
    existing_df = spark.range(100 * stored_days).withColumn(
        "day", floor(col("id") / 100)
    )
    is_resent_day = col("day") == stored_days - 1
    is_late_arrival = col("id") % (2 * stored_days) == 0
    batch_df = existing_df.filter(is_resent_day | is_late_arrival)
    assert to_multiset(
        possible_matches(existing_df, batch_df, [col("id"), col("day")], "day")
    ) == to_multiset(batch_df)


@pytest.mark.parametrize(("partitions", "is_sliced"), [(200, False), (20_000, True)])
def test_hot_key_threshold_is_relative_to_partition_size(
    spark, monkeypatch, partitions, is_sliced
):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: partitions)
    mildly_skewed_key = when(col("id") % 1_250 == 0, -1).otherwise(col("id"))
    assert (
        list(joins.slices_of_hot_keys(spark.range(5_000_000), mildly_skewed_key))
        == [-1] * is_sliced
    )


def test_unseen_excludes_existing_rows_with_pre_gregorian_dates(spark, no_broadcast):
    df = make_dataframe(
        spark,
        "day date",
        [(day("0001-01-01"),), (day("1582-10-10"),), (day("2024-03-05"),)],
    )
    assert to_tuples(unseen(df, df, [col("day")], day="day")) == []
