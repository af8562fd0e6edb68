import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, ntile, row_number

from ledgerloom.operators.keys import with_consecutive_keys, with_unique_keys
from ledgerloom.operators.ranking import (
    with_position,
    with_ntile,
    with_exclusive_cumsum,
)
from tests.builders import make_dataframe
from tests.comparison import to_multiset, to_tuples


@pytest.fixture(autouse=True)
def many_ranges(settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def values(spark, row_count: int):
    """Return a skewed DataFrame in which about half of the rows have a `value` of 0."""
    return spark.range(row_count).withColumn(
        "value", greatest(lit(0), F.hash("id") % 100)
    )


def test_with_position_matches_global_row_number(spark):
    df = values(spark, 5_000)
    expected_df = df.withColumn(
        "position", row_number().over(Window.orderBy("value", "id"))
    )
    assert to_multiset(with_position(df, ["value", "id"])) == to_multiset(expected_df)


@pytest.mark.parametrize("count", [0, 1, 3, 6, 1_003])
def test_with_ntile_matches_global_ntile(spark, count):
    df = values(spark, count)
    expected_df = df.withColumn("tile", ntile(4).over(Window.orderBy("value", "id")))
    assert to_multiset(with_ntile(df, ["value", "id"], 4)) == to_multiset(expected_df)


def test_consecutive_keys_follow_code_point_order_after_max_existing_key(spark):
    new_df = make_dataframe(spark, "name string", [("😀",), ("a",), ("Ａ",), ("Z",)])
    existing_df = make_dataframe(spark, "key long", [(3,), (40,)])
    assert sorted(
        to_tuples(with_consecutive_keys(new_df, existing_df, "key", ["name"]))
    ) == [
        ("Z", 41),
        ("a", 42),
        ("Ａ", 43),
        ("😀", 44),
    ]


def test_unique_keys_start_at_one_for_empty_table(spark):
    keys = [
        key
        for (key,) in to_tuples(
            with_unique_keys(
                spark.range(100), make_dataframe(spark, "key long", []), "key"
            ),
            "key",
        )
    ]
    assert len(set(keys)) == 100 and min(keys) == 1


def test_unique_keys_are_contiguous_across_partitions(spark):
    keyed_df = with_unique_keys(
        spark.range(0, 30, numPartitions=40),
        make_dataframe(spark, "key long", [(7,)]),
        "key",
    )
    assert sorted(key for (key,) in to_tuples(keyed_df, "key")) == list(range(8, 38))


def test_with_exclusive_cumsum_matches_global_running_sum(spark):
    df = values(spark, 2_000)
    expected_df = df.withColumn(
        "before", F.sum("id").over(Window.orderBy("value", "id")) - col("id")
    )
    assert to_multiset(
        with_exclusive_cumsum(df, ["value", "id"], "id", "before")
    ) == to_multiset(expected_df)
