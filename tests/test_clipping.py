import random

import pytest

from ledgerloom.operators.clipping import trim_outliers_iteratively
from tests.builders import make_dataframe
from tests.comparison import to_tuples


def reference_clip(values: list[int]) -> tuple:
    inliers, iterations = values, 0
    while len(
        trimmed := [v for v in inliers if v == 0 or v * len(inliers) < 3 * sum(inliers)]
    ) < len(inliers):
        inliers, iterations = trimmed, iterations + 1
    return (
        len(inliers),
        len(values) - len(inliers),
        sum(inliers),
        max(inliers),
        iterations,
    )


def edge_case_groups() -> list[list[int]]:
    rng = random.Random(5)
    return [
        [7],
        [0, 0],
        [0, 0, 2],
        [1, 100],
        [0] * 50 + [1, 1, 2, 3, 50],
        [1] * 9 + [10**18 - 1] * 3,
        [10**18 - 1] * 40,
        [2**power for power in range(14)],
        *(
            [int(rng.paretovariate(0.9)) for _ in range(rng.randrange(1, 120))]
            for _ in range(40)
        ),
    ]


@pytest.mark.parametrize("band_size", [1, 6, 100_000])
def test_trimming_matches_reference_for_any_band_size(spark, band_size):
    groups = edge_case_groups()
    df = make_dataframe(
        spark,
        "id int, size long",
        [(key, value) for key, group in enumerate(groups) for value in group],
    )
    result_df = trim_outliers_iteratively(
        df, "id", "size", factor=3, band_size=band_size
    )
    assert sorted(to_tuples(result_df)) == [
        (key, *reference_clip(group)) for key, group in enumerate(groups)
    ]


def test_rejects_factor_that_would_remove_all_rows(spark):
    with pytest.raises(ValueError, match="factor"):
        trim_outliers_iteratively(spark.range(1), "id", "id", factor=1)
