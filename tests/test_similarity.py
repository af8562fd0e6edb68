import random
from collections import Counter
from itertools import combinations

import pytest

from ledgerloom.operators.similarity import find_similar_texts
from tests.builders import make_dataframe
from tests.comparison import to_tuples


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        diagonal, costs[0] = costs[0], row
        for column, char_b in enumerate(b, 1):
            diagonal, costs[column] = costs[column], min(
                costs[column] + 1, costs[column - 1] + 1, diagonal + (char_a != char_b)
            )
    return costs[-1]


def misspelt_texts(seed: int) -> list[tuple[int, str]]:
    """Generate (blocking key, text) pairs by randomly editing synthetic strings of 0 to 60 characters."""
    rng, alphabet = random.Random(seed), "abé 😀"
    texts = []
    for length in [0, 1, 2, 3, 4, 7, 12, 35, 37, 39, 60]:
        word = rng.choices(alphabet, k=length)
        for _ in range(9):
            edited = list(word)
            for _ in range(rng.randrange(4)):
                index = rng.randrange(len(edited) + 1)
                edited[index : index + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.append((rng.choice([1, 1, 1, 2]), "".join(edited)))
    return texts


@pytest.mark.parametrize(
    "texts_per_character", [0, 0.25, 10_000], ids=["deletions", "both", "pieces"]
)
@pytest.mark.parametrize("max_edits", [1, 2])
def test_similar_pairs_match_brute_force_comparison(
    spark, texts_per_character, max_edits
):
    texts = misspelt_texts(seed=max_edits)
    expected_pairs = Counter(
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in combinations(sorted(set(texts)), 2)
        if block == other_block and edit_distance(a, b) <= max_edits
    )
    df = make_dataframe(
        spark, "born int, name string", [*texts, (None, "ab"), (None, "ab "), (1, None)]
    )
    actual_pairs = to_tuples(
        find_similar_texts(df, "born", "name", max_edits, texts_per_character)
    )
    assert (
        Counter(
            (block, *sorted([a, b]), distance) for block, a, b, distance in actual_pairs
        )
        == expected_pairs
    )
