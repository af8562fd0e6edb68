"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm import jobs
from ledgerloom.llm.abuse_grammar import ClauseMatcher, Lexicon
from ledgerloom.llm.lexicon_learning import (
    MAX_MENTIONS_PER_EXAMPLE,
    MAX_ALLOWANCE,
    learn_lexicon,
)
from ledgerloom.llm.toxicity import drop_toxic, score_toxicity
from ledgerloom.llm.transducers import Arc, Transducer
from tests.builders import make_dataframe
from tests.comparison import to_multiset, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def score(text: str, lexicon: Lexicon = Lexicon()) -> float:
    return ClauseMatcher(lexicon).judge(text).score


def test_composition_applies_transducers_in_sequence():
    swap = Transducer.from_rules(
        "ab", 0, lambda _, symbol: [Arc("b" if symbol == "a" else "a", 0, 2.0)]
    )
    even_bs = Transducer.from_rules(
        "ab", True, lambda even, symbol: [Arc(symbol, even != (symbol == "b"))], float
    )
    composed = swap.compose(even_bs)
    assert [
        composed.best_weight([(symbol, 1.0)] for symbol in text)
        for text in ("aab", "abb")
    ] == [8.0, 0.0]
    assert composed.best_weight([[("a", 1.0), ("b", 0.25)]]) == 0.5
    assert composed.total_weight([[("a", 1.0), ("b", 0.25)]] * 2) == 4.0 + 0.25


@pytest.mark.parametrize(
    "toxic, harmless",
    [
        ("You are trash.", "Take out the trash."),
        ("You are an idiot.", "You aren’t an idiot."),
        ("No, you are a moron!", "You are not a moron!"),
        ("I will kill you.", "I will kill the process."),
        ("I'll strangle you", "I will never strangle you"),
        ("Go kill yourself", "Weeds kill crops. You should know."),
        ("You idiot. I will hurt you.", 'He shouted "You idiot. I will hurt you."'),
        ('"You idiot"', '"You idiot," she said.'),
        ("A pathetic, worthless, stupid idiot", "the trash " * 5_000),
        ("She said so. You are a pathetic clown", "The trash. " * 5_000),
    ],
    ids=lambda text: text[:30],
)
def test_score_depends_on_clause_context(toxic, harmless):
    assert score(harmless) < 0.3 <= score(toxic) <= 1


def test_clause_offsets_and_intensifier_weight():
    text = "İ😀 fine. Total idiot! An idiot"
    first, second = ClauseMatcher(Lexicon()).clauses(text)
    assert [text[clause.start : clause.end] for clause in (first, second)] == [
        " Total idiot",
        " An idiot",
    ]
    assert math.isclose(first.weight, 1.5 * second.weight)


def test_scores_every_match_in_a_clause_and_deduplicates_clauses():
    assert math.isclose(score("A clown and a loser"), score("A clown. And a loser"))
    assert score("A clown. " * 9) == score("A clown.") < score("A clown and a loser")


def test_length_allowance_tolerates_isolated_insult_but_not_threat():
    lexicon = Lexicon(allowance=MAX_ALLOWANCE)
    long_text = prose(1, 60_000)
    assert score(f"{long_text}. An idiot", lexicon) < 0.3 < score("An idiot", lexicon)
    assert score(f"{long_text}. I will kill you", lexicon) > 0.3


def test_learn_lexicon_finds_toxic_stems_and_ignores_cooccurring_words(spark):
    toxic_rows = [
        (doc_id, f"{prose(doc_id, 30)} zorgblat{'aeiou'[doc_id % 5]}")
        for doc_id in range(10)
    ]
    duplicate_rows = [
        (doc_id, "a bystander of the zorgblata") for doc_id in range(10, 16)
    ]
    clean_rows = [
        (doc_id, f"{prose(doc_id, 30)} the moron of a plant")
        for doc_id in range(16, 60)
    ]
    labels = [(doc_id, int(doc_id < 16)) for doc_id in range(60)] + [
        (0, 0),
        (None, 1),
        (900, 1),
        (903, None),
        (777, 1),
    ]
    docs_df = documents(
        spark, [*toxic_rows, *duplicate_rows, *clean_rows, *EDGE_CASE_ROWS]
    )
    lexicon = learn_lexicon(
        docs_df, make_dataframe(spark, "doc_id long, toxic int", labels)
    )
    assert {term[:4] for term in lexicon.insults.keys() - Lexicon().insults.keys()} == {
        "zorg"
    }
    assert (
        score("Such zorgblatting.", lexicon)
        > 0.3
        > score("That is not zorgblatting.", lexicon)
    )
    assert score("a moron", lexicon) < 0.3 < score("a moron")


def test_frequent_term_does_not_prevent_learning_rarer_insult(spark):
    toxic_texts = [
        " zorgblat ".join(prose(seed, 2 * MAX_MENTIONS_PER_EXAMPLE).split())
        for seed in range(20)
    ]
    toxic_rows = [
        (doc_id, f"{text} quibfyx" if doc_id < 10 else text)
        for doc_id, text in enumerate(toxic_texts)
    ]
    clean_rows = [(doc_id, prose(doc_id, 200)) for doc_id in range(20, 120)]
    labels_df = make_dataframe(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id < 20)) for doc_id in range(120)],
    )
    lexicon = learn_lexicon(documents(spark, [*toxic_rows, *clean_rows]), labels_df)
    assert lexicon.insults.keys() - Lexicon().insults.keys() == {"zorgblat", "quibfyx"}


def test_empty_input_returns_seed_lexicon_and_no_scores(spark):
    assert (
        learn_lexicon(
            documents(spark, []), make_dataframe(spark, "doc_id long, toxic int", [])
        )
        == Lexicon()
    )
    assert to_tuples(score_toxicity(documents(spark, []), Lexicon())) == []


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (7, f"{prose(7, 60_000)}. You idiot")])
    flags_df = score_toxicity(docs_df, Lexicon()).selectExpr("doc_id", "score > 0.01")
    assert to_multiset(flags_df) == Counter(
        [(7, True), *((doc_id, False) for doc_id, _ in EDGE_CASE_ROWS)]
    )
    assert to_multiset(drop_toxic(docs_df, Lexicon(), 0.3)) == to_multiset(
        documents(spark, EDGE_CASE_ROWS)
    )


@pytest.fixture(scope="module")
def held_out(spark, large_data, tmp_path_factory) -> dict[int, tuple[int, int]]:
    """Return (label, prediction) for each held-out document, keyed by document ID."""
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(f"{large_data}/labels.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    # Flip the held-out labels in the job's input so that label leakage would degrade its predictions.
    data_dir = tmp_path_factory.mktemp("labelled")
    input_labels = [labels[doc_id] ^ (doc_id in held_out_ids) for doc_id in labels]
    pq.write_table(
        pa.table({"doc_id": list(labels), "toxic": input_labels}),
        data_dir / "labels.parquet",
    )
    (data_dir / "documents.parquet").symlink_to(f"{large_data}/documents.parquet")

    rows = [
        row
        for row in jobs.toxicity_scores(spark, str(data_dir)).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert {row.doc_id for row in rows} == held_out_ids
    return {row.doc_id: (labels[row.doc_id], row.predicted) for row in rows}


def test_learned_lexicon_outperforms_seed_lexicon_on_held_out_data(
    held_out, large_data
):
    rows = [
        row
        for row in pq.read_table(f"{large_data}/documents.parquet").to_pylist()
        if row["doc_id"] in held_out
    ]
    baseline_errors = sum(
        (score(row["text"]) >= 0.3) != held_out[row["doc_id"]][0] for row in rows
    )
    assert (
        sum(label != predicted for label, predicted in held_out.values())
        < baseline_errors / 3
    )


@pytest.mark.xfail(
    strict=True,
    reason="a target not yet met: on 3,000 labels it finds about 14 documents per error",
)
def test_held_out_true_positives_exceed_twenty_per_error(held_out):
    confusion_matrix = Counter(held_out.values())
    assert confusion_matrix[1, 1] > 20 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    ), confusion_matrix
