"""Learn corpus-specific insult terms for the clause grammar from labelled documents in any language.

Spark counts words and stems in the training examples, and terms found mostly in toxic examples become candidates.
A candidate is accepted if its toxic mentions are unlikely to be due to chance. Mentions are deduplicated by context
(the two adjacent words), so duplicates of a toxic text do not inflate the evidence for its harmless words. Weights
are then fitted by logistic regression on the score the grammar would assign if each mention were a plain clause.
Accepted terms use a shared weight plus a regularized per-term offset (partial pooling), so few labels are needed.
"""

import math
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from heapq import nsmallest
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from ledgerloom.llm.abuse_grammar import (
    BASE_LOG_ODDS,
    ADDITIONAL_MATCH_FACTOR,
    STEM_WILDCARD,
    WORDS,
    Lexicon,
    length_factor,
    expand_terms,
)
from ledgerloom.llm.corpus import document_id, select_id_and_text
from ledgerloom.llm.tasks import Batches, ColumnBatches, map_batches, split_text_batches
from ledgerloom.runtime.scratch import materialize, scratch_scope

# Words are also counted by prefixes of these lengths, so inflected forms share evidence.
STEM_LENGTHS = range(4, 9)
# Only the top-ranked mentions per example are used for fitting. Additional ones would contribute almost nothing.
MAX_MENTIONS_PER_EXAMPLE = 32
# Terms are ranked by their fraction of toxic mentions, smoothed with this pseudocount of non-toxic mentions.
PRIOR_STRENGTH = 10
# Expected fraction of an insult's mentions that occur in toxic texts.
INSULT_PRECISION = 0.9
# Minimum log-likelihood ratio (insult vs. random word) required to accept a term.
MIN_EVIDENCE = 10
# L2 penalties: one for the per-term offsets, one for the shared weight and the allowance.
OWN_PENALTY, SHARED_PENALTY = 2.0, 0.1
# Cap the allowance so that a single explicit threat makes a text of any length toxic.
MAX_ALLOWANCE = 5.0
GRADIENT_STEPS = 200
NEGLIGIBLE_WEIGHT = 0.05

_EXAMPLE_SCHEMA = "toxic boolean, characters long, words array<string>"


class _Example(NamedTuple):
    """A training example: its label, text length and the matched words used for fitting."""

    toxic: bool
    characters: int
    words: Sequence[str]


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = 20_000,
    min_support: int = 2,
    max_candidates: int = 100_000,
) -> Lexicon:
    """Refit the insult weights of `base_lexicon` and add new terms, using `labels` of doc_id and toxic (0 or 1).

    Trains on at most `max_examples` labelled documents, sampled by id hash, and on the top `max_candidates` terms
    that occur in at least `min_support` toxic examples. Null labels and null ids are ignored. A duplicated id is
    toxic if any of its labels is, and its lexicographically smallest text is used. Returns `base_lexicon` unchanged
    unless both classes have non-empty text.
    """
    valid_labels = labels.select(document_id(), col("toxic").cast("boolean")).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    labelled = select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
    with scratch_scope():
        texts = materialize(
            labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")),
            "examples",
        )
        nontoxic_counts = _select_candidate_terms(
            texts, base_lexicon, min_support, max_candidates
        )
        toxic_contexts = _count_toxic_contexts(texts, frozenset(nontoxic_counts))
        ranks = {
            term: rank
            for rank, term in enumerate({**base_lexicon.insults, **nontoxic_counts})
        }
        examples = [
            _Example(*row)
            for row in map_batches(
                texts, partial(_find_mentions, ranks), _EXAMPLE_SCHEMA
            ).collect()
        ]
    if len({example.toxic for example in examples if example.characters}) < 2:
        return base_lexicon
    return _fit_lexicon(
        base_lexicon,
        _filter_supported_terms(
            base_lexicon, examples, toxic_contexts, nontoxic_counts
        ),
        examples,
    )


def _select_candidate_terms(
    texts: DataFrame, base_lexicon: Lexicon, min_support: int, limit: int
) -> dict[str, int]:
    """Return non-toxic mention counts for mostly toxic terms, ordered by descending smoothed toxic fraction."""
    counts = map_batches(
        texts, _count_terms, "term string, support long, toxic long, total long"
    ).groupBy("term")
    counts = counts.agg(
        *(F.sum(name).alias(name) for name in ("support", "toxic", "total"))
    )
    is_eligible = ~col("term").isin([*base_lexicon.violence, *base_lexicon.context])
    candidates = counts.filter(
        is_eligible
        & (col("support") >= min_support)
        & (2 * col("toxic") >= col("total"))
    )
    ranked = candidates.orderBy(
        desc(col("toxic") / (col("total") + PRIOR_STRENGTH)), "term"
    )
    return {row.term: row.total - row.toxic for row in ranked.take(limit)}


def _count_terms(batches: Batches) -> ColumnBatches:
    """Yield each term's toxic document frequency, toxic mentions and total mentions. Words count once per text."""
    for batch in split_text_batches(batches):
        support, toxic_counts, word_counts, totals = (
            Counter(),
            Counter(),
            Counter(),
            Counter(),
        )
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            words = set(WORDS.findall(text.lower()))
            word_counts.update(words)
            if toxic:
                terms = [
                    term for word in words for term in expand_terms(word, STEM_LENGTHS)
                ]
                toxic_counts.update(terms)
                support.update(set(terms))
        for word, count in word_counts.items():
            for term in expand_terms(word, STEM_LENGTHS):
                totals[term] += count
        yield list(totals), *(
            [counts.get(term, 0) for term in totals]
            for counts in (support, toxic_counts, totals)
        )


def _count_toxic_contexts(texts: DataFrame, candidates: frozenset[str]) -> Counter[str]:
    """Count the distinct contexts of each candidate across the full text of the toxic examples."""
    contexts = map_batches(
        texts.filter("toxic"),
        partial(_find_contexts, candidates),
        "term string, context long",
    )
    return Counter(dict(contexts.distinct().groupBy("term").count().collect()))


def _find_contexts(candidates: frozenset[str], batches: Batches) -> ColumnBatches:
    """Yield candidates and their context hashes, one per word per text to match how non-toxic mentions are counted."""
    for batch in split_text_batches(batches):
        mentions = set()
        for text in batch["text"].to_pylist():
            words = WORDS.findall(text.lower())
            max_hash_by_word = {}
            for index, word in enumerate(words):
                max_hash_by_word[word] = max(
                    max_hash_by_word.get(word, 0), _context(words, index)
                )
            mentions.update(max_hash_by_word.items())
        pairs = [
            (term, context)
            for word, context in mentions
            for term in expand_terms(word, STEM_LENGTHS)
            if term in candidates
        ]
        yield [term for term, _ in pairs], [context for _, context in pairs]


def _context(words: Sequence[str], index: int) -> int:
    """Hash the word at `index` together with its two adjacent words."""
    return zlib.crc32(" ".join(words[max(index - 1, 0) : index + 2]).encode())


def _find_mentions(ranks: Mapping[str, int], batches: Batches) -> ColumnBatches:
    """Yield the `_Example` columns, keeping each text's top-ranked distinct mentions of the terms in `ranks`."""
    for batch in split_text_batches(batches):
        texts = batch["text"].to_pylist()
        word_lists = [WORDS.findall(text.lower()) for text in texts]
        word_ranks = {
            word: min(term_ranks)
            for word in set(chain.from_iterable(word_lists))
            if (
                term_ranks := [
                    ranks[term]
                    for term in expand_terms(word, STEM_LENGTHS)
                    if term in ranks
                ]
            )
        }
        matched_words = []
        for words in word_lists:
            mentions = {
                (word_ranks[word], word, _context(words, i))
                for i, word in enumerate(words)
                if word in word_ranks
            }
            matched_words.append(
                [word for _, word, _ in nsmallest(MAX_MENTIONS_PER_EXAMPLE, mentions)]
            )
        yield batch["toxic"], list(map(len, texts)), matched_words


def _filter_supported_terms(
    base_lexicon: Lexicon,
    examples: Sequence[_Example],
    contexts: Counter[str],
    nontoxic_counts: Mapping[str, int],
) -> list[str]:
    """Return candidates with enough evidence. If a stem covers another term, keep only the better supported one."""
    text_lengths = [example.characters for example in examples]
    base_rate = np.average(
        [example.toxic for example in examples], weights=text_lengths
    )
    precision = max(INSULT_PRECISION, (1 + base_rate) / 2)
    toxic_llr = math.log(precision / base_rate)
    nontoxic_llr = math.log((1 - base_rate) / (1 - precision))
    evidence = {
        term: toxic_llr * contexts[term] - nontoxic_llr * count
        for term, count in nontoxic_counts.items()
    }

    def get_parent_stems(term: str) -> set[str]:
        return set(expand_terms(term.removesuffix(STEM_WILDCARD), STEM_LENGTHS)[1:]) - {
            term
        }

    accepted = []
    lexicon_terms = {
        *base_lexicon.insults,
        *base_lexicon.violence,
        *base_lexicon.context,
    }
    excluded_stems = set().union(*map(get_parent_stems, lexicon_terms))
    for term in sorted(
        evidence,
        key=lambda term: (
            -evidence[term],
            term.endswith(STEM_WILDCARD),
            -len(term),
            term,
        ),
    ):
        if (
            evidence[term] >= MIN_EVIDENCE
            and term not in excluded_stems
            and lexicon_terms.isdisjoint(get_parent_stems(term))
        ):
            accepted.append(term)
            lexicon_terms.add(term)
            excluded_stems |= get_parent_stems(term)
    return accepted


def _fit_lexicon(
    base_lexicon: Lexicon, accepted: Sequence[str], examples: Sequence[_Example]
) -> Lexicon:
    """Fit the weights and the allowance by gradient descent with per-parameter adaptive learning rates."""
    priors = {**base_lexicon.insults, **dict.fromkeys(accepted, 0.0)}
    term_to_id = {term: term_id for term_id, term in enumerate(priors)}
    mentions = [
        (example_id, term_to_id[term])
        for example_id, example in enumerate(examples)
        for word in example.words
        for term in expand_terms(word, STEM_LENGTHS)
        if term in term_to_id
    ]
    example_ids, term_ids = np.array(mentions, np.int64).reshape(-1, 2).T
    labels = np.array([example.toxic for example in examples])
    length_factors = np.array(
        [length_factor(example.characters) for example in examples]
    )
    prior_weights = np.array(list(priors.values()))
    is_pooled = np.isin(list(priors), accepted)
    discounts_by_rank = ADDITIONAL_MATCH_FACTOR ** (
        np.arange(len(mentions)) - np.searchsorted(example_ids, example_ids)
    )

    # Parameter vector: the shared weight, the allowance, then one offset per term.
    params = np.concatenate([[0.0, base_lexicon.allowance], np.zeros(len(priors))])
    penalties = np.concatenate(
        [[SHARED_PENALTY] * 2, np.full(len(priors), OWN_PENALTY)]
    )
    squared_gradients = np.ones(len(params))
    discounts = np.empty(len(mentions))

    def compute_weights() -> np.ndarray:
        return np.maximum(prior_weights + params[0] * is_pooled + params[2:], 0)

    for step in range(GRADIENT_STEPS):
        mention_weights = compute_weights()[term_ids]
        discounts[np.lexsort((-mention_weights, example_ids))] = discounts_by_rank
        scores = (
            np.bincount(example_ids, mention_weights * discounts, len(examples))
            - params[1] * length_factors
        )
        errors = 1 / (1 + np.exp(-BASE_LOG_ODDS - np.maximum(scores, 0))) - labels

        term_gradients = np.bincount(
            term_ids, errors[example_ids] * discounts, len(priors)
        )
        gradients = (
            np.concatenate(
                [
                    [
                        term_gradients @ is_pooled,
                        -errors @ (length_factors * (scores > 0)),
                    ],
                    term_gradients,
                ]
            )
            + penalties * params
        )
        squared_gradients = 0.9 * squared_gradients + gradients**2
        params -= gradients / np.sqrt((squared_gradients + 1) * (1 + step / 10))
        params[1] = np.clip(params[1], 0, MAX_ALLOWANCE)

    insults = {
        term: weight
        for term, weight in zip(priors, compute_weights().tolist())
        if weight > NEGLIGIBLE_WEIGHT
    }
    return replace(base_lexicon, insults=insults, allowance=float(params[1]))
