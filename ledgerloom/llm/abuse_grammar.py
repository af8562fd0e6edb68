"""Rule-based toxicity scoring using five weighted transducers composed into a clause grammar.

A lexicon maps each token to its candidate roles. Each accepted path tags exactly one token as an attack (an insult
or threat), and the transducers scale its weight by context. "you are trash" and "I will kill you" score high, while
"take out the trash", "kill the process", "you are not an idiot" and "he called me an idiot" score low.
"""

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from enum import IntEnum, auto
from functools import cache, reduce
from typing import NamedTuple

import ahocorasick

from ledgerloom.llm.transducers import Arc, Transducer


class Role(IntEnum):
    """A token's role in a clause. ABUSE and THREAT are emitted by transducers and never appear in the input."""

    WORD = auto()
    INSULT = auto()
    VIOLENCE = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    COMMA = auto()
    ABUSE = auto()
    THREAT = auto()


ATTACKS = (Role.ABUSE, Role.THREAT)

# English context words and punctuation, grouped by role.
CONTEXT_WORDS = {
    Role.INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    Role.INTENT: "'ll deserve deserves going gonna hope shall should want wanna will",
    Role.TARGET: "you your yourself yourselves u ur him her them",
    Role.NEGATION: "'t hardly neither never no nobody nor not",
    Role.REPORT: "alleged called claimed claims quoted reported said says shouted testified told wrote",
    Role.QUOTE: '" “ ” „ « »',
    Role.COMMA: ",",
}
# English attack terms, grouped by weight. Lower-weighted terms also have benign meanings.
INSULTS = {
    5.0: "asshole assholes bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag",
    1.2: "clown disgusting dumb fool garbage jerk loser losers pathetic pig scum stupid trash ugly vermin worthless",
}
VIOLENCE = {
    10.0: "behead kill lynch murder slaughter stab strangle",
    6.0: "choke drown hurt punch shoot",
}

# Number of tokens over which an intent, negation or target applies.
CONTEXT_WINDOW = 4
# Multipliers applied to an attack's weight.
INTENSIFIER_FACTOR = 1.5
TARGETED_INSULT_FACTOR = 4.0
NO_INTENT_FACTOR = 0.5
UNTARGETED_THREAT_FACTOR = 0.05
NEGATION_FACTOR = 0.05
REPORTED_SPEECH_FACTOR = 0.1
# Prior log-odds that a text is toxic, before clause weights are added.
BASE_LOG_ODDS = -5.0
# Geometric decay applied to the clauses in a text and the attacks in a clause, in descending weight order,
# so weak matches don't accumulate over a long text.
ADDITIONAL_MATCH_FACTOR = 0.7
# Text length at which half of the lexicon's allowance for spurious matches applies.
LONG_TEXT_CHARS = 6_000

STEM_WILDCARD = "*"
WORDS = re.compile(r"[^\W\d_]+")

_TOKENS = re.compile(r"""'(?:t|ll)\b|[^\W\d_]+|["“”„«»,]""")
# A quotation belongs to the clause that introduces it, even if it spans multiple sentences.
_CLAUSES = re.compile(r"""(?:"[^"\n]*+"|“[^“”\n]*+”|[^.!?;\n])++""")


def _index_by_word(groups: Mapping) -> dict:
    return {word: value for value, words in groups.items() for word in words.split()}


@dataclass(frozen=True)
class Lexicon:
    """Attack terms with their log-odds weights, and context words with their roles. All entries are lowercase.

    A term ending in `*` matches by prefix. A word's weight is the sum over all matching terms.
    `allowance` is the maximum weight subtracted from a long text to offset spurious matches.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: _index_by_word(INSULTS)
    )
    violence: Mapping[str, float] = field(
        default_factory=lambda: _index_by_word(VIOLENCE)
    )
    context: Mapping[str, Role] = field(
        default_factory=lambda: _index_by_word(CONTEXT_WORDS)
    )
    allowance: float = 0.0


class Clause(NamedTuple):
    """A matched clause: its code point span [`start`, `end`) and the combined weight of its attacks."""

    start: int
    end: int
    weight: float


class ToxicityResult(NamedTuple):
    """The probability that a text is toxic, and the matched clauses behind that score."""

    score: float
    clauses: list[Clause]


class ClauseMatcher:
    """Finds and scores abusive clauses in text."""

    def __init__(self, lexicon: Lexicon):
        self._context = lexicon.context
        self._allowance = lexicon.allowance
        self._attacks = {Role.INSULT: lexicon.insults, Role.VIOLENCE: lexicon.violence}
        terms = [*lexicon.insults, *lexicon.violence]
        self._stem_lengths = sorted(
            {len(term) - 1 for term in terms if term.endswith(STEM_WILDCARD)}
        )
        self._beginnings = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in terms:
            self._beginnings.add_word(term.removesuffix(STEM_WILDCARD))
        self._beginnings.make_automaton()

    def judge(self, text: str) -> ToxicityResult:
        """Score a text from its matched clauses. Duplicate clauses count once."""
        clauses = self.clauses(text)
        weight_by_clause = {
            text[start:end].strip().lower(): weight for start, end, weight in clauses
        }
        weights = sorted(weight_by_clause.values(), reverse=True)
        evidence = sum(
            weight * ADDITIONAL_MATCH_FACTOR**rank
            for rank, weight in enumerate(weights)
        )
        log_odds = BASE_LOG_ODDS + max(
            evidence - self._allowance * length_factor(len(text)), 0
        )
        return ToxicityResult(1 / (1 + math.exp(-log_odds)), clauses)

    def clauses(self, text: str) -> list[Clause]:
        """Return the clauses the grammar accepts. Clauses without an attack term cannot match and are skipped."""
        if not self._may_attack(text.lower()):
            return []
        matched = []
        for clause in _CLAUSES.finditer(text):
            normalized = clause[0].lower().replace("’", "'")
            if self._may_attack(normalized) and (
                weight := self._weigh(_TOKENS.findall(normalized))
            ):
                matched.append(Clause(*clause.span(), weight))
        return matched

    def _weigh(self, tokens: list[str]) -> float:
        """Score a clause with one path per attack, using total / maximum path weight as the effective attack count."""
        candidate_roles = {token: self._readings(token) for token in set(tokens)}
        lattice = [candidate_roles[token] for token in tokens]
        num_attacks = sum(map(len, lattice)) - len(lattice)
        max_weight = clause_grammar().best_weight(lattice) if num_attacks else 0.0
        if num_attacks < 2:
            return max_weight
        effective_count = clause_grammar().total_weight(lattice) / max_weight
        return (
            max_weight
            * (1 - ADDITIONAL_MATCH_FACTOR**effective_count)
            / (1 - ADDITIONAL_MATCH_FACTOR)
        )

    def _may_attack(self, text: str) -> bool:
        """Return whether any word in the text starts with an attack term."""
        matches = self._beginnings.iter(text) if len(self._beginnings) else ()
        return any(
            end_index < length or not text[end_index - length].isalpha()
            for end_index, length in matches
        )

    def _readings(self, token: str) -> list[tuple[Role, float]]:
        terms = expand_terms(token, self._stem_lengths)
        attacks = [
            (role, sum(weights.get(term, 0) for term in terms))
            for role, weights in self._attacks.items()
        ]
        return [
            (self._context.get(token, Role.WORD), 1.0),
            *((role, weight) for role, weight in attacks if weight),
        ]


def expand_terms(word: str, stem_lengths: Iterable[int]) -> list[str]:
    """Return the word and its wildcard stems of the given lengths."""
    return [
        word,
        *(
            word[:length] + STEM_WILDCARD
            for length in stem_lengths
            if length <= len(word)
        ),
    ]


def length_factor(num_chars: float) -> float:
    """Return the fraction of the spurious-match allowance to apply: 0 for empty text, approaching 1 for long text."""
    return num_chars / (num_chars + LONG_TEXT_CHARS)


@cache
def clause_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    return reduce(
        Transducer.compose,
        [
            Transducer.from_rules(Role, False, _insult_arcs),
            Transducer.from_rules(Role, 0, _threat_arcs),
            Transducer.from_rules(Role, (None, 0), _target, _target_final_weight),
            Transducer.from_rules(Role, 0, _negation_arcs),
            Transducer.from_rules(Role, "direct", _reported_speech_arcs),
        ],
    )


def _insult_arcs(intensified: bool, role: Role) -> list[Arc]:
    """Rewrite INSULT as ABUSE, boosting its weight if it directly follows an intensifier."""
    if role is Role.INSULT:
        return [Arc(Role.ABUSE, False, INTENSIFIER_FACTOR if intensified else 1.0)]
    return [Arc(role, role is Role.INTENSIFIER)]


def _threat_arcs(reach: int, role: Role) -> list[Arc]:
    """Rewrite VIOLENCE as THREAT, down-weighting it unless an intent word precedes it within the context window."""
    if role is Role.VIOLENCE:
        return [Arc(Role.THREAT, 0, 1.0 if reach else NO_INTENT_FACTOR)]
    return [Arc(role, CONTEXT_WINDOW if role is Role.INTENT else max(reach - 1, 0))]


def _target(state: tuple[Role | None, int], role: Role) -> list[Arc]:
    """Accept exactly one attack, weighted by whether a target occurs within the context window on either side.

    The state holds the attack awaiting a target (or TARGET once matched) and the number of tokens left in the window.
    """
    attack, reach = state
    if role in ATTACKS:
        if attack:
            return []
        return (
            [_targeted_arc(role, role)]
            if reach
            else [Arc(role, (role, CONTEXT_WINDOW))]
        )
    if role is Role.TARGET and attack is None:
        return [Arc(role, (None, CONTEXT_WINDOW))]
    if role is Role.TARGET and reach:
        return [_targeted_arc(role, attack)]
    return [Arc(role, (attack, max(reach - 1, 0)))]


def _targeted_arc(role: Role, attack: Role) -> Arc:
    return Arc(
        role, (Role.TARGET, 0), TARGETED_INSULT_FACTOR if attack is Role.ABUSE else 1.0
    )


def _target_final_weight(state: tuple[Role | None, int]) -> float:
    return {
        None: 0.0,
        Role.TARGET: 1.0,
        Role.ABUSE: 1.0,
        Role.THREAT: UNTARGETED_THREAT_FACTOR,
    }[state[0]]


def _negation_arcs(reach: int, role: Role) -> list[Arc]:
    """Down-weight an attack that follows a negation within the context window, unless a comma separates them."""
    if role in ATTACKS:
        return [Arc(role, 0, NEGATION_FACTOR if reach else 1.0)]
    return [
        Arc(
            role,
            {Role.NEGATION: CONTEXT_WINDOW, Role.COMMA: 0}.get(role, max(reach - 1, 0)),
        )
    ]


def _reported_speech_arcs(state: str, role: Role) -> list[Arc]:
    """Down-weight an attack that follows a reporting verb, or appears in a quotation followed by one."""
    match state, role:
        case "direct", Role.REPORT:
            return [Arc(role, "reporting")]
        case "direct", Role.ABUSE | Role.THREAT:
            return [Arc(role, "attacked")]
        case "attacked", Role.QUOTE:
            return [Arc(role, "quoted")]
        case ("reporting", Role.ABUSE | Role.THREAT) | ("quoted", Role.REPORT):
            return [Arc(role, "reported", REPORTED_SPEECH_FACTOR)]
    return [Arc(role, state)]
