"""A weighted grammar for abusive clauses, built as a cascade of five transducers over word classes.

Each path through the cascade matches one insult or threat in a clause. The path weight reflects
the context: higher if the match targets someone, lower if it is negated or is reported speech.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from functools import reduce

import ahocorasick

from tocsin.llm.transducers import Arc, Transducer, compose, build_transition_tables

# Closed word classes in English, German, French and Spanish, plus punctuation.
_WORD_CLASSES = {
    "target": "you your yourself yourselves  du dich dir euch  tu te toi vous  tú usted eres",
    "speaker": "i we  ich wir  je nous  yo nosotros",
    "intent": "will ll shall gonna going  werde werden  vais allons  voy vamos",
    "negator": "not no never nobody  nicht kein keine nie  pas jamais aucun  nunca ningún",
    "report": "said says wrote called calls claimed shouted  sagte nannte  dit traité  dijo llamó",
    "contrast": "but however  aber sondern  mais  pero sino",
    "quote": '" “ ” „ « »',
    "pause": ", :",
}
# Violent verbs and common insults in the same languages. Additional insults are learned.
VIOLENT_VERBS = frozenset(
    "kill murder stab shoot strangle hurt  töten umbringen  tuer frapper  matar matarte".split()
)
INSULTS = frozenset(
    "idiot moron imbecile jerk  dummkopf trottel  crétin abruti  idiota imbécil".split()
)

# Context multipliers applied to the weight of a match.
_TARGETED_WEIGHT = 3.0
_UNTARGETED_WEIGHTS = {"INSULT": 1.0, "THREAT": 0.05}
_NO_INTENT_WEIGHT = 0.25
_NEGATED_WEIGHT = 0.05
_REPORTED_SPEECH_WEIGHT = 0.2
# Scope, in words, of a target, intent marker or negator.
_SCOPE_WORDS = 4

_SHORTEST_STEM, _LONGEST_STEM = 4, 8
_WORD_PATTERN = re.compile(r"\w+")
_TOKEN_PATTERN = re.compile(r'\w+|["“”„«»,:]')
_CLAUSE_END_PATTERN = re.compile(r'[.!?;]+["“”»]?|\n')


def _update_remaining_scope(remaining: int, symbol: str, trigger: str) -> int:
    """Return the number of words left in the latest `trigger`'s scope after reading `symbol`."""
    if symbol == trigger:
        return _SCOPE_WORDS
    return 0 if symbol == "contrast" else max(remaining - 1, 0)


def _insult_arcs(matched: bool, symbol: str) -> Iterator[Arc]:
    """Optionally tag one insult as the match."""
    yield matched, symbol, 1.0
    if symbol == "insult" and not matched:
        yield True, "INSULT", 1.0


def _threat_arcs(intent: int | None, symbol: str) -> Iterator[Arc]:
    """Tag a violent verb as the match on paths with no insult. The state is None after a match."""
    if intent is None:
        if symbol != "INSULT":
            yield None, symbol, 1.0
        return
    yield (
        None
        if symbol == "INSULT"
        else _update_remaining_scope(intent, symbol, "intent")
    ), symbol, 1.0
    if symbol == "violence":
        yield None, "THREAT", 1.0 if intent else _NO_INTENT_WEIGHT


def _target_arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
    """Upweight a match near a target. The state tracks a match that has no target yet."""
    pending_match, scope = state
    if symbol in _UNTARGETED_WEIGHTS:
        yield (
            ((None, 0), symbol, _TARGETED_WEIGHT)
            if scope
            else ((symbol, _SCOPE_WORDS), symbol, 1.0)
        )
    elif not pending_match:
        yield (None, _update_remaining_scope(scope, symbol, "target")), symbol, 1.0
    elif symbol == "target" and scope:
        yield (None, 0), symbol, _TARGETED_WEIGHT
    else:
        yield (
            pending_match,
            _update_remaining_scope(scope, symbol, pending_match),
        ), symbol, 1.0


def _negation_arcs(scope: int, symbol: str) -> Iterator[Arc]:
    """Downweight a match in a negator's scope. A comma or colon ends the scope."""
    weight = _NEGATED_WEIGHT if scope and symbol in _UNTARGETED_WEIGHTS else 1.0
    yield (
        0 if symbol == "pause" else _update_remaining_scope(scope, symbol, "negator")
    ), symbol, weight


def _reported_speech_arcs(voice: str, symbol: str) -> Iterator[Arc]:
    """Downweight a match in quotes, or after a reporting verb whose subject is not the author."""
    weight = (
        _REPORTED_SPEECH_WEIGHT
        if voice in ("quoted", "reported") and symbol in _UNTARGETED_WEIGHTS
        else 1.0
    )
    if symbol == "quote":
        voice = "own" if voice == "quoted" else "quoted"
    elif (voice, symbol) == ("own", "report"):
        voice = "reported"
    elif voice in ("own", "speaker") or (voice, symbol) == ("reported", "contrast"):
        voice = "speaker" if symbol == "speaker" else "own"
    yield voice, symbol, weight


def _build_cascade() -> Transducer:
    stages = [
        Transducer(False, _insult_arcs),
        Transducer(0, _threat_arcs, lambda intent: float(intent is None)),
        Transducer(
            (None, 0),
            _target_arcs,
            lambda state: _UNTARGETED_WEIGHTS.get(state[0], 1.0),
        ),
        Transducer(0, _negation_arcs),
        Transducer("own", _reported_speech_arcs),
    ]
    return reduce(compose, stages)


def _normalized(text: str) -> str:
    return (
        unicodedata.normalize("NFKC", text)
        .lower()
        .replace("’", "'")
        .replace("n't", " not")
    )


def _expand_with_stems(words: Collection[str]) -> set[str]:
    """Return the words and their stems (prefixes that inflected forms may share)."""
    lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    return {word[:n] + "*" for n in lengths for word in words if len(word) > n}.union(
        words
    )


def terms_in(text: str) -> set[str]:
    """Return all words and stems in `text`, formatted as lexicon terms."""
    return _expand_with_stems(set(_WORD_PATTERN.findall(_normalized(text))))


class Grammar:
    """The transducer cascade over a lexicon of `terms`: words, and stems ending in an asterisk."""

    def __init__(self, terms: Collection[str]) -> None:
        self._terms = frozenset(terms)
        self._classes = {
            word: name
            for name, words in _WORD_CLASSES.items()
            for word in words.split()
        }
        self._tables = build_transition_tables(
            _build_cascade(), [*_WORD_CLASSES, "insult", "violence", "other"]
        )
        self._spotter = ahocorasick.Automaton()
        for term in self._terms:
            self._spotter.add_word(term.rstrip("*"), term)
        self._spotter.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[str, dict[str, float]]]:
        """Yield each matching clause with the total path weight of each matched term."""
        text = _normalized(text)
        if self._may_match(text):
            for clause in filter(self._may_match, _CLAUSE_END_PATTERN.split(text)):
                if weights := self._forward(_TOKEN_PATTERN.findall(clause)):
                    yield clause.strip(), weights

    def _may_match(self, text: str) -> bool:
        return bool(self._terms) and any(self._spotter.iter(text))

    def _forward(self, tokens: list[str]) -> dict[str, float]:
        """Run the forward algorithm, summing paths that share a state and matched terms."""
        paths = {(0, frozenset()): 1.0}
        for token in tokens:
            terms = self._terms & _expand_with_stems([token])
            abuse_class = "violence" if token in VIOLENT_VERBS else "insult"
            symbol = self._classes.get(token, abuse_class if terms else "other")
            next_paths = defaultdict(float)
            for (state, matched), weight in paths.items():
                for next_state, output, arc_weight in self._tables.arcs[state][symbol]:
                    next_paths[
                        next_state, terms if output in _UNTARGETED_WEIGHTS else matched
                    ] += (weight * arc_weight)
            paths = next_paths
        weights = defaultdict(float)
        for (state, matched), weight in paths.items():
            for term in sorted(matched):
                weights[term] += weight * self._tables.final[state]
        return weights
