"""A weighted finite-state grammar for scoring abusive clauses.

A clause is a sequence of word roles. The insult and threat transducers may each mark one word as the
match, and a path must mark exactly one. The target, negation and reported-speech transducers then weight
that match by its context. Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

ROLES = OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, QUOTE, PAUSE = (
    "other insult threat target negation report quote pause".split()
)
_MARKED_ROLES = _MARKED_INSULT, _MARKED_THREAT = "marked insult", "marked threat"

# Weights for a match with and without a target.
_TARGETED_WEIGHTS = {_MARKED_INSULT: 1.5, _MARKED_THREAT: 2.0}
_UNTARGETED_WEIGHTS = {_MARKED_INSULT: 1.0, _MARKED_THREAT: 0.02}
_NEGATED, _REPORTED = 0.1, 0.15

# Scope, in words, of a target before a match, a target after a match, and a negation.
_TARGET_BEFORE = 5
_TARGET_AFTER = 2
_NEGATION_REACH = 3

Arc = tuple[str, float, Hashable]


class Transducer(NamedTuple):
    """A weighted FST. `arcs(state, symbol)` yields (output, weight, next state); `final` returns the final weight."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of `first` into `second`."""

    def arcs(state: tuple, symbol: str) -> Iterator[Arc]:
        for intermediate, first_weight, first_state in first.arcs(state[0], symbol):
            for output, second_weight, second_state in second.arcs(
                state[1], intermediate
            ):
                yield output, first_weight * second_weight, (first_state, second_state)

    return Transducer(
        (first.start, second.start),
        arcs,
        lambda state: first.final(state[0]) * second.final(state[1]),
    )


def insults() -> Transducer:
    def arcs(has_match: bool, symbol: str) -> Iterator[Arc]:
        yield symbol, 1.0, has_match
        if symbol == INSULT and not has_match:
            yield _MARKED_INSULT, 1.0, True

    return Transducer(False, arcs, lambda has_match: 1.0)


def build_threat_transducer() -> Transducer:
    def arcs(has_match: bool, symbol: str) -> Iterator[Arc]:
        if not (has_match and symbol in _MARKED_ROLES):
            yield symbol, 1.0, has_match or symbol in _MARKED_ROLES
        if symbol == THREAT and not has_match:
            yield _MARKED_THREAT, 1.0, True

    return Transducer(False, arcs, float)


def build_target_transducer() -> Transducer:
    """Build a transducer that weights matches by target. A target can precede or follow an insult but must follow a threat."""

    def arcs(state: tuple[str | None, int], symbol: str) -> Iterator[Arc]:
        pending_match, words_left = state
        if pending_match and symbol == TARGET:
            yield symbol, _TARGETED_WEIGHTS[pending_match], (None, 0)
        elif pending_match and (words_left == 1 or symbol == PAUSE):
            yield symbol, _UNTARGETED_WEIGHTS[pending_match], (None, 0)
        elif symbol == _MARKED_INSULT and words_left:
            yield symbol, _TARGETED_WEIGHTS[symbol], (None, 0)
        elif symbol in _MARKED_ROLES:
            yield symbol, 1.0, (symbol, _TARGET_AFTER)
        else:
            yield symbol, 1.0, (
                pending_match,
                _TARGET_BEFORE if symbol == TARGET else max(words_left - 1, 0),
            )

    return Transducer(
        (None, 0), arcs, lambda state: _UNTARGETED_WEIGHTS.get(state[0], 1.0)
    )


def build_negation_transducer() -> Transducer:
    """Build a transducer that downweights negated matches. A pause or a second negation ends the negation scope."""

    def arcs(words_left: int, symbol: str) -> Iterator[Arc]:
        if symbol in (NEGATION, PAUSE):
            yield symbol, 1.0, (
                _NEGATION_REACH if symbol == NEGATION and not words_left else 0
            )
        else:
            yield symbol, (
                _NEGATED if words_left and symbol in _MARKED_ROLES else 1.0
            ), max(words_left - 1, 0)

    return Transducer(0, arcs, lambda words_left: 1.0)


def build_reported_speech_transducer() -> Transducer:
    """Build a transducer that downweights matches in quotes or between a reporting verb and the end of the clause."""

    def arcs(speech_mode: str | None, symbol: str) -> Iterator[Arc]:
        if symbol == QUOTE:
            yield symbol, 1.0, None if speech_mode == QUOTE else QUOTE
        elif symbol == REPORT:
            yield symbol, 1.0, speech_mode or REPORT
        else:
            yield symbol, (
                _REPORTED if speech_mode and symbol in _MARKED_ROLES else 1.0
            ), speech_mode

    return Transducer(None, arcs, lambda speech_mode: 1.0)


class Grammar:
    """The five transducers composed into a single transition table of reachable states."""

    def __init__(self):
        composed = reduce(
            compose,
            [
                insults(),
                build_threat_transducer(),
                build_target_transducer(),
                build_negation_transducer(),
                build_reported_speech_transducer(),
            ],
        )
        states, self.table = [composed.start], []
        state_ids = {composed.start: 0}
        for state in states:
            self.table.append({role: [] for role in ROLES})
            for role in ROLES:
                for output, weight, next_state in composed.arcs(state, role):
                    if state_ids.setdefault(next_state, len(states)) == len(states):
                        states.append(next_state)
                    self.table[-1][role].append(
                        (output in _MARKED_ROLES, weight, state_ids[next_state])
                    )
        self.finals = [composed.final(state) for state in states]

    def weigh(self, clause: Iterable[tuple[str, float]]) -> float:
        """Score a clause of (role, strength) pairs. A word's strength applies only to the paths that mark it."""
        state_weights = {0: 1.0}
        for role, strength in clause:
            next_weights = defaultdict(float)
            for state, prefix_weight in state_weights.items():
                for is_match, weight, next_state in self.table[state][role]:
                    next_weights[next_state] += (
                        prefix_weight * weight * (strength if is_match else 1.0)
                    )
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
