"""Pattern grammar for abusive language, composed of five weighted finite-state transducers.

Each transducer reads a clause as a sequence of word classes, rewrites some of them, and assigns a
weight to each transition. Composition multiplies the weights. Only ``ATTACK`` and ``AIMED`` outputs
contribute to the clause's score.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple


class Symbol(IntEnum):
    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    HARM = 3
    INTENT = 4
    PERSON = 5
    REFLEXIVE = 6
    NEGATOR = 7
    REPORTER = 8
    QUOTE = 9
    SPEAKER = 10
    COMMA = 11
    # The following symbols are only emitted by transducers.
    THREAT = 12
    ATTACK = 13
    AIMED = 14


Arc = tuple[Hashable, Symbol, float]

_SCORED_SYMBOLS = (Symbol.ATTACK, Symbol.AIMED)


class Transducer(NamedTuple):
    """Deterministic transducer. ``step`` maps (state, symbol) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def step(state: tuple, symbol: Symbol) -> Arc:
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


def _with_comma_self_loops(transducer: Transducer) -> Transducer:
    """Add a self-loop to every state so that commas pass through unchanged."""

    def step(state: Hashable, symbol: Symbol) -> Arc:
        return (
            (state, symbol, 1.0)
            if symbol is Symbol.COMMA
            else transducer.step(state, symbol)
        )

    return Transducer(transducer.start, step)


def _insult_transition(intensified: bool, symbol: Symbol) -> Arc:
    """Rewrite an insult as ``ATTACK``, with a higher weight after an intensifier: "utter idiot"."""
    if symbol is Symbol.INSULT:
        return False, Symbol.ATTACK, 1.5 if intensified else 1.0
    return symbol is Symbol.INTENSIFIER, symbol, 1.0


def _threat_transition(reach: int, symbol: Symbol) -> Arc:
    """Rewrite a harm verb shortly after an intent word as ``THREAT``: "will find and hurt"."""
    if symbol is Symbol.HARM and reach:
        return 0, Symbol.THREAT, 1.0
    return 3 if symbol is Symbol.INTENT else max(reach - 1, 0), symbol, 1.0


def _target_transition(state: tuple[Symbol, int], symbol: Symbol) -> Arc:
    """Emit ``AIMED`` when a person precedes an attack ("you are an idiot") or follows a threat."""
    last_cue, reach = state
    if symbol is Symbol.ATTACK and last_cue is Symbol.PERSON:
        return state, Symbol.AIMED, 3.0
    is_threatened = symbol is Symbol.PERSON and last_cue is Symbol.THREAT
    is_incited = symbol is Symbol.REFLEXIVE and last_cue in (Symbol.THREAT, Symbol.HARM)
    if is_threatened or is_incited:
        return (Symbol.PERSON, 4), Symbol.AIMED, 4.0
    window_sizes = {Symbol.PERSON: 4, Symbol.THREAT: 3, Symbol.HARM: 1}
    if symbol in window_sizes:
        return (symbol, window_sizes[symbol]), symbol, 1.0
    return (last_cue, reach - 1) if reach > 1 else (Symbol.WORD, 0), symbol, 1.0


def _negation_transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
    """Heavily downweight attacks shortly after a negator: "not an idiot", "would never hurt you".

    A person or intent word directly after a comma ends the negation scope:
    "not kidding, you idiot".
    """
    reach, after_comma = state
    if symbol is Symbol.COMMA:
        return (reach, reach > 0), symbol, 1.0
    if after_comma and symbol in (Symbol.PERSON, Symbol.INTENT):
        reach = 0
    weight = 0.1 if reach and symbol in _SCORED_SYMBOLS else 1.0
    return (4 if symbol is Symbol.NEGATOR else max(reach - 1, 0), False), symbol, weight


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
    """Downweight attacks in quotations or reported speech: "she called him an idiot".

    First-person reporting verbs do not reduce the weight: "I said you are an idiot".
    """
    reported, quoted, after_speaker = state
    weight = 0.2 if (reported or quoted) and symbol in _SCORED_SYMBOLS else 1.0
    reported |= symbol is Symbol.REPORTER and not after_speaker
    return (
        (reported, quoted ^ (symbol is Symbol.QUOTE), symbol is Symbol.SPEAKER),
        symbol,
        weight,
    )


CASCADE = (
    _with_comma_self_loops(Transducer(False, _insult_transition)),
    _with_comma_self_loops(Transducer(0, _threat_transition)),
    _with_comma_self_loops(Transducer((Symbol.WORD, 0), _target_transition)),
    Transducer((0, False), _negation_transition),
    Transducer((False, False, False), _reported_speech_transition),
)


@cache
def _build_transition_table() -> list[list[tuple[int, Symbol, float]]]:
    """Compile the cascade into a transition table of reachable states. State 0 is the start."""
    transducer = reduce(compose, CASCADE)
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        table.append([])
        for next_state, output, weight in (
            transducer.step(state, symbol) for symbol in Symbol
        ):
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            table[-1].append((state_ids[next_state], output, weight))
    return table


def find_attacks(
    clause: Iterable[tuple[Symbol, float]],
) -> Iterator[tuple[Symbol, float]]:
    """Yield (symbol, weight) for each attack in a clause of weighted word classes."""
    table, state = _build_transition_table(), 0
    for symbol, token_weight in clause:
        state, output, arc_weight = table[state][symbol]
        if output in _SCORED_SYMBOLS:
            yield output, token_weight * arc_weight
