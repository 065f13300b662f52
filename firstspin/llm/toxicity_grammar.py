"""A weighted finite-state grammar for detecting abusive clauses.

A cascade of five transducers processes the word classes of a line. Each rewrites symbols for the
next one and assigns a weight to its transition. They are composed into one deterministic state
machine, whose transitions carry the product of the five weights wherever the last transducer emits
``ATTACK``, or ``HEDGED`` for a negated or reported attack.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cache
from math import expm1

from firstspin.llm.toxicity_words import Symbol

# A clause must contain one of these symbols to get a non-zero score.
TRIGGERS = (Symbol.INSULT, Symbol.HARM, Symbol.DOOM)

# A transducer maps (state, symbol) to (next state, output symbol, weight). The initial state is 0.
Step = tuple[Hashable, Symbol, float]
Transducer = Callable[[Hashable, Symbol], Step]
TransitionTable = list[list[tuple[int, float, float]]]

# The weight at which a clause scores 1 - 1/e.
_CLAUSE_SCALE = 2.0


def _remaining_scope(left: int, symbol: Symbol, cue: Symbol, words: int) -> int:
    """Return how many words remain in the scope of ``cue``. ``PAUSE`` and ``STOP`` end it."""
    if symbol == cue:
        return words
    return 0 if symbol in (Symbol.PAUSE, Symbol.STOP) else max(left - 1, 0)


def insult(is_stressed: bool, symbol: Symbol) -> Step:
    """Tag an insult as an attack, with a higher weight after an intensifier or another insult."""
    stresses_next = symbol in (Symbol.INSULT, Symbol.INTENSIFIER)
    if symbol == Symbol.INSULT:
        return stresses_next, Symbol.ATTACK, 1.3 if is_stressed else 1.0
    return stresses_next, symbol, 1.0


def threat(state: Hashable, symbol: Symbol) -> Step:
    """Detect threats, curses and incitement to self-harm.

    In the scope of ``INTENT``, ``HARM`` becomes ``THREAT`` and ``DOOM`` becomes ``CURSE``.
    ``SELF`` directly after ``HARM`` becomes ``ATTACK``.
    """
    intent_scope, after_harm = state or (0, False)
    state = (
        _remaining_scope(intent_scope, symbol, Symbol.INTENT, 3),
        symbol == Symbol.HARM,
    )
    if after_harm and symbol == Symbol.SELF:
        return state, Symbol.ATTACK, 3.0
    if intent_scope and symbol in (Symbol.HARM, Symbol.DOOM):
        return state, Symbol.THREAT if symbol == Symbol.HARM else Symbol.CURSE, 1.0
    return state, symbol, 1.0


def target(state: Hashable, symbol: Symbol) -> Step:
    """Tag threats and curses that target a person as attacks, and upweight other targeted attacks.

    A threat requires a following person or a preceding object pronoun. A curse requires a preceding
    person.
    """
    target_scope, is_object, threat_scope = state or (0, False, 0)
    is_person = symbol in (Symbol.TARGET, Symbol.OBJECT)
    is_targeted_threat = (
        threat_scope and is_person or is_object and symbol == Symbol.THREAT
    )
    next_scope = _remaining_scope(
        target_scope, Symbol.TARGET if is_person else symbol, Symbol.TARGET, 5
    )
    next_is_object = (
        symbol == Symbol.OBJECT if is_person else is_object and next_scope > 0
    )
    state = (
        next_scope,
        next_is_object,
        _remaining_scope(threat_scope, symbol, Symbol.THREAT, 3),
    )
    if is_targeted_threat or target_scope and symbol == Symbol.CURSE:
        return state, Symbol.ATTACK, 3.0
    return state, symbol, 2.5 if target_scope and symbol == Symbol.ATTACK else 1.0


def negation(left: int, symbol: Symbol) -> Step:
    """Tag an attack in the scope of a negation as hedged, and downweight it."""
    state = _remaining_scope(left, symbol, Symbol.NEGATION, 5)
    return (
        (state, Symbol.HEDGED, 0.1)
        if left and symbol == Symbol.ATTACK
        else (state, symbol, 1.0)
    )


def reported_speech(mode: int, symbol: Symbol) -> Step:
    """Downweight attacks after a reporting verb, until the end of the clause or quotation."""
    direct, reporting, quoting = range(3)
    transitions = {
        (direct, Symbol.REPORT): reporting,
        (reporting, Symbol.STOP): direct,
        (reporting, Symbol.QUOTE): quoting,
        (quoting, Symbol.QUOTE): direct,
    }
    if mode != direct and symbol in (Symbol.ATTACK, Symbol.HEDGED):
        return mode, Symbol.HEDGED, 0.2
    return transitions.get((mode, symbol), mode), symbol, 1.0


def compose_transducers(*transducers: Transducer) -> TransitionTable:
    """Compose transducers into a single transition table indexed by ``[state][symbol]``.

    Each entry is (next state, direct attack weight, hedged attack weight). At most one of the two
    weights is non-zero.
    """
    reachable_states = [(0,) * len(transducers)]
    state_ids = {reachable_states[0]: 0}
    transitions = []
    for states in reachable_states:
        transitions.append([])
        for symbol in Symbol:
            next_states, product = (), 1.0
            for transducer, state in zip(transducers, states):
                state, symbol, weight = transducer(state, symbol)
                next_states, product = (*next_states, state), product * weight
            if next_states not in state_ids:
                state_ids[next_states] = len(reachable_states)
                reachable_states.append(next_states)
            weights = (
                product * (symbol == kind) for kind in (Symbol.ATTACK, Symbol.HEDGED)
            )
            transitions[-1].append((state_ids[next_states], *weights))
    return transitions


@cache
def grammar() -> TransitionTable:
    return compose_transducers(insult, threat, target, negation, reported_speech)


def score_clauses(
    symbols: Iterable[int], strengths: Iterable[float]
) -> Iterator[tuple[float, float]]:
    """Yield the direct and hedged attack scores, both below 1, for each matching clause of a line.

    Each word's transition weight is multiplied by its strength.
    """
    transitions = grammar()
    stop_symbol = int(Symbol.STOP)
    state, direct, hedged = 0, 0.0, 0.0
    for symbol, strength in [*zip(symbols, strengths), (stop_symbol, 0.0)]:
        state, direct_weight, hedged_weight = transitions[state][symbol]
        if direct_weight or hedged_weight:
            direct = direct + direct_weight * strength
            hedged = hedged + hedged_weight * strength
        elif symbol == stop_symbol and (direct or hedged):
            yield -expm1(-direct / _CLAUSE_SCALE), -expm1(-hedged / _CLAUSE_SCALE)
            direct = hedged = 0.0
