"""A grammar for abusive clauses, composed from five small finite-state transducers.

The first two detect insults and threats, the next two down-weight negation and reported speech,
and the last assigns the clause a final weight based on its target.
"""

from __future__ import annotations

from functools import reduce

from emberscope.llm.transducers import Arc, Transducer

NUM_SYMBOLS = 15
(
    OTHER,
    RUDE,
    HARM,
    INTENT,
    LISTENER,
    SELF,
    THIRD_PARTY,
    NEGATION,
    REPORT,
    QUOTE,
    PAUSE,
    STOP,
    INSULT,
    THREAT,
    DENIED,
) = range(NUM_SYMBOLS)

# Closed word classes in English, with some German, French and Spanish, plus a few common
# insults. All other insults are learned from labelled documents.
LEXICON = {
    RUDE: "bastard dumb fool fools idiot idiots imbecile jerk moron morons stupid",
    HARM: "beat destroy hurt kill murder punch shoot stab strangle töten umbringen tuer matar",
    INTENT: "going gonna i'll shall should want we'll will werde werden allons vais vamos voy",
    LISTENER: "you you're your bist dich dir euch toi tu vous eres tú usted",
    SELF: "yourself yourselves",
    THIRD_PARTY: "he he's her him people she she's them they they're ihn sie elle il ella ellos",
    NEGATION: "aren't don't isn't never no not wasn't won't kein nicht nie jamais pas nunca",
    REPORT: "called claimed posted said says shouted told wrote nannte sagte dit dijo",
}

_SCOPE_LENGTH = 4
_REPEAT_INSULT_WEIGHTS = (1.0, 1.8, 1.4, 1.2, 1.0)
_REPORTED_SPEECH_WEIGHT = 0.2
_NEGATED_WEIGHT = 0.1
# Clause weights by target: (untargeted, third party, listener).
_TARGET_WEIGHTS = {INSULT: (0.35, 0.7, 1.4), THREAT: (0.05, 1.2, 1.7)}


def _insult_transition(seen: int, symbol: int) -> Arc:
    """Tag rude words as insults, increasing the clause weight for the first few repeats."""
    if symbol != RUDE:
        return seen, symbol, 1.0
    return (
        min(seen + 1, len(_REPEAT_INSULT_WEIGHTS) - 1),
        INSULT,
        _REPEAT_INSULT_WEIGHTS[seen],
    )


def _threat_transition(state: tuple[int, bool], symbol: int) -> Arc:
    """Detect threats: a harm word within the scope of an intent word, or a call to self-harm."""
    remaining_scope, after_harm = state
    is_threat = (symbol == HARM and remaining_scope > 0) or (
        symbol == SELF and after_harm
    )
    remaining_scope = _SCOPE_LENGTH if symbol == INTENT else max(remaining_scope - 1, 0)
    output_symbol = THREAT if is_threat and symbol == HARM else symbol
    if symbol == SELF and not is_threat:
        output_symbol = LISTENER
    return (remaining_scope, symbol == HARM), output_symbol, 1.0


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Tag offences in a negation's scope as ``DENIED``. A pause such as a comma ends the scope."""
    if symbol in (NEGATION, PAUSE):
        return _SCOPE_LENGTH * (symbol == NEGATION), symbol, 1.0
    is_negated = reach > 0 and symbol in (INSULT, THREAT, SELF)
    return max(reach - 1, 0), DENIED if is_negated else symbol, 1.0


def _reported_speech_transition(state: tuple[bool, bool, bool], symbol: int) -> Arc:
    """Track whether an offence occurs outside quotes and before any reporting verb."""
    after_verb, in_quotes, has_direct_offence = state
    has_direct_offence = has_direct_offence or (
        symbol in (INSULT, THREAT, SELF) and not after_verb and not in_quotes
    )
    return (
        (
            after_verb or symbol == REPORT,
            in_quotes != (symbol == QUOTE),
            has_direct_offence,
        ),
        symbol,
        1.0,
    )


def _target_transition(state: tuple[int, frozenset], symbol: int) -> Arc:
    """Track the clause's offence types and its most direct target."""
    target, offences = state
    target = max(target, {THIRD_PARTY: 1, LISTENER: 2, SELF: 2}.get(symbol, 0))
    if symbol in (INSULT, THREAT, SELF, DENIED):
        offences |= {THREAT if symbol == SELF else symbol}
    return (target, offences), symbol, 1.0


def _target_final_weight(state: tuple[int, frozenset]) -> float:
    target, offences = state
    if offences == {DENIED}:
        return _NEGATED_WEIGHT
    return sum(
        weights[target]
        for offence, weights in _TARGET_WEIGHTS.items()
        if offence in offences
    )


def build_clause_grammar() -> Transducer:
    """Build the transducer that scores a clause from its sequence of word classes."""
    stages = [
        Transducer.from_rule(NUM_SYMBOLS, 0, _insult_transition),
        Transducer.from_rule(NUM_SYMBOLS, (0, False), _threat_transition),
        Transducer.from_rule(NUM_SYMBOLS, 0, _negation_transition),
        Transducer.from_rule(
            NUM_SYMBOLS,
            (False,) * 3,
            _reported_speech_transition,
            lambda state: 1.0 if state[2] else _REPORTED_SPEECH_WEIGHT,
        ),
        Transducer.from_rule(
            NUM_SYMBOLS, (0, frozenset()), _target_transition, _target_final_weight
        ),
    ]
    return reduce(Transducer.compose, stages)
