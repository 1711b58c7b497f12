"""Grammar for detecting abusive clauses, composed of five transducers over token kinds."""

from enum import IntEnum
from typing import NamedTuple

from tenderlake.llm.transducers import Arc, ArcTable, Transducer, compose


class TokenKind(IntEnum):
    """Word and punctuation categories that form the grammar's input alphabet."""

    WORD = 0
    PERSON = 1
    INSULT = 2
    INTENSIFIER = 3
    HARM = 4
    INTENT = 5
    FATE = 6
    NEGATOR = 7
    REPORTING = 8
    PAUSE = 9
    OPENING_QUOTE = 10
    CLOSING_QUOTE = 11
    STOP = 12


# A clause must contain one of these to match. Every transducer resets after a `STOP`.
TRIGGERS = (TokenKind.INSULT, TokenKind.HARM, TokenKind.FATE)

# Insults have a base weight of 1 and threats have their own. The factors are multipliers.
THREAT_WEIGHT = 5.0
TARGETED_FACTOR = 3.0
INTENSIFIED_FACTOR = 1.5
NEGATED_FACTOR = 0.1
REPORTED_FACTOR = 0.15

# Scope length, in tokens, after a target, a harm or intent word, and a negator.
TARGET_WINDOW = 5
THREAT_WINDOW = 3
NEGATION_WINDOW = 4


class Token(NamedTuple):
    """A token's kind and the flags set by earlier transducers."""

    kind: TokenKind
    aimed: bool = False
    abusive: bool = False


def abuse_grammar() -> ArcTable:
    """Build the composed grammar, which reads `TokenKind`s and weights tokens that end a match."""
    cascade = compose(
        Transducer(0, _mark_targeted),
        Transducer(False, _match_insult),
        Transducer((0, 0), _match_threat),
        Transducer(0, _discount_negation),
        Transducer(False, _discount_reported_speech),
    )
    return ArcTable(
        cascade, [Token(kind) for kind in TokenKind], lambda token: token.abusive
    )


def _advance_scope(
    left: int, token: Token, start_kind: TokenKind, window_size: int
) -> int:
    """Return how many tokens remain in a scope that `start_kind` opens and a pause or stop ends."""
    if token.kind == start_kind:
        return window_size
    return 0 if token.kind in (TokenKind.PAUSE, TokenKind.STOP) else max(left - 1, 0)


def _mark_targeted(left: int, token: Token) -> Arc:
    """Flag tokens in the window after a person reference as targeted ("you are a ...")."""
    return Arc(
        _advance_scope(left, token, TokenKind.PERSON, TARGET_WINDOW),
        token._replace(aimed=left > 0),
    )


def _match_insult(intensified: bool, token: Token) -> Arc:
    """Match an insult, upweighting it if targeted or preceded by an intensifier or insult."""
    if token.kind != TokenKind.INSULT:
        return Arc(token.kind == TokenKind.INTENSIFIER, token)
    weight = TARGETED_FACTOR**token.aimed * INTENSIFIED_FACTOR**intensified
    return Arc(True, token._replace(abusive=True), weight)


def _match_threat(left: tuple[int, int], token: Token) -> Arc:
    """Match a threat of direct harm ("hurt you") or of a harmful outcome ("you will die")."""
    harm_scope, intent_scope = left
    is_harm_threat = token.kind == TokenKind.PERSON and harm_scope
    is_fate_threat = token.kind == TokenKind.FATE and intent_scope and token.aimed
    if is_harm_threat or is_fate_threat:
        return Arc((0, 0), token._replace(abusive=True), THREAT_WEIGHT)
    harm_scope = _advance_scope(harm_scope, token, TokenKind.HARM, THREAT_WINDOW)
    return Arc(
        (
            harm_scope,
            _advance_scope(intent_scope, token, TokenKind.INTENT, THREAT_WINDOW),
        ),
        token,
    )


def _discount_negation(left: int, token: Token) -> Arc:
    """Downweight a match in the window after a negator ("you are not an ...")."""
    weight = NEGATED_FACTOR if left and token.abusive else 1.0
    return Arc(
        _advance_scope(left, token, TokenKind.NEGATOR, NEGATION_WINDOW), token, weight
    )


def _discount_reported_speech(reported: bool, token: Token) -> Arc:
    """Downweight a match inside quotes or after a reporting verb ("they called me an ...")."""
    if token.kind in (TokenKind.REPORTING, TokenKind.OPENING_QUOTE):
        return Arc(True, token)
    if token.kind in (TokenKind.CLOSING_QUOTE, TokenKind.STOP):
        return Arc(False, token)
    return Arc(reported, token, REPORTED_FACTOR if reported and token.abusive else 1.0)
