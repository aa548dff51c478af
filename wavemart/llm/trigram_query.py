"""Compile a regular expression into a Boolean query over the trigrams every match must contain.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012), applied to the
syntax tree from Python's regex parser. Unsupported constructs are treated as matching any text, so
a query may return false positives but never false negatives. Trigrams are lowercase ASCII.
"""

import re
from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

MAX_ALTERNATIVES = 64
MAX_CLASS_SIZE = 8

_REPEAT_OPS = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT)


class Clause(NamedTuple):
    """An AND (``&``) or OR (``|``) of parts, each a trigram or a nested clause."""

    operator: str
    parts: tuple


# ``None`` is the match-all query.
Query = Clause | str | None


def build_trigram_query(pattern: str) -> Query:
    """Return the pattern's query, or ``None`` if it requires no trigram or Python cannot parse it."""
    try:
        return _as_query(*_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return None


def trigrams_in(query: Query) -> set[str]:
    if isinstance(query, Clause):
        return set().union(*map(trigrams_in, query.parts))
    return {query} if query else set()


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact set of strings the items match if it is small, otherwise a trigram query."""
    strings, required, is_exact = {""}, [], True
    for opcode, argument in items:
        exact, query = _analyze_item(opcode, argument)
        if exact and len(strings) * len(exact) <= MAX_ALTERNATIVES:
            strings = {prefix + suffix for prefix in strings for suffix in exact}
        else:
            required += [_as_query(strings, None), query]
            strings, is_exact = exact or {""}, False
    if is_exact:
        return strings, None
    return None, _combine("&", [*required, _as_query(strings, None)])


def _analyze_item(opcode, argument) -> tuple[set[str] | None, Query]:
    if opcode in _ZERO_WIDTH_OPS:
        return {""}, None
    if opcode is syntax.LITERAL:
        return _expand_character_class([(opcode, argument)]), None
    if opcode is syntax.IN:
        return _expand_character_class(argument), None
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if opcode is syntax.ATOMIC_GROUP:
        return _analyze_sequence(argument)
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in argument[1]]
        if all(exact for exact, _ in branches):
            return set().union(*(exact for exact, _ in branches)), None
        return None, _combine("|", [_as_query(*branch) for branch in branches])
    if opcode in _REPEAT_OPS:
        min_repeats, max_repeats, body = argument
        exact, _ = _analyze_sequence(body)
        if exact and (min_repeats, max_repeats) == (0, 1):
            return exact | {""}, None
        return None, _as_query(*_analyze_sequence(list(body) * min(min_repeats, 3)))
    return None, None


def _expand_character_class(members: Iterable[tuple]) -> set[str] | None:
    code_points = set()
    for opcode, argument in members:
        if opcode is syntax.LITERAL:
            code_points.add(argument)
        elif opcode is syntax.RANGE:
            code_points.update(range(argument[0], min(argument[1], 128) + 1), argument)
        else:
            return None
    characters = {chr(code_point).lower() for code_point in code_points}
    return (
        characters
        if max(code_points) < 128 and len(characters) <= MAX_CLASS_SIZE
        else None
    )


def _as_query(strings: set[str] | None, query: Query) -> Query:
    if strings is None:
        return query
    minimal_strings = [
        s for s in sorted(strings) if not any(other in s for other in strings - {s})
    ]
    return _combine(
        "|",
        [
            _combine("&", [s[i : i + 3] for i in range(len(s) - 2)])
            for s in minimal_strings
        ],
    )


def _combine(operator: str, parts: list[Query]) -> Query:
    if operator == "|" and None in parts:
        return None
    unique_parts = tuple(dict.fromkeys(part for part in parts if part is not None))
    return (
        Clause(operator, unique_parts)
        if len(unique_parts) > 1
        else next(iter(unique_parts), None)
    )
