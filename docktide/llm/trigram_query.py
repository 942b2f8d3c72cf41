"""Convert a regular expression into a Boolean query on the trigrams that any match must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce false
positives but never false negatives. Trigrams are lower-case ASCII.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax
from typing import TypeVar

Truth = TypeVar("Truth")

# A subexpression that can match more strings than this is treated as matching anything.
MAX_STRINGS = 16

_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that differs between Java, which runs the patterns, and Python, which parses them here:
# nested and intersected character classes, the \v and \0 escapes, and the Unicode case and
# comments flags.
_INCOMPATIBLE_SYNTAX = re.compile(r"\[[^\]]*(?<!\\)\[|&&|\\[v0]|\(\?[a-zA-Z]*[uUx]")


@dataclass(frozen=True)
class Query:
    """An AND (if `needs_all`) or an OR of `terms`. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def holds(self, has_trigram: Callable[[str], Truth]) -> Truth:
        """Evaluate the query with a per-trigram predicate that returns a Boolean or a Column."""
        values = (
            has_trigram(term) if isinstance(term, str) else term.holds(has_trigram)
            for term in self.terms
        )
        return reduce(and_ if self.needs_all else or_, values)


def build_trigram_query(pattern: str) -> Query | None:
    """Return a trigram query that every matching text satisfies, or None if none can be derived."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return None
    try:
        return _query_from_sequence(syntax.parse(pattern))
    except re.error:
        return None


def _all_of(terms: Iterable[Query | str | None]) -> Query | None:
    required = tuple(dict.fromkeys(term for term in terms if term is not None))
    return Query(True, required) if required else None


def _any_of(terms: Iterable[Query | None]) -> Query | None:
    alternatives = tuple(dict.fromkeys(terms))
    return None if None in alternatives else Query(False, alternatives)


def _query_from_strings(strings: set[str]) -> Query | None:
    return _any_of(
        _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(strings)
    )


def _query_from_sequence(nodes: Iterable) -> Query | None:
    """Build a query for a node sequence, concatenating adjacent match sets up to `MAX_STRINGS`."""
    required, current = [], {""}
    for node in nodes:
        strings = _enumerate_matches(node)
        if strings is None:
            required += [_query_from_strings(current), _query_from_inexact_node(node)]
            current = {""}
        elif (extended := _product([current, strings])) is None:
            required.append(_query_from_strings(current))
            current = _product([{text[-2:] for text in current}, strings]) or strings
        else:
            current = extended
    return _all_of([*required, _query_from_strings(current)])


def _query_from_inexact_node(node: tuple) -> Query | None:
    """Build a query for a node that has too many matches to enumerate."""
    opcode, argument = node
    if opcode is syntax.BRANCH:
        return _any_of(map(_query_from_sequence, argument[1]))
    if opcode is syntax.SUBPATTERN:
        return _query_from_sequence(argument[-1])
    if opcode in _REPEAT_OPCODES:
        return _query_from_sequence(list(argument[-1]) * min(argument[0], 3))
    return None


def _enumerate_matches(node: tuple) -> set[str] | None:
    """Return all strings a node can match, lower-cased, or None if too many or not all ASCII."""
    opcode, argument = node
    if opcode in (syntax.LITERAL, syntax.RANGE):
        low, high = argument if opcode is syntax.RANGE else (argument, argument)
        return (
            _union({chr(code).lower()} for code in range(low, high + 1))
            if high < 128
            else None
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.IN:
        return _union(map(_enumerate_matches, argument))
    if opcode is syntax.BRANCH:
        return _union(
            _product(map(_enumerate_matches, branch)) for branch in argument[1]
        )
    if opcode is syntax.SUBPATTERN:
        return _product(map(_enumerate_matches, argument[-1]))
    if opcode in _REPEAT_OPCODES and argument[1] <= MAX_STRINGS:
        body_matches = _product(map(_enumerate_matches, argument[-1]))
        return _union(
            _product([body_matches] * count)
            for count in range(argument[0], argument[1] + 1)
        )
    return None


def _union(match_sets: Iterable[set[str] | None]) -> set[str] | None:
    strings = set()
    for matches in match_sets:
        if matches is None or len(strings := strings | matches) > MAX_STRINGS:
            return None
    return strings


def _product(match_sets: Iterable[set[str] | None]) -> set[str] | None:
    strings = {""}
    for matches in match_sets:
        if matches is None or len(strings) * len(matches) > MAX_STRINGS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in matches}
    return strings
