"""Convert a regular expression to a Boolean trigram query that every matching text satisfies.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012).
"""

from collections.abc import Iterable
from re import _constants as syntax
from re import _parser as parser
from typing import NamedTuple

# Stop tracking a subpattern's exact strings when it can match more than this many.
_MAX_EXACT_STRINGS = 16


class Query(NamedTuple):
    """An AND (`needs_all`) or OR of terms, each a lowercase ASCII trigram or a nested query."""

    needs_all: bool
    terms: frozenset

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = Query(True, frozenset())


class _PatternInfo(NamedTuple):
    """Analysis of a subpattern: the exact strings it matches, lowercased, or a fallback query."""

    spellings: frozenset | None = None
    query: Query = MATCH_ALL

    def as_query(self) -> Query:
        if self.spellings is None:
            return self.query
        return _any_of(
            _all_of(s[i : i + 3] for i in range(len(s) - 2)) for s in self.spellings
        )


_EMPTY_MATCH = _PatternInfo(frozenset([""]))


def build_trigram_query(pattern: str) -> Query:
    """Return the trigram query for a pattern, or `MATCH_ALL` if no trigram is required.

    The pattern must have the same semantics in Python and Java and must not match the empty string.
    """
    parsed = parser.parse(pattern)
    if parsed.getwidth()[0] == 0:
        raise ValueError(f"the pattern {pattern!r} can match the empty text")
    return _analyze_sequence(parsed).as_query()


def _all_of(terms: Iterable[Query | str]) -> Query:
    flattened = set()
    for term in terms:
        flattened |= (
            term.terms if isinstance(term, Query) and term.needs_all else {term}
        )
    return Query(True, frozenset(flattened))


def _any_of(terms: Iterable[Query]) -> Query:
    distinct = frozenset(terms)
    if MATCH_ALL in distinct:
        return MATCH_ALL
    return next(iter(distinct)) if len(distinct) == 1 else Query(False, distinct)


def _analyze_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    """Analyze a concatenation by taking the cross product of its nodes' exact strings.

    An inexact node or an oversized product ends the current segment. Segments are ANDed together.
    """
    current, segments = _EMPTY_MATCH, []
    for info in (_analyze_node(*node) for node in nodes):
        if info.spellings is None:
            segments += [current, info]
            current = _EMPTY_MATCH
        elif len(current.spellings) * len(info.spellings) > _MAX_EXACT_STRINGS:
            segments.append(current)
            current = info
        else:
            current = _PatternInfo(
                frozenset(a + b for a in current.spellings for b in info.spellings)
            )
    if not segments:
        return current
    return _PatternInfo(query=_all_of(info.as_query() for info in [*segments, current]))


def _analyze_alternation(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(branch.spellings is not None for branch in branches):
        exact_strings = frozenset().union(*(branch.spellings for branch in branches))
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return _PatternInfo(exact_strings)
    return _PatternInfo(query=_any_of(branch.as_query() for branch in branches))


def _analyze_node(opcode: int, operand: object) -> _PatternInfo:
    match opcode, operand:
        case syntax.LITERAL, code if code < 128:
            return _PatternInfo(frozenset(chr(code).lower()))
        case syntax.RANGE, (low, high) if high < 128:
            return _analyze_alternation(
                [_analyze_node(syntax.LITERAL, code) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, inner):
            return _analyze_sequence(inner)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, inner):
            return _analyze_alternation([_EMPTY_MATCH, _analyze_sequence(inner)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_repeats, _, inner):
            return _PatternInfo(
                query=_analyze_sequence([*inner] * min(min_repeats, 3)).as_query()
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return _EMPTY_MATCH
    return _PatternInfo()
