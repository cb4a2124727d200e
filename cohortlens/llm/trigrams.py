"""A trigram index that prefilters candidate documents for regular expression matching.

This follows Cox, "Regular expression matching with a trigram index" (2012). A pattern is compiled to a Boolean query
over the trigrams that every match must contain. Postings are bitmaps of 64 documents, so a query takes a few bitwise
operations, and even a trigram that occurs in every document causes no key skew.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from re import _parser

from pyspark.sql import DataFrame

from cohortlens.functions.expressions import literal
from cohortlens.operators.frames import extend, summarise
from cohortlens.operators.placement import materialise

# A document's position in the bitmaps. Collisions only add false positives to verify.
SLOT = "coalesce(bigint(doc_id), xxhash64(text))"

# A subpattern that matches more than this many exact strings is treated as unknown text.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class Query:
    """A Boolean query that requires all (`&`) or any (`|`) of its trigrams and subqueries to match."""

    operator: str
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def bitmap(self) -> str:
        """Build a SQL expression for the bitmap of matching documents, given a trigram-to-bitmap map `postings`."""
        terms = (
            (
                f"coalesce(postings[{literal(part)}], 0L)"
                if isinstance(part, str)
                else part.bitmap()
            )
            for part in self.parts
        )
        return f"({f' {self.operator} '.join(sorted(terms))})"


MATCH_ALL = Query("&", frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the case-insensitive trigram query that a text must satisfy for the pattern to match.

    Return `MATCH_ALL` if no trigram is required, or if the pattern uses syntax that Java and Python do not share.
    """
    try:
        return (
            MATCH_ALL
            if "&&" in pattern
            else _analyse_sequence(_parser.parse(pattern)).query
        )
    except re.error:
        return MATCH_ALL


class TrigramIndex:
    """An inverted index of the given trigrams. `postings` has the columns `trigram`, `block` (64 slots) and `bits`."""

    def __init__(self, documents: DataFrame, trigrams: Iterable[str]):
        self.trigrams = frozenset(trigrams)
        pattern = literal(f"(?=({_build_trie_pattern(sorted(self.trigrams))}))")
        trigram_expr = f"explode(array_distinct(regexp_extract_all(lower(text), {pattern}))) AS trigram"
        entries = extend(
            documents.selectExpr(f"{SLOT} AS slot", trigram_expr),
            block="shiftright(slot, 6)",
        )
        self.postings = materialise(
            summarise(
                entries,
                ["trigram", "block"],
                bits="bit_or(shiftleft(1L, int(slot & 63)))",
            )
        )

    def candidates(self, queries: Mapping[int, Query]) -> DataFrame:
        """Return each `slot` that matches at least one query, with the matching query ids in `numbers`."""
        if any(
            query == MATCH_ALL or not query.trigrams() <= self.trigrams
            for query in queries.values()
        ):
            raise ValueError(
                "The index can only answer queries for trigrams that it holds."
            )
        blocks = summarise(
            self.postings,
            ["block"],
            postings="map_from_entries(collect_list(struct(trigram, bits)))",
        )
        bitmaps = ", ".join(
            f"struct({key} AS number, {query.bitmap()} AS bits)"
            for key, query in queries.items()
        )
        matches = blocks.selectExpr(
            "block", f"inline(filter(array({bitmaps}), answer -> answer.bits != 0))"
        )
        slots = extend(
            matches,
            place="explode(filter(sequence(0, 63), place -> getbit(bits, place) = 1))",
        )
        return summarise(
            extend(slots, slot="shiftleft(block, 6) + place"),
            ["slot"],
            numbers="collect_list(number)",
        )


def _build_trie_pattern(strings: Sequence[str]) -> str:
    """Build a trie-structured regex that matches any of the sorted, equal-length strings with few comparisons."""
    groups = [
        (first, [string[1:] for string in group])
        for first, group in groupby(strings, lambda string: string[0])
    ]
    if len(strings[0]) == 1:
        return f"[{re.escape(''.join(strings))}]"
    if len(groups) <= 4:
        return f"(?:{'|'.join(re.escape(first) + _build_trie_pattern(suffixes) for first, suffixes in groups)})"
    buckets = ("".join(first for first, _ in groups[offset::4]) for offset in range(4))
    branches = (
        f"(?=[{re.escape(bucket)}]){_build_trie_pattern([string for string in strings if string[0] in bucket])}"
        for bucket in buckets
    )
    return f"(?:{'|'.join(branches)})"


@dataclass(frozen=True)
class _MatchInfo:
    """The exact strings, prefixes, suffixes and trigram query of a subpattern. The defaults impose no constraints."""

    spellings: frozenset[str] | None = None
    starts: frozenset[str] = frozenset({""})
    ends: frozenset[str] = frozenset({""})
    query: Query = MATCH_ALL


def _and_queries(queries: Iterable[Query]) -> Query:
    return Query(
        "&",
        frozenset().union(
            *(query.parts if query.operator == "&" else {query} for query in queries)
        ),
    )


def _or_queries(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return Query("|", parts) if len(parts) > 1 else next(iter(parts))


def _exact_match_info(strings: Iterable[str]) -> _MatchInfo:
    """Return the match info for a subpattern that matches only the given strings."""
    exact_set = frozenset(strings)
    if len(exact_set) > _MAX_EXACT_STRINGS:
        return _MatchInfo()
    query = _or_queries(
        Query("&", frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in exact_set
    )
    prefixes = frozenset(text[:2] for text in exact_set)
    suffixes = frozenset(text[-2:] for text in exact_set)
    return _MatchInfo(exact_set, prefixes, suffixes, query)


def _cross_product_info(
    lefts: frozenset[str] | None, rights: frozenset[str] | None
) -> _MatchInfo:
    return (
        _exact_match_info(left + right for left in lefts for right in rights)
        if lefts and rights
        else _MatchInfo()
    )


def _analyse_concatenation(left: _MatchInfo, right: _MatchInfo) -> _MatchInfo:
    if (exact := _cross_product_info(left.spellings, right.spellings)).spellings:
        return exact
    prefix = _cross_product_info(left.spellings, right.starts)
    suffix = _cross_product_info(left.ends, right.spellings)
    return _MatchInfo(
        starts=prefix.starts if prefix.spellings else left.starts,
        ends=suffix.ends if suffix.spellings else right.ends,
        query=_and_queries(
            [
                left.query,
                _cross_product_info(left.ends, right.starts).query,
                right.query,
            ]
        ),
    )


def _analyse_alternation(branches: Sequence[_MatchInfo]) -> _MatchInfo:
    if all(branch.spellings for branch in branches):
        if (
            exact := _exact_match_info(
                text for branch in branches for text in branch.spellings
            )
        ).spellings:
            return exact
    return _MatchInfo(
        starts=frozenset().union(*(branch.starts for branch in branches)),
        ends=frozenset().union(*(branch.ends for branch in branches)),
        query=_or_queries(branch.query for branch in branches),
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return reduce(
        _analyse_concatenation,
        (_analyse_node(str(opcode), args) for opcode, args in nodes),
        _exact_match_info([""]),
    )


def _analyse_node(opcode: str, args) -> _MatchInfo:
    match opcode, args:
        case "LITERAL", code:
            return _analyse_char_class([code])
        case "IN", members:
            if any(str(op) == "LITERAL" and value == ord("[") for op, value in members):
                raise re.error("Java may read this as a nested class")
            if any(str(op) not in ("LITERAL", "RANGE") for op, _ in members):
                return _MatchInfo()
            bounds = (
                value if str(op) == "RANGE" else (value, value) for op, value in members
            )
            return _analyse_char_class(
                [code for low, high in bounds for code in range(low, high + 1)]
            )
        case "BRANCH", (_, branches):
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in branches]
            )
        case ("SUBPATTERN", (*_, nodes)) | ("ATOMIC_GROUP", nodes):
            return _analyse_sequence(nodes)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            nodes,
        ):
            return _analyse_repetition(_analyse_sequence(nodes), min_count, max_count)
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return _exact_match_info([""])
    return _MatchInfo()


def _analyse_char_class(codes: Sequence[int]) -> _MatchInfo:
    """Analyse a character class. Only printable ASCII is indexed, because its case folding is portable."""
    return (
        _exact_match_info(chr(code).lower() for code in codes)
        if all(32 <= code < 127 for code in codes)
        else _MatchInfo()
    )


def _analyse_repetition(info: _MatchInfo, min_count: int, max_count: int) -> _MatchInfo:
    if min_count == 0:
        return (
            _analyse_alternation([info, _exact_match_info([""])])
            if max_count == 1
            else _MatchInfo()
        )
    unrolled = reduce(_analyse_concatenation, [info] * min(min_count, 3))
    return (
        unrolled
        if min_count == max_count <= 3
        else _MatchInfo(None, unrolled.starts, unrolled.ends, unrolled.query)
    )
