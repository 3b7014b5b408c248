"""Build a trigram inverted index and translate regular expressions into Boolean queries against it (Cox, 2012)."""

import operator
import re
import warnings
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    greatest,
    length,
    lit,
    lower,
    sequence,
    substring,
    xxhash64,
)

from flockhouse.llm.tables import sanitized_text

# A subpattern that expands to more literal strings than this is treated as unknown.
MAX_EXPANSIONS = 32
CHUNK_BYTES = 4096


def row_key() -> Column:
    """Return the row hash that postings reference. A hash collision only produces extra candidates."""
    return xxhash64("doc_id", sanitized_text()).alias("row_key")


def build_trigram_index(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Return the distinct postings (`trigram`, `row_key`) for all printable ASCII trigrams in the lowercased texts.

    Store the index sorted by trigram to support future rules. If the rules are already known, pass their trigrams as
    `allowlist` to index only those.
    """
    doc_bytes = docs.select(
        row_key(), lower(sanitized_text()).cast("binary").alias("data")
    )
    chunk_starts = sequence(lit(1), greatest(length("data"), lit(1)), lit(CHUNK_BYTES))
    chunks = doc_bytes.withColumn("start", explode(chunk_starts))
    chunks = chunks.select(
        "row_key", substring("data", col("start"), CHUNK_BYTES + 2).alias("chunk")
    )
    positions = chunks.withColumn(
        "start", explode(sequence(lit(1), greatest(length("chunk") - 2, lit(1))))
    )
    postings = positions.select(
        substring("chunk", col("start"), 3).cast("string").alias("trigram"), "row_key"
    )
    trigram = col("trigram")
    return postings.filter(
        trigram.rlike("[ -~]{3}")
        if allowlist is None
        else trigram.isin(sorted(allowlist))
    ).distinct()


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query that combines terms with AND (if `needs_all`) or OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["str | Query", ...]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Return a Boolean column indicating whether the array `doc_trigrams` satisfies the query."""
        predicates = (
            (
                array_contains(doc_trigrams, t)
                if isinstance(t, str)
                else t.holds_for(doc_trigrams)
            )
            for t in self.terms
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            predicates,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, ())


def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text that matches `pattern`, or `MATCH_ALL` if no trigram is required.

    Patterns are Java regexes but are analyzed with Python's parser, so Java-specific syntax falls back to `MATCH_ALL`.
    """
    try:
        with warnings.catch_warnings(action="error"):
            return _analyze_sequence(syntax.parse(pattern, re.ASCII))[1]
    except (re.error, ValueError, FutureWarning):
        return MATCH_ALL


def _analyze_sequence(items: Iterable) -> tuple[set[str] | None, TrigramQuery]:
    """Return a subpattern's lowercase literal expansions (None if unknown or too many) and its trigram query."""
    current_expansions, required_queries, is_exact = {""}, [], True
    for opcode, argument in items:
        expansions, query = _analyze_node(opcode, argument)
        if expansions and len(current_expansions) * len(expansions) <= MAX_EXPANSIONS:
            current_expansions = {
                prefix + suffix
                for prefix in current_expansions
                for suffix in expansions
            }
        else:
            required_queries += [_query_for_strings(current_expansions), query]
            current_expansions, is_exact = expansions or {""}, False
    return current_expansions if is_exact else None, _all_of(
        [*required_queries, _query_for_strings(current_expansions)]
    )


def _analyze_node(opcode, argument) -> tuple[set[str] | None, TrigramQuery]:
    match opcode:
        case syntax.LITERAL:
            return _expand_character_class([(opcode, argument)]), MATCH_ALL
        case syntax.IN:
            if (syntax.LITERAL, ord("[")) in argument:
                raise ValueError(
                    "Java may read this bracket as the start of a nested class."
                )
            return _expand_character_class(argument), MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            expansions, queries = zip(*map(_analyze_sequence, argument[1]))
            return set().union(*expansions) if all(expansions) else None, _any_of(
                queries
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, subpattern = argument
            expansions, query = _analyze_sequence(subpattern)
            if min_repeats:
                return None, query
            return (
                expansions | {""} if expansions and max_repeats == 1 else None
            ), MATCH_ALL
    return None, MATCH_ALL


def _expand_character_class(members: list) -> set[str] | None:
    if all(
        opcode == syntax.LITERAL and " " <= chr(code_point) <= "~"
        for opcode, code_point in members
    ):
        return {chr(code_point).lower() for _, code_point in members}
    return None


def _query_for_strings(strings: set[str]) -> TrigramQuery:
    minimal_strings = [
        string
        for string in sorted(strings)
        if not any(other in string for other in strings - {string})
    ]
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in minimal_strings
    )


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)
