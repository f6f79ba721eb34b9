"""Build a trigram inverted index over documents and translate regular expressions into Boolean trigram queries.

Queries are in disjunctive normal form: a set of clauses, each a set of trigrams. A text can match the regex
only if it contains every trigram of at least one clause. Trigrams are lowercased, so one index supports
patterns in any case.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldsmith.llm.documents import DOC_KEY, document_key

type Query = frozenset[frozenset[str]]

ANY_TEXT: Query = frozenset([frozenset()])
# Beyond this many alternatives, a query is relaxed: it becomes less selective but never excludes a match.
MAX_ALTERNATIVES = 32
MAX_CLASS_SIZE = 8
# Patterns are parsed in Python but executed in Java. The dialects differ on nested character classes and `\v`.
INCOMPATIBLE_REGEX_SYNTAX = re.compile(r"\[[^\]]*(\[|&&)|\\v")


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every text matching `pattern` satisfies, or `ANY_TEXT` if no trigram is guaranteed."""
    if INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return ANY_TEXT
    try:
        return _analyse(syntax.parse(pattern))[1]
    except re.error:
        return ANY_TEXT


def _or_clauses(clauses: Iterable[frozenset[str]]) -> Query:
    distinct = set(clauses)
    return frozenset(
        clause for clause in distinct if not any(other < clause for other in distinct)
    )


def _and_queries(left: Query, right: Query) -> Query:
    combined = _or_clauses(a | b for a, b in product(left, right))
    return combined if len(combined) <= MAX_ALTERNATIVES else left


def _query_from_literals(literals: Iterable[str]) -> Query:
    return _or_clauses(
        frozenset(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )


def _analyse(sequence: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the literals that a sequence of regex nodes can match (None if too many or unknown) and its query."""
    suffixes, is_exact, query = {""}, True, ANY_TEXT
    for literals, node_query in (_analyse_node(*node) for node in sequence):
        if literals is not None and len(suffixes) * len(literals) <= MAX_ALTERNATIVES:
            suffixes = {head + tail for head, tail in product(suffixes, literals)}
        else:
            query = _and_queries(
                _and_queries(query, _query_from_literals(suffixes)), node_query
            )
            suffixes, is_exact = literals or {""}, False
    return suffixes if is_exact else None, _and_queries(
        query, _query_from_literals(suffixes)
    )


def _analyse_node(opcode: int, argument: object) -> tuple[set[str] | None, Query]:
    match opcode, argument:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}, ANY_TEXT
        case syntax.RANGE, (low, high) if high - low < MAX_CLASS_SIZE:
            return _analyse_alternation(
                [[(syntax.LITERAL, code)] for code in range(low, high + 1)],
                MAX_CLASS_SIZE,
            )
        case syntax.IN, members:
            return _analyse_alternation(
                [[member] for member in members], MAX_CLASS_SIZE
            )
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(branches, MAX_ALTERNATIVES)
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyse(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, subpattern):
            return _analyse_alternation([[], subpattern], MAX_ALTERNATIVES)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (
            min_repeats,
            max_repeats,
            subpattern,
        ):
            literals, query = _analyse(list(subpattern) * min(min_repeats, 3))
            return literals if min_repeats == max_repeats <= 3 else None, query
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}, ANY_TEXT
    return None, ANY_TEXT


def _analyse_alternation(
    branches: Iterable[Iterable[tuple]], max_literals: int
) -> tuple[set[str] | None, Query]:
    literal_sets, queries = zip(*map(_analyse, branches))
    literals = None if None in literal_sets else set().union(*literal_sets)
    return (
        literals if literals and len(literals) <= max_literals else None
    ), _or_clauses(frozenset().union(*queries))


@dataclass(frozen=True)
class TrigramIndex:
    """An inverted index. `postings` has one row per three-byte `trigram` and document (`DOC_KEY`) containing it."""

    postings: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, vocabulary: Collection[str] | None = None
    ) -> TrigramIndex:
        """Index full texts. If the queries are known, pass their trigrams as `vocabulary` to avoid most of the shuffle."""
        lowercased_df = docs.select(
            document_key(), F.lower("text").cast("binary").alias("content")
        )
        starts = F.explode(
            F.sequence(F.lit(1), F.greatest(F.length("content") - 2, F.lit(1)))
        )
        trigram = (
            F.substring("content", F.col("start"), 3).cast("string").alias("trigram")
        )
        postings_df = lowercased_df.withColumn("start", starts).select(trigram, DOC_KEY)
        should_index = (
            F.octet_length("trigram") == 3
            if vocabulary is None
            else F.col("trigram").isin(sorted(vocabulary))
        )
        return cls(postings_df.filter(should_index).distinct())

    def search(self, queries: Mapping[str, Query]) -> DataFrame:
        """Return documents that satisfy any query, with those queries' names in `satisfied`. `ANY_TEXT` is not allowed.

        Grouping the query trigrams' postings by document intersects all posting lists in a single shuffle.
        """

        def build_predicate(query: Query) -> Column:
            conditions = (
                [F.array_contains("trigrams", trigram) for trigram in sorted(clause)]
                for clause in query
            )
            return reduce(or_, (reduce(and_, clause) for clause in conditions))

        postings_df = self.postings.filter(
            F.col("trigram").isin(sorted(collect_query_trigrams(queries.values())))
        )
        doc_trigrams_df = postings_df.groupBy(DOC_KEY).agg(
            F.collect_list("trigram").alias("trigrams")
        )
        satisfied = F.array_compact(
            F.array(
                *(
                    F.when(build_predicate(query), name)
                    for name, query in queries.items()
                )
            )
        )
        return doc_trigrams_df.select(
            DOC_KEY, satisfied.cast("array<string>").alias("satisfied")
        ).filter("size(satisfied) > 0")


def collect_query_trigrams(queries: Iterable[Query]) -> set[str]:
    return {trigram for query in queries for clause in query for trigram in clause}
