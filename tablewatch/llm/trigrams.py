"""A trigram inverted index, and Boolean queries that prefilter the candidate documents for a regex.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three lowercased ASCII
characters, so one index supports both case-sensitive and case-insensitive patterns.
"""

import operator
from collections.abc import Collection, Iterable
from functools import reduce
from itertools import product
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, lower

from tablewatch.llm.corpus import DOC_KEY, select_keyed_texts

# A subpattern that can match more strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 12
SEGMENT_BYTES = 1024


class TrigramQuery(NamedTuple):
    """A Boolean query over ``parts`` (trigrams or subqueries), combined with AND if ``needs_all`` and OR otherwise."""

    needs_all: bool
    parts: tuple

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds_for(self, doc_trigrams: Column) -> Column:
        """Evaluate the query against an array column of a document's trigrams."""
        conditions = (
            (
                array_contains(doc_trigrams, p)
                if isinstance(p, str)
                else p.holds_for(doc_trigrams)
            )
            for p in self.parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            conditions,
            lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, ())


def query_for(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyse_sequence(syntax.parse(pattern)))


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build postings (``trigram`` and document key) for ``trigrams``. Omit them to build a full, reusable index."""
    starts = f"sequence(1, octet_length(text) - 2, {SEGMENT_BYTES})"
    segments = (
        select_keyed_texts(docs)
        .where("octet_length(text) >= 3")
        .selectExpr(
            *DOC_KEY,
            f"{starts} AS starts",
            "explode(array(CAST(text AS binary))) AS bytes",
        )
        .selectExpr(
            *DOC_KEY,
            f"explode(transform(starts, at -> substr(bytes, at, {SEGMENT_BYTES + 2}))) AS bytes",
        )
    )
    # Byte indexing takes constant time, whereas character indexing would rescan from the start for every trigram.
    positions = segments.selectExpr(
        "*", "explode(sequence(1, length(bytes) - 2)) AS at"
    )
    grams = positions.selectExpr(
        *DOC_KEY, "CAST(substr(bytes, at, 3) AS string) AS gram"
    )
    if trigrams is None:
        is_indexed = col("gram").rlike(r"\A\p{ASCII}{3}\z")
    else:
        case_variants = (
            product(*({char, char.upper()} for char in trigram)) for trigram in trigrams
        )
        is_indexed = col("gram").isin(
            sorted("".join(chars) for variants in case_variants for chars in variants)
        )
    return (
        grams.where(is_indexed)
        .select(lower("gram").alias("trigram"), *DOC_KEY)
        .distinct()
    )


def _analyse_sequence(items: Iterable) -> set[str] | TrigramQuery:
    """Return the exact set of strings a sequence of regex items can match if it is small, and a query otherwise."""
    required, exact_strings = [], {""}
    for item in map(_analyse_item, items):
        if isinstance(item, TrigramQuery):
            required, exact_strings = [*required, _as_query(exact_strings), item], {""}
        elif len(exact_strings) * len(item) > MAX_EXACT_STRINGS:
            required, exact_strings = [*required, _as_query(exact_strings)], item
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in item
            }
    if not required:
        return exact_strings
    return TrigramQuery(
        True,
        tuple(
            part for part in (*required, _as_query(exact_strings)) if part != MATCH_ALL
        ),
    )


def _analyse_item(item: tuple) -> set[str] | TrigramQuery:
    match item:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high - low < MAX_EXACT_STRINGS:
            return _analyse_alternation(
                [_analyse_item((syntax.LITERAL, code)) for code in range(low, high + 1)]
            )
        case syntax.IN, members:
            return _analyse_alternation(list(map(_analyse_item, members)))
        case syntax.BRANCH, (_, branches):
            return _analyse_alternation(list(map(_analyse_sequence, branches)))
        case syntax.SUBPATTERN, (*_, body):
            return _analyse_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            body,
        ):
            if (min_count, max_count) == (0, 1):
                return _analyse_alternation([{""}, _analyse_sequence(body)])
            prefix = _analyse_sequence(list(body) * min(min_count, 3))
            return prefix if min_count == max_count <= 3 else _as_query(prefix)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _analyse_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        TrigramQuery(True, tuple(text[i : i + 3] for i in range(len(text) - 2)))
        for text in sorted(known)
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    queries = tuple(queries)
    return MATCH_ALL if MATCH_ALL in queries else TrigramQuery(False, queries)
