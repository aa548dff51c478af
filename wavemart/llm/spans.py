"""Regex matching with match offsets in pure Spark SQL.

Spark has no function that returns the offsets of all matches. It can return the matches and the
gaps between them, so offsets are computed in linear time as a cumulative sum of their lengths.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.sql import is_in, literal
from wavemart.llm.tables import DOC_ID, ROW_KEY

CONTEXT_LENGTH = 40


@dataclass(frozen=True)
class Rule:
    """A Java regex ``pattern`` and a SQL predicate ``check`` that validates the matched ``value``.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    check: str = "TRUE"


def matches(pattern: str, column: str = "value") -> str:
    return f"{column} RLIKE {literal(pattern)}"


def case_by_kind(exprs_by_kind: Mapping[str, str], otherwise: str = "FALSE") -> str:
    """Build a SQL CASE expression that selects an expression by the row's ``kind``."""
    cases = " ".join(
        f"WHEN {literal(kind)} THEN {expr}" for kind, expr in exprs_by_kind.items()
    )
    return f"CASE kind {cases} ELSE {otherwise} END"


def find_matches(
    texts: DataFrame, rules: Sequence[Rule], guards: Mapping[str, str] | None = None
) -> DataFrame:
    """Find the leftmost non-overlapping matches of each rule in ``texts`` (``row_key``, ``text``).

    Returns ``row_key``, ``kind``, ``start`` and exclusive ``end`` in code points, ``value``,
    ``is_valid``, and the context ``before`` and ``after``, which stops at the adjacent match. A
    rule with a guard runs only on rows where that predicate is true.
    """
    extract_exprs = [
        f"{literal(rule.kind)}, IF({(guards or {}).get(rule.kind, 'TRUE')}, "
        f"regexp_extract_all(text, {literal(rule.pattern)}, 0), NULL)"
        for rule in rules
    ]
    hits = texts.selectExpr(
        "*", f"stack({len(rules)}, {', '.join(extract_exprs)}) AS (kind, hits)"
    )
    gaps_expr = case_by_kind(
        {rule.kind: f"split(text, {literal(rule.pattern)})" for rule in rules}, "NULL"
    )
    hits_with_gaps = hits.filter("size(hits) > 0").selectExpr(
        "row_key", "kind", "hits", f"{gaps_expr} AS gaps"
    )
    match_struct = (
        "struct(number, value, length(gaps[number]) + length(value) AS advance, "
        f"right(gaps[number], {CONTEXT_LENGTH}) AS before, "
        f"left(gaps[number + 1], {CONTEXT_LENGTH}) AS after)"
    )
    explode_expr = f"inline(transform(hits, (value, number) -> {match_struct}))"
    end_expr = "sum(advance) OVER (PARTITION BY row_key, kind ORDER BY number ROWS UNBOUNDED PRECEDING)"
    check_expr = case_by_kind({rule.kind: rule.check for rule in rules})
    return (
        hits_with_gaps.selectExpr("row_key", "kind", explode_expr)
        .distinct()
        .selectExpr("*", f"{end_expr} AS end")
        .selectExpr("*", "end - length(value) AS start", f"{check_expr} AS is_valid")
        .select(
            "row_key", "kind", "start", "end", "value", "is_valid", "before", "after"
        )
    )


def group_spans_by_document(
    docs: DataFrame, matches_df: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, with spans sorted by start, then ``kinds`` order."""
    kind_order_expr = case_by_kind(
        {kind: str(i) for i, kind in enumerate(kinds)}, "NULL"
    )
    span_struct = f"struct(start, {kind_order_expr} AS place, kind, end)"
    spans_by_row = matches_df.groupBy("row_key").agg(
        F.expr(f"sort_array(collect_list({span_struct})) AS spans")
    )
    spans_expr = (
        "transform(spans, s -> struct(s.kind AS kind, s.start AS start, s.end AS end))"
    )
    docs_with_spans = docs.selectExpr(DOC_ID, ROW_KEY).join(
        spans_by_row, "row_key", "left"
    )
    return docs_with_spans.selectExpr(
        "doc_id", f"coalesce({spans_expr}, array()) AS spans"
    )


def build_span_report(documents: DataFrame, counted_kinds: Sequence[str]) -> DataFrame:
    """Return per-document span counts and a digest for ``counted_kinds``, plus all spans as text."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(spans, s -> {is_in('s.kind', kinds)})"

    return documents.selectExpr(
        "doc_id",
        *(
            f"CAST(size({filter_by_kind(kind)}) AS BIGINT) AS n_{kind}"
            for kind in counted_kinds
        ),
        f"sha2({serialize_spans(filter_by_kind(*counted_kinds))}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
