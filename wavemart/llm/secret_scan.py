"""Secret scanning with a trigram inverted index, using only built-in Spark functions.

Each rule's pattern is converted to a Boolean trigram query. Postings are bitmaps over 64
consecutive IDs, so intersection and union are bitwise operations. A pattern then runs only on the
documents that match its query, or on all documents if it has no required trigram.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.sql import is_in, literal
from wavemart.llm.spans import Rule, find_matches, matches, group_spans_by_document
from wavemart.llm.tables import ROW_KEY, TEXT, broadcast_if_small, store
from wavemart.llm.trigram_query import Clause, Query, build_trigram_query, trigrams_in

GENERIC_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]+""",
        matches(r"""^[^:=]++[:=]\x20*+["']?+.{8}"""),
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# The published formats of widely used credentials.
VENDOR_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule(
        "github_token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}+=*", matches("[0-9]")),
    Rule("url_password", r"://[^\s:/@]{1,64}+:[^\s/@]{3,128}+@"),
)
RULES = GENERIC_RULES + VENDOR_RULES

# Split texts into overlapping segments first, so explode does not copy a long text per trigram.
_SEGMENT_LENGTH = 256

# Rows with the same ID or a null ID share postings. This only adds false-positive candidates.
_POSTING_ID = "coalesce(CAST(doc_id AS BIGINT), 0)"


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build an inverted index with one bitmap (``holders``) per ``trigram`` and ``block`` of 64 IDs.

    A full index can be reused for any rule. An index restricted to the ``trigrams`` that specific
    rules need is much smaller, but only supports those rules.
    """
    lowercased = docs.selectExpr(
        f"{_POSTING_ID} AS id", "CAST(lower(text) AS BINARY) AS bytes"
    )
    starts_expr = f"sequence(1, greatest(1, length(bytes) - 2), {_SEGMENT_LENGTH})"
    segments = lowercased.selectExpr(
        "id",
        f"explode(transform({starts_expr}, at -> substring(bytes, at, {_SEGMENT_LENGTH + 2}))) AS segment",
    ).filter("length(segment) >= 3")
    doc_trigrams = segments.selectExpr(
        "*", "explode(sequence(1, length(segment) - 2)) AS at"
    ).selectExpr("id", "CAST(substring(segment, at, 3) AS STRING) AS trigram")
    filtered = (
        doc_trigrams
        if trigrams is None
        else doc_trigrams.filter(is_in("trigram", sorted(trigrams)))
    )
    blocks = filtered.groupBy("trigram", F.expr("shiftright(id, 6) AS block"))
    return blocks.agg(F.expr("bit_or(shiftleft(1L, INT(id & 63))) AS holders"))


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return the ``id`` of each document that matches any query, with one flag column per query."""
    trigrams = set().union(*map(trigrams_in, queries.values()))
    blocks = index.filter(is_in("trigram", sorted(trigrams))).groupBy("block")
    bitmaps = blocks.agg(
        *(
            F.expr(_query_bitmap_sql(query)).alias(name)
            for name, query in queries.items()
        )
    )
    exploded = bitmaps.filter(f"({' | '.join(queries)}) <> 0").selectExpr(
        "*", "explode(sequence(0, 63)) AS bit"
    )
    flags = (f"bit_get({name}, bit) = 1 AS {name}" for name in queries)
    return exploded.selectExpr("shiftleft(block, 6) + bit AS id", *flags).filter(
        " OR ".join(queries)
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, exclusive ``end``) for each row.

    Offsets are in code points. Matches are leftmost and non-overlapping within a rule, and those
    that fail the rule's check are dropped. Every row is returned regardless of its ID; null text
    has no spans. If no ``index`` of these documents is given, one is built for the rules.
    Duplicate rows get the same spans, and empty input produces empty output.
    """
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern))
    }
    guards = {kind: f"may_match_{i}" for i, kind in enumerate(queries)}
    texts = docs.selectExpr(f"{_POSTING_ID} AS id", ROW_KEY, TEXT)
    if queries:
        if index is None:
            index = build_index(docs, set().union(*map(trigrams_in, queries.values())))
        candidates = find_candidates(
            index, {guards[kind]: query for kind, query in queries.items()}
        )
        texts = texts.join(
            broadcast_if_small(store(candidates, "candidates")), "id", "left"
        )
    valid_matches = find_matches(texts, rules, guards).filter("is_valid")
    return group_spans_by_document(docs, valid_matches, [rule.kind for rule in rules])


def _query_bitmap_sql(query: Query) -> str:
    """Build the SQL aggregate for the bitmap of documents in a block that match the query."""
    if isinstance(query, Clause):
        return (
            "(" + f" {query.operator} ".join(map(_query_bitmap_sql, query.parts)) + ")"
        )
    return f"bit_or(IF(trigram = {literal(query)}, holders, 0L))"
