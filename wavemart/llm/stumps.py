"""Near-duplicate removal for a corpus that has already been deduplicated by line.

Line deduplication removes shared lines from all but one copy of a text, leaving fragments that no
longer match anything. Heavily trimmed documents therefore enter the similarity join with both their
current and original text, and the member of each cluster with the fewest bytes removed is kept.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.llm.jaccard import near_duplicate_components
from wavemart.llm.tables import DOC_ID, TEXT, broadcast_if_small, store
from wavemart.operators.components import connected_components

# Node IDs are non-negative, so the bitwise complement can identify a row's original text.
_NODE_ID = "shiftrightunsigned(xxhash64(BIGINT(doc_id), text), 1) AS node"


def deduplicate_keep_most_complete(
    docs: DataFrame, original_docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the most complete row of each near-duplicate cluster in ``docs``, with all columns.

    ``original_docs`` holds the text of each ``doc_id`` before line removal. A row is also matched
    on that text if all its lines come from it and the fraction removed is at least a quarter of
    the difference allowed between near duplicates. The row with the fewest bytes removed is kept,
    with ties broken by smallest ID. Rows with no words or a null ID are always kept; other
    duplicate rows are kept once. Empty input produces empty output.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    current = docs_with_id.selectExpr(DOC_ID, _NODE_ID, TEXT)
    original = original_docs.selectExpr(DOC_ID, TEXT)
    removed_bytes = _compute_removed_bytes(current, original)
    trimmed = store(
        removed_bytes.filter(
            f"lost > 0 AND 400 * lost >= {100 - percent} * (size + lost)"
        ),
        "cut",
    )
    restored = _restore_original_texts(current, original, trimmed)
    texts = current.select("node", "text").union(restored.selectExpr("~node", "whole"))
    unmatched = trimmed.join(restored, "node", "left_anti").withColumn("lost", F.lit(0))
    removed_bytes = removed_bytes.join(unmatched, "node", "left_anti").unionByName(
        unmatched
    )

    components = near_duplicate_components(texts.toDF("doc_id", "text"), words, percent)
    edge_exprs = (
        "greatest(doc_id, ~doc_id) AS a",
        "greatest(component_id, ~component_id) AS b",
    )
    clusters = store(
        connected_components(components.selectExpr(*edge_exprs)).join(
            removed_bytes, "node"
        ),
        "groups",
    )
    most_complete_node = F.expr("min(struct(lost, doc_id, node)).node AS node")
    representatives = clusters.groupBy("component").agg(most_complete_node)
    duplicates = store(
        clusters.select("node").join(representatives, "node", "left_anti"), "copies"
    )
    # Duplicate rows are combined map-side, and the join reuses this shuffle's partitioning.
    distinct_rows = docs_with_id.selectExpr(
        "struct(*) AS row", _NODE_ID
    ).dropDuplicates(["node"])
    deduplicated = distinct_rows.join(duplicates, "node", "left_anti").select("row.*")
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def _compute_removed_bytes(current: DataFrame, original: DataFrame) -> DataFrame:
    """Compute each distinct row's ``size`` and removed bytes (``lost``) without shuffling text."""
    current_sizes = current.selectExpr(
        "doc_id", "node", "BIGINT(octet_length(text)) AS size"
    ).distinct()
    original_sizes = original.groupBy("doc_id").agg(
        F.expr("max(octet_length(text)) AS before")
    )
    removed_expr = "greatest(before - size, 0) AS lost"
    removed_bytes = current_sizes.join(original_sizes, "doc_id", "left").selectExpr(
        "doc_id", "node", "size", removed_expr
    )
    return store(removed_bytes, "losses")


def _restore_original_texts(
    current: DataFrame, original: DataFrame, trimmed: DataFrame
) -> DataFrame:
    """Return the original text of each ``trimmed`` row whose lines all appear in that text."""
    trimmed = broadcast_if_small(trimmed)
    trimmed_texts = current.join(trimmed, "node", "left_semi").dropDuplicates(["node"])
    originals_by_id = original.join(trimmed, "doc_id", "left_semi").groupBy("doc_id")
    longest_originals = originals_by_id.agg(
        F.expr("max(struct(octet_length(text), text)).text AS whole")
    )
    is_line_subset = (
        r"size(array_except(split(text, '\n'), split(whole || '\n', '\n'))) = 0"
    )
    matched = trimmed_texts.join(longest_originals, "doc_id").filter(is_line_subset)
    return store(matched.select("node", "whole"), "restored")
