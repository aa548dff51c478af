"""SQL expressions that map codes to labels and numeric values to buckets."""

from collections.abc import Mapping, Sequence

from wavemart.functions.sql import literal

MAX_INDEXED_CODE = 99


def lookup_label(key: str, mapping: Mapping[int, str]) -> str:
    """Look up the label for an integer code, returning null if it is not in the mapping."""
    if not mapping:
        return "CAST(NULL AS STRING)"
    if 0 <= min(mapping) and max(mapping) <= MAX_INDEXED_CODE:
        # Spark map lookups are a linear scan per row, whereas array indexing is constant time.
        labels = ", ".join(
            literal(mapping.get(code)) for code in range(max(mapping) + 1)
        )
        return f"get(array({labels}), {key})"
    entries = ", ".join(
        f"{literal(code)}, {literal(label)}" for code, label in mapping.items()
    )
    return f"map({entries})[{key}]"


def or_default(label: str, default: str | None) -> str:
    """Replace a null label with ``default``, if one is given."""
    return label if default is None else f"coalesce({label}, {literal(default)})"


def bucketize(
    value: str, edges: Sequence[int], labels: Sequence[str], default: str | None
) -> str:
    """Map a value to its bucket label. Each edge is the next bucket's inclusive lower bound."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    when_clauses = " ".join(
        f"WHEN {value} < {edge} THEN {literal(label)}"
        for edge, label in zip(edges, labels)
    )
    return (
        f"CASE WHEN {value} IS NULL THEN {literal(default)} {when_clauses} "
        f"ELSE {literal(labels[-1])} END"
    )
