"""Resample a corpus to target source weights by upsampling and downsampling documents.

Document size is measured in words; null text has size 0. A null source is treated as a regular
source and sorts last. No per-source data is collected to the driver, so high-cardinality sources
such as web hosts are supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.sql import literal
from wavemart.llm.tables import DOC_ID, broadcast_if_small, store

_WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")
_SIZE_EXPR = f"CAST(coalesce(regexp_count(text, {_WORD_PATTERN}), 0) AS BIGINT) AS size"
_IDENTITY_EXPR = "coalesce(CAST(doc_id AS BIGINT), xxhash64(text)) AS identity"

# Non-null join key that sorts by code point, with the null source last.
_SOURCE_KEY_EXPR = "coalesce(concat('0', source), '1') AS source_key"


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seeds: Sequence[int] = (0,),
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` for each row.

    ``weights`` are assigned to the sorted sources round-robin, and the total corpus size is
    allocated in proportion to them. Each target is capped at ``max_repeats`` times the source size,
    with the excess redistributed to the other sources. Each row gets ``floor(rate)`` copies, plus
    one more with probability equal to the fractional part of its source's sampling rate. A source
    with no words gets no copies.

    Sampling hashes the seed and the id (or the text, if the id is null), so it is deterministic and
    duplicate rows get the same number of copies. Empty input produces empty output.

    With a single seed, a small source can miss its target by 50%. With multiple ``seeds``, each
    source uses the one that comes closest to its target, but this almost always excludes documents
    larger than the target.
    """
    doc_sizes = _compute_doc_sizes(docs)
    rates = _with_best_seeds(
        doc_sizes, _compute_source_rates(doc_sizes, weights, max_repeats), seeds
    )
    return doc_sizes.join(rates, "source_key").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"{_num_copies_expr('seed')} AS copies",
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    max_repeats: int = 3,
    seeds: Sequence[int] = (0,),
) -> DataFrame:
    """Replicate each row by the copy count that ``plan_mix`` assigns, preserving all columns."""
    doc_sizes = _compute_doc_sizes(docs)
    rates = _with_best_seeds(
        doc_sizes, _compute_source_rates(doc_sizes, weights, max_repeats), seeds
    )
    docs_with_rates = docs.selectExpr(
        "struct(*) AS row", _SOURCE_KEY_EXPR, _IDENTITY_EXPR
    ).join(rates, "source_key")
    return docs_with_rates.selectExpr(
        "row", f"explode(array_repeat(0, {_num_copies_expr('seed')}))"
    ).select("row.*")


def _num_copies_expr(seed_expr: str) -> str:
    uniform_expr = f"shiftrightunsigned(xxhash64({seed_expr}, identity), 11) / {2**53}D"
    return f"CAST(floor(rate) + IF({uniform_expr} < rate - floor(rate), 1, 0) AS INT)"


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return store(
        docs.selectExpr(DOC_ID, _SOURCE_KEY_EXPR, _SIZE_EXPR, _IDENTITY_EXPR), "sizes"
    )


def _with_best_seeds(
    doc_sizes: DataFrame, rates: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Add each source's best ``seed`` to the rates, with a broadcast hint if small enough."""
    if len(seeds) == 1:
        return rates.withColumn("seed", F.lit(seeds[0]).cast("bigint"))
    seed_errors_sql = ", ".join(
        f"struct(abs(sum(size * {_num_copies_expr(f'{seed}L')}) - target) AS miss, {seed}L AS seed)"
        for seed in seeds
    )
    by_source = doc_sizes.join(rates, "source_key").groupBy(*rates.columns)
    seeded_rates = by_source.agg(
        F.expr(f"array_min(array({seed_errors_sql})).seed AS seed")
    )
    return broadcast_if_small(store(seeded_rates, "rates"))


def _compute_source_rates(
    doc_sizes: DataFrame, weights: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` per source; broadcast if small enough."""
    if not weights or min(weights) <= 0 or max_repeats < 1:
        raise ValueError(
            "Weights must be positive and a source must be allowed at least once"
        )
    source_sizes = store(
        doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size")),
        "sources",
    )
    weights_sql = ", ".join(literal(float(weight)) for weight in weights)
    weighted_sources = _with_row_number(source_sizes, "source_key").selectExpr(
        "source_key",
        "source_size",
        f"array({weights_sql})[CAST(number % {len(weights)} AS INT)] AS weight",
        f"1D * {max_repeats} * source_size AS ceiling",
    )
    sources = store(weighted_sources, "sources")
    target_expr = (
        f"least(ceiling, {literal(_compute_words_per_weight(sources))} * weight)"
    )
    rates = sources.selectExpr(
        "source_key",
        "source_size",
        f"{target_expr} AS target",
        f"coalesce(try_divide({target_expr}, source_size), 0D) AS rate",
    )
    return broadcast_if_small(store(rates, "rates"))


def _with_row_number(df: DataFrame, sort_key: str) -> DataFrame:
    """Add a zero-based row ``number`` ordered by ``sort_key``, avoiding a single-partition sort."""
    sorted_df = df.repartitionByRange(sort_key).sortWithinPartitions(sort_key)
    indexed_df = store(
        sorted_df.withColumn("place", F.monotonically_increasing_id()), "numbered"
    )
    indexed_df = indexed_df.withColumn("part", F.shiftright("place", 33))
    offsets = (
        indexed_df.groupBy("part")
        .count()
        .selectExpr(
            "part",
            "sum(count) OVER (ORDER BY part) - count - shiftleft(part, 33) AS offset",
        )
    )
    # Safe to broadcast: there is only one offset per shuffle partition.
    return indexed_df.join(F.broadcast(offsets), "part").withColumn(
        "number", F.expr("place + offset")
    )


def _compute_words_per_weight(sources: DataFrame) -> float:
    """Compute the word budget per unit of weight, redistributing the excess from capped sources."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = f"ceiling <= {literal(words_per_weight)} * weight"
        num_capped, remaining_words, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(source_size) - sum(IF({is_capped}, ceiling, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped
