"""Group the spelling variants in a vocabulary under their most frequent form.

Two words are neighbors if their edit distance is 1: one inserted, deleted or substituted code
point. Such an edit leaves either the first or the second half of the shorter word unchanged, so
blocking on approximate length and a shared half misses no pairs. Blocks too large for one task are
split again on the halves of the unshared substring. Each block is sorted and scanned by
:mod:`wavemart.llm.edit_scan`.
"""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavemart.functions.sql import literal
from wavemart.llm.batches import release_memory
from wavemart.llm.edit_scan import find_one_edit_pairs
from wavemart.llm.tables import DOC_ID, broadcast_if_small, store
from wavemart.operators.joins import salted_join
from wavemart.operators.union import union_by_name

LATIN_LETTERS = "A-Za-zÀ-ÿ"
MAX_LIST_LETTERS = 32_768

# Words in a block share the prefix ``before`` and the suffix ``after``. The substring between them
# (``rest``) has ``width`` or ``width + 1`` letters.
_BLOCKING_KEY = ["before", "after", "width"]


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of ``min_length`` or more ``letters``.

    Only A-Z is lowercased. Null or empty text produces no words, and duplicate rows produce
    duplicate words.
    """
    tokens_expr = f"regexp_extract_all(text, {literal(f'[{letters}]{{{max(1, min_length)},}}')}, 0)"
    ascii_lower_expr = f"translate(run, '{ascii_uppercase}', '{ascii_lowercase}')"
    # translate() is slow, so use it only for tokens that may contain non-ASCII uppercase letters.
    word_expr = (
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower_expr}) AS word"
    )
    return docs.selectExpr(DOC_ID, f"explode({tokens_expr}) AS run").selectExpr(
        "doc_id", word_expr
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``."""
    grouped = occurrences.filter(f"length(word) >= {min_length}").groupBy("word")
    return grouped.agg(F.expr("count(*) AS n")).filter(f"n >= {min_count}")


def group_variants(
    vocabulary: DataFrame, ratio: int = 2, max_list_letters: int = MAX_LIST_LETTERS
) -> DataFrame:
    """Map each ``word`` with count ``n`` to its preferred spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's form is its
    most frequent neighbor (ties broken by code point order) if that neighbor is at least ``ratio``
    times as frequent, and null otherwise. The root is the last word in the chain of forms, or the
    word itself. Counts for duplicate words are summed. Null words, empty words and rows without a
    positive count are dropped. Empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or forms could go in circles"
        )
    valid_words = vocabulary.selectExpr("word", "CAST(n AS BIGINT) AS n").filter(
        "word <> '' AND n > 0"
    )
    words = store(valid_words.groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    # Alphabet size and word length bound the number of neighbors, so these groups stay small.
    symmetric_pairs = find_similar_words(words, max_list_letters).selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbors = symmetric_pairs.groupBy("word").agg(
        F.expr("count(*) AS n_near"),
        F.expr("min(struct(-other_n AS rarity, other)) AS best"),
    )
    is_variant = f"-best.rarity >= {ratio} * n"
    words_with_forms = words.join(neighbors, "word", "left").selectExpr(
        "word",
        f"IF({is_variant}, best.other, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({is_variant}, -best.rarity, NULL) AS form_n",
    )
    forms = store(words_with_forms, "forms")
    return forms.join(_resolve_roots(forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_similar_words(
    words: DataFrame, max_list_letters: int = MAX_LIST_LETTERS
) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word``, ``n``, ``other`` and ``other_n``.

    ``words`` must have one row per non-null, non-empty ``word``, with its count ``n``.
    """
    entries = F.expr("sort_array(collect_set(struct(rest, n))) AS entries")
    blocks = (
        _build_blocks(words, max_list_letters)
        .groupBy(*_BLOCKING_KEY)
        .agg(entries)
        .filter("size(entries) > 1")
    )
    pairs = blocks.mapInArrow(
        _compare_within_blocks,
        "before string, after string, own string, n long, other string, other_n long",
    )
    # Deduplicate: doubling a middle letter preserves both halves, so that pair is in two blocks.
    return pairs.selectExpr(
        "concat(before, own, after) AS word",
        "n",
        "concat(before, other, after) AS other",
        "other_n",
    ).distinct()


def _build_blocks(words: DataFrame, max_letters: int) -> DataFrame:
    """Assign words to blocks of at most ``max_letters``, or narrow enough for the alphabet to bound."""
    width_expr = "explode(array(length(word), length(word) - 1)) AS width"
    entries = words.selectExpr(
        "'' AS before", "word AS rest", "'' AS after", width_expr, "n"
    )
    final_blocks = []
    while True:
        entries = store(_split_blocks(entries), "lists")
        block_sizes = (
            entries.filter("width > 1")
            .groupBy(*_BLOCKING_KEY)
            .agg(F.expr("count(*) AS words"), F.expr("sum(length(rest)) AS letters"))
        )
        oversized = store(
            block_sizes.filter(f"words > 1 AND letters > {max_letters}"), "crowded"
        )
        if oversized.isEmpty():
            return union_by_name([*final_blocks, entries])
        oversized = broadcast_if_small(oversized)
        final_blocks.append(entries.join(oversized, _BLOCKING_KEY, "left_anti"))
        entries = entries.join(oversized, _BLOCKING_KEY, "left_semi")


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Emit each entry twice, keyed once by the first half of ``rest`` and once by the second."""
    head_len = "INT(width DIV 2)"
    tail_len = "INT(width - width DIV 2)"
    by_prefix = f"concat(before, left(rest, {head_len})), substr(rest, {head_len} + 1), after, {tail_len}"
    by_suffix = f"before, left(rest, length(rest) - {tail_len}), concat(right(rest, {tail_len}), after)"
    return entries.selectExpr(
        f"stack(2, {by_prefix}, {by_suffix}, {head_len}) AS (before, rest, after, width)",
        "n",
    )


def _compare_within_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch["entries"]
        substrings, counts = blocks.flatten().flatten()
        offsets = blocks.offsets.to_numpy().astype(np.int64) - blocks.offsets[0].as_py()
        left_indices, right_indices = find_one_edit_pairs(
            substrings, offsets, batch["width"].to_numpy()
        )
        block_indices = np.searchsorted(offsets, left_indices, "right") - 1
        yield pa.record_batch(
            {
                "before": batch["before"].take(block_indices),
                "after": batch["after"].take(block_indices),
                "own": substrings.take(left_indices),
                "n": counts.take(left_indices),
                "other": substrings.take(right_indices),
                "other_n": counts.take(right_indices),
            }
        )
    release_memory()


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Each iteration doubles the distance followed. Many words may share a root, so the join is
    salted to handle skew.
    """
    pointers = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = pointers.selectExpr("word AS root", "root AS beyond")
        joined = store(salted_join(pointers, next_hops, "root", "left"), "roots")
        pointers = joined.selectExpr("word", "coalesce(beyond, root) AS root")
        if joined.filter("beyond IS NOT NULL").isEmpty():
            return pointers
