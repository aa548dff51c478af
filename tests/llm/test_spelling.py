import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_corpus_df, sort_rows, collect_sorted_rows
from wavemart.llm import edit_scan, spelling

VOCABULARY_SCHEMA = "word string, n bigint"


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    first_diff = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[first_diff:] == b[first_diff + 1 :]


def brute_force_corrections(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None
    for word, correction in corrections.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        yield word, correction, root, counts[word], len(neighbors[word]), counts.get(
            correction
        )


def sorted_list(width):
    strings = st.text("ab\0é😀", min_size=width, max_size=width + 1)
    return st.tuples(
        st.just(width), st.sets(strings, min_size=1, max_size=40).map(sorted)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 4).flatmap(sorted_list), min_size=1, max_size=4))
def test_scan_finds_one_edit_pairs_within_each_block(blocks):
    strings = [string for _, block in blocks for string in block]
    bounds = np.cumsum([0, *(len(block) for _, block in blocks)])
    expected = [
        (a, b)
        for (width, _), start, end in zip(blocks, bounds, bounds[1:])
        for a, b in combinations(range(start, end), 2)
        if is_one_edit_apart(strings[a], strings[b])
        and width in (len(strings[a]), len(strings[b]))
    ]
    actual = edit_scan.find_one_edit_pairs(
        pa.array(strings), bounds, np.array([w for w, _ in blocks])
    )
    assert sorted(tuple(sorted(pair)) for pair in actual.T.tolist()) == expected


def test_scan_prunes_prefixes_that_cannot_match():
    strings = ["aaaaaa", "aaaaab", *(f"zz{i:04d}" for i in range(5000))]
    sorted_lists = edit_scan._build_sorted_lists(
        pa.array(strings), np.array([0, len(strings)])
    )
    steps = edit_scan._scan(sorted_lists, *np.array([[0], [0], [len(strings)]]))
    assert np.concatenate(steps, axis=1).tolist() == [[0], [1]]
    assert len(steps) == 7 + 2 + 2


@pytest.mark.parametrize("max_list_letters", [spelling.MAX_LIST_LETTERS, 40])
def test_group_variants_matches_brute_force_with_and_without_block_splitting(
    spark, max_list_letters
):
    rng = random.Random(4)
    suffixes = {"".join(rng.choices("abé", k=rng.randint(1, 6))) for _ in range(400)}
    words = sorted(suffixes | {f"onecommonstem{suffix}" for suffix in suffixes})
    counts = {word: 2 ** rng.randrange(7) for word in words}
    vocabulary_df = make_corpus_df(spark, counts.items(), VOCABULARY_SCHEMA)
    variants_df = spelling.group_variants(
        vocabulary_df, max_list_letters=max_list_letters
    )
    assert collect_sorted_rows(variants_df) == sort_rows(
        brute_force_corrections(counts)
    )


def test_oversized_blocks_are_split(spark):
    words = [(f"onecommonstem{i:04d}", 1) for i in range(3000)]
    blocks_df = spelling._build_blocks(
        make_corpus_df(spark, words, VOCABULARY_SCHEMA), max_letters=500
    )
    assert (
        blocks_df.groupBy("before", "after", "width")
        .count()
        .filter("count > 250")
        .isEmpty()
    )


def test_corrections_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = [("a" * (5 + step), 2**step) for step in range(12)]
    edge_cases = [
        ("xyzzy", 1),
        ("xyzzy", 2),
        (None, 5),
        ("", 5),
        ("null", None),
        ("zero", 0),
    ]
    tied = [("xyzzé", 6), ("xyzzz", 6), ("plugh", 3), ("plugs", 5)]
    variants_df = spelling.group_variants(
        make_corpus_df(spark, chain + edge_cases + tied, VOCABULARY_SCHEMA)
    )
    rows_by_word = {row.word: row for row in variants_df.collect()}
    assert {rows_by_word[word].root for word, _ in chain} == {chain[-1][0]}
    assert tuple(rows_by_word["xyzzy"]) == ("xyzzy", "xyzzz", "xyzzz", 3, 2, 6)
    assert tuple(rows_by_word["plugh"]) == ("plugh", None, "plugh", 3, 1, None)
    assert len(rows_by_word) == len(chain) + len(tied) + 1


def test_words_are_extracted_from_full_text_of_any_length(spark):
    long_word = "ab" * 40_000
    rows = [
        (1, "Élan ÉLAN élan, x×y_Z9"),
        (2, None),
        (3, ""),
        (None, f"{long_word} {long_word} {long_word[1:]}"),
    ]
    occurrences_df = spelling.extract_words(make_corpus_df(spark, [*rows, rows[0]]))
    vocabulary_df = spelling.count_words(occurrences_df, min_length=2, min_count=1)
    counts = {"Élan": 4, "élan": 2, "x×y": 2, long_word: 2, long_word[1:]: 1}
    assert collect_sorted_rows(spelling.group_variants(vocabulary_df)) == sort_rows(
        brute_force_corrections(counts)
    )


def test_empty_input_returns_no_rows_and_invalid_ratio_raises(spark):
    vocabulary_df = spelling.count_words(
        spelling.extract_words(make_corpus_df(spark, []))
    )
    assert spelling.group_variants(vocabulary_df).collect() == []
    with pytest.raises(ValueError, match="circles"):
        spelling.group_variants(vocabulary_df, ratio=1)
