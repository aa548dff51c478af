import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    WORD,
    ascii_lower,
    make_corpus_df,
    sort_rows,
    random_text,
    collect_sorted_rows,
)
from wavemart.llm import jaccard
from wavemart.llm.signature_tree import (
    UnionFind,
    TokenSet,
    build_tree,
    links_among,
    may_be_similar,
)


def shingles(text, width):
    words = WORD.findall(ascii_lower(text or ""))
    starts = range(max(1, len(words) - width + 1)) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_components(rows, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    union_find = UnionFind()
    for a, b in combinations(shingle_sets, 2):
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent):
            union_find.join(a, b)
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), union_find.root(doc_id))
        for doc_id, _ in rows
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    passage, original, revision = (
        random_text(rng, n_words) for n_words in (40, 120, 150)
    )
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "one two",
        "ONE\x0btwo",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(60)]
    texts += [f"{passage} {random_text(rng, rng.randrange(12))}" for _ in range(40)]
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(30)]
    texts += [random_text(rng, rng.randrange(1, 30), 3) for _ in range(60)]
    texts += [
        long_text := random_text(rng, 60_000),
        apply_random_edits(rng, long_text, 500),
    ]
    ids = rng.sample(range(-50, 1000), len(texts))
    return [*zip(ids, texts), (ids[20], texts[20])]


@pytest.mark.parametrize("width, percent, part", [(3, 90, 128_000), (5, 80, 2000)])
def test_components_match_brute_force_with_and_without_block_splitting(
    spark, rows, width, percent, part
):
    result = jaccard.near_duplicate_components(
        make_corpus_df(spark, rows), width, percent, part
    )
    assert collect_sorted_rows(result) == brute_force_components(rows, width, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows):
    pairs, membership = jaccard.find_similar_pairs(
        make_corpus_df(spark, rows), 3, 90, 4000
    )
    canonical_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        canonical_ids.setdefault(shingles(text, 3), doc_id)
    assert collect_sorted_rows(pairs) == sort_rows(
        (canonical_ids[a], canonical_ids[b], len(a & b), len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(a, b, 90)
    )
    assert collect_sorted_rows(membership) == sort_rows(
        (doc_id, canonical_ids[shingles(text, 3)])
        for doc_id, text in rows
        if shingles(text, 3)
    )


@pytest.mark.parametrize("bare_pages", [0, 1])
def test_templated_pages_just_below_threshold_are_not_paired(
    spark, monkeypatch, bare_pages
):
    original_traversed = jaccard._traversed
    input_row_counts = []
    monkeypatch.setattr(
        jaccard,
        "_traversed",
        lambda *args: input_row_counts.append(args[0].count())
        or original_traversed(*args),
    )
    template = " ".join(f"t{i}" for i in range(200))
    pages = [
        " ".join([template, *(f"own{page}x{i}" for i in range(14))])
        for page in range(400)
    ]
    rows = list(enumerate(pages + [template] * bare_pages))
    result = jaccard.near_duplicate_components(
        make_corpus_df(spark, rows), 3, 90, part_shingles=5000
    )
    assert collect_sorted_rows(result) == brute_force_components(rows, 3, 90)
    assert sum(input_row_counts) <= 4 * len(rows) * bare_pages


def test_heavily_duplicated_row_is_compared_once(spark):
    # A naive pairwise join of these rows would take over a billion comparisons.
    text = random_text(random.Random(2), 100)
    docs = make_corpus_df(spark, [(1, text)] * 40_000 + [(2, f"{text} more")])
    pairs, membership = jaccard.find_similar_pairs(docs, 3, 90)
    assert collect_sorted_rows(pairs) == [(1, 2, 98, 99)]
    assert membership.count() == 40_001


def test_skewed_doc_id_is_split_across_cells(spark, monkeypatch):
    original_traversed = jaccard._traversed
    cell_sizes = []

    def record_cell_sizes(cells, *args):
        cell_sizes.extend(
            row["count"] for row in cells.groupBy("block", "cell").count().collect()
        )
        return original_traversed(cells, *args)

    monkeypatch.setattr(jaccard, "_traversed", record_cell_sizes)
    text = random_text(random.Random(3), 150)
    rows = [(7, f"{text} own{i}") for i in range(300)] + [(3, text), (None, text)]
    result = jaccard.near_duplicate_components(
        make_corpus_df(spark, rows), 3, 90, part_shingles=5000
    )
    assert collect_sorted_rows(result.distinct()) == sort_rows(
        [(3, 148, 3), (7, 149, 3), (None, 148, None)]
    )
    assert max(cell_sizes) < 60 and sum(cell_sizes) <= 4 * len(rows)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, " ".join(words[2:]))]
    result = jaccard.near_duplicate_components(
        make_corpus_df(spark, rows), words=1, percent=90
    )
    assert collect_sorted_rows(result) == [(1, 10, 1), (2, 9, 1), (3, 8, 3)]


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = make_corpus_df(
        spark, [(2, "a b"), (2, "a b"), (7, "A B"), (None, "a b"), (4, None), (5, "")]
    )
    deduped_df = jaccard.keep_one_per_component(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [(2,), (4,), (5,), (None,)]


def test_keeps_text_when_another_text_with_same_id_is_a_duplicate(spark):
    rows = [
        (2, "a b"),
        (5, "a b"),
        (5, "c d"),
        (9, "C D"),
        (11, "e f"),
        (11, "g h"),
        (11, "g h"),
    ]
    deduped_df = jaccard.keep_one_per_component(make_corpus_df(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sort_rows(
        [(2, "a b"), (5, "c d"), (11, "e f"), (11, "g h")]
    )


def test_empty_input_returns_no_components(spark):
    assert jaccard.near_duplicate_components(make_corpus_df(spark, [])).count() == 0


def test_bitmaps_and_size_ranges_prune_whole_subtrees():
    rng = np.random.default_rng(0)

    def build_near_duplicate_tree(size):
        tokens = np.unique(rng.integers(0, 2**54, size))
        return build_tree([TokenSet(i, np.delete(tokens, i)) for i in range(8)], 1024)

    tree = build_near_duplicate_tree(100)
    assert may_be_similar(*tree.children, 90)
    assert not may_be_similar(tree, build_near_duplicate_tree(100), 90)
    assert not may_be_similar(tree, build_near_duplicate_tree(200), 90)


def test_near_duplicate_group_yields_only_spanning_tree_edges():
    tokens = np.arange(300)
    members = [TokenSet(i, np.delete(tokens, i)) for i in range(200)]
    assert len(list(links_among(members, 90, UnionFind()))) == 199
