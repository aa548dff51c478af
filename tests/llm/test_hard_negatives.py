import math
import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import make_corpus_df, sort_rows, collect_sorted_rows
from wavemart.llm import multi_index
from wavemart.llm.hard_negatives import MultiIndex, build_index, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(rows, every):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label, *(vector or [])) and all(
            map(math.isfinite, vector)
        ):
            row = ([math.floor(256 * x) for x in vector], label)
            valid_rows[vec_id] = max(row, valid_rows.get(vec_id, row))
    for anchor, (anchor_vector, anchor_label) in valid_rows.items():
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, (vector, label) in valid_rows.items()
            if vec_id != anchor and anchor % every == 0
        )
        positives = [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ]
        negatives = [
            (-score, vec_id) for score, vec_id, same_label in ranked if not same_label
        ]
        for pos_score, positive in positives[:5]:
            hard_negatives = [
                neg
                for neg in negatives
                if 50 * pos_score <= 100 * neg[0] <= 95 * pos_score
            ]
            for rank, (score, negative) in enumerate(hard_negatives[:3], start=1):
                yield anchor, positive, rank, negative, pos_score, score


def run_mining(spark, rows, every, sample_rows=50, **options):
    index = build_index(
        make_corpus_df(spark, rows, SCHEMA), centroids=5, sample_rows=sample_rows
    )
    return collect_sorted_rows(
        mine_hard_negatives(
            index, index.rows.filter(f"vec_id % {every} = 0"), **options
        )
    )


@given(*[st.lists(st.integers(-5, 5), min_size=1, max_size=6)] * 2)
def test_multi_sequence_yields_each_cell_once_by_descending_sum(first, second):
    first = sorted(first, reverse=True)
    second = sorted(second, reverse=True)
    cells = list(multi_index.multi_sequence(first, second))
    assert [total for total, _, _ in cells] == sorted(map(sum, product(first, second)))[
        ::-1
    ]
    assert sorted(cell[1:] for cell in cells) == list(
        np.ndindex(len(first), len(second))
    )


def test_search_prunes_most_clustered_rows_without_losing_recall():
    rng = np.random.default_rng(1)
    centres = rng.integers(-100, 100, (12, 32))
    vectors = 1.0 * (centres[np.arange(6000) % 12] + rng.integers(-6, 7, (6000, 32)))
    queries = vectors[:40]
    codebooks = multi_index.fit_codebooks(vectors[:600], 40)
    codes = list(
        map(
            multi_index.nearest_centroids,
            multi_index.split_subvectors(vectors),
            codebooks,
        )
    )
    scores = (queries @ vectors.T).astype(np.int64)
    max_scores = scores.max(axis=1, keepdims=True)
    windows = multi_index.WindowedTopK(max_scores // 10, max_scores // 2, k=3)

    inverted_lists = multi_index.InvertedLists(
        codebooks, codes, vectors, np.arange(6000)
    )
    n_scored = inverted_lists.search(
        queries, windows, lambda a, b: np.ones((len(a), len(b)), bool)
    )
    window_scores = np.where(
        (scores >= max_scores // 10) & (scores <= max_scores // 2),
        scores,
        multi_index.NO_SCORE,
    )
    assert (windows.scores[:, 0] == np.sort(window_scores)[:, :-4:-1]).all()
    assert n_scored < scores.size / 4


@pytest.mark.parametrize("options", [{}, {"shard_rows": 37, "block_bytes": 8000}])
def test_triplets_match_brute_force_for_any_block_and_shard_size(spark, options):
    rng = random.Random(7)

    def random_vector():
        return [rng.randint(-3, 3) / 256 for _ in range(7)]

    hot_vector = random_vector()
    rows = [
        (i, random_vector() if i % 3 else hot_vector, rng.randrange(4))
        for i in range(-20, 480)
    ]
    expected = sort_rows(brute_force_triplets(rows, every=5))
    assert len(expected) > 1000
    assert run_mining(spark, rows, every=5, **options) == expected


def test_edge_case_rows_match_documented_behaviour(spark):
    rows = [
        (0, [1.0, 1.0], 0),
        (1, [1e7, 0.0], 0),
        (2, [7e6, 0.5], 1),
        (3, [1.0, 0.5, 0.25], 0),
        (3, [1.0, 0.5, 0.25], 0),
        (4, [0.5, 0.5], 0),
        (4, [0.75, 0.5], 1),
        (5, [1.0], 2),
        (6, [], 0),
        (7, [0.0, 0.0], 1),
        (8, [-1.0, -1.0], 0),
        (9, [-0.75, -0.75], 1),
        (10, [1.0, 1.0], 9),
        (11, [1e30, 0.0], 1),
        (12, [1e30, -1e30], 1),
        (20, [1.0, 0.5], None),
        (30, None, 1),
        (40, [1.0, None], 1),
        (50, [math.nan, 1.0], 1),
        (60, [math.inf, 1.0], 0),
        (None, [1.0, 0.5], 1),
    ]
    actual = run_mining(spark, rows, every=10)
    assert actual == sort_rows(brute_force_triplets(rows, every=10))
    assert [row[1:4:2] for row in actual] == [(1, 2), (3, 4), (3, 5), (6, 7), (6, 12)]


def test_score_window_bounds_are_inclusive(spark):
    rows = [(0, [1 / 256], 0), (1, [100 / 256], 0)]
    rows += [(score, [score / 256], 1) for score in (49, 50, 95, 96)]
    assert run_mining(spark, rows, every=1000) == [
        (0, 1, 1, 95, 100, 95),
        (0, 1, 2, 50, 100, 50),
    ]


def test_positive_score_overflowing_int64_raises(spark):
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        run_mining(spark, [(0, [1e9], 0), (1, [1e9], 0)], every=10)


def test_empty_input_returns_no_triplets(spark):
    assert run_mining(spark, [], every=1) == []


def test_saved_index_stays_exact_after_upserting_rows_far_from_centroids(spark, out):
    rng = random.Random(3)

    def make_rows(ids, centre):
        return [
            (vec_id, [rng.gauss(centre, 0.3) for _ in range(6)], vec_id % 3)
            for vec_id in ids
        ]

    initial_rows = make_rows(range(120), 0)
    updates = [*make_rows(range(100, 200), 2), (5, None, 1), (6, [1.0], None)]
    build_index(make_corpus_df(spark, initial_rows, SCHEMA), centroids=4).save(out)
    index = MultiIndex.load(spark, out).update(make_corpus_df(spark, updates, SCHEMA))
    current_rows = [row for row in initial_rows[:100] if row[0] not in (5, 6)] + updates
    actual = collect_sorted_rows(
        mine_hard_negatives(index, index.rows.filter("vec_id % 5 = 0"))
    )
    assert actual and actual == sort_rows(brute_force_triplets(current_rows, every=5))

    with pytest.raises(FileExistsError):
        index.save(out)
    with pytest.raises(ValueError, match="up to 6 components"):
        index.update(make_corpus_df(spark, [(1, [1.0] * 7, 0)], SCHEMA))
