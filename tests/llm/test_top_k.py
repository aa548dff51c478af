import math
import random

import pytest

from tests.llm.support import make_corpus_df, sort_rows, collect_sorted_rows
from wavemart.llm import top_k
from wavemart.llm.vectors import quantize

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(rows, k):
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def run_search(spark, rows, **settings):
    vectors_df = quantize(make_corpus_df(spark, rows, SCHEMA))
    return collect_sorted_rows(
        top_k.search(vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, **settings)
    )


@pytest.mark.parametrize(
    "settings", [{}, {"slices": 3, "block_bytes": 5000, "shard_rows": 70}]
)
def test_search_matches_brute_force_with_ties_and_edge_case_vectors(spark, settings):
    rng = random.Random(7)
    vectors = [[rng.gauss(0, 0.3) for _ in range(7)] for _ in range(150)]
    vectors += [[rng.randint(-1, 1) / 256 for _ in range(7)] for _ in range(100)]
    vectors += (
        [[0.9] * 7] * 60
        + [[0.0] * 7] * 6
        + [[], [0.5, 0.5], [2e6 + 0.01] * 7, [-1e6] * 7]
    )
    vectors += [None, [1.0, None], [math.nan] * 7, [math.inf] * 7] * 2
    rng.shuffle(vectors)
    rows = [*enumerate(vectors, -40), (10, vectors[50]), (None, [1.0] * 7)]
    assert run_search(spark, rows, **settings) == sort_rows(brute_force_top_k(rows, 5))


def test_fewer_than_k_candidates_are_all_returned_even_with_negative_scores(spark):
    rows = [(0, [1.0, 1.0]), (1, [-1.0, -1.0]), (2, [-1.0, 0.0])]
    assert run_search(spark, rows) == [(0, 1, 2, -65536), (0, 2, 1, -131072)]


@pytest.mark.parametrize("slices", [1, 2])
def test_large_vectors_are_ranked_and_duplicate_ids_keep_the_max_vector(spark, slices):
    rows = [(0, [1.0, 1.0]), (1, [1e7, 0.0]), (2, [1e30, -1e30]), (3, [-1e30, 0.0])]
    rows += [
        (4, [1e13, 0.5]),
        (6, [-0.5, 0.0]),
        (6, [-0.25, 0.0]),
        (7, [-1.0]),
        (8, [-2.0]),
    ]
    actual = run_search(spark, rows, slices=slices)
    assert actual == sort_rows(brute_force_top_k(rows, 5))
    assert [vec_id for _, _, vec_id, _ in actual] == [4, 1, 2, 6, 7]


@pytest.mark.parametrize("component", [1e9, -1e9])
def test_score_overflowing_int64_raises(spark, component):
    with pytest.raises(Exception, match="does not fit a 64-bit integer"):
        run_search(spark, [(0, [1e9, 1e9]), (1, [component, component])])


def test_empty_input_returns_no_rows(spark):
    assert run_search(spark, []) == []
