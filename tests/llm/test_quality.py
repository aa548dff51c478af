import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    WORD,
    make_corpus_df,
    sort_rows,
    random_text,
    collect_sorted_rows,
)
from wavemart.llm import quality, queries
from wavemart.llm.boosting import fit_boosted_trees

LABEL_SCHEMA = "doc_id bigint, quality int"


def brute_force_quality_metrics(doc_id, text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeated_words = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    fails_rules = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        fails_rules,
    )


def test_metrics_match_brute_force_and_only_rules_apply_without_labels(spark):
    rng = random.Random(9)
    fragments = ["a ", "a ", "é🙂\t", "<b>|", "\n", "\n", "\r", " ", "\x1f", "x" * 17]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(200)]
    texts += [random_text(rng, rng.randrange(80), 2) for _ in range(100)]
    rows = [
        *enumerate([None, "", " \n", random_text(rng, 100_000, 5), *texts]),
        (5, texts[1]),
    ]
    docs = make_corpus_df(spark, [*rows, (None, "a b")])
    model = quality.train_quality_model(docs, make_corpus_df(spark, [], LABEL_SCHEMA))
    result = quality.score_quality(docs, model)
    assert collect_sorted_rows(result.drop("kept", "score")) == sort_rows(
        brute_force_quality_metrics(*row) for row in [*rows, (None, "a b")]
    )
    assert result.filter("kept = base_failed").isEmpty()


def test_predictions_match_labels_on_held_out_documents(spark, sample):
    docs, labels = (
        queries.read(spark, sample, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(docs, labels.filter("doc_id % 3 > 0"))
    scored_df = quality.score_quality(docs, model).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    predictions = collect_sorted_rows(
        scored_df.filter("NOT base_failed"), "kept", "quality"
    )
    assert {label for _, label in predictions} == {0, 1}
    assert np.mean([predicted == label for predicted, label in predictions]) >= 0.97


def test_sample_corpus_matches_brute_force(spark, sample):
    rows = collect_sorted_rows(
        queries.read(spark, sample, "documents"), "doc_id", "text"
    )
    result = queries.quality_rules(spark, sample)
    assert collect_sorted_rows(result.drop("kept", "score")) == sort_rows(
        brute_force_quality_metrics(*row) for row in rows
    )
    assert result.filter("kept <> (NOT base_failed AND score >= 0.5)").isEmpty()


def test_flat_array_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(3).integers(0, 9, (300, 3)).astype(float)
    model = fit_boosted_trees(
        features, 1 * (features[:, 0] * features[:, 2] > 14), [1, 0, 0]
    )

    def get_leaf_value(row, node):
        if model.left[node] == node:
            return model.value[node]
        goes_left = row[model.feature[node]] <= model.threshold[node]
        return get_leaf_value(row, model.left[node] if goes_left else model.right[node])

    log_odds = [
        model.offset + sum(get_leaf_value(row, root) for root in model.roots)
        for row in features
    ]
    assert model.probability(features) == pytest.approx(
        1 / (1 + np.exp(-np.array(log_odds)))
    )


def test_monotonic_constraints_are_enforced():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    sine_terms = np.sin(9 * features)
    labels = (
        sine_terms.sum(axis=1) + 2 * features[:, 0] - 2 * features[:, 1] > 0.5
    ).astype(int)
    model = fit_boosted_trees(features, labels, [1, -1, 0])

    def compute_deltas(column):
        grid = np.repeat(features[:40], 50, axis=0)
        grid[:, column] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(model.probability(grid).reshape(40, 50))

    assert compute_deltas(0).min() >= -1e-12 and compute_deltas(0).max() > 0
    assert compute_deltas(1).max() <= 1e-12 and compute_deltas(1).min() < 0
    assert compute_deltas(2).min() < 0 < compute_deltas(2).max()


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, [])
    model = quality.train_quality_model(
        docs, make_corpus_df(spark, [(1, 1), (None, 0), (2, None)], LABEL_SCHEMA)
    )
    assert quality.score_quality(docs, model).collect() == []
