"""The insults in this file are synthetic test data and are not aimed at anyone."""

import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import make_corpus_df, random_text, collect_sorted_rows
from wavemart.llm import queries, toxicity
from wavemart.llm.lexicon import EXACT, MISSPELT, NEAR_STEM, FuzzyLexicon, allowed_edits

LABEL_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def scores(spark, texts, model=toxicity.ToxicityModel()):
    docs_df = make_corpus_df(spark, list(enumerate(texts))).orderBy("doc_id")
    return [
        row[0]
        for row in docs_df.select(
            toxicity.toxicity_score(F.col("text"), model)
        ).collect()
    ]


@given(
    st.lists(st.text("ab", min_size=1, max_size=11), max_size=6),
    st.text("ab", min_size=1),
)
def test_automaton_accepts_exactly_the_words_within_allowed_edit_distance(terms, word):
    fuzzy_matches = [
        term
        for term in terms
        if term[0] == word[0]
        and edit_distance(term[1:], word[1:]) <= allowed_edits(term)
    ]
    expected = EXACT if word in terms else MISSPELT if fuzzy_matches else None
    assert FuzzyLexicon(terms).match(word) == expected


def test_lexicon_matches_stems_and_lookalike_characters():
    lexicon = FuzzyLexicon(["grumbl*", "idiot"])
    words = ["grumbl", "grumbling", "grumpling", "grum", "1d10t", "idi*t", "idiomatic"]
    expected = [EXACT, EXACT, NEAR_STEM, None, EXACT, MISSPELT, None]
    assert list(map(lexicon.match, words)) == expected


def test_context_separates_quotation_from_abuse(spark):
    abusive = [
        "You stupid MORON",
        "what an idiott",
        "st00pid l0ser",
        "ok " * 90_000 + "scum",
    ]
    harmless = [
        None,
        "",
        "a fine day",
        'The word "moron" is dated.',
        "She said idiot by mistake.",
    ]
    actual = scores(spark, abusive + harmless)
    assert [score >= 0.5 for score in actual] == [True] * len(abusive) + [False] * len(
        harmless
    )
    assert all(0 <= score <= 1 for score in actual)


def test_scores_match_brute_force_term_and_context_counts(spark):
    rng = random.Random(12)
    terms = ("abbaab", "babbababba")
    model = toxicity.ToxicityModel(terms)

    def random_word():
        letters = [char for char in rng.choice(terms) if rng.random() > 0.15]
        return rng.choice(["".join(letters) or "x", "you", "said", *["fine"] * 5])

    def expected_score(words):
        counts = dict.fromkeys(["exact", "misspelt", "mentioned", "aimed"], 0)
        for i, word in enumerate(words):
            candidates = (term for term in terms if term[0] == word[0])
            if any(
                edit_distance(term[1:], word[1:]) <= allowed_edits(term)
                for term in candidates
            ):
                left_context = words[max(0, i - 5) : i]
                is_targeted = "you" in left_context + words[i + 1 : i + 6]
                match_type = "exact" if word in terms else "misspelt"
                counts[
                    (
                        "mentioned"
                        if "said" in left_context and not is_targeted
                        else match_type
                    )
                ] += 1
                counts["aimed"] += is_targeted
        weights = toxicity.PRIOR_WEIGHTS
        log_odds = weights["offset"] + sum(
            weights[k] * (2 - 1 / n) for k, n in counts.items() if n
        )
        return 1 / (1 + math.exp(-log_odds))

    texts = [[random_word() for _ in range(rng.randrange(25))] for _ in range(300)] * 2
    assert scores(spark, map(" ".join, texts), model) == pytest.approx(
        list(map(expected_score, texts))
    )


def test_training_learns_rare_insult_despite_many_more_frequent_terms(spark):
    frequent_terms = " ".join(f"r{i}" for i in range(25_000))
    rows = [(n, f"{frequent_terms} {n}") for n in range(6)] + [
        (n, f"snarfblat {n}") for n in range(6, 10)
    ]
    labels_df = make_corpus_df(spark, [(n, 1) for n in range(10)], LABEL_SCHEMA)
    assert (
        "snarfblat"
        in toxicity.train_toxicity_model(make_corpus_df(spark, rows), labels_df).terms
    )


def test_training_learns_terms_and_drops_false_positive_seeds_and_fuzzy_matches(spark):
    rng = random.Random(10)
    rows = [
        (n, f"{random_text(rng, 30)} blorgat{rng.choice('aeiou')}n") for n in range(40)
    ]
    rows += [(n, f"{random_text(rng, 30)} pathetic lover") for n in range(40, 200)]
    labels = [(n, int(n < 40)) for n in range(200)] + [(None, 1), (5, None), (999, 1)]
    docs_df = make_corpus_df(spark, [*rows, rows[0], (None, None)])
    model = toxicity.train_toxicity_model(
        docs_df, make_corpus_df(spark, labels, LABEL_SCHEMA)
    )
    actual = scores(spark, ["a blorgatyx", "pathetic", "my lover", "you moron"], model)
    assert [score >= 0.5 for score in actual] == [True, False, False, True]


def test_held_out_predictions_have_high_recall_and_few_false_positives(spark, tables):
    data_dir = str(tables / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_df = scored_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
    pairs = collect_sorted_rows(labeled_df, "toxic", "predicted")
    assert pairs.count((1, 1)) >= 0.85 * sum(toxic for toxic, _ in pairs)
    assert pairs.count((0, 1)) <= 0.02 * len(pairs)


def test_training_on_empty_input_returns_seed_model(spark):
    model = toxicity.train_toxicity_model(
        make_corpus_df(spark, []), make_corpus_df(spark, [], LABEL_SCHEMA)
    )
    assert model == toxicity.ToxicityModel()
    assert scores(spark, [], model) == []
