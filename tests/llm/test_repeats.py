import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    WORD,
    make_corpus_df,
    sort_rows,
    random_text,
    collect_sorted_rows,
)
from wavemart.llm import queries, repeats
from wavemart.llm.repeats import remove_duplicate_substrings
from wavemart.llm.suffix_array import suffix_array


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if substring_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        spans = groupby(range(len(text)), duplicate_mask.__getitem__)
        removed_spans = [list(span) for is_duplicate, span in spans if is_duplicate]
        kept_bytes = bytes(np.frombuffer(text, np.uint8)[~duplicate_mask])
        yield doc_id, len(text), [
            (span[0], span[-1] + 1) for span in removed_spans
        ], kept_bytes


def count_repeated_passage_words(rows, width):
    tokenised = [(row, tuple(WORD.findall(row[1] or ""))) for row in rows]
    ngrams = [
        (row, i, words[i : i + width])
        for row, words in tokenised
        for i in range(len(words))
    ]
    ngram_counts = Counter(ngram for _, _, ngram in ngrams if len(ngram) == width)
    duplicate_positions = {
        (row, i + offset)
        for row, i, ngram in ngrams
        if ngram_counts[ngram] > 1
        for offset in range(width)
    }
    return Counter(doc_id for (doc_id, _), _ in duplicate_positions)


def run_repeat_removal(spark, rows, *args):
    result = remove_duplicate_substrings(make_corpus_df(spark, rows), *args).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result
    )


@given(st.lists(st.integers(1, 3), max_size=120), st.sampled_from([1, 10**8]))
def test_suffix_array_matches_naive_sort(symbols, scale):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64) * scale).tolist() == expected


@pytest.mark.parametrize("max_group_bytes", [256 * 1024, 2000])
def test_removal_matches_brute_force_with_and_without_anchor_splitting(
    spark, max_group_bytes
):
    rng = random.Random(2)
    passage, boundary_text, self_repeat = (random_text(rng, 130) for _ in range(3))
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * 400,
        "b" * 401,
        "é" * 900,
        "\0" * 450,
        "xyz" * 500,
    ]
    texts += [
        boundary_text[:399] + "!",
        "?" + boundary_text[:399],
        boundary_text[100:500] + "1",
        "2" + boundary_text[100:500],
    ]
    texts += [f"{self_repeat} ü {self_repeat}", random_text(rng, 70_000) + passage]
    texts += [
        random_text(rng, rng.randrange(50), 3)
        + passage[rng.randrange(3) :]
        + random_text(rng, rng.randrange(50), 3)
        for _ in range(40)
    ]
    duplicate_row = (3, random_text(rng, 100))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, passage),
        (None, random_text(rng, 90)),
    ]
    assert run_repeat_removal(spark, rows, 400, max_group_bytes) == sort_rows(
        brute_force_remove_repeats(rows, 400)
    )


def test_skewed_group_has_one_run_per_anchor_and_digest(spark, monkeypatch):
    original_store, max_run_counts = repeats.store, []

    def store_spy(df, purpose):
        stored_df = original_store(df, purpose)
        if purpose == "runs":
            max_run_counts.append(
                stored_df.groupBy("anchor", "digest")
                .count()
                .selectExpr("max(count)")
                .first()
            )
        return stored_df

    monkeypatch.setattr(repeats, "store", store_spy)
    text = random_text(random.Random(4), 200)
    texts = [text] * 100 + [f"{text[:i]}!{text[i:]}" for i in range(0, 1000, 10)]
    rows = list(enumerate(texts))
    assert run_repeat_removal(spark, rows, 400, 4000) == sort_rows(
        brute_force_remove_repeats(rows, 400)
    )
    assert len(max_run_counts) > 1 and set(max_run_counts) == {(1,)}


def test_short_strings_over_small_alphabet_match_brute_force(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("ab\0", k=rng.randrange(90))))
        for doc_id in range(60)
    ]
    assert run_repeat_removal(spark, rows, 9, 300) == sort_rows(
        brute_force_remove_repeats(rows, 9)
    )


@pytest.mark.parametrize("width, max_group_bytes", [(50, 1500), (1, 256 * 1024)])
def test_duplicate_passage_word_counts_match_brute_force(spark, width, max_group_bytes):
    rng = random.Random(5)
    passage, boundary_text, self_repeat = (random_text(rng, 60, 9) for _ in range(3))
    texts = [
        None,
        "",
        "a " * 50,
        "b " * 51,
        passage.replace(" ", " \n"),
        f"{self_repeat} ü {self_repeat}",
    ]
    texts += [f"{boundary_text[: 3 * 49]} {suffix}" for suffix in ("one", "two")]
    texts += [
        f"{random_text(rng, n, 3)} {passage} {random_text(rng, 9, 3)}"
        for n in range(40)
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (5, passage),
        *[(-1, random_text(rng, 70))] * 2,
    ]
    result = repeats.count_duplicate_passage_words(
        make_corpus_df(spark, rows), width, max_group_bytes
    )
    assert dict(collect_sorted_rows(result)) == count_repeated_passage_words(
        rows, width
    )


def test_sample_corpus_matches_brute_force(spark, sample):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    rows = [(doc["doc_id"], doc["text"]) for doc in docs]
    word_counts = count_repeated_passage_words(rows, 50)
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, sample)) == sort_rows(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            word_counts[doc_id],
        )
        for doc_id, size, removed_spans, kept_bytes in brute_force_remove_repeats(
            rows, 400
        )
    )


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [(1, "abcd"), (2, "efgh"), (3, "cdef")]
    assert [row[2] for row in run_repeat_removal(spark, rows, 4)] == [[], [], []]


def test_empty_input_returns_no_rows(spark):
    assert (
        run_repeat_removal(spark, [])
        == []
        == repeats.count_duplicate_passage_words(make_corpus_df(spark, [])).collect()
    )
