import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import WORD, make_corpus_df, collect_sorted_rows
from wavemart.llm import mixing, queries

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    # Sorted by code point, the sources get weights 1, 2, 3, 1 and 2. They total 24,000 words.
    sources = ["B"] * 6000 + ["a"] * 3000 + ["b"] * 500 + [None] * 2499
    rows = [(doc_id, "two\x0bwords ", source) for doc_id, source in enumerate(sources)]
    rows += [rows[-1], (-1, None, "é"), (-2, " ", "é"), (None, "", "a")]
    return make_corpus_df(spark, rows, SCHEMA)


def test_targets_are_capped_and_excess_is_redistributed_by_weight(docs):
    plan = mixing.plan_mix(docs)
    sampled_df = plan.selectExpr("source_size", "target", "size * copies AS taken")
    totals = collect_sorted_rows(
        sampled_df.groupBy("source_size", "target").sum("taken")
    )
    assert {size: target for size, target, _ in totals} == pytest.approx(
        {12_000: 4200, 6000: 8400, 1000: 3000, 0: 0, 5000: 8400}
    )
    assert all(
        n_words == pytest.approx(target, rel=0.05) for _, target, n_words in totals
    )
    assert collect_sorted_rows(
        plan.filter("source_size = 6000").select("copies").distinct()
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        plan.filter("source_size = 1000").select("copies").distinct()
    ) == [(3,)]


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(docs):
    mixed_df = mixing.mix(docs.repartition(5))
    planned_copies = Counter()
    for doc_id, copies in collect_sorted_rows(
        mixing.plan_mix(docs), "doc_id", "copies"
    ):
        planned_copies[(doc_id,)] += copies
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed_df, "doc_id")) == +planned_copies


def test_single_seed_samples_extra_copies_at_fractional_rate(docs):
    first_dropped, second_dropped = (
        set(
            collect_sorted_rows(
                mixing.plan_mix(docs, seeds=[seed]).filter("copies = 0 AND size > 0"),
                "doc_id",
            )
        )
        for seed in (0, 1)
    )
    # The largest source has 6,000 rows and a sampling rate of 0.35; the two samples are independent.
    assert len(first_dropped) == pytest.approx(6000 * 0.65, rel=0.04)
    assert len(first_dropped & second_dropped) == pytest.approx(
        6000 * 0.65**2, rel=0.06
    )


def brute_force_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                3 * sizes[source], words_per_weight * weights.pop(source)
            )
    return targets


def test_sample_corpus_matches_brute_force(spark, sample):
    by_source = defaultdict(dict)
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        by_source[doc["source"]][doc["doc_id"]] = len(WORD.findall(doc["text"] or ""))
    totals = {source: sum(sizes.values()) for source, sizes in by_source.items()}
    actual = {
        row.doc_id: row[1:] for row in queries.source_mix(spark, sample).collect()
    }
    # Spark seeds each argument's hash with the previous hash, starting from 42.
    seed = xxh64_intdigest(bytes(8), 42)
    for source, target in brute_force_targets(totals).items():
        fraction, base_copies = math.modf(target / totals[source])
        for doc_id, size in by_source[source].items():
            draw = xxh64_intdigest(doc_id.to_bytes(8, "little"), seed) / 2**64
            copies = base_copies + (draw < fraction)
            expected = (size, totals[source], target, size * copies, copies)
            assert actual[doc_id] == pytest.approx(expected)
        stddev = math.sqrt(fraction * (1 - fraction)) * math.hypot(
            *by_source[source].values()
        )
        assert (
            abs(sum(actual[doc_id][3] for doc_id in by_source[source]) - target)
            <= 4 * stddev + 1
        )


def test_large_documents_are_sampled_at_source_rate(spark):
    rows = [(i, "w " * (20 if i % 6 else 100), f"s{i // 6:03}") for i in range(6 * 900)]
    plan = mixing.plan_mix(make_corpus_df(spark, rows, SCHEMA), weights=(1, 9))
    n_sampled = plan.filter(
        "size = 100 AND target < source_size AND copies = 1"
    ).count()
    assert n_sampled == pytest.approx(450 * 0.2, rel=0.3)


def test_multiple_seeds_bring_small_sources_close_to_target(spark, sample):
    plan = mixing.plan_mix(queries.read(spark, sample, "documents"), seeds=range(32))
    grouped = plan.selectExpr("*", "size * copies AS taken").groupBy(
        "source_size", "target"
    )
    totals = collect_sorted_rows(grouped.sum("taken"))
    assert all(
        n_words == pytest.approx(target, rel=0.1) for _, target, n_words in totals
    )


def test_long_text_is_counted_without_truncation(spark):
    rows = [(1, "word " * 1_000_000, "a"), (2, "word", "b")]
    plan = mixing.plan_mix(make_corpus_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(plan, "size", "target", "copies") == [
        (1, 3.0, 3),
        (1_000_000, 999_998.0, 1),
    ]


def test_weights_are_assigned_to_sources_round_robin(spark):
    rows = [(i, "a b c d", f"host{i:03}") for i in range(300)]
    plan = mixing.plan_mix(make_corpus_df(spark, rows, SCHEMA))
    assert dict(collect_sorted_rows(plan, "doc_id", "target")) == {
        n: 2.0 * (n % 3 + 1) for n in range(300)
    }


def test_empty_input_returns_no_rows(spark):
    assert mixing.plan_mix(make_corpus_df(spark, [], SCHEMA)).collect() == []
