import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    ascii_lower,
    make_corpus_df,
    sort_rows,
    random_text,
    collect_sorted_rows,
)
from wavemart.llm.cuckoo import CuckooFilter
from wavemart.llm.line_dedup import LineIndex, remove_repeated_lines

OUTPUT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_line_dedup(indexed_rows, rows):
    def normalise(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            if len(normalise(line)) >= 20 and doc_id is not None:
                ids_by_line[normalise(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if len(ids_by_line[normalise(x)]) < 3
            or max(ids_by_line[normalise(x)]) == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    line_pool = [random_text(rng, 5) for _ in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "short",
    ]
    formatters = (str, str.upper, lambda line: f" \t{line}\r")

    def make_text(n_lines):
        return "\n".join(
            rng.choice(formatters)(rng.choice(line_pool)) for _ in range(n_lines)
        )

    texts = [
        None,
        "",
        "\n",
        make_text(30_000),
        *(make_text(rng.randrange(1, 9)) for _ in range(90)),
    ]
    return [*enumerate(texts), (7, texts[7]), (8, make_text(3)), (None, make_text(20))]


def test_removal_matches_brute_force_and_preserves_other_columns(spark, rows):
    docs = make_corpus_df(spark, rows)
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert collect_sorted_rows(result, *OUTPUT_COLUMNS) == sort_rows(
        brute_force_line_dedup(rows, rows)
    )


def test_overwrites_existing_count_columns(spark):
    docs = make_corpus_df(spark, [(1, "a\nb")]).selectExpr(
        "*", "'x' AS n_lines", "'x' AS n_dropped"
    )
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns and collect_sorted_rows(
        result, *OUTPUT_COLUMNS
    ) == [(1, "a\nb", 2, 0)]


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, rows, out):
    index = LineIndex.empty(spark, keys_per_shard=40).insert(
        make_corpus_df(spark, rows[60:70])
    )
    index.insert(make_corpus_df(spark, rows)).save(out)
    full_index = LineIndex.load(spark, out)
    assert full_index.shards > index.shards

    deleted_ids = {3, 93, 92, *range(20, 50), 1000}
    reduced_index = full_index.delete(
        make_corpus_df(spark, [(doc_id, None) for doc_id in deleted_ids])
    )
    remaining_rows = [row for row in rows if row[0] not in deleted_ids]
    assert collect_sorted_rows(
        reduced_index.deduplicate(make_corpus_df(spark, remaining_rows)),
        *OUTPUT_COLUMNS,
    ) == sort_rows(brute_force_line_dedup(remaining_rows, remaining_rows))

    restored_index = reduced_index.insert(make_corpus_df(spark, rows))
    assert collect_sorted_rows(restored_index.counts) == collect_sorted_rows(
        full_index.counts
    )
    assert collect_sorted_rows(
        restored_index.deduplicate(make_corpus_df(spark, rows)), *OUTPUT_COLUMNS
    ) == sort_rows(brute_force_line_dedup(rows, rows))
    with pytest.raises(FileExistsError):
        restored_index.save(out)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_corpus_df(spark, [])).collect() == []


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 30_000)
    present_keys, deleted_keys, unseen_keys = np.split(keys, 3)
    cuckoo = CuckooFilter.holding([*present_keys.tolist(), *deleted_keys.tolist()])
    assert all(map(cuckoo.delete, deleted_keys.tolist()))
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    assert cuckoo.contains(present_keys).all()
    assert cuckoo.contains(np.concatenate([deleted_keys, unseen_keys])).mean() < 0.001
