import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import make_corpus_df, random_text, collect_sorted_rows
from wavemart.operators.bounded import create_local_table

SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, n_dropped string"
BOILERPLATE_LINE = "All rights are reserved by nobody at all."


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    original, *others = (random_text(rng, 200) for _ in range(5))
    return {
        # Synthetic toxic text, written for this test.
        1: f"you worthless idiot\n{BOILERPLATE_LINE}",
        2: original,
        3: f"{original} and more",
        **{4 + i: f"{text}\n{BOILERPLATE_LINE}" for i, text in enumerate(others[:3])},
        7: None,
        8: "",
        None: others[3],
    }


def write_documents(spark, path, rows):
    make_corpus_df(spark, rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    create_local_table(spark, [], "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_applies_its_transform_and_preserves_schema(spark, tmp_path, texts):
    rows = [
        (doc_id, text, None, text and len(text) or 0, "x")
        for doc_id, text in texts.items()
    ]
    data_dir = write_documents(spark, tmp_path, [*rows, rows[1]])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_dtypes
        assert docs.filter("n_chars <> length(text) OR n_dropped <> 'x'").isEmpty()
        stage_outputs[name] = collect_sorted_rows(docs, "doc_id", "text")

    assert [doc_id for doc_id, _ in stage_outputs["toxicity"]] == [
        2,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        None,
    ]
    assert [
        doc_id
        for doc_id, text in stage_outputs["line_dedup"]
        if BOILERPLATE_LINE in (text or "")
    ] == [6]
    assert [doc_id for doc_id, _ in stage_outputs["ngram_jaccard_join"]] == [
        2,
        4,
        5,
        6,
        7,
        8,
        None,
    ]
    assert stage_outputs["source_mix"] == stage_outputs["ngram_jaccard_join"]
    assert collect_sorted_rows(
        corpus_pipeline.tokenise(spark, docs, data_dir), "doc_id", "decoded_sha256"
    ) == [
        (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text in stage_outputs["source_mix"]
    ]


def test_deduplication_keeps_one_complete_document_and_no_fragments(spark, tmp_path):
    rng = random.Random(12)
    exact_lines, near_lines = (
        [random_text(rng, 30) for _ in range(6)] for _ in range(2)
    )
    near_duplicates = [
        [*near_lines[:i], f"{near_lines[i]} edit", *near_lines[i + 1 :]]
        for i in range(3)
    ]
    texts = [
        *map("\n".join, [exact_lines] * 3 + near_duplicates),
        BOILERPLATE_LINE,
        f"short but mine\n{BOILERPLATE_LINE}",
    ]
    texts += [f"{random_text(rng, 300_000)}\n{BOILERPLATE_LINE}"]
    rows = [(doc_id, text, "a", len(text), "x") for doc_id, text in enumerate(texts)]
    result = corpus_pipeline.run(spark, write_documents(spark, tmp_path, rows))
    expected_texts = {2: texts[2], 5: texts[5], 7: "short but mine", 8: texts[8]}
    assert collect_sorted_rows(result, "doc_id", "decoded_sha256") == [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in expected_texts.items()
    ]


def test_deduplication_ignores_stored_text_when_current_text_is_not_derived_from_it(
    spark, tmp_path
):
    stored_text = random_text(random.Random(13), 100)
    data_dir = write_documents(
        spark, tmp_path, [(doc_id, stored_text, "a", 0, "x") for doc_id in (1, 2)]
    )
    docs = make_corpus_df(
        spark, [(1, "one thing"), (2, "another thing"), (3, "one thing")]
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, docs, data_dir)
    assert collect_sorted_rows(deduped_df, "doc_id") == [(1,), (2,)]


def test_sample_corpus_is_filtered_mixed_and_tokenised(spark, sample):
    result = corpus_pipeline.run(spark, sample)
    copies = Counter(collect_sorted_rows(result, "doc_id"))
    assert set(copies.values()) <= {1, 2, 3} and max(copies.values()) > 1
    assert 400 < len(copies) < 900
    assert result.filter("n_tokens <> size(token_ids)").isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).collect() == []
    )
