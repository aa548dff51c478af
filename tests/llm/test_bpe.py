import hashlib
import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.support import (
    make_corpus_df,
    sort_rows,
    get_executed_plan,
    random_text,
    collect_sorted_rows,
)
from wavemart.llm import bpe, queries

TEXTS = [
    None,
    "",
    " ",
    "It's Pakistani tea, isn't it?  I'LL see\n\n\tyou at 10:30 ",
    "naïve Größe 市场 русский 🙂🙂 a b  \u0085x \x1c\x1f \x00 ٣½",
    "<|endoftext|>",
    "a" * bpe.MAX_SQL_WORD_BYTES,
    "a" * 30_001 + " " * 3000 + "".join(random.Random(4).choices("theringé", k=20_000)),
    random_text(random.Random(5), 90_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    )


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("max_dictionary_bytes", [bpe.MAX_DICTIONARY_BYTES, 0])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids, max_dictionary_bytes
):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (3, "another text"), (None, TEXTS[-1])]
    encoded = bpe.encode(
        make_corpus_df(spark, rows).coalesce(1), vocabulary, max_dictionary_bytes
    )
    decoded = bpe.decode(F.col("token_ids"), vocabulary).cast("string")
    assert collect_sorted_rows(encoded, "doc_id", "token_ids", decoded) == sort_rows(
        (doc_id, expected_ids(text), text or "") for doc_id, text in rows
    )


def test_sample_corpus_digests_are_computed_without_shuffle(
    spark, sample, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(b).hexdigest() for b in (packed, text.encode())),
        )

    documents = collect_sorted_rows(
        queries.read(spark, sample, "documents"), "doc_id", "text"
    )
    result = queries.byte_bpe(spark, sample)
    assert "Exchange" not in get_executed_plan(result)
    assert collect_sorted_rows(result) == sort_rows(
        build_expected_row(*row) for row in documents
    )


def test_decode_skips_unknown_ids(spark, vocabulary):
    ids = F.array(*map(F.lit, [0, -1, 10**6, None, 1]))
    assert spark.range(1).select(bpe.decode(ids, vocabulary)).first()[0] == b'!"'


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(make_corpus_df(spark, []), vocabulary).collect() == []
