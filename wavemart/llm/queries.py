"""Queries that run each corpus operator on a data directory and return counts and digests."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.llm import (
    bpe,
    jaccard,
    line_dedup,
    mixing,
    personal_data,
    quality,
    repeats,
    secret_scan,
    top_k,
    toxicity,
    warc,
)
from wavemart.llm.spans import build_span_report
from wavemart.llm.vectors import quantize
from wavemart.sources import files
from wavemart.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Hold out 20% of the documents from toxicity training to evaluate accuracy.
HOLDOUT_CONDITION = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components at 90% word 3-gram Jaccard similarity."""
    docs = read(spark, data_dir, "documents")
    return jaccard.near_duplicate_components(docs, words=3, percent=90)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the quality model."""
    docs = read(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, read(spark, data_dir, "labels"))
    return quality.score_quality(docs, model)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII spans per document, with counts and a digest of the four high-confidence kinds."""
    spans = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    return build_span_report(spans, personal_data.HIGH_CONFIDENCE_KINDS)


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by quantized inner product."""
    vectors = quantize(read(spark, data_dir, "embeddings"), scale=256)
    return top_k.search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return secret spans per document, with counts and a digest of the three generic kinds."""
    spans = secret_scan.find_secrets(read(spark, data_dir, "documents"))
    return build_span_report(spans, [rule.kind for rule in secret_scan.GENERIC_RULES])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document for weights (1, 2, 3) and up to three repeats."""
    plan = mixing.plan_mix(
        read(spark, data_dir, "documents"), weights=(1, 2, 3), max_repeats=3
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the holdout labels."""
    docs = read(spark, data_dir, "documents")
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, data_dir))
    scored_docs = docs.select(
        "doc_id", F.expr(f"{HOLDOUT_CONDITION} AS held_out"), score.alias("score")
    )
    return scored_docs.selectExpr("*", "INT(score >= 0.5) AS predicted")


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labeled documents in ``data_dir``, excluding the holdout."""
    train_labels = read(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    return toxicity.train_toxicity_model(
        read(spark, data_dir, "documents"), train_labels
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in three or more documents; return counts and a digest of the kept text."""
    cleaned_docs = line_dedup.remove_repeated_lines(
        read(spark, data_dir, "documents"), 20, 3
    )
    digest_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    return cleaned_docs.selectExpr("doc_id", "n_lines", "n_dropped", digest_expr)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings; return counts and a digest of the kept text.

    A duplicate 50-word passage can be shorter than 400 bytes and survive deduplication, so such
    passages are reported separately in ``n_passage_words``.
    """
    docs = read(spark, data_dir, "documents")
    passage_counts = repeats.count_duplicate_passage_words(docs, words=50)
    dedup_stats = repeats.remove_duplicate_substrings(docs, length=400).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return dedup_stats.join(passage_counts, "doc_id", "left").fillna(
        0, ["n_passage_words"]
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    return tokenize_documents(read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return token ids and digests per row. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = bpe.Vocabulary.read(os.path.join(vocab_dir, RANK_FILE))
    token_ids = F.col("token_ids")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
        token_ids,
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages as WARC files to ``out`` or a scratch path, then read the records back."""
    output_dir = out or new_scratch_path(spark, "archives")
    warc.write_archives(read(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0)
    records = warc.read_archives(spark, output_dir, payloads=False).filter(
        "record_type <> 'warcinfo'"
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
