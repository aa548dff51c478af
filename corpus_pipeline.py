"""Convert raw documents to token ids for training: filter, deduplicate, mix and tokenise.

Every stage takes the Spark session, the previous stage's output and the table directory. All but
the last preserve the input columns. All process texts of any length without truncation, and return
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.llm import line_dedup, mixing, queries, stumps, toxicity
from wavemart.llm.tables import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows with a toxicity score below 0.5.

    Null and empty texts are non-toxic and are kept. Duplicate rows are all kept or all dropped.
    """
    model = queries.toxicity_model(spark, sf_dir)
    return docs.filter(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and drop rows left blank as a result.

    ``n_chars`` is updated to match the new text. Null and blank texts are unchanged. Duplicate rows
    count as one document and get the same result.
    """
    original_row = F.struct("*").withField("text", F.lit("")).alias("original")
    cleaned_df = line_dedup.remove_repeated_lines(
        docs.select("doc_id", "text", original_row)
    )
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.expr("IF(n_dropped > 0, length(text), original.n_chars)")
        row = row.withField("n_chars", n_chars)
    filtered_df = cleaned_df.filter(
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (80% Jaccard similarity on five-word shingles).

    Both the current and the original texts are compared. The row that lost the least to line
    removal is kept, with ties broken by smallest id. Rows with no words or a null id are always
    kept; other duplicate rows are kept once.
    """
    original_docs = queries.read(spark, sf_dir, "documents")
    return stumps.deduplicate_keep_most_complete(
        docs, original_docs, words=5, percent=80
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row up to three times, cycling through source weights of 1, 2 and 3.

    The null source sorts last, a null text counts as zero words, and duplicate rows get the same
    number of copies.
    """
    return mixing.mix(docs, weights=(1, 2, 3), max_repeats=3)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Duplicate rows are preserved. A null or empty text has no tokens.
    """
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materialising each result as Parquet for the next stage."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
