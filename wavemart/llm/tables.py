"""DataFrame utilities shared by the corpus operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.operators.bounded import fits_broadcast
from wavemart.session import default_settings
from wavemart.sources.scratch import materialise

DOC_ID = "CAST(doc_id AS BIGINT) AS doc_id"
TEXT = "coalesce(CAST(text AS STRING), '') AS text"
TEXT_BYTES = "CAST(coalesce(CAST(text AS STRING), '') AS BINARY) AS text"

# Identifies rows even when ids are null or duplicated. Identical rows get identical results.
ROW_KEY = "struct(coalesce(CAST(doc_id AS BIGINT), 0) AS id, xxhash64(text) AS text) AS row_key"
ROW_KEY_TYPE = "struct<id: bigint, text: bigint>"

MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default batch of 10,000 texts uses tens of megabytes several times over. The setting is
    not restored, because results are evaluated lazily, after the operator has returned.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame in the shared scratch folder and clean up its shuffle files.

    Downstream steps read the materialized table, so losing an executor only recomputes the current
    step. Spark can also split skewed keys in a join between materialized tables, which it cannot do
    when one side comes directly from an aggregation.
    """
    limit_arrow_batch_size(rows.sparkSession)
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise(rows, purpose)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of numbers and text if its measured size fits."""
    return F.broadcast(df) if fits_broadcast(df, MAX_BROADCAST_BYTES) else df


def sample_labeled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a 0/1 ``label`` for at most ``max_rows`` labeled documents.

    The sample takes the ids with the lowest hashes, so it is deterministic. Null ids and labels
    other than 0 and 1 are ignored, and an id with both labels is labeled 1.
    """
    valid_labels = labels.selectExpr(DOC_ID, f"CAST({label} AS INT) AS label").filter(
        "label IN (0, 1)"
    )
    matched_labels = valid_labels.join(docs.selectExpr(DOC_ID), "doc_id", "left_semi")
    label_per_id = matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = store(
        label_per_id.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "sample"
    )
    sampled_docs = docs.selectExpr(DOC_ID, TEXT).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = sampled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return store(deduplicated, "labelled")
