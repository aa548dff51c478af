"""Read and write pages as dictionary-compressed web archives (``.warc.zst``).

Compressing each record separately allows random access, but cannot exploit redundancy between
records. A Zstandard dictionary, trained on the records and embedded in every file, recovers that
loss. Payloads are deduplicated: each is stored once, and duplicates become small revisit records.

Deduplication uses only digests, and pages are compressed in the tasks that read them. Output goes
through Spark's own writer, so any file system Spark can write to is supported, and retried tasks
leave no orphaned files.
"""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import cycle, islice

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wavemart.llm import warc_format
from wavemart.llm.batches import release_memory, split_batches
from wavemart.llm.tables import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    limit_arrow_batch_size,
    store,
)
from wavemart.llm.warc_format import Capture, Record
from wavemart.operators.joins import join_lookup
from wavemart.session import run_concurrently
from wavemart.sources import files
from wavemart.sources.staging import Change

SUFFIX = ".warc.zst"
FILE_BYTES = 32 * 1024 * 1024
DICTIONARY_BYTES = 110 * 1024
SAMPLE_BYTES = 8 * 1024 * 1024

RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_id string, record_type string, date string, "
    "url string, page_id bigint, refers_to bigint, payload_digest string, payload_bytes bigint, "
    "payload binary"
)

# Tasks pass each file to Spark in this many chunks, so they never hold a whole file in memory.
_CHUNKS_PER_FILE = 32
_BATCH_BYTES = 1024 * 1024
_HEADER_BYTES = 512
_MIN_SAMPLES = 16

_ROW_KEY = "concat_ws(':', sha256, page_id) AS row_key"
_INDEX_COLUMNS = ("date", "page_id", "record_id", "url", "file")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 3,
    file_bytes: int = FILE_BYTES,
    sample_bytes: int = SAMPLE_BYTES,
    archived: DataFrame | None = None,
) -> None:
    """Overwrite a folder with archives holding one record per (``page_id``, ``url``, ``html``) row.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response and the rest as revisits. Null ids sort last. Rows that tie for the smallest id, such
    as duplicate rows, are all responses. A null or empty URL is written as ``about:blank``. All
    records are dated ``captured``, which defaults to now. Empty input produces an empty folder.

    ``archived`` is the :func:`build_payload_index` output for earlier crawls, or a union of
    several. Any page whose payload is in that index becomes a revisit of its oldest response, so a
    recrawl stores only new payloads.

    Files are about ``file_bytes`` each, and records are never split. The dictionary is trained on
    whole records totaling at most ``sample_bytes``. On failure, the folder is left unchanged.
    """
    spark = pages.sparkSession
    date = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    hashed_pages = pages.selectExpr(
        "BIGINT(page_id) AS page_id",
        "STRING(url) AS url",
        "coalesce(BINARY(html), X'') AS payload",
    ).selectExpr(
        "*",
        "BIGINT(length(payload)) AS size",
        "unhex(sha1(payload)) AS sha1",
        # SHA-1 has published collisions, so deduplicate on SHA-256.
        "sha2(payload, 256) AS sha256",
    )
    digests = store(hashed_pages.drop("payload"), "digests")
    eligible_digests = digests.where(f"size >= {min_revisit_bytes}")
    originals = _find_duplicate_originals(eligible_digests)
    if archived is not None:
        archived_originals = _find_archived_responses(
            eligible_digests, archived, folder
        )
        originals = originals.join(
            archived_originals, "sha256", "left_anti"
        ).unionByName(archived_originals)
    revisits = _find_revisits(eligible_digests, originals)
    revisit_keys = broadcast_if_small(
        store(revisits.selectExpr(_ROW_KEY).distinct(), "revisited")
    )
    responses = hashed_pages.selectExpr("*", _ROW_KEY).join(
        revisit_keys, "row_key", "left_anti"
    )
    captures = responses.unionByName(revisits, allowMissingColumns=True).select(
        *Capture._fields
    )

    compress = partial(
        _compress_records,
        dictionary=_train_dictionary(
            _sample_pages(hashed_pages, digests, sample_bytes), date
        ),
        date=date,
        level=level,
        chunk_bytes=file_bytes // _CHUNKS_PER_FILE,
    )
    chunks = captures.mapInArrow(compress, "chunk binary")
    with Change.beside(spark, folder) as change:
        _write_files(chunks, change.workspace(), change.replace(folder))


def read_archives(
    spark: SparkSession, path: str, payloads: bool = True, salvage: bool = False
) -> DataFrame:
    """Read all records from the ``.warc.zst`` files at a path, using ``RECORD_SCHEMA``.

    Each file is read by a single task, using its embedded dictionary if it has one. Every record is
    decompressed and verified, and a corrupt record fails the read with its file and offset. With
    ``salvage``, each unreadable byte range instead becomes a row of type ``damaged`` with only its
    file, offset and length. With ``payloads=False``, the payload column is null and the result
    serves as an index for :func:`fetch_record`.
    """
    limit_arrow_batch_size(spark)
    archive_files = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{SUFFIX}"
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    parse = partial(
        _parse_archives,
        schema=to_arrow_schema(schema),
        payloads=payloads,
        salvage=salvage,
    )
    return archive_files.select("path", "content").mapInArrow(parse, schema)


def build_payload_index(records: DataFrame) -> DataFrame:
    """Return the oldest response for each payload. The records must have been read with payloads.

    The index holds each payload's ``sha256`` but no content, so it is small enough to keep for
    later crawls. Ties on date go to the smallest id, with null ids last.
    """
    responses = records.where("record_type = 'response'")
    digest = "coalesce(sha2(payload, 256), raise_error('The records were read without payloads'))"
    return _get_oldest_responses(
        responses.selectExpr(f"{digest} AS sha256", *_INDEX_COLUMNS)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each response and revisit record.

    A revisit gets the payload of the response it refers to, or null if that is not in ``records``.
    """
    original_id = "IF(record_type = 'revisit', refers_to, page_id)"
    join_key = f"concat_ws(':', payload_digest, {original_id}) AS original"
    pages = store(
        records.selectExpr(
            "record_type", join_key, "page_id", "url", "STRING(payload) AS html"
        ),
        "pages",
    )
    responses = pages.where("record_type = 'response'")
    revisits = pages.where("record_type = 'revisit'").drop("html")
    referenced_responses = responses.join(
        revisits.select("original").distinct(), "original", "left_semi"
    )
    originals = referenced_responses.select("original", "html").dropDuplicates(
        ["original"]
    )
    resolved_revisits = join_lookup(
        revisits, originals, "original", MAX_BROADCAST_BYTES
    )
    return responses.unionByName(resolved_revisits).select("page_id", "url", "html")


def fetch_record(spark: SparkSession, file: str, offset: int, length: int) -> Record:
    """Fetch one record by offset and length, reading only its bytes and the file's dictionary."""
    header = files.read_bytes(spark, file, 0, warc_format.FRAME_HEADER_BYTES)
    dictionary_frame = files.read_bytes(
        spark, file, 0, warc_format.get_dictionary_end(header)
    )
    decompressor = warc_format.create_decompressor(dictionary_frame)
    frame = files.read_bytes(spark, file, offset, length)
    return warc_format.parse_record(decompressor.decompress(frame))


def _find_duplicate_originals(digests: DataFrame) -> DataFrame:
    """Return the smallest page id, and that page's URL, for each duplicated payload."""
    by_digest = digests.groupBy("sha256")
    payload_stats = by_digest.agg(
        F.expr("min(page_id) AS page_id"), F.expr("count(*) AS copies")
    )
    duplicates = broadcast_if_small(
        store(payload_stats.where("copies > 1"), "repeated")
    )
    originals = (
        digests.join(duplicates, ["sha256", "page_id"])
        .groupBy("sha256")
        .agg(F.expr("min(page_id) AS original_id"), F.expr("min(url) AS original_url"))
    )
    null_columns = ("STRING(NULL) AS original_record", "STRING(NULL) AS original_date")
    return originals.selectExpr("*", *null_columns)


def _find_archived_responses(
    digests: DataFrame, archived: DataFrame, folder: str
) -> DataFrame:
    """Return each payload's oldest archived response. Raise if any is in the folder to overwrite."""
    matched = archived.join(digests.select("sha256").distinct(), "sha256", "left_semi")
    oldest = store(_get_oldest_responses(matched), "archived")
    output_prefix = f"{files.qualify_path(digests.sparkSession, folder)}/"
    if not oldest.where(oldest.file.startswith(output_prefix)).isEmpty():
        raise ValueError(
            f"{folder} holds payloads that this crawl revisits; write to another"
        )
    return oldest.selectExpr(
        "sha256",
        "page_id AS original_id",
        "url AS original_url",
        "record_id AS original_record",
        "date AS original_date",
    )


def _get_oldest_responses(responses: DataFrame) -> DataFrame:
    sort_key = F.struct(
        "date", F.expr("page_id IS NULL AS is_last"), *_INDEX_COLUMNS[1:]
    )
    oldest = responses.groupBy("sha256").agg(F.min(sort_key).alias("response"))
    return oldest.select("sha256", *(f"response.{name}" for name in _INDEX_COLUMNS))


def _find_revisits(digests: DataFrame, originals: DataFrame) -> DataFrame:
    """Return pages duplicating a payload from an earlier crawl or a smaller id, with the original."""
    matched = join_lookup(digests, originals, "sha256", MAX_BROADCAST_BYTES)
    is_duplicate = "original_id IS NOT NULL AND page_id IS DISTINCT FROM original_id"
    return store(
        matched.where(f"original_record IS NOT NULL OR ({is_duplicate})"), "revisits"
    )


def _sample_pages(
    hashed_pages: DataFrame, digests: DataFrame, max_bytes: int
) -> list[Capture]:
    """Sample pages with distinct payloads by digest, up to ``max_bytes`` in total."""
    sizes = digests.selectExpr("sha256", f"size + {_HEADER_BYTES} AS weight")
    candidates = store(
        sizes.where(f"weight <= {max_bytes // _MIN_SAMPLES}").distinct(), "sizes"
    )
    total_bytes = candidates.selectExpr("coalesce(sum(weight), 1)").first()[0]
    sampled = candidates.where(f"pmod(xxhash64(sha256), {total_bytes}) < {max_bytes}")
    running_totals = sampled.selectExpr(
        "sha256", "sum(weight) OVER (ORDER BY sha256) AS filled"
    )
    selected_digests = F.broadcast(running_totals.where(f"filled <= {max_bytes}"))
    pages_by_digest = hashed_pages.join(
        selected_digests, "sha256", "left_semi"
    ).groupBy("sha256")
    deduplicated = pages_by_digest.agg(
        F.expr("min(struct(page_id, url, sha1, size, payload)) AS page")
    )
    return [Capture(*page, None, None) for _, page in sorted(deduplicated.collect())]


def _train_dictionary(sample: list[Capture], date: str) -> bytes:
    records = [warc_format.build_page_record(page, date) for page in sample]
    records.append(warc_format.build_info_record(date, ""))
    # The trainer fails on too few samples, so repeat the records to reach the minimum.
    training_samples = list(islice(cycle(records), max(len(records), _MIN_SAMPLES)))
    dictionary_size = min(DICTIONARY_BYTES, max(1024, sum(map(len, records)) // 16))
    return zstandard.train_dictionary(
        dictionary_size, training_samples, k=512, d=8
    ).as_bytes()


def _compress_records(
    batches: Iterable[pa.RecordBatch],
    dictionary: bytes,
    date: str,
    level: int,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of compressed records. Each file's first chunk starts with the dictionary."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level, compression_dict, write_checksum=True
    ).compress
    frames = (
        compress(warc_format.build_page_record(Capture(*row), date))
        for batch in split_batches(batches, "payload")
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for index, chunk in enumerate(_batch_by_size(frames, len, chunk_bytes)):
        if index % _CHUNKS_PER_FILE == 0:
            info = warc_format.build_info_record(
                date, f"{TaskContext.get().partitionId()}-{index}"
            )
            chunk = [
                warc_format.build_dictionary_frame(dictionary),
                compress(info),
                *chunk,
            ]
        yield pa.record_batch({"chunk": pa.array([b"".join(chunk)], pa.binary())})


def _write_files(chunks: DataFrame, staging_dir: str, folder: str) -> None:
    """Write chunks verbatim with the text writer, using a skippable frame as the line separator."""
    spark = chunks.sparkSession
    writer = chunks.selectExpr("STRING(chunk)").write
    writer.option("maxRecordsPerFile", _CHUNKS_PER_FILE).text(
        staging_dir, compression="none", lineSep=warc_format.EMPTY_FRAME
    )
    files.make_folder(spark, folder)

    def rename_part(index: int, part: str) -> None:
        archive_path = files.join(folder, f"pages-{index:05d}{SUFFIX}")
        files.rename(spark, files.join(staging_dir, part), archive_path)

    parts = [
        part for part, size in files.file_sizes(spark, staging_dir).items() if size
    ]
    run_concurrently(spark, (partial(rename_part, *args) for args in enumerate(parts)))


def _parse_archives(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, payloads: bool, salvage: bool
) -> Iterator[pa.RecordBatch]:
    def iter_records(
        content: memoryview, path: str
    ) -> Iterator[tuple[int, int, Record]]:
        if salvage:
            return warc_format.salvage_records(content)
        return warc_format.read_records(content, path)

    rows = (
        (path, offset, length, *record[:-1], record.payload if payloads else None)
        for batch in batches
        for path, content in zip(batch["path"].to_pylist(), batch["content"])
        for offset, length, record in iter_records(
            memoryview(content.as_buffer()), path
        )
    )
    for row_batch in _batch_by_size(
        rows, lambda row: _HEADER_BYTES + len(row[-1] or b""), _BATCH_BYTES
    ):
        yield pa.record_batch(list(map(list, zip(*row_batch))), schema=schema)
    release_memory()


def _batch_by_size(items: Iterable, size_fn, max_bytes: int) -> Iterator[list]:
    """Group items into batches, yielding each as soon as it reaches ``max_bytes``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item)
        if batch_bytes >= max_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
