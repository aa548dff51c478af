"""Line-level deduplication across documents, using an index that supports inserts and deletes.

A line's key is a 128-bit hash of the line with surrounding whitespace stripped and A-Z lower-cased.
The index stores exact tables of key-to-document references and document counts per key, plus one
cuckoo filter per shard for the keys that are currently repeated. Lines are probed against the
filters, and only the few candidates that pass are verified against the exact counts. Texts are
never stored, so deleting documents gives exactly the same results as never inserting them.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wavemart.llm.batches import split_batches
from wavemart.llm.cuckoo import CuckooFilter
from wavemart.llm.tables import DOC_ID, ROW_KEY, ROW_KEY_TYPE, TEXT_BYTES, store
from wavemart.operators.bounded import create_local_table
from wavemart.sources import files
from wavemart.sources.layers import read_table, write_table

KEYS_PER_SHARD = 200_000

_KEY_COLUMNS = ["high", "low"]
_TABLE_SCHEMAS = {
    "references": "high bigint, low bigint, doc_id bigint",
    "counts": "high bigint, low bigint, documents bigint, owner bigint",
    "filters": "shard int, slots binary",
}


@dataclass(frozen=True)
class LineIndex:
    """An immutable index snapshot. Stripped lines under ``min_length`` code points are ignored.

    Documents are identified by id: duplicate rows count once, and null ids are not counted.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    min_length: int = 20
    min_documents: int = 3
    keys_per_shard: int = KEYS_PER_SHARD
    shards: int = 1

    @classmethod
    def empty(cls, spark: SparkSession, **settings) -> Self:
        return cls(
            *(
                create_local_table(spark, [], schema)
                for schema in _TABLE_SCHEMAS.values()
            ),
            **settings,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        settings = files.read_receipt(spark, path)
        if settings is None:
            raise FileNotFoundError(f"{path} holds no finished line index")
        tables = (
            read_table(spark, files.join(path, name), _TABLE_SCHEMAS[name])
            for name in _TABLE_SCHEMAS
        )
        return cls(*tables, **settings)

    def save(self, path: str) -> None:
        """Write the index to a new directory, marking it complete only after all data is written."""
        spark = self.counts.sparkSession
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} exists; each state of the index needs its own folder"
            )
        for name in _TABLE_SCHEMAS:
            write_table(getattr(self, name), files.join(path, name))
        settings = {
            name: value
            for name, value in vars(self).items()
            if name not in _TABLE_SCHEMAS
        }
        files.write_receipt(spark, path, settings)

    def insert(self, docs: DataFrame) -> Self:
        """Return a new index that includes ``docs``. Inserts are idempotent."""
        refs = (
            self._lines(docs)
            .filter("doc_id IS NOT NULL")
            .select(*_KEY_COLUMNS, "doc_id")
            .distinct()
        )
        new_refs = store(
            refs.join(self.references, [*_KEY_COLUMNS, "doc_id"], "left_anti"),
            "references",
        )
        base_counts = self.counts.selectExpr("*", "documents AS before")
        return self._recounted(self.references.union(new_refs), base_counts, new_refs)

    def delete(self, doc_ids: DataFrame) -> Self:
        """Return a new index without the given ``doc_id`` values. Unknown ids are ignored."""
        deleted_ids = doc_ids.selectExpr(DOC_ID)
        keys = (
            self.references.join(deleted_ids, "doc_id", "left_semi")
            .select(*_KEY_COLUMNS)
            .distinct()
        )
        affected_keys = store(keys, "touched")
        remaining = self.references.join(deleted_ids, "doc_id", "left_anti").select(
            *_KEY_COLUMNS, "doc_id"
        )
        remaining = store(remaining, "references")
        stale_keys = affected_keys.withColumn("stale", F.lit(True))
        base_counts = self.counts.join(stale_keys, _KEY_COLUMNS, "left").selectExpr(
            *_KEY_COLUMNS,
            "IF(stale, 0, documents) AS documents",
            "IF(stale, NULL, owner) AS owner",
            "documents AS before",
        )
        return self._recounted(
            remaining,
            base_counts,
            remaining.join(affected_keys, _KEY_COLUMNS, "left_semi"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove each repeated line from every document except the largest id that contains it.

        All columns are preserved, and ``n_lines`` (the original line count) and ``n_dropped`` are
        added or overwritten. A null or empty text counts as one empty line and is left unchanged; a
        text with every line removed becomes empty. Duplicate rows get identical results, and empty
        input gives empty output.
        """
        lines = store(self._lines(docs), "lines")
        frequent_keys = self.counts.filter(f"documents >= {self.min_documents}")
        repeated_keys = store(
            self._probe(lines).join(frequent_keys, _KEY_COLUMNS), "repeated"
        )
        duplicate_lines = lines.join(repeated_keys, _KEY_COLUMNS).filter(
            "NOT doc_id <=> owner"
        )
        lines_to_drop = store(
            duplicate_lines.groupBy("row_key").agg(F.collect_set("line").alias("lost")),
            "dropped",
        )

        joined = docs.selectExpr("struct(*) AS row", ROW_KEY).join(
            lines_to_drop, "row_key", "left"
        )
        with_lines = joined.selectExpr(
            "row", "lost", r"split(coalesce(row.text, ''), '\n') AS lines"
        )
        retained_expr = "transform(array_except(sequence(0, size(lines) - 1), lost), at -> lines[at])"
        row = (
            F.col("row")
            .withField(
                "text",
                F.expr(
                    rf"IF(lost IS NULL, row.text, array_join({retained_expr}, '\n'))"
                ),
            )
            .withField("n_lines", F.expr("CAST(size(lines) AS BIGINT)"))
            .withField(
                "n_dropped", F.expr("CAST(coalesce(array_size(lost), 0) AS BIGINT)")
            )
        )
        return with_lines.select(row.alias("row")).select("row.*")

    def _lines(self, docs: DataFrame) -> DataFrame:
        return docs.selectExpr(DOC_ID, ROW_KEY, TEXT_BYTES).mapInArrow(
            partial(_hash_lines, min_length=self.min_length),
            f"doc_id bigint, row_key {ROW_KEY_TYPE}, line int, high bigint, low bigint",
        )

    def _recounted(
        self, references: DataFrame, base_counts: DataFrame, uncounted_refs: DataFrame
    ) -> Self:
        """Add ``uncounted_refs`` to ``base_counts`` and update the filters to match."""
        deltas = uncounted_refs.selectExpr(
            *_KEY_COLUMNS, "1L AS documents", "doc_id AS owner", "0L AS before"
        )
        agg_exprs = [
            "sum(documents) AS documents",
            "max(owner) AS owner",
            "sum(before) AS before",
        ]
        counts = store(
            base_counts.union(deltas)
            .groupBy(*_KEY_COLUMNS)
            .agg(*map(F.expr, agg_exprs)),
            "counts",
        )
        shards = max(
            self.shards, 1 << (counts.count() // self.keys_per_shard).bit_length()
        )
        states = counts.selectExpr(
            _shard_expr(shards),
            "low",
            f"before >= {self.min_documents} AS was_repeated",
            f"documents >= {self.min_documents} AS is_repeated",
        ).filter("was_repeated OR is_repeated")
        # If the shard count grew, rebuild the filters from the exact counts.
        current_filters = (
            self.filters if shards == self.shards else self.filters.limit(0)
        )
        cogrouped = states.groupBy("shard").cogroup(current_filters.groupBy("shard"))
        return replace(
            self,
            references=references,
            counts=counts.filter("documents > 0").drop("before"),
            filters=store(
                cogrouped.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"]),
                "filters",
            ),
            shards=shards,
        )

    def _probe(self, lines: DataFrame) -> DataFrame:
        """Return the distinct keys that pass their shard's filter, salting to split large groups."""
        num_salts = lines.count() // (self.shards * self.keys_per_shard) + 1
        salt = f"CAST(pmod(low, {num_salts}) AS INT) AS salt"
        keys = (
            lines.select(*_KEY_COLUMNS)
            .distinct()
            .selectExpr("*", _shard_expr(self.shards), salt)
        )
        filters = self.filters.selectExpr(
            "*", f"explode(sequence(0, {num_salts - 1})) AS salt"
        )
        cogrouped = keys.groupBy("shard", "salt").cogroup(
            filters.groupBy("shard", "salt")
        )
        return cogrouped.applyInArrow(_filter_candidate_keys, "high bigint, low bigint")


def remove_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Index the documents and deduplicate them against that index."""
    index = LineIndex.empty(
        docs.sparkSession, min_length=min_length, min_documents=min_documents
    )
    return index.insert(docs).deduplicate(docs)


def _shard_expr(shards: int) -> str:
    return f"CAST(pmod(high, {shards}) AS INT) AS shard"


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_indices, line_numbers, digests = [], [], []
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            for line_number, line in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if (
                    len(line) >= 4 * min_length
                    or len(line.decode(errors="replace")) >= min_length
                ):
                    row_indices.append(row_idx)
                    line_numbers.append(line_number)
                    digests.append(xxh3_128_digest(line))
        hash_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
        doc_keys = batch.select(["doc_id", "row_key"]).take(
            pa.array(row_indices, pa.int32())
        )
        yield pa.record_batch(
            [*doc_keys.columns, pa.array(line_numbers, pa.int32()), *hash_halves],
            ["doc_id", "row_key", "line", *_KEY_COLUMNS],
        )


def _update_filter(shard: tuple, states: pa.Table, stored: pa.Table) -> pa.Table:
    """Delete keys that are no longer repeated from the filter and insert newly repeated ones."""
    keys, was_repeated, is_repeated = (
        states[name].to_numpy() for name in ("low", "was_repeated", "is_repeated")
    )
    cuckoo = CuckooFilter(stored["slots"][0].as_py()) if len(stored) else None
    if not (
        cuckoo
        and all(map(cuckoo.delete, keys[was_repeated & ~is_repeated].tolist()))
        and all(map(cuckoo.insert, keys[is_repeated & ~was_repeated].tolist()))
    ):
        cuckoo = CuckooFilter.holding(keys[is_repeated].tolist())
    return pa.table(
        {"shard": pa.array(shard, pa.int32()), "slots": [cuckoo.to_bytes()]}
    )


def _filter_candidate_keys(keys: pa.Table, stored: pa.Table) -> pa.Table:
    if not len(stored) or not len(keys):
        return keys.select(_KEY_COLUMNS).slice(0, 0)
    cuckoo = CuckooFilter(stored["slots"][0].as_py())
    return keys.select(_KEY_COLUMNS).filter(cuckoo.contains(keys["low"].to_numpy()))
