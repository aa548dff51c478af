"""Score document quality with two heuristic rules and boosted trees over full-text statistics."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wavemart.llm.batches import split_batches, hash_words, hash_ngrams
from wavemart.llm.boosting import BoostedTrees, fit_boosted_trees
from wavemart.llm.tables import DOC_ID, TEXT_BYTES, sample_labeled_documents

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_TRAINING_ROWS = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is a ratio of statistics: (numerator, optional denominator, monotonic constraint).
FEATURES = {
    "length": ("n_words", None, 1),
    "word_length": ("word_chars", "n_words", 0),
    "symbols": ("n_symbols", "word_chars", -1),
    "duplicate_lines": ("n_dup_lines", "n_lines", -1),
    "repeated_words": ("n_repeat_words", "n_words", -1),
    "capitals": ("n_capitals", "word_chars", 0),
    "digits": ("n_digits", "word_chars", 0),
    "exclamations": ("n_exclamations", "n_words", -1),
    "sentence_marks": ("n_sentence_marks", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "closed_lines": ("n_closed_lines", "n_lines", 1),
    "variety": ("n_distinct_words", "n_words", 0),
    "top_word": ("n_top_word", "n_words", -1),
    "short_words": ("n_short_words", "n_words", 0),
}

# Byte class counts. UTF-8 continuation bytes are excluded so that each code point counts once.
_BYTE_CLASSES = {
    "word_chars": bytes(set(range(256)) - {*b" \t\n\v\f\r", *range(0x80, 0xC0)}),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_sentence_marks": b".,;:?",
}
_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(chars)) for chars in _BYTE_CLASSES.values()], int
)
_LINE_STATISTICS = ("n_lines", "n_dup_lines", "n_closed_lines")
_WORD_STATISTICS = (
    "n_words",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
    "n_short_words",
)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Fit boosted trees to ``labels.quality`` on a sample of up to ``max_rows`` labeled documents.

    Documents that fail the heuristic rules are excluded, since they are rejected regardless of the
    model's score.
    """
    sample = sample_labeled_documents(docs, labels, "quality", max_rows)
    features_df = sample.selectExpr("doc_id", "label", TEXT_BYTES).mapInArrow(
        _featurize_batches, "doc_id bigint, label int, features array<double>"
    )
    train_table = features_df.toArrow().sort_by("doc_id")
    features = (
        train_table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    monotonic_constraints = [constraint for _, _, constraint in FEATURES.values()]
    return fit_boosted_trees(
        features, train_table["label"].to_numpy(), monotonic_constraints
    )


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id``, ``COUNTS``, ``base_failed``, ``kept`` and the model ``score`` per row.

    A document fails the heuristic rules if it has too few words, or if too many of its words are
    in repeated 8-grams; null and empty texts have zero words. Other documents are kept if they
    score at least 0.5. Rows are scored independently, so duplicate rows get the same result and
    empty input produces empty output.
    """
    counts_schema = ", ".join(f"{name} bigint" for name in COUNTS)
    return docs.selectExpr(DOC_ID, TEXT_BYTES).mapInArrow(
        partial(_score_batches, model=model),
        f"doc_id bigint, {counts_schema}, base_failed boolean, kept boolean, score double",
    )


def compute_text_statistics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute all statistics for each text. Words are compared by their 64-bit hashes."""
    words = hash_words(texts)
    ngram_hashes = hash_ngrams(words.hashes, REPEAT_WINDOW)
    rows = [
        (
            *_CLASS_MATRIX @ np.bincount(np.frombuffer(text, np.uint8), minlength=256),
            *_line_statistics(text),
            end - start,
            _count_repeated_words(
                ngram_hashes[start : max(start, end - REPEAT_WINDOW + 1)]
            ),
            *_word_frequency_stats(words.hashes[start:end]),
            np.count_nonzero(words.lengths[start:end] <= 3),
        )
        for text, (start, end) in zip(texts, pairwise(words.bounds.tolist()))
    ]
    names = [*_BYTE_CLASSES, *_LINE_STATISTICS, *_WORD_STATISTICS]
    return dict(zip(names, np.array(rows).T.copy()))


def _line_statistics(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    num_punctuated = sum(line.rstrip().endswith((b".", b"?", b'"')) for line in lines)
    return len(lines), len(lines) - len(set(lines)), num_punctuated


def _count_repeated_words(windows: np.ndarray) -> int:
    sorted_hashes = np.sort(windows)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(windows), mode="clip") == windows
    )
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _word_frequency_stats(hashes: np.ndarray) -> tuple[int, int]:
    """Return the number of distinct words and the count of the most frequent word."""
    sorted_hashes = np.sort(hashes)
    run_bounds = np.flatnonzero(
        np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1], [True]])
    )
    return (
        (len(run_bounds) - 1, int((run_bounds[1:] - run_bounds[:-1]).max()))
        if len(hashes)
        else (0, 0)
    )


def _build_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            statistics[numerator]
            / (np.maximum(statistics[denominator], 1) if denominator else 1)
            for numerator, denominator, _ in FEATURES.values()
        ]
    )


def _fails_rules(statistics: dict[str, np.ndarray]) -> np.ndarray:
    num_words = statistics["n_words"]
    num_repeated = statistics["n_repeat_words"]
    return (num_words < MIN_WORDS) | (
        100 * num_repeated > MAX_REPEATED_PERCENT * num_words
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        statistics = compute_text_statistics(batch["text"].to_pylist())
        feature_batch = batch.drop_columns("text").append_column(
            "features", pa.array(list(_build_feature_matrix(statistics)))
        )
        yield feature_batch.filter(~_fails_rules(statistics))


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: BoostedTrees
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        statistics = compute_text_statistics(batch["text"].to_pylist())
        failed = _fails_rules(statistics)
        score = model.probability(_build_feature_matrix(statistics))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **{name: statistics[name] for name in COUNTS},
                "base_failed": failed,
                "kept": ~failed & (score >= 0.5),
                "score": score,
            }
        )
