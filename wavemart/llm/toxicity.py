"""Toxicity scoring based on exact and fuzzy lexicon matches, weighted by their context.

The lexicon is seeded with a few English insults and learns more words and stems, in any language,
from labeled documents. A stem that also occurs in clean texts, but rarely more than once, is only a
hint: a weak signal scored by the number of distinct words that start with it. Each match is
classified by its context window: it is a mention if it is quoted or follows a reporting word, and
targeted if it is near "you". A logistic regression over these counts produces the score. The text
is the only input to scoring.
"""

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wavemart.functions.sql import is_in
from wavemart.llm.batches import release_memory, split_batches
from wavemart.llm.lexicon import EXACT, STEM_WILDCARD, FuzzyLexicon
from wavemart.llm.logistic import fit_logistic, sigmoid
from wavemart.llm.tables import broadcast_if_small, sample_labeled_documents, store

MAX_TRAINING_ROWS = 20_000
MIN_PRECISION = 0.75
MIN_GAIN = 2
STEM_LENGTHS = range(4, 9)

# Common English insults. Training drops any that the labels contradict.
SEED_TERMS = """
    asshole bastard bitch cretin dickhead disgusting dumbass fuck* idiot imbecile jackass loser
    moron pathetic scum scumbag stupid worthless
""".split()

# Words that report speech or refer to a word, and second-person pronouns, in four languages.
REPORTING_WORDS = frozenset(
    "called quote quoted said says slur term word wrote nannte sagte wort appelé dit mot dijo "
    "llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dich dein deine toi vous eres usted".split()
)
CONTEXT_WORDS = 5
CONTEXT_CHARACTERS = 160

# Features and their weights before training. The first is the intercept.
PRIOR_WEIGHTS = {
    "offset": -3.0,
    "exact": 5.0,
    "misspelt": 4.0,
    "near_stem": 1.0,
    "mentioned": 1.0,
    "aimed": 2.0,
    "hints": 2.0,
    "hint_density": 1.0,
}
_MENTIONED, _AIMED = 3, 4

# Marks a stem shared by several distinct words in the same text.
_HINT_SUFFIX = "+"

_WORD = re.compile(r"\w+(?:[@$*!]\w+)*")
_OPEN_QUOTE = re.compile(r"""(?:^|[\s(:])["“„«][^"“”«»\n]*$|(?:^|\n)>[^\n]*$""")
_MAX_CACHED_WORDS = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, hint stems, an allowlist of false fuzzy matches, and feature weights."""

    terms: tuple[str, ...] = tuple(SEED_TERMS)
    hints: tuple[str, ...] = ()
    harmless: frozenset[str] = frozenset()
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score a whole text from 0 to 1. Null and empty texts score the same as a text with no matches.

    Rows are scored independently, so duplicates get the same score and an empty table stays empty.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(model)
        for texts in batches:
            features = [matcher.evidence(text.as_py() or "") for text in texts]
            yield pa.array(
                sigmoid(np.reshape(features, (-1, len(model.weights))) @ model.weights)
            )
        del matcher
        release_memory()

    return F.arrow_udf(score, "double")(text.cast("string"))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model on ``labels.toxic`` using a sample of at most ``max_rows`` labeled documents.

    The sample size is the only limit: every word in those documents is considered. Duplicate texts
    count once. With no labels, the seed model is returned.
    """
    sample = sample_labeled_documents(docs, labels, "toxic", max_rows)
    sample = store(
        sample.groupBy("text").agg(F.max("label").alias("label")), "labelled"
    )
    learned_terms = _learn_terms(sample)
    model = ToxicityModel(
        terms=tuple(term for term in learned_terms if not term.endswith(_HINT_SUFFIX)),
        hints=tuple(
            term.removesuffix(_HINT_SUFFIX)
            for term in learned_terms
            if term.endswith(_HINT_SUFFIX)
        ),
    )

    fuzzy_matches = sample.filter("label = 0").mapInArrow(
        partial(_find_fuzzy_matches, model=model), "word string"
    )
    false_positives = fuzzy_matches.groupBy("word").count().filter("count > 1")
    model = replace(
        model, harmless=frozenset(row.word for row in false_positives.collect())
    )

    features = sample.mapInArrow(
        partial(_extract_features, model=model), "label int, x array<double>"
    )
    feature_counts = sorted(features.groupBy("label", "x").count().collect())
    weights = fit_logistic(
        np.reshape([row.x for row in feature_counts], (-1, len(model.weights))),
        np.array([row.label for row in feature_counts]),
        np.array([row["count"] for row in feature_counts]),
        prior=np.array(model.weights),
        pull=1.0,
    )
    return replace(model, weights=tuple(weights.tolist()))


class _LexiconMatcher:
    """Finds lexicon matches in texts, caching non-matching words between calls."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.lexicon = FuzzyLexicon(model.terms)
        self.innocent = set()

    def suspects(self, words: list[str]) -> tuple[dict[str, int], int]:
        """Return the match type of each matching word and the number of distinct hint words."""
        if len(self.innocent) > _MAX_CACHED_WORDS:
            self.innocent.clear()
        matches, hint_count = {}, 0
        for word in set(words) - self.innocent:
            match_type = (
                None if word in self.model.harmless else self.lexicon.match(word)
            )
            is_hint = word.startswith(self.model.hints)
            hint_count += is_hint
            if match_type is not None:
                matches[word] = match_type
            elif not is_hint:
                self.innocent.add(word)
        return matches, hint_count

    def evidence(self, text: str) -> list[float]:
        """Return the feature vector in ``PRIOR_WEIGHTS`` order. Repeated matches of a type saturate."""
        text, counts = text.lower(), [0] * (_AIMED + 1)
        words = _WORD.findall(text)
        matches, hint_count = self.suspects(words)
        for token in _WORD.finditer(text) if matches else ():
            if token[0] in matches:
                context = _classify_context(text, *token.span())
                counts[_MENTIONED if context == _MENTIONED else matches[token[0]]] += 1
                counts[_AIMED] += context == _AIMED
        hint_density = (
            min(3.0, round(100 * hint_count / len(words), 1)) if hint_count else 0.0
        )
        repeated_hints = min(2, max(0, hint_count - 1))
        return [
            1.0,
            *(2 - 1 / n if n else 0.0 for n in counts),
            repeated_hints,
            hint_density,
        ]


def _classify_context(text: str, start: int, end: int) -> int | None:
    """Classify a match as a mention, targeted or neither, based on its context window.

    Quotation marks and reporting words count toward a mention and second-person pronouns count
    against it, so quoted, targeted abuse is a mention only if it also follows a reporting word.
    """
    left_context = text[max(0, start - CONTEXT_CHARACTERS) : start]
    words_before = _WORD.findall(left_context)[-CONTEXT_WORDS:]
    words_after = _WORD.findall(text[end : end + CONTEXT_CHARACTERS])[:CONTEXT_WORDS]
    is_targeted = not SECOND_PERSON_WORDS.isdisjoint(words_before + words_after)
    mention_score = bool(_OPEN_QUOTE.search(left_context)) + (
        not REPORTING_WORDS.isdisjoint(words_before)
    )
    return (
        _MENTIONED if mention_score > is_targeted else _AIMED if is_targeted else None
    )


def _learn_terms(sample: DataFrame) -> tuple[str, ...]:
    """Return the seeds consistent with the labels, plus terms covering the other toxic documents."""
    partial_counts = sample.mapInArrow(
        _count_terms, "term string, toxic bigint, clean bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    is_seed = is_in("term", SEED_TERMS)
    is_precise = f"toxic >= {MIN_PRECISION} * (toxic + clean)"
    exceeds_min_gain = f"toxic - clean > {MIN_GAIN}"
    candidates = store(
        totals.filter(f"{is_seed} OR {exceeds_min_gain} AND {is_precise}"), "terms"
    )

    toxic_docs = sample.filter("label = 1").selectExpr(
        "text", "xxhash64(text) AS document"
    )
    doc_terms = toxic_docs.mapInArrow(
        _extract_document_terms, "document bigint, term string"
    )
    docs_by_term = doc_terms.join(broadcast_if_small(candidates), "term").groupBy(
        "term"
    )
    postings = docs_by_term.agg(F.collect_list("document").alias("documents"))
    inverted_index = store(candidates.join(postings, "term", "left"), "holders")

    seed_stats = {row.term: row for row in inverted_index.filter(is_seed).collect()}
    rejected_seeds = {
        term for term, row in seed_stats.items() if row.clean > max(1, row.toxic)
    }
    seeds = {term: [] for term in SEED_TERMS if term not in rejected_seeds}
    seeds |= {
        term: seed_stats[term].documents or [] for term in seeds if term in seed_stats
    }
    non_seeds = inverted_index.filter(f"NOT {is_seed}").orderBy(
        F.expr("clean - toxic"), "term"
    )
    return tuple(sorted(_greedy_set_cover(seeds, non_seeds.toLocalIterator())))


def _greedy_set_cover(
    seeds: dict[str, list[int]], candidates: Iterable[Row]
) -> set[str]:
    """Greedily select terms by their marginal gain in coverage of toxic documents.

    A document's weight is divided by four for each selected term it contains, and each clean
    document costs one. This keeps rare words from a toxic text and its near-duplicates out of the
    lexicon.

    Gains never increase, so ``candidates`` are streamed in descending order of initial gain, and
    each is kept in memory only while it can still be selected.
    """
    doc_weights = defaultdict(lambda: 1.0)
    selected = {}
    heap = []

    def get_uncovered(term: str, documents: list[int]) -> list[int]:
        # A prefix or extension of a selected term gets no credit for the same documents.
        stem = _strip_term_markers(term)
        for other, covered in selected.items():
            if stem.startswith(_strip_term_markers(other)) or _strip_term_markers(
                other
            ).startswith(stem):
                documents = [
                    document for document in documents if document not in covered
                ]
        return documents

    def select_term(term: str, documents: list[int]) -> None:
        selected[term] = set(get_uncovered(term, documents))
        for document in selected[term]:
            doc_weights[document] /= 4

    def compute_gain(row: Row) -> float:
        return (
            math.fsum(
                doc_weights[doc] for doc in get_uncovered(row.term, row.documents)
            )
            - row.clean
        )

    def enqueue(row: Row) -> None:
        # Break ties by longest term, which matches the fewest unseen words.
        if (gain := compute_gain(row)) > MIN_GAIN:
            heapq.heappush(heap, (-gain, -len(_strip_term_markers(row.term)), row))

    def select_terms_above(threshold: float) -> None:
        while heap and -heap[0][0] > threshold:
            neg_gain, _, row = heapq.heappop(heap)
            if compute_gain(row) == -neg_gain:
                select_term(row.term, row.documents)
            else:
                enqueue(row)

    for seed in seeds.items():
        select_term(*seed)
    for candidate in candidates:
        select_terms_above(candidate.toxic - candidate.clean)
        enqueue(candidate)
    select_terms_above(MIN_GAIN)
    return set(selected)


def _strip_term_markers(term: str) -> str:
    return term.rstrip(STEM_WILDCARD + _HINT_SUFFIX)


def _extract_terms(text: str) -> set[str]:
    words = {word for word in _WORD.findall(text.lower()) if STEM_WILDCARD not in word}
    stems = Counter(
        word[:size] for size in STEM_LENGTHS for word in words if len(word) >= size
    )
    hints = (stem + _HINT_SUFFIX for stem, count in stems.items() if count > 1)
    return words.union((stem + STEM_WILDCARD for stem in stems), hints)


def _iter_labeled_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[str], list[int]]]:
    for batch in split_batches(batches):
        yield batch["text"].to_pylist(), batch["label"].to_pylist()


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = Counter(), Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        for label, counter in enumerate(counters):
            counts = np.fromiter(counter.values(), np.int64, len(counter))
            class_counts = {"toxic": counts * label, "clean": counts * (1 - label)}
            yield pa.record_batch(
                {"term": pa.array(counter, pa.string()), **class_counts}
            )
            counter.clear()

    for texts, labels in _iter_labeled_batches(batches):
        for text, label in zip(texts, labels):
            counters[label].update(_extract_terms(text))
        if sum(map(len, counters)) > _MAX_CACHED_WORDS:
            yield from flush()
    yield from flush()


def _extract_document_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        terms_per_doc = [
            list(_extract_terms(text)) for text in batch["text"].to_pylist()
        ]
        terms = pa.array(terms_per_doc, pa.list_(pa.string()))
        documents = batch["document"].take(terms.value_parent_indices())
        yield pa.record_batch({"document": documents, "term": terms.values})


def _find_fuzzy_matches(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    matcher = _LexiconMatcher(model)
    for texts, _ in _iter_labeled_batches(batches):
        matches_per_doc = (
            matcher.suspects(_WORD.findall(text.lower()))[0] for text in texts
        )
        words = [
            word
            for matches in matches_per_doc
            for word, match_type in matches.items()
            if match_type != EXACT
        ]
        yield pa.record_batch({"word": pa.array(words, pa.string())})


def _extract_features(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    matcher = _LexiconMatcher(model)
    for texts, labels in _iter_labeled_batches(batches):
        features = [matcher.evidence(text) for text in texts]
        yield pa.record_batch({"label": pa.array(labels, pa.int32()), "x": features})
