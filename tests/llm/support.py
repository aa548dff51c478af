"""Helpers for building small test corpora and checking the output of the corpus operators."""

import random
import re

from wavemart.operators.bounded import create_local_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "size",
    "label",
    "row_key",
    "score",
    "kind",
    "start",
    "copies",
    "block",
    "count",
    "key",
)


def make_corpus_df(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame from the rows, adding columns with conflicting names."""
    extra_columns = [
        f"'x' AS {name}" for name in CONFLICTING_COLUMNS if name not in schema.split()
    ]
    return (
        create_local_table(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def random_text(rng: random.Random, words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(words))


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted in a null-safe order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def sort_rows(rows):
    return sorted(rows, key=repr)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
