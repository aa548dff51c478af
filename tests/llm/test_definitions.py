import duckdb
import pytest

from tests.llm.support import sort_rows, collect_sorted_rows
from wavemart.llm import definitions, queries


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_line_removal, definitions.LINE_REMOVAL_SQL),
        (queries.exact_top_k, definitions.NEAREST_VECTORS_SQL),
        (queries.ngram_jaccard_join, definitions.SHINGLE_COMPONENTS_SQL),
        (queries.warc_round_trip, definitions.ARCHIVED_PAGES_SQL),
    ],
    ids=["lines", "vectors", "shingles", "archives"],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    conn = duckdb.connect()
    for table in ("documents", "embeddings", "pages"):
        conn.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    expected = conn.sql(statement)
    result = query(spark, sample)
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sort_rows(expected.fetchall())
