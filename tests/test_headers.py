"""Test that every source column is preserved, even with a duplicate, blank or reserved name."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    make_delivery_tables,
    run_duckdb_query,
    read_export,
    to_tuples,
)
from wavemart.definitions import get_job_sql
from wavemart.plans import loading, questions
from wavemart.plans.intake import read_delivered_records
from wavemart.plans.lake import Lake
from wavemart.sources.headers import delivered_name, deduplicate_column_names
from wavemart.sources.waves import CsvWave, read_wave

CONFLICTING_COLUMNS = [
    *(
        "uf",
        "uf",
        "uf__2",
        "",
        "",
        "__1",
        "a.b",
        "`",
        "ano_mes",
        "record_no",
        "posicao",
        "mes",
    ),
    *(
        "_split",
        "_row",
        "_bad",
        "_metadata",
        "name",
        "place",
        "line",
        "file",
        "row",
        "start",
    ),
]


@given(
    st.lists(
        st.sampled_from(CONFLICTING_COLUMNS) | st.text("u_12", max_size=6), max_size=12
    )
)
def test_deduplicated_names_are_unique_unreserved_and_reversible(header):
    columns = deduplicate_column_names(header, ["ano_mes"])
    assert len({*columns, "ano_mes", "record_no", "posicao", ""}) == len(header) + 4
    assert list(map(delivered_name, columns)) == header


def test_conflicting_columns_round_trip_through_raw_layer_and_preview(
    spark, tmp_path, out
):
    values = [f"v{index}" for index in range(len(CONFLICTING_COLUMNS))]
    (tmp_path / "odd.csv").write_text(
        f"{','.join(CONFLICTING_COLUMNS).upper()}\n{','.join(values)}\n"
    )
    loading.run(
        spark, [CsvWave("202011", str(tmp_path / "odd.csv"))], out, database="clashing"
    )
    delivered_df = read_delivered_records(Lake(spark, out), "202011")
    assert (
        delivered_df.columns == CONFLICTING_COLUMNS
        and list(delivered_df.first()) == values
    )
    stored_df = spark.sql(
        "SELECT ano_mes, ano_mes__1, uf, uf__2, uf__2__1 FROM clashing.sor_survey"
    )
    assert to_tuples(stored_df) == [("202011", "v8", "v0", "v1", "v2")]
    assert set(values) < set(read_export(f"{out}/previews/sor_survey/mes=202011")[1])


@pytest.mark.parametrize(
    "job", [questions.ingest_new_questions, questions.column_mapping]
)
def test_reserved_names_are_treated_as_regular_source_columns(spark, folder_of, job):
    files = ("202010", "UF,ANO_MES,RECORD_NO", "35,x,7"), (
        "202011",
        "UF,,uf",
        "1,2,3",
        ",,4",
    )
    folder = folder_of(**make_delivery_tables(*files))
    result_df = job(spark, folder)
    assert_same_rows(result_df, run_duckdb_query(folder, get_job_sql(job.__name__)))
    assert job is questions.column_mapping or to_tuples(result_df)[0][-2:] == (3, 3)


def test_part_file_headers_are_validated_when_they_contain_reserved_names(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text("record_no,y\n1,2\n")
    (tmp_path / "2.csv").write_text("y,record_no\n2,1\n")
    with pytest.raises(Exception, match="header"):
        read_wave(spark, str(tmp_path)).collect()
