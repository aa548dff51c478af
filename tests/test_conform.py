import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.made_up import MONTHS
from tests.support import assert_same_rows, read_export, make_record, read_valid_rows
from wavemart.health.labels import DEFAULT_CODEBOOK
from wavemart.health.questionnaire import PROFILE
from wavemart.operators.codebook import (
    InlineCodebook,
    JoinedCodebook,
    Label,
    load_codebook,
)
from wavemart.operators.conform import Bands, MissingColumnsError, Profile, conform
from wavemart.operators.measures import PEOPLE, Indicator, Mart, Mean
from wavemart.plans import layers, quality
from wavemart.plans.survey import Survey


def conformed(spark, folder, **options):
    raw_df = Survey(spark, folder).raw
    return conform(raw_df, PROFILE, DEFAULT_CODEBOOK, ["record_no"], **options).orderBy(
        "record_no"
    )


def test_age_bands_are_inclusive_and_invalid_ages_are_dropped(spark, folder_of):
    ages = ["000", "17", "18", "29", "30", "69", "70", "130", "", "-01", "34.0", None]
    folder = folder_of(
        survey_raw=[make_record(n, a002=age) for n, age in enumerate(ages)]
    )
    bands = [row.faixa_etaria for row in conformed(spark, folder).collect()]
    assert bands == ["0-17", "0-17", "18-29", "18-29", "30-39", "60-69", "70+", "70+"]


def test_unmapped_codes_are_kept_with_default_labels(spark, folder_of):
    folder = folder_of(
        survey_raw=[make_record(1, "202012", uf="99", a003=None, a004="9", b011="4")]
    )
    row = conformed(spark, folder).first()
    assert (row.uf, row.cor_raca, row.possui_plano_saude) == (99, 9, 4)
    assert row.nome_uf == row.regiao == row.sexo_desc == "Não informado"
    assert (row.cor_raca_desc, row.mes_desc) == ("Ignorado", "Desconhecido")
    assert row.possui_plano_saude_desc == row.sintoma_febre_desc == "Não aplicável"


def test_strict_mode_raises_on_malformed_code(spark, folder_of):
    folder = folder_of(survey_raw=[make_record(1, b002="x")])
    assert conformed(spark, folder).first().procurou_estabelecimento_saude is None
    with pytest.raises(Exception, match="Malformed code in b002: x"):
        conformed(spark, folder, strict=True).collect()


@pytest.mark.parametrize("job", [layers.conform_survey, quality.strict_code_check])
def test_error_lists_all_missing_columns(spark, folder_of, job):
    folder = folder_of(survey_raw=[make_record(1)])
    path = Path(folder, "survey_raw.parquet")
    pq.write_table(pq.read_table(path).drop_columns(["b006", "e001"]), path)
    with pytest.raises(MissingColumnsError, match="b006, e001"):
        job(spark, folder)


@pytest.mark.parametrize(
    "answer, verdict", [("01", "would pass"), ("1.0", "would fail")]
)
def test_code_check_logs_whether_strict_load_would_pass(
    spark, folder_of, caplog, answer, verdict
):
    with caplog.at_level(logging.INFO, "wavemart"):
        quality.strict_code_check(
            spark, folder_of(survey_raw=[make_record(1, b002=answer)])
        )
    assert verdict in caplog.text


def test_codebook_too_large_to_inline_falls_back_to_join_with_same_result(spark, messy):
    survey = Survey(spark, messy)
    inline, joined = (
        load_codebook(survey.table("codebook"), limit) for limit in (1_000, 10)
    )
    assert isinstance(inline, InlineCodebook) and isinstance(joined, JoinedCodebook)
    assert_same_rows(
        conform(survey.raw, PROFILE, joined), conform(survey.raw, PROFILE, inline)
    )


def test_default_labels_match_sample_tables(spark, sample, folder_of):
    folder_without_lookups = folder_of(states=None, codebook=None)
    assert (
        Survey(spark, folder_without_lookups).codebook()
        == Survey(spark, sample).codebook()
    )


def test_conform_survey_partitions_by_month_writes_previews_and_is_idempotent(
    spark, messy, out, caplog
):
    valid_rows = read_valid_rows(messy)
    with caplog.at_level(logging.INFO, "wavemart"):
        layers.conform_survey(spark, messy, out)
    assert layers.conform_survey(spark, messy, out).count() == len(valid_rows)

    rejected_count = pq.read_metadata(Path(messy, "survey_raw.parquet")).num_rows - len(
        valid_rows
    )
    assert f"Rejected {rejected_count} rows" in caplog.text
    assert f"{len(valid_rows)} rows, 9 months, 42 columns" in caplog.text
    for month in MONTHS:
        partition = Path(out, "survey_conformed.parquet", f"ano_mes={month}")
        assert list(partition.glob("*.snappy.parquet"))
        header, *rows = read_export(Path(out, "previews", "sot_survey", f"mes={month}"))
        month_rows = sorted(
            (r for r in valid_rows if r["ano_mes"] == month),
            key=lambda r: r["record_no"],
        )
        assert header == PROFILE.schema.names
        ages = [int(row[header.index("idade")]) for row in rows]
        assert ages == [int(row["a002"]) for row in month_rows[:100]]


def test_operators_support_a_different_questionnaire(spark):
    raw_df = spark.sql(
        "SELECT * FROM VALUES ('2024Q1', '1', '02'), ('2024Q1', '7', '9'), ('2024Q1', '1', '-3'), "
        "('2024Q1', '1', '5') AS t(quarter, Q1, Q2)"
    )
    profile = Profile(
        "quarter",
        {"q1": "tenure", "q2": "rooms"},
        [
            Label("tenure_name", "tenure", "q1", "other"),
            Bands("size", "rooms", [4], ["small", "large"]),
        ],
        valid="rooms > 0",
    )
    homes_df = conform(raw_df, profile, InlineCodebook({"q1": {1: "owned"}}))
    large_indicator = Indicator("large", "size = 'large'")
    measures = [PEOPLE, large_indicator.rate, Mean("mean_rooms", "rooms")]
    mart = Mart("homes", ["quarter", "tenure_name"], measures)
    assert sorted(map(tuple, mart.build(homes_df).collect())) == [
        ("2024Q1", "other", 1, 100.0, 9.0),
        ("2024Q1", "owned", 2, 50.0, 3.5),
    ]
