import inspect

import pytest

from tests.support import read_export, make_record, records, to_tuples
from wavemart.jobs import all_jobs
from wavemart.plans import layers, reports, suite
from wavemart.plans.lake import Lake, require_marts
from wavemart.plans.published import Published
from wavemart.sources import catalog

REPORTS = [
    name
    for name, job in all_jobs().items()
    if "source" in inspect.signature(job).parameters
]


@pytest.fixture(scope="module")
def published(spark, messy, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("published"))
    layers.publish_catalog(spark, messy, lake.root, "health")
    assert spark.catalog.currentDatabase() == "health"
    yield lake
    catalog.use_database(spark, "default")


def make_month_groups(period, total_count, fever_count, **fields):
    common_fields = {"ano_mes": period, **fields}
    return [
        (fever_count, {**common_fields, "b0011": "1"}),
        (total_count - fever_count, common_fields),
    ]


def test_catalog_has_eight_external_tables_and_registration_is_idempotent(
    spark, published
):
    count_before = spark.table("health.sot_survey").count()
    published.register("health")
    tables = spark.catalog.listTables("health")
    assert len(tables) == 8 and {table.tableType for table in tables} == {"EXTERNAL"}
    assert spark.table("health.sot_survey").count() == count_before > 0
    assert spark.sql("SHOW PARTITIONS health.sor_survey").count() == 10
    assert dict(spark.table("health.sor_survey").dtypes)["ano_mes"] == "string"


def test_database_cannot_be_registered_to_second_lake(spark, published, out):
    with pytest.raises(ValueError, match="is registered over"):
        Lake(spark, out).register("health")


def test_error_lists_missing_marts(spark):
    with pytest.raises(LookupError, match="spec_evolucao_mensal"):
        require_marts(spark, Published("default"))


def test_rejects_path_traversal_in_report_name(published):
    with pytest.raises(ValueError, match="becomes a folder"):
        suite.save_reports(published, Published("health"), {"../marts": "SELECT 1"})


def test_report_suite_builds_its_dependencies(spark, messy):
    index = suite.run_report_suite(spark, messy).collect()
    assert [row.relatorio for row in index] == [
        report.__name__ for report in suite.REPORT_PACK
    ]
    assert all(row.linhas > 0 for row in index)


def test_missing_month_is_skipped_in_trend_and_null_in_comparison(spark, folder_of):
    folder = folder_of(
        survey_raw=records(
            *make_month_groups("202009", 8, 2), *make_month_groups("202011", 10, 3)
        )
    )
    assert to_tuples(reports.symptom_monthly_change(spark, folder)) == [
        ("202009", "Setembro/2020", 25.0, None, None, None),
        ("202011", "Novembro/2020", 30.0, 25.0, 5.0, 20.0),
    ]
    assert to_tuples(reports.region_alerts(spark, folder)) == [
        ("Sudeste", None, 30.0, None, None)
    ]
    custom_baseline_df = reports.region_alerts(spark, folder, earlier="202009")
    assert to_tuples(custom_baseline_df) == [("Sudeste", 25.0, 30.0, 5.0, "red")]


def test_alert_and_trend_threshold_boundaries(spark, folder_of):
    groups = []
    for uf, november_fever_count in {"43": 26, "35": 25, "29": 20}.items():
        groups += make_month_groups("202010", 2000, 20, uf=uf) + make_month_groups(
            "202011", 2000, november_fever_count, uf=uf
        )
    folder = folder_of(survey_raw=records(*groups))
    alerts = [
        (row.delta_pp, row.alerta)
        for row in reports.region_alerts(spark, folder).collect()
    ]
    assert alerts == [(0.3, "red"), (0.25, "yellow"), (0.0, "green")]
    for tolerance, label in {0.18: "Estável", 0.17: "Retomada"}.items():
        fever = reports.trend_labels(spark, folder, tolerance=tolerance).first()
        assert (fever.indicador, fever.delta_pp, fever.tendencia) == (
            "febre",
            0.18,
            label,
        )


def test_top_n_breaks_ties_by_group_keys(spark, folder_of):
    rows = [
        make_record(10 * age + sex, a002=str(age), a003=str(sex), c001="1", b0012="1")
        for age in (75, 65, 55, 45, 35, 25)
        for sex in (1, 2)
    ]
    top_rows = reports.top_working_symptomatic(
        spark, folder_of(survey_raw=rows)
    ).collect()
    assert [(row.faixa_etaria, row.sexo_desc) for row in top_rows] == [
        (age_band, sex)
        for age_band in ("18-29", "30-39", "40-49", "50-59", "60-69")
        for sex in ("Feminino", "Masculino")
    ]
