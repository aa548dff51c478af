"""Tests for the physical plan properties that the jobs need in order to scale."""

import inspect
import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, list_data_files, run_duckdb_query
from wavemart.definitions import get_job_sql
from wavemart.health.labels import DEFAULT_CODEBOOK
from wavemart.health.questionnaire import PROFILE, VARIABLES
from wavemart.jobs import all_jobs
from wavemart.operators.codebook import JoinedCodebook
from wavemart.operators.conform import conform
from wavemart.plans import corrections, earnings, households, layers, quality, reports
from wavemart.plans.survey import Survey
from wavemart.session import default_settings

JOBS = all_jobs()
EAGER_JOBS = {
    "strict_code_check",
    "link_panel_persons",
    "care_seeking_model",
    "aid_by_income_decile",
    "screen_deliveries",
}
LAZY_JOBS = [
    name
    for name, job in JOBS.items()
    if "out" not in inspect.signature(job).parameters and name not in EAGER_JOBS
]

WRITE_JOBS = sorted(set(JOBS).difference(LAZY_JOBS))

# These jobs pass small aggregated groups to NumPy through pandas UDFs.
PYTHON_UDF_JOBS = {"raked_weights", "bootstrap_rate_errors", "symptom_clusters"}


def get_explain_output(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_scanned_columns(df):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", get_explain_output(df))
    return {field.split(":")[0] for field in schema.split(",")}


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_lazy_jobs_avoid_cross_joins_and_row_level_python_udfs(spark, sample, name):
    plan = get_explain_output(JOBS[name](spark, sample))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|ExistingRDD", plan)
    assert ("InPandas" in plan) == (name in PYTHON_UDF_JOBS)


@pytest.mark.parametrize("max_bytes, is_broadcast", [(2**20, True), (100, False)])
def test_codebook_is_broadcast_based_on_measured_size(
    spark, sample, max_bytes, is_broadcast
):
    survey = Survey(spark, sample)
    codebook = JoinedCodebook(survey.table("codebook"), max_bytes)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_explain_output(conform(survey.raw, PROFILE, codebook))
    assert ("BroadcastHashJoin" in plan) == is_broadcast
    assert ("hashpartitioning" in plan) != is_broadcast


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_write_jobs_avoid_cross_joins_and_python_udfs(spark, tables, monkeypatch, name):
    plans = []

    def with_plan_capture(write):
        def capture_and_write(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args, **kwargs)

        return capture_and_write

    for file_format in ("parquet", "csv", "text"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            with_plan_capture(getattr(DataFrameWriter, file_format)),
        )
    plans.append(get_explain_output(JOBS[name](spark, str(tables / "sf0.001"))))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", "".join(plans)
    )


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_codegen_methods_stay_under_jit_size_limit(spark, sample, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = get_explain_output(JOBS[name](spark, sample), "codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    scan_stages = [
        stage for stage in plan.split("== Subtree") if "ColumnarToRow" in stage
    ]
    assert scan_stages
    assert all(
        int(re.search(r"maxMethodCodeSize:(\d+)", stage)[1]) < 8_000
        for stage in scan_stages
    )


def test_conform_reads_21_columns_without_shuffle(spark, sample):
    conformed_df = conform(Survey(spark, sample).raw, PROFILE, DEFAULT_CODEBOOK)
    assert get_scanned_columns(conformed_df) == {"ano_mes", *VARIABLES}
    assert not re.search("Exchange|Join", get_explain_output(conformed_df))


def test_reports_prune_columns_and_push_down_month_filter(spark, sample):
    assert get_scanned_columns(reports.fever_by_period(spark, sample)) == {
        "ano_mes",
        "a002",
        "b0011",
    }
    ranking_df = reports.state_hospital_ranking(spark, sample)
    assert get_scanned_columns(ranking_df) == {"ano_mes", "uf", "a002", "b006"}
    assert re.search(
        r"PushedFilters: .*EqualTo\(ano_mes,202011\)", get_explain_output(ranking_df)
    )
    assert "TakeOrderedAndProject" in get_explain_output(
        reports.top_working_symptomatic(spark, sample)
    )


def test_extract_prunes_stored_layer_to_one_partition(spark, messy, out):
    layers.conform_survey(spark, messy, out)
    for path in list_data_files(f"{out}/survey_conformed.parquet"):
        if path.parent.name != "ano_mes=202011":
            path.write_text("made-up garbage, to show that this month is never opened")
    extract_df = layers.working_symptomatic_extract(spark, "no-such-folder", out)
    assert re.search(
        r"PartitionFilters: .*ano_mes.* = 202011", get_explain_output(extract_df)
    )
    assert_same_rows(
        extract_df, run_duckdb_query(messy, get_job_sql("working_symptomatic_extract"))
    )


def test_previews_limit_each_month_before_shuffle_and_push_down_record_filter(
    spark, sample
):
    plan = get_explain_output(layers.month_previews(spark, sample))
    assert re.search(r"row_number\(\), 100, Partial", plan)
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(record_no", plan)


def test_deduplication_shuffles_wide_rows_only_above_broadcast_limit(
    spark, messy, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        corrections, "write_table", lambda df, *_: plans.append(get_explain_output(df))
    )
    corrections.deduplicate_interviews(spark, messy)
    corrections.deduplicate_interviews(spark, messy, max_broadcast_bytes=0)
    assert (
        "hashpartitioning" not in plans[0] and "BroadcastHashJoin LeftAnti" in plans[0]
    )
    assert (
        re.search(r"row_number\(\), 1, Partial", plans[1])
        and "Broadcast" not in plans[1]
    )


@pytest.mark.parametrize(
    "job",
    [
        earnings.earnings_by_profile,
        earnings.earnings_inequality,
        households.approx_distinct_respondents,
        quality.layer_summary,
    ],
)
def test_reused_table_is_scanned_once(spark, sample, job):
    df = job(spark, sample)
    df.collect()
    final_plan = get_explain_output(df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan
