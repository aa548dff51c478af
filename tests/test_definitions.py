"""Compare each job with its SQL definition on sample, dirty and empty datasets."""

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from wavemart.definitions import list_sql_jobs, get_job_sql
from wavemart.jobs import all_jobs

JOBS = all_jobs()

SORTED_REPORTS = """
    loaded_periods fever_by_period symptom_trend symptom_trend_short symptom_monthly_change
    symptoms_by_age symptoms_by_sex symptoms_by_region_month region_period_delta
    region_rates_unrounded care_trend insurance_trend work_by_schooling work_aid_trend
    top_working_symptomatic behaviour_trend monthly_kpis run_digest state_symptom_ranking
    state_hospital_ranking top_states vulnerable_states state_aid_growth
""".split()


@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_definition(spark, request, name, data):
    folder = request.getfixturevalue(data)
    expected = run_duckdb_query(folder, get_job_sql(name))
    assert expected.num_rows or data == "empty"
    assert_same_rows(
        JOBS[name](spark, folder), expected, in_order=name in SORTED_REPORTS
    )


@pytest.mark.parametrize(
    "name", sorted(set(JOBS) - set(list_sql_jobs()) - {"unify_waves"})
)
def test_job_without_sql_definition_handles_empty_input(spark, empty, name):
    rows = JOBS[name](spark, empty).collect()
    assert len(rows) == {"approx_distinct_respondents": 1, "run_report_suite": 17}.get(
        name, 0
    )


def test_get_job_sql_raises_for_unknown_job():
    with pytest.raises(KeyError):
        get_job_sql("no_such_job")
