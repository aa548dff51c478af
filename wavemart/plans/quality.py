"""Data quality audits of the raw layer: rejected, malformed, missing and inconsistent data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.codes import all_of, is_true, is_blank, long_code, says_yes
from wavemart.functions.rates import percentage
from wavemart.functions.sql import literal, over_clause, stack
from wavemart.health import indicators as on
from wavemart.health.questionnaire import (
    DOCUMENTED_PROFILE,
    IS_KNOWN_STATE,
    PERIOD,
    PROFILE,
    QUESTIONS,
    RECORD_KEY,
)
from wavemart.operators.audit import (
    count_layer_rows,
    find_malformed_values,
    profile_columns,
    value_counts,
)
from wavemart.operators.codebook import Label
from wavemart.operators.conform import require_columns, cast_variables
from wavemart.operators.measures import Indicator, Total, aggregate_measures
from wavemart.plans.survey import Survey
from wavemart.sources.scratch import materialise

logger = logging.getLogger(__name__)

MINIMUM_WORKING_AGE = 14

# Maps each indicator with a disputed source mapping to the questions listed in the documentation.
# An indicator is true if any of its questions is answered with 1.
DOCUMENTED_QUESTIONS = {
    on.HOSPITALISED: DOCUMENTED_PROFILE.sources["foi_internado"],
    on.INSURED: DOCUMENTED_PROFILE.sources["possui_plano_saude"],
    on.STAYED_HOME: DOCUMENTED_PROFILE.sources["fez_restricao_contato"],
    on.REMOTE: DOCUMENTED_PROFILE.sources["trabalho_remoto"],
    on.FAMILY_BENEFIT: DOCUMENTED_PROFILE.sources["recebeu_bolsa_familia"],
    on.EMERGENCY_AID: DOCUMENTED_PROFILE.sources["solicitou_auxilio_emergencial"],
}


def rejection_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month before and after age validation, with rejections by reason."""
    survey = Survey(spark, data_dir)
    age_is_blank = all_of(*map(is_blank, survey.profile.sources["idade"]))
    typed_df = cast_variables(survey.raw, survey.profile, [f"{age_is_blank} AS blank"])
    return aggregate_measures(
        typed_df,
        [PERIOD],
        [
            Total("rows_before", "count(*)"),
            Total("age_blank", "count_if(blank)"),
            Total("age_malformed", "count_if(idade IS NULL AND NOT blank)"),
            Total("age_negative", "count_if(idade < 0)"),
            Total("rejected", f"count_if(NOT {is_true(survey.profile.valid)})"),
            Total("rows_after", f"count_if({survey.profile.valid})"),
        ],
    )


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per month in the raw and conformed layers, with a total row for each layer."""
    survey = Survey(spark, data_dir)
    typed_df = cast_variables(survey.raw, survey.profile)
    return count_layer_rows(
        typed_df, PERIOD, {"raw": "TRUE", "conformed": survey.profile.valid}
    )


def strict_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all values of the 20 variables that would fail a strict load, and log the outcome."""
    survey = Survey(spark, data_dir)
    raw_df = survey.raw_as_stored()
    variables = survey.profile.raw_columns
    require_columns(raw_df, [RECORD_KEY, PERIOD, *variables])
    malformed_df = materialise(
        find_malformed_values(raw_df, variables, PERIOD, RECORD_KEY), "malformed"
    )
    if malformed_df.isEmpty():
        logger.info("A strict load would pass")
    else:
        logger.warning("A strict load would fail: some values are not integer codes")
    return malformed_df


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all 148 questions by month: null and distinct counts, min, max and max length."""
    return profile_columns(Survey(spark, data_dir).raw, PERIOD, QUESTIONS)


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly code frequencies for each labelled question, including unlisted codes.

    A variable that the profile maps from several questions uses their names joined by "+".
    """
    survey = Survey(spark, data_dir)
    profile = survey.profile
    labelled_columns = {
        description.variable: description.column
        for description in profile.descriptions
        if isinstance(description, Label) and description.variable in profile.variables
    }
    source_names = {
        variable: "+".join(profile.sources[column])
        for variable, column in labelled_columns.items()
    }
    counts_df = value_counts(survey.people(), PERIOD, labelled_columns).selectExpr(
        PERIOD, "name AS variable", "value AS code", "occurrences AS qtd"
    )
    return (
        counts_df.join(survey.question_labels(), ["variable", "code"], "left")
        .selectExpr("*", f"sum(qtd) {over_clause([PERIOD, 'variable'])} AS base")
        .selectExpr(
            PERIOD,
            "variable",
            "code",
            "label",
            "qtd",
            f"{percentage('qtd', 'base')} AS pct",
        )
        .replace(source_names, subset=["variable"])
    )


def answer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count and first violating record per month and consistency rule."""
    file_month = long_code(f"substr({PERIOD}, -2)")
    rules = {
        "remote_without_work": f"{on.REMOTE.condition} AND NOT {is_true(on.WORKED.condition)}",
        "hospital_without_symptoms": (
            f"{on.HOSPITALISED.condition} AND NOT {is_true(on.SYMPTOMATIC.condition)}"
        ),
        "work_under_14": f"{on.WORKED.condition} AND idade < {MINIMUM_WORKING_AGE}",
        "month_mismatch": f"mes_pesquisa IS NOT NULL AND NOT (mes_pesquisa <=> {file_month})",
        "unknown_state": f"NOT ({IS_KNOWN_STATE})",
    }
    people_df = Survey(spark, data_dir).people("nome_uf", keep=[RECORD_KEY])
    violations_df = people_df.selectExpr(
        PERIOD,
        *(
            f"IF({condition}, {RECORD_KEY}, NULL) AS {rule}"
            for rule, condition in rules.items()
        ),
    )
    monthly_df = violations_df.groupBy(PERIOD).agg(
        *(F.expr(f"count({rule}) AS count_{rule}") for rule in rules),
        *(F.expr(f"min({rule}) AS first_{rule}") for rule in rules),
    )
    rows = ([literal(rule), f"count_{rule}", f"first_{rule}"] for rule in rules)
    return monthly_df.selectExpr(
        PERIOD, stack(["rule", "violations", "first_record_no"], rows)
    )


def mapping_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six monthly rates under the published and the documented question mappings."""
    extra_exprs, measures, rows = [], [], []
    for indicator, questions in DOCUMENTED_QUESTIONS.items():
        documented = Indicator(
            f"documented_{indicator.name}", f"documented_{indicator.name}"
        )
        mismatch = Indicator(
            f"differs_{indicator.name}",
            f"{is_true(indicator.condition)} <> {documented.condition}",
        )
        extra_exprs.append(
            f"{is_true(' OR '.join(map(says_yes, questions)))} AS {documented.condition}"
        )
        comparison_measures = [indicator.rate, documented.rate, mismatch.count]
        measures += comparison_measures
        rows.append(
            [
                literal(indicator.name),
                *(measure.name for measure in comparison_measures),
            ]
        )
    # Always compare the same two mappings, regardless of which one the lake was built with.
    monthly_df = Survey(spark, data_dir, PROFILE).summary(
        [PERIOD], measures, extra_exprs
    )
    columns = ["indicador", "pct_in_use", "pct_documented", "disagreements"]
    return monthly_df.selectExpr(PERIOD, stack(columns, rows))
