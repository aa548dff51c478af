"""Schema evolution: add data dictionary questions to the conformed layer and backfill them."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavemart.functions.sql import identifier, literal, stack
from wavemart.health.indicators import HOSPITALISED
from wavemart.health.questionnaire import NOT_APPLICABLE, PERIOD
from wavemart.operators.bounded import collect_bounded, create_local_table
from wavemart.operators.codebook import override_labels
from wavemart.operators.conform import Extra
from wavemart.operators.measures import Total, aggregate_measures
from wavemart.plans import loading
from wavemart.plans.lake import Lake
from wavemart.plans.rules import ConformRules
from wavemart.plans.survey import Survey

logger = logging.getLogger(__name__)

# Each question becomes a column, so a data dictionary is expected to be small.
MAX_QUESTIONS = 10_000

_ANSWERS_SCHEMA = f"{PERIOD} string, variable string, code int, label string, qtd bigint, qtd_internados bigint"


def backfill_dictionary_variables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write the raw and conformed layers, backfill the dictionary's questions and count answers.

    Reads the registered conformed table and returns the stored label, row count and hospitalised
    count for each month, added question and code.
    """
    survey = Survey(spark, data_dir)
    lake = Lake(spark, out)
    existing_extras = lake.stored_rules.profile().extras
    initial_lake = Lake(spark, lake.root, survey.profile.extended(existing_extras))
    initial_lake.store_raw(survey)
    loading.conform_months(initial_lake, survey.codebook())
    initial_lake.register_layers(database)

    extras = add_questions(
        lake, survey.table("questions"), survey.table("question_codes")
    )
    return count_answers_by_month(
        Survey(spark, lake.register_layers(database)).conformed(), extras
    )


def add_questions(lake: Lake, questions: DataFrame, codes: DataFrame) -> list[Extra]:
    """Add each ``variable`` of ``questions`` to a lake's profile and to all its conformed months.

    Variables listed in ``codes`` (variable, code, label) also get a label column. The months are
    backfilled from the stored raw layer and published together; later loads get the columns too.
    The operation is idempotent. Returns the dictionary's questions now present in the layer.
    """
    rules = lake.rules()
    extras = _select_valid_extras(
        lake, _collect_variable_names(questions), set(_collect_variable_names(codes))
    )
    codebook = override_labels(rules.codebook, codes, [extra.name for extra in extras])
    loading.conform_with_rules(
        lake, ConformRules(rules.profile.extended(extras), codebook)
    )
    return extras


def count_answers_by_month(conformed: DataFrame, extras: Sequence[Extra]) -> DataFrame:
    """Count total and hospitalised rows by month, extra question and code."""
    if not extras:
        return create_local_table(conformed.sparkSession, [], _ANSWERS_SCHEMA)
    stack_rows = []
    for extra in extras:
        label = identifier(extra.labels[0].name) if extra.labels else "STRING(NULL)"
        stack_rows.append([literal(extra.name), identifier(extra.name), label])
    keys = ["variable", "code", "label"]
    unpivoted = conformed.selectExpr(PERIOD, "foi_internado", stack(keys, stack_rows))
    return aggregate_measures(
        unpivoted, [PERIOD, *keys], [Total("qtd", "count(*)"), HOSPITALISED.count]
    )


def _collect_variable_names(table: DataFrame) -> list[str]:
    variables = table.filter("variable IS NOT NULL").select("variable").distinct()
    return sorted(
        row.variable for row in collect_bounded(variables, MAX_QUESTIONS, "questions")
    )


def _select_valid_extras(
    lake: Lake, variables: Sequence[str], labelled_variables: set[str]
) -> list[Extra]:
    """Return the variables that can be added, and log those that are skipped."""
    profile = lake.profile
    raw_columns = set(lake.questions())
    variable_by_column = dict.fromkeys(profile.schema.names)
    variable_by_column |= {
        field.name: extra.name for extra in profile.extras for field in extra.fields
    }
    extras = []
    for name in variables:
        extra = Extra(name, NOT_APPLICABLE if name in labelled_variables else None)
        if name not in raw_columns:
            logger.warning("Skipped %s: the raw layer has no such question", name)
        elif name in profile.variables:
            logger.info(
                "Skipped %s: it is conformed as %s", name, profile.variables[name]
            )
        elif any(
            variable_by_column.get(field.name, name) != name for field in extra.fields
        ):
            logger.warning(
                "Skipped %s: the conformed layer has another column of that name", name
            )
        else:
            variable_by_column |= {field.name: name for field in extra.fields}
            extras.append(extra)
    return extras
