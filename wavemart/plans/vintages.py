"""Record version history (SCD Type 2) and point-in-time monthly indicators."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.codes import is_true
from wavemart.functions.rates import percentage
from wavemart.functions.sql import literal, over_clause, stack
from wavemart.health.indicators import SYMPTOMATIC
from wavemart.health.questionnaire import MAX_MONTHS, PERIOD, RECORD_KEY, VARIABLES
from wavemart.health.tables import IS_DELETE, UPDATE_ORDER
from wavemart.operators.bounded import collect_bounded
from wavemart.operators.conform import cast_variables
from wavemart.operators.union import union_by_name
from wavemart.plans.lake import Lake
from wavemart.plans.survey import Survey
from wavemart.sources.layers import read_layer, stored_partitions, write_table

# The UTC date, regardless of the session time zone.
_VINTAGE_DATE_EXPR = (
    "date_from_unix_date(CAST(floor(unix_seconds(received_at) / 86400) AS INT))"
)


def indicator_vintages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the record version history and return monthly indicators as of each update date.

    Each version contributes +1 to its month on ``valid_from`` and -1 on ``valid_until``. Counts are
    running sums of these deltas, which avoids duplicating every record for each date.
    """
    survey = Survey(spark, data_dir)
    path = Lake(spark, out).path("record_versions")
    updates_df = survey.updates().selectExpr("*", f"{_VINTAGE_DATE_EXPR} AS vintage")
    history_df = record_versions(survey.raw, updates_df, survey.profile.raw_columns)
    write_table(history_df, path, PERIOD)

    stored_df = read_layer(spark, path, history_df.schema, PERIOD)
    typed_df = cast_variables(
        stored_df, survey.profile, ["deleted", "valid_from", "valid_until"]
    )
    deltas_expr = stack(
        ["vintage", "sign"], [("valid_from", "1"), ("valid_until", "-1")]
    )
    deltas_df = typed_df.filter(f"{survey.profile.valid} AND NOT deleted").selectExpr(
        PERIOD, f"{is_true(SYMPTOMATIC.condition)} AS ill", deltas_expr
    )
    updated_months = collect_bounded(
        updates_df.select(PERIOD).distinct(), MAX_MONTHS, "months"
    )
    months = {
        *stored_partitions(spark, path, PERIOD),
        *(row[PERIOD] for row in updated_months),
    }
    months_sql = ", ".join(map(literal, sorted(months)))
    date_spine_df = (
        updates_df.select("vintage")
        .distinct()
        .selectExpr(
            "vintage",
            f"explode(CAST(array({months_sql}) AS ARRAY<STRING>)) AS {PERIOD}",
            "0 AS sign",
        )
    )
    daily_df = (
        union_by_name(
            [deltas_df.filter("sign = 1 OR vintage IS NOT NULL"), date_spine_df]
        )
        .groupBy(PERIOD, "vintage")
        .agg(F.expr("sum(sign) AS people"), F.expr("sum(IF(ill, sign, 0)) AS ill"))
    )
    window = over_clause([PERIOD], ["vintage NULLS FIRST"])
    count_col = SYMPTOMATIC.count.name
    totals_df = daily_df.selectExpr(
        "vintage",
        PERIOD,
        f"sum(people) {window} AS total_pessoas",
        f"sum(ill) {window} AS {count_col}",
    )
    rate_expr = f"{percentage(count_col, 'total_pessoas')} AS {SYMPTOMATIC.rate.name}"
    return totals_df.filter("vintage IS NOT NULL").selectExpr("*", rate_expr)


def record_versions(
    raw: DataFrame, updates: DataFrame, questions: Iterable[str] = VARIABLES
) -> DataFrame:
    """Return each record's end-of-day versions with their ``valid_from`` and ``valid_until`` dates.

    The raw version has a null ``valid_from`` and the current version a null ``valid_until``. An
    update that arrives after a newer revision is ignored. Updates are deduplicated to one per
    record per day before the history is sorted.
    """
    columns = [PERIOD, *questions]
    originals_df = raw.selectExpr(RECORD_KEY, *columns, "FALSE AS deleted")
    changes_df = updates.selectExpr(
        RECORD_KEY, *columns, f"{IS_DELETE} AS deleted", "vintage", *UPDATE_ORDER
    )
    candidates_df = union_by_name([originals_df, changes_df])
    # Nulls sort first, so any update takes precedence over the raw version.
    latest_expr = (
        f"max(struct({', '.join([*UPDATE_ORDER, 'deleted', *columns])})) AS version"
    )
    daily_df = candidates_df.groupBy(RECORD_KEY, "vintage").agg(F.expr(latest_expr))
    revision = f"struct({', '.join(f'version.{name}' for name in UPDATE_ORDER)})"
    window = over_clause([RECORD_KEY], ["vintage NULLS FIRST"])
    flagged_df = daily_df.selectExpr(
        "*", f"{revision} = max({revision}) {window} AS leads"
    )
    return flagged_df.filter("leads").selectExpr(
        RECORD_KEY,
        "version.*",
        "vintage AS valid_from",
        f"lead(vintage) {window} AS valid_until",
    )
