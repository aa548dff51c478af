"""Build one lake per variable mapping and analyse each using its stored profile."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wavemart.functions.sql import literal
from wavemart.health import indicators as on
from wavemart.health.marts import MONTHLY
from wavemart.health.questionnaire import PERIOD, PROFILES
from wavemart.operators.measures import PEOPLE, Rate, aggregate_measures
from wavemart.operators.union import union_by_name
from wavemart.plans import reports
from wavemart.plans.estimates import compute_weighted_rates
from wavemart.plans.lake import Lake
from wavemart.plans.layers import write_layers
from wavemart.plans.rules import ConformRules
from wavemart.plans.survey import Source, Survey
from wavemart.session import run_concurrently

_MART_INDICATORS = (
    on.HOSPITALISED,
    on.INSURED,
    on.STAYED_HOME,
    on.FAMILY_BENEFIT,
    on.EMERGENCY_AID,
)
_REMOTE_AMONG_WORKERS = Rate(
    "pct_remoto_entre_ocupados",
    on.REMOTE.among(on.WORKED, "remoto_ocupado").count,
    on.WORKED.count,
)


def reports_follow_profile(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build one lake per profile and read its profile-dependent rates by path and by database.

    Each lake is written to a subdirectory of ``out`` named after its profile. Both are built before
    either is read, and the analysis receives only a path or a database name.
    """
    survey = Survey(spark, data_dir)
    root_lake = Lake(spark, out)
    codebook = survey.codebook()

    def build_lake(profile_name: str) -> dict[str, Source]:
        lake = Lake(spark, root_lake.path(profile_name), PROFILES[profile_name])
        write_layers(survey, lake, ConformRules(lake.profile, codebook))
        return {"folder": lake.root, "database": lake.register()}

    lake_sources = run_concurrently(
        spark, (partial(build_lake, name) for name in PROFILES)
    )
    return union_by_name(
        _compute_profile_dependent_rates(spark, source).selectExpr(
            f"{literal(name)} AS profile", f"{literal(access_method)} AS access", "*"
        )
        for name, sources in zip(PROFILES, lake_sources)
        for access_method, source in sources.items()
    )


def _compute_profile_dependent_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly profile-dependent rates, each from the smallest layer that supports it."""
    survey = Survey(spark, source)
    rates = [indicator.rate for indicator in _MART_INDICATORS]
    mart_rates_df = reports.summary(spark, source, MONTHLY, [PERIOD], [PEOPLE, *rates])
    conditional_rates_df = aggregate_measures(
        survey.conformed(), [PERIOD], [_REMOTE_AMONG_WORKERS]
    )
    weighted_rates_df = compute_weighted_rates(survey, [PERIOD], [on.EMERGENCY_AID])
    return mart_rates_df.join(conditional_rates_df, PERIOD).join(
        weighted_rates_df, PERIOD, "left"
    )
