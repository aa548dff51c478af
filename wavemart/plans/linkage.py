"""Assign one ID per person across months, despite roster renumbering and missing birth dates.

Two records with the same household and sex match if they share a known birth date, or if they
share a roster number (``seat``, their number in the household) and one has no birth date.

To avoid pairwise comparison, each record maps to one graph node: its birth date key if known,
otherwise its roster key. A roster key with an undated record links all birth dates seen with it.
Only birth dates seen with several such keys create transitive links and need the graph search.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavemart.functions.sql import composite_key, literal
from wavemart.health.questionnaire import (
    BIRTH_DATE,
    HOUSEHOLD_KEY,
    PERIOD,
    RECORD_KEY,
    UNKNOWN_BIRTH_YEAR,
)
from wavemart.operators.bounded import MAX_BROADCAST_BYTES
from wavemart.operators.components import connected_components
from wavemart.operators.joins import join_lookup, salted_join
from wavemart.plans.survey import Survey
from wavemart.sources.scratch import materialise

_ROSTER_KEY = composite_key(*HOUSEHOLD_KEY, "a003", "a001")
_BIRTH_DATE_KEY = (
    f"CASE WHEN {BIRTH_DATE[-1]} <> {literal(UNKNOWN_BIRTH_YEAR)} "
    f"THEN {composite_key(*HOUSEHOLD_KEY, 'a003', *BIRTH_DATE)} END"
)


def link_panel_persons(
    spark: SparkSession,
    data_dir: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each record with its person's ID (lowest record key), record count and month count."""
    keyed_df = Survey(spark, data_dir).raw.selectExpr(
        RECORD_KEY, PERIOD, f"{_ROSTER_KEY} AS seat", f"{_BIRTH_DATE_KEY} AS birth"
    )
    records_df = keyed_df.selectExpr(
        RECORD_KEY, PERIOD, f"coalesce(birth, seat, concat('#', {RECORD_KEY})) AS node"
    ).distinct()
    linked_df = join_lookup(
        records_df, _resolve_linked_nodes(keyed_df), "node", max_broadcast_bytes
    )
    members_df = materialise(
        linked_df.selectExpr(RECORD_KEY, PERIOD, "coalesce(person, node) AS person"),
        "members",
    )
    persons_df = members_df.groupBy("person").agg(
        F.expr(f"min({RECORD_KEY}) AS person_id"),
        F.expr("count(*) AS records"),
        F.expr(f"CAST(size(collect_set({PERIOD})) AS BIGINT) AS months"),
    )
    return salted_join(members_df.drop(PERIOD), persons_df, "person").drop("person")


def _resolve_linked_nodes(keyed_df: DataFrame) -> DataFrame:
    """Map each linked ``node`` to the canonical roster key that identifies its ``person``.

    Nodes are deduplicated before joining, so a join key has at most one row per birth date or
    roster number in a household, regardless of how many records share them.
    """
    undated_roster_df = (
        keyed_df.filter("birth IS NULL AND seat IS NOT NULL").select("seat").distinct()
    )
    dated_roster_df = (
        keyed_df.filter("birth IS NOT NULL").select("birth", "seat").distinct()
    )
    links_df = materialise(
        dated_roster_df.join(undated_roster_df, "seat", "left_semi"), "ties"
    )
    min_roster_df = links_df.groupBy("birth").agg(F.expr("min(seat) AS home"))
    edges_df = links_df.join(min_roster_df, "birth").selectExpr(
        "home AS a", "seat AS b"
    )
    components_df = connected_components(edges_df)
    birth_nodes_df = min_roster_df.join(
        components_df, F.expr("home = node"), "left"
    ).selectExpr("birth AS node", "coalesce(component, home) AS person")
    return birth_nodes_df.unionByName(
        components_df.withColumnRenamed("component", "person")
    )
