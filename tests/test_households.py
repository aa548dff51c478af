"""Check person and household linkage, distinct counts and sampling against Python references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import as_code, read_rows, make_record, to_tuples, write_folder
from wavemart.health.questionnaire import PERSON_KEY
from wavemart.operators.bounded import create_local_table
from wavemart.operators.components import connected_components
from wavemart.operators.joins import salted_join
from wavemart.plans import households, linkage
from wavemart.plans.survey import Survey


def find_connected_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def are_linked(a, b):
    def columns_match(*columns):
        return all(
            a[column] is not None and a[column] == b[column] for column in columns
        )

    def has_birth_date(row):
        return (
            None not in (row["a001b1"], row["a001b2"], row["a001b3"])
            and row["a001b3"] != "9999"
        )

    both_have_birth_date = has_birth_date(a) and has_birth_date(b)
    same_person = (
        columns_match("a001b1", "a001b2", "a001b3")
        if both_have_birth_date
        else columns_match("a001")
    )
    return columns_match("upa", "v1008", "a003") and same_person


@pytest.mark.parametrize("limits", [{}, {"max_broadcast_bytes": 0}])
def test_linkage_matches_pairwise_comparison(spark, messy, limits):
    rows = {row["record_no"]: row for row in read_rows(messy, "survey_raw")}
    links = [(a, b) for a, b in combinations(rows, 2) if are_linked(rows[a], rows[b])]
    expected = [
        (
            record_no,
            min(component),
            len(component),
            len({rows[member]["ano_mes"] for member in component}),
        )
        for component in find_connected_components(rows, links)
        for record_no in component
    ]
    result_df = linkage.link_panel_persons(spark, messy, **limits)
    assert sorted(to_tuples(result_df)) == sorted(expected)


def test_long_chain_of_transitive_links_resolves_to_one_person(spark, folder_of):
    shared_fields = {"upa": "1", "v1008": "1", "a001b1": "01", "a001b2": "01"}
    link_keys = [
        (member_no, year)
        for member_no in range(300)
        for year in (1000 + member_no, 1001 + member_no, 9999)
    ]
    rows = [
        make_record(record_no, a001=str(member_no), a001b3=str(year), **shared_fields)
        for record_no, (member_no, year) in enumerate(link_keys, start=5)
    ]
    result_df = linkage.link_panel_persons(spark, folder_of(survey_raw=rows)).drop(
        "record_no"
    )
    assert Counter(to_tuples(result_df)) == {(5, 900, 1): 900}


def test_connected_components_handles_chains_stars_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(600)] + [(1_000, n) for n in range(1_001, 1_400)]
    edges += [
        (rng.randrange(2_000, 2_500), rng.randrange(2_000, 2_500)) for _ in range(250)
    ]
    edges += [(5, 5), (3, 2)]
    actual = defaultdict(set)
    for row in connected_components(
        create_local_table(spark, edges, "a bigint, b bigint")
    ).collect():
        actual[row.component].add(row.node)
    non_loop_edges = [(a, b) for a, b in edges if a != b]
    assert set(map(frozenset, actual.values())) == find_connected_components(
        {n for e in non_loop_edges for n in e}, non_loop_edges
    )


def test_salted_join_matches_regular_join_and_distributes_hot_key(spark):
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(9_000).selectExpr("id", skewed_key_expr)
    lookup_df = (
        spark.range(0, 9_000)
        .filter("id % 2 = 1")
        .selectExpr("id AS key", "-id AS value")
    )
    for how in ("inner", "left"):
        salted_df = salted_join(skewed_df, lookup_df, "key", how)
        assert Counter(to_tuples(salted_df)) == Counter(
            to_tuples(skewed_df.join(lookup_df, "key", how))
        )
    shuffled_df = salted_join(skewed_df, lookup_df.hint("shuffle_hash"), "key")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        key_partitions = shuffled_df.selectExpr(
            "key", "spark_partition_id() AS task"
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert (
        max(Counter(row.task for row in key_partitions if row.key == 1).values())
        < 3_000 / 4
    )


@pytest.mark.parametrize("data", ["messy", "sample"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    folder = request.getfixturevalue(data)
    keys_by_group = defaultdict(list)
    for row in read_rows(folder, "survey_raw"):
        person_key = (row["upa"], row["v1008"], row["a001"])
        if None not in person_key:
            keys_by_group[False, as_code(row["uf"])].append(person_key)
            keys_by_group[True, None].append(person_key)
    actual = households.approx_distinct_respondents(spark, folder).collect()
    assert len(actual) == len(keys_by_group)
    for row in actual:
        person_keys = keys_by_group[row.is_total, row.uf]
        assert row.row_count == len(person_keys)
        assert row.persons == pytest.approx(len(set(person_keys)), rel=0.05, abs=2)
        assert row.households == pytest.approx(
            len({key[:2] for key in person_keys}), rel=0.05, abs=2
        )


def test_approx_distinct_counts_ignore_row_order_and_duplicates(
    spark, tables, tmp_path
):
    source = tables / "sf0.1"
    keys = pq.read_table(source / "survey_raw.parquet", columns=["uf", *PERSON_KEY])
    (tmp_path / "survey_raw.parquet").mkdir()
    for part in range(3):
        shuffled = keys.take(np.random.default_rng(part).permutation(len(keys)))
        pq.write_table(shuffled, tmp_path / "survey_raw.parquet" / f"{part}.parquet")
    expected_df, actual_df = (
        households.approx_distinct_respondents(spark, str(folder)).drop("row_count")
        for folder in (source, tmp_path)
    )
    assert set(to_tuples(expected_df)) == set(to_tuples(actual_df))


def test_samples_ten_percent_of_whole_households_and_is_stable_when_month_is_added(
    spark, sample, out, tmp_path
):
    raw_rows = read_rows(sample, "survey_raw")
    rows = [row for row in raw_rows if None not in (row["upa"], row["v1008"])]
    all_households = {(row["upa"], row["v1008"]) for row in rows}
    actual = to_tuples(households.household_sample(spark, sample, out))
    sampled_households = {row[:2] for row in actual}
    assert (
        abs(len(sampled_households) - len(all_households) / 10)
        <= 1.2 * len(all_households) ** 0.5 + 1
    )

    sampled_rows = [
        row for row in rows if (row["upa"], row["v1008"]) in sampled_households
    ]
    monthly_counts = Counter(
        (row["upa"], row["v1008"], row["ano_mes"]) for row in sampled_rows
    )
    assert sorted(actual) == sorted(
        (*key, count) for key, count in monthly_counts.items()
    )
    stored = Survey(spark, out).raw.toArrow().to_pylist()
    assert sorted(stored, key=str) == sorted(sampled_rows, key=str)

    earlier_rows = [row for row in reversed(rows) if row["ano_mes"] != "202011"]
    folder = write_folder(tmp_path / "earlier", survey_raw=earlier_rows)
    earlier_sample_df = households.household_sample(spark, folder)
    assert sorted(to_tuples(earlier_sample_df)) == sorted(
        row for row in actual if row[2] != "202011"
    )
