"""Test that the six marts and their exports are published atomically, even if a run fails."""

import re
from pathlib import Path

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    list_data_files,
    run_duckdb_query,
    read_export,
    read_rows,
    make_record,
    stopping,
    to_tuples,
    update,
    write_folder,
    write_rows,
)
from wavemart import cli
from wavemart.definitions import get_job_sql
from wavemart.health.indicators import FEVER
from wavemart.health.marts import MARTS, MONTHLY
from wavemart.operators.measures import PEOPLE, Mart
from wavemart.plans import loading, reports, upkeep
from wavemart.plans.lake import Lake
from wavemart.plans.marts import build_mart
from wavemart.plans.published import Published
from wavemart.plans.releasing import RecordMarts, get_reader_snapshot, compare_releases
from wavemart.plans.survey import Survey
from wavemart.sources import catalog, files, releases
from wavemart.sources.waves import CsvWave

JOBS = ("symptoms", "care", "economy", "behaviour", "regional", "monthly")


@pytest.fixture
def marts(spark, folder_of, out):
    """Publish a one-person release; pending updates add a person of a different age and state."""
    late_update = update(1, 2, day=1, a002="75", uf="12")
    folder = folder_of(
        survey_raw=[make_record(1), make_record(1)], survey_updates=[late_update]
    )
    builder = RecordMarts(Survey(spark, folder), Lake(spark, out))
    builder.draft(corrected=False).publish()
    return builder


def read_published_state(spark, published):
    """Return the marts' distinct (release, people) pairs, checking that export row counts match."""
    snapshot = get_reader_snapshot(spark, published)
    assert len(snapshot) == 6 and all(
        rows == exported for _, _, rows, _, _, exported in snapshot
    )
    return {(release_no, people) for _, release_no, _, people, _, _ in snapshot}


def test_failure_at_any_step_leaves_one_complete_release(spark, marts):
    lake = marts.lake
    published = lake.register_marts()
    for module, step, calls in [
        (releases, "write_folder", 2),
        (releases, "write_export", 1),
        (files, "write_receipt", 1),
        (releases.Releases, "publish", 0),
        (files, "rename", 0),
        (catalog, "_add_to_history", 3),
        (catalog, "_declare_view", 3),
    ]:
        with pytest.raises(Stop), stopping(module, step, calls, for_good=True):
            marts.draft().publish()
            lake.register_marts()
        assert read_published_state(spark, published) == {(1, 1)}
        assert lake.release().number == (2 if module is catalog else 1)
        assert lake.release().faults(spark) == []
    assert read_published_state(spark, lake.register_marts()) == {(2, 2)}


def test_rerun_reuses_completed_marts_and_publishes_once(spark, marts):
    lake = marts.lake
    original_df = marts.lake.mart(MONTHLY)
    with pytest.raises(releases.IncompleteReleaseError, match=MONTHLY.name):
        marts.draft(marts=MARTS[:3]).publish()
    partial_files = list_data_files(lake.root)
    second_release = marts.draft().publish()
    all_files = list_data_files(lake.root)
    assert (
        partial_files < all_files
        and len({path.parent for path in all_files - partial_files}) == 3
    )
    assert (
        marts.draft().publish() == second_release
        and list_data_files(lake.root) == all_files
    )
    assert (
        original_df.first().total_pessoas == 1
        and lake.mart(MONTHLY).first().total_pessoas == 2
    )

    changes_df = compare_releases(spark, lake.releases.get(1), second_release)
    changes_by_mart = {row[0]: row[2:] for row in to_tuples(changes_df)}
    assert changes_by_mart[MONTHLY.name] == (0, 0, 1, 1, 2)
    assert changes_by_mart["spec_indicadores_regionais"] == (1, 0, 0, 1, 2)


def test_previous_releases_are_queryable_and_restorable_unless_corrupt(
    spark, marts, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    lake = marts.lake
    published = lake.register_marts("history")
    second_release = marts.draft().publish()
    lake.register_marts("history")
    files_before = list_data_files(lake.root)
    cli.main(["releases", lake.root, "--restore", "1", "--database", "history"])
    assert (
        read_published_state(spark, published) == {(3, 1)}
        and list_data_files(lake.root) == files_before
    )
    history_df = spark.sql(
        f"SELECT release_no, total_pessoas FROM history.releases_of_{MONTHLY.name}"
    )
    assert sorted(to_tuples(history_df)) == [(1, 1), (2, 2), (3, 1)]
    plan = (
        published.mart(spark, MONTHLY)._jdf.queryExecution().executedPlan().toString()
    )
    assert (
        re.search(r"PartitionFilters: .*release_no#\d+ = 3", plan)
        and "Subquery" not in plan
    )
    assert to_tuples(reports.fever_by_period(spark, lake.root)) == [("202011", 1, 0)]
    (unused_folder,) = upkeep.unused_folders(spark, lake.root, keep=0)
    assert second_release.table_path(MONTHLY.name).startswith(unused_folder)
    assert upkeep.unused_folders(spark, lake.root, keep=1) == []

    Path(second_release.export_path(MONTHLY.name)).write_text("cut short on purpose")
    with pytest.raises(releases.IncompleteReleaseError, match="has 20 bytes, not"):
        lake.releases.restore(2)
    assert lake.release().number == 3


def test_plain_tables_all_switch_to_new_release_or_all_roll_back(spark, marts):
    def get_people_counts():
        return {
            published.mart(spark, mart).agg({PEOPLE.name: "sum"}).first()[0]
            for mart in MARTS
        }

    published = marts.lake.register_marts(plain_tables=True)
    marts.draft().publish()
    with pytest.raises(Stop), stopping(catalog, "_set_location", 3):
        marts.lake.register_marts()
    assert get_people_counts() == {1}
    marts.lake.register_marts()
    assert (
        get_people_counts() == {2}
        and len(catalog.list_tables(spark, published.database)) == 6
    )


def test_custom_mart_is_added_to_release_and_supports_new_columns(spark, marts):
    lake, folder = marts.lake, marts.survey.data_dir
    for measures, expected_row in [
        ([PEOPLE], ("202011", 2)),
        ([PEOPLE, FEVER.count], ("202011", 2, 0)),
    ]:
        custom_mart = Mart("fever", ["ano_mes"], measures)
        build_mart(spark, folder, custom_mart, lake.root)
        assert to_tuples(lake.register_marts().mart(spark, custom_mart)) == [
            expected_row
        ]
    assert len(lake.release().tables) == 7 and lake.mart(MONTHLY).count() == 1


def test_lake_and_database_stay_consistent_after_failed_run_and_corrections(
    spark, tmp_path, out, monkeypatch
):
    def load_wave(file_id, *ages):
        (tmp_path / "wave.csv").write_text("\n".join(["A002", *ages]))
        loading.run(
            spark,
            [CsvWave("202011", f"{tmp_path}/wave.csv", file_id)],
            out,
            None,
            "both",
        )

    def get_people_counts():
        sources = (out, Published("both"))
        return [
            reports.loaded_periods(spark, source).first().total_pessoas
            for source in sources
        ]

    load_wave(1, "30")
    assert spark.table("both.sot_survey").first().idade == 30
    with pytest.raises(Stop), stopping(releases, "write_export", 3):
        load_wave(2, "40", "50")
    assert (
        get_people_counts() == [1, 1]
        and len(spark.table("both.sot_survey").collect()) == 2
    )

    monkeypatch.setattr(cli, "build_session", lambda: spark)
    write_rows(
        Path(out, "survey_updates.parquet"), "survey_updates", [update(1, 1, day=1)]
    )
    cli.main(["correct", out, "--database", "both"])
    assert get_people_counts() == [3, 3]


def test_corrected_marts_match_marts_built_from_merged_records(
    spark, messy, tmp_path, out
):
    merged_rows = run_duckdb_query(
        messy, get_job_sql("merge_survey_updates")
    ).to_pylist()
    codebook_rows = read_rows(messy, "codebook")
    folder = write_folder(
        tmp_path / "merged", survey_raw=merged_rows, codebook=codebook_rows
    )
    release = RecordMarts(Survey(spark, messy), Lake(spark, out)).draft().publish()
    for job, mart in zip(JOBS, MARTS):
        expected = run_duckdb_query(folder, get_job_sql(f"mart_{job}"))
        assert_same_rows(release.read(spark, mart.name), expected)
        header, *rows = read_export(Path(release.export_path(mart.name)).parent)
        assert header == expected.column_names
        assert len(rows) == release.table(mart.name).rows == expected.num_rows


def test_publish_rebases_on_concurrent_release_after_number_conflict(
    spark, out, monkeypatch
):
    store = releases.Releases(spark, out)
    draft, concurrent_draft = (store.draft({name: None}) for name in ("mine", "theirs"))
    draft.write("mine", spark.range(1), ["id"])
    concurrent_draft.write("theirs", spark.range(2), ["id"])
    original_write_json = files.write_json

    def write_after_concurrent_publish(*args):
        monkeypatch.undo()
        concurrent_draft.publish()
        original_write_json(*args)

    monkeypatch.setattr(files, "write_json", write_after_concurrent_publish)
    release = draft.publish()
    assert release == store.in_force() and list(store.get(1).tables) == ["theirs"]
    assert {name: table.rows for name, table in release.tables.items()} == {
        "mine": 1,
        "theirs": 2,
    }
