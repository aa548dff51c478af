"""Test rejection, partial quarantine and rollback of corrected files."""

from pathlib import Path

import pytest

from tests.support import read_folder_contents, list_data_files, read_export, to_tuples
from wavemart import cli
from wavemart.health.marts import MONTHLY
from wavemart.health.questionnaire import VARIABLES
from wavemart.plans import loading, reloads, reports
from wavemart.plans.intake import Checks, RefusedFileError, read_delivered_records
from wavemart.plans.lake import Lake
from wavemart.plans.quality import layer_summary
from wavemart.sources.waves import CsvWave

# The files are synthetic, with some deliberately malformed codes. Short lines are padded.
COLUMN_NAMES = [
    "a002",
    "b0011",
    *(name for name in VARIABLES if name not in ("a002", "b0011")),
]
GOOD = ["30,1", "40,2"]
BAD = ["30,1", "x,1.0", "-1,2", " ,1", "50,yes", "60,1", "50,yes"]


@pytest.fixture
def wave(tmp_path):
    def make_wave(file_id, period, lines, columns=COLUMN_NAMES):
        path = tmp_path / f"{file_id}.csv"
        if not path.exists():
            path.write_text("\n".join([",".join(columns), *lines]))
        return CsvWave(period, str(path), file_id)

    return make_wave


def test_rejected_file_changes_nothing_and_does_not_block_other_files(spark, wave, out):
    def load_strict(*waves):
        return loading.run(spark, waves, out, database="refusing", strict=True)

    def count_by_month(table):
        return sorted(
            to_tuples(spark.table(f"refusing.{table}").groupBy("ano_mes").count())
        )

    load_strict(wave(1, "202010", GOOD))
    before = read_folder_contents(out)
    bad_wave = wave(2, "202010", BAD, [*COLUMN_NAMES, "g001"])
    with pytest.raises(
        RefusedFileError, match=r"a002: x \(1 in all\).* b0011: 1.0 \(3 in all\)"
    ):
        load_strict(bad_wave)
    assert read_folder_contents(out) == before
    assert (
        count_by_month("sor_survey") == count_by_month("sot_survey") == [("202010", 2)]
    )

    with pytest.raises(
        RefusedFileError, match=r"(?s)202010.*202012. Its header lacks d0021, e001"
    ):
        load_strict(
            bad_wave,
            wave(3, "202011", ["70,1"]),
            wave(4, "202012", GOOD, COLUMN_NAMES[:-2]),
        )
    assert (
        count_by_month("sor_survey")
        == count_by_month("sot_survey")
        == [("202010", 2), ("202011", 1)]
    )
    export_rows = read_export(Path(Lake(spark, out).export_path(MONTHLY)).parent)
    assert [(row[0], row[2]) for row in export_rows[1:]] == [
        ("202010", "2"),
        ("202011", "1"),
    ]
    assert "g001" not in spark.table("refusing.sor_survey").columns


def test_malformed_records_are_quarantined_unchanged_until_a_load_accepts_them(
    spark, wave, out
):
    lake = Lake(spark, out)
    bad_wave = wave(2, "202010", BAD)
    loading.run(spark, [bad_wave], out, database="aside", quarantine=True)
    quarantined = spark.table("aside.quarantine_survey").orderBy("record_no").collect()
    assert [(row.file_id, row.reason, row.malformed) for row in quarantined] == [
        (2, "Malformed code in a002, b0011", {"a002": "x", "b0011": "1.0"}),
        *[(2, "Malformed code in b0011", {"b0011": "yes"})] * 2,
    ]
    assert bad_wave.path in quarantined[0].file
    assert reloads.get_month_states(lake, ["202010"]) == {"202010": (2, 7, 3, 2, 2)}
    assert ("conformed", "202010", 2, 1) in to_tuples(layer_summary(spark, out))
    delivered_df = read_delivered_records(lake, "202010")
    assert (
        delivered_df.columns == COLUMN_NAMES
        and [",".join(row[:2]) for row in to_tuples(delivered_df)] == BAD
    )

    files_before = list_data_files(out)
    loading.run(spark, [bad_wave], out, database="aside", quarantine=True)
    assert list(loading.load_raw(lake, [bad_wave], checks=Checks.STRICT)) == ["202010"]
    assert list_data_files(out) == files_before

    loading.run(spark, [bad_wave], out, database="aside")
    assert reloads.get_month_states(lake, ["202010"]) == {"202010": (2, 7, 0, 4, 4)}
    assert spark.table("aside.quarantine_survey").count() == 0


def test_correction_is_rolled_back_without_rereading_source_file(
    spark, wave, out, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    lake = Lake(spark, out)
    first_wave = wave(1, "202010", BAD)
    cli.main(["ingest", out, f"202010={first_wave.path}", "--quarantine"])
    with pytest.raises(LookupError, match="No earlier delivery of 202010"):
        reloads.roll_back_months(lake, ["202010"])
    malformed_wave = wave(2, "202010", ["x"])
    with pytest.raises(SystemExit, match="Malformed code in a002"):
        cli.main(["ingest", out, f"202010={malformed_wave.path}", "--strict"])
    cli.main(["run", out, f"202010={malformed_wave.path}", "--quarantine"])
    assert reloads.get_month_states(lake, ["202010"]) == {"202010": (0, 1, 1, 0, 0)}

    Path(first_wave.path).write_text(
        "made-up garbage, to show that the file is not read again"
    )
    cli.main(["rollback", out, "202010"])
    assert reloads.get_month_states(lake, ["202010"]) == {"202010": (0, 7, 3, 2, 2)}
    assert to_tuples(reports.fever_by_period(spark, out)) == [("202010", 2, 2)]
    assert len(read_export(Path(out, "previews", "sot_survey", "mes=202010"))) == 3
    cli.main(["verify", out])
