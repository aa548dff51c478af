"""Test screening of well-formed but implausible files, using deliberately corrupted synthetic data."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.support import as_code, read_folder_contents, make_delivery_tables, to_tuples
from wavemart import cli
from wavemart.operators.bounded import create_local_table
from wavemart.operators.drift import compute_answer_drift, count_codes
from wavemart.plans import loading, screening
from wavemart.plans.lake import Lake
from wavemart.plans.plausibility import Tolerance
from wavemart.sources.waves import CsvWave

HEADER = "UF,V1013,A002,A003,B0011"


def interviews(seed, month=10, count=400):
    rng = random.Random(seed)
    return [
        f"{rng.choice([29, 35, 43])},{month},{rng.randrange(90)},{rng.choice([1, 2])},"
        f"{1 if rng.random() < 0.1 else 2}"
        for _ in range(count)
    ]


@pytest.fixture
def wave(tmp_path):
    def make_wave(file_id, period, lines, header=HEADER):
        path = tmp_path / f"{file_id}.csv"
        path.write_text("\n".join([header, *lines]))
        return CsvWave(period, str(path), file_id)

    return make_wave


def test_drift_matches_reference_calculation(spark):
    rng = random.Random(1)
    raw_values = ["1", " 1", "02", "3", "x", "", None]
    samples = [
        rng.choices(raw_values, k=700),
        rng.choices([*raw_values, *["9"] * 4], k=300),
    ]
    code_counts = (
        count_codes(create_local_table(spark, zip(sample), "a string"), ["a", "absent"])
        for sample in samples
    )
    drift_by_variable = {
        row.variable: row for row in compute_answer_drift(*code_counts).collect()
    }

    old, new = (Counter(map(as_code, sample)) for sample in samples)
    changes = {
        code: abs(Fraction(old[code], 700) - Fraction(new[code], 300))
        for code in old | new
    }
    pooled = {code: (old[code] + new[code]) / 1000 for code in changes}
    std_errors = {
        code: math.sqrt(p * (1 - p) * (1 / 700 + 1 / 300)) for code, p in pooled.items()
    }
    excess = sum(
        max(0, change - 3 * std_errors[code]) for code, change in changes.items()
    )
    assert drift_by_variable["a"][1:] == pytest.approx(
        (700, 300, 50 * sum(changes.values()), 50 * excess, 9, 0, round(new[9] / 3, 2))
    )
    assert drift_by_variable["absent"][1:] == (700, 300, 0, 0, None, 100, 100)


def test_rejects_each_kind_of_corrupt_file_and_accepts_new_sample(spark, folder_of):
    lines = interviews(1)
    folder = folder_of(
        **make_delivery_tables(
            ("202010", HEADER, *lines),
            ("202010", HEADER, *lines[:299]),
            ("202010", HEADER, *lines * 2),
            ("202010", HEADER),
            ("202010", "UF,V1013,A002,B0011,A003", *lines),
            ("202010", HEADER.replace("UF", "STATE"), *lines),
            ("202010", HEADER, *interviews(2, month=11)),
            ("202010", HEADER, *interviews(3, count=300)),
            ("202011", HEADER, *interviews(4, month=11, count=30)),
            ("202011", HEADER, *interviews(4, month=11, count=320)),
        )
    )
    results = screening.screen_deliveries(spark, folder).collect()
    assert [(row.loaded, row.file_in_force, row.raw_rows) for row in results] == [
        (True, 1, 400),
        *[(False, 1, 400)] * 6,
        (True, 8, 300),
        (False, None, 0),
        (True, 10, 320),
    ]
    expected_reasons = [
        "It has 299 rows where 202010 has 400",
        "It has 800 rows",
        "It has 0 rows",
        "of b0011 differs from 202010: code 1 went from",
        "100% of uf differs from 202010: no code went from 0.0% to 100.0%",
        "100% of v1013 differs",
        "It has 30 rows where 202010 has 300",
    ]
    for row, reason in zip(
        (row for row in results if not row.loaded), expected_reasons, strict=True
    ):
        assert reason in row.refusal

    # With 90 distinct ages, two samples differ far beyond the tolerance from sampling noise alone.
    drift_df = screening.delivery_drift(spark, folder)
    age_drift = drift_df.filter("file_id = 8 AND variable = 'a002'").first()
    assert age_drift.moved > 2 * Tolerance.answers and age_drift.unexplained < 1


def test_rejected_file_leaves_lake_unchanged_until_tolerance_is_raised(
    spark, wave, out, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    full_wave = wave(1, "202010", interviews(1))
    truncated_wave = wave(2, "202010", interviews(1)[:200])
    cli.main(["run", out, f"202010={full_wave.path}", "--screen"])
    before = read_folder_contents(out)
    with pytest.raises(SystemExit, match="It has 200 rows where 202010 has 400"):
        cli.main(["run", out, f"202010={truncated_wave.path}", "--screen"])
    assert read_folder_contents(out) == before
    cli.main(["ingest", out, f"202010={truncated_wave.path}", "--max-row-change", "50"])
    assert Lake(spark, out).raw().count() == 200


def test_each_month_in_a_load_is_compared_with_last_accepted_month(spark, wave, out):
    lake = Lake(spark, out)
    sizes = {"202011": 380, "202010": 40, "202009": 400}
    waves = [
        wave(size, period, interviews(size, count=size))
        for period, size in sizes.items()
    ]
    assert list(loading.load_raw(lake, waves, tolerance=Tolerance())) == ["202010"]
    assert dict(to_tuples(lake.raw().groupBy("ano_mes").count())) == {
        "202009": 400,
        "202011": 380,
    }


@pytest.mark.parametrize("limits", [(-1, 10), (25, math.nan)])
def test_tolerance_must_be_valid_percentage(limits):
    with pytest.raises(ValueError):
        Tolerance(*limits)
