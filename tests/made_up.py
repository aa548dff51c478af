"""Synthetic survey data for tests. All people are fictional; some fields are corrupted on purpose."""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from tests.support import DEFAULT_ROWS
from wavemart.health.questionnaire import (
    ALL_SYMPTOMS,
    ANSWER_VARIABLES,
    CARE_PLACES,
    CHRONIC_DISEASES,
    PERSON_KEY,
    QUESTIONS,
    TEST_RESULTS,
    TESTED,
    VARIABLES,
)

MONTHS = ("202006", "202007", "202009", "202010", "202011")
MALFORMED_MONTHS = ("", "0202011", "2020/11 %2F*", "março")
DIRTY_VALUES = (
    None,
    "",
    " ",
    "x",
    "1.0",
    "1,0",
    "１",
    "\t1",
    " 1",
    "01 ",
    "+1",
    "-1",
    "7",
    "99999999999",
)
_EXTRA_ANSWER_COLUMNS = (
    *("b007", "f001", "c013", "e0021", "e0022", "e0023", "e0024"),
    *(TESTED, *TEST_RESULTS, *CARE_PLACES),
)
# Variables with and without labels, one already conformed, and three that are not survey questions.
DICTIONARY_VARIABLES = (
    "b0015",
    "b009b",
    "c008",
    "upa",
    "b0011",
    "z999",
    "ano_mes",
    "B0017",
)


def generate_dirty_tables(seed=1):
    rng = random.Random(seed)
    raw_rows = _generate_raw_rows(rng)
    file_rows, line_rows = _generate_deliveries(rng)
    zero_population_row = {"uf": 12, "sexo": 1, "faixa_etaria": "70+", "habitantes": 0}
    return {
        "survey_raw": raw_rows,
        "survey_updates": _generate_updates(rng, raw_rows),
        "wave_files": file_rows,
        "wave_lines": line_rows,
        "codebook": DEFAULT_ROWS["codebook"]
        + [{"variable": "a005", "code": 7_000, "label": "d'Água \\ ${env:HOME}"}],
        "questions": [
            {"variable": name, "topic": "any", "label": "?"}
            for name in DICTIONARY_VARIABLES
        ],
        "question_codes": [
            {"variable": variable, "code": code, "label": f"{variable} é {code}"}
            for variable in ("b0015", "b009b", "b0011", "b0016", "z999")
            for code in (1, 2, 700)
        ],
        "population": [
            (
                zero_population_row
                if row | {"habitantes": 0} == zero_population_row
                else row
            )
            for row in DEFAULT_ROWS["population"]
        ],
    }


def generate_interview(rng):
    sampling_unit = rng.randrange(45)
    fields = {
        "uf": rng.choice(["35", "35", "35", "12", "29", "43", "52", "99"]),
        "estrato": str(sampling_unit // 4),
        "upa": f"{sampling_unit:03}",
        "v1008": f"{rng.randint(1, 4):02}",
        "a001": f"{rng.randint(1, 4):02}",
        "v1012": rng.choice("12345"),
        "v1013": rng.choice(["09", "10", "11"]),
        "v1022": rng.choice("12"),
        "v1032": f"{rng.uniform(0.5, 900):.8f}",
        "a001b1": rng.choice(["01", "02"]),
        "a001b2": "03",
        "a001b3": rng.choice(["1980", "1990", "2000", "9999"]),
        "a002": f"{rng.choice([rng.randrange(90), 17, 18, 69, 70, 999]):03}",
        "a003": rng.choice("12"),
        "a004": rng.choice("123459"),
        "a005": rng.choice([*"12345678", "7000"]),
        "c008": rng.choice(["020", "040", "000"]),
        "c009": rng.choice(["000", "020", "044", "999"]),
        "c01012": f"{rng.choice([0, 1045, 1045, 1050, rng.randrange(90_000)]):08}",
        "c007c": rng.choice([None, "12", 'said "maybe", then left', "ção " * 40]),
    }
    fields |= {
        name: rng.choice("1222222") for name in (*ALL_SYMPTOMS, *CHRONIC_DISEASES)
    }
    other_columns = (
        name
        for name in (*ANSWER_VARIABLES, *_EXTRA_ANSWER_COLUMNS)
        if name not in ALL_SYMPTOMS
    )
    fields |= {name: rng.choice("11239") for name in other_columns}
    return {
        k: rng.choice(DIRTY_VALUES) if rng.random() < 0.04 else v
        for k, v in fields.items()
    }


def format_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _generate_raw_rows(rng):
    rows = [
        {
            "record_no": 3 * i - 100,
            "ano_mes": rng.choice(MONTHS),
            **generate_interview(rng),
        }
        for i in range(1_500)
    ]
    rows[0]["a002"] = "2147483647"
    rows[1]["b0011"] = "1\n"
    rows += [
        row | {"record_no": 2**40 + i, "upa": "001", "v1008": "01", "a001": "01"}
        for i, row in enumerate(rows[:200])
    ]
    rows.append({"record_no": 2**41, "ano_mes": "202012", "a002": "unknown"})
    rows += [
        row
        | {
            "record_no": 2**42 + i,
            "ano_mes": MALFORMED_MONTHS[i % len(MALFORMED_MONTHS)],
        }
        for i, row in enumerate(rows[:40])
    ]
    rows += rng.sample(rows, 60) + [rows[5]] * 300
    rng.shuffle(rows)
    return rows


def _generate_updates(rng, raw_rows):
    base_time = datetime(2020, 10, 1, tzinfo=UTC)
    target_keys = [row["record_no"] for row in raw_rows[:120]] + list(
        range(2**33, 2**33 + 20)
    )
    target_keys += [target_keys[0]] * 60
    rows = []
    for update_id in rng.sample(range(10_000), 400):
        fields = generate_interview(rng)
        operation = rng.choice(["upsert", "upsert", "upsert", "amend", "delete"])
        revised_at = base_time + timedelta(
            hours=rng.choice([0, 1, 23]), days=rng.randrange(12)
        )
        delay = timedelta(hours=rng.choice([0, 24, 300]), microseconds=rng.randrange(2))
        payload_columns = (
            PERSON_KEY if operation == "delete" else (*PERSON_KEY, *VARIABLES)
        )
        rows.append(
            {
                "update_id": update_id,
                "record_no": rng.choice(target_keys),
                "op": operation,
                "revised_at": revised_at,
                "received_at": revised_at + delay,
                "ano_mes": rng.choice([*MONTHS, "202101", ""]),
                **{name: fields[name] for name in payload_columns},
            }
        )
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _generate_deliveries(rng):
    base_columns = [
        name for name in QUESTIONS if name not in ("a006a", "a006b", "a007a")
    ]
    shuffled_columns = rng.sample(base_columns, len(base_columns))
    october_rows = [generate_interview(rng) for _ in range(80)]
    corrected_rows = (
        october_rows[5:70]
        + [row | {"f006": "1"} for row in october_rows[70:]]
        + [generate_interview(rng)]
    )
    deliveries = [
        (1, "202009", base_columns, [generate_interview(rng) for _ in range(60)]),
        (2, "202010", base_columns, october_rows[:10]),
        (3, "202011", list(QUESTIONS), [generate_interview(rng) for _ in range(60)]),
        (4, "202010", base_columns, october_rows),
        (
            6,
            "202010",
            [*shuffled_columns, "remark"],
            corrected_rows + [corrected_rows[0]],
        ),
        (
            7,
            "202008",
            [name for name in base_columns if name != "b011"],
            october_rows[:20],
        ),
        (8, "202007", base_columns, october_rows[:5]),
        (9, "202007", base_columns, []),
        (11, "", base_columns, october_rows[20:30]),
        (12, "2020/11 %2F*", base_columns, october_rows[30:40]),
    ]
    file_rows = [
        {"file_id": 5, "ano_mes": "202012", "file_name": "never.csv", "header": None},
        {
            "file_id": 10,
            "ano_mes": "202011",
            "file_name": "promised.csv",
            "header": None,
        },
    ]
    lines = [(5, "1,2,3"), (99, "1,2,3")]
    for file_id, month, columns, rows in deliveries:
        header = ("\ufeff" if file_id == 3 else "") + ",".join(columns).upper()
        name = f"wave_{file_id}.csv"
        file_rows.append(
            {"file_id": file_id, "ano_mes": month, "file_name": name, "header": header}
        )
        for row in rows:
            fields = [row.get(column) for column in columns]
            fields = rng.choice([fields] * 8 + [fields[:30], [*fields, "1", None, "3"]])
            quoting = rng.choice([csv.QUOTE_MINIMAL] * 5 + [csv.QUOTE_ALL])
            lines.append((file_id, format_csv_line(fields, quoting)))
        lines += [(file_id, ""), (file_id, "  ")] + (
            [lines[-1], (file_id, ",,")] if rows else []
        )
    line_rows = [
        {"line_id": line_id, "file_id": file_id, "line": line}
        for line_id, (file_id, line) in enumerate(lines)
    ]
    return file_rows, line_rows
