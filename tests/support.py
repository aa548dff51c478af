"""Test helpers for building small data folders and comparing results."""

import csv
import math
import re
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from wavemart.health.labels import QUESTION_LABELS, STATES
from wavemart.health.questionnaire import AGE_BANDS
from wavemart.health.tables import SCHEMAS

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_STATE_ROWS = [
    {"uf": uf, "nome_uf": name, "regiao": region}
    for region, states in STATES.items()
    for uf, name in states.items()
]
DEFAULT_ROWS = {
    "states": _STATE_ROWS,
    "codebook": [
        {"variable": variable, "code": code, "label": label}
        for variable, labels in QUESTION_LABELS.items()
        for code, label in labels.items()
    ],
    "population": [
        {
            "uf": row["uf"],
            "sexo": sex,
            "faixa_etaria": band,
            "habitantes": 90 * row["uf"] + size,
        }
        for row in _STATE_ROWS
        for sex in (1, 2)
        for size, band in zip(range(7000 + sex, 0, -1000), AGE_BANDS.labels)
    ],
}


def make_record(record_no, ano_mes="202011", **answers):
    """Build a raw row, defaulting to a 40-year-old man in São Paulo with no other answers."""
    defaults = {"uf": "35", "a002": "040", "a003": "1"}
    return {"record_no": record_no, "ano_mes": ano_mes, **defaults, **answers}


def records(*groups):
    """Build raw rows numbered from 1 from (row count, answers) pairs."""
    answers = [fields for row_count, fields in groups for _ in range(row_count)]
    return [
        make_record(record_no, **fields)
        for record_no, fields in enumerate(answers, start=1)
    ]


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_folder(folder, **rows):
    for table in SCHEMAS:
        table_rows = rows.get(table, DEFAULT_ROWS.get(table, []))
        if table_rows is not None:
            write_rows(Path(folder) / f"{table}.parquet", table, table_rows)
    return str(folder)


def read_rows(folder, table):
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def as_code(text):
    """Parse a code as a 32-bit integer, or return None if invalid (reference implementation)."""
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    return int(text) if -(2**31) <= int(text) < 2**31 else None


def read_valid_rows(folder):
    """Return the raw rows that have a valid age."""
    rows_with_age = (
        (row, as_code(row["a002"])) for row in read_rows(folder, "survey_raw")
    )
    return [row for row, age in rows_with_age if age is not None and age >= 0]


def is_ill(row):
    return any(
        as_code(row[name]) == 1
        for name in ("b0011", "b0012", "b0013", "b0014", "b00111")
    )


def get_age_band(row):
    return AGE_BANDS.labels[
        sum(as_code(row["a002"]) >= edge for edge in AGE_BANDS.edges)
    ]


def get_region(row):
    uf = as_code(row["uf"])
    return next(
        (region for region, states in STATES.items() if uf in states), "Não informado"
    )


def run_duckdb_query(folder, statement):
    """Run DuckDB SQL against a data folder and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        return connection.sql(statement).to_arrow_table()


def to_tuples(table):
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, in_order=False):
    """Assert that columns and rows match, allowing for floating-point error in summed doubles."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = to_tuples(actual)
    expected_rows = to_tuples(expected)
    if not in_order:
        actual_rows = sorted(actual_rows, key=_row_sort_key)
        expected_rows = sorted(expected_rows, key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def update(update_id, record_no, day, op="upsert", received=None, **fields):
    """Build a change record revised on `day` of December 2020 and, by default, received that day."""
    revised_at, received_at = (
        datetime(2020, 12, d, tzinfo=UTC) for d in (day, received or day)
    )
    change = {
        "update_id": update_id,
        "op": op,
        "revised_at": revised_at,
        "received_at": received_at,
    }
    return make_record(record_no, **fields) | change


def make_delivery_tables(*files):
    """Build the wave_files and wave_lines tables from one (month, header, *lines) tuple per file."""
    file_rows = [
        {
            "file_id": file_id,
            "ano_mes": period,
            "file_name": f"{file_id}.csv",
            "header": header,
        }
        for file_id, (period, header, *_) in enumerate(files, start=1)
    ]
    line_rows = [
        {"file_id": file_id, "line_id": 1000 * file_id + line_index, "line": line}
        for file_id, (_, _, *lines) in enumerate(files, start=1)
        for line_index, line in enumerate(lines)
    ]
    return {"wave_files": file_rows, "wave_lines": line_rows}


def read_export(folder):
    """Read an export (a single CSV file with a BOM) as rows, header first. Nulls become None."""
    (path,) = Path(folder).glob("*.csv")
    assert path.read_bytes().startswith(BYTE_ORDER_MARK)
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.reader(file, quoting=csv.QUOTE_NOTNULL))


def list_data_files(folder):
    """Return a folder's part files. Spark uses unique file names, so equal sets mean no rewrite."""
    return {path for path in Path(folder).rglob("part-*") if path.is_file()}


def read_folder_contents(folder):
    """Return the bytes of each file visible to readers under a folder, keyed by relative path."""
    relative_paths = (
        path.relative_to(folder)
        for path in Path(folder).rglob("[!.]*")
        if path.is_file()
    )
    return {
        str(relative_path): Path(folder, relative_path).read_bytes()
        for relative_path in relative_paths
        if not any(part.startswith("_") for part in relative_path.parent.parts)
    }


class Stop(Exception):
    """A simulated failure raised by fault injection."""


@contextmanager
def stopping(owner, name, after, for_good=False):
    """Patch a function to fail after `after` calls: once, or permanently (a crash) if `for_good`."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        call_index = next(call_counter)
        if call_index == after or (for_good and call_index > after):
            raise Stop
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, call_or_fail)
        yield


def _row_sort_key(row):
    return [
        (0,) if v is None else (1, round(v, 6) if isinstance(v, float) else v)
        for v in row
    ]


def _is_close(found, wanted):
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
