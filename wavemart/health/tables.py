"""Schemas of the tables in a data directory, each stored at ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wavemart.health.questionnaire import (
    PERIOD,
    PERSON_KEY,
    QUESTIONS,
    RECORD_KEY,
    VARIABLES,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()

# Record fields that a correction overwrites.
RECORD_FIELDS = (PERIOD, *PERSON_KEY, *VARIABLES)

# The latest revision of a record wins, with ties broken by the higher update id. Any operation
# other than a delete is a full-record upsert.
UPDATE_ORDER = ("revised_at", "update_id")
IS_DELETE = "(op = 'delete')"


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def raw_schema(questions: Iterable[str]) -> StructType:
    """Build the raw schema: record key, period and one string column per question."""
    return _build_schema(
        {RECORD_KEY: _LONG, PERIOD: _TEXT} | dict.fromkeys(questions, _TEXT)
    )


SCHEMAS = {
    # One row per person and month. Rows with the same record number are duplicates.
    "survey_raw": raw_schema(QUESTIONS),
    # Corrections, deletes and late-arriving interviews. Rows sharing an update id are duplicates.
    "survey_updates": _build_schema(
        {
            "update_id": _LONG,
            RECORD_KEY: _LONG,
            "op": _TEXT,
            "revised_at": _TIME,
            "received_at": _TIME,
        }
        | dict.fromkeys(RECORD_FIELDS, _TEXT)
    ),
    # Manifest of monthly CSV files; the header is null until a file has been delivered.
    "wave_files": _build_schema(
        {"file_id": _LONG, PERIOD: _TEXT, "file_name": _TEXT, "header": _TEXT}
    ),
    # The data lines of those files.
    "wave_lines": _build_schema({"line_id": _LONG, "file_id": _LONG, "line": _TEXT}),
    "states": _build_schema({"uf": _LONG, "nome_uf": _TEXT, "regiao": _TEXT}),
    "codebook": _build_schema({"variable": _TEXT, "code": _INT, "label": _TEXT}),
    # Data dictionary of additional questions, and their value labels where defined.
    "questions": _build_schema(
        {"variable": _TEXT, "topic": _TEXT, "label": _TEXT, "sector": _TEXT}
    ),
    "question_codes": _build_schema({"variable": _TEXT, "code": _INT, "label": _TEXT}),
    "population": _build_schema(
        {"uf": _LONG, "sexo": _INT, "faixa_etaria": _TEXT, "habitantes": _LONG}
    ),
}

RAW_SCHEMA = SCHEMAS["survey_raw"]

# A quarantined record: its ``malformed`` variables and the full ``record``, as delivered.
QUARANTINE_SCHEMA = _build_schema(
    {RECORD_KEY: _LONG, PERIOD: _TEXT, "file_id": _LONG, "file": _TEXT, "reason": _TEXT}
    | dict.fromkeys(["malformed", "record"], MapType(_TEXT, _TEXT))
)
