"""Reference implementations of each job in plain DuckDB SQL over the input tables.

The queries are in the ``sql`` directory next to each package's jobs and share no logic with them.
Tests compare the two implementations, and analysts can use the SQL to recompute a metric without
Spark.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SQL_DIRS = (_PACKAGE_DIR / "plans" / "sql", _PACKAGE_DIR / "streaming" / "sql")
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"

# CTEs available to every query, in dependency order: each may reference those listed before it.
_SHARED_CTES = (
    "coded",
    "people",
    "counted",
    "month_rates",
    "state_rates",
    "behaviour_cells",
    "mart_cells",
    "due_rows",
    "earners",
    "latest_updates",
    "merged_records",
    "release_cells",
    "wave_headers",
    "wave_records",
    "wave_counts",
    "wave_faults",
)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(path.stem for sql_dir in _SQL_DIRS for path in sql_dir.glob("*.sql"))


def get_job_sql(job_name: str) -> str:
    """Return a self-contained SELECT statement that produces the job's output."""
    for sql_dir in _SQL_DIRS:
        if (sql_dir / f"{job_name}.sql").exists():
            return prepend_shared_ctes(
                (sql_dir / f"{job_name}.sql").read_text(encoding="utf-8")
            )
    raise KeyError(f"{job_name} has no SQL definition")


def prepend_shared_ctes(query: str) -> str:
    """Prefix the query with the shared CTEs it depends on, directly or transitively."""
    required_ctes = []
    for name in reversed(_SHARED_CTES):
        if re.search(rf"\b(FROM|JOIN) {name}\b", "\n".join([query, *required_ctes])):
            cte_sql = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            required_ctes.insert(0, f"{name} AS (\n{cte_sql})")
    if not required_ctes:
        return query
    return "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{query})"
