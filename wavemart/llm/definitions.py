"""Brute-force DuckDB SQL reference implementations of the corpus queries."""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

ARCHIVED_PAGES_SQL = (_SQL_DIR / "archived_pages.sql").read_text(encoding="utf-8")
LINE_REMOVAL_SQL = (_SQL_DIR / "line_removal.sql").read_text(encoding="utf-8")
NEAREST_VECTORS_SQL = (_SQL_DIR / "nearest_vectors.sql").read_text(encoding="utf-8")
SHINGLE_COMPONENTS_SQL = (_SQL_DIR / "shingle_components.sql").read_text(
    encoding="utf-8"
)
