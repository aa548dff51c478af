"""Parse CSV headers and map header names to unique column names.

Most names are stored unchanged. Names that are empty, duplicated or reserved by the loader get a
suffix of two underscores and their occurrence number: ``ano_mes__1``, ``uf__2``. So do names that
already end in such a suffix. This makes every column name unique, and stripping the suffix restores
the original header.
"""

import csv
import re
from collections import Counter
from collections.abc import Iterable

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
POSITION = "record_no"

# The loader and previews each add a row number column. Temporary columns start with "_".
_RESERVED_NAMES = (POSITION, "posicao", "")
_DEDUP_SUFFIX_PATTERN = re.compile(r"__[0-9]+\Z")


def parse_header(header: str, separator: str = ",") -> list[str]:
    """Parse a header line into lowercase column names, stripping any byte-order mark."""
    names = next(
        csv.reader([header.removeprefix(BYTE_ORDER_MARK)], delimiter=separator)
    )
    return [name.lower() for name in names] or [""]


def deduplicate_column_names(
    header: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Return a unique column name for each header name, avoiding the ``reserved`` names."""
    reserved_names = {*_RESERVED_NAMES, *reserved}
    occurrences = Counter()
    columns = []
    for name in header:
        occurrences[name] += 1
        needs_suffix = (
            occurrences[name] > 1
            or name in reserved_names
            or name.startswith("_")
            or _DEDUP_SUFFIX_PATTERN.search(name)
        )
        columns.append(f"{name}__{occurrences[name]}" if needs_suffix else name)
    return columns


def delivered_name(column: str) -> str:
    """Return a stored column's original header name by stripping its deduplication suffix."""
    return _DEDUP_SUFFIX_PATTERN.sub("", column)
