"""SQL expressions that parse a CSV line for access to fields by position rather than by name.

Double quotes enclose whole fields, which may then contain commas. Quotes are rare, so lines
without them use a plain split as a fast path.
"""

# Matches a comma, the contents of an optional quoted field, and the rest up to the next comma.
_FIELD_PATTERN = """r',(?:"((?:[^"]++|"")*+)"?)?([^,]*+)'"""
_LINE_BREAK = "chr(10)"


def split_fields(line: str) -> str:
    """Split a line into an array of unquoted fields, preserving trailing empty fields."""
    # A line never contains a newline, so it is a safe replacement for the delimiter commas.
    newline_delimited = f"regexp_replace(concat(',', {line}), {_FIELD_PATTERN}, concat({_LINE_BREAK}, '$1$2'))"
    unquoted_fields = f"""split(replace(substr({newline_delimited}, 2), '""', '"'), {_LINE_BREAK}, -1)"""
    return f"""IF(contains({line}, '"'), {unquoted_fields}, split({line}, ',', -1))"""


def field_count(line: str) -> str:
    """Count the fields in a line, splitting it only if it contains quotes."""
    comma_count = f"octet_length({line}) - octet_length(replace({line}, ',', ''))"
    return (
        f"""IF(contains({line}, '"'), size({split_fields(line)}), {comma_count} + 1)"""
    )


def digest(expr: str) -> str:
    """Hash a string with SHA-256, giving 32 bytes to shuffle and compare instead of a record."""
    return f"unhex(sha2({expr}, 256))"
