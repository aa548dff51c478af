"""SQL expressions that parse answer codes and weights from raw strings, and predicates on them."""

from collections.abc import Iterable

from wavemart.functions.sql import literal

_INTEGER_PATTERN = r"r'\A *[+-]?[0-9]+ *\z'"
_DIGITS = "array('0', '1', '2', '3', '4', '5', '6', '7', '8', '9')"
_ONE_PATTERN = r"r'\A *\+?0*1 *\z'"
_DECIMAL_PATTERN = r"r'\A *[0-9]+(\.[0-9]+)? *\z'"


def code(text: str) -> str:
    """Parse a string as a 32-bit integer ('036' is 36, ' +1' is 1), returning null if invalid.

    A plain cast would also accept tabs and line breaks around the digits. That cannot happen in
    single-character values, which make up most answers, so they skip the regex match.
    """
    return _cast_if_integer(f"octet_length({text}) = 1", text)


def long_code(text: str) -> str:
    """Parse a string like :func:`code`, optimised for multi-digit columns such as age.

    Values that start with a digit and end with the parsed number's last digit skip the regex match.
    """
    last_digit = f"get({_DIGITS}, try_cast({text} AS INT) % 10)"
    return _cast_if_integer(
        f"{text} >= '0' AND {text} < ':' AND endswith({text}, {last_digit})", text
    )


def says_yes(text: str) -> str:
    """Check whether a string is code 1 (yes), for questions whose other answers are irrelevant."""
    return f"IF(octet_length({text}) = 1, {text} = '1', {text} RLIKE {_ONE_PATTERN})"


def parse_code_strict(text: str) -> str:
    """Parse like :func:`code`, but fail the job on malformed input, naming the column and value."""
    message = f"concat({literal(f'Malformed code in {text}: ')}, {text})"
    return f"CASE WHEN {is_malformed(text)} THEN raise_error({message}) ELSE {code(text)} END"


def parse_weight(text: str) -> str:
    """Parse a sampling weight, returning null unless it is a plain positive decimal number."""
    return f"nullif(CASE WHEN {text} RLIKE {_DECIMAL_PATTERN} THEN CAST({text} AS DOUBLE) END, 0)"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or all spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def is_malformed(text: str) -> str:
    """Check whether a string is neither blank nor a valid code. Never evaluates to null."""
    return f"({code(text)} IS NULL AND NOT {is_blank(text)})"


def any_of(columns: Iterable[str], answer_code: int = 1) -> str:
    """Check whether at least one of the columns equals ``answer_code``."""
    return "(" + " OR ".join(f"{column} = {answer_code}" for column in columns) + ")"


def all_of(*conditions: str) -> str:
    """Combine the conditions with AND."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all of the columns are non-null."""
    return all_of(*(f"{column} IS NOT NULL" for column in columns))


def is_true(condition: str) -> str:
    """Coalesce a null condition to false, so an unanswered question does not satisfy it."""
    return f"coalesce({condition}, FALSE)"


def bit_mask(conditions: Iterable[str]) -> str:
    """Build an integer bitmask with bit ``i`` set when condition ``i`` is true."""
    bits = (
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )
    return "(" + " + ".join(bits) + ")"


def _cast_if_integer(fast_path_condition: str, text: str) -> str:
    return f"CASE WHEN ({fast_path_condition}) OR {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS INT) END"
