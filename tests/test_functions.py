import csv
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import as_code
from wavemart.functions.codes import (
    code,
    is_blank,
    is_malformed,
    long_code,
    says_yes,
    parse_code_strict,
    parse_weight,
)
from wavemart.functions.fields import field_count, split_fields
from wavemart.functions.labels import bucketize, lookup_label
from wavemart.functions.rates import delta_pp, percentage, relative_change, rounded_mean
from wavemart.functions.sql import composite_key, literal
from wavemart.operators.bounded import create_local_table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return [
            row[0]
            for row in create_local_table(spark, rows, schema)
            .selectExpr(expression)
            .collect()
        ]

    return evaluate_expression


def round_half_up(value, digits):
    return float(value.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))


# All strings of up to three of these characters, plus 32-bit integer boundary values.
TEXTS = [
    "".join(characters)
    for length in range(4)
    for characters in itertools.product("019+-. \t\n\x00\x7fx１\xa0", repeat=length)
] + [
    None,
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "0" * 30 + "1",
    "1e3",
    "1L",
]


@pytest.mark.parametrize("read", [code, long_code])
def test_code_parsing_matches_python_reference(evaluate, read):
    assert evaluate(read("t"), "t string", TEXTS) == [as_code(text) for text in TEXTS]


def test_says_yes_matches_any_string_that_parses_to_one(evaluate):
    actual = evaluate(says_yes("t"), "t string", TEXTS)
    assert [bool(value) for value in actual] == [as_code(text) == 1 for text in TEXTS]


def test_string_is_exactly_one_of_blank_malformed_or_valid_code(evaluate):
    flags_expr = f"array({is_blank('t')}, {is_malformed('t')}, {code('t')} IS NOT NULL)"
    assert all(
        sorted(flags) == [False, False, True]
        for flags in evaluate(flags_expr, "t string", TEXTS)
    )


def test_strict_parsing_allows_blanks_and_reports_malformed_values(evaluate):
    assert evaluate(parse_code_strict("t"), "t string", ["036", " ", None]) == [
        36,
        None,
        None,
    ]
    with pytest.raises(Exception, match=r"Malformed code in t: 1\.0"):
        evaluate(parse_code_strict("t"), "t string", ["1.0"])


def test_parse_weight_accepts_only_plain_positive_decimals(evaluate):
    valid = {"12.50000000": 12.5, " 7 ": 7.0, "007.25": 7.25}
    invalid = [
        None,
        "",
        "0",
        "0.000",
        "-1.5",
        "+2",
        "1e3",
        "NaN",
        "Infinity",
        "2,5",
        "3d",
        "1\n",
    ]
    actual = evaluate(parse_weight("t"), "t string", [*valid, *invalid])
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_percentage_rounds_half_up(evaluate):
    ties = [(23, 160), (23, 4000), (37, 4000)]
    assert evaluate(percentage("k", "n"), "k bigint, n bigint", ties) == [
        14.38,
        0.58,
        0.93,
    ]


@pytest.mark.parametrize("digits", [2, 3])
def test_percentage_matches_decimal_arithmetic(evaluate, digits):
    rng = random.Random(0)
    pairs = [(k, n) for n in (1, 7, 160, 4000) for k in range(0, 2 * n, 1 + n // 400)]
    pairs += [(rng.randrange(10**13), rng.randrange(1, 10**13)) for _ in range(200)]
    expected = [round_half_up(Decimal(100 * k) / n, digits) for k, n in pairs]
    assert (
        evaluate(percentage("k", "n", digits), "k bigint, n bigint", pairs) == expected
    )


def test_percentage_returns_configured_value_for_zero_denominator(evaluate):
    options = [{}, {"on_zero": 0}, {"digits": None}]
    rates_expr = (
        f"array({', '.join(percentage('k', 'n', **kwargs) for kwargs in options)})"
    )
    assert evaluate(rates_expr, "k bigint, n bigint", [(1, 0)]) == [[None, 0.0, None]]


def test_mean_rounds_half_away_from_zero_and_handles_large_totals(evaluate):
    pairs = [(145, 4), (-145, 4), (2**62, 2**32), (0, 0)]
    expected = [36.3, -36.3, float(2**30), None]
    assert evaluate(rounded_mean("s", "n"), "s bigint, n bigint", pairs) == expected


def test_changes_are_computed_from_rounded_rates(evaluate):
    pairs = [
        (2.09, 2.44),
        (2.32, 2.09),
        (1.0, 0.0),
        (1.0, None),
        (1.59, 1.6),
        (1.61, 1.6),
    ]
    changes_expr = f"array({delta_pp('a', 'b')}, {relative_change('a', 'b')})"
    assert evaluate(changes_expr, "a double, b double", pairs) == [
        [-0.35, -14.34],
        [0.23, 11.0],
        [1.0, None],
        [None, None],
        [-0.01, -0.63],
        [0.01, 0.63],
    ]


def test_bucketize_uses_inclusive_lower_bounds(evaluate):
    bucket_expr = bucketize("v", [18, 30], ["child", "young", "older"], "unknown")
    actual = evaluate(bucket_expr, "v int", [0, 17, 18, 29, 30, 999, None])
    assert actual == ["child", "child", "young", "young", "older", "older", "unknown"]
    with pytest.raises(ValueError):
        bucketize("v", [18], ["only one"], None)


@pytest.mark.parametrize("mapping", [{}, {1: "a", 9: "b"}, {-1: "a", 202011: "b"}])
def test_lookup_returns_null_for_unmapped_codes(evaluate, mapping):
    keys = [None, -(2**31), -1, 0, 1, 5, 9, 10, 202011]
    assert evaluate(lookup_label("k", mapping), "k int", keys) == [
        mapping.get(key) for key in keys
    ]


def test_literal_round_trips_special_characters(spark):
    texts = [
        "d'Água",
        "back\\slash\\n",
        "${env:HOME}",
        "two\nlines",
        '"',
        "`",
        "\\u0041",
        "%_",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_composite_keys_do_not_collide(evaluate):
    pairs = [("1", "23"), ("12", "3"), ("1:2", ""), ("", "1:2"), ("1", None)]
    keys = evaluate(composite_key("a", "b"), "a string, b string", pairs)
    assert len(set(keys)) == len(pairs) and keys[-1] is None


def test_field_splitting_matches_csv_reader(evaluate):
    long_field = '"' + "long, " * 3000 + '"'
    fields = ["", "a", " ", '""', '"a"', '"a,b"', '","', '"a ""b"", c"', long_field]
    lines = [",".join(row) for row in itertools.product(fields, repeat=3)] + [
        'a,"cut, short'
    ]
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(split_fields("line"), "line string", lines) == expected
    assert evaluate(field_count("line"), "line string", lines) == [
        len(row) for row in expected
    ]
